"""Row-level jobs that derive typed columns from user-entered profile data. None of them requires a shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from jobloom.jobs.common import columns, job, select, table
from jobloom.plans.job import evaluate


def _derive_columns(
    spark: SparkSession,
    tables: str,
    keep: Sequence[str] = (),
    helpers: Mapping[str, str] | None = None,
    **exprs: str
) -> DataFrame:
    """Select id, the ``keep`` columns and the columns defined by ``exprs`` from profiles.

    ``helpers`` defines intermediate columns that ``exprs`` can reference.
    """
    steps = [
        *columns(**(helpers or {})),
        *columns(**exprs),
        select("id", *keep, *exprs),
    ]
    return evaluate(spark, job(table(tables, "profiles"), *steps))


CONTACT_FLAGS_SQL = r"""
select id, coalesce(nullif(email, ''), nullif(homepage, ''), 'none') as contact,
       starts_with(homepage, 'https://') as secure, regexp_matches(email, '(?i)\.invalid\z') as dummy_mail,
       tz_name in ('UTC', 'Europe/Lisbon') as listed_zone, deposit between 100 and 1000 as usual_deposit,
       verified and deposit > 0 as trusted, coalesce(isnan(lat), true) as lat_missing
from profiles"""


def contact_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Derive each profile's contact address and boolean flags. A flag is null when its value is unknown."""
    return _derive_columns(
        spark,
        tables,
        contact="coalesce(nullif(email, ''), nullif(homepage, ''), 'none')",
        secure="startswith(homepage, 'https://')",
        dummy_mail=r"email RLIKE r'(?i)\.invalid\z'",
        listed_zone="tz_name IN ('UTC', 'Europe/Lisbon')",
        usual_deposit="deposit BETWEEN 100 AND 1000",
        trusted="verified AND deposit > 0",
        lat_missing="lat IS NULL OR isnan(lat)",
    )


DEPOSIT_TIERS_SQL = """
select id,
       case when deposit >= 1000 then 'gold' when deposit >= 100 then 'silver' when deposit > 0 then 'bronze'
            else 'none' end as tier,
       case when contains(tz_name, '/') then split_part(tz_name, '/', 1) end as area,
       tier in ('gold', 'silver') and verified is not true as needs_verifying
from profiles"""


def deposit_tiers(spark: SparkSession, tables: str) -> DataFrame:
    """Derive the deposit tier and time zone area, and flag large unverified deposits, using PySpark Column syntax."""
    return _derive_columns(
        spark,
        tables,
        tier="""(when(col('deposit') >= 1000, 'gold').when(col('deposit') >= 100, 'silver')
                 .when(col('deposit') > 0, 'bronze').otherwise('none'))""",
        area="when(col('tz_name').contains('/'), substring_index('tz_name', '/', 1))",
        needs_verifying="col('tier').isin('gold', 'silver') & ~col('verified').eqNullSafe(True)",
    )


TYPED_VALUES_SQL = """
select id,
       case when regexp_full_match(trim(born, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') and trim(born, ' ') not like '0000%'
            then try_cast(trim(born, ' ') as date) end as born_on,
       case when regexp_full_match(trim(height, ' '), '[+-]?[0-9]+') then try_cast(height as int) end as height_cm,
       cast(trunc(deposit) as bigint) as deposit_whole, cast(verified as int) as verified_int,
       (born is not null and born_on is null)::int + (height is not null and height_cm is null)::int as unreadable
from profiles"""


def typed_values(spark: SparkSession, tables: str) -> DataFrame:
    """Parse birth dates and heights into typed columns, counting each row's non-null values that fail to parse."""
    return _derive_columns(
        spark,
        tables,
        born_on="parse_iso_date(trim(born))",
        height_cm="parse_whole_number(trim(height), 'int')",
        deposit_whole="cast(deposit AS bigint)",
        verified_int="cast(verified AS int)",
        unreadable="int(born IS NOT NULL AND born_on IS NULL) + int(height IS NOT NULL AND height_cm IS NULL)",
    )


DISTANCES_AND_DEPOSITS_SQL = """
select id,
       6371 * 2 * asin(sqrt(case when h > 1 then 1 else h end)) as distance_km,
       cast(floor(y) as int) as cell_lat, cast(floor(x) as int) as cell_lon,
       ln(case when deposit > 0 then deposit::double end) as log_deposit, cast(round(deposit) as bigint) as half_up,
       cast(case when abs(deposit) % 2 = 0.5 then trunc(deposit) else round(deposit) end as bigint) as half_even
from (select *, lat between -90 and 90 and lon between -180 and 180 as placed,
             case when placed then lat end as y, case when placed then lon end as x,
             sin(radians(y - 52) / 2) ^ 2 + cos(radians(y)) * cos(radians(52)) * sin(radians(x - 5) / 2) ^ 2 as h
      from profiles)"""


def distances_and_deposits(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the grid cell and haversine distance to 52° N, 5° E for valid coordinates.

    Also returns the deposit's natural logarithm and its value rounded to an integer, both half-up and half-even.
    """
    helpers = {
        "placed": "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180",
        "haversine": """pow(sin(radians(lat - 52) / 2), 2)
                        + cos(radians(lat)) * cos(radians(52)) * pow(sin(radians(lon - 5) / 2), 2)""",
    }
    return _derive_columns(
        spark,
        tables,
        helpers=helpers,
        distance_km="if(placed, 2 * 6371 * asin(sqrt(least(haversine, 1))), NULL)",
        cell_lat="if(placed, int(floor(lat)), NULL)",
        cell_lon="if(placed, int(floor(lon)), NULL)",
        log_deposit="ln(deposit)",
        half_up="bigint(round(deposit))",
        half_even="bigint(bround(deposit))",
    )


DECODED_FLAGS_SQL = """
select id, flags, flags & 1 = 1 as bit0, (flags >> 4) & 15 as level, (flags >> 24) & 255 as top_byte,
       cast(bit_count(flags) as int) as bits_set, xor(flags | 8, 2) as changed
from profiles"""


def decoded_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Decode the 32-bit ``flags`` bit field. Spark's ``bit_count`` uses 64 bits, so sign extension is masked off."""
    return _derive_columns(
        spark,
        tables,
        keep=["flags"],
        bit0="(flags & 1) = 1",
        level="shiftright(flags, 4) & 15",
        top_byte="shiftrightunsigned(flags, 24)",
        bits_set="bit_count(flags & 4294967295)",
        changed="(flags | 8) ^ 2",
    )


JOINING_CALENDAR_SQL = """
select id, cast(joined_at as date) as joined_on, cast(date_trunc('month', joined_on) as date) as month_start,
       last_day(joined_on) as month_end, cast(isoyear(joined_on) as int) as iso_year,
       cast(week(joined_on) as int) as iso_week, cast(isodow(joined_on) as int) as weekday,
       cast(joined_on + interval 1 month as date) as renews_on,
       cast(date '2025-01-01' - joined_on as int) as days_to_2025,
       epoch_us(date_trunc('second', joined_at)) // 1000000 as epoch_seconds
from profiles"""


def joining_calendar(spark: SparkSession, tables: str) -> DataFrame:
    """Derive calendar columns from the signup timestamp, in UTC regardless of the session time zone."""
    return _derive_columns(
        spark,
        tables,
        joined_on="date(joined_at)",
        month_start="trunc(joined_on, 'month')",
        month_end="last_day(joined_on)",
        iso_year="extract(YEAROFWEEK FROM joined_on)",
        iso_week="weekofyear(joined_on)",
        weekday="weekday(joined_on) + 1",
        renews_on="add_months(joined_on, 1)",
        days_to_2025="datediff(DATE '2025-01-01', joined_on)",
        epoch_seconds="""unix_date(joined_on) * 86400L
                         + (joined_at - cast(joined_on AS timestamp_ntz)) DIV INTERVAL '1' SECOND""",
    )


def localize_signup_times(spark: SparkSession, tables: str) -> DataFrame:
    """Convert each signup timestamp to the profile's time zone, returning null if the zone is unknown."""
    return _derive_columns(
        spark,
        tables,
        keep=["tz_name"],
        local_time="to_local_time(joined_at, tz_name)",
        offset_minutes="int((local_time - joined_at) DIV INTERVAL '1' MINUTE)",
    )


SETTINGS_OVER_DEFAULTS_SQL = """
select id, setting_keys,
       list_transform(setting_keys, lambda k: entry_values[list_position(entry_keys, k)]) as setting_values,
       entry_values[list_position(entry_keys, 'lang')] as lang
from (select id, list_transform(entries, lambda e: split_part(e, '=', 1)) as entry_keys,
             list_transform(entries, lambda e: if(contains(e, '='), e[instr(e, '=') + 1:], null)) as entry_values,
             list_sort(list_distinct(list_filter(entry_keys, lambda k: k <> ''))) as setting_keys
      from (select id, list_reverse(string_split(concat('lang=en;unit=km;', settings), ';')) as entries
            from profiles))"""


def settings_over_defaults(spark: SparkSession, tables: str) -> DataFrame:
    """Merge each profile's ``key=value`` settings over the defaults, keeping the last value for duplicate keys."""
    return _derive_columns(
        spark,
        tables,
        helpers={
            "effective": "parse_key_values(concat_ws(';', 'lang=en;unit=km', settings))"
        },
        setting_keys="map_keys(effective)",
        setting_values="map_values(effective)",
        lang="effective['lang']",
    )


def typed_preferences(spark: SparkSession, tables: str) -> DataFrame:
    """Extract typed fields from the JSON preferences. A type mismatch yields null for that field only."""
    return _derive_columns(
        spark,
        tables,
        helpers={"parsed": "parse_strict_json(prefs)"},
        is_object="is_json_object(parsed)",
        theme="json_string(parsed, '$.theme')",
        radius="json_integer(parsed, '$.radius')",
        email_alerts="json_boolean(parsed, '$.alerts.email')",
        topic_count="array_size(json_list(parsed, '$.topics'))",
    )


def address_cards(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the kind, street and room count from each well-formed XML address card."""
    return _derive_columns(
        spark,
        tables,
        helpers={"root": "xml_outline(card)"},
        well_formed="root IS NOT NULL",
        kind="root.attributes['kind']",
        street="nullif(get(root.children.text, int(array_position(root.children.name, 'street')) - 1), '')",
        room_count="array_size(filter(root.children.name, name -> name = 'room'))",
    )


def homepage_parts(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each valid homepage URL into its components and decode its ``ref`` query parameter."""
    return _derive_columns(
        spark,
        tables,
        helpers={"address": "split_url(homepage)"},
        scheme="address.scheme",
        host="address.host",
        port="address.port",
        path="address.path",
        ref="query_parameter(address.query, 'ref')",
    )


def mail_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Hash each trimmed, lowercased email address and assign it a deterministic bucket from 0 to 99."""
    return _derive_columns(
        spark,
        tables,
        helpers={"address": "nullif(lower(trim(email)), '')"},
        email_sha256="sha2(address, 256)",
        email_md5="md5(address)",
        bucket="int(crc32(address) % 100)",
    )
