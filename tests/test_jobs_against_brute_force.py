"""Tests for built-in jobs with no SQL equivalent: parsing, approximation, graph traversal and arbitrary tie-breaking."""

import hashlib
import re
import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from urllib.parse import parse_qsl, urlsplit
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from zoneinfo import ZoneInfo, available_timezones

import pytest

from jobloom.jobs import aggregates, catalogue, exports, joins, profiles, versions
from tests import brute_force
from tests.support import assert_same_rows, collect_rows, read_table_rows


def null_least(value) -> tuple:
    return value is not None, value or 0


def group_by_key(rows, key_func) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key_func(row)].append(row)
    return groups


def assert_one_best_row_per_key(result, input_rows, key_func, rank_func):
    actual_rows = collect_rows(result)
    groups = group_by_key(input_rows, key_func)
    assert Counter(map(key_func, actual_rows)) == Counter(groups.keys())
    for row in actual_rows:
        assert row in groups[key_func(row)]
        assert rank_func(row) == max(map(rank_func, groups[key_func(row)]))


def test_latest_balance(spark, tables):
    rows = read_table_rows(tables, "balances")
    result = versions.get_latest_balances(spark, tables)
    assert_one_best_row_per_key(
        result, rows, lambda r: r[0], lambda r: null_least(r[2])
    )


def test_earliest_balance(spark, tables):
    rows = read_table_rows(tables, "balances", "id", "money", "timestamp")
    result = versions.get_earliest_balances(spark, tables)
    assert_one_best_row_per_key(
        result, rows, lambda r: r[0], lambda r: (r[2] is None, -(r[2] or 0))
    )


def test_deduplicates_friends_by_id(spark, tables):
    rows = read_table_rows(tables, "friends")
    assert_one_best_row_per_key(
        versions.deduplicate_friends(spark, tables), rows, lambda r: r[0], lambda r: 0
    )


def test_latest_update_per_batch(spark, tables):
    rows = read_table_rows(tables, "friend_updates")
    result = versions.get_latest_update_per_batch(spark, tables)
    assert_one_best_row_per_key(
        result, rows, lambda r: (r[0], r[4]), lambda r: null_least(r[3])
    )


def test_flags_duplicate_balances(spark, tables, as_if_huge):
    flagged_rows = collect_rows(versions.flag_duplicate_balances(spark, tables))
    assert_same_rows(
        [row[:3] for row in flagged_rows],
        read_table_rows(tables, "balances", "id", "money", "timestamp"),
    )
    for group in group_by_key(flagged_rows, lambda row: row[0]).values():
        _, _, timestamps, row_numbers, flags = zip(
            *sorted(group, key=lambda row: row[3])
        )
        assert row_numbers == tuple(range(1, len(group) + 1))
        assert list(timestamps) == sorted(timestamps, key=null_least, reverse=True)
        assert flags == ("keep", *["drop"] * (len(group) - 1))


def test_preview_returns_twenty_rows_without_writing_output(spark, tables, tmp_path):
    houses_by_id = group_by_key(read_table_rows(tables, "houses"), lambda row: row[0])
    friends = [
        friend for friend in read_table_rows(tables, "friends") if friend[0] is not None
    ]
    joined_row_counts = Counter(
        (*friend, city) for friend in friends for _, city in houses_by_id[friend[0]]
    )
    preview_rows = collect_rows(
        joins.preview_owners(spark, tables, str(tmp_path / "owners"))
    )
    assert len(preview_rows) == 20 and Counter(preview_rows) <= joined_row_counts
    assert not (tmp_path / "owners").exists()


def test_exports_houses_with_audit_columns(spark, tables):
    start_time = datetime.now()
    rows = collect_rows(exports.export_houses_with_audit_columns(spark, tables))
    assert_same_rows([row[:2] for row in rows], read_table_rows(tables, "houses"))
    _, _, surrogate_keys, source_files, timestamps = map(set, zip(*rows))
    assert len(surrogate_keys) == len(rows) and min(surrogate_keys) >= 0
    assert source_files == {f"file://{tables}/houses.parquet"}
    assert len(timestamps) == 1 and start_time <= timestamps.pop() <= datetime.now()


def test_localizes_signup_times(spark, tables):
    valid_zones = available_timezones()

    def localize(profile_id, zone, utc_time):
        if utc_time is None or zone not in valid_zones:
            return profile_id, zone, None, None
        local_time = (
            utc_time.replace(tzinfo=UTC).astimezone(ZoneInfo(zone)).replace(tzinfo=None)
        )
        return (
            profile_id,
            zone,
            local_time,
            (local_time - utc_time) // timedelta(minutes=1),
        )

    expected = [
        localize(*row)
        for row in read_table_rows(tables, "profiles", "id", "tz_name", "joined_at")
    ]
    assert_same_rows(profiles.localize_signup_times(spark, tables), expected)


def preferences(text):
    parsed = brute_force.strict_json(text)
    if not isinstance(parsed, dict):
        return False, None, None, None, None
    theme, radius, alerts, topics = map(
        parsed.get, ("theme", "radius", "alerts", "topics")
    )
    email = alerts.get("email") if isinstance(alerts, dict) else None
    return (
        True,
        theme if isinstance(theme, str) else None,
        radius if brute_force.is_long(radius) else None,
        email if isinstance(email, bool) else None,
        len(topics) if isinstance(topics, list) else None,
    )


def card(text):
    try:
        root = minidom.parseString(text or "").documentElement
    except ExpatError:
        return False, None, None, None
    streets, rooms = (
        [node for node in root.childNodes if node.nodeName == name]
        for name in ("street", "room")
    )
    street = "".join(
        node.data
        for element in streets[:1]
        for node in element.childNodes
        if node.nodeName != "#comment"
    )
    return (
        True,
        root.getAttribute("kind") if root.hasAttribute("kind") else None,
        street.strip() or None,
        len(rooms),
    )


def address(text):
    parts = urlsplit(text or "")
    is_malformed = re.search(r"\s|%(?![0-9a-fA-F]{2})", text or "") or not re.fullmatch(
        r"[^:]+(:[0-9]+)?", parts.netloc
    )
    if is_malformed or not parts.scheme:
        return (None,) * 5
    refs = [
        value
        for name, value in parse_qsl(parts.query, keep_blank_values=True)
        if name == "ref"
    ]
    return (
        parts.scheme,
        parts.hostname,
        parts.port,
        parts.path,
        refs[0] if refs else None,
    )


def digests(text):
    data = (text or "").strip(" ").lower().encode()
    if not data:
        return None, None, None
    return (
        hashlib.sha256(data).hexdigest(),
        hashlib.md5(data).hexdigest(),
        zlib.crc32(data) % 100,
    )


@pytest.mark.parametrize(
    ("job", "column", "derive"),
    [
        (profiles.typed_preferences, "prefs", preferences),
        (profiles.address_cards, "card", card),
        (profiles.homepage_parts, "homepage", address),
        (profiles.mail_digests, "email", digests),
    ],
)
def test_derived_profile_columns_match_reference(spark, tables, job, column, derive):
    expected = [
        (profile_id, *derive(text))
        for profile_id, text in read_table_rows(tables, "profiles", "id", column)
    ]
    assert_same_rows(job(spark, tables), expected)


def kind_of(balance):
    return balance[4] and balance[4][0] and balance[4][0][0]


def assert_approx_distinct_ids(estimate, rows):
    exact_count = len({row[0] for row in rows} - {None})
    assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_estimated_ids_per_code(spark, tables):
    groups = group_by_key(
        read_table_rows(tables, "balances"), lambda row: row[3] and row[3][0]
    )
    result = collect_rows(aggregates.estimate_ids_per_code(spark, tables))
    assert_same_rows(
        [row[:2] for row in result],
        [(code, len(rows)) for code, rows in groups.items()],
    )
    for code, _, estimate in result:
        assert_approx_distinct_ids(estimate, groups[code])


def test_estimated_ids_over_all_days(spark, tables):
    groups = group_by_key(
        [
            row
            for row in read_table_rows(tables, "balances")
            if None not in (row[0], row[2])
        ],
        kind_of,
    )
    result = collect_rows(aggregates.estimate_ids_over_all_days(spark, tables))
    exact_counts = [
        (kind, len({row[2] // 86400 for row in rows}), len(rows))
        for kind, rows in groups.items()
    ]
    assert_same_rows([row[:3] for row in result], exact_counts)
    for kind, _, _, estimate in result:
        assert_approx_distinct_ids(estimate, groups[kind])


def test_estimated_amount_quantiles(spark, tables):
    amounts = defaultdict(list)
    for row in read_table_rows(tables, "balances"):
        if re.fullmatch(r"-?\$\d{1,3}(\.\d{3}){0,2}", row[1] or "", re.ASCII):
            insort(amounts[kind_of(row)], int(re.sub("[$.]", "", row[1])))
    result = collect_rows(aggregates.estimate_amount_quantiles(spark, tables))
    assert_same_rows(
        [row[:2] for row in result],
        [(kind, len(values)) for kind, values in amounts.items()],
    )
    for kind, count, *estimates in result:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(amounts[kind], estimate) + 1
            max_rank = bisect_right(amounts[kind], estimate)
            tolerance = count / 1000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_validates_catalogue_documents(spark, tables):
    expected = [
        (file, brute_force.verdict(body))
        for file, body in read_table_rows(tables, "job_specs")
    ]
    assert len({status for _, status in expected}) == 8
    assert_same_rows(catalogue.validate_catalogue(spark, tables), expected)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (catalogue.dataset_lineage, brute_force.Catalogue.lineage),
        (catalogue.dataset_usage, brute_force.Catalogue.usage),
        (catalogue.job_waves, brute_force.Catalogue.waves),
        (catalogue.jobs_affected_by_sources, brute_force.Catalogue.impact),
    ],
)
def test_dependencies_between_catalogued_jobs(spark, tables, job, expected):
    assert_same_rows(
        job(spark, tables),
        expected(brute_force.Catalogue(read_table_rows(tables, "job_specs"))),
    )
