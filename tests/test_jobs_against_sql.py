"""Tests that each built-in job returns the same rows as its reference SQL query."""

import pytest

from jobloom.jobs import (
    aggregates,
    balances,
    deliveries,
    exports,
    friends,
    history,
    joins,
    output_schemas,
    profiles,
    reports,
    versions,
    warehouse,
)
from tests.support import assert_matches_sql, get_executed_plan

ROW_WISE_CASES = [
    (balances.without_nested_columns, balances.WITHOUT_NESTED_COLUMNS_SQL),
    (balances.with_swapped_names, balances.WITH_SWAPPED_NAMES_SQL),
    (balances.flattened, balances.FLATTENED_SQL),
    (balances.parsed_amounts, balances.PARSED_AMOUNTS_SQL),
    (balances.tag_summaries, balances.TAG_SUMMARIES_SQL),
    (balances.cleaned_tags, balances.CLEANED_TAGS_SQL),
    (balances.one_row_per_tag, balances.ONE_ROW_PER_TAG_SQL),
    (deliveries.friends_and_updates, deliveries.FRIENDS_AND_UPDATES_SQL),
    (deliveries.narrowed_balances, deliveries.NARROWED_BALANCES_SQL),
    (friends.full_names, friends.FULL_NAMES_SQL),
    (friends.tidy_last_names, friends.TIDY_LAST_NAMES_SQL),
    (friends.ids_with_check_digit, friends.IDS_WITH_CHECK_DIGIT_SQL),
    (friends.composed_last_names, friends.COMPOSED_LAST_NAMES_SQL),
    (joins.friend_band_grid, joins.FRIEND_BAND_GRID_SQL),
    (joins.balances_in_bands, joins.BALANCES_IN_BANDS_SQL),
    (profiles.contact_flags, profiles.CONTACT_FLAGS_SQL),
    (profiles.deposit_tiers, profiles.DEPOSIT_TIERS_SQL),
    (profiles.typed_values, profiles.TYPED_VALUES_SQL),
    (profiles.distances_and_deposits, profiles.DISTANCES_AND_DEPOSITS_SQL),
    (profiles.decoded_flags, profiles.DECODED_FLAGS_SQL),
    (profiles.joining_calendar, profiles.JOINING_CALENDAR_SQL),
    (profiles.settings_over_defaults, profiles.SETTINGS_OVER_DEFAULTS_SQL),
]
HOT_KEY_CASES = [
    (aggregates.amount_statistics, aggregates.AMOUNT_STATISTICS_SQL),
    (joins.balances_with_names, joins.BALANCES_WITH_NAMES_SQL),
    (joins.friends_with_any_houses, joins.FRIENDS_WITH_ANY_HOUSES_SQL),
    (joins.cities_with_any_houses, joins.CITIES_WITH_ANY_HOUSES_SQL),
    (joins.reconcile_friends_and_houses, joins.RECONCILE_FRIENDS_AND_HOUSES_SQL),
    (joins.friends_ever_overdrawn, joins.FRIENDS_EVER_OVERDRAWN_SQL),
    (joins.orphaned_balances, joins.ORPHANED_BALANCES_SQL),
    (joins.balances_with_owner_and_place, joins.BALANCES_WITH_OWNER_AND_PLACE_SQL),
    (joins.owner_city_pairs, joins.OWNER_CITY_PAIRS_SQL),
    (joins.friends_and_profiles, joins.FRIENDS_AND_PROFILES_SQL),
    (joins.houses_matched_to_register, joins.HOUSES_MATCHED_TO_REGISTER_SQL),
    (reports.amounts_by_area, reports.AMOUNTS_BY_AREA_SQL),
    (reports.orders_by_region, reports.ORDERS_BY_REGION_SQL),
    (versions.latest_balances_with_ties, versions.LATEST_BALANCES_WITH_TIES_SQL),
    (versions.balance_version_numbers, versions.BALANCE_VERSION_NUMBERS_SQL),
    (versions.oldest_balances_by_rule, versions.OLDEST_BALANCES_BY_RULE_SQL),
    (history.running_balance_figures, history.RUNNING_BALANCE_FIGURES_SQL),
    (history.running_totals_per_kind, history.RUNNING_TOTALS_PER_KIND_SQL),
    (
        history.balances_with_name_at_the_time,
        history.BALANCES_WITH_NAME_AT_THE_TIME_SQL,
    ),
    (history.house_changes, history.HOUSE_CHANGES_SQL),
    (history.last_name_history, history.LAST_NAME_HISTORY_SQL),
    (aggregates.amounts_by_band_and_size, aggregates.AMOUNTS_BY_BAND_AND_SIZE_SQL),
    (joins.balances_in_id_ranges, joins.BALANCES_IN_ID_RANGES_SQL),
    (warehouse.owner_star, warehouse.OWNER_STAR_SQL),
    (warehouse.quality_report, warehouse.QUALITY_REPORT_SQL),
]
OTHER_CASES = [
    (aggregates.houses_per_city, aggregates.HOUSES_PER_CITY_SQL),
    (aggregates.city_growth, aggregates.CITY_GROWTH_SQL),
    (aggregates.balances_profile, aggregates.BALANCES_PROFILE_SQL),
    (aggregates.distinct_counts, aggregates.DISTINCT_COUNTS_SQL),
    (aggregates.amount_trends, aggregates.AMOUNT_TRENDS_SQL),
    (aggregates.monthly_peak_changes, aggregates.MONTHLY_PEAK_CHANGES_SQL),
    (exports.balances_as_json_and_orc, exports.ALL_BALANCES_SQL),
    (exports.friends_through_connector, exports.ALL_FRIENDS_SQL),
    (output_schemas.profile_extract, output_schemas.PROFILE_EXTRACT_SQL),
    (output_schemas.account_records, output_schemas.ACCOUNT_RECORDS_SQL),
    (output_schemas.vetted_contacts, output_schemas.VETTED_CONTACTS_SQL),
    (output_schemas.try_house_schemas, output_schemas.TRY_HOUSE_SCHEMAS_SQL),
    (exports.houses_as_bare_csv, exports.HOUSES_AS_BARE_CSV_SQL),
    (exports.friends_as_exact_csv, exports.ALL_FRIENDS_SQL),
    (exports.balances_by_month, exports.BALANCES_BY_MONTH_SQL),
    (reports.top_owners_per_city, reports.TOP_OWNERS_PER_CITY_SQL),
    (reports.friend_documents, reports.FRIEND_DOCUMENTS_SQL),
    (versions.updates_of_newest_batch, versions.UPDATES_OF_NEWEST_BATCH_SQL),
    (versions.flat_latest_balances, versions.FLAT_LATEST_BALANCES_SQL),
    (history.merge_friend_updates, history.MERGED_FRIENDS_SQL),
    (exports.houses_by_delivery, exports.HOUSES_BY_DELIVERY_SQL),
    (joins.bucketed_balances_and_houses, joins.BUCKETED_BALANCES_AND_HOUSES_SQL),
    (warehouse.month_end_balances, warehouse.MONTH_END_BALANCES_SQL),
    (warehouse.accounts_by_kind, warehouse.ACCOUNTS_BY_KIND_SQL),
]


def parametrize_jobs(cases: list[tuple]):
    return pytest.mark.parametrize(
        ("job", "sql"), cases, ids=[job.__name__ for job, _ in cases]
    )


@parametrize_jobs(ROW_WISE_CASES)
def test_row_wise_job_matches_sql_without_shuffle(spark, tables, job, sql):
    result = job(spark, tables)
    assert_matches_sql(result, sql, tables)
    assert " Exchange " not in get_executed_plan(result)


@parametrize_jobs(HOT_KEY_CASES + OTHER_CASES)
def test_job_matches_sql(spark, tables, job, sql):
    assert_matches_sql(job(spark, tables), sql, tables)


@parametrize_jobs(HOT_KEY_CASES)
def test_job_matches_sql_with_hot_keys(spark, tables, as_if_huge, job, sql):
    assert_matches_sql(job(spark, tables), sql, tables)
