"""Test the built-in jobs on small inputs against manually calculated results."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from jobloom.jobs import aggregates, profiles, reports, warehouse
from jobloom.jobs.common import SCHEMAS
from tests.support import assert_same_rows, write_parquet_input

SECONDS_PER_DAY = 86400


@pytest.fixture
def given(spark, tmp_path):
    """Provide a helper that writes Parquet input tables and returns their directory. Omitted columns are null."""

    def write_tables(**tables: list[dict]) -> str:
        for name, rows in tables.items():
            columns = StructType.fromDDL(SCHEMAS[name]).names
            write_parquet_input(
                tmp_path / f"{name}.parquet",
                [tuple(map(row.get, columns)) for row in rows],
                SCHEMAS[name],
            )
        return str(tmp_path)

    return write_tables


def make_balance_row(
    owner_id: int, money: str, day: int, account_type: str | None = None
) -> dict:
    return {
        "id": owner_id,
        "money": money,
        "timestamp": day * SECONDS_PER_DAY,
        "rootstructtype": ((account_type,),),
    }


def test_distances_and_rounding(spark, given):
    rows = [
        {"id": 1, "lat": -38.0, "lon": 5.0, "deposit": Decimal("2.50")},
        {"lat": 91.0, "deposit": Decimal("-3.50")},
    ]
    expected = [
        (1, 6371 * math.pi / 2, -38, 5, math.log(2.5), 3, 2),
        (None, None, None, None, None, -4, -4),
    ]
    assert_same_rows(
        profiles.distances_and_deposits(spark, given(profiles=rows)), expected
    )


def test_decodes_bit_flags(spark, given):
    input_dir = given(profiles=[{"id": 1, "flags": 0b101_0011}, {"id": 2, "flags": -2}])
    expected = [(1, 83, True, 5, 0, 4, 0b101_1001), (2, -2, False, 15, 255, 31, -4)]
    assert_same_rows(profiles.decoded_flags(spark, input_dir), expected)


def test_derives_calendar_columns(spark, given):
    input_dir = given(
        profiles=[
            {"joined_at": datetime(2024, 1, 31, 0, 0, 1)},
            {"joined_at": datetime(2023, 1, 1)},
        ]
    )
    expected = [
        (
            date(2024, 1, 31),
            date(2024, 1, 1),
            date(2024, 1, 31),
            2024,
            5,
            3,
            date(2024, 2, 29),
            336,
            1706659201,
        ),
        (
            date(2023, 1, 1),
            date(2023, 1, 1),
            date(2023, 1, 31),
            2022,
            52,
            7,
            date(2023, 2, 1),
            731,
            1672531200,
        ),
    ]
    assert_same_rows(profiles.joining_calendar(spark, input_dir).drop("id"), expected)


def test_amount_trends(spark, given):
    rising_rows = [
        make_balance_row(1, "$10", 1),
        make_balance_row(1, "$10", 2),
        make_balance_row(1, "$40", 3),
    ]
    two_day_rows = [make_balance_row(2, "$1", day) for day in (1, 1, 2)]
    assert_same_rows(
        aggregates.amount_trends(spark, given(balances=rising_rows + two_day_rows)),
        [(1, 3, 2.0, 20.0, 15.0)],
    )


def test_reports_count_each_owner_once_per_area(spark, given):
    input_dir = given(
        balances=[
            make_balance_row(1, "$99", 1),
            make_balance_row(1, "$5", 2),
            make_balance_row(2, "$7", 1),
            make_balance_row(2, "n/a", 2),
        ],
        houses=[
            {"id": owner_id, "city": city}
            for owner_id, city in ((1, "A"), (1, "A"), (1, "B"), (2, "B"), (3, "B"))
        ],
        cities=[{"city": city, "province": "P"} for city in "ABC"],
    )
    city_totals = [("city", "P", "A", 1, 5), ("city", "P", "B", 2, 12)]
    rollup_totals = [("province", "P", None, 2, 12), ("all", None, None, 2, 12)]
    assert_same_rows(
        reports.amounts_by_area(spark, input_dir), city_totals + rollup_totals
    )
    assert_same_rows(
        reports.top_owners_per_city(spark, input_dir),
        [("A", 1, 1, 5), ("B", 1, 2, 7), ("B", 2, 1, 5)],
    )


def test_month_end_balances(spark, given):
    january, february, april = 10, 40, 100
    rows = [
        make_balance_row(1, "$5", january),
        make_balance_row(1, "$9", january),
        make_balance_row(1, "$2", april),
        make_balance_row(2, "-$1", february),
    ]
    expected = [
        (1, 1, 9, False, None),
        (1, 2, 9, True, 0),
        (1, 4, 2, False, -7),
        (2, 2, -1, False, None),
    ]
    snapshots_df = warehouse.month_end_balances(
        spark, given(balances=[*rows, make_balance_row(2, "n/a", 70)])
    )
    assert_same_rows(snapshots_df.drop("utc_year"), [*expected, (2, 4, -1, True, 0)])


def test_pivots_accounts_by_kind(spark, given):
    rows = [
        make_balance_row(1, "$5", 1, "savings"),
        make_balance_row(1, "$3", 2, "savings"),
        make_balance_row(1, "$10", 1, "LOAN"),
    ]
    pivoted_df = warehouse.accounts_by_kind(
        spark,
        given(
            balances=[
                *rows,
                make_balance_row(1, "$20", 1),
                make_balance_row(2, "", 1, "loan"),
            ]
        ),
    )
    assert_same_rows(pivoted_df, [(1, None, 3, *[None] * 6, 30)])


def test_amounts_by_band_and_size(spark, given):
    rows = [make_balance_row(1, money, 1) for money in ("$100", "-$250", "$0", "x")]
    input_dir = given(
        balances=rows, money_bands=[{"band": "all"}, {"band": "debt", "high_amount": 0}]
    )
    expected = [("all", "money3", 2, 1, -150, -75.0), ("all", "money1", 1, 1, 0, 0.0)]
    expected.append(("debt", "money3", 1, 0, -250, -250.0))
    assert_same_rows(aggregates.amounts_by_band_and_size(spark, input_dir), expected)
