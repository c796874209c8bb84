import random

import pytest

from jobloom.operators.as_of import join_as_of
from jobloom.operators.changes import (
    diff_rows,
    find_new_rows,
    repeat_rows,
    build_validity_periods,
)
from jobloom.operators.running import (
    Count,
    Min,
    PreviousTime,
    Sum,
    with_running_metrics,
)
from tests.support import (
    assert_same_rows,
    configured,
    create_df,
    get_largest_partition_fraction,
    get_executed_plan,
)


def test_diff_matches_columns_by_name_and_counts_duplicates(spark):
    current_df = create_df(
        spark, [(1, "a")] * 3 + [(None, None)], "id int, city string"
    )
    prior_df = create_df(
        spark, [("a", 1), (None, None), ("b", 2)], "city string, id int"
    )
    assert_same_rows(
        diff_rows(current_df, prior_df),
        [("added", 1, "a"), ("added", 1, "a"), ("removed", 2, "b")],
    )


@pytest.mark.parametrize(("threshold", "broadcast"), [("10k", True), ("-1", False)])
def test_finds_new_rows_with_and_without_broadcast(spark, threshold, broadcast):
    batch_df = create_df(
        spark,
        [(1, None), (1, None), (1, "a"), (1, "a"), (None, None)],
        "id bigint, `the.city` string",
    )
    existing_df = spark.range(5000).selectExpr("string(NULL) AS `the.city`", "id")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        result = find_new_rows(batch_df, existing_df)
        assert ("BroadcastHashJoin" in get_executed_plan(result)) == broadcast
        assert_same_rows(result, [(1, "a"), (None, None)])


def test_repeat_rows_spreads_large_counts_across_partitions(spark, as_if_huge):
    repeated_df = repeat_rows(
        create_df(spark, [(1000,), (16,), (17,), (0,), (-1,), (None,)], "times int"),
        "times",
    )
    assert_same_rows(
        repeated_df, [(times,) for times in (1000, 16, 17) for _ in range(times)]
    )
    assert get_largest_partition_fraction(repeated_df) < 0.2


def test_reverted_value_starts_new_validity_period(spark):
    rows = [(1, 30, "a"), (1, 10, "a"), (1, 20, None), (1, 15, "a"), (1, None, "z")]
    updates_df = create_df(spark, rows, "id int, at int, name string")
    periods_df = build_validity_periods(updates_df, ["id"], "at", "name")
    assert periods_df.columns == [
        "id",
        "version",
        "name",
        "previous_name",
        "valid_from",
        "valid_to",
    ]
    assert_same_rows(
        periods_df,
        [
            (1, 1, "a", None, 10, 20),
            (1, 2, None, "a", 20, 30),
            (1, 3, "a", None, 30, None),
        ],
    )


def test_running_metrics_over_multiple_windows_match_brute_force(spark, as_if_huge):
    choice = random.Random(2).choice
    rows = [
        (
            choice([1, 1, 1, None, n]),
            choice([50, None, choice(range(200))]),
            choice([None, -n, n]),
        )
        for n in range(500)
    ]
    metrics = {
        "short": Count(3),
        "long": Count(90),
        "low": Min("value"),
        "before": PreviousTime(),
        "sum": Sum("value"),
    }

    def compute_expected_metrics(key, time):
        history = [
            (t, v) for k, t, v in rows if k == key and t is not None and t <= time
        ]
        counts = [
            sum(time - t < window_size for t, _ in history) for window_size in (3, 90)
        ]
        values = [v for _, v in history if v is not None]
        previous_time = max((t for t, _ in history if t < time), default=None)
        return (
            *counts,
            min(values, default=None),
            previous_time,
            sum(values) if values else None,
        )

    result = with_running_metrics(
        create_df(spark, rows, "key int, time int, value int"), ["key"], "time", metrics
    )
    assert_same_rows(
        result,
        [
            (*row, *compute_expected_metrics(*row[:2]))
            for row in rows
            if row[1] is not None
        ],
    )


@pytest.mark.parametrize(
    ("time", "two_steps"),
    [
        ("DATE '2024-03-08' + int(id)", 2),
        ("TIMESTAMP_NTZ '2024-03-08 12:00' + INTERVAL '1' DAY * id", 2 * 86400),
        ("timestamp_seconds(1730462400 + 86400 * id)", 2 * 86400),
    ],
)
def test_trailing_counts_over_dates_and_timestamps_ignore_daylight_saving(
    spark, time, two_steps
):
    days_df = spark.range(5).selectExpr("id", f"{time} AS time")
    result = with_running_metrics(days_df, [], "time", {"recent": Count(two_steps)})
    assert_same_rows(result.drop("time"), [(0, 1), (1, 2), (2, 2), (3, 2), (4, 2)])


def test_as_of_join_matches_version_effective_at_record_time(spark, as_if_huge):
    choice = random.Random(4).choice
    records = [
        (choice([1, 1, None, 2, n]), choice([50, None, choice(range(100))]))
        for n in range(400)
    ]
    versions = [
        (
            choice([1, 1, None, 3]),
            choice([50, None, choice(range(9, 99))]),
            choice([None, n]),
        )
        for n in range(200)
    ]

    def get_effective_version(key, time):
        key_versions = (
            []
            if None in (key, time)
            else [v[1:] for v in versions if v[0] == key and v[1] is not None]
        )
        candidates = [version for version in key_versions if version[0] <= time]
        return max(
            candidates,
            key=lambda v: (v[0], v[1] is not None, v[1]),
            default=(None, None),
        )

    dfs = create_df(spark, records, "key int, `at.time` int"), create_df(
        spark, versions, "key int, since int, `a.b` int"
    )
    result = join_as_of(*dfs, ["key"], "at.time", "since")
    assert result.columns == ["key", "at.time", "since", "a.b"]
    assert_same_rows(
        result, [(*record, *get_effective_version(*record)) for record in records]
    )


def test_as_of_join_rejects_conflicting_column_names(spark):
    df = create_df(spark, [], "key int, time int")
    with pytest.raises(ValueError, match="have the columns time"):
        join_as_of(df, df, ["key"], "time", "time")
