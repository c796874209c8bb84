"""Property-based tests that compare the skew-aware operators with their native Spark equivalents."""

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as example_settings
from hypothesis import strategies as some
from pyspark.sql import functions as F

from jobloom.operators.dedupe import RANKINGS, deduplicate_by_rank
from jobloom.operators.joins import join
from jobloom.ordering import ordered_window
from tests.support import assert_same_rows, create_df, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_huge")

hypothesis_settings = example_settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)

KEYS = some.sampled_from([None, "", "a", "A"])
VALUES = some.one_of(
    some.none(), some.integers(-2, 2), some.integers(-(2**63), 2**63 - 1)
)
ROWS = some.lists(
    some.tuples(KEYS, VALUES, some.sampled_from([1, 2, 15, 40])),
    min_size=4,
    max_size=12,
).map(
    lambda row_specs: [
        (key, value) for key, value, count in row_specs for _ in range(count)
    ]
)
SORT_ORDERS = some.sampled_from(
    ["value", "value desc", "value asc nulls last", "value desc nulls first"]
)
JOIN_TYPES = some.sampled_from(["inner", "left", "right", "full", "semi", "anti"])


@hypothesis_settings
@given(
    rows=ROWS,
    order=SORT_ORDERS,
    ranking=some.sampled_from(RANKINGS),
    debug=some.booleans(),
)
def test_deduplicate_by_rank_matches_native_window(spark, rows, order, ranking, debug):
    df = create_df(spark, rows, "key string, value bigint")
    ranked_df = df.withColumn(
        "_rn", getattr(F, ranking)().over(ordered_window(["key"], order))
    )
    expected = ranked_df if debug else ranked_df.where("_rn = 1").drop("_rn")
    assert_same_rows(
        deduplicate_by_rank(df, "key", order, ranking, debug).drop("keep_record"),
        collect_rows(expected),
    )


@hypothesis_settings
@given(
    left_rows=ROWS,
    right_rows=ROWS,
    how=JOIN_TYPES,
    further=some.sampled_from([None, "x < y"]),
)
def test_join_matches_native_join(spark, left_rows, right_rows, how, further):
    left = create_df(spark, left_rows, "a string, x bigint")
    right = create_df(spark, right_rows, "b string, y bigint")
    result = join(
        left, right, how, keys=[("a", "b")], condition=further and F.expr(further)
    )
    assert_same_rows(
        result,
        collect_rows(left.join(right, F.expr(f"a = b AND {further or True}"), how)),
    )
