import pytest

from jobloom import flatten_structs, rename_columns
from tests.support import assert_same_rows, configured, create_df


@pytest.fixture(scope="module")
def nested(spark):
    schema = "`a.b` int, s struct<x:int, deep:struct<y:string>, `z``z`:int, list:array<int>>, m map<int,int>, last int"
    return create_df(
        spark, [(1, (2, ("y",), 3, [4]), [(5, 6)], 7), (8, None, None, 9)], schema
    )


def test_flatten_keeps_scalar_fields_in_order_and_logs_dropped_fields(nested, caplog):
    flattened_df = flatten_structs(nested)
    assert flattened_df.columns == ["a.b", "s.x", "s.z`z", "last"]
    assert_same_rows(flattened_df, [(1, 2, 3, 7), (8, None, None, 9)])
    assert [record.args[0] for record in caplog.records] == ["s.deep", "s.list", "m"]


def test_flatten_expands_nested_structs_to_given_depth(nested):
    assert flatten_structs(nested, depth=2).columns == [
        "a.b",
        "s.x",
        "s.deep.y",
        "s.z`z",
        "last",
    ]


def test_flatten_rejects_duplicate_column_names(spark):
    with pytest.raises(ValueError, match=r"one name: s\.x"):
        flatten_structs(create_df(spark, [], "`s.x` int, s struct<x:int>"))


def test_rename_swaps_names_in_place_and_ignores_missing_columns(spark):
    renamed_df = rename_columns(
        create_df(spark, [(1, 2, 3)], "a int, __a int, b int"),
        {"a": "b", "b": "a", "absent": "__a"},
    )
    assert renamed_df.first().asDict() == {"b": 1, "__a": 2, "a": 3}
    assert renamed_df.columns == ["b", "__a", "a"]


def test_rename_collision_check_respects_session_case_sensitivity(spark):
    df = create_df(spark, [], "a int, b int")
    with pytest.raises(ValueError, match="one name: b"):
        rename_columns(df, {"a": "B"})
    with configured(spark, {"spark.sql.caseSensitive": "true"}):
        assert rename_columns(df, {"a": "B"}).columns == ["B", "b"]
