from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import ArrayType, DataType, IntegerType, MapType, StructType

from jobloom import OutputError
from jobloom.sinks.schema import enforce_schema, split_valid_invalid
from tests.support import assert_same_rows, configured, create_df, plain


def conform_value(spark, value_sql: str, declared_type: str | DataType):
    schema = (
        StructType.fromDDL(f"x {declared_type}")
        if isinstance(declared_type, str)
        else StructType().add("x", declared_type)
    )
    return enforce_schema(spark.sql(f"SELECT {value_sql}"), schema)


def test_enforce_schema_renames_by_position_with_duplicate_column_names(spark):
    result = enforce_schema(
        spark.sql("SELECT 1 AS a, 2 AS b, 3 AS b"),
        StructType.fromDDL("b int, a int, `c.d` int"),
    )
    assert result.first().asDict() == {"b": 1, "a": 2, "c.d": 3}


@pytest.mark.parametrize(
    ("value", "declared", "expected"),
    [
        ("127L", "tinyint", 127),
        ("3000000000L", "bigint not null", 3000000000),
        ("1.5D", "float", 1.5),
        ("1.5F", "double", 1.5),
        ("1.25", "decimal(5,3)", Decimal("1.250")),
        ("5", "string", "5"),
        ("true", "string", "true"),
        ("1.50", "string", "1.50"),
        ("DATE '2024-02-29'", "string", "2024-02-29"),
        ("TIMESTAMP_NTZ '2024-02-29 23:59:59'", "date", date(2024, 2, 29)),
        ("NULL", "array<int>", None),
        (
            "array(named_struct('a', 1, 'a', 2L), NULL)",
            "array<struct<p:string,q:int not null>>",
            (("1", 2), None),
        ),
        ("map(1, 2)", "map<string,bigint>", (2,)),
    ],
)
def test_compatible_values_are_cast_to_declared_type(spark, value, declared, expected):
    result = conform_value(spark, value, declared)
    assert result.dtypes == [("x", declared.replace(" not null", ""))]
    assert plain(result.first()[0]) == expected


@pytest.mark.parametrize(
    ("value", "declared"),
    [
        ("1, 2", "int"),
        ("1", "int, y int"),
        ("1", "double"),
        ("1", "decimal(10,0)"),
        ("1.0", "double"),
        ("1.0", "int"),
        ("1.0D", "int"),
        ("'1'", "int"),
        ("true", "int"),
        ("DATE '2024-01-01'", "timestamp"),
        ("array(1)", "string"),
        ("struct(1)", "string"),
        ("array(struct(1, 2))", "array<struct<a:int>>"),
        ("map('a', array('1'))", "map<string,array<int>>"),
    ],
)
def test_field_count_and_type_mismatches_are_rejected_before_execution(
    spark, value, declared
):
    with pytest.raises(OutputError, match="output schema"):
        conform_value(spark, value, declared)


@pytest.mark.parametrize(
    ("value", "declared", "fault"),
    [
        ("int(NULL)", "int not null", "x is null"),
        ("3000000000L", "int", "x is out of range for int"),
        ("100.0", "decimal(3,1)", "x is out of range"),
        ("array(1, 300)", "array<tinyint>", r"x\[\] is out of range"),
        ("array(1, NULL)", ArrayType(IntegerType(), False), r"x\[\] is null"),
        (
            "map(1, int(NULL))",
            MapType(IntegerType(), IntegerType(), False),
            r"x\[\] is null",
        ),
        ("map(300, 1)", "map<tinyint,int>", "a key of x is out of range"),
        (
            "array(struct(struct(int(NULL))))",
            "array<struct<a:struct<b:int not null>>>",
            r"x\[\].a.b is null",
        ),
    ],
)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_schema_violation_raises_descriptive_error(spark, value, declared, fault, ansi):
    with configured(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        PySparkException, match=fault
    ):
        conform_value(spark, value, declared).collect()


def test_split_conforms_valid_rows_and_quarantines_invalid_rows_unchanged(spark):
    df = create_df(
        spark, [(1, "a"), (None, ""), (2**40, "b"), (3, None)], "id bigint, city string"
    )
    valid_df, invalid_df = split_valid_invalid(
        df, StructType.fromDDL("key int, place string not null")
    )
    assert valid_df.dtypes == [("key", "int"), ("place", "string")]
    assert_same_rows(valid_df, [(1, "a"), (None, "")])
    assert invalid_df.columns == ["id", "city", "_fault"]
    expected = [
        (2**40, "b", "key is out of range for int"),
        (3, None, "place is null but declared not null"),
    ]
    assert_same_rows(invalid_df, expected)
