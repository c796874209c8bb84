"""The output schema: a promise to the readers of a dataset, checked on the way out.

The schema applies by position, at every depth, so it also renames. It verifies rather than converts. The only type
changes are between whole numbers, between floating-point numbers, between decimals, between timestamps or from them
to dates, and from any plain value to text. Counts and types are checked before Spark runs anything. Nulls and ranges
are checked for each row, inside the projection that feeds the writer.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from jobloom.errors import OutputError
from jobloom.names import exact_column

# The column that holds a quarantined row's rejection reason.
ERROR_COLUMN = "_fault"

_ERROR_PREFIX = "output schema: "
_INTEGRAL_TYPES = [ByteType(), ShortType(), IntegerType(), LongType()]
_FLOAT_TYPES = (FloatType, DoubleType)
_TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)
_ALLOWED_CASTS = [
    (NullType, DataType),
    (IntegralType, IntegralType),
    (_FLOAT_TYPES, _FLOAT_TYPES),
    (DecimalType, DecimalType),
    (_TIMESTAMP_TYPES, (*_TIMESTAMP_TYPES, DateType)),
    (AtomicType, StringType),
]


class _Rule(NamedTuple):
    broken: Column
    fault: str


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Apply the schema's names and types to ``df``. An invalid row fails the action that evaluates it."""
    positional_df = _rename_by_position(df, schema)
    columns = []
    for source, target in zip(positional_df.schema, schema):
        value = _cast_column(source, target)
        for rule in reversed(list(_column_rules(source, target))):
            value = F.when(
                rule.broken, F.raise_error(_ERROR_PREFIX + rule.fault)
            ).otherwise(value)
        columns.append(value.alias(target.name, metadata=target.metadata))
    return positional_df.select(*columns)


@contextmanager
def refusing_broken_rows() -> Iterator[None]:
    """Re-raise row-level schema violations from a Spark action as ``OutputError``, consistent with type mismatches."""
    try:
        yield
    except SparkRuntimeException as error:
        message = (error.getMessageParameters() or {}).get("errorMessage", "")
        if message.startswith(_ERROR_PREFIX):
            raise OutputError(message) from error
        raise


def split_valid_invalid(
    df: DataFrame, schema: StructType
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows cast to the schema, and the invalid rows unchanged with their error in ``_fault``."""
    positional_df = _rename_by_position(df, schema)
    field_pairs = list(zip(positional_df.schema, schema))
    rules = [
        rule for source, target in field_pairs for rule in _column_rules(source, target)
    ]
    error_message = F.coalesce(
        *[F.when(rule.broken, rule.fault) for rule in rules], F.lit(None).cast("string")
    )
    columns = [
        _cast_column(source, target).alias(target.name, metadata=target.metadata)
        for source, target in field_pairs
    ]
    valid_df = positional_df.where(error_message.isNull()).select(*columns)
    invalid_df = (
        positional_df.where(error_message.isNotNull())
        .select("*", error_message)
        .toDF(*df.columns, ERROR_COLUMN)
    )
    return valid_df, invalid_df


def _rename_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Give columns positional names. The original names are irrelevant and may be duplicated after a join."""
    if len(df.columns) != len(schema):
        raise OutputError(
            f"{_ERROR_PREFIX}it declares {len(schema)} columns ({', '.join(schema.names)}), "
            f"but the result has {len(df.columns)} ({', '.join(df.columns)})"
        )
    return df.toDF(*[f"column{i}" for i in range(len(schema))])


def _cast_column(source: StructField, target: StructField) -> Column:
    """Cast to the target type. Spark casts structs by position and distinguishes null structs from structs of nulls."""
    return exact_column(source.name).cast(_as_nullable(target.dataType))


def _as_nullable(data_type: DataType) -> DataType:
    return (
        data_type.toNullable()
        if isinstance(data_type, (StructType, ArrayType, MapType))
        else data_type
    )


def _column_rules(source: StructField, target: StructField) -> Iterator[_Rule]:
    return _value_rules(
        exact_column(source.name),
        source.dataType,
        target.dataType,
        target.nullable,
        target.name,
    )


def _value_rules(
    value: Column, source: DataType, target: DataType, nullable: bool, path: str
) -> Iterator[_Rule]:
    """Yield the validation rules for a value. Raise ``OutputError`` if the types are incompatible."""
    if not nullable:
        yield _Rule(value.isNull(), f"{path} is null but declared not null")

    match source, target:
        case StructType(), StructType():
            if len(source) != len(target):
                raise OutputError(
                    f"{_ERROR_PREFIX}{path} declares {len(target)} fields, but has {len(source)}"
                )
            renamed = value.cast(
                StructType(
                    [StructField(f"f{i}", f.dataType) for i, f in enumerate(source)]
                )
            )
            for i, (src, dst) in enumerate(zip(source, target)):
                for rule in _value_rules(
                    renamed[f"f{i}"],
                    src.dataType,
                    dst.dataType,
                    dst.nullable,
                    f"{path}.{dst.name}",
                ):
                    yield _Rule(value.isNotNull() & rule.broken, rule.fault)
        case ArrayType(), ArrayType():
            yield from _element_rules(
                value,
                source.elementType,
                target.elementType,
                target.containsNull,
                f"{path}[]",
            )
        case MapType(), MapType():
            keys = F.map_keys(value)
            values = F.map_values(value)
            yield from _element_rules(
                keys, source.keyType, target.keyType, True, f"a key of {path}"
            )
            yield from _element_rules(
                values,
                source.valueType,
                target.valueType,
                target.valueContainsNull,
                f"{path}[]",
            )
        case _ if source != target:
            if not any(
                isinstance(source, src) and isinstance(target, dst)
                for src, dst in _ALLOWED_CASTS
            ):
                raise OutputError(
                    f"{_ERROR_PREFIX}{path} is declared {target.simpleString()}, "
                    f"which cannot take a value of type {source.simpleString()}"
                )
            if _may_overflow(source, target):
                overflows = value.isNotNull() & value.try_cast(target).isNull()
                yield _Rule(
                    overflows, f"{path} is out of range for {target.simpleString()}"
                )


def _element_rules(
    items: Column, source: DataType, target: DataType, nullable: bool, path: str
) -> Iterator[_Rule]:
    def build_rules(item: Column) -> list[_Rule]:
        return list(_value_rules(item, source, target, nullable, path))

    def any_item_violates(rule_index: int) -> Column:
        return F.exists(items, lambda item: build_rules(item)[rule_index].broken)

    for rule_index, rule in enumerate(build_rules(F.get(items, 0))):
        yield _Rule(any_item_violates(rule_index), rule.fault)


def _may_overflow(source: DataType, target: DataType) -> bool:
    if source in _INTEGRAL_TYPES and target in _INTEGRAL_TYPES:
        return _INTEGRAL_TYPES.index(target) < _INTEGRAL_TYPES.index(source)
    return isinstance(source, DecimalType) and isinstance(target, DecimalType)
