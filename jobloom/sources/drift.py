"""Field profiling for JSON Lines input, used to detect upstream schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.functions.json_values import json_object
from jobloom.functions.second_parse import with_parsed_json
from jobloom.functions.text import is_full_match
from jobloom.names import ColumnOrName, as_column
from jobloom.sizing import is_small
from jobloom.skew import figures
from jobloom.skew.ordered_groups import OrderedGroups
from jobloom.storage import materialize


def infer_json_fields(lines: DataFrame, line: ColumnOrName = "value") -> DataFrame:
    """Return ``field``, ``position``, ``kind`` and ``filled`` for each top-level field of lines that are JSON objects.

    ``position`` numbers the fields by name, ``kind`` is the narrowest type that fits all values, and ``filled`` is the
    non-null count. All lines are scanned in a single pass. Spark's reader would need one pass to infer the schema and
    another to count, and it ignores empty strings and empty objects.
    """
    parsed_df = with_parsed_json(
        lines.select(as_column(line).alias("line")),
        "record",
        F.col("line"),
        F.try_parse_json,
    )
    exploded_df = parsed_df.select(
        "line", F.explode(json_object("record")).alias("field", "item")
    )
    fields_df = (
        exploded_df.select("line", "field", F.schema_of_variant("item").alias("type"))
        .groupBy("field", _infer_value_type(F.col("type")).alias("kind"))
        .agg(F.count("*").alias("values"))
        .groupBy("field")
        .agg(
            _common_type(F.collect_set("kind")).alias("kind"),
            F.sum(
                F.when(F.col("kind").isNotNull(), F.col("values")).otherwise(0)
            ).alias("filled"),
        )
    )
    if not is_small(fields_df):
        fields_df = materialize(fields_df, "fields")
    numbered_df = (
        OrderedGroups.of(fields_df, [], "field")
        .with_figures({"position": figures.row_number()})
        .to_frame()
    )
    return numbered_df.select("field", F.col("position").cast("int"), "kind", "filled")


def _infer_value_type(variant_type: Column) -> Column:
    """Map a variant type to a type name, or to null for a JSON null.

    Variants store both ``7.0`` and large integers as decimals, so the raw text is used to tell them apart.
    """
    raw_value = F.try_element_at(
        F.from_json("line", "map<string,string>"), F.col("field")
    )
    is_large_integer = variant_type.rlike(
        r"\ADECIMAL\((19|[23][0-9]),0\)"
    ) & is_full_match(raw_value, "-?[0-9]+")
    return (
        F.when(variant_type == "STRING", "string")
        .when(variant_type == "BIGINT", "bigint")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type.startswith("OBJECT"), "struct")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(is_large_integer, "decimal")
        .when(variant_type != "VOID", "double")
    )


def _common_type(type_names: Column) -> Column:
    def contains_only(*allowed: str) -> Column:
        return (F.size(type_names) > 0) & F.forall(
            type_names, lambda type_name: type_name.isin(*allowed)
        )

    return (
        F.when(F.size(type_names) == 1, F.get(type_names, 0))
        .when(contains_only("bigint", "decimal"), "decimal")
        .when(contains_only("bigint", "decimal", "double"), "double")
        .otherwise("string")
    )
