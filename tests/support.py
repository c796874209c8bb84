"""Helpers shared by the tests."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from jobloom import settings

# Treat keys with just a few dozen rows as hot keys and disable size-based broadcast joins.
LARGE_INPUT_CONF = {
    settings.SMALL_INPUT_BYTES: "-1",
    settings.SLICE_ROWS: "16",
    settings.WINDOW_KEY_ROWS: "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def create_spark_session(temp_dir: Path) -> SparkSession:
    """Create a local session in a time zone with DST and a large UTC offset to expose time zone dependencies."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.buffer.pageSize", "2m")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "5")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def get_data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(f"set TEST_DATA_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@contextmanager
def configured(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    rows = list(rows)
    return pa.table(
        [
            pa.array([row[i] for row in rows], field.type)
            for i, field in enumerate(arrow_schema)
        ],
        schema=arrow_schema,
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_parquet_input(table_dir: Path, rows: Iterable[tuple], schema: str) -> dict:
    """Add a Parquet file to a directory without Spark and return an input spec aliased to the directory name."""
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(rows, schema),
        table_dir / f"given-{len(list(table_dir.iterdir()))}.parquet",
    )
    return {
        "alias": table_dir.name,
        "format": "parquet",
        "path": str(table_dir),
        "schema": schema,
    }


def read_files(directory: Path) -> dict[str, bytes]:
    return {
        str(file.relative_to(directory)): file.read_bytes()
        for file in directory.rglob("*")
        if file.is_file()
    }


def get_largest_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, with AQE partition coalescing disabled."""
    with configured(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_sizes = Counter(
            row[-1] for row in df.select("*", F.spark_partition_id()).collect()
        )
    return max(partition_sizes.values()) / partition_sizes.total()


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the rows of a Parquet table without Spark."""
    table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns) or None
    )
    return [plain(row) for row in table.to_pylist()]


def plain(value):
    """Recursively convert rows, structs and lists to tuples, and NaN to a string so that NaNs compare equal."""
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(plain, value))
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def collect_rows(df: DataFrame) -> list[tuple]:
    return [plain(row) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows and their duplicate counts match, ignoring order and small floating-point differences."""
    actual_counts = Counter(
        collect_rows(actual) if isinstance(actual, DataFrame) else map(plain, actual)
    )
    expected_counts = Counter(map(plain, expected))
    unexpected, missing = (
        sorted(diff.elements(), key=_row_sort_key)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(unexpected) == len(
        missing
    ), f"unexpected: {unexpected[:5]}; missing: {missing[:5]}"
    for first, second in zip(unexpected, missing):
        assert len(first) == len(second) and all(
            map(_close, first, second)
        ), f"got {first}, expected {second}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match DuckDB's result for ``sql`` on the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for file in Path(data_dir).glob("*.parquet"):
            conn.execute(
                f"create view {file.stem} as select * from read_parquet('{file}')"
            )
        expected = conn.sql(sql).to_arrow_table()
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in expected_schema
    ]
    assert_same_rows(df, zip(*[column.to_pylist() for column in expected.columns]))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def list_shuffle_files(spark: SparkSession) -> list[Path]:
    """List only the shuffle files that belong to this session."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return [
        file for local_dir in local_dirs for file in Path(local_dir).rglob("shuffle_*")
    ]


def _row_sort_key(row: tuple) -> tuple:
    floats = [value for value in row if isinstance(value, float)]
    return repr([0.0 if isinstance(value, float) else value for value in row]), floats


def _close(first, second) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-9)
    return first == second
