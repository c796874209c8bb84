"""Validation and lineage jobs for the stored catalogue of job documents."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.catalogue.graph import JobGraph
from jobloom.catalogue.validation import CORE_STEPS, validate_documents
from jobloom.jobs.common import read_table


def validate_catalogue(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first validation error for each document. The catalogue allows only column, join and drop steps."""
    return validate_documents(_read_job_specs(spark, tables), CORE_STEPS)


def dataset_lineage(spark: SparkSession, tables: str) -> DataFrame:
    """Return each job's input and output datasets, with the number of jobs that write each dataset."""
    return JobGraph(_read_job_specs(spark, tables)).lineage()


def dataset_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Identify datasets that are external, have multiple writers, or are written but never read."""
    return JobGraph(_read_job_specs(spark, tables)).dataset_usage()


def job_waves(spark: SparkSession, tables: str) -> DataFrame:
    """Return each job's execution wave (topological level), or null if it is blocked by a circular dependency."""
    return JobGraph(_read_job_specs(spark, tables)).run_order()


def jobs_affected_by_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Return the downstream jobs to rerun when an external source changes, with their distance from that source."""
    return JobGraph(_read_job_specs(spark, tables)).source_impact()


def _read_job_specs(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "job_specs")
