"""Dependency graph of a catalogue's jobs, derived from the datasets they read and write.

Readers are never joined pairwise with writers, which would be quadratic for a heavily used dataset. Instead, nodes are
datasets, and each job contributes one edge from each of its inputs to its output.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.catalogue.documents import extract_job_datasets
from jobloom.catalogue.walk import LevelTraversal
from jobloom.operators.joins import Lookup, join_using
from jobloom.storage import materialize

JOB_KEY_COLUMNS = ["spec_file", "job_index"]

# Each search pass shuffles all previously visited rows, so batch several hops into one pass.
HOPS_PER_PASS = 4


class JobGraph:
    """Job dependency graph. Documents are parsed once and reused across queries."""

    def __init__(self, catalogue: DataFrame):
        self._jobs = materialize(extract_job_datasets(catalogue), "jobs")
        self._reads = self._jobs.select(
            *JOB_KEY_COLUMNS, F.explode("reads").alias("dataset")
        )
        self._writes = self._jobs.select(
            *JOB_KEY_COLUMNS, F.col("writes").alias("dataset")
        ).dropna(subset="dataset")
        # ``leads_to`` is null if the reading job has no output.
        self._edges = self._jobs.select(
            F.explode("reads").alias("dataset"), F.col("writes").alias("leads_to")
        )

    def lineage(self) -> DataFrame:
        """Return one row per job, ``dataset`` and ``role`` (reads or writes), with the dataset's ``writers`` count."""
        writer_counts_df = self._writes.groupBy("dataset").agg(
            F.count("*").alias("writers")
        )
        lineage_df = join_using(self._links(), writer_counts_df, ["dataset"], "left")
        return lineage_df.select(
            *JOB_KEY_COLUMNS,
            "role",
            "dataset",
            F.zeroifnull("writers").alias("writers")
        )

    def dataset_usage(self) -> DataFrame:
        """Return each ``dataset`` with its ``readers`` and ``writers`` counts and a derived ``status``.

        The status is ``source`` with no writers, ``contested`` with several, and otherwise ``unread`` or ``in_use``.
        """
        status = (
            F.when(F.col("writers") == 0, "source")
            .when(F.col("writers") > 1, "contested")
            .when(F.col("readers") == 0, "unread")
            .otherwise("in_use")
        )
        reader_count, writer_count = (
            F.count_if(F.col("role") == role) for role in ("reads", "writes")
        )
        usage_df = (
            self._links()
            .groupBy("dataset")
            .agg(reader_count.alias("readers"), writer_count.alias("writers"))
        )
        return usage_df.withColumn("status", status)

    def run_order(self) -> DataFrame:
        """Return each job's topological level as ``wave``: 0 with no upstream jobs, else their maximum wave plus one.

        The wave is null for a job in a cycle or downstream of one.
        """

        def filter_edges_with_predecessor(edges_df: DataFrame) -> DataFrame:
            return join_using(
                edges_df,
                edges_df.select(F.col("leads_to").alias("dataset")),
                ["dataset"],
                "semi",
            )

        # Level k holds the edges whose dataset is produced by a chain of k jobs, so it is a subset of the previous
        # level. If a level stops shrinking, its edges have arbitrarily long upstream chains, which implies a cycle.
        traversal = LevelTraversal(
            join_using(self._edges, self._writes, ["dataset"], "semi"),
            filter_edges_with_predecessor,
        )
        traversal.advance()
        while traversal.sizes[-1] not in (0, *traversal.sizes[:-1]):
            traversal.advance()

        depths_df = (
            traversal.rows().groupBy("dataset").agg(F.max("level").alias("depth"))
        )
        inputs_df = self._jobs.select(
            *JOB_KEY_COLUMNS, F.explode_outer("reads").alias("dataset")
        )
        max_depth = F.zeroifnull(F.max("depth"))
        wave = F.when(max_depth < len(traversal.sizes), max_depth)
        return (
            join_using(inputs_df, depths_df, ["dataset"], "left")
            .groupBy(*JOB_KEY_COLUMNS)
            .agg(wave.alias("wave"))
        )

    def source_impact(self) -> DataFrame:
        """Return every job downstream of each ``source`` (a dataset with no writers), with the minimum ``hops`` to it."""
        edge_lookup = Lookup(materialize(self._edges.dropna(), "edges"), ["dataset"])

        def expand_frontier(frontier_df: DataFrame) -> DataFrame:
            # Each level is both written and joined again. Explicitly adding the null filter that the join would infer
            # makes both plans identical, so Spark computes the level only once.
            successors_df = edge_lookup.join(frontier_df).select(
                "source", F.col("leads_to").alias("dataset")
            )
            return successors_df.where(F.isnotnull("dataset")).distinct()

        # Multi-source breadth-first search. Level k holds the datasets that are first read at k hops.
        sources_df = self.dataset_usage().where(F.col("writers") == 0)
        traversal = LevelTraversal(
            sources_df.select(F.col("dataset").alias("source"), "dataset"),
            expand_frontier,
            once_only=True,
        )
        while 0 not in traversal.sizes:
            traversal.advance(HOPS_PER_PASS)

        impacted_jobs_df = join_using(traversal.rows(), self._reads, ["dataset"])
        return impacted_jobs_df.groupBy("source", *JOB_KEY_COLUMNS).agg(
            F.min("level").alias("hops")
        )

    def _links(self) -> DataFrame:
        return self._reads.withColumn("role", F.lit("reads")).union(
            self._writes.withColumn("role", F.lit("writes"))
        )
