"""A persistent table with one row per key, updated by batch upserts.

Every merge writes a new Parquet folder, then a small commit file listing the active folders. Nothing is modified in
place, so readers see the previous snapshot until a merge commits, even if it never does. Rows are deduplicated by
sort order rather than arrival order, so late or replayed batches are safe.

Large tables are bucketed by key, so only the batches are shuffled. A table supports one writer at a time. The writer
deletes folders it created once they are two commits out of date, so a running read can survive one merge.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobloom import settings
from jobloom.errors import JobError, OutputError
from jobloom.names import numbered_names, quoted, null_safe_equal, unique_column_name
from jobloom.operators.dedupe import keep_top_n
from jobloom.sizing import estimated_bytes, fits_broadcast, is_small
from jobloom.storage import Location, read_folders

KEYED_FORMAT = "keyed"

# Batches stay pending until they reach this fraction of a large table's base, so a small batch needs only a small write.
PENDING_FRACTION = 0.2
MAX_PENDING_FOLDERS = 30

_ROWS_PREFIX = "rows-"
_created_in_this_run: set[str] = set()


@dataclass(frozen=True)
class _Commit:
    """A table snapshot: the deduplicated rows of the ``base`` folder (in ``buckets``) and the ``pending`` folders."""

    number: int
    keys: list[str]
    order: list[str]
    schema: dict
    base: str
    pending: list[str]
    buckets: int | None = None


class KeyedTable:
    """A table that keeps the first row by ``order`` for each value of ``keys``, across all merged batches.

    ``order`` has entries such as ``timestamp desc``. If it breaks all ties between distinct rows, the table's contents
    do not depend on how the rows were batched.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str]
    ):
        self._spark = spark
        self._folder = Location(spark, path)
        self._keys = list(keys)
        self._order = list(order)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> KeyedTable:
        """Open an existing table with the keys and order it was created with."""
        commit = cls(spark, path, [], [])._required_commit()
        return cls(spark, path, commit.keys, commit.order)

    def read(self) -> DataFrame:
        """Read the table as of its latest commit."""
        commit = self._required_commit()
        return (
            self._overlay(commit)
            if commit.pending
            else self._rows(commit, [commit.base])
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch, keeping the first row per key by ``order``. The first merge creates the table."""
        commit = self._newest_commit()
        if commit is None:
            empty_commit = _Commit(
                0, self._keys, self._order, batch_df.schema.jsonValue(), "", []
            )
            self._commit(
                self._rewritten(
                    empty_commit, self._winners(batch_df), is_small(batch_df)
                )
            )
            return

        existing_df = self._rows(commit, [commit.base, *commit.pending])
        self._check_fits(commit, existing_df, batch_df)
        if is_small(existing_df):
            new_commit = self._rewritten(
                commit,
                self._winners(existing_df.unionByName(batch_df)),
                is_small(batch_df),
            )
        else:
            new_commit = self._compacted(
                replace(commit, pending=self._pending_with(commit, batch_df))
            )
        self._commit(new_commit)
        self._remove_own_folders(keep=[commit, new_commit])

    def superseded_folders(self) -> list[str]:
        """List folders left by old snapshots and failed merges. They are safe to delete while no read or merge runs."""
        commit = self._required_commit()
        active_names = {commit.base, *commit.pending}
        folders = [
            folder
            for folder in self._folder.children()
            if folder.name.startswith(_ROWS_PREFIX)
        ]
        return [str(folder) for folder in folders if folder.name not in active_names]

    def _pending_with(self, commit: _Commit, batch_df: DataFrame) -> list[str]:
        """Write the batch and return the updated pending folders, compacting them into one if there are too many."""
        if len(commit.pending) < MAX_PENDING_FOLDERS:
            return [*commit.pending, self._store(self._winners(batch_df))]
        return [
            self._store(
                self._winners(self._rows(commit, commit.pending).unionByName(batch_df))
            )
        ]

    def _compacted(self, state: _Commit) -> _Commit:
        """Compact pending folders into the base at ``PENDING_FRACTION``. They are on disk, so their size is known."""
        base_df = self._rows(state, [state.base])
        changes_df = self._rows(state, state.pending)
        if estimated_bytes(changes_df) < PENDING_FRACTION * estimated_bytes(base_df):
            return state
        return self._rewritten(state, self._overlay(state), small=False)

    def _rewritten(self, state: _Commit, rows: DataFrame, small: bool) -> _Commit:
        """Write ``rows`` as the entire table and return the new snapshot. Bucketing requires plain column keys."""
        can_bucket = not small and set(self._keys) <= set(rows.columns)
        buckets = (
            state.buckets or settings.shuffle_partitions(self._spark)
            if can_bucket
            else None
        )
        return replace(
            state, base=self._store(rows, buckets), pending=[], buckets=buckets
        )

    def _winners(self, rows: DataFrame) -> DataFrame:
        return keep_top_n(rows, self._keys, self._order)

    def _overlay(self, state: _Commit) -> DataFrame:
        """Apply pending changes to the base by bucket, else by broadcasting their keys, else with a full shuffle."""
        base_df, changes_df = self._rows(state, [state.base]), self._rows(
            state, state.pending
        )
        if state.buckets:
            with self._passing_table() as table:
                bucket_clause = f"CLUSTERED BY ({', '.join(map(quoted, self._keys))}) INTO {state.buckets} BUCKETS"
                ddl = f"CREATE TABLE {table} ({base_df.schema.toDDL()}) USING parquet {bucket_clause} LOCATION :folder"
                self._spark.sql(ddl, {"folder": f"{self._folder}/{state.base}"})
                base_df = self._spark.table(table)
            return self._winners(
                base_df.unionByName(
                    self._winners(changes_df).repartition(state.buckets, *self._keys)
                )
            )
        changed_keys_df = changes_df.select(*self._keys).toDF(
            *numbered_names(unique_column_name("changed", base_df), self._keys)
        )
        if not fits_broadcast(changed_keys_df):
            return self._winners(base_df.unionByName(changes_df))
        join_condition = null_safe_equal(self._keys, changed_keys_df.columns)
        unmatched_df, matched_df = (
            base_df.join(F.broadcast(changed_keys_df), join_condition, how)
            for how in ("anti", "semi")
        )
        return unmatched_df.unionByName(
            self._winners(matched_df.unionByName(changes_df))
        )

    def _check_fits(
        self, commit: _Commit, existing_df: DataFrame, batch_df: DataFrame
    ) -> None:
        if (commit.keys, commit.order) != (self._keys, self._order):
            raise OutputError(
                f"{self._folder} was made with the keys {commit.keys} and the order {commit.order}"
            )
        if dict(existing_df.dtypes) != dict(batch_df.dtypes):
            raise OutputError(
                f"{self._folder} has the columns {existing_df.dtypes}, but the batch has {batch_df.dtypes}"
            )

    def _rows(self, commit: _Commit, folders: list[str]) -> DataFrame:
        paths = [f"{self._folder}/{name}" for name in folders]
        return read_folders(self._spark, paths, StructType.fromJson(commit.schema))

    def _store(self, rows: DataFrame, buckets: int | None = None) -> str:
        name = f"{_ROWS_PREFIX}{uuid.uuid4().hex}"
        if buckets:
            writer = rows.repartition(buckets, *self._keys).write.bucketBy(
                buckets, *self._keys
            )
            with self._passing_table() as table:
                writer.saveAsTable(table, "parquet", path=f"{self._folder}/{name}")
        else:
            rows.write.parquet(f"{self._folder}/{name}")
        _created_in_this_run.add(name)
        return name

    @contextmanager
    def _passing_table(self) -> Iterator[str]:
        """Yield a temporary table name, as bucketing needs the catalog. Dropping the external table keeps its files."""
        table = f"jobloom_keyed_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")

    def _commit(self, state: _Commit) -> None:
        commit = replace(state, number=state.number + 1)
        (self._folder / f"commits/{commit.number:012d}.json").create_text(
            json.dumps(asdict(commit))
        )

    def _remove_own_folders(self, keep: list[_Commit]) -> None:
        retained_names = {
            name for state in keep for name in (state.base, *state.pending)
        }
        for folder in self._folder.children():
            if folder.name in _created_in_this_run - retained_names:
                folder.remove()
                _created_in_this_run.remove(folder.name)

    def _newest_commit(self) -> _Commit | None:
        latest_file = (self._folder / "commits").last_match("*.json")
        return _Commit(**json.loads(latest_file.read_text())) if latest_file else None

    def _required_commit(self) -> _Commit:
        commit = self._newest_commit()
        if commit is None:
            raise JobError(f"{self._folder} holds no keyed table")
        return commit
