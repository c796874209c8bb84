"""A connector for Arrow IPC datasets, used to exchange tables with tools outside Spark.

After ``spark.dataSource.register(ArrowDataset)``, a job can read or write ``"format": "arrow_dataset"`` with the
``dataset`` option set to a directory on any file system that PyArrow supports. Each task writes one file, and a write
is committed when its manifest is saved. Files from failed or duplicate task attempts do not appear in any manifest, so
they are never read.
"""

import json
import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ArrowDataset(DataSource):
    """The Arrow IPC data source to register on the Spark session."""

    @classmethod
    def name(cls) -> str:
        return "arrow_dataset"

    def schema(self) -> StructType:
        return StructType.fromJson(self._folder().required_listing()["schema"])

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(self._folder(), schema.names)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        return _Writer(self._folder(), schema.toNullable().jsonValue(), overwrite)

    def _folder(self) -> "_Folder":
        if "dataset" not in self.options:
            raise ValueError("the option `dataset` must name the dataset's folder")
        return _Folder(*fs.FileSystem.from_uri(self.options["dataset"]))


@dataclass
class _Folder:
    files: fs.FileSystem
    path: str

    def listing(self) -> dict | None:
        """Return the latest manifest (file list, schema and version number), or None if there is none."""
        file_infos = self.files.get_file_info(
            fs.FileSelector(f"{self.path}/listings", allow_not_found=True)
        )
        if not (
            paths := [info.path for info in file_infos if info.extension == "json"]
        ):
            return None
        with self.files.open_input_stream(max(paths)) as stream:
            return json.loads(stream.read())

    def required_listing(self) -> dict:
        if (manifest := self.listing()) is None:
            raise FileNotFoundError(f"{self.path} holds no Arrow dataset")
        return manifest

    def add_listing(self, manifest: dict) -> None:
        target_path = f"{self.path}/listings/{manifest['number']:012d}.json"
        self.files.create_dir(f"{self.path}/listings")
        with self.files.open_output_stream(
            temp_path := f"{target_path}.{uuid.uuid4().hex}.draft"
        ) as stream:
            stream.write(json.dumps(manifest).encode())
        self.files.move(temp_path, target_path)


@dataclass
class _Reader(DataSourceReader):
    folder: _Folder
    columns: list[str]

    def partitions(self) -> list[InputPartition]:
        return [
            InputPartition(file_name)
            for file_name in self.folder.required_listing()["files"]
        ]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        with self.folder.files.open_input_stream(
            f"{self.folder.path}/{partition.value}"
        ) as stream:
            for batch in pa.ipc.open_stream(stream):
                yield batch.select(self.columns)


@dataclass
class _CommitMessage(WriterCommitMessage):
    file: str | None


@dataclass
class _Writer(DataSourceArrowWriter):
    folder: _Folder
    schema: dict
    overwrite: bool

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _CommitMessage:
        if (first_batch := next(iterator, None)) is None:
            return _CommitMessage(None)
        file_name = f"part-{uuid.uuid4().hex}.arrows"
        self.folder.files.create_dir(self.folder.path)
        with (
            self.folder.files.open_output_stream(
                f"{self.folder.path}/{file_name}"
            ) as stream,
            pa.ipc.new_stream(
                stream,
                first_batch.schema,
                options=pa.ipc.IpcWriteOptions(compression="zstd"),
            ) as writer,
        ):
            for batch in chain([first_batch], iterator):
                writer.write_batch(batch)
        return _CommitMessage(file_name)

    def commit(self, messages: list[_CommitMessage]) -> None:
        prev_manifest = self.folder.listing() or {
            "number": 0,
            "schema": self.schema,
            "files": [],
        }
        if not self.overwrite and prev_manifest["schema"] != self.schema:
            raise ValueError(
                f"the rows to append do not have the columns of {self.folder.path}"
            )
        files = [
            *([] if self.overwrite else prev_manifest["files"]),
            *(message.file for message in messages if message.file),
        ]
        self.folder.add_listing(
            {
                "number": prev_manifest["number"] + 1,
                "schema": self.schema,
                "files": files,
            }
        )
