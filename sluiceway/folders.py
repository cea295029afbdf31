"""Helpers for managing folders and writing tables on the cluster's shared file system."""

import json
import tempfile
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
COMPLETE_MARKER = "_SUCCESS"


class FileSystem:
    """A thin wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._written: set[str] = set()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._files.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match ``pattern``."""
        statuses = self._files.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def qualified(self, path: str) -> str:
        """Return ``path`` as a fully qualified absolute path, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def size(self, path: str) -> int:
        """Return the total size in bytes of the files under ``path``."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        """Create the folder ``path`` if it does not exist."""
        self._files.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder, creating the target's parent folders as needed."""
        self._files.mkdirs(self._path(target).getParent())
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot rename {source} to {target}")

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small file atomically. Raise ``FileExistsError`` if it already exists."""
        if self.exists(path):
            raise FileExistsError(path)
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._path(temp_path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def decided_once(self, path: str, compute_value: Callable[[], Any]) -> Any:
        """Return the JSON value at ``path``, first saving ``compute_value()`` if it is missing."""
        if not self.exists(path):
            self.write_text(path, json.dumps(compute_value()))
        return json.loads(self.read_text(path))

    def writer_once(self, rows: DataFrame, path: str) -> DataFrameWriter | None:
        """Return a writer for ``rows``, or None if a write to ``path`` has already completed."""
        if self.exists(f"{path}/{COMPLETE_MARKER}"):
            return None
        self._written.add(path)
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        return writer.mode("overwrite")

    def write_once(
        self,
        rows: DataFrame,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        """Write ``rows`` to the folder ``path``, unless an earlier write to it has completed."""
        writer = self.writer_once(rows, path)
        if writer:
            writer.save(path, file_format, partitionBy=list(partition_by) or None)

    def completed(self, pattern: str) -> list[str]:
        """Return the names of the folders that match ``pattern`` and have a success marker."""
        return [
            marker.split("/")[-2]
            for marker in self.glob(f"{pattern}/{COMPLETE_MARKER}")
        ]

    def discard_own(self, keep: Collection[str]) -> None:
        """Delete the folders written by this instance, except those in ``keep``."""
        for path in self._written.difference(keep):
            self._files.delete(self._path(path), True)
            self._written.remove(path)

    def discard_inside_own(self, paths: Iterable[str]) -> None:
        """Delete the ``paths`` whose parent folder was written by this instance."""
        for path in paths:
            if path.rpartition("/")[0] in self._written:
                self._files.delete(self._path(path), True)


def new_shared_folder(spark: SparkSession, label: str) -> str:
    """An unused path that every executor can reach, below ``spark.checkpoint.dir``.

    Only a local session may do without that setting; it gets a temporary folder.
    """
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="sluiceway-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/sluiceway/{label}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return ``output_dir``, defaulting to a new shared folder named after the job."""
    return output_dir or new_shared_folder(spark, job)


def write_table(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``rows`` as a Parquet table without overwriting existing data at ``path``.

    A rerun is a no-op if the table contains the same rows; any other content raises an error.
    """
    if not FileSystem(rows.sparkSession, path).exists(f"{path}/{COMPLETE_MARKER}"):
        rows.write.parquet(
            path, mode="errorifexists", partitionBy=list(partition_by) or None
        )
    elif _compute_checksum(
        _read_with_schema_of(rows, path, partition_by)
    ) != _compute_checksum(rows):
        raise FileExistsError(f"{path} already holds a table with other rows")


def save_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as a table and read it back to avoid recomputation."""
    write_table(rows, path, partition_by)
    return _read_with_schema_of(rows, path, partition_by)


def _read_with_schema_of(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    if not partition_by:
        return stored_df
    # Partition paths don't distinguish empty strings from null, and partition columns come last.
    return stored_df.fillna("", list(partition_by)).select(*rows.columns)


def _compute_checksum(rows: DataFrame) -> Row:
    return rows.selectExpr(
        "count(*)", "sum(xxhash64(to_json(struct(*))) * 1BD)"
    ).first()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` in the shared folder to compute them once and survive executor loss."""
    return save_table(rows, new_shared_folder(rows.sparkSession, label))
