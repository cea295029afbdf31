"""Spark session creation and configuration."""

import math
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_LEAST_ROWS_PER_PARTITION = 25_000
_SETTINGS_LOCK = threading.RLock()


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session. On a cluster, ``spark-submit`` supplies the settings."""
    defaults = {
        SHUFFLE_PARTITIONS: str(cores),
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Reuse generated code across micro-batches and stream restarts.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        # Local disks have their own checksums, and can rename without spawning a shell per file.
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing"
            ".FileSystemBasedCheckpointFileManager"
        ),
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("sluiceway")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    with _SETTINGS_LOCK:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def estimate_shuffle_partitions(df: DataFrame) -> int:
    """Estimate a shuffle partition count for ``df``, capped at the session setting.

    Triggers a row count. Intended for shuffles that adaptive query execution cannot coalesce.
    """
    max_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    return min(
        max(math.ceil(df.count() / _LEAST_ROWS_PER_PARTITION), 2), max_partitions
    )
