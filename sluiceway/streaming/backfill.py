"""Backfill a streaming job from an archive by running the job once per chunk."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sluiceway.folders import resolve_output_folder
from sluiceway.sources.replay import (
    Replay,
    chunk_index_expr,
    compute_chunk_boundaries,
    rows_per_chunk,
)
from sluiceway.streaming.job import Locations, StreamingJob

BY_APPEND_TIME = "unix_micros(appended_at)"
BY_OFFSET = "log_offset"


class Backfill:
    """A backfill stored under ``output_dir``, or under a new shared folder named ``label``.

    The job stops after each chunk and resumes from its checkpoint. An interrupted backfill can
    therefore be rerun on the same folders, and rerunning a completed one processes only the rows
    added to the archive since.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None,
        label: str,
        state_dir: str | None = None,
        progress_dir: str | None = None,
    ):
        self.folder = resolve_output_folder(spark, output_dir, label)
        defaults = Locations.under(self.folder)
        self.locations = Locations(
            defaults.output,
            state_dir or defaults.state,
            progress_dir or defaults.progress,
        )

    def run(
        self,
        job: StreamingJob,
        df: DataFrame,
        position: str = BY_APPEND_TIME,
        newest_first: bool = False,
    ) -> None:
        """Replay ``df`` through ``job`` in ``position`` order.

        A job that accepts out-of-order input can use ``newest_first``, which brings the most
        recently used keys up to date after the first chunk.
        """
        boundaries = self.cuts_for(job, df, position)
        self.feed(job, [self.replay(df, position, boundaries)], newest_first)

    @staticmethod
    def cuts_for(job: StreamingJob, df: DataFrame, position: str) -> list[int]:
        """Compute chunk boundaries that limit the rows each partition of ``job`` gets per chunk."""
        return compute_chunk_boundaries(
            df, position, rows_per_chunk(job.spark, job.batch_partitions())
        )

    def replay(
        self,
        df: DataFrame,
        position: str,
        boundaries: Sequence[int] | None = None,
        name: str = "input",
    ) -> Replay:
        """Create a replay of ``df`` chunked by ``position``, evenly or at ``boundaries``."""
        if boundaries is None:
            boundaries = compute_chunk_boundaries(df, position)
        return Replay(
            df, f"{self.folder}/{name}", chunk_index_expr(position, boundaries)
        )

    @staticmethod
    def feed(
        job: StreamingJob, replays: Sequence[Replay], newest_first: bool = False
    ) -> None:
        """Release the chunks of all ``replays`` in lockstep, running ``job`` after each."""
        streams = [replay.stream for replay in replays]
        chunk_indexes = {index for replay in replays for index in replay.held()}
        pending = sorted(chunk_indexes, reverse=newest_first)
        for chunk_index in pending:
            for replay in replays:
                replay.release(chunk_index)
            if chunk_index != pending[-1]:
                job.catch_up(*streams)
        job.catch_up(*streams)
