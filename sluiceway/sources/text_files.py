"""Text file I/O: read manually entered lines and saved tool output, and write readable exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sluiceway.operators.ordered import Ordering, running_count, with_window_aggregates

_PARENT_FOLDER = (
    "url_decode(replace(split_part(_metadata.file_path, '/', -2), '+', '%2B'))"
)
_REPORT_NAME = r"r'\A(describe|plan)-(\d{1,18})\.txt\z'"


def read_line_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of the files ``<folder>/<topic>/*`` into the ``console_lines`` schema.

    ``file_id`` is a hash of the additional column ``file_path``. Large files are read in parallel
    and their lines are numbered across input splits.
    """
    lines = spark.read.text(f"{folder}/*/*", lineSep="\n").selectExpr(
        "_metadata.file_path AS file_path",
        f"{_PARENT_FOLDER} AS topic",
        "value AS line",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS position",
    )
    by_file = Ordering(["file_path"], ["split_start", "position"], "split_start")
    return with_window_aggregates(lines, by_file, line_no=running_count()).selectExpr(
        "xxhash64(file_path) AS file_id", "line_no", "topic", "line", "file_path"
    )


def read_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/<cluster>/<kind>-<report_id>.txt`` files into the ``admin_reports`` schema.

    ``captured_at`` is the file's modification time. Any other file name raises an error.
    """
    file_name_expr = f"""if(_metadata.file_name RLIKE {_REPORT_NAME}, _metadata.file_name,
        raise_error(concat('not named like a report: ', _metadata.file_path)))"""
    return spark.read.text(f"{folder}/*/*", wholetext=True).selectExpr(
        f"bigint(regexp_extract({file_name_expr}, {_REPORT_NAME}, 2)) AS report_id",
        f"{_PARENT_FOLDER} AS cluster_name",
        "_metadata.file_modification_time AS captured_at",
        f"regexp_extract({file_name_expr}, {_REPORT_NAME}, 1) AS kind",
        "value AS body",
    )


def write_text(
    df: DataFrame,
    path: str,
    text_col: str,
    partition_cols: Sequence[str],
    sort_cols: Sequence[str],
) -> None:
    """Write ``text_col`` to new UTF-8 text files, partitioned by ``partition_cols``.

    The sort uses range partitioning, so a large output partition is written by many tasks, and
    reading its files in name order yields rows ordered by ``sort_cols``.
    """
    sorted_df = df.orderBy(*partition_cols, *sort_cols).selectExpr(
        *partition_cols, text_col
    )
    sorted_df.write.partitionBy(*partition_cols).text(path)
