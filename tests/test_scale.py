"""Query plan properties that determine whether the jobs scale to large, skewed data."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sluiceway.folders import materialize
from sluiceway.operators import commands, graphs, masking, moderation, records
from sluiceway.operators.masking import Dictionary
from sluiceway.operators.ordered import build_balanced_ordering
from sluiceway.plans import inputs, lists, metrics
from sluiceway.plans import records as record_jobs
from sluiceway.session import temporary_settings
from sluiceway.sources.tables import read_table
from tests.rows import values

ROWS = 400_000
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
MANY_TASKS_SETTINGS = {**NO_COALESCE_SETTINGS, "spark.sql.shuffle.partitions": "64"}


def get_explain_output(df: DataFrame, capsys, mode: str = "formatted") -> str:
    df.explain(mode)
    return capsys.readouterr().out


def largest_partition_fraction(df: DataFrame) -> float:
    counts = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count().collect()
    )
    return max(row["count"] for row in counts) / sum(row["count"] for row in counts)


@pytest.fixture
def one_pair(spark) -> tuple[DataFrame, DataFrame]:
    """Messages and block commands for one user pair, with IDs Spark cannot constant-fold."""
    messages = spark.range(ROWS, numPartitions=8).selectExpr(
        "0 AS partition_no",
        "id AS log_offset",
        "timestamp_seconds(id) AS appended_at",
        "concat('ann', least(id, 0)) AS sender",
        "concat('bo', least(id, 0)) AS recipient",
    )
    actions = messages.filter("log_offset % 10 = 0").selectExpr(
        "*",
        "recipient AS record_key",
        "sender AS blocked_id",
        "if(log_offset % 20 = 0, 'unblock', 'block') AS action",
        "0L AS sent_at",
    )
    return messages, commands.block_commands(actions)


def test_moderation_distributes_hot_user_pair_across_tasks(spark, one_pair):
    with temporary_settings(spark, NO_COALESCE_SETTINGS):
        dropped = moderation.with_dropped(*one_pair).filter("dropped")
        assert largest_partition_fraction(dropped) < 0.2
        counts = dropped.selectExpr(
            "count(*)", "count_if(log_offset % 20 >= 10)"
        ).first()
    assert tuple(counts) == (ROWS // 2, ROWS // 2)


def test_moderation_distributes_same_timestamp_burst_across_tasks(spark, one_pair):
    messages, blocks = one_pair
    burst = messages.selectExpr(
        "* EXCEPT (appended_at)", "timestamp_seconds(615) AS appended_at"
    )
    with temporary_settings(spark, NO_COALESCE_SETTINGS):
        dropped = moderation.with_dropped(burst, blocks).filter("dropped")
        assert largest_partition_fraction(dropped) < 0.3
        assert dropped.count() == ROWS


def test_batch_numbering_distributes_large_topic_partition_across_tasks(spark):
    log = spark.range(ROWS).selectExpr(
        "'t' AS topic", "0 AS partition_no", "id * 50 AS log_offset"
    )
    with temporary_settings(spark, NO_COALESCE_SETTINGS):
        numbered = records.batch_by_count(log, 10).filter(
            "batch_no = log_offset div 500 + 1"
        )
        assert largest_partition_fraction(numbered) < 0.25
        assert numbered.count() == ROWS


@pytest.mark.parametrize(
    "position",
    [
        "timestamp_micros(1741000000000000 + id * 25)",
        "timestamp_seconds(0)",
        "10000000000000 + id",
        "id * 20000000000000",
    ],
    ids=["ten seconds", "one instant", "high positions", "sparse positions"],
)
def test_offset_assignment_is_balanced_for_any_sort_key_distribution(spark, position):
    df = spark.range(ROWS).selectExpr(
        "'t' AS topic",
        "binary(string(least(id, 0))) AS record_key",
        f"{position} AS at",
        "id",
    )
    with temporary_settings(spark, MANY_TASKS_SETTINGS):
        assigned = records.place(df, {"t": 3}, ["at", "id"]).filter("log_offset = id")
        assert largest_partition_fraction(assigned) < 0.1
        assert assigned.count() == ROWS
        spans = df.selectExpr(
            build_balanced_ordering(df, ["topic"], ["at", "id"]).span
        ).distinct()
        assert 64 < spans.count() < 600


@pytest.mark.parametrize("members", [1, ROWS])
def test_command_burst_on_one_list_is_distributed_across_tasks(spark, members):
    actions = spark.range(ROWS).selectExpr(
        *(
            "0 AS partition_no",
            "id AS log_offset",
            "timestamp_micros(id * 100) AS appended_at",
        ),
        *(
            "string(least(id, 0)) AS record_key",
            f"string(id % {members}) AS blocked_id",
        ),
        *("'' AS word", "'block' AS action", "0L AS sent_at"),
    )
    with temporary_settings(spark, MANY_TASKS_SETTINGS):
        blocks = commands.block_commands(actions)
        assert (
            largest_partition_fraction(
                commands.with_delta(blocks, "blocked_id").filter("delta >= 0")
            )
            < 0.1
        )
        sizes = commands.compute_list_sizes(blocks, commands.word_commands(actions))
        correct_sizes = sizes.filter(f"list_size = least(log_offset + 1, {members})")
        assert largest_partition_fraction(correct_sizes) < 0.1
        assert correct_sizes.count() == ROWS


def test_lookup_too_large_to_broadcast_uses_skew_join(spark, one_pair, capsys):
    messages, blocks = one_pair
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with temporary_settings(spark, skew_join_settings):
        blocked = moderation.select_blocked(
            messages, moderation.get_blocked_pairs(blocks)
        )
        assert blocked.toArrow().num_rows == ROWS
        assert "skew=true" in get_explain_output(blocked, capsys)


def test_top_n_per_key_applies_limit_before_shuffle(spark, sample_dir, capsys):
    plan = get_explain_output(
        record_jobs.topic_head(spark, sample_dir), capsys, "simple"
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_masking_with_small_dictionary_avoids_shuffle(spark, sample_dir, capsys):
    dictionary = Dictionary(inputs.read_words(spark, sample_dir))
    masked = dictionary.mask(inputs.read_messages(spark, sample_dir))
    plan = get_explain_output(masked, capsys, "simple")
    assert "Exchange" not in plan
    assert plan.count("crc32") == 1


def test_joined_dictionary_matches_inline_and_scans_content_twice(
    spark, sample_dir, monkeypatch, capsys
):
    plans = []

    def capture_plan(df, label):
        plans.append(get_explain_output(df, capsys))
        return materialize(df, label)

    monkeypatch.setattr(masking, "materialize", capture_plan)
    variants = expr(
        "explode(transform(sequence(0, 39), n -> word_key || repeat('x', n)))"
    )
    words = inputs.read_words(spark, sample_dir).withColumn("word_key", variants)
    messages = inputs.read_messages(spark, sample_dir)
    blocks = inputs.read_blocks(spark, sample_dir)
    joined = Dictionary(words)
    inline = Dictionary(words, inline_commands=50_000)
    assert inline.is_inline and not joined.is_inline
    verdicts = moderation.moderate(messages, blocks, joined)
    plans.append(get_explain_output(verdicts, capsys))
    assert len(re.findall("ReadSchema.*content", "".join(plans))) == 2
    assert values(verdicts) == values(moderation.moderate(messages, blocks, inline))


def test_moderation_avoids_python_udfs_cross_joins_and_single_partition(
    spark, sample_dir, capsys
):
    plan = get_explain_output(inputs.read_verdicts(spark, sample_dir), capsys)
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_content_is_masked_once_and_not_shuffled_for_reports(spark, sample_dir, capsys):
    verdicts = moderation.moderate(
        inputs.read_messages(spark, sample_dir),
        inputs.read_blocks(spark, sample_dir),
        Dictionary(inputs.read_words(spark, sample_dir)),
    )
    assert get_explain_output(verdicts.filter("hits > 0"), capsys).count("crc32") == 1
    shuffles = re.findall(
        r"Exchange\nInput.*", get_explain_output(verdicts.select("outcome"), capsys)
    )
    assert shuffles and not re.search("content|masked", "".join(shuffles))


def test_filters_and_projections_are_pushed_down(spark, sample_dir, capsys):
    replay_plan = get_explain_output(
        record_jobs.partition_replay(spark, sample_dir, start_offset=7), capsys
    )
    for predicate in (
        "EqualTo(topic,messages)",
        "EqualTo(partition_no,0)",
        "OrEqual(log_offset,7)",
    ):
        assert replay_plan.count(predicate) == 2
    assert "record_value" not in get_explain_output(
        record_jobs.count_batches(spark, sample_dir), capsys
    )
    assert "content" not in get_explain_output(
        lists.blocked_counts(spark, sample_dir), capsys
    )
    status_plan = get_explain_output(
        metrics.task_status_counts(spark, sample_dir), capsys
    )
    assert "EqualTo(attribute,status)" in status_plan


def test_read_table_skips_repartition_with_enough_files(
    spark, sample_dir, tmp_path, capsys
):
    single_file_df = read_table(
        spark, sample_dir, "chat_messages", spread_by="log_offset"
    )
    assert "Exchange" in get_explain_output(single_file_df, capsys)
    single_file_df.write.parquet(str(tmp_path / "chat_messages.parquet"))
    multi_file_df = read_table(
        spark, str(tmp_path), "chat_messages", spread_by="log_offset"
    )
    assert "Exchange" not in get_explain_output(multi_file_df, capsys)


def test_page_rank_shuffles_scores_but_not_its_edges(spark, monkeypatch, capsys):
    plans = []

    def capture_plan(df, label):
        df.toArrow()
        plans.append(get_explain_output(df, capsys, "simple"))
        return materialize(df, label)

    monkeypatch.setattr(graphs, "materialize", capture_plan)
    nodes = spark.range(50).toDF("node")
    ring_edges = nodes.selectExpr("node AS source", "(node + 1) % 50 AS target")
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        graphs.page_rank(nodes, ring_edges, iterations=2, damping=0.85)
    join_to_edge_scan = re.search(
        r"SortMergeJoin.*?InMemoryTableScan", plans[-1], re.DOTALL
    )
    assert "Exchange" not in join_to_edge_scan.group()


def test_page_rank_never_broadcasts_its_scores(spark, monkeypatch, capsys):
    plans = []

    def capture_plan(df, label):
        df.toArrow()
        plans.append(get_explain_output(df, capsys, "simple"))
        return materialize(df, label)

    monkeypatch.setattr(graphs, "materialize", capture_plan)
    nodes = spark.range(50).toDF("node")
    ring_edges = nodes.selectExpr("node AS source", "(node + 1) % 50 AS target")
    scores = graphs.page_rank(nodes, ring_edges, iterations=2, damping=0.85)
    assert [row.score for row in scores.collect()] == pytest.approx([1 / 50] * 50)
    assert not re.search(r"Broadcast\w+Join.*LeftOuter", plans[-1])
    assert "Broadcast" not in get_explain_output(scores, capsys, "simple")


def test_long_path_graph_is_one_connected_component(spark):
    nodes = spark.range(2_000).toDF("node")
    path_edges = nodes.filter("node > 0").selectExpr("node - 1 AS a", "node AS b")
    components = graphs.connected_components(nodes, path_edges)
    assert components.select("component", "size").distinct().collect() == [(0, 2_000)]
