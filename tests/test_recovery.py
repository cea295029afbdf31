"""Test that jobs return correct results when all executor state is lost between steps."""

import pytest

from sluiceway.folders import materialize
from sluiceway.operators import graphs
from sluiceway.plans import audience, audience_sql, moderation, moderation_sql
from tests.comparing import assert_matches_sql


def simulate_executor_loss(spark) -> None:
    """Drop every shuffle output and cached block to simulate losing all executors."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs().keySet()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (audience.chat_circles, audience_sql.CHAT_CIRCLES),
        (audience.sender_reputation, audience_sql.SENDER_REPUTATION),
    ],
    ids=["circles", "reputation"],
)
def test_graph_jobs_recover_from_executor_loss_after_each_iteration(
    spark, odd_dir, monkeypatch, job, sql
):
    def materialize_with_executor_loss(df, label):
        materialized_df = materialize(df, label)
        simulate_executor_loss(spark)
        return materialized_df

    monkeypatch.setattr(graphs, "materialize", materialize_with_executor_loss)
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


def test_as_of_join_recomputes_same_rows_after_executor_loss(spark, odd_dir):
    allowed_df = moderation.drop_blocked_asof(spark, odd_dir)
    allowed_df.toArrow()
    simulate_executor_loss(spark)
    assert_matches_sql(allowed_df, odd_dir, moderation_sql.DROP_BLOCKED_ASOF)
