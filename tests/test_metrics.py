import pytest

from sluiceway.operators import connector_tasks, metric_rules, metric_series
from sluiceway.plans import metrics, metrics_sql
from sluiceway.sources.tables import read_table
from tests.comparing import assert_matches_sql
from tests.rows import at, make_df, values, write_archive


def sample(
    properties="type=T", attribute="Count", value="1", second=0.0, domain="mq.a"
) -> dict:
    return {
        "instance": "one",
        "rule_set": "set",
        "ts": at(second),
        "domain": domain,
        "properties": properties,
        "attribute": attribute,
        "value": value,
    }


def make_rule_rows(*rules: dict) -> list[dict]:
    return [
        {"rule_id": n, "rule_set": "set", "kind": "rename", **rule}
        for n, rule in enumerate(rules)
    ]


def test_first_matching_rule_sets_name_labels_and_scale(spark):
    labels = [
        {"name": "Quantile", "value": "0.$2"},
        {"name": "client-id", "value": "$1"},
    ]
    rules = make_rule_rows(
        {"pattern": "state", "metric_name": "dropped_for_want_of_a_number"},
        {
            "pattern": r"id=(\w+)><>(\d+)thPercentile",
            "metric_name": "Wait-$1.seconds",
            "labels": labels,
            "value_factor": 0.001,
        },
        {"pattern": "", "metric_name": "fallback", "fixed_value": 1.0},
    )
    samples = [
        sample("id=C1", "99thPercentile", "5000"),
        sample(attribute="state", value="up"),
        sample(value="text"),
        sample(attribute="silent", value=None),
    ]
    metrics_df = metric_rules.name_metrics(
        make_df(spark, "metric_samples", samples * 2),
        make_df(spark, "metric_rules", rules),
    )
    assert values(metrics_df, "metric", "labels", "metric_value") == [
        ("fallback", "", 1.0),
        ("wait_c1_seconds", "Quantile=0.99,client_id=C1", 5.0),
    ]


def test_exclusion_requires_exact_property_set_unless_it_ends_with_wildcard(spark):
    rules = make_rule_rows(
        {"kind": "exclude", "pattern": "mq.*:type=a*z,id=*"},
        {"kind": "exclude", "pattern": "mq.a:type=open,*"},
    )
    excluded = ["type=az, id=", "id=1, type=a,b z", "more=1, type=open"]
    included = [
        "id=1, type=az, more=1",
        "subtype=open",
        "type=a, id=z",
        "type=az",
        "type=opened",
    ]
    samples_df = make_df(
        spark,
        "metric_samples",
        [sample(properties) for properties in excluded + included],
    )
    filtered_df = metric_rules.exclude_samples(
        samples_df, make_df(spark, "metric_rules", rules)
    )
    assert [
        properties for (properties,) in values(filtered_df, "properties")
    ] == included


def test_invalid_pattern_raises_before_samples_are_read(spark, tmp_path):
    archive = write_archive(
        tmp_path, metric_rules=make_rule_rows({"pattern": "ok"}, {"pattern": "a(b"})
    )
    (tmp_path / "metric_samples.parquet").write_bytes(b"unreadable on purpose")
    with pytest.raises(ValueError, match=r"a\(b"):
        metrics.metrics_export(spark, archive)


@pytest.mark.parametrize(
    ("operator", "sql"),
    [
        (metric_rules.name_metrics, metrics_sql.METRICS_EXPORT),
        (metric_rules.rule_coverage, metrics_sql.METRIC_RULE_COVERAGE),
    ],
    ids=["names", "coverage"],
)
def test_paginated_rule_evaluation_matches_sql(spark, odd_dir, operator, sql):
    samples_df, rules_df = (
        read_table(spark, odd_dir, name) for name in ("metric_samples", "metric_rules")
    )
    assert_matches_sql(operator(samples_df, rules_df, page_size=4), odd_dir, sql)


def test_counter_rates_handle_resets_and_missing_readings(spark):
    readings = [(50, "10"), (65, "40"), (70, "NaN"), (75, "5"), (200, "30")]
    samples_df = make_df(
        spark, "metric_samples", [sample(value=v, second=s) for s, v in readings] * 2
    )
    rates = values(
        metric_series.compute_counter_rates(samples_df),
        "minute_start",
        "increase",
        "resets",
        "rate",
    )
    assert [row[1:] for row in rates] == [(35.0, 1, 35 / 25), (25.0, 0, 25 / 125)]


def test_task_counts_support_custom_metric_names(spark):
    task_metrics = connector_tasks.TaskMetrics(
        domain="mq.a", status_type="it's", status="state"
    )
    rows = [
        sample("type=it's, connector=c, task=0", "state", "failed", second=1),
        sample("type=it's, connector=c, task=0", "state", "running", second=2),
        sample("type=it's, connector=c, task=0", "state", None, second=3),
        sample("type=it's, connector=c, task=1, more=1", "state", "paused"),
    ]
    counts_df = connector_tasks.count_tasks_by_status(
        make_df(spark, "metric_samples", rows), task_metrics
    )
    assert values(counts_df) == [("c", "running", 1)]


def test_detects_latency_spike_using_median_absolute_deviation(spark, tmp_path):
    readings = list(enumerate([8, 9, 9, 9, 10, 10, 10, 11, 11, 15, 50]))
    rows = [
        sample(attribute=attribute, value=str(reading), second=second)
        for attribute, count in [
            ("wait-avg", 11),
            ("not-a-latency", 11),
            ("too-short-avg", 9),
        ]
        for second, reading in readings[-count:]
    ]
    anomalies_df = metrics.metric_anomalies(
        spark, write_archive(tmp_path, metric_samples=rows)
    )
    columns = ("attribute", "reading", "baseline", "spread", "round(score, 2)")
    assert values(anomalies_df, *columns) == [("wait-avg", 50, 10, 1, 26.98)]


def test_forecast_uses_samples_since_last_decrease(spark):
    readings = [(0, "900"), (100, "10"), (200, "210"), (300, "410")]
    samples_df = make_df(
        spark, "metric_samples", [sample(value=v, second=s) for s, v in readings]
    )
    (forecast,) = values(
        metric_series.forecast_growth(samples_df, 50), "samples", "slope", "forecast"
    )
    assert forecast == pytest.approx((3, 2.0, 510.0))


def test_exposition_escapes_labels_and_help_text_and_round_trips(spark, tmp_path):
    labels = [{"name": "id", "value": "$1"}]
    rules = make_rule_rows(
        {"pattern": r"(?s)id=(.*)><>", "metric_name": "z", "labels": labels},
        {"pattern": "", "metric_name": "a"},
    )
    samples = [
        sample('id="\\n\n,x=', value="2.5"),
        sample("id=b", "First", "-1"),
        sample("id=b", "Second", "7"),
        sample(),
    ]
    archive = write_archive(tmp_path, metric_samples=samples, metric_rules=rules)
    descriptions = {"0": ["counter", "Of $1"]}
    parsed_df = metrics.metrics_exposition(
        spark, archive, f"{tmp_path}/out", descriptions=descriptions
    )
    assert spark.read.parquet(f"{tmp_path}/out/pages").first().page.split("\n") == [
        r'# HELP z Of "\\n\n,x=',
        "# TYPE z counter",
        r'z{id="\"\\n\n,x="} 2.5',
        'z{id="b"} -1.0',
        "# HELP a mq.a Count",
        "# TYPE a untyped",
        "a 1.0",
        "",
    ]
    assert values(parsed_df.drop("instance", "ts")) == [
        ("a", "untyped", "mq.a Count", 1, 1, 1),
        ("z", "counter", 'Of "\\n\n,x=', 2, -1, 2.5),
    ]
