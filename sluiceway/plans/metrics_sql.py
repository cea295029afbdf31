"""DuckDB SQL equivalents of the metric jobs."""

from sluiceway.plans.inputs_sql import SAMPLES

_SERIES = "instance, domain, properties, attribute"


def _glob_to_regex(pattern: str) -> str:
    return rf"'(?s)' || replace(regexp_escape({pattern}), '\*', '.*')"


def _filled(template: str) -> str:
    template_tokens = rf"regexp_extract_all(coalesce({template}, ''), '(?s)\$[1-9]|.')"
    substitution_lambda = "lambda piece: if(length(piece) = 2, captures[try_cast(piece[2] AS INT)], piece)"
    return f"coalesce(array_to_string(list_transform({template_tokens}, {substitution_lambda}), ''), '')"


def _sanitize_name(name: str) -> str:
    return f"regexp_replace({name}, '[^A-Za-z0-9_:]', '_', 'g')"


_MATCHES = f"""{SAMPLES},
    rules AS (
        SELECT *, list_filter(string_split(regexp_extract(pattern, '(?s):(.*)', 1), ','),
                              lambda entry: entry != '') AS listed
        FROM metric_rules),
    attempts AS (
        SELECT *, domain || '<' || properties || '><>' || attribute || ': ' || value AS text,
            list_filter(string_split(properties, ', '), lambda entry: entry != '') AS held
        FROM samples JOIN rules USING (rule_set)),
    matches AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY series, ts ORDER BY kind, rule_id) = 1 AS wins
        FROM attempts WHERE CASE kind
            WHEN 'rename' THEN regexp_matches(text, pattern)
            WHEN 'exclude' THEN regexp_full_match(domain, {_glob_to_regex("split_part(pattern, ':', 1)")})
                AND ('*' IN listed OR len(listed) = len(held))
                AND len(list_filter(listed, lambda wanted: wanted != '*' AND len(list_filter(
                    held, lambda entry: regexp_full_match(entry, {_glob_to_regex("wanted")}))) = 0)) = 0
            END)"""

_NAMED = f"""{_MATCHES},
    won AS (
        SELECT *, [{", ".join(f"regexp_extract(text, pattern, {n})" for n in range(1, 10))}]
            AS captures
        FROM matches WHERE wins AND kind = 'rename'),
    label_rows AS (
        SELECT series, ts, place, {_sanitize_name(_filled("item.name"))} AS spelling,
            {_filled("item.value")} AS content, lower_labels
        FROM (SELECT *, unnest(labels) AS item, generate_subscripts(labels, 1) AS place FROM won)),
    label_texts AS (
        SELECT series, ts, string_agg(name || '=' || content, ',' ORDER BY name) AS label_text
        FROM (SELECT series, ts, if(lower_labels, lower(spelling), spelling) AS name,
                  arg_max(content, place) AS content
              FROM label_rows WHERE spelling != '' AND content != '' GROUP BY ALL)
        GROUP BY ALL),
    named AS (
        FROM (SELECT {_SERIES}, ts, rule_id, lower({_sanitize_name(_filled("metric_name"))}) AS metric,
                  coalesce(label_text, '') AS labels,
                  coalesce(fixed_value, reading) * coalesce(value_factor, 1) AS metric_value
              FROM won LEFT JOIN label_texts USING (series, ts))
        WHERE metric != '' AND metric_value NOT NULL)"""

METRICS_EXPORT = f"WITH {_NAMED} FROM named"

METRICS_EXPOSITION = f"""WITH {_NAMED},
    placed AS (
        SELECT named.*, (rule_id, domain, properties, attribute) AS place,
            if(rule_set = 'connect', 'gauge', 'untyped') AS kind,
            if(rule_set = 'connect', 'Worker metric ' || coalesce(captures[1], ''),
               domain || ' ' || attribute) AS meaning
        FROM named JOIN (SELECT {_SERIES}, ts, rule_set, captures FROM won) USING ({_SERIES}, ts)
        QUALIFY row_number() OVER (PARTITION BY instance, ts, metric, labels ORDER BY place) = 1)
    SELECT instance, ts, metric, first(kind ORDER BY place) AS metric_type,
        first(meaning ORDER BY place) AS help, count(*) AS series, min(metric_value) AS min_value,
        max(metric_value) AS max_value
    FROM placed GROUP BY ALL"""

EXCLUDE_METRICS = f"""WITH {_MATCHES}
    SELECT {_SERIES}, ts, value
    FROM samples ANTI JOIN (FROM matches WHERE kind = 'exclude') USING (series, ts)"""

METRIC_RULE_COVERAGE = f"""WITH {_MATCHES}
    SELECT rule_id, r.kind, count(ts) AS matched, count(*) FILTER (wins) AS won,
        count(DISTINCT series) FILTER (wins) AS series_won,
        CASE WHEN matched = 0 THEN 'unused' WHEN won = 0 THEN 'shadowed'
            ELSE 'active' END AS verdict
    FROM metric_rules r LEFT JOIN matches USING (rule_id) GROUP BY rule_id, r.kind"""

METRIC_ROLLUPS = f"""WITH {_NAMED}
    SELECT instance, metric, labels, time_bucket(INTERVAL 5 MINUTES, ts) AS interval_start,
        count(*) AS samples, min(metric_value) AS min_value, max(metric_value) AS max_value,
        avg(metric_value) AS mean_value,
        last(metric_value ORDER BY ts, metric_value) AS latest_value
    FROM named GROUP BY ALL"""

CONNECTOR_DASHBOARD = f"""WITH {SAMPLES},
    states AS (
        SELECT connector, minute_start, list(status) AS seen
        FROM (SELECT connector, task, minute_start, last(value ORDER BY ts, instance) AS status
              FROM statuses GROUP BY ALL)
        GROUP BY ALL),
    rates AS (
        SELECT connector, minute_start,
            sum(increase) FILTER (attribute = 'poll-total') / 60 AS poll_rate,
            sum(increase) FILTER (attribute = 'write-total') / 60 AS write_rate
        FROM steps JOIN tasks USING (domain, properties)
        WHERE kind = 'type=task-source-metrics' AND attribute IN ('poll-total', 'write-total')
        GROUP BY ALL)
    SELECT connector, minute_start,
        coalesce(len([s FOR s IN seen IF s = 'running']), 0) AS running,
        coalesce(len([s FOR s IN seen IF s = 'failed']), 0) AS failed,
        coalesce(len([s FOR s IN seen IF s = 'paused']), 0) AS paused, poll_rate, write_rate
    FROM states FULL JOIN rates USING (connector, minute_start)"""

TASK_STATUS_COUNTS = f"""WITH {SAMPLES}
    SELECT connector, status, count(*) AS tasks
    FROM (SELECT connector, task, last(value ORDER BY ts, instance) AS status
          FROM statuses GROUP BY ALL)
    GROUP BY ALL"""

COUNTER_RATES = f"""WITH {SAMPLES}
    SELECT {_SERIES}, minute_start, sum(increase) AS increase,
        count(*) FILTER (reading < old_reading) AS resets,
        sum(increase) / (sum(epoch_us(ts) - epoch_us(old_ts)) / 1e6) AS rate
    FROM steps WHERE old_ts NOT NULL AND (attribute = 'Count' OR attribute LIKE '%-total')
    GROUP BY ALL"""

SCRAPE_GAPS = """
    SELECT *, floor((epoch_us(next_seen) - epoch_us(last_seen)) / 5e6 + 0.5)::BIGINT - 1 AS missed
    FROM (SELECT instance, lag(ts) OVER (PARTITION BY instance ORDER BY ts) AS last_seen,
              ts AS next_seen FROM metric_samples)
    WHERE epoch_us(next_seen) - epoch_us(last_seen) > 7.5e6"""

METRIC_ANOMALIES = f"""WITH {SAMPLES},
    levels AS (
        SELECT *, median(reading) OVER same AS baseline FROM samples
        WHERE reading NOT NULL AND regexp_matches(attribute, '(-avg|-time-ms|thPercentile)$')
        WINDOW same AS (PARTITION BY series) QUALIFY count(*) OVER same >= 10)
    SELECT {_SERIES}, ts, reading, baseline,
        median(abs(reading - baseline)) OVER (PARTITION BY series) AS spread,
        0.6745 * (reading - baseline) / spread AS score
    FROM levels QUALIFY spread > 0 AND abs(score) > 3.5"""

LOG_GROWTH_FORECAST = f"""WITH {SAMPLES},
    sizes AS (
        SELECT *, (epoch_us(ts) - epoch_us(min(ts) OVER same)) / 1e6 AS elapsed FROM steps
        WHERE domain = 'mq.log' AND attribute = 'Value' AND properties LIKE 'type=Log, name=Size,%'
        WINDOW same AS (PARTITION BY series)
        QUALIFY coalesce(ts >= max(ts) FILTER (reading < old_reading) OVER same, true))
    SELECT instance, properties, count(*) AS samples, max(ts) AS last_ts,
        regr_slope(reading, elapsed) AS bytes_per_second,
        regr_intercept(reading, elapsed) + bytes_per_second * (max(elapsed) + 3600)
            AS forecast_bytes
    FROM sizes GROUP BY instance, properties HAVING count(*) >= 2"""
