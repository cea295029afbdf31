"""DuckDB reference queries for the cluster audit jobs."""

from sluiceway.plans.inputs_sql import json_integer_at, strict_json, json_string_at

_PARTITION_LINE_PATTERN = (
    r"^[ \t]*Topic:[ \t]+([^ \t]+)[ \t]+Partition:[ \t]+(\d+)[ \t]+Leader:[ \t]+(none|-1|\d+)"
    r"[ \t]+Replicas:[ \t]+(\d+(?:,\d+)*)[ \t]+Isr:(?:[ \t]+(\d+(?:,\d+)*))?[ \t]*\r?$"
)
_PROPOSAL_HEADING = "Proposed partition reassignment configuration"


def _format_brokers(brokers: str) -> str:
    return f"if(len({brokers}) = 0, '', array_to_string({brokers}, ','))"


def _missing_brokers_expr(brokers: str, other_brokers: str) -> str:
    return (
        f"list_sort(list_distinct([b FOR b IN {brokers} IF b NOT IN {other_brokers}]))"
    )


_REPORT_CTES = rf"""
    reports AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY captured_at, report_id) AS turn FROM admin_reports),
    lines AS (
        SELECT *,
            regexp_extract(line, '{_PARTITION_LINE_PATTERN}', ['topic', 'number', 'leader', 'replicas', 'isr']) AS f
        FROM (SELECT report_id, cluster_name, captured_at, turn,
                  unnest(string_split(body, chr(10))) AS line,
                  generate_subscripts(string_split(body, chr(10)), 1) AS line_no
              FROM reports WHERE kind = 'describe')
        WHERE regexp_matches(line, '{_PARTITION_LINE_PATTERN}')),
    listed AS MATERIALIZED (
        SELECT report_id, cluster_name, captured_at, turn, f.topic, f.number::INT AS partition_no,
            nullif(try_cast(f.leader AS INT), -1) AS leader,
            ('[' || f.replicas || ']')::INT[] AS replicas,
            ('[' || coalesce(f.isr, '') || ']')::INT[] AS isr
        FROM lines
        QUALIFY line_no = min(line_no) OVER (PARTITION BY report_id, f.topic, f.number::INT)),
    snapshots AS (SELECT DISTINCT report_id, cluster_name, captured_at, turn FROM listed),
    proposals AS (
        SELECT report_id, json_extract({strict_json("proposal")}, '$.partitions[*]') AS items
        FROM (SELECT report_id,
                  regexp_extract(string_split(body, '{_PROPOSAL_HEADING}')[-1], '(?s)\{{.*\}}') AS proposal
              FROM reports WHERE kind = 'plan' AND contains(body, '{_PROPOSAL_HEADING}'))),
    entries AS (
        SELECT report_id, place, {json_string_at("item", "$.topic")} AS topic,
            try_cast({json_integer_at("item", "$.partition")} AS INT) AS partition_no,
            if(json_type(item, '$.replicas') = 'ARRAY',
               [try_cast({json_integer_at("b", "$")} AS INT)
                FOR b IN json_extract(item, '$.replicas[*]')], NULL) AS replicas,
            try_cast(json_extract(item, '$.log_dirs') AS VARCHAR[]) AS log_dirs
        FROM (SELECT report_id, unnest(items) AS item, generate_subscripts(items, 1) AS place
              FROM proposals)),
    planned AS MATERIALIZED (
        FROM entries
        QUALIFY place = min(place) OVER (PARTITION BY report_id, topic, partition_no)
            AND bool_and(topic NOT NULL AND partition_no NOT NULL AND replicas NOT NULL
                         AND list_count(replicas) = len(replicas)) OVER (PARTITION BY report_id)),
    plans AS (
        SELECT report_id, cluster_name,
            (SELECT arg_max(report_id, turn) FROM snapshots s
             WHERE s.cluster_name = r.cluster_name AND s.turn < r.turn) AS before_report,
            (SELECT arg_min(report_id, turn) FROM snapshots s
             WHERE s.cluster_name = r.cluster_name AND s.turn > r.turn) AS after_report
        FROM reports r WHERE kind = 'plan'),
    compared AS (
        SELECT plans.*, p.topic, p.partition_no, p.replicas, b.replicas AS was, a.replicas AS now
        FROM plans LEFT JOIN planned p USING (report_id)
            LEFT JOIN listed b ON b.report_id = before_report AND b.topic = p.topic
                AND b.partition_no = p.partition_no
            LEFT JOIN listed a ON a.report_id = after_report AND a.topic = p.topic
                AND a.partition_no = p.partition_no)"""

LOAD_PARTITION_SNAPSHOTS = f"""WITH {_REPORT_CTES}
    SELECT report_id, topic, partition_no, cluster_name, captured_at, leader,
        {_format_brokers("replicas")} AS replicas, {_format_brokers("isr")} AS isr
    FROM listed"""

LOAD_ASSIGNMENT_PLANS = f"""WITH {_REPORT_CTES}
    SELECT report_id, topic, partition_no, cluster_name, {_format_brokers("replicas")} AS replicas,
        {_format_brokers("log_dirs")} AS log_dirs, replicas[1] AS preferred_leader
    FROM planned JOIN reports USING (report_id)"""

REASSIGNMENT_AUDIT = f"""WITH {_REPORT_CTES}
    SELECT report_id, cluster_name, before_report, after_report, nullif(count(topic), 0) AS planned,
        if(planned + after_report IS NULL, NULL, count(*) FILTER (now = replicas)) AS done,
        if(done + before_report IS NULL, NULL, count(*) FILTER (now != was)) AS changed,
        CASE WHEN planned IS NULL THEN 'invalid' WHEN after_report IS NULL THEN 'unverified'
            WHEN done = planned THEN 'completed' ELSE 'incomplete' END AS verdict
    FROM compared GROUP BY report_id, cluster_name, before_report, after_report"""

VERIFY_ASSIGNMENT = f"""WITH {_REPORT_CTES}
    SELECT report_id AS plan_report, topic, partition_no, after_report AS snapshot_report,
        {_format_brokers("replicas")} AS planned, {_format_brokers("now")} AS observed,
        CASE WHEN now IS NULL THEN 'missing' WHEN now = replicas THEN 'done'
            WHEN list_has_all(now, replicas) AND list_has_all(replicas, now) THEN 'reordered'
            ELSE 'moved' END AS status
    FROM compared WHERE topic NOT NULL AND after_report NOT NULL
    UNION ALL
    SELECT plans.report_id, topic, partition_no, after_report, NULL, {_format_brokers("replicas")},
        'unplanned'
    FROM plans JOIN listed l ON l.report_id = after_report
    WHERE (SELECT bool_and(p.partition_no != l.partition_no) FROM planned p
           WHERE p.report_id = plans.report_id AND p.topic = l.topic)"""

REASSIGNMENT_IMPACT = f"""WITH {_REPORT_CTES}
    SELECT report_id AS plan_report, broker, before_report AS snapshot_report,
        count(*) FILTER (broker NOT IN was) AS copies_in,
        count(*) FILTER (broker NOT IN replicas) AS copies_out,
        count(*) FILTER (broker = was[1]) AS preferred_before,
        count(*) FILTER (broker = replicas[1]) AS preferred_after
    FROM (SELECT *, unnest(list_distinct(replicas || was)) AS broker
          FROM compared WHERE was NOT NULL)
    GROUP BY ALL"""

BROKER_OUTAGE_AUDIT = f"""WITH {_REPORT_CTES},
    hosted AS (SELECT *, unnest(list_distinct(replicas)) AS broker FROM listed),
    health AS (
        SELECT report_id, broker, count(*) AS affected,
            count(*) FILTER (leader IS NULL) AS leaderless, bool_and(broker IN isr) AS whole,
            (report_id, broker) NOT IN (SELECT (report_id, unnest(isr)) FROM listed) AS is_down
        FROM hosted GROUP BY report_id, broker),
    grid AS MATERIALIZED (
        SELECT *, coalesce(is_down, false) AS down,
            coalesce(lag(is_down) OVER along, false) AS was_down,
            lag(report_id) OVER along AS previous_report
        FROM snapshots JOIN (SELECT DISTINCT cluster_name, broker FROM hosted) USING (cluster_name)
            LEFT JOIN health USING (report_id, broker)
        WINDOW along AS (PARTITION BY cluster_name, broker ORDER BY turn))
    SELECT cluster_name, broker, report_id AS first_report, captured_at AS started_at, affected,
        leaderless,
        (SELECT count(*) FROM listed a JOIN listed b USING (topic, partition_no)
         WHERE a.report_id = g.previous_report AND b.report_id = g.report_id
             AND a.leader = g.broker AND b.leader != g.broker) AS leaders_moved,
        (SELECT min(captured_at) FROM grid h WHERE h.cluster_name = g.cluster_name
             AND h.broker = g.broker AND h.turn > g.turn AND NOT h.down) AS ended_at,
        (SELECT min(captured_at) FROM grid h WHERE h.cluster_name = g.cluster_name
             AND h.broker = g.broker AND h.turn > g.turn AND h.whole) AS recovered_at
    FROM grid g WHERE down AND NOT was_down"""

UNDER_REPLICATED = f"""WITH {_REPORT_CTES}
    SELECT report_id, topic, partition_no, cluster_name, captured_at,
        {_format_brokers(_missing_brokers_expr("replicas", "isr"))} AS out_of_sync,
        len(list_intersect(replicas, isr))::INT AS in_sync, leader IS NULL AS offline
    FROM listed WHERE NOT list_has_all(isr, replicas)"""

BROKER_LOAD = f"""WITH {_REPORT_CTES}
    SELECT report_id, broker, cluster_name, count(*) FILTER (broker IN hosts) AS replicas,
        count(*) FILTER (broker IN hosts AND broker IN isr) AS in_sync,
        count(*) FILTER (broker = leader) AS leaders,
        count(*) FILTER (broker = hosts[1]) AS preferred
    FROM (SELECT *, replicas AS hosts, unnest(list_distinct(replicas || [leader])) AS broker
          FROM listed)
    GROUP BY ALL"""

PARTITION_CHANGES = f"""WITH {_REPORT_CTES}
    FROM (SELECT n.report_id, n.topic, n.partition_no, o.report_id AS previous_report,
              o.leader AS old_leader, n.leader AS new_leader,
              o.replicas != n.replicas AS replicas_changed,
              {_format_brokers(_missing_brokers_expr("o.isr", "n.isr"))} AS isr_lost,
              {_format_brokers(_missing_brokers_expr("n.isr", "o.isr"))} AS isr_gained
          FROM listed n ASOF JOIN listed o ON o.cluster_name = n.cluster_name AND o.topic = n.topic
              AND o.partition_no = n.partition_no AND o.turn < n.turn)
    WHERE old_leader IS DISTINCT FROM new_leader OR replicas_changed
        OR isr_lost || isr_gained != ''"""

UNDER_REPLICATION_EPISODES = f"""WITH {_REPORT_CTES},
    stretches AS (
        SELECT *, NOT list_has_all(isr, replicas) AS lagging,
            count(*) FILTER (list_has_all(isr, replicas)) OVER along AS stretch,
            lead(captured_at) OVER along AS next_at
        FROM listed WINDOW along AS (PARTITION BY cluster_name, topic, partition_no ORDER BY turn))
    SELECT first(report_id ORDER BY turn) AS first_report, topic, partition_no, cluster_name,
        min(captured_at) AS started_at, count(*) AS snapshots,
        bool_or(leader IS NULL) AS went_offline, last(next_at ORDER BY turn) AS recovered_at,
        (epoch_us(recovered_at) - epoch_us(started_at)) // 1000000 AS recovery_seconds
    FROM stretches WHERE lagging GROUP BY cluster_name, topic, partition_no, stretch"""
