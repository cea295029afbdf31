"""DuckDB reference queries for the audience jobs that produce exact results."""

from sluiceway.plans.inputs_sql import STORED_CHAT

_GRAPH_CTES = f"""{STORED_CHAT},
    people(user_id) AS MATERIALIZED (
        SELECT sender FROM messages WHERE sender != ''
        UNION SELECT recipient FROM messages WHERE recipient != ''),
    endorsed AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY sender) AS choices
        FROM (SELECT DISTINCT sender, recipient FROM messages
              ANTI JOIN blocks_now ON owner = sender AND blocked_id = recipient
              WHERE sender != '' AND recipient != '' AND sender != recipient))"""

CHAT_CIRCLES = f"""WITH RECURSIVE {_GRAPH_CTES},
    links AS MATERIALIZED (
        SELECT sender, recipient FROM endorsed INTERSECT SELECT recipient, sender FROM endorsed),
    reached(user_id, origin) AS (
        SELECT user_id, user_id FROM people
        UNION
        SELECT recipient, origin FROM reached JOIN links ON sender = user_id
        WHERE origin < recipient)
    SELECT user_id, min(origin) AS circle_id,
        count(*) OVER (PARTITION BY min(origin)) AS circle_size
    FROM reached GROUP BY user_id"""

_PAGE_RANK_ITERATION = """
    scores_{next} AS MATERIALIZED (
        SELECT user_id, n, 0.15 / n + 0.85 * (coalesce(received, 0) + (
            SELECT coalesce(sum(score), 0) FROM scores_{this}
            WHERE user_id NOT IN (SELECT sender FROM endorsed)) / n) AS score
        FROM scores_{this} LEFT JOIN (
            SELECT recipient, sum(score / choices) AS received
            FROM scores_{this} JOIN endorsed ON sender = user_id GROUP BY recipient
        ) ON recipient = user_id)"""

SENDER_REPUTATION = f"""WITH {_GRAPH_CTES},
    scores_0 AS MATERIALIZED (
        SELECT user_id, (count(*) OVER ())::DOUBLE AS n, 1 / n AS score FROM people),
    {",".join(_PAGE_RANK_ITERATION.format(this=step, next=step + 1) for step in range(20))}
    SELECT user_id, score, (SELECT count(*) FROM endorsed WHERE recipient = user_id) AS endorsers
    FROM scores_20"""
