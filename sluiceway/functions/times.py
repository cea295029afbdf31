"""Time arithmetic in UTC. All results are independent of the session time zone."""

from sluiceway.functions.sql import literal

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# Range of epoch milliseconds that fit in 64 bits as microseconds: about +/-292,000 years.
_TIMESTAMP_MILLIS = f"BETWEEN -{2**63 // 1000} AND {2**63 // 1000}"
_RFC_3339 = literal(
    r"\A(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)\z"
)


def floor_time(timestamp: str, seconds: int) -> str:
    """Round ``timestamp`` down to a multiple of ``seconds`` since the epoch."""
    micros = f"unix_micros({timestamp})"
    return f"timestamp_micros({micros} - pmod({micros}, {seconds * MICROS}))"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of ``timestamp``."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / {DAY}) AS INT))"


def utc_time(text: str) -> str:
    """Build a timestamp constant from a UTC date or datetime such as ``2025-03-10 12:00:00``."""
    return f"timestamp_micros({wall_time_to_micros(f'TIMESTAMP_NTZ {literal(text)}')})"


def micros_between(start: str, end: str) -> str:
    """Return the number of microseconds from ``start`` to ``end``."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def time_from_millis(millis: str) -> str:
    """Convert epoch milliseconds to a timestamp, or null on overflow."""
    return f"CASE WHEN {millis} {_TIMESTAMP_MILLIS} THEN timestamp_millis({millis}) END"


def wall_time_from_millis(millis: str) -> str:
    """Convert epoch milliseconds to a ``TIMESTAMP_NTZ`` in UTC, or null on overflow."""
    wall_time = f"timestampadd(MILLISECOND, {millis}, {_EPOCH})"
    return f"CASE WHEN {millis} {_TIMESTAMP_MILLIS} THEN {wall_time} END"


def wall_time_to_micros(wall_time: str) -> str:
    """Convert a ``TIMESTAMP_NTZ`` in UTC to epoch microseconds."""
    return f"CAST(CAST({wall_time} - {_EPOCH} AS DECIMAL(20, 6)) * {MICROS} AS BIGINT)"


def wall_time_to_timestamp(wall_time: str) -> str:
    """Convert a ``TIMESTAMP_NTZ`` in UTC to a timestamp."""
    return f"timestamp_micros({wall_time_to_micros(wall_time)})"


def format_rfc3339(timestamp: str) -> str:
    """Format ``timestamp`` as an RFC 3339 string in UTC, preserving microseconds."""
    wall_time = f"timestampadd(MICROSECOND, unix_micros({timestamp}), {_EPOCH})"
    return f"concat(replace(CAST({wall_time} AS STRING), ' ', 'T'), 'Z')"


def parse_rfc3339(text: str) -> str:
    """Parse an RFC 3339 string into a timestamp truncated to microseconds, or null if invalid.

    The UTC offset is applied manually because Spark rejects offsets beyond 18 hours.
    """
    local_time = (
        f"try_cast(concat(regexp_extract({text}, {_RFC_3339}, 1), 'Z') AS TIMESTAMP)"
    )
    offset = f"""
        CASE WHEN endswith({text}, 'Z') THEN 0L
        ELSE if(substr({text}, -6, 1) = '-', -1L, 1L)
            * (try_cast(substr({text}, -5, 2) AS INT) * {HOUR}
               + try_cast(substr({text}, -2) AS INT) * {MINUTE})
        END"""
    return f"timestamp_micros(unix_micros({local_time}) - {offset} * {MICROS})"
