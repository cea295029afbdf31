"""SQL expressions that format records for display."""

from sluiceway.functions.text import as_text

_KEY = f"coalesce({as_text('record_key')}, '')"
_VALUE = f"coalesce({as_text('record_value')}, '')"

# A decoded chat message.
MESSAGE_ENTRY = r"""concat(
    '📨 [', id, '] From: ', sender, ' → To: ', recipient,
    '\n   Content: ', content,
    '\n   Timestamp: ', sent_at)"""

# A decoded application event, with its timestamp in the producer's local time.
EVENT_LINE = f"""concat(
    'topic=', topic, ' partition=', partition_no, ' offset=', log_offset, ' key=', {_KEY},
    ' | ID=', id, ' Content=', content,
    ' Timestamp=', coalesce(replace(left(event_time_text, 19), 'T', ' '), '0001-01-01 00:00:00'),
    ' Source=', source)"""

# A raw record from any topic.
RECORD_ENTRY = rf"""concat(
    'Topic: ', topic, ' | Partition: ', partition_no, ' | Offset: ', log_offset,
    '\nKey: ', {_KEY},
    '\nValue: ', {_VALUE})"""
