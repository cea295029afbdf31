"""Generate a small random archive dominated by ties, nulls, duplicates and malformed records.

All data, including the chat messages and corrupt records, is synthetic.
Values are drawn from small pools to force collisions, and timestamps fall on or near minute,
hour, deadline and day boundaries.
"""

import json
import random
from collections import Counter
from datetime import datetime, timedelta

from tests.rows import at

USERS = [
    "ann",
    "ann",
    "ann",
    "bo",
    "bo",
    "cy",
    "Ann",
    " ann",
    "",
    None,
    "ü",
    "😀",
    "～",
    'q"\\',
]
WORDS = [
    "mud",
    "Mud",
    "MUD",
    "грязь",
    "İs",
    "οδοσ",
    "",
    None,
    "mud!",
    "a b",
    "***",
    "${x}",
    "it's",
]
TOKENS = [
    *(
        "mud",
        "MUD!",
        '"mud",',
        "(mud)",
        "m.u.d",
        "mu\u200bd",
        "muddy",
        "Грязь",
        "İS",
        "ΟΔΟΣ",
    ),
    *(
        "...",
        "?",
        "***",
        "ok",
        "fine",
        "a",
        "b",
        "${x}",
        "'it's'",
        "😀",
        "\\",
        "x\x1cy",
        "\x00",
    ),
]
SPACES = [
    " ",
    " ",
    " ",
    "  ",
    "\t",
    "\n",
    "\u00a0",
    "\u0085",
    "\u2003",
    "\u3000",
    "\r\n",
]
BAD_VALUES = [
    *(
        None,
        b"",
        b" ",
        b"null",
        b" null\n",
        b"{}",
        b"[]",
        b"7",
        b'"x"',
        b"true",
        b"{'id':1}",
    ),
    *(
        b'{"id":1} x',
        b'{"id":1}]',
        b"{},{}",
        b"{},1]",
        b'{"content":5}',
        b'{"content":"\xff"}',
    ),
    *(
        b'{"id":1,}',
        b'{"x":NaN}',
        b'{"timestamp":1.0}',
        b'{"timestamp":1e3}',
        b'{"timestamp":01}',
    ),
    *(
        b'{"timestamp":9223372036854775808}',
        b'{"timestamp":-9223372036854775808}',
        b'{"id":[1]}',
    ),
    *(
        b"\xef\xbb\xbf{}",
        b'{"content":"a\nb"}',
        b'{"action":false}',
        b'{"\\u0063ontent":"a"}',
    ),
    *(b'{"timestamp":"2025-02-30T00:00:00Z"}', b'{"timestamp":"2025-03-09 00:00:00Z"}'),
    *(b'{"timestamp":"2025-03-09T00:00:00"}', b'{"timestamp":"2025-03-09T24:00:00Z"}'),
    *(
        b'{"id":3,"timestamp":"0001-01-01T00:00:00Z"}',
        b'{"timestamp":"9999-12-31T23:59:59Z"}',
    ),
    *(
        b'{"timestamp":""}',
        b'{"timestamp":"2025-03-09T00:00:00Z\\n"}',
        b"{}\xc2\xa0",
        b"\xe2\x82",
    ),
]
WALL_TIMES = [
    *(None, datetime(2025, 3, 9, 2, 30), datetime(2025, 1, 31, 23, 59, 59, 999_999)),
    *(
        datetime(2025, 2, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999_500),
        datetime(2024, 11, 3, 1),
    ),
    *(datetime(1, 1, 1), datetime(9999, 12, 31, 23, 59, 59)),
]
HEADING = "Proposed partition reassignment configuration"


class _ArchiveGenerator(random.Random):
    def moment(self) -> datetime:
        day_start = self.choice([-3, 0, 0, 0, 0, 1, 8, 13, 15]) * 86_400
        second = self.choice(
            [0, 0, 1, 59, 60, 61, 120, 300, 1_800, 1_860, 3_600, 20_000]
        )
        return at(day_start + second) + timedelta(
            microseconds=self.choice([0, 0, 0, 1, -1])
        )

    def text(self) -> str | None:
        parts = [
            self.choice(TOKENS) + self.choice(SPACES) for _ in range(self.randrange(5))
        ]
        return self.choice(
            ["".join(parts), "".join(parts).rstrip(), " " + "".join(parts), None]
        )

    def clock(self) -> int | None:
        return self.choice([None, 0, -5, 1, 2, 2**62])

    def log(self, rows: list[dict], partitions: int = 3) -> list[dict]:
        """Add duplicates and log metadata to ``rows`` and return them in random order.

        Offsets mostly increase with time within each partition, with both small and large gaps.
        """
        records = [
            {
                "appended_at": self.moment(),
                "partition_no": self.randrange(partitions),
                **row,
            }
            for row in rows + self.choices(rows, k=len(rows) // 4)
        ]
        next_offsets = Counter()
        for row in sorted(records, key=lambda row: row["appended_at"]):
            topic_partition = row.get("topic"), row["partition_no"]
            row["log_offset"] = next_offsets[topic_partition]
            next_offsets[topic_partition] += self.choice([1, 1, 1, 2, 63, 70_000])
        for row in self.sample(records, len(records) // 10):
            row["appended_at"] = self.moment()
        self.shuffle(records)
        return records

    def message(self) -> dict:
        return {
            "record_key": self.choice(USERS),
            "id": self.choice(["m1", "m2", "", None]),
            "sender": self.choice(USERS),
            "recipient": self.choice(USERS),
            "content": self.text(),
            "sent_at": self.clock(),
        }

    def messages(self) -> list[dict]:
        chain_edges = [
            (f"p{n}", f"p{n + step}")
            for n in range(1, 30)
            for step in (-1, 1)
            if n != 20
        ]
        flood_edges = [("ann", f"fan{self.randrange(14)}") for _ in range(80)]
        long_messages = [
            {**self.message(), "content": part * 30_000} for part in ("mud ", "a.", "!")
        ]
        graph_messages = [
            {**self.message(), "sender": a, "recipient": b}
            for a, b in chain_edges + flood_edges
        ]
        return [self.message() for _ in range(400)] + long_messages + graph_messages

    def block_action(self) -> dict:
        return {
            "record_key": self.choice(USERS),
            "blocker_id": self.choice(USERS),
            "blocked_id": self.choice(USERS),
            "action": self.choice(
                ["block", "block", "unblock", "unblock", "Block", "add", None]
            ),
            "sent_at": self.clock(),
        }

    def word_action(self) -> dict:
        return {
            "record_key": self.choice(["global"] * 6 + ["Global", "", None]),
            "word": self.choice(WORDS),
            "action": self.choice(
                ["add", "add", "add", "remove", "remove", "ADD", None]
            ),
            "sent_at": self.clock(),
        }

    def event(self) -> dict:
        zone, offset_hours = self.choice(
            [("Z", 0), ("+05:30", 5.5), ("-08:00", -8), ("+23:00", 23)]
        )
        local_time = self.moment().replace(microsecond=0) + timedelta(
            hours=offset_hours
        )
        local_time -= timedelta(minutes=self.choice([0, 10]))
        fraction = self.choice(["", "", ".5", ".123456789"])
        return {
            "id": self.choice([None, 0, -1, *range(1, 12)]),
            "content": self.text(),
            "timestamp": self.choice(
                [None] + [f"{local_time:%Y-%m-%dT%H:%M:%S}{fraction}{zone}"] * 9
            ),
            "source": self.choice(["one", "one", "two", "", None]),
        }

    def record(self, topic: str, row: dict) -> dict:
        json_names = {"sender": "from", "recipient": "to", "sent_at": "timestamp"}
        key = row.pop("record_key", "k")
        apply_case = self.choice([str, str, str, str.upper, str.title])
        payload = {
            apply_case(json_names.get(name, name)): item for name, item in row.items()
        }
        if self.random() < 0.2:
            payload.pop(self.choice(list(payload)))
            payload["extra"] = {"id": [1.5, None]}
        value = json.dumps(payload, ensure_ascii=self.random() < 0.5).encode()
        if self.random() < 0.25:
            value = self.choice([*BAD_VALUES, value[:-3]])
        return {
            "topic": topic,
            "record_key": key and key.encode(),
            "record_value": value,
        }

    def topic_records(self) -> list[dict]:
        topic_specs = [
            ("messages", self.message, 250),
            ("blocked_users", self.block_action, 120),
            ("censor-actions", self.word_action, 80),
            ("app-events", self.event, 250),
            ("a/b=c", self.event, 3),
            ("", self.event, 2),
        ]
        rows = [
            self.record(topic, make_row())
            for topic, make_row, count in topic_specs
            for _ in range(count)
        ]
        return self.log(
            [*rows, {**self.record("app-events", self.event()), "partition_no": 9}]
        )

    def receipts(self, records: list[dict]) -> list[dict]:
        delays = [0, 1, 59.999999, 60, 60.000001, -60, -60.000001, 100, 3_600, -4_000]
        rows = [
            {
                "topic": row["topic"],
                "partition_no": row["partition_no"] + (self.random() < 0.02) * 20,
                "log_offset": row["log_offset"] + (self.random() < 0.05),
                "reader": self.choice(
                    ["single-reader", "single-reader", "batch-reader"]
                ),
                "member_id": self.choice(["a", "a", "b", None]),
                "handled_at": row["appended_at"]
                + timedelta(seconds=self.choice(delays)),
            }
            for row in self.choices(records, k=1_200)
            if row["topic"] in ("app-events", "messages")
            and row["partition_no"] != 2
            and row["appended_at"] < at(14 * 86_400)
        ]
        return rows + rows[:30]

    def console_lines(self) -> list[dict]:
        values = [
            value.decode(errors="ignore") for value in BAD_VALUES if value is not None
        ]
        lines = [
            None,
            "",
            "\r",
            ":",
            "no separator",
            "k:{}\r\r",
            ' k :{"content":"a:b"}\r',
        ]
        return [
            {
                "file_id": file_id,
                "line_no": line_no,
                "topic": topic,
                "line": line,
            }
            for file_id, topic in enumerate(
                ["messages", "censor-actions", "app-events", "other"]
            )
            for line_no, line in enumerate(
                lines + [f"😀:{value}" for value in values], 1
            )
        ]

    def user(self) -> dict:
        return {
            "name": self.choice(["A", " A", None]),
            "email": self.choice(["a@x.test", None]),
        }

    def order(self) -> dict:
        return {
            "user_id": self.choice([None, 1, 1, 1, *range(-1, 16)]),
            "product_name": self.choice(["tea", "", None]),
            "quantity": self.choice([None, 0, 1, -(2**31), 2**31 - 1]),
        }

    def change(self) -> dict:
        millis = self.choice([None, -1, 1_741_487_400_000, 1_730_595_600_123])
        amount = self.choice(
            [None, "1.005", "-1.005", "12", "x", "", "9" * 37, "9" * 36 + ".994"]
        )
        schema, table, row = self.choice(
            [
                ("public", "users", {**self.user(), "created_at": millis}),
                (
                    "public",
                    "users",
                    {**self.user(), "tier": self.choice(["gold", None])},
                ),
                ("public", "orders", {**self.order(), "order_date": millis}),
                ("public", "orders", self.order()),
                (
                    "public",
                    "payments",
                    {"order_id": 1, "amount": amount, "created_at": millis},
                ),
                (self.choice(["audit", None, 3]), "users", self.user()),
            ]
        )
        row_id = self.choice([*range(-1, 14), 1, 1, 1, 2**40, None, "3"])
        op = self.choice(["r", "c", "c", "u", "u", "u", "d", "d", "t", "U", None])
        lsn = self.choice(
            [*range(1, 25), 10**6, 10**6 + 1, 2**62, 2**62 + 1, 0, None, 2.0, "3"]
        )
        commit_ts_ms = self.choice([None, *[int(self.moment().timestamp() * 1000)] * 5])
        source = {"schema": schema, "table": table, "lsn": lsn, "ts_ms": commit_ts_ms}
        key = {"id": self.choice([row_id, row_id, 2])}
        value = {
            "before": self.choice([None, {"id": row_id}]),
            "after": (
                None if op == "d" and self.random() < 0.8 else {"id": row_id, **row}
            ),
            "source": {**source, "txId": self.choice([None, 1, 2, 3])},
            "op": op,
        }
        if self.random() < 0.4:
            types = {
                "id": "int64",
                "user_id": "int64",
                "quantity": "int32",
                "name": "string",
            }
            fields = [
                {"field": name, "type": types.get(name)} for name in ["id", "id", *row]
            ]
            value_schema = {
                "fields": [{"field": "before"}, {"field": "after", "fields": fields}]
            }
            value = {
                "schema": self.choice([value_schema, value_schema, None]),
                "payload": value,
            }
            key = {"schema": None, "payload": key}
        data = json.dumps(value).encode()
        escaped = data.replace(b'"users"', b'"\\u0075sers"')
        return {
            "topic": "postgres-cdc.public."
            + self.choice([table, table, table, "users"]),
            "record_key": self.choice(
                [json.dumps(key).encode()] * 5 + [None, b"{", b"\xff"]
            ),
            "record_value": self.choice(
                [data] * 16 + [escaped, data + b"]", self.choice(BAD_VALUES)]
            ),
        }

    def samples(self) -> list[dict]:
        numbers = ["0", "1", "2", "3", "3", "4.5", "-2", "+7", "1e2", "900"]
        numbers += ["NaN", "1e999", "1.", "5\n", " 5", "x", None]
        statuses = ["running", "running", "failed", "paused", "Running", "", None]
        task = "connector=c.1, task="
        series = [
            ("mq.connect", f"type=task-state-metrics, {task}0", "status", statuses),
            ("mq.connect", f"type=task-state-metrics, {task}00", "status", statuses),
            (
                "mq.connect",
                f"type=task-state-metrics, {task}1, more=1",
                "status",
                statuses,
            ),
            (
                "mq.connect",
                "type=task-state-metrics, task=0, connector=d",
                "status",
                statuses,
            ),
            ("mq.connect", f"type=task-source-metrics, {task}0", "poll-total", numbers),
            (
                "mq.connect",
                "type=task-source-metrics, connector=d, task=0",
                "write-total",
                numbers,
            ),
            ("mq.log", "type=Log, name=Size, topic=t", "Value", numbers),
            ("mq.log", "type=Log, name=Size, topic=flat", "Value", ["5"]),
            ("mq.net", "type=Req, name=Ü😀", "99thPercentile", numbers),
            ("mq.net", "name=x, type=Req", "Count", numbers),
            ("mq.net", "type=Req", "wait-avg", ["1", "1", "1", "50"]),
            ("mqxnet", "type=a_b, id=100%", "io-time-ms", numbers),
            ("mq.net", "type=axb, id=100%", "io-time-ms", numbers),
            ("mq.bare", "", "Count", numbers),
        ]
        seconds = [
            0,
            5,
            12.5,
            20.000001,
            32.5,
            59.999999,
            60,
            65,
            70,
            299,
            300,
            305,
            900,
            86_400,
        ]
        rows = [
            {
                "instance": instance,
                "rule_set": rule_set,
                "ts": at(second),
                "domain": domain,
                "properties": properties,
                "attribute": attribute,
                "value": self.choice(value_pool),
            }
            for instance, rule_set in [
                ("a", "connect"),
                ("b", "connect"),
                ("c", "broker"),
            ]
            for domain, properties, attribute, value_pool in series
            for second in [*seconds, *range(1_000, 1_040, 5)]
            if self.random() < 0.9
        ]
        return rows + self.choices(rows, k=80)

    def brokers(self, min_count: int) -> list[int]:
        return self.choices([1, 2, 10], k=self.randint(min_count, 3))

    def description(self) -> str:
        lines = [
            "# saved",
            "Topic: t\tPartitionCount: 3",
            "Topic: t Partition: 7 Leader: 1",
        ]
        for _ in range(self.randrange(6)):
            tokens = [
                *(
                    "Topic:",
                    self.choice(["t", "t", "u.1"]),
                    "Partition:",
                    self.choice("001"),
                ),
                *("Leader:", self.choice(["1", "2", "10", "none", "-1"])),
                *("Replicas:", ",".join(map(str, self.brokers(1)))),
                *("Isr:", ",".join(map(str, self.brokers(0)))),
            ]
            suffix = self.choice(["", "", "", " ", "\t", " x", "\r"])
            lines.append(
                self.choice(["", "\t"])
                + self.choice([" ", "\t  "]).join(tokens)
                + suffix
            )
        return self.choice(["\n", "\r\n"]).join(lines)

    def plan(self) -> str:
        entries = [
            {
                "topic": self.choice(["t", "t", "u.1"]),
                "partition": self.randrange(2),
                "replicas": self.brokers(0),
                **self.choice([{}, {"log_dirs": ["any", "/d"]}, {"log_dirs": []}]),
            }
            for _ in range(self.randrange(4))
        ]
        invalid_fields = [
            {"topic": 1},
            {"partition": "0"},
            {"partition": 1.0},
            {"replicas": [1, None]},
        ]
        if entries and self.random() < 0.2:
            entries.append(
                {**entries[0], **self.choice([*invalid_fields, {"replicas": None}])}
            )
        proposal = json.dumps({"partitions": entries}, indent=self.choice([None, 1]))
        old_plan = '{"partitions":[{"topic":"old","partition":0,"replicas":[1]}]}'
        well_formed = [
            f"{old_plan}\n{HEADING}\n{proposal}\nsaved",
            f"{HEADING}\n{old_plan}\n{HEADING}\r\n{proposal}",
        ]
        malformed = [
            old_plan,
            HEADING,
            f"{HEADING}\n{proposal[:-2]}",
            f"{HEADING}\n{proposal} {{}}",
        ]
        return self.choice(well_formed * 6 + malformed)

    def reports(self) -> list[dict]:
        kinds = self.choices(["describe", "describe", "plan", "other"], k=260)
        return [
            {
                "report_id": report_id,
                "cluster_name": self.choice(
                    ["big", "big", "big", "", f"tiny{report_id % 20}"]
                ),
                "captured_at": self.moment(),
                "kind": kind,
                "body": self.choice(
                    [None]
                    + [self.plan() if kind == "plan" else self.description()] * 12
                ),
            }
            for report_id, kind in enumerate(kinds)
        ]


def make_edge_case_rules() -> list[dict]:
    """Return overlapping metric rules that cover the edge cases of the template syntax."""

    def make_rename_rule(
        pattern: str, name: str | None, *labels: tuple, **overrides: object
    ) -> dict:
        label_structs = [
            {"name": name, "value": value} for name, value in labels
        ] or None
        return {
            "kind": "rename",
            "pattern": pattern,
            "metric_name": name,
            "labels": label_structs,
            **overrides,
        }

    rules = [
        make_rename_rule(
            r"status: (r\w+)", "State_$1", ("s", "$1"), ("s", ""), fixed_value=1.0
        ),
        make_rename_rule(r"connector=(d)(x)?", None),
        make_rename_rule(
            r"name=([^>]*)><>(\d+)th", "P$20-$1", ("Q-$2", "0.$2"), ("q_99", "$0\\$9$")
        ),
        make_rename_rule(
            r"type=(\w+)",
            "$1${env:X}",
            ("a", "1"),
            ("a0", "'"),
            ("a", "$1"),
            (None, "v"),
        ),
        make_rename_rule(
            r"(?i)MQ\.BARE<><>count: \d+\z|^never", "bare", value_factor=0.5
        ),
        make_rename_rule(r"type=Req", "shadowed"),
        {"kind": "note", "pattern": "("},
        {"kind": "exclude", "pattern": "mq.net:type=Req,name=*"},
        {"kind": "exclude", "pattern": "mq*:id=100%,type=a_b"},
        {"kind": "exclude", "pattern": "*.connect:more=*,*"},
    ]
    all_rules = [{"rule_set": "connect", **rule} for rule in rules]
    all_rules += [
        {"rule_set": "broker", "lower_labels": True, **rule} for rule in rules[2:-1]
    ]
    return [{"rule_id": index - 3, **rule} for index, rule in enumerate(all_rules)]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every archive table, keyed by table name."""
    generator = _ArchiveGenerator(seed)
    records = generator.topic_records()
    return {
        "chat_messages": generator.log(generator.messages()),
        "block_actions": generator.log([generator.block_action() for _ in range(200)]),
        "word_actions": generator.log(
            [generator.word_action() for _ in range(100)], partitions=1
        ),
        "topic_records": records,
        "consumer_receipts": generator.receipts(records),
        "console_lines": generator.console_lines(),
        "events": [
            {
                "event_id": index % 11 - 1,
                "ts": generator.choice(WALL_TIMES),
                "props": generator.text(),
            }
            for index in range(60)
        ],
        "shop_users": [
            {
                "id": user_id,
                **generator.user(),
                "created_at": generator.choice(WALL_TIMES),
            }
            for user_id in range(0, 20, 2)
        ],
        "shop_orders": [
            {
                "id": order_id,
                **generator.order(),
                "order_date": generator.choice(WALL_TIMES),
            }
            for order_id in range(-9, 60, 2)
        ],
        "change_records": generator.log(
            [generator.change() for _ in range(600)], partitions=2
        ),
        "metric_samples": generator.samples(),
        "metric_rules": make_edge_case_rules(),
        "admin_reports": generator.reports(),
        "record_reads": [
            {**row, "read_at": at(generator.choice([-1, 0, 43_199, 43_200]))}
            for row in records[20:]
        ],
    }
