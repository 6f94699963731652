"""Generate small versions of all input tables in which nearly every row is an edge case.

All data is synthetic, including the credentials and the corrupted lines.
"""

import math
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from metricframes.model import FIELDS, KINDS, measurement_name
from tests.builders import COLUMNS, arrow_table, at

FAKE_PASSWORD = "made-up-password"

REGISTRY_IDS = [1, 1, 1, 2, 3, 4, 5, 6, 7, 8, -9, 2**40]

EDGE_CASE_NAMES = [
    *[
        "",
        " ",
        ".",
        "a",
        "a.value",
        "a.",
        ".a",
        "a..b",
        "time",
        "a.time",
        "a.Time",
        "a.time_",
    ],
    *[
        "app-",
        "app-1.x",
        "app-1..",
        "App-1.2.x",
        "q d,z=b",
        "two\nlines.x",
        "Größe.队列🙂",
        "z\uffff",
    ],
    *["ends\\", "c:\\new\\, x", 'say "x=NaN, "', "cr\r.x", "jvm.heap.used"],
]
KNOWN_NAMES = {
    "gauge": [
        "jvm.heap.used",
        "jvm.heap.max",
        "jvm.cpu.load",
        "jvm.gc.time",
        "lifecycle.state",
    ],
    "counter": ["pool.queued"],
    "histogram": ["fetch.blockBytes"],
    "meter": ["io.recordsIn"],
    "timer": ["task.runTime"],
}
EDGE_CASE_DOUBLES = [math.nan, math.inf, -math.inf, 0.0, -1.5, 1e-7, 2.5e21, None]
EDGE_CASE_TEXTS = [
    "",
    "NaN",
    "RUNNING",
    "running",
    'a "b", c=NaN d\\',
    "x\ny\\n",
    "é🙂",
    None,
]

# Most timestamps fall in the 20-minute window around midnight.
_EARLIEST, _LATEST = -600, 600


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    chance = Random(seed)
    generators = {
        "observations": _observations,
        "registries": _registries,
        "sink_settings": _sink_settings,
        "report_requests": _report_requests,
        "task_runs": _task_runs,
        "metric_points": _metric_points,
        "spooled_lines": _spooled_lines,
        "write_attempts": _write_attempts,
        "filter_rules": _filter_rules,
        "metric_registrations": _metric_registrations,
    }
    for name, generate_rows in generators.items():
        rows = generate_rows(chance)
        chance.shuffle(rows)
        pq.write_table(arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    for name in COLUMNS:
        pq.write_table(arrow_table(name, []), output_dir / f"{name}.parquet")
    return str(output_dir)


def _random_seconds(chance: Random) -> float:
    """Return a random offset in seconds, often on a time boundary or a microsecond before it."""
    whole_seconds = chance.randrange(_EARLIEST, _LATEST, chance.choice([1, 1, 5, 60]))
    return whole_seconds + chance.choice(
        [0, 0, -1e-6, 0.0005, round(chance.random(), 6)]
    )


def _inject_nulls(chance: Random, row: dict, *columns: str) -> dict:
    return row | {name: None for name in columns if chance.random() < 0.03}


def _with_duplicates(chance: Random, rows: list[dict]) -> list[dict]:
    return rows + chance.choices(rows, k=len(rows) // 10) + rows[:1] * 30


def _observations(chance: Random) -> list[dict]:
    def generate_values(kind: str, name: str) -> dict:
        if name.endswith("cpu.load") and chance.random() < 0.9:
            return {
                "value_double": chance.choice(
                    [0.8, 0.9, 0.85, 0.95, 0.99, chance.random()]
                )
            }
        if name.endswith("state"):
            return {"value_string": chance.choice(["RUNNING"] * 5 + EDGE_CASE_TEXTS)}
        if kind == "gauge" and "jvm" not in name:
            candidates = {
                "value_long": chance.choice([7, 7, 2**53 + chance.randrange(99), -1]),
                "value_double": chance.choice(EDGE_CASE_DOUBLES),
                "value_string": chance.choice(EDGE_CASE_TEXTS),
                "value_bool": chance.random() < 0.5,
            }
            return dict(
                chance.sample(
                    sorted(candidates.items()), chance.choice([0, 1, 1, 1, 2])
                )
            )
        max_value = chance.choice([3, 3, 2_000, 10**7, 10**11])
        value = chance.choice(
            [chance.randint(-max_value // 3, max_value)] * 6 + [0, 1_000, 2_000, None]
        )
        return {"value_long": value, "value_double": chance.choice([None] * 9 + [0.5])}

    rows = []
    for seq in range(3_600):
        registry_id, kind = chance.choice(REGISTRY_IDS), chance.choice(
            [*KINDS, "gauge", "gauge"]
        )
        name = f"app-{registry_id % 3}.{registry_id}.{chance.choice(KNOWN_NAMES[kind])}"
        if registry_id in (1, 2) and chance.random() < 0.4:
            name = chance.choice(EDGE_CASE_NAMES)
        seconds = _random_seconds(chance) + (
            2_000 if registry_id == 3 and chance.random() < 0.3 else 0
        )
        delay = chance.choice(
            [0.2] * 12 + [0, 10, 10.000001, 60, 60.000001, 30_000, -4, -700]
        )
        row = dict(
            seq=chance.choice([seq, -seq - 1, seq + 2**60]),
            registry_id=registry_id,
            ts=at(seconds),
            received_at=at(seconds + delay),
            kind=chance.choice([kind] * 40 + [kind.title(), f" {kind}", ""]),
            metric_name=name,
        )
        rows.append(
            _inject_nulls(
                chance, row | generate_values(kind, name), "ts", "kind", "metric_name"
            )
        )
    return _with_duplicates(chance, rows)


def _registries(chance: Random) -> list[dict]:
    rows = [
        (1, "app-a", "etl", "executor", 1, "n1", at(-605.0004), None, None),
        (2, "app-a", "etl", "executor", 2, "n2", at(-300), at(300), "out_of_memory"),
        (3, "app-a", "ETL", "executor", 3, None, at(-600), at(900), "finished"),
        (4, "app-a", None, "executor", 4, "n1", at(-600.25), at(410), "preempted"),
        (5, "app-b", "etl", "executor", 1, "n2", at(-300), at(-400), "finished"),
        (6, "", "etl", "driver", None, "", at(-300), at(600), "finished"),
        (7, None, None, "worker", None, "n3", at(-550), None, None),
        (8, None, "etl", "executor", 1, "n3", at(0), at(500), "Out_of_memory"),
        (-9, "app-c", "etl", "worker", None, None, at(-590), at(590), None),
        (99, "app-c", "etl", "executor", 1, "n4", at(-900), at(0), "finished"),
    ]
    return [dict(zip(COLUMNS["registries"], values)) for values in rows]


def _sink_settings(chance: Random) -> list[dict]:
    fixed_rows = [
        (1, "a.example", "8086", None, None, None, None, None),
        (2, "a.example", "+08086", "", "user", FAKE_PASSWORD, "+7", "sEcOnDs"),
        (3, "", "-1", "a/b=c é", "", "", "1", "MINUTES"),
        (4, "A.example", "1", "..", None, FAKE_PASSWORD, "2000001000", "nanoseconds"),
        (5, "a.example", "1", "metrics", None, None, "12500", "milliseconds"),
        (6, "b.example", "1", None, None, None, "2147483647", "days"),
        (7, None, "1", "metrics", None, None, "3", None),
        (-9, "b.example", "1 ", None, None, None, "30", None),
    ]
    numbers = [
        "",
        " 5",
        "5\n",
        "1.0",
        "٣",
        "2147483648",
        "-2147483648",
        "0",
        "999",
        "1000",
        None,
    ]
    units = [
        "",
        "second",
        "ſeconds",
        "mİnutes",
        "Days",
        "milliseconds",
        " seconds",
        None,
    ]
    fuzzed_rows = [
        (
            100 + n,
            chance.choice(["h"] * 9 + [None]),
            chance.choice(["1"] * 30 + numbers),
        )
        + (None, None, FAKE_PASSWORD, chance.choice(numbers), chance.choice(units))
        for n in range(150)
    ]
    return [
        dict(zip(COLUMNS["sink_settings"], values))
        for values in fixed_rows + fuzzed_rows
    ]


def _report_requests(chance: Random) -> list[dict]:
    requests = [
        (chance.choice([*REGISTRY_IDS, 99]), at(_random_seconds(chance)))
        for _ in range(40)
    ]
    requests += [
        *requests[:4],
        (1, None),
        (1, at(-9_000)),
        (2, at(90_000)),
        (1, at(0.3)),
        (1, at(0.6)),
    ]
    return [
        dict(request_id=n, registry_id=registry_id, requested_at=timestamp)
        for n, (registry_id, timestamp) in enumerate(requests)
    ]


def _task_runs(chance: Random) -> list[dict]:
    rows = [
        dict(
            task_id=n,
            registry_id=chance.choice(REGISTRY_IDS),
            stage_no=1,
            launched_at=at(n),
            finished_at=chance.choice([at(n + 1.000001), at(n), at(n - 1), None]),
            outcome=chance.choice(["success", "Failed", "", None]),
            records_read=chance.choice([0, -4, 2**62, None]),
            cpu_share=chance.choice([0.1, *EDGE_CASE_DOUBLES]),
            cost_units=chance.choice(
                [Decimal("12345678.1234"), Decimal("-0.0001"), None]
            ),
            speculative=chance.choice([True, False, None]),
            spill_bytes=chance.choice([[], [None], [3, None, 2**62], None]),
            peak_memory=chance.choice(
                [{}, {"offheap_bytes": 2}, {"heap_bytes": 1}, None]
            ),
        )
        for n in range(60)
    ]
    return _with_duplicates(chance, rows)


def _metric_points(chance: Random) -> list[dict]:
    unit_labels = {
        "rate_unit": [
            "events/second",
            "calls/nanosecond",
            "calls/day",
            "events/seconds",
            None,
        ],
        "duration_unit": ["milliseconds", "nanoseconds", "days", "Seconds", None],
    }
    generators = {
        "long": lambda key: chance.choice([5, 5, 9, -2, 2**53 + 1]),
        "double": lambda key: chance.choice([1.25] * 60 + EDGE_CASE_DOUBLES),
        "string": lambda key: chance.choice(unit_labels.get(key, EDGE_CASE_TEXTS)),
        "bool": lambda key: chance.choice([True, False, None]),
    }

    def generate_fields(kind: str, field_type: str) -> dict | None:
        keys = list(FIELDS.get(kind, {}).get(field_type, ()))
        if kind not in FIELDS or chance.random() < 0.1:
            keys = chance.sample(
                ["value", "count", "", "a b", "Z", "é", "k\\", "k,="], 2
            )[: chance.randrange(3)]
        chance.shuffle(keys)
        return {key: generators[field_type](key) for key in keys} or chance.choice(
            [{}, None]
        )

    rows = []
    for point_id in range(900):
        kind = chance.choice(KINDS)
        tags = {"metricsTag": chance.choice(["shared"] * 60 + [*EDGE_CASE_NAMES, None])}
        tags |= chance.choice(
            [{}] * 8 + [{"z one": "b=2", "": "x", "A": ""}, {"rack": None}]
        )
        row = dict(
            registry_id=chance.choice(REGISTRY_IDS),
            measurement=chance.choice(
                [measurement_name(kind)] * 20 + _EDGE_CASE_MEASUREMENTS
            ),
            point_time=at(_random_seconds(chance)),
            tags=tags,
            **{
                f"{field_type}_fields": generate_fields(kind, field_type)
                for field_type in generators
            },
        )
        row = _inject_nulls(chance, row, "measurement", "point_time", "tags")
        row_or_duplicate = (
            chance.choice(rows) if rows and chance.random() < 0.1 else row
        )
        rows.append(row_or_duplicate | {"point_id": point_id**5 - 1_000})
    return rows


_EDGE_CASE_MEASUREMENTS = [
    "SparkMetrics",
    "SparkMetrics",
    "Team M,v=2-Counter",
    "",
    "#m\\",
    "a\nb",
]


def _spooled_lines(chance: Random) -> list[dict]:
    valid_lines = [
        r'm,metricsTag=a.b,z=1 count=5i,mean=-1.5e3,unit="a\"b\\n\n\t, c=d",ok=true 1704067200000',
        r"m\ 1\,=x,metricsTag=q\ d\,z\=b\n,metricsTag=last\\,x a\ b=1,a\ b=2i,c\d=false 0",
        'm "k"=9223372036854775807i,k=-9223372036854775808i,s="",é🙂=0.5E-3 9999999999999',
        f'm,t=v s="{"x\\\\" * 20_000}",{",".join(f"k{n}={n}i" for n in range(300))} 7',
    ]
    malformed_lines = [
        "m v=9223372036854775808i 1",
        "m v=1e999 1",
        "m v=NaN 1",
        "m v=1i",
        "m v=1i 1\n",
    ]
    malformed_lines += [
        "m v=1i 17040672000000",
        "m,t= v=1 1",
        "m,t=a=b v=1 1",
        "m  v=1 1",
        " ",
        "m v=1d 1",
    ]
    lines = [*valid_lines, *valid_lines[:1], *malformed_lines, None, "", "# comment"]
    for _ in range(400):
        line = chance.choice(valid_lines[:3])
        offset = chance.randrange(len(line))
        lines.append(
            line[:offset]
            + chance.choice('\\", =i.e-x1')
            + line[offset + chance.randrange(3) :]
        )
    return [
        dict(line_id=n, registry_id=1, line_text=text) for n, text in enumerate(lines)
    ]


def _write_attempts(chance: Random) -> list[dict]:
    rows = []
    for attempt_id in range(300):
        seconds = chance.randrange(-4_000, 4_000, 60) + chance.choice(
            [0, 0, 0, 0.000001]
        )
        row = dict(
            attempt_id=attempt_id,
            registry_id=chance.choice(REGISTRY_IDS),
            report_time=at(seconds),
            attempt_no=1,
            sent_at=at(seconds + chance.choice([0, 59.999999])),
            elapsed_ms=chance.choice([4, 60_000, None]),
            n_points=chance.choice([3, 2**31 - 1, None]),
            body_bytes=chance.choice([100, None]),
            http_status=chance.choice([199, 200, 299, 300, 500, None]),
        )
        rows.append(row)
    return _with_duplicates(chance, rows)


def _filter_rules(chance: Random) -> list[dict]:
    rules = [
        (-1, "allow", "gauge", "suffix", ".value"),
        (2, "deny", None, "prefix", "a."),
        (3, "deny", None, "equals", ""),
        (4, "deny", "meter", "contains", ""),
        (5, "deny", None, "contains", None),
        (6, "deny", None, "regex", "a"),
        (7, "Deny", None, "contains", "\\"),
        (8, "deny", None, "contains", "%"),
        (9, "deny", "Timer", "suffix", "runTime"),
        (2**40, "deny", None, "contains", "队列"),
    ]
    return [dict(zip(COLUMNS["filter_rules"], values)) for values in rules]


def _metric_registrations(chance: Random) -> list[dict]:
    return [
        dict(
            registration_id=n, registry_id=chance.choice(REGISTRY_IDS), metric_name=name
        )
        for n, name in enumerate([*EDGE_CASE_NAMES, None] * 3)
    ]
