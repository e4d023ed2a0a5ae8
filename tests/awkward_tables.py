"""Small edge-case tables in the standard data directory layout. All values are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from farpoint.sources.connections import FIELD_TYPES, NUMERIC_COLUMNS

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
}
_FEATURES = [
    (name, _ARROW_TYPES[dtype])
    for name, dtype in FIELD_TYPES.items()
    if name != "label"
]
_TIME = pa.timestamp("us")

# Values that differ only in case, whitespace or Unicode normalization, and two whose UTF-16 and code point orders differ.
_SERVICES = [
    "web",
    "Web",
    "web ",
    "",
    "caf\u00e9",
    "cafe\u0301",
    "\uff5e",
    "\U0001f600",
    'say "hi"\\',
    "x" * 700,
]
_LABELS = ["benign."] * 6 + [
    "flood.",
    "flood.",
    "Benign.",
    "benign",
    "probe. ",
    "\u00fcbel.",
    None,
]
# The feed spans the start of North American daylight saving time.
_FIRST_ARRIVAL = datetime(2025, 3, 6)
_FEED_DAYS = 7


def _features(rng: random.Random) -> dict:
    row = {}
    for name in NUMERIC_COLUMNS:
        if FIELD_TYPES[name] == "double":
            row[name] = round(rng.random(), 2) if rng.random() < 0.6 else 0.0
        else:
            row[name] = rng.randrange(300) if rng.random() < 0.4 else 0
    return row | {
        "src_bytes": int(rng.lognormvariate(6, 2)),
        "num_outbound_cmds": 0,
        "is_host_login": 1,
        "srv_diff_host_rate": 0.1,
        "protocol_type": rng.choice(["tcp", "tcp", "udp", "icmp"]),
        "service": rng.choice(_SERVICES),
        "flag": rng.choice(["DONE", "DONE", "DONE", "RESET"]),
    }


def _generate_connections(rng: random.Random, n_rows: int) -> list[dict]:
    """Generate random connections: about a third are identical, and some have extreme, null or non-finite values."""
    flood_row = _features(rng)
    rows = [
        dict(flood_row) if rng.random() < 1 / 3 else _features(rng)
        for _ in range(n_rows)
    ]
    edge_cases = [
        {"src_bytes": 4_100_000_000},
        {"src_bytes": 4_100_000_007},
        {"dst_bytes": 3_000_000_000},
        {"duration": -1},
        {"serror_rate": -0.0},
        {"service": "only once"},
        {"service": "only unusable", "count": None},
        {"serror_rate": float("nan")},
        {
            "rerror_rate": float("inf"),
            "same_srv_rate": float("-inf"),
            "duration": None,
            "flag": None,
        },
        {"protocol_type": None},
        dict.fromkeys(flood_row),
    ]
    rows += [_features(rng) | overrides for overrides in edge_cases]
    rng.shuffle(rows)
    return rows


def _to_csv_line(record: dict) -> str:
    return ",".join(
        "" if record[name] is None else str(record[name]) for name in FIELD_TYPES
    )


def _generate_csv_lines(rng: random.Random) -> list[str | None]:
    valid_row = _features(rng) | {"label": "benign."}
    raw_values_by_field = {
        "duration": [
            "+7",
            "-0",
            "0" * 30 + "5",
            "2147483647",
            "2147483648",
            "-2147483648",
            " 1",
            "1.0",
            "?",
            "\u0661",
        ],
        "src_bytes": ["9223372036854775808", "12x", "1e3", "+"],
        "serror_rate": [
            ".5",
            "5.",
            "-1E-2",
            "+0.25",
            "1e999",
            "1e-999",
            ".",
            "1e",
            "NaN",
            "Inf",
            "-Inf",
        ],
        "rerror_rate": ["0x1p0", "1d"],
        "service": [
            '"quoted',
            "\0nul",
            "a\uffffb",
            " padded ",
            "#hash",
            "back\\",
            "new\nline",
            "tab\t",
        ],
        "label": ["", "return.\r\r", "mid\rdle.", "feed.\n", " "],
    }
    lines = [
        _to_csv_line(row | {"label": rng.choice(_LABELS)})
        for row in _generate_connections(rng, 900)
    ]
    lines += [
        _to_csv_line(valid_row | {name: value})
        for name, values in raw_values_by_field.items()
        for value in values
    ]
    lines += [
        _to_csv_line(valid_row | {"land": "x", "hot": "y"}),
        _to_csv_line(valid_row) + ",",
        _to_csv_line(valid_row) * 200,
        _to_csv_line(valid_row)[:40],
    ]
    lines += [
        None,
        "",
        "   ",
        "\r",
        "  \r",
        "\t",
        "\r\r",
        "# capture resumed, 12 packets lost",
        "," * 41,
    ]
    lines += [line + "\r" for line in lines[:40]]
    rng.shuffle(lines)
    return lines


def _generate_feed(rng: random.Random) -> list[dict]:
    rows = _generate_connections(rng, 400)
    rows += [
        _features(rng) | unseen_values
        for unseen_values in (
            {"service": "new"},
            {"flag": ""},
            {"num_outbound_cmds": 9},
        )
    ]
    rows += [_features(rng) | {"service": "new", "hot": None}]
    for i, row in enumerate(rows):
        arrived_at = _FIRST_ARRIVAL + timedelta(
            seconds=rng.uniform(0, _FEED_DAYS * 86_400)
        )
        seen_at = rng.choice(
            [
                arrived_at,
                arrived_at - timedelta(days=2),
                arrived_at + timedelta(hours=1),
                None,
            ]
        )
        row.update(conn_id=7 * i - 50, seen_at=seen_at, arrived_at=arrived_at)
    for row in rows[:5]:
        row["seen_at"] = datetime(2025, 3, 9, 2, 30)
    rows += rng.sample(rows, 40) + [rows[-3]] * 200 + [rows[-1]]
    rng.shuffle(rows)
    return rows


def _generate_verdicts(rng: random.Random, feed: list[dict]) -> list[dict]:
    """Generate verdicts, including timestamp ties, duplicates, orphans and ones that predate their connection."""
    conn_ids = [row["conn_id"] for row in feed[:150]] + [999_999]
    rows = [
        {
            "verdict_id": verdict_id,
            "conn_id": rng.choice(conn_ids),
            "label": rng.choice(_LABELS),
            "decided_at": _FIRST_ARRIVAL
            + timedelta(days=rng.randrange(-1, _FEED_DAYS + 1)),
        }
        for verdict_id in rng.sample(range(1_000), 250)
    ]
    return rows + rows[:20]


def _generate_center_sets(rng: random.Random) -> list[dict]:
    rows = []
    for k in (20, 40, 60, 80, 90, 100, 120, 150, 180, 210, 240, 270):
        centers = [_features(rng) for _ in range(k)]
        for center in centers:
            center.update(
                {name: center[name] * rng.uniform(0.9, 1.0) for name in NUMERIC_COLUMNS}
            )
        centers[11] = centers[4]
        centers[7]["service"] = "unheard of"
        rows += [
            center | {"k": k, "cluster": cluster}
            for cluster, center in enumerate(centers)
        ]
    rng.shuffle(rows)
    return [row | {"center_id": i} for i, row in enumerate(rows)]


def _generate_embeddings(rng: random.Random) -> list[dict]:
    """Generate embeddings of two equally common dimensions, plus null, empty and non-finite arrays."""
    embeddings = [
        [rng.gauss(0, 1) for _ in range(dim)] for dim in (5, 8) for _ in range(60)
    ]
    embeddings += [
        embeddings[0],
        embeddings[-1],
        None,
        [],
        [1.0, None, 0.0, 0.0, 0.0],
        [float("nan")] * 8,
        [float("inf")] * 8,
    ]
    return [
        {"vec_id": i, "embedding": embedding, "label": i % 3}
        for i, embedding in enumerate(embeddings)
    ]


def _generate_line_items(rng: random.Random) -> list[dict]:
    rows = [
        {
            "l_orderkey": rng.randrange(100),
            "l_linenumber": rng.choice([1, 2, None]),
            "l_quantity": float(rng.randrange(1, 50)),
            "l_extendedprice": round(rng.uniform(900, 100_000), 2),
            "l_discount": rng.choice(
                [0.0, 0.02, 0.05, 0.1] * 20 + [None, float("nan")]
            ),
            "l_tax": rng.randrange(9) / 100,
            "l_returnflag": rng.choice(["A", "N", "R"] * 20 + [None]),
            "l_linestatus": "O",
        }
        for _ in range(900)
    ]
    return rows + rows[:100]


def write_edge_case_tables(output_dir: Path) -> None:
    """Write all input tables for the built-in queries as Parquet files."""
    rng = random.Random(7)
    history = [
        row | {"record_id": 3 * i - 10, "label": rng.choice(_LABELS)}
        for i, row in enumerate(_generate_connections(rng, 1_500))
    ]
    lines = [
        {"line_id": 2 * i, "file_name": f"capture-{i // 400}.csv", "line": line}
        for i, line in enumerate(_generate_csv_lines(rng))
    ]
    feed = _generate_feed(rng)
    weights = [
        {"feature": name, **{axis: rng.gauss(0, 1) for axis in ("wx", "wy", "wz")}}
        for name in sorted(NUMERIC_COLUMNS)
    ]

    integer, bigint, double, string = _ARROW_TYPES.values()
    center_features = [
        (name, string if dtype == string else double) for name, dtype in _FEATURES
    ]
    item_numeric_fields = [
        (name, double)
        for name in ("l_quantity", "l_extendedprice", "l_discount", "l_tax")
    ]
    item_string_fields = [("l_returnflag", string), ("l_linestatus", string)]
    tables = {
        "conn_history": (
            history,
            [("record_id", bigint), *_FEATURES, ("label", string)],
        ),
        "conn_lines": (
            lines,
            [("line_id", bigint), ("file_name", string), ("line", string)],
        ),
        "conn_feed": (
            feed,
            [
                ("conn_id", bigint),
                ("seen_at", _TIME),
                ("arrived_at", _TIME),
                *_FEATURES,
            ],
        ),
        "conn_verdicts": (
            _generate_verdicts(rng, feed),
            [
                ("verdict_id", bigint),
                ("conn_id", bigint),
                ("label", string),
                ("decided_at", _TIME),
            ],
        ),
        "center_sets": (
            _generate_center_sets(rng),
            [
                ("center_id", bigint),
                ("k", integer),
                ("cluster", integer),
                *center_features,
            ],
        ),
        "projection_weights": (
            weights,
            [("feature", string), ("wx", double), ("wy", double), ("wz", double)],
        ),
        "embeddings": (
            _generate_embeddings(rng),
            [
                ("vec_id", bigint),
                ("embedding", pa.list_(pa.float32())),
                ("label", integer),
            ],
        ),
        "lineitem": (
            _generate_line_items(rng),
            [
                ("l_orderkey", bigint),
                ("l_linenumber", integer),
                *item_numeric_fields,
                *item_string_fields,
            ],
        ),
    }
    for name, (rows, fields) in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(fields)),
            output_dir / f"{name}.parquet",
        )
