"""Synthetic test rows, many of them deliberately corrupted, that are appended to the sample tables."""

import json
import math
import random
from datetime import datetime, timedelta

from plantcast.schema import PUBLISHED_COLUMNS, QUANTITY, RECORD_COLUMNS
from plantcast.settings import STANDARD_FEATURES
from tests.helpers import make_orders, make_record

END = datetime(2024, 5, 31, 12)
# Plant history lengths in weeks, on both sides of the longest rolling window, plus one longer than a year.
AGES = {f"Y{weeks}": weeks for weeks in (1, 2, 3, 4, 5, 6, 7, 9, 14, 60)}
ITEMS = [
    "B",
    "a",
    " A",
    "C\N{NO-BREAK SPACE}",
    "",
    "007",
    "É",
    "Z",
    "\N{FULLWIDTH TILDE}",
    "\N{NUT AND BOLT}",
    None,
]
PATHS = [
    "M.Metal.Bolt.Hex",
    "M. metal .Bolt.Hex",
    "M.Wood.Beam.Oak",
    "M..x.",
    "M.Short",
    "",
    None,
]
UNITS = ["ea", "EA\t", "kg", None]
HEADER = ",".join(RECORD_COLUMNS)


def purchase_records() -> list[dict]:
    """Generate records for new plants with unusual codes, ties, duplicates, boundary values and nulls in each column."""
    rng, rows = random.Random(1), []
    for org, weeks in AGES.items():
        start = END - timedelta(days=7 * weeks - 1)
        rows.append(make_record("B", start.isoformat(), org=org))
        for item in ITEMS:
            for i in range(rng.randint(10, 16) + weeks // 4):
                timestamp = END - timedelta(hours=12 * rng.randrange(14 * weeks - 2))
                attributes = {
                    "category_name": rng.choice(PATHS),
                    "description": rng.choice(["bolt", "Bolt", "", None]),
                    "uom": rng.choice(UNITS),
                }
                quantity = rng.randint(1, 160) / 4
                rows.append(
                    make_record(
                        item,
                        timestamp.isoformat(),
                        quantity,
                        org=org,
                        run_no=i * 60,
                        **attributes,
                    )
                )
    rows += [
        make_record("B", "2024-05-20", quantity, org="Y9")
        for quantity in (0.0, -1.0, math.nan, math.inf, -math.inf)
    ]
    rows += [
        make_record("B", "2024-05-20", org="Y9") | {name: None}
        for name in RECORD_COLUMNS
    ]
    rows += [
        make_record("B", "2024-05-20", org="Y9", category_name="a.b.c.d.e"),
        dict.fromkeys(RECORD_COLUMNS),
    ]
    dst_and_week_boundaries = [
        "2024-03-10 02:30",
        "2023-11-05 01:30",
        "2024-03-16 11:59:59.999999",
    ]
    rows += [
        make_record("B", timestamp, org="Y60") for timestamp in dst_and_week_boundaries
    ]
    rows += make_orders(12, "STEADY", org="Y9", description=None) + make_orders(
        2, "STEADY", "2024-04-01", org="Y9"
    )
    return rows + rows[::7]


def random_csv(rng: random.Random) -> str:
    """Generate random text from CSV special characters. About half of the results are loadable."""
    tokens = [
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        "\\",
        " ",
        "a",
        "é",
        '"x,\ny"',
        '"q""r"',
        "\N{BYTE ORDER MARK}",
    ]
    header = rng.choice(
        [
            "org,UOM,z,a,z,description\n",
            '"org","a\nb",,uom\r\n',
            "\n\norg,item_code,x,y\n",
            "",
        ]
    )
    return header + "".join(rng.choices(tokens, k=rng.randrange(14)))


def extract_files() -> list[dict]:
    """Generate files covering CSV parsing edge cases, type conversion edge cases and random text."""
    dates = [
        "2024-02-29",
        "2023-02-29",
        "2024-01-01T23:59:59",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
    ]
    dates += [
        "2024-1-1",
        " 2024-01-01",
        '"2024-01-01\n"',
        "2024-01-01 10:00",
        "0000-01-01",
        "2024-03-10 02:30:00",
        "",
    ]
    numbers = [
        "+40",
        "1.5E2",
        '"1,250"',
        "NaN",
        "1e999",
        "-0",
        ".5",
        "5.",
        "1d",
        " 1",
        "\N{FULLWIDTH DIGIT ONE}",
        "",
    ]
    typed_lines = [f"P,I,{date},1,a.b,d,ea,1,2" for date in dates]
    typed_lines += [
        f"P,007,2024-01-01,{number},a.b,d,ea,{number},{'9' * 19}" for number in numbers
    ]
    contents = {
        "demand/typed.csv": "\n".join([HEADER, *typed_lines]),
        "demand/50% + more (1).csv": "\N{BYTE ORDER MARK}"
        + HEADER.upper()
        + "\r\n\r\nP,I\r\n",
        "demand/long field.csv": 'org,description\nP,"' + 'a""b,\n' * 50_000 + '"tail',
        "demand/ü/header only.csv": HEADER,
        "demand/nothing.csv": "",
        "demand/blank.csv": "\N{BYTE ORDER MARK}\r\n\n",
        "demand/failed.csv": None,
        "demand/surplus.csv": "org,uom\nP,ea,\n",
        "demand/unclosed.csv": 'org,uom\nP,ea\n\n"P,ea\n',
        "demand/upper.CSV": HEADER,
        "demands/other.csv": None,
    }
    rng = random.Random(2)
    contents |= {f"demand/random/{i}.csv": random_csv(rng) for i in range(300)}
    return [
        {"object_name": name, "modified_at": END, "content": content}
        for name, content in contents.items()
    ]


def payload(at: str = "2024-05-20T10:00:00", **changes) -> str:
    """Return a purchase record serialized as JSON."""
    return json.dumps(make_record("b", org="Y9") | {"collection_date": at} | changes)


def purchase_feed() -> list[dict]:
    """Generate messages with wrong types, malformed or non-standard JSON, and one that starts a new latest week."""
    valid = payload()
    payloads = [
        valid,
        valid,
        f" {valid}\n",
        payload("2024-06-02T13:00:00"),
        payload("2024-03-10T02:30:00", org="Y60"),
    ]
    payloads += [
        valid + suffix
        for suffix in (" x", "}", "]", "," + valid, valid, ',{"seal":"1"}]')
    ]
    payloads += [
        None,
        "",
        "null",
        "17",
        "{}",
        f"[{valid}]",
        valid.replace('"', "'"),
        valid[:-1],
        valid[:-1] + ",}",
    ]
    payloads += [
        valid.replace("org", "ORG"),
        valid.replace("bolt", "a\tb"),
        valid.replace("bolt", "a\\xb"),
    ]
    payloads += [
        payload(seal=[1, {}], description='é "\N{NUT AND BOLT}"\n'),
        valid[:-1] + ',"x":1,"x":2,"uom":"kg"}',
    ]
    payloads += map(
        payload,
        [
            "2024-02-30T10:00:00",
            "2024-05-20 10:00:00",
            "2024-05-20",
            "2024-05-20T10:00:00Z",
        ],
    )
    edge_values = [None, 17, 0, -2.5, 3.0, "12", True, [1], {"a": 1}]
    payloads += [
        payload(**{name: value}) for name in RECORD_COLUMNS for value in edge_values
    ]
    payloads += [
        payload(run_no=2**63 - 1),
        payload(run_no=2**63),
        payload(org="BIG", **{QUANTITY: 10**30}),
    ]
    payloads += [
        payload(**{QUANTITY: math.nan}),
        valid.replace("1.0", "1e999"),
        valid.replace("1.0", "25e-1"),
    ]
    first_received_at = datetime(2024, 5, 20, 9, 59, 59, 500_000)
    return [
        {
            "message_id": -i,
            "received_at": first_received_at + timedelta(days=i % 9),
            "payload": text,
        }
        for i, text in enumerate(payloads, 1)
    ]


def published_forecasts() -> list[dict]:
    """Generate forecasts with unparseable values, duplicate rows, overlapping weeks and text that needs quoting."""
    base_row = dict(
        zip(
            PUBLISHED_COLUMNS,
            ["2024-05-13 05:00:00", "Y9", "B", "7", "2024-05-18", "2.5"],
        )
    )
    variations = {
        "run_date": [
            "2024-02-30 05:00:00",
            "2024-05-13T05:00:00",
            "2024-03-10 02:30:00",
            "../x",
        ],
        "item_code": [
            " 007 ",
            'a,"b"\\',
            "two\nlines\r\nand\rmore",
            "",
            "x" * 255,
            "x" * 256,
        ],
        "week_number": ["8", "10", "007", "-1", "1234567890", "7 "],
        "start_week_date": [
            "2024-05-15",
            "2024-05-25",
            "2024-06-05",
            "2024-05-32",
            "2024-5-18",
        ],
        QUANTITY: ["2.50", "3.1e-06", "nan", "-1", "+1", "1e999", "", None],
    }
    return [base_row, base_row] + [
        base_row | {name: value}
        for name, values in variations.items()
        for value in values
    ]


def random_tree(rng: random.Random, depth: int) -> dict:
    """Build a full tree that often splits on rolling means, since these carry over between items in new plants."""
    categories = {
        "item_code": ["A", "É", "NA"],
        "uom": ["EA"],
        "cn_2": ["METAL", ""],
        "is_live": ["1"],
    }
    features = [
        *STANDARD_FEATURES.numeric,
        *categories,
        *["rolling_avg_4", "rolling_avg_8"] * 6,
    ]
    nodes = []

    def build_subtree(levels: int) -> int:
        node_index = len(nodes)
        nodes.append(node := {"value": rng.uniform(-5, 5)})
        if levels:
            feature = node["feature"] = rng.choice(features)
            split_categories = categories.get(feature)
            node |= (
                {"categories": split_categories}
                if split_categories
                else {"threshold": rng.uniform(-1, 1)}
            )
            node |= {
                "yes_node": build_subtree(levels - 1),
                "no_node": build_subtree(levels - 1),
            }
        return node_index

    build_subtree(depth)
    return {"nodes": nodes}


def random_model(org: str, anchor: datetime = END) -> dict:
    """Build a saved model with random trees, one of which is a single leaf."""
    rng = random.Random(org)
    return {
        "org": org,
        "trained_at": END,
        "anchor_ts": anchor,
        "base_score": 12.0,
        "scaler": [
            {"feature": name, "mean": 7.0, "scale": 9.0}
            for name in reversed(STANDARD_FEATURES.numeric)
        ],
        "trees": [random_tree(rng, depth) for depth in [0] + [4] * 12],
    }


def saved_models() -> list[dict]:
    """Generate models for all but one synthetic plant, anchored before, within and after the plants' date ranges."""
    anchors = {
        org: END - timedelta(weeks=age + 1) for org, age in AGES.items() if org != "Y7"
    }
    anchors |= {"Y2": END + timedelta(days=9), "Y14": END - timedelta(days=20, hours=5)}
    return [random_model(org, anchor) for org, anchor in anchors.items()]


def plants() -> list[dict]:
    """Return one of the synthetic plants, with a null division."""
    return [{"org": "Y9", "plant_name": "Trial Works", "division": None}]


GENERATORS_BY_TABLE = {
    generator.__name__: generator
    for generator in (
        purchase_records,
        extract_files,
        purchase_feed,
        published_forecasts,
        saved_models,
        plants,
    )
}
