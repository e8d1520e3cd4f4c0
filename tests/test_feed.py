"""Tests for feed message parsing, using Python's JSON parser as the reference."""

import random

from plantcast.schema import RECORD_COLUMNS
from plantcast.sources.feed import parse_messages
from tests import brute_force, odd_rows
from tests.helpers import collect_rows, table


def make_corrupted_payloads(count: int) -> list[str]:
    """Generate synthetic payloads, each corrupted by one random edit."""
    rng = random.Random(3)
    valid = odd_rows.payload()
    payloads = []
    for _ in range(count):
        offset = rng.randrange(len(valid))
        payloads.append(
            valid[:offset]
            + rng.choice(["", *'"{}[],:\\ \n0e-x'])
            + valid[offset + rng.randrange(3) :]
        )
    return payloads


def test_message_validation_and_types_match_strict_json(spark):
    payloads = [
        message["payload"] for message in odd_rows.purchase_feed()
    ] + make_corrupted_payloads(5000)
    rows = collect_rows(
        parse_messages(table(spark, [(text,) for text in payloads], "payload string"))
    )
    assert len(rows) == len(payloads)
    parsed = {
        row["payload"]: (
            {name: row[name] for name in RECORD_COLUMNS} if row["is_valid"] else None
        )
        for row in rows
    }
    mismatches = [
        text for text in payloads if parsed[text] != brute_force.message_record(text)
    ]
    assert not mismatches, "\n".join(map(repr, mismatches))
