"""Tests for merging exports from other systems into the purchase history. All exports are synthetic."""

import math
from datetime import datetime

from plantcast.schema import RECORD_COLUMNS
from plantcast.sinks.history import PurchaseHistory
from plantcast.storage.versions import VersionedFolder
from tests.helpers import assert_same_rows, make_record, records_table
from tests.odd_rows import HEADER
from tests.test_extracts import write_files


def make_export_csv(*records: str) -> str:
    return "\n".join(
        [
            HEADER,
            *(
                f"EAST,{fields},MAT.Metal.Bolt.Hex,bolt,ea,202405,1"
                for fields in records
            ),
        ]
    )


def test_merge_adds_only_new_records_and_is_idempotent(spark, folder):
    existing_rows = [
        make_record("OLD", "2024-04-25"),
        make_record("OLD", "2024-04-25"),
        make_record("NAN", quantity=math.nan),
        make_record(at=None),
    ]
    files = {
        "demand/north/_a.csv": make_export_csv(
            "OLD,25/04/2024,1.0", "NAN,1/5/2024,", "NEW,3/4/2024,05", "BAD,3/4/2024,tbd"
        ),
        "demand/north/b 10:30.csv": make_export_csv(
            "NEW,03/04/2024,5", "LATE,05/04/2024 08:15:00,2", "LATE,5/4/2024 08:15:00,2"
        ),
        "demand/.south/c.csv": make_export_csv(
            'FAR,"April 9, 2024",3', 'FAR,"May 1, 2024",3', "BAD,2024-04-09,3"
        ),
        "demand/.south/d.csv": make_export_csv("BAD,pending,1"),
        "demand/.south/e.csv": None,
    }
    write_files(f"{folder.path}/bucket", files)
    PurchaseHistory(folder / "history").load(
        "warehouse", records_table(spark, existing_rows)
    )

    def merge(change_id: str):
        return PurchaseHistory(folder / "history").merge_exports(
            change_id, folder / "bucket", folder
        )

    for _ in range(2):
        added_df = merge("june").select(
            "object_name", "record_no", "collection_date", "ambiguous_date"
        )
        assert sorted(added_df.collect()) == [
            ("demand/.south/c.csv", 1, datetime(2024, 4, 9), False),
            ("demand/.south/c.csv", 2, datetime(2024, 5, 1), False),
            ("demand/north/_a.csv", 3, datetime(2024, 4, 3), False),
            ("demand/north/b 10:30.csv", 2, datetime(2024, 4, 5, 8, 15), True),
        ]
    assert merge("july").isEmpty()
    assert_same_rows(
        PurchaseHistory(folder / "history").read(without="june").select(RECORD_COLUMNS),
        existing_rows,
    )
    quarantined_df = (
        VersionedFolder(folder / "invalid_records")
        .read()
        .select("collection_date", "problem")
    )
    assert dict(quarantined_df.collect()) == {
        "3/4/2024": "bad_quantity",
        "2024-04-09": "bad_date",
        "pending": "bad_date",
    }
    assert VersionedFolder(folder / "skipped_files").read().collect() == [
        ("demand/.south/e.csv", "unreadable")
    ]
