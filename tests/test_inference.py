"""Tests for inferring column types and date formats of exports with an unknown schema."""

from datetime import date, datetime

from plantcast.plans import ingestion
from plantcast.schema import RECORD_TYPES
from plantcast.sources.bucket import OBJECT_SCHEMA
from plantcast.sources.extracts import Extracts
from plantcast.sources.inference import infer_file_types, read_with_inferred_types
from tests import brute_force
from tests.helpers import column_values, connect, query, collect_rows, table


def make_extracts(spark, *contents: str) -> Extracts:
    files = [(f"demand/{i}.csv", None, content) for i, content in enumerate(contents)]
    return Extracts.of(table(spark, files, OBJECT_SCHEMA))


def test_infers_date_format_per_file_and_widens_types(spark):
    extracts = make_extracts(
        spark,
        "Day,qty,code,ok\n03/04/2024,1,12,true\n25/04/2024,2,13,FALSE\n",
        "code,DAY,qty,due\n007,03/04/2024,2.5,1.2.2024\n8,04/25/2024,3,\n",
        "day,note\n05-Mar-2024 02:30,x\n",
    )
    inferred_df = infer_file_types(extracts).filter("column_name = 'day'")
    assert column_values(inferred_df, "date_format", "object_name") == [
        "d/M/yyyy",
        "M/d/yyyy",
        "d-MMM-yyyy",
    ]

    rows = collect_rows(
        read_with_inferred_types(extracts).orderBy("object_name", "record_no")
    )
    days = [(4, 3), (4, 25), (3, 4), (4, 25), (3, 5, 2, 30)]
    assert [row["day"] for row in rows] == [datetime(2024, *day) for day in days]
    assert [row["qty"] for row in rows] == [1.0, 2.0, 2.5, 3.0, None]
    assert [row["code"] for row in rows] == ["12", "13", "007", "8", None]
    assert [row["ok"] for row in rows] == [True, False, None, None, None]
    assert [row["due"] for row in rows] == [None, None, date(2024, 2, 1), None, None]


def test_rare_unparseable_values_are_captured_and_mixed_columns_stay_strings(spark):
    extracts = make_extracts(
        spark,
        "n,mixed,a.b,record_no,\n" + "1,1,,x,y\n" * 19,
        "n,mixed\ntbd,a\n" + ",b\n" * 9,
    )
    result = read_with_inferred_types(extracts)
    string_dtypes = [(name, "string") for name in ("mixed", "a.b", "record_no_", "_")]
    assert result.dtypes[2:-1] == [("n", "bigint"), *string_dtypes]
    assert column_values(result.dropna(subset="unparsed"), "unparsed") == ["n=tbd"]


def test_sample_exports_match_purchase_record_types_and_values(spark, sample_root):
    data_dir = str(sample_root / "sf0.001")
    result = ingestion.ingest_with_inferred_types(spark, data_dir)
    assert RECORD_TYPES.items() <= dict(result.dtypes).items()

    files = query(connect(data_dir), "SELECT * FROM extract_files")
    inferred = {
        (row["object_name"], row["record_no"]): row for row in collect_rows(result)
    }
    assert len(inferred) == len(brute_force.text_records(files))
    for row in brute_force.valid_records(files):
        assert all(
            inferred[row["object_name"], row["record_no"]][name] == row[name]
            for name in RECORD_TYPES
        )


def test_ambiguous_dates_use_format_of_nearest_unambiguous_files_and_are_flagged(spark):
    days = {
        "eu/a": "25/04",
        "eu/b": "26/04",
        "eu/c": "03/04",
        "new/d": "03/04",
        "us/e": "04/25",
        "us/old/f": "03/04",
    }
    files = [
        (f"demand/{name}.csv", None, f"day\n{day}/2024") for name, day in days.items()
    ]
    extracts = Extracts.of(table(spark, files, OBJECT_SCHEMA))
    assert column_values(infer_file_types(extracts), "ambiguous", "object_name") == [
        False,
        False,
        True,
        True,
        False,
        True,
    ]
    parsed_dates = column_values(
        read_with_inferred_types(extracts), "day", "object_name"
    )
    assert [(day.month, day.day) for day in parsed_dates] == [
        (4, 25),
        (4, 26),
        (4, 3),
        (4, 3),
        (4, 25),
        (3, 4),
    ]


def test_single_zero_padded_number_does_not_force_string_type(spark):
    numbers = "".join(f"{number},{10000 + number}\n" for number in range(1, 20))
    result = read_with_inferred_types(
        make_extracts(
            spark, f"qty,zip\n{numbers}tbd,20000\n", "qty,zip\n05,01234\n7,20000\n"
        )
    )
    assert result.dtypes[2:4] == [("qty", "bigint"), ("zip", "string")]
    assert column_values(result, "qty", "object_name", "record_no")[-3:] == [None, 5, 7]


def test_job_counts_non_null_and_parseable_values_per_column(spark, sample_root):
    data_dir = str(sample_root / "sf0.001")
    files = query(connect(data_dir), "SELECT * FROM extract_files")
    raw_by_file, typed_by_file = (
        brute_force.group_by(read(files), "object_name")
        for read in (brute_force.text_records, brute_force.validated_records)
    )
    inferred_types = collect_rows(
        ingestion.extract_column_types(spark, data_dir).filter(
            "column_name IN ('collection_date', 'run_no')"
        )
    )
    assert any(row["fitting_count"] < row["value_count"] for row in inferred_types)
    for row in inferred_types:
        value_count, parsed_count = (
            sum(
                r[row["column_name"]] is not None
                for r in records_by_file.get((row["object_name"],), [])
            )
            for records_by_file in (raw_by_file, typed_by_file)
        )
        assert (row["value_count"], row["fitting_count"]) == (
            value_count,
            parsed_count if 2 * parsed_count > value_count else value_count,
        )
