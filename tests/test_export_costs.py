"""Tests that exports are validated and cast without redundant parsing. All records, valid or not, are synthetic."""

from itertools import product

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from plantcast.functions.csv_text import count_fields
from plantcast.schema import QUANTITY
from plantcast.sources.extracts import Extracts, store_validated
from plantcast.storage.scratch import materialize
from tests.helpers import column_values, table
from tests.test_extracts import assert_matches_brute_force


def test_fields_are_counted_without_being_split(spark, capsys):
    lines = ["a", ",", '"a,b","c"",d",é', 'a"b,c","d,"e"f,', '"",,"\n,",x,""']
    lines_df = materialize(table(spark, list(enumerate(lines)), "id int, line string"))
    counts_df = lines_df.withColumn("fields", count_fields(F.col("line")))
    assert column_values(counts_df, "fields", "id") == [1, 2, 3, 4, 5]
    counts_df.explain()
    plan = capsys.readouterr().out
    assert "split(" not in plan and "regexp_extract_all(" not in plan


def test_all_short_quote_comma_and_newline_combinations_match_brute_force(spark):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product('x",\r\n', repeat=length)
    ]
    files = [
        {"object_name": f"demand/{i}.csv", "content": f"org,uom,note\n{text}"}
        for i, text in enumerate(texts)
    ]
    assert_matches_brute_force(
        Extracts.of(table(spark, files, "object_name string, content string")), files
    )


def test_validation_runs_one_regex_per_typed_field(spark, folder, monkeypatch, capsys):
    schema = (
        f"collection_date string, {QUANTITY} string, run_period string, run_no string"
    )
    rows = [("2024-05-01", quantity, "1", "2") for quantity in ("2.5", "1e999", "tbd")]
    raw_df = materialize(table(spark, rows, schema))
    original_write = type(spark.range(0)).write.fget
    plans = []

    def spy_write(df) -> DataFrameWriter:
        df.explain()
        plans.append(capsys.readouterr().out)
        return original_write(df)

    monkeypatch.setattr(type(raw_df), "write", property(spy_write))
    valid_df = store_validated(raw_df, folder)
    assert (valid_df.columns, column_values(valid_df, QUANTITY)) == (
        raw_df.columns,
        [2.5],
    )
    assert plans[0].count("RLIKE(") == 4
