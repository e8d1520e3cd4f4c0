"""Read CSV exports from the planning system. Each file has its own header and is loaded or skipped as a whole."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantcast.functions.csv_text import count_fields, scan_records, split_fields
from plantcast.functions.parsing import DATE, TIME, parse_as, parse_digits, parse_number
from plantcast.schema import QUANTITY, RECORD_COLUMNS, require_columns
from plantcast.storage.folders import Folder, empty_table
from plantcast.storage.scratch import materialize, spread
from plantcast.storage.versions import VersionedFolder

logger = logging.getLogger(__name__)

EXPORT_PREFIX = "demand/"
EXPORT_SUFFIX = ".csv"
RECORD_ID = ["object_name", "record_no"]
REJECTED = "_rejected"

# Files with more records than this are chunked and parsed across multiple tasks.
CHUNK_RECORDS = 20_000


class NoUsableFilesError(RuntimeError):
    """Raised when none of the exports can be loaded."""


def inspect_files(objects_df: DataFrame, prefix: str = EXPORT_PREFIX) -> DataFrame:
    """Validate each object's CSV structure and replace its `content` with a load `status`.

    Loadable files also get field and record counts, a lowercase `header` and record `lines`, numbered from `first_no`.
    """
    is_export = F.col("object_name").startswith(prefix) & F.col("object_name").endswith(
        EXPORT_SUFFIX
    )
    header_field_count = F.get("widths", 0)
    status = (
        F.when(~is_export, "ignored")
        .when(F.col("scan").isNull(), "unreadable")
        .when(~F.array_contains("scan", ""), "malformed")
        .when(F.size("lines") == 0, "empty")
        .when(F.array_max("widths") > header_field_count, "malformed")
        .otherwise("ok")
    )
    detail_cols = {
        "header_fields": header_field_count,
        "records": (F.size("lines") - 1).cast("bigint"),
        "short_records": F.size(F.array_remove("widths", header_field_count)).cast(
            "bigint"
        ),
        "header": F.transform(
            split_fields(F.get("lines", 0)), lambda name: F.lower(name)
        ),
        "lines": F.slice("lines", 2, F.size("lines")),
        "first_no": F.lit(1).cast("bigint"),
    }
    return (
        objects_df.withColumn("scan", F.when(is_export, scan_records(F.col("content"))))
        .withColumn("lines", F.array_remove("scan", ""))
        .withColumn("widths", F.transform("lines", count_fields))
        .withColumn("status", status)
        .select(
            *objects_df.drop("content").columns,
            "status",
            *(
                F.when(F.col("status") == "ok", value).alias(name)
                for name, value in detail_cols.items()
            ),
        )
    )


def audit_files(objects_df: DataFrame, prefix: str = EXPORT_PREFIX) -> DataFrame:
    """Return each object's load status or skip reason, along with its record counts."""
    return inspect_files(spread(objects_df), prefix).drop(
        "modified_at", "header", "lines", "first_no"
    )


def header_layouts(objects_df: DataFrame, prefix: str = EXPORT_PREFIX) -> DataFrame:
    """Summarize each header layout in the loadable files: first and last seen, and missing or extra columns."""
    layouts_df = (
        inspect_files(spread(objects_df), prefix)
        # Drop unloadable files with explode: Spark would push a filter below the CSV scan and repeat the scan.
        .select(
            F.explode(F.array_compact(F.array("header"))).alias("header"),
            "records",
            "modified_at",
        )
        .groupBy(F.array_join("header", ",").alias("layout"))
        .agg(
            F.count("*").alias("files"),
            F.sum("records").alias("records"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
            F.min("header").alias("header"),
        )
    )
    schema_diffs = {
        "missing_columns": F.array_except(F.lit(RECORD_COLUMNS), "header"),
        "extra_columns": F.array_except("header", F.lit(RECORD_COLUMNS)),
    }
    diff_cols = {
        name: F.array_join(F.sort_array(names), ",")
        for name, names in schema_diffs.items()
    }
    return layouts_df.withColumns(diff_cols).drop("header")


@dataclass(frozen=True)
class Extracts:
    """A set of exports, inspected once and materialized for reuse.

    `files` is the materialized output of `inspect_files`, except that a very large loadable file may span several rows.
    """

    files: DataFrame

    @classmethod
    def of(cls, objects_df: DataFrame, prefix: str = EXPORT_PREFIX) -> "Extracts":
        """Inspect a DataFrame of `object_name`, `modified_at` and `content`, and materialize the result."""
        return cls(materialize(inspect_files(objects_df, prefix)))

    def skipped(self) -> DataFrame:
        """Return the skipped exports, with the reason in `status`."""
        return self.files.filter(_is_skipped()).select("object_name", "status")

    def check(self) -> None:
        """Raise if no file is loadable, or if a required column is missing from every loadable file."""
        summary = self.files.agg(
            F.count_if(F.col("status") == "ok").alias("loaded"),
            F.count_if(_is_skipped()).alias("skipped"),
            *(
                F.bool_or(F.array_contains("header", name)).alias(name)
                for name in RECORD_COLUMNS
            ),
        ).first()
        if summary.loaded == 0:
            raise NoUsableFilesError(f"none of the {summary.skipped} exports is usable")
        if summary.skipped:
            logger.warning(
                "skipped %d unreadable, empty or malformed exports", summary.skipped
            )
        require_columns(
            (name for name in RECORD_COLUMNS if summary[name]), RECORD_COLUMNS
        )

    def fields(
        self, chunk_records: int = CHUNK_RECORDS, **file_cols: Column
    ) -> DataFrame:
        """Return one row per data record, with its `fields` array and any `file_cols`, evaluated once per file."""
        return self._split(_field_values, chunk_records, file_cols)

    def _split(
        self,
        split_fn: Callable[[Column], Column],
        chunk_records: int,
        file_cols: dict[str, Column],
    ) -> DataFrame:
        files_df = self.files.withColumns(file_cols).select(
            "object_name", "records", "first_no", "lines", *file_cols
        )
        chunk_offsets = F.explode(
            F.sequence(F.lit(0), F.size("lines") - 1, F.lit(chunk_records))
        )
        chunks_df = (
            files_df.filter(F.col("records") > chunk_records)
            .withColumn("start", chunk_offsets)
            .withColumn("lines", F.slice("lines", F.col("start") + 1, chunk_records))
            .withColumn("first_no", F.col("first_no") + F.col("start"))
            .drop("start")
            .repartition("object_name", "first_no")
        )
        # Split before exploding so that downstream filters are not pushed into the split, which would re-evaluate it.
        records = F.posexplode(F.transform("lines", split_fn)).alias("offset", "fields")
        return (
            files_df.filter(F.col("records") <= chunk_records)
            .unionByName(chunks_df)
            .select("object_name", "first_no", records, *file_cols)
            .select(
                "object_name",
                (F.col("first_no") + F.col("offset")).alias("record_no"),
                "fields",
                *file_cols,
            )
        )

    def records(self, **file_cols: Column) -> DataFrame:
        """Return one row per data record: the nine record columns as strings, and other nonempty fields in `extras`."""

        def get_header_index(name: Column) -> Column:
            return (F.array_position("header", name) - 1).cast("int")

        def get_value(index: Column) -> Column:
            return _null_if_empty(field_at(index))

        extra_names = F.sort_array(F.array_except("header", F.lit(RECORD_COLUMNS)))
        extra_fields = F.transform(
            extra_names,
            lambda name: F.struct(
                name.alias("name"), get_header_index(name).alias("position")
            ),
        )
        layout_cols = {
            "positions": F.transform(F.lit(RECORD_COLUMNS), get_header_index),
            "others": extra_fields,
        }
        fields_df = self._split(split_fields, CHUNK_RECORDS, layout_cols | file_cols)
        extras = F.transform(
            "others",
            lambda extra: F.concat(
                extra["name"], F.lit("="), get_value(extra["position"])
            ),
        )
        return fields_df.select(
            *RECORD_ID,
            *(
                get_value(F.get("positions", index)).alias(name)
                for index, name in enumerate(RECORD_COLUMNS)
            ),
            F.nullif(F.array_join(extras, ";"), F.lit("")).alias("extras"),
            *file_cols,
        )


def field_at(position: Column) -> Column:
    """Return the field at a zero-based position, or null if it is empty or missing."""
    return F.get("fields", position)


def validate_records(raw_df: DataFrame) -> DataFrame:
    """Parse string records into typed columns. Invalid values become null, and `problem` flags invalid records."""
    typed_cols = _typed_columns()
    return raw_df.withColumns({**typed_cols, "problem": _validation_error(typed_cols)})


def valid_records(raw_df: DataFrame) -> DataFrame:
    """Return the records that pass validation, with typed columns."""
    typed_cols = _typed_columns()
    return raw_df.filter(_validation_error(typed_cols).isNull()).withColumns(typed_cols)


def invalid_records(raw_df: DataFrame) -> DataFrame:
    """Return the records that fail validation, with their raw values and the reason in `problem`."""
    return raw_df.withColumn("problem", _validation_error(_typed_columns())).filter(
        F.col("problem").isNotNull()
    )


def store_validated(
    raw_df: DataFrame, target: Folder, date_col: Column | None = None
) -> DataFrame:
    """Write valid records to `target/records` and quarantine the rest in `target/invalid_records`.

    The input is read once, and only the few invalid records are written twice. Files of valid records retain an
    all-null `REJECTED` column. `date_col` overrides the strict parsing of `collection_date`.
    """
    typed_cols = _typed_columns(date_col)
    spark = raw_df.sparkSession
    # Project the parsed values before validating them so that each string is parsed only once.
    validated_df = raw_df.withColumns(
        {f"_typed_{name}": value for name, value in typed_cols.items()}
    )
    parsed_cols = {name: F.col(f"_typed_{name}") for name in typed_cols}
    validated_df = validated_df.withColumn("problem", _validation_error(parsed_cols))
    rejected_col = F.when(
        F.col("problem").isNotNull(), F.struct(*typed_cols, "problem")
    )
    validated_df = validated_df.withColumns(
        {**parsed_cols, REJECTED: rejected_col}
    ).drop("problem", *parsed_cols.values())
    with target.temporary_child("_draft") as staging_dir:
        validated_df.withColumn("valid", F.isnull(REJECTED)).write.partitionBy(
            "valid"
        ).parquet((staging_dir / "all").path)
        valid_dir, invalid_dir = (
            staging_dir / "all" / f"valid={value}" for value in ("true", "false")
        )
        for partition_dir in (valid_dir, invalid_dir):
            if not partition_dir.exists():
                partition_dir.store(empty_table(spark, validated_df.schema))
        raw_cols = {name: F.col(REJECTED)[name] for name in [*typed_cols, "problem"]}
        quarantined_df = (
            spark.read.schema(validated_df.schema)
            .parquet(invalid_dir.path)
            .withColumns(raw_cols)
        )
        VersionedFolder(target / "invalid_records").replace(
            quarantined_df.drop(REJECTED)
        )
        version_dir = VersionedFolder(target / "records").write(
            lambda path: valid_dir.move_to(Folder(spark, path))
        )
    return spark.read.schema(validated_df.drop(REJECTED).schema).parquet(
        version_dir.path
    )


def _field_values(line: Column) -> Column:
    return F.transform(split_fields(line), _null_if_empty)


def _null_if_empty(field: Column) -> Column:
    return F.when(field != "", field)


def _is_skipped() -> Column:
    return ~F.col("status").isin("ok", "ignored")


def _typed_columns(date_col: Column | None = None) -> dict[str, Column]:
    strict_date = parse_as(
        F.col("collection_date"), f"{DATE}(?:[ T]{TIME})?", "timestamp_ntz"
    )
    return {
        "collection_date": strict_date if date_col is None else date_col,
        QUANTITY: parse_number(F.col(QUANTITY)),
        "run_period": parse_digits(F.col("run_period"), 18),
        "run_no": parse_digits(F.col("run_no"), 18),
    }


def _validation_error(typed_cols: dict[str, Column]) -> Column:
    is_invalid_quantity = F.col(QUANTITY).isNotNull() & typed_cols[QUANTITY].isNull()
    return F.when(typed_cols["collection_date"].isNull(), "bad_date").when(
        is_invalid_quantity, "bad_quantity"
    )
