"""Store the purchase history and merge exports from other systems into it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantcast.functions.dates import month_index
from plantcast.functions.numbers import finite_or_null
from plantcast.operators.sizing import (
    RECORD_PARTITION_COLUMNS,
    repartition_for_grouping,
    estimate_partition_count,
)
from plantcast.schema import QUANTITY, RECORD_COLUMNS, RECORD_SCHEMA, conform_records
from plantcast.sources.bucket import read_validated_exports
from plantcast.sources.extracts import (
    EXPORT_PREFIX,
    RECORD_ID,
    Extracts,
    store_validated,
)
from plantcast.sources.inference import infer_file_types, parse_date
from plantcast.storage.folders import Folder, empty_table
from plantcast.storage.incremental import IncrementalTable
from plantcast.storage.scratch import materialize_lookup_table

HISTORY_SCHEMA = (
    f"object_name string, record_no bigint, {RECORD_SCHEMA}, ambiguous_date boolean"
)


class PurchaseHistory(IncrementalTable):
    """Purchase records partitioned by month. Records from exports include lineage and an ambiguous date format flag."""

    def __init__(self, root: Folder) -> None:
        super().__init__(
            root, HISTORY_SCHEMA, F.coalesce(month_index("collection_date"), F.lit(0))
        )

    def load(self, change_id: str, records: DataFrame) -> None:
        """Append raw records without deduplicating them."""
        empty_df = empty_table(records.sparkSession, HISTORY_SCHEMA)
        self.append(
            change_id,
            empty_df.unionByName(conform_records(records).select(RECORD_COLUMNS), True),
        )

    def merge_exports(
        self,
        change_id: str,
        bucket: Folder,
        report_dir: Folder,
        prefix: str = EXPORT_PREFIX,
    ) -> DataFrame:
        """Append the first occurrence of each exported record not yet in the history, and return the appended rows.

        Dates are parsed with each file's inferred format. Skipped files and quarantined records go under `report_dir`.
        Stored non-finite quantities are compared as null. To resume after a failure, retry with the same `change_id`.
        """
        if not self.has(change_id):
            records = _validate_and_store_records(
                read_validated_exports(bucket, report_dir, prefix), report_dir
            )
            (months,) = records.agg(F.collect_set(self._partition)).first()
            existing_df = self.read(months).withColumn(
                QUANTITY, finite_or_null(F.col(QUANTITY))
            )
            self.append(change_id, find_new_records(records, existing_df))
        return self.read(written_by=change_id)


def find_new_records(exported_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the first occurrence of each exported record not in `existing_df`. Both inputs are shuffled only once."""
    combined_df = exported_df.unionByName(
        existing_df.select(RECORD_COLUMNS), allowMissingColumns=True
    )
    # Existing records have a null `object_name` here, so they sort before their exported duplicates.
    row_number = F.row_number().over(
        Window.partitionBy(RECORD_COLUMNS).orderBy(RECORD_ID)
    )
    ranked_df = repartition_for_grouping(
        combined_df, RECORD_PARTITION_COLUMNS, estimate_partition_count(combined_df)
    ).withColumn("occurrence", row_number)
    return ranked_df.filter("occurrence = 1 AND object_name IS NOT NULL").drop(
        "occurrence"
    )


def _validate_and_store_records(exports: Extracts, report_dir: Folder) -> DataFrame:
    inferred_types = infer_file_types(exports, columns=["collection_date"])
    date_formats = materialize_lookup_table(
        inferred_types.select("object_name", "date_format", "ambiguous")
    )
    exports_with_formats = Extracts(
        exports.files.join(date_formats, "object_name", "left")
    )
    raw_df = exports_with_formats.records(
        date_format=F.col("date_format"), ambiguous_date=F.col("ambiguous")
    )
    return store_validated(
        raw_df, report_dir, parse_date(F.col("collection_date"), F.col("date_format"))
    )
