"""Jobs that ingest and validate purchase record sources."""

from pyspark.sql import DataFrame, SparkSession

from plantcast.operators.attributes import first_attributes
from plantcast.plans import inputs
from plantcast.schema import RECORD_COLUMNS
from plantcast.sources import extracts, inference
from plantcast.sources.consolidation import consolidate
from plantcast.sources.feed import feed_records
from plantcast.sources.tables import read_table
from plantcast.storage.scratch import job_folder, materialize, spread
from plantcast.storage.versions import VersionedFolder


def extract_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every object in the bucket with its load status, skip reason and record count."""
    return extracts.audit_files(read_table(spark, data_dir, "extract_files"))


def extract_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which header layouts the extracts have used and when, to detect schema drift."""
    return extracts.header_layouts(read_table(spark, data_dir, "extract_files"))


def validate_extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast extract records, write the valid ones and quarantine those with an unparseable date or quantity."""
    raw_df = materialize(inputs.load_extracts(spark, data_dir).records())
    extracts.store_validated(raw_df, job_folder(spark, "validate_extract_records"))
    return extracts.validate_records(raw_df)


def extract_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inferred type, date format and number of matching values for each column of each extract."""
    return inference.infer_file_types(inputs.load_extracts(spark, data_dir))


def ingest_with_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union extracts with unknown schemas by column name, inferring types and date formats per file."""
    return inference.read_with_inferred_types(inputs.load_extracts(spark, data_dir))


def consolidate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records across the warehouse table, extracts and feed, and write them with source lineage."""
    consolidated_df = consolidate(
        table=inputs.purchase_records(spark, data_dir),
        files=materialize(
            extracts.valid_records(
                inputs.load_extracts(spark, data_dir).records()
            ).select(RECORD_COLUMNS)
        ),
        feed=materialize(
            feed_records(spread(read_table(spark, data_dir, "purchase_feed")))
        ),
    )
    return VersionedFolder(
        job_folder(spark, "consolidate_sources") / "records"
    ).replace(consolidated_df)


def first_attributes_in_file_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first category and unit for each series, in extract file order."""
    return first_attributes(
        extracts.valid_records(inputs.load_extracts(spark, data_dir).records()),
        extracts.RECORD_ID,
    )
