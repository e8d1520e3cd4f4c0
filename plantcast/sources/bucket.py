"""Read CSV exports of any name or size from a bucket or directory tree."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantcast.schema import QUANTITY, RECORD_TYPES
from plantcast.sources.extracts import (
    EXPORT_PREFIX,
    EXPORT_SUFFIX,
    Extracts,
    inspect_files,
)
from plantcast.sources.inference import read_with_inferred_types
from plantcast.sources.large_files import inspect_lines
from plantcast.sources.objects import fetch_parts, list_objects
from plantcast.storage.folders import Folder
from plantcast.storage.scratch import materialize
from plantcast.storage.versions import VersionedFolder

OBJECT_SCHEMA = "object_name string, modified_at timestamp_ntz, content string"

# Larger files are never loaded whole. They are read and inspected in parallel, in splits a quarter of this size.
MAX_WHOLE_FILE_BYTES = 32 << 20


def ingest_bucket(
    bucket: Folder, target_dir: Folder, prefix: str = EXPORT_PREFIX
) -> DataFrame:
    """Write all exported records as strings to `target_dir/text_records` and a report to `target_dir/skipped_files`."""
    return VersionedFolder(target_dir / "text_records").replace(
        read_validated_exports(bucket, target_dir, prefix).records()
    )


def ingest_bucket_inferring_types(
    bucket: Folder, target_dir: Folder, prefix: str = EXPORT_PREFIX
) -> DataFrame:
    """Write the records to `target_dir/records`, inferring each file's date format and extra column types.

    Records with a missing or unparseable date, or an unparseable quantity, go to `target_dir/invalid_records` instead.
    """
    typed_df = materialize(
        read_with_inferred_types(
            read_validated_exports(bucket, target_dir, prefix), known_types=RECORD_TYPES
        )
    )
    has_invalid_quantity = F.isnull(QUANTITY) & F.concat_ws(
        ";", F.lit(""), "unparsed"
    ).contains(f";{QUANTITY}=")
    reject_reason = F.when(F.isnull("collection_date"), "bad_date").when(
        has_invalid_quantity, "bad_quantity"
    )
    VersionedFolder(target_dir / "invalid_records").replace(
        typed_df.filter(reject_reason.isNotNull()).withColumn("problem", reject_reason)
    )
    return VersionedFolder(target_dir / "records").replace(
        typed_df.filter(reject_reason.isNull())
    )


def read_validated_exports(
    bucket: Folder, target_dir: Folder, prefix: str = EXPORT_PREFIX
) -> Extracts:
    """Read the exports, write a report to `target_dir/skipped_files` and fail if they cannot yield purchase records."""
    extracts = read_bucket(bucket, prefix)
    VersionedFolder(target_dir / "skipped_files").replace(extracts.skipped())
    extracts.check()
    return extracts


def read_bucket(
    bucket: Folder,
    prefix: str = EXPORT_PREFIX,
    max_whole_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> Extracts:
    """List, fetch and inspect the exports under a prefix."""
    return read_exports(
        bucket, materialize(list_exports(bucket, prefix)), prefix, max_whole_bytes
    )


def list_exports(bucket: Folder, prefix: str = EXPORT_PREFIX) -> DataFrame:
    """List the `object_name`, `size` and `modified_ns` of every export under a prefix."""
    return list_objects(bucket, prefix).filter(
        F.col("object_name").endswith(EXPORT_SUFFIX)
    )


def read_exports(
    bucket: Folder, listing: DataFrame, prefix: str, max_whole_bytes: int
) -> Extracts:
    """Inspect the exports in a materialized listing. Files with a failed fetch or invalid UTF-8 are 'unreadable'."""
    is_small = F.col("size") <= max_whole_bytes
    small_files = fetch_parts(bucket, listing.filter(is_small), max_whole_bytes)
    objects = small_files.select(
        "object_name",
        F.try_validate_utf8(F.col("content").cast("string")).alias("content"),
    )
    inspected_files = materialize(inspect_files(objects, prefix))
    if (large_files := listing.filter(~is_small)).isEmpty():
        return Extracts(inspected_files)

    # Replace a missing split with an invalid UTF-8 byte, so that the encoding check rejects its file.
    content = F.coalesce("content", F.lit(b"\xff"))
    bom = "\N{BYTE ORDER MARK}".encode()
    bom_length = F.when(
        (F.col("start") == 0) & F.startswith(content, F.lit(bom)), len(bom)
    ).otherwise(0)
    content_length = (
        F.length(content) - bom_length - F.endswith(content, F.lit(b"\n")).cast("int")
    )
    splits = fetch_parts(bucket, large_files, max(max_whole_bytes // 4, 1)).filter(
        F.length(content) > 0
    )
    lines = (
        F.substring(content, bom_length + 1, content_length)
        .cast("string")
        .alias("line")
    )
    blocks = splits.select(
        "object_name", F.col("start").alias("split"), F.lit(0).alias("line_id"), lines
    )
    return Extracts(
        inspected_files.unionByName(
            inspect_lines(blocks, prefix), allowMissingColumns=True
        )
    )


def stream_bucket(bucket: Folder) -> DataFrame:
    """Return a stream that emits the bucket URI once per micro-batch, so `ExtractIngestion` polls for new exports."""
    polls = (
        bucket.spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return polls.select(F.lit(bucket.uri).alias("bucket"))
