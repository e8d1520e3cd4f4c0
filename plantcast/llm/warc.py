"""Write web pages to WARC archives with payload deduplication, and read them back."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantcast.llm.corpus import let, null_to_empty
from plantcast.llm.warc_source import RECORD_SCHEMA, WarcDataSource
from plantcast.operators.skew import join_groups
from plantcast.storage.scratch import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
UNKNOWN_URL = "about:blank"


def register(spark: SparkSession) -> None:
    """Register `format("warc")` with predicate pushdown. Do not reuse a loaded DataFrame with different filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_records(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    schema: str = RECORD_SCHEMA,
    **options: str | int,
) -> DataFrame:
    """Read the records at `path` that match `where`, pushing header predicates down to the scan.

    Omit `payload` and `http_head` from the schema to read headers only. Filters on the result are not pushed down.
    """
    register(spark)
    options = {"min_partitions": spark.sparkContext.defaultParallelism} | options
    records = (
        spark.read.format("warc")
        .schema(schema)
        .options(**options)
        .load(path)
        .filter(where)
    )
    # Spark 4.1 applies the predicates last pushed to a Python data source to every use of the loaded DataFrame. A
    # nondeterministic filter blocks further pushdown, so all uses of the result push the same predicates.
    return records.filter(F.spark_partition_id() >= 0)


def write_records(records: DataFrame, path: str, **options: str | int) -> None:
    """Append records to the directory `path` as WARC files, which become visible only after all tasks succeed."""
    register(records.sparkSession)
    records.write.format("warc").mode("append").options(**options).save(path)


def build_page_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = 0
) -> DataFrame:
    """Build one WARC record per (`page_id`, `url`, `html`) row, storing the ID in a `page_id` header.

    Among pages with identical payloads of at least `min_revisit_bytes`, the one with the highest ID becomes the
    response and the others become revisit records that refer to it. Null IDs sort lowest, null `html` is treated as
    empty, and a null `url` becomes `about:blank`. Rows that match on all three columns produce duplicate records.
    """
    payload = null_to_empty("html").cast("binary")
    captures = pages.select(
        "page_id",
        F.coalesce("url", F.lit(UNKNOWN_URL)).alias("target_uri"),
        payload.alias("payload"),
    )
    # Deduplicate on SHA-256, because the SHA-1 digest that archives record has known collisions.
    captures = captures.withColumn("content", F.unhex(F.sha2("payload", 256)))
    capture_key = F.struct("page_id", "target_uri")
    by_content = captures.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    originals = by_content.agg(
        F.max(capture_key).alias("original"), F.count("*").alias("records")
    ).filter("records > 1")

    is_revisit = F.coalesce(F.col("original") != capture_key, F.lit(False))
    date = F.lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    return join_groups(captures, originals, ["content"], capture_key, "left").select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(capture_key).alias("record_id"),
        date.alias("date"),
        "target_uri",
        "page_id",
        F.concat(F.lit("sha1:"), sha1_base32(F.col("payload"))).alias("payload_digest"),
        F.when(is_revisit, REVISIT_PROFILE).alias("profile"),
        F.when(is_revisit, _record_id(F.col("original"))).alias("refers_to"),
        F.when(is_revisit, F.col("original.target_uri")).alias("refers_to_target_uri"),
        F.when(is_revisit, date).alias("refers_to_date"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.concat(F.lit(HTTP_HEAD), F.length("payload")).alias("http_head"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )


def page_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to` for each archived page.

    Size and digest are computed from the stored payload. A revisit takes them from the response of the page it refers
    to, and they are null if that response is missing. Payloads are never shuffled.
    """
    header_schema = (
        "record_type string, record_id string, refers_to string, page_id long"
    )
    responses = read_records(
        spark, path, "record_type = 'response'", f"{header_schema}, payload binary"
    )
    payload_stats = (
        F.length("payload").cast("long").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"),
    )
    responses = materialize(
        responses.select("record_id", "page_id", *payload_stats, "record_type")
    )

    revisits = read_records(spark, path, "record_type = 'revisit'", header_schema)
    revisits = materialize(
        revisits.drop("record_id").withColumnRenamed("refers_to", "record_id")
    )
    revisited = responses.join(
        revisits.groupBy("record_id").agg(F.count("*").alias("records")), "record_id"
    )
    originals = (
        revisited.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    resolved = join_groups(revisits, originals, ["record_id"], F.col("page_id"), "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("record_id")


def sha1_base32(data: Column) -> Column:
    """Return the SHA-1 digest of `data` in uppercase base32. Every ten hex digits map to eight characters."""

    def to_base32hex(digest: Column) -> Column:
        return F.concat(
            *(
                F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0")
                for start in (1, 11, 21, 31)
            )
        )

    return F.translate(
        let(F.sha1(data), to_base32hex),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _record_id(capture_key: Column) -> Column:
    """Derive a deterministic UUIDv8 from the capture key and content hash, so retried tasks write the same ID."""
    digest = F.sha2(
        F.concat(F.col("content"), F.to_json(capture_key).cast("binary")), 256
    )
    return F.regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )
