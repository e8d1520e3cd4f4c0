"""Distributed parsing of exports that are too large for a single task.

Spark can read any file split as lines, but a line break may fall inside a quoted field. Each block of lines therefore
computes its final quote state for both possible initial states. A window over these two flags identifies the blocks
that end on a record boundary, and the chunks between those boundaries are inspected like small files.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantcast.functions.csv_text import ends_inside_quotes, first_record
from plantcast.sources.extracts import CHUNK_RECORDS, inspect_files
from plantcast.storage.scratch import materialize_lookup_table, materialize

_BLOCK_KEY = ["object_name", "block"]
_CHUNK_KEY = ["object_name", "piece"]


def inspect_lines(
    lines_df: DataFrame, prefix: str, lines_per_block: int = CHUNK_RECORDS
) -> DataFrame:
    """Inspect files like `inspect_files`, returning one row per chunk of a loadable file and one per other file.

    Args:
        lines_df: One row per `line` of each object, with its file `split` and a `line_id` that increases
            monotonically within the split.
    """
    block_id = F.struct("split", F.expr(f"line_id div {lines_per_block}").alias("part"))
    block_lines_df = lines_df.withColumns(
        {"block": block_id, "text": F.concat("line", F.lit("\n"))}
    )
    blocks_df = materialize(
        block_lines_df.groupBy(_BLOCK_KEY).agg(_concat_ordered_text("line_id"))
    )
    assignments_df = materialize(_assign_blocks_to_chunks(blocks_df))

    valid_blocks_df = assignments_df.filter(F.isnull("status"))
    chunks_df = materialize(
        blocks_df.join(valid_blocks_df, _BLOCK_KEY)
        .groupBy(_CHUNK_KEY)
        .agg(_concat_ordered_text("block"))
    )
    inspected_df = materialize(inspect_files(_with_header(chunks_df), prefix))

    file_window = Window.partitionBy("object_name")
    preceding_window = file_window.orderBy("piece").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = inspected_df.select(
        *_CHUNK_KEY,
        F.bool_and(F.col("status") == "ok").over(file_window).alias("loadable"),
        F.coalesce(F.sum("records").over(preceding_window) + 1, F.lit(1)).alias(
            "first_no"
        ),
    )
    loaded_df = (
        inspected_df.drop("first_no")
        .join(offsets_df.filter("loadable"), _CHUNK_KEY)
        .drop("piece", "loadable")
    )
    skipped_df = (
        assignments_df.select("object_name", "status")
        .unionByName(inspected_df.select("object_name", "status"))
        .groupBy("object_name")
        .agg(
            F.coalesce(
                F.min(F.nullif("status", F.lit("ok"))), F.min("status"), F.lit("empty")
            ).alias("status")
        )
        .filter(F.col("status") != "ok")
    )
    return loaded_df.unionByName(skipped_df, allowMissingColumns=True)


def _concat_ordered_text(order_by: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_by, "text")))["text"], ""
    ).alias("text")


def _assign_blocks_to_chunks(blocks_df: DataFrame) -> DataFrame:
    """Assign each block a chunk index (`piece`), and set `status` if its file is not UTF-8 or ends inside quotes."""
    text = F.col("text")
    flags_df = blocks_df.select(
        *_BLOCK_KEY,
        F.is_valid_utf8(text).alias("readable"),
        ends_inside_quotes(text, starts_inside=False).cast("int").alias("opens"),
        ends_inside_quotes(text, starts_inside=True).cast("int").alias("stays_open"),
    )
    file_window = Window.partitionBy("object_name")
    running_window = file_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    # A block with equal flags resets the quote state to a known value; each later block with `opens` toggles it.
    toggle_count = F.sum("opens").over(running_window)
    toggles_before_reset = F.max(
        F.when(
            F.col("opens") == F.col("stays_open"), toggle_count - F.col("opens")
        ).otherwise(0)
    ).over(running_window)
    status = F.when(~F.bool_and("readable").over(file_window), "unreadable")
    status = status.when(
        ~F.max_by("ends_record", "block").over(file_window), "malformed"
    )
    return flags_df.withColumn(
        "ends_record", (toggle_count - toggles_before_reset) % 2 == 0
    ).select(
        *_BLOCK_KEY,
        (
            F.count_if("ends_record").over(running_window)
            - F.col("ends_record").cast("int")
        ).alias("piece"),
        status.alias("status"),
    )


def _with_header(chunks_df: DataFrame) -> DataFrame:
    """Build standalone CSV `content` for each chunk by repeating the header, dropping chunks that precede it."""
    first_records_df = chunks_df.select(
        *_CHUNK_KEY, first_record(F.col("text")).alias("record")
    ).filter(F.col("record") != "")
    headers_df = materialize_lookup_table(
        first_records_df.groupBy("object_name").agg(
            F.min(F.struct("piece", "record")).alias("head")
        )
    )
    header_prefix = F.when(F.col("piece") > F.col("head.piece"), F.col("head.record"))
    return (
        chunks_df.join(headers_df, "object_name")
        .filter(F.col("piece") >= F.col("head.piece"))
        .select(
            *_CHUNK_KEY, F.concat_ws("\r\n", header_prefix, "text").alias("content")
        )
    )
