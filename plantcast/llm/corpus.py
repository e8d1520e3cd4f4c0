"""Column expressions and joins shared by the corpus operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from plantcast.llm.arrays import iter_text_blocks
from plantcast.storage.scratch import materialize_lookup_table

SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"
# Target bytes of text a task processes at a time. Texts are never split, so a long one can exceed this size.
BLOCK_BYTES = 2 << 20


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null yields an empty array."""
    # Splitting on a single literal character is much cheaper than matching the `WORD` regex for every word.
    return F.array_remove(
        F.split(F.regexp_replace(null_to_empty(text), r"[\x09-\x0D]", " "), " "), ""
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` references it for every array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def document_key(docs: DataFrame) -> Column:
    """Build a non-null join key that distinguishes different texts with the same ID. Exact duplicates share a key."""
    # Match the type of a materialized key. Otherwise a join would cast the key and could not reuse its partitioning.
    stored_type = (
        StructType()
        .add("doc_id", docs.select("doc_id").schema[0].dataType)
        .add("content", LongType())
    )
    return F.struct(docs["doc_id"], F.xxhash64(docs["text"])).cast(stored_type)


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join `docs` on `document_key` against the `document` column of `exclusions`, which is broadcast if small."""
    keys = materialize_lookup_table(exclusions.select("document").distinct())
    return docs.join(keys, document_key(docs) == keys["document"], "left_anti")


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    text: Column | str,
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply `function` to blocks of whole texts in an Arrow UDF, giving one value per text. Nulls are passed as ""."""

    @F.arrow_udf(result_type)
    def map_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(function, iter_text_blocks(batches, block_bytes))

    return map_blocks(null_to_empty(text))
