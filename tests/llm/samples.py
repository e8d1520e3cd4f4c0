"""Edge-case documents and reference implementations for the text operator tests. All texts are synthetic."""

import base64
import hashlib
import os
import re
from collections import Counter
from functools import cache

import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantcast.llm.bpe import SPLIT_PATTERN
from plantcast.llm.jobs import RANK_FILE
from tests.helpers import table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "document fingerprint leader row count found anchor first words measured failure_bits lot label score spans".split()


def make_distinct_words(prefix: str, count: int) -> str:
    """Build a text of `count` distinct words, each made of `prefix` and a letters-only suffix."""
    return " ".join(
        prefix + str(i).translate(str.maketrans("0123456789", "aeioubcfgl"))
        for i in range(count)
    )


EDGE_CASE_DOCUMENTS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n\x0b\x0c\r "),
    (-4, "one"),
    (-5, "Two WORDS"),
    (-6, "two\n\nwords "),
    (
        -7,
        "no\xa0break space \x00 \x1c\x85 ÉCOLE İstanbul 😀😀 漢字 ١٢٣ é #*$%&|<> it's\r\n\r\n",
    ),
    (-8, make_distinct_words("long", 30_000)),
    (-9, "x" * 20_000),
    (-10, "again " * 400),
    (-11, "tick tock " * 19),
    (-12, "same line\n \nsame line\nsame line \n \nsame line"),
    (-13, make_distinct_words("twin", 60)),
    (-13, make_distinct_words("twin", 60)),
    (-14, make_distinct_words("left", 60)),
    (-14, make_distinct_words("right", 60)),
    (None, make_distinct_words("nameless", 60)),
    (None, make_distinct_words("left", 60)),
    (None, None),
]


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, with extra columns that collide with internal column names."""
    return table(spark, rows, "doc_id long, text string").withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )


def sample_rows(data_dir: object, name: str) -> list[dict]:
    """Read the rows of a sample table."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of the text."""
    return hashlib.sha256(text.encode()).hexdigest()


def find_repeated_word_positions(
    texts: list[str | None], window: int
) -> list[set[int]]:
    """For each text, return the word positions covered by n-grams that occur more than once across all texts."""
    ngrams_by_text = [
        list(zip(*(words(text)[offset:] for offset in range(window)))) for text in texts
    ]
    counts = Counter(ngram for ngrams in ngrams_by_text for ngram in ngrams)
    return [
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        for ngrams in ngrams_by_text
    ]


def tiktoken_encoding(
    ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    """Build a reference tiktoken encoder from the given BPE ranks."""
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def standard_encoding(name: str = RANK_FILE) -> tiktoken.Encoding:
    """Load a reference tiktoken encoder from a public BPE rank file."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        return tiktoken_encoding(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        )
