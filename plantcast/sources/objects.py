"""List and fetch objects from a bucket or folder tree on the executors.

Spark's built-in file sources skip names that start with an underscore or a dot, fail on names with a colon, and hold
the whole listing in one process. This module treats all names alike and keeps the listing in a DataFrame.
"""

import io
import math
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantcast.storage.folders import Folder
from plantcast.storage.task_files import resolve_filesystem

LISTING_SCHEMA = "object_name string, size bigint, modified_ns bigint"

# A single task walks the tree until this many folders are pending, then they are listed in parallel.
PARALLEL_LISTING_THRESHOLD = 256
# Target bytes per fetch task, counting each file as at least `_OPEN_COST_BYTES`.
BYTES_PER_TASK = 32 << 20

_OPEN_COST_BYTES = 16 << 10
_BATCH_BYTES = 8 << 20
_ENTRY_SCHEMA = pa.schema(
    {
        "object_name": pa.string(),
        "size": pa.int64(),
        "modified_ns": pa.int64(),
        "is_folder": pa.bool_(),
    }
)
_PART_SCHEMA = pa.schema(
    {"object_name": pa.string(), "start": pa.int64(), "content": pa.binary()}
)


def list_objects(bucket: Folder, prefix: str) -> DataFrame:
    """List `object_name`, `size` and `modified_ns` for all objects under a prefix. Unknown sizes and times are 0."""
    schema = f"{LISTING_SCHEMA}, is_folder boolean"
    walk = partial(_walk, bucket=bucket.uri)
    root_cols = F.lit(prefix.rpartition("/")[0]), F.col("id"), F.col("id"), F.lit(True)
    root_df = (
        bucket.spark.range(0, 1, numPartitions=1)
        .select(*root_cols)
        .toDF(*_ENTRY_SCHEMA.names)
    )
    partial_listing_df = root_df.mapInArrow(
        partial(walk, enough_folders=PARALLEL_LISTING_THRESHOLD), schema
    )
    listing_df = partial_listing_df.repartition(
        bucket.spark.sparkContext.defaultParallelism, "object_name"
    ).mapInArrow(walk, schema)
    return listing_df.filter(F.col("object_name").startswith(prefix)).drop("is_folder")


def fetch_parts(bucket: Folder, listing_df: DataFrame, part_bytes: int) -> DataFrame:
    """Fetch a materialized listing's objects in line-aligned parts: `object_name`, `start` and binary `content`.

    Each part holds the lines that begin within `part_bytes` of offset `start`, so smaller objects have one part.
    `content` is null if the fetch fails or the object's size has changed since it was listed.
    """
    offsets = F.sequence(
        F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(part_bytes)
    )
    (total_cost_bytes,) = listing_df.agg(
        F.sum(F.greatest("size", F.lit(_OPEN_COST_BYTES)))
    ).first()
    num_partitions = max(
        bucket.spark.sparkContext.defaultParallelism,
        (total_cost_bytes or 0) // BYTES_PER_TASK,
    )
    parts_df = listing_df.select(
        "object_name", "size", F.explode(offsets).alias("start")
    )
    parts_df = parts_df.repartition(num_partitions, "object_name", "start")
    fetch = partial(_fetch, bucket=bucket.uri, part_bytes=part_bytes)
    return parts_df.mapInArrow(
        fetch, "object_name string, start bigint, content binary"
    )


def _walk(
    batches: Iterator[pa.RecordBatch], bucket: str, enough_folders: float = math.inf
) -> Iterator[pa.RecordBatch]:
    """Expand folders into their entries. Listing errors fail the job, since the missing files cannot be identified."""
    filesystem, root = resolve_filesystem(bucket)

    def iter_entries(folders: deque[str]) -> Iterator[tuple]:
        while 0 < len(folders) < enough_folders:
            selector = fs.FileSelector(
                f"{root}/{folders.popleft()}".rstrip("/"), allow_not_found=True
            )
            for entry in filesystem.get_file_info(selector):
                if entry.type == fs.FileType.Directory:
                    folders.append(entry.path[len(root) + 1 :])
                else:
                    yield entry.path[
                        len(root) + 1 :
                    ], entry.size or 0, entry.mtime_ns or 0, False
        yield from ((name, 0, 0, True) for name in folders)

    for batch in batches:
        is_folder = batch["is_folder"].to_numpy(zero_copy_only=False)
        yield batch.filter(~is_folder).cast(_ENTRY_SCHEMA)
        yield from _to_record_batches(
            iter_entries(deque(batch["object_name"].filter(is_folder).to_pylist())),
            _ENTRY_SCHEMA,
        )


def _fetch(
    batches: Iterator[pa.RecordBatch], bucket: str, part_bytes: int
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_filesystem(bucket)

    def read_part(object_name: str, size: int, start: int) -> tuple:
        try:
            with filesystem.open_input_file(f"{root}/{object_name}") as file:
                lines = _read_lines_in_range(
                    io.BufferedReader(file), start, min(start + part_bytes, size), size
                )
                return object_name, start, lines
        except OSError:
            return object_name, start, None

    return _to_record_batches(
        (read_part(**row) for batch in batches for row in batch.to_pylist()),
        _PART_SCHEMA,
    )


def _read_lines_in_range(
    file: io.BufferedReader, start: int, stop: int, expected_size: int
) -> bytes | None:
    if file.seek(0, io.SEEK_END) != expected_size:
        return None
    file.seek(max(start - 1, 0))
    if start:
        file.readline(stop - start + 1)
    lines = file.read(stop - file.tell())
    if lines and not lines.endswith(b"\n"):
        lines += file.readline()
    is_complete = file.tell() == expected_size or (
        file.tell() >= stop and lines[-1:] in b"\n"
    )
    return lines if is_complete else None


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += 256 + (len(row[-1]) if isinstance(row[-1], bytes) else 0)
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(map(list, zip(*buffer))), schema=schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(map(list, zip(*buffer))), schema=schema)
