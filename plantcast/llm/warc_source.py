"""The `warc` data source: one row per record, with header predicates evaluated before the content block is read.

Each column is populated from the matching header (see `column_name`) and may be a string or an integer. `file` is the
archive path and `headers` holds all headers. `payload` is the content block; for an HTTP message it is the body, and
`http_head` is the head. Blocks are read only if the schema includes `payload` or `http_head`. Paths are opened with
Arrow filesystems, which support local and mounted directories, S3, GCS, Azure and HDFS.
"""

import io
import logging
import operator
import re
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StringType, StructType

from plantcast.llm.warc_format import (
    Archive,
    CorruptArchiveError,
    header_name,
    serialize_record,
    split_http,
)
from plantcast.storage.task_files import resolve_filesystem

HEADER_SCHEMA = """
    file string, record_type string, record_id string, date string, target_uri string, content_type string,
    content_length long, payload_digest string, refers_to string, headers map<string, string>
"""
RECORD_SCHEMA = f"{HEADER_SCHEMA}, http_head string, payload binary"

_BLOCK_COLUMNS = {"http_head", "payload"}
_BATCH_BYTES = 4 << 20
_MAX_CONCURRENT_MOVES = 32
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
    api.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
}


class WarcDataSource(api.DataSource):
    """Reads a WARC file or a directory of WARC files, and appends files to a directory.

    Read options are `partition_bytes`, `min_partitions` and `on_damage=skip`, which logs a corrupt file and keeps the
    records before the corruption. Write options are `file_bytes` and `compression_level` (`none` for no compression).
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(schema, dict(self.options))

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are never overwritten: append, or write to a new folder"
            )
        return WarcWriter(dict(self.options))


@dataclass
class ArchiveFiles(api.InputPartition, api.WriterCommitMessage):
    """The files read or written by a single task."""

    paths: list[str]


class WarcReader(api.DataSourceReader):
    """Bin-packs whole files into similarly sized partitions and streams their records in size-bounded batches."""

    def __init__(self, schema: StructType, options: dict[str, str]):
        self._schema, self._options = schema, options
        self._numbers = [
            field.name for field in schema if isinstance(field.dataType, IntegralType)
        ]
        self._tests: list[Callable[[dict], bool | None]] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterator[api.Filter]:
        filterable = {
            field.name
            for field in self._schema
            if isinstance(field.dataType, (IntegralType, StringType))
        }
        for condition in filters:
            if predicate := _compile_header_predicate(
                condition, filterable - _BLOCK_COLUMNS
            ):
                self._tests.append(predicate)
            else:
                yield condition

    def partitions(self) -> list[ArchiveFiles]:
        store, root = resolve_filesystem(self._options["path"])
        files = [store.get_file_info(root)]
        if not files[0].is_file:
            entries = store.get_file_info(fs.FileSelector(root, recursive=True))
            files = [
                file
                for file in entries
                if file.is_file and file.base_name.endswith((".warc", ".warc.gz"))
            ]
        bytes_per_partition = sum(file.size for file in files) // int(
            self._options.get("min_partitions", 1)
        )
        target_bytes = min(
            int(self._options.get("partition_bytes", 128 << 20)), bytes_per_partition
        )
        partitions, current_bytes = [ArchiveFiles([])], 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if current_bytes and current_bytes + file.size > target_bytes:
                partitions.append(ArchiveFiles([]))
                current_bytes = 0
            partitions[-1].paths.append(file.path)
            current_bytes += file.size
        return partitions

    def read(self, partition: ArchiveFiles) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows = []
        batch_bytes = 0
        for path in partition.paths:
            try:
                for row in self._wanted_records(path):
                    rows.append(row)
                    if (
                        batch_bytes := batch_bytes + 1024 + len(row.get("payload", b""))
                    ) >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, batch_bytes = [], 0
            except CorruptArchiveError as error:
                if self._options.get("on_damage") != "skip":
                    raise CorruptArchiveError(f"{path}: {error}") from error
                logging.getLogger(__name__).warning(
                    "skipping the rest of %s: %s", path, error
                )
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _wanted_records(self, path: str) -> Iterator[dict]:
        needs_block = _BLOCK_COLUMNS.intersection(self._schema.names)
        with resolve_filesystem(self._options["path"])[0].open_input_file(path) as file:
            archive = Archive.open(io.BufferedReader(file, 1 << 20), file.size())
            for headers in archive:
                row = headers | {
                    name: _parse_int64(headers.get(name, "")) for name in self._numbers
                }
                row |= {"file": path, "headers": headers}
                if not all(predicate(row) for predicate in self._tests):
                    continue
                if needs_block:
                    is_http = (
                        headers.get("content_type", "")
                        .lower()
                        .startswith("application/http")
                    )
                    row["http_head"], row["payload"] = (
                        split_http(archive.block())
                        if is_http
                        else (None, archive.block())
                    )
                yield row


class WarcWriter(api.DataSourceArrowWriter):
    """Writes uniquely named staging files and publishes only those from task attempts that Spark commits.

    Every non-null column and every entry in `headers` is written as a header. `record_type`, `record_id` and `date` are
    required. The content length is computed by the writer.
    """

    def __init__(self, options: dict[str, str]):
        self._path = options["path"]
        self._file_bytes = int(options.get("file_bytes", 256 << 20))
        level = options.get("compression_level", "3")
        self._level = None if level == "none" else int(level)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> ArchiveFiles:
        store, root = resolve_filesystem(self._path)
        slices = (
            batch.slice(start, 256)
            for batch in iterator
            for start in range(0, len(batch), 256)
        )
        records = (self._record(row) for rows in slices for row in rows.to_pylist())
        written = ArchiveFiles([])
        for record in records:
            store.create_dir(root)
            written.paths.append(
                f"{root}/{uuid.uuid4().hex}.warc{'' if self._level is None else '.gz'}"
            )
            with store.open_output_stream(
                f"{written.paths[-1]}.draft", compression=None, buffer_size=1 << 20
            ) as file:
                size = file.write(record)
                while size < self._file_bytes and (record := next(records, None)):
                    size += file.write(record)
        return written

    def commit(self, messages: list[ArchiveFiles]) -> None:
        store, root = resolve_filesystem(self._path)
        store.create_dir(root)
        paths = [path for message in messages for path in message.paths]
        # Object stores implement a move as a copy, so sequential moves could take longer than the write itself.
        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            list(pool.map(store.move, (f"{path}.draft" for path in paths), paths))

    def _record(self, row: dict) -> bytes:
        head = row.pop("http_head", None)
        payload = row.pop("payload", None) or b""
        fields = dict(row.pop("headers", None) or ())
        fields |= {name: value for name, value in row.items() if value is not None}
        if missing := {"record_type", "record_id", "date"} - fields.keys():
            raise ValueError(f"a record lacks {sorted(missing)}")
        headers = {
            header_name(name): value
            for name, value in fields.items()
            if name not in ("file", "content_length")
        }
        return serialize_record(
            headers,
            payload if head is None else f"{head}\r\n\r\n".encode() + payload,
            self._level,
        )


def _compile_header_predicate(
    condition: api.Filter, columns: set[str]
) -> Callable[[dict], bool | None] | None:
    """Compile a filter to a header predicate with SQL three-valued logic. Return None if it cannot be pushed down."""
    if isinstance(condition, api.Not):
        inner = _compile_header_predicate(condition.child, columns)
        return inner and (
            lambda row: None if (result := inner(row)) is None else not result
        )
    if (name := ".".join(condition.attribute)) not in columns:
        return None
    if isinstance(condition, (api.IsNull, api.IsNotNull)):
        return lambda row: (row.get(name) is None) == isinstance(condition, api.IsNull)
    if isinstance(condition, api.EqualNullSafe):
        return lambda row: row.get(name) == condition.value
    compare = _COMPARISONS.get(type(condition))
    return compare and (
        lambda row: (
            None if row.get(name) is None else compare(row[name], condition.value)
        )
    )


def _parse_int64(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch("-?[0-9]{1,19}", text) and -(1 << 63) <= int(text) < 1 << 63
        else None
    )
