"""Streaming ingestion of CSV exports and feed messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantcast.schema import RECORD_COLUMNS, RECORD_SCHEMA
from plantcast.sources.bucket import MAX_WHOLE_FILE_BYTES, list_exports, read_exports
from plantcast.sources.extracts import (
    EXPORT_PREFIX,
    Extracts,
    inspect_files,
    invalid_records,
    valid_records,
)
from plantcast.sources.feed import MESSAGE_SCHEMA, parse_messages
from plantcast.sources.objects import LISTING_SCHEMA
from plantcast.storage.folders import Folder
from plantcast.storage.incremental import IncrementalTable
from plantcast.storage.scratch import materialize
from plantcast.streaming.job import StreamJob
from plantcast.streaming.ledger import RecordLedger


class ExtractIngestion(StreamJob):
    """Appends valid records from incoming exports to a table. Bad files and records are quarantined in separate tables.

    The stream contains either whole objects or poll events from `stream_bucket`. Each poll first records the new object
    names in the bucket, so every file is loaded once and a retried batch reads the same files. A skipped file, such as
    a partial upload, is retried whenever its size or modification time changes.
    """

    def __init__(
        self,
        folder: Folder,
        prefix: str = EXPORT_PREFIX,
        max_whole_bytes: int = MAX_WHOLE_FILE_BYTES,
    ) -> None:
        super().__init__(folder)
        lineage_ddl = "object_name string, record_no bigint"
        raw_ddl = ", ".join(f"{name} string" for name in RECORD_COLUMNS)
        self._prefix = prefix
        self._max_whole_bytes = max_whole_bytes
        self._taken_files = IncrementalTable(folder / "taken_files", LISTING_SCHEMA)
        self._records = IncrementalTable(
            folder / "records", f"{lineage_ddl}, {RECORD_SCHEMA}, extras string"
        )
        self.invalid_records = IncrementalTable(
            folder / "invalid_records",
            f"{lineage_ddl}, {raw_ddl}, extras string, problem string",
        )
        self.skipped_files = IncrementalTable(
            folder / "skipped_files", "object_name string, status string"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            inspect_files(stream_df, self._prefix)
            if "content" in stream_df.columns
            else stream_df
        )

    def apply(self, batch_df: DataFrame, change: str) -> None:
        extracts = (
            Extracts(batch_df)
            if "status" in batch_df.columns
            else self._new_exports(batch_df.first().bucket, change)
        )
        raw_df = materialize(extracts.records())
        self.skipped_files.append(change, extracts.skipped())
        self.invalid_records.append(change, invalid_records(raw_df))
        self._records.append(change, valid_records(raw_df))

    def _new_exports(self, bucket_path: str, change: str) -> Extracts:
        bucket = Folder(self.folder.spark, bucket_path)
        attempted_df = self._taken_files.read()
        # A file has been loaded if it has more attempts than skips.
        loaded_df = attempted_df.select("object_name").exceptAll(
            self.skipped_files.read().select("object_name")
        )
        candidates_df = list_exports(bucket, self._prefix).join(
            attempted_df, attempted_df.columns, "left_anti"
        )
        self._taken_files.append(
            change, candidates_df.join(loaded_df, "object_name", "left_anti")
        )
        return read_exports(
            bucket,
            self._taken_files.read(written_by=change),
            self._prefix,
            self._max_whole_bytes,
        )

    def result(self) -> DataFrame:
        return self._records.read()


class FeedIngestion(StreamJob):
    """Stores deduplicated feed records and quarantines invalid messages for inspection."""

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self._records = RecordLedger(folder / "records")
        self.invalid_messages = IncrementalTable(
            folder / "invalid_messages", MESSAGE_SCHEMA
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return parse_messages(stream_df)

    def apply(self, batch_df: DataFrame, change: str) -> None:
        self.invalid_messages.append(change, batch_df.filter(~F.col("is_valid")))
        self._records.admit(change, batch_df.filter("is_valid"))

    def result(self) -> DataFrame:
        return self._records.read()
