"""Tables with one row per key, where write cost scales with the size of the change rather than the table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantcast.storage.folders import Folder
from plantcast.storage.incremental import IncrementalTable, MetadataValue

# Minimum number of appended bytes that justifies a compaction.
MIN_FOLD_BYTES = 1 << 20


class KeyedTable:
    """A merge-on-read table: changes are appended, and reads return the latest row per key. Keys must not be null.

    The log is compacted whenever it has doubled in size, so each row is rewritten only a few times.
    """

    def __init__(self, root: Folder, schema: StructType | str, key: list[str]) -> None:
        fields = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).fields
        self._columns = [field.name for field in fields]
        self._key = key
        self._log = IncrementalTable(
            root,
            StructType(list(fields))
            .add("_revision", "long")
            .add("_removed", "boolean"),
        )

    @property
    def notes(self) -> dict[str, MetadataValue]:
        """Key-value metadata committed together with the data."""
        return self._log.notes

    def has(self, change: str) -> bool:
        """Return whether a change has already been applied."""
        return self._log.has(change)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally limited to the given keys."""
        log_df = self._log.read()
        return self._current(
            log_df if keys is None else log_df.join(keys, self._key, "left_semi")
        ).select(self._columns)

    def changed_by(self, change: str) -> DataFrame:
        """Return the rows inserted or updated by `change`, which must be the latest change."""
        return (
            self._log.read(written_by=change)
            .filter("NOT _removed")
            .select(self._columns)
        )

    def upsert(
        self,
        change: str,
        df: DataFrame,
        removed: Column | bool = False,
        **notes: MetadataValue
    ) -> None:
        """Upsert rows by key. Where `removed` is true, delete the existing row instead."""
        if self.has(change):
            return
        if self._log.size() > 2 * self.notes.get("folded_bytes", 0) + MIN_FOLD_BYTES:
            self._log.rewrite(self._current(self._log.read()))
            notes["folded_bytes"] = self._log.size()
        notes["revision"] = self.notes.get("revision", 0) + 1
        versioned_df = df.withColumns(
            {
                "_revision": F.lit(notes["revision"]).cast("long"),
                "_removed": F.lit(removed),
            }
        )
        self._log.append(change, versioned_df, **notes)

    def _current(self, log_df: DataFrame) -> DataFrame:
        revision_rank = F.row_number().over(
            Window.partitionBy(self._key).orderBy(F.desc("_revision"))
        )
        return (
            log_df.withColumn("_age", revision_rank)
            .filter("_age = 1 AND NOT _removed")
            .drop("_age")
        )
