"""Parquet tables with exactly-once appends and upserts."""

import json
import re
from collections.abc import Callable, Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantcast.storage.folders import Folder, empty_table
from plantcast.storage.scratch import materialize

# Number of writes in one tier that triggers compaction into a single write in the next tier.
COMPACT_AFTER = 32

_BATCH = re.compile(r"batch-([0-9]+)")
_PARTITION = "partition"

MetadataValue = str | int | None


class IncrementalTable:
    """A single-writer table with integer partitions, updated by named changes such as a delivery or a micro-batch.

    Spark's partition overwrite loses rows if it is interrupted between the delete and the rename. Instead, each change
    writes the affected partitions to a new folder and is committed by a small manifest that lists them. The manifest
    also records the IDs of applied changes, so replaying one is a no-op. Streaming changes, `batch-<number>`, arrive in
    order, so only the latest batch ID is recorded.
    """

    def __init__(
        self,
        root: Folder,
        schema: StructType | str,
        partition_by: Column | None = None,
        sort_by: Sequence[str] = (),
    ) -> None:
        self._root, self._sort_by = root, sort_by
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._is_partitioned = partition_by is not None
        self._partition = partition_by if self._is_partitioned else F.lit(0)
        self._manifests = root / "manifests"
        manifest_names = [
            name for name in self._manifests.names() if name.endswith(".json")
        ]
        initial_state = {
            "number": 0,
            "last_batch": -1,
            "changes": [],
            "files": [],
            "notes": {},
        }
        self._state = (
            json.loads(self._manifests.read_text(manifest_names[-1]))
            if manifest_names
            else initial_state
        )

    @property
    def notes(self) -> dict[str, MetadataValue]:
        """Key-value metadata committed together with the data."""
        return self._state["notes"]

    def has(self, change: str) -> bool:
        """Return whether a change has already been applied."""
        batch_match = _BATCH.fullmatch(change)
        return (
            int(batch_match[1]) <= self._state["last_batch"]
            if batch_match
            else change in self._state["changes"]
        )

    def size(self) -> int:
        """Return the total size of the table's active data files, in bytes."""
        return sum(file["bytes"] for file in self._state["files"])

    def partitions(self, written_by: str | None = None) -> set[int]:
        """Return the non-empty partitions, optionally limited to those with rows from the change `written_by`."""
        return {
            file["partition"]
            for file in self._state["files"]
            if written_by in (None, file["change"])
        }

    def read(
        self,
        partitions: Collection[int] | None = None,
        written_by: str | None = None,
        without: str | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally filtering by partition, selecting one change or excluding one."""
        return self._scan(
            file
            for file in self._state["files"]
            if partitions is None or file["partition"] in partitions
            if written_by in (None, file["change"]) and without != file["change"]
        )

    def superseded(self) -> list[str]:
        """List the folders the table no longer references. They are safe to delete while no write or read is active."""
        in_use = {file["path"].partition("/")[0] for file in self._state["files"]} | {
            self._manifests.name
        }
        return [
            (self._root / name).path
            for name in self._root.names()
            if name not in in_use
        ]

    def append(self, change: str, df: DataFrame, **notes: MetadataValue) -> None:
        """Append rows. Tiered compaction runs first, so the number of active data folders grows logarithmically."""
        if self.has(change):
            return
        for tier in range(
            max((file["tier"] for file in self._state["files"]), default=0) + 1
        ):
            tier_files = [file for file in self._state["files"] if file["tier"] == tier]
            if (
                len({file["path"].partition("/")[0] for file in tier_files})
                >= COMPACT_AFTER
            ):
                other_files = [
                    file for file in self._state["files"] if file["tier"] != tier
                ]
                self._commit(
                    other_files + self._write("", self._scan(tier_files), tier + 1)
                )
        self.replace(change, df, partitions=(), **notes)

    def merge(
        self,
        change: str,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        **notes: MetadataValue,
    ) -> None:
        """Rewrite the affected partitions as `merge_fn(existing_df, df)`. If the table is empty, write `df` as is."""
        if not self.partitions():
            self.replace(change, df, **notes)
        elif not self.has(change):
            df = materialize(df)
            affected_partitions = {
                partition
                for (partition,) in df.select(self._partition).distinct().collect()
            }
            self.replace(
                change,
                merge_fn(self.read(affected_partitions), df),
                affected_partitions,
                **notes,
            )

    def upsert(self, change: str, df: DataFrame, key: list[str]) -> None:
        """Insert rows, replacing any existing rows with the same key."""
        self.merge(
            change,
            df,
            lambda target, source: target.join(source, key, "left_anti").unionByName(
                source
            ),
        )

    def replace(
        self,
        change: str,
        df: DataFrame,
        partitions: Collection[int] | None = None,
        **notes: MetadataValue,
    ) -> None:
        """Overwrite the given partitions, or the whole table if `partitions` is None."""
        if self.has(change):
            return
        retained_files = (
            []
            if partitions is None
            else [f for f in self._state["files"] if f["partition"] not in partitions]
        )
        self._commit(retained_files + self._write(change, df), change, notes)

    def rewrite(self, df: DataFrame) -> None:
        """Rewrite the table with logically equivalent data. No change is recorded, so this can run at any time."""
        self._commit(self._write("", df, tier=-1))

    def _scan(self, files: Iterable[dict]) -> DataFrame:
        spark = self._root.spark
        paths = [(self._root / file["path"]).path for file in files]
        return (
            spark.read.schema(self._schema).parquet(*paths)
            if paths
            else empty_table(spark, self._schema)
        )

    def _commit(
        self, files: list[dict], change: str = "", notes: dict | None = None
    ) -> None:
        state = self._state | {
            "number": self._state["number"] + 1,
            "files": files,
            "notes": self.notes | (notes or {}),
        }
        if batch_match := _BATCH.fullmatch(change):
            state["last_batch"] = int(batch_match[1])
        elif change:
            state["changes"] = [*state["changes"], change]
        self._manifests.create_text(f"{state['number']:010d}.json", json.dumps(state))
        self._state = state

    def _gather(self, change: str, df: DataFrame) -> DataFrame:
        # Rebalancing coalesces each partition into a few files and splits any that is too large for one task.
        return df.hint("rebalance", _PARTITION)

    def _write(self, change: str, df: DataFrame, tier: int = 0) -> list[dict]:
        folder = self._root.new_child("rows")
        output_df = df.select(*self._schema.names, self._partition.alias(_PARTITION))
        if self._is_partitioned:
            output_df = self._gather(change, output_df).sortWithinPartitions(
                _PARTITION, *self._sort_by
            )
        output_df.write.partitionBy(_PARTITION).parquet(folder.path)
        partition_dirs = {
            int(name.partition("=")[2]): name
            for name in folder.names()
            if name.startswith(f"{_PARTITION}=")
        }
        write_metadata = {"change": change, "tier": tier}
        return [
            write_metadata
            | {
                "partition": partition,
                "path": f"{folder.name}/{name}",
                "bytes": (folder / name).size(),
            }
            for partition, name in partition_dirs.items()
        ]
