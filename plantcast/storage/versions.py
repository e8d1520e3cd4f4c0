"""Versioned outputs that are replaced atomically and survive interrupted writes."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from plantcast.storage.folders import Folder

_PREFIX = "version-"
_COMMIT_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class VersionedFolder:
    """Writes each version to a new numbered subfolder. The latest committed version is the current one.

    Nothing is overwritten, so readers never see partial output and earlier versions can be restored.
    """

    root: Folder

    def current(self) -> Folder | None:
        """Return the latest committed version, or None if there is none."""
        versions = (self.root / name for name in reversed(self._versions()))
        return next(
            (version for version in versions if (version / _COMMIT_MARKER).exists()),
            None,
        )

    def write(self, write_fn: Callable[[str], None]) -> Folder:
        """Call `write_fn` with a new version's path, then commit that version."""
        last_version = max(
            (int(name.removeprefix(_PREFIX)) for name in self._versions()), default=0
        )
        version = self.root / f"{_PREFIX}{last_version + 1:08d}"
        write_fn(version.path)
        version.create_text(_COMMIT_MARKER, "")
        return version

    def read(self) -> DataFrame:
        """Read the current version as a DataFrame."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"nothing is stored under {self.root.path}")
        return self.root.spark.read.parquet(version.path)

    def replace(self, table: DataFrame) -> DataFrame:
        """Write a table as the new current version and read it back."""
        return self.root.spark.read.schema(table.schema).parquet(
            self.write(table.write.parquet).path
        )

    def resume(self, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return the stored table, building it only if no earlier attempt committed a version."""
        return self.read() if self.current() else self.replace(build_fn())

    def _versions(self) -> list[str]:
        return [name for name in self.root.names() if name.startswith(_PREFIX)]
