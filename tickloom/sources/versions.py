"""Versioned storage for small tables, such as models, reports and streaming job state."""

import math
from collections import deque

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.sources import files

# Retain enough versions for a replayed micro-batch and for readers that lag a few versions behind.
RECENT_VERSIONS = 10


class VersionedDirectory:
    """Stores each version in its own Parquet directory, visible once Spark has written the ``_SUCCESS`` marker.

    Nothing is overwritten, so readers never see a partial version and a failed write cannot corrupt earlier ones.
    With ``keep``, an instance retains only that many of its own writes and deletes the oldest.
    """

    def __init__(
        self, spark: SparkSession, location: str, schema: str, keep: int | None = None
    ):
        self._spark = spark
        self._location = location
        self._keep = keep
        self._schema = StructType.fromDDL(schema)
        self._written: deque[files.ManagedDirectory] = deque()

    def versions(self, before: int | None = None) -> dict[int, str]:
        """Map the committed versions to their directories, oldest first."""
        upper_bound = math.inf if before is None else before
        return {
            number: f"{self._location}/{dir_name}"
            for number, _, dir_name in self._editions()
            if number < upper_bound
        }

    def write(
        self,
        df: DataFrame,
        version: int | None = None,
        rows_per_file: int = 0,
        revise: bool = False,
    ) -> None:
        """Write ``df`` as ``version`` (by default the next). Existing versions are skipped, so replays are idempotent.

        With ``revise``, an existing version gets a new revision, which supersedes the previous one for readers.
        """
        latest_revisions = {
            number: revision for number, revision, _ in self._editions()
        }
        if version in latest_revisions and not revise:
            return
        if version is None:
            version = max(latest_revisions, default=-1) + 1
        revision_suffix = (
            f".{latest_revisions[version] + 1}" if version in latest_revisions else ""
        )
        version_dir = files.ManagedDirectory(
            self._spark, f"{self._location}/v-{version:010d}{revision_suffix}"
        )
        version_dir.write(df.to(self._schema), maxRecordsPerFile=rows_per_file)
        self._written.append(version_dir)
        if self._keep is not None and len(self._written) > self._keep:
            self._written.popleft().remove()

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest version (older than ``before``), or return an empty DataFrame if there is none."""
        return files.read_parquet(
            self._spark, self._schema, list(self.versions(before).values())[-1:]
        )

    def read_all(self) -> DataFrame:
        """Read the union of all versions."""
        return files.read_parquet(
            self._spark, self._schema, list(self.versions().values())
        )

    def _editions(self) -> list[tuple[int, int, str]]:
        dir_names = [
            marker.split("/")[0]
            for marker in files.glob_paths(self._spark, self._location, "v-*/_SUCCESS")
        ]
        version_parts = (
            dir_name.removeprefix("v-").rsplit("-", 1)[0].partition(".")
            for dir_name in dir_names
        )
        return sorted(
            (int(number), int(revision or 0), dir_name)
            for (number, _, revision), dir_name in zip(version_parts, dir_names)
        )
