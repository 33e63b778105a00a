"""Small persistent stores for models, the running per-symbol summary and consumer group offsets."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.totals import SUMMARY_TOTALS_SCHEMA
from tickloom.operators.summaries import merge_symbol_totals, with_mean_price
from tickloom.operators.topic_audits import latest_committed_offsets
from tickloom.schemas import COMMIT_SCHEMA, TRAINED_MODEL_SCHEMA
from tickloom.sources import files
from tickloom.sources.tables import DayPartitionedTable
from tickloom.sources.versions import VersionedDirectory

log = logging.getLogger(__name__)

# Each model uses about 400 KB of memory, and Spark decodes up to 4,096 rows of a file at once.
MODELS_PER_FILE = 256


class ModelStore:
    """Versioned detector models, one row per symbol. Each save atomically replaces what :meth:`load` returns."""

    SCHEMA = f"{TRAINED_MODEL_SCHEMA}, outcome string"

    def __init__(self, spark: SparkSession, location: str):
        self._spark, self._location = spark, location
        self._saves = VersionedDirectory(spark, location, self.SCHEMA)

    def exists(self) -> bool:
        return files.exists(self._spark, self._location)

    def save(self, models_df: DataFrame) -> None:
        """Write a new version. Previous versions are retained for jobs that are still scoring with them."""
        self._saves.write(models_df, rows_per_file=MODELS_PER_FILE)

    def load(self) -> DataFrame:
        """Load the latest version or an unversioned Parquet table. A missing store yields an empty DataFrame."""
        if not self.exists():
            log.warning(
                "There is no model store at %s. Train the models first.", self._location
            )
        elif not files.glob_paths(self._spark, self._location, "v-*"):
            return files.read_parquet(self._spark, self.SCHEMA, [self._location])
        return self._saves.latest()


class SummaryStore:
    """A per-symbol summary, updated incrementally by merging in the totals of each new load of trades."""

    def __init__(self, spark: SparkSession, location: str, keep: int | None = None):
        schema = f"load_no bigint, mark bigint, symbol string, {SUMMARY_TOTALS_SCHEMA}"
        self._states = VersionedDirectory(spark, location, schema, keep)

    def loads(self) -> list[int]:
        """Return the applied load numbers that are still retained, in ascending order."""
        return list(self._states.versions())

    def apply_load(self, totals_df: DataFrame, load_no: int) -> None:
        """Merge a load's per-symbol totals. Load numbers must increase; reapplying a load is a no-op."""
        applied_loads = self.loads()
        if load_no in applied_loads:
            return
        if applied_loads and load_no < applied_loads[-1]:
            raise ValueError(f"Load {load_no} cannot follow load {applied_loads[-1]}.")
        self.revise_load(totals_df, load_no)

    def revise_load(
        self,
        totals_df: DataFrame,
        load_no: int,
        high_water_mark: int | None = None,
        extend: bool = False,
    ) -> None:
        """Reapply a load on top of the preceding summary, or add to its existing summary if ``extend`` is set.

        Later loads must also be revised. ``high_water_mark`` is saved to record how far the trades have been read.
        """
        previous_df = self._states.latest(
            before=load_no + 1 if extend else load_no
        ).drop("load_no", "mark")
        merged_df = merge_symbol_totals(previous_df.unionByName(totals_df))
        self._states.write(
            merged_df.withColumns(
                {"load_no": F.lit(load_no), "mark": F.lit(high_water_mark)}
            ),
            load_no,
            revise=True,
        )

    def progress(self) -> tuple[int | None, int]:
        """Return the last saved high-water mark and the summary's total trade count."""
        return (
            self._states.latest()
            .agg(F.max("mark"), F.zeroifnull(F.sum("trade_count")))
            .first()
        )

    def read(self) -> DataFrame:
        """Return the summary as of the latest load."""
        return with_mean_price(self._states.latest().drop("load_no", "mark"))

    def history(self) -> DataFrame:
        """Return the summary snapshot for each retained load, identified by ``load_no``."""
        return with_mean_price(self._states.read_all().drop("mark"))


class CommitLog:
    """A log of the topic offsets committed by consumer groups."""

    def __init__(self, spark: SparkSession, location: str):
        self._table = DayPartitionedTable(
            spark, location, COMMIT_SCHEMA, "committed_at"
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def load_history(self, commits_df: DataFrame) -> None:
        self._table.append(commits_df)

    def positions(self, consumer_group: str) -> dict[int, int]:
        """Return the next offset to read for each partition where the consumer group has committed."""
        offsets_df = latest_committed_offsets(
            self.read().filter(F.col("group_name") == consumer_group)
        )
        return dict(offsets_df.select("partition_id", "next_offset").collect())

    def commit(self, consumer_group: str, messages_df: DataFrame) -> None:
        """Commit the consumer group's next offset for each partition in ``messages_df``."""
        offsets_df = messages_df.groupBy("partition_id").agg(
            (F.max("msg_offset") + 1).alias("next_offset")
        )
        self._table.append(
            offsets_df.withColumns(
                {
                    "group_name": F.lit(consumer_group),
                    "committed_at": F.current_timestamp(),
                }
            )
        )
