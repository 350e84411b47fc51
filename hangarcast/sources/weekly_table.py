"""Crash-safe upserts into a Parquet table of aircraft-days."""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, from_json, lit

from hangarcast.errors import BatchOrderError
from hangarcast.functions.weeks import collect_distinct_weeks, week_start
from hangarcast.runtime import cached, create_local_df
from hangarcast.sources import filesystem

MAX_LAYERS = 16

# Commit files are sharded into numbered folders so that finding the latest stays fast after years of batches.
_COMMITS_PER_FOLDER = 1000


@dataclass(frozen=True)
class WeeklyTable:
    """A merge-on-read table, partitioned by the week of `timeid` and updated by a single writer in numbered batches.

    Each batch writes its changes as a new delta layer in every affected week, then publishes a small commit
    file listing the layers of all weeks. Commits are atomic and idempotent: an interrupted batch leaves the
    table unchanged, and a committed batch is never reapplied. `fold` merges layers into the current rows.
    It runs on read, and also during compaction when a batch updates a week that has `MAX_LAYERS` layers.

    Each week's layers rotate through a ring buffer of slot folders, which bounds storage without explicit deletes.
    A week is identified by the date string of its Monday. Passing None for `weeks` selects all weeks.
    """

    spark: SparkSession
    path: str
    schema: str
    fold: Callable[[DataFrame], DataFrame]

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or None if there are no commits."""
        for folder in reversed(
            filesystem.list_names(self.spark, f"{self.path}/commits")
        ):
            names = filesystem.list_names(self.spark, f"{self.path}/commits/{folder}")
            if batch_ids := [
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ]:
                return max(batch_ids)
        return None

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch is committed. Raise `BatchOrderError` if it is not but a later batch is."""
        if filesystem.exists(self.spark, self._commit_file(batch_id)):
            return True
        if (last_id := self.last_batch()) is not None and batch_id < last_id:
            raise BatchOrderError(
                f"Batch {batch_id} comes after batch {last_id} in {self.path}; give it a higher number"
            )
        return False

    def weeks_written_since(self, batch_id: int | None) -> list[str]:
        """Return the weeks whose layers changed since the given committed batch, or all weeks if it is None."""
        previous_slots = self._slots_after(batch_id)
        return [
            week
            for week, slots in self._slots().items()
            if slots != previous_slots.get(week)
        ]

    def read(self, weeks: Sequence[str] | None = None) -> DataFrame:
        """Read the current rows for `weeks`. The snapshot remains readable for the next `MAX_LAYERS` batches."""
        slots_by_week = self._slots(weeks)
        slots_to_merge = {
            week: slots for week, slots in slots_by_week.items() if len(slots) > 1
        }
        compacted_df = self._scan(
            {
                week: slots
                for week, slots in slots_by_week.items()
                if week not in slots_to_merge
            }
        )
        return (
            compacted_df.unionByName(self.fold(self._scan(slots_to_merge)))
            if slots_to_merge
            else compacted_df
        )

    def layers(self, weeks: Sequence[str] | None = None) -> DataFrame:
        """Read the unmerged rows for `weeks`, so callers can filter by key before applying `fold`."""
        return self._scan(self._slots(weeks))

    def upsert(self, batch_id: int, changes: DataFrame) -> None:
        """Upsert `changes` unless the batch is already committed. They must be pre-merged and include `timeid`."""
        if not self.has_batch(batch_id):
            with self.weeks_touched_by(changes) as weeks:
                self.commit(batch_id, weeks, changes)

    @contextmanager
    def weeks_touched_by(self, changes: DataFrame) -> Iterator[list[str] | None]:
        """Yield the weeks affected by `changes`, caching the DataFrame for reuse within the block.

        An empty table needs no lookups or compaction, so this yields None without caching. The initial
        load, usually by far the largest batch, is then written in a single pass.
        """
        if not self._slots():
            yield None
            return
        with cached(changes):
            yield collect_distinct_weeks(changes)

    def commit(
        self, batch_id: int, weeks: Sequence[str] | None, changes: DataFrame
    ) -> None:
        """Write and commit `changes`. `weeks` must be exactly what `weeks_touched_by` yielded for them."""
        slots = self._slots()
        slots_to_compact = {
            week: slots[week]
            for week in weeks or ()
            if len(slots.get(week, ())) >= MAX_LAYERS
        }
        next_slots = {
            week: (slots[week][-1] + 1) % (2 * MAX_LAYERS)
            for week in weeks or ()
            if week in slots
        }
        if weeks is None or weeks:
            self._write(
                (
                    self.fold(self._scan(slots_to_compact).unionByName(changes))
                    if slots_to_compact
                    else changes
                ),
                next_slots,
            )
        if weeks is None:
            names = filesystem.list_names(self.spark, f"{self.path}/data")
            weeks = [
                name.removeprefix("week=") for name in names if name.startswith("week=")
            ]
        for week in weeks:
            slots[week] = [
                *(() if week in slots_to_compact else slots.get(week, ())),
                next_slots.get(week, 0),
            ]
        filesystem.publish_text(
            self.spark, self._commit_file(batch_id), json.dumps(slots, sort_keys=True)
        )

    def _write(self, df: DataFrame, next_slots: Mapping[str, int]) -> None:
        slot_map = from_json(lit(json.dumps(next_slots)), "map<string, int>")
        (
            df.withColumn("week", week_start("timeid"))
            .hint("rebalance", "week")
            .withColumn("slot", coalesce(slot_map[col("week").cast("string")], lit(0)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("week", "slot")
            .parquet(f"{self.path}/data")
        )

    def _scan(self, slots: Mapping[str, Sequence[int]]) -> DataFrame:
        folders = [
            f"{self.path}/data/week={week}/slot={slot}"
            for week in sorted(slots)
            for slot in slots[week]
        ]
        if not folders:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _slots(self, weeks: Sequence[str] | None = None) -> dict[str, list[int]]:
        slots = self._slots_after(self.last_batch())
        return (
            slots
            if weeks is None
            else {week: slots[week] for week in weeks if week in slots}
        )

    def _slots_after(self, batch_id: int | None) -> dict[str, list[int]]:
        return (
            {}
            if batch_id is None
            else json.loads(
                filesystem.read_text(self.spark, self._commit_file(batch_id))
            )
        )

    def _commit_file(self, batch_id: int) -> str:
        return f"{self.path}/commits/{batch_id // _COMMITS_PER_FOLDER:016d}/{batch_id}.json"
