"""A replayable archive partitioned by event day, with each file sorted by key and event time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from seriate.functions.times import utc_date
from seriate.order import TIME, EventOrder
from seriate.sources.folders import Folder, ManagedFolder

EVENT_DAY = "event_day"

_NULL_DAY_PARTITION = f"{EVENT_DAY}=__HIVE_DEFAULT_PARTITION__"


class OrderedArchive:
    """An append-only archive in `<folder>/days/event_day=...`, deduplicated by `row_id`.

    Rows without an event time go to `quarantine`. Late rows are appended to their partition as new
    sorted files, so a load's cost scales with its size and existing files are never rewritten.
    Rows that are already archived are skipped, which makes loads idempotent and lets a retry
    complete an interrupted load.
    """

    def __init__(self, folder: Folder, order: EventOrder, row_id: str):
        self._folder = folder
        self._order = order
        self._row_id = row_id
        self._days = folder / "days"
        self._quarantine = folder / "quarantine"
        self._days.create()
        self._quarantine.create()

    def load(self, df: DataFrame) -> None:
        """Append a load's new rows. All files are fully staged before any is published."""
        sort_cols = [EVENT_DAY, *self._order.keys, *self._order.sort_columns]
        sorted_df = (
            self._unknown(df)
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
        )
        staging = ManagedFolder(self._folder, "draft")
        try:
            staging.write(sorted_df, partition_by=[EVENT_DAY])
            for partition in staging.names():
                target = (
                    self._quarantine
                    if partition == _NULL_DAY_PARTITION
                    else self._days / partition
                )
                for file in (staging / partition).names():
                    (staging / partition / file).publish_as(target / file)
        finally:
            staging.remove()

    def rows(self, like: DataFrame) -> DataFrame:
        """Read the archived rows. `like` provides the input schema."""
        return self._days.read(self._dated(like).schema)

    def _unknown(self, df: DataFrame) -> DataFrame:
        """Deduplicate `df` and drop archived rows, reading only the ids in affected partitions."""
        dated_df = self._dated(df)
        affected_days = [
            row[EVENT_DAY] for row in dated_df.select(EVENT_DAY).distinct().collect()
        ]
        existing_ids = (
            self.rows(like=df)
            .where(col(EVENT_DAY).isin(affected_days))
            .select(self._row_id)
        )
        if None in affected_days:
            existing_ids = existing_ids.union(
                self._quarantine.read(existing_ids.schema)
            )
        deduplicated_df = dated_df.dropDuplicates([self._row_id])
        return deduplicated_df.join(
            existing_ids.hint("merge"), self._row_id, "left_anti"
        )

    def _dated(self, df: DataFrame) -> DataFrame:
        return self._order.with_time(df).withColumn(EVENT_DAY, utc_date(TIME))
