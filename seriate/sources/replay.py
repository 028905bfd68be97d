"""Replay stored tables through a streaming job in arrival order."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    greatest,
    least,
    lit,
    lpad,
    unix_micros,
    unix_millis,
    zeroifnull,
)

from seriate.functions.checksums import checksum
from seriate.functions.times import floor_div
from seriate.sources.folders import Folder, ManagedFolder

DEFAULT_DELIVERIES = 3

_CHECKSUM = "_checksum"


class TableReplayer:
    """Splits a table into equal `arrival_ts` intervals and delivers them to a watched folder.

    The streaming job only sees new files appear, as it would in production. An optional watermark
    `log` is delivered in the same intervals, by `announced_ts`. Deliveries are not repeated after a
    restart, and a folder that was initialized with different input is rejected.

    Given the rows' `event_ms`, `lossless_delay_ms` is a watermark delay under which no row is late:
    a row's lateness is bounded by the difference between the highest and lowest arrival latency.
    """

    def __init__(
        self,
        table: DataFrame,
        folder: Folder,
        deliveries: int = DEFAULT_DELIVERIES,
        event_ms: Column | None = None,
        log: DataFrame | None = None,
    ):
        if deliveries < 1:
            raise ValueError(f"deliveries must be at least 1, not {deliveries}")
        self.inbox = folder / "inbox" / "rows"
        self.log_inbox = folder / "inbox" / "log"
        self._folder = folder
        self._upcoming = folder / "upcoming"
        arrival_us = unix_micros("arrival_ts")
        self._tables = {"rows": (table, arrival_us)}
        if log is not None:
            self._tables["log"] = (log, unix_micros("announced_ts"))

        latency_ms = (
            lit(0) if event_ms is None else unix_millis("arrival_ts") - event_ms
        )
        latency_range = F.max(latency_ms) - F.min(latency_ms)
        stats = map(zeroifnull, (F.min(arrival_us), F.max(arrival_us), latency_range))
        first_us, last_us, latency_range_ms, input_checksum = table.agg(
            *stats, checksum(table)
        ).first()
        if log is not None:
            input_checksum += f" and {log.agg(checksum(log)).first()[0]}"
        self.lossless_delay_ms = latency_range_ms + 1

        if not self._upcoming.exists():
            staging = self._cut(first_us, last_us, deliveries)
            staging.write_text(_CHECKSUM, input_checksum)
            staging.publish_as(self._upcoming)
        elif (stored_checksum := self._upcoming.read_text(_CHECKSUM)) != input_checksum:
            raise ValueError(
                f"{folder.path} replays {stored_checksum}, but the input now has {input_checksum}; "
                "use a new folder, or watch a source folder to take in new rows"
            )

    def stream(self) -> DataFrame:
        """Return the delivered rows as a stream with the table's declared schema."""
        return self.inbox.follow(self._tables["rows"][0].schema)

    def deliver(self) -> Iterator[bool]:
        """Publish each delivery in turn and yield whether it was the last. Yields at least once."""
        pending = {table: (self._upcoming / table).names() for table in self._tables}
        names = sorted(set().union(*pending.values()))
        delivered = {
            name for inbox in (self.inbox, self.log_inbox) for name in inbox.names()
        }
        if delivered and names and names[0] not in delivered:
            # Let a restarted job finish its last delivery first, to preserve batch boundaries.
            yield False
        for name in names:
            for table in (table for table in pending if name in pending[table]):
                (self._upcoming / table / name).publish_as(
                    self._folder / "inbox" / table / name
                )
            yield name == names[-1]
        if not names:
            yield True

    def _cut(self, first_us: int, last_us: int, deliveries: int) -> Folder:
        """Stage each table partitioned by delivery, in a single pass and without a shuffle."""
        staging = ManagedFolder(self._folder, "draft")
        for name, (table, timestamp_us) in self._tables.items():
            delivery_no = floor_div(
                timestamp_us - first_us, (last_us - first_us) // deliveries + 1
            )
            delivery_no = greatest(lit(0), least(delivery_no, lit(deliveries - 1)))
            # Zero-pad only if needed: the writer sorts by this column, which is much faster
            # when it is numeric.
            if deliveries >= 10:
                delivery_no = lpad(
                    delivery_no.cast("string"), len(str(deliveries)), "0"
                )
            writer = table.withColumn("delivery", delivery_no).write.partitionBy(
                "delivery"
            )
            writer.parquet((staging / name).path)
        return staging
