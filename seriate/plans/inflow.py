"""Input sources for streaming jobs: a caller-supplied directory or a replayed table."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_millis

from seriate.journal import Journal
from seriate.sources.folders import Folder
from seriate.sources.replay import DEFAULT_DELIVERIES, TableReplayer
from seriate.sources.tables import SCHEMAS, read_table
from seriate.streaming.runner import Consumer, OrderedStream
from seriate.streaming.watermarks import (
    END_OF_INPUT_WATERMARK,
    Announced,
    Trailing,
    Watermark,
)


@dataclass(frozen=True)
class StreamOptions:
    """Options that every streaming job accepts as additional keyword arguments.

    With `source_dir`, a job ingests the Parquet files added there since its last run with the same
    `out_dir`, with no lookahead. Its watermark lags by `delay_ms`, or follows the announcements
    written to `log_dir`. `input_ended` flushes all buffered rows.

    Without `source_dir`, the stored table is replayed in full in `deliveries` batches. The default
    delay is then large enough that no row is late.
    """

    source_dir: str | None = None
    log_dir: str | None = None
    delay_ms: int | None = None
    input_ended: bool = False
    deliveries: int = DEFAULT_DELIVERIES


class StreamSource:
    """A streaming source for one of the declared tables, with its watermark strategy.

    `event_time` names the timestamp column the watermark is based on. If neither it nor a delay is
    set, the watermark only advances at end of input. `narrow` filters rows or prunes columns at
    the source.
    """

    def __init__(
        self,
        folder: Folder,
        data_dir: str,
        table: str,
        options: StreamOptions,
        event_time: str | None = None,
        announced: bool = False,
        narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        spark = folder.spark
        self._folder = folder
        self._feed = options
        self._replay = None
        if (announced or options.log_dir) and bool(options.source_dir) != bool(
            options.log_dir
        ):
            raise ValueError("announcements need both a source_dir and a log_dir")
        if options.delay_ms is not None and (announced or options.log_dir):
            raise ValueError("an announced watermark takes no delay_ms")

        if options.source_dir:
            self._inbox = Folder(spark, options.source_dir)
            self._schema = SCHEMAS[table]
            log_folder = Folder(spark, options.log_dir) if options.log_dir else None
        else:
            source_df = narrow(read_table(spark, data_dir, table))
            event_ms = unix_millis(event_time) if event_time else None
            watermark_log = (
                read_table(spark, data_dir, "watermarks") if announced else None
            )
            self._replay = TableReplayer(
                source_df,
                folder / "replay",
                options.deliveries,
                event_ms,
                watermark_log,
            )
            self._inbox = self._replay.inbox
            self._schema = source_df.schema
            log_folder = self._replay.log_inbox if announced else None
        self._narrow = narrow
        self.stream = narrow(self._inbox.follow(self._schema))
        self.watermark = self._watermark(log_folder, trails=event_time is not None)

    @property
    def ends(self) -> bool:
        """Whether this run reaches the end of the input."""
        return self._replay is not None or self._feed.input_ended

    def arrived(self) -> DataFrame:
        """Return all rows delivered so far as a batch DataFrame."""
        reader = self._inbox.spark.read.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return self._narrow(reader.parquet(self._inbox.path))

    def deliver(self) -> Iterator[bool]:
        """Yield a flag for each available batch, indicating whether it ends the input."""
        return self._replay.deliver() if self._replay else iter([self.ends])

    def through(
        self,
        consumer: Consumer,
        with_event_time: Callable[[DataFrame], DataFrame],
        columns: Sequence[str] | None = None,
    ) -> Journal:
        """Stream rows through a consumer, buffering `columns`. `with_event_time` adds `t_ms`."""
        job = OrderedStream(self._folder, consumer, self.watermark, columns)
        for is_last in self.deliver():
            job.catch_up(with_event_time(self.stream), input_ended=is_last)
        job.create_tables(with_event_time(self.stream))
        return job.journal

    def _watermark(self, log_folder: Folder | None, trails: bool) -> Watermark:
        if log_folder:
            return Announced(log_folder.follow(SCHEMAS["watermarks"]))
        if self._feed.delay_ms is not None:
            return Trailing(self._feed.delay_ms)
        if trails and not self._replay:
            raise ValueError("a source_dir needs a delay_ms or a log_dir")
        return (
            Trailing(self._replay.lossless_delay_ms)
            if trails
            else END_OF_INPUT_WATERMARK
        )
