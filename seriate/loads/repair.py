"""Backfill late-arriving rows into the sessions published by a finished stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    lit,
    size,
    struct,
    transform,
)

from seriate.forms import Lists
from seriate.journal import Journal
from seriate.operators.sessions import EXTENT_COLUMNS, label_sessions
from seriate.operators.timeline import KEY
from seriate.order import TIME, EventOrder
from seriate.rules import MarkerRule
from seriate.sources.folders import materialize
from seriate.streaming.runner import LATE_TABLE
from seriate.streaming.sessions import SESSIONS_TABLE, CloseSessions
from seriate.streaming.watermarks import MAX_WATERMARK_MS, WATERMARK

UNCLOSED_TABLE = "unclosed"


def build_repairable_consumer(
    order: EventOrder, rule: MarkerRule, payload: Sequence[str]
) -> CloseSessions:
    """Build a consumer whose output table can be repaired.

    `payload` must include the event-time, tie-breaker and marker columns. Besides its `events`,
    each session has `n_late`, its late row count, and `published_first_ms`, the start times of the
    sessions it replaced.
    """
    lineage_exprs = ("0L AS n_late", "array(first_ms) AS published_first_ms")
    return CloseSessions(
        order,
        rule,
        Lists(payload),
        (*order.keys, *EXTENT_COLUMNS, *lineage_exprs, "events"),
    )


def repair_sessions(journal: Journal, consumer: CloseSessions) -> None:
    """Merge the `late` table into `sessions`, and write the remaining rows to `unclosed`.

    Only sessions that end after their key's earliest late row are recomputed, and only partitions
    that contain one are rewritten. The repair is atomic and idempotent: calling it again completes
    an interrupted repair, and is otherwise a no-op.
    """
    if journal.facts.get(WATERMARK) != MAX_WATERMARK_MS:
        raise ValueError(f"the stream in {journal.folder.path} has not ended")
    if journal.has_table(UNCLOSED_TABLE):
        return
    order = consumer.order
    rule = consumer.rule
    payload = consumer.form.payload
    with journal.step("batch=repair") as step:
        schema = journal.table(SESSIONS_TABLE).withColumn("batch", lit("")).schema
        published_df = (journal.folder / SESSIONS_TABLE).read(schema)
        open_df = consumer.open_rows(journal).select(*order.keys, *payload)
        late_df = journal.table(LATE_TABLE, like=open_df).select(
            *open_df.columns, lit(True).alias("was_late")
        )

        key = struct(*order.keys)
        first_late_df = materialize(
            late_df.groupBy(key.alias(KEY)).agg(F.min(TIME).alias("late_ms"))
        )
        is_affected = (key == col(KEY)) & (col("last_ms") + rule.gap() > col("late_ms"))
        superseded_df = published_df.join(first_late_df, is_affected, "left_semi")
        events = superseded_df.selectExpr(
            *order.keys, "inline(events)", "first_ms AS was_in"
        )
        for pending_df in open_df, late_df:
            events = events.unionByName(pending_df, allowMissingColumns=True)
        events = materialize(events)

        batches = [
            row.batch for row in superseded_df.select("batch").distinct().collect()
        ]
        affected_batches_df = published_df.where(col("batch").isin(batches))
        repaired_df = _sessions(events, consumer).withColumn("batch", lit("repair"))
        rewritten_df = affected_batches_df.join(
            first_late_df, is_affected, "left_anti"
        ).union(repaired_df)
        step.replace(
            SESSIONS_TABLE,
            [f"batch={batch}" for batch in batches],
            rewritten_df,
            "batch",
        )
        unclosed_df = label_sessions(events, order, rule).where(
            ~rule.can_close(col("n_markers"))
        )
        step.append(UNCLOSED_TABLE, unclosed_df.select(*open_df.columns))


def _sessions(events: DataFrame, consumer: CloseSessions) -> DataFrame:
    form_with_lineage = Lists([*consumer.form.payload, "was_late", "was_in"])
    return form_with_lineage.of(events, consumer.order, consumer.rule).select(
        *consumer.order.keys,
        *EXTENT_COLUMNS,
        size(array_compact("events.was_late")).cast("bigint").alias("n_late"),
        array_distinct(array_compact("events.was_in")).alias("published_first_ms"),
        transform("events", lambda event: event.dropFields("was_late", "was_in")).alias(
            "events"
        ),
    )
