"""Split a table into daily loads and detect duplicate loads."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame

from seriate.functions.checksums import checksum
from seriate.functions.times import DAY_MS, floor_div
from seriate.journal import Journal
from seriate.sources.folders import create_scratch_folder


def register_load(journal: Journal, day: date, df: DataFrame) -> dict[str, str] | None:
    """Return the journal's `loads` mapping with this load's checksum, or None if already loaded.

    Raises `ValueError` if the day was loaded with different rows, as the changes would be lost.
    """
    loads, [load_checksum] = (
        journal.facts.get("loads", {}),
        df.agg(checksum(df)).first(),
    )
    if day.isoformat() not in loads:
        return loads | {day.isoformat(): load_checksum}
    if loads[day.isoformat()] != load_checksum:
        raise ValueError(
            f"{day} was loaded as {loads[day.isoformat()]}, but now has {load_checksum}"
        )
    return None


def split_by_day(df: DataFrame, epoch_ms: Column) -> dict[date, DataFrame]:
    """Return one DataFrame per UTC day, in date order. The input is scanned only once."""
    folder = create_scratch_folder(df.sparkSession)
    folder.write(
        df.withColumn("day_no", floor_div(epoch_ms, DAY_MS)), partition_by=["day_no"]
    )
    epoch_days = sorted(int(name.removeprefix("day_no=")) for name in folder.names())
    return {
        date(1970, 1, 1)
        + timedelta(days=epoch_day): (folder / f"day_no={epoch_day}").read(df.schema)
        for epoch_day in epoch_days
    }
