"""A sales table split by day, whose days are replaced whole.

The dedup key holds the invoice time, so a line can only meet its copies within its own day. New
lines therefore rewrite the days they fall on and leave the others alone.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.dedup import DEDUP_KEY, keep_last
from ledgerlake.sinks.tables import path_exists

DAY = "date_id"
#: So many tasks at most share the lines of one day.
DAY_PARTS = 16


def last_lines(lines: DataFrame) -> DataFrame:
    """The last line per dedup key, with each day's lines close together, ready for DailyTable.write.

    The key holds the invoice time, so one shuffle by day serves both.
    """
    dealt = lines.withColumn("_part", F.pmod(F.hash("invoice_no"), F.lit(DAY_PARTS))).repartition(DAY, "_part")
    return keep_last(dealt, (DAY, "_part", *DEDUP_KEY)).drop("_part")


class DailyTable:
    """Rows under `path`, with a `date_id` column and the given schema.

    A write stores its days as a new version and lists them afterwards. Readers take the last listed
    version of each day, so they never see half a write, and a stopped write can be run again under
    the same version. A version is a few files sorted by day, however many days it has.

    Rows of replaced days stay in their files, where readers skip them. Once a version has lost half
    of its days, the next write takes over the others, so a read meets at most twice the current rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _versions(self, before: int | None) -> list[tuple[int, dt.date | None, bool]]:
        """Every listed version, day, and whether it is the day's last; a few entries per calendar day."""
        if not path_exists(self.spark, f"{self.path}/days"):
            return []
        listed = self.spark.read.schema(f"{DAY} date, version long").parquet(f"{self.path}/days")
        if before is not None:
            listed = listed.where(F.col("version") < before)
        found = [tuple(r) for r in listed.distinct().collect()]
        last: dict[dt.date | None, int] = {}
        for day, version in found:
            last[day] = max(version, last.get(day, version))
        return [(version, day, version == last[day]) for day, version in found]

    def has(self, days: Sequence[dt.date | None]) -> bool:
        """Whether any of `days` was ever written."""
        return not {day for _, day, _ in self._versions(None)}.isdisjoint(days)

    def unlist(self, version: int) -> None:
        """Withdraw the days that a stopped write may have listed under this version."""
        if path_exists(self.spark, f"{self.path}/days/version={version}"):
            self._list_days((), version)

    def _list_days(self, days: Sequence[dt.date | None], version: int) -> None:
        self.spark.createDataFrame([(d,) for d in days], f"{DAY} date").coalesce(1) \
            .write.mode("overwrite").parquet(f"{self.path}/days/version={version}")

    def read(self, days: Sequence[dt.date | None] | None = None, before: int | None = None) -> DataFrame:
        """The current rows, or those of `days`; with `before`, as they were before that version."""
        listed = self._versions(before)
        wanted = None if days is None else set(days)
        current = {(v, d) for v, d, last in listed if last and (wanted is None or d in wanted)}
        empty = self.spark.createDataFrame([], self.schema)
        versions = sorted({v for v, _ in current})
        if not versions:
            return empty
        rows = (self.spark.read.schema(f"{self.schema}, version long").option("basePath", f"{self.path}/rows")
                .parquet(*[f"{self.path}/rows/version={v}" for v in versions]))
        if wanted is not None:
            rows = rows.where(F.col(DAY).isin([d for d in wanted if d]) | (F.col(DAY).isNull() if None in wanted else F.lit(False)))
        if any(v in versions and (v, d) not in current for v, d, _ in listed):
            # One entry per calendar day: small enough to broadcast.
            live = self.spark.createDataFrame(sorted(current, key=str), "live_version long, live_day date")
            rows = rows.join(F.broadcast(live), (F.col("version") == F.col("live_version"))
                             & F.col(DAY).eqNullSafe(F.col("live_day")), "left_semi")
        return rows.select(*empty.columns)

    def write(self, rows: DataFrame, days: Sequence[dt.date | None], version: int, dealt: bool = False) -> None:
        """Replace `days` by `rows`, which has no others; days without rows become empty.

        Rows that are `dealt` lie in a few partitions of even size already and are not shuffled again.
        """
        left: dict[int, list[tuple[dt.date | None, bool]]] = {}
        for v, day, last in self._versions(version):
            left.setdefault(v, []).append((day, last and day not in days))
        moved = [day for listed in left.values() if 2 * sum(stays for _, stays in listed) < len(listed)
                 for day, stays in listed if stays]
        if moved:
            rows = rows.unionByName(self.read(moved, before=version))
        (rows if dealt else rows.hint("rebalance", F.col(DAY))).sortWithinPartitions(DAY).write.mode("overwrite") \
            .parquet(f"{self.path}/rows/version={version}")
        self._list_days((*days, *moved), version)

    def merge(self, lines: DataFrame, version: int) -> list[dt.date | None]:
        """Add silver lines, keeping the last one per dedup key; returns the days that changed."""
        days = [r[0] for r in lines.select(DAY).distinct().collect()]
        if days:
            self.write(last_lines(self.read(days, before=version).unionByName(lines)), days, version, dealt=True)
        return days


class SourceTables:
    """One DailyTable per source under `path`, read as one table.

    A load of one source then leaves the rows of the others where they are.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, sources: Sequence[str]):
        self.of = {source: DailyTable(spark, f"{path}/{source}", schema) for source in sources}

    def read(self, days: Sequence[dt.date | None] | None = None) -> DataFrame:
        """The current rows of every source, or those of `days`."""
        first, *others = [table.read(days) for table in self.of.values()]
        for rows in others:
            first = first.unionByName(rows)
        return first

    def unlist(self, version: int) -> None:
        for table in self.of.values():
            table.unlist(version)
