"""A change log stored by day, from which old rows are expired without rewriting it.

Rows lie in one folder per day on which they were processed; those that are still open have a
folder of their own. A small listing names the folders that make up the log. Expiry
writes a new listing without the days before the cutoff, and rewrites only the day of the cutoff itself.
Files are never deleted or changed, so readers of an earlier listing are not disturbed;
folders that no listing in use names can be cleared by whoever owns the store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import list_names, path_exists
from ..tables import SCHEMAS
from .changes import expired

#: Folder of rows that no expiry can reach.
OPEN = "open"


def _day() -> Column:
    day = F.when(F.col("processed"), F.date_format("processed_at", "yyyy-MM-dd"))
    return F.coalesce(day, F.lit(OPEN)).alias("day")


class DayLog:
    """The change log in ``folder``; its state is the listing with the greatest number."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    @classmethod
    def create(cls, change_log: DataFrame, folder: str) -> DayLog:
        """Store ``change_log`` by day in a new folder."""
        log = cls(change_log.sparkSession, folder)
        log._write(change_log, 0)
        log._list(log._sizes(0), 0)
        return log

    def listing(self) -> dict[str, tuple[int, int]]:
        """Per day the number of the write that its rows come from, and how many there are."""
        rows = self.spark.read.parquet(f"{self.folder}/listings/{self._last()}").collect()  # one row per day
        return {row.day: (row.part, row.n_rows) for row in rows}

    def read(self) -> DataFrame:
        """All rows of the log."""
        return self._rows([f"{self.folder}/rows/{part}/day={day}" for day, (part, _) in self.listing().items()])

    def expire(self, now: dt.datetime, days: int) -> int:
        """Drop rows that were processed more than ``days`` days before ``now``; returns how many."""
        listing, number = self.listing(), self._last() + 1
        cutoff = f"{now - dt.timedelta(days=days):%Y-%m-%d}"
        kept = {day: entry for day, entry in listing.items() if day == OPEN or day > cutoff}
        if cutoff in listing:
            part, _ = listing[cutoff]
            self._write(self._rows([f"{self.folder}/rows/{part}/day={cutoff}"]).where(~expired(now, days)), number)
            kept |= self._sizes(number)
        self._list(kept, number)
        return sum(n for _, n in listing.values()) - sum(n for _, n in kept.values())

    def _rows(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(SCHEMAS["change_log"])
        return reader.parquet(*paths) if paths else self.spark.createDataFrame([], SCHEMAS["change_log"])

    def _write(self, rows: DataFrame, number: int) -> None:
        rows.withColumn("day", _day()).write.partitionBy("day").parquet(f"{self.folder}/rows/{number}")

    def _sizes(self, number: int) -> dict[str, tuple[int, int]]:
        days = [name.removeprefix("day=") for name in list_names(self.spark, f"{self.folder}/rows/{number}") if name.startswith("day=")]
        if not days:
            return {}
        schema = f"{SCHEMAS['change_log']}, day STRING"
        counts = self.spark.read.schema(schema).parquet(f"{self.folder}/rows/{number}").groupBy("day").count()
        return {row["day"]: (number, row["count"]) for row in counts.collect()}

    def _list(self, entries: dict[str, tuple[int, int]], number: int) -> None:
        rows = [(day, *entry) for day, entry in entries.items()]
        self.spark.createDataFrame(rows, "day STRING, part INT, n_rows BIGINT").write.parquet(f"{self.folder}/listings/{number}")

    def _last(self) -> int:
        folder = f"{self.folder}/listings"
        return max(int(name) for name in list_names(self.spark, folder) if path_exists(self.spark, f"{folder}/{name}/_SUCCESS"))
