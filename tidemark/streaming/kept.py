"""What a stream keeps between micro-batches, in tables written by batch id.

A micro-batch reads what the one before it left and writes its own folder, so a
batch that is run again after a failure finds the same input and replaces only
its own output.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from math import gcd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import duration_micros, floor_to, micros
from tidemark.operators.windows import windowed_count
from tidemark.sources.merged import read_if_written
from tidemark.sources.tables import distinct_records, tasks_for

HOUR_US = 3_600_000_000
#: Records of a micro-batch that one task compares with earlier ones.
RECORDS_PER_TASK = 100_000


@dataclass
class Kept:
    """A table that every micro-batch writes anew for the next one, such as open orders."""

    spark: SparkSession
    path: str
    schema: str
    _own: list[int] = field(default_factory=list)

    def before(self, batch_id: int) -> DataFrame:
        return read_if_written(self.spark, f"{self.path}/batch_id={batch_id - 1}", self.schema)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Writes what the next batch needs; removes what this object wrote itself two batches ago."""
        rows.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
        if batch_id not in self._own:
            self._own.append(batch_id)
        files = self.spark._jvm.org.apache.hadoop.fs
        while len(self._own) > 2:
            old = files.Path(f"{self.path}/batch_id={self._own.pop(0)}")
            old.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(old, True)


class Clock:
    """The newest event time of each log that a stream reads, batch by batch, in microseconds."""

    def __init__(self, spark: SparkSession, path: str, logs: int = 1):
        self.kept, self.logs = Kept(spark, path, "log int, newest long"), logs

    def advance(self, batch: DataFrame, batch_id: int, log: str | None = None) -> tuple[int | None, int | None]:
        """Event time before and after the batch: the newest time of the log that is furthest behind."""
        before = {r["log"]: r["newest"] for r in self.kept.before(batch_id).collect()}
        now = dict(before)
        which = F.col(log) if log else F.lit(0)
        for name, newest in batch.groupBy(which.cast("int").alias("log")).agg(F.max(micros("ts"))).collect():
            if newest is not None:
                now[name] = max(newest, now.get(name, newest))
        self.kept.write(self.kept.spark.createDataFrame(list(now.items()), self.kept.schema).coalesce(1), batch_id)
        return tuple(min(t.values()) if len(t) == self.logs else None for t in (before, now))

    def batches(self) -> int:
        """How many batches there were."""
        rows = read_if_written(self.kept.spark, self.kept.path, f"{self.kept.schema}, batch_id long")
        return rows.agg(F.coalesce(F.max("batch_id") + 1, F.lit(0))).first()[0]


def first_deliveries(batch: DataFrame, path: str, batch_id: int, key: str = "seq", block_bits: int = 20) -> DataFrame:
    """The records of a micro-batch that no earlier one delivered, each once; cached.

    The keys seen so far lie at ``path``, in blocks of neighbouring keys. Logs are
    delivered roughly in order, so a batch reads few blocks that others wrote.
    """
    block = F.shiftright(key, block_bits)
    blocks = [r[0] for r in batch.select(block).distinct().collect()]
    seen = read_if_written(batch.sparkSession, path, f"{key} long, block long, batch_id long")
    seen = seen.where(F.col("block").isin(blocks) & (F.col("batch_id") < batch_id))
    # Spark doesn't size the tasks of a cached table by their data.
    records = distinct_records(batch, key, tasks_for(batch, RECORDS_PER_TASK))
    fresh = records.join(seen.select(key), key, "left_anti").persist()
    (
        fresh.select(key, block.alias("block"), F.lit(batch_id).cast("long").alias("batch_id"))
        .repartition("block")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("block", "batch_id").parquet(path)
    )
    return fresh


class Panes:
    """Counts per key and pane below ``path``; every micro-batch adds its own to them.

    A pane is as long as the greatest common divisor of window and slide, so each
    window is a run of whole panes. Panes lie in folders by the hour.
    """

    def __init__(self, rows: DataFrame, path: str, keys: list[str], size: str, slide: str):
        self.spark, self.path, self.keys = rows.sparkSession, path, keys
        self.size, self.slide = size, slide
        self.size_us, self.slide_us = duration_micros(size), duration_micros(slide)
        self.pane_us = gcd(self.size_us, self.slide_us)
        types = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in keys)
        self.schema = f"{types}, pane_start timestamp, n long, pane_hour long, batch_id long"

    def add(self, rows: DataFrame, batch_id: int) -> None:
        start = floor_to(micros("ts"), self.pane_us)
        (
            rows.groupBy(*self.keys, F.timestamp_micros(start).alias("pane_start")).agg(F.count(F.lit(1)).alias("n"))
            .withColumn("pane_hour", F.floor(micros("pane_start") / F.lit(HOUR_US)))
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
            .repartition("pane_hour")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("pane_hour", "batch_id").parquet(self.path)
        )

    def _upto(self, batch_id: int) -> DataFrame:
        return read_if_written(self.spark, self.path, self.schema).where(F.col("batch_id") <= batch_id)

    def _counts(self, panes: DataFrame, sized: bool = False) -> DataFrame:
        return windowed_count(
            panes, self.keys, "pane_start", self.size, self.slide, weight="n", tasks=tasks_for(panes) if sized else None
        )

    def closed(self, batch_id: int, after: int | None, upto: int) -> DataFrame:
        """Counts of the windows that end later than ``after`` and no later than ``upto``."""
        panes, end = self._upto(batch_id), micros("window_end")
        panes = panes.where((F.col("pane_hour") <= upto // HOUR_US) & (micros("pane_start") < F.lit(upto)))
        if after is None:
            return self._counts(panes).where(end <= F.lit(upto))
        first = after - self.size_us
        panes = panes.where((F.col("pane_hour") >= first // HOUR_US) & (micros("pane_start") >= F.lit(first)))
        return self._counts(panes).where((end > F.lit(after)) & (end <= F.lit(upto)))

    def changed(self, batch_id: int, after: int | None) -> DataFrame:
        """Counts of all windows to which the batch added rows, if they end later than ``after``."""
        panes = self._upto(batch_id)
        added = panes.where(F.col("batch_id") == batch_id).select("pane_start", "pane_hour").distinct()
        reach = -(-self.size_us // HOUR_US)
        hours = {r[0] + d for r in added.select("pane_hour").distinct().collect() for d in range(-reach, reach + 1)}
        first = floor_to(micros("pane_start"), self.slide_us) + F.lit(self.slide_us)
        ends = F.sequence(first, first + F.lit(self.size_us - self.slide_us), F.lit(self.slide_us))
        windows = added.select(F.explode(ends).alias("_end")).distinct().select(F.timestamp_micros("_end").alias("window_end"))
        if after is not None:
            windows = windows.where(micros("window_end") > F.lit(after))
        counts = self._counts(panes.where(F.col("pane_hour").isin(sorted(hours))), sized=True)
        return counts.join(windows, "window_end", "left_semi")
