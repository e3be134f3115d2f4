"""Tables of results that jobs correct: batch and stream jobs replace rows by key.

A table is cut into parts, such as days. Changing a part writes it anew as a
version of its own, so readers see the old or the new part, never half of one,
and a repeated change of the same version changes nothing. Only parts that a
change touches are read and written.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_if_written(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


@dataclass
class MergedTable:
    """A Parquet table below ``path`` whose rows are replaced by key.

    ``schema`` names the columns, ``keys`` those that tell rows to be replaced:
    several rows may share a key and are then replaced together. All rows of a
    key must lie in one ``part``, an expression over the keys whose values stay
    few (a day, an hour), since a part is the least that a change rewrites.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: list[str]
    part: str
    _own: dict[str, list[int]] = field(default_factory=dict)

    def _stored(self) -> DataFrame:
        return read_if_written(self.spark, self.path, f"{self.schema}, part string, version long")

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _newest(self, stored: DataFrame) -> DataFrame:
        """The rows of each part's newest version; the versions are read from the folders' names."""
        newest = stored.groupBy("part").agg(F.max("version").alias("version"))
        return stored.join(newest, ["part", "version"], "left_semi")

    def read(self) -> DataFrame:
        return self._newest(self._stored()).select(*self.columns)

    def last_version(self) -> int:
        """The newest version of any part, -1 for an empty table."""
        last = self._stored().agg(F.max("version")).first()[0]
        return -1 if last is None else last

    def of_parts(self, parts: list[str], before: int) -> DataFrame:
        """The rows of some parts as they were before a version."""
        stored = self._stored().where(F.col("part").isin(parts) & (F.col("version") < before))
        return self._newest(stored).select(*self.columns)

    def parts_of(self, rows: DataFrame) -> list[str]:
        """The parts that hold the keys of ``rows``."""
        return sorted(r[0] for r in rows.select(F.expr(self.part).cast("string")).distinct().collect())

    def merge(self, rows: DataFrame, version: int | None = None) -> None:
        """Replaces all rows that share a key with one of ``rows``, and adds those of new keys.

        ``version`` must rise from change to change; a stream gives its batch id,
        so a batch that is run again after a failure writes the same version
        again. By default it is the next free one.
        """
        version = self.last_version() + 1 if version is None else version
        parts = self.parts_of(rows)
        kept = self.of_parts(parts, version).join(rows.select(*self.keys).distinct(), self.keys, "left_anti")
        (
            kept.unionByName(rows.select(*self.columns))
            .withColumns({"part": F.expr(self.part).cast("string"), "version": F.lit(version).cast("long")})
            .repartition("part")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("part", "version").parquet(self.path)
        )
        self._drop_replaced(parts, version)

    def _drop_replaced(self, parts: list[str], version: int) -> None:
        """Removes what this object wrote itself and has replaced twice.

        The version before the newest stays, for readers that began with it and
        for a batch that is run again.
        """
        files = self.spark._jvm.org.apache.hadoop.fs
        root = files.Path(self.path)
        system = root.getFileSystem(self.spark._jsc.hadoopConfiguration())
        for part in parts:
            own = self._own.setdefault(part, [])
            if version not in own:
                own.append(version)
            while len(own) > 2:
                system.delete(files.Path(root, f"part={part}/version={own.pop(0)}"), True)
