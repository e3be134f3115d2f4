"""Running a stream job to the end of the files present, and its folders."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Output:
    """The folders of one stream job: its result table and its checkpoints."""

    root: str

    @property
    def result(self) -> str:
        return f"{self.root}/result"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str = "main") -> str:
        return f"{self.root}/_checkpoints/{name}"


def run(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    output_mode: str = "append",
    partition_by: list[str] | None = None,
) -> None:
    """Writes ``stream`` to a Parquet table until the files present are consumed.

    The file sink commits each micro-batch exactly once, so a restart after a
    failure neither loses nor repeats rows.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.start().awaitTermination()


def run_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "update",
) -> None:
    """Hands every micro-batch to ``handle(batch, batch_id)`` until the files present are consumed.

    ``handle`` must be idempotent per ``batch_id``: a batch is replayed after a
    failure between its write and the checkpoint commit.

    Spark turns adaptive execution off for streams, since state must stay in its
    partitions. What ``handle`` does with a batch keeps no state there, so it runs
    with the caller's setting, in tasks sized by their data.
    """
    name = "spark.sql.adaptive.enabled"
    wanted = stream.sparkSession.conf.get(name)

    def adaptively(batch: DataFrame, batch_id: int) -> None:
        conf = batch.sparkSession.conf
        before = conf.get(name)
        conf.set(name, wanted)
        try:
            handle(batch, batch_id)
        finally:
            conf.set(name, before)

    (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(adaptively)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )

