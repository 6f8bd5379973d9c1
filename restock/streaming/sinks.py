"""Running totals of a stream, kept as a log that is written with ``foreachBatch``.

Each micro-batch writes what it adds to the totals of its keys to ``<log>/batch_id=<n>/``,
overwriting that folder, so a batch replayed after a restart replaces its own output instead
of adding to it. The current table is the sum over all batches. Sums and counts need no
state besides: Spark's checkpoint only keeps the source offsets.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


def totals_writer(log_path: str, key: list[str]):
    """Log the sums per key of a micro-batch's other columns."""
    def write(batch: DataFrame, batch_id: int) -> None:
        totals(batch, key, batch.columns).write.mode("overwrite").parquet(f"{log_path}/batch_id={batch_id}")
    return write


def totals(rows: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    return rows.groupBy(*key).agg(*[F.sum(c).alias(c) for c in columns if c not in key])


def read_log(spark: SparkSession, log_path: str, schema: StructType) -> DataFrame:
    """All logged rows; none, with the given columns, if nothing has arrived yet."""
    try:
        return spark.read.option("basePath", log_path).parquet(log_path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def read_totals(spark: SparkSession, log_path: str, key: list[str], schema: StructType) -> DataFrame:
    """The totals per key over all logged micro-batches."""
    return totals(read_log(spark, log_path, schema), key, schema.names)


def run(query_builder, checkpoint: str, available_now: bool = True, timeout_s: int | None = None):
    """Start a streaming query and, for a bounded run, wait until it has drained its input."""
    writer = query_builder.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if available_now:
        q.awaitTermination(timeout_s)
        if q.exception() is not None:
            raise q.exception()
    return q


@contextmanager
def state_partitions(spark: SparkSession, count: int):
    """Streams that are first started inside keep their state in so many partitions.

    Every partition's state is stored anew in each micro-batch, which costs more than a small state itself.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, count)
    try:
        yield
    finally:
        spark.conf.set(name, before)
