"""Stream sources, batch-id keyed landing and "latest version per key" reads."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_COL = "batch_id"


def file_stream(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """A folder of Parquet files as a stream, a bounded number of files per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; a later call resumes from ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def land_batch(df: DataFrame, root: str, name: str, batch_id: int) -> str:
    """Write one micro-batch's rows under ``name/batch_id=<id>``, replacing a replayed batch."""
    path = f"{root.rstrip('/')}/{name}/{BATCH_COL}={batch_id}"
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return path


def read_landed(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """All landed batches of ``name`` (empty when none has been written yet)."""
    path = f"{root.rstrip('/')}/{name}"
    with_batch = StructType(list(schema.fields)).add(BATCH_COL, "long")
    return spark.read.schema(with_batch).parquet(path)


def latest_per_key(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of the highest batch that wrote each key (a key's whole row set is replaced per batch)."""
    newest = Window.partitionBy(*keys)
    return (
        changes.withColumn("__newest", F.max(BATCH_COL).over(newest))
        .filter(F.col(BATCH_COL) == F.col("__newest"))
        .drop("__newest", BATCH_COL)
    )


def for_each_batch(fn: Callable[[DataFrame, int], None]):
    """Adapter so batch functions read as ``fn(batch, batch_id)``."""
    def run(batch: DataFrame, batch_id: int) -> None:
        fn(batch, int(batch_id))

    return run
