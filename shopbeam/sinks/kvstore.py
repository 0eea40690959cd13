"""An idempotent key-value store on parquet, written one micro-batch at a time.

Each micro-batch writes its rows under ``batch_id=<id>``, replacing whatever
an earlier attempt of the same batch wrote, so a retried batch never counts
twice. Readers take either the latest value per key (absolute totals
upserted by the stream) or the sum of all increments per key. The folder
lives in shared storage, so the store survives lost executors and driver
restarts alongside the stream's checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_COL = "batch_id"


class ParquetKeyValueStore:
    """Rows keyed by ``keys``, versioned by micro-batch id, under ``folder``."""

    def __init__(self, folder: str, keys: Sequence[str]):
        self.folder = folder.rstrip("/")
        self.keys = list(keys)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Store one micro-batch's rows, replacing an earlier attempt of the same batch."""
        df.write.mode("overwrite").parquet(f"{self.folder}/{BATCH_COL}={int(batch_id)}")

    def batch(self, spark: SparkSession, batch_id: int, schema: StructType) -> DataFrame:
        """The rows that one micro-batch stored; none before the first."""
        if batch_id < 0:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{self.folder}/{BATCH_COL}={int(batch_id)}")

    def last_batch(self, spark: SparkSession) -> DataFrame:
        """The rows that the latest micro-batch stored."""
        history = self.history(spark)
        return history.where(F.col(BATCH_COL) == history.agg(F.max(BATCH_COL)).scalar()).drop(BATCH_COL)

    def _all(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.folder)

    def latest(self, spark: SparkSession) -> DataFrame:
        """The value each key had in the latest batch that wrote it."""
        rows = self._all(spark)
        values = [c for c in rows.columns if c not in self.keys and c != BATCH_COL]
        newest = F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("v")
        return rows.groupBy(*self.keys).agg(newest).select(*self.keys, "v.*")

    def summed(self, spark: SparkSession, value: str) -> DataFrame:
        """The sum of every batch's increments per key."""
        return self._all(spark).groupBy(*self.keys).agg(F.sum(value).alias(value))

    def history(self, spark: SparkSession) -> DataFrame:
        """Every stored row with its batch id."""
        return self._all(spark)
