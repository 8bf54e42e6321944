"""An exactly-once table sink for ``foreachBatch``.

Each micro-batch writes its rows into its own ``_batch=<id>`` partition with
dynamic overwrite.  If Spark replays a batch after a failure (the checkpoint
guarantees the replay holds the same input), the rewrite replaces the
earlier attempt, so nothing is duplicated.  Logic that depends on earlier
batches reads only partitions with a smaller id, which a replay cannot
change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "_batch"


class BatchTable:
    """A Parquet table written one micro-batch partition at a time."""

    def __init__(self, spark: SparkSession, path: str, columns: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.columns = list(columns)

    def _exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(p)

    def write(self, df: DataFrame, batch_id: int) -> None:
        (
            df.select(*self.columns)
            .withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(self.path)
        )

    def read(self, before: int | None = None) -> DataFrame | None:
        """All rows, or those of batches before ``before``; None while nothing is written."""
        if not self._exists():
            return None
        df = self.spark.read.parquet(self.path)
        if before is not None:
            df = df.where(F.col(BATCH) < before)
        return df.select(*self.columns)

    def read_batch(self, batch_id: int, schema: T.StructType) -> DataFrame:
        """The rows that one micro-batch wrote; ``schema`` has their types, since a batch may have written none."""
        stored = T.StructType([*[schema[c] for c in self.columns], T.StructField(BATCH, T.LongType())])
        return self.spark.read.schema(stored).parquet(self.path).where(F.col(BATCH) == batch_id).select(*self.columns)
