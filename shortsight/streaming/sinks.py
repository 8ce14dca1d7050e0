"""A keyed upsert sink on plain Parquet for ``foreachBatch``.

Each micro-batch writes the new state of the keys it changed into its own
folder, ``batch_id=<n>``. A replayed batch overwrites its own folder with the same
rows, so replays change nothing; readers take the newest row per key. Compaction
writes the current table as a snapshot and records it in a manifest; readers then
start from the newest snapshot and only the batches after it, which partition
pruning skips to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


class KeyedLogSink:
    def __init__(self, path: str, keys: Sequence[str], schema: StructType):
        self.path = path
        self.keys = list(keys)
        self.schema = schema

    def write_batch(self, changed: DataFrame, batch_id: int) -> None:
        """Stores the changed keys of one micro-batch (idempotent per batch id)."""
        (changed.select(*self.schema.fieldNames()).write.mode("overwrite")
                .parquet(f"{self.path}/batch_id={batch_id}"))

    def read(self, spark: SparkSession, where: Column | None = None) -> DataFrame:
        """Current table: the row of the newest batch for every key.

        ``where`` may restrict key columns; it is applied to the log scan before the
        newest row per key is picked, so only matching row groups are read.
        """
        log_schema = StructType([*self.schema.fields, StructField("batch_id", LongType())])
        base = self.snapshot_batch(spark)
        try:
            log = spark.read.schema(log_schema).parquet(self.path)
        except AnalysisException:
            log = None
        if log is not None and base is not None:
            log = log.where(F.col("batch_id") > F.lit(base))
        if base is not None:
            snap = (spark.read.schema(self.schema).parquet(f"{self.path}_snapshots/base={base}")
                         .withColumn("batch_id", F.lit(base).cast("long")))
            log = snap if log is None else snap.unionByName(log)
        if log is None:
            return spark.createDataFrame([], self.schema)
        if where is not None:
            log = log.where(where)
        w = Window.partitionBy(*self.keys).orderBy(F.col("batch_id").desc())
        return (log.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
                   .select(*self.schema.fieldNames()))

    def write_and_maybe_compact(self, changed: DataFrame, batch_id: int, compact_every: int | None) -> None:
        """Stores a micro-batch; compacts once ``compact_every`` batches followed the last snapshot."""
        self.write_batch(changed, batch_id)
        if compact_every:
            spark = changed.sparkSession
            base = self.snapshot_batch(spark)
            if batch_id - (-1 if base is None else base) >= compact_every:
                self.compact(spark)

    def snapshot_batch(self, spark: SparkSession) -> int | None:
        """Batch id covered by the newest committed snapshot, if any."""
        try:
            manifest = spark.read.parquet(f"{self.path}_snapshots/_manifest")
        except AnalysisException:
            return None
        return manifest.agg(F.max("base")).first()[0]

    def compact(self, spark: SparkSession) -> int | None:
        """Writes the current table as a snapshot covering every batch written so far.

        The snapshot is recorded only after its files are committed, so a stopped
        compaction leaves the sink readable as before.
        """
        try:
            newest = (spark.read.parquet(self.path).agg(F.max("batch_id")).first()[0])
        except AnalysisException:
            return None
        if newest is None or newest == self.snapshot_batch(spark):
            return newest
        current = self.read(spark)
        current.write.mode("overwrite").parquet(f"{self.path}_snapshots/base={newest}")
        (spark.createDataFrame([(int(newest),)], "base long")
              .write.mode("append").parquet(f"{self.path}_snapshots/_manifest"))
        return newest
