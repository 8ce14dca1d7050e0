"""Incremental loads, keyed upserts and type-2 history on plain Parquet.

Plain Parquet has no MERGE, and a table cannot be overwritten while it is read.
Upserts therefore rewrite only the date partitions a batch touches, from a staged
copy; a history appends the versions each run closes and rewrites only the open
ones. Every step is idempotent, so a job stopped half-way is simply run again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from shortsight.functions.columns import surrogate_key
from shortsight.operators.dedup import latest_per_key


def latest_mark(target: DataFrame | None, date_col: str) -> dt.date | None:
    """Greatest ``date_col`` stored in the target (one-row aggregate), or None."""
    if target is None:
        return None
    return target.agg(F.max(date_col).alias("m")).first()["m"]


def incremental_slice(source: DataFrame, target: DataFrame | None, date_col: str,
                      lookback_days: int = 0) -> tuple[DataFrame, dt.date | None]:
    """Source rows dated at or after the target's latest date minus the lookback.

    Without a target, or with an empty one, everything is loaded. The mark is a
    literal, so the filter reaches the Parquet scan and prunes date partitions.
    Returns the batch and the first reloaded date (None on a full load).
    """
    mark = latest_mark(target, date_col)
    if mark is None:
        return source, None
    start = mark - dt.timedelta(days=lookback_days)
    return source.where(F.col(date_col) >= F.lit(start)), start


def sync_columns(target: DataFrame, schema: StructType) -> DataFrame:
    """Gives the target the batch's columns: new ones as NULL, removed ones
    dropped, changed ones recast."""
    present = set(target.columns)
    return target.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType))
        .alias(f.name) for f in schema.fields])


def upsert_by_key(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows replace every target row whose key occurs in the batch; other
    target rows stay. Keys match NULL-safely, so a replay cannot duplicate rows."""
    batch_keys = batch.select(*[F.col(k).alias(f"_bk_{k}") for k in keys]).dropDuplicates()
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_bk_{k}"))
        cond = c if cond is None else cond & c
    kept = sync_columns(target, batch.schema).join(batch_keys, cond, "left_anti")
    return kept.unionByName(batch)


def _exists(spark: SparkSession, path: str) -> bool:
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(where)


def stored_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The table at ``path``; None when its last full write never ended or there was none."""
    if not _exists(spark, f"{path}/_SUCCESS"):
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


class PartitionedTable:
    """A Parquet table partitioned by a date column, upserted partition by partition."""

    def __init__(self, spark: SparkSession, path: str, partition_col: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.partition_col = partition_col
        self.schema = schema

    def read(self) -> DataFrame | None:
        df = stored_table(self.spark, self.path, self.schema)
        return None if df is None else df.select(*self.schema.fieldNames())

    def _balanced(self, df: DataFrame) -> DataFrame:
        # A rebalance on the partition column gives each date few files, and adaptive
        # execution splits a date that is too large for one task.
        return df.select(*self.schema.fieldNames()).hint("rebalance", self.partition_col)

    def replace(self, df: DataFrame) -> None:
        """Writes the whole table."""
        (self._balanced(df).write.mode("overwrite").option("partitionOverwriteMode", "static")
           .partitionBy(self.partition_col).parquet(self.path))

    def upsert(self, batch: DataFrame, keys: Sequence[str], staging: str) -> None:
        """Replaces by key inside the partitions the batch touches.

        The key must contain the partition column, so every replaced row lives in
        a touched partition. New partition contents are staged first, because a
        path cannot be overwritten while it is read.
        """
        if self.partition_col not in keys:
            raise ValueError("the upsert key must contain the partition column")
        current = self.read()
        if current is None:
            self.replace(batch)
            return
        # Stored once: its dates, keys and rows are all read from there.
        batch.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{staging}-batch")
        batch = self.spark.read.schema(self.schema).parquet(f"{staging}-batch")
        dates = [r[0] for r in batch.select(self.partition_col).distinct().collect()]
        touched_filter = in_values(F.col(self.partition_col), dates)
        if touched_filter is None:
            return
        merged = upsert_by_key(current.where(touched_filter), batch, keys)
        merged.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(staging)
        self.recover(staging)

    def replace_partitions(self, rows: DataFrame, values: Sequence, staging: str) -> None:
        """Makes the partitions named by ``values`` hold exactly their rows of ``rows``.

        Other partitions stay as stored. Like an upsert, a call that stops half-way is
        finished by ``recover``.
        """
        wanted = in_values(F.col(self.partition_col), values)
        if wanted is None:
            return
        rows = rows.select(*self.schema.fieldNames())
        rows.where(wanted).write.mode("overwrite").parquet(staging)
        staged = self.spark.read.schema(self.schema).parquet(staging)
        filled = {r[0] for r in staged.select(self.partition_col).distinct().collect()}
        if filled < set(values):
            # Overwriting can't empty a partition, so the whole table is written anew from a copy.
            kept = self.read().where(~F.coalesce(wanted, F.lit(False))).unionByName(staged)
            kept.write.mode("overwrite").parquet(f"{staging}-whole")
            self.replace(self.spark.read.schema(self.schema).parquet(f"{staging}-whole"))
        self.recover(staging)

    def recover(self, staging: str) -> None:
        """Writes a complete staged copy into the table and empties it.

        Call it before the table's latest date is read: a load that stopped while it
        replaced partitions may have stored a later day but not an earlier one, and
        the staged copy still holds both. Writing it twice changes nothing.
        """
        staged = stored_table(self.spark, staging, self.schema)
        if staged is None or staged.isEmpty():
            return
        (self._balanced(staged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy(self.partition_col).parquet(self.path))
        self.spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(staging)


def in_values(col: Column, values: list) -> Column | None:
    """``col IN values`` with NULL matching NULL; None for an empty list."""
    non_null = [v for v in values if v is not None]
    cond = col.isin(non_null) if non_null else None
    if len(non_null) < len(values):
        cond = col.isNull() if cond is None else cond | col.isNull()
    return cond


class HistoryTable:
    """A type-2 history kept as append-only closed versions plus the open ones.

    Closed versions never change, so a run appends only the versions it closed
    (``closed/run=<n>``) and rewrites only the open set (``open/run=<n>``). A run is
    recorded in the manifest after both are committed; readers ignore anything
    newer, so a stopped run is invisible and simply redone.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def current_run(self) -> int | None:
        m = stored_table(self.spark, f"{self.path}/_manifest")
        return None if m is None else m.agg(F.max("run")).first()[0]

    def read_open(self) -> DataFrame | None:
        run = self.current_run()
        if run is None:
            return None
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/open/run={run}")

    def read(self) -> DataFrame | None:
        run = self.current_run()
        if run is None:
            return None
        closed = (self.spark.read.schema(StructType([*self.schema.fields,
                                                     StructField("run", IntegerType())]))
                      .parquet(f"{self.path}/closed")
                      .where(F.col("run") <= F.lit(run)).drop("run"))
        return closed.unionByName(self.read_open())

    def apply(self, current: DataFrame, tracked: Sequence[str], key: str = "id",
              updated_at: str = "updated_at") -> bool:
        """Runs one snapshot of ``current`` against the open versions.

        Returns False, writing nothing, when no row is newer than its open version.
        """
        run = (self.current_run() or 0) + 1
        open_versions = self.read_open()
        nxt = scd2_apply(open_versions, current, tracked, key, updated_at).cache()
        if open_versions is not None and nxt.where(F.col("valid_to").isNotNull()).limit(1).count() == 0:
            # nothing closed means nothing opened either: every open key keeps its version
            opened = nxt.join(open_versions.select("version_id"), "version_id", "left_anti").limit(1).count()
            if opened == 0:
                nxt.unpersist()
                return False
        try:
            nxt.where(F.col("valid_to").isNotNull()).write.mode("overwrite").parquet(
                f"{self.path}/closed/run={run}")
            nxt.where(F.col("valid_to").isNull()).write.mode("overwrite").parquet(
                f"{self.path}/open/run={run}")
        finally:
            nxt.unpersist()
        (self.spark.createDataFrame([(run,)], "run int")
             .write.mode("append").parquet(f"{self.path}/_manifest"))
        return True


# History bookkeeping columns added to the tracked clip columns.
HISTORY_META = ("version_id", "valid_from", "valid_to")


def scd2_apply(history: DataFrame | None, current: DataFrame, tracked: Sequence[str],
               key: str = "id", updated_at: str = "updated_at") -> DataFrame:
    """Next state of a type-2 history under the timestamp strategy.

    ``current`` may hold several update times per key; applying it equals running
    one snapshot per distinct time in increasing order. A new key opens a version
    at its ``updated_at``; a strictly later ``updated_at`` closes the open version at
    that time and opens another, even if nothing else changed; an equal, earlier
    or NULL time changes nothing; a vanished key stays open.
    """
    incoming = current.where(F.col(updated_at).isNotNull()).select(*tracked)
    incoming = latest_per_key(incoming, [key, updated_at], [])
    incoming = (incoming
                .withColumn("version_id", surrogate_key([key, updated_at]))
                .withColumn("valid_from", F.col(updated_at))
                .withColumn("valid_to", F.lit(None).cast("timestamp_ntz")))
    cols = [*HISTORY_META[:1], *tracked, *HISTORY_META[1:]]
    incoming = incoming.select(*cols)
    if history is None:
        open_versions = incoming.limit(0)
        closed = incoming.limit(0)
    else:
        history = history.select(*cols)
        open_versions = history.where(F.col("valid_to").isNull())
        closed = history.where(F.col("valid_to").isNotNull())
    marks = open_versions.select(F.col(key).alias("_k"), F.col(updated_at).alias("_open_at"))
    fresh = (incoming.join(marks, F.col(key) == F.col("_k"), "left")
                     .where(F.col("_open_at").isNull() | (F.col(updated_at) > F.col("_open_at")))
                     .select(*cols))
    w = Window.partitionBy(key).orderBy(F.col("valid_from").asc())
    reopened = (open_versions.unionByName(fresh)
                .withColumn("valid_to", F.lead("valid_from").over(w)))
    return closed.unionByName(reopened)
