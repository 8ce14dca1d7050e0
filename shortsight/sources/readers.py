"""Typed scans of the raw tables and the two ways a result is published."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from shortsight.sources.schemas import TABLES, schema_of

# Footers that validation reads at a time.
FOOTER_READERS = 16


class SchemaMismatch(ValueError):
    """A stored file does not carry the declared columns and types."""


def source_path(location: str, name: str) -> str:
    """Where table ``name`` lives below ``location`` (a file or a folder of parts)."""
    return f"{location.rstrip('/')}/{name}.parquet"


def _one_file_per_layout(spark: SparkSession, files: list[str]) -> list[str]:
    """Of the Parquet ``files``, one for each different set of stored columns and types."""
    if len(files) < 2:
        return files
    jvm, conf = spark._jvm, spark._jsparkSession.sessionState().newHadoopConf()
    no_row_groups = jvm.org.apache.parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS

    def layout(file: str) -> str:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        footer = jvm.org.apache.parquet.hadoop.ParquetFileReader.readFooter(conf, path, no_row_groups)
        return footer.getFileMetaData().getSchema().toString()

    with ThreadPoolExecutor(FOOTER_READERS) as readers:
        return list(dict(zip(readers.map(layout, files), files, strict=True)).values())


def validate_source(spark: SparkSession, name: str, location: str) -> None:
    """Fail when the columns or types of any stored file differ from the declaration.

    Only Parquet footers are read, several at a time, never rows. Nullability is not
    compared: every declared column is nullable.
    """
    declared = [(f.name, f.dataType.simpleString()) for f in schema_of(name).fields]
    path = source_path(location, name)
    files = spark.read.schema(schema_of(name)).parquet(path).inputFiles()
    for file in _one_file_per_layout(spark, files) or [path]:
        stored = [(f.name, f.dataType.simpleString()) for f in spark.read.parquet(file).schema.fields]
        if declared != stored:
            missing = sorted(set(declared) - set(stored))
            extra = sorted(set(stored) - set(declared))
            raise SchemaMismatch(
                f"{name}: the schema of {file} differs from the declaration; "
                f"expected but absent {missing}, present but undeclared {extra}")


def read_source(spark: SparkSession, name: str, location: str,
                validate: bool = False) -> DataFrame:
    """Scan raw table ``name`` with its declared schema.

    The explicit schema keeps the scan free of inference; Catalyst still prunes
    columns and pushes filters into the Parquet reader.
    """
    if name not in TABLES:
        raise KeyError(f"unknown source {name!r}")
    if validate:
        validate_source(spark, name, location)
    return spark.read.schema(schema_of(name)).parquet(source_path(location, name))


def read_source_jdbc(spark: SparkSession, name: str, url: str, table: str | None = None,
                     properties: dict[str, str] | None = None, partition_column: str | None = None,
                     lower_bound: int | None = None, upper_bound: int | None = None,
                     num_partitions: int | None = None) -> DataFrame:
    """Raw table ``name`` read from a warehouse over JDBC, cast to its declared schema.

    The caller supplies the JDBC driver on the classpath. With ``partition_column``
    and bounds the read is split into ``num_partitions`` parallel range queries.
    Missing declared columns fail the read, as for Parquet files.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table or name)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                        .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                        .option("numPartitions", str(num_partitions or 1)))
    df = reader.load()
    declared = schema_of(name)
    missing = [f.name for f in declared.fields if f.name not in df.columns]
    if missing:
        raise SchemaMismatch(f"{name}: columns absent from {table or name}: {missing}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])


def read_sources(spark: SparkSession, location: str, names=TABLES,
                 validate: bool = False) -> dict[str, DataFrame]:
    """Typed scans of several raw tables, keyed by table name."""
    return {n: read_source(spark, n, location, validate) for n in names}


def publish(df: DataFrame, target: str, mode: str = "table",
            partition_by: list[str] | None = None) -> DataFrame:
    """Expose ``df`` as a view, or replace the table at path ``target`` in full.

    ``mode="view"`` registers a temporary view named ``target``.
    ``mode="table"`` writes Parquet (optionally partitioned) and returns a scan of
    the written files, which also cuts the lineage for later steps.
    """
    spark = df.sparkSession
    if mode == "view":
        df.createOrReplaceTempView(target)
        return spark.table(target)
    if mode != "table":
        raise ValueError(f"unknown publish mode {mode!r}")
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return spark.read.parquet(target)
