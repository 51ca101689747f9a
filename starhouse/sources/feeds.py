"""Reading raw feeds and writing warehouse tables.

Feeds arrive either as comma-separated files (the source systems' export) or as
Parquet. Both are read with the declared schema, never inferred. CSV fields
bind by position, the header row is skipped, an empty field is NULL, quotes are
plain characters and a malformed row fails the load instead of being skipped.
"""

from __future__ import annotations

from pyspark.errors import PySparkAttributeError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starhouse.operators.cleanse import conform
from starhouse.schemas import BRONZE


def ingest_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Typed, positional load of a comma-separated file with one header row."""
    return ingest_csv_encoded(spark, path, schema, "UTF-8")


def ingest_csv_encoded(spark: SparkSession, path: str, schema: StructType, encoding: str = "UTF-8") -> DataFrame:
    """The same load with a declared text encoding, so accented names survive."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("sep", ",")
        .option("quote", "")
        .option("escape", "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .option("encoding", encoding)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampNTZFormat", "yyyy-MM-dd[ HH:mm:ss[.SSS]]")
        .csv(path)
    )


def feed_path(feeds_dir: str, name: str, fmt: str) -> str:
    return f"{feeds_dir.rstrip('/')}/{name}.{'csv' if fmt == 'csv' else 'parquet'}"


def read_feed(spark: SparkSession, feeds_dir: str, name: str, fmt: str = "parquet", encoding: str = "UTF-8") -> DataFrame:
    """One raw feed in its declared bronze schema."""
    schema = BRONZE[name]
    path = feed_path(feeds_dir, name, fmt)
    if fmt == "csv":
        return ingest_csv_encoded(spark, path, schema, encoding)
    return spark.read.schema(schema).parquet(path).transform(conform, schema)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-spread a feed that arrives in so few read splits that half of the cluster's cores or more would idle.

    A feed delivered as one large file with a single row group would otherwise
    be cleaned, written and re-read by a single task. Hashing on several
    columns of the line keeps any one order from landing whole in one task.
    Feeds that already split into enough partitions (the normal case for many
    files) are returned unchanged and pay no shuffle. Spark cuts files of medium size into about one split
    per core, often one or two fewer; shuffling every line would cost more than those idle cores.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except PySparkAttributeError:
        # sessions without the RDD interface (Spark Connect) leave the split count to the cluster
        return df
    return df.repartition(cores, *keys) if 2 * splits <= cores else df


def read_feeds(spark: SparkSession, feeds_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    return {name: read_feed(spark, feeds_dir, name, fmt) for name in BRONZE}


def overwrite_table(df: DataFrame, path: str, schema: StructType | None = None) -> None:
    """Full reload of a table into its declared schema; running it twice gives the same table."""
    out = df.transform(conform, schema) if schema is not None else df
    out.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A stored table; with a `schema`, also the rows that streams keep in folders of their own inside it."""
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path).transform(conform, schema)
