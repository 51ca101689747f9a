"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, VariantType

from starhouse.sources.snapshots import new_folder

_MAX_ROUNDS = 60


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` once under the cluster's shared scratch folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, never a recomputation.
    """
    folder = new_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_written_order(table: DataFrame) -> DataFrame:
    """The rows of a `table` read from files, sorted as they were written, with their `position`, counted from 0.

    Spark reads large files first, so the order of a table that is read again
    is only known from its files' numbers and the rows' places in them. A
    column named position is replaced.
    """
    table = table.drop("position")
    name, row, file, start, total = (free_name(table, c) for c in ("file_name", "file_row", "file", "start", "total"))
    rows = table.select("*", F.col("_metadata.file_name").alias(name), F.col("_metadata.row_index").alias(row))
    everything = Window.partitionBy(F.lit(1))
    earlier = everything.orderBy(F.regexp_extract(name, r"^part-(\d+)", 1).try_cast("int"), name).rowsBetween(Window.unboundedPreceding, -1)
    parts = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    files = rows.groupBy(name).agg(F.count("*").alias("n")).select(
        F.col(name).alias(file), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(start), F.sum("n").over(everything).alias(total))
    placed = rows.join(F.broadcast(files), F.col(name) == F.col(file)).withColumn("position", F.col(start) + F.col(row))
    return placed.repartitionById(parts, F.expr(f"cast(position * {parts} div `{total}` as int)")).sortWithinPartitions("position").drop(
        name, row, file, start, total)


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores in front until no column of `df` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept for testing: its id's checksum has remainder `fold`. Documents without an id are."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(True))


def _hashable(kind: DataType) -> bool:
    if isinstance(kind, (MapType, VariantType)):
        return False
    inner = [kind.elementType] if hasattr(kind, "elementType") else [f.dataType for f in getattr(kind, "fields", [])]
    return all(map(_hashable, inner))


def row_hash(df: DataFrame) -> Column:
    """A 64-bit hash over every column that Spark can hash; it breaks ties the same way on every attempt."""
    return F.xxhash64(*[df[f"`{f.name}`"] for f in df.schema.fields if _hashable(f.dataType)])


def components(edges: DataFrame, label: str = "components") -> DataFrame:
    """Connected components of the undirected `edges` (a, b): one row (node, component) per node that has an edge.

    Large-star and small-star rounds hook every node to the smallest node it
    can see, until nothing changes; a component is named by its smallest node.
    The number of rounds grows with the logarithm of the graph's size. Each
    round is a table in the shared scratch folder, and only its checksum
    reaches the driver.
    """
    now = stored(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        label,
    )
    seen = None
    for _ in range(_MAX_ROUNDS):
        checksum = now.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if checksum == seen or checksum[0] == 0:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        seen = checksum
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (
            both.where(F.col("v") > F.col("u")).join(lowest, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        )
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v"))))
            .alias("e")
        )
        now = stored(small.select("e.u", "e.v").where(F.col("u") != F.col("v")).distinct(), label)
    raise RuntimeError(f"components did not settle within {_MAX_ROUNDS} rounds")


def broadcast_below(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Hint a broadcast for a stored table of narrow rows after counting them; beyond the bound Spark shuffles."""
    return F.broadcast(df) if df.count() <= max_rows else df
