"""Dense surrogate keys, size-checked broadcasts and grouping by keys that hardly repeat."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from starhouse.sources.snapshots import COMPRESSION, new_folder

# Bits of a monotonically increasing id that hold the row's position within its partition.
_ROW_BITS = 33


def surrogate_key(df: DataFrame, order_by: Sequence[Column], name: str) -> DataFrame:
    """Number the rows 1..N in the given order, densely, without a single-partition window.

    A global sort range-partitions the rows; each row then takes an id made of
    its partition index and its position inside the partition. The sorted ids
    are written once to a table under the shared scratch folder and read back,
    so the numbering is fixed for the rest of the load even if tasks are retried. Per-partition row counts (one row per partition,
    so bounded by the partition count, not by the data) give each partition's
    offset, which is broadcast back. The key is offset + position + 1.
    """
    cols = list(df.columns)
    # Every remaining column breaks ties, so the order is total and a retried task numbers its rows the same way.
    ties = [F.col(c).asc_nulls_first() for c in cols]
    ranked = df.orderBy(*order_by, *ties).withColumn("_sk_id", F.monotonically_increasing_id())
    folder = new_folder(df.sparkSession, f"keys-{name}")
    ranked.write.option("compression", COMPRESSION).parquet(folder)
    ranked = df.sparkSession.read.parquet(folder)
    part = F.shiftright(F.col("_sk_id"), _ROW_BITS)
    pos = F.col("_sk_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    before = Window.orderBy("_sk_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranked.groupBy(part.alias("_sk_part"))
        .agg(F.count(F.lit(1)).alias("_sk_rows"))
        .select("_sk_part", F.coalesce(F.sum("_sk_rows").over(before), F.lit(0)).alias("_sk_offset"))
    )
    return (
        ranked.join(F.broadcast(offsets), part == F.col("_sk_part"))
        .select((F.col("_sk_offset") + pos + 1).cast("long").alias(name), *cols)
    )


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Hint a broadcast only after counting the rows; above `max_rows` Spark plans a shuffle join."""
    return F.broadcast(df) if df.count() <= max_rows else df


def group_rare(df: DataFrame, *keys: str) -> GroupedData:
    """Group lines by keys that hardly repeat, such as product and order.

    Grouping them where they are read saves no shuffle, but makes a task hold
    every key of a file in memory. So the lines are shuffled first, into parts
    whose size doesn't grow with the table.
    """
    return df.repartition(*keys).groupBy(*keys)
