"""Structured Streaming jobs over landing sales files.

`stream_sales_ingest` applies the silver sales rules row by row as files land
and appends to the silver sales table, beside the lines that batch loads wrote.
Every micro-batch has a folder of its own in the table, so one that is repeated
after a restart replaces itself. `stream_daily_sales` keeps running totals
per order date in the state store. It sets no watermark on purpose: late lines
of any age must still count, and the state is one row per calendar day, so it
stays small however much data arrives.
"""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starhouse.operators.silver import LOAD_TS, silver_sales
from starhouse.schemas import BRONZE
from starhouse.sources.snapshots import GoldStore, Snapshot


def landing_pattern(folder: str, feed: str = "crm_sales_details") -> str:
    """Glob of a feed's landed Parquet files: `<feed>*.parquet` in `folder`."""
    return f"{folder.rstrip('/')}/{feed}*.parquet"


def read_sales_stream(spark: SparkSession, source: str, fmt: str = "parquet", max_files: int | None = None) -> DataFrame:
    """The raw sales feed as a stream with its declared schema (never inferred)."""
    reader = spark.readStream.schema(BRONZE["crm_sales_details"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fmt == "csv":
        return (reader.option("header", True).option("quote", "").option("escape", "")
                .option("mode", "FAILFAST").option("encoding", "UTF-8").csv(source))
    return reader.parquet(source)


def stream_sales_ingest(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        load_ts: datetime = LOAD_TS, fmt: str = "parquet", available_now: bool = True,
                        max_files: int | None = None) -> StreamingQuery:
    """Start cleaning newly landed sales files into the silver sales table `sink`; read it with `read_table`.

    A full reload of the table replaces streamed lines too.
    """
    clean = silver_sales(read_sales_stream(spark, source, fmt, max_files), load_ts)
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/stream-{stream}-{batch_id}")

    writer = clean.writeStream.outputMode("append").foreachBatch(append).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_sales(clean: DataFrame) -> DataFrame:
    """Per cleaned order date: sales, quantity and lines; undated lines are left out."""
    return clean.where(F.col("sls_order_dt").isNotNull()).groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.sum("sls_sales").cast("long").alias("total_sales"),
        F.sum("sls_quantity").cast("long").alias("total_quantity"),
        F.count(F.lit(1)).alias("order_lines"),
    )


def stream_daily_sales(spark: SparkSession, source: str, sink: str, checkpoint: str,
                       fmt: str = "parquet", available_now: bool = True,
                       max_files: int | None = None) -> StreamingQuery:
    """Start keeping running daily totals current under `sink`; read them with `read_daily_sales`."""
    totals = daily_sales(silver_sales(read_sales_stream(spark, source, fmt, max_files)))

    def publish(batch: DataFrame, _batch_id: int) -> None:
        # Complete mode hands every batch the full, small table; readers keep the last one until the new one is whole.
        store = GoldStore(batch.sparkSession, sink)
        part = store.new_part()
        batch.write.parquet(store.path("daily_sales", part))
        store.publish(Snapshot({"daily_sales": [part]}))

    writer = (totals.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_sales(spark: SparkSession, sink: str) -> DataFrame:
    """The newest daily totals that a stream has published under `sink`."""
    return GoldStore(spark, sink).read("daily_sales")


# Reference statements: what each stream holds once all input has arrived, over the silver layer names.
REFERENCE_SQL = {
    "stream_sales_ingest": "SELECT * FROM silver_sales",
    "stream_daily_sales": """
        SELECT sls_order_dt AS order_date, CAST(sum(sls_sales) AS BIGINT) AS total_sales,
               CAST(sum(sls_quantity) AS BIGINT) AS total_quantity, count(*) AS order_lines
        FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1""",
}
