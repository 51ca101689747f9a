"""Streaming jobs: exactly-once ingest across restarts, and daily totals that accept late lines."""

from datetime import date

from pyspark.sql import functions as F

from starhouse.operators.silver import silver_sales
from starhouse.schemas import BRONZE, SILVER
from starhouse.sources.feeds import read_table
from starhouse.streaming import sales as S

# Made-up order lines; the third batch carries late lines dated before the earlier batches.
BATCHES = [
    [("SO1", "P1", 1, 20200101, 20200108, 20200113, 20, 2, 10), ("SO1", "P2", 1, 20200101, 20200108, 20200113, None, 1, 5)],
    [("SO2", "P1", 2, 20200301, 20200308, 20200313, 25, 2, 10), ("SO2", "P1", 2, 20200301, 20200308, 20200313, 25, 2, 10),
     ("SO3", "P3", None, 0, 20200308, 20200313, 10, 1, 10)],
    [("SO0", "P1", 3, 20191231, 20200107, 20200112, 30, 3, 10), ("SO4", "P1", 3, 20200101, None, None, -7, 1, -7)],
]


def land(spark, folder, i, rows):
    spark.createDataFrame(rows, BRONZE["crm_sales_details"]).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/landing/crm_sales_details_{i}.parquet")


def landed(folder):
    return f"{folder}/landing/crm_sales_details_*.parquet/*.parquet"


def all_rows(spark, upto):
    rows = [r for b in BATCHES[:upto] for r in b]
    return spark.createDataFrame(rows, BRONZE["crm_sales_details"])


def multiset(df):
    return sorted(map(repr, map(tuple, df.collect())))


def silver(spark, sink):
    return read_table(spark, sink, SILVER["crm_sales_details"])


def test_streamed_lines_join_the_batch_loaded_ones(spark, scratch):
    sink, ckpt = f"{scratch}/silver_sales", f"{scratch}/ckpt"
    silver_sales(all_rows(spark, 1)).write.parquet(sink)
    for i in (1, 2):
        land(spark, scratch, i, BATCHES[i])
        S.stream_sales_ingest(spark, landed(scratch), sink, ckpt).awaitTermination()
    assert multiset(silver(spark, sink)) == multiset(silver_sales(all_rows(spark, 3)))


def test_ingest_is_exactly_once_across_restarts(spark, scratch):
    for i, rows in enumerate(BATCHES[:2]):
        land(spark, scratch, i, rows)
    sink, ckpt = f"{scratch}/silver_sales", f"{scratch}/ckpt"
    S.stream_sales_ingest(spark, landed(scratch), sink, ckpt, max_files=1).awaitTermination()
    assert multiset(silver(spark, sink)) == multiset(silver_sales(all_rows(spark, 2)))
    # restart from the checkpoint, with no new file and then with one more file
    S.stream_sales_ingest(spark, landed(scratch), sink, ckpt).awaitTermination()
    land(spark, scratch, 2, BATCHES[2])
    S.stream_sales_ingest(spark, landed(scratch), sink, ckpt).awaitTermination()
    assert multiset(silver(spark, sink)) == multiset(silver_sales(all_rows(spark, 3)))


def test_daily_totals_count_late_lines_once(spark, scratch):
    sink, ckpt = f"{scratch}/daily", f"{scratch}/ckpt"
    for i, rows in enumerate(BATCHES):
        land(spark, scratch, i, rows)
        S.stream_daily_sales(spark, landed(scratch), sink, ckpt).awaitTermination()
    got = {r["order_date"]: (r["total_sales"], r["total_quantity"], r["order_lines"])
           for r in S.read_daily_sales(spark, sink).collect()}
    assert got == {
        date(2019, 12, 31): (30, 3, 1),
        date(2020, 1, 1): (20 + 5 + 7, 2 + 1 + 1, 3),
        date(2020, 3, 1): (40, 4, 2),
    }
    batch = S.daily_sales(silver_sales(all_rows(spark, 3)))
    assert multiset(S.read_daily_sales(spark, sink).select(*batch.columns)) == multiset(batch)
    assert S.read_daily_sales(spark, sink).where(F.col("order_date").isNull()).count() == 0


def test_ingest_reads_landed_csv_exports(spark, scratch, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    header = "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price"
    # made-up export files arriving one after the other
    (landing / "sales_1.csv").write_text(header + "\nSO1,P1,1,20200101,20200108,20200113,20,2,10\n")
    sink, ckpt = f"{scratch}/silver_sales", f"{scratch}/ckpt"
    S.stream_sales_ingest(spark, str(landing), sink, ckpt, fmt="csv").awaitTermination()
    (landing / "sales_2.csv").write_text(header + "\nSO2,P2,,0,20200108,,,3,-4\n")
    S.stream_sales_ingest(spark, str(landing), sink, ckpt, fmt="csv").awaitTermination()
    got = sorted(tuple(r) for r in silver(spark, sink).select(
        "sls_ord_num", "sls_cust_id", "sls_order_dt", "sls_sales", "sls_price").collect())
    assert got == [("SO1", 1, date(2020, 1, 1), 20, 10), ("SO2", None, None, 12, None)]
