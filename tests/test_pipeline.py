"""Refresh pipeline: CSV feeds in, atomic gold publish, blocked publishes, reruns and restarts."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starhouse.operators.quality import check_encoding
from starhouse.plans import warehouse as W
from starhouse.schemas import BRONZE
from starhouse.sources.feeds import ingest_csv_encoded

# Small made-up feeds. Fields bind by position; empty fields are NULL; quotes are plain characters.
CLEAN_FEEDS = {
    "crm_cust_info": [
        "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date",
        "1,CU1, René ,Dupont,S,M,2020-01-01",
        '2,CU2,Ann,"Lee",m ,F,2020-02-01',
        "2,CU2,Old,Version,S,M,2019-02-01",
        "3,CU3,,Smith,,,",
        ",CU9,No,Id,S,F,2021-01-01",
    ],
    "crm_prd_info": [
        "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt",
        "10,AB-CD-P1,Bike,100,R ,2019-01-01 00:00:00,2018-01-01 00:00:00",
        "11,AB-CD-P1,Bike,120,R ,2020-01-01 00:00:00,",
        "12,EF-GH-P2,Helmet,,m,2019-06-01,",
    ],
    "crm_sales_details": [
        "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price",
        "SO1,P1,1,20200101,20200108,20200113,240,2,120",
        "SO1,P2,1,20200101,20200108,20200113,,1,50",
        "SO2,p1 ,2,20210301,20210308,20210313,120,1,-120",
        "SO3,P1,3,0,20210408,20210413,120,1,",
        "SO4,P9,8,20220101,20220108,20220113,10,1,10",
    ],
    "erp_cust_az12": ["cid,bdate,gen", "NASCU1,1990-01-01,Male", "CU2,2030-01-01, f", "CU3,1950-05-05,"],
    "erp_loc_a101": ["cid,cntry", "CU-1,DE", "CU-2,USA ", "CU-3,"],
    "erp_px_cat_g1v2": ["id,cat,subcat,maintenance", "AB_CD,Bikes,Road Bikes,Yes", "EF_GH,Gear,Helmets ,No"],
}


def write_feeds(folder: Path, feeds: dict[str, list[str]]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in feeds.items():
        (folder / f"{name}.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(folder)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_csv_feeds_load_unchanged(spark, tmp_path, scratch):
    feeds = write_feeds(tmp_path / "feeds", CLEAN_FEEDS)
    out = {r["table_name"]: r["rows_loaded"] for r in W.load_bronze(spark, feeds, scratch, fmt="csv").collect()}
    assert out == {n: len(lines) - 1 for n, lines in CLEAN_FEEDS.items()}
    bronze = W.read_layer(spark, scratch, "bronze")
    cust = {r["cst_key"]: r for r in bronze["crm_cust_info"].collect() if r["cst_id"] == 1}
    assert cust["CU1"]["cst_firstname"] == " René "
    assert bronze["crm_cust_info"].where(F.col("cst_lastname") == '"Lee"').count() == 1
    assert bronze["crm_cust_info"].where(F.col("cst_id") == 3).first()["cst_gndr"] is None
    assert bronze["crm_prd_info"].schema == BRONZE["crm_prd_info"]


def test_malformed_row_fails_the_load(spark, tmp_path, scratch):
    bad = dict(CLEAN_FEEDS)
    bad["crm_sales_details"] = CLEAN_FEEDS["crm_sales_details"] + ["SO9,P1,1,20200101,20200108,20200113,ten,1,10"]
    feeds = write_feeds(tmp_path / "feeds", bad)
    with pytest.raises(Exception):
        W.load_bronze(spark, feeds, scratch, fmt="csv")


def test_declared_encoding_keeps_accents(spark, tmp_path):
    path = tmp_path / "names.csv"
    # Made-up names, written as ISO-8859-1 and read back with the declared encoding.
    path.write_bytes("customer_id,first_name,last_name\n1,René,Müller\n".encode("iso-8859-1"))
    from pyspark.sql.types import _parse_datatype_string

    schema = _parse_datatype_string("customer_id bigint, first_name string, last_name string")
    row = ingest_csv_encoded(spark, str(path), schema, "ISO-8859-1").first()
    assert (row["first_name"], row["last_name"]) == ("René", "Müller")
    assert check_encoding(spark.createDataFrame([row])).count() == 0
    # UTF-8 bytes of the same name decoded with code page 850 leave the mark the check looks for.
    damaged = "René".encode("utf-8").decode("cp850")
    assert damaged == "Ren├®"
    assert check_encoding(spark.createDataFrame([(2, damaged, "Dupont")], schema)).count() == 1


def test_refresh_publishes_and_reports(spark, tmp_path, scratch):
    feeds = write_feeds(tmp_path / "feeds", CLEAN_FEEDS)
    out = W.refresh_warehouse(spark, feeds, scratch, fmt="csv")
    got = {(r["layer"], r["table_name"]): r["rows"] for r in out.collect()}
    assert len(got) == 16
    assert got[("silver", "crm_cust_info")] == 3 and got[("silver", "crm_sales_details")] == 5
    assert got[("gold", "dim_products")] == 2 and got[("gold", "fact_sales")] == 5
    assert got[("gold", "dim_date")] == 365 + 366 + 365
    audit = W.load_audit(spark, scratch).collect()
    assert len(audit) == 16 and all(r["duration_seconds"] >= 0 for r in audit)
    assert {(r["layer"], r["table_name"]): r["rows_loaded"] for r in audit} == got
    inventory = {(r["layer"], r["table_name"]): (r["object_type"], r["row_count"])
                 for r in W.table_inventory(spark, scratch).collect()}
    assert len(inventory) == 18 and inventory[("report", "customers")][0] == "view"
    assert spark.sql("SELECT count(*) FROM report_customers").first()[0] == inventory[("report", "customers")][1]


def test_rerun_gives_identical_tables(spark, tmp_path, scratch):
    feeds = write_feeds(tmp_path / "feeds", CLEAN_FEEDS)
    W.refresh_warehouse(spark, feeds, scratch, fmt="csv")
    first = {n: rows(df) for n, df in W.read_layer(spark, scratch, "silver").items()}
    first_gold = {n: rows(df) for n, df in W.current_star(spark, scratch).tables().items()}
    W.refresh_warehouse(spark, feeds, scratch, fmt="csv")
    assert {n: rows(df) for n, df in W.read_layer(spark, scratch, "silver").items()} == first
    assert {n: rows(df) for n, df in W.current_star(spark, scratch).tables().items()} == first_gold


def test_repeated_ids_only_warn(spark, tmp_path, scratch, caplog):
    dirty = dict(CLEAN_FEEDS)
    dirty["erp_loc_a101"] = CLEAN_FEEDS["erp_loc_a101"] + ["CU-1,Peru"]
    W.refresh_warehouse(spark, write_feeds(tmp_path / "dirty", dirty), scratch, fmt="csv")
    star = W.current_star(spark, scratch)
    # The customer is there twice, and so are their two lines.
    assert star.dim_customers.where("customer_id = 1").count() == 2 and star.fact_sales.count() == 7
    assert "check_business_keys has 1 finding" in caplog.text and "reconcile_layers has 1 finding" in caplog.text


def _faulty(name, damage):
    """`_write_gold` that damages one table as it is written."""
    real = W._write_gold

    def write(table, silver, gold, path, audit, layout="sorted"):
        if table != name:
            return real(table, silver, gold, path, audit, layout)
        real(table, silver, gold, f"{path}-sound", audit, layout)
        frame = silver["crm_sales_details"].sparkSession.read.parquet(f"{path}-sound")
        damage(frame).write.parquet(path)
    return write


FAULTS = {
    "a lost line": ("fact_sales", lambda df: df.where("order_number <> 'SO2'"), "check_fact_completeness"),
    "a line that came twice": ("fact_sales", lambda df: df.union(df.where("order_number = 'SO4'")), "check_fact_completeness"),
    "a changed amount": ("fact_sales", lambda df: df.withColumn("sales_amount", F.col("sales_amount") + (F.col("order_number") == "SO2").cast("long")), "check_fact_completeness"),
    "lost amounts": ("fact_sales", lambda df: df.withColumn("sales_amount", F.lit(None).cast("long")), "check_fact_completeness"),
    "a key of no customer": ("fact_sales", lambda df: df.withColumn("customer_key", F.col("customer_key") + 100), "check_dangling_keys"),
    "a repeated key": ("dim_products", lambda df: df.withColumn("product_key", F.lit(1).cast("long")), "check_surrogate_keys"),
}


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    from starhouse.sources.snapshots import new_folder

    root = new_folder(spark, "test")
    W.refresh_warehouse(spark, write_feeds(tmp_path_factory.mktemp("feeds"), CLEAN_FEEDS), root, fmt="csv")
    return root


@pytest.mark.parametrize("fault", FAULTS)
def test_a_fault_blocks_the_publish_and_keeps_the_previous_gold(spark, published, monkeypatch, fault):
    name, damage, check = FAULTS[fault]
    before = W.gold_store(spark, published).current()
    monkeypatch.setattr(W, "_write_gold", _faulty(name, damage))
    with pytest.raises(W.PublishBlocked) as blocked:
        W.load_gold(spark, published)
    assert check in blocked.value.findings
    assert W.gold_store(spark, published).current() == before


def test_restart_after_a_crash_completes(spark, tmp_path, scratch, monkeypatch):
    feeds = write_feeds(tmp_path / "feeds", CLEAN_FEEDS)
    real = W.dim_date

    def crash(fact):
        raise RuntimeError("executor lost")

    monkeypatch.setattr(W, "dim_date", crash)
    with pytest.raises(RuntimeError):
        W.refresh_warehouse(spark, feeds, scratch, fmt="csv")
    with pytest.raises(FileNotFoundError):
        W.current_star(spark, scratch)
    monkeypatch.setattr(W, "dim_date", real)
    W.refresh_warehouse(spark, feeds, scratch, fmt="csv")
    assert W.current_star(spark, scratch).dim_date.count() == 365 + 366 + 365


def test_refresh_of_the_given_feeds(spark, scratch):
    from conftest import data_dir
    from starhouse.operators import reports
    from starhouse.plans import jobs

    feeds = data_dir("sf0.001")
    out = {(r["layer"], r["table_name"]): r["rows"] for r in W.refresh_warehouse(spark, feeds, scratch).collect()}
    assert len(out) == 16
    star = W.warehouse_for(spark, feeds).star
    assert {n: df.count() for n, df in star.tables().items()} == {
        n: out[("gold", n)] for n in ("dim_customers", "dim_products", "fact_sales", "dim_date")}
    assert len(W.table_inventory(spark, scratch).collect()) == 18
    # Jobs take the warehouse in place of the feeds, and its views show the reports in every session.
    assert rows(jobs.revenue_by_category(spark, scratch)) == rows(jobs.revenue_by_category(spark, feeds))
    other = spark.newSession()
    assert rows(other.table("report_customers")) == rows(reports.report_customers(star))
    assert rows(other.table("report_products")) == rows(reports.report_products(star))


def test_views_show_a_later_publish_of_another_session(spark, tmp_path, scratch):
    W.refresh_warehouse(spark, write_feeds(tmp_path / "a", CLEAN_FEEDS), scratch, fmt="csv")
    reader = spark.newSession()
    assert reader.table("fact_sales").count() == 5
    more = CLEAN_FEEDS | {"crm_sales_details": CLEAN_FEEDS["crm_sales_details"] + ["SO5,P1,3,20220101,20220108,20220113,10,1,10"]}
    W.refresh_warehouse(spark, write_feeds(tmp_path / "b", more), scratch, fmt="csv")
    assert reader.table("fact_sales").count() == 6
    assert rows(reader.sql("SELECT total_orders FROM report_customers WHERE customer_number = 'CU3'")) == [(1,)]


def test_jobs_notice_a_replaced_feed(spark, scratch):
    from conftest import data_dir
    from starhouse.plans import jobs
    from starhouse.sources.feeds import read_feeds

    for name, df in read_feeds(spark, data_dir("sf0.001")).items():
        df.limit(500).write.parquet(f"{scratch}/{name}.parquet")
    assert jobs.silver_sales(spark, scratch).count() == 500
    spark.range(3).selectExpr("string(id) sls_ord_num", "'P1' sls_prd_key").write.mode("overwrite").parquet(f"{scratch}/crm_sales_details.parquet")
    assert jobs.silver_sales(spark, scratch).count() == 3
