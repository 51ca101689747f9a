"""Physical-plan properties: no Python in the hot path, pushdown and pruning, distributed numbering."""

import contextlib
import io
import itertools

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from starhouse.operators import analytics, measures
from starhouse.operators.keys import surrogate_key
from starhouse.plans import jobs
from starhouse.plans.warehouse import warehouse_for

ANALYSIS_JOBS = [
    "report_customers", "report_products", "revenue_by_category", "top_products", "ranked_products",
    "product_yearly_performance", "running_sales", "customer_profile", "sales_ytd", "sales_yoy", "product_matrix",
    "sales_heatmap", "check_declared_schema", "column_profile", "check_orphan_facts", "order_detail", "kpi_summary",
]


def executed_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def star(spark):
    return warehouse_for(spark, data_dir("sf0.001")).star


@pytest.mark.parametrize("name", ANALYSIS_JOBS)
def test_no_python_udf(spark, name):
    plan = executed_plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_year_slicer_reaches_the_fact_scan(star):
    plan = executed_plan(measures.sliced_sales(star))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date,2023-01-01)" in plan


def test_fact_scan_reads_only_needed_columns(star):
    plan = executed_plan(analytics.revenue_by_category(star))
    blocks = [b for b in plan.split("\n\n") if "Scan parquet" in b and "gold/fact_sales" in b]
    assert blocks and all("ReadSchema: struct<product_key:bigint,sales_amount:bigint>" in b for b in blocks)


def test_fact_is_aggregated_before_the_dimension_join(star):
    plan = executed_plan(analytics.revenue_by_category(star))
    tree = plan.split("\n\n")[0]
    join = tree.index("BroadcastHashJoin")
    # below the join the fact side is already aggregated per product key
    assert "HashAggregate" in tree[join:] and "Exchange" in tree[join:]


def test_surrogate_keys_are_dense_over_many_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        ((F.col("id") * 7919) % 5000).alias("v"), (F.col("id") % 3).alias("g")).repartition(5)
    keyed = surrogate_key(df, [F.col("v").asc(), F.col("g").asc()], "k")
    rows = keyed.orderBy("k").collect()
    assert [r["k"] for r in rows] == list(range(1, 5001))
    assert [r["v"] for r in rows] == sorted(r["v"] for r in rows)


def test_a_feed_is_only_spread_if_most_cores_would_idle(spark):
    from starhouse.sources.feeds import spread

    cores = spark.sparkContext.defaultParallelism
    assert spread(spark.range(0, 100, numPartitions=1), "id").rdd.getNumPartitions() == cores
    if cores > 2:
        plan = "\n".join(simple_plan(spread(spark.range(0, 100, numPartitions=cores - 1), "id")))
        assert "Exchange" not in plan


def test_hot_customer_is_split_by_adaptive_skew_join(spark):
    from starhouse.operators.star import fact_sales

    confs = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    saved = {k: spark.conf.get(k, None) for k in confs}
    for k, v in confs.items():
        spark.conf.set(k, v)
    try:
        # one customer holds a third of the made-up lines
        sales = spark.range(30000).select(
            F.concat(F.lit("SO"), F.col("id").cast("string")).alias("sls_ord_num"), F.lit("P1").alias("sls_prd_key"),
            F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id")).cast("long").alias("sls_cust_id"),
            *[F.lit(None).cast("date").alias(c) for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")],
            *[F.lit(1).cast("long").alias(c) for c in ("sls_sales", "sls_quantity", "sls_price")])
        cust = spark.range(1, 30000).select(F.col("id").alias("customer_key"), F.col("id").alias("customer_id"))
        prod = spark.createDataFrame([(1, "P1")], "product_key long, product_number string")
        fact = fact_sales(sales, prod, cust, broadcast_rows=0)
        assert len(fact.collect()) == 30000
        assert "SortMergeJoin(skew=true)" in executed_plan(fact)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def simple_plan(df) -> list[str]:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return [line for line in out.getvalue().splitlines() if line.strip() and not line.startswith("==")]


def _depth(line: str) -> int:
    return len(line) - len(line.lstrip(" :|+-"))


WINDOW_JOBS = ["running_sales", "sales_mom", "cumulative_sales", "sales_ytd", "ranked_products", "category_share",
               "product_yearly_performance", "customers_by_country", "dim_customers", "dim_products", "sales_yoy"]


@pytest.mark.parametrize("name", WINDOW_JOBS)
def test_single_partition_steps_only_see_aggregated_rows(spark, name):
    lines = simple_plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            depth = _depth(line)
            below = []
            for other in lines[i + 1:]:
                if _depth(other) <= depth:
                    break
                below.append(other)
            assert any(a in b for b in below for a in ("HashAggregate", "SortAggregate", "TakeOrderedAndProject")), line


def test_year_folders_prune_the_fact_scan(spark, scratch):
    from starhouse.plans.warehouse import GOLD, write_star

    wh = warehouse_for(spark, data_dir("sf0.001"))
    by_year = write_star(spark, wh.silver, f"{scratch}/gold", fact_layout="by_year")
    cols = GOLD["fact_sales"].fieldNames()
    assert sorted(map(tuple, by_year.fact_sales.select(*cols).collect()), key=repr) == sorted(
        map(tuple, wh.star.fact_sales.collect()), key=repr)
    sliced = measures.sliced_sales(by_year, {"order_year": 2023})
    plan = executed_plan(sliced)
    assert "PartitionFilters: [isnotnull(order_year" in plan and "(order_year" in plan
    assert sorted(map(tuple, sliced.collect()), key=repr) == sorted(
        map(tuple, measures.sliced_sales(wh.star, {"order_year": 2023}).collect()), key=repr)


def test_a_job_builds_only_the_tables_it_needs(spark):
    from starhouse.plans import warehouse

    wh = warehouse._build_warehouse(spark, data_dir("sf0.001"))
    assert wh.silver["erp_px_cat_g1v2"].count() > 0
    assert wh.silver.built() == {"erp_px_cat_g1v2"} and wh.star.gold.built() == set()
    assert wh.star.dim_products.count() > 0
    assert wh.silver.built() == {"erp_px_cat_g1v2", "crm_prd_info"} and wh.star.gold.built() == {"dim_products"}


def test_order_lines_are_shuffled_once_on_their_way_into_the_fact(spark, scratch):
    from starhouse.plans import warehouse

    written = {}

    class Audit(warehouse.LoadAudit):
        def write(self, layer, name, df, path, partition_by=()):
            written[name] = df
            return super().write(layer, name, df, path, partition_by)

    wh = warehouse_for(spark, data_dir("sf0.001"))
    warehouse._write_gold("fact_sales", wh.silver, wh.star.gold, f"{scratch}/fact_sales", Audit())
    plan = simple_plan(written["fact_sales"])
    shuffles = [line for line in plan if "Exchange" in line and "Broadcast" not in line]
    # one for the lines and one for the customers
    assert len(shuffles) == 2 and all("hashpartitioning" in line for line in shuffles), plan
    for file in spark.read.parquet(f"{scratch}/fact_sales").inputFiles():
        days = [r["order_date"] for r in spark.read.parquet(file).coalesce(1).collect()]
        assert days == sorted(days, key=lambda d: (d is not None, d))


def test_the_fact_needs_no_silver_copy_of_the_order_lines(spark):
    from starhouse.plans import warehouse

    wh = warehouse._build_warehouse(spark, data_dir("sf0.001"))
    assert wh.star.fact_sales.count() > 0
    assert wh.silver.built() == {"erp_px_cat_g1v2", "crm_prd_info"}


def test_gold_without_any_sales_amount_is_a_finding(spark):
    from pyspark.sql import functions as F
    from starhouse.plans.warehouse import Star, gold_findings

    wh = warehouse_for(spark, data_dir("sf0.001"))
    fact = wh.star.fact_sales.withColumn("sales_amount", F.lit(None).cast("int"))
    star = Star(wh.star.dim_customers, wh.star.dim_products, fact, wh.star.dim_date)
    assert gold_findings(wh.silver, star, ("reconcile_layers",)) == {"reconcile_layers": 1}


def test_tables_are_written_compressed_with_zstd(spark, scratch):
    from starhouse.plans.warehouse import LoadAudit

    LoadAudit().write("silver", "lines", spark.range(10), f"{scratch}/lines")
    files = spark.read.parquet(f"{scratch}/lines").inputFiles()
    assert files and all(file.endswith(".zstd.parquet") for file in files)


def test_the_calendar_does_not_wait_for_the_fact(spark):
    from starhouse.plans import warehouse

    wh = warehouse._build_warehouse(spark, data_dir("sf0.001"))
    days = wh.star.dim_date.collect()
    assert wh.star.gold.built() == {"dim_date"}
    assert sorted(days) == sorted(warehouse.dim_date(wh.star.fact_sales).collect())


@pytest.mark.parametrize("dangling", [False, True])
def test_order_lines_are_not_shuffled_to_find_orphans(spark, dangling):
    from starhouse.operators.quality import check_orphan_facts
    from starhouse.plans.warehouse import Star

    # Made-up lines: customer 9 and product 8 are in no dimension if `dangling`.
    rows = [("A", 1, 1), ("B", None, 1), ("C", 1, None)] + ([("D", 9, 1), ("E", 1, 8), ("E", 1, 8)] if dangling else [])
    fact = spark.createDataFrame(rows, "order_number string, customer_key long, product_key long").withColumns(
        {"order_date": F.lit(None).cast("date"), "sales_amount": F.lit(1)})
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = check_orphan_facts(Star(spark.range(1, 3).toDF("customer_key"), spark.range(1, 3).toDF("product_key"), fact, None))
        plan = simple_plan(found)
        assert sorted(r["order_number"] for r in found.collect()) == (["B", "C", "D", "E", "E"] if dangling else ["B", "C"])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert not any("Exchange" in line and "order_number" in line for line in plan) and not any("SortMergeJoin" in line and "LeftOuter" in line for line in plan), plan


@pytest.mark.parametrize("name", ["report_customers", "report_products"])
def test_counting_the_rows_of_a_report_reads_no_product_and_customer_pairs(spark, name):
    plan = executed_plan(getattr(jobs, name)(spark, data_dir("sf0.001")).agg(F.count(F.lit(1))))
    assert "gold/fact_sales" in plan and "customer_key:bigint,product_key" not in plan and "product_key:bigint,customer_key" not in plan
