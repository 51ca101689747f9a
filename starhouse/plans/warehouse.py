"""The warehouse refresh: raw feeds to bronze, silver and a published gold star.

These loads reload everything; `starhouse.plans.deliveries` adds to what is
stored. Bronze and silver tables are overwritten in place; gold is written as a
new snapshot, checked, and published only when the blocking checks find
nothing. Each table write is timed and its rows counted
(from the write itself, through a Spark `Observation`), and the audit rows are
appended to an audit table instead of being printed.
"""

from __future__ import annotations

import logging
import os
import threading
import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from starhouse.functions.exprs import content_sums
from starhouse.operators import quality
from starhouse.operators.cleanse import conform
from starhouse.operators.reports import REPORT_VIEWS, report_customers, report_products
from starhouse.operators.silver import AS_OF, LOAD_TS, build_silver, silver_sales
from starhouse.operators.star import dim_customers, dim_date, dim_products, fact_sales
from starhouse.schemas import BRONZE, GOLD, GOLD_TABLES, SILVER
from starhouse.sources.feeds import feed_path, read_feeds, read_table
from starhouse.sources.snapshots import COMPRESSION, BuildLog, GoldStore, Snapshot, new_folder

log = logging.getLogger(__name__)

# Upper bound of rows per written file, so large partitions still produce files of a manageable size.
MAX_RECORDS_PER_FILE = 20_000_000

# Checks whose findings stop a gold publish.
BLOCKING_CHECKS = ("check_surrogate_keys", "check_dangling_keys", "check_fact_completeness")
# Checks whose findings are reported, but may have a good reason: ERP ids that repeat multiply a customer and its lines.
WARNING_CHECKS = ("check_business_keys", "check_orphan_facts", "reconcile_layers")

# The feeds that each gold table is made from.
GOLD_FEEDS = {
    "dim_customers": ("crm_cust_info", "erp_cust_az12", "erp_loc_a101"),
    "dim_products": ("crm_prd_info", "erp_px_cat_g1v2"),
    "fact_sales": tuple(BRONZE),
    "dim_date": ("crm_sales_details",),
}

AUDIT_SCHEMA = StructType([
    StructField("run_id", StringType(), False),
    StructField("run_started_ns", LongType(), False),
    StructField("layer", StringType(), False),
    StructField("table_name", StringType(), False),
    StructField("rows_loaded", LongType(), False),
    StructField("duration_seconds", DoubleType(), False),
])


class PublishBlocked(RuntimeError):
    """A blocking check found rows, so the new gold snapshot was not published."""

    def __init__(self, findings: dict[str, int]):
        self.findings = findings
        detail = ", ".join(f"{k}: {v} finding(s)" for k, v in findings.items())
        super().__init__(f"gold publish blocked ({detail}); previous gold stays current")


@dataclass
class Star:
    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame
    dim_date: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in GOLD_TABLES}


class TablesOnDemand(Mapping[str, DataFrame]):
    """Tables by name, each built when it is first read."""

    def __init__(self, names: Sequence[str], build: Callable[[str], DataFrame]):
        self._names, self._build, self._built, self._lock = tuple(names), build, {}, threading.RLock()

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        with self._lock:
            if name not in self._built:
                self._built[name] = self._build(name)
            return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)

    def built(self) -> set[str]:
        """Names of the tables that have been read so far."""
        return set(self._built)


class StarOnDemand(Star):
    """A star whose tables are built when they are first read."""

    def __init__(self, gold: TablesOnDemand):
        self.__dict__["gold"] = gold

    def __getattr__(self, name: str) -> DataFrame:
        if name in GOLD_TABLES and "gold" in self.__dict__:
            return self.gold[name]
        raise AttributeError(name)


@dataclass
class Warehouse:
    """One data folder's bronze feeds, silver tables and gold star, as DataFrames."""

    root: str
    bronze: dict[str, DataFrame]
    silver: Mapping[str, DataFrame]
    star: Star


@dataclass
class LoadAudit:
    """Rows and seconds per written table, kept for one refresh run; `content` tells what was written to each bronze table."""

    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    started_ns: int = field(default_factory=time.time_ns)
    rows: list[tuple[str, int, str, str, int, float]] = field(default_factory=list)
    content: dict[str, str] = field(default_factory=dict)

    def write(self, layer: str, name: str, df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> int:
        """Overwrite `path` with `df`, recording its row count (observed during the write) and duration."""
        obs = Observation(f"load_{layer}_{name}_{uuid.uuid4().hex[:6]}")
        started = time.perf_counter()
        (df.observe(obs, *(content_sums(*df.columns) if layer == "bronze" else [F.count(F.lit(1)).alias("lines")])).write.mode("overwrite")
         .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).option("compression", COMPRESSION).partitionBy(*partition_by).parquet(path))
        elapsed = time.perf_counter() - started
        n = int(obs.get["lines"])
        if layer == "bronze":
            self.content[name] = content_name(obs.get)
        self.rows.append((self.run_id, self.started_ns, layer, name, n, float(elapsed)))
        return n

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, AUDIT_SCHEMA)


def content_name(sums: Mapping[str, int]) -> str:
    """The content of a table as text, from its `content_sums`."""
    return ":".join(str(sums[k]) for k in ("lines", "low", "high"))


def gold_sources(feeds: Mapping[str, str | None]) -> dict[str, str]:
    """What each gold table is built from, by the content of its feeds; tables with a feed of unknown content are left out."""
    return {table: " ".join(feeds[f] for f in names) for table, names in GOLD_FEEDS.items() if all(feeds.get(f) for f in names)}


def _layer_report(spark: SparkSession, audit: LoadAudit, layer: str, count_col: str) -> DataFrame:
    rows = [(name, n) for _, _, lay, name, n, _ in audit.rows if lay == layer]
    schema = StructType([StructField("table_name", StringType(), False), StructField(count_col, LongType(), False)])
    return spark.createDataFrame(rows, schema)


def _layer_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def load_bronze(spark: SparkSession, feeds_dir: str, root: str, fmt: str = "parquet",
                audit: LoadAudit | None = None) -> DataFrame:
    """Reload all six raw feeds unchanged into typed bronze tables; one row per feed with its row count."""
    audit = audit or LoadAudit()
    write_bronze(spark, read_feeds(spark, feeds_dir, fmt), root, audit)
    return _layer_report(spark, audit, "bronze", "rows_loaded")


def _write_layer(layer: str, tables: Mapping[str, DataFrame], root: str, audit: LoadAudit) -> None:
    """Write tables that don't depend on each other at the same time, so small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(len(tables)) as pool:
        list(pool.map(lambda name: audit.write(layer, name, tables[name], _layer_path(root, layer, name)), tables))


def write_bronze(spark: SparkSession, feeds: Mapping[str, DataFrame], root: str, audit: LoadAudit) -> None:
    """Overwrite the bronze tables of these feeds and note their content."""
    log = BuildLog(spark, root)
    log.record("bronze", dict.fromkeys(feeds))
    _write_layer("bronze", {name: df.transform(conform, BRONZE[name]) for name, df in feeds.items()}, root, audit)
    log.record("bronze", {name: audit.content[name] for name in feeds})


def read_layer(spark: SparkSession, root: str, layer: str) -> dict[str, DataFrame]:
    schemas = {"bronze": BRONZE, "silver": SILVER}[layer]
    return {n: read_table(spark, _layer_path(root, layer, n), s) for n, s in schemas.items()}


def load_silver(spark: SparkSession, root: str, as_of: date = AS_OF, load_ts: datetime = LOAD_TS,
                audit: LoadAudit | None = None) -> DataFrame:
    """Rebuild the six silver tables from bronze; one row per table with its row count."""
    audit = audit or LoadAudit()
    write_silver(spark, root, tuple(SILVER), as_of, load_ts, audit)
    return _layer_report(spark, audit, "silver", "rows")


def write_silver(spark: SparkSession, root: str, names: Sequence[str], as_of: date, load_ts: datetime, audit: LoadAudit) -> None:
    """Rebuild these silver tables from bronze and note the content they come from."""
    log = BuildLog(spark, root)
    sources = log.sources("bronze")
    log.record("silver", dict.fromkeys(names))
    silver = build_silver(read_layer(spark, root, "bronze"), as_of, load_ts)
    _write_layer("silver", {name: silver[name] for name in names}, root, audit)
    log.record("silver", {name: sources.get(name) for name in names})


FACT_LAYOUTS = ("sorted", "by_year")


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The fact in its declared columns, plus `order_year` when it is stored in year folders.

    The extra column is the folder key; filters on it prune whole years from the scan.
    """
    df = spark.read.parquet(path)
    extra = ["order_year"] if "order_year" in df.columns else []
    return df.select(*[F.col(f.name).cast(f.dataType) for f in GOLD["fact_sales"].fields], *extra)


def write_star(spark: SparkSession, silver: dict[str, DataFrame], folder: str,
               audit: LoadAudit | None = None, fact_layout: str = "sorted") -> Star:
    """Build the four gold tables into `folder` and return them read back.

    The dimensions are written and read back before the fact is built, so their
    joins and keys are computed once; the calendar is derived from the written fact.
    Each file of the fact is sorted by order date, so date filters skip most of
    it; with `fact_layout="by_year"` it is also stored in one folder per
    order year (no shuffle: each task writes its rows of each year), so a year
    slicer skips every other year's files.
    """
    if fact_layout not in FACT_LAYOUTS:
        raise ValueError(f"fact_layout must be one of {FACT_LAYOUTS}")
    audit = audit or LoadAudit()

    def path(name: str) -> str:
        return f"{folder.rstrip('/')}/{name}"

    def reread(name: str) -> DataFrame:
        if name == "fact_sales":
            return read_fact(spark, path(name))
        return read_table(spark, path(name), GOLD[name])

    gold: dict[str, DataFrame] = {}
    for name in ("dim_customers", "dim_products", "fact_sales", "dim_date"):
        _write_gold(name, silver, gold, path(name), audit, fact_layout)
        gold[name] = reread(name)
    return Star(*(gold[n] for n in GOLD_TABLES))


def _write_gold(name: str, silver: Mapping[str, DataFrame], gold: Mapping[str, DataFrame], path: str, audit: LoadAudit,
                fact_layout: str = "sorted") -> None:
    """Write one gold table from the silver tables and the gold tables before it; it reads no others."""
    if name == "dim_customers":
        audit.write("gold", name, dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"]), path)
    elif name == "dim_products":
        audit.write("gold", name, dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"]), path)
    elif name == "dim_date":
        audit.write("gold", name, dim_date(gold["fact_sales"].select(*GOLD["fact_sales"].fieldNames())), path)
    else:
        # The merge join is the only shuffle of the lines, whatever the number of customers, and spreads them over the files.
        customers = gold["dim_customers"].hint("merge")
        write_fact(fact_sales(silver["crm_sales_details"], gold["dim_products"], customers), path, audit, fact_layout)


def write_fact(fact: DataFrame, path: str, audit: LoadAudit, layout: str = "sorted") -> None:
    """Write fact lines in one of the FACT_LAYOUTS (see `write_star`)."""
    if layout == "by_year":
        fact = fact.withColumn("order_year", F.year("order_date")).sortWithinPartitions("order_year", "order_date")
        audit.write("gold", "fact_sales", fact, path, ("order_year",))
    else:
        audit.write("gold", "fact_sales", fact.sortWithinPartitions("order_date"), path)


def gold_findings(silver: dict[str, DataFrame], star: Star,
                  checks: tuple[str, ...] = BLOCKING_CHECKS) -> dict[str, int]:
    """Number of findings of each named check; zero means it passed."""
    def count(name: str) -> int:
        if name in ("check_surrogate_keys", "check_business_keys", "check_orphan_facts", "check_dangling_keys"):
            return getattr(quality, name)(star).count()
        if name == "check_fact_completeness":
            return quality.check_fact_completeness(silver["crm_sales_details"], star).count()
        if name == "reconcile_layers":
            r = quality.reconcile_layers(silver["crm_sales_details"], star.fact_sales).first()
            return int(bool(r["row_difference"]) or r["silver_sales"] != r["gold_sales"])
        raise ValueError(f"unknown check {name}")

    with ThreadPoolExecutor(max(1, len(checks))) as pool:
        return dict(zip(checks, pool.map(count, checks)))


# The fact in year folders is a table of its own, since its folders have another key.
_STORED_AS = {"sorted": "fact_sales", "by_year": "fact_sales_by_year"}


def gold_store(spark: SparkSession, root: str) -> GoldStore:
    return GoldStore(spark, _layer_path(root, "gold", ""))


def load_gold(spark: SparkSession, root: str, blocking: tuple[str, ...] = BLOCKING_CHECKS,
              audit: LoadAudit | None = None, fact_layout: str = "sorted") -> DataFrame:
    """Rebuild gold from silver as one new snapshot and publish it only if the blocking checks pass.

    On a finding it raises `PublishBlocked`; the snapshot stays unpublished and
    readers keep the previous gold. Findings of the other checks are logged with their number.
    Returns one row per gold table with its row count, as published.
    """
    audit = audit or LoadAudit()
    sources = gold_sources(BuildLog(spark, root).sources("silver"))
    publish_gold(spark, root, read_layer(spark, root, "silver"), GOLD_TABLES, sources, audit, blocking, fact_layout)
    return _layer_report(spark, audit, "gold", "rows")


def publish_gold(spark: SparkSession, root: str, silver: Mapping[str, DataFrame], names: Sequence[str], sources: dict[str, str],
                 audit: LoadAudit, blocking: tuple[str, ...] = BLOCKING_CHECKS, fact_layout: str = "sorted", deliveries: tuple[str, ...] = ()) -> None:
    """Rebuild the gold tables `names`, take over the others as they are published, check them and publish all together."""
    if fact_layout not in FACT_LAYOUTS:
        raise ValueError(f"fact_layout must be one of {FACT_LAYOUTS}")
    store = gold_store(spark, root)
    before = store.current()
    tables: dict[str, list[str]] = {}
    gold: dict[str, DataFrame] = {}
    for name in ("dim_customers", "dim_products", "fact_sales", "dim_date"):
        if name in names or before is None:
            stored, part = _STORED_AS[fact_layout] if name == "fact_sales" else name, store.new_part()
            _write_gold(name, silver, gold, store.path(stored, part), audit, fact_layout)
            tables[stored] = [part]
        else:
            tables |= {k: v for k, v in before.tables.items() if k == name or (name == "fact_sales" and k in _STORED_AS.values())}
        gold[name] = _gold_table(store, Snapshot(tables), name)
    check_and_publish(spark, root, silver, Star(*(gold[n] for n in GOLD_TABLES)), Snapshot(tables, sources, deliveries), blocking)


def check_and_publish(spark: SparkSession, root: str, silver: Mapping[str, DataFrame], star: Star, snapshot: Snapshot,
                      blocking: tuple[str, ...] = BLOCKING_CHECKS) -> None:
    """Publish the snapshot if the blocking checks find nothing in `star`, which holds what is new in it; log the findings of the others."""
    if findings := {k: n for k, n in gold_findings(silver, star, blocking).items() if n}:
        raise PublishBlocked(findings)
    for check, n in gold_findings(silver, star, tuple(c for c in WARNING_CHECKS if c not in blocking)).items():
        if n:
            log.warning("gold is published although %s has %d finding(s)", check, n)
    gold_store(spark, root).publish(snapshot)
    create_views(spark, root)


def _gold_table(store: GoldStore, snapshot: Snapshot, name: str) -> DataFrame:
    """One gold table of a snapshot in its declared columns (see `read_fact` for the fact in year folders)."""
    if name == "fact_sales" and name not in snapshot.tables:
        paths = [store.path("fact_sales_by_year", part) for part in snapshot.tables["fact_sales_by_year"]]
        return reduce(DataFrame.unionByName, [read_fact(store.spark, path) for path in paths])
    return store.spark.read.schema(GOLD[name]).parquet(*[store.path(name, part) for part in snapshot.tables[name]]).transform(conform, GOLD[name])


def current_star(spark: SparkSession, root: str) -> Star:
    """The four tables of the newest published gold snapshot, all from that one snapshot."""
    store = gold_store(spark, root)
    snapshot = store.current()
    if snapshot is None:
        raise FileNotFoundError(f"no gold has been published under {root}")
    return Star(*(_gold_table(store, snapshot, name) for name in GOLD_TABLES))


def create_views(spark: SparkSession, root: str) -> None:
    """Create catalog views of the gold tables and of both reports: dim_customers, ..., report_customers, report_products.

    Each looks up the newest published snapshot whenever it is read, so it
    shows every later publish, in any session that shares the catalog. An
    application with a catalog of its own calls this once.
    """
    store = gold_store(spark, root)
    snapshot = store.current()
    newest = f"(SELECT max_by(value, CAST(get_json_object(value, '$.committed_at_ns') AS BIGINT)) FROM text.`{store.commits}`)"
    for name in GOLD_TABLES:
        stored = name if name in snapshot.tables else "fact_sales_by_year"
        parts = f"from_json(get_json_object({newest}, '$.tables.{stored}'), 'array<string>')"
        columns = ", ".join(f"`{c}`" for c in GOLD[name].fieldNames())
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.`{store.root}/{stored}` WHERE array_contains({parts}, part)")
    for name, statement in REPORT_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {statement}")


def _audit_path(root: str) -> str:
    return _layer_path(root, "audit", "load_audit")


def refresh_warehouse(spark: SparkSession, feeds_dir: str, root: str, as_of: date = AS_OF,
                      load_ts: datetime = LOAD_TS, fmt: str = "parquet",
                      blocking: tuple[str, ...] = BLOCKING_CHECKS, fact_layout: str = "sorted") -> DataFrame:
    """Bronze, then silver, then gold; a layer starts only if the earlier one succeeded.

    Every table write is a full overwrite and gold is published atomically, so
    rerunning after a crash or kill completes and gives the same tables. The
    audit of the run (including a run that stops part way) is appended to the
    audit table. Returns one row per written table: layer, table_name, rows.
    """
    audit = LoadAudit()
    try:
        load_bronze(spark, feeds_dir, root, fmt, audit)
        load_silver(spark, root, as_of, load_ts, audit)
        load_gold(spark, root, blocking, audit, fact_layout)
    finally:
        if audit.rows:
            audit.frame(spark).coalesce(1).write.mode("append").parquet(_audit_path(root))
    rows = [(layer, name, n) for _, _, layer, name, n, _ in audit.rows]
    schema = StructType([StructField("layer", StringType(), False), StructField("table_name", StringType(), False),
                         StructField("rows", LongType(), False)])
    return spark.createDataFrame(rows, schema)


def load_audit(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Audit rows of one refresh run (the latest by default): layer, table, rows and seconds."""
    audit = spark.read.schema(AUDIT_SCHEMA).parquet(_audit_path(root))
    if run_id is None:
        latest = audit.agg(F.max_by("run_id", "run_started_ns").alias("run_id")).first()
        run_id = None if latest is None else latest["run_id"]
    return audit.where(F.col("run_id") == F.lit(run_id)).drop("run_id", "run_started_ns")


def table_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Layer, name, kind and row count of every table and view the warehouse holds.

    Bronze and silver tables are listed as written; gold tables and the two
    report views are those of the current published snapshot, so after a
    blocked publish (or before the first one) no gold or report rows appear.
    """
    objects: list[tuple[str, str, str, DataFrame]] = []
    for layer in ("bronze", "silver"):
        for name, df in read_layer(spark, root, layer).items():
            objects.append((layer, name, "table", df))
    if gold_store(spark, root).current() is not None:
        star = current_star(spark, root)
        for name, df in star.tables().items():
            objects.append(("gold", name, "table", df))
        objects.append(("report", "customers", "view", report_customers(star)))
        objects.append(("report", "products", "view", report_products(star)))
    counted = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.lit(kind).alias("object_type"), "row_count")
        for layer, name, kind, df in objects
    ]
    out = counted[0]
    for df in counted[1:]:
        out = out.unionByName(df)
    return out


_STAR_CACHE: dict[tuple[str, str], tuple[str, Warehouse]] = {}
_STAR_LOCK = threading.Lock()


def feed_files(spark: SparkSession, feeds_dir: str) -> str:
    """The names, sizes and times of the feeds' files as text; it differs once a feed is replaced."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load([feed_path(feeds_dir, name, "parquet") for name in BRONZE])
    return content_name(files.agg(*content_sums("path", "length", "modificationTime")).first().asDict())


def warehouse_for(spark: SparkSession, folder: str) -> Warehouse:
    """The tables that analysis jobs read, from the root of a published warehouse or from a folder of raw feeds.

    A warehouse is read as stored: its newest published gold with its bronze and silver tables.

    From raw feeds a table is built when it is first asked for, once per
    application and state of the feeds. The tables are written under the session's shared scratch folder and read
    back, so every later job reads materialised Parquet. A job builds only the
    tables it needs: a lookup never waits for the sales fact. No publish gate
    applies here: the star is exactly what the build rules produce.
    """
    if gold_store(spark, folder).current() is not None:
        return Warehouse(folder, read_layer(spark, folder, "bronze"), read_layer(spark, folder, "silver"), current_star(spark, folder))
    key, files = (spark.conf.get("spark.app.id", ""), os.path.abspath(folder)), feed_files(spark, folder)
    with _STAR_LOCK:
        if key not in _STAR_CACHE or _STAR_CACHE[key][0] != files:
            _STAR_CACHE[key] = files, _build_warehouse(spark, folder)
        return _STAR_CACHE[key][1]


def _build_warehouse(spark: SparkSession, feeds_dir: str) -> Warehouse:
    folder = new_folder(spark, "star")
    bronze, audit = read_feeds(spark, feeds_dir), LoadAudit()
    cleaned = build_silver(bronze)

    def silver_table(name: str) -> DataFrame:
        path = _layer_path(folder, "silver", name)
        audit.write("silver", name, cleaned[name], path)
        return read_table(spark, path, SILVER[name])

    def gold_table(name: str) -> DataFrame:
        path = f"{_layer_path(folder, 'gold', '').rstrip('/')}/{name}"
        # Customers and order lines are read once, so they are cleaned on the way unless a job has asked for the silver table.
        sources = silver if name == "dim_products" else cleaned | {table: silver[table] for table in silver.built()}
        if name == "dim_date" and "fact_sales" not in gold.built():
            # The fact keeps every order line, so the clean lines have the same dates and the calendar doesn't wait for it.
            lines = silver_sales(bronze["crm_sales_details"])
            days = lines.select(F.col("sls_order_dt").alias("order_date"), F.col("sls_ship_dt").alias("shipping_date"), F.col("sls_due_dt").alias("due_date"))
            audit.write("gold", name, dim_date(days), path)
        else:
            _write_gold(name, sources, gold, path, audit)
        return read_fact(spark, path) if name == "fact_sales" else read_table(spark, path, GOLD[name])

    silver, gold = TablesOnDemand(tuple(SILVER), silver_table), TablesOnDemand(GOLD_TABLES, gold_table)
    return Warehouse(folder, bronze, silver, StarOnDemand(gold))


# Reference statements: row counts each load reports, over the raw feeds and the silver layer names.
REFERENCE_SQL = {
    "load_bronze": "\nUNION ALL ".join(
        f"SELECT '{n}' AS table_name, count(*) AS rows_loaded FROM {n}" for n in BRONZE),
    "load_silver": "\nUNION ALL ".join(
        f"SELECT '{n}' AS table_name, count(*) AS rows FROM {cte}" for n, cte in (
            ("crm_cust_info", "silver_customers"), ("crm_prd_info", "silver_products"),
            ("crm_sales_details", "silver_sales"), ("erp_cust_az12", "silver_demographics"),
            ("erp_loc_a101", "silver_locations"), ("erp_px_cat_g1v2", "silver_categories"))),
}
