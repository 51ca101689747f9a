"""Scratch folders, atomically published gold snapshots, and the record of what each table was built from.

Parquet has no multi-table transaction, so new gold tables are written beside
the old ones, checked, and then published by appending one commit record to
`_published`. A record lists the parts of every table, so a snapshot can add a
part to a table or take over tables that did not change, without copying them.
Readers resolve the newest record once and read every table from it, so they
never see a mix of old and new tables, and a failed or interrupted load leaves
the previous snapshot current. Everything goes through Spark's file APIs, so
any shared Hadoop file system works.
"""

from __future__ import annotations

import re
import tempfile
import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMIT_SCHEMA = "committed_at_ns long, tables map<string, array<string>>, sources map<string, string>, deliveries array<string>"
_BUILD_SCHEMA = "layer string, table_name string, source string, recorded_at_ns long"


# Codec of the Parquet tables: order lines and customers take a quarter to a half less room than with Spark's default.
COMPRESSION = "zstd"

_LOCAL_ROOTS: dict[str, str] = {}


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    Only when the session names none (a local session, such as a test) is a
    fresh local folder made, once per application. On a cluster that is an
    error, since executors cannot see one another's local files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.match(r"local(\[|$)", spark.conf.get("spark.master", "local")):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        app = spark.conf.get("spark.app.id", "")
        if app not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="starhouse-")
        root = _LOCAL_ROOTS[app]
    return root.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A folder name under the scratch root that no earlier run has used."""
    return f"{scratch_root(spark)}/starhouse/{label}-{time.time_ns()}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Snapshot:
    """One published state: the parts of each table, what each was built from, and the deliveries it holds."""

    tables: dict[str, list[str]]
    sources: dict[str, str] = field(default_factory=dict)
    deliveries: tuple[str, ...] = ()


class GoldStore:
    """Versioned gold tables under one root folder: every part of a table is a folder `<table>/part=<id>`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def commits(self) -> str:
        return f"{self.root}/_published"

    @staticmethod
    def new_part() -> str:
        return f"p{time.time_ns()}-{uuid.uuid4().hex[:8]}"

    def path(self, table: str, part: str) -> str:
        return f"{self.root}/{table}/part={part}"

    def publish(self, snapshot: Snapshot) -> None:
        """Make `snapshot` current with one small appended commit record."""
        record = (time.time_ns(), snapshot.tables, snapshot.sources, list(snapshot.deliveries))
        self.spark.createDataFrame([record], _COMMIT_SCHEMA).coalesce(1).write.mode("append").json(self.commits)

    def current(self) -> Snapshot | None:
        """The newest published snapshot, or None before the first publish."""
        try:
            row = self.spark.read.schema(_COMMIT_SCHEMA).json(self.commits).orderBy(F.desc("committed_at_ns")).first()
        except AnalysisException:
            return None
        return None if row is None else Snapshot(row["tables"], row["sources"] or {}, tuple(row["deliveries"] or ()))

    def read(self, table: str, snapshot: Snapshot | None = None) -> DataFrame:
        found = snapshot or self.current()
        if found is None:
            raise FileNotFoundError(f"no snapshot has been published under {self.root}")
        return self.spark.read.parquet(*[self.path(table, part) for part in found.tables[table]])


class BuildLog:
    """Remembers, across sessions, the content that each stored bronze and silver table was built from."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.path = spark, f"{root.rstrip('/')}/_built"

    def record(self, layer: str, sources: Mapping[str, str | None]) -> None:
        """Note the source of each table; None while it is being written, so that a stopped write is never taken for a finished one."""
        rows = [(layer, name, source, time.time_ns()) for name, source in sources.items()]
        self.spark.createDataFrame(rows, _BUILD_SCHEMA).coalesce(1).write.mode("append").json(self.path)

    def sources(self, layer: str) -> dict[str, str | None]:
        try:
            log = self.spark.read.schema(_BUILD_SCHEMA).json(self.path).where(F.col("layer") == layer)
            newest = log.groupBy("table_name").agg(F.max_by("source", "recorded_at_ns").alias("source"))
            return {r["table_name"]: r["source"] for r in newest.collect()}
        except AnalysisException:
            return {}
