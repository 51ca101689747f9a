"""Near-duplicate embeddings: small-world graphs per shard, every vector against every shard of its label."""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.shared import components, stored
from starhouse.llm.smallworld import SmallWorld

#: Vectors in one graph, about; also the vectors that one task compares with it.
SHARD_ROWS = 8192
#: Share of its true links that a sampled vector must find, on average.
RECALL = 0.98
# Vectors compared with their whole shard, to audit those that have links.
_SAMPLED = 1024
_WIDEST = 1024


@dataclass
class Shard:
    """The graph of one shard with its exact vectors, their ids and weights, and the beam that passed the audit.

    `stray` marks vectors that a search for themselves, or for one that they are
    linked with, does not find; they are compared with every query instead.
    """

    node: np.ndarray
    weight: np.ndarray
    unit: np.ndarray
    graph: SmallWorld
    beam: int
    stray: np.ndarray

    @classmethod
    def build(cls, node: np.ndarray, weight: np.ndarray, vectors: np.ndarray, least: float) -> Shard:
        """Widen the beam, then the graph, until sampled vectors find their links to others.

        Every sampled vector with a link counts alike, however many links it
        has, and its match with itself doesn't count.
        """
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        sample = np.random.default_rng(0).permutation(len(unit))[:_SAMPLED]
        true = (unit[sample] @ unit.T >= least).sum(axis=1) - 1
        sample, true = sample[true > 0], true[true > 0]
        links, beam = 12, 48
        while True:
            graph = SmallWorld(unit, links)
            itself, finds, found_by = np.zeros((3, len(unit)), dtype=np.int64)
            for q, v in graph.within(unit, least, beam):
                itself[q[q == v]] = 1
                finds += np.bincount(q, minlength=len(unit))
                found_by += np.bincount(v, minlength=len(unit))
            shard = cls(node, weight, unit, graph, beam, (itself == 0) | (found_by < finds))
            while True:
                found = np.zeros(len(sample))
                for q, v in shard.links(unit[sample], least):
                    found += np.bincount(q[sample[q] != v], minlength=len(sample))
                if not len(sample) or (found / true).mean() >= RECALL or links >= len(unit):
                    return shard
                if shard.beam >= _WIDEST:
                    break
                shard.beam *= 2
            links *= 2

    def links(self, queries: np.ndarray, least: float):
        """Pairs (query, position) that the graph finds, or that are stray, and whose cosine is verified in double precision."""
        for q, v in self.graph.within(queries, least, self.beam):
            q, v = q[~self.stray[v]], v[~self.stray[v]]
            for at in range(0, len(q), 1 << 17):
                a, b = q[at : at + (1 << 17)], v[at : at + (1 << 17)]
                real = np.einsum("nd,nd->n", queries[a], self.unit[b]) >= least
                yield a[real], b[real]
        stray = np.flatnonzero(self.stray)
        for at in range(0, len(queries) if len(stray) else 0, _SAMPLED):
            q, v = np.nonzero(queries[at : at + _SAMPLED] @ self.unit[stray].T >= least)
            yield at + q, stray[v]


def _merge(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked positions the same, smallest root."""
    while True:
        low = np.minimum(roots[a], roots[b])
        if (low == roots[a]).all() and (low == roots[b]).all():
            return
        for side in (a, b):
            np.minimum.at(roots, roots[side], low)
            np.minimum.at(roots, side, low)
        roots[:] = roots[roots]


def near_duplicate_vectors(table: DataFrame, least: float = 0.93) -> DataFrame:
    """One row per row of `table` (vec_id, embedding, label): vec_id, n_links, component_id, kept.

    Vectors with the same label and a cosine of at least `least` are linked.
    n_links counts the other rows linked directly, component_id is the smallest
    vec_id reachable over links, and `kept` marks the row that has it. Vectors
    that are null, zero, or hold null or non-finite values, and rows without a
    label, have no links. Vectors of different lengths are never linked.

    Equal vectors are searched once and count as often as they occur. Each
    label is dealt into shards of about SHARD_ROWS vectors; a task builds the
    graph of one shard, and every block of vectors is then looked up in every
    shard of its label. A task returns at most one row per vector, never the
    pairs: links within a group of copies are merged where they are found.
    """
    usable = (F.col("label").isNotNull() & F.col("embedding").isNotNull()
              & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
              & F.exists("embedding", lambda v: v != 0))
    rows = table.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    distinct = rows.where("usable").groupBy("label", "embedding").agg(F.count("*").alias("weight"), F.min("vec_id").alias("first"))
    distinct = stored(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    kind = ["label", "length"]
    sized = distinct.withColumn("length", F.size("embedding"))
    shards = sized.groupBy(kind).agg(F.ceil(F.count("*") / SHARD_ROWS).cast("int").alias("shards"))
    dealt = sized.join(shards, kind).withColumn("shard", F.pmod(F.xxhash64("node"), F.col("shards")).cast("int"))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        shard = Shard.build(group["node"].to_numpy(), group["weight"].to_numpy(), np.stack(group["embedding"]), least)
        return pd.DataFrame({"label": group["label"][:1], "length": group["length"][:1], "shard": group["shard"][:1],
                             "shards": group["shards"][:1], "graph": [pickle.dumps(shard)]})

    label = table.schema["label"].dataType.simpleString()
    graphs = stored(dealt.groupBy(*kind, "shard").applyInPandas(
        build, f"label {label}, length int, shard int, shards int, graph binary"), "vector-graphs")

    def look_up(queries: pd.DataFrame, graph: pd.DataFrame) -> pd.DataFrame:
        shard: Shard = pickle.loads(graph["graph"].iloc[0])
        vectors = np.stack(queries["embedding"])
        vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        node = np.unique(np.concatenate([queries["node"].to_numpy(), shard.node]))
        mine, theirs = np.searchsorted(node, queries["node"]), np.searchsorted(node, shard.node)
        roots, count = np.arange(len(node)), np.zeros(len(node), dtype=np.int64)
        for q, v in shard.links(vectors, least):
            other = mine[q] != theirs[v]
            q, v = q[other], v[other]
            np.add.at(count, mine[q], shard.weight[v])
            _merge(roots, mine[q], theirs[v])
        linked = (count > 0) | (roots != np.arange(len(node)))
        return pd.DataFrame({"node": node[linked], "root": node[roots[linked]], "links": count[linked]})

    every = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    blocks = dealt.withColumnRenamed("shard", "block").withColumn("shard", every).groupBy(*kind, "shard", "block")
    wanted = graphs.withColumn("block", every).groupBy(*kind, "shard", "block")
    found = stored(blocks.cogroup(wanted).applyInPandas(look_up, "node long, root long, links long"), "vector-links")
    groups = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")), "vector-groups")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = distinct.join(groups, "node", "left").join(counts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    roots = named.groupBy("component").agg(F.min("first").alias("component_id"))
    result = named.join(roots, "component").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), "component_id")
    grouped = rows.where("usable").join(result, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return grouped.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
