"""Mines hard negatives: for an anchor and its closest relatives, the strangers that are almost as close.

Anchors that point in similar directions share one list of candidates. It is
sorted once, by the highest inner product that the angles to the middle of the
group allow, and every anchor of the group walks it until that bound shows that
nothing further down can be among its results. So the results are exact, and
how well the groups fit only decides how far the walks go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.llm.shared import stored

#: Vectors, and anchors, that meet in one task.
BLOCK_ROWS, TEAM_ROWS = 16_384, 4_096
# Anchors in one group, about, and the steps in which they walk its list.
_GROUP, _STEP = 256, 1_024
_LOWEST = np.iinfo(np.int64).min // 2


def _length(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("nd,nd->n", vectors, vectors, dtype=np.float64))


def groups(vectors: np.ndarray) -> Iterator[np.ndarray]:
    """Positions of vectors that point in similar directions, by a few rounds of k-means on the sphere."""
    count = -(-len(vectors) // _GROUP)
    unit = vectors / np.maximum(_length(vectors), 1)[:, None]
    middle = unit[:: _GROUP]
    for _ in range(4 if count > 1 else 1):
        nearest = (unit @ middle.T).argmax(axis=1)
        sums = np.zeros_like(middle)
        np.add.at(sums, nearest, unit)
        middle = sums / np.maximum(_length(sums), 1e-9)[:, None]
    return (found for i in range(len(middle)) if len(found := np.flatnonzero(nearest == i)))


def walk(anchors: np.ndarray, items: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor and each of its ranges the `most` best items with an inner product from `low` to `high`: scores and ids.

    `low` and `high` have a row for each anchor and a column for each range.
    Equal scores are ordered by id. Free places have the score _LOWEST.
    """
    scores = np.full((*low.shape, most), _LOWEST, dtype=np.int64)
    found = np.zeros(scores.shape, dtype=np.int64)
    reach, size = _length(anchors), _length(items)
    middle = (anchors / np.maximum(reach, 1)[:, None]).sum(axis=0)
    middle /= max(np.sqrt(middle @ middle), 1e-9)
    spread = np.arccos(np.clip((anchors[reach > 0] @ middle / reach[reach > 0]).min(initial=1), -1, 1))
    angle = np.arccos(np.clip(items @ middle / np.maximum(size, 1), -1, 1))
    bound = size * np.cos(np.maximum(angle - spread, 0)) + 1e-6 * size
    order = np.argsort(-bound)
    # Beyond this, double precision would round the products.
    exact = np.float64 if reach.max(initial=0) * size.max(initial=0) < 1 << 52 else np.int64
    anchors, items = anchors.astype(exact), items.astype(exact)
    going = np.arange(len(anchors))
    for at in range(0, len(items), _STEP):
        needed = np.maximum(low[going], scores[going, :, -1]).min(axis=1)
        going = going[reach[going] * bound[order[at]] >= needed]
        if not len(going):
            break
        some = order[at : at + _STEP]
        some = some[np.argsort(ids[some])]
        product = (anchors[going] @ items[some].T).astype(np.int64)
        place = np.argsort(-product, axis=1, kind="stable")
        product = np.take_along_axis(product, place, axis=1)
        for j in range(low.shape[1]):
            first = (product > high[going, j, None]).sum(axis=1)
            pick = first[:, None] + np.arange(most)
            inside = pick < len(some)
            pick = np.where(inside, pick, 0)
            new = np.take_along_axis(product, pick, axis=1)
            new = np.where(inside & (new >= low[going, j, None]), new, _LOWEST)
            both = np.hstack([scores[going, j], new])
            names = np.hstack([found[going, j], ids[some][np.take_along_axis(place, pick, axis=1)]])
            best = np.lexsort((names, -both))[:, :most]
            scores[going, j], found[going, j] = np.take_along_axis(both, best, axis=1), np.take_along_axis(names, best, axis=1)
    return scores, found


def _best(anchors: DataFrame, points: DataFrame, blocks: int, teams: int, most: int, related: bool) -> DataFrame:
    """Per anchor and range the `most` best points of its own label, or of the others: anchor_id, range, id, score, rank.

    `anchors` have arrays `low` and `high` with the limits of their ranges. Each
    team of anchors meets each block of points in one task, which returns
    `most` rows at most for a range.
    """

    def search(team: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        items, labels, ids = np.stack(block["vector"]), block["label"].to_numpy(), block["vec_id"].to_numpy()
        out = []
        for label, mine in team.groupby("label"):
            wanted = (labels == label) == related
            vectors = np.stack(mine["vector"])
            ranges = mine["low"].str.len().to_numpy()
            for count in np.unique(ranges[ranges > 0]):
                chosen = np.flatnonzero(ranges == count)
                for group in groups(vectors[chosen]):
                    rows = chosen[group]
                    low, high = (np.stack(mine[c].iloc[rows]) for c in ("low", "high"))
                    # An anchor may meet itself among its relatives, so one more is kept.
                    scores, found = walk(vectors[rows], items[wanted], ids[wanted], low, high, most + related)
                    at, j, k = np.nonzero(scores > _LOWEST)
                    out.append(pd.DataFrame({"anchor_id": mine["vec_id"].to_numpy()[rows[at]], "range": j, "id": found[at, j, k], "score": scores[at, j, k]}))
        return pd.concat(out) if out else pd.DataFrame({c: [] for c in ("anchor_id", "range", "id", "score")}, dtype="int64")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    block, team = (F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int") for n in (blocks, teams))
    # Both come from one table, and only new names tell Spark their columns apart.
    points = points.select(*[F.col(c).alias(c) for c in ("vec_id", "label", "vector", "length")])
    met = anchors.withColumn("team", team).withColumn("block", every(blocks)).groupBy("team", "length", "block").cogroup(
        points.withColumn("block", block).withColumn("team", every(teams)).groupBy("team", "length", "block"))
    found = met.applyInPandas(
        lambda a, b: search(a, b) if len(a) and len(b) else pd.DataFrame({c: [] for c in ("anchor_id", "range", "id", "score")}, dtype="int64"),
        "anchor_id long, range int, id long, score long").where("id <> anchor_id")
    order = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(table: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """Hard negatives of the rows of `table` (vec_id, embedding, label) for which `anchor` is true.

    Scores are inner products of the vectors with every component multiplied by
    `scale` and rounded down, so they are exact; higher scores come first, equal
    ones by vec_id. An anchor's positives are the `positives` best other vectors
    with its label. For each of them, the `negatives` best vectors with other
    labels are returned that score from `low` to `high` percent of what it scores:
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    An anchor without such vectors has no rows, and there may be fewer.

    Rows take no part if an id, a label or a vector is null, if a component is
    null or not finite, or if a product could pass 64 bits. Of rows with the same id the one with the
    smallest label, then vector, counts. Only vectors of equal length are compared.
    """
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda v: F.floor(v * F.lit(float(scale))))
    # False for components that are null, NaN or infinite, too.
    small = F.aggregate(F.col("embedding").cast("array<double>"), F.lit(0.0), lambda total, v: total + v * v) < 2.0**56 / scale**2
    usable = table.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & small)
    chosen = usable.groupBy("vec_id").agg(F.min(F.struct("label", whole.alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor"))).alias("row"))
    points = stored(chosen.select("vec_id", "row.*", F.size("row.vector").alias("length")), "points")
    count = points.agg(F.count("*"), F.count_if("anchor")).first()
    blocks, teams = (max(1, -(-n // size)) for n, size in zip(count, (BLOCK_ROWS, TEAM_ROWS)))

    limit = F.lit(int(_LOWEST) + 1)
    anchors = points.where("anchor").withColumns({"low": F.array(limit), "high": F.array(-limit)})
    relatives = stored(_best(anchors, points, blocks, teams, positives, True).select("anchor_id", "rank", F.col("id").alias("positive_id"), "score"), "positives")
    ranges = relatives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("all"))
    # Whole numbers divide towards zero.
    limits = {"low": F.expr(f"transform(all, p -> (p.score * {low} + if(p.score > 0, 99, 0)) div 100)"),
              "high": F.expr(f"transform(all, p -> (p.score * {high} - if(p.score < 0, 99, 0)) div 100)")}
    strangers = _best(points.where("anchor").join(ranges, "vec_id").withColumns(limits).drop("all"), points, blocks, teams, negatives, False)
    return (
        strangers.join(relatives.select("anchor_id", (F.col("rank") - 1).alias("range"), "positive_id", F.col("score").alias("positive_score")), ["anchor_id", "range"])
        .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    )
