"""Hard negatives of small invented vectors, compared with all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starhouse.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, anchor string"


def expected(rows, positives, most, low, high):
    points = {}
    for i, vector, label, _ in rows:
        if i is None or label is None or not vector or any(v is None or not np.isfinite(v) for v in vector):
            continue
        point = (label, [int(np.floor(float(np.float32(v)) * 256)) for v in vector])
        points[i] = min(point, points.get(i, point))
    out = []
    for a, (label, vector) in points.items():
        if a % 5:
            continue
        score = {i: sum(x * y for x, y in zip(vector, other)) for i, (_, other) in points.items() if len(other) == len(vector)}
        ranked = sorted((i for i in score if i != a), key=lambda i: (-score[i], i))
        for p in [i for i in ranked if points[i][0] == label][:positives]:
            near = [i for i in ranked if points[i][0] != label and low * score[p] <= 100 * score[i] <= high * score[p]]
            out += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(near[:most], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    vectors = np.vstack([rng.normal(size=(150, 6)) * 0.3 + rng.normal(size=6), rng.normal(size=(150, 6)) * 9, np.ones((60, 6))])
    rows = [(i, v.astype(np.float32).tolist(), i % 3, "x") for i, v in enumerate(vectors)]
    # Repeated rows, a repeated id, other lengths, zeros, large numbers, and rows that take no part.
    odd = [rows[5], rows[5], (10, [1.0] * 6, 7, None), (400, [0.0] * 6, 0, None), (401, [1.0, 2.0], 0, None), (405, [1.5, 2.0], 0, None), (406, [1.0, 2.0], 1, None),
           (410, [30000.0] * 6, 1, None), (411, [29000.0] * 6, 2, None), (415, None, 1, None), (420, [], 1, None), (425, [1.0, None], 0, None),
           (430, [float("nan")] * 6, 0, None), (435, [float("inf")] * 6, 0, None), (440, [1.0] * 6, None, None), (None, [1.0] * 6, 1, None)]
    return rows + odd


@pytest.mark.parametrize("small", [False, True])
def test_hard_negatives_equal_all_pairs(spark, rows, small, monkeypatch):
    if small:
        for name, size in (("BLOCK_ROWS", 100), ("TEAM_ROWS", 30), ("_GROUP", 4), ("_STEP", 16)):
            monkeypatch.setattr(negatives, name, size)
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = negatives.hard_negatives(table, F.col("vec_id") % 5 == 0, positives=5, negatives=3, low=50, high=95)
    assert sorted(map(tuple, found.collect())) == expected(rows, 5, 3, 50, 95)


def test_walks_end_early_when_the_bound_allows():
    # One close item among many far ones that point away: a walk that went on would meet the false item at the end.
    anchors, far = np.array([[100, 0]]), np.tile([[-100, 1]], (5000, 1))
    items = np.vstack([[[90, 0]], far])
    scores, found = negatives.walk(anchors, items, np.arange(len(items)), np.array([[1]]), np.array([[10**6]]), 2)
    assert scores[0, 0].tolist() == [9000, negatives._LOWEST] and found[0, 0, 0] == 0


def test_no_vectors_have_no_negatives(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
