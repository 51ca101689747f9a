"""Near-duplicate documents by SimHash fingerprints, found with covering bit masks."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.llm.shared import components, free_name, row_hash, stored

BITS = 64
_SEED = 42
# Shingle hashes whose bits are counted at once, so that a very long text needs no more memory than a short one.
_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned 64-bit SimHash of a text: a bit is 1 if over half of the shingle hashes have it.

    A-Z is lower-cased, words are split at ASCII white space, and a shingle is
    `shingle_words` words joined by spaces, repeats included. A text with fewer
    words is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    flat = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(0, len(words) - shingle_words)
    spans = zip(starts[: last + 1].tolist(), ends[min(shingle_words, len(words)) - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(flat[a:b], _SEED) for a, b in spans], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), _AT_ONCE):
        part = hashes[at : at + _AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def covering_masks(radius: int) -> list[int]:
    """Masks of a covering code: any two fingerprints within `radius` bits agree under at least one mask.

    Every bit position gets a non-zero vector of `radius` + 1 bits, and every
    non-zero vector v gives a mask of the positions whose product with v is
    odd. The vectors of at most `radius` positions cannot span the space, so
    some v is orthogonal to all of them, and its mask hides all the differences.
    """
    n = (1 << (radius + 1)) - 1
    return [
        sum(1 << i for i in range(BITS) if bin((i % n + 1) & v).count("1") % 2) for v in range(1, n + 1)
    ]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def fingerprint_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints `fp` exactly as all pairs within `radius` bits would.

    A fingerprint is a candidate if it shares a masked value with another one.
    Candidates are verified without listing the pairs of a bucket: two
    fingerprints differ by at most `radius` bits exactly if some value lies
    within half of `radius` of both. Every candidate therefore emits those
    values, and all that meet in one are linked to the smallest of them. The
    work is linear in the candidates however large a group of copies is.
    """
    if radius < 0 or radius % 2:
        raise ValueError("radius must be an even number of bits")
    masks = [F.struct(F.lit(i).alias("t"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("key"))
             for i, m in enumerate(covering_masks(radius))]
    keyed = prints.select("fp", F.explode(F.array(*masks)).alias("k")).select("fp", "k.t", "k.key")
    shared = keyed.groupBy("t", "key").agg(F.min("fp").alias("lo"), F.max("fp").alias("hi")).where("lo < hi")
    candidates = keyed.join(shared.select("t", "key"), ["t", "key"]).select("fp").distinct()
    flips = [0] + [reduce(lambda x, i: x | 1 << i, c, 0)
                   for n in range(1, radius // 2 + 1) for c in combinations(range(BITS), n)]
    near = F.explode(F.array(*[F.lit(_signed(m)) for m in flips])).alias("flip")
    met = (
        candidates.select("fp", near).select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("at"))
        .groupBy("at").agg(F.collect_list("fp").alias("fps"))  # as many as there are flips, at most
        .where(F.size("fps") > 1)
    )
    return met.select(F.array_min("fps").alias("a"), F.explode("fps").alias("b")).where("a <> b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """One row per row of `docs`: doc_id, fingerprint (16 hex digits), component_id, kept, text_hash.

    Documents whose fingerprints differ by `radius` bits or fewer are linked,
    and component_id is the smallest doc_id reachable over links, null if none
    of the group has an id. `kept` marks the document that stays of each group,
    the one with the smallest doc_id (then the smallest text_hash). Null and
    blank texts have fingerprint zero and are linked like any others. Repeated
    rows are all returned and marked alike. Other columns are not read.
    """
    width = shingle_words

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([_signed(fingerprint(t, width)) for t in texts], dtype="int64")

    hashed = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), simhash("text").alias("fp")), "simhash")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    prints = hashed.groupBy("fp").agg(F.min(order).alias("first"))
    groups = components(fingerprint_links(prints.select("fp"), radius), "simhash-groups")
    named = prints.join(groups, prints.fp == groups.node, "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("root"))
    roots = named.groupBy("root").agg(F.min("first").alias("stays"))
    by_print = named.join(roots, "root").select("fp", "stays")
    return hashed.join(by_print, "fp").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("stays.doc_id").alias("component_id"),
        (order == F.col("stays")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """The rows of `docs` that stay when one document of each group of near-duplicates stays, all columns unchanged.

    Of repeated rows one stays.
    """
    stays = (
        near_duplicates(docs, shingle_words, radius).where("kept")
        .select("doc_id", "text_hash").distinct()
    )
    row, rank, doc, hashed = (free_name(docs, name) for name in ("row", "rank", "doc", "hash"))
    text_hash = F.xxhash64(docs["text"])
    rows = docs.withColumn(row, F.struct(docs["doc_id"].alias("id"), text_hash.alias("hash"), row_hash(docs).alias("all")))
    once = Window.partitionBy(F.col(f"{row}.id"), F.col(f"{row}.hash")).orderBy(F.col(f"{row}.all"))
    return (
        rows.join(stays.toDF(doc, hashed), F.col(f"{row}.id").eqNullSafe(F.col(doc)) & (F.col(f"{row}.hash") == F.col(hashed)), "left_semi")
        .withColumn(rank, F.row_number().over(once)).where(F.col(rank) == 1)
        .select(*[docs[f"`{c}`"] for c in docs.columns])
    )
