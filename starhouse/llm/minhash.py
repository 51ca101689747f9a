"""One-permutation MinHash fingerprints of whole texts, and how alike two of them are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.llm.shared import stored
from starhouse.operators.keys import surrogate_key

BINS = 256
#: Low-order bits kept of each bin's value.
LOW_BITS = 4
_PROBES = 8
_BIN_SHIFT = 56
_REST = (1 << _BIN_SHIFT) - 1
_PER_LONG = 64 // LOW_BITS


def with_fingerprint(df: DataFrame, text: str, name: str, shingle_words: int = 5) -> DataFrame:
    """`df` with the packed fingerprint of column `text` (array of longs) in column `name`.

    Every shingle of `shingle_words` words is hashed once. The top bits of the
    hash choose its bin and the smallest hash of a bin stays. An empty bin
    takes the value of the first filled one in a random order of its own
    (optimal densification), so that two texts with the same gaps borrow from
    the same bins. Of every value, hashed with its bin, the low bits are kept.
    A text with fewer words is one shingle; null counts as empty.
    """
    words, hashes, least = f"_{name}_words", f"_{name}_hashes", f"_{name}_least"
    # The largest hash of every bin joins the shingles: a bin whose smallest value it is has no shingle.
    ends = F.array(*[F.lit(((b - BINS // 2) << _BIN_SHIFT) | _REST) for b in range(BINS)])
    df = df.withColumn(words, F.transform(
        F.split(F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(" \t\r\n")), r"\s+"), lambda w: F.xxhash64(w)))
    shingle = ", ".join(f"get({words}, i + {n})" for n in range(shingle_words))
    df = df.withColumn(hashes, F.sort_array(F.concat(F.expr(
        f"transform(sequence(0, greatest(size({words}) - {shingle_words}, 0)), i -> xxhash64({shingle}))"), ends)))
    df = df.withColumn(least, F.expr(f"""
        transform(
          filter({hashes}, (h, i) -> i = 0 or shiftright(h, {_BIN_SHIFT}) <> shiftright({hashes}[i - 1], {_BIN_SHIFT})),
          h -> if((h & {_REST}L) = {_REST}L, null, h))"""))
    probes = ", ".join(f"{least}[int(pmod(xxhash64(b, {t}), {BINS}))]" for t in range(_PROBES))
    value = f"""coalesce({least}[b], {probes},
        array_min(transform(filter({least}, v -> v is not null), v -> struct(xxhash64(b, shiftright(v, {_BIN_SHIFT})), v))).v)"""
    value = value.replace("v)))", "v as v)))")
    return df.withColumn(name, F.expr(f"""
        transform(sequence(0, {BINS // _PER_LONG - 1}), w -> aggregate(
          sequence(w * {_PER_LONG}, w * {_PER_LONG} + {_PER_LONG - 1}), 0L,
          (packed, b) -> shiftleft(packed, {LOW_BITS}) | (xxhash64({value}, b) & {(1 << LOW_BITS) - 1}L)))""")).drop(words, hashes, least)


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of shingles that two packed fingerprints have in common, from 0 to 1.

    Low bits also agree by chance, once in 2^LOW_BITS bins; the estimate is corrected for that.
    """
    ones = F.lit(int("1".rjust(LOW_BITS, "0") * _PER_LONG, 2))

    def differing(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        spread = bits
        for n in range(1, LOW_BITS):
            spread = spread.bitwiseOR(F.shiftrightunsigned(bits, n))
        return F.bit_count(spread.bitwiseAND(ones))

    same = 1 - F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda s, x: s + x) / BINS
    chance = 1 / (1 << LOW_BITS)
    return F.greatest(F.lit(0.0), (same - chance) / (1 - chance))


def as_text(packed: Column) -> Column:
    """A packed fingerprint as hexadecimal digits."""
    return F.lower(F.array_join(F.transform(packed, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def edited_likeness(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """How the fingerprint of every document withstands an edit: one row per row of `docs`.

    The edited text has its last quarter (rounded down) replaced by as many
    characters from the start of the next document, or all of it if that is
    shorter. Documents follow one another by doc_id, ids that are null last, equal ids by a hash
    of the text; after the last comes the first. Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next:
    the likeness of the fingerprint to the edited text's and to the next
    document's. A null text counts as empty. Rows that repeat id and text are
    one document in that order and are returned alike.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    printed = stored(with_fingerprint(texts, "text", "print", shingle_words).select(
        "doc_id", "text_hash", F.length("text").cast("long").alias("n"), "print"), "fingerprints").dropDuplicates(["doc_id", "text_hash"])
    ranked = stored(surrogate_key(printed, [F.col("doc_id").asc_nulls_last(), F.col("text_hash")], "rank"), "document-order")
    last = ranked.agg(F.max("rank")).first()[0] or 0
    # Each document with the fingerprint of the next one, and how much of the next one's text it needs.
    pairs = ranked.select(
        F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), F.col("n").alias("n_chars"), "print",
        F.when(F.col("rank") == last, 1).otherwise(F.col("rank") + 1).alias("rank"),
    ).join(ranked.select("rank", F.col("doc_id").alias("next_id"), F.col("text_hash").alias("next_hash"), F.col("print").alias("next_print")), "rank")
    heads = (
        texts.join(pairs, F.col("doc_id").eqNullSafe(F.col("next_id")) & (F.col("text_hash") == F.col("next_hash")))
        .select("id", "hash", "n_chars", "print", "next_print", F.expr("substring(text, 1, int(n_chars div 4))").alias("head"))
        .dropDuplicates(["id", "hash"])
    )
    edited = texts.join(heads, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))).select(
        "doc_id", "n_chars", "print", "next_print",
        F.expr("concat(substring(text, 1, int(n_chars - n_chars div 4)), head)").alias("edited"))
    return with_fingerprint(edited, "edited", "edited_print", shingle_words).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("print")).alias("fingerprint"), as_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )
