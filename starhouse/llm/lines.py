"""Removes lines that repeat, exactly or up to one word, from whole texts; only the earliest stays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.llm.shared import broadcast_below, free_name, stored

#: Shorter lines must match exactly: one word in ten is the most that may differ.
NEAR_WORDS = 10


def _at(no: str) -> Column:
    """Where a line stands; earlier lines compare as smaller."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", F.col(no).alias("line"))


def _halves(words: Column, count: Column) -> Column:
    """Hashes of the first and the last half of the words.

    Two lines of n words, or of n and n + 1, that are one word apart agree on
    the first n/2 or on the last n/2 words. A line does not know on which side
    of a pair it will be, so it has the halves of both lengths.
    """
    lengths = [F.floor(count / 2).cast("int"), F.floor((count - 1) / 2).cast("int")]
    return F.array_distinct(F.array(
        *[F.xxhash64(F.lit(1), n, F.slice(words, F.lit(1), n)) for n in lengths],
        *[F.xxhash64(F.lit(2), n, F.slice(words, count - n + 1, n)) for n in lengths],
    ))


def _without(words: Column, pos: Column) -> Column:
    """The words but the one at `pos`, counted from 1; all of them if it is 0."""
    return F.when(pos == 0, words).otherwise(
        F.concat(F.slice(words, F.lit(1), F.greatest(pos - 1, F.lit(0))), F.slice(words, pos + 1, F.size(words))))


def _near_lines(lines: DataFrame) -> DataFrame:
    """The places of those of the distinct `lines` (at, words) that have an earlier line one word away.

    Every line emits its deletion neighbourhood: a key for each word left out,
    and one for the whole line. Equal keys with the word left out at the same
    position mean that one word was replaced, and the key of a whole line equal
    to that of a shortened one means that a word was added. A group of equal
    keys is only asked for its earliest line, never for its pairs. The edit is
    then verified on the words themselves.
    """
    spot = F.struct("at.no_id", "at.doc_id", "at.text_hash", "at.line")
    words = lines.select("at", F.posexplode("words").alias("pos", "word")).withColumn("pos", F.col("pos") + 1)
    # A word hashed with its place; the words behind the one left out move up. XOR sums make all keys in linear time.
    words = words.select("at", "pos", F.xxhash64("word", "pos").alias("here"), F.xxhash64("word", F.col("pos") - 1).alias("up"))
    upto = Window.partitionBy("at").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("at")
    keys = words.select(
        "at", "pos",
        F.bit_xor("here").over(upto).bitwiseXOR(F.col("here"))
        .bitwiseXOR(F.bit_xor("up").over(whole)).bitwiseXOR(F.bit_xor("up").over(upto)).alias("key"),
    )
    full = words.groupBy("at").agg(F.bit_xor("here").alias("key")).withColumn("pos", F.lit(0))
    keys = stored(keys.unionByName(full.select("at", "pos", "key")), "line-keys")
    first = F.min(F.struct("at", "pos")).alias("first")
    replaced = keys.where("pos > 0").join(
        keys.where("pos > 0").groupBy("key", "pos").agg(first, F.count("*").alias("n")).where("n > 1").drop("n"), ["key", "pos"])
    shortened, entire = keys.where("pos > 0"), keys.where("pos = 0")
    added = shortened.join(entire.groupBy("key").agg(first), "key")
    dropped_word = entire.join(shortened.groupBy("key").agg(first), "key")
    pairs = (
        replaced.select("at", "pos", "first")
        .unionByName(added.select("at", "pos", "first")).unionByName(dropped_word.select("at", "pos", "first"))
        .where(F.col("first.at") < F.col("at"))
        .groupBy("at").agg(F.min(F.struct("first", "pos")).alias("m"))
        .select("at", "m.pos", F.col("m.first.at").alias("other"), F.col("m.first.pos").alias("other_pos"))
    )
    mine, theirs = lines.select("at", "words"), lines.select(F.col("at").alias("other"), F.col("words").alias("other_words"))
    return (
        pairs.join(mine, "at").join(theirs, "other")
        .where(_without(F.col("words"), F.col("pos")) == _without(F.col("other_words"), F.col("other_pos")))
        .select(spot.alias("at"))
    )


def drop_repeated_lines(docs: DataFrame, near_words: int = NEAR_WORDS) -> DataFrame:
    """`docs` with every line removed from `text` that repeats an earlier line, and n_dropped, the number removed.

    A line repeats another if they are equal or, from `near_words` words on, if
    one word was replaced, added or left out. Earlier means a smaller doc_id
    (documents without one come last), then a smaller hash of the text, then a
    smaller line number; this also holds within one document. Blank lines stay.
    Words are what single spaces separate. A text that loses all its lines
    becomes empty; null texts stay null. Rows that repeat id and text count as
    one document and stay alike. Other columns pass through; one named
    n_dropped is replaced.
    """
    text_hash = F.xxhash64("text")
    lines = docs.select("doc_id", text_hash.alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("line", "value")).where(
        F.trim("value") != "")
    split = F.split("value", " ")
    lines = lines.select(_at("line").alias("at"), "value", split.alias("words"), F.size(split).alias("n"))
    # Two independent hashes name a line's wording.
    hashes = [F.xxhash64("value").alias("h"), F.xxhash64(F.lit(7), F.col("value")).alias("g")]
    seen = stored(lines.select("at", *hashes, F.when(F.col("n") >= near_words, _halves(F.col("words"), F.col("n"))).alias("halves")), "lines")
    wordings = stored(seen.groupBy("h", "g").agg(F.min("at").alias("first"), F.any_value("halves").alias("halves"),
                                                 F.count("*").alias("n")), "wordings")

    halves = wordings.where("halves is not null").select("first", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("first").alias("a"), F.max("first").alias("b")).where("a <> b").select("half")
    candidates = stored(
        halves.join(shared, "half").select("first.*").distinct()
        .groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("wanted")), "line-candidates")
    found = docs.select("doc_id", "text", text_hash.alias("text_hash")).join(
        broadcast_below(candidates.withColumnRenamed("doc_id", "id")),
        F.col("doc_id").eqNullSafe(F.col("id")) & (text_hash == candidates["text_hash"])).drop(candidates["text_hash"])
    near = stored(
        _near_lines(stored(
            found.select("doc_id", "text_hash", "wanted", F.posexplode(F.split("text", "\n")).alias("line", "value"))
            .where(F.array_contains("wanted", F.col("line"))).select(_at("line").alias("at"), F.split("value", " ").alias("words"))
            .dropDuplicates(["at"]), "line-texts")), "near-lines")

    verdict = wordings.join(near.select(F.col("at").alias("first"), F.lit(True).alias("near")), "first", "left").where(
        "near or n > 1").select("h", "g", "first", "near")
    dropped = stored(
        seen.select("at", "h", "g").join(verdict, ["h", "g"]).where(F.col("near").isNotNull() | (F.col("at") != F.col("first")))
        .groupBy("at.doc_id", "at.text_hash").agg(F.collect_set("at.line").alias("lines")), "dropped-lines")
    doc, hashed, gone = (free_name(docs, name) for name in ("doc", "hash", "gone"))
    kept = F.array_join(F.filter(F.split(docs["text"], "\n"), lambda x, i: ~F.array_contains(gone, i)), "\n")
    joined = docs.join(broadcast_below(dropped.toDF(doc, hashed, gone)), docs["doc_id"].eqNullSafe(F.col(doc)) & (F.xxhash64(docs["text"]) == F.col(hashed)), "left")
    return joined.select(
        *[F.when(F.col(gone).isNull(), docs["text"]).otherwise(kept).alias(c) if c == "text" else docs[f"`{c}`"]
          for c in docs.columns if c != "n_dropped"],
        F.coalesce(F.size(gone), F.lit(0)).alias("n_dropped"),
    )
