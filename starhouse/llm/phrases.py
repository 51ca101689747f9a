"""Finds phrases whose words occur together far more often than their parts would by chance.

The frequent phrases of all lengths are kept as one stream of counts and read
twice, sorted by their first and by their last words. Since every part of a
frequent phrase is frequent too, the parts of a phrase are the latest shorter
phrases passed on the way, and a phrase that always continues the same way is
followed by its continuation. All counts that a score needs are so merged in
step with the sorted stream, without a lookup table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.llm.shared import broadcast_below, stored

# What a byte does: 0 belongs to a word, 1 separates words, 2 ends a piece.
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[[0x20, 0x09]] = 1
_KIND[[*b".,;:!?\n\v\f\r"]] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PIECE_END = re.compile("[.,;:!?\n\v\f\r]")
# Documents and characters of text counted at once in a task, and phrases copied at once, which bounds the memory for texts of any length.
_ROWS_AT_ONCE, _CHARS_AT_ONCE, _COPIED = 512, 1 << 20, 1 << 15
#: The filter of frequent pairs has two to this power bits, whatever the size of the corpus.
FILTER_BITS = 26
_POWERS = np.cumprod(np.full(256, 0x9E3779B97F4A7C15, dtype=np.uint64))
#: Parts into which the phrases that share their first or last word are dealt.
SPREAD = 16


@dataclass
class Words:
    """The words of a text, lower-cased, with single spaces between them in `data`: where each starts and ends, and its piece."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    piece: np.ndarray

    @classmethod
    def of(cls, text: str) -> Words:
        data = np.frombuffer(text.encode("utf-8", "replace") + b"\n", dtype=np.uint8)
        kind = _KIND[data]
        edge = np.diff(np.concatenate(([0], (kind == 0).view(np.int8))))
        starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        piece = np.searchsorted(np.flatnonzero(kind == 2), starts)
        keep = kind == 0
        keep[ends] = True
        data = np.where(kind, np.uint8(32), _LOWER[data])[keep]
        ends = np.cumsum(ends - starts + 1) - 1
        return cls(data, np.concatenate(([0], ends[:-1] + 1)) if len(ends) else starts, ends, piece)

    def pairs(self) -> np.ndarray:
        """The bit of the pair filter that stands for each word and the one behind it."""
        if not len(self.starts):
            return np.zeros(0, dtype=np.uint64)
        place = np.arange(len(self.data)) - np.repeat(self.starts, self.ends - self.starts + 1)
        words = np.add.reduceat(self.data * _POWERS[place % len(_POWERS)], self.starts)
        return ((words[:-1] * _POWERS[1] ^ words[1:]) * _POWERS[2]) >> np.uint64(64 - FILTER_BITS)

    def cut(self, pair_filter: np.ndarray) -> None:
        """End pieces between two words that the filter doesn't know as a pair."""
        pair = self.pairs()
        known = pair_filter[pair >> np.uint64(3)] >> (pair & np.uint64(7)).astype(np.uint8) & 1
        self.piece = np.cumsum(np.concatenate(([0], (np.diff(self.piece) > 0) | (known == 0))))[: len(self.piece)]

    def phrases(self, size: int) -> pa.StructArray:
        """All phrases of `size` words that lie within a piece, with their numbers."""
        first = np.flatnonzero(self.piece[: max(0, len(self.piece) - size + 1)] == self.piece[size - 1 :])
        starts, lengths = self.starts[first], self.ends[first + size - 1] - self.starts[first]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        text = np.empty(ends[-1], dtype=np.uint8)
        for at in range(0, len(starts), _COPIED):
            some = slice(at, at + _COPIED)
            first, last = ends[at], ends[min(at + _COPIED, len(starts))]
            text[first:last] = self.data[np.repeat(starts[some] - ends[:-1][some], lengths[some]) + np.arange(first, last)]
        return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(text)]).value_counts()


def _slices(texts: list[str]) -> Iterator[str]:
    """The texts joined, or cut where a piece ends, to about the same length."""
    held, length = [], 0
    for text in texts:
        while len(text) > _CHARS_AT_ONCE and (end := _PIECE_END.search(text, _CHARS_AT_ONCE)):
            yield text[: end.end()]
            text = text[end.end() :]
        held.append(text)
        length += len(text) + 1
        if length >= _CHARS_AT_ONCE:
            yield "\n".join(held)
            held, length = [], 0
    yield "\n".join(held)


def _count(docs: DataFrame, sizes: range, least: int, pair_filter: np.ndarray | None = None) -> DataFrame:
    """The phrases of these sizes that occur `least` times in their language: lang, words, n. Size 0 counts all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Few rows at a time, so that copies of them take little memory.
        for batch in (whole.slice(at, _ROWS_AT_ONCE) for whole in batches for at in range(0, len(whole), _ROWS_AT_ONCE)):
            langs, texts = batch.column(0).dictionary_encode(), batch.column(1)
            for i, lang in enumerate(langs.dictionary):
                for text in _slices(texts.filter(pc.equal(langs.indices, i)).drop_null().to_pylist()):
                    words = Words.of(text)
                    if pair_filter is not None:
                        words.cut(pair_filter)
                    if 0 in sizes:
                        yield pa.record_batch([pa.repeat(lang, 1), pa.array([""]), pa.array([len(words.starts)])], ["lang", "text", "n"])
                    for size in filter(None, sizes):
                        phrase, n = words.phrases(size).flatten()
                        yield pa.record_batch([pa.repeat(lang, len(n)), phrase.cast(pa.string()), n], ["lang", "text", "n"])

    counted = docs.mapInArrow(count, "lang string, text string, n long").groupBy("lang", "text").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= least).select(
        "lang", F.filter(F.split("text", " "), lambda word: word != "").alias("words"), "n")


def _pair_filter(phrases: DataFrame) -> np.ndarray:
    """A bit set for each pair of words among `phrases`. Its size is fixed, and no pair is missing."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words.of("\n".join(batch.column(0).to_pylist()))
            yield pa.record_batch([pa.array(words.pairs()[np.diff(words.piece) == 0].astype(np.int64) + 1)], ["bit"])

    found = phrases.where("size(words) = 2").select(F.array_join("words", " ").alias("text")).mapInArrow(bits, "bit long")
    packed = np.zeros((1 << FILTER_BITS) // 8, dtype=np.uint8)
    for row in found.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect():
        at = (row["bucket"] - 1) * 4096
        packed[at : at + 4096] = np.frombuffer(row["bits"], dtype=np.uint8)
    return packed


def frequent_phrases(docs: DataFrame, longest: int = 5, least: int = 100) -> DataFrame:
    """Every phrase of up to `longest` words that occurs `least` times in its language: lang, words, n.

    A row without words counts all words of the language. Words and pairs are counted first. A longer phrase is only frequent if all
    its pairs are, so for those the texts are also cut between any other words.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    short = stored(_count(texts, range(min(2, longest) + 1), least), "word-pairs")
    if longest < 3:
        return short
    return short.unionByName(_count(texts, range(3, longest + 1), least, _pair_filter(short)))


def _merged(stream: DataFrame, words: Column, longest: int, parts: str, only: str) -> DataFrame:
    """`stream` in the order of `words`, with the counts of the shorter phrases that it starts with, and whether it goes on in one way only.

    A very common word's phrases are dealt by their second word; the word itself, which all of them need, is copied to each part.
    """
    every = F.sequence(F.lit(0), F.lit(SPREAD - 1))
    dealt = stream.withColumn("_order", words).withColumn(
        "_part", F.explode(F.when(F.size("_order") == 1, every).otherwise(F.array(F.pmod(F.xxhash64(F.get("_order", F.lit(1))), F.lit(SPREAD)).cast("int")))))
    group = Window.partitionBy("lang", F.col("_order")[0], "_part").orderBy("_order")
    passed = group.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size = F.size("_order")
    found = dealt.select(
        *stream.columns, "_part",
        F.array(*[F.last(F.when(size == k, F.col("n")), ignorenulls=True).over(passed) for k in range(1, longest)]).alias(parts),
        F.coalesce((F.lead(size).over(group) == size + 1) & (F.lead("n").over(group) >= F.col("n")), F.lit(False)).alias(only))
    return found.where((F.size("words") > 1) | (F.col("_part") == 0)).drop("_part")


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, most: int = 2000) -> DataFrame:
    """The `most` strongest phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A-Z are lower-cased. Texts are split into pieces at line breaks and at
    . , ; : ! and ?, and those into words at spaces and tabs. Candidates are phrases of 2 to
    `longest` words that occur `least` times or more: `a` times, among `n` words
    of the language. Cut in two, its parts occur l and r times, and the phrase
    scores 1000 * a * n / (l * r), rounded down, at the cut where that is least
    (at the first of several). A phrase that always occurs within the same
    longer candidate is left out. Equal scores are ranked by `a`, then by the phrase.

    Rows without a language form the language `und`. Null and empty texts have
    no words. Repeated rows count as often as they occur. Only the columns lang
    and text are read.
    """
    counted = stored(frequent_phrases(docs, longest, least), "phrases")
    first = _merged(counted.where("size(words) > 0"), F.col("words"), longest, "heads", "before_one")
    both = _merged(first, F.reverse("words"), longest, "tails", "after_one").where("size(words) > 1 and not before_one and not after_one")
    totals = counted.where("size(words) = 0").select("lang", F.col("n").alias("total"))
    cuts = F.transform(F.sequence(F.lit(1), F.size("words") - 1), lambda k: F.struct(
        k.alias("k"), F.get("heads", k - 1).alias("l"), F.get("tails", F.size("words") - k - 1).alias("r")))
    scored = (
        both.join(broadcast_below(totals), "lang")
        .select("lang", F.col("total").alias("n"), F.col("n").alias("a"), F.array_join("words", " ").alias("phrase"), F.explode(cuts).alias("cut")).select("*", "cut.*")
        .withColumn("score", F.expr("cast(a as decimal(18,0)) * 1000 * cast(n as decimal(16,0)) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))"))
        .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("best"))
        .select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
