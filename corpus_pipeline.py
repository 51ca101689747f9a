"""Prepares a text corpus for training in five stages, from raw documents to token ids.

Toxic documents go, repeated lines go, one document of each group of
near-duplicates stays, the rest is mixed so that every stretch has all sources in proportion to their size,
and the mixed texts are encoded. Every stage works on all that the one before
it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm import lines, mixing, pieces, simhash, toxicity
from starhouse.llm.jobs import piece_model_path
from starhouse.llm.shared import free_name, in_written_order, read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones doesn't take for toxic."""
    model = toxicity.fit(docs, read_table(spark, folder, "labels"))
    score = free_name(docs, "toxicity")
    return toxicity.with_score(docs, model, score).where(F.col(score) < 0.5).drop(score)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without the lines that repeat an earlier one; n_chars follows the text."""
    kept = lines.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).drop("n_dropped")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in mixed order: files and the rows in them follow one another as they should be read."""
    return mixing.mix_sources(docs, size_power=1).drop("mix_block", "mix_row")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The stored documents with the SentencePiece ids of their texts, and the `position` at which each should be read."""
    return pieces.with_pieces(in_written_order(docs), piece_model_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the `documents` table in `folder`; each stage's result is a table in the shared scratch folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
