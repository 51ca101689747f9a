"""Ready-made jobs: each applies one corpus operator with production settings to its whole table.

Every job takes a session and the folder that holds the tables as `<name>.parquet`.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm import language, language_model, lines, minhash, mixing, phrases, pieces, privacy, simhash, toxicity, vectors, warc
from starhouse.llm.shared import held_out, read_table
from starhouse.sources.snapshots import new_folder

PIECE_MODEL = "piece_bpe_32k.model"


def piece_model_path(folder: str | None = None) -> str:
    """The SentencePiece model in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, interleaved so that every stretch has each source in proportion to its size."""
    return mixing.mix_sources(read_table(spark, folder, "documents"), size_power=1)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that repeat an earlier one, exactly or up to one word."""
    return lines.drop_repeated_lines(read_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document: three-word shingles, up to two bits apart."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, radius=2)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them restores the text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pieces.with_pieces(docs, piece_model_path()).drop("text")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a classifier trained on labelled ones; a fifth of the ids is held out for testing."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.fit(docs, read_table(spark, folder, "labels"), folds=5)
    return toxicity.with_score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document by classifiers trained on tagged ones; a quarter of the ids is held out for testing."""
    docs = read_table(spark, folder, "documents")
    model = language.fit(docs, folds=4, fold=2)
    return language.with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(4, 2).alias("held_out"), "language.*")


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with surrogates for personal data and secrets.

    The session's `spark.starhouse.surrogateKey` makes the surrogates of several runs agree; without it every run draws its own key.
    """
    key = spark.conf.get("spark.starhouse.surrogateKey", None) or secrets.token_hex(32)
    return privacy.replace_personal_data(read_table(spark, folder, "documents"), key)


def edited_document_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """MinHash fingerprint of every document, its likeness to the document with its last quarter replaced, and to the next one."""
    return minhash.edited_likeness(read_table(spark, folder, "documents"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Masked log-likelihood of every document under a character network trained on all of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return language_model.with_likelihood(docs, language_model.fit(docs)).select("doc_id", "likelihood.*")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of the embeddings that have the same label and a cosine of at least 0.93."""
    return vectors.near_duplicate_vectors(read_table(spark, folder, "embeddings"), least=0.93)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages, written as WARC archives into a new shared folder and read back from them."""
    archives = new_folder(spark, "warc")
    warc.write_archives(read_table(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives).drop("url")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two to five words in each language of the documents."""
    return phrases.collocations(read_table(spark, folder, "documents"), longest=5, least=100, most=2000)
