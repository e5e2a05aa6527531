"""Corpus jobs: vocabulary and sentences.

The corpus is the text that messages are drawn from. Its vocabulary (maximal
runs of Unicode letters) feeds the admin's word picks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mutegate.functions.casefold import fold
from mutegate.functions.text import dot_pieces, letter_runs
from mutegate.operators.words import ever_banned_words
from mutegate.sources import tables


def doc_words(corpus: DataFrame) -> DataFrame:
    """``doc_id, word``: each distinct word of each document once."""
    return corpus.where(F.col("text").isNotNull()).select(
        "doc_id", F.explode(F.array_distinct(letter_runs("text"))).alias("word")
    )


def vocabulary(corpus: DataFrame) -> DataFrame:
    """Distinct words (case kept) with the number of documents holding them."""
    return doc_words(corpus).groupBy("word").agg(F.count(F.lit(1)).alias("docs"))


def corpus_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct words of the corpus with the number of documents holding each."""
    return vocabulary(tables.read_table(spark, tables_dir, "corpus"))


def sentences(corpus: DataFrame) -> DataFrame:
    """``doc_id, pos, sentence``: texts cut at every '.', untrimmed."""
    return corpus.where(F.col("text").isNotNull()).select(
        "doc_id", F.posexplode(dot_pieces("text")).alias("pos", "sentence")
    ).select("doc_id", F.col("pos").cast("int"), "sentence")


def split_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus texts cut at every full stop, the way message bodies were drawn."""
    return sentences(tables.read_table(spark, tables_dir, "corpus"))


def allowed_vocabulary(vocab: DataFrame, word_updates: DataFrame) -> DataFrame:
    """Vocabulary minus every word ever banned, ignoring case (anti-join on
    the fold; with nothing banned, everything stays)."""
    banned = ever_banned_words(word_updates).select(fold("word").alias("banned_fold")).distinct()
    return vocab.join(banned, fold(vocab["word"]) == F.col("banned_fold"), "left_anti")


def unbanned_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus words that moderation lets through (never banned, ignoring case)."""
    vocab = vocabulary(tables.read_table(spark, tables_dir, "corpus"))
    return allowed_vocabulary(vocab, tables.word_updates(spark, tables_dir))


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated vocabulary size from a HyperLogLog++ sketch (0.4% relative
    standard deviation), without materialising the vocabulary."""
    corpus = tables.read_table(spark, tables_dir, "corpus").where(F.col("text").isNotNull())
    words = corpus.select(F.explode(letter_runs("text")).alias("word"))
    return words.agg(F.approx_count_distinct("word", rsd=0.004).cast("double").alias("words"))
