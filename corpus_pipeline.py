"""Prepare a document corpus for training: filter, remove near copies and pack.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. All but the last
return the columns of the documents they were given, so stages can be left out or run alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grouse.llm import language, packing, quality, simhash
from grouse.llm.common import stored
from grouse.session import read_table


def in_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters and those in none of the languages that the documents are labelled with.

    A fifth of the texts is not learnt from and shows how sure the model is of texts in these languages.
    Null and empty texts go, too. If no text is labelled, no language is known to be wrong, and all documents stay.
    """
    held_out = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(5)) == 0
    model = language.learn(docs.where(~held_out))
    if model is None:
        return docs
    least = F.array(*map(F.lit, language.least_scores(docs.where(held_out), model)))
    found = language.identify(docs, model).where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= least[language.length_class()]))
    return found.select(docs.columns)


def of_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that the quality model finds bad, among them null, empty and blank ones; an empty table stays empty."""
    return quality.judge(docs, quality.learn(docs)).where("kept").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Documents are told apart by id and text, so other texts under the same id, or without one, are documents of
    their own. Rows that repeat both are one document.
    """
    marked = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")
    groups = simhash.near_duplicates(marked, id_col="key", shingle_words=3, max_distance=3)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    return marked.join(first, "key", "left_semi").dropDuplicates(["key", "doc_id"]).select("row.*")


def in_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents in training sequences of 2048 tokens; a null or empty text is its end id alone."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)


STAGES = [
    ("language", in_known_language),
    ("quality", of_good_quality),
    ("near duplicates", one_of_each_group),
    ("packing", in_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is written before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
