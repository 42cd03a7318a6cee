"""Ready jobs over the ``documents`` and ``pages`` tables: ``f(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grouse.llm import alignment, bytebpe, clusters, fingerprint, language, leaks, mixing, packing, pages, quality, rules, simhash, tokenfiles
from grouse.llm.common import id_remainder, stored
from grouse.session import read_table, work_path


def _tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Three-word shingles, at most 3 differing bits; ``fingerprint`` as 16 hexadecimal digits.
    """
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 2048 tokens."""
    placed = packing.pack_documents(read_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"), end_id=1)
    return placed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of every document by a multilingual byte-level vocabulary, and the bytes they decode to, as digests."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    coded = bytebpe.encode_documents(read_table(spark, data_dir, "documents"), ranks, offsets=False)
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(bytebpe.decoded(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents in as few bits as they need, read them back and report each document's place."""
    path = work_path(spark, "tokens")
    tokenfiles.write_tokens(read_table(spark, data_dir, "documents"), path, _tokenizer("byte_bpe_50k.json"), end_id=2)
    return tokenfiles.read_tokens(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def paragraph_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to a half-rewritten copy and to the next document."""
    return fingerprint.compare_with_next(read_table(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them; ``held_out`` marks the others."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(id_remainder(F.col("doc_id"), 4) == 2, F.lit(False))
    model = language.learn(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def judged_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from heuristics, and whether it is good enough to keep."""
    docs = read_table(spark, data_dir, "documents")
    return quality.judge(docs, quality.learn(docs)).select("doc_id", "quality", "kept")


def judged_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain counts of every document and whether its make-up is that of a language of the corpus."""
    return rules.judge(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document by a model of four fifths of them; ``held_out`` marks the others."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.withColumn("held", F.coalesce(id_remainder(F.col("doc_id"), 5) == 1, F.lit(False)))
    return mixing.score(docs, "held")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length."""
    return pages.extract(read_table(spark, data_dir, "pages"))


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest of 8 centroids of every embedding, how tight its cluster and the whole clustering are, and its centroid as a digest."""
    placed, centroids = clusters.cluster(read_table(spark, data_dir, "embeddings"))
    placed = stored(placed, "clusters")
    digests = [(c, hashlib.sha256(",".join(map(str, x)).encode()).hexdigest()) for c, x in enumerate(centroids)]
    spread = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).select("*", F.sum("cluster_inertia").over(Window.partitionBy()).alias("inertia"))
    # Both have a row for each of the 8 clusters.
    each = spread.join(F.broadcast(spark.createDataFrame(digests, "cluster int, centroid_sha256 string")), "cluster")
    return placed.join(F.broadcast(each), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in ten-word passages of the benchmark, and of which items."""
    return leaks.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document, and how usual these matches are in all of them."""
    aligned = alignment.align(read_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    return alignment.agreement(stored(aligned, "aligned")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256")
    )
