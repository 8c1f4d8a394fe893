"""The operators of this package with their production parameters, over the tables of a location."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.clusters import cluster_vectors
from larder.llm.codelength import score_texts
from larder.llm.codes import compress_vectors
from larder.llm.embeddings import similar_vectors
from larder.llm.jaccard import similar_documents
from larder.llm.labelled import held_out, labelled_sample
from larder.llm.lines import without_repeated_lines
from larder.llm.mixing import mix_sources
from larder.llm.packing import pack_documents
from larder.llm.pages import main_text
from larder.llm.quality import score_quality
from larder.llm.search import top_products
from larder.llm.toxicity import score_toxicity
from larder.llm.vectors import usable
from larder.operators.joins import join_small

#: Labelled documents of each class that a classifier learns from, at most.
LABELLED = 4096
#: From this score on, a document counts as label 1.
PREDICTED_FROM = 0.3


def read(spark: SparkSession, location: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{table}.parquet")


def word_count(text: str = "text") -> F.Column:
    """Words of a text: runs of anything but white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def weights_in_turn(sources: Sequence) -> dict:
    """3, 1, 2 and again from the front."""
    return {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _classified(scored: DataFrame, parts: int, part: int) -> DataFrame:
    return scored.select("doc_id", held_out(F.col("doc_id"), parts, part).alias("held_out"), "score",
                         (F.col("score") >= PREDICTED_FROM).cast("int").alias("predicted"))


def deduplicated_lines(spark: SparkSession, location: str) -> DataFrame:
    """Every document without the lines that stand earlier in the corpus, give or take a word."""
    return without_repeated_lines(read(spark, location, "documents").select("doc_id", "text"))


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Every document's toxicity; a quarter of the labels is held out for testing."""
    docs = read(spark, location, "documents").select("doc_id", "text")
    sample = labelled_sample(docs, read(spark, location, "labels"), "toxic", ~held_out(F.col("doc_id"), 4, 2), LABELLED)
    return _classified(score_toxicity(docs, sample), 4, 2)


def near_copy_groups(spark: SparkSession, location: str) -> DataFrame:
    """Every document with the smallest id of its group of near copies: 4-word n-grams that agree to 85 %."""
    return similar_documents(read(spark, location, "documents"), size=4, percent=85)


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Every document's quality; a fifth of the labels is held out for testing."""
    docs = read(spark, location, "documents").select("doc_id", "text")
    sample = labelled_sample(docs, read(spark, location, "labels"), "quality", ~held_out(F.col("doc_id"), 5, 0), LABELLED // 2)
    return _classified(score_quality(docs, sample), 5, 0)


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    return pack_documents(read(spark, location, "documents"), vocabulary())


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """How many words of every document go into a mix of one and a half times the corpus."""
    docs = read(spark, location, "documents").select("doc_id", "text", "source")
    mixed = mix_sources(docs, F.array("source"), word_count(), weights_in_turn)
    mine = F.col("targets")[0]
    return mixed.select("doc_id", word_count().alias("size"), mine["size"].alias("source_size"), mine["target"].alias("target"),
                        (F.col("copies") * word_count()).alias("taken"))


def near_copy_vectors(spark: SparkSession, location: str) -> DataFrame:
    """Every embedding with its close ones (cosine from 0.95) and the one vector kept of each group."""
    found = similar_vectors(read(spark, location, "embeddings"), cosine=0.95)
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """The main text of every page."""
    texts = main_text(read(spark, location, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_by_product(spark: SparkSession, location: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with all others, after scaling to whole numbers."""
    whole = F.transform("embedding", lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), None).otherwise(F.floor(x.cast("double") * 256)))
    found = top_products(read(spark, location, "embeddings").select("vec_id", whole.alias("vector")), F.col("vec_id") % 50 == 0, k=5)
    return found.withColumn("score", F.col("score").cast("long"))


def whole_numbers(scale: int) -> F.Column:
    """The components of ``embedding`` times ``scale``, rounded down; null if any is null or not finite."""
    return F.when(usable("embedding"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)))


def digest(numbers: Iterable) -> str:
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def vector_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Every embedding's cluster among 16, its distance to the centroid, and how tight its cluster and the whole clustering are."""
    vectors = read(spark, location, "embeddings").select("vec_id", whole_numbers(64).alias("vector"))
    start = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    found, centroids = cluster_vectors(vectors, start, dimensions=64, clusters=16, rounds=3)
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())  # a row a cluster
    within = F.array(*(F.lit(inertia.get(i, 0)).cast("long") for i in range(len(centroids))))
    names = F.array(*(F.lit(digest(c)) for c in centroids)).cast("array<string>")
    return found.select("vec_id", "cluster", "distance", F.get(within, "cluster").alias("cluster_inertia"),
                        F.lit(sum(inertia.values())).cast("long").alias("inertia"), F.get(names, "cluster").alias("centroid_sha256"))


def text_probabilities(spark: SparkSession, location: str) -> DataFrame:
    """Every document's log-probability; a seventh of the documents is held out from what the model learns."""
    held = held_out(F.col("doc_id"), 7, 2)
    scored = score_texts(read(spark, location, "documents").select("doc_id", "text"), ~held)
    return scored.select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "n_bytes")


def vector_codes(spark: SparkSession, location: str) -> DataFrame:
    """Every embedding as 16 bytes, with what that loses for it and for all embeddings with its label."""
    vectors = read(spark, location, "embeddings").select("vec_id", "label", whole_numbers(256).alias("vector"))
    coded, codebooks = compress_vectors(vectors, parts=16, entries=64, rounds=2)
    coded = coded.withColumn("_label", F.coalesce("label", F.lit(0))).withColumn("_none", F.col("label").isNull())
    by_label = coded.groupBy("_label", "_none").agg(F.sum("error").alias("label_error"))
    return join_small(coded, by_label, ["_label", "_none"]).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest(codebooks.ravel())).alias("codebooks_sha256"))
