"""From raw documents to packed training sequences.

Low-quality documents go, then lines that stand elsewhere, then near copies; what is left is mixed by source and packed. Every stage is written and
read back before the next one starts. ``sf_dir`` is the folder that holds the tables; it gives the quality stage its labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.jaccard import similar_documents
from larder.llm.labelled import held_out, labelled_sample
from larder.llm.lines import without_repeated_lines
from larder.llm.mixing import mix_sources
from larder.llm.packing import pack_documents
from larder.llm.quality import score_quality
from larder.llm.queries import LABELLED, PREDICTED_FROM, read, vocabulary, weights_in_turn, word_count
from larder.llm.staging import stage
from larder.operators.joins import join_small


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality votes accept."""
    sample = labelled_sample(docs, read(spark, sf_dir, "labels"), "quality", ~held_out(F.col("doc_id"), 5, 0), LABELLED // 2)
    return score_quality(docs, sample).where(F.col("score") >= PREDICTED_FROM).select(*docs.columns)


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that stand earlier in the corpus; ``n_chars`` follows the text."""
    kept = without_repeated_lines(docs)
    return kept.select(*(F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id. Documents without an id stay. Different texts
    with the same id are documents of their own."""
    keyed = docs.withColumn("_key", F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")))
    groups = similar_documents(keyed.select(F.col("_key").alias("doc_id"), "text")).where("doc_id is not null").groupBy(
        F.col("doc_id").alias("_key")).agg(F.min("component_id").alias("group"), F.count("*").alias("times"))
    ids = keyed.where("_key is not null").select("_key", F.col("doc_id").alias("id")).distinct()
    members = stage(groups.join(ids, "_key"), "groups")
    first = members.groupBy("group").agg(F.min(F.struct("id", "_key")).alias("first"), F.sum("times").alias("rows")).where("rows > 1")
    marked = stage(members.join(first, "group").select("_key", (F.col("first._key") == F.col("_key")).alias("_repeated")), "copies")
    found = join_small(keyed, marked, "_key", "left")
    once = found.where("_repeated is null").unionByName(found.where("_repeated").dropDuplicates(["_key"]))
    return once.select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    mixed = mix_sources(docs, F.array("source"), word_count(), weights_in_turn)
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(*docs.columns)


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents with their places in sequences of 2048 tokens."""
    return pack_documents(docs, vocabulary())


STAGES = [("quality", good_documents), ("lines", new_lines), ("near copies", one_of_each), ("mix", mixed_sources), ("packing", packed_documents)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
