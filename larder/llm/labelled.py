"""A bounded, repeatable sample of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.staging import stage


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the part of the labels that is kept for testing."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(parts)) == part, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learnable: Column, per_class: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of up to ``per_class`` documents of each class among the ``learnable`` rows of ``labels``.

    Chosen by a hash of the id, so reruns take the same. Rows without an id or a label are left out; repeated ids count once.
    """
    known = labels.where(learnable & F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).groupBy("doc_id").agg(
        F.max(label).cast("int").alias("label"))
    picked = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    chosen = stage(picked[0].unionByName(picked[1]), "chosen")  # at most 2 * per_class ids
    return stage(docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").dropDuplicates(
        ["doc_id"]).select(F.coalesce("text", F.lit("")).alias("text"), "label"), "labelled")
