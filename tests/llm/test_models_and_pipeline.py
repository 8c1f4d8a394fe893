"""Held-out accuracy of the classifiers, odd and empty tables for every operator, and the pipeline's stages."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from larder.llm import queries
from larder.llm.quality import score_quality
from larder.llm.staging import stage
from larder.llm.toxicity import letter_costs, restore, score_toxicity

SAMPLE = "text string, label int"


def ranking(rows) -> float:
    """Chance that a document of label 1 scores above one of label 0."""
    ones, zeros = (np.array([r["score"] for r in rows if r["label"] == k]) for k in (1, 0))
    return float((ones[:, None] > zeros).mean() + (ones[:, None] == zeros).mean() / 2)


@pytest.mark.parametrize("query, label, least", [(queries.toxicity_scores, "toxic", 0.95), (queries.quality_scores, "quality", 0.9)])
def test_held_out_accuracy(spark, sf001, query, label, least):
    tables = str(Path(sf001).parent / "sf0.1")  # smaller tables have too few toxic documents to learn from
    scored = stage(query(spark, tables), "scores")
    assert scored.count() == queries.read(spark, tables, "documents").count()
    assert scored.where("score is null or score < 0 or score > 1 or predicted <> cast(score >= 0.3 as int)").isEmpty()
    known = queries.read(spark, tables, "labels").select("doc_id", F.col(label).alias("label"))
    rows = scored.where("held_out").join(known, "doc_id").collect()
    assert ranking(rows) >= least
    both, found, marked = (sum(map(test, rows)) for test in (
        lambda r: r["predicted"] == r["label"] == 1, lambda r: r["predicted"] == 1, lambda r: r["label"] == 1))
    assert both / found >= 0.8 and both / marked >= 0.8


def test_disguised_words_are_restored():
    # Made up for the test: a tiny letter model that has seen these words only.
    counts = np.zeros(28 ** 3)
    for word in ("stupid", "idiot", "loser", "hello"):
        codes = [0, 0, *(ord(c) - 96 for c in word), 0]
        for a, b, c in zip(codes, codes[1:], codes[2:]):
            counts[a * 784 + b * 28 + c] += 100
    costs = letter_costs(counts)
    assert [restore(w, costs) for w in ("l0s3r", "stuuuupid", "i d i o t", "1d10t", "he11o", "h.e.l.l.o")] == [
        "loser", "stupid", "idiot", "idiot", "hello", "hello"]


def test_disguises_count_like_the_plain_word(spark):
    # Made up for the test: mild insults, plain to learn from and disguised to score.
    plain = ["such a loser", "you are stupid", "what an idiot", "kick his ass", "he took a piss"]
    calm = ["such a nice day", "you are welcome", "what an evening", "take his hand", "he took a walk"]
    learnt = [(f"{t} number{i} of{i * 7} many{i * 3} texts{i}", label) for i in range(30) for label, texts in ((1, plain), (0, calm)) for t in texts]
    hidden = ["such a l o s e r", "y o u a r e a l o s e r " + "a n d y o u k n o w i t " * 3 + "s t u p i d", "such a stuupid thing", "kick a$$ now", "he took a p155",
              "what an i d i o t, really", "what an i d i o t! really", "what an i d i o t"]
    docs = spark.createDataFrame(list(enumerate(hidden + calm)), "doc_id long, text string").coalesce(1)
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(docs.unionByName(spark.createDataFrame(
        [(100 + i, t) for i, (t, _) in enumerate(learnt)], "doc_id long, text string")), spark.createDataFrame(learnt, SAMPLE)).collect()}
    worst = max(scores[i] for i in range(len(hidden), len(hidden + calm)))
    assert [t for i, t in enumerate(hidden) if scores[i] < max(0.3, 2 * worst)] == []


@pytest.mark.parametrize("score", [score_quality, score_toxicity])
def test_scores_of_odd_texts(spark, score):
    docs = spark.createDataFrame([(1, None, 7), (2, "", 7), (None, "some words", 7), (4, "long text " * 50_000, 7)], "doc_id long, text string, score int")
    learnt = spark.createDataFrame([(f"plain text number {i}", 0) for i in range(9)] + [(f"you awful thing {i}", 1) for i in range(9)], SAMPLE)
    for sample in (learnt, spark.createDataFrame([], SAMPLE)):
        found = score(docs, sample)
        assert found.columns == ["doc_id", "text", "score"]
        rows = found.collect()
        assert len(rows) == 4 and all(0 <= r["score"] <= 1 for r in rows)
        assert len({r["score"] for r in rows if not r["text"]}) == 1


OPERATORS = [queries.deduplicated_lines, queries.toxicity_scores, queries.near_copy_groups, queries.quality_scores, queries.packed_sequences,
             queries.source_mix, queries.near_copy_vectors, queries.page_texts, queries.nearest_by_product, corpus_pipeline.run]


@pytest.mark.parametrize("operator", OPERATORS, ids=lambda f: f.__name__)
def test_empty_tables(spark, sf0001, tmp_path, operator):
    for table in ("documents", "labels", "embeddings", "pages"):
        queries.read(spark, sf0001, table).limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert operator(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("operator", OPERATORS, ids=lambda f: f.__name__)
def test_odd_tables(spark, odd, operator):
    table = {queries.near_copy_vectors: "embeddings", queries.page_texts: "pages", queries.packed_sequences: None,
             queries.nearest_by_product: None, corpus_pipeline.run: None}.get(operator, "documents")
    found = operator(spark, odd).count()
    assert found == queries.read(spark, odd, table).count() if table else found > 0


def test_texts_that_share_an_id_are_judged_on_their_own(spark):
    a, b, c = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(1, a), (5, a + " more"), (5, b), (5, c), (5, c), (None, a), (None, a)]
    found = corpus_pipeline.one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(1, a), (5, b), (5, c), (None, a), (None, a)], key=str)


def test_pipeline_stages(spark, sf0001):
    docs = queries.read(spark, sf0001, "documents").withColumn("component", F.lit("x"))
    columns, kept = docs.columns, docs.count()
    for name, apply in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stage(apply(spark, docs, sf0001), "test")
        assert docs.columns == columns
        if name != "mix":
            assert 0 < docs.count() <= kept
            kept = docs.count()
    words = docs.agg(F.sum(queries.word_count())).first()[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert words > 0 and packed.where("piece = 0").count() == docs.count()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()
