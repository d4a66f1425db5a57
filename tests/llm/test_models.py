"""Learned scores separate made-up good, junk and rude texts that training has not seen."""

import random

import numpy as np
from pyspark.sql import functions as F

from bolsaflow.llm import quality_model, toxicity

RUDE = ["grumblefool", "snarkwit", "dunderclod"]


def prose(rng, size):
    return [" ".join("".join(rng.choices(["ka", "lo", "mi", "ter", "sun"], k=rng.randrange(1, 4))) for _ in range(5))
            for _ in range(size // 5)]


def test_quality_separates_unseen_junk(spark):
    rng = random.Random(1)
    rows = [(i, "\n".join(prose(rng, 100)), 1) if i % 3 else (i, (prose(rng, 5)[0] + " $$$ ") * 15, 0) for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None, 1), (901, "", 1), (902, "z " * 50_000, 0)],
                                 "doc_id int, text string, good int")
    x = quality_model.described(docs).join(docs.select(F.col("doc_id").alias("id"), "good"), "id")
    model = quality_model.fit(x.where("id < 200"))
    scored = quality_model.score(x, model).collect()
    assert len(scored) == 303 and all(0 <= r.score <= 1 for r in scored)
    assert np.mean([(r.score >= 0.5) == r.good for r in scored if 200 <= r.id < 900]) > 0.95
    for some in (x.limit(0), x.where("good = 1")):
        flat = quality_model.score(x, quality_model.fit(some)).select("score").distinct().collect()
        assert len(flat) == 1


def test_increasing_is_the_pooled_mean():
    found = quality_model.increasing(np.array([0.1, 0.5, 0.3, 0.2, 0.9]), np.array([1, 1, 1, 2, 1.0]))
    assert np.allclose(found, [0.1, 0.3, 0.3, 0.3, 0.9])


def test_toxicity_finds_rude_words_anywhere(spark):
    rng = random.Random(2)

    def text(rude):
        words = " ".join(prose(rng, rng.randrange(30, 300))).split()
        for _ in range(3 * rude):
            words.insert(rng.randrange(len(words)), rng.choice(RUDE) + rng.choice(["", ",", "!"]))
        return " ".join(words)

    labels = np.array([i % 2 for i in range(500)])
    network = toxicity.fit([text(label) for label in labels], labels)
    unseen = [text(i % 2) for i in range(200)] + [" ".join(prose(rng, 3000)) + " snarkwit dunderclod snarkwit ka"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*unseen, "", None])], "doc_id int, text string")
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity("text", network).alias("s")).collect()}
    assert np.mean([(scores[i] >= 0.3) == i % 2 for i in range(200)]) > 0.95
    assert scores[200] >= 0.3 and scores[201] == scores[202] < 0.5


def test_windows_cover_every_word():
    for count in (0, 1, 16, 64, 65, 112, 113, 1000):
        covered = {w for first in toxicity.windows_of(count) for w in range(first, min(first + toxicity.WINDOW, count))}
        assert covered == set(range(count))


def test_toxicity_sample_is_drawn_from_the_labels(spark):
    docs = spark.createDataFrame([(i, f"text {i % 50}", 0) for i in range(100)] + [(100, None, 0), (101, "x" * 200_000, 0)],
                                 "doc_id int, text string, kind int")
    labels = spark.createDataFrame([(i, i % 2) for i in range(102)] + [(500, 1), (501, None)], "doc_id int, toxic int")
    texts, toxic = toxicity.training_sample(docs, labels, "doc_id")
    assert sorted(zip(texts, toxic.tolist())) == sorted([(f"text {i}", i % 2) for i in range(50)] + [("", 0)])
    assert len(toxicity.training_sample(docs, labels, "doc_id", (5, 3))[0]) <= 8
    assert toxicity.training_sample(docs.limit(0), labels, "doc_id")[0] == []


def test_toxicity_without_one_kind_scores_all_texts_alike(spark):
    docs = spark.createDataFrame([("some words here", 1), ("", 2), (None, 3)], "text string, score int")
    for labels in (np.zeros(2, int), np.ones(2, int), np.array([], int)):
        network = toxicity.fit(["one text", "and another"][:len(labels)], labels)
        assert docs.select(toxicity.toxicity("text", network).alias("s")).distinct().count() == 1
        assert docs.limit(0).select(toxicity.toxicity("text", network)).count() == 0
