"""Both classifiers: feature sums, held-out accuracy and odd input. The texts are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from trialframe.llm import quality, toxicity
from trialframe.llm.ngrams import Features
from trialframe.llm.textbytes import CASED_WORDS, text_buffers, word_hashes
from trialframe.llm.training import held_out, sampled_ids, scored


def test_equal_words_and_only_they_share_a_hash():
    texts = ["a bc a", "", None, "a", " bc\tA ", "é" * 3, "é", "x" * 3_000_000 + " a"]
    hashes, first = word_hashes(*text_buffers(pa.array(texts)), CASED_WORDS)
    words = [(t or "").split() for t in texts]
    assert np.diff(first).tolist() == [len(w) for w in words]
    flat = [w for own in words for w in own]
    assert len(set(hashes.tolist())) == len(set(flat)) == len(set(zip(flat, hashes.tolist())))


@pytest.mark.parametrize("words", ["cased", "plain"])
def test_means_equal_a_count_of_each_feature(words):
    features = Features(sizes=(3, 5), bits=12, words=words, repeats=True)
    texts = pa.array(["Ab ab ab, cd", None, "", "a", "abcd", "é é é", "x y " * 400_000, "last one"])
    weights = np.random.default_rng(1).normal(size=1 << 12)
    plain = [float((weights[buckets] * shares).sum()) for buckets, shares in features.vectors(texts)]
    assert np.allclose(features.means(texts, weights), plain, atol=1e-6)


def corpus(spark, marks, n=900):
    rng = random.Random(2)
    syllables = ["ka", "lo", "mi", "ne", "tu", "ra", "so", "vi"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 4)))
    rows = []
    for i in range(n):
        words, marked = [word() for _ in range(rng.randint(5, 80))], i % 4 == 0
        if marked:
            for at in range(0, len(words), 6):
                words[at] = rng.choice(marks)
        rows.append((i, " ".join(words), int(marked), "s"))
    rows += [(n, None, None, None), (n + 1, "", None, None), (None, "ka lo", None, None), (n, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, marked int, score string").repartition(4)


def test_quality_is_learnt(spark):
    docs = corpus(spark, ["zzz%%%", "QQQ!!"])
    labels = docs.filter("marked is not null").select("doc_id", (1 - F.col("marked")).alias("quality"))
    score = quality.quality_model(docs, labels)
    got = scored(docs, score, "doc_id", "text").toPandas()
    assert len(got) == docs.count() and got.score.between(0, 1).all()
    fold = scored(docs.filter(held_out(F.col("doc_id")) & F.col("marked").isNotNull()), score, "doc_id", "text").toPandas()
    assert ((fold.score < 0.3) == (fold.doc_id % 4 == 0)).mean() > 0.97
    left = quality.drop_low_quality(docs, labels)
    assert left.columns == docs.columns and 600 < left.count() < 720
    assert quality.drop_low_quality(docs, labels.limit(0)).count() == docs.count()
    assert quality.drop_low_quality(docs.limit(0), labels).count() == 0


def test_toxicity_is_learnt_without_clean_labels(spark):
    docs = corpus(spark, ["gruxely", "zworble", "yuckfest"])
    toxic = docs.filter("marked = 1").select("doc_id")
    score = toxicity.toxicity_model(docs, toxic, prior=0.25)
    got = scored(docs.filter(held_out(F.col("doc_id")) & F.col("marked").isNotNull()), score, "doc_id", "text").toPandas()
    assert ((got.score >= 0.5) == (got.doc_id % 4 == 0)).mean() > 0.97
    every = scored(docs, score, "doc_id", "text").toPandas()
    assert len(every) == docs.count() and every.score.between(0, 1).all()
    nothing = scored(docs, toxicity.toxicity_model(docs, toxic.limit(0), prior=0.0), "doc_id", "text").toPandas()
    assert (nothing.score < 0.01).all()


def test_ngrams_are_counted_over_all_documents(spark):
    ids = spark.range(600).withColumnRenamed("id", "doc_id")
    sample = {r.doc_id for r in sampled_ids(ids, "doc_id", 20).collect()}
    texts = [(i, ("plain words " if i in sample or i % 2 else "sailing regatta ") + f"number {i}") for i in range(600)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    trainable = {r.doc_id for r in ids.filter(~held_out(F.col("doc_id"))).collect()}
    total, counts = toxicity.document_counts(docs.filter(F.col("doc_id").isin(trainable)))
    expected = np.zeros_like(counts)
    for buckets, _ in toxicity.FEATURES.vectors(pa.array([text for i, text in texts if i in trainable])):
        expected[buckets] += 1
    assert total == len(trainable) and (counts == expected).all()
    toxic = docs.filter(~F.col("doc_id").isin(sample) & (F.col("doc_id") < 200)).select("doc_id")
    weights = toxicity.toxicity_model(docs, toxic, prior=0.1, max_unlabelled=20).keywords["model"].value
    topic, _ = next(toxicity.FEATURES.vectors(pa.array(["sailing regatta"])))
    assert weights[topic].max() == 0  # common, though the sample has none
