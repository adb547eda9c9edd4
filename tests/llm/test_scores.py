"""Classifiers, fingerprints and the language model: held-out accuracy and properties."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from careweave.llm import masked_lm
from careweave.llm.quality import score_quality, train_quality
from careweave.llm.labelled import held_out, labelled_sample
from careweave.llm.toxicity import fit_toxicity, score_toxicity
from careweave.llm.winnowing import GRAM, WINDOW, in_id_order, likeness, winnow, with_next


def labelled(spark, n=600):
    """Invented texts: those with the word "grumble" are labelled toxic, those with many signs are labelled poor."""
    draw, rows, labels = random.Random(1), [], []
    for k in range(n):
        words = [f"w{draw.randrange(300)}" for _ in range(40)]
        toxic, poor = k % 3 == 0, k % 4 == 0
        words[5] = "grumble" if toxic else words[5]
        rows.append((k, ("*** " if poor else " ").join(words)))
        labels.append((k, int(not poor), int(toxic)))
    rows += [(n, None), (n + 1, "")]
    return spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_classifiers_hold_on_unseen_documents(spark):
    docs, labels = labelled(spark)
    sample = labelled_sample(docs, labels, "toxic", 400)
    assert sample.count() == 400 and sample.where(held_out(F.col("doc_id"))).isEmpty()
    toxic = score_toxicity(docs, fit_toxicity(sample)).join(labels, "doc_id", "left").toPandas()
    good = score_quality(docs, train_quality(labelled_sample(docs, labels, "quality", 400))).join(labels, "doc_id", "left").toPandas()
    assert len(toxic) == len(good) == 602 and toxic["score"].between(0, 1).all() and good["score"].between(0, 1).all()
    known = toxic["toxic"].notna()
    assert ((toxic["score"] >= 0.5) == (toxic["toxic"] == 1))[known].mean() > 0.97
    assert ((good["score"] >= 0.3) == (good["quality"] == 1))[good["quality"].notna()].mean() > 0.97


def test_classifiers_without_labels(spark):
    docs, labels = labelled(spark, 20)
    nothing = labelled_sample(docs, labels.limit(0), "toxic", 10)
    assert {r.score for r in score_toxicity(docs, fit_toxicity(nothing)).collect()} == {0.5}
    assert {r.score for r in score_quality(docs, train_quality(nothing)).collect()} == {0.5}


def test_winnowing_takes_the_rightmost_least_hash_and_finds_shared_passages():
    text = "".join(random.Random(2).choice("abcdefgh ") for _ in range(900))
    hashes, places = winnow(text, 5, 8)
    every = {k: int(winnow(text[k : k + 5], 5, 1)[0][0]) for k in range(len(text) - 4)}
    expected = {min(range(k, k + 8), key=lambda i: (every[i], -i)) for k in range(len(text) - 11)}
    assert places.tolist() == sorted(expected) and hashes.tolist() == [every[k] for k in sorted(expected)]
    other = "z" * 300 + text[400 : 400 + GRAM + WINDOW - 1] + "y" * 300
    assert np.intersect1d(winnow(text)[0], winnow(other)[0]).size
    assert likeness(winnow("")[0], winnow("")[0]) == 1.0 and len(winnow("ab")[0]) == 1


def test_short_texts_are_near_their_edited_text():
    from careweave.llm.jobs import _edits

    draw = random.Random(5)
    texts = ["".join(draw.choice("abcdefghijklmnop ") for _ in range(n)) for n in range(40, 160)]  # invented
    columns = [pa.array([0] * 120), pa.array([False] * 119 + [True]), pa.array(range(120)), pa.array(texts)]
    found = pa.Table.from_batches(_edits(iter([pa.record_batch(columns, names=["part", "borrowed", "doc_id", "text"])])))
    assert len(found) == 119 and min(found["near_edited"].to_pylist()) > 0 and max(found["near_next"].to_pylist()) == 0


def test_every_document_meets_the_next(docs, texts):
    batches = in_id_order(docs).toArrow().to_batches()
    found = sorted(with_next(iter(batches)))
    plain = [t or "" for _, t in texts]
    assert found == [(i, t, plain[(i + 1) % len(plain)]) for i, t in enumerate(plain)]


def test_language_model_beats_word_frequencies(spark):
    draw, rows = random.Random(4), []
    for k in range(150):  # every word decides the next
        at, words = draw.randrange(50), []
        for _ in range(200):
            words.append(f"w{at}")
            at = (at * 7 + draw.choice([1, 2])) % 50
        rows.append((k, " ".join(words)))
    docs = spark.createDataFrame([*rows, (150, None), (151, "")], "doc_id long, text string")
    scored = masked_lm.pseudo_likelihood(docs, size=64).toPandas()
    known = scored[scored["n_words"] > 0]
    assert len(scored) == 152 and (scored["log_likelihood"][scored["n_words"] == 0] == 0).all()
    assert known["log_likelihood"].sum() / known["n_words"].sum() > -np.log(50) + 0.3


def test_words_of_one_class_score_by_their_uses(spark):
    from careweave.llm.textarrays import word_hashes

    names = [f"rare{k}" for k in range(600)]  # invented words
    places = (word_hashes(pa.array([" ".join(names)]))[0] >> np.uint64(56)).tolist()
    often, once = next((a, b) for k, a in enumerate(names) for j, b in enumerate(names[:k]) if places[k] == places[j])
    common = " ".join(f"w{k}" for k in range(masked_lm.COMMON))
    rows = [common] * 30 + [f"w1 w2 {often} w3 w4"] * 20 + [f"w1 w2 {once} w3 w4"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: r.log_likelihood for r in masked_lm.pseudo_likelihood(docs).collect()}
    assert len(found) == 51 and abs(found[30] - found[50] - np.log(20)) < 1e-3


def test_network_gradient():
    network = masked_lm.WindowNetwork(masked_lm.WindowNetwork.fresh().flat.astype(np.float64))
    gradient = masked_lm.WindowNetwork(np.zeros_like(network.flat))
    draw = np.random.default_rng(0)
    target, near = draw.integers(0, masked_lm.CLASSES, 40), draw.integers(0, masked_lm.CLASSES + 1, (4, 40))
    network.pass_over(target, near, gradient)
    for k in np.argsort(-np.abs(gradient.flat))[::4000][:8]:
        network.flat[k] += 0.01
        up = network.pass_over(target, near).astype(float).mean()
        network.flat[k] -= 0.02
        down = network.pass_over(target, near).astype(float).mean()
        network.flat[k] += 0.01
        assert abs((up - down) / 0.02 - gradient.flat[k]) < 1e-3


def test_words_of_arrow_slices():
    from careweave.llm.textarrays import word_hashes

    column = pa.array(["x", "Hello wörld", None, "hello"])
    words, offsets = word_hashes(column.slice(1))
    assert offsets.tolist() == [0, 2, 2, 3] and words[0] == words[2]
