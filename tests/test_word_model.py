"""Meaning and polarity of words, learned from the words near them. All comments are made up for the tests."""

import re

import numpy as np

from opsight.operators import word_model as WM
from opsight.plans import comment_models as Q


def comments(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "o_orderkey long, o_comment string")


def plain_polarity(texts, positive, negative, reach=5):
    """The same polarities by solving the linear equations."""
    split = [[w.lower() for w in re.findall(r"[^\W\d_]+", t or "")] for t in texts]
    vocabulary = sorted({w for t in split for w in t})
    at = {w: i for i, w in enumerate(vocabulary)}
    near = np.zeros((len(at), len(at)))
    for t in split:
        for i, a in enumerate(t):
            for b in t[max(0, i - reach):i] + t[i + 1:i + 1 + reach]:
                near[at[a], at[b]] += a != b
    near /= np.maximum(near.sum(axis=1, keepdims=True), 1) * 2
    fixed = np.array([(w in positive) - (w in negative) for w in vocabulary], dtype=float)
    near[fixed != 0] = 0
    return dict(zip(vocabulary, np.linalg.solve(np.eye(len(at)) - near, fixed)))


def test_polarity_solves_the_equations(spark):
    rng = np.random.default_rng(3)
    some = [f"w{chr(97 + i)}" for i in range(20)] + ["great", "rude", "süß"]
    texts = [" ".join(rng.choice(some, n)) for n in rng.integers(1, 30, 60)] + [None, "", "12 !", "alone", "Great paket", "Great paket"]
    want = plain_polarity(texts, {"great"}, {"rude"})
    got = {r["word"]: r["polarity"] for r in WM.word_polarity(comments(spark, texts), "o_comment", ["great"], ["rude"]).collect()}
    assert got.keys() == want.keys() and max(abs(got[w] - want[w]) for w in want) < 1e-9
    one = WM.word_polarity(comments(spark, ["Great paket"]), "o_comment", ["great"], [])
    assert {r["word"]: r["polarity"] for r in one.collect()} == {"great": 1.0, "paket": 0.5}
    scores = WM.score_texts(comments(spark, ["Paket!", None, "great great paket"]), "o_orderkey", "o_comment", one)
    assert {r["o_orderkey"]: round(r["sentiment"], 9) for r in scores.collect()} == {0: 0.5, 1: 0.0, 2: round(2.5 / 3, 9)}


def test_words_in_like_company_are_close_though_they_never_meet(spark):
    rng = np.random.default_rng(4)
    parcel, bill = ["parcel", "door", "late", "box", "street"], ["amount", "paid", "tax", "bank", "sum"]
    texts = [" ".join(rng.permutation([who, *rng.choice(about, 4)])) for who, about in
             [("courier", parcel), ("driver", parcel), ("invoice", bill)] * 60]
    found = {r["word"]: r for r in WM.word_vectors(comments(spark, [*texts, None, "", "lonely"]), "o_comment").collect()}
    v = {w: np.array(r["vector"]) for w, r in found.items()}
    assert all(len(x) == 768 and np.isfinite(x).all() for x in v.values()) and found["courier"]["texts"] == 60
    assert v["courier"] @ v["driver"] > 0.6 > 0.3 > v["courier"] @ v["invoice"] and not v["lonely"].any()
    again = {r["word"]: np.array(r["vector"]) for r in WM.word_vectors(
        comments(spark, [t.upper() for t in reversed(texts)]).repartition(5), "o_comment").collect()}
    assert all(abs(again[w] @ again["courier"] - v[w] @ v["courier"]) < 0.001 for w in again)


def test_a_question_finds_comments_by_meaning(spark):
    texts = ["courier parcel late door", "driver parcel late door", "invoice paid bank tax", "invoice sum bank tax"] * 5
    rows = comments(spark, [*texts, "driver", "invoice", "?", None])
    vectors = WM.word_vectors(rows, "o_comment")
    embedded = WM.embed_texts(rows, "o_orderkey", "o_comment", vectors)
    assert embedded.count() == 24 and embedded.where("vector is null").count() == 2
    joined = {r[0]: r["vector"] for r in WM.embed_texts(rows, "o_orderkey", "o_comment", vectors, small=0).collect()}
    for r in embedded.collect():
        assert (r["vector"] is None) == (joined[r[0]] is None) and np.allclose(r["vector"] or 0, joined[r[0]] or 0, atol=1e-5)
    short = embedded.where("o_orderkey >= 20")
    assert [r["o_comment"] for r in Q.nearest_comments(short, vectors, "COURIER xyz", 1).collect()] == ["driver"]


def test_whole_jobs(spark, odd_dir):
    orders = Q.current_orders(spark, odd_dir)
    polarity = {r["word"]: r["polarity"] for r in Q.learn_word_polarity(spark, odd_dir).collect()}
    want = plain_polarity([r["o_comment"] for r in orders.collect()], set(Q.POSITIVE), set(Q.NEGATIVE))
    assert polarity.keys() == want.keys() and max(abs(polarity[w] - want[w]) for w in want) < 1e-9
    vectors = Q.learn_comment_embeddings(spark, odd_dir)
    assert {r["word"] for r in vectors.collect()} == set(want) and vectors.columns == ["word", "comments", "vector"]
