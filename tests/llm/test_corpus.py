"""Corpus operators against brute force, library results and exact round trips, odd rows included."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from opsight.llm import pieces
from opsight.llm.contamination import benchmark_hits, without_benchmark
from opsight.llm.html_text import extract_text, main_text
from opsight.llm.near_copies import near_copies
from opsight.llm.pieces import decode_pieces, encode_pieces, encoded_texts, read_model
from opsight.llm.quality import score_quality, train_quality
from opsight.llm.secret_scan import redact_secrets, scan_secrets
from opsight.llm.sharding import RowPermutation, shard_documents
from opsight.llm.token_counts import count_tokens
from opsight.llm.vector_topk import top_k

DOCS = "doc_id long, text string, lang string, source string, n_chars long, node string"
RNG = np.random.default_rng(1)


def prose(n: int, words: int = 400) -> str:
    return " ".join(f"w{i}" for i in RNG.integers(0, words, n))


def table(spark, texts, ids=None):
    """Documents with a column whose name the operators use inside."""
    ids = ids or list(range(len(texts)))
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x") for i, t in zip(ids, texts)], DOCS)


ODD = [None, "", "  \n", "a", "Ünï ﬁ 漢字 👩‍👩‍👧\x00", "same text", "same text", "x" * 200_000, prose(50_000)]


def pairs_linked(texts, size, percent):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        k = min(size, len(words))
        sets.append({tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if words else set())
    part = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    part[i] = part[j] = min(part[i], part[j])
    return part


def test_near_copies_match_all_pairs(spark):
    texts = [None, "", "one", "ONE", "two words"]
    for _ in range(4):
        base = prose(60).split()
        for edits in (0, 0, 1, 3, 6, 9, 12):
            words = list(base)
            for at in RNG.integers(0, 60, edits):
                words[at] = f"e{RNG.integers(10**6)}"
            texts.append(" ".join(words))
    found = {r["doc_id"]: r["component_id"] for r in near_copies(table(spark, texts), 2).collect()}
    assert [found[i] for i in range(len(texts))] == pairs_linked(texts, 2, 80)


def test_near_copies_of_null_and_repeated_ids_and_no_rows(spark):
    rows = near_copies(table(spark, ["a b c", "a b c", "d e f"], [None, 5, None])).collect()
    assert sorted((r["doc_id"] or -1, r["component_id"] or -1) for r in rows) == [(-1, -1), (-1, 5), (5, 5)]
    assert near_copies(table(spark, [])).count() == 0


def test_benchmark_items_are_found_and_clean_documents_stay(spark):
    items = spark.createDataFrame([(1, "The quick brown fox jumps over the lazy dog near the old river bank today"),
                                   (2, "tiny item"), (3, None), (None, "")], "item_id long, text string")
    leak = "the QUICK, brown fox; jumps over the lazy dog near the old river bank today"
    docs = table(spark, [prose(90) + " " + leak, prose(90), None, "", "it has a tiny item inside", "tiny other item"])
    assert {(r["doc_id"], r["item_id"], r["start_word"]) for r in benchmark_hits(docs, items).collect()} == {(0, 1, 90), (4, 2, 3)}
    kept = without_benchmark(docs, items)
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3, 5] and kept.columns == docs.columns
    assert benchmark_hits(docs, items.limit(0)).count() == 0


def test_shards_are_even_gapless_and_repeatable(spark):
    docs = table(spark, [*ODD, *map(str, range(100))])
    first, again = (sorted(map(tuple, shard_documents(d, 7).collect()), key=repr) for d in (docs, docs.repartition(5)))
    assert first == again
    slots = {}
    for _, size, crc, _, shard, slot in first:
        slots.setdefault(shard, []).append(slot)
    sizes = Counter(len(s) for s in slots.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and max(sizes) - min(sizes) <= 1
    assert {(len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for t in ODD} <= {r[1:3] for r in first}
    assert shard_documents(docs.limit(0), 7).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 1000])
def test_permutation_has_an_inverse(n):
    order = RowPermutation(n, 3)
    rows = np.arange(n)
    assert sorted(order.place(rows)) == list(rows) and (order.row_at(order.place(rows)) == rows).all()


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*ODD, "a <|endoftext|> b", "don't  DON'T\x1c ½²३"]
    with open(path, encoding="utf-8") as f:
        found = {r["doc_id"]: r["n_tokens"] for r in count_tokens(table(spark, texts), f.read()).collect()}
    library = Tokenizer.from_file(path)
    assert [found[i] for i in range(len(texts))] == [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]


def test_words_in_use_outlast_a_full_table(monkeypatch):
    monkeypatch.setattr(pieces, "CACHED_WORDS", 2)
    codec, found = pieces.PieceCodec(read_model()), []
    find = codec.word_ids
    monkeypatch.setattr(codec, "word_ids", lambda word: found.append(word) or find(word))
    text = "one two one three one four one five one"
    assert codec.decode(codec.encode(text)) == text
    assert found.count("▁one") == 1


def test_pieces_equal_the_library_and_decode_back(spark):
    model, docs = read_model(), table(spark, ODD)
    rows = {r["doc_id"]: r for r in decode_pieces(encode_pieces(docs, model), model).collect()}
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for i, text in enumerate(ODD):
        assert rows[i]["decoded"] == text
        assert rows[i]["piece_ids"] == (None if text is None else library.encode(text))
    assert {r["round_trip"] for r in encoded_texts(docs, model).collect()} == {None, True}


def test_secrets_are_found_and_replaced(spark):
    # the credentials below are made up for this test
    texts = ["password=" + "ab12" * 4, 'token: "short"', "id AKIA" + "Q7" * 8, "plain words only", None,
             "private key 9fQ2xLr7VbT0mZk4Hs8WcYp3"]
    rows = {r["doc_id"]: [s["kind"] for s in r["secrets"]] for r in scan_secrets(table(spark, texts)).collect()}
    assert rows == {0: ["assign"], 1: [], 2: ["access"], 3: [], 4: [], 5: ["novel"]}
    clean = {r["doc_id"]: r["text"] for r in redact_secrets(table(spark, texts)).collect()}
    assert clean[0] == "[SECRET]" and clean[3] == texts[3] and clean[4] is None


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    page = ("<body><nav><a>Home</a></nav><div class='ad'>Buy</div><article><h1>Title</h1><p>One,  two &amp; three<p>Four"
            "</article><div id=comments><p>I disagree, really, very much</p></div><footer>(c)</footer></body>")
    assert main_text(page) == "Title\nOne, two & three\nFour"
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<p>a")], "page_id long, html string")
    assert {r["page_id"]: r["text"] for r in extract_text(pages).collect()} == {1: "", 2: "", 3: "a"}


def test_top_k_matches_all_products(spark):
    vectors = RNG.integers(-50, 50, (80, 6)).astype(float)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in top_k(df, F.col("vec_id") % 10 == 0, 4).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    for q, rows in found.items():
        products = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:4]
        assert rows == [(i, -s) for s, i in products]
    assert len(found) == 8 and top_k(df.limit(0), F.lit(True), 4).count() == 0


def test_quality_model_separates_held_out_documents(spark):
    # invented labels: documents with the word "rude" are bad
    texts = [prose(40) + (" rude" if i % 3 == 0 else "") for i in range(600)]
    docs = table(spark, [*texts, None, ""])
    labels = docs.where("doc_id < 300").select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    scored = {r["doc_id"]: r["accepted"] for r in score_quality(docs, train_quality(docs, labels), 0.5).collect()}
    assert len(scored) == 602 and np.mean([scored[i] == (i % 3 != 0) for i in range(300, 600)]) > 0.95
    assert train_quality(docs, labels.limit(0)) is None
