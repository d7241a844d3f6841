"""Change-log, vector and text-model queries: reference SQL where the result is fixed, laws otherwise."""

import pytest
from pyspark.sql import functions as F
from opsight.functions.vectors import l2_distance
from opsight.operators import changelog as CL
from opsight.operators import text as TX
from opsight.plans import orders_text as Q
from opsight.sources.tables import read_table
from opsight.streaming.orders import INCOMING_ORDERS_STATE_SQL, incoming_orders_state
from tests.conftest import assert_same, rows_of_duck, duck

CASES = [
    (incoming_orders_state, INCOMING_ORDERS_STATE_SQL),
    (Q.pending_rows, Q.PENDING_ROWS_SQL),
    (Q.vector_distances, Q.VECTOR_DISTANCES_SQL),
    (Q.semantic_search, Q.SEMANTIC_SEARCH_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_reference_sql(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), odd_dir, sql)


def test_l2_distance(spark):
    df = spark.createDataFrame([([0.0, 0.0], [3.0, 4.0]), ([1.0], [1.0, 2.0]), (None, [1.0])], "a array<double>, b array<double>")
    assert [r[0] for r in df.select(l2_distance("a", "b")).collect()] == [5.0, None, None]


def test_merge_in_batches_equals_whole_log(spark, odd_dir):
    log = CL.distinct_changes(read_table(spark, odd_dir, "order_changes"))
    whole = CL.live_orders(CL.merge_changes(log))
    cut1, cut2 = log.approxQuantile("change_id", [0.3, 0.7], 0.0)
    state = None
    for lo, hi in [(None, cut1), (cut1, cut2), (cut2, None)]:
        part = log
        if lo is not None:
            part = part.filter(F.col("change_id") > lo)
        if hi is not None:
            part = part.filter(F.col("change_id") <= hi)
        state = CL.merge_changes(part, state).cache()
    # redelivering an old batch changes nothing
    state = CL.merge_changes(log.filter(F.col("change_id") <= cut1), state)
    rows = lambda d: sorted(map(tuple, d.collect()))
    assert rows(CL.live_orders(state)) == rows(whole)


def test_summaries_cover_exactly_the_long_comments(spark, odd_dir):
    got = sorted(r[0] for r in Q.summarize_comments(spark, odd_dir).select("o_orderkey").collect())
    want = sorted(r[0] for r in rows_of_duck(duck(odd_dir), Q.SUMMARY_ROWS_SQL))
    assert got == want


def test_labels_follow_scores(spark, odd_dir):
    out = Q.comment_sentiment(spark, odd_dir)
    assert out.filter(F.col("sentiment_score").isNotNull() & ((F.col("sentiment_score") < -1) | (F.col("sentiment_score") > 1))).count() == 0
    edge = spark.createDataFrame([(0.21,), (0.2,), (-0.2,), (-0.21,), (None,)], "s double")
    assert [r[0] for r in edge.select(TX.sentiment_label(F.col("s"))).collect()] == ["Positive", "Neutral", "Neutral", "Negative", "Neutral"]
    labels = {r[0] for r in Q.classify_by_prompt(spark, odd_dir).select("label").distinct().collect()}
    assert labels <= {"Positive", "Negative", "Neutral", None}


def test_normalise_label(spark):
    df = spark.createDataFrame([(" positive. ",), ("NEGATIVE!",), ("Neutral",), ("maybe",), (None,)], "r string")
    assert [r[0] for r in df.select(TX.normalise_label(F.col("r"))).collect()] == ["Positive", "Negative", "Neutral", None, None]


def test_replies_come_from_the_content_not_the_instruction(spark):
    # metrics and comments made up for the test
    call = '{"handle_time_sec": 6000.0, "km_time_sec": 60.0, "hold_time_sec": 10, "anomaly_score": 0.2}'
    agents = ('[{"agent_id": 7, "total_calls": 10, "pred_anomaly_rate": 0.5, "avg_handle_time_sec": 900.0},'
              '{"agent_id": 8, "total_calls": 30, "pred_anomaly_rate": 0.1, "avg_handle_time_sec": 500.0}]')
    comment = "The box was blue. My delivery came late again. Thanks anyway."
    rows = spark.createDataFrame([(call,), (agents,), (comment,), ("short",), (None,)], "t string")
    told = [r[0].value for r in rows.select(TX.complete(TX.prompt("Explain this now.", F.col("t")))).collect()]
    assert told[0].startswith("The talk time of 6000 seconds is 10.0 times") and "Coaching:" in told[0]
    assert told[1].startswith("Most at risk: agent 7 (50% of 10 calls") and told[3] == "short" and told[4] is None
    assert not any("Explain this" in x for x in told if x)
    answer = rows.where("t like 'The box%'").select(TX.complete(TX.prompt("Answer.", F.col("t"), "Was a delivery late?"))).first()[0].value
    assert answer == "My delivery came late again."


def test_answers_of_several_questions_stay_readable(spark, odd_dir):
    one = Q.rag_answer(spark, odd_dir, "Which orders mention a refund?")
    two = Q.rag_answer(spark, odd_dir, "Who asks about an invoice?", k=2)
    assert one.count() == 1 and two.count() == 2
    row = two.where("rank = 1").first()
    assert "Use only the context" not in row.answer


def test_search_leaves_out_blank_comments_and_finds_equal_ones_first(spark, odd_dir):
    found = Q.search_comments(spark, odd_dir).orderBy("rank").collect()
    assert [r["rank"] for r in found] == [1, 2, 3] and all(r["order_text"].strip() for r in found)
    assert [r["distance_score"] for r in found] == sorted(r["distance_score"] for r in found)
    known = Q.current_orders(spark, odd_dir).where("length(trim(o_comment)) > 30").first()["o_comment"]
    same = Q.search_comments(spark, odd_dir, known, k=1).first()
    assert same["distance_score"] < 0.001 and same["order_text"].split() == known.split()


def test_each_complaint_gets_an_apology_about_itself(spark, odd_dir):
    replies = Q.complaint_replies(spark, odd_dir)
    rows = {r["o_orderkey"]: r for r in replies.collect()}
    negative = Q.comment_sentiment(spark, odd_dir).where("sentiment_label = 'Negative'").select("o_orderkey").collect()
    assert replies.count() == len(rows) and set(rows) == {r[0] for r in negative} != set()
    assert all(r["error"] is None and "sorry" in r["draft_email"] and r["model_name"] for r in rows.values())
    first = next(iter(rows.values()))
    quoted = first["draft_email"].split("\u201c")[1].split("\u201d")[0]
    assert quoted.split()[0] in first["o_comment"] and first["draft_email"] != first["o_comment"]


def test_embeddings_are_fixed_width_and_repeatable(spark, odd_dir):
    emb = Q.embed_text(spark, odd_dir)
    assert emb.filter(F.size("vector") != 768).count() == 0
    again = Q.embed_text(spark, odd_dir).withColumnRenamed("vector", "v2")
    assert emb.join(again, "text").filter(F.col("vector") != F.col("v2")).count() == 0


def test_completions_record_the_model(spark, odd_dir):
    out = Q.complete_prompt(spark, odd_dir, model_name="local-rules-v2")
    assert {r[0] for r in out.select("model_name").distinct().collect()} == {"local-rules-v2"}
    orders = Q.current_orders(spark, odd_dir)
    assert out.count() == orders.count()
    nulls = orders.filter("o_comment is null").count()
    assert out.filter("completion is null and error is null").count() == nulls


def test_nearest_matches_brute_force(spark):
    import math
    import random
    from opsight.operators.vectors import nearest, pair_distances
    rnd = random.Random(2)
    corpus = [(i, [float(rnd.randint(0, 3)) for _ in range(3)], i % 4) for i in range(300)]
    corpus += [(300, None, 0), (301, [1.0, 2.0], 1)]  # a null vector and a shorter one
    qs = [(0, [1.0, 1.0, 1.0]), (1, [0.0, 3.0, 2.0]), (2, None), (3, [1.0, 2.0])]
    c = spark.createDataFrame(corpus, "vec_id long, embedding array<float>, label int").repartition(4)
    q = spark.createDataFrame(qs, "vec_id long, embedding array<float>")
    got = {(r.question_id, r.rank): (r.vec_id, r.distance) for r in nearest(q, c, 5, "vec_id", "embedding", "vec_id", "embedding").collect()}
    for qid, qv in qs:
        cands = sorted((math.dist(qv, v), cid) for cid, v, _ in corpus if qv is not None and v is not None and len(v) == len(qv))
        for rank, (d, cid) in enumerate(cands[:5], start=1):
            assert got[(qid, rank)][0] == cid and abs(got[(qid, rank)][1] - d) < 1e-12
        assert not any(key[0] == qid and key[1] > len(cands[:5]) for key in got)
    chunked = nearest(q, c, 5, "vec_id", "embedding", "vec_id", "embedding", max_broadcast=3)
    assert {(r.question_id, r.rank): (r.vec_id, r.distance) for r in chunked.collect()} == got
    pairs = pair_distances(q, c, "vec_id", "embedding", "vec_id", "embedding")
    assert pairs.count() == len(qs) * len(corpus)
    assert pairs.filter("question_id = 2 and distance is not null").count() == 0
