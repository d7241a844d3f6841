"""Quality classifier by co-training on two views of a document.

One classifier sees the words of the text, the other how the document looks from outside: its
language, source, length and mix of characters. In each round, every classifier labels the
unlabelled documents it is surest of for the other one. Their scores are then calibrated and
combined on labelled documents that neither has seen. Training uses a bounded sample; all
documents are scored where they lie.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.llm.tables import corpus_table, if_small, stored

ENDS = b".,;:?!\"'()"  # dropped from words; other marks keep a word apart from its clean form
UPPER, LOWER = bytes(range(65, 91)), bytes(range(97, 123))
MARKS = b"!\"#$%&'()*+-/:;<=>?@[\\]^_`{|}~0123456789"
STEPS, RATE, PENALTY = 200, 0.1, 1e-3


def text_view(text: str) -> tuple[set[bytes], list[float]]:
    """Distinct words with A-Z in lower case, and how far words repeat."""
    words = text.encode().lower().translate(None, ENDS).split()
    distinct, n = set(words), max(len(words), 1)
    repeats = sum(map(operator.eq, words, words[1:])) / n
    return distinct, [repeats, math.log(n / max(len(distinct), 1)), sum(map(len, words)) / n / 10]


def page_view(text: str, lang: str | None, source: str | None) -> tuple[set[bytes], list[float]]:
    """Language and source, length, and shares of capitals, other letters, marks and lines."""
    data = text.encode()
    n = max(len(data), 1)
    shares = [1 - len(data.translate(None, kind)) / n for kind in (UPPER, LOWER, MARKS)]
    return {f"lang={lang}".encode(), f"source={source}".encode()}, [math.log1p(len(data)) / 10, *shares, 10 * data.count(b"\n") / n]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class View:
    """A logistic regression over marks (words, language, source) and a few numbers."""

    marks: dict[bytes, int]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    numbers: np.ndarray = field(default_factory=lambda: np.zeros(0))
    centre: np.ndarray = field(default_factory=lambda: np.zeros(0))
    scale: np.ndarray = field(default_factory=lambda: np.ones(0))
    base: float = 0.0

    def fit(self, marks: list[np.ndarray], numbers: np.ndarray, good: np.ndarray) -> None:
        """Full-batch gradient steps with per-weight step sizes."""
        rows = np.repeat(np.arange(len(marks)), [len(m) for m in marks])
        cols = np.concatenate([*marks, np.empty(0)]).astype(np.int64)
        self.centre, self.scale = numbers.mean(0), numbers.std(0) + 1e-6
        x, n, d = (numbers - self.centre) / self.scale, len(good), len(self.marks)
        w = np.zeros(d + x.shape[1] + 1)
        mean, square = np.zeros_like(w), np.zeros_like(w)
        for step in range(1, STEPS + 1):
            logit = np.bincount(rows, w[cols], n) + x @ w[d:-1] + w[-1]
            miss = (sigmoid(logit) - good) / n
            slope = np.concatenate([np.bincount(cols, miss[rows], d), x.T @ miss, [miss.sum()]]) + PENALTY * w / max(d, 1) ** 0.5
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
            w -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        self.weights, self.numbers, self.base = w[:d], w[d:-1], float(w[-1])

    def logits(self, marks: list[np.ndarray], numbers: np.ndarray) -> np.ndarray:
        own = np.array([self.weights[m].sum() for m in marks])
        return own + (numbers - self.centre) / self.scale @ self.numbers + self.base

    def found(self, marks: set[bytes]) -> np.ndarray:
        return np.array(sorted(map(self.marks.__getitem__, self.marks.keys() & marks)), np.int64)


@dataclass
class QualityModel:
    """Two trained views and the weights that combine their logits."""

    text: View
    page: View
    combined: np.ndarray

    def scores(self, texts: list[str], langs: list, sources: list) -> tuple[np.ndarray, ...]:
        """Probability of a good document by the text, by the page and by both."""
        by_view = []
        for view, seen in ((self.text, map(text_view, texts)), (self.page, map(page_view, texts, langs, sources))):
            # one text's words at a time; of each, only the numbers of known marks are kept
            marks, numbers = zip(*((view.found(m), n) for m, n in seen))
            by_view.append(view.logits(marks, np.array(numbers)))
        both = by_view[0] * self.combined[0] + by_view[1] * self.combined[1] + self.combined[2]
        return *map(sigmoid, by_view), sigmoid(both)


def calibrated(logits: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights and base that turn the views' logits into one probability."""
    view = View({})
    view.fit([np.empty(0)] * len(good), logits, good)
    weights = view.numbers / view.scale
    return np.append(weights, view.base - view.centre @ weights)


def co_train(views: list[View], marks: list[list[np.ndarray]], numbers: list[np.ndarray], good: np.ndarray,
             rounds: int, sure: float) -> None:
    """Fit both views; ``good`` is 1, 0, or NaN for an unlabelled row.

    In each round, each view labels for the other the rows it gives a probability beyond
    ``sure``, good or bad, in the proportion of the labelled rows.
    """
    unlabelled, share = np.flatnonzero(np.isnan(good)), np.nanmean(good)
    odds = (1 - share) / max(share, 1e-9)
    labels = [good.copy(), good.copy()]
    for _ in range(rounds + 1):
        for view, m, x, y in zip(views, marks, numbers, labels):
            rows = np.flatnonzero(~np.isnan(y))
            view.fit([m[i] for i in rows], x[rows], y[rows])
        labels = [good.copy(), good.copy()]
        for i, view in enumerate(views):
            p = sigmoid(view.logits([marks[i][j] for j in unlabelled], numbers[i][unlabelled]))
            order = unlabelled[np.argsort(p, kind="stable")]
            n_bad = min((p < 1 - sure).sum(), int((p > sure).sum() * odds) + 1)
            n_good = min((p > sure).sum(), int(n_bad / max(odds, 1e-9)))
            labels[1 - i][order[:n_bad]] = 0
            labels[1 - i][order[len(order) - n_good:]] = 1


def train_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, n_words: int = 1_000,
                  rounds: int = 2, sure: float = 0.97) -> QualityModel | None:
    """Fit the model on about ``sample_rows`` documents, chosen by a hash.

    Up to half of them are labelled ones, so that few labels in a large corpus are all used.
    A document is good if ``quality`` is 1 and ``toxic`` is 0; if a document has several
    labels, the worst one counts. The ``n_words`` words that tell most about the label are
    used. A fourth of the labelled sample is held out to combine the views. Returns None if
    no document is labelled. Null texts count as empty.
    """
    docs = docs.select("doc_id", "text", "lang", "source")

    def drawn(of: int):
        share = min(1.0, sample_rows / 2 / max(of, 1))
        return F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) < int(share * (1 << 40))

    verdicts = (labels.select("doc_id", "quality", "toxic").dropna().groupBy("doc_id")
                .agg(F.min(((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int")).alias("good")))
    verdicts = if_small(stored(verdicts))
    n_labelled = docs.select("doc_id").join(verdicts, "doc_id").count()
    columns = ["doc_id", F.coalesce("text", F.lit("")).alias("text"), "lang", "source", "good"]
    others = docs.where(drawn(docs.count() - n_labelled)).join(verdicts, "doc_id", "left").where("good is null")
    rows = stored(docs.where(drawn(n_labelled)).join(verdicts, "doc_id").select(columns).union(others.select(columns)))

    @F.pandas_udf("array<binary>")
    def words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: list(text_view(t)[0]))

    labelled = rows.where("good is not null")
    n, n_good = labelled.agg(F.count("*"), F.coalesce(F.sum("good"), F.lit(0))).first()
    if not n:
        return None
    both = F.col("a") * (n - n_good - F.col("b")) - F.col("b") * (n_good - F.col("a"))
    seen = F.col("a") + F.col("b")
    telling = (labelled.select("good", F.explode(words("text")).alias("word")).groupBy("word")
               .agg(F.sum("good").alias("a"), F.sum(1 - F.col("good")).alias("b")).where(seen >= 5)
               .orderBy(F.desc(both * both / (seen * (n - seen + 1))), "word").limit(n_words))
    marks = {bytes(r["word"]): i for i, r in enumerate(telling.collect())}

    @F.pandas_udf("array<int>")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [marks[w] for w in marks.keys() & text_view(t)[0]])

    @F.pandas_udf("array<double>")
    def shape(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: text_view(t)[1] + page_view(t, None, None)[1])

    data = rows.select("doc_id", "lang", "source", "good", found("text").alias("marks"), shape("text").alias("shape")).toPandas()
    data = data.sort_values(["doc_id", "good"], ignore_index=True)
    numbers = np.stack(data["shape"].to_list())
    outside = [page_view("", *x)[0] for x in zip(data["lang"], data["source"])]
    views = [View(marks), View({m: i for i, m in enumerate(sorted({m for ms in outside for m in ms}))})]
    found_marks = [[np.asarray(m, np.int64) for m in data["marks"]], [views[1].found(m) for m in outside]]
    split_numbers = [numbers[:, :3], numbers[:, 3:]]
    good = data["good"].to_numpy(float)
    held = ~np.isnan(good) & (np.random.default_rng(0).random(len(good)) < 0.25)
    if held.all() or not (~np.isnan(good) & ~held).any():
        held[:] = False
    train = np.flatnonzero(~held)
    co_train(views, [[m[i] for i in train] for m in found_marks], [x[train] for x in split_numbers], good[train],
             rounds, sure)
    test = np.flatnonzero(held if held.any() else ~np.isnan(good))
    logits = np.stack([v.logits([m[i] for i in test], x[test])
                       for v, m, x in zip(views, found_marks, split_numbers)], 1)
    return QualityModel(*views, calibrated(logits, good[test]))


SCORES = "struct<text_score:double,page_score:double,quality_score:double>"


def quality_scores(spark: SparkSession, model: QualityModel | None) -> Column:
    """Scores of a row with text, lang and source: probabilities of a good document; null without a model."""
    if model is None:
        return F.lit(None).cast(SCORES)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(SCORES)
    def scored(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, langs, sources in batches:
            if len(texts):
                found = shared.value.scores(texts, langs, sources)
                yield pd.DataFrame(dict(zip(("text_score", "page_score", "quality_score"), found)))

    return scored(F.coalesce("text", F.lit("")), "lang", "source")


def is_accepted(scores: Column, threshold: float = 0.75) -> Column:
    return F.coalesce(scores["quality_score"] >= threshold, F.lit(True))


def score_quality(docs: DataFrame, model: QualityModel | None, threshold: float = 0.75) -> DataFrame:
    """Add text_score, page_score, quality_score (probabilities of a good document) and accepted.

    Every row is scored on its whole text; a null text counts as empty. Without a model, scores
    are null and all documents are accepted. Columns that already have these names are replaced.
    """
    out = docs.withColumn("_scores", quality_scores(docs.sparkSession, model))
    names = {name: F.col(f"_scores.{name}") for name in ("text_score", "page_score", "quality_score")}
    return out.withColumns({**names, "accepted": is_accepted(F.col("_scores"), threshold)}).drop("_scores")


def good_documents(docs: DataFrame, model: QualityModel | None, threshold: float = 0.75) -> DataFrame:
    """The rows that the model accepts, with their own columns only; all of them without a model."""
    return docs.where(is_accepted(quality_scores(docs.sparkSession, model), threshold))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of every document, and whether it is good enough to train on."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    model = train_quality(docs, corpus_table(spark, tables_dir, "labels"))
    return score_quality(docs, model).drop("text", "lang", "source")
