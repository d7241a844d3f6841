"""Evaluation of 0/1 predictions and scores, computed as distributed aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def classification_report(df: DataFrame, label_col: str, pred_col: str) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means.

    One aggregate pass builds the confusion counts; the report rows are derived from that
    single row. A ratio with a zero denominator is 0.
    """
    lab, pred = F.col(label_col), F.col(pred_col)
    c = df.agg(
        F.count_if((lab == 1) & (pred == 1)).alias("tp"), F.count_if((lab == 0) & (pred == 1)).alias("fp"),
        F.count_if((lab == 1) & (pred == 0)).alias("fn"), F.count_if((lab == 0) & (pred == 0)).alias("tn"))
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    def f1(p, r):
        return F.when((p + r) == 0, F.lit(0.0)).otherwise(F.lit(2.0) * p * r / (p + r))
    s1, s0 = tp + fn, tn + fp
    wavg = lambda a, b: _ratio(a * s0 + b * s1, n)
    def row(name, p, r, f, support):
        return F.struct(F.lit(name).alias("class"), p.cast("double").alias("precision"), r.cast("double").alias("recall"),
                        f.cast("double").alias("f1_score"), support.cast("bigint").alias("support"))
    rows = F.array(
        row("0", p0, r0, f1(p0, r0), s0),
        row("1", p1, r1, f1(p1, r1), s1),
        row("accuracy", F.lit(None), F.lit(None), _ratio(tp + tn, n), n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1(p0, r0) + f1(p1, r1)) / 2, n),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f1(p0, r0), f1(p1, r1)), n),
    )
    return c.select(F.inline(rows))


def roc_auc(df: DataFrame, label_col: str, score_col: str, ranges: int | None = None) -> DataFrame:
    """Area under the ROC curve (ties count one half), with positive and negative counts.

    AUC = sum over positives of (negatives scored lower + half the negatives scored equal),
    divided by positives x negatives. Scores are reduced to distinct values with per-value
    counts and cut into score ranges at approximate quantiles; the negatives below a value
    are a running sum inside its range plus the totals of all lower ranges. No step orders
    all scores in one task.
    """
    spark = df.sparkSession
    ranges = ranges or max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    lab = F.col(label_col)
    per = (df.filter(F.col(score_col).isNotNull() & lab.isNotNull())
           .groupBy(F.col(score_col).cast("double").alias("s"))
           .agg(F.count_if(lab == 1).alias("pos"), F.count_if(lab == 0).alias("neg")))
    cuts = sorted(set(per.approxQuantile("s", [i / ranges for i in range(1, ranges)], 1.0 / (4 * ranges))))
    bounds = F.array(*[F.lit(float(c)) for c in cuts]) if cuts else F.array().cast("array<double>")
    ranged = per.withColumn("r", F.size(F.filter(bounds, lambda b: b < F.col("s"))))
    lower = Window.partitionBy("r").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("neg_below", F.coalesce(F.sum("neg").over(lower), F.lit(0)))
    totals = ranged.groupBy("r").agg(F.sum("neg").alias("rneg"))
    # one row per range: a whole-frame window over it is bounded by ``ranges``
    offsets = totals.withColumn(
        "off", F.coalesce(F.sum("rneg").over(Window.orderBy("r").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    joined = local.join(F.broadcast(offsets.select("r", "off")), "r")
    contrib = F.col("pos").cast("double") * (F.col("neg_below") + F.col("off") + F.col("neg") * 0.5)
    agg = joined.agg(F.sum(contrib).alias("num"), F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    return agg.select(
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("num") / (F.col("positives").cast("double") * F.col("negatives").cast("double"))).alias("auc"),
        F.coalesce(F.col("positives"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("bigint").alias("negatives"))


def score_quantile(df: DataFrame, score_col: str, q: float, group_col: str | None = None, accuracy: int = 100_000) -> DataFrame:
    """Approximate q-quantile of scores (mergeable sketch), overall and optionally per group.

    With ``group_col`` the result has one row per group plus a row with a null group over
    all rows.
    """
    aggs = [F.percentile_approx(score_col, q, accuracy).alias("threshold"), F.count(F.lit(1)).alias("rows")]
    if group_col is None:
        return df.agg(*aggs)
    return df.rollup(group_col).agg(*aggs)
