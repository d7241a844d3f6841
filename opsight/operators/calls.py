"""Operators on the contact-centre call table.

Calls may be delivered twice; copies share a ``call_id`` and are identical, so every job
first keeps one row per ``call_id``. Filters that select a dataset split are written on
``call_start_ts`` itself so that Parquet row-group statistics can skip data before the
de-duplicating shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsight.functions import draws

# Nine anomaly features, in model order.
CALL_FEATURES = [
    "handle_time_sec", "km_time_sec", "after_call_work_sec", "hold_time_sec",
    "km_search_count", "km_articles_viewed", "agent_tenure_months", "hour_of_day", "day_of_week",
]

# Split cut-offs: TRAIN before the first, TEST before the second, PROD from the second on.
TRAIN_END = "2024-09-01"
TEST_END = "2024-11-01"

# Call types with (handle seconds range, knowledge-search seconds range), bounds inclusive.
CALL_TYPE_DURATIONS = {
    "GENERAL_INQUIRY": ((240, 480), (0, 120)),
    "BILLING": ((300, 720), (30, 240)),
    "TECH_SUPPORT": ((480, 1200), (60, 420)),
    "ACCOUNT_UPDATE": ((180, 360), (0, 90)),
    "COMPLAINT": ((600, 1500), (30, 240)),
}
# Category weights of generated calls.
CALL_TYPE_WEIGHTS = [("GENERAL_INQUIRY", 0.25), ("BILLING", 0.20), ("TECH_SUPPORT", 0.30),
                     ("ACCOUNT_UPDATE", 0.15), ("COMPLAINT", 0.10)]
HANDLE_TYPE_WEIGHTS = [("STANDARD", 0.65), ("TRANSFER", 0.15), ("ESCALATED", 0.12),
                       ("CALLBACK", 0.05), ("ABANDONED", 0.03)]
CHANNEL_WEIGHTS = [("PHONE", 0.70), ("CHAT", 0.20), ("EMAIL", 0.10)]

ANOMALY_REASON = "ExtremeLongHandleTime"
NORMAL_REASON = "Normal"


def _ts_literal(day: str) -> Column:
    return F.lit(day).cast("timestamp_ntz")


def distinct_calls(calls: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``call_id``, optionally projecting first.

    Copies of a call are identical in every column, so a plain ``distinct`` of the
    projected columns keeps one row per call; it runs as a hash aggregate with a map-side
    partial step, where keeping the first row per key would need a sort-based aggregate.
    """
    if columns is not None:
        calls = calls.select(*dict.fromkeys(["call_id", *columns]))
    return calls.distinct()


def split_label(date_col="call_date", train_end: str = TRAIN_END, test_end: str = TEST_END) -> Column:
    """TRAIN before ``train_end``, TEST before ``test_end``, otherwise PROD (null dates too)."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return (F.when(d < F.lit(train_end).cast("date"), "TRAIN")
            .when(d < F.lit(test_end).cast("date"), "TEST")
            .otherwise("PROD"))


def split_filter(split: str, ts_col: str = "call_start_ts", train_end: str = TRAIN_END, test_end: str = TEST_END) -> Column:
    """Predicate selecting one split, on the raw timestamp so the scan can use it."""
    ts = F.col(ts_col)
    if split == "TRAIN":
        return ts < _ts_literal(train_end)
    if split == "TEST":
        return (ts >= _ts_literal(train_end)) & (ts < _ts_literal(test_end))
    if split == "PROD":
        return ts.isNull() | (ts >= _ts_literal(test_end))
    raise ValueError(f"unknown split {split!r}")


def with_calendar(df: DataFrame, ts_col: str = "call_start_ts") -> DataFrame:
    """Add call_date, year_month ('yyyy-MM'), day_of_week (Sunday = 0) and hour_of_day."""
    ts = F.col(ts_col)
    return df.withColumns({
        "call_date": F.to_date(ts),
        "year_month": F.date_format(ts, "yyyy-MM"),
        "day_of_week": (F.dayofweek(ts) - 1).cast("int"),
        "hour_of_day": F.hour(ts).cast("int"),
    })


def with_end_time(df: DataFrame) -> DataFrame:
    """call_end_ts = start + handle + after-call work, the sum rounded half up to seconds."""
    seconds = F.round(F.col("handle_time_sec").cast("decimal(14,2)") + F.col("after_call_work_sec"), 0).cast("bigint")
    return df.withColumn("call_end_ts", F.timestamp_add("SECOND", seconds, F.col("call_start_ts")))


def with_split(df: DataFrame, train_end: str = TRAIN_END, test_end: str = TEST_END) -> DataFrame:
    if "call_date" not in df.columns:
        df = df.withColumn("call_date", F.to_date("call_start_ts"))
    return df.withColumn("dataset_split", split_label("call_date", train_end, test_end))


def with_outcomes(df: DataFrame, label_col: str = "is_anomaly") -> DataFrame:
    """is_resolved is 0 for abandoned or anomalous calls; is_escalated is 1 for escalated or anomalous."""
    ht, lab = F.col("call_handle_type"), F.col(label_col)
    anomalous = F.coalesce(lab == 1, F.lit(False))
    unresolved = F.coalesce(ht == "ABANDONED", F.lit(False)) | anomalous
    escalated = F.coalesce(ht == "ESCALATED", F.lit(False)) | anomalous
    return df.withColumns({
        "is_resolved": F.when(unresolved, 0).otherwise(1),
        "is_escalated": F.when(escalated, 1).otherwise(0),
    })


def feature_vector(columns: list[str] = CALL_FEATURES) -> Column:
    """The features as one ordered ``array<double>``; nulls stay in place."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def with_features(df: DataFrame, out: str = "features") -> DataFrame:
    if "hour_of_day" not in df.columns or "day_of_week" not in df.columns:
        df = with_calendar(df)
    return df.withColumn(out, feature_vector())


def category_durations(df: DataFrame, seed: int = 42, key: str = "call_id") -> DataFrame:
    """Draw base handle and knowledge-search seconds from ranges that depend on call_type."""
    handle, km = None, None
    for ctype, ((hlo, hhi), (klo, khi)) in CALL_TYPE_DURATIONS.items():
        cond = F.col("call_type") == ctype
        h = draws.uniform_int(key, "base_handle", hlo, hhi, seed)
        k = draws.uniform_int(key, "base_km", klo, khi, seed)
        handle = F.when(cond, h) if handle is None else handle.when(cond, h)
        km = F.when(cond, k) if km is None else km.when(cond, k)
    return df.withColumns({"base_handle_sec": handle.cast("int"), "base_km_sec": km.cast("int")})


def tenure_factor(months="agent_tenure_months") -> Column:
    """min(1.5, max(0.9, 1.5 - months / 100)), exact in hundredths."""
    m = F.col(months) if isinstance(months, str) else months
    hundredths = F.least(F.lit(150), F.greatest(F.lit(90), F.lit(150) - m))
    factor = (hundredths.cast("decimal(5,0)") / F.lit(100).cast("decimal(5,0)")).cast("decimal(5,2)")
    return F.when(m.isNotNull(), factor)


def tenure_adjust(df: DataFrame) -> DataFrame:
    """Scale handle and knowledge-search seconds by the tenure factor, rounded half up to 0.01."""
    f = tenure_factor()
    def scaled(c):
        return F.round(F.col(c).cast("decimal(14,2)") * f, 2).cast("double")
    return df.withColumns({
        "tenure_factor": f.cast("double"),
        "adjusted_handle_sec": scaled("handle_time_sec"),
        "adjusted_km_sec": scaled("km_time_sec"),
    })


def inject_anomalies(df: DataFrame, rate: float = 0.10, seed: int = 42, key: str = "call_id",
                     handle_col: str = "handle_time_sec") -> DataFrame:
    """With probability ``rate`` per call: handle x 4 + U{600..1800}, label 1, long-handle reason.

    One draw decides value, label and reason together.
    """
    hit = draws.uniform(key, "anomaly", seed) < F.lit(rate)
    extra = draws.uniform_int(key, "anomaly_extra", 600, 1800, seed)
    return df.withColumns({
        "injected_handle_sec": F.when(hit, F.col(handle_col) * 4 + extra).otherwise(F.col(handle_col)).cast("double"),
        "injected_label": F.when(hit, 1).otherwise(0),
        "injected_reason": F.when(hit, F.lit(ANOMALY_REASON)).otherwise(F.lit(NORMAL_REASON)),
    })


def usage_counts(df: DataFrame, seed: int = 42, key: str = "call_id", km_col: str = "km_time_sec") -> DataFrame:
    """Searches = max(1, ceil(s/60) + U{0..2}), articles = max(1, ceil(s/120) + U{0..1}); 0 stays 0."""
    s = F.col(km_col)
    j = draws.uniform_int(key, "searches", 0, 2, seed)
    i = draws.uniform_int(key, "articles", 0, 1, seed)
    # greatest() skips nulls, so a null time is handled before it
    searches = F.when(s.isNull(), None).when(s == 0, 0).otherwise(F.greatest(F.lit(1), F.ceil(s / 60).cast("int") + j))
    articles = F.when(s.isNull(), None).when(s == 0, 0).otherwise(F.greatest(F.lit(1), F.ceil(s / 120).cast("int") + i))
    return df.withColumns({"searches": searches.cast("int"), "articles": articles.cast("int")})


def standin_score(handle_col: str = "handle_time_sec") -> Column:
    """A fixed score used where a report is checked without a fitted model: (handle - 1700) / 1000."""
    return (F.col(handle_col) - F.lit(1700)) / F.lit(1000)


SCORE_UNITS_PER_ONE = 100_000  # the stand-in score is a fixed-point decimal with 5 places


def with_standin_score(df: DataFrame) -> DataFrame:
    """Add the stand-in score, its 0/1 flag, and the score as a whole number of 1e-5 units.

    Handle times are whole hundredths of a second, so the score is an exact 5-place
    decimal; ``anomaly_score_units`` lets means be computed exactly (an integer sum and one
    division) instead of depending on the order in which doubles are added.
    """
    units = F.round((F.col("handle_time_sec") - F.lit(1700)) * F.lit(100)).cast("bigint")
    return df.withColumns({"anomaly_score": standin_score(), "anomaly_score_units": units}).withColumn(
        "pred_is_anomaly", F.when(F.col("anomaly_score") > 0, 1).otherwise(0))


def split_calls(calls: DataFrame, split: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct calls of one split."""
    return distinct_calls(calls.filter(split_filter(split)), columns)
