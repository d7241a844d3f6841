"""Text-model operators: batch inference over a column with a pluggable backend.

Each operator is an iterator pandas UDF: the backend is built once per task from its
factory, called once per Arrow batch on the non-null inputs, and a failing batch falls
back to per-row calls retried a bounded number of times. A row that still fails gets a
null result and a non-null ``error``; a null input gives a null result without a call.
Results that several queries read should be stored first, since Spark may evaluate a
plan more than once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsight.functions.textmodels import CONTEXT_MARK, QUESTION_MARK, SENTIMENT_INSTRUCTION, TextBackend, local_backend
from opsight.functions.vectors import vector_array

RETRIES = 2
EMBED_ROWS = 500
LABELS = ("Positive", "Negative", "Neutral")


def _call_with_retries(fn, values: list, retries: int):
    try:
        return list(fn(values)), [None] * len(values)
    except Exception:
        results, errors = [], []
        for v in values:
            for attempt in range(retries + 1):
                try:
                    results.append(fn([v])[0])
                    errors.append(None)
                    break
                except Exception as err:
                    if attempt == retries:
                        results.append(None)
                        errors.append(f"{type(err).__name__}: {err}")
        return results, errors


def _text_udf(method: str, factory: Callable[[], TextBackend], retries: int, **kwargs):
    @F.pandas_udf("value string, error string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        backend = factory()
        fn = lambda xs: getattr(backend, method)(xs, **kwargs)
        for s in batches:
            value, error = [None] * len(s), [None] * len(s)
            idx = np.flatnonzero(s.notna().to_numpy())
            if idx.size:
                res, err = _call_with_retries(fn, s.iloc[idx].tolist(), retries)
                for j, i in enumerate(idx):
                    value[i] = None if res[j] is None else str(res[j])
                    error[i] = err[j]
            yield pd.DataFrame({"value": pd.Series(value, dtype=object), "error": pd.Series(error, dtype=object)})
    return run


def text_call(col: Column, method: str, factory: Callable[[], TextBackend] = local_backend,
              retries: int = RETRIES, **kwargs) -> Column:
    """A struct<value, error> column from one backend method applied to ``col``."""
    return _text_udf(method, factory, retries, **kwargs)(col)


def complete(col: Column, factory=local_backend, retries: int = RETRIES) -> Column:
    return text_call(col, "complete", factory, retries)


def summarize(col: Column, factory=local_backend, retries: int = RETRIES) -> Column:
    return text_call(col, "summarize", factory, retries)


def translate(col: Column, source: str = "en", target: str = "fr", factory=local_backend, retries: int = RETRIES) -> Column:
    return text_call(col, "translate", factory, retries, source=source, target=target)


def sentiment(col: Column, factory=local_backend) -> Column:
    """Sentiment score in [-1, 1]; null text gives null."""
    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        backend = factory()
        for s in batches:
            out = pd.Series(np.nan, index=s.index)
            mask = s.notna()
            if mask.any():
                out[mask] = np.clip(np.asarray(backend.sentiment(s[mask].tolist()), dtype=float), -1.0, 1.0)
            yield out
    v = run(col)
    return F.when(col.isNotNull(), v)


def embed(col: Column, dim: int = 768, factory=local_backend) -> Column:
    """``array<float>`` embedding of width ``dim``; null text gives a null vector.

    Vectors go to Spark as one flat Arrow buffer, filled by EMBED_ROWS texts at a time.
    """
    @F.arrow_udf("array<float>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        backend = factory()
        for texts in batches:
            given = texts.drop_null()
            vectors = np.empty((len(given), dim), dtype=np.float32)
            for start in range(0, len(given), EMBED_ROWS):
                vectors[start:start + EMBED_ROWS] = backend.embed(given[start:start + EMBED_ROWS].to_pylist(), dim)
            yield vector_array(vectors, texts.is_valid().to_numpy(zero_copy_only=False))
    return F.when(col.isNotNull(), run(col))


def backend_name(factory=local_backend) -> str:
    return factory().name


def sentiment_label(score: Column) -> Column:
    """Positive above 0.2, Negative below -0.2, otherwise (null included) Neutral."""
    return F.when(score > 0.2, "Positive").when(score < -0.2, "Negative").otherwise("Neutral")


def normalise_label(reply: Column) -> Column:
    """Reply trimmed of white space and trailing punctuation, matched to the label set."""
    word = F.regexp_replace(reply, r"^\s+|[\p{Punct}\s]+$", "")
    cap = F.concat(F.upper(F.substring(word, 1, 1)), F.lower(F.substring(word, 2, 1 << 20)))
    return F.when(F.lower(word).isin([l.lower() for l in LABELS]), cap)


def prompt(instruction: str, context: Column, question: str | None = None) -> Column:
    """Instruction, question and context in the order that backends expect; null for a null context."""
    asked = "" if question is None else QUESTION_MARK + question
    return F.concat(F.lit(instruction + asked + CONTEXT_MARK), context)


def classify_prompt(text: Column) -> Column:
    return prompt(SENTIMENT_INSTRUCTION, text)


def with_text_result(df: DataFrame, struct_col: str, value_name: str, error_name: str = "error") -> DataFrame:
    return df.withColumns({value_name: F.col(f"{struct_col}.value"), error_name: F.col(f"{struct_col}.error")}).drop(struct_col)
