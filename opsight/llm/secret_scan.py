"""Secret scan: fixed patterns, plus strings that zstandard can't compress in their context.

A key or password is random, so it adds nearly all its information to a compressed text, while
names and words repeat what the surrounding text and common identifiers hold. Each candidate
before or after a telling word is measured by the bytes it adds to its surroundings, compressed
with a dictionary of identifiers.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.llm.tables import corpus_table, free_name

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
SENSITIVE = ("passw", "pwd", "secret", "token", "key", "auth", "bearer", "credential", "private", "signature",
             "session", "cookie", "akia")
CONTEXT = re.compile("|".join(SENSITIVE), re.IGNORECASE | re.ASCII)
VALUE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
NEAR, AROUND = 80, 300  # characters: between a telling word and a candidate, and of context on each side
# bits that a character of a secret adds at least: one of letters and digits, and one of either alone, as rare long
# words add up to 6
MIXED_BITS, PLAIN_BITS = 3.6, 7.0
IDENTIFIERS = """abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 00000000 11111111 12345678 deadbeef
access_token refresh_token client_secret client_id api_key apikey secret_key private_key public_key password username
authorization Bearer session_id cookie signature credentials connection_string localhost example placeholder changeme
import from return function class const static public private string integer boolean default config settings
environment production development test version number value index count length size type name path file http https
BEGIN END PUBLIC PRIVATE KEY CERTIFICATE getElementById addEventListener toString setAttribute readFileSync
""".encode()


class Novelty:
    """Compressed bits that a string adds to its surroundings."""

    def __init__(self):
        primed = zstandard.ZstdCompressionDict(IDENTIFIERS, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=9, dict_data=primed, write_content_size=False)

    def bits(self, text: str, start: int, end: int) -> float:
        around = (text[max(0, start - AROUND):start] + "\n" + text[end:end + AROUND] + "\n").encode()
        value = text[start:end].encode()
        added = len(self.compressor.compress(around + value)) - len(self.compressor.compress(around))
        return 8 * added / len(value)


def find_secrets(text: str, novelty: Novelty) -> list[tuple[int, int, int]]:
    """(start, end, kind number) of all spans in a text, in order; ends are exclusive.

    A span of a fixed pattern is its whole match; kinds may overlap. A novel string is reported
    only where no fixed pattern covers it.
    """
    lower = text.lower()
    spans = [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    if not any(word in lower for word in SENSITIVE):
        return spans
    spans += [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    spans.sort()
    starts, farthest = [s for s, _, _ in spans], list(accumulate((e for _, e, _ in spans), max))
    telling = [word.start() for word in CONTEXT.finditer(text)]
    for found in VALUE.finditer(text):
        start, end = found.span()
        word, before = bisect_left(telling, start - NEAR), bisect_left(starts, end)
        if word == len(telling) or telling[word] >= end + NEAR or before and farthest[before - 1] > start:
            continue
        mixed = any(c.isdigit() for c in found[0]) and any(c.isalpha() for c in found[0])
        if novelty.bits(text, start, end) >= (MIXED_BITS if mixed else PLAIN_BITS):
            spans.append((start, end, 3))
    return sorted(spans, key=lambda s: (s[0], s[2]))


def redacted(text: str, spans: list[tuple[int, int, int]], mark: str = "[SECRET]") -> str:
    """The text with each stretch of overlapping spans replaced by a mark."""
    parts, at, covered = [], 0, 0
    for start, end, _ in spans:
        if start >= covered:
            parts += [text[at:start], mark]
        covered = max(covered, end)
        at = covered
    return "".join([*parts, text[at:]])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets`` to each row: an array of (kind, start, end) in code points, by start.

    Whole texts are scanned. A null or empty text gives an empty array. A column ``secrets`` that
    the rows have already is replaced.
    """
    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        novelty = Novelty()
        for texts in batches:
            yield pd.Series([[{"kind": KINDS[k], "start": s, "end": e} for s, e, k in find_secrets(t or "", novelty)]
                             for t in texts], dtype=object)

    return docs.withColumn("secrets", spans("text"))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The same rows with secrets in ``text`` replaced by a mark and ``n_chars`` to match.

    Texts without secrets, null ones included, stay as they are.
    """
    @F.pandas_udf("string")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        novelty = Novelty()
        for texts in batches:
            yield texts.map(lambda t: redacted(t, find_secrets(t, novelty)) if t else t)

    new = free_name(docs, "_clean")
    cleaned = docs.withColumn(new, clean("text"))
    changed = ~F.col(new).eqNullSafe(F.col("text"))
    return cleaned.select(*[
        F.col(new).alias("text") if c == "text" else
        F.when(changed, F.char_length(new)).otherwise(F.col("n_chars")).cast(kind).alias("n_chars")
        if c == "n_chars" else F.col(f"`{c}`") for c, kind in docs.dtypes])


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of secrets in each document."""
    scanned = scan_secrets(corpus_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def joined(base_only: bool):
        chosen = F.filter("secrets", lambda s: s["kind"] != "novel") if base_only else F.col("secrets")
        return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return scanned.select("doc_id", *map(count, KINDS[:3]), F.sha2(joined(True), 256).alias("base_sha256"),
                          joined(False).alias("spans"), count("novel"))
