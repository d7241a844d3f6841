"""Personal data in texts: e-mail, IP, card and phone numbers, disguised ones included.

Two passes look for the same identifiers: one over the text as it is, one over a plain form in
which look-alike letters, foreign digits, spelled digits and words for "at" and "dot" are
rewritten. The rewriting keeps account of what each character came from, so that all spans
refer to the original text.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.llm.secret_scan import redacted
from opsight.llm.tables import corpus_table

KINDS = ("email", "ip", "card", "phone")
MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGITS = re.compile("[^0-9]+")

# letters that look like Latin ones, Cyrillic and Greek
LOOKALIKES = dict(zip("АВЕЅІЈКМНОРСТХУаеѕіјорсухԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοαν", "ABESIJKMHOPCTXYaesijopcyxdqwABEZHIKMNOPTYXoav"))
DIGIT_WORDS = {word: str(digit) for words in (
    "zero one two three four five six seven eight nine", "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf", "cero uno dos tres cuatro cinco seis siete ocho nueve",
) for digit, word in enumerate(words.split())} | {"oh": "0"}
DIGIT = "(?:" + "|".join(sorted(DIGIT_WORDS, key=len, reverse=True)) + ")"
BRACKETED_AT = r"[\[({<]\s{0,3}(?:at|@)\s{0,3}[\])}>]"
BRACKETED_DOT = r"[\[({<]\s{0,3}(?:dot|punkt|point|punto|\.)\s{0,3}[\])}>]"
INVISIBLE = "[\u00ad\u200b-\u200f\u2060\ufeff]"
DISGUISE = re.compile(rf"""
    (?P<at>    \s{{0,3}}{BRACKETED_AT}\s{{0,3}}
             | (?<=[a-z0-9])\s{{1,3}}at\s{{1,3}}(?!(?:the|an?|this|that|my|your|our|its)\b)(?=[a-z0-9-]{{1,63}}\s{{1,3}}dot\s) )
  | (?P<dot>   \s{{0,3}}{BRACKETED_DOT}\s{{0,3}} | (?<=[a-z0-9])\s{{1,3}}dot\s{{1,3}}(?=[a-z0-9]) )
  | (?P<plus>  \bplus\s{{1,3}}(?=[0-9]|{DIGIT}\b) )
  | (?P<digits>\b{DIGIT}(?:[ -]{DIGIT}){{2,}}\b | (?<=dot[ ]){DIGIT}\b | \b{DIGIT}(?=[ ]dot\b) )
  | (?P<gone>  {INVISIBLE}+ )
""", re.VERBOSE)
# texts without any of these hold no disguise, and most texts hold none
SIGNS = [re.compile(sign) for sign in (BRACKETED_AT, BRACKETED_DOT, r"\sdot\s", r"plus\s{1,3}[0-9]", INVISIBLE)]
NOT_LATIN = re.compile("[^\x00-\x7f\xc0-\u024f]|\u0130")
WORD = re.compile(r"[^\W\d_]+")
SINGLE_DIGIT = re.compile(DIGIT)


def plain_characters() -> dict[int, str]:
    """What to read for each non-ASCII character that stands for one ASCII character.

    Next to the look-alike letters these are compatibility forms such as full-width letters,
    the decimal digits of all scripts, dashes and spaces.
    """
    table = {ord(c): latin for c, latin in LOOKALIKES.items()} | {0x130: "I"}
    for code in [*range(0x80, 0xD800), *range(0xF900, 0x10000), *range(0x1D400, 0x1D800)]:
        c = chr(code)
        form, kind = unicodedata.normalize("NFKC", c), unicodedata.category(c)
        if kind == "Nd":
            table[code] = str(unicodedata.decimal(c))
        elif kind == "Pd":
            table[code] = "-"
        elif kind == "Zs":
            table[code] = " "
        elif len(form) == 1 and form.isascii() and kind != "No":
            table[code] = form
    return table


PLAIN = plain_characters()


class Span(NamedTuple):
    kind: int
    start: int
    end: int
    disguised: bool = False


def has_disguise(text: str) -> bool:
    """Whether a lower-case text has a sign of rewritten marks, or three digit words in a row."""
    return (any(sign.search(text) for sign in SIGNS)
            or b"\1\1\1" in bytes(map(DIGIT_WORDS.__contains__, WORD.findall(text))))


class PlainText:
    """A text with disguises rewritten, and the way back to the places in the original."""

    def __init__(self, text: str):
        plain = text.translate(PLAIN) if NOT_LATIN.search(text) else text
        self.moved, self.sources = [0], [(0, None)]  # where each piece starts here; there: start, end if rewritten
        lower = plain.lower()  # of the same length, as the one letter that grows is in the table
        if has_disguise(lower):
            plain = self.rewritten(plain, lower)
        self.text, self.changed = plain, plain != text

    def rewritten(self, text: str, lower: str) -> str:
        parts, length, done = [], 0, 0

        def put(piece: str, start: int, end: int | None) -> None:
            nonlocal length
            parts.append(piece)
            self.moved.append(length)
            self.sources.append((start, end))
            length += len(piece)

        for m in DISGUISE.finditer(lower):
            put(text[done:m.start()], done, None)
            if m.lastgroup == "digits":
                for word in SINGLE_DIGIT.finditer(lower, m.start(), m.end()):
                    put(DIGIT_WORDS[word[0]], word.start(), word.end())
            else:
                put({"at": "@", "dot": ".", "plus": "+", "gone": ""}[m.lastgroup], m.start(), m.end())
            done = m.end()
        put(text[done:], done, None)
        return "".join(parts)

    def source(self, at: int) -> tuple[int, int]:
        """Start and end, in the original, of what the character at a place came from."""
        piece = bisect_right(self.moved, at) - 1
        start, end = self.sources[piece]
        return (start, end) if end is not None else (start + at - self.moved[piece], start + at - self.moved[piece] + 1)


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Each host is found by its @; the name before it is as long as the last address allows."""
    last = 0
    for host in MAIL_HOST.finditer(text) if "@" in text else ():
        start = host.start()
        while start > last and text[start - 1] in MAIL_NAME:
            start -= 1
        if start < host.start():
            last = host.end()
            yield start, last


def is_card(digits: str) -> bool:
    """16 to 19 digits whose check digit is right (Luhn)."""
    if not 16 <= len(digits) <= 19:
        return False
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def is_ip(match: str) -> bool:
    return all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in match.split("."))


def matches(pattern: re.Pattern, valid: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    return lambda text: (m.span() for m in pattern.finditer(text) if valid(m[0]))


FINDERS = (emails, matches(IP, is_ip), matches(CARD, lambda m: len(m) >= 16 and is_card(NOT_DIGITS.sub("", m))),
           matches(PHONE, lambda m: 8 <= len(NOT_DIGITS.sub("", m)) <= 15))


def find_personal_data(text: str) -> list[Span]:
    """All spans of a text by kind, then start; ends are exclusive.

    A disguised identifier is added unless a span of its kind found in the text as it is covers it.
    """
    spans = [Span(kind, *span) for kind, find in enumerate(FINDERS) for span in find(text)]
    plain = PlainText(text)
    if plain.changed:
        known = [[s for s in spans if s.kind == kind] for kind in range(len(KINDS))]
        for kind, find in enumerate(FINDERS):
            starts = [s.start for s in known[kind]]
            for first, end in find(plain.text):
                start, end = plain.source(first)[0], plain.source(end - 1)[1]
                before = bisect_right(starts, start) - 1
                if before < 0 or known[kind][before].end < end:
                    spans.append(Span(kind, start, end, True))
    return sorted(spans)


def scan_personal_data(docs: DataFrame, text_col: str = "text", out_col: str = "personal_data") -> DataFrame:
    """Add an array of (kind, start, end, disguised, value) to each row, by kind and start.

    Places are code points of the whole text. A null or empty text gives an empty array; repeated
    rows are all kept. A column that already has the name ``out_col`` is replaced.
    """
    @F.pandas_udf("array<struct<kind:string,start:long,end:long,disguised:boolean,value:string>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": KINDS[s.kind], "start": s.start, "end": s.end, "disguised": s.disguised,
                            "value": t[s.start:s.end]} for s in find_personal_data(t)] if t else []
                          for t in texts], dtype=object)

    return docs.withColumn(out_col, spans(text_col))


def mask_personal_data(docs: DataFrame, text_col: str = "text", mark: str = "[PERSONAL]") -> DataFrame:
    """The same rows with a mark in place of each identifier; null texts stay null."""
    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: redacted(t, sorted((s.start, s.end, s.kind) for s in find_personal_data(t)), mark)
                         if t else t)

    return docs.withColumn(text_col, masked(text_col))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of personal data in each document.

    Counts and digest cover what stands in the text as it is; ``spans`` lists disguised ones, too.
    """
    found = scan_personal_data(corpus_table(spark, tables_dir, "documents").select("doc_id", "text"))
    open_ones = F.filter("personal_data", lambda s: ~s["disguised"])

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter(open_ones, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, KINDS),
        F.sha2(joined(open_ones), 256).alias("base_sha256"), joined(F.col("personal_data")).alias("spans"),
        F.size(F.filter("personal_data", lambda s: s["disguised"])).cast("long").alias("n_disguised"))
