"""Token counts by a byte-level BPE vocabulary without encoding whole texts.

A text is cut into pre-tokens, whose tokens don't depend on their neighbours. Each task looks
their lengths up in two tiers: a table of the vocabulary's own words, broadcast once, and a
cache in the Python worker for all others, which are encoded when first met. No pre-token is
shuffled; the work is one pass over the texts.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from opsight.llm.tables import corpus_table

WHITE = r"\t-\r \x85\xa0  -     　"  # Unicode's white space
PRE_TOKENS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
WORD_START = regex.compile(r"(?<=\p{L}) (?=\p{L})")
STEP = 1 << 20
CACHE_ENTRIES, CACHED_CHARS = 400_000, 64


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


def frequent_lengths(tokenizer_json: str) -> dict[str, int]:
    """Token counts of the vocabulary's own pre-tokens, the most frequent strings of its corpus.

    Bounded by the vocabulary (about 50,000 entries).
    """
    back = {c: b for b, c in byte_characters().items()}
    tokenizer = Tokenizer.from_str(tokenizer_json)
    words = []
    for entry in tokenizer.get_vocab(with_added_tokens=False):
        try:
            word = bytes(back[c] for c in entry).decode()
        except (KeyError, UnicodeDecodeError):  # a special entry, or part of a character
            continue
        if PRE_TOKENS.findall(word) == [word]:
            words.append(word)
    encoded = tokenizer.encode_batch(words, add_special_tokens=False)
    return {w: len(e.ids) for w, e in zip(words, encoded)}


class PieceLengths(dict):
    """Pre-token -> number of tokens; encodes a pre-token when it is first asked for."""

    def __init__(self, tokenizer_json: str, frequent: dict[str, int]):
        super().__init__(frequent)
        self.frequent, self.tokenizer = frequent, Tokenizer.from_str(tokenizer_json)
        added = [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]
        self.added = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True)))) if added else None

    def __missing__(self, piece: str) -> int:
        n = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(piece) <= CACHED_CHARS:
            if len(self) >= CACHE_ENTRIES + len(self.frequent):
                self.clear()
                self.update(self.frequent)
            self[piece] = n
        return n

    def _ordinary(self, text: str) -> int:
        total, start = 0, 0
        while len(text) - start > STEP:  # a long text goes in steps that end where a word starts
            cut = WORD_START.search(text, start + STEP)
            if not cut:
                break
            total += sum(map(self.__getitem__, PRE_TOKENS.findall(text[start:cut.start()])))
            start = cut.start()
        return total + sum(map(self.__getitem__, PRE_TOKENS.findall(text[start:] if start else text)))

    def count(self, text: str) -> int:
        """Tokens of a whole text; the strings of special tokens count as one each."""
        if self.added is None or not self.added.search(text):
            return self._ordinary(text)
        return sum(map(self._ordinary, self.added.split(text))) + len(self.added.findall(text))


_of_worker: dict[int, PieceLengths] = {}


def worker_lengths(key: int, shared: Broadcast) -> PieceLengths:
    """The table of this Python worker, kept over its tasks."""
    if key not in _of_worker:
        _of_worker.clear()
        _of_worker[key] = PieceLengths(*shared.value)
    return _of_worker[key]


def count_tokens(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text to each row.

    ``tokenizer_json`` is the content of a tokenizer file with a byte-level BPE model and no
    normalizer. Begin and end tokens are not added. A null or empty text has 0 of both; every
    row is returned once, whatever its other columns hold.
    """
    parts = json.loads(tokenizer_json)
    if parts["normalizer"] or parts["pre_tokenizer"] != {**parts["pre_tokenizer"], "type": "ByteLevel",
                                                         "add_prefix_space": False, "use_regex": True}:
        raise ValueError("expected a byte-level tokenizer without a normalizer")
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, frequent_lengths(tokenizer_json)))
    key = zlib.crc32(tokenizer_json.encode())

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lengths = worker_lengths(key, shared)
        for texts in batches:
            yield pd.Series([lengths.count(t) if t else 0 for t in texts], dtype="int64")

    return docs.withColumns({"n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"),
                             "n_tokens": tokens("text")})


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None,
                          limit: int = 512) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context length ``limit``."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer_json = f.read()
    counted = count_tokens(corpus_table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer_json)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
