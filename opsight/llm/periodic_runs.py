"""Periodic runs: stretches of a text in which a block of words follows itself again and again.

A run with period q is a maximal pair: its words from some place on recur q words later, and the
match can be extended neither to the left nor to the right. All places of a text that share their
next words form a tree of intervals over the sorted suffixes. Walking it from the longest common
prefixes down to the shortest meets each pair of places where their match ends; if the words to
their left differ, too, and the match is long against the distance, the pair is a run as it stands.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS, LEAST_TURNS = 6, 4  # a shorter stretch, or one with fewer turns of its block, isn't a run
NOWHERE = 1 << 62
SORTED_WORDS = 200_000  # texts are sorted together until they have this many words


class Run(NamedTuple):
    start: int
    length: int
    period: int


def sorted_suffixes(codes: np.ndarray, common: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Places whose next ``common`` words (a power of two) recur, by their suffixes, and common lengths.

    The second array tells how many words each place shares with the one before it. Places are
    ranked by their next 1, 2, 4, 8, ... words; those with a rank of their own are done.
    """
    n = len(codes)
    counts = np.bincount(codes)
    names = np.append((np.cumsum(counts) - counts)[codes], -1)
    levels, span = [names.astype(np.int32)], 1
    tied, kept = np.flatnonzero(counts[codes] > 1), np.empty(0, np.int64)
    while len(tied):
        if span == common:
            kept = tied
        key = names[tied] * (n + 1) + names[np.minimum(tied + span, n)] + 1
        order = np.argsort(key, kind="stable")
        tied, key = tied[order], key[order]
        old = names[tied]
        place = np.arange(len(tied))
        new_group, old_group = (np.append(True, x[1:] != x[:-1]) for x in (key, old))
        names[tied] = old + np.maximum.accumulate(place * new_group) - np.maximum.accumulate(place * old_group)
        levels.append(names.astype(np.int32))
        tied = tied[~(new_group & np.append(new_group[1:], True))]
        span *= 2
    kept = kept[np.argsort(names[kept])]
    a, b, shared = kept[:-1], kept[1:], np.zeros(max(0, len(kept) - 1), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        shared += (levels[level][a + shared] == levels[level][b + shared]).astype(np.int64) << level
    return kept, np.append(0, shared)[:len(kept)]


def maximal_pairs(places: Sequence[int], shared: Sequence[int], left: Sequence[int]) -> list[Run]:
    """Runs among sorted suffixes; ``left[i]`` is the word before place i.

    An interval holds its places in order. When two meet, only neighbours can form a run: a place
    between the two would give the stretch a shorter period. Places after the same word are passed
    over, as their match goes on to the left. The smaller interval is dealt into the larger one.
    """
    runs = []

    def united(a: list[int], b: list[int], depth: int) -> list[int]:
        small, large = (a, b) if len(a) < len(b) else (b, a)
        reach = depth // (LEAST_TURNS - 1)
        for before, place, after in zip([-1, *small], small, [*small[1:], NOWHERE]):
            at = bisect_left(large, place)
            previous, following = large[at - 1] if at else -1, large[at] if at < len(large) else NOWHERE
            for first, second in ((previous, place) if previous > before else (0, 0),
                                  (place, following) if following < after else (0, 0)):
                if (0 < second - first <= reach and left[first] != left[second]
                        and depth + second - first >= LEAST_WORDS):
                    runs.append(Run(first, depth + second - first, second - first))
        if len(small) * 16 > len(large):
            return sorted(large + small)
        for place in small:
            insort(large, place)
        return large

    open_intervals, last = [], []
    for place, depth in zip([*places, -1], [*shared, 0]):
        while open_intervals and open_intervals[-1][0] > depth:
            length, members = open_intervals.pop()
            last = united(members, last, length)
        if depth < LEAST_WORDS - 1:  # too few common words for a run
            open_intervals.clear()
        elif open_intervals and open_intervals[-1][0] == depth:
            open_intervals[-1] = (depth, united(open_intervals[-1][1], last, depth))
        else:
            open_intervals.append((depth, last))
        last = [place]
    return runs


def find_runs(texts: list[list]) -> list[list[Run]]:
    """All runs of each list of words, by start, then period.

    Lists are sorted together but never compared: each has codes of its own for its words.
    """
    codes, starts, used = [], [0], 1
    for words in texts:
        index = {word: code for code, word in enumerate(dict.fromkeys(words), used)}
        used += len(index)
        codes.append(np.fromiter(map(index.__getitem__, words), np.int64, len(words)))
        starts.append(starts[-1] + len(words))
    joined = np.concatenate([np.zeros(1, np.int64), *codes])  # the first word has one to its left, too
    places, shared = sorted_suffixes(joined)
    found = [[] for _ in texts]
    if len(places):
        left = joined[:-1]
        for run in sorted(maximal_pairs((places - 1).tolist(), shared.tolist(), left)):
            text = bisect_right(starts, run.start) - 1
            found[text].append(run._replace(start=run.start - starts[text]))
    return found


def collapsed(words: list, runs: list[Run]) -> list:
    """The words without those that a run repeats after its first block."""
    kept, done = [], 0
    for start, end in sorted((r.start + r.period, r.start + r.length) for r in runs):
        kept += words[done:start]
        done = max(done, end)
    return kept + words[done:]


def periodic_runs(docs: DataFrame, text_col: str = "text", out_col: str = "periodic") -> DataFrame:
    """Add a struct to each row: ``n_words``, ``runs`` and the ``collapsed`` text.

    Words are what ASCII white space separates. A run is a stretch of at least 6 words in which the
    same block follows itself 4 times or more; it is given by its first word (from 0), its length
    and its shortest period, in words. The collapsed text holds each block once, with single
    spaces. Null and empty texts have no words; repeated rows are all kept; an existing column
    called ``out_col`` is replaced. A text is held in one task, with about 200 bytes a word.
    """
    kind = "struct<n_words:long,runs:array<struct<start:long,length:long,period:long>>,collapsed:string>"

    def analysed(texts: list[list[bytes]]) -> Iterator[dict]:
        for words, runs in zip(texts, find_runs(texts)):
            yield {"n_words": len(words), "runs": [r._asdict() for r in runs],
                   "collapsed": b" ".join(collapsed(words, runs) if runs else words).decode()}

    @F.pandas_udf(kind)
    def analyse(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out, waiting, size = [], [], 0
            for text in batch:
                waiting.append((text or "").encode().split())
                size += len(waiting[-1])
                if size >= SORTED_WORDS:
                    out += analysed(waiting)
                    waiting, size = [], 0
            yield pd.DataFrame([*out, *analysed(waiting)], columns=["n_words", "runs", "collapsed"])

    return docs.withColumn(out_col, analyse(text_col))


def run_report(docs: DataFrame) -> DataFrame:
    """For each document its number of runs, the longest one, and digests of runs and collapsed text."""
    found = periodic_runs(docs.select("doc_id", "text")).select("doc_id", "periodic.*")
    # longest first, then by start and period
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"),
                                                                 r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start",
                    (-F.col("longest.less")).alias("length"), "longest.period",
                    F.expr("-1000 * longest.less div longest.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words"))
