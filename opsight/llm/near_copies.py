"""Near-duplicate documents by HyperMinHash signatures.

A document's signature has a register for each of 160 ranges of its shingles' hashes: the
number of leading zeros of the smallest hash in the range, and the ten bits that follow. Bands
of five registers find candidates, the share of equal registers (less what chance makes equal)
estimates their Jaccard similarity, and full shingle sets confirm it.

Linked documents form components. A band's group is never expanded into all its pairs: its
members are compared with one of them, then only what is still apart is compared further. Where
large groups stay apart, like texts filled from one template, their members are grouped anew by
their rarest shingles, of which similar texts share some.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.llm.graph import connected
from opsight.llm.tables import arrow_batches, corpus_table, discard, if_small, stored

BANDS, BAND_ROWS, MANTISSA = 32, 5, 10
REGISTERS = BANDS * BAND_ROWS
RANGE = np.uint64(2**64 // REGISTERS)
STARTS = np.arange(REGISTERS, dtype=np.uint64) * RANGE
# an empty register takes the value of the first one in its own random order that is not empty
FILL_ORDER = np.random.default_rng(11).permuted(np.tile(np.arange(REGISTERS), (REGISTERS, 1)), axis=1)
MARGIN = 0.16  # estimates of 160 registers are off by 0.032 (standard deviation) near the threshold
SMALL_GROUP = 16
BATCH_ROWS = 1000  # a pair of texts with its full shingle sets takes some kilobytes
BLOCK = 1 << 16  # bytes whose words are hashed at a time
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**64, 256, np.uint64, endpoint=False)
BYTE_VALUES[list(b" \t\n\v\f\r")] = 0
IN_WORD = (BYTE_VALUES != 0).tobytes()
POWERS, INVERSES = (np.cumprod(np.array([1] + [x] * BLOCK, np.uint64))
                    for x in (0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 2**64)))
COUNTERS = 1 << 20  # shingles are ranked by counts that those with equal last bits share
ROW_COST = 20  # storing and regrouping one row takes as long as comparing this many pairs by their places
LEVELS = 3  # shingles that two texts of a large group have to share before they are compared


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of the words in order, A-Z taken in lower case; ASCII white space parts words.

    A word's bytes are summed with a power for each place, many words at a time.
    """
    text = b" %b " % text.lower()
    values, inside = np.frombuffer(text, np.uint8), np.frombuffer(text.translate(IN_WORD), bool)
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    out, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        begin = starts[first]
        last = int(np.searchsorted(ends, begin + BLOCK, side="right"))
        if last == first:  # a word longer than a block
            last += 1
            out[first] = xxhash.xxh64_intdigest(text[begin:ends[first]])
        else:
            own = BYTE_VALUES[values[begin:ends[last - 1]]]
            own *= POWERS[:len(own)]
            at = starts[first:last] - begin
            out[first:last] = np.add.reduceat(own, at) * INVERSES[at]
        first = last
    return out


def shingle_sequence(text: str | None, size: int) -> np.ndarray:
    """Hashes of the shingles of ``size`` words in order, A-Z taken in lower case.

    Words are separated by ASCII white space. A text of fewer words is one shingle; one
    without words has none.
    """
    own = word_hashes((text or "").encode())
    size = min(size, len(own))
    mixed = np.zeros(len(own) - size + 1 if size else 0, np.uint64)
    for i in range(size):
        mixed ^= own[i:len(mixed) + i]
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(29))


def registers(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a sorted, non-empty shingle set."""
    at = np.minimum(np.searchsorted(shingles, STARTS), len(shingles) - 1)
    above = shingles[at] - STARTS
    filled = (shingles[at] >= STARTS) & (above < RANGE)
    mantissa, bits = np.frexp((above * np.uint64(REGISTERS)).astype(np.float64))
    zeros = np.clip(64 - bits, 0, 63)
    out = ((zeros << MANTISSA) + np.clip((2 * mantissa - 1) * 2**MANTISSA, 0, 2**MANTISSA - 1).astype(int)).astype("<u2")
    empty = np.flatnonzero(~filled)
    order = FILL_ORDER[empty]
    out[empty] = out[order[np.arange(len(empty)), filled[order].argmax(1)]]
    return out


def estimated_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from register rows, corrected for registers that are equal by chance.

    Minima of disjoint sets share their leading zeros and mantissa with a probability of about
    0.68 / 2^mantissa * n_a n_b / (n_a + n_b)^2.
    """
    chance = 0.68 / 2**MANTISSA * n_a * n_b / (n_a + n_b) ** 2
    return ((a == b).mean(1) - chance) / (1 - chance)


def signed(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, text_key (MD5 of the text), n_shingles and registers (null without shingles)."""
    @F.pandas_udf("struct<n_shingles:long,registers:binary>")
    def signature(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            shingles = np.unique(shingle_sequence(text, shingle_words))
            out.append((len(shingles), registers(shingles).tobytes() if len(shingles) else None))
        return pd.DataFrame(out, columns=["n_shingles", "registers"])

    return (docs.select("doc_id", text_key("text").alias("text_key"), signature("text").alias("s"))
            .select("doc_id", "text_key", "s.n_shingles", "s.registers"))


def text_key(text: str):
    return F.unhex(F.md5(F.col(text).cast("binary")))


def shingles_of(docs: DataFrame, nodes: DataFrame, shingle_words: int) -> DataFrame:
    """node and its full shingle set, from one document of each text."""
    @F.pandas_udf("binary")
    def full_set(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: np.unique(shingle_sequence(t, shingle_words)).tobytes())

    wanted = nodes.select("node", F.col("text_key").alias("_key"), F.col("doc_id").alias("_id"))
    keyed = docs.select("doc_id", "text", text_key("text").alias("text_key"))
    texts = keyed.join(if_small(wanted), (F.col("text_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id")))
    return texts.select("node", "text").dropDuplicates(["node"]).select("node", full_set("text").alias("shingles"))


def likely(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose estimated similarity allows the threshold."""
    @F.pandas_udf("boolean")
    def near(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
        rows = [np.frombuffer(b"".join(x), "<u2").reshape(len(x), REGISTERS) for x in (a, b)]
        return pd.Series(estimated_similarity(*rows, n_a.to_numpy(float), n_b.to_numpy(float)) >= percent / 100 - MARGIN)

    sides = [texts.select(F.col("node").alias(x), F.col("registers").alias(f"r_{x}"), F.col("n_shingles").alias(f"n_{x}"))
             for x in "ab"]
    sized = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    return (pairs.join(sides[0], "a").join(sides[1], "b").where(sized).where(near("r_a", "r_b", "n_a", "n_b"))
            .select("a", "b"))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the threshold."""
    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b):
            both = np.sort(np.frombuffer(x + y, np.uint64), kind="stable")
            shared = int((both[1:] == both[:-1]).sum())
            out.append(100 * shared >= percent * (len(both) - shared))
        return pd.Series(out, dtype=bool)

    sides = [sets.select(F.col("node").alias(x), F.col("shingles").alias(f"s_{x}")) for x in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").where(similar("s_a", "s_b")).select("a", "b")


def groups_by_band(texts: DataFrame) -> DataFrame:
    """(key, node) of all texts that share a band of registers with another one."""
    width = 2 * BAND_ROWS
    band = F.expr(f"substring(registers, {width} * band + 1, {width})")
    banded = (texts.select("node", "registers", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band"))
              .select(F.xxhash64("band", band).alias("key"), "node"))
    shared = banded.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    return banded.join(shared.select("key"), "key")


def with_reach(groups: DataFrame) -> DataFrame:
    """Add ``reach``, the total size of a text's groups: high for the text that others vary."""
    sizes = groups.groupBy("key").agg(F.count("*").alias("size"))
    return groups.join(groups.join(sizes, "key").groupBy("node").agg(F.sum("size").alias("reach")), "node")


def next_pairs(apart: DataFrame, finish_small: bool) -> tuple[DataFrame, DataFrame]:
    """Pairs to compare in groups whose members aren't linked yet, and what is left of the groups.

    A group's members are compared with its ``centres``, which then leave the group. So the
    work grows with the group's size, not its square. With ``finish_small``, groups of at most
    SMALL_GROUP members are compared in full.
    """
    in_full = (F.col("size") <= SMALL_GROUP) & F.lit(finish_small)
    small, large = apart.where(in_full).select("key", "node", "part"), apart.where(~in_full)
    with_centres = large.select("node", F.explode("centres").alias("centre")).where("node != centre").select(
        F.least("centre", "node").alias("a"), F.greatest("centre", "node").alias("b"))
    others = small.select("key", F.col("node").alias("b"), F.col("part").alias("part_b"))
    among_small = small.join(others, "key").where("node < b and part != part_b").select(F.col("node").alias("a"), "b")
    return (with_centres.union(among_small).distinct(),
            large.where(~F.array_contains("centres", F.col("node"))).select("key", "node", "reach"))


def rare_first(sets: DataFrame, percent: int) -> DataFrame:
    """Add ``rare``, the rarest shingles of each set, in an order that is the same for all sets.

    They are as many as a similar set may lack, and LEVELS more.
    """
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for shingles in batch["shingles"]:
                np.add.at(total, np.frombuffer(shingles, np.uint64) % COUNTERS, 1)
        slots = np.flatnonzero(total)
        yield pd.DataFrame({"slot": slots, "n": total[slots]})

    slots = sets.select("shingles").mapInPandas(counted, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(COUNTERS, np.int64)
    counts[slots["slot"]] = slots["n"]
    shared = sets.sparkSession.sparkContext.broadcast(counts)
    ends = np.arange(1, LEVELS, dtype=np.uint64)  # so that equal sets of fewer shingles share enough, too

    @F.pandas_udf("array<long>")
    def rarest(sets: pd.Series) -> pd.Series:
        out = []
        for data in sets:
            own = np.frombuffer(data, np.uint64)
            ordered = own[np.lexsort((own, shared.value[own % COUNTERS]))]
            out.append(np.append(ordered, ends)[:len(own) * (100 - percent) // 100 + LEVELS].view(np.int64))
        return pd.Series(out)

    return sets.withColumn("rare", rarest("shingles"))


def pairs_by_rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different parts that hold all similar ones; ``sets`` has node, part and shingles.

    The smaller of two similar sets lacks at most (100 - percent) / (100 + percent) of its
    shingles in the other, the larger one (100 - percent) / 100. So the first shingles they share
    come after no more than these. Texts are grouped by the first one. A group is compared in
    full, or grouped again by the next one where that is less work, up to LEVELS.
    """
    n = F.octet_length("shingles") / 8
    texts = stored(rare_first(sets, percent).select(
        "node", "part", "rare", n.cast("long").alias("n"), F.floor(n * (100 - percent) / (100 + percent)).alias("few"),
        F.floor(n * (100 - percent) / 100).alias("many")))
    keys, pairs, steps = texts.select("node", F.lit(0).cast("long").alias("key"), F.lit(-1).alias("at")), None, [texts]
    for level in range(LEVELS):
        # shingles passed over before place ``at`` are ``at`` less those shared
        keys = (keys.join(texts, "node").select("*", F.posexplode("rare").alias("next", "shingle"))
                .where((F.col("next") > F.col("at")) & (F.col("next") - level <= F.col("many")))
                .select("node", "part", "n", F.xxhash64("key", "shingle").alias("key"), F.col("next").alias("at"),
                        (F.col("next") - level).alias("passed"), (F.col("next") - level <= F.col("few")).alias("leads"),
                        (F.col("many") + level + 1 - F.col("next")).alias("left")))
        keys = stored(keys)
        steps.append(keys)
        split = (F.count("*") * F.count_if("leads") > ROW_COST * F.sum("left")) & F.lit(level < LEVELS - 1)
        sizes = (keys.groupBy("key").agg(split.alias("split"), F.max("leads").alias("led"), F.min("part").alias("low"),
                                         F.max("part").alias("high")).where("led and low < high").select("key", "split"))
        keys = keys.join(sizes, "key")
        whole = keys.where("not split")
        a, b = (whole.select("key", *[F.col(c).alias(f"{c}_{x}") for c in ("node", "part", "n", "passed", "leads")]) for x in "ab")
        shared = F.least(F.col("n_a") - F.col("passed_a"), F.col("n_b") - F.col("passed_b"))  # at most
        found = (a.where("leads_a").join(b, "key").where("part_a != part_b and (n_a < n_b or n_a = n_b and node_a < node_b)")
                 .where((100 + percent) * shared >= percent * (F.col("n_a") + F.col("n_b")))
                 .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")))
        pairs = found if pairs is None else pairs.union(found)
        keys = keys.where("split").select("node", "key", "at")
    pairs = stored(pairs.distinct())
    discard(*steps)
    return pairs


def linked_parts(docs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame | None:
    """node and part of all texts with a confirmed link; None if there are none.

    Goes on, with other centres, while a tenth of the pairs compared are similar. What large
    groups still hold apart is then compared by rare shingles, which finds every link among it.
    """
    banded = stored(groups_by_band(texts))
    groups, links, parts, turn, steps = stored(with_reach(banded)), None, None, 0, [banded]
    while True:
        members = (groups.withColumn("part", F.col("node")) if parts is None else
                   groups.join(parts, "node", "left").withColumn("part", F.coalesce("part", "node")))
        turned = [F.xxhash64(F.lit(turn), F.lit(i)) for i in range(2 if turn else 0)]  # more centres by chance
        centres = F.array(F.max(F.struct("reach", "node"))["node"],
                          *[F.min(F.col("node").bitwiseXOR(t)).bitwiseXOR(t) for t in turned])
        spread = (members.groupBy("key").agg(F.count("*").alias("size"), F.min("part").alias("low"), F.max("part").alias("high"),
                                             F.array_distinct(centres).alias("centres"))
                  .where("low < high").drop("low", "high"))
        apart = stored(members.join(spread, "key"))
        discard(*steps)  # what led to these groups
        steps = [apart]
        if apart.isEmpty():
            return parts
        pairs, groups = next_pairs(apart, finish_small=turn > 0)
        if parts is not None:
            sides = [parts.select(F.col("node").alias(x), F.col("part").alias(f"part_{x}")) for x in "ab"]
            pairs = (pairs.join(sides[0], "a", "left").join(sides[1], "b", "left")
                     .where(~F.col("part_a").eqNullSafe(F.col("part_b")) | F.col("part_a").isNull()).select("a", "b"))
        pairs = stored(likely(pairs, texts, percent))
        nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        sets = stored(shingles_of(docs, texts.join(nodes, "node"), shingle_words))
        found = stored(confirmed(pairs, sets, percent))
        last = turn > 0 and 10 * found.count() < max(pairs.count(), 1)
        discard(pairs, sets)
        if last:
            rest = stored(apart.join(groups.select("key", "node"), ["key", "node"]).select("node", "part").distinct())
            if not rest.isEmpty():
                sets = stored(shingles_of(docs, texts.join(rest, "node"), shingle_words))
                candidates = pairs_by_rare_shingles(sets.join(rest, "node"), percent)
                pairs = stored(likely(candidates, texts, percent))
                found = found.union(stored(confirmed(pairs, sets, percent)))
                discard(candidates, pairs, sets)
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            parts = stored(connected(links))
        if last:
            return parts
        turn += 1


def near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id among linked documents) and
    kept (true where doc_id is component_id). Documents without words are linked with nothing.
    A null doc_id takes part by its text; alone, its component_id is null and it is kept.
    Repeated rows are linked. A pair at the threshold itself is missed with a probability of
    3 in a million, and less above it.
    """
    with arrow_batches(docs.sparkSession, BATCH_ROWS):
        rows = stored(signed(docs, shingle_words))
        texts = stored(rows.where("n_shingles > 0").groupBy("text_key")
                            .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                                 F.first("registers").alias("registers"))
                            .withColumn("node", F.monotonically_increasing_id()))
        parts = linked_parts(docs, texts, shingle_words, percent)
    placed = texts.select("text_key", "doc_id", "node")
    placed = (placed.withColumn("part", F.col("node")) if parts is None else
              placed.join(parts, "node", "left").withColumn("part", F.coalesce("part", "node")))
    # stored, so that Spark can split a component that holds much of the table when it is joined
    smallest = stored(placed.groupBy("part").agg(F.min("doc_id").alias("component_id")))
    components = placed.join(smallest, "part").select("text_key", "component_id")
    found = rows.drop("registers").join(components, "text_key", "left").withColumn(
        "component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of all documents that share 80 % of their word pairs, and which one to keep."""
    return near_copies(corpus_table(spark, tables_dir, "documents").select("doc_id", "text"), shingle_words=2)
