"""Hard negatives: rows of other labels that score almost as high as an anchor's positives.

Each vector gets one more component that makes all norms equal. Inner products then fall as
distances grow, so that a ball of vectors bounds the products of all its members from both sides.
The rows form a cover tree: its upper balls are the groups by which Spark deals out the work, the
lower ones lie inside blocks of a group. A search goes to the balls of the highest bounds first,
skips those that lie outside every score window still open, and compares the rest exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsight.llm.tables import stored

BLOCK_ROWS, PACK_ROWS, LEAF_ROWS, CHILDREN = 8192, 256, 256, 8
GROUPS, SAMPLE_ROWS = 64, 4096  # upper balls at most, and the rows from which their centres are chosen

BLOCK = ("ids array<long>, rows array<long>, labels array<long>, vectors array<double>, centres array<double>, "
         "radii array<double>, firsts array<int>, lasts array<int>, children array<int>")


def spread_centres(points: np.ndarray, most: int) -> tuple[list[int], np.ndarray]:
    """Places of centres, each the point farthest from those before it, and the nearest one of each point."""
    chosen, nearest = [0], np.zeros(len(points), np.int64)
    distance = ((points - points[0]) ** 2).sum(1)
    while len(chosen) < most and distance.max() > 0:
        chosen.append(int(distance.argmax()))
        to_new = ((points - points[chosen[-1]]) ** 2).sum(1)
        closer = to_new < distance
        nearest[closer], distance = len(chosen) - 1, np.minimum(distance, to_new)
    return chosen, nearest


def even_norms(vectors: np.ndarray, square: float) -> np.ndarray:
    """The vectors with one more component, so that each has the given squared norm."""
    return np.column_stack([vectors, np.sqrt(np.maximum(0, square - (vectors ** 2).sum(1)))])


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, list[tuple[int, float, int, int, int]]]:
    """An order of the points and balls over it: centre, radius, first and last place, first child.

    A ball's children follow each other and share out its places; a leaf's first child is 0.
    Levels are built from the top down, and a ball ends as a leaf with few or only equal points.
    """
    order, nodes, at = np.arange(len(points)), [(0, len(points))], 0
    balls = []
    while at < len(nodes):
        first, last = nodes[at]
        members = order[first:last]
        centres, nearest = spread_centres(points[members], CHILDREN if last - first > LEAF_ROWS else 1)
        radius = np.sqrt(((points[members] - points[members[0]]) ** 2).sum(1).max())
        balls.append((int(members[0]), float(radius), first, last, len(nodes) if len(centres) > 1 else 0))
        if len(centres) > 1:
            # the centre of a ball comes first, as all its members are measured from there
            rank = np.ones(len(members), np.int64)
            rank[centres] = 0
            order[first:last] = members[np.lexsort((rank, nearest))]
            ends = first + np.cumsum(np.bincount(nearest, minlength=len(centres)))
            nodes += zip([first, *ends[:-1].tolist()], ends.tolist())
        at += 1
    return order, balls


def product_bounds(products: np.ndarray, radii: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and highest inner product of each query with any member of each ball, as queries by balls.

    ``products`` are those with the centres; ``squares`` holds each query's squared norm plus the common one.
    """
    squares = squares[:, None]
    distance = np.sqrt(np.maximum(0, squares - 2 * products))
    slack = 1e-9 * squares + 1e-6  # rounding of distances and radii
    return ((squares - (distance + radii) ** 2) / 2 - slack,
            (squares - np.maximum(0, distance - radii) ** 2) / 2 + slack)


def padded(vectors, width: int) -> np.ndarray:
    """Vectors as lines of a matrix; short ones are filled with zeros, which add nothing."""
    out = np.zeros((len(vectors), width))
    for line, vector in zip(out, vectors):
        line[:len(vector)] = vector
    return out


class BestRows:
    """The k best rows found so far in each window of each query, and what is still open."""

    def __init__(self, queries: list[dict], k: int):
        n_windows = max(len(q["windows"]) for q in queries)
        self.low, self.high = np.full((len(queries), n_windows), np.inf), np.full((len(queries), n_windows), -np.inf)
        for low, high, query in zip(self.low, self.high, queries):
            low[:len(query["windows"])] = [w["low"] for w in query["windows"]]
            high[:len(query["windows"])] = [w["high"] for w in query["windows"]]
        self.k, self.slots, self.scores, self.ids = k, *(np.empty(0, t) for t in (np.int64, float, np.int64))

    def open(self, least: np.ndarray, highest: np.ndarray) -> np.ndarray:
        """Whether products between the bounds can fall in any window of each query."""
        return ((highest[:, None] >= self.low) & (least[:, None] <= self.high)).any(1)

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take rows into the windows they fall in, and raise the windows to their k-th score."""
        at, window = np.nonzero((scores[:, None] >= self.low[queries]) & (scores[:, None] <= self.high[queries]))
        if not len(at):
            return
        slots = np.append(self.slots, queries[at] * self.low.shape[1] + window)
        scores, ids = np.append(self.scores, scores[at]), np.append(self.ids, ids[at])
        order = np.lexsort((ids, -scores, slots))
        slots = slots[order]
        rank = np.arange(len(slots)) - np.searchsorted(slots, slots)
        kept = rank < self.k
        self.slots, self.scores, self.ids = slots[kept], scores[order][kept], ids[order][kept]
        full = rank[kept] == self.k - 1
        self.low.ravel()[self.slots[full]] = self.scores[full]


def search_block(packed: dict, queries: list[dict], width: int, square: float, same_label: bool, k: int) -> pd.DataFrame:
    """The k best rows of a block in each window of each query, ties to smaller ids.

    The queries of a pack go down the tree together, best ball first, and each leaves it at balls
    that none of its windows reaches.
    """
    vectors, labels = padded([q["vector"] for q in queries], width), np.array([q["label"] for q in queries])
    own = np.array([q["row"] for q in queries])
    members, firsts, lasts = packed["vectors"].reshape(-1, width), packed["firsts"], packed["lasts"]
    least, highest = product_bounds(vectors @ packed["centres"].reshape(-1, width).T, packed["radii"],
                                    (vectors ** 2).sum(1) + square)
    best = BestRows(queries, k)
    waiting = [(0.0, 0, np.arange(len(queries)))]
    while waiting:
        _, node, asking = heappop(waiting)
        asking = asking[best.open(least[:, node], highest[:, node])[asking]]
        if not len(asking):
            continue
        if child := packed["children"][node]:
            while True:
                heappush(waiting, (-highest[asking, child].max(), int(child), asking))
                if lasts[child] == lasts[node]:
                    break
                child += 1
            continue
        part = slice(firsts[node], lasts[node])
        scores = vectors[asking] @ members[part].T
        # most rows lie outside all windows of a query
        query, row = np.nonzero((scores >= best.low[asking].min(1)[:, None]) & (scores <= best.high[asking].max(1)[:, None])
                                & ((labels[asking][:, None] == packed["labels"][part]) == same_label)
                                & (own[asking][:, None] != packed["rows"][part]))
        best.add(asking[query], scores[query, row], packed["ids"][part][row])
    query, window = np.divmod(best.slots, best.low.shape[1])
    numbers = [queries[q]["windows"][w]["window"] for q, w in zip(query, window)]
    return pd.DataFrame({"row": own[query], "window": numbers, "id": best.ids, "score": best.scores.astype(np.int64)})


class CoverForest:
    """Rows dealt into groups around centres, and each group into blocks of bounded size.

    ``rows`` has id, row, label and vector. Only the centres, radii and sizes of the groups, 64 at
    most, are held by the driver; a group that holds many rows has many blocks.
    """

    def __init__(self, rows: DataFrame):
        self.spark = rows.sparkSession
        measured = rows.agg(F.count("*"), F.max(F.size("vector")),
                            F.max(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))).first()
        self.width, self.square = max(1, measured[1] or 0), float(measured[2] or 0)
        width, square = self.width, self.square

        # each task sends the driver its first rows by hash: all tasks together twice the sample, not one sample each
        draw, share = F.xxhash64("row"), 2 * SAMPLE_ROWS / max(1, measured[0])
        few = rows.where(draw < F.lit(int(2**64 * share) - 2**63)) if share < 1 else rows
        sample = [r["vector"] for r in few.orderBy(draw, "row").limit(SAMPLE_ROWS).select("vector").collect()]
        points = even_norms(padded(sample, width), square) if sample else np.zeros((1, width + 1))
        chosen, _ = spread_centres(points, min(GROUPS, 1 + measured[0] // BLOCK_ROWS))
        self.centres = centres = points[chosen]

        @F.pandas_udf("struct<group:int,distance:double>")
        def nearest(vectors: pd.Series) -> pd.DataFrame:
            raised = even_norms(padded(vectors, width), square)
            squares = (raised ** 2).sum(1)[:, None] + (centres ** 2).sum(1) - 2 * raised @ centres.T
            return pd.DataFrame({"group": squares.argmin(1), "distance": np.sqrt(np.maximum(0, squares.min(1)))})

        self.rows = stored(rows.withColumn("near", nearest("vector")).select("*", "near.*").drop("near"))
        groups = self.rows.groupBy("group").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).collect()
        self.radii = np.full(len(chosen), -1.0)
        self.blocks_of = {}
        for g in groups:
            self.radii[g["group"]], self.blocks_of[g["group"]] = g["radius"], -(-g["n"] // BLOCK_ROWS)

        def planted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for group, part, members in batch.itertuples(index=False):
                    vectors = padded([m["vector"] for m in members], width)
                    order, balls = cover_tree(even_norms(vectors, square))
                    middle, radii, firsts, lasts, children = (np.array(x) for x in zip(*balls))
                    ids, numbers, labels = (np.array([m[c] for m in members])[order] for c in ("id", "row", "label"))
                    yield pd.DataFrame([{
                        "group": group, "part": part, "ids": ids, "rows": numbers, "labels": labels,
                        "vectors": vectors[order].ravel(), "centres": vectors[middle].ravel(), "radii": radii,
                        "firsts": firsts, "lasts": lasts, "children": children}])

        dealt = self.rows.withColumn("part", self._part(self.blocks_of, F.col("group")))
        self.blocks = stored(dealt.groupBy("group", "part").agg(F.collect_list(F.struct("id", "row", "label", "vector")).alias("members"))
                             .mapInPandas(planted, f"group int, part int, {BLOCK}"))

    @staticmethod
    def _part(parts: dict[int, int], group: Column) -> Column:
        """A part of the group for each row, by its number."""
        counts = F.create_map(*[F.lit(x) for pair in (parts or {0: 1}).items() for x in pair])
        return F.pmod(F.xxhash64("row"), counts[group]).cast("int")

    def _search(self, asked: DataFrame, same_label: bool, k: int) -> DataFrame:
        """Best rows for queries that each name a ``target`` group, from all blocks of that group."""
        width, square = self.width, self.square
        packs_of = {r["target"]: -(-r["n"] // PACK_ROWS) for r in asked.groupBy("target").agg(F.count("*").alias("n")).collect()}
        last_part = F.create_map(*[F.lit(x) for g, n in (self.blocks_of or {0: 1}).items() for x in (g, n - 1)])[F.col("target")]
        packs = (asked.withColumn("pack", self._part(packs_of, F.col("target"))).groupBy("target", "pack")
                 .agg(F.collect_list(F.struct("row", "label", "vector", "windows")).alias("queries"))
                 .select(F.col("target").alias("group"), "queries", F.explode(F.sequence(F.lit(0), last_part)).alias("part")))

        def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for packed in batch.to_dict("records"):
                    yield search_block(packed, packed["queries"], width, square, same_label, k)

        # Spark takes the packs for as small as before they were repeated for each block, and would broadcast them
        return (packs.hint("merge").join(self.blocks, ["group", "part"]).drop("group", "part")
                .mapInPandas(found, "row long, window int, id long, score long"))

    def best_in_windows(self, asked: DataFrame, same_label: bool, k: int) -> DataFrame:
        """row, window, rank, id and score of the k best rows within each window of each query.

        ``asked`` has row, group, label, vector and ``windows`` (an array of window, low, high). A
        query is answered in its own group first. The k-th scores found there narrow its windows,
        and it then goes only to groups whose bounds reach into one of them.
        """
        asked = asked.select("row", "group", "label", "vector", "windows")
        found = self._search(asked.withColumn("target", F.col("group")), same_label, k)
        if len(self.blocks_of) > 1:
            found = stored(found)
            centres, radii, width, square = self.centres[:, :-1], self.radii, self.width, self.square

            @F.pandas_udf("array<int>")
            def reachable(vectors: pd.Series, own: pd.Series, windows: pd.Series) -> pd.Series:
                queries = padded(vectors, width)
                bounds = product_bounds(queries @ centres.T, radii, (queries ** 2).sum(1) + square)
                out = []
                for home, wanted, least, highest in zip(own, windows, *bounds):
                    meets = np.zeros(len(radii), bool)
                    for w in wanted:
                        meets |= (highest >= w["low"]) & (least <= w["high"])
                    meets[home] = False
                    out.append(np.flatnonzero(meets & (radii >= 0)))
                return pd.Series(out, dtype=object)

            kth = (found.groupBy("row", "window").agg(F.count("*").alias("n"), F.min("score").cast("double").alias("low"))
                   .where(F.col("n") >= k).groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("window", "low"))).alias("kth")))
            narrowed = F.transform("windows", lambda w: F.struct(
                w["window"].alias("window"), F.greatest(w["low"], F.col("kth")[w["window"]]).alias("low"), w["high"].alias("high")))
            ranked = Window.partitionBy("row", "window").orderBy(F.desc("score"), "id")
            # of each group's blocks, only the k best count
            kth_rows = found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).drop("rank")
            away = (asked.join(kth, "row", "left").withColumn("windows", narrowed).drop("kth")
                    .withColumn("target", F.explode(reachable("vector", "group", "windows"))))
            found = kth_rows.union(self._search(stored(away), same_label, k))
        ranked = Window.partitionBy("row", "window").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 3,
                   low_percent: int = 50, high_percent: int = 95, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """The best rows of other labels for each anchor and positive, within a band below the positive's score.

    Scores are inner products; vectors hold whole numbers, and products are exact up to 2^53.
    Positives are the anchor's best rows of its label. A negative's score lies between
    ``low_percent`` and ``high_percent`` of the positive's. Ties go to smaller ids. Returns
    anchor_id, positive_id, rank from 1, negative_id, positive_score and negative_score.

    Ids and labels are whole numbers. Rows with a null id, label or vector take no part. Each of
    several rows with one id counts by itself, as anchor and as candidate; only a row itself isn't
    its own candidate. Shorter vectors are taken as if they ended in zeros. Anchors without
    positives, and positives without negatives in the band, have no rows; nor has an empty table.
    """
    rows = stored(vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                                 F.col(vector_col).cast("array<double>").alias("vector"), is_anchor.alias("asks"))
                  .where("id is not null and label is not null and vector is not null")
                  .withColumn("row", F.monotonically_increasing_id()))
    forest = CoverForest(rows)
    anchors = forest.rows.where("asks")
    everywhere = F.array(F.struct(F.lit(0).alias("window"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    positives = stored(forest.best_in_windows(anchors.withColumn("windows", everywhere), True, n_positives)
                       .select("row", F.col("rank").alias("window"), F.col("id").alias("positive_id"),
                               F.col("score").alias("positive_score")))

    def hundredths(percent: int) -> Column:
        """The part of the positive's score, rounded down."""
        part = F.lit(percent) * F.col("positive_score")
        return ((part - F.pmod(part, F.lit(100))) / 100).cast("double")

    bands = positives.select("row", F.struct("window", (-hundredths(-low_percent)).alias("low"),
                                             hundredths(high_percent).alias("high")).alias("band")).where("band.low <= band.high")
    asked = anchors.join(bands.groupBy("row").agg(F.collect_list("band").alias("windows")), "row")
    negatives = forest.best_in_windows(asked, False, n_negatives)
    return (negatives.join(positives, ["row", "window"]).join(anchors.select("row", F.col("id").alias("anchor_id")), "row")
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
