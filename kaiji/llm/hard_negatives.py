"""Hard negatives for contrastive training, by exact integer inner products.

Anchors and candidates are dealt to tiles of bounded size.  Each tile multiplies
its two integer matrices by Strassen's recursion: seven products of half the size
instead of eight, odd sides padded with zeros, all sums exact.  From its scores a
tile keeps each anchor's best few, and the tiles' short lists merge into one.

That is done twice.  The first time gives every anchor's positives, its most
similar vectors of the same label.  Their scores set the windows of the second
time: a negative has another label and a score between two shares of a
positive's, so it is hard but not a likely false negative.

Defined results for odd input: vectors with a null id, label or component take no
part, nor do those whose numbers are so large that a score might not fit 64 bits;
shorter vectors are padded with zeros; of rows that share an id the one with the
smallest label and vector counts; equal scores go by the smaller id; an anchor
without a positive, or a positive without a negative in its window, gives no
rows; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kaiji.session import ship_by_value
from kaiji.sources.store import stored

ship_by_value(__name__)

TILE_ANCHORS = 512
TILE_CANDIDATES = 4096
# Below this side a matrix is multiplied directly.
LEAF = 32
# Greatest sum of squares for which every score surely fits 64 bits.
MOST_SQUARES = float(1 << 60)


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices."""
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return leaf(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    i, j, k = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :k], b[:j, k:], b[j:, :k], b[j:, k:]
    out = np.empty((2 * i, 2 * k), np.int64)
    m1 = strassen(a11 + a22, b11 + b22)
    out[:i, :k] = m1
    out[i:, k:] = m1
    m2 = strassen(a21 + a22, b11)
    out[i:, :k] = m2
    out[i:, k:] -= m2
    m3 = strassen(a11, b12 - b22)
    out[:i, k:] = m3
    out[i:, k:] += m3
    m4 = strassen(a22, b21 - b11)
    out[:i, :k] += m4
    out[i:, :k] += m4
    m5 = strassen(a11 + a12, b22)
    out[:i, :k] -= m5
    out[:i, k:] += m5
    out[i:, k:] += strassen(a21 - a11, b11 + b12)
    out[:i, :k] += strassen(a12 - a22, b21 + b22)
    return out[:rows, :columns]


def leaf(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A direct product: in floating point where every sum is a whole number it can hold, else in int64."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def best(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``count`` highest allowed scores of each row, ties by the lower column."""
    lowest = np.iinfo(np.int64).min
    if scores.shape[1] > count:
        floor = np.partition(np.where(allowed, scores, lowest), -count, axis=1)[:, -count, None]
        allowed = allowed & (scores >= floor)
    rows, columns = np.nonzero(allowed)
    order = np.lexsort((columns, -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    first = np.arange(len(rows)) - np.searchsorted(rows, rows) < count
    return rows[first], columns[first]


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """List values as the rows of a matrix, padded with zeros."""
    flat = vectors.combine_chunks()
    lengths = flat.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = flat.flatten().to_numpy()
    return out


def usable(vectors: DataFrame) -> DataFrame:
    """The rows of ``vectors(vec_id, label, vector)`` that take part, one for each id."""
    small = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")) < MOST_SQUARES
    rows = vectors.select("vec_id", "label", F.col("vector").cast("array<bigint>")).dropna()
    one = F.min(F.struct("label", "vector")).alias("row")
    return rows.filter(~F.exists("vector", F.isnull) & small).groupBy("vec_id").agg(one).select("vec_id", "row.*")


def tiles(anchors: DataFrame, candidates: DataFrame, sizes: tuple[int, int], run: Callable, schema: str) -> DataFrame:
    """``run(anchors, candidates)`` on every tile: each block of anchors meets each block of candidates once."""
    blocks = [-(-size // most) or 1 for size, most in zip(sizes, (TILE_ANCHORS, TILE_CANDIDATES))]

    def dealt(frame: DataFrame, own: str, of: int, other: str, others: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(of)).cast("int").alias(own)
        return frame.select("*", block, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    both = dealt(anchors.withColumn("is_anchor", F.lit(True)), "a", blocks[0], "c", blocks[1]).unionByName(
        dealt(candidates.select("*", F.lit(None).cast("array<bigint>").alias("goals"), F.lit(False).alias("is_anchor")), "c", blocks[1], "a", blocks[0])
    )

    def tile(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        return run(table.filter(table["is_anchor"]), table.filter(pa.compute.invert(table["is_anchor"])))

    return both.groupBy("a", "c").applyInArrow(tile, schema)


def mine(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """For each anchor and positive the first ``negatives`` vectors of other labels in the positive's window.

    ``vectors`` has ``vec_id``, ``label`` and ``vector`` (integers).  A negative's
    score lies between ``low`` and ``high`` per cent of the positive's.  Returns
    ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.
    """
    rows = stored(usable(vectors), "integer-vectors")
    anchors = rows.filter(is_anchor)
    count, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    sizes = (anchors.count(), count)

    def scored(own: pa.Table, others: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Scores, and whether the labels are equal."""
        same = own["label"].to_numpy()[:, None] == others["label"].to_numpy()
        return strassen(matrix(own["vector"], width), np.ascontiguousarray(matrix(others["vector"], width).T)), same

    def closest(own: pa.Table, others: pa.Table) -> pa.Table:
        scores, same = scored(own, others)
        ids, other_ids = own["vec_id"].to_numpy(), others["vec_id"].to_numpy()
        a, c = best(scores, same & (ids[:, None] != other_ids), positives)
        return pa.table({"anchor_id": ids[a], "positive_id": other_ids[c], "positive_score": scores[a, c]})

    found = tiles(
        anchors.withColumn("goals", F.lit(None).cast("array<bigint>")), rows, sizes, closest, "anchor_id long, positive_id long, positive_score long"
    )
    in_order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    pairs = stored(found.withColumn("place", F.row_number().over(in_order)).filter(F.col("place") <= positives), "positives")
    goals = pairs.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", "positive_score"))).alias("goals"))

    def in_windows(own: pa.Table, others: pa.Table) -> pa.Table:
        scores, same = scored(own, others)
        ids, other_ids = own["vec_id"].to_numpy(), others["vec_id"].to_numpy()
        goals = matrix(own["goals"], positives)
        known = own["goals"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
        parts = []
        for place in range(positives):
            goal = goals[:, place, None]
            # Whole numbers s with low * goal <= 100 * s <= high * goal.
            inside = (scores >= -(-low * goal // 100)) & (scores <= high * goal // 100)
            a, c = best(scores, ~same & inside & (known > place)[:, None], negatives)
            parts.append((ids[a], np.full(len(a), place + 1), other_ids[c], scores[a, c]))
        names = ("anchor_id", "place", "negative_id", "negative_score")
        return pa.table({name: np.concatenate(column) for name, column in zip(names, zip(*parts))})

    with_goals = anchors.join(goals, anchors["vec_id"] == goals["anchor_id"]).select("vec_id", "label", "vector", F.col("goals.positive_score").alias("goals"))
    found = tiles(with_goals, rows, sizes, in_windows, "anchor_id long, place long, negative_id long, negative_score long")
    in_order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(in_order)).filter(F.col("rank") <= negatives)
    return ranked.join(pairs, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
