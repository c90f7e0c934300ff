"""Hard negatives for contrastive training, by a vertical scan of vectors.

For an anchor and each of its positives (the nearest vectors with its label),
the hard negatives are the best-scoring vectors of other labels whose score
lies in a window set by the positive's: near enough to be hard, far enough to
be no false negative.

Vectors lie in blocks, one array for each dimension.  A block's dimensions are
read in the order of the anchor's component sizes, so that most of a score is
known early.  The least and greatest value of each unread dimension bound what
a score can still gain.  Vectors whose bounds leave the windows, or fall
behind those sure to be chosen, drop out of the candidate bitmap.  The scores
of the rest are exact at the end.

Anchors meet blocks of vectors in a grid of tasks of bounded size, and each
task passes on only its own best vectors.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POSITIVES, NEGATIVES = 5, 10
# A negative's score is between these percentages of the positive's.
WINDOW = (30, 90)
# A task holds at most about so many vectors, and so many anchors ...
LARGEST_BLOCK = 65_536
# ... and, if there are idle cores, fewer vectors, but at least about so many.
LEAST_BLOCK = 4096
# Components are floor(SCALE * x).  Larger ones than LIMIT could overflow a score.
SCALE, LIMIT = 256, 1 << 28
# So many dimensions are read between two looks at the bounds.
STRIDE = 8


def quantised(rows: DataFrame) -> DataFrame:
    """(vec_id, label, vector) of the rows that can be scored; see ``hard_negatives``."""
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * SCALE) < LIMIT, F.lit(False)))
    least = F.min(F.struct("label", "vector"))
    return (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), vector.alias("vector"))
            .groupBy("vec_id").agg(least.alias("row")).select("vec_id", "row.label", "row.vector"))


def matrix(table: pa.Table, dimensions: int) -> np.ndarray:
    """The vectors of a table as rows of whole numbers, the shorter ones filled with zeros."""
    lists = table.column("vector").combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(sizes), dimensions))
    out[np.arange(dimensions) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


class Block:
    """Vectors by label, with one array for each dimension."""

    def __init__(self, rows: pa.Table, dimensions: int) -> None:
        labels = rows.column("label").combine_chunks().dictionary_encode()
        self.codes = {name: code for code, name in enumerate(labels.dictionary.to_pylist())}
        self.labels = labels.indices.to_numpy()
        self.ids = rows.column("vec_id").to_numpy()
        self.columns = np.ascontiguousarray(matrix(rows, dimensions).T)
        self.low, self.high = self.columns.min(1), self.columns.max(1)

    def scan(self, anchor: np.ndarray, alive: np.ndarray,
             wanted: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """(places, exact scores) of the vectors in ``alive`` that stay ``wanted`` by their least and greatest scores."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        columns, gains = self.columns, np.stack((anchor * self.low, anchor * self.high))
        if np.abs(gains).max(0).sum() >= 1 << 53:  # too large for exact floating-point sums
            columns, anchor = columns.astype(np.int64), anchor.astype(np.int64)
            gains = np.stack((anchor * columns.min(1), anchor * columns.max(1)))
        gains = np.sort(gains, axis=0)[:, order]
        rest = np.concatenate((gains[:, ::-1].cumsum(1)[:, ::-1], np.zeros((2, 1), gains.dtype)), axis=1)
        scores = np.zeros(len(alive), columns.dtype)
        for at in range(0, len(order), STRIDE):
            read = order[at: at + STRIDE]
            part = columns[read] if len(alive) == len(self.ids) else columns[np.ix_(read, alive)]
            scores = scores + anchor[read] @ part
            least, most = rest[:, min(at + STRIDE, len(order))]
            bitmap = wanted(scores + least, scores + most)
            if not bitmap.all():
                alive, scores = alive[bitmap], scores[bitmap]
        return alive, scores.astype(np.int64)


def greatest(scores: np.ndarray, count: int) -> float:
    """The ``count``-th greatest score, if there are so many."""
    return np.partition(scores, -count)[-count] if len(scores) >= count else -np.inf


def best(block: Block, places: np.ndarray, scores: np.ndarray, count: int) -> list[tuple[int, int]]:
    """(vec_id, score) of the best vectors; of equal scores, the smaller id comes first."""
    order = np.lexsort((block.ids[places], -scores))[:count]
    return list(zip(block.ids[places[order]].tolist(), scores[order].tolist()))


def grid(vectors: DataFrame, anchors: DataFrame, blocks: int, chunks: int, work: Callable, schema: str) -> DataFrame:
    """Run ``work`` on every block of vectors with every chunk of anchors."""
    def tiles(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(count))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    left = tiles(vectors, "block", blocks, "chunk", chunks).groupBy("block", "chunk")
    anchors = anchors.toDF(*anchors.columns)  # columns of their own, as these rows come from the same table
    right = tiles(anchors, "chunk", chunks, "block", blocks).groupBy("block", "chunk")

    def tile(rows: pa.Table, asking: pa.Table) -> pa.Table:
        out = []
        if rows.num_rows and asking.num_rows:
            sizes = [t.column("vector").combine_chunks().value_lengths().to_numpy().max() for t in (rows, asking)]
            block, vectors = Block(rows, max(sizes)), matrix(asking, max(sizes))
            for i, (anchor, label) in enumerate(zip(vectors, asking.column("label").to_pylist())):
                own = block.labels == block.codes.get(label, -1)
                out.extend(work(block, anchor, own, {c: asking.column(c)[i].as_py() for c in asking.column_names if c != "vector"}))
        return pa.Table.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out) if out else [()] * len(arrow), arrow)],
                                    names)

    names = [field.split()[0] for field in schema.split(", ")]
    arrow = [pa.int64()] * len(names)
    return left.cogroup(right).applyInArrow(tile, schema)


def leading(df: DataFrame, group: list[str], score: str, name: str, count: int) -> DataFrame:
    """The first ``count`` rows of each group by score, then id, numbered as ``rank`` from 1."""
    order = Window.partitionBy(*group).orderBy(F.desc(score), name)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW) -> DataFrame:
    """Mine hard negatives for the ``rows`` (``vec_id``, ``label``, ``embedding``) that ``is_anchor`` picks.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score.  Scores are inner products of whole numbers: each component
    becomes floor(256 x).  An anchor's positives are its best ``positives``
    other vectors of the same label.  For each, the best ``negatives`` vectors
    of other labels follow whose score is within ``window`` percent of the
    positive's.  Ties go to the smaller vec_id.

    Rows with a NULL id, label or vector take no part, nor do vectors with a
    component that is NULL, not finite, or beyond a million.  Rows that repeat
    an id count once, with the least label and vector.  Shorter vectors are
    filled with zeros.  An empty table gives no rows.
    """
    vectors = quantised(rows).checkpoint()
    count, spark = vectors.count(), rows.sparkSession
    anchors = vectors.where(is_anchor)
    chunks = anchors.count() // LARGEST_BLOCK + 1
    blocks = max(count // LARGEST_BLOCK, min(count // LEAST_BLOCK, spark.sparkContext.defaultParallelism)) + 1
    least, most = window

    def nearest(block: Block, anchor: np.ndarray, own: np.ndarray, asking: dict) -> list[tuple]:
        places, scores = block.scan(anchor, np.flatnonzero(own & (block.ids != asking["vec_id"])),
                                    lambda low, high: high >= greatest(low, positives))
        return [(asking["vec_id"], *found) for found in best(block, places, scores, positives)]

    def inside(block: Block, anchor: np.ndarray, own: np.ndarray, asking: dict) -> list[tuple]:
        windows = [(-(-least * p["score"] // 100), most * p["score"] // 100) for p in asking["positives"]]
        windows = [(a, b) for a, b in windows if a <= b] or [(1, 0)]
        bottom, top = min(windows)[0], max(b for _, b in windows)

        def wanted(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            sure = min(max(a, greatest(low[(low >= a) & (high <= b)], negatives)) for a, b in windows)
            return (high >= max(bottom, sure)) & (low <= top)

        places, scores = block.scan(anchor, np.flatnonzero(~own), wanted)
        out = []
        for p in asking["positives"]:
            fits = (100 * scores >= least * p["score"]) & (100 * scores <= most * p["score"])
            out.extend((asking["vec_id"], p["id"], p["score"], *found)
                       for found in best(block, places[fits], scores[fits], negatives))
        return out

    near = grid(vectors, anchors, blocks, chunks, nearest, "anchor_id long, id long, score long")
    chosen = (leading(near, ["anchor_id"], "score", "id", positives).groupBy("anchor_id")
              .agg(F.collect_list(F.struct("id", "score")).alias("positives")))
    asking = anchors.join(chosen, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    found = grid(vectors, asking, blocks, chunks, inside,
                 "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return leading(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
