"""Hard negatives for contrastive training: near rows of another label, but not too near.

Scores are exact inner products of whole-number vectors, worked out by table look-ups. For every eight
numbers of an anchor, a table holds the sum of each of their 256 subsets. A candidate is kept as bit
planes: bit b of eight of its numbers is one byte, which finds its subset's sum in the table. The sums
of all groups are added plane by plane, from the highest one down, with a shift in between.

Anchors and rows are dealt over blocks of bounded size. A first pass finds each anchor's positives among
the rows of its label, a second one its negatives among the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Rows and anchors that a task holds, about.
ROW_BLOCK = 1 << 17
ANCHOR_BLOCK = 1 << 13
#: Blocks of rows of even the smallest search, so that it is shared out.
SPREAD = 8
#: Anchors and rows scored at once, so that tables and sums stay in the processor's cache.
ANCHORS_AT_ONCE = 64
ROWS_AT_ONCE = 2048


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each number of a vector; null unless all of them are there and finite."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int")))


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Bytes by plane, group of eight numbers, and row. The last plane is the sign's."""
    highest = int(max(vectors.max(initial=0), ~vectors.min(initial=0)))
    return np.stack([np.packbits(vectors >> b & 1, axis=1, bitorder="little").T for b in range(highest.bit_length() + 1)])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums by group of eight numbers, subset and anchor."""
    groups = -(-anchors.shape[1] // 8)
    numbers = np.zeros((groups * 8, len(anchors)), anchors.dtype)
    numbers[: anchors.shape[1]] = anchors.T
    sums = np.zeros((groups, 256, len(anchors)), anchors.dtype)
    for i in range(8):
        sums[:, 1 << i : 2 << i] = sums[:, : 1 << i] + numbers[i::8, None]
    return sums


def scores(anchors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products by anchor and row."""
    total = np.zeros((planes.shape[2], len(anchors)), anchors.dtype)
    sums = subset_sums(anchors)
    for start in range(0, len(total), ROWS_AT_ONCE):
        part = total[start : start + ROWS_AT_ONCE]
        for b in range(len(planes) - 1, -1, -1):
            part <<= 1
            for table, subsets in zip(sums, planes[b, :, start : start + ROWS_AT_ONCE], strict=True):
                part += table[subsets]
            if b == len(planes) - 1:
                np.negative(part, out=part)
    return total.T


def highest(score: np.ndarray, places: np.ndarray, k: int) -> np.ndarray:
    """The k of ``places`` with the highest scores; of equal ones the first."""
    if len(places) > k:
        found = score[places]
        places = places[found >= np.partition(found, len(found) - k)[len(found) - k]]
    return places[np.argsort(-score[places], kind="stable")[:k]]


class Rows:
    """Rows in the order of their ids, with vectors of one length."""

    def __init__(self, table: pa.Table, width: int):
        order = table.sort_by("id")
        self.ids, self.labels = order["id"].to_numpy(), order["label"].to_numpy()
        lists = order["vector"].combine_chunks()
        lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
        # Shorter vectors go on with zeros.
        self.vectors = np.zeros((len(order), width), np.int64)
        self.vectors[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()


def _width(*tables: pa.Table) -> int:
    return max(pc.max(pc.list_value_length(t["vector"])).as_py() or 0 for t in tables)


def _scored(anchors: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The place of each anchor with its scores of all rows."""
    if not len(rows) or not len(anchors):
        return
    largest = rows.shape[1] * int(np.abs(anchors).max(initial=0)) * (int(np.abs(rows).max(initial=0)) + 1) * 2
    if largest >= 1 << 63:
        raise ValueError("the numbers of the vectors are too large for exact scores")
    planes = bit_planes(rows)
    for start in range(0, len(anchors), ANCHORS_AT_ONCE):
        some = anchors[start : start + ANCHORS_AT_ONCE].astype(np.int32 if largest < 1 << 31 else np.int64)
        for i, score in enumerate(np.ascontiguousarray(scores(some, planes))):
            yield start + i, score


FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"
FOUND_COLUMNS = pa.schema([(x.split()[0], pa.int64()) for x in FOUND.split(", ")])


def _table(parts: list[tuple]) -> pa.Table:
    """Parts hold an anchor, a positive and its score, then arrays of ids and scores."""
    if not parts:
        return FOUND_COLUMNS.empty_table()
    *keys, ids, score = zip(*parts, strict=True)
    counts = [len(x) for x in ids]
    return pa.table([pa.array(np.repeat(np.array(x, np.int64), counts)) for x in keys] + [np.concatenate(ids), np.concatenate(score).astype(np.int64)], schema=FOUND_COLUMNS)


def _positives(asked: pa.Table, block: pa.Table, k: int) -> pa.Table:
    """Each anchor's k best rows of its own label."""
    width = _width(asked, block)
    anchors, rows = Rows(asked, width), Rows(block, width)
    parts = []
    for label in np.unique(anchors.labels):
        own, near = np.flatnonzero(anchors.labels == label), np.flatnonzero(rows.labels == label)
        for i, score in _scored(anchors.vectors[own], rows.vectors[near]):
            anchor = anchors.ids[own[i]]
            best = highest(score, np.flatnonzero(rows.ids[near] != anchor), k)
            parts.append((anchor, 0, 0, rows.ids[near[best]], score[best]))
    return _table(parts)


def _negatives(asked: pa.Table, block: pa.Table, k: int, low: int, high: int) -> pa.Table:
    """For each positive of an anchor, the k best rows of other labels between its bounds."""
    width = _width(asked, block)
    anchors, rows = Rows(asked, width), Rows(block, width)
    positives = dict(zip(asked["id"].to_pylist(), asked["positives"].to_pylist(), strict=True))
    parts = []
    for i, score in _scored(anchors.vectors, rows.vectors):
        anchor = int(anchors.ids[i])
        others = np.flatnonzero(rows.labels != anchors.labels[i])
        found = score[others]
        for positive in positives[anchor]:
            least, most = -(-low * positive["score"] // 100), high * positive["score"] // 100
            best = highest(score, others[(found >= least) & (found <= most)], k)
            parts.append((anchor, positive["id"], positive["score"], rows.ids[best], score[best]))
    return _table(parts)


def hard_negatives(items: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, row_block: int = ROW_BLOCK, anchor_block: int = ANCHOR_BLOCK) -> DataFrame:
    """For each anchor and each of its positives, the highest-scoring rows of another label within bounds.

    items: id long, label long, vector array<int>; anchor: a condition that chooses anchors among them.
    An anchor's positives are its ``positives`` highest-scoring other rows of the same label. Its negatives
    for one of them score from ``low`` to ``high`` per cent of that positive. Ties go to the smaller id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score. There
    are fewer rows where fewer exist. Rows with a null take no part; of rows that share an id, the one with
    the smallest label, then vector, counts. Shorter vectors go on with zeros. Scores beyond 64 bits raise
    an error. Other columns are ignored.
    """
    once = F.min(F.struct("label", "vector")).alias("row")
    sound = items.select(F.col("id").cast("long"), F.col("label").cast("long"), "vector", F.coalesce(anchor, F.lit(False)).alias("asked")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    rows = sound.groupBy("id").agg(once, F.max("asked").alias("asked")).select("id", "row.*", "asked").checkpoint()
    count, asking = rows.agg(F.count(F.lit(1)), F.count_if("asked")).first()
    row_blocks, anchor_blocks = SPREAD + count // row_block, 1 + asking // anchor_block

    def dealt(blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(blocks))

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    cell = (F.col("part") * row_blocks + F.col("block")).alias("cell")
    listed = rows.select("id", "label", "vector", dealt(row_blocks).alias("block"), every(anchor_blocks).alias("part")).select("id", "label", "vector", cell)

    def search(anchors: DataFrame, find: Callable[[pa.Table, pa.Table], pa.Table]) -> DataFrame:
        asked = anchors.select("*", dealt(anchor_blocks).alias("part"), every(row_blocks).alias("block"))
        # Named anew, or Spark takes the columns for those of ``listed``, which come from the same rows.
        asked = asked.select(*[F.col(c).alias(c) for c in anchors.columns], cell)
        return asked.groupBy("cell").cogroup(listed.groupBy("cell")).applyInArrow(find, FOUND)

    def best(found: DataFrame, k: int, *group: str) -> DataFrame:
        place = F.row_number().over(W.partitionBy(*group).orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", place).where(F.col("rank") <= k)

    anchors = rows.where("asked").drop("asked")
    near = best(search(anchors, lambda some, block: _positives(some, block, positives)), positives, "anchor_id")
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    met = search(anchors.join(near, "id"), lambda some, block: _negatives(some, block, negatives, low, high))
    return best(met, negatives, "anchor_id", "positive_id").select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
