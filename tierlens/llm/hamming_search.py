"""Exact nearest neighbours of binary codes by Hamming distance.

A 64-bit code is cut into four segments, and an index lists the codes under each segment value. The
search looks up a query's own segment values first, then all values at one bit's distance, and so on,
one segment after the other. A code that no lookup has met differs from the query by more than the
radii searched so far allow, so a query ends as soon as its k nearest are provably closer than that.

Codes and queries are dealt over blocks of bounded size. Each task searches one block of codes for one
block of queries, and the nearest of all blocks are then merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

SEGMENTS = 4
BITS = 64 // SEGMENTS
#: Codes and queries that a task holds, about.
CODE_BLOCK = 1 << 20
QUERY_BLOCK = 1 << 17
#: Blocks of queries of even the smallest search, so that it is shared out.
SPREAD = 8


def sign_code(vector: Column) -> Column:
    """A 64-bit code of a vector of up to 64 numbers: bit i is set where number i is above zero.

    Longer vectors raise an error, as a code of their first numbers would find wrong neighbours.
    """
    bits = F.transform(vector, lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))
    too_long = F.raise_error(F.concat(F.lit("sign codes hold 64 numbers, but a vector has "), F.size(vector).cast("string")))
    return F.when(F.size(vector) > 64, too_long.cast("long")).otherwise(F.aggregate(bits, F.lit(0).cast("long"), lambda code, bit: code.bitwiseOR(bit)))


class SegmentIndex:
    """Codes listed by the value of each of their segments. Of equally near codes, earlier ones win."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.lists = []
        for segment in range(SEGMENTS):
            values = self._segment(codes, segment)
            starts = np.concatenate(([0], np.cumsum(np.bincount(values, minlength=1 << BITS))))
            self.lists.append((np.argsort(values, kind="stable"), starts))
        flips = np.arange(1 << BITS)
        self.flips = [flips[np.bitwise_count(flips) == radius] for radius in range(BITS + 1)]

    @staticmethod
    def _segment(codes: np.ndarray, segment: int) -> np.ndarray:
        return (codes >> np.uint64(segment * BITS) & np.uint64((1 << BITS) - 1)).astype(np.int64)

    def _listed(self, segment: int, values: np.ndarray) -> np.ndarray:
        """Places of the codes that have one of the values in the segment."""
        order, starts = self.lists[segment]
        first, counts = starts[values], starts[values + 1] - starts[values]
        shift = first - np.cumsum(counts) + counts
        return order[np.repeat(shift, counts) + np.arange(counts.sum())]

    def nearest(self, query: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and distances of the k nearest codes, nearest first."""
        k = min(k, len(self.codes))
        best = np.zeros(0, np.int64)
        own = [int(self._segment(query, segment)) for segment in range(SEGMENTS)]
        for step in range(SEGMENTS * (BITS + 1)):
            radius, segment = divmod(step, SEGMENTS)
            met = self._listed(segment, own[segment] ^ self.flips[radius])
            ranked = np.bitwise_count(self.codes[met] ^ query).astype(np.int64) << 32 | met
            if len(best) == k:
                ranked = ranked[ranked < best[-1]]
            best = np.unique(np.concatenate((best, ranked)))[:k]
            # Codes up to ``step`` bits away have been met: others differ more in every segment.
            if len(best) == k and (k == len(self.codes) or best[-1] >> 32 <= step):
                break
        return best & 0xFFFFFFFF, best >> 32


FOUND = pa.schema([("query", pa.int64()), ("code", pa.int64()), ("first", pa.int64()), ("distance", pa.int32())])


def _search_block(queries: pa.Table, codes: pa.Table, k: int) -> pa.Table:
    if not len(queries) or not len(codes):
        return FOUND.empty_table()
    codes = codes.sort_by("first")
    index = SegmentIndex(codes["code"].to_numpy().view(np.uint64))
    asked = queries["query"].to_numpy()
    places, distances = zip(*(index.nearest(q, k) for q in asked.view(np.uint64)), strict=True)
    near = codes.take(np.concatenate(places))
    return pa.table([np.repeat(asked, [len(p) for p in places]), near["code"], near["first"], np.concatenate(distances).astype(np.int32)], schema=FOUND)


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10, code_block: int = CODE_BLOCK, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The k nearest of ``codes`` for each query: query_id, rank, neighbour_id, distance.

    Both take id long and code long. Ties go to the smaller id; a query is not its own neighbour. Rows
    without an id or a code are left out, repeated ones count once. Queries get fewer than k rows only
    if there are fewer codes.
    """
    codes, queries = (x.select("id", "code").where("id is not null and code is not null").distinct() for x in (codes, queries))
    # Of equal codes only the first k+1 ids can be among anyone's nearest k others.
    among_equals = W.partitionBy("code").orderBy("id")
    groups = codes.withColumn("place", F.row_number().over(among_equals)).where(F.col("place") <= k + 1).groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")).checkpoint()
    asked = queries.select(F.col("code").alias("query")).distinct().checkpoint()
    code_blocks, query_blocks = 1 + groups.count() // code_block, SPREAD + asked.count() // query_block

    def dealt(code: str, blocks: int) -> Column:
        return F.pmod(F.xxhash64(code), F.lit(blocks))

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    listed = groups.select("code", F.get("ids", F.lit(0)).alias("first"), dealt("code", code_blocks).alias("block"), every(query_blocks).alias("part"))
    wanted = asked.select("query", dealt("query", query_blocks).alias("part"), every(code_blocks).alias("block"))
    cell = F.col("part") * code_blocks + F.col("block")
    met = (
        wanted.select("query", cell.alias("cell"))
        .groupBy("cell")
        .cogroup(listed.select("code", "first", cell.alias("cell")).groupBy("cell"))
        .applyInArrow(lambda some, block: _search_block(some, block, k + 1), "query long, code long, first long, distance int")
    )
    closest = W.partitionBy("query").orderBy("distance", "first")
    found = met.withColumn("place", F.row_number().over(closest)).where(F.col("place") <= k + 1).join(groups, "code")
    others = F.flatten(F.collect_list(F.transform("ids", lambda i: F.struct(F.col("distance"), i.alias("neighbour_id")))))
    nearest = found.groupBy("query").agg(F.sort_array(others).alias("others"))
    ranked = F.slice(F.filter("others", lambda x: x["neighbour_id"] != F.col("id")), 1, k)
    return (
        queries.join(nearest, queries["code"] == nearest["query"])
        .select(F.col("id").alias("query_id"), F.posexplode(ranked).alias("place", "other"))
        .select("query_id", (F.col("place") + 1).alias("rank"), "other.neighbour_id", "other.distance")
    )
