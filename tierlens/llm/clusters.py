"""Clusters of whole-number vectors around centroids, with distances worked out only where they matter.

Every vector keeps the distance to its centroid and to the next one, as last worked out, and the round
of that. All earlier centroids are kept, so the bounds are loosened by how far a centroid is from where it
was then: the length of its whole displacement, which is at most the sum of its steps and often far less.
While the bounds still set the two apart, the vector stays; otherwise all its distances are worked out.

Vectors travel in blocks, together with their bounds. What a round adds up is the vectors that moved.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors in a block.
BLOCK = 8192
#: Squared distances stay exact in floating point below this.
EXACT = 1 << 52

STATE = "ids binary, vectors binary, cluster binary, since binary, upper binary, lower binary, change binary, rescanned long"
TYPES = {"ids": np.int64, "vectors": np.int32, "cluster": np.int32, "since": np.int32, "upper": np.float64, "lower": np.float64, "change": np.int64}
STATE_COLUMNS = pa.schema([(name, pa.binary()) for name in TYPES] + [("rescanned", pa.int64())])


def _block(arrays: dict[str, np.ndarray], rescanned: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([arrays[name].astype(kind).tobytes()], pa.binary()) for name, kind in TYPES.items()] + [pa.array([rescanned])], schema=STATE_COLUMNS)


def _blocks(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[list[np.ndarray]]:
    for batch in batches:
        for row in zip(*(batch.column(name) for name in names), strict=True):
            yield [np.frombuffer(x.as_buffer(), TYPES[name]) for name, x in zip(names, row, strict=True)]


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances by vector and centroid."""
    a, b = vectors.astype(np.float64), centroids.astype(np.float64)
    return (a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)


def loosened(history: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """By past round and centroid: how far it has moved since, and how far any other one has."""
    moved = np.array([np.sqrt(((history[-1] - past).astype(float) ** 2).sum(axis=1)) for past in history])
    top = np.argmax(moved, axis=1)
    others = np.repeat(moved.max(axis=1)[:, None], moved.shape[1], axis=1)
    rest = moved.copy()
    rest[np.arange(len(moved)), top] = 0
    others[np.arange(len(moved)), top] = rest.max(axis=1)
    return moved, others


def assign(vectors: np.ndarray, cluster: np.ndarray, since: np.ndarray, upper: np.ndarray, lower: np.ndarray, history: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]:
    """Nearest centroids of the last round, with the bounds that follow, and how many vectors were rescanned.

    since is -1 for vectors that have no bounds yet. Of equally near centroids, the first one wins.
    """
    moved, others = loosened(history)
    # The margin covers rounding, so a tie is never taken for a gap.
    stays = (since >= 0) & (upper + moved[since, cluster] + 1e-6 * (1 + upper) < lower - others[since, cluster])
    again = np.flatnonzero(~stays)
    cluster, since, upper, lower = (x.copy() for x in (cluster, since, upper, lower))
    if len(again):
        distances = squared_distances(vectors[again], history[-1])
        nearest = distances.argmin(axis=1)
        cluster[again], since[again] = nearest, len(history) - 1
        upper[again] = np.sqrt(distances[np.arange(len(again)), nearest])
        distances[np.arange(len(again)), nearest] = np.inf
        lower[again] = np.sqrt(distances.min(axis=1))
    return cluster, since, upper, lower, len(again)


def _sums(vectors: np.ndarray, cluster: np.ndarray, clusters: int) -> np.ndarray:
    """By cluster: how many vectors it has, then their sums."""
    order = np.argsort(cluster, kind="stable")
    present, starts = np.unique(cluster[order], return_index=True)
    out = np.zeros((clusters, vectors.shape[1] + 1), np.int64)
    if len(order):
        out[present, 0] = np.diff([*starts, len(order)])
        out[present, 1:] = np.add.reduceat(vectors[order].astype(np.int64), starts, axis=0)
    return out


def _start(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors without bounds."""
    for batch in batches:
        for start in range(0, len(batch), BLOCK):
            some = batch.slice(start, BLOCK)
            new = np.zeros(len(some))
            vectors = some.column("vector").flatten().to_numpy()
            if len(vectors) and size * 4 * int(np.abs(vectors.astype(np.int64)).max()) ** 2 >= EXACT:
                raise ValueError("the numbers of the vectors are too large for exact distances")
            yield _block({"ids": some.column("id").to_numpy(), "vectors": vectors, "cluster": new, "since": new - 1, "upper": new, "lower": new, "change": new[:0]}, 0)


def _next(batches: Iterator[pa.RecordBatch], history: Sequence[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The blocks after another round; change has what their clusters gained, less what they lost."""
    clusters, size = history[0].shape
    for ids, vectors, cluster, since, upper, lower in _blocks(batches, "ids", "vectors", "cluster", "since", "upper", "lower"):
        vectors = vectors.reshape(len(ids), size)
        after, *bounds, rescanned = assign(vectors, cluster, since, upper, lower, history)
        moved = np.flatnonzero((after != cluster) | (since < 0))
        known = moved[since[moved] >= 0]
        change = _sums(vectors[moved], after[moved], clusters) - _sums(vectors[known], cluster[known], clusters)
        yield _block({"ids": ids, "vectors": vectors, "cluster": after} | dict(zip(("since", "upper", "lower"), bounds, strict=True)) | {"change": change}, rescanned)


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = sum((change for (change,) in _blocks(batches, "change")), np.zeros(1, np.int64))
    places = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total[places])], ["place", "amount"])


def _rows(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for ids, vectors, cluster in _blocks(batches, "ids", "vectors", "cluster"):
        away = vectors.reshape(len(ids), -1).astype(np.int64) - centroids[cluster]
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(cluster), pa.array((away * away).sum(axis=1))], ["id", "cluster", "distance"])


def cluster_vectors(items: DataFrame, centroids: Sequence[Sequence[int]], rounds: int = 5) -> DataFrame:
    """Assign vectors to centroids and move these, ``rounds`` times; then assign once more.

    items: id long, vector array<int>; vectors must be as long as the centroids. Rows with a null, or of
    another length, are left out; repeated rows count as often as they occur. A centroid moves to the floor
    of its vectors' mean, in whole numbers, and stays if it has none. Of equally near centroids the first wins.

    Returns id, cluster, distance (squared), cluster_inertia and inertia (the sums of distance over the
    cluster and over all), and centroid_sha256 of the final centroid's numbers, joined by commas. Without
    vectors or centroids there are no rows. Numbers too large for exact distances raise an error.
    """
    spark = items.sparkSession
    shape = "id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not len(centroids):
        return spark.createDataFrame([], shape)
    history = [np.array(centroids, np.int64)]
    size = history[0].shape[1]
    totals = np.zeros((len(centroids), size + 1), np.int64)
    sound = items.select(F.col("id").cast("long"), F.col("vector").cast("array<int>")).where(
        F.col("id").isNotNull() & (F.size("vector") == size) & F.forall("vector", lambda x: x.isNotNull())
    )
    # Stored blocks are worked out again if their executor is lost.
    state = sound.mapInArrow(lambda batches: _start(batches, size), STATE)
    stored = None
    for _ in range(rounds):
        state = state.mapInArrow(lambda batches, past=tuple(history): _next(batches, past), STATE).persist(StorageLevel.DISK_ONLY)
        changes = state.select("change").mapInArrow(_added, "place long, amount long").groupBy("place").agg(F.sum("amount")).collect()
        for place, amount in changes:
            totals.flat[place] += amount
        if stored is not None:
            stored.unpersist()
        stored = state
        counts = totals[:, :1]
        history.append(np.where(counts > 0, totals[:, 1:] // np.maximum(counts, 1), history[-1]))
    last = history[-1]
    rows = state.mapInArrow(lambda batches: _rows(_next(batches, history), last), "id long, cluster int, distance long").checkpoint()
    if stored is not None:
        stored.unpersist()
    sums = {r.cluster: r.inertia for r in rows.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in last.tolist()]
    known = spark.createDataFrame([(c, s, sum(sums.values()), digest[c]) for c, s in sums.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row for each centroid.
    return rows.join(F.broadcast(known), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
