"""Centroid clustering (Lloyd's rounds) that skips distances with ns-bounds.

Each vector remembers, per centroid, the distance it last computed and the round
in which it did so.  All centroids of all rounds are kept, so that an old distance
still bounds today's: a centroid can have come closer by no more than the norm of
its total displacement since that round.  This is never looser than adding up the
drifts of the rounds between.  Only centroids whose bound doesn't rule them out are
compared again, exactly and in whole numbers, so the result is that of a full search.

The state of a round is a Parquet table in the shared output folder.  The driver
holds the centroids alone: clusters x dimensions x rounds numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.session import cut_lineage, fresh_output_dir

DIMENSIONS, SCALE = 64, 64
CLUSTERS, ROUNDS, SEED = 16, 3, 1
#: Largest component after scaling: with it, squared distances of 64 dimensions fit 64 bits.
MOST = 1 << 26
#: Relative slack that covers the rounding of stored distances to 32 bits.
SLACK = 1e-6

STATE = "vec_id bigint, point array<int>, cluster int, near array<float>, seen array<int>"


def scaled_points(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """vec_id and ``point``, the components times ``scale`` rounded down.

    Left out are null vectors, those of another length, those with a null, infinite
    or NaN component, and those with a scaled component beyond ``MOST``, whose
    squared distances no 64-bit number could hold.  Other columns are ignored.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    usable = F.forall("scaled", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= MOST))
    return (
        vectors.filter(F.size("embedding") == dimensions)
        .select("vec_id", scaled.alias("scaled"))
        .filter(usable)
        .select("vec_id", F.transform("scaled", lambda x: F.floor(x).cast("int")).alias("point"))
    )


def first_centroids(points: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The points with the smallest hashes of ``seed:vec_id`` (fewer if there are fewer points)."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("")))
    chosen = points.orderBy(F.sha2(name, 256), "point").select("point").limit(clusters).collect()
    return np.array([r.point for r in chosen], np.int64)


def nearest(
    points: np.ndarray, cluster: np.ndarray, near: np.ndarray, seen: np.ndarray, history: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest of the latest centroids for each point (ties: smaller number), with renewed bounds.

    ``near[i, c]`` is the distance from point i to centroid c as it was in round
    ``seen[i, c]``; ``history`` holds the centroids by round.
    """
    now, rows = history[-1], np.arange(len(points))
    moved = np.linalg.norm((history - now).astype(float), axis=2)
    since = moved[seen, np.arange(len(now))]
    lower = near * (1 - SLACK) - since
    upper = near[rows, cluster] * (1 + SLACK) + since[rows, cluster]
    near, seen = near.copy(), seen.copy()
    squares = np.full(near.shape, np.iinfo(np.int64).max)

    def measure(open_pairs: np.ndarray) -> None:
        for c in np.flatnonzero(open_pairs.any(axis=0)):
            at = np.flatnonzero(open_pairs[:, c])
            squares[at, c] = ((points[at] - now[c]) ** 2).sum(axis=1)
            near[at, c], seen[at, c] = np.sqrt(squares[at, c]), len(history) - 1

    own = np.zeros(near.shape, bool)
    own[rows, cluster] = True
    doubtful = ((lower <= upper[:, None]) & ~own).any(axis=1)
    measure(own & doubtful[:, None])
    upper[doubtful] = near[rows, cluster][doubtful] * (1 + SLACK)
    measure((lower <= upper[:, None]) & ~own & doubtful[:, None])
    return np.where(doubtful, squares.argmin(axis=1), cluster), near, seen


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _lists(matrix: np.ndarray, kind: pa.DataType) -> pa.Array:
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(ends, pa.array(matrix.ravel(), kind))


def _assign(state: DataFrame, history: np.ndarray) -> DataFrame:
    """The state after comparing every vector with the latest centroids."""

    def renew(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vec_id, points, cluster, near, seen = batch.columns
            found = nearest(
                _matrix(points, np.int64), cluster.to_numpy(), _matrix(near, np.float64), _matrix(seen, np.int64), history
            )
            yield pa.RecordBatch.from_arrays(
                [vec_id, points, pa.array(found[0], pa.int32()), _lists(found[1], pa.float32()), _lists(found[2], pa.int32())],
                batch.schema.names,
            )

    return state.mapInArrow(renew, STATE)


def _means(state: DataFrame, before: np.ndarray) -> np.ndarray:
    """Each cluster's mean rounded down, from sums per batch; an empty cluster keeps its centroid."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, cluster = _matrix(batch.column(0), np.int64), batch.column(1).to_numpy()
            for c in np.unique(cluster):
                members = points[cluster == c]
                sums = _lists(members.sum(axis=0)[None], pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array([c], pa.int32()), pa.array([len(members)]), sums], ["c", "n", "sums"])

    parts = state.select("point", "cluster").mapInArrow(add, "c int, n bigint, sums array<bigint>")
    totals = parts.select("c", "n", F.posexplode("sums")).groupBy("c", "pos").agg(F.sum("n"), F.sum("col"))
    after = before.copy()
    for c, dimension, n, total in totals.collect():
        after[c, dimension] = total // n
    return after


def cluster_vectors(
    points: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED
) -> tuple[DataFrame, np.ndarray]:
    """Clusters ``points`` (vec_id, point); returns vec_id, cluster and squared distance, and the centroids.

    ``rounds`` times, every vector goes to its nearest centroid and the centroids
    move to their clusters' means; then vectors are assigned once more.  Repeated
    rows are clustered like any other, and an empty table gives an empty result.
    """
    spark = points.sparkSession
    points = cut_lineage(points)
    start = first_centroids(points, clusters, seed)
    if not len(start):
        return points.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), start
    history, folder = start[None], fresh_output_dir(spark, "clusters")
    unseen = F.array_repeat(F.lit(0), len(start))
    state = points.select(
        "vec_id", "point", F.lit(0).alias("cluster"), unseen.cast("array<float>").alias("near"), unseen.alias("seen")
    )
    for number in range(rounds):
        _assign(state, history).write.parquet(f"{folder}/{number}")
        state = spark.read.schema(STATE).parquet(f"{folder}/{number}")
        history = np.concatenate([history, _means(state, history[-1])[None]])
    final = history[-1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster = batch.column(2).to_numpy()
            squares = ((_matrix(batch.column(1), np.int64) - final[cluster]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(squares)], ["vec_id", "cluster", "distance"])

    return cut_lineage(_assign(state, history).mapInArrow(measure, "vec_id bigint, cluster int, distance bigint")), final


def cluster_report(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """One row per usable vector: its cluster and distance, the summed distances, and the centroid's digest."""
    placed, centroids = cluster_vectors(scaled_points(vectors), clusters, rounds, seed)
    sums = {r.cluster: r.inertia for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(c, inertia, sum(sums.values()), ",".join(map(str, centroids[c].tolist()))) for c, inertia in sums.items()]
    about = placed.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid string")
    return placed.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256")
    )
