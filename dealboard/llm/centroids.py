"""Clusters of embedding vectors around centroids, in whole numbers.

Vectors are scaled to integers once. In each round, NumPy tables hold the squared difference
to every centroid for each dimension and each integer that occurs; a distance is a sum of
looked-up entries. All sums are exact, so reruns and other partitions give the same clusters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealboard.session import new_run_dir

DIMENSIONS = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3
# Larger components would give squared distances beyond 64 bits.
MAX_COMPONENT = 1 << 21
# Vectors looked up at a time.
SLICE = 4096


def scale_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``vec_id`` and ``point``, the floor of each scaled component, of all complete vectors.

    Vectors that are null, of another length, or with a null or non-finite component are left out.
    """

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sized = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch["vector"]), DIMENSIONS), False))
            flat = pc.list_flatten(sized["vector"]).cast(pa.float64()).to_numpy(zero_copy_only=False)
            table = flat.reshape(-1, DIMENSIONS)
            finite = np.isfinite(table).all(axis=1)
            table = table[finite]
            if (np.abs(table) > MAX_COMPONENT).any():
                raise ValueError(f"a vector has a component beyond {MAX_COMPONENT}")
            points = np.floor(SCALE * table).astype(np.int32).ravel()
            offsets = np.arange(0, len(points) + 1, DIMENSIONS, dtype=np.int32)
            ids = sized["vec_id"].filter(pa.array(finite))
            yield pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(offsets, points)], names=["vec_id", "point"])

    columns = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector"))
    return columns.mapInArrow(scale, "vec_id long, point array<int>")


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each point's nearest centroid, the smaller of equals, and the squared distance."""
    values, places = np.unique(points, return_inverse=True)
    places = places.reshape(points.shape)
    distances = np.zeros((len(points), len(centroids)), dtype=np.int64)
    for dimension, own in enumerate(centroids.T):
        table = (values[:, None].astype(np.int64) - own) ** 2
        distances += table[places[:, dimension]]
    clusters = distances.argmin(axis=1)
    return clusters, distances[np.arange(len(points)), clusters]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            part = batch.slice(start, SLICE)
            yield part, pc.list_flatten(part["point"]).to_numpy().reshape(-1, DIMENSIONS)


def first_centroids(points: DataFrame, clusters: int) -> np.ndarray:
    """The points with the smallest digests of ``1:`` and their id, in this order."""
    digest = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    rows = points.orderBy(digest.asc_nulls_last(), "point").limit(clusters).collect()
    return np.array([row["point"] for row in rows], dtype=np.int64).reshape(-1, DIMENSIONS)


def move_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the floor of its points' mean; one without points stays.

    Tasks add up their own points, so few rows are shuffled and one row per cluster and
    dimension reaches the driver.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(centroids.shape, dtype=np.int64), np.zeros(len(centroids), dtype=np.int64)
        for _, part in _slices(batches):
            clusters, _ = nearest(part, centroids)
            counts += np.bincount(clusters, minlength=len(centroids))
            for cluster in np.unique(clusters):
                sums[cluster] += part[clusters == cluster].sum(axis=0, dtype=np.int64)
        cells = np.indices(sums.shape).reshape(2, -1)
        columns = [*cells, np.repeat(counts, DIMENSIONS), sums.ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["cluster", "dimension", "n", "total"])

    cells = points.mapInArrow(add, "cluster long, dimension long, n long, total long").where("n > 0")
    total = F.sum(F.col("total").cast("decimal(38, 0)"))
    moved = centroids.copy()
    for row in cells.groupBy("cluster", "dimension").agg(F.sum("n").alias("n"), total.alias("total")).collect():
        moved[row["cluster"], row["dimension"]] = int(row["total"]) // row["n"]
    return moved


def assign(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and squared ``distance`` of every point."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, part in _slices(batches):
            clusters, distances = nearest(part, centroids)
            columns = [batch["vec_id"], pa.array(clusters, pa.int32()), pa.array(distances)]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    return points.mapInArrow(look_up, "vec_id long, cluster int, distance long")


def cluster_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
) -> DataFrame:
    """Every complete vector with its cluster, its squared distance and its cluster's figures.

    ``cluster_inertia`` and ``inertia`` sum the distances over the cluster and over all vectors;
    ``centroid_sha256`` identifies the centroid. Repeated rows get a row each; with fewer vectors than
    ``clusters``, each starts one. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "centroids")
    scale_vectors(vectors, id_column, vector_column).write.parquet(f"{folder}/points")
    points = spark.read.parquet(f"{folder}/points")
    centroids = first_centroids(points, clusters)
    if len(centroids):
        for _ in range(rounds):
            centroids = move_centroids(points, centroids)
        assign(points, centroids).write.parquet(f"{folder}/assigned")
    else:
        points.selectExpr("vec_id", "0 AS cluster", "0L AS distance").write.parquet(f"{folder}/assigned")
    assigned = spark.read.parquet(f"{folder}/assigned")
    # One row per cluster.
    sums = {r["cluster"]: r["total"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, own.tolist())).encode()).hexdigest() for own in centroids]
    figures = spark.createDataFrame(
        [(cluster, total, sum(sums.values()), digests[cluster]) for cluster, total in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(figures), "cluster").select("vec_id", "cluster", "distance", *figures.columns[1:])


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of all embeddings."""
    return cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
