"""Centroid clustering with the dimensions dealt out over tasks.

A chunk of vectors is cut into blocks of columns.  Each block's task knows only
its slice of the centroids and computes its part of all distances, exactly, in
whole numbers.  The parts of a chunk are added up by key, the nearest centroid is
chosen, and the choice returns to the blocks, each of which updates its own
slice.  Blocks are dealt out once and stay where they are; a round moves only
distances and choices.  What is collected and broadcast has the size of the
centroids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.storage import stored
from chatlens.llm.vectors import scaled_rows

CHUNK_ROWS = 4096
BLOCK_COLUMNS = 32


def first_centroids(vectors: DataFrame, column: str, length: int, scale: float, number: int, seed: str) -> np.ndarray:
    """The usable vectors with the smallest SHA-256 of seed and vec_id, in that order; copies of an id by their entries."""

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pa.array(scaled_rows(batch.column(1), length, scale)[0]))

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("null"))), 256)
    rows = vectors.select("vec_id", column).mapInArrow(usable, vectors.select("vec_id", column).schema)
    drawn = rows.orderBy(digest, column).limit(number).select(column).toArrow()
    return scaled_rows(drawn[column].combine_chunks(), length, scale)[1]


def chunks(vectors: DataFrame, column: str, length: int, scale: float) -> DataFrame:
    """Usable vectors in chunks: their ids, and one binary column for every block of dimensions."""
    cuts = list(range(0, length, BLOCK_COLUMNS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), CHUNK_ROWS):
                part = batch.slice(start, CHUNK_ROWS)
                rows, values = scaled_rows(part.column(1), length, scale)
                if len(rows):
                    ids = part.column(0).take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays(
                        [pa.ListArray.from_arrays([0, len(rows)], ids),
                         *(pa.array([values[:, c:c + BLOCK_COLUMNS].tobytes()], pa.binary()) for c in cuts)],
                        ["vec_ids", *(f"block_{i}" for i in range(len(cuts)))])

    schema = ", ".join(["vec_ids array<bigint>", *(f"block_{i} binary" for i in range(len(cuts)))])
    rows = vectors.select(F.col("vec_id").cast("bigint"), column).mapInArrow(run, schema)
    return stored(rows.withColumn("chunk", F.monotonically_increasing_id()), "vector-chunks")


def _distances(block: np.ndarray, slice_: np.ndarray) -> np.ndarray:
    """Squared distances of all rows to all centroids in these columns."""
    return np.stack([((block - centre) ** 2).sum(axis=1) for centre in slice_], axis=1)


def _nearest(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row, the smaller number if two are as near, and its distance."""
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(best)), best]


def _block_sums(block: np.ndarray, labels: np.ndarray, number: int) -> np.ndarray:
    """Per centroid, the number of its rows and their sums in these columns."""
    total = np.zeros((number, block.shape[1] + 1), np.int64)
    np.add.at(total, labels, np.column_stack([np.ones(len(block), np.int64), block]))
    return total


class ShardedLloyd:
    """Lloyd's rounds over column blocks that stay dealt out from the first round to the last."""

    def __init__(self, table: DataFrame, centroids: np.ndarray):
        self.context = table.sparkSession.sparkContext
        self.tasks = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self.slices = np.split(centroids, range(BLOCK_COLUMNS, centroids.shape[1], BLOCK_COLUMNS), axis=1)
        number = len(self.slices)

        def blocks(i: int) -> RDD:
            return table.select("chunk", f"block_{i}").rdd.map(lambda row: (row[0] * number + i, bytes(row[1])))

        self.blocks = self.context.union([blocks(i) for i in range(number)]).partitionBy(self.tasks)

    def assign(self) -> RDD:
        """(chunk, (nearest centroid, squared distance) of its rows), from the blocks' partial distances."""
        slices, number = self.slices, len(self.slices)

        def part(entry: tuple[int, bytes]) -> tuple[int, np.ndarray]:
            key, data = entry
            own = slices[key % number]
            return key // number, _distances(np.frombuffer(data, np.int64).reshape(-1, own.shape[1]), own)

        return self.blocks.map(part).reduceByKey(np.add, self.tasks).mapValues(_nearest)

    def update(self, assigned: RDD) -> None:
        """Move every centroid that has rows to their mean, rounded down; each block sums up its own columns."""
        number, count = len(self.slices), len(self.slices[0])
        widths = [own.shape[1] for own in self.slices]

        def sums(entry: tuple[int, tuple[bytes, np.ndarray]]) -> tuple[int, np.ndarray]:
            key, (data, labels) = entry
            return key % number, _block_sums(np.frombuffer(data, np.int64).reshape(-1, widths[key % number]), labels, count)

        labels = assigned.flatMap(lambda entry: [(entry[0] * number + i, entry[1][0]) for i in range(number)])
        # Both sides are dealt out alike, so the blocks themselves do not move.
        for i, total in self.blocks.join(labels.partitionBy(self.tasks), self.tasks).map(sums).reduceByKey(np.add).collect():
            filled = total[:, 0] > 0
            self.slices[i] = self.slices[i].copy()
            self.slices[i][filled] = total[filled, 1:] // total[filled, :1]


def cluster(vectors: DataFrame, length: int, number: int = 16, rounds: int = 3, scale: float = 64.0, seed: str = "1",
            column: str = "embedding") -> DataFrame:
    """Cluster the vectors of ``length`` entries around ``number`` centroids.

    Entries count as whole numbers, floor(scale * entry).  Columns: vec_id,
    cluster, distance (squared, to its centroid), cluster_inertia and inertia
    (distances summed over the cluster and over all) and centroid (its entries).

    Vectors that are NULL, of another length, or hold a NULL or non-finite entry
    are left out.  With fewer usable vectors than centroids, each starts one.  Of
    equally near centroids the one with the smaller number is chosen, so copies
    always share a cluster.  Rows without a vec_id are clustered, repeated rows as
    often as they occur; extra columns are not carried.  An empty table gives no row.
    """
    result = "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid array<bigint>"
    spark = vectors.sparkSession
    start = first_centroids(vectors, column, length, scale, number, seed)
    if not len(start):
        return spark.createDataFrame([], result)
    table = chunks(vectors, column, length, scale)
    lloyd = ShardedLloyd(table, start)
    for _ in range(rounds):
        lloyd.update(lloyd.assign())
    final = lloyd.assign().map(lambda entry: (entry[0], entry[1][0].astype(np.int32).tobytes(), entry[1][1].tobytes()))
    chosen = stored(spark.createDataFrame(final, "chunk bigint, clusters binary, distances binary"), "clusters")

    count = len(start)

    def chunk_inertia(row) -> np.ndarray:
        total = np.zeros(count, np.int64)
        np.add.at(total, np.frombuffer(row[0], np.int32), np.frombuffer(row[1], np.int64))
        return total

    inertia = chosen.select("clusters", "distances").rdd.map(chunk_inertia).treeReduce(np.add)
    centroids = pa.array(np.hstack(lloyd.slices).tolist(), pa.list_(pa.int64()))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                clusters = np.frombuffer(batch.column(1)[row].as_py(), np.int32)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch.column(0)[row].values, "cluster": clusters,
                    "distance": np.frombuffer(batch.column(2)[row].as_py(), np.int64), "cluster_inertia": inertia[clusters],
                    "inertia": np.full(len(clusters), inertia.sum()), "centroid": centroids.take(pa.array(clusters))})

    return table.select("chunk", "vec_ids").join(chosen, "chunk").drop("chunk").mapInArrow(expand, result)
