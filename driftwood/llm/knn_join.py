"""Exact top-k search by inner product: a kNN join over Voronoi cells.

Vectors are grouped by their nearest pivot. Each cell is summarised by its
size, its radius and the distances of its k + 1 vectors nearest to the pivot.
For a query q and a vector x of the cell of pivot p,

    q.p - |q| |x - p|  <=  q.x  <=  q.p + |q| |x - p|,

so the summaries alone give every query a score that at least k vectors reach,
and every cell a score that none of its vectors exceeds. A query is sent only
to the cells that can still hold one of its best k. Large cells are cut into
chunks and large query sets into blocks, so no task gets an unbounded group,
however many vectors share a cell. Each chunk is solved locally with one
matrix product; the partial results are merged per query.

Vectors hold integers. Rows whose vector is null, or holds a null, take no
part, nor do rows without an id; neither do vectors whose length differs from
the most common one. Ties go to the smaller id. A query is never matched with
rows of its own id. Repeated rows count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 64
CHUNK_VECTORS = 20_000
BLOCK_QUERIES = 5_000
_SLICE = 4096


def integer_vectors(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector`` with every component x as floor(scale * x); unusable vectors are left out."""
    value = F.col(vector).cast("array<double>")
    usable = F.size(value) > 0
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(value, lambda x: F.floor(x * F.lit(float(scale))).cast("long"))
    return rows.filter(F.col(vec_id).isNotNull() & usable & finite).select(F.col(vec_id).cast("long").alias("vec_id"), whole.alias("vector"))


@dataclass(frozen=True)
class Cells:
    """The pivots and what is known of their cells."""

    pivots: np.ndarray  # one row per pivot
    sizes: np.ndarray
    radii: np.ndarray
    nearest: np.ndarray  # the k + 1 smallest distances in each cell, infinite where there are fewer

    def needed(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Which cells each query must visit, as a boolean matrix."""
        lengths = np.linalg.norm(queries, axis=1)
        centre = queries @ self.pivots.T
        with np.errstate(invalid="ignore"):
            reached = centre[:, :, None] - lengths[:, None, None] * self.nearest[None]
        reached = np.where(np.isinf(self.nearest)[None], -np.inf, reached).reshape(len(queries), -1)
        place = reached.shape[1] - (k + 1)  # one more, as the query itself may be among them
        least = np.partition(reached, place, axis=1)[:, place] if place >= 0 else np.full(len(queries), -np.inf)
        most = centre + lengths[:, None] * self.radii
        slack = 1e-9 * (np.abs(most) + 1)
        return (most + slack >= least[:, None]) & (self.sizes > 0)


def _matrix(column: pa.ListArray, dtype: type = np.float64) -> np.ndarray:
    offsets = column.offsets.to_numpy()
    values = column.values.to_numpy(zero_copy_only=False)[offsets[0] : offsets[-1]]
    return values.reshape(len(column), -1).astype(dtype)


def assign_cells(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add the ``cell`` of the nearest pivot and the ``distance`` to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        norms = (pivots**2).sum(axis=1)
        for batch in batches:
            for start in range(0, batch.num_rows, _SLICE):
                part = batch.slice(start, _SLICE)
                own = _matrix(part.column("vector"))
                cell = np.argmin(norms - 2 * own @ pivots.T, axis=1)
                distance = np.linalg.norm(own - pivots[cell], axis=1)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(cell, pa.int32()), pa.array(distance)], names=["vec_id", "vector", "cell", "distance"])

    return vectors.mapInArrow(run, "vec_id long, vector array<long>, cell int, distance double")


def summarise(located: DataFrame, pivots: np.ndarray, k: int) -> Cells:
    """Size, radius and k + 1 nearest distances of each cell: a few numbers per pivot."""
    place = Window.partitionBy("cell").orderBy("distance", "vec_id")
    near = located.select("cell", "distance", "vec_id").withColumn("place", F.row_number().over(place)).filter(F.col("place") <= k + 1)
    sizes, radii = np.zeros(len(pivots), np.int64), np.zeros(len(pivots))
    nearest = np.full((len(pivots), k + 1), np.inf)
    for cell, size, radius in located.groupBy("cell").agg(F.count("*"), F.max("distance")).collect():
        sizes[cell], radii[cell] = size, radius
    for row in near.collect():
        nearest[row["cell"], row["place"] - 1] = row["distance"]
    return Cells(pivots, sizes, radii, nearest)


def route_queries(queries: DataFrame, cells: Cells, k: int) -> DataFrame:
    """One row per query and cell that it must visit (``target``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _SLICE // 4):
                part = batch.slice(start, _SLICE // 4)
                row, cell = np.nonzero(cells.needed(_matrix(part.column("vector")), k))
                taken = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([taken.column("vec_id"), taken.column("vector"), pa.array(cell, pa.int32())], names=["vec_id", "vector", "target"])

    return queries.select("vec_id", "vector").mapInArrow(run, "vec_id long, vector array<long>, target int")


def best_matches(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best of ``vectors`` for each query: query ids, matched ids, scores.

    Products of doubles are exact while sums stay below 2**53; larger values
    are multiplied as Python integers.
    """
    largest = max(np.abs(queries).max(initial=0), 1) * float(max(np.abs(vectors).max(initial=0), 1)) * queries.shape[1]
    if largest < 2**53:
        scores = (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    else:
        scores = queries.astype(object) @ vectors.T.astype(object)
        scores = np.clip(scores, -(2**63), 2**63 - 1).astype(np.int64)
    out = []
    for query, row in zip(query_ids, scores, strict=True):
        others = ids != query
        own, names = row[others], ids[others]
        if len(own) > k:
            enough = np.partition(own, len(own) - k)[len(own) - k]
            own, names = own[own >= enough], names[own >= enough]
        order = np.lexsort((names, -own))[:k]
        out.append((np.full(len(order), query), names[order], own[order]))
    return tuple(np.concatenate(x).astype(np.int64) for x in zip(*out, strict=True))


def knn_join(queries: DataFrame, vectors: DataFrame, k: int, stored) -> DataFrame:
    """The k vectors of highest inner product for every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` and ``vectors`` have the columns of ``integer_vectors``.
    ``stored`` writes a DataFrame to shared storage and returns it read back,
    so that located vectors are computed once.
    """
    lengths = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = lengths["n"]
    sample = vectors.filter(F.size("vector") == width).select("vector").distinct().orderBy(F.xxhash64("vector"), "vector").limit(PIVOTS).collect()
    pivots = np.array([row[0] for row in sample], np.float64)
    located = stored(assign_cells(vectors.filter(F.size("vector") == width).dropDuplicates(["vec_id", "vector"]), pivots))
    cells = summarise(located, pivots, k)
    routed = stored(route_queries(queries.filter(F.size("vector") == width).dropDuplicates(["vec_id", "vector"]), cells, k))

    visits = dict(routed.groupBy("target").count().collect())
    plan = [(int(c), -(-int(n) // CHUNK_VECTORS), -(-visits[c] // BLOCK_QUERIES)) for c, n in enumerate(cells.sizes) if c in visits]
    parts = queries.sparkSession.createDataFrame(plan, "cell int, chunks int, blocks int")
    number = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    data = located.join(F.broadcast(parts), "cell").select("cell", own("chunks").alias("chunk"), number("blocks").alias("block"), "vec_id", "vector")
    asked = routed.withColumnRenamed("target", "cell").join(F.broadcast(parts), "cell").select("cell", number("chunks").alias("chunk"), own("blocks").alias("block"), "vec_id", "vector")

    def solve(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not left.num_rows or not right.num_rows:
            return pa.table({name: pa.array([], pa.int64()) for name in names})
        left, right = left.combine_chunks(), right.combine_chunks()
        ids, matrix = right["vec_id"].to_numpy(), _matrix(right["vector"].combine_chunks(), np.int64)
        asking, wanted = left["vec_id"].to_numpy(), _matrix(left["vector"].combine_chunks(), np.int64)
        found = [best_matches(asking[i : i + 256], wanted[i : i + 256], ids, matrix, k) for i in range(0, len(asking), 256)]
        return pa.table({name: np.concatenate(column) for name, column in zip(names, zip(*found, strict=True), strict=True)})

    keys = ["cell", "chunk", "block"]
    partial = asked.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInArrow(solve, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = partial.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
