"""Exact top-k search by inner product, as a join over Voronoi cells.

Pivots split the vectors into cells.  Each cell is summed up by its size and
radius, from which follows what any query can score there at most and at least.
Queries are grouped by their own cells; a group's queries and a cell's vectors
meet only where the cell may hold one of the best k of some query in the group,
in blocks of bounded size.  Each block keeps its best k per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quipu.session import read_input

#: Vectors sampled as pivots; pivots and the summaries of their cells fit any driver.
PIVOTS = 128
#: Rows of a cell in one block, and queries in one group, at most on average.
BLOCK_ROWS, GROUP_QUERIES = 8192, 2048

TOP = 5
#: Every vector whose id is divisible by this is a query of the job.
QUERY_EVERY = 50


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def top_k(vectors: DataFrame, is_query: str, k: int) -> DataFrame:
    """The ``k`` best other vectors of each query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``vectors`` has ``id`` and ``vector`` (integers of one length); ``is_query``
    is a SQL condition on ``id``.  Scores are exact while they stay below 2**53;
    ties go to the smaller id.  A query with fewer partners gets them all.  Ids must be unique.
    """
    context = vectors.sparkSession.sparkContext
    sample = vectors.select("vector", F.xxhash64("vector").alias("draw")).distinct().orderBy("draw").limit(PIVOTS).toArrow()
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = context.broadcast(_matrix(sample.column("vector")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = pivots.value
        for batch in batches:
            if batch.num_rows:
                points = _matrix(batch.column("vector"))
                apart = (points**2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres**2).sum(axis=1)
                cell = apart.argmin(axis=1)
                radius = np.sqrt(np.maximum(apart[np.arange(len(cell)), cell], 0))
                yield pa.record_batch({"id": batch.column("id"), "vector": batch.column("vector"), "cell": cell.astype(np.int32), "apart": radius})

    placed = vectors.mapInArrow(place, "id long, vector array<long>, cell int, apart double")
    summary = placed.groupBy("cell").agg(F.count("*").alias("rows"), F.max("apart").alias("radius"), F.count_if(F.expr(is_query)).alias("queries")).collect()
    rows, radius, queries = np.zeros(PIVOTS, np.int64), np.zeros(PIVOTS), np.zeros(PIVOTS, np.int64)
    for r in summary:
        rows[r["cell"]], radius[r["cell"]], queries[r["cell"]] = r["rows"], r["radius"], r["queries"]
    blocks = -(-rows // BLOCK_ROWS)
    # Neighbouring cells share a group until it is full; a cell with more queries than that is split.
    group_start, parts = (np.cumsum(queries) - queries) // GROUP_QUERIES, queries // GROUP_QUERIES + 1

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each query to the blocks of every cell that may hold one of its best."""
        centres = pivots.value
        used = np.flatnonzero(rows)
        for batch in batches:
            if not batch.num_rows:
                continue
            points = _matrix(batch.column("vector"))
            middle = points @ centres[used].T
            # One percent above the radius covers rounding of the distances.
            spread = np.linalg.norm(points, axis=1)[:, None] * (radius[used] * 1.01 + 1)
            least = middle - spread
            order = np.argsort(-least, axis=1)
            # A query's own row is no partner of its own, so k + 1 rows must be sure.
            sure = np.cumsum(rows[used][order], axis=1) > k
            bar = np.where(sure.any(axis=1), np.take_along_axis(least, order, axis=1)[np.arange(len(points)), sure.argmax(axis=1)], -np.inf)
            who, where = np.nonzero(middle + spread >= bar[:, None])
            where = used[where]
            cell = batch.column("cell").to_numpy()[who]
            ids = batch.column("id").to_numpy()[who]
            yield pa.record_batch({"group": group_start[cell] + ids // QUERY_EVERY % parts[cell], "cell": where.astype(np.int32), "query": ids})

    asked = placed.where(is_query)
    wanted = asked.mapInArrow(ask, "group long, cell int, query long")
    n_blocks = F.element_at(F.lit(blocks.tolist()).cast("array<int>"), F.col("cell") + 1)
    left = wanted.join(asked.select(F.col("id").alias("query"), "vector"), "query").withColumn("block", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
    right = placed.select("id", "vector", "cell", F.pmod(F.xxhash64("id"), n_blocks).cast("int").alias("block")).join(wanted.select("group", "cell").distinct(), "cell")
    right = right.select("id", "vector", F.col("group").alias("to_group"), F.col("cell").alias("of_cell"), F.col("block").alias("of_block"))

    def solve(queries: pa.Table, data: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(queries) and len(data):
            data = data.sort_by("id")
            ids, points, names = data.column("id").to_numpy(), _matrix(data.column("vector")).T, queries.column("query").to_numpy()
            asking = _matrix(queries.column("vector"))
            for at in range(0, len(names), 256):
                scores = asking[at : at + 256] @ points
                scores[names[at : at + 256, None] == ids] = -np.inf
                bar = -np.partition(-scores, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
                for row, (score, low) in enumerate(zip(scores, bar)):
                    near = np.flatnonzero(score >= low)
                    near = near[np.argsort(-score[near], kind="stable")][:k]
                    near = near[np.isfinite(score[near])]
                    out["query_id"].append(np.full(len(near), names[at + row]))
                    out["vec_id"].append(ids[near])
                    out["score"].append(score[near].astype(np.int64))
        return pa.table({c: np.concatenate([np.zeros(0, np.int64), *v]) for c, v in out.items()})

    local = left.groupBy("group", "cell", "block").cogroup(right.groupBy("to_group", "of_cell", "of_block")).applyInArrow(solve, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return local.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` with every component x as floor(256 * x).

    Leaves out NULL ids and vectors that are NULL, empty, or hold a NULL or non-finite component.
    Vectors shorter than the longest get zeros at their end, which add nothing to an inner product.
    """
    width = embeddings.agg(F.max(F.size(vector_col))).first()[0] or 0
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & F.coalesce(finite, F.lit(False))
    scaled = F.transform(vector_col, lambda x: F.floor(256 * x.cast("double")).cast("long"))
    padded = F.concat(scaled, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(vector_col)))
    return embeddings.where(usable).select(F.col(id_col).cast("long").alias("id"), padded.alias("vector"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best partners of every fiftieth embedding by integer inner product."""
    return top_k(whole_vectors(read_input(spark, data_dir, "embeddings"), "vec_id", "embedding"), f"id % {QUERY_EVERY} = 0", TOP)
