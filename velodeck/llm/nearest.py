"""Exact nearest neighbours by inner product: a k-nearest join over Voronoi cells.

With one more component that makes all vectors equally long, the largest inner products are the
smallest distances. Data go to the cell of their nearest pivot. From each cell's radius and its
distances nearest to the pivot follows how far a query's k-th neighbour can be at most, and so
which cells can hold one. A query is sent only to those, and blocks of bounded size are solved
locally in numpy and merged.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velodeck.llm.batches import schema_with
from velodeck.llm.scratch import Scratch
from velodeck.llm.vectors import is_finite, matrix

def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of one query, ties to the smaller id."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort([ids[near], -scores[near]])[:k]]


def nearest_by_product(
    vectors: DataFrame, queries: DataFrame, id_: str = "vec_id", vector: str = "embedding",
    k: int = 5, scale: int = 256, pivots: int | None = None, block: int = 20_000,
) -> DataFrame:
    """The ``k`` vectors with the highest inner product with each query: ``query_id``, ``rank``
    (from 1), the id and ``score``.

    Components count as floor(``scale`` * x), up to 2**63 in size, and scores are exact whole numbers
    up to the same size; ties go to the smaller id. A vector is never its own neighbour: rows with
    the query's id don't count. If there are fewer others, all are returned. Vectors that are null or
    hold a null, a NaN or an infinite component, and rows without an id, take no part. Each different
    vector of an id counts; of queries that share an id, the smallest asks. A shorter vector counts as if
    zeros followed. By default the number of ``pivots`` grows with the data, from 24 to 512.
    """

    def whole(df: DataFrame) -> DataFrame:
        numbers = F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")))
        return df.where(F.col(id_).isNotNull() & is_finite(vector)).select(F.col(id_).cast("bigint").alias("id"), numbers.alias("v"))

    context = vectors.sparkSession.sparkContext
    with Scratch(vectors.sparkSession, "nearest") as scratch:
        # Of equal vectors only the first k + 1 ids can ever be among the neighbours.
        equal = Window.partitionBy("v").orderBy("id")
        data = scratch.keep(whole(vectors).distinct().withColumn("n", F.row_number().over(equal)).where(F.col("n") <= k + 1).drop("n"))
        squares = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
        width, longest, count = data.agg(F.max(F.size("v")), F.max(squares), F.count("*")).first()
        width, longest = width or 0, float(longest or 0)
        chosen = data.orderBy(F.xxhash64("id"), "id").limit(pivots or min(max(isqrt(count) // 2, 24), 512)).toArrow()
        centres = matrix(chosen.column("v").combine_chunks(), width).astype(float)
        centres = np.hstack([centres, np.sqrt(np.maximum(longest - (centres**2).sum(axis=1), 0))[:, None]])
        shared = context.broadcast((centres, width, longest))

        def distances(points: np.ndarray, last: np.ndarray) -> np.ndarray:
            middle = shared.value[0]
            points = np.hstack([points, last[:, None]])
            squared = (points**2).sum(axis=1)[:, None] + (middle**2).sum(axis=1) - 2 * points @ middle.T
            return np.sqrt(np.maximum(squared, 0))

        def assign(batches):
            _, wide, top = shared.value
            for batch in batches:
                if batch.num_rows:
                    points = matrix(batch.column(1), wide).astype(float)
                    away = distances(points, np.sqrt(np.maximum(top - (points**2).sum(axis=1), 0)))
                    cell = away.argmin(axis=1)
                    new = [pa.array(cell.astype(np.int32)), pa.array(away[np.arange(len(cell)), cell])]
                    yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=["id", "v", "cell", "away"])

        cells = scratch.keep(data.mapInArrow(assign, schema_with(data, ["id", "v"], {"cell": "int", "away": "double"})))
        by_distance = Window.partitionBy("cell").orderBy("away", "id")
        summary = cells.groupBy("cell").agg(F.max("away").alias("radius"), F.count("*").alias("n")).toPandas()
        close = cells.withColumn("n", F.row_number().over(by_distance)).where(F.col("n") <= k + 1).select("cell", "away").toPandas()
        blocks = {int(c): -(-int(n) // block) for c, n in zip(summary["cell"], summary["n"], strict=True)}
        reach = context.broadcast((summary, close, blocks))

        def route(batches):
            _, wide, top = shared.value
            cell_summary, closest, parts = reach.value
            for batch in (b.slice(at, 1000) for b in batches for at in range(0, b.num_rows, 1000)):
                if not len(cell_summary):
                    continue
                points = matrix(batch.column(1), wide).astype(float)
                away = distances(points, np.zeros(len(points)))
                # The k + 1 nearest by way of the pivots; one of them can be the query itself.
                through = away[:, closest["cell"]] + closest["away"].to_numpy()
                bound = np.partition(through, k, axis=1)[:, k] if through.shape[1] > k else np.full(len(points), np.inf)
                least = away[:, cell_summary["cell"]] - cell_summary["radius"].to_numpy()
                query, at = np.nonzero(least <= bound[:, None] * (1 + 1e-9) + 1e-3 + 1e-6 * np.sqrt(top + (points**2).sum(axis=1))[:, None])
                cell = cell_summary["cell"].to_numpy()[at]
                copies = np.array([parts[int(c)] for c in cell], np.int64)
                part = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
                rows = pa.array(np.repeat(query, copies))
                new = [pa.array(np.repeat(cell, copies).astype(np.int32)), pa.array(part.astype(np.int32))]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), *new], names=["id", "v", "cell", "part"])

        asked = whole(queries).groupBy("id").agg(F.min("v").alias("v"))
        sent = scratch.keep(asked.mapInArrow(route, schema_with(asked, ["id", "v"], {"cell": "int", "part": "int"})))
        # Queries meet the data of a cell in blocks too, so no task holds more than two blocks.
        most = {(r.cell, r.part): -(-r["count"] // block) for r in sent.groupBy("cell", "part").count().collect()}
        query_parts = {c: max(n for (cell, _), n in most.items() if cell == c) for c, _ in most}
        count_of = F.create_map(*[F.lit(x) for pair in (blocks or {0: 1}).items() for x in pair])
        query_count = F.create_map(*[F.lit(x) for pair in (query_parts or {0: 1}).items() for x in pair])
        stored = cells.withColumn("part", F.pmod(F.xxhash64("id"), count_of[F.col("cell")]).cast("int"))
        stored = stored.withColumn("side", F.explode(F.sequence(F.lit(0), F.coalesce(query_count[F.col("cell")], F.lit(1)) - 1)))
        sent = sent.withColumn("side", F.pmod(F.xxhash64("id"), query_count[F.col("cell")]).cast("int"))

        def solve(points: pa.Table, questions: pa.Table) -> pa.Table:
            wide = shared.value[1]
            ids, own = np.asarray(points.column("id")), np.asarray(questions.column("id"))
            table, asked_for = (matrix(t.column("v").combine_chunks(), wide) for t in (points, questions))
            out = []
            for first in range(0, len(own) if len(ids) else 0, 256):
                some = slice(first, first + 256)
                scores = _products(asked_for[some], table)
                for query, row in zip(own[some], scores, strict=True):
                    others = np.flatnonzero(ids != query)
                    best = others[_best(row[others], ids[others], k)]
                    out.append((np.full(len(best), query), ids[best], row[best]))
            columns = [np.concatenate(x).astype(np.int64) for x in zip(*out, strict=True)] if out else [np.empty(0, np.int64)] * 3
            return pa.table(columns, names=["query_id", "id", "score"])

        keys = ["cell", "part", "side"]
        found = stored.select("id", "v", *keys).groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInArrow(solve, "query_id bigint, id bigint, score bigint")
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        return scratch.result(ranked.select("query_id", "rank", F.col("id").alias(id_), "score"))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers; those that don't fit 64 bits become the largest that do."""
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)), np.int64)
    most = float(np.abs(a.astype(float)).max()) * float(np.abs(b.astype(float)).max()) * a.shape[1]
    if most < 2**53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    if most < 2**62:
        return a @ b.T
    return np.clip(a.astype(object) @ b.astype(object).T, -(2**63), 2**63 - 1).astype(np.int64)
