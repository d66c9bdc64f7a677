"""Exact top-k inner products, pruned by vector length and partial sums."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.saved import saved
from ledgerloom.session import run_folder

QUERY_BLOCK = 8192  # queries that one scan of the vectors answers
SEEDS = 2048  # longest vectors, which give every query a first lower bound
CHUNK = 4096
NOTHING = np.iinfo(np.int64).min


def scaled_vector(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down; null for a vector that takes no part."""
    valid = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(valid, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def dense(vectors: pa.ListArray, size: int) -> np.ndarray:
    """A list column as a matrix; shorter vectors end in zeros."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    if (lengths == size).all():
        return values.reshape(-1, size)
    out = np.zeros((len(lengths), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = values
    return out


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products; floating point is used only where it is exact."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    if largest < 2.0**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


class Search:
    """The best vectors so far for one block of queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, rotation: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.rotation, self.head = rotation, max(1, rotation.shape[0] // 4)
        self.length = np.linalg.norm(queries.astype(np.float64), axis=1)
        rotated = queries @ rotation
        self.front, self.rest = rotated[:, : self.head], np.linalg.norm(rotated[:, self.head :], axis=1)
        self.scores = np.full((len(ids), k), NOTHING)
        self.found = np.zeros((len(ids), k), np.int64)
        self.least = np.full(len(ids), -np.inf)

    def see(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take in vectors; longer ones first prune more of the rest.

        Cauchy-Schwarz bounds a product by the lengths, and after the first
        rotated dimensions by their partial sum and the lengths of the rest.
        """
        length = np.linalg.norm(vectors.astype(np.float64), axis=1)
        slack = 1e-6 * self.length * length.max(initial=0) + 1e-3
        rows = np.flatnonzero(self.length * length.max(initial=0) + slack >= self.least)
        if not len(rows):
            return
        rotated = vectors @ self.rotation
        bound = self.front[rows] @ rotated[:, : self.head].T
        bound += self.rest[rows, None] * np.linalg.norm(rotated[:, self.head :], axis=1)
        possible = bound + slack[rows, None] >= self.least[rows, None]
        possible &= self.ids[rows, None] != ids
        some, columns = possible.any(axis=1), np.flatnonzero(possible.any(axis=0))
        rows, possible = rows[some], possible[some][:, columns]
        exact = exact_products(self.queries[rows], vectors[columns])
        at, which = np.nonzero(possible & (exact >= self.least[rows, None]))
        if not len(at):
            return
        touched = np.unique(at)
        query = np.concatenate((np.repeat(touched, self.k), at))
        score = np.concatenate((self.scores[rows[touched]].ravel(), exact[at, which]))
        found = np.concatenate((self.found[rows[touched]].ravel(), ids[columns][which]))
        order = np.lexsort((found, ~score, query))  # ~ reverses the order without overflow
        query, score, found = query[order], score[order], found[order]
        first = np.searchsorted(query, touched)
        best = (first[:, None] + np.arange(self.k)).ravel()
        self.scores[rows[touched]], self.found[rows[touched]] = score[best].reshape(-1, self.k), found[best].reshape(-1, self.k)
        last = self.scores[rows[touched], -1]
        self.least[rows[touched]] = np.maximum(self.least[rows[touched]], np.where(last == NOTHING, -np.inf, last.astype(np.float64)))

    def forget(self) -> None:
        """Keep the lower bounds but not the vectors that gave them."""
        self.scores[:] = NOTHING


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Right singular vectors of all vectors, strongest first, from their summed outer products."""

    def outer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            part = dense(batch.column(0), size).astype(np.float64)
            total += part.T @ part
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size, dtype=np.int32)), pa.array(total.ravel())], ["cell", "value"])

    sums = vectors.select("vector").mapInArrow(outer, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    gram = np.zeros(size * size)
    for row in sums.collect():
        gram[row.cell] = row.value
    return np.linalg.eigh(gram.reshape(size, size))[1][:, ::-1]


def top_products(
    queries: DataFrame, vectors: DataFrame, k: int = 10, scale: int = 1024, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query.

    Components are first scaled by ``scale`` and rounded down, so scores are
    exact integers (``long``; components must stay below about 2**28 after
    scaling).  Returns ``query_id``, ``rank`` (from 1), the key of the vector
    and ``score``, ties to the smaller key, without the query's own key; a
    query with fewer candidates gets them all.

    The vectors are sorted by length once.  Each scan answers a block of
    ``QUERY_BLOCK`` queries, the only data that is sent to every task: a task
    first bounds each query's k-th score with the ``SEEDS`` longest vectors,
    then skips what the bounds exclude.  Vectors that are null or hold a null
    or non-finite component take no part.  Vectors of different lengths are
    compared as if the shorter ones ended in zeros.  A repeated query key is
    asked once, with its smallest vector; a repeated vector is a candidate
    each time.
    """
    spark = vectors.sparkSession

    def prepared(df: DataFrame) -> DataFrame:
        whole = df.select(F.col(key).cast("long").alias("id"), scaled_vector(F.col(vector), scale).alias("vector"))
        norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
        return whole.filter("id is not null and vector is not null").withColumn("norm", norm)

    longest_first = F.col("norm").desc()
    stored = saved(prepared(vectors).repartitionByRange(longest_first).sortWithinPartitions(longest_first), "topk-vectors")
    asked = saved(prepared(queries).groupBy("id").agg(F.min("vector").alias("vector")), "topk-queries")
    count, size = asked.count(), stored.agg(F.max(F.size("vector"))).first()[0] or 1
    size = max(size, asked.agg(F.max(F.size("vector"))).first()[0] or 1)
    path = run_folder(spark, "topk-results")
    schema = f"query_id bigint, rank int, {key} bigint, score bigint"
    spark.createDataFrame([], schema).write.parquet(path)
    axes = principal_axes(stored, size)
    seeds = stored.orderBy(longest_first, "id").limit(SEEDS).select("id", "vector").toArrow()
    blocks = -(-count // QUERY_BLOCK)
    for block in range(blocks):
        part = asked.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        if not part.num_rows:
            continue
        ids, rows = part.column("id").to_numpy(), dense(part.column("vector").combine_chunks(), size)
        seed_ids, seed_rows = seeds.column("id").to_numpy(), dense(seeds.column("vector").combine_chunks(), size)

        def run(batches: Iterator[pa.RecordBatch], ids=ids, rows=rows) -> Iterator[pa.RecordBatch]:
            search = Search(ids, rows, axes, k)
            for at in range(0, len(seed_ids), CHUNK // 8):
                search.see(seed_ids[at : at + CHUNK // 8], seed_rows[at : at + CHUNK // 8])
            search.forget()
            for batch in batches:
                for at in range(0, batch.num_rows, CHUNK):
                    cut = batch.slice(at, CHUNK)
                    search.see(cut.column(0).to_numpy(), dense(cut.column(1), size))
            row, place = np.nonzero(search.scores != NOTHING)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[row]), pa.array(search.found[row, place]), pa.array(search.scores[row, place])], ["query_id", "found", "score"]
            )

        best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "found")
        (
            stored.select("id", "vector")
            .mapInArrow(run, "query_id bigint, found bigint, score bigint")
            .withColumn("rank", F.row_number().over(best))
            .filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("found").alias(key), "score")
            .write.mode("append")
            .parquet(path)
        )
    return spark.read.schema(schema).parquet(path)
