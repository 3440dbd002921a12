"""Exact search for the largest inner products, with norm-sorted pruning.

Vectors are processed by descending length in groups.  A query skips every group
whose longest vector cannot reach the query's best scores so far.  Within a
group, the first few coordinates after an SVD rotation hold most of a product,
and the Cauchy-Schwarz inequality bounds the rest.  Only pairs that the bound
leaves open are multiplied out, as integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.session import shared_folder

#: Coordinates of the rotated vectors that are multiplied before the first bound.
HEAD = 16
#: Room for rounding in the floating-point bounds, as a share of the norms' product.
SLACK = 1e-9


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The arrays of a column as rows; shorter ones end in zeros."""
    ends = column.offsets.to_numpy()
    values = column.values.to_numpy(zero_copy_only=False)
    sizes = np.diff(ends)
    rows = np.zeros((len(column), width))
    owner = np.repeat(np.arange(len(column)), sizes)
    rows[owner, np.arange(owner.size) - np.repeat(ends[:-1] - ends[0], sizes)] = values[ends[0] : ends[-1]]
    return rows


def _best(query: np.ndarray, vector: np.ndarray, score: np.ndarray, k: int, repeats: bool) -> np.ndarray:
    """Positions of each query's k largest scores, ties to the smaller vector id.

    With ``repeats``, ids may come several times and count with their largest score.
    """
    order = np.lexsort((vector, -score, query))
    if repeats:
        pairs = np.column_stack([query[order], vector[order]])
        order = order[np.sort(np.unique(pairs, axis=0, return_index=True)[1])]
    owner = query[order]
    first = np.searchsorted(owner, owner, side="left")
    return order[np.arange(order.size) - first < k]


class _Group:
    """Vectors of one group, longest first, ready to meet queries."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, rotation: np.ndarray):
        norms = np.linalg.norm(rows, axis=1)
        order = np.argsort(-norms, kind="stable")
        self.ids, self.rows, self.norms = ids[order], rows[order], norms[order]
        self.repeats = np.unique(ids).size < ids.size
        self.rotation = rotation
        turned = self.rows @ rotation
        self.head, self.rest = turned[:, :HEAD], np.linalg.norm(turned[:, HEAD:], axis=1)

    def search(self, ids: np.ndarray, rows: np.ndarray, least: np.ndarray, k: int, block: int = 2048) -> tuple:
        """(place of the query, vector id, score) of each query's k best, in order.

        ``least`` is a k-th best score that the query has reached elsewhere.
        """
        norms, turned = np.linalg.norm(rows, axis=1), rows @ self.rotation
        head, rest = turned[:, :HEAD], np.linalg.norm(turned[:, HEAD:], axis=1)
        least = least.astype(float)
        best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64))
        for at in range(0, len(self.ids), block):
            part = slice(at, at + block)
            slack = SLACK * norms * self.norms[at] + 1e-6
            live = np.flatnonzero(norms * self.norms[at] + slack >= least)
            if not live.size:
                break
            may = head[live] @ self.head[part].T + np.outer(rest[live], self.rest[part]) + slack[live, None] >= least[live, None]
            may &= ids[live, None] != self.ids[part]
            scores = np.full(may.shape, -np.inf)
            if 10 * may.sum() > may.size:
                np.copyto(scores, rows[live] @ self.rows[part].T, where=may)
            else:
                q, v = np.nonzero(may)
                scores[q, v] = np.einsum("ij,ij->i", rows[live[q]], self.rows[v + at])
            single = scores[:, np.unique(self.ids[part], return_index=True)[1]] if self.repeats else scores
            if single.shape[1] >= k:
                least[live] = np.maximum(least[live], np.partition(single, -k, axis=1)[:, -k])
            q, v = np.nonzero(may & (scores >= least[live, None]))
            scores = scores[q, v].astype(np.int64)
            q, v = live[q], v + at
            best = tuple(map(np.concatenate, zip(best, (q, self.ids[v], scores))))
            kept = _best(*best, k, self.repeats)
            best = tuple(x[kept] for x in best)
            counts = np.bincount(best[0], minlength=len(ids))
            last = np.cumsum(counts)[counts == k] - 1
            least[best[0][last]] = np.maximum(least[best[0][last]], best[2][last])
        return best


def quantized(vectors: DataFrame, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(id, vector): floor(scale * x) of each component, without incomplete vectors.

    A vector that is NULL or holds a NULL, NaN or infinite component is left out.
    """
    whole = F.forall(vector_column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rounded = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return vectors.where(whole).select(F.col(id_column).alias("id"), rounded.alias("vector"))


def largest_products(
    vectors: DataFrame, is_query: Column, k: int = 5, group_rows: int = 8192, sample: int = 10_000
) -> DataFrame:
    """For each query its k largest inner products with all other vectors.

    ``vectors`` has (id, vector) with whole-numbered components; ``is_query``
    tells from the id which rows are queries.  Returns (query_id, rank, vec_id,
    score), ranks from 1, ties to the smaller id.  A query with fewer than k other
    vectors gets all of them.

    The rotation is fitted on at most ``sample`` vectors; it changes how much is
    pruned, never the result.  Vectors go to tasks in groups of about
    ``group_rows``, and queries pass by each group that could matter to them.

    Rows with a NULL id take no part.  Repeated rows count once.  An id with several
    vectors is one partner and one query: two ids score the largest product of
    their vectors.  A row that repeats a query's id is not its partner.  Empty vectors score zero, shorter ones end in zeros.  An empty table
    gives no rows.
    """
    spark = vectors.sparkSession
    shared_folder(spark)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    table = vectors.where("id IS NOT NULL").select("id", "vector").distinct().withColumn("norm", norm).checkpoint()
    total, width = table.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    width = max(width, 1)
    drawn = _matrix(table.select("vector").limit(sample).toArrow().column(0).combine_chunks(), width)
    rotation = np.linalg.eigh(drawn.T @ drawn)[1][:, ::-1]

    longest = table.orderBy(F.desc("norm"), "id").limit(1024).toArrow()
    top = _Group(longest.column("id").to_numpy(), _matrix(longest.column("vector").combine_chunks(), width), rotation)

    @F.arrow_udf("double")
    def reached(ids: pa.Array, rows: pa.Array) -> pa.Array:
        """The k-th best score among the longest vectors: no lower one can matter."""
        least = np.full(len(ids), -np.inf)
        at, _, score = top.search(ids.to_numpy(), _matrix(rows, width), least, k)
        counts = np.bincount(at, minlength=len(ids))
        full = counts == k
        least[full] = score[np.cumsum(counts)[full] - 1]
        return pa.array(least)

    cells = max(1, -(-total // group_rows))
    shares = [n / cells for n in range(1, cells)] or [1.0]
    cuts = np.unique(table.select(F.percentile_approx("norm", shares, 10 * cells)).first()[0] or [0.0])

    @F.arrow_udf("int")
    def cell_of(norms: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(-cuts[::-1], -norms.to_numpy(), side="left").astype(np.int32))

    #: Cells by falling norm.  One of many equal norms is dealt to several groups.
    sizes = table.groupBy(cell_of("norm").alias("cell")).agg(F.max("norm"), F.count("*")).orderBy("cell").collect()
    parts, first, longest_in = np.ones(cuts.size + 1, np.int64), np.zeros(cuts.size + 1, np.int64), []
    for cell, norm, rows in sizes:
        parts[cell], first[cell] = -(-rows // group_rows), len(longest_in)
        longest_in += [norm] * int(parts[cell])
    reach = -np.array(longest_in)

    @F.arrow_udf("int")
    def group_of(cells: pa.Array, spread: pa.Array) -> pa.Array:
        cells = cells.to_numpy()
        return pa.array((first[cells] + spread.to_numpy() % parts[cells]).astype(np.int32))

    @F.arrow_udf("int")
    def groups_to_ask(norms: pa.Array, least: pa.Array) -> pa.Array:
        """How many groups, from the first, hold a vector long enough to matter."""
        norms, least = norms.to_numpy(), least.to_numpy()
        needed = (least - 1e-6) / np.maximum(norms, 1e-300) * (1 - SLACK)
        return pa.array(np.searchsorted(reach, -needed, side="right").astype(np.int32))

    members = table.select(
        group_of(cell_of("norm"), F.pmod(F.xxhash64("id"), F.lit(1 << 30))).alias("group"),
        F.lit(False).alias("asks"), "id", "vector", F.lit(0.0).alias("least"),
    )
    queries = table.where(is_query).withColumn("least", reached("id", "vector"))
    asking = queries.withColumn("groups", groups_to_ask("norm", "least")).where("groups > 0").select(
        F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group"), F.lit(True).alias("asks"), "id", "vector", "least"
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come group by group, its vectors before the queries that ask for them."""
        current, held, ready = None, [], None
        for batch in batches:
            groups, asks = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((np.diff(groups) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for start, end in zip([0, *edges], [*edges, batch.num_rows]):
                if start == end:
                    continue
                ids, rows = batch.column(2)[start:end].to_numpy(), _matrix(batch.column(3)[start:end], width)
                if groups[start] != current:
                    current, held, ready = groups[start], [], None
                if not asks[start]:
                    held.append((ids, rows))
                    continue
                if ready is None and held:
                    ready = _Group(*map(np.concatenate, zip(*held)), rotation)
                if ready is not None:
                    at, found, score = ready.search(ids, rows, batch.column(4)[start:end].to_numpy(), k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[at]), pa.array(found), pa.array(score)], ["query_id", "vec_id", "score"]
                    )

    found = (
        members.union(asking)
        .repartition("group")
        .sortWithinPartitions("group", "asks")
        .mapInArrow(search, "query_id long, vec_id long, score long")
    )
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(by_score))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
