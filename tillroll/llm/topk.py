"""Exact top-k search by inner product with columnar branch-and-bound.

Queries and candidates are dealt into cells, so that every block of queries meets every
block of candidates once, each pair in a task of its own. A task holds its candidates
dimension by dimension. For each query it adds up the products of a few dimensions at a
time, those with the query's largest components first. What the remaining dimensions can
still add is bounded by the product of both remaining lengths (Cauchy and Schwarz);
candidates whose upper bound falls below the k-th best lower bound leave, and the columns
are compacted. A last aggregation keeps the best of each query over all blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tillroll.sources.sinks import storage_root

#: Rows of a block at most, and dimensions added at a time.
QUERY_BLOCK, CANDIDATE_BLOCK, STEP = 2048, 65536, 8
#: Scores are sums of whole numbers below this, which doubles hold exactly.
EXACT = 2.0**53


def best(query: np.ndarray, own: int, columns: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int]]:
    """The k highest (score, id) of whole-number columns (one row per dimension), ties to the smaller id; ``own`` is left out."""
    order = np.argsort(-np.abs(query), kind="stable")
    left = ids != own
    ids, columns, sums = ids[left], columns[:, left], np.zeros(int(left.sum()))
    rest = (columns**2).sum(axis=0)
    for at in range(0, len(order), STEP):
        if len(ids) <= k:
            break
        dims = order[at : at + STEP]
        part = columns[dims]
        sums += query[dims] @ part
        rest = np.maximum(rest - (part**2).sum(axis=0), 0)
        reach = np.sqrt(rest * (query[order[at + STEP :]] ** 2).sum()) * (1 + 1e-9)
        floor = np.partition(sums - reach, -k)[-k]
        keep = sums + reach >= floor
        if keep.mean() < 0.7:  # compacting copies what stays
            ids, columns, sums, rest = ids[keep], columns[:, keep], sums[keep], rest[keep]
    scores = query @ columns
    if len(ids) > k:
        chosen = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[chosen], scores[chosen]
    first = np.lexsort((ids, -scores))[:k]
    return [(int(scores[i]), int(ids[i])) for i in first]


def _search(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(candidates):
            q, c = np.stack(queries["vector"]).astype(np.float64), np.stack(candidates["vector"]).astype(np.float64)
            ids = candidates["vec_id"].to_numpy(np.int64)
            if max(1.0, np.abs(q).max(initial=0)) * max(1.0, np.abs(c).max(initial=0)) * q.shape[1] < EXACT:
                columns = np.ascontiguousarray(c.T)
                for own, vector in zip(queries["vec_id"], q):
                    found += [(own, i, s) for s, i in best(vector, own, columns, ids, k)]
            else:  # numbers too large for doubles: Python's whole numbers, kept within a long
                whole = np.array([[int(x) for x in v] for v in candidates["vector"]], object)
                for own, vector in zip(queries["vec_id"], queries["vector"]):
                    scores = whole @ np.array([int(x) for x in vector], object)
                    ranked = sorted((-s, i) for s, i in zip(scores, ids.tolist()) if i != own)[:k]
                    found += [(own, i, max(-(2**63), min(2**63 - 1, -s))) for s, i in ranked]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    return search


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component as a long, x taken as a double."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k best other vectors of each query: query_id, rank (from 1), vec_id and score.

    ``vectors`` has vec_id and vector (an array of longs). Rows where ``is_query`` holds are queries;
    every row is a candidate, but for rows with the query's own id. Ties go to the smaller vec_id. Null
    ids and vectors, and vectors with null components, take no part; vectors only meet others of their
    length. Rows that repeat an id count once.
    """
    storage_root(vectors.sparkSession)
    sound = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
    rows = sound.select("vec_id", "vector", F.size("vector").alias("n"), is_query.alias("asks")).dropDuplicates(["vec_id"]).checkpoint()
    counts = rows.agg(F.count("*").alias("all"), F.count_if("asks").alias("queries")).first()
    slots = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    across = max(1, math.ceil(counts.queries / QUERY_BLOCK))
    down = max(math.ceil(counts["all"] / CANDIDATE_BLOCK), min(math.ceil(slots / across), math.ceil(counts["all"] / 256)), 1)
    block = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = rows.where("asks").select("vec_id", "vector", "n", block(across, "query").alias("q"), every(down).alias("c"))
    candidates = rows.select("vec_id", "vector", "n", block(down, "candidate").alias("c"), every(across).alias("q"))
    found = queries.groupBy("n", "q", "c").cogroup(candidates.groupBy("n", "q", "c")).applyInPandas(
        _search(k), "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
