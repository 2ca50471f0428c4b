"""Exact top-k search by inner product with the MaxScore method.

A vector is a document whose terms are its components; a shard keeps the
postings of a term as one dense column, with the least and greatest value. For
each query the terms are ordered by the most they can add to a score. Those
that together cannot lift a row over the k-th best score known so far are
non-essential: only the postings of the others are traversed, and the rest is
looked up for rows that can still compete.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from carelake.llm.vectors import same_width, search

#: Strongest terms of a query, by which the rows for a first k-th best score are chosen.
_SEED_TERMS = 8
#: Whole numbers up to these are exact in single and double precision.
_EXACT_SINGLE, _EXACT = 2.0**24, 2.0**53


def build(ids: np.ndarray, vectors: np.ndarray) -> dict[str, np.ndarray]:
    return {"ids": ids, "vectors": np.asfortranarray(vectors)}  # term by term


def probe(index: dict[str, np.ndarray], query_ids: np.ndarray, queries: np.ndarray, k: int):
    """The best ``k`` rows of a shard for each query, all exact."""
    rows, queries = same_width(index["vectors"], queries)
    out = []
    if rows.shape[1]:
        largest = float(np.abs(rows).max()) * float(np.abs(queries).max()) * rows.shape[1]
        if largest >= _EXACT:  # sums of doubles would be rounded
            rows, queries = rows.astype(np.int64), queries.astype(np.int64)
        elif largest < _EXACT_SINGLE:
            rows, queries = rows.astype(np.float32), queries.astype(np.float32)
    low, high = rows.min(axis=0), rows.max(axis=0)
    out = [_probe_one(rows.T, index["ids"], low, high, query, own, k) for query, own in zip(queries, query_ids)]
    return tuple(map(np.concatenate, zip(*out)))


def _probe_one(postings, ids, low, high, query, own, k):
    bounds = np.maximum(query * low, query * high)
    order = np.argsort(-bounds, kind="stable")
    others = np.flatnonzero(ids != own)
    strong = order[:_SEED_TERMS]
    scores = _added(np.zeros(len(ids), dtype=query.dtype), postings, query, strong)
    least = -np.inf
    if len(others) >= k:  # the k-th best exact score of rows that lead on the strong terms
        seeds = min(len(others), 4 * k)
        best = others[np.argpartition(-scores[others], seeds - 1)[:seeds]]
        least = np.partition(query @ postings[:, best], seeds - k)[seeds - k]
    # rest[i]: the most that the terms from place i on can add.
    rest = np.cumsum(bounds[order][::-1])[::-1]
    essential = max(_SEED_TERMS, int((rest >= least).sum()))
    more, left = order[_SEED_TERMS:essential], order[essential:]
    scores = _added(scores, postings, query, more)
    open_bounds = bounds[left].sum()
    competing = others[scores[others] + open_bounds >= least]
    score = scores[competing]
    for term in left:
        score = score + query[term] * postings[term, competing]
        open_bounds -= bounds[term]
        still = score + open_bounds >= least
        competing, score = competing[still], score[still]
    top = np.lexsort((ids[competing], -score))[:k]
    return np.full(len(top), own), ids[competing[top]], score[top].astype(np.int64)


def _added(scores, postings, query, terms):
    """The scores with those of some terms, one by one: a copy of many postings would not stay in the cache."""
    for i in range(len(terms)):
        scores = scores + query[terms[i]] * postings[terms[i : i + 1]][0]
    return scores


def top_products(vectors: DataFrame, queries: DataFrame, k: int, shard_rows: int = 16384, block_rows: int = 4096) -> DataFrame:
    """Each query's ``k`` rows of highest inner product, other than its own.

    Both tables are (id, vector of whole numbers) from ``vectors.vectors``.
    Returns (query_id, rank, vec_id, score); equal scores are ranked by the
    smaller id, and a query with fewer than k candidates gets all of them.
    """
    return search(
        vectors, queries, k, "long", build, lambda *given: probe(*given, k), shard_rows, block_rows
    )
