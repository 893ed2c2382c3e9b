"""Ranked lexical search: the best documents for each of many stated queries.

A document scores the sum, over the query's terms, of the term's weight times a
saturating count of its occurrences, which long documents saturate later.  All
documents are read once for each block of queries, and kept as the query terms
that they hold.  Tasks then group their documents by presence mask: one bit for
each term of the query.  A mask's greatest possible score follows from its terms
alone, so masks are scored from the highest on, until no other can reach the
best documents found.  The result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armwise.llm.text_arrays import text_blocks
from armwise.session import written

#: Bytes of query text that are searched for in one pass over the documents.
QUERY_BYTES = 16 << 20
#: Documents whose masks a task holds at once.
CHUNK = 1 << 16


class Queries:
    """The distinct terms of some queries: sorted hashes, and each query's places among them."""

    def __init__(self, ids: pa.Array, texts: pa.Array):
        owner, terms = [], []
        for low, block in text_blocks(texts):
            found = block.terms()
            owner.append(found.row + low)
            terms.append(found.hash)
        self.ids = pc.unique(ids)
        row = np.concatenate([np.zeros(0, np.int64), *owner])
        query = pc.index_in(ids, self.ids).to_numpy(zero_copy_only=False)[row]
        self.terms, at = np.unique(np.concatenate([np.zeros(0, np.uint64), *terms]), return_inverse=True)
        pairs = np.unique(query * (len(self.terms) + 1) + at) if len(at) else np.zeros(0, np.int64)
        query, at = np.divmod(pairs, len(self.terms) + 1)
        self.places = np.split(at, np.searchsorted(query, np.arange(1, len(self.ids)))) if len(self.ids) else []


def _blocks(queries: DataFrame, id_column: str, text: str) -> Iterator[Queries]:
    """All queries, in blocks of about QUERY_BYTES; rows with equal ids are one query and share a block."""
    size = queries.agg(F.sum(F.octet_length(text))).first()[0] or 0
    count = size // QUERY_BYTES + 1
    for i in range(count):
        part = queries.where(F.pmod(F.xxhash64(id_column), F.lit(count)) == i) if count > 1 else queries
        rows = part.select(id_column, text).toArrow()
        yield Queries(rows.column(0).combine_chunks(), rows.column(1).combine_chunks())


def _held_terms(terms: np.ndarray):
    """Per document with a term: how many it has, and which of the sorted `terms` it holds how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, block in text_blocks(batch.column(1)):
                found = block.terms()
                at = np.minimum(np.searchsorted(terms, found.hash), max(len(terms) - 1, 0))
                known = terms[at] == found.hash if len(terms) else np.zeros(len(at), bool)
                key, times = np.unique(found.row[known] * len(terms) + at[known], return_counts=True)
                row, at = np.divmod(key, max(len(terms), 1))
                length = found.per_row()
                ends = pa.array(np.searchsorted(row, np.arange(block.rows + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, block.rows), pa.array(length, pa.int64()),
                     pa.ListArray.from_arrays(ends, pa.array(at, pa.int32())),
                     pa.ListArray.from_arrays(ends, pa.array(times, pa.int32()))],
                    ["id", "length", "terms", "times"]).filter(pa.array(length > 0))
    return run


class _Chunk:
    """Some documents' ids, lengths, and their terms with counts, document after document."""

    def __init__(self, table: pa.Table, weight: np.ndarray, n_docs: int, n_terms: int):
        lists = table.column("terms").combine_chunks()
        self.size = np.diff(lists.offsets.to_numpy())
        self.start = np.cumsum(self.size) - self.size
        self.term = lists.flatten().to_numpy()
        times = table.column("times").combine_chunks().flatten().to_numpy().astype(np.int64)
        slow = 10 + 90 * table.column("length").to_numpy() * n_docs // n_terms
        self.doc = np.repeat(np.arange(len(self.size)), self.size)
        self.value = weight[self.term] * (10**9 * times // (1000 * times + 8 * slow[self.doc]))
        self.ids = table.column("id").combine_chunks()
        self.rank = np.empty(len(self.size), np.int64)  # ties go to the least id, null last
        self.rank[pc.sort_indices(self.ids).to_numpy()] = np.arange(len(self.size))
        order = np.argsort(self.term, kind="stable")
        self.docs_by_term = self.doc[order]
        self.cuts = np.searchsorted(self.term[order], np.arange(len(weight) + 1))
        self.most = np.zeros(len(weight), np.int64)
        np.maximum.at(self.most, self.term, self.value)

    def masks(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents holding any of the terms, best mask first, and the greatest score that their mask allows."""
        group, bound = np.zeros(len(self.size), np.int64), np.zeros(1, np.int64)
        for low in range(0, len(places), 56):
            some = places[low:low + 56]
            mask = np.zeros(len(self.size), np.uint64)
            for bit, term in enumerate(some):
                mask[self.docs_by_term[self.cuts[term]:self.cuts[term + 1]]] |= np.uint64(1 << bit)
            distinct, at = np.unique(mask, return_inverse=True)
            bits = (distinct[:, None] >> np.arange(len(some), dtype=np.uint64)) & np.uint64(1)
            own = bits.astype(np.int64) @ self.most[some]
            both, group = np.unique(group * len(distinct) + at, return_inverse=True)
            bound = bound[both // len(distinct)] + own[both % len(distinct)]
        order = np.argsort(-bound[group], kind="stable")
        bound = bound[group[order]]
        return order[bound > 0], bound[bound > 0]

    def scores(self, docs: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """The exact scores of some documents for the terms marked in `wanted`."""
        size = self.size[docs]
        owner = np.repeat(np.arange(len(docs)), size)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(self.start[docs], size)
        total = np.zeros(len(docs), np.int64)
        np.add.at(total, owner, np.where(wanted[self.term[at]], self.value[at], 0))
        return total

    def best(self, places: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best documents with a score of `least` or more, and their scores."""
        docs, bound = self.masks(places)
        wanted = np.zeros(len(self.most), bool)
        wanted[places] = True
        chosen, score, low, step = docs[:0], bound[:0], 0, 16 * k
        while low < len(docs) and bound[low] >= least:
            high = low + step
            if high < len(docs):  # never part of a mask
                high = int(np.searchsorted(-bound, -bound[high - 1], side="right"))
            chosen = np.concatenate([chosen, docs[low:high]])
            score = np.concatenate([score, self.scores(docs[low:high], wanted)])
            top = np.lexsort((self.rank[chosen], -score))[:k]
            top = top[score[top] >= least]
            chosen, score, low, step = chosen[top], score[top], high, 2 * step
            if len(top) == k:
                least = int(score[-1])
        return chosen, score


def _best(queries: Queries, weight: np.ndarray, n_docs: int, n_terms: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.ones((len(queries.places), k), np.int64)  # the best scores of each query so far

        def search(waiting: list[pa.RecordBatch]) -> pa.RecordBatch:
            chunk = _Chunk(pa.Table.from_batches(waiting), weight, n_docs, n_terms)
            found = []
            for query, places in enumerate(queries.places):
                docs, score = chunk.best(places, k, int(least[query].min()))
                least[query] = np.sort(np.concatenate([least[query], score]))[-k:]
                found.append((np.full(len(docs), query), docs, score))
            query, docs, score = (np.concatenate(x) for x in zip(*found, strict=True))
            return pa.RecordBatch.from_arrays(
                [queries.ids.take(pa.array(query)), chunk.ids.take(pa.array(docs)), pa.array(score)],
                ["query", "id", "score"])

        waiting, rows = [], 0
        for batch in batches if queries.places else ():
            waiting.append(batch)
            rows += batch.num_rows
            if rows >= CHUNK:
                yield search(waiting)
                waiting, rows = [], 0
        if rows:
            yield search(waiting)
    return run


def _search_block(docs: DataFrame, queries: Queries, k: int, kinds: tuple[str, str]) -> DataFrame:
    held = written(docs.mapInArrow(_held_terms(queries.terms),
                                   f"id {kinds[1]}, length long, terms array<int>, times array<int>"), "held-terms")
    n_docs, n_terms = held.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    weight = np.zeros(len(queries.terms), np.int64)
    # One row for each term of the block of queries.
    for term, holding in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weight[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))
    return held.mapInArrow(_best(queries, weight, n_docs, n_terms, k), f"query {kinds[0]}, id {kinds[1]}, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "doc_id", query_id: str = "item_id",
           text: str = "text") -> DataFrame:
    """The k best documents for each query, as (query_id, rank, id_column, score), rank 1 first.

    Terms are runs of letters, digits and non-ASCII characters, ignoring the case of A-Z.  Only scores above 0 count,
    and equal scores go by ascending id, null last.  Null texts have no terms, queries without terms no result.  Rows
    with equal query ids, null included, are one query with the terms of all of them; documents with equal ids count
    and rank by themselves.  Other columns play no part.
    """
    kinds = queries.schema[query_id].dataType.simpleString(), docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    parts = [_search_block(rows, block, k, kinds) for block in _blocks(queries, query_id, text)]
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = reduce(DataFrame.unionAll, parts).select("*", F.row_number().over(order).alias("rank"))
    return ranked.where(F.col("rank") <= k).select(
        F.col("query").alias(query_id), "rank", F.col("id").alias(id_column), "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs, items = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "benchmark"))
    return search(docs, items)
