"""Ranked search: the documents that match a set of queries best, by their words.

A document's score for a query sums, over the query's terms, the term's weight
(rarer terms weigh more) times its impact in the document (more uses in a
shorter document count more).  All of it is integer arithmetic.

Documents are searched where they lie.  Each task lines up the documents of a
shard by likeness and cuts the posting list of every term into blocks of
neighbours.  A block's summary holds the highest impact of each term in any of
its documents, so a query's weights times the summary bound every score in the
block.  A block is skipped only if that bound is below the score that the
query's k-th best document already has; the result is exact.

Queries are answered in passes of a bounded size, each over all documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custodia.runtime import materialize

# Letters and digits of ASCII and all other characters, as UTF-8; upper case is lowered before.
_TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
# Characters of query text that one pass over the documents answers.
CHARS_PER_PASS = 1 << 24
# Queries, and terms of theirs, that a task handles at a time; a longer query is handled alone.
QUERIES_AT_ONCE = 256
TERMS_AT_ONCE = 1 << 14
# Impacts in a shard, zeros included; documents in a block of a posting list; blocks scored between looks at the bound.
SHARD_CELLS = 1 << 24
BLOCK_DOCS = 32
BLOCKS_AT_ONCE = 32
# Documents that the others of a shard are compared with to line them up by likeness.
CENTRES = 64
# Partial rankings per query that are merged apart before the last merge.
MERGE_GROUPS = 64


def terms(text: str | None) -> list[bytes]:
    """The terms of a whole text in order; only A to Z are lowered, and NULL has none."""
    return _TERM.findall((text or "").encode().lower())


class Query(NamedTuple):
    """A query's terms as numbers, and how often it uses each."""

    id: int
    terms: np.ndarray
    uses: np.ndarray


def number_terms(texts: list[tuple[int, str | None]]) -> tuple[list[Query], dict[bytes, int]]:
    """The queries and the vocabulary that numbers their terms."""
    vocabulary: dict[bytes, int] = {}
    queries = []
    for query, text in texts:
        counts = Counter(terms(text))
        numbers = [vocabulary.setdefault(term, len(vocabulary)) for term in counts]
        queries.append(Query(query, np.array(numbers, dtype=np.int64),
                             np.array(list(counts.values()), dtype=np.int64)))
    return queries, vocabulary


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``id``, ``n_terms`` of all kinds, and the uses of the vocabulary's terms: arrays ``terms`` and ``uses``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, text in zip(batch["id"], batch["text"], strict=True):
                found = terms(text)
                known = Counter(vocabulary[term] for term in found if term in vocabulary)
                out.append((doc, len(found), list(known), list(known.values())))
            yield pd.DataFrame(out, columns=["id", "n_terms", "terms", "uses"])

    return docs.mapInPandas(run, "id long, n_terms long, terms array<int>, uses array<int>")


def term_weights(counted: DataFrame, size: int) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the weight of each term of the vocabulary."""
    docs, total = counted.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    holders = np.zeros(size, dtype=np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n
    return docs, total or 0, np.array(
        [math.floor(1000 * math.log((2 * docs + 2) / (2 * n + 1))) for n in holders.tolist()], dtype=np.int64)


class QueryBlock:
    """Some queries over the terms that they use, as a matrix of weights."""

    def __init__(self, first: int, queries: list[Query], weights: np.ndarray):
        self.first = first
        self.terms = np.unique(np.concatenate([q.terms for q in queries]))
        self.places = [np.searchsorted(self.terms, q.terms) for q in queries]
        self.weights = [weights[q.terms] * q.uses for q in queries]
        self.matrix = np.zeros((len(self.terms), len(queries)))
        for i, (places, own) in enumerate(zip(self.places, self.weights, strict=True)):
            self.matrix[places, i] = own
        # For every term, the queries that use it and all their terms: the only ones that its blocks' summaries need.
        self.asking = [np.flatnonzero(row) for row in self.matrix]
        self.shared = [np.unique(np.concatenate([self.places[q] for q in asking] or [self.places[0][:0]]))
                       for asking in self.asking]

    def bounded_blocks(self, impacts: np.ndarray) -> Iterator[tuple[int, list[tuple[float, np.ndarray]]]]:
        """For every query with a match, the blocks of its terms' posting lists with the highest score each allows."""
        blocks: dict[int, list[tuple[float, np.ndarray]]] = {}
        for term in np.flatnonzero(impacts.any(axis=0)):
            postings = np.flatnonzero(impacts[:, term])
            asking, shared = self.asking[term], self.shared[term]
            starts = np.arange(0, len(postings), BLOCK_DOCS)
            summaries = np.maximum.reduceat(impacts[np.ix_(postings, shared)], starts, axis=0)
            # The margin covers the rounding of scores too large for a float to hold exactly.
            bounds = summaries.astype(float) @ self.matrix[np.ix_(shared, asking)] * (1 + 1e-9)
            members = [postings[i:i + BLOCK_DOCS] for i in starts]
            for query, highest in zip(asking.tolist(), bounds.T.tolist(), strict=True):
                blocks.setdefault(query, []).extend(zip(highest, members))
        yield from blocks.items()


def query_blocks(queries: list[Query], weights: np.ndarray) -> Iterator[QueryBlock]:
    """Cut the queries into blocks of a bounded size."""
    first = held = 0
    for i, query in enumerate(queries):
        if i > first and (i - first == QUERIES_AT_ONCE or held + len(query.terms) > TERMS_AT_ONCE):
            yield QueryBlock(first, queries[first:i], weights)
            first, held = i, 0
        held += len(query.terms)
    if queries:
        yield QueryBlock(first, queries[first:], weights)


class Ranking:
    """The k best documents of each query so far, as one task sees them."""

    def __init__(self, queries: list[Query], weights: np.ndarray, k: int):
        self.k = k
        self.blocks = [block for block in query_blocks(queries, weights) if len(block.terms)]
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]

    def _add(self, query: int, docs: np.ndarray, scores: np.ndarray) -> None:
        """Take in scored documents; equal scores rank by id."""
        docs, scores = (np.concatenate(pair) for pair in zip(self.best[query], (docs, scores)))
        order = np.lexsort((docs, -scores))[:self.k]
        self.best[query] = docs[order], scores[order]

    def _least(self, query: int) -> int:
        """The score below which a document can't enter the ranking."""
        scores = self.best[query][1]
        return max(1, int(scores[-1])) if len(scores) == self.k else 1

    def search(self, ids: np.ndarray, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
        """Rank documents by id: ``impacts[i]`` is that of term ``terms[i]`` in document ``rows[i]``, in row order."""
        for block in self.blocks:
            places = np.minimum(np.searchsorted(block.terms, terms), len(block.terms) - 1)
            used = block.terms[places] == terms
            size = max(BLOCK_DOCS, SHARD_CELLS // max(1, len(block.terms)))
            for at in range(0, len(ids), size):
                part = used & (rows >= at) & (rows < at + size)
                shard = np.zeros((min(size, len(ids) - at), len(block.terms)), dtype=np.int32)
                shard[rows[part] - at, places[part]] = impacts[part]
                order = by_likeness(shard)
                shard, own = shard[order], ids[at:at + size][order]
                for query, bounded in block.bounded_blocks(shard):
                    self._score(block.first + query, own, shard[:, block.places[query]].astype(np.int64),
                                block.weights[query], bounded)

    def _score(self, query: int, ids: np.ndarray, impacts: np.ndarray, weights: np.ndarray,
               blocks: list[tuple[float, np.ndarray]]) -> None:
        """Score the documents of a query's blocks, highest bound first, until no bound reaches the ranking."""
        blocks.sort(key=lambda block: -block[0])
        scored = np.zeros(len(ids), dtype=bool)
        for at in range(0, len(blocks), BLOCKS_AT_ONCE):
            least = self._least(query)
            near = [docs for bound, docs in blocks[at:at + BLOCKS_AT_ONCE] if bound >= least]
            if not near:
                break
            docs = np.unique(np.concatenate(near))
            docs = docs[~scored[docs]]
            scored[docs] = True
            scores = impacts[docs] @ weights
            good = scores >= least
            if good.any():
                self._add(query, ids[docs[good]], scores[good])


def by_likeness(impacts: np.ndarray) -> np.ndarray:
    """An order of a shard's documents that puts those with similar terms side by side."""
    if len(impacts) <= BLOCK_DOCS:
        return np.arange(len(impacts))
    vectors = impacts.astype(np.float32)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    likeness = vectors @ vectors[::max(1, len(vectors) // CENTRES)].T
    return np.lexsort((-likeness.max(axis=1), likeness.argmax(axis=1)))


def _rank_pass(spark: SparkSession, docs: DataFrame, texts: list[tuple[int, str | None]], k: int,
               folder: str) -> DataFrame:
    """The k best documents of some queries within each task: ``query``, ``id``, ``score``."""
    queries, vocabulary = number_terms(texts)
    counted = materialize(spark, count_terms(docs, vocabulary), folder)
    n_docs, total, weights = term_weights(counted, len(vocabulary))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranking = Ranking(queries, weights, k)
        for batch in batches:
            rows = np.repeat(np.arange(len(batch)), batch["terms"].map(len))
            uses = np.concatenate(batch["uses"].to_list()).astype(np.int64)
            norms = (25 + 75 * batch["n_terms"].to_numpy() * n_docs // total)[rows]
            ranking.search(batch["id"].to_numpy(), rows, np.concatenate(batch["terms"].to_list()),
                           1_000_000_000 * uses // (1000 * uses + 8 * norms))
        for query, (found, scores) in zip(queries, ranking.best, strict=True):
            yield pd.DataFrame({"query": query.id, "id": found, "score": scores})

    return counted.where(F.size("terms") > 0).select("id", "n_terms", "terms", "uses").mapInPandas(
        run, "query long, id long, score long")


def rank_documents(spark: SparkSession, docs: DataFrame, queries: DataFrame, folder: str, k: int = 10,
                   id_col: str = "doc_id", text_col: str = "text", query_col: str = "item_id") -> DataFrame:
    """The ``k`` best documents of every query: ``query_col``, ``rank`` from 1, ``id_col`` and ``score``.

    Equal scores rank by ascending id.  Documents without a term of the query
    are left out, so a query may have fewer than ``k`` rows or none.  NULL texts
    have no terms.  Rows without an id are skipped, as their place among equal
    scores would be open.  Of several texts of one query the first in text order
    counts; repeated rows of a document are documents of their own.  Term counts
    are written to ``folder``.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    asked = queries.where(F.col(query_col).isNotNull()).groupBy(
        F.col(query_col).cast("long").alias("query")).agg(F.min(text_col).alias("text"))
    chars = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + chars // CHARS_PER_PASS
    ranked = []
    for i in range(passes):
        part = asked.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == i).collect()
        ranked.append(_rank_pass(spark, texts, [tuple(row) for row in part], k, f"{folder}/pass={i}"))
    # Each task gives k rows a query.  They are merged in groups first, so no query's rows all meet at once.
    best = reduce(DataFrame.unionByName, ranked).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(MERGE_GROUPS)))
    for keys in (["query", "part"], ["query"]):
        best = best.withColumn("rank", F.row_number().over(
            Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))).where(F.col("rank") <= k)
    return best.select(F.col("query").alias(query_col), "rank", F.col("id").alias(id_col), "score")
