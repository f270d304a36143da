"""Ranked search against SQL that scores every document."""

from __future__ import annotations

import random
from importlib import resources

import duckdb
import pytest

from custodia.llm import lexical_search

REFERENCE = (resources.files("custodia.llm") / "best_documents.sql").read_text()
DOCUMENTS, QUERIES = "doc_id long, text string, query long, rank string", "item_id long, text string"


def made_up_texts(n: int, seed: int) -> list[str]:
    """Texts of a small vocabulary in which a few words are very common."""
    rng = random.Random(seed)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(3000)]
    return [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 60))) for _ in range(n)]


def expected(documents: list[tuple], benchmark: list[tuple]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    con.execute("CREATE TABLE benchmark (item_id BIGINT, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?)", documents)
    con.executemany("INSERT INTO benchmark VALUES (?, ?)", benchmark)
    return sorted(con.execute(REFERENCE).fetchall())


def found(spark, documents: list[tuple], benchmark: list[tuple], folder) -> list[tuple]:
    docs = spark.createDataFrame([(*row, None, "other") for row in documents], DOCUMENTS).repartition(3)
    ranked = lexical_search.rank_documents(spark, docs, spark.createDataFrame(benchmark, QUERIES), str(folder))
    return sorted(map(tuple, ranked.collect()))


DOCS = [*enumerate(made_up_texts(600, 1))]
ITEMS = [*enumerate(made_up_texts(40, 2))]
ODD_DOCS = [(1000, None), (1001, ""), (1002, "... !"), (1003, "W1 É é w1"), (1004, "w1 " * 20000),
            *((2000 + i, "w2 w3 w5") for i in range(30))]
ODD_ITEMS = [(100, "É"), (101, "é É w3 w3 w3"), (102, None), (103, ""), (104, "nowhere"), (105, "w2 w3 w5")]


def test_ranking_equals_scoring_every_document(spark, tmp_path):
    documents, items = DOCS + ODD_DOCS, ITEMS + ODD_ITEMS
    assert found(spark, documents, items, tmp_path) == expected(documents, items)


@pytest.mark.parametrize("limits", [
    {"SHARD_CELLS": 4000, "BLOCK_DOCS": 4, "BLOCKS_AT_ONCE": 1, "QUERIES_AT_ONCE": 3},
    {"CHARS_PER_PASS": 3000, "TERMS_AT_ONCE": 10}])
def test_small_blocks_and_several_passes_change_nothing(spark, tmp_path, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(lexical_search, name, value)
    assert found(spark, DOCS + ODD_DOCS, ITEMS, tmp_path) == expected(DOCS + ODD_DOCS, ITEMS)


def test_blocks_below_the_bound_are_skipped(monkeypatch):
    """A few strong matches among many weak ones spare most documents from being scored."""
    import numpy as np

    queries, vocabulary = lexical_search.number_terms([(0, "rare common")])
    impacts = np.array([[900, 900]] * 40 + [[0, 100]] * 4000)
    rows, terms = np.nonzero(impacts)
    ranking = lexical_search.Ranking(queries, np.array([10, 1]), 10)
    scored = []
    add = ranking._add
    monkeypatch.setattr(ranking, "_add", lambda query, docs, scores: (scored.append(len(docs)), add(query, docs, scores)))
    ranking.search(np.arange(len(impacts)), rows, terms, impacts[rows, terms])
    assert list(ranking.best[0][0]) == list(range(10))
    assert sum(scored) < 1200 and vocabulary == {b"rare": 0, b"common": 1}


def test_repeated_queries_and_empty_tables(spark, tmp_path):
    twice = [(1, "w9 w8"), (1, "w2"), (1, "w2")]
    assert found(spark, DOCS, twice, tmp_path / "a") == expected(DOCS, [(1, "w2")])
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, QUERIES)
    assert lexical_search.rank_documents(spark, docs.limit(0), items, str(tmp_path / "b")).count() == 0
    assert lexical_search.rank_documents(spark, docs, items.limit(0), str(tmp_path / "c")).count() == 0
