"""Ordered deletions against deleting row by row."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from custodia.operators import purge
from custodia.schemas import CASCADING_REFERENCES, RECORD_TABLES, REFERENCES, SCHEMAS, primary_key
from custodia.sources.tables import Tables

LINKS = {name: [primary_key(name), *(c for t, c, _, _ in REFERENCES if t == name)] for name in RECORD_TABLES}


def delete_one_by_one(tables: dict[str, list[dict]], orders: list[dict]) -> list[tuple]:
    """Outcomes of the orders, changing ``tables`` as a database with declared references would."""
    out = []
    for order in sorted(orders, key=lambda o: o["order_id"]):
        for name in ("course", "user_accounts", "student", "instructor"):
            key = primary_key(name)
            row_id = order[key]
            if row_id is None:
                continue
            if not any(row[key] == row_id for row in tables[name]):
                out.append((order["order_id"], name, row_id, "NOT_FOUND", 0))
                continue
            refs = [(t, c) for t, c, parent, _ in REFERENCES if parent == name]
            if any(row[c] == row_id for t, c in refs if (t, c) not in CASCADING_REFERENCES for row in tables[t]):
                out.append((order["order_id"], name, row_id, "BLOCKED", 0))
                continue
            removed = 0
            for t, c in [(name, key), *(r for r in refs if r in CASCADING_REFERENCES)]:
                left = [row for row in tables[t] if row[c] != row_id]
                removed += len(tables[t]) - len(left) if t != name else 0
                tables[t][:] = left
            out.append((order["order_id"], name, row_id, "DELETED", removed))
    return sorted(out)


def assert_same_deletions(spark, tables, orders, folder) -> list[tuple]:
    plain = {name: [r.asDict() for r in df.select(*LINKS[name]).collect()] for name, df in tables.items()}
    found = sorted(map(tuple, purge.purge(spark, tables, orders, folder).collect()))
    assert found == delete_one_by_one(plain, [r.asDict() for r in orders.collect()])
    for name, rows in plain.items():
        left = spark.read.parquet(os.path.join(folder, "tables", name))
        assert left.columns == tables[name].columns
        assert sorted(r[0] for r in left.select(primary_key(name)).collect()) == sorted(
            row[primary_key(name)] for row in rows), name
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exported_orders(spark, data_dir, tmp_path, folder):
    t = Tables(spark, os.path.join(data_dir, folder))
    found = assert_same_deletions(spark, {n: t.get(n) for n in RECORD_TABLES}, t.removal_orders, str(tmp_path))
    assert {"DELETED", "BLOCKED", "NOT_FOUND"} == {outcome for *_, outcome, _ in found}


@pytest.mark.parametrize("seed", [1, 2])
def test_random_small_tables_with_many_holds(spark, tmp_path, seed):
    """Few ids, so that rows hold one another in chains and circles and are named again later."""
    rng = random.Random(seed)

    def rows(name: str, n: int) -> list[tuple]:
        return [(i, *(rng.choice([None, *range(1, 8)]) for _ in LINKS[name][1:])) for i in range(1, n + 1)]

    tables = {}
    for name in RECORD_TABLES:
        small = spark.createDataFrame(rows(name, 7 if name in purge.ORDERED_TABLES else 14),
                                      ", ".join(f"{c} long" for c in LINKS[name]))
        tables[name] = small.select(*[
            F.col(f.name) if f.name in small.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in SCHEMAS[name]])
    orders = spark.createDataFrame(
        [(i, *(rng.choice([None, *range(1, 9)]) for _ in range(4))) for i in range(1, 41)], SCHEMAS["removal_orders"])
    assert_same_deletions(spark, tables, orders, str(tmp_path))


def test_no_orders(spark, data_dir, tmp_path):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    tables = {n: t.get(n) for n in RECORD_TABLES}
    assert purge.purge(spark, tables, t.removal_orders.limit(0), str(tmp_path)).count() == 0
    assert spark.read.parquet(str(tmp_path / "tables" / "grades")).count() == t.grades.count()
