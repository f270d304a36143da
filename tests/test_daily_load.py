"""Daily loads: no day counts twice, also after a load that was stopped."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from custodia.functions import crypto
from custodia.plans import daily_load, jobs
from custodia.sources.tables import Tables
from tests.conftest import EXPORT_KEY


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return Tables(spark, os.path.join(data_dir, "sf0.01"))


@pytest.fixture(scope="module")
def three_days(tables):
    """The last three days of the log: enough to load day by day."""
    day = F.to_date("received_at")
    days = [r[0] for r in tables.portal_requests.select(day).distinct().orderBy(day.desc()).limit(3).collect()]
    return tables.portal_requests.where(day.isin(days)).persist()


def contents(spark, live: str) -> Counter:
    return Counter(map(tuple, daily_load.live_rows(spark, live).collect()))


@pytest.fixture(scope="module")
def at_once(spark, tables, three_days, tmp_path_factory) -> Counter:
    live = str(tmp_path_factory.mktemp("once") / "live")
    daily_load.start_live_tables(tables, live)
    daily_load.load_days(tables, live, jobs.table_key(spark), three_days)
    return contents(spark, live)


def test_days_one_by_one_and_again(spark, tables, three_days, tmp_path, at_once):
    live, key = str(tmp_path / "live"), jobs.table_key(spark)
    daily_load.start_live_tables(tables, live)
    day = F.to_date("received_at")
    for d in sorted(r[0] for r in three_days.select(day).distinct().collect()):
        daily_load.load_days(tables, live, key, three_days.where(day == F.lit(d)))
    assert contents(spark, live) == at_once
    daily_load.load_days(tables, live, key, three_days)
    assert contents(spark, live) == at_once
    rejected = daily_load.read_live(spark, live, daily_load.REJECTED)
    assert rejected.count() == rejected.select("seq").distinct().count() > 0
    # Plain readers see one table with old and new rows, and the new cells are encrypted.
    grades = spark.read.parquet(os.path.join(live, "grades"))
    new = grades.where(F.col("seq").isNotNull())
    assert grades.count() - new.count() == tables.grades.count() and new.count() > 0
    assert new.where(crypto.decrypt_long("student_id_enc", EXPORT_KEY) != F.col("student_id")).isEmpty()
    assert new.where(crypto.decrypt_decimal("grade_enc", EXPORT_KEY).isNull()).isEmpty()


def test_a_stopped_load_is_finished_by_the_next(spark, tables, three_days, tmp_path, at_once, monkeypatch):
    live, key = str(tmp_path / "live"), jobs.table_key(spark)
    daily_load.start_live_tables(tables, live)
    append, done = daily_load._append_missing, []

    def stop_midway(rows, *args):
        if len(done) == 2:
            # Half of the rows arrive before the load breaks off.
            append(rows.where(F.col("seq") % 2 == 0), *args)
            raise InterruptedError("stopped")
        done.append(args)
        append(rows, *args)

    monkeypatch.setattr(daily_load, "_append_missing", stop_midway)
    with pytest.raises(InterruptedError):
        daily_load.load_days(tables, live, key, three_days)
    assert contents(spark, live) != at_once
    monkeypatch.setattr(daily_load, "_append_missing", append)
    daily_load.load_days(tables, live, key, three_days)
    assert contents(spark, live) == at_once
