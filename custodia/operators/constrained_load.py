"""Load record tables under all constraints of the schema, setting aside the rows that break one.

Tables load in schema order, in which every table follows those it refers to.  A
refused row therefore takes its dependent rows along in a single pass.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custodia.operators.integrity import broken_rules, missing_references
from custodia.runtime import materialize
from custodia.schemas import RECORD_TABLES, REFERENCES, UNIQUE_KEYS, primary_key
from custodia.sources.tables import ntz_literal

REASONS = ["ROW_RULE", "MISSING_PARENT", "DUPLICATE_KEY"]


def judged_rows(name: str, rows: DataFrame, references: list[tuple], missing: DataFrame | None) -> DataFrame:
    """``rows`` with the reason why each may not load in ``refusal``, or NULL.

    ``missing`` lists the referenced parent rows that did not load.  Of rows
    that share a composite key, the one with the lowest id loads.
    """
    reason = F.when(F.size(broken_rules(name)) > 0, REASONS[0])
    for i, (_, column, parent, _) in enumerate(references):
        absent = missing.where(F.col("parent_table") == parent).select(
            F.col("value").alias(column), F.lit(True).alias(f"__missing{i}"))
        rows = rows.join(absent, column, "left")
        reason = reason.when(F.col(f"__missing{i}"), REASONS[1])
    rows = rows.withColumn("refusal", reason).drop(*[f"__missing{i}" for i in range(len(references))])
    for columns in UNIQUE_KEYS.get(name, []):
        # Refused rows keep a partition of their own id, so they neither win nor lose a key.
        refused = F.when(F.col("refusal").isNotNull(), F.col(primary_key(name)))
        first = F.row_number().over(Window.partitionBy(*columns, refused).orderBy(primary_key(name))) == 1
        rows = rows.withColumn("__first", first).withColumn(
            "refusal", F.coalesce("refusal", F.when(~F.col("__first"), REASONS[2]))).drop("__first")
    return rows


def load_constrained(spark: SparkSession, tables: dict[str, DataFrame], load_time, out: str) -> DataFrame:
    """Write the rows that load to ``out/loaded`` and the others, in full, to ``out/quarantine``.

    Returns ``table_name``, ``key_value`` and ``reason`` of every refused row.
    A missing enrollment date becomes ``load_time`` in rows that load; nothing
    else is changed, and refused rows are set aside as they came.
    """
    loaded: dict[str, DataFrame] = {}
    refused = None
    for name in RECORD_TABLES:
        rows = tables[name]
        columns = rows.columns
        if name == "enrollment":
            rows = rows.withColumns({"given_date": F.col("enroll_date"),
                                     "enroll_date": F.coalesce("enroll_date", ntz_literal(load_time))})
        references, missing = [r for r in REFERENCES if r[0] == name], None
        if references:
            missing = materialize(spark, missing_references({name: rows}, loaded, references),
                                  os.path.join(out, "missing", name))
        judged = materialize(spark, judged_rows(name, rows, references, missing), os.path.join(out, "judged", name))
        loaded[name] = materialize(spark, judged.where("refusal is null").select(*columns),
                                   os.path.join(out, "loaded", name))
        bad = judged.where("refusal is not null")
        if name == "enrollment":
            bad = bad.withColumn("enroll_date", F.col("given_date"))
        bad.select(*columns, "refusal").write.parquet(os.path.join(out, "quarantine", name))
        keys = bad.select(F.lit(name).alias("table_name"), F.col(primary_key(name)).alias("key_value"),
                          F.col("refusal").alias("reason"))
        refused = keys if refused is None else refused.unionByName(keys)
    return refused
