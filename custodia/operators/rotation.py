"""Grades under two keys: reading them while a key is being replaced, and finishing the replacement.

A cell is read with the key that fits it.  A key fits if the cell decrypts to
what its column holds; valid padding alone proves nothing, since a wrong key
gives it now and then.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.functions import crypto

# How the encrypted columns of the grades table read.
CELLS: dict[str, Callable[..., Column]] = {
    "student_id_enc": crypto.decrypt_long,
    "grade_enc": crypto.decrypt_decimal,
}
NEW, OLD, NONE = "NEW", "OLD", "NONE"


def _tried(grades: DataFrame, column: str, keys: dict[str, bytes]) -> tuple[DataFrame, Column, dict[str, Column]]:
    """Decrypt a cell with one key after the other until one fits.

    Gives the table with a helper column per key, the name of the key that fits
    (NONE if none does, NULL for a NULL cell), and the value read under each key.
    Every key is tried at most once, and none after the one that fits.
    """
    read: dict[str, Column] = {}
    for name, key in keys.items():
        is_open = F.col(column).isNotNull()
        for earlier in read.values():
            is_open &= earlier.isNull()
        helper = f"__{column}_{name}"
        grades = grades.withColumn(helper, F.when(is_open, CELLS[column](column, key)))
        read[name] = F.col(helper)
    fits = F.coalesce(*[F.when(value.isNotNull(), name) for name, value in read.items()], F.lit(NONE))
    return grades, F.when(F.col(column).isNotNull(), fits), read


def readable_grades(grades: DataFrame, keys: dict[str, bytes]) -> DataFrame:
    """``grade_id``, ``grade`` and the key ``found_under`` which it was read."""
    tried, found, read = _tried(grades.select("grade_id", "grade_enc"), "grade_enc", keys)
    return tried.select("grade_id", F.coalesce(*read.values()).alias("grade"), found.alias("found_under"))


def finish_rotation(grades: DataFrame, old: bytes, new: bytes) -> DataFrame:
    """The grades table with every readable cell under ``new``, and ``unreadable``: columns that neither key fits.

    Cells already under the new key and unreadable ones keep their bytes, so a
    second run changes nothing.
    """
    tried, moved, unreadable = grades, {}, []
    for column in CELLS:
        tried, found, _ = _tried(tried, column, {NEW: new, OLD: old})
        moved[column] = F.when(found == OLD, crypto.encrypt(crypto.decrypt_text(column, old), new)).otherwise(
            F.col(column))
        unreadable.append(F.when(found == NONE, column))
    return tried.select(*[moved.get(c, F.col(c)).alias(c) for c in grades.columns],
                        F.concat_ws(",", *unreadable).alias("unreadable"))
