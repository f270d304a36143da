"""Typed fields of JSON request bodies, decided by the JSON value's own type.

Bodies are parsed once into Spark's VARIANT type.  ``schema_of_variant`` of a
field tells a JSON integer (``BIGINT``) from a number with a fraction
(``DECIMAL``), an exponent (``DOUBLE``), a quoted number (``STRING``), a boolean
or ``null`` (``VOID``); a missing field gives NULL.  This is stricter than
``from_json``, which would accept ``"88.5"`` as a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def parse(body: Column | str) -> Column:
    """The body as a VARIANT; NULL when NULL or not valid JSON."""
    return F.try_parse_json(F.col(body) if isinstance(body, str) else body)


def is_object(v: Column) -> Column:
    """True when the parsed body is a JSON object, false otherwise (never NULL)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


def _path(name: str) -> str:
    return f"$.{name}"


def field_type(v: Column, name: str) -> Column:
    """Type name of a field: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID (null)...

    NULL when the field is missing or the body is not an object.
    """
    return F.schema_of_variant(F.try_variant_get(v, _path(name), "variant"))


def present(v: Column, name: str) -> Column:
    """The field exists and is not JSON null."""
    t = field_type(v, name)
    return t.isNotNull() & (t != "VOID")


def absent_or_null(v: Column, name: str) -> Column:
    t = field_type(v, name)
    return t.isNull() | (t == "VOID")


def int_field(v: Column, name: str) -> Column:
    """A JSON integer written without fraction or exponent, as bigint; else NULL."""
    return F.when(field_type(v, name).isin(INTEGER_TYPES),
                  F.try_variant_get(v, _path(name), "bigint"))


def bool_field(v: Column, name: str) -> Column:
    """A JSON boolean; else NULL."""
    return F.when(field_type(v, name) == "BOOLEAN", F.try_variant_get(v, _path(name), "boolean"))


def string_field(v: Column, name: str) -> Column:
    """A JSON string; else NULL."""
    return F.when(field_type(v, name) == "STRING", F.try_variant_get(v, _path(name), "string"))


def is_number_type(t: Column) -> Column:
    return t.isin(INTEGER_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")


def decimal_field(v: Column, name: str, precision: int = 5, scale: int = 2) -> Column:
    """A JSON number rounded half away from zero to ``scale`` places, as decimal(precision, scale).

    NULL when the value is not a JSON number or does not fit.
    """
    t = field_type(v, name)
    text = F.try_variant_get(v, _path(name), "string")
    wide = text.try_cast("decimal(38,18)")
    return F.when(is_number_type(t),
                  F.round(wide, scale).try_cast(f"decimal({precision},{scale})"))


def typed_ok(v: Column, name: str, kind: str) -> Column:
    """True when a present, non-null field has the JSON type of ``kind``."""
    t = field_type(v, name)
    if kind == "int":
        return t.isin(INTEGER_TYPES)
    if kind == "bool":
        return t == "BOOLEAN"
    if kind == "str":
        return t == "STRING"
    if kind == "number":
        return is_number_type(t)
    raise ValueError(f"unknown field kind {kind}")
