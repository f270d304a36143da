"""SimHash fingerprints of documents, and search within a Hamming radius.

The terms of a text are its pairs of adjacent words.  Every term votes on the
64 bits of the fingerprint with its own hash, weighted by its length, so that
pairs of short function words count less; a bit is set when most of the weight
votes for it.  Texts that share terms thus get fingerprints that differ in few
bits, and equal texts get equal ones.

The search cuts a fingerprint into blocks.  If two fingerprints differ in at
most ``radius`` bits, all but ``radius`` blocks are equal, so each choice of
that many blocks is one table whose keys are those blocks.

Everything is built from Spark's own expressions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
BLOCKS = 5
_LANES = 0x0000000100000001


def fingerprints(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` and ``fingerprint`` (long) for every row of ``docs``.

    NULL texts count as empty, and a text without words has fingerprint 0.
    Repeated rows give repeated results; an empty table gives an empty one.
    Columns other than ``keep`` are ignored.  ``keep`` should be few short
    columns, such as an id, as they travel with every term.
    """
    rows = docs.select(*[F.col(c).alias(f"keep {i}") for i, c in enumerate(keep)],
                       F.monotonically_increasing_id().alias("row"),
                       F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text_col, F.lit(""))), r"\s+", " ")), " ")
                       .alias("words"))
    terms = F.zip_with("words", F.slice("words", 2, F.size("words")), lambda a, b: F.struct(
        F.xxhash64(a, b).alias("h"), (F.length(a) + F.coalesce(F.length(b), F.lit(0))).cast("long").alias("w")))
    kept = [f"keep {i}" for i in range(len(keep))]
    votes = rows.select("row", *kept, F.explode(terms).alias("term")).select(
        "row", *kept, F.col("term.h").alias("h"), F.col("term.w").alias("w"))
    # Two 32-bit counters share a long: bit i in the lower half, bit i + 32 in the upper one.
    sums = [F.sum(F.shiftrightunsigned("h", i).bitwiseAND(F.lit(_LANES)) * F.col("w")).alias(f"v{i}")
            for i in range(BITS // 2)]
    counted = votes.groupBy("row", *kept).agg(F.sum("w").alias("all"), *sums)
    bits = F.lit(0).cast("long")
    for i in range(BITS // 2):
        low, high = F.col(f"v{i}").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(f"v{i}", 32)
        for at, votes_for in ((i, low), (i + 32, high)):
            one = F.shiftleft(F.lit(1).cast("long"), at)
            bits = bits.bitwiseOR(F.when(2 * votes_for > F.col("all"), one).otherwise(F.lit(0).cast("long")))
    return counted.select(*[F.col(f"keep {i}").alias(c) for i, c in enumerate(keep)], bits.alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """The share of bits in which two fingerprints agree, from 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def _masks(radius: int) -> list[int]:
    """For each table, the bits of the blocks that must be equal, as a signed long."""
    edges = [round(i * BITS / BLOCKS) for i in range(BLOCKS + 1)]
    block = [((1 << hi) - (1 << lo)) for lo, hi in zip(edges, edges[1:], strict=False)]
    whole = [sum(c) for c in combinations(block, BLOCKS - radius)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in whole]


def close_fingerprints(queries: DataFrame, fingerprinted: DataFrame, radius: int = 3) -> DataFrame:
    """Distinct pairs ``query``, ``fingerprint`` that differ in at most ``radius`` bits.

    Both tables need a column ``fingerprint``; NULLs match nothing.  Equal
    fingerprints are looked up once, so groups of copies cost one row.  The
    radius must be below the number of blocks.
    """
    if not 0 <= radius < BLOCKS:
        raise ValueError(f"radius must be from 0 to {BLOCKS - 1}")
    tables = F.array(*[F.lit(m).cast("long") for m in _masks(radius)])

    def keyed(df: DataFrame, name: str) -> DataFrame:
        one = df.where("fingerprint is not null").select(F.col("fingerprint").alias(name)).distinct()
        return one.select(name, F.posexplode(tables).alias("table", "mask")).select(
            name, "table", F.col(name).bitwiseAND(F.col("mask")).alias("key"))

    pairs = keyed(queries, "query").join(keyed(fingerprinted, "fingerprint"), ["table", "key"])
    near = F.bit_count(F.col("query").bitwiseXOR(F.col("fingerprint"))) <= radius
    return pairs.where(near).select("query", "fingerprint").distinct()


def count_close(queries: DataFrame, fingerprinted: DataFrame, id_col: str = "doc_id",
                radius: int = 3) -> DataFrame:
    """``id_col`` and ``n_close``: how many other rows lie within the radius of each query.

    Queries are rows of ``fingerprinted``, so each finds itself, which isn't counted.
    """
    sizes = fingerprinted.groupBy("fingerprint").agg(F.count("*").alias("n"))
    found = (close_fingerprints(queries, fingerprinted, radius).join(sizes, "fingerprint")
             .groupBy(F.col("query").alias("fingerprint")).agg((F.sum("n") - 1).alias("n_close")))
    return queries.select(id_col, "fingerprint").join(found, "fingerprint").select(id_col, "n_close")
