"""Near-duplicate documents by MinHash with tensored banding.

Two texts are linked when 100 * intersection >= min_percent * union of their sets
of five-word shingles.  A document belongs to the component of all documents that
it reaches over links.

* **Table keys.**  Every set gets two small collections of 12 hashes, each
  made of 3 minhashes.  A table key combines one hash of either collection, so
  24 hashes (72 minhashes) serve 144 tables that would need 864 minhashes of
  their own.  A pair with a similarity of 85 percent shares no key with
  probability 2e-5, one of 80 percent with 4e-4.
* **Exact copies** have equal sets.  They are represented by their smallest id
  before any key is made, so a huge group of copies costs one row.
* **Verification.**  The smallest document of a key leads it, and all others
  are compared with it on full sets.  Only the documents that are not linked
  to their leader are then compared with all members of the leader's cluster,
  in blocks: a block comparison returns a spanning forest of its links, never
  all pairs.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm.components import connected_components
from custodia.llm.words import shingle_set
from custodia.operators.joins import bounded_broadcast
from custodia.runtime import materialize, new_run_folder

COLLECTION = 12
MINHASHES = 3
BLOCK = 256
# A list of ids alone is small: this many take about 200 MB in a task's process.
MAX_SENT_IDS = 4_000_000
_SETS_AT_ONCE = 1 << 14
_COLUMNS_AT_ONCE = 1 << 13


def _multipliers() -> np.ndarray:
    r = np.random.default_rng(20240229)
    return r.integers(0, 1 << 63, 2 * COLLECTION * MINHASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _small_hashes(hashes: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """The hashes of both collections for one set, each over its own minhashes."""
    least = np.full(len(multipliers), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(hashes), _SETS_AT_ONCE):
        part = np.multiply.outer(multipliers, hashes[at:at + _SETS_AT_ONCE])
        np.minimum(least, part.min(axis=1), out=least)
    groups = least.reshape(2 * COLLECTION, MINHASHES)
    return np.array([xxhash.xxh3_64_intdigest(g.tobytes()) for g in groups], np.uint64).view(np.int64)


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    multipliers = _multipliers()
    for docs in batches:
        rows = []
        for doc, text in zip(docs["id"], docs["text"], strict=True):
            s = shingle_set(text)
            h = _small_hashes(s, multipliers) if len(s) else np.zeros(2 * COLLECTION, np.int64)
            rows.append((doc, len(s), xxhash.xxh3_128_digest(s.tobytes()), h[:COLLECTION], h[COLLECTION:]))
        yield pd.DataFrame(rows, columns=["id", "n_shingles", "digest", "left", "right"])


def linked(a: np.ndarray, b: np.ndarray, min_percent: int) -> bool:
    """Whether two sorted shingle sets reach the threshold."""
    small, large = sorted((len(a), len(b)))
    if not small or 100 * small < min_percent * large:
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= min_percent * (len(a) + len(b) - both)


def _check_leaders(batches: Iterator[pd.DataFrame], min_percent: int) -> Iterator[pd.DataFrame]:
    leader, leader_set = None, None
    for pairs in batches:
        hits = []
        for who, text, other in zip(pairs["leader"], pairs["leader_text"], pairs["text"], strict=True):
            if who != leader:
                leader, leader_set = who, shingle_set(text)
            hits.append(linked(leader_set, shingle_set(other), min_percent))
        yield pairs[["leader", "id"]].assign(is_linked=hits)


def spanning_links(rows: list[np.ndarray], columns: list[np.ndarray], min_percent: int) -> list[tuple[int, int]]:
    """Links between two lists of shingle sets that connect what all their links connect."""
    held, where = np.unique(np.concatenate(rows + columns), return_inverse=True)
    times = np.bincount(where, minlength=len(held))
    shared = np.cumsum(times > 1) - 1
    owner = np.repeat(np.arange(len(rows) + len(columns)), [len(s) for s in rows + columns])
    keep = times[where] > 1
    owner, where = owner[keep], shared[where[keep]]
    order = np.argsort(where, kind="stable")
    owner, where = owner[order], where[order]
    both = np.zeros((len(rows), len(columns)), np.float32)
    for low in range(0, int(where[-1]) + 1 if len(where) else 0, _COLUMNS_AT_ONCE):
        lo, hi = np.searchsorted(where, [low, low + _COLUMNS_AT_ONCE])
        m = np.zeros((len(rows) + len(columns), _COLUMNS_AT_ONCE), np.float32)
        m[owner[lo:hi], where[lo:hi] - low] = 1
        both += m[:len(rows)] @ m[len(rows):].T
    n, k = (np.array([len(s) for s in side]) for side in (rows, columns))
    found = np.argwhere(100 * both >= min_percent * (n[:, None] + k[None, :] - both))
    parent = list(range(len(rows) + len(columns)))

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    out = []
    for i, j in found.tolist():
        x, y = top(i), top(len(rows) + j)
        if x != y:
            parent[x] = y
            out.append((i, j))
    return out


def _check_block(block: pd.DataFrame, min_percent: int) -> pd.DataFrame:
    rest, all_ = (block[block["in_rest"] == side] for side in (True, False))
    if rest.empty or all_.empty:
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    found = spanning_links([shingle_set(t) for t in rest["text"]], [shingle_set(t) for t in all_["text"]],
                           min_percent)
    ids, others = rest["id"].to_numpy(), all_["id"].to_numpy()
    return pd.DataFrame([(ids[i], others[j]) for i, j in found if ids[i] != others[j]],
                        columns=["a", "b"], dtype="int64")


def _clusters(signed: DataFrame) -> DataFrame:
    """Distinct ``leader``, ``id``: sets that share a table key with the key's smallest id.

    Most documents are near nothing.  They drop out as soon as none of their
    left hashes occurs twice, so only the others get their 144 keys.
    """
    left = signed.select("id", F.posexplode("left").alias("i", "l"))
    live = left.groupBy("i", "l").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    keys = (left.join(live, ["i", "l"]).join(signed.select("id", "right"), "id")
            .select("id", "i", "l", F.posexplode("right").alias("j", "r"))
            .select("id", F.xxhash64("i", "l", "j", "r").alias("key")))
    leaders = keys.groupBy("key").agg(F.min("id").alias("leader"), F.max("id").alias("last"))
    return (keys.join(leaders.where("last > leader").drop("last"), "key")
            .where("id <> leader").select("leader", "id").distinct())


def texts_of(texts: DataFrame, clusters: DataFrame) -> DataFrame:
    """One text per document of the clusters.

    The ids go to the texts while there are at most MAX_SENT_IDS, so that texts
    near nothing are never moved.
    """
    involved = clusters.select("id").union(clusters.select("leader")).distinct()
    return texts.join(bounded_broadcast(involved, MAX_SENT_IDS), "id").dropDuplicates(["id"])


def _links(spark: SparkSession, texts: DataFrame, clusters: DataFrame, folder: str,
           min_percent: int) -> DataFrame:
    """Links that connect all documents of each cluster that are connected in truth."""
    texts = materialize(spark, texts_of(texts, clusters), os.path.join(folder, "texts"))
    leader_texts = texts.select(F.col("id").alias("leader"), F.col("text").alias("leader_text"))
    checked = materialize(
        spark, clusters.join(texts, "id").join(leader_texts, "leader")
        .mapInPandas(lambda pairs: _check_leaders(pairs, min_percent), "leader long, id long, is_linked boolean"),
        os.path.join(folder, "checked"))

    sizes = (checked.groupBy("leader")
             .agg(F.count("*").alias("n"), F.count_if(~F.col("is_linked")).alias("n_rest"))
             .where("n > 1 and n_rest > 0")
             .select("leader", F.ceil(F.col("n") / BLOCK).cast("int").alias("all_blocks"),
                     F.ceil(F.col("n_rest") / BLOCK).cast("int").alias("rest_blocks")))
    member = checked.join(sizes, "leader")

    def side(rows: DataFrame, own: str, other: str, in_rest: bool) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.col(f"{own}_blocks")).cast("int").alias(own)
        across = F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(other)
        return (rows.select("leader", "id", block, f"{other}_blocks")
                .select("leader", "id", own, across, F.lit(in_rest).alias("in_rest")))

    blocks = side(member.where(~F.col("is_linked")), "rest", "all", True).unionByName(
        side(member, "all", "rest", False))
    rest_links = (blocks.join(texts, "id").groupBy("leader", "rest", "all")
                  .applyInPandas(lambda block: _check_block(block, min_percent), "a long, b long"))
    return (checked.where("is_linked").select(F.col("leader").alias("a"), F.col("id").alias("b"))
            .unionByName(rest_links))


def near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text", min_percent: int = 85) -> DataFrame:
    """One row per row of ``docs``: id, ``n_shingles``, ``component_id``, ``kept``.

    ``component_id`` is the smallest id reachable over links, and ``kept`` marks
    the row that has it.  Texts are linked from a similarity of ``min_percent``
    on.  A NULL or blank text has no shingles and is linked
    with nothing.  A row without an id is linked with nothing either: its
    component is NULL and it is kept.  Repeated rows give repeated results; of
    rows with one id and different texts, one text is compared.
    An empty table gives an empty result.  Other columns are ignored.
    """
    folder = new_run_folder(spark, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = materialize(spark, texts.mapInPandas(
        _sign, "id long, n_shingles long, digest binary, left array<long>, right array<long>"),
        os.path.join(folder, "signed"))
    sets = (signed.where("n_shingles > 0 and id is not null").groupBy("digest")
            .agg(F.min("id").alias("id")))
    distinct_sets = signed.join(sets, ["digest", "id"]).dropDuplicates(["id"])
    clusters = materialize(spark, _clusters(distinct_sets), os.path.join(folder, "clusters"))
    found = connected_components(spark, _links(spark, texts, clusters, folder, min_percent))
    of_set = (sets.withColumnRenamed("id", "node").join(found, "node", "left")
              .select("digest", F.coalesce("component", "node").alias("component")))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (signed.join(of_set, "digest", "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
