"""Passages that stand in several documents, found by compact windows.

Four hash functions order the five-word shingles of a text.  For each of them,
a Cartesian tree over the hashes groups all word ranges that share their
smallest shingle into one compact window: the stretch around a shingle in which
it stays the smallest.  Windows shorter than a passage can't hold one and are
dropped, which leaves about one window in 23 shingles.

If a passage of 50 words stands in two texts, its smallest shingle heads a
window in both, for every hash function.  An interval join within each text
finds the windows of different functions that overlap by a passage; their two
heads make one key.  Documents with a common key form a group under the smallest
id among them.  50 words count as repeated when 8 of 9 of their shingles stand
in the other text, which is a Jaccard similarity of 0.8 for stretches of equal
length.  A short common line rarely heads two windows, so it seldom causes a
comparison.

Groups are compared in two rounds.  First every document meets the one with the
smallest id.  That one may hold only a part of what the others share, so
documents with a key that no repeated range explains then meet all others of
their group.  A group of a bounded number of words is moved once, to one task
that does both rounds; a wider one is cut into blocks that meet in many tasks.
Only the windows whose head another text has too are moved for this, as 32-bit
shingle hashes, and never a whole text.  Exact copies are represented by their
smallest id before any group is made.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm.words import SHINGLE_WORDS, mix, shingles, word_hashes
from custodia.operators.joins import bounded_broadcast
from custodia.runtime import materialize, new_run_folder

PASSAGE_WORDS = 50
WINDOW = PASSAGE_WORDS - SHINGLE_WORDS + 1
STRAY = WINDOW // 9
GROUP_WORDS = 1 << 20
BLOCK_WORDS = 1 << 19
# Ids, with digests or without, are small: so many go to the documents instead of the documents to them.
MAX_SENT_IDS = 2_000_000
_CELLS_AT_ONCE = 1 << 22
_FOUND = "id long, start_word int, end_word int, also_in long"
_COLUMNS = ["id", "start_word", "end_word", "also_in"]
_SEEDS = np.array([0x243F6A8885A308D3, 0x13198A2E03707344, 0xA4093822299F31D0, 0x082EFA98EC4E6C89], np.uint64)


def _sliding(values: np.ndarray, size: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of every run of ``size`` values in a row, by doubling."""
    done = 1
    while 2 * done <= size:
        values = pick(values[..., :-done], values[..., done:])
        done *= 2
    return pick(values[..., :done - size], values[..., size - done:]) if size > done else values


def _are_heads(hashes: np.ndarray) -> np.ndarray:
    """Which shingles are the smallest of some run of a passage's length."""
    least = _sliding(hashes, WINDOW, np.minimum)
    edge = np.zeros((*hashes.shape[:-1], WINDOW - 1), np.uint64)
    return _sliding(np.concatenate([edge, least, edge], axis=-1), WINDOW, np.maximum) == hashes


def compact_windows(hashes: np.ndarray) -> list[tuple[int, int, int]]:
    """(position, first, last) of every compact window of at least a passage's length.

    A shingle heads such a window if it is the smallest of some run of that
    length.  The windows then follow from the Cartesian tree of these shingles
    alone, since whatever cuts a window off heads a longer one.  Of equal
    hashes the first counts as smaller.
    """
    n = len(hashes)
    if n < WINDOW:
        return []
    heads = np.flatnonzero(_are_heads(hashes))
    first, last, open_ = {}, {}, []
    for at, h in zip(heads.tolist(), hashes[heads].tolist(), strict=True):
        while open_ and open_[-1][1] > h:
            last[open_.pop()[0]] = at - 1
        first[at] = open_[-1][0] + 1 if open_ else 0
        open_.append((at, h))
    last |= {at: n - 1 for at, _ in open_}
    return [(at, lo, last[at]) for at, lo in first.items() if last[at] - lo + 1 >= WINDOW]


def _narrow_shingles(text: str) -> tuple[np.ndarray, bytes]:
    """The low 32 bits of a text's shingles, and a digest of them in full."""
    own = shingles(word_hashes(text))
    return own.astype(np.uint32), xxhash.xxh3_128_digest(own.tobytes())


def _orders(own: np.ndarray) -> np.ndarray:
    """The hashes of a text's shingles under each of the functions, one row a function."""
    return mix(own.astype(np.uint64) ^ _SEEDS[:, None])


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for docs in batches:
        rows = []
        for doc, text in zip(docs["id"], docs["text"], strict=True):
            own, digest = _narrow_shingles(text)
            if len(own) >= WINDOW:
                hashes = _orders(own)
                rows.append((doc, len(own) + SHINGLE_WORDS - 1, digest,
                             np.unique(hashes[_are_heads(hashes)]).view(np.int64)))
        yield pd.DataFrame(rows, columns=["id", "n_words", "digest", "heads"])


def _union(first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The union of ranges, as sorted (first, end) rows that don't touch."""
    if not len(first):
        return np.empty((0, 2), np.int64)
    order = np.argsort(first)
    first, end = first[order], np.maximum.accumulate(end[order])
    cut = np.flatnonzero(first[1:] > end[:-1])
    return np.stack([first[np.concatenate([[0], cut + 1])], end[np.concatenate([cut, [len(end) - 1]])]], axis=1)


def joined_windows(own: np.ndarray, live: np.ndarray) -> tuple[np.ndarray, ...]:
    """Every two windows of different functions that overlap by a passage holding both heads.

    Only windows with a ``live`` head count.  For each two windows, this gives a
    key that stands for the heads and the place midway between them.  The third
    result is the union of all live windows, as sorted (first, end) rows.  They
    include the few shingles that a repeated run may have beyond a window.
    """
    hashes = _orders(own)
    windows = np.array([(at, lo, hi, i) for i, h in enumerate(hashes) for at, lo, hi in compact_windows(h)],
                       np.int64).reshape(-1, 4)
    windows = windows[np.isin(hashes[windows[:, 3], windows[:, 0]], live)]
    at, lo, hi, function = windows[np.argsort(windows[:, 0], kind="stable")].T
    head, row = hashes[function, at], np.arange(len(at))
    n = np.searchsorted(at, at + WINDOW) - row - 1
    a = np.repeat(row, n)
    b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n)
    first = np.maximum(np.maximum(lo[a], lo[b]), at[b] - WINDOW + 1)
    last = np.minimum(np.minimum(hi[a], hi[b]) - WINDOW + 1, at[a])
    joined = (first <= last) & (function[a] != function[b])
    a, b = a[joined], b[joined]
    low, high = np.where(function[a] < function[b], (a, b), (b, a))
    return mix(head[low] ^ mix(head[high])), (at[a] + at[b]) // 2, _union(
        np.maximum(lo - STRAY, 0), np.minimum(hi + 1 + STRAY, len(own)))


def _places(stretches: np.ndarray) -> np.ndarray:
    """The place in its text of every shingle that the stretches hold."""
    return np.concatenate([np.arange(a, b) for a, b in np.reshape(stretches, (-1, 2))])


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for docs in batches:
        rows = []
        for doc, text, live in zip(docs["id"], docs["text"], docs["live"], strict=True):
            own, _ = _narrow_shingles(text)
            keys, middles, held = joined_windows(own, np.asarray(live, np.int64).view(np.uint64))
            if len(keys):
                keys, at = np.unique(keys, return_index=True)
                rows.append((doc, held.ravel().astype(np.int32), own[_places(held)].view(np.int32),
                             keys.view(np.int64), middles[at].astype(np.int32)))
        yield pd.DataFrame(rows, columns=["id", "stretches", "own", "keys", "middles"])


def _ranges(starts: np.ndarray) -> list[tuple[int, int]]:
    """Word ranges (start, end) that passages at these places cover; ranges that touch are one."""
    if not len(starts):
        return []
    breaks = np.flatnonzero(np.diff(starts) > PASSAGE_WORDS)
    lows, highs = np.concatenate([[0], breaks + 1]), np.concatenate([breaks, [len(starts) - 1]])
    return [(int(starts[a]), int(starts[b]) + PASSAGE_WORDS) for a, b in zip(lows, highs, strict=True)]


def _unbroken(places: np.ndarray) -> np.ndarray:
    """Which runs of a passage's length have no gap."""
    return places[WINDOW - 1:] - places[:1 - WINDOW] == WINDOW - 1


def _mostly_shared(counts: np.ndarray) -> np.ndarray:
    """Which runs of a passage's length have 8 of 9 shingles shared, from running counts that start at 0."""
    return 9 * (counts[..., WINDOW:] - counts[..., :-WINDOW]) >= 8 * WINDOW


def repeated_ranges(own: np.ndarray, other: np.ndarray, places: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Word ranges (start, end) of a text whose windows mostly stand in another one.

    Both texts are given as their shingles in order, ``own`` with their places
    if some are left out.  Ranges that touch are one.
    """
    if min(len(own), len(other)) < WINDOW:
        return []
    places = np.arange(len(own)) if places is None else places
    shared = np.concatenate([[0], np.cumsum(np.isin(own, other))])
    return _ranges(places[:1 - WINDOW][_mostly_shared(shared) & _unbroken(places)])


def _meet_leader(leader: tuple, doc: tuple, middles: np.ndarray) -> tuple[list[tuple], bool]:
    """Repeated ranges of a document and its leader, and whether a key stays unexplained.

    Both are given as their id, their shingles and the places of these.
    """
    (first, leading, leading_at), (second, own, at) = leader, doc
    found = repeated_ranges(own, leading, at)
    rows = [(second, lo, hi, first) for lo, hi in found]
    rows += [(first, lo, hi, second) for lo, hi in repeated_ranges(leading, own, leading_at)]
    return rows, not all(any(lo <= m < hi for lo, hi in found) for m in middles)


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated ranges of every document and its leader; an empty range if a key stays unexplained."""
    for pairs in batches:
        rows = []
        columns = ["leader", "leader_own", "leader_stretches", "id", "own", "stretches", "middles"]
        for leader, leading, leader_stretches, doc, own, stretches, middles in pairs[columns].itertuples(index=False):
            found, is_open = _meet_leader((leader, leading, _places(leader_stretches)),
                                          (doc, own, _places(stretches)), middles)
            rows += [*found, (doc, 0, 0, leader)] if is_open else found
        yield pd.DataFrame(rows, columns=_COLUMNS)


def ranges_in_others(texts: list[np.ndarray], blocks: np.ndarray,
                     places: list[np.ndarray] | None = None) -> list[tuple[int, int, int, int]]:
    """(text, start, end, other text) for the repeated ranges among several texts.

    Texts are given as their shingles in order, with their places if some are left out.  Others are tried in order, and
    one is named only if it holds a passage that those before it don't.  If there
    are two blocks, texts are compared with those of the other block only.
    """
    sets = [np.unique(t) for t in texts]
    held, owner = np.concatenate(sets), np.repeat(np.arange(len(sets), dtype=np.int32), [len(s) for s in sets])
    order = np.argsort(held, kind="stable")
    held, owner = held[order], owner[order]
    same = held[1:] == held[:-1]
    several = np.concatenate([[False], same]) | np.concatenate([same, [False]])
    held, owner = held[several], owner[several]
    across, out = len(np.unique(blocks)) > 1, []
    for i, own in enumerate(texts):
        at = np.arange(len(own)) if places is None else places[i]
        low = np.searchsorted(held, own)
        n = np.searchsorted(held, own, "right") - low
        unbroken = _unbroken(at)
        possible = np.flatnonzero(_mostly_shared(np.concatenate([[0], np.cumsum(n > 0)])) & unbroken)
        if not len(possible):
            continue
        # Only shingles of runs that stand in all others taken together can be repeated in one of them.
        edges = np.bincount(possible, minlength=len(own) + 1) - np.bincount(possible + WINDOW, minlength=len(own) + 1)
        n = np.where(np.cumsum(edges[:-1]) > 0, n, 0)
        shift = np.repeat((low - np.cumsum(n) + n).astype(np.int32), n)
        who = owner[shift + np.arange(len(shift), dtype=np.int32)]
        near = 9 * np.bincount(who, minlength=len(texts)) >= 8 * WINDOW
        near &= (blocks != blocks[i]) if across else (np.arange(len(texts)) != i)
        if not near.any():
            continue
        others, seen = np.flatnonzero(near), np.zeros(len(own) - WINDOW + 1, bool)
        kept = np.flatnonzero(near[who])
        place = np.repeat(np.arange(len(own), dtype=np.int32), n)[kept]
        who = (np.cumsum(near, dtype=np.int32) - 1)[who[kept]]
        step = max(1, _CELLS_AT_ONCE // len(own))
        for first in range(0, len(others), step):
            part = slice(None) if len(others) <= step else (who >= first) & (who < first + step)
            shared = np.zeros((min(step, len(others) - first), len(own) + 1), np.int32)
            shared[who[part] - first, place[part] + 1] = 1
            starts = _mostly_shared(np.cumsum(shared, axis=1, out=shared)) & unbroken
            left = starts.any(axis=0) & ~seen
            for j in np.flatnonzero(starts.any(axis=1)) if left.any() else ():
                if (starts[j] & left).any():
                    left &= ~starts[j]
                    seen |= starts[j]
                    out += [(i, lo, hi, int(others[first + j])) for lo, hi in _ranges(at[:1 - WINDOW][starts[j]])]
                    if not left.any():
                        break
    return out


def _compare_block(block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values("id")
    ids = block["id"].to_numpy()
    found = ranges_in_others(list(block["own"]), block["block"].to_numpy(), [_places(s) for s in block["stretches"]])
    return pd.DataFrame([(ids[i], lo, hi, ids[j]) for i, lo, hi, j in found], columns=_COLUMNS)


def _compare_group(group: pd.DataFrame) -> pd.DataFrame:
    """Both rounds for one group: all with the leader, then unexplained documents with all others."""
    group = group.sort_values("id")
    docs = list(zip(group["id"], group["own"], map(_places, group["stretches"]), strict=True))
    leader, docs, rows, is_open = docs[0], docs[1:], [], []
    for doc, middles in zip(docs, group["middles"].iloc[1:], strict=True):
        found, unexplained = _meet_leader(leader, doc, middles)
        rows += found
        is_open.append(unexplained)
    open_docs = [doc for doc, unexplained in zip(docs, is_open, strict=True) if unexplained]
    meetings = [(open_docs, np.zeros(len(open_docs), int))] if len(open_docs) > 1 else []
    if 0 < len(open_docs) < len(docs):
        meetings.append((docs, np.array(is_open, int)))
    for met, blocks in meetings:
        ids, texts, places = map(list, zip(*met, strict=True))
        rows += [(ids[i], lo, hi, ids[j]) for i, lo, hi, j in ranges_in_others(texts, blocks, places)]
    return pd.DataFrame(rows, columns=_COLUMNS)


def _groups(keys: DataFrame) -> DataFrame:
    """``leader``, ``id``, ``middles``: documents that share keys with the smallest id of these keys.

    ``middles`` are the places of the keys that further documents have too.
    """
    # Both sides read the same columns of the same rows, so that one shuffle serves them.
    keys = keys.where("key is not null and id is not null").repartition("key")
    leaders = keys.groupBy("key").agg(F.min("id").alias("leader"), F.count("middle").alias("n")).where("n > 1")
    return (keys.join(leaders, "key").where("id <> leader").groupBy("leader", "id")
            .agg(F.collect_set(F.when(F.col("n") > 2, F.col("middle"))).alias("middles")))


def _in_one_task(pairs: DataFrame, held: DataFrame) -> DataFrame:
    """Repeated ranges within groups, each moved once to the task that compares it."""
    leaders = pairs.select("leader", F.col("leader").alias("id")).distinct()
    leaders = leaders.withColumn("middles", F.array().cast("array<int>"))
    return (pairs.select("leader", "id", "middles").unionByName(leaders).join(held, "id")
            .select("leader", "id", "own", "stretches", "middles")
            .groupBy("leader").applyInPandas(_compare_group, _FOUND))


def _in_blocks(spark: SparkSession, pairs: DataFrame, held: DataFrame, folder: str) -> DataFrame:
    """Repeated ranges within groups too wide for one task."""
    ids = pairs.select("id").union(pairs.select("leader")).distinct()
    held = held.join(bounded_broadcast(ids, MAX_SENT_IDS), "id", "left_semi")
    leading = held.select(F.col("id").alias("leader"), F.col("own").alias("leader_own"),
                          F.col("stretches").alias("leader_stretches"))
    compared = materialize(spark, pairs.join(held, "id").join(leading, "leader").mapInPandas(_compare, _FOUND),
                           os.path.join(folder, "compared"))
    unexplained = compared.where("end_word = 0").select(F.col("also_in").alias("leader"), "id")
    return compared.where("end_word > 0").unionByName(_open_with_others(pairs, unexplained, held))


def _open_with_others(pairs: DataFrame, unexplained: DataFrame, held: DataFrame) -> DataFrame:
    """Repeated ranges of unexplained documents in all others of their group, in blocks.

    Unexplained documents fill the first blocks of a group and all others the
    rest.  Two blocks meet if the first holds unexplained ones.
    """
    members = (pairs.select("leader", "id").join(unexplained.select("leader").distinct(), "leader")
               .join(unexplained.withColumn("is_open", F.lit(True)), ["leader", "id"], "left")
               .join(held.select("id", "n"), "id"))
    blocks = F.ceil(F.sum("n") / BLOCK_WORDS).cast("int")
    sizes = (members.groupBy("leader", F.coalesce("is_open", F.lit(False)).alias("is_open")).agg(blocks.alias("n"))
             .groupBy("leader").agg(F.sum(F.when(F.col("is_open"), F.col("n"))).cast("int").alias("n_open"),
                                    F.coalesce(F.sum(F.when(~F.col("is_open"), F.col("n"))), F.lit(0)).cast("int")
                                    .alias("n_closed")))
    own = F.when(F.col("is_open"), F.pmod(F.xxhash64("id"), F.col("n_open"))).otherwise(
        F.col("n_open") + F.pmod(F.xxhash64("id"), F.col("n_closed"))).cast("int")
    last = F.when(F.col("is_open"), F.col("n_open") + F.col("n_closed")).otherwise(F.col("n_open")) - 1
    return (members.drop("n").join(sizes, "leader")
            .select("leader", "id", own.alias("block"), F.explode(F.sequence(F.lit(0), last)).alias("other"))
            .withColumns({"a": F.least("block", "other"), "b": F.greatest("block", "other")})
            .join(held.select("id", "own", "stretches"), "id")
            .groupBy("leader", "a", "b").applyInPandas(_compare_block, _FOUND))


def repeated_passages(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per repeated passage of a document: id, ``start_word``, ``end_word``, ``also_in``.

    Words are counted from 0 and the end is exclusive.  ``also_in`` is the
    smallest id of a document found to hold the passage.  Documents
    of fewer than 50 words, NULL texts and rows without an id have no passages;
    rows that repeat an id count once, and of different texts with one id the
    first in order is compared.  An empty table gives an empty result.
    Other columns are ignored.
    """
    folder = new_run_folder(spark, "passages")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).dropna()
    signed = materialize(spark, texts.mapInPandas(
        _sign, "id long, n_words int, digest binary, heads array<long>"), os.path.join(folder, "signed"))
    sets = signed.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    copies = materialize(
        spark, signed.select("digest", "id", "n_words").join(sets.where("last > first"), "digest")
        .where("id <> first").select("digest", "id", "first", "n_words").distinct(), os.path.join(folder, "copies"))
    whole = copies.select("id", F.lit(0).alias("start_word"), F.col("n_words").alias("end_word"),
                          F.col("first").alias("also_in"))
    whole = whole.unionByName(copies.groupBy(F.col("first").alias("id"), F.col("n_words").alias("end_word"))
                              .agg(F.min("id").alias("also_in")).withColumn("start_word", F.lit(0)))

    copied = bounded_broadcast(copies.select("digest", "id"), MAX_SENT_IDS)
    heads = (signed.join(copied, ["digest", "id"], "left_anti")
             .select("id", F.explode("heads").alias("head")).repartition("head"))
    shared = heads.groupBy("head").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("head")
    # A key takes the heads of two windows.
    live = materialize(spark, heads.join(shared, "head").groupBy("id").agg(F.collect_set("head").alias("live"))
                       .where(F.size("live") > 1), os.path.join(folder, "live"))
    held = materialize(
        spark, texts.join(live, "id").groupBy("id").agg(F.min("text").alias("text"), F.first("live").alias("live"))
        .mapInPandas(_cut, "id long, stretches array<int>, own array<int>, keys array<long>, middles array<int>")
        .withColumn("n", F.size("own")), os.path.join(folder, "held"))
    keys = (held.select("id", F.explode(F.arrays_zip("keys", "middles")).alias("k"))
            .select("id", F.col("k.keys").alias("key"), F.col("k.middles").alias("middle")))
    pairs = materialize(spark, _groups(keys), os.path.join(folder, "pairs"))
    wide = (pairs.join(held.select("id", "n"), "id").groupBy("leader").agg(F.sum("n").alias("n"))
            .where(F.col("n") > GROUP_WORDS).select("leader"))
    pairs = materialize(spark, pairs.join(wide.withColumn("is_wide", F.lit(True)), "leader", "left"),
                        os.path.join(folder, "groups"))
    held = held.select("id", "own", "stretches", "n")
    found = whole.unionByName(_in_one_task(pairs.where("is_wide is null"), held))
    if not pairs.where("is_wide").isEmpty():
        found = found.unionByName(_in_blocks(spark, pairs.where("is_wide"), held, folder))
    return (found.groupBy("id", "start_word", "end_word").agg(F.min("also_in").alias("also_in"))
            .withColumnRenamed("id", id_col))
