"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut the same bytes.  Where a token of each ends at the same
byte, the text can be cut for both: between two such places lies a group, the
smallest stretch that both cover with whole tokens.  The last tokens of a group
end together; they are linked.  Over a corpus, the counts of linked id pairs
say which token of one vocabulary stands for which of the other.

The first tokenizer is byte-level BPE with a rank file and reads the text behind
one space; the second is a sentencepiece model, which adds that space itself.
Both always cut where a space follows another character, so a text is aligned
in stretches between such places, and a stretch met before isn't aligned again.
"""

from __future__ import annotations

import base64
import gc
import re
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import accumulate, chain, count
from typing import Any

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm import byte_bpe
from custodia.llm.sentence_pieces import SPACE, slices
from custodia.runtime import materialize

# Linked pairs that each hold at least one in this many links are broadcast, so there are never more of them.
FREQUENT_PAIRS = 1 << 18
# Stretches that a worker remembers before it forgets those not in use.
KNOWN_STRETCHES = 1 << 18
# A linked pair as one number: the first id above this many bits, the second below.
PAIR_BITS = 32

# Ids of the first and of the second tokenizer that cover the same bytes.
Group = tuple[list[int], list[int]]


class Aligner:
    """Tokenize texts twice and group the tokens that cover the same bytes.

    ``value`` turns the groups of a stretch into what is wanted of them.
    """

    def __init__(self, ranks: bytes, model: bytes, value: Callable[[list[Group]], Any]):
        self._first = byte_bpe.Codec(ranks)
        self._second = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._value = value
        lines = (line.split() for line in ranks.splitlines() if line)
        first_bytes = {int(rank): base64.b64decode(token) for token, rank in lines}
        pieces = [self._second.id_to_piece(i) for i in range(self._second.piece_size())]
        second_bytes = [
            bytes([int(piece[1:-1], 16)]) if self._second.is_byte(i) else piece.replace(SPACE, " ").encode()
            for i, piece in enumerate(pieces)]
        self._tables = first_bytes.__getitem__, second_bytes.__getitem__
        # White space after other characters starts a new stretch if it begins with a plain space.
        joined = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces)
        self._stretches = re.compile(
            r"(?s:.+)" if joined else r"\s*\S+(?:(?! )\s+\S+)*(?:\s+\Z)?|\s+")
        self._known: dict[str, Any] = {}

    def groups(self, first: list[int], second: list[int]) -> list[Group] | None:
        """Cut both lists wherever both can be cut; None if they don't hold the same bytes."""
        first_bytes, second_bytes = (list(map(table, ids)) for table, ids in zip(self._tables, (first, second)))
        if b"".join(first_bytes) != b"".join(second_bytes):
            return None
        first_ends = dict(zip(accumulate(map(len, first_bytes)), count(1)))
        second_ends = dict(zip(accumulate(map(len, second_bytes)), count(1)))
        common = sorted(first_ends.keys() & second_ends.keys())
        first_cuts, second_cuts = map(first_ends.__getitem__, common), map(second_ends.__getitem__, common)
        out, i, k = [], 0, 0
        for j, l in zip(first_cuts, second_cuts):
            out.append((first[i:j], second[k:l]))
            i, k = j, l
        return out

    def align(self, texts: list[str | None]) -> list[list[Any]]:
        """The value of every stretch of every text, in order.

        A text has none if it is NULL or empty, or if the second tokenizer
        doesn't keep it byte for byte, as with space marks.
        """
        split = [self._stretches.findall(f" {text}") if text else [] for text in texts]
        wanted = set(chain.from_iterable(split))
        if len(self._known) > KNOWN_STRETCHES:
            self._known = {s: self._known[s] for s in wanted if s in self._known}
        new = [s for s in wanted if s not in self._known]
        for stretch, second in zip(new, self._second.encode([s[1:] for s in new], num_threads=1), strict=True):
            groups = self.groups(self._first.encode(stretch), second)
            self._known[stretch] = None if groups is None else self._value(groups)
        # What is remembered stays; the garbage collector need not go through it again and again.
        gc.freeze()
        values = [list(map(self._known.__getitem__, stretches)) for stretches in split]
        return [[] if None in row else row for row in values]


def _summary(groups: list[Group]) -> tuple[int, int, int, str, tuple[int, ...]]:
    """Token and group counts, the groups as text, and the linked last tokens as pair numbers."""
    return (sum([len(a) for a, _ in groups]), sum([len(b) for _, b in groups]), len(groups),
            ";".join([f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups]),
            tuple([a[-1] << PAIR_BITS | b[-1] for a, b in groups]))


def _map_texts(docs: DataFrame, ranks: bytes, model: bytes, schema: str,
               value: Callable[[list[Group]], Any], row: Callable[[list[Any]], tuple]) -> DataFrame:
    """``row(values of the stretches)`` for every ``text``, beside the other columns of ``docs``."""
    columns = [field.split()[0] for field in schema.split(", ")]
    kept = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(ranks, model, value)
        for batch in batches:
            texts = batch["text"].tolist()
            for part in slices(texts):
                rows = pd.DataFrame([row(values) for values in aligner.align(texts[part])], columns=columns)
                yield pd.concat([batch[kept].iloc[part].reset_index(drop=True), rows], axis=1)

    return docs.mapInPandas(run, ", ".join([*(f"{c} long" for c in kept), schema]))


def align(docs: DataFrame, ranks: bytes, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``groups`` of every text: arrays of ids, ``first`` and ``second``, over the same bytes.

    NULL and empty texts have no groups, nor have texts that the second
    tokenizer doesn't keep byte for byte.  Repeated rows are aligned each; an
    empty table gives an empty result; other columns are ignored.
    """
    return _map_texts(
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), ranks, model,
        "groups array<struct<first:array<int>,second:array<int>>>",
        lambda groups: [{"first": a, "second": b} for a, b in groups],
        lambda values: (list(chain.from_iterable(values)),)).withColumnRenamed("id", id_col)


def pair_counts(links: DataFrame) -> DataFrame:
    """``link``, its ``uses`` in the whole corpus, and whether no pair with its second id has ``more``.

    There is one highest count per id of the second vocabulary, which bounds
    the broadcast.
    """
    counts = links.groupBy("link").agg(F.count("*").alias("uses"))
    second = F.col("link").bitwiseAND(F.lit((1 << PAIR_BITS) - 1))
    highest = counts.groupBy(second.alias("second")).agg(F.max("uses").alias("highest"))
    return (counts.withColumn("second", second).join(F.broadcast(highest), "second")
            .select("link", "uses", (F.col("uses") == F.col("highest")).cast("long").alias("best")))


def link_statistics(spark: SparkSession, docs: DataFrame, ranks: bytes, model: bytes, folder: str,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How every text's tokens align, and how common its links are in the whole corpus.

    Columns: the id; ``n_a`` and ``n_b``, its tokens; ``n_groups``;
    ``n_links``; ``n_best``, the links whose pair is the most used one of its
    second id, ties included; ``count_sum``, the uses of its links' pairs in
    all; ``groups_sha256``, a digest of the groups, empty without tokens.
    Odd rows are treated as in :func:`align`, with zeros for texts without
    tokens; every repeated row counts.

    A few pairs, such as the comma's, make up much of any corpus.  Pairs with at
    least one in ``FREQUENT_PAIRS`` of all links are broadcast; there can't
    be more than that.  The other links are joined by a shuffle, in which no
    pair weighs much.  Intermediate tables are written to ``folder``.
    """
    def row(values: list[tuple]) -> tuple:
        if not values:
            return 0, 0, 0, "", []
        first, second, groups, texts, links = zip(*values)
        return (sum(first), sum(second), sum(groups), sha256(";".join(texts).encode()).hexdigest(),
                list(chain.from_iterable(links)))

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                        F.monotonically_increasing_id().alias("row"))
    aligned = materialize(spark, _map_texts(
        texts, ranks, model, "n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>",
        _summary, row), f"{folder}/aligned")
    links = aligned.select("row", F.explode("links").alias("link"))
    pairs = materialize(spark, pair_counts(links), f"{folder}/pairs")
    total = pairs.agg(F.sum("uses")).first()[0] or 0
    frequent = F.col("uses") * FREQUENT_PAIRS >= total

    known = links.join(F.broadcast(pairs.where(frequent)), "link", "left")
    sums = materialize(
        spark, known.groupBy("row", F.when(F.col("uses").isNull(), F.col("link")).alias("rare")).agg(
            F.count("*").alias("n"), F.sum("uses").alias("uses"), F.sum("best").alias("best")), f"{folder}/sums")
    rare = (sums.where(F.col("rare").isNotNull()).select("row", "n", F.col("rare").alias("link"))
            .join(pairs.where(~frequent), "link")
            .select("row", (F.col("n") * F.col("uses")).alias("uses"), (F.col("n") * F.col("best")).alias("best")))
    totals = (sums.where(F.col("rare").isNull()).select("row", "uses", "best").unionByName(rare)
              .groupBy("row").agg(F.sum("best").alias("n_best"), F.sum("uses").alias("count_sum")))
    return aligned.join(totals, "row", "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups_sha256")
