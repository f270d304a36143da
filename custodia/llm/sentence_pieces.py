"""SentencePiece encoding and decoding for vocabularies of merges.

Encoding starts from single characters.  An agenda holds every pair of
neighbours that joins to a piece of the vocabulary, best score first and
leftmost among equals; taking a pair joins it and puts its new neighbours on
the agenda.  Most vocabularies have no piece in which a space mark follows
another character, so a text falls into segments at such places and a segment
met before is not merged again.

Every segment is checked against the sentencepiece library when a batch first
meets it.  Where the two disagree, which takes a vocabulary with features that
the agenda doesn't know (unused or user-defined pieces), the library's ids count and
the segment is reported as corrected.

The driver reads the model file (a fixed few hundred kB) and Spark sends it
with the tasks, so executors need not see the path.
"""

from __future__ import annotations

import gc
import re
from collections.abc import Callable, Iterator, Sequence
from hashlib import sha256
from heapq import heapify, heappop, heappush
from itertools import chain

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# Segments that a worker remembers before it forgets those not in use, and the characters that it encodes at a time.
KNOWN_SEGMENTS = 1 << 19
CHARS_AT_ONCE = 1 << 20
# Segments up to this length keep their agenda as a list.
WORD_CHARS = 32
NO_PIECE = float("inf")


class Codec:
    """Encode texts to ids and decode ids to text with one model."""

    def __init__(self, model: bytes):
        self._library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._ids: dict[str, int] = {}
        self._ranks: dict[str, float] = {}
        self._bytes: dict[int, int] = {}
        for i in range(lib.piece_size()):
            piece = lib.id_to_piece(i)
            if lib.is_byte(i):
                self._bytes[int(piece[1:-1], 16)] = i
            elif not (lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i)):
                self._ids[piece] = i
                self._ranks[piece] = -lib.get_score(i)
        self._neighbours = {piece[i:i + 2] for piece in self._ids for i in range(len(piece) - 1)}
        divided = not any(a != SPACE and b == SPACE for a, b in self._neighbours)
        self._segments = re.compile(
            rf"{SPACE}*[^{SPACE}]+(?:{SPACE}+\Z)?|{SPACE}+" if divided else "(?s:.+)")
        self._prefixed = lib.normalize("a").startswith(SPACE)
        self._known: dict[str, tuple[int, ...]] = {}
        self._corrected: set[str] = set()

    def merge(self, segment: str) -> list[str]:
        """Join neighbours of a normalized segment until no pair of them is a piece."""
        return self._merge_word(segment) if len(segment) <= WORD_CHARS else self._merge_long(segment)

    def _merge_word(self, word: str) -> list[str]:
        """Keep the agenda as a list of scores in text order: quickest for the few pairs of a word."""
        rank, symbols = self._ranks.get, list(word)
        agenda = [rank(word[i:i + 2], NO_PIECE) for i in range(len(word) - 1)]
        while agenda and (best := min(agenda)) != NO_PIECE:
            i = agenda.index(best)
            del agenda[i]
            symbols[i] += symbols.pop(i + 1)
            if i:
                agenda[i - 1] = rank(symbols[i - 1] + symbols[i], NO_PIECE)
            if i < len(agenda):
                agenda[i] = rank(symbols[i] + symbols[i + 1], NO_PIECE)
        return symbols

    def _merge_long(self, segment: str) -> list[str]:
        """Keep the agenda as a heap, so that the time stays near proportional to the length."""
        ranks, end = self._ranks, len(segment)
        # Symbols are named by their first position: its length there, and where the symbol before it starts.
        size, before = [1] * end + [0], list(range(-1, end))
        agenda = [(ranks[pair], i, 2) for i in range(end - 1) if (pair := segment[i:i + 2]) in ranks]
        heapify(agenda)
        while agenda:
            _, left, length = heappop(agenda)
            right = left + size[left]
            if right == left or not size[right] or right + size[right] != left + length:
                continue
            size[left], size[right] = length, 0
            following = left + length
            before[following] = left
            if following < end and (joined := segment[left:following + size[following]]) in ranks:
                heappush(agenda, (ranks[joined], left, len(joined)))
            if left and (joined := segment[before[left]:following]) in ranks:
                heappush(agenda, (ranks[joined], before[left], len(joined)))
        return [segment[i:i + n] for i, n in enumerate(size) if n]

    def _to_ids(self, symbols: list[str]) -> list[int]:
        """Ids of symbols; one outside the vocabulary becomes its bytes, or one unknown id for a run of them."""
        ids = [self._ids.get(symbol) for symbol in symbols]
        if None not in ids:
            return ids
        out: list[int] = []
        for i, (piece, symbol) in enumerate(zip(ids, symbols, strict=True)):
            if piece is not None:
                out.append(piece)
            elif self._bytes:
                out += [self._bytes[b] for b in symbol.encode()]
            elif not i or ids[i - 1] is not None:
                out.append(self._library.unk_id())
        return out

    def _learn(self, segments: list[str]) -> None:
        """Encode new segments and check them against the library."""
        stems: dict[str, Sequence[int]] = {}
        segments = sorted(segments, key=len)
        expected = self._library.encode([s[1:] if self._prefixed else s for s in segments], num_threads=1)
        for segment, theirs in zip(segments, expected, strict=True):
            if segment[-2:] in self._neighbours or len(segment) < 2:
                ids = self._to_ids(self.merge(segment))
            else:
                # No piece joins the last character, mostly a punctuation mark, to the one before it.
                stem = segment[:-1]
                if stem not in stems:
                    stems[stem] = self._known.get(stem) or self._to_ids(self.merge(stem))
                ids = [*stems[stem], *self._to_ids([segment[-1]])]
            if ids != theirs:
                self._corrected.add(segment)
                ids = theirs
            self._known[segment] = tuple(ids)

    def encode(self, texts: list[str | None]) -> list[tuple[list[int], int]]:
        """Ids of every whole text, without begin and end marks, and how many of its segments were corrected.

        NULL counts as empty; an empty text has no ids.
        """
        split = [self._segments.findall(self._library.normalize(text)) if text else [] for text in texts]
        wanted = set(chain.from_iterable(split))
        if len(self._known) > KNOWN_SEGMENTS:
            self._known = {s: self._known[s] for s in wanted if s in self._known}
            self._corrected &= wanted
        self._learn([s for s in wanted if s not in self._known])
        # What is remembered stays; the garbage collector need not go through it again and again.
        gc.freeze()
        known, corrected = self._known, self._corrected
        return [(list(chain.from_iterable(map(known.__getitem__, segments))),
                 sum(s in corrected for s in segments) if corrected else 0) for segments in split]

    def decode(self, ids: list[list[int]]) -> list[str]:
        """The text of every list of ids."""
        return self._library.decode(ids, num_threads=1)


def read_model(path: str) -> bytes:
    """The contents of a model file."""
    with open(path, "rb") as f:
        return f.read()


def slices(texts: list[str | None], chars: int = CHARS_AT_ONCE) -> Iterator[slice]:
    """Cut a batch into runs of rows that hold about ``chars`` characters, or one longer text."""
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text or "") > chars:
            yield slice(start, i)
            start, held = i, 0
        held += len(text or "")
    yield slice(start, len(texts))


def _map_texts(docs: DataFrame, model: bytes, id_col: str, text_col: str, schema: str,
               row: Callable[[Codec, list[str | None]], list[tuple]]) -> DataFrame:
    """The id and what ``row(codec, texts)`` gives for every text, a bounded number of characters at a time."""
    columns = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = Codec(model)
        for batch in batches:
            texts = batch["text"].tolist()
            for part in slices(texts):
                out = pd.DataFrame(row(codec, texts[part]), columns=columns)
                out.insert(0, "id", batch["id"].iloc[part].to_numpy())
                yield out

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInPandas(
        run, f"id long, {schema}").withColumnRenamed("id", id_col)


def encode(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``token_ids`` (array of int) and ``n_corrected`` for every row of ``docs``.

    NULL and empty texts have no ids.  Repeated rows and rows without an id are
    encoded like any other; an empty table gives an empty result.  Other
    columns are ignored.
    """
    return _map_texts(docs, model, id_col, text_col, "token_ids array<int>, n_corrected long",
                      lambda codec, texts: codec.encode(texts))


def decode(encoded: DataFrame, model: bytes, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """``id_col`` and the decoded ``text`` of every row; NULL ids decode to an empty text."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = Codec(model)
        for batch in batches:
            ids = [[] if row is None else row.tolist() for row in batch["ids"]]
            yield pd.DataFrame({"id": batch["id"], "text": codec.decode(ids)})

    return encoded.select(F.col(id_col).cast("long").alias("id"), F.col(ids_col).alias("ids")).mapInPandas(
        run, "id long, text string").withColumnRenamed("id", id_col)


def round_trip(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text, and return digests of both.

    Columns: id, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    commas), ``decoded_sha256`` (of the decoded text in UTF-8) and
    ``n_corrected``.  Ids are digested in the task that makes them, so they are
    never stored.  Odd rows are treated as in :func:`encode`.
    """
    def digests(codec: Codec, texts: list[str | None]) -> list[tuple]:
        encoded = codec.encode(texts)
        decoded = codec.decode([ids for ids, _ in encoded])
        return [(len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(),
                 sha256(text.encode()).hexdigest(), corrected)
                for (ids, corrected), text in zip(encoded, decoded, strict=True)]

    return _map_texts(docs, model, id_col, text_col,
                      "n_tokens long, ids_sha256 string, decoded_sha256 string, n_corrected long", digests)
