"""Byte-level BPE encoding and decoding with a local rank file.

A rank file has one line per token: its bytes in base64, then its rank, which
is also its id.  The split pattern cuts a text into pieces, and every piece is
merged on its own.  The driver reads the file (a fixed few MB) and Spark sends
it with the tasks, so executors need not see the path.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
PART_CHARS = 1 << 16
_SAFE = re.compile(r"(?<=\S)(?=[ \n])")


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    lines = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in lines})


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut a long text into parts that encode to the same ids as the whole.

    A cut is made only where a plain space or newline follows a character that is
    no white space: no piece of the split pattern spans such a place, and none
    looks back over it.  Other white space is left alone, as Python and the
    tokenizer disagree on some of it.
    """
    at = 0
    while len(text) - at > size:
        cut = _SAFE.search(text, at + size)
        if not cut:
            break
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


class Codec:
    """Encode texts to ids and decode ids to the bytes they stand for."""

    def __init__(self, ranks: bytes):
        self._encoding = _encoding(ranks)

    def encode(self, text: str | None) -> list[int]:
        """Ids of the whole text; special tokens are ordinary text.  NULL counts as empty."""
        ids: list[int] = []
        for part in parts(text or ""):
            ids += self._encoding.encode_ordinary(part)
        return ids

    def decode(self, ids: list[int]) -> bytes:
        """The exact bytes, which need not be whole characters for a slice of a text's ids."""
        return self._encoding.decode_bytes(ids)


def read_ranks(path: str) -> bytes:
    """The contents of a rank file."""
    with open(path, "rb") as f:
        return f.read()


def with_codec(docs: DataFrame, ranks: bytes, schema: str,
               rows: Callable[[Codec, pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """Apply ``rows(codec, batch)`` to every batch of ``docs``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = Codec(ranks)
        for batch in batches:
            yield rows(codec, batch)

    return docs.mapInPandas(run, schema)


def encode(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``token_ids`` (array of int) for every row of ``docs``.

    NULL and empty texts have no ids.  Repeated rows and rows without an id are
    encoded like any other; an empty table gives an empty result.  Other
    columns are ignored.
    """
    def rows(codec: Codec, batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"id": batch["id"], "token_ids": [codec.encode(t) for t in batch["text"]]})

    return with_codec(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")),
                      ranks, "id long, token_ids array<int>", rows).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ranks: bytes, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """``id_col`` and the decoded ``content`` (binary) of every row; NULL ids decode to nothing."""
    def rows(codec: Codec, batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"id": batch["id"], "content": [
            codec.decode([] if ids is None else list(ids)) for ids in batch["ids"]]})

    return with_codec(encoded.select(F.col(id_col).cast("long").alias("id"), F.col(ids_col).alias("ids")),
                      ranks, "id long, content binary", rows).withColumnRenamed("id", id_col)


def round_trip(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text, and return digests of both.

    Columns: id, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    commas) and ``decoded_sha256`` (of the decoded bytes).  Ids are digested
    in the task that makes them, so they are never stored.
    """
    from hashlib import sha256

    def rows(codec: Codec, batch: pd.DataFrame) -> pd.DataFrame:
        out = []
        for doc, text in zip(batch["id"], batch["text"], strict=True):
            ids = codec.encode(text)
            out.append((doc, len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(),
                        sha256(codec.decode(ids)).hexdigest()))
        return pd.DataFrame(out, columns=["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return with_codec(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")),
                      ranks, "id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
                      rows).withColumnRenamed("id", id_col)
