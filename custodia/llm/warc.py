"""WARC archives of web pages with a two-level capture index.

**Archives** hold one gzip member per record (WARC 1.1).  Of pages with equal
payloads only one is stored as a ``response``; the others are ``revisit``
records that name it.

**The index** has two levels.  Captures are sorted by their URL key, the host
with its labels reversed, so that a site's pages lie together.  Every
BLOCK_LINES of them form a compressed block, and a sparse directory holds the
first key and the place of each block.  A lookup searches the directory by
bisection, reads the blocks that may hold the key, searches them by bisection,
and reads each record with one range read.

Files are opened through pyarrow's file systems, so a folder may lie in any
store that they reach.  Each attempt of a task writes files of its own name,
and only those of finished tasks are indexed.
"""

from __future__ import annotations

import gzip
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_SHARED_BYTES = 100
BLOCK_LINES = 1000
ARCHIVE_BYTES = 1 << 30
_LOCATED = "key string, page_id long, file string, start long, length long"
_RECORD = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
           "payload_bytes long, payload binary")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if re.match(r"\w+:", path) else (fs.LocalFileSystem(), path)


def url_key(url: str | None) -> str:
    """The sort key of a URL: reversed host, port, path and query.

    Scheme, ``www.``, user names and fragments don't count.  A URL that cannot
    be parsed is its own key.
    """
    text = re.sub(r"[\s\x00-\x1f]+", "", url or "")
    try:
        parts = urlsplit(text if "//" in text else f"//{text}")
        host, port = (parts.hostname or "").removeprefix("www."), parts.port
    except ValueError:
        return text.lower()
    query = f"?{parts.query}" if parts.query else ""
    return (",".join(reversed(host.split("."))) + (f":{port}" if port else "") + ")"
            + (parts.path or "/") + query)


def _headers(lines: dict[str, object]) -> bytes:
    return "".join(f"{k}: {v}\r\n" for k, v in lines.items()).encode("utf-8", "replace")


def _record(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """One record; ``first`` is the page whose payload it repeats, or None."""
    http = b"HTTP/1.1 200 OK\r\n" + _headers({
        "Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}) + b"\r\n"
    body = http if first is not None else http + payload
    head = {"WARC-Type": "response" if first is None else "revisit",
            "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": date,
            "WARC-Target-URI": re.sub(r"[\r\n]+", " ", url or ""),
            "WARC-Payload-Digest": f"sha256:{sha256(payload).hexdigest()}",
            "Content-Type": "application/http; msgtype=response"}
    if first is not None:
        head |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 "WARC-Refers-To": f"<urn:page:{first}>"}
    return b"WARC/1.1\r\n" + _headers(head | {"Content-Length": len(body)}) + b"\r\n" + body + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)


def parse_record(data: bytes) -> tuple:
    """The fields of one record, in the order of the columns that reads return."""
    head, rest = data.split(b"\r\n\r\n", 1)
    fields = _fields(head)
    http, payload = rest[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    page = lambda name: int(x) if (x := fields.get(name, "<urn:page:>")[10:-1]) else None
    kind = fields["WARC-Type"]
    return (page("WARC-Record-ID"), fields["WARC-Target-URI"], kind, page("WARC-Refers-To"),
            fields["WARC-Payload-Digest"].removeprefix("sha256:"), int(_fields(http)["Content-Length"]),
            payload if kind == "response" else None)


def _writer(folder: str, date: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = None
        for pages in batches:
            rows = []
            for r in pages.itertuples(index=False):
                if out is None or start > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    system, base = _open(folder)
                    name, start = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{base}/{name}", compression=None)
                page, first = (None if pd.isna(x) else int(x) for x in (r.page_id, r.first))
                data = gzip.compress(_record(page, r.url, (r.html or "").encode("utf-8", "replace"), first, date), 4,
                                     mtime=0)
                out.write(data)
                rows.append((url_key(r.url), page, name, start, len(data)))
                start += len(data)
            yield pd.DataFrame(rows, columns=["key", "page_id", "file", "start", "length"]).astype(
                {"page_id": "Int64"})
        if out is not None:
            out.close()

    return write


def _block_writer(folder: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = _open(folder)
        name, start, waiting, out = f"{uuid.uuid4().hex}.idx", 0, [], None
        places = []

        def flush() -> None:
            nonlocal start, out
            if out is None:
                out = system.open_output_stream(f"{base}/{name}", compression=None)
            data = gzip.compress("\n".join("\t".join(x) for x in waiting).encode("utf-8", "surrogatepass"), 4, mtime=0)
            out.write(data)
            places.append((waiting[0][0], waiting[-1][0], name, start, len(data)))
            start += len(data)
            waiting.clear()

        for batch in batches:
            for r in batch.itertuples(index=False):
                page = "" if pd.isna(r.page_id) else str(int(r.page_id))
                waiting.append((r.key, page, r.file, str(r.start), str(r.length)))
                if len(waiting) == BLOCK_LINES:
                    flush()
        if waiting:
            flush()
        if out is not None:
            out.close()
        yield pd.DataFrame(places, columns=["first_key", "last_key", "file", "start", "length"])

    return write


def write_archive(pages: DataFrame, folder: str, date: str) -> None:
    """Write ``pages`` (page_id, url, html) as archives and an index under the new folder ``folder``.

    Among equal payloads of at least 100 bytes the smallest page_id is the
    response and all others revisit it; repeated rows of that page, and pages
    without an id, are responses too.  A NULL html counts as empty, a NULL url
    as the empty URL.  Other columns are ignored.  ``date`` is the WARC-Date.
    """
    system, base = _open(folder)
    for part in ("archive", "index"):
        system.create_dir(f"{base}/{part}", recursive=True)
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", F.when(
        F.length(payload) >= MIN_SHARED_BYTES, F.sha2(payload, 256)).alias("digest"))
    firsts = (hashed.where("digest is not null").groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
              .where("last > first").select("digest", "first"))
    placed = (hashed.join(firsts, "digest", "left")
              .select("page_id", "url", "html", F.when(F.col("page_id") > F.col("first"), F.col("first")).alias("first"))
              .mapInPandas(_writer(f"{folder}/archive", date), _LOCATED))
    placed.write.parquet(f"{folder}/captures")
    captures = pages.sparkSession.read.schema(_LOCATED).parquet(f"{folder}/captures")
    (captures.orderBy("key", "page_id").mapInPandas(
        _block_writer(f"{folder}/index"), "first_key string, last_key string, file string, start long, length long")
     .write.parquet(f"{folder}/directory"))


def _range(files: dict, folder: str, name: str, start: int, length: int) -> bytes:
    """One range read, keeping the last few files open."""
    if name not in files:
        if len(files) >= 16:
            files.pop(next(iter(files))).close()
        system, base = _open(folder)
        files[name] = system.open_input_file(f"{base}/{name}")
    return files[name].read_at(length, start)


def _block_finder(folder: str):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import parquet

        system, base = _open(folder)
        blocks = parquet.read_table(f"{base}/directory", filesystem=system).to_pandas().sort_values(
            ["first_key", "last_key", "file", "start"])
        firsts, lasts = blocks["first_key"].tolist(), blocks["last_key"].tolist()
        for batch in batches:
            hits = [(key, i) for key in batch["key"]
                    for i in range(bisect_left(lasts, key), bisect_right(firsts, key))]
            found = blocks.iloc[[i for _, i in hits]][["file", "start", "length"]].reset_index(drop=True)
            yield found.assign(key=[key for key, _ in hits])[["key", "file", "start", "length"]]

    return find


def _record_reader(folder: str):
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks: dict = {}
        archives: dict = {}
        at, lines, keys = None, [], []
        for batch in batches:
            rows, size = [], 0
            for r in batch.itertuples(index=False):
                if at != (r.file, r.start):
                    at = (r.file, r.start)
                    data = gzip.decompress(_range(blocks, f"{folder}/index", r.file, r.start, r.length))
                    lines = [x.split("\t") for x in data.decode("utf-8", "surrogatepass").split("\n")]
                    keys = [x[0] for x in lines]
                for line in lines[bisect_left(keys, r.key):bisect_right(keys, r.key)]:
                    data = gzip.decompress(_range(archives, f"{folder}/archive", line[2], int(line[3]), int(line[4])))
                    rows.append(parse_record(data))
                    size += len(data)
                    if size > 1 << 24:
                        yield _frame(rows)
                        rows, size = [], 0
            yield _frame(rows)

    return read


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[c.split()[0] for c in _RECORD.split(", ")]).astype(
        {"page_id": "Int64", "refers_to": "Int64"})


def look_up(urls: DataFrame, folder: str, url_col: str = "url") -> DataFrame:
    """All records of the archive whose URL key is that of a row of ``urls``, each once.

    Columns: page_id, url, record_type, refers_to, payload_digest (SHA-256),
    payload_bytes, payload (NULL for revisits).  Unknown URLs give no rows.
    The captures of one URL may fill many blocks, which are read by many tasks.
    """
    keys = urls.select(F.col(url_col).alias("url")).distinct().mapInPandas(_keys, "key string").distinct()
    blocks = keys.mapInPandas(_block_finder(folder), "key string, file string, start long, length long")
    return (blocks.repartition("file", "start").sortWithinPartitions("file", "start", "key")
            .mapInPandas(_record_reader(folder), _RECORD))


def _keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"key": [url_key(u) for u in batch["url"]]})
