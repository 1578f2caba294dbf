"""Web archives (WARC) with a two-level capture index.

Archives hold one compressed record per page.  The index lists captures by a
key that begins with the host's labels in reverse, so a site's pages are
neighbours.  It is cut into sorted index files; each holds compressed blocks
of lines and, at its end, a directory with the first key of every block.  A
look-up searches the first keys of the files, then a directory, then a block,
and reads only that block and the wanted record.
"""

from __future__ import annotations

import base64
import functools
import gzip
import hashlib
import json
import struct
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagstone.llm.shared import open_store, store_table

ARCHIVE_BYTES = 1_000_000_000
BLOCK_LINES = 1000
LINE = "key string, page_id long, path string, offset long, length long"
PAGE = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def url_key(url: Column) -> Column:
    """``com,example,blog)/path?query`` of a URL, in lower case, without fragment; ``)`` for null."""
    bare = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), "#.*|^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?", "")
    host = F.regexp_extract(bare, "^([^/?:]*)", 1)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_replace(bare, "^[^/?]*", ""))


def record(page_id: int | None, url: str, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A compressed record: the payload, or for a revisit only its size and digest."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
            "WARC-Date": date, "WARC-Target-URI": " ".join(url.split()), "Content-Type": "application/http; msgtype=response",
            "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()}
    if refers_to is not None:
        head |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    lines = "".join(f"{name}: {value}\r\n" for name, value in (head | {"Content-Length": len(body)}).items())
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n", 4, mtime=0)


def headers(block: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and what follows them."""
    head, _, rest = block.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), rest


def read_record(data: bytes) -> tuple:
    """Page id, payload size, digest, type and the page it refers to."""
    warc, body = headers(gzip.decompress(data))
    http, payload = headers(body[:int(warc["Content-Length"])])
    number = lambda urn: None if urn in (None, "<urn:page:None>") else int(urn.removeprefix("<urn:page:").rstrip(">"))
    digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
    if warc["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged record {warc['WARC-Record-ID']}")
    return (number(warc["WARC-Record-ID"]), int(http["Content-Length"]), digest, warc["WARC-Type"],
            number(warc.get("WARC-Refers-To")))


class TaskFile:
    """A file of this task, which appears under its name when it is complete, also after a retry."""

    def __init__(self, folder: str, name: str, number: int):
        context = TaskContext.get()
        self.fs, base = open_store(folder)
        self.path = f"{base}/{context.partitionId():06d}-{number:04d}.{name}"
        self.draft = f"{self.path}.{context.taskAttemptId()}"
        self.out, self.size = self.fs.open_output_stream(self.draft), 0

    def write(self, data: bytes) -> int:
        """Where the data begins."""
        self.out.write(data)
        self.size += len(data)
        return self.size - len(data)

    def close(self) -> None:
        self.out.close()
        self.fs.move(self.draft, self.path)


def write_archives(pages: DataFrame, folder: str, date: str, least_bytes: int = 0) -> DataFrame:
    """Write a record per page; return where each is: ``key, page_id, path, offset, length``.

    Of equal payloads of at least ``least_bytes`` bytes, the page with the
    smallest id holds the payload and the others refer to it.  Null html is an
    empty payload.  A page without an id always holds its payload.  Repeated
    rows each get a record; other columns are ignored.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), html.alias("html"), F.sha1(html).alias("digest"))
    first = rows.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file, number = None, 0
        for batch in batches:
            lines = []
            ids, firsts = batch["page_id"].astype("Int64"), batch["first"].astype("Int64")
            for page_id, other, key, url, text in zip(ids, firsts, batch["key"], batch["url"], batch["html"]):
                if file is None:
                    file, number = TaskFile(folder, "warc.gz", number), number + 1
                page_id = None if page_id is pd.NA else int(page_id)
                same = page_id is None or other is pd.NA or other == page_id
                data = record(page_id, url, text.encode(), None if same else int(other), date)
                lines.append((key, page_id, file.path, file.write(data), len(data)))
                if file.size >= ARCHIVE_BYTES:
                    file.close()
                    file = None
            out = pd.DataFrame(lines, columns=["key", "page_id", "path", "offset", "length"])
            yield out.astype({"page_id": "Int64"})
        if file:
            file.close()

    fs, base = open_store(folder)
    fs.create_dir(base, recursive=True)
    placed = rows.join(first, "digest", "left").select("page_id", "first", url_key(F.col("url")).alias("key"), "url", "html")
    return store_table(placed.mapInPandas(write, LINE), "captures")


def order_of(line: list) -> tuple:
    """Captures are sorted by key, then page id with null first."""
    return line[0], line[1] is not None, line[1] or 0


def write_index(captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES) -> list[tuple[tuple, str]]:
    """Write the sorted index files; return the place in order and path of each, one for each task."""
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file, blocks, lines = None, [], []

        def cut() -> None:
            data = gzip.compress(json.dumps(lines[:block_lines]).encode(), 4, mtime=0)
            blocks.append([lines[0][:2], file.write(data), len(data)])
            del lines[:block_lines]

        for batch in batches:
            file = file or TaskFile(folder, "index", 0)
            ids = (None if x is pd.NA else int(x) for x in batch["page_id"].astype("Int64"))
            lines += map(list, zip(batch["key"], ids, batch["path"], batch["offset"].tolist(), batch["length"].tolist()))
            while len(lines) >= block_lines:
                cut()
        if lines:
            cut()
        if blocks:
            directory = gzip.compress(json.dumps(blocks).encode(), 4, mtime=0)
            file.write(directory + struct.pack("<I", len(directory)))
            file.close()
            yield pd.DataFrame({"first": [json.dumps(blocks[0][0])], "path": [file.path]})

    fs, base = open_store(folder)
    fs.create_dir(base, recursive=True)
    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    files = ordered.mapInPandas(write, "first string, path string").collect()
    return sorted((order_of(json.loads(f.first)), f.path) for f in files)


class CaptureIndex:
    """Looks up captures; keeps the directory and the block read last."""

    def __init__(self, files: list[tuple[tuple, str]]):
        self.firsts, self.paths = [f for f, _ in files], [p for _, p in files]
        self.directory = functools.lru_cache(maxsize=4)(self._directory)
        self.block = functools.lru_cache(maxsize=4)(self._block)

    @staticmethod
    def _directory(path: str) -> tuple[list, list]:
        fs, path = open_store(path)
        with fs.open_input_file(path) as file:
            end = file.size() - 4
            size = struct.unpack("<I", file.read_at(4, end))[0]
            blocks = json.loads(gzip.decompress(file.read_at(size, end - size)))
        return [order_of(b[0]) for b in blocks], blocks

    @staticmethod
    def _block(path: str, offset: int, size: int) -> tuple[list, list]:
        fs, path = open_store(path)
        with fs.open_input_file(path) as file:
            lines = json.loads(gzip.decompress(file.read_at(size, offset)))
        return [order_of(line) for line in lines], lines

    def find(self, key: str, page_id: int | None) -> Iterator[list]:
        """Index lines of a page at a URL key."""
        wanted = order_of([key, page_id])
        # equal lines may begin in the file or block before the first that starts with them
        for k in range(max(bisect_left(self.firsts, wanted) - 1, 0), bisect_right(self.firsts, wanted)):
            firsts, blocks = self.directory(self.paths[k])
            for _, offset, size in blocks[max(bisect_left(firsts, wanted) - 1, 0):bisect_right(firsts, wanted)]:
                order, lines = self.block(self.paths[k], offset, size)
                yield from lines[bisect_left(order, wanted):bisect_right(order, wanted)]


def read_captures(requests: DataFrame, index: list[tuple[tuple, str]]) -> DataFrame:
    """Records of the wanted ``url, page_id`` pairs, each pair once, found through the index.

    Pairs that the index lacks give no row.  Payloads are checked against
    their digests.
    """
    sent = requests.sparkSession.sparkContext.broadcast(index)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        captures = CaptureIndex(sent.value)
        for batch in batches:
            ids = (None if x is pd.NA else int(x) for x in batch["page_id"].astype("Int64"))
            found = sorted(line[2:] for key, page_id in zip(batch["key"], ids) for line in captures.find(key, page_id))
            rows, path, file = [], None, None
            for own, offset, length in found:
                if own != path:
                    if file:
                        file.close()
                    fs, path = open_store(own)
                    file = fs.open_input_file(path)
                rows.append(read_record(file.read_at(length, offset)))
            if file:
                file.close()
            out = pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
            yield out.astype({"page_id": "Int64", "refers_to": "Int64"})

    wanted = requests.select(url_key(F.col("url")).alias("key"), "page_id").distinct()
    return wanted.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id").mapInPandas(read, PAGE)
