"""Web archives: WARC files of captured pages and a two-level capture index.

Each page becomes one gzip member, so that a byte range of the file is a whole
record.  Captures of the same payload are stored once; the others are revisit
records that name the response.  The index sorts captures by reversed host, so
that a site's pages lie together, and packs them into compressed blocks.  Every
index file ends in its sparse directory, the first key of each block; a lookup
searches the directory, then one block, then reads the record's byte range.
"""

from __future__ import annotations

import base64
import json
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.llm.common import saved, table
from fundscope.llm.files import Ranges, opened
from fundscope.llm.url_filter import host_of
from fundscope.session import scratch_path

# Index lines in one compressed block.
BLOCK_LINES = 256
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACES = "page_id long, key string, file string, start long, size long"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def reversed_host(url: Column) -> Column:
    """The address with its host's labels from the top domain down: ``org,example)/path``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*(.*)", 1)
    return F.concat(F.array_join(F.reverse(F.split(host_of(url), r"\.")), ","), F.lit(")"), rest)


def record(page_id, url, html: bytes, digest: str, response, captured_at: str) -> bytes:
    """One WARC record; ``response`` is the page to revisit, or null."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    body = http + (html if response is None else b"")
    head = [("WARC-Type", "response" if response is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{page_id}>"),
            ("WARC-Date", captured_at), ("WARC-Payload-Digest", f"sha1:{digest}"),
            ("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(body))]
    if url is not None:
        head.append(("WARC-Target-URI", quote(url, safe=":/?#[]@!$&'()*+,;=%~")))
    if response is not None:
        head += [("WARC-Profile", REVISIT), ("WARC-Refers-To", f"<urn:page:{response}>")]
    lines = "".join(f"{name}: {value}\r\n" for name, value in head)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n") + packer.flush()


def parsed(member: bytes) -> tuple:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to, payload) of a record."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length"))

    def page(name: str):
        number = fields[name][len("<urn:page:"):-1] if name in fields else "None"
        return None if number == "None" else int(number)
    kind = fields["WARC-Type"]
    return (page("WARC-Record-ID"), size, fields["WARC-Payload-Digest"].removeprefix("sha1:"), kind,
            page("WARC-Refers-To"), payload if kind == "response" else None)


def captures(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """page_id, url, html, sha1 and ``response``: the page that stands for an equal
    payload of at least ``least_bytes``, null where the row is stored itself.

    Of equal payloads that with the largest page_id is stored; rows that repeat
    this page_id are all stored.
    """
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"), F.sha1(html).alias("sha1"))
    stored = (rows.where(F.octet_length("html") >= least_bytes).groupBy(F.col("sha1").alias("_sha1"))
              .agg(F.max("page_id").alias("_largest"), F.count(F.lit(1)).alias("_n")).where("_n > 1"))
    other = (F.octet_length("html") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("_largest"))
    return (rows.join(saved(stored, "responses"), F.col("sha1") == F.col("_sha1"), "left")
            .select("page_id", "url", "html", "sha1", F.when(other, F.col("_largest")).alias("response")))


def archived(pages: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) to WARC files in
    ``folder`` and return their places: page_id, key, file, start, size.

    Null html is an empty payload; null addresses and ids are left out of the record.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, at = opened(folder)
        store.create_dir(at, recursive=True)
        name, end = f"{uuid.uuid4().hex}.warc.gz", 0  # another attempt writes another file
        with store.open_output_stream(f"{at}/{name}", compression=None) as out:
            for batch in batches:
                places = []
                for page_id, url, html, sha1, response in zip(*[batch.column(c) for c in ("page_id", "url", "html", "sha1", "response")]):
                    digest = base64.b32encode(bytes.fromhex(sha1.as_py())).decode()
                    data = record(page_id.as_py(), url.as_py(), html.as_py(), digest, response.as_py(), captured_at)
                    out.write(data)
                    places.append((end, len(data)))
                    end += len(data)
                if places:
                    starts, sizes = zip(*places)
                    yield pa.record_batch([batch.column("page_id"), batch.column("key"), pa.array([name] * len(places)),
                                           pa.array(starts, pa.int64()), pa.array(sizes, pa.int64())],
                                          ["page_id", "key", "file", "start", "size"])
    rows = captures(pages, least_bytes).withColumn("key", capture_key(F.col("url"), F.col("page_id")))
    return saved(rows.mapInArrow(write, PLACES), "captures")


def capture_key(url: Column, page_id: Column) -> Column:
    """Sort key of a capture; the id tells captures of one address apart."""
    return F.concat(reversed_host(url), F.lit(" "), F.coalesce(page_id.cast("string"), F.lit("-")))


def indexed(places: DataFrame, folder: str) -> DataFrame:
    """Sort the captures' keys into index files in ``folder``: one row (first, file,
    end) for each file, where ``end`` is the byte size of its blocks."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, at = opened(folder)
        store.create_dir(at, recursive=True)
        name, end, directory, lines = f"{uuid.uuid4().hex}.index", 0, [], []
        with store.open_output_stream(f"{at}/{name}", compression=None) as out:
            def close_block() -> int:
                data = zlib.compress(json.dumps(lines).encode())
                directory.append((lines[0][0], end, len(data)))
                out.write(data)
                lines.clear()
                return end + len(data)
            for batch in batches:
                for line in zip(*[batch.column(c).to_pylist() for c in ("key", "file", "start", "size")]):
                    lines.append(line)
                    if len(lines) == BLOCK_LINES:
                        end = close_block()
            if lines:
                end = close_block()
            out.write(zlib.compress(json.dumps(directory).encode()))
        if directory:
            yield pa.record_batch([pa.array([directory[0][0]]), pa.array([name]), pa.array([end], pa.int64())], ["first", "file", "end"])
    ordered = places.repartitionByRange("key", "file", "start").sortWithinPartitions("key", "file", "start")
    return saved(ordered.select("key", "file", "start", "size").mapInArrow(write, "first string, file string, end long"), "index")


def located(keys: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """(file, start, size) of every capture whose key is in ``keys``.

    ``index`` has one row for each index file, so every task can hold it.  Keys
    are sorted first: a task then reads each block once.
    """
    files = sorted(tuple(r) for r in index.collect())
    firsts = [f[0] for f in files]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = Ranges(folder)
        directory: dict[int, tuple] = {}
        blocks: dict[tuple[int, int], list] = {}
        for batch in batches:
            found = []
            for key in batch.column("key").to_pylist():
                # Lines of one key may begin in the block before the first that starts with it.
                i = max(0, bisect_right(firsts, key) - 1)
                while i >= 0:
                    if i not in directory:
                        _, name, end = files[i]
                        file = ranges.open(name)
                        entries = json.loads(zlib.decompress(file.read_at(file.size() - end, end)))
                        directory = {i: (entries, [e[0] for e in entries])}
                    entries, starts = directory[i]
                    b = max(0, bisect_right(starts, key) - 1)
                    while b >= 0:
                        if (i, b) not in blocks:
                            _, at, size = entries[b]
                            blocks = {(i, b): json.loads(zlib.decompress(ranges.read(files[i][1], at, size)))}
                        lines = blocks[i, b]
                        low, high = bisect_right(lines, key, key=lambda x: x[0]), 0
                        while high < low and lines[low - 1 - high][0] == key:
                            high += 1
                        found += lines[low - high:low]
                        if high < low or not high:
                            break
                        b -= 1
                    if b >= 0:
                        break
                    i -= 1
            yield pa.record_batch([pa.array([x[1] for x in found], pa.string()), pa.array([x[2] for x in found], pa.int64()),
                                   pa.array([x[3] for x in found], pa.int64())], ["file", "start", "size"])
    ordered = keys.select("key").distinct().repartitionByRange("key").sortWithinPartitions("key")
    return ordered.mapInArrow(find, "file string, start long, size long")


def records(places: DataFrame, folder: str) -> DataFrame:
    """The records at (file, start, size), each read by its byte range."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = Ranges(folder)
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
        names = [c.split()[0] for c in RECORDS.split(", ")]
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200).to_pylist()
                rows = [parsed(ranges.read(p["file"], p["start"], p["size"])) for p in part]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
    order = ["file", "start"]
    return places.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(read, RECORDS)


def archived_pages(spark, data_dir: str) -> DataFrame:
    """Archive all pages, look every capture up in the index and read its record:
    page_id, payload_bytes, payload_digest, record_type, refers_to."""
    pages, folder = table(spark, data_dir, "pages"), scratch_path(spark, "warc")
    index = indexed(archived(pages, folder), folder)
    keys = pages.select(capture_key(F.col("url"), F.col("page_id")).alias("key"))
    return records(located(keys, index, folder), folder).drop("payload")
