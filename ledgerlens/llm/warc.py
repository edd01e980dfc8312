"""WARC archives: writing pages, and giving every record its own gzip member.

Some crawlers compress a whole archive as one gzip stream, so that reading
one record means inflating all before it. The normaliser inflates such a file
once, writes every record as a member of its own, and writes a sidecar index
of offsets, from which single records can be read.

Archives lie on any storage that pyarrow opens by its URI and that all
executors share.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.text import map_rows, new_folder, read, written

# Bytes of records after which a writing task begins another archive.
ARCHIVE_BYTES = 64_000_000
INDEX_SUFFIX = ".idx"
_CHUNK = 1 << 20
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, fetched: str) -> bytes:
    """One WARC record: a response, or a revisit without its payload if ``refers_to`` names another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": fetched,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url:
        fields["WARC-Target-URI"] = quote(url, safe=":/?#[]@!$&'()*+,;=%")
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _SAME_PAYLOAD}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def read_head(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """The next record's head, as bytes and as fields with lower-case names; None at the end."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"no WARC record begins with {line[:40]!r}")
    lines = [line]
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        lines.append(line)
    fields = (x.decode("utf-8", "replace").partition(":") for x in lines[1:])
    return b"".join([*lines, b"\r\n"]), {k.strip().lower(): v.strip() for k, _, v in fields}


def normalise(source: BinaryIO, target: BinaryIO) -> Iterator[tuple[int, int, str]]:
    """Copy the gzipped archive ``source`` to ``target``, each record as its own member.

    Yields offset and length of each member and the record's id. Works for
    one stream over the whole file as for many members. Blocks pass through
    in pieces, so long records don't fill the memory.
    """
    at = 0
    with io.BufferedReader(gzip.GzipFile(fileobj=source), _CHUNK) as records:
        while head := read_head(records):
            raw, fields = head
            member = zlib.compressobj(wbits=31)
            size = target.write(member.compress(raw))
            left = int(fields["content-length"])
            while left:
                piece = records.read(min(left, _CHUNK))
                if not piece:
                    raise EOFError("the archive ends within a record")
                left -= len(piece)
                size += target.write(member.compress(piece))
            size += target.write(member.compress(b"\r\n\r\n") + member.flush())
            yield at, size, fields["warc-record-id"]
            at += size


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 0, fetched: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to gzipped archives under ``folder``; return their paths.

    Of pages with equal payloads of ``revisit_from`` bytes or more, the one
    with the smallest ``page_id`` is a response and the others are revisits
    of it. A null html is an empty payload. Rows that repeat that smallest
    id, and rows without an id whose payload no other row has, are responses
    too. An attempt that fails leaves a file that no returned path names.
    """
    own = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    own = own.withColumn("digest", F.unhex(F.sha1("payload")))
    first = own.filter(F.octet_length("payload") >= revisit_from).groupBy("digest").agg(F.min("page_id").alias("first_id"))
    with_first = own.join(first, "digest", "left").select(
        "page_id", "url", "payload", F.expr("if(first_id <=> page_id, null, first_id)").alias("refers_to")
    )

    def make():
        store, base = fs.FileSystem.from_uri(folder)
        now: dict = {}

        def close():
            if now:
                now["gzip"].close()
                now["file"].close()
                yield {"path": [now.pop("path")]}
                now.clear()

        def step(rows):
            for values in zip(*(rows[k] for k in ("page_id", "url", "payload", "refers_to")), strict=True):
                if not now:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    store.create_dir(base, recursive=True)
                    now.update(path=name, file=store.open_output_stream(f"{base}/{name}", compression=None), size=0)
                    now["gzip"] = gzip.GzipFile(fileobj=now["file"], mode="wb", compresslevel=1, mtime=0)
                now["size"] += now["gzip"].write(record(*values, fetched))
                if now["size"] >= ARCHIVE_BYTES:
                    yield from close()

        step.finish = close
        return step

    # Written out at once: computed again, the paths would name other files.
    return written(map_rows(with_first, make, "path string", rows=64), "archive-list")


def _each(paths: DataFrame) -> DataFrame:
    """One task for each archive."""
    return paths.repartition(max(1, paths.count()))


def normalise_archives(paths: DataFrame, source: str, target: str) -> DataFrame:
    """Normalise every archive in ``source`` that ``paths`` names; each new one in ``target`` gets an index beside it.

    An index has a line for each record: offset, length and record id, with tabs between.
    """

    def make():
        store, base = fs.FileSystem.from_uri(source)
        out, to = fs.FileSystem.from_uri(target)

        def step(rows):
            out.create_dir(to, recursive=True)
            for path in rows["path"]:
                name = f"{uuid.uuid4().hex}.warc.gz"
                with (
                    store.open_input_file(f"{base}/{path}") as old,
                    out.open_output_stream(f"{to}/{name}", compression=None) as new,
                    out.open_output_stream(f"{to}/{name}{INDEX_SUFFIX}", compression=None) as index,
                ):
                    for at, size, record_id in normalise(old, new):
                        index.write(f"{at}\t{size}\t{record_id}\n".encode())
                yield {"path": [name]}

        return step

    return written(map_rows(_each(paths), make, "path string"), "archive-list")


def read_records(paths: DataFrame, folder: str) -> DataFrame:
    """Every record of normalised archives, read member by member by the offsets of their indexes."""

    def page(record_id: str | None) -> int | None:
        number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def make():
        store, base = fs.FileSystem.from_uri(folder)

        def step(rows):
            for path in rows["path"]:
                with store.open_input_file(f"{base}/{path}{INDEX_SUFFIX}") as lines:
                    index = [line.split("\t") for line in lines.read().decode().splitlines()]
                with store.open_input_file(f"{base}/{path}") as archive:
                    for lo in range(0, len(index), 256):
                        out: dict[str, list] = {"page_id": [], "payload_bytes": [], "payload_digest": [], "record_type": [], "refers_to": []}
                        for at, size, _ in index[lo : lo + 256]:
                            archive.seek(int(at))
                            stream = io.BytesIO(gzip.decompress(archive.read(int(size))))
                            _, fields = read_head(stream)
                            block = stream.read(int(fields["content-length"]))
                            head, _, payload = block.partition(b"\r\n\r\n")
                            revisit = fields["warc-type"] == "revisit"
                            said = int(head.lower().rpartition(b"content-length:")[2].split()[0])
                            out["page_id"].append(page(fields["warc-record-id"]))
                            out["payload_bytes"].append(said if revisit else len(payload))
                            out["payload_digest"].append(
                                fields["warc-payload-digest"].removeprefix("sha1:") if revisit else payload_digest(payload)
                            )
                            out["record_type"].append(fields["warc-type"])
                            out["refers_to"].append(page(fields.get("warc-refers-to")))
                        yield out

        return step

    return map_rows(
        _each(paths), make, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, normalise the archives, and read every record back by its offset."""
    raw, normal = new_folder(spark, "crawl"), new_folder(spark, "warc")
    return read_records(normalise_archives(write_archives(read(spark, root, "pages"), raw), raw, normal), normal)
