"""Web archives packed in ZIP files, written and read through any store that Arrow reaches.

Each package holds one WARC file, with every record compressed on its own, and an
index of the records' offsets. Both members are stored without further
compression. A reader therefore needs only the ZIP directory at the end of the
file and the index; it then reads ranges of records in parallel, and no package
is ever extracted.
"""

from __future__ import annotations

import base64
import io
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.frames import saved
from ledgerlake.sources.store import new_run_folder

SMALLEST_REVISIT = 1_000  #: bytes from which an equal payload is stored once
PACKAGE_BYTES = 1 << 30  #: a writer starts a new package at this size
RANGE_BYTES = 4 << 20  #: records that are read at once
RECORDS = ("archive string, record_id string, record_type string, url string, refers_to string, "
           "payload_digest string, declared_bytes long, payload binary")


@dataclass(frozen=True)
class Member:
    """A file in a ZIP package: its name, where its bytes begin, how many they are, and if they are stored."""

    name: str
    offset: int
    size: int
    stored: bool


def members(source) -> list[Member]:
    """The files of a ZIP package, from its central directory; ZIP64 packages included.

    ``source`` is an open file that can seek. Sizes come from the directory, as
    those before each file may be missing.
    """
    source.seek(0, 2)
    size = source.tell()
    source.seek(max(0, size - 65_557))
    tail = source.read()
    at = tail.rfind(b"PK\5\6")
    if at < 0:
        raise ValueError("no ZIP directory")
    count, length, start = struct.unpack_from("<HII", tail, at + 10)
    locator = tail.rfind(b"PK\6\7", 0, at)
    if locator >= 0 and locator == at - 20:
        source.seek(struct.unpack_from("<Q", tail, locator + 8)[0])
        count, length, start = struct.unpack_from("<QQQ", source.read(56), 32)
    source.seek(start)
    directory, found, at = source.read(length), [], 0
    for _ in range(count):
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, plain, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        offset = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46:at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, width = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values, only for the fields that are full
                wide = list(struct.unpack_from(f"<{width // 8}Q", extra, 4))
                plain = wide.pop(0) if plain == 0xFFFFFFFF else plain
                packed = wide.pop(0) if packed == 0xFFFFFFFF else packed
                offset = wide.pop(0) if offset == 0xFFFFFFFF else offset
            extra = extra[4 + width:]
        source.seek(offset + 26)
        begin = offset + 30 + sum(struct.unpack("<HH", source.read(4)))
        found.append(Member(name, begin, packed, method == 0))
        at += 46 + name_size + extra_size + note_size
    return found


def record_ranges(source) -> Iterator[tuple[int, int]]:
    """Offsets and lengths of runs of whole records, each of about ``RANGE_BYTES``.

    A WARC member without an index is one run.
    """
    found = members(source)
    archives = {m.name.rpartition("/")[2]: m for m in found if m.name.endswith(".warc.gz")}
    indexed: dict[str, list[tuple[int, int]]] = {name: [] for name in archives}
    for member in found:
        if member.name.endswith((".cdxj", ".cdx")):
            if not member.stored:
                raise ValueError(f"{member.name} is compressed in its package")
            source.seek(member.offset)
            for line in io.BytesIO(source.read(member.size)):
                entry = json.loads(line[line.index(b"{"):])
                indexed[entry["filename"].rpartition("/")[2]].append((int(entry["offset"]), int(entry["length"])))
    for name, member in archives.items():
        if not member.stored:
            raise ValueError(f"{member.name} is compressed in its package")
        start = end = None
        for offset, length in sorted(indexed[name]) or [(0, member.size)]:
            if start is not None and (offset != end or end - start >= RANGE_BYTES):
                yield member.offset + start, end - start
                start = None
            start, end = offset if start is None else start, offset + length
        if start is not None and end > start:
            yield member.offset + start, end - start


def unzipped(source, offset: int, length: int) -> Iterator[bytes]:
    """The separately compressed records of a range; one record is in memory at a time."""
    source.seek(offset)
    packed, parts, inflate = b"", [], zlib.decompressobj(31)
    while length or packed:
        if not packed:
            packed = source.read(min(length, RANGE_BYTES))
            length -= len(packed)
            if not packed:
                raise ValueError("the archive ends within a record")
        parts.append(inflate.decompress(packed))
        packed = inflate.unused_data
        if inflate.eof:
            yield b"".join(parts)
            parts, inflate = [], zlib.decompressobj(31)


def parsed(record: bytes) -> dict[str, object]:
    """Fields of a WARC record; of an HTTP response or revisit also the payload's."""
    head, _, block = record.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    block = block[:int(fields["content-length"])]
    digest, payload, declared = fields.get("warc-payload-digest"), block, None
    if fields["warc-type"] in ("response", "revisit"):
        http, _, payload = block.partition(b"\r\n\r\n")
        sizes = [v for k, _, v in (line.partition(b":") for line in http.split(b"\r\n")) if k.lower() == b"content-length"]
        declared = int(sizes[0]) if sizes else None
    return {"record_id": fields["warc-record-id"], "record_type": fields["warc-type"],
            "url": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
            "payload_digest": base64.b32decode(digest.partition(":")[2]).hex() if digest else None,
            "declared_bytes": declared, "payload": None if fields["warc-type"] == "revisit" else payload}


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page: dict, date: str) -> bytes:
    """A compressed WARC record for a page; a revisit has the HTTP header without the payload."""
    payload, original = page["payload"], page["original"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if original is None else b"")
    digest = base64.b32encode(bytes.fromhex(page["digest"])).decode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}",
            f"WARC-Record-ID: {record_id(page['page_id'])}", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if page["url"] is not None:
        head.append(f"WARC-Target-URI: {quote(page['url'], safe='%/:=&?~#+!$,;@()*[]')}")
    if original is not None:
        head += [f"WARC-Refers-To: {record_id(original)}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write each row of ``pages`` (``page_id, url, html``) as a record; returns the packages' paths.

    The payload is the page in UTF-8; null is empty. Of equal payloads of at least
    ``SMALLEST_REVISIT`` bytes, only that with the largest ``page_id`` is stored,
    and the others are revisits that refer to it. A repeated row is one more record.
    Packages go to ``folder``, or to a new one in the shared folder. A task that is
    run again writes under new names, and only packages of finished tasks are listed.
    """
    folder = folder or new_run_folder(pages.sparkSession, "web-archives")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                         F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    equal = (pages.where((F.octet_length("payload") >= SMALLEST_REVISIT) & F.col("page_id").isNotNull())
             .groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
             .where("copies > 1").select("digest", "original"))
    original = F.when(F.col("page_id") != F.col("original"), F.col("original"))
    pages = pages.join(equal, "digest", "left").select("page_id", "url", "payload", "digest", original.alias("original"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = arrow_fs.FileSystem.from_uri(folder)
        rows = (row for batch in batches for row in batch.to_pylist())
        row = next(rows, None)
        while row is not None:
            store.create_dir(root, recursive=True)
            name, index, size = f"{uuid.uuid4().hex}.wacz", [], 0
            with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w") as package:
                with package.open("archive/data.warc.gz", "w", force_zip64=True) as archive:
                    while row is not None and size < PACKAGE_BYTES:
                        packed = record(row, date)
                        archive.write(packed)
                        index.append(json.dumps({"offset": str(size), "length": str(len(packed)), "filename": "data.warc.gz"}))
                        size += len(packed)
                        row = next(rows, None)
                stamp = "".join(c for c in date if c.isdigit())
                package.writestr("indexes/index.cdxj", "".join(f"- {stamp} {line}\n" for line in index))
            yield pa.record_batch({"archive": pa.array([f"{folder}/{name}"])})

    return saved(pages.mapInArrow(write, "archive string"), "archive-list")


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of packages, given their paths in ``archive``; see ``RECORDS`` for the columns.

    ``payload_digest`` is the record's own statement, in hex. A revisit has no
    payload, but the size that its HTTP header declares. Compressed members, which
    would have to be extracted, are an error, and so are damaged packages.
    """
    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                store, name = arrow_fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as source:
                    found = list(record_ranges(source))
                yield pa.record_batch({"archive": pa.array([path] * len(found), pa.string()),
                                       "offset": pa.array([f[0] for f in found], pa.int64()),
                                       "length": pa.array([f[1] for f in found], pa.int64())})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"declared_bytes": pa.int64(), "payload": pa.binary()}
        names = [f.split()[0] for f in RECORDS.split(", ")]
        schema = pa.schema([(n, kinds.get(n, pa.string())) for n in names])
        for batch in batches:
            for part in batch.to_pylist():
                store, name = arrow_fs.FileSystem.from_uri(part["archive"])
                with store.open_input_file(name) as source:
                    rows, size = [], 0
                    for packed in unzipped(source, part["offset"], part["length"]):
                        rows.append({"archive": part["archive"], **parsed(packed)})
                        size += len(packed)
                        if size >= RANGE_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = archives.select("archive").repartition(tasks, "archive")
    found = spread.mapInArrow(ranges, "archive string, offset long, length long")
    return found.repartition(tasks, "archive", "offset").mapInArrow(read, RECORDS)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives and read them back: what each record says of its page.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to, url``.
    For stored payloads, size and digest are taken from what was read.
    """
    def page(column: str) -> Column:
        return F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    return read_archives(write_archives(pages)).select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload"), F.col("declared_bytes")).cast("long").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.col("payload_digest")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"), "url")
