"""Web pages as WARC records inside ZIP packages, written and read back.

A package holds ``archive/data.warc.gz``, one gzip member for each record, and
``indexes/index.cdxj``, one line for each record with its place.  Both are
stored without further compression, so a record can be read by its range of
bytes alone: the reader looks up the ZIP's central directory (with the 64-bit
extensions of large packages), then the index, then the records it wants.
Nothing is unpacked.  Packages of other writers may hold several archives and
indexes, the latter sorted by URL or compressed.

Paths may have any scheme that ``pyarrow.fs`` opens on the executors.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import default_parallelism, materialize, scratch_path

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: A package is closed once its records reach this size or number.
PACKAGE_BYTES, PACKAGE_RECORDS = 1 << 30, 500_000
#: Neighbouring records are fetched together up to this size and number.
RANGE_BYTES, RANGE_RECORDS = 2 << 20, 1000


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


# --- one record -----------------------------------------------------------


def warc_record(record_id: str, url: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """A response record, or, with ``refers_to``, a revisit without payload.

    The HTTP header keeps the payload's full length in both.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    header = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": "".join(url.split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to:
        header |= {
            "WARC-Refers-To": f"<{refers_to}>",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        }
    lines = "".join(f"{k}: {v}\r\n" for k, v in header.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC header, HTTP header (names in lower case) and payload."""

    def fields(head: bytes) -> dict[str, str]:
        pairs = (line.split(":", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
        return {k.strip().lower(): v.strip() for k, v in pairs}

    head, _, rest = data.partition(b"\r\n\r\n")
    warc = fields(head)
    block = rest[: int(warc["content-length"])]
    if not warc.get("content-type", "").startswith("application/http"):
        return warc, {}, block
    http, _, payload = block.partition(b"\r\n\r\n")
    return warc, fields(http), payload


# --- ZIP packages ---------------------------------------------------------


@dataclass
class Member:
    name: str
    method: int
    size: int
    header_at: int


def read_directory(file, size: int) -> dict[str, Member]:
    """The members of a ZIP file from its central directory.

    ``file`` needs ``seek`` and ``read``.  Counts, sizes and offsets that don't
    fit in 32 bits come from the ZIP64 records.
    """

    def read(at: int, n: int) -> bytes:
        file.seek(at)
        return file.read(n)

    tail_at = max(0, size - 65_557)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no central directory: not a ZIP file")
    length, at = struct.unpack_from("<II", tail, end + 12)
    locator = tail_at + end - 20
    if locator >= 0 and (found := read(locator, 20))[:4] == b"PK\x06\x07":
        length, at = struct.unpack_from("<QQ", read(struct.unpack_from("<Q", found, 8)[0], 56), 40)
    directory, members, here = read(at, length), {}, 0
    while here < len(directory):
        method = struct.unpack_from("<H", directory, here + 10)[0]
        packed, plain, name_size, extra_size, comment = struct.unpack_from("<IIHHH", directory, here + 20)
        header_at = struct.unpack_from("<I", directory, here + 42)[0]
        name = directory[here + 46 : here + 46 + name_size].decode("utf-8")
        extra, e = directory[here + 46 + name_size :][:extra_size], 0
        while e + 4 <= len(extra):
            kind, n = struct.unpack_from("<HH", extra, e)
            if kind == 1:
                # Only the fields that overflowed are there, in this order.
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, e + 4))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header_at = next(wide) if header_at == 0xFFFFFFFF else header_at
            e += 4 + n
        members[name] = Member(name, method, packed, header_at)
        here += 46 + name_size + extra_size + comment
    return members


def data_start(file, member: Member) -> int:
    """Where a member's bytes begin, behind its local header."""
    file.seek(member.header_at)
    name_size, extra_size = struct.unpack_from("<HH", file.read(30), 26)
    return member.header_at + 30 + name_size + extra_size


class _Counted(io.RawIOBase):
    """An output that only goes forward, which makes zipfile write sizes
    behind the data instead of seeking back."""

    def __init__(self, out) -> None:
        self.out = out

    def writable(self) -> bool:
        return True

    def write(self, data) -> int:
        self.out.write(bytes(data))
        return len(data)


def _write_packages(folder: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        rows = ((r, n) for batch in batches for n, r in enumerate(batch.itertuples(index=False)))
        row = next(rows, None)
        if row:
            store.create_dir(root, recursive=True)
        while row:
            # A new name for each attempt: a task that runs twice never
            # writes into a package that the first run has reported.
            name = f"{uuid.uuid4().hex}.wacz"
            at, lines = 0, []
            with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(_Counted(out), "w") as package:
                with package.open(zipfile.ZipInfo(ARCHIVE), "w", force_zip64=True) as archive:
                    while row and at < PACKAGE_BYTES and len(lines) < PACKAGE_RECORDS:
                        r = row[0]
                        record = warc_record(r.record_id, r.url, r.payload, r.digest, r.refers_to)
                        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                        data = packer.compress(record) + packer.flush()
                        archive.write(data)
                        lines.append(json.dumps({"url": r.url, "offset": at, "length": len(data)}))
                        at += len(data)
                        row = next(rows, None)
                package.writestr(zipfile.ZipInfo(INDEX), "\n".join(lines))
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [len(lines)]})

    return write


def write_packages(records: DataFrame, folder: str) -> DataFrame:
    """Write ``records`` as ZIP packages into ``folder``; returns their paths.

    ``records`` has record_id, url, payload (binary), digest (base32 SHA-1)
    and refers_to (the id of an earlier record with this payload, or null).
    The returned table is stored: only packages listed there are complete.
    """
    columns = records.select("record_id", "url", "payload", "digest", "refers_to")
    return materialize(columns.mapInPandas(_write_packages(folder), "path string, records long"))


def _index_lines(file, member: Member) -> list[bytes]:
    """The lines of an index, whether compressed by the ZIP, itself, or not."""
    file.seek(data_start(file, member))
    lines = file.read(member.size)
    if member.method == zipfile.ZIP_DEFLATED:
        lines = zlib.decompress(lines, -15)
    if lines[:2] == b"\x1f\x8b":
        lines = gzip.decompress(lines)
    return [line for line in lines.splitlines() if b"{" in line and not line.startswith(b"!")]


def _places_of_records(file, path: str) -> list[tuple[int, int]]:
    """Where each indexed record of a package begins, and its size, in order."""
    members = read_directory(file, file.size())
    archives = {name.removeprefix("archive/"): m for name, m in members.items() if name.startswith("archive/") and m.size}
    starts, places = {}, set()
    for name, member in members.items():
        if not name.startswith("indexes/") or not name.removesuffix(".gz").endswith((".cdx", ".cdxj")):
            continue
        for line in _index_lines(file, member):
            place = json.loads(line[line.index(b"{") :])
            archive = place.get("filename", "").removeprefix("archive/") or (next(iter(archives)) if len(archives) == 1 else "")
            if archive not in archives:
                raise ValueError(f"{path}: {name} names no archive of the package: {archive!r}")
            if archive not in starts:
                if archives[archive].method != zipfile.ZIP_STORED:
                    raise ValueError(f"{path}: {archive} is compressed as a whole")
                starts[archive] = data_start(file, archives[archive])
            places.add((starts[archive] + int(place["offset"]), int(place["length"])))
    return sorted(places)


def _locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path in batch["path"]:
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_file(name) as file:
                places = _places_of_records(file, path)
            ranges, end, total = [], None, 0
            for at, size in places:
                # Records that the index leaves out may lie in between.
                if at != end or total + size > RANGE_BYTES or len(ranges[-1][2]) == RANGE_RECORDS:
                    ranges.append((path, at, []))
                    total = 0
                ranges[-1][2].append(size)
                end, total = at + size, total + size
            yield pd.DataFrame(ranges, columns=["path", "start", "sizes"])


def _read_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["record_id", "url", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest"]
    for batch in batches:
        for path, start, sizes in batch.itertuples(index=False):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_file(name) as file:
                file.seek(start)
                data = file.read(int(sum(sizes)))
            rows, at = [], 0
            for size in sizes:
                record = data[at : at + size]
                warc, http, payload = parse_record(zlib.decompress(record, 31) if record[:2] == b"\x1f\x8b" else record)
                at += size
                stated = warc.get("warc-payload-digest")
                revisit = warc["warc-type"] == "revisit"
                digest = stated.removeprefix("sha1:") if stated else None if revisit else base32_sha1(payload)
                # Writers differ in what they count as the payload of a body
                # that was sent in chunks.
                checked = not revisit and (stated or "").startswith("sha1:") and "transfer-encoding" not in http
                if checked and base32_sha1(payload) != digest:
                    raise ValueError(f"{path}: payload of {warc['warc-record-id']} is damaged")
                refers_to = warc.get("warc-refers-to", "").strip("<>") or None
                length = http.get("content-length") if revisit else len(payload)
                full = None if length is None else int(length)
                kept = None if revisit else payload
                rows.append((warc["warc-record-id"].strip("<>"), warc.get("warc-target-uri"), warc["warc-type"], refers_to, kept, full, digest))
            yield pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64"})


def read_packages(packages: DataFrame) -> DataFrame:
    """All records of the packages in column ``path``.

    Each package is looked up once; its records are then dealt out as ranges
    of bytes, so a large package is read by many tasks.  Payloads are checked
    against their SHA-1 digests, unless they were sent in chunks; revisits have
    none.  What a record of another writer doesn't state is null.
    """
    ranges = packages.select("path").mapInPandas(_locate, "path string, start long, sizes array<long>")
    dealt = ranges.repartition(default_parallelism(packages.sparkSession), "path", "start")
    schema = (
        "record_id string, url string, record_type string, refers_to string, "
        "payload binary, payload_bytes long, payload_digest string"
    )
    return dealt.mapInPandas(_read_ranges, schema)


# --- pages ----------------------------------------------------------------


def pages_to_records(pages: DataFrame, record_id: Column, min_bytes: int = 0) -> DataFrame:
    """Records for a stored table of pages (page_id, url, html).

    Of pages with equal payloads of at least ``min_bytes``, the one with the
    largest page_id is a response and the others revisit it.  A page_id that
    is null counts as smallest; of rows that repeat it, one is the
    response.  Null html is an empty payload, a null url an empty one.
    """

    @F.pandas_udf("string")
    def digests(payloads: pd.Series) -> pd.Series:
        return pd.Series([base32_sha1(p) for p in payloads], dtype=object)

    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(
        "page_id",
        record_id.alias("record_id"),
        F.coalesce("url", F.lit("")).alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    copies = rows.where(F.octet_length("payload") >= min_bytes).groupBy("content", "page_id", "record_id").count()
    last = (
        copies.groupBy("content")
        .agg(F.max(F.struct("page_id", "record_id", "count")).alias("last"), F.sum("count").alias("n"))
        .where("n > 1")
    )
    # Only payloads that occur again have a partner here.
    paired = rows.join(last.select("content", "last"), "content", "left")
    repeated = F.coalesce((F.col("last.count") > 1) & F.col("page_id").eqNullSafe(F.col("last.page_id")), F.lit(False))
    is_last = F.col("page_id").eqNullSafe(F.col("last.page_id"))
    # Rows that repeat the last page_id are told apart by a number.
    numbered = paired.where(repeated).withColumn(
        "is_last", F.row_number().over(Window.partitionBy("content").orderBy("url")) == 1
    )
    marked = paired.where(~repeated).withColumn("is_last", F.col("last").isNull() | is_last).unionByName(numbered)
    refers_to = F.when(~F.col("is_last"), F.col("last.record_id"))
    return marked.select("record_id", "url", "payload", digests("payload").alias("digest"), refers_to.alias("refers_to"))


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` as packages below the checkpoint folder and read them
    back: page_id, record_type, refers_to (a page_id), payload_bytes, digest."""
    prefix = "urn:page:"
    name = F.concat(F.lit(prefix), F.coalesce(F.col("page_id").cast("string"), F.lit("")))
    folder = scratch_path(pages.sparkSession, "warc")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    records = read_packages(write_packages(pages_to_records(pages, name), folder))

    def page(column: str) -> Column:
        return F.nullif(F.substring(column, len(prefix) + 1, 40), F.lit("")).cast("long")

    return records.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )
