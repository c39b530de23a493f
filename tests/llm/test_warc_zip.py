"""ZIP packages of WARC records: reading what other writers and we wrote."""

from __future__ import annotations

import gzip
import io
import json
import zipfile
from collections import defaultdict

import pytest

from postlens.llm.warc_zip import archive_pages, base32_sha1, data_start, read_directory, read_packages


@pytest.mark.parametrize("wide", [False, True])
def test_directory_of_a_package(monkeypatch, wide):
    if wide:  # as if every size and count overflowed
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 1)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    out = io.BytesIO()
    parts = {f"archive/é{n}": bytes([n]) * (n * 1000 + 5) for n in range(5)}
    with zipfile.ZipFile(out, "w") as package:
        package.comment = b"a comment"
        for name, data in parts.items():
            with package.open(name, "w", force_zip64=wide) as member:
                member.write(data)
    data = out.getvalue()
    assert (b"PK\x06\x06" in data) == wide
    members = read_directory(out, len(data))
    for name, content in parts.items():
        start = data_start(out, members[name])
        assert data[start : start + members[name].size] == content


def test_not_a_package():
    with pytest.raises(ValueError, match="not a ZIP"):
        read_directory(io.BytesIO(b"text"), 4)


def test_pages_come_back(spark):
    rows = [(n, f"http://a.test/{n}", f"<p>page {n % 40}</p>") for n in range(200)]
    rows += [(300, None, None), (301, "http://a.test/x y", ""), (302, "u", "é\r\n\r\nWARC/1.1\r\n" * 5), (303, "u", "x" * 3_000_000)]
    rows += [(500, "u", "same row")] * 3 + [(None, "u", "no id"), (None, "v", "no id"), (400, "w", "no id"), (None, "w", "alone")]
    got = archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)).collect()
    groups, expected = defaultdict(list), []
    for page_id, _, html in rows:
        groups[html or ""].append(page_id)
    for html, ids in groups.items():
        data = html.encode()
        ordered = sorted(ids, key=lambda i: (i is not None, i or 0))
        common = (len(data), base32_sha1(data))
        expected.append((ordered[-1], *common, "response", None))
        expected += [(i, *common, "revisit", ordered[-1]) for i in ordered[:-1]]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_no_pages(spark):
    assert archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def record(kind, number, payload, **fields):
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
    block = payload if kind == "resource" else http + payload
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:r:{number}>", "WARC-Target-URI": f"http://a.test/{number}"}
    head |= {"Content-Type": "text/plain" if kind == "resource" else "application/http; msgtype=response"}
    head |= fields | {"Content-Length": str(len(block))}
    return b"WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def test_package_of_another_writer(spark, tmp_path):
    """Two archives, one of them plain; indexes by URL, one compressed, that
    leave out some records and name others twice."""
    path, lines = str(tmp_path / "other.wacz"), []
    with zipfile.ZipFile(path, "w") as package:
        for archive, pack in (("one.warc.gz", gzip.compress), ("two.warc", bytes)):
            data = b""
            for n in range(6):
                number = f"{archive[:3]}{n}"
                payload = f"page {number}".encode()
                if n == 1:
                    part = record("resource", number, payload)
                elif n == 2:
                    part = record("revisit", number, b"", **{"WARC-Payload-Digest": "sha1:ABC"})
                else:
                    part = record("response", number, payload, **{"WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}"})
                part = pack(part)
                if n != 4:
                    place = {"url": f"http://a.test/{n}", "filename": archive, "offset": str(len(data)), "length": str(len(part))}
                    lines.append(f"test,a)/{9 - n} 2020 {json.dumps(place)}")
                data += part
            package.writestr(f"archive/{archive}", data)
        package.writestr("indexes/index.cdx.gz", gzip.compress("\n".join(sorted(lines)).encode()))
        package.writestr("indexes/index.idx", '!meta 0 {"format": "cdxj-gzip-1.0", "filename": "index.cdx.gz"}')
        package.writestr("indexes/more.cdxj", "\n".join(lines[:3]), zipfile.ZIP_DEFLATED)
        package.writestr("pages/pages.jsonl", "{}")
    got = read_packages(spark.createDataFrame([(f"file://{path}",)], "path string")).collect()
    expected = []
    for archive in ("one", "two"):
        for n in (0, 1, 2, 3, 5):
            payload = f"page {archive}{n}".encode()
            kind = {1: "resource", 2: "revisit"}.get(n, "response")
            content = (None, None, "ABC") if n == 2 else (payload, len(payload), base32_sha1(payload))
            expected.append((f"urn:r:{archive}{n}", f"http://a.test/{archive}{n}", kind, None, *content))
    rows = [(*r[:4], None if r["payload"] is None else bytes(r["payload"]), *r[5:]) for r in got]
    assert sorted(rows) == sorted(expected)
