"""Web archives packed in ZIP files: writing them, and reading single records without unpacking.

An archive is a ZIP file with two stored (uncompressed) members: ``archive/data.warc.gz``, in which
every WARC record is its own gzip member, and ``indexes/index.cdxj`` with the place of each record.
Since members are stored, a record is a byte range of the ZIP file. The reader parses the central
directory (and the ZIP64 one of archives beyond 4 GB or 65,535 members), locates the two members,
reads the index and then fetches ranges; nothing is extracted.

Files are opened through Arrow's file systems, so a folder may be a path or a URI of a store that
the Python workers can reach.
"""

from __future__ import annotations

import gzip
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote, unquote

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


WARC_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.cdxj"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MANIFEST = "path string, records long"
RECORDS = """record_id string, record_type string, url string, payload binary, payload_bytes long,
 payload_digest string, refers_to string"""


def with_revisits(pages: DataFrame, key: str, payload: str, least_bytes: int = 1000) -> DataFrame:
    """``pages`` with ``digest`` (SHA-1 of the payload's bytes, hex) and ``refers_to``.

    Of rows with equal payloads of at least ``least_bytes``, the one with the largest ``key`` keeps
    its payload and the others get that key as ``refers_to``; it is null for all other rows. A null
    payload is empty. Only keys and digests are grouped, so a payload that fills a large part of the
    table is one row per task in the shuffle; payloads move once, spread by their own key.
    """
    body = F.coalesce(F.col(payload).cast("binary"), F.lit("").cast("binary"))
    digests = pages.where(F.octet_length(payload) >= least_bytes).select(F.col(key).alias("_k"), F.sha1(body).alias("_d"))
    kept = digests.groupBy("_d").agg(F.max("_k").alias("refers_to"), F.count("_k").alias("_n")).where("_n > 1")
    revisits = digests.join(kept.drop("_n"), "_d").where(F.col("_k") < F.col("refers_to")).select("_k", "refers_to").distinct()
    return pages.drop("digest", "refers_to").withColumn("digest", F.sha1(body)).join(
        revisits, F.col(key) == F.col("_k"), "left"
    ).drop("_k")


def _record(key: str, url: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One WARC record; a revisit has the HTTP header of the page, with its full length, and no body."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{quote(key, safe='')}>",
        "WARC-Target-URI": quote(url, safe="".join(map(chr, range(33, 127)))),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{quote(refers_to, safe='')}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, key: str, url: str, payload: str, most_bytes: int = 64 << 20) -> DataFrame:
    """Write the pages of ``with_revisits`` as archives under ``folder``; one manifest row per file.

    Each task writes its own files and begins another after ``most_bytes``. Store the manifest
    before reading it: running this twice writes the archives twice, under other names, and only
    files named by the manifest that is kept belong to it.
    """
    rows = pages.select(
        F.coalesce(F.col(key).cast("string"), F.lit("")).alias("key"), F.coalesce(F.col(url), F.lit("")).alias("url"),
        F.coalesce(F.col(payload).cast("binary"), F.lit("").cast("binary")).alias("payload"), "digest",
        F.col("refers_to").cast("string").alias("refers_to"),
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records = (r for batch in batches for r in batch.itertuples(index=False))
        row = next(records, None)
        while row is not None:
            store, base = pafs.FileSystem.from_uri(folder)
            store.create_dir(base, recursive=True)
            path = f"{base}/{uuid.uuid4().hex}.wacz"
            index, place = [], 0
            with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
                with archive.open(WARC_MEMBER, "w", force_zip64=True) as warc:
                    while row is not None and place < most_bytes:
                        refers = row.refers_to if isinstance(row.refers_to, str) else None
                        packed = gzip.compress(_record(row.key, row.url, row.payload, row.digest, refers), 5, mtime=0)
                        warc.write(packed)
                        index.append(json.dumps({"url": row.url, "digest": row.digest, "offset": place, "length": len(packed)}))
                        place += len(packed)
                        row = next(records, None)
                archive.writestr(INDEX_MEMBER, "\n".join(index))
            yield pd.DataFrame({"path": [f"{folder.rstrip('/')}/{path.rpartition('/')[2]}"], "records": [len(index)]})

    return rows.mapInPandas(write, MANIFEST)


class Member(NamedTuple):
    """A file inside a ZIP archive: where its local header begins, its stored size and its method."""

    header: int
    size: int
    method: int


def directory(file: BinaryIO, size: int) -> dict[str, Member]:
    """The members of a ZIP file of ``size`` bytes, from its central directory."""
    tail_at = max(0, size - 65_557 - 20)  # the end record, its longest comment and the ZIP64 locator
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end-of-directory record")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        count, length, start = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(start)
    entries, at, members = file.read(length), 0, {}
    for _ in range(count):
        if entries[at : at + 4] != b"PK\x01\x02":
            raise ValueError("broken central directory")
        method, packed, unpacked = struct.unpack_from("<H8xII", entries, at + 10)
        name_n, extra_n, comment_n = struct.unpack_from("<HHH", entries, at + 28)
        header = struct.unpack_from("<I", entries, at + 42)[0]
        name = entries[at + 46 : at + 46 + name_n].decode("utf-8")
        extra, stop = at + 46 + name_n, at + 46 + name_n + extra_n
        while extra + 4 <= stop:
            kind, n = struct.unpack_from("<HH", entries, extra)
            if kind == 1:  # 64-bit values, only of those fields that are full of ones
                wide = iter(struct.unpack_from(f"<{n // 8}Q", entries, extra + 4))
                unpacked, packed, header = (next(wide) if v == 0xFFFFFFFF else v for v in (unpacked, packed, header))
            extra += 4 + n
        members[name] = Member(header, packed, method)
        at = stop + comment_n
    return members


def stored_at(file: BinaryIO, member: Member) -> int:
    """Where the bytes of a stored member begin."""
    if member.method:
        raise ValueError("the member is compressed; its records can't be read by range")
    file.seek(member.header + 26)
    name_n, extra_n = struct.unpack("<HH", file.read(4))
    return member.header + 30 + name_n + extra_n


def parse_record(data: bytes) -> dict:
    """The fields of ``RECORDS`` from the bytes of one uncompressed WARC record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    full = {k.lower(): v for k, _, v in (x.partition(": ") for x in http.decode("latin-1").split("\r\n")[1:])}
    plain = lambda uri: unquote(uri.removeprefix("<urn:page:").removesuffix(">")) if uri else None
    return {
        "record_id": plain(fields["WARC-Record-ID"]), "record_type": fields["WARC-Type"], "url": fields["WARC-Target-URI"],
        "payload": payload if fields["WARC-Type"] == "response" else None,
        "payload_bytes": int(full["content-length"]), "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "refers_to": plain(fields.get("WARC-Refers-To")),
    }


def read_archives(manifest: DataFrame, spread: int = 0) -> DataFrame:
    """Every record of the archives in ``manifest.path``, as ``RECORDS``.

    A revisit has no payload; its length and digest are those of the full one. ``spread`` deals the
    files over that many tasks.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            store, inner = pafs.FileSystem.from_uri(path)
            with store.open_input_file(inner) as file:
                members = directory(file, file.size())
                start, at = (stored_at(file, members[m]) for m in (WARC_MEMBER, INDEX_MEMBER))
                file.seek(at)
                index = [json.loads(x) for x in file.read(members[INDEX_MEMBER].size).splitlines()]
                found, held = [], 0
                for entry in index:
                    file.seek(start + entry["offset"])
                    found.append(parse_record(gzip.decompress(file.read(entry["length"]))))
                    held += found[-1]["payload_bytes"]
                    if held > 8 << 20:
                        yield pd.DataFrame(found)
                        found, held = [], 0
                if found:
                    yield pd.DataFrame(found)

    paths = manifest.select("path")
    return (paths.repartition(spread, "path") if spread else paths).mapInPandas(read, RECORDS)
