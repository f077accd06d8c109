"""Write web pages as WARC archives, and read archives back even where they are damaged."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.config import BROADCAST_ROW_LIMIT, fresh_dir
from eventlens.llm.common import read_corpus, stored

# Readers take a file at a time, so a file holds up to 1 GB. Records go to files of the first of
# these record counts at which even the largest of them would fit.
FILE_BYTES = 1 << 30
FILE_RECORDS = (20_000, 200, 1)
# Compressed bytes that are read at once.
SLICE = 1 << 16
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32_OF_SPARK = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")

RECORD = ("file string, offset long, length long, gap string, record_type string, record_id string, "
          "target_uri string, refers_to string, payload_bytes long, payload_digest string, payload binary")

# Digest labels without their hyphens, as in sha1, SHA-256 or sha3-256.
ALGORITHMS = {n.replace("_", ""): n for n in hashlib.algorithms_guaranteed if not n.startswith("shake")}

VERSION = re.compile(rb"WARC/\d\.\d\r?\n")
START = re.compile(rb"\x1f\x8b\x08|WARC/\d\.\d\r?\n")


def sha1_base32(payload: Column) -> Column:
    """Bare base32 SHA-1: four groups of 40 bits, as eight letters each."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), *BASE32_OF_SPARK)


def _record(page_id: Column, url: Column, html: Column, digest: Column, leader: Column) -> Column:
    """One record as text. A revisit keeps the HTTP header, so the payload's length stays known."""
    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    revisit = leader.isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length(html).cast("string"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, html))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        F.coalesce(line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))), F.lit("")),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace(url, r"[\x00-\x20\x7F]", "%20")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest)),
        F.when(revisit, F.concat(line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), leader.cast("string"), F.lit(">"))),
                                 line("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(F.lit("")),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block, F.lit("\r\n\r"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per row of (page_id, url, html) to uncompressed archives under ``path``.

    Of pages with equal payloads, the one with the largest page_id is the response and the
    others revisit it. A null html is an empty payload; repeats of the largest page_id, and
    pages of a group without any page_id, are all responses.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html"), sha1_base32(payload).alias("digest"))
    leaders = (pages.groupBy(F.col("digest").alias("_digest"))
               .agg(F.max("page_id").alias("_leader"), F.count(F.lit(1)).alias("_n")).where("_n > 1"))
    revisits = stored(
        pages.select("page_id", "digest").join(leaders, F.col("digest") == F.col("_digest"))
        .where("page_id is null or page_id < _leader")
        .select(F.col("page_id").alias("_page"), "_digest", "_leader").distinct(), "revisits")
    # Few revisits travel to the pages; beyond the limit both sides are shuffled.
    few = revisits.limit(BROADCAST_ROW_LIMIT // 10 + 1).count() <= BROADCAST_ROW_LIMIT // 10
    joined = pages.join(F.broadcast(revisits) if few else revisits,
                        F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("digest") == F.col("_digest")), "left")
    record = _record(F.col("page_id"), F.col("url"), F.col("html"), F.col("digest"), F.col("_leader"))
    size, above = F.octet_length("html"), -1
    largest = pages.select(F.max(size)).first()[0] or 0
    for records in FILE_RECORDS:
        most = FILE_BYTES // records if records > 1 else largest
        (joined.where((size > above) & (size <= most)).select(record)
         .write.mode("error" if above < 0 else "append").option("lineSep", "\n")
         .option("maxRecordsPerFile", records).text(path))
        if largest <= most:
            break
        above = most


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_digest(claimed: str) -> tuple[str, bytes] | None:
    """Algorithm and bytes of a labelled digest in hexadecimal, base32 or base64.

    The length tells the encoding. A digest without a label is SHA-1. None if the algorithm is
    unknown or has no digest of that length; ValueError if the digest has foreign letters.
    """
    label, _, value = claimed.rpartition(":")
    name = ALGORITHMS.get(re.sub("[-_]", "", label.rpartition(":")[2].lower() or "sha1"))
    if not name:
        return None
    value, bits = value.rstrip("="), 8 * hashlib.new(name).digest_size
    if len(value) == bits // 4:
        return name, bytes.fromhex(value)
    if len(value) == -(-bits // 5):
        return name, base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)
    if len(value) == -(-bits // 6):
        return name, base64.b64decode(value.replace("-", "+").replace("_", "/") + "=" * (-len(value) % 4), validate=True)
    return None


def parse_record(data: bytes, at: int) -> tuple[int, dict]:
    """End and fields of the record at ``at``; ValueError says which check failed."""
    version = VERSION.match(data, at)
    head_end = data.find(b"\r\n\r\n", at)
    if not version or head_end < 0:
        raise ValueError("no record header")
    fields = {}
    for line in data[version.end():head_end].split(b"\r\n"):
        name, _, value = line.partition(b":")
        fields[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    if not fields.get("content-length", "").isdigit():
        raise ValueError("no content length")
    start, end = head_end + 4, head_end + 4 + int(fields["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("record does not end where its length says")
    payload, size = data[start:end], None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        length = re.search(rb"(?i)^content-length:\s*(\d+)", http, re.M)
        size = int(length[1]) if length else None
    kind, claimed = fields.get("warc-type"), fields.get("warc-payload-digest", "")
    known = read_digest(claimed) if claimed else None
    if kind != "revisit":
        if known and hashlib.new(known[0], payload).digest() != known[1]:
            raise ValueError("payload digest differs")
        size, claimed = len(payload), _digest(payload)
    elif known and known[0] == "sha1":
        claimed = base64.b32encode(known[1]).decode()
    return end + 4, {"record_type": kind, "record_id": fields.get("warc-record-id"),
                     "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
                     "payload_bytes": size, "payload_digest": claimed or None, "payload": payload}


def gunzip(data: bytes, at: int) -> tuple[bytes, int]:
    """Content and end of the gzip member at ``at``; only the member's own bytes are read."""
    member, parts, rest = zlib.decompressobj(31), [], memoryview(data)
    while not member.eof:
        if at >= len(data):
            raise ValueError("gzip member is cut off")
        parts.append(member.decompress(rest[at:at + SLICE]))
        at = min(at + SLICE, len(data))
    return b"".join(parts), at - len(member.unused_data)


def salvage(data: bytes) -> Iterator[dict]:
    """Every record of an archive, plain or gzipped by member, and every gap that was skipped.

    After a failed check the search goes on at the next gzip member or version line behind the
    place that failed. Skipped bytes come out as a row with ``gap`` set to the first reason.
    """
    at, bad_from, reason = 0, None, ""
    while at < len(data):
        found: list[dict] = []
        try:
            if data.startswith(b"\x1f\x8b", at):
                inner, end = gunzip(data, at)
                found = [row | {"offset": at, "length": end - at} for row in salvage(inner)]
            else:
                end, row = parse_record(data, at)
                found = [row | {"offset": at, "length": end - at}]
        except (ValueError, zlib.error) as error:
            if bad_from is None:
                bad_from, reason = at, str(error)
            following = START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if bad_from is not None:
            yield {"offset": bad_from, "length": at - bad_from, "gap": reason}
            bad_from = None
        yield from found
        at = end
    if bad_from is not None:
        yield {"offset": bad_from, "length": len(data) - bad_from, "gap": reason}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records under ``path``, and a row with ``gap`` set for every quarantined byte range.

    Each file is read as one value, so files must stay below 2 GB. Without ``payloads`` the
    payload column is null, which spares its transfer.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in RECORD.split(", ")]
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                rows, held = [], 0
                for row in salvage(content):
                    held += len(row.get("payload") or b"") if payloads else 0
                    rows.append(row | {"file": file} | ({} if payloads else {"payload": None}))
                    if held > 16 << 20 or len(rows) >= 10_000:
                        yield pd.DataFrame(rows, columns=names, dtype=object)
                        rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names, dtype=object)

    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select("path", "content"))
    return files.mapInPandas(parse, RECORD)


def archive_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list their records."""
    path = fresh_dir(spark, "archives")
    write_archives(read_corpus(spark, base_dir, "pages"), path)

    def identity(column: str) -> Column:
        number = F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1)
        return F.when(number != "", number).cast("long")

    return (read_archives(spark, path, payloads=False).where("gap is null")
            .select(identity("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                    identity("refers_to").alias("refers_to")))
