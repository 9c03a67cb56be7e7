"""Web archives: WARC files compressed record by record with a common Zstandard dictionary.

Each file starts with a skippable frame that holds the dictionary; then each
record is a frame of its own, so that one record can be read without the
others. Spark's text writer puts the frames on any file system it knows. It
writes a separator after each row, which here is an empty skippable frame that
every Zstandard reader passes over.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_MAGIC = (0x184D2A5D).to_bytes(4, "little")
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
SEPARATOR = "P*M\x18\0\0\0\0"
SAMPLE_ROWS, SAMPLE_BYTES, DICTIONARY_BYTES = 1000, 1 << 16, 1 << 16
FILE_BYTES = 32 << 20
LEAST_REVISIT = 100
READ_BYTES = 1 << 14
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def train(samples: list[bytes]) -> bytes:
    """A dictionary for records like ``samples``, or none if they are too few."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def record_id(page_id: str) -> str:
    return f"<urn:page:{page_id}>"


def record(page_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit that has the response's head but not its body."""
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    body = head if refers_to else head + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "about:blank").split()),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": record_id(refers_to)}
    lines = [f"{name}: {value}" for name, value in (fields | {"Content-Length": len(body)}).items()]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + body + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """The fields of a record, and the head and body of the HTTP response in it."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, body = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, http, body


def frames(data: bytes) -> Iterator[bytes]:
    """The records in an archive file, decompressed with the dictionary at its start."""
    reader, at = zstandard.ZstdDecompressor(), 0
    while at < len(data):
        if int.from_bytes(data[at:at + 4], "little") in SKIPPABLE:
            end = at + 8 + int.from_bytes(data[at + 4:at + 8], "little")
            if data[at:at + 4] == DICTIONARY_MAGIC and end > at + 8:
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[at + 8:end]))
            at = end
            continue
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            chunk = data[at:at + READ_BYTES]
            if not chunk:
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(chunk))
            at += len(chunk) - len(frame.unused_data)
        yield b"".join(parts)


def with_originals(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``payload`` and ``refers_to`` of each page.

    A page refers to the smallest ``page_id`` with the same payload if that is
    not its own and the payload has ``LEAST_REVISIT`` bytes at least. Null html
    is an empty payload; a page without an id refers to none and is not
    referred to. Only digests are compared, and pages are dealt by their id, so
    a payload that very many pages share is spread evenly.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("_digest"))
    digests = rows.filter(F.octet_length("payload") >= LEAST_REVISIT).select("page_id", "_digest")
    first = digests.groupBy("_digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    revisits = digests.join(first, "_digest").filter("page_id <> refers_to").select("page_id", "_digest", "refers_to").distinct()
    files = int((pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0) // FILE_BYTES) + 1
    return rows.repartition(files, "page_id", "_digest").join(revisits, ["page_id", "_digest"], "left").drop("_digest")


def write_archive(pages: DataFrame, folder: str, captured: dt.datetime | None = None) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to new files in ``folder``.

    All records carry the time ``captured`` in UTC, by default the time of the
    call. The dictionary is trained on about ``SAMPLE_ROWS`` pages of up to
    ``SAMPLE_BYTES`` characters; an archive too small for one has none. Files hold about ``FILE_BYTES`` of payload.
    """
    date = (captured or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    share = SAMPLE_ROWS / max(SAMPLE_ROWS, pages.count())
    sample = pages.filter(F.length("html").between(1, SAMPLE_BYTES) & (F.pmod(F.xxhash64("page_id"), F.lit(1 << 40)) < int(share * (1 << 40))))
    dictionary = train([record(str(r.page_id), r.url, r.html.encode(), None, date) for r in sample.select("page_id", "url", "html").collect()])
    packed = pages.sparkSession.sparkContext.broadcast(dictionary)

    def compress(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = {"dict_data": zstandard.ZstdCompressionDict(packed.value)} if packed.value else {}
        writer, first = zstandard.ZstdCompressor(**known), True
        for part in parts:
            rows = zip(part["page_id"], part["url"], part["payload"], part["refers_to"])
            out = [writer.compress(record(*row, date)) for row in rows]
            if first and out and packed.value:
                out.insert(0, DICTIONARY_MAGIC + len(packed.value).to_bytes(4, "little") + packed.value)
                first = False
            yield pd.DataFrame({"frame": out})

    rows = with_originals(pages).select(F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page_id"), "url", "payload", F.col("refers_to").cast("string"))
    (
        rows.mapInPandas(compress, "frame binary").select(F.col("frame").cast("string").alias("value"))
        .write.option("lineSep", SEPARATOR).option("maxRecordsPerFile", 0).text(folder)
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: ``page_id``, ``url``, ``record_type``, ``payload_bytes``, ``payload_digest``, ``refers_to``, ``payload``.

    Length and digest are those of the full payload, also of a revisit, whose
    ``payload`` is null. A response's digest is worked out anew and must agree
    with the recorded one.
    """

    def unpack(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for content in part["content"]:
                yield pd.DataFrame([_row(data) for data in frames(content)], columns=COLUMNS)

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInPandas(unpack, ", ".join(f"{name} {'binary' if name == 'payload' else 'long' if name == 'payload_bytes' else 'string'}" for name in COLUMNS))


COLUMNS = ("page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload")


def _row(data: bytes) -> tuple:
    fields, http, body = parse(data)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    page = lambda name: fields[name][len("<urn:page:"):-1] if name in fields else None
    length = int(http.rpartition(b"Content-Length: ")[2])
    if fields["WARC-Type"] == "revisit":
        body = None
    elif len(body) != length or hashlib.sha256(body).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    return page("WARC-Record-ID") or None, fields["WARC-Target-URI"], fields["WARC-Type"], length, digest, page("WARC-Refers-To"), body
