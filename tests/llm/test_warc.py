"""Archives read back as they were written."""

from __future__ import annotations

import datetime as dt
import hashlib
import io

import zstandard
from pyspark.sql import functions as F

from llm.rows import texts
from ledgerframe.llm.warc import DICTIONARY_MAGIC, parse, read_archive, write_archive

SCHEMA = "page_id long, url string, html string, record_type int"


def test_pages_come_back_with_revisits_of_equal_payloads(spark, tmp_path):
    pages = [(1000 - i, None if i % 9 == 0 else f"https://example.org/a b/{i}", text, 1) for i, text in enumerate(texts())]
    write_archive(spark.createDataFrame(pages, SCHEMA).repartition(4), f"{tmp_path}/archive")
    found = {int(r.page_id): r for r in read_archive(spark, f"{tmp_path}/archive").collect()}
    assert len(found) == len(pages)
    first = {}
    for page_id, _, html, _ in sorted(pages):
        data = (html or "").encode()
        original = first.setdefault(data, page_id) if len(data) >= 100 else page_id
        r = found[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("response", None) if original == page_id else ("revisit", str(original)))
        assert (bytes(r.payload) if r.payload is not None else None) == (data if original == page_id else None)


def test_a_plain_zstandard_reader_opens_the_file(spark, tmp_path):
    write_archive(spark.createDataFrame([(i, None, f"<p>page number {i} of a small archive</p>" * 5, 1) for i in range(300)], SCHEMA).coalesce(1), f"{tmp_path}/archive")
    (path,) = (tmp_path / "archive").glob("part-*")
    data = path.read_bytes()
    length = int.from_bytes(data[4:8], "little")
    assert data[:4] == DICTIONARY_MAGIC and length
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8:8 + length]))
    records = reader.stream_reader(io.BytesIO(data), read_across_frames=True).read().split(b"WARC/1.1\r\n")[1:]
    assert len(records) == 300
    assert len(data) - length < sum(map(len, records)) / 3
    assert parse(b"WARC/1.1\r\n" + records[0])[2].startswith(b"<p>page number")


def test_every_record_has_the_fields_that_the_standard_demands(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"https://example.org/{i}", "<p>the same</p>" * 20, 1) for i in range(4)], SCHEMA).coalesce(1)
    write_archive(pages, f"{tmp_path}/archive", dt.datetime(2024, 5, 6, 7, 8, 9))
    (path,) = (tmp_path / "archive").glob("part-*")
    data = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(path.read_bytes()), read_across_frames=True).read()  # too small for a dictionary
    ids, types = set(), []
    while data:  # read with nothing but the standard's rules: version, named fields, a block of the stated length, two line ends
        head, _, rest = data.partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and fields["WARC-Date"] == "2024-05-06T07:08:09Z"
        ids.add(fields["WARC-Record-ID"])
        types.append(fields["WARC-Type"])
        length = int(fields["Content-Length"])
        assert rest[length:length + 4] == b"\r\n\r\n"
        data = rest[length + 4:]
    assert len(ids) == 4 and sorted(types) == ["response", "revisit", "revisit", "revisit"]


def test_no_pages_and_pages_without_an_id(spark, tmp_path):
    write_archive(spark.createDataFrame([], SCHEMA), f"{tmp_path}/none")
    assert read_archive(spark, f"{tmp_path}/none").count() == 0
    same = spark.createDataFrame([(None, None, "x" * 200, 1)] * 3 + [(5, None, "x" * 200, 1)] * 2, SCHEMA)
    write_archive(same, f"{tmp_path}/same")
    assert read_archive(spark, f"{tmp_path}/same").filter(F.col("record_type") == "response").count() == 5
