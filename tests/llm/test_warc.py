import gzip
import hashlib
import http.client
import io
import random
import re
import zlib
from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from patronage.llm import warc
from tests.llm.support import row_multiset, records, table

PAGES_SCHEMA = "page_id bigint, url string, html string"


def expected_summary(page_id, html, refers_to=None):
    payload = (html or "").encode()
    record_type = "response" if refers_to is None else "revisit"
    return (
        page_id,
        len(payload),
        hashlib.sha256(payload).hexdigest(),
        record_type,
        refers_to,
    )


def test_chunked_round_trip_preserves_pages(spark, tmp_path):
    large_html = random.Random(1).randbytes(300_000).hex()
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 9
    payloads = {
        9: large_html,
        4: large_html,
        5: warc_like_html,
        6: "x" * 99,
        7: "x" * 99,
        11: "é" * 50,
        10: "é" * 50,
        1: None,
        2: "",
    }
    rows = [
        (page_id, f"http://example.com/{page_id}", html)
        for page_id, html in payloads.items()
    ]
    rows += [
        rows[2],
        rows[3],
        (None, None, warc_like_html),
        (12, "http://example.com/a b\r\nWARC-Type: revisit", "y" * 4096),
    ]
    pages_df = table(spark, rows, PAGES_SCHEMA).withColumns(
        {"payload": lit(1), "count": lit(2)}
    )

    archives_df = warc.write_pages(
        pages_df, f"{tmp_path}/crawl 1", chunk_bytes=4096, archive_bytes=200_000
    )
    chunks_df = warc.read_chunks(archives_df, chunk_bytes=1000)
    summary_df = warc.summarize_records(chunks_df)[
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    ]
    responses = [
        expected_summary(str(page_id), payloads[page_id])
        for page_id in (4, 5, 6, 6, 7, 10, 1, 2)
    ]
    revisits = [
        ("9", large_html, "4"),
        ("11", "é" * 50, "10"),
        ("5", warc_like_html, "5"),
        (None, warc_like_html, "5"),
    ]
    assert row_multiset(summary_df) == Counter(
        [
            *responses,
            expected_summary("12", "y" * 4096),
            *(expected_summary(*row) for row in revisits),
        ]
    )

    payload_by_record = defaultdict(bytes)
    for chunk in sorted(records(chunks_df), key=lambda chunk: chunk["chunk_no"]):
        payload_by_record[chunk["record_id"]] += chunk["data"]
        assert len(chunk["data"]) <= 1000
        assert (chunk["bytes_so_far"], chunk["digest_so_far"]) == expected_summary(
            0, payload_by_record[chunk["record_id"]].decode()
        )[1:3]
    assert (
        len(payload_by_record) == len(rows)
        and archives_df.count() > 2
        and large_html.encode() in payload_by_record.values()
    )

    members = [
        member
        for path in (tmp_path / "crawl 1").glob("*/*.warc.gz")
        for member in iter_gzip_members(path.read_bytes())
    ]
    assert len(members) == len(rows)
    for header, _, rest in (member.partition(b"\r\n\r\n") for member in members):
        assert (
            header.startswith(b"WARC/1.1\r\n") and header.count(b"\r\nWARC-Type") == 1
        )
        assert (
            rest[int(re.search(rb"Content-Length: (\d+)", header)[1]) :] == b"\r\n\r\n"
        )


def iter_gzip_members(compressed: bytes):
    while compressed:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        yield decompressor.decompress(compressed)
        compressed = decompressor.unused_data


def test_round_trip_on_hadoop_viewfs_matches_reference(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.archives.link./crawl", tmp_path.as_uri()
    )
    rng = random.Random(2)
    bodies = [
        None,
        "",
        "é" * 49,
        "é" * 50,
        "z" * 40_960,
        *(rng.randbytes(rng.randrange(9000)).hex() for _ in range(30)),
    ]
    rows = [
        (page_id, f"http://example.com/{page_id}", rng.choice(bodies))
        for page_id in rng.sample(range(900), 200)
    ]
    archives_df = warc.write_pages(
        table(spark, rows, PAGES_SCHEMA), "viewfs://archives/crawl", chunk_bytes=512
    )
    summary_df = warc.summarize_records(warc.read_chunks(archives_df, chunk_bytes=512))

    def build_expected_row(page_id, html):
        first_page_id = min(other_id for other_id, _, body in rows if body == html)
        return expected_summary(
            str(page_id),
            html,
            (
                str(first_page_id)
                if first_page_id < page_id and len((html or "").encode()) >= 100
                else None
            ),
        )

    assert row_multiset(
        summary_df[
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        ]
    ) == Counter(build_expected_row(page_id, html) for page_id, _, html in rows)
    for member in (
        member
        for path in tmp_path.glob("*/*.warc.gz")
        for member in iter_gzip_members(path.read_bytes())
    ):
        header, _, block = member.partition(b"\r\n\r\n")
        assert max(map(len, block.split(b"\r\n"))) <= 512
        if b"WARC-Type: response" in header:
            response = http.client.HTTPResponse(
                SimpleNamespace(makefile=lambda mode: io.BytesIO(block))
            )
            response.begin()
            assert hashlib.sha256(response.read()).hexdigest().encode() in header


def test_text_rows_preserve_arbitrary_bytes_as_complete_gzip_members():
    for size in (3_000_000, 17_000_000):
        content = random.Random(3).randbytes(size)
        member = gzip.compress(content, compresslevel=0)
        batches = warc._bytes_to_text_rows(
            member[start : start + 70_000] for start in range(0, len(member), 70_000)
        )
        chunks = [batch["piece"][0].as_py() + b"\0" for batch in batches]
        assert (
            gzip.decompress(b"".join(chunks)) == content
            and max(map(len, chunks)) < 1.1 * warc.CHUNK_BYTES
        )


def archive(spark, tmp_path, fields: str, block: str):
    (tmp_path / "other.warc").write_bytes(
        f"WARC/1.0\r\nWARC-Record-ID: <urn:x>\r\n{fields}\r\n\r\n{block}".encode()
    )
    return warc.read_chunks(
        table(spark, [(str(tmp_path / "other.warc"),), (None,)], "path string")
    )


def test_reads_uncompressed_third_party_archive(spark, tmp_path):
    fields = "warc-type: resource\r\nNote: a\r\n\tb\r\nContent-Length: 2"
    (chunk,) = records(archive(spark, tmp_path, fields, "hi\r\n\r\n"))
    assert chunk["data"] == b"hi" and dict(chunk["fields"])["note"] == "a b"


# These archives are intentionally corrupt.
@pytest.mark.parametrize(
    ("fields", "complaint"),
    [
        ("Content-Length: 9", "cut off"),
        (f"Content-Length: 2\r\nWARC-Payload-Digest: sha256:{'0' * 64}", "its digest"),
    ],
)
def test_reading_corrupt_archive_raises(spark, tmp_path, fields, complaint):
    with pytest.raises(Exception, match=complaint):
        archive(spark, tmp_path, f"WARC-Type: resource\r\n{fields}", "hi").collect()


def test_empty_table_writes_no_archive(spark, tmp_path):
    archives_df = warc.write_pages(table(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert (
        records(warc.summarize_records(warc.read_chunks(archives_df)))
        == []
        == list(tmp_path.rglob("*.warc.gz"))
    )
