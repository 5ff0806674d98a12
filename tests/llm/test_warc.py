import gzip
import hashlib
import random
import zlib
from datetime import UTC, datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import length

from hirelake.llm.warc import assemble_captures, read_records, write_archives
from tests.support import make_df, collect_sorted

NOON = datetime(2025, 4, 1, 12, tzinfo=UTC)


def pages(spark, *rows: tuple):
    records = (dict(zip(("page_id", "url", "html"), row, strict=True)) for row in rows)
    return make_df(
        spark, records, "page_id long, url string, html string, digest int, payload int"
    )


def record(
    record_type: str, record_id: str, block: bytes, *extra_headers: str
) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        *extra_headers,
    ]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}\r\n\r\n"])
    return header.encode() + block + b"\r\n\r\n"


def split_gzip_members(data: bytes) -> list[bytes]:
    members = []
    while data:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(data))
        assert decompressor.eof
        data = decompressor.unused_data
    return members


def test_pages_round_trip_and_duplicate_payloads_refer_to_lowest_id(
    spark, tmp_path, as_if_large
):
    long_html, short_html = "é" * 50, "x" * 99
    # Synthetic payload that mimics a WARC record boundary.
    fake_boundary = (
        "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\0\r\n"
    )
    rows = [
        (1, "http://a.example/x y\r\nWARC-Type: evil", fake_boundary),
        (2, None, None),
        (3, "https://b.example/p?q=1#top", long_html),
        (4, "https://c.example", long_html),
        (4, "https://c.example", long_html),
        (5, "", short_html),
        (6, "", short_html),
        (None, "http://d.example/", long_html),
    ]
    write_archives(pages(spark, *rows), str(tmp_path / "crawl"), NOON)
    captures = assemble_captures(read_records(spark, str(tmp_path))).selectExpr(
        "CAST(metadata['page-id'][0] AS LONG)",
        "record_type",
        "CAST(original.metadata['page-id'][0] AS LONG)",
        "response.payload",
        "payload_bytes",
        "payload_digest",
        "split_part(request.http_head, ' ', 2)",
    )

    def make_expected_row(page_id, html, path, original_id=None):
        payload = html.encode()
        record_type, stored_payload = (
            ("revisit", b"") if original_id else ("response", payload)
        )
        digest = hashlib.sha256(payload).hexdigest()
        return (
            page_id,
            record_type,
            original_id,
            stored_payload,
            len(payload),
            digest,
            path,
        )

    assert collect_sorted(captures) == [
        make_expected_row(None, long_html, "/", original_id=3),
        make_expected_row(1, fake_boundary, "/x%20y%0D%0AWARC-Type:%20evil"),
        make_expected_row(2, "", "/"),
        make_expected_row(3, long_html, "/p?q=1"),
        *[make_expected_row(4, long_html, "/", original_id=3)] * 2,
        make_expected_row(5, short_html, "/"),
        make_expected_row(6, short_html, "/"),
    ]


def test_each_record_is_one_gzip_member_regardless_of_size(spark, tmp_path):
    large_html = "word " * 3_500_000
    write_archives(
        pages(spark, (1, "", "a"), (2, "", large_html)), str(tmp_path / "crawl"), NOON
    )
    archives = b"".join(path.read_bytes() for path in tmp_path.glob("*/*.warc.gz"))
    members = list(filter(None, split_gzip_members(archives)))
    assert len(members) == 6
    for member in members:
        header, _, rest = member.partition(b"\r\n\r\n")
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2025-04-01T12:00:00Z" in header
        )
        assert rest[int(header.rpartition(b": ")[2]) :] == b"\r\n\r\n"
    max_length_df = read_records(spark, str(tmp_path)).select(F.max(length("payload")))
    assert collect_sorted(max_length_df) == [(len(large_html),)]


def test_reads_blocks_with_embedded_line_endings(spark, tmp_path):
    rng = random.Random(0)
    blocks = [
        bytes(rng.choices(b"\r\n\r\n\xff", k=rng.randrange(3000))) for _ in range(300)
    ]
    records = (
        record("resource", f"{index:03}", block) for index, block in enumerate(blocks)
    )
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    actual = collect_sorted(
        read_records(spark, str(tmp_path)), "record_id", "payload", "intact"
    )
    assert [row[1:] for row in actual] == [(block, True) for block in blocks]


def test_captures_are_joined_across_archives_in_either_direction(spark, tmp_path):
    content_type = "Content-Type: application/http"
    first_archive = [
        record("warcinfo", "info", b"software: none\r\n"),
        record(
            "response",
            "a",
            b"HTTP/1.1 404 No\r\n\r\nA",
            content_type,
            "WARC-Concurrent-To: <ask-a>",
        ),
        record(
            "request",
            "ask-b",
            b"GET /b\r\n\r\n",
            content_type,
            "WARC-Concurrent-To:\r\n <b>",
        ),
        record(
            "metadata",
            "m",
            b"Outlink: x\r\n",
            *(f"WARC-Concurrent-To: <{n}>" for n in "ab"),
        ),
    ]
    second_archive = [
        record("request", "ask-a", b"GET /a\r\n\r\n", content_type),
        record("response", "b", b"HTTP/2 200\r\n\r\nB", content_type),
        record("metadata", "n", b"outlink: y\r\nvia: z", "WARC-Concurrent-To: <b>"),
        record(
            "request",
            "orphan",
            b"GET /\r\n\r\n",
            content_type,
            "WARC-Concurrent-To: <lost>",
        ),
        record("revisit", "c", b"", "WARC-Refers-To: <lost>"),
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(first_archive))
    (tmp_path / "second.warc.gz").write_bytes(gzip.compress(b"".join(second_archive)))
    captures = assemble_captures(read_records(spark, str(tmp_path)))
    columns = (
        "record_id",
        "response.status",
        "request.http_head",
        "payload_bytes",
        "metadata",
    )
    assert collect_sorted(captures, *columns) == [
        ("<a>", 404, "GET /a", 1, [("outlink", ["x"])]),
        ("<b>", 200, "GET /b", 1, [("outlink", ["x", "y"]), ("via", ["z"])]),
        ("<c>", None, None, None, None),
    ]


def test_reader_flags_corrupt_records_and_continues(spark, tmp_path):
    # Simulate corruption with leading junk bytes and a truncated final record.
    parts = [
        b"junk\r\n\r\n",
        record("resource", "a", b"fine"),
        record("resource", "b", b"x" * 50),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(parts)[:-30])
    assert collect_sorted(
        read_records(spark, str(tmp_path)), "record_id", "intact"
    ) == [
        (None, False),
        ("<a>", True),
        ("<b>", False),
    ]
