"""Write pages to WARC 1.1 archives, read their records, and assemble the records into captures.

All I/O goes through Spark's built-in text source, so any Spark-supported file system works, task
retries leave no partial files, and compressed archives are never fully loaded into memory.
"""

import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    isnull,
    lit,
    lower,
    map_from_entries,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hirelake.llm.batches import SLICE_BYTES, make_batched_udf, repartition_small_input
from hirelake.operators.skew import lookup
from hirelake.sources import files
from hirelake.workspace import materialize

MIN_REVISIT_BYTES = 100
COMPRESSION_LEVEL = 3
BLANK_LINE = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "date": pa.string(),
        "target_uri": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "content_type": pa.string(),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "intact": pa.bool_(),
    }
)
_COLUMNS_BY_FIELD = {
    "warc-record-id": "record_id",
    "warc-type": "record_type",
    "warc-date": "date",
    "warc-target-uri": "target_uri",
    "warc-refers-to": "refers_to",
    "content-type": "content_type",
    "content-length": "length",
}


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write pages (`page_id`, `url`, `html`) to a new folder as .warc.gz files.

    Every row, including duplicates, produces a request, a response or revisit, and a metadata
    record with its `page-id`. Identical payloads of at least `min_revisit_bytes` are deduplicated:
    the page with the lowest id is written as the response and the others as revisits.

    A null id sorts last and is not recorded, null html becomes an empty payload, and a null url
    becomes `about:blank`. Other columns are ignored. Empty input produces no records.
    """
    payload = coalesce("html", lit("")).cast("binary")
    captures = (
        repartition_small_input(
            pages.select("page_id", "url", payload.alias("payload"))
        )
        .withColumn("digest", sha2("payload", 256))
        .withColumn("uri", _escape_uri(col("url")))
        .withColumn("capture", md5(to_json(struct("page_id", "url", "digest"))))
    )
    sort_key = struct(isnull("page_id"), "page_id", "capture", "uri")
    originals = (
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(sort_key).alias("original"), count("*").alias("pages"))
        .where("pages > 1")
    )
    captures = lookup(captures, materialize(originals, "originals"), ["digest"], "left")

    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = captures.select(
        explode(array(*_build_capture_records(date))).alias("record")
    )
    members = make_batched_udf(_gzip_members, "binary")("record")
    records.select(members.cast("string")).write.text(
        folder, compression="none", lineSep="\0"
    )
    for name in files.list_child_names(pages.sparkSession, folder):
        if name.endswith(".txt"):
            archive = name.removesuffix(".txt") + ".warc.gz"
            files.rename(pages.sparkSession, f"{folder}/{name}", f"{folder}/{archive}")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the .warc.gz and .warc files under `folder`, one row per record.

    HTTP messages are split into `http_head` and an undecoded `payload`. Any other block is stored
    entirely in `payload`. `intact` is false for records that are truncated or have the wrong
    length, and for unparseable bytes between records, which have a null `record_type`.
    Uncompressed files are loaded into memory in full.
    """

    def read_files(suffix: str, **options) -> DataFrame:
        lines = spark.read.text(
            folder, pathGlobFilter=f"*{suffix}", recursiveFileLookup=True, **options
        )
        return lines.select("_metadata.file_path", col("value").cast("binary"))

    chunks = read_files(".warc.gz", lineSep=BLANK_LINE).union(
        read_files(".warc", wholetext=True)
    )
    records = chunks.mapInArrow(_parse_archives, from_arrow_schema(_RECORD_SCHEMA))
    return records.withColumn("date", col("date").try_cast("timestamp"))


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one nested row per response or revisit in `records`, including duplicates.

    A request or metadata record belongs to a capture if either references the other through
    WARC-Concurrent-To, even across archives. `request` is the earliest linked request and
    `metadata` holds the fields of all linked metadata records; each is null if there are none.
    Records that belong to no capture are dropped.

    `payload_bytes` and `payload_digest` (SHA-256) describe the full payload. A revisit inherits
    them from its `original`, the response it refers to; they are null if that response is missing.
    """
    payload_stats = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    records = records.select(*_RECORD_SCHEMA.names).withColumns(payload_stats)
    records = materialize(records, "records", compression="zstd")
    status = regexp_extract("http_head", r"^HTTP/\S+ +(\d{3})", 1).try_cast("int")
    response = struct(status.alias("status"), "http_head", "payload", "intact")
    captures = records.where("record_type IN ('response', 'revisit')").select(
        *("record_id", "record_type", "archive", "date", "target_uri", "refers_to"),
        *payload_stats,
        response.alias("response"),
    )
    concurrent_records = materialize(_get_concurrent_records(records), "companions")
    captures = lookup(captures, concurrent_records, ["record_id"], "left")

    responses = captures.where("record_type = 'response'")
    referenced_ids = (
        records.select(col("refers_to").alias("record_id")).dropna().distinct()
    )
    original = struct("record_id", "target_uri", "date", *payload_stats, "metadata")
    originals = (
        responses.join(referenced_ids, "record_id", "left_semi")
        .select(col("record_id").alias("refers_to"), original.alias("original"))
        .groupBy("refers_to")
        .agg(F.min("original").alias("original"))
    )
    revisits = captures.where("record_type = 'revisit'")
    revisits = lookup(
        revisits, materialize(originals, "revisited"), ["refers_to"], "left"
    )
    revisits = revisits.withColumns(
        {name: col("original")[name] for name in payload_stats}
    )
    return responses.unionByName(revisits, allowMissingColumns=True).withColumns(
        {
            "metadata": _parse_header_fields(col("metadata")),
            "original": col("original").withField(
                "metadata", _parse_header_fields(col("original.metadata"))
            ),
        }
    )


def _get_concurrent_records(records: DataFrame) -> DataFrame:
    """Return the `request` and unparsed `metadata` text for each capture's `record_id`."""
    candidates = records.where("record_type IN ('request', 'metadata')")
    columns = ("record_id", "record_type", "date", "http_head", "payload")
    referencing = candidates.select(
        explode("concurrent_to").alias("capture_id"), *columns
    )
    links = records.where("record_type IN ('response', 'revisit')").select(
        col("record_id").alias("capture_id"),
        explode("concurrent_to").alias("record_id"),
    )
    referenced = lookup(links, candidates.select(*columns).distinct(), ["record_id"])

    is_request = col("record_type") == "request"
    request = when(is_request, struct("date", "record_id", "http_head", "payload"))
    blocks = collect_set(when(~is_request, col("payload").cast("string")))
    return (
        referencing.unionByName(referenced)
        .groupBy("capture_id")
        .agg(F.min(request).alias("request"), sort_array(blocks).alias("blocks"))
        .select(
            col("capture_id").alias("record_id"),
            "request",
            when(size("blocks") > 0, array_join("blocks", "\n")).alias("metadata"),
        )
    )


def _parse_header_fields(fields: Column) -> Column:
    """Parse `name: value` lines into a map from each lowercase name to its values."""
    regex = lit(r"(?m)^([^:\s]+):[ \t]*(.*)$")
    names = regexp_extract_all(lower(fields), regex, 1)
    pairs = arrays_zip(
        names.alias("name"), regexp_extract_all(fields, regex, 2).alias("value")
    )

    def build_entry(name: Column) -> Column:
        return struct(name, F.filter(pairs, lambda pair: pair["name"] == name)["value"])

    return map_from_entries(transform(array_distinct(names), build_entry))


def _escape_uri(url: Column) -> Column:
    """Percent-encode whitespace for use in a header. Null or empty URLs become `about:blank`."""
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return coalesce(nullif(url, lit("")), lit("about:blank"))


def _build_capture_records(date: str) -> list[Column]:
    def build_record_id(role: str, capture_col: str = "capture") -> Column:
        digest = md5(concat(lit(f"{date} {role} "), capture_col))
        return regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        )

    def build_record(
        record_type: str, role: str, block: Column, *fields: Column | str
    ) -> Column:
        header = concat_ws(
            "\r\n",
            lit(f"WARC/1.1\r\nWARC-Type: {record_type}\r\nWARC-Date: {date}"),
            concat(lit("WARC-Record-ID: "), build_record_id(role)),
            concat(lit("WARC-Target-URI: "), "uri"),
            *map(lit, fields),
            concat(lit("Content-Length: "), octet_length(block).cast("string")),
        )
        return concat(header, lit(BLANK_LINE), block, lit(BLANK_LINE)).cast("binary")

    uri_regex = r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#]*)/?([^#]*)"
    host, path = (regexp_extract("uri", uri_regex, group) for group in (1, 2))
    http_get = concat(
        lit("GET /"), path, lit(" HTTP/1.1\r\nHost: "), host, lit(BLANK_LINE)
    )
    request = build_record(
        "request",
        "request",
        http_get,
        "Content-Type: application/http; msgtype=request",
    )

    http_head = concat(
        lit(
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
        ),
        F.length("payload").cast("string"),
        lit(BLANK_LINE),
    )
    response_fields = (
        concat(lit("WARC-Concurrent-To: "), build_record_id("request")),
        concat(lit("WARC-Payload-Digest: sha256:"), "digest"),
        "Content-Type: application/http; msgtype=response",
    )
    http_response = concat(http_head, col("payload").cast("string"))
    response = build_record("response", "answer", http_response, *response_fields)
    revisit = build_record(
        "revisit",
        "answer",
        http_head,
        f"WARC-Profile: {REVISIT_PROFILE}",
        concat(lit("WARC-Refers-To: "), build_record_id("answer", "original.capture")),
        concat(lit("WARC-Refers-To-Target-URI: "), "original.uri"),
        f"WARC-Refers-To-Date: {date}",
        *response_fields,
    )

    page_id = concat(lit("page-id: "), col("page_id").cast("string"), lit("\r\n"))
    metadata = build_record(
        "metadata",
        "metadata",
        coalesce(page_id, lit("")),
        concat(lit("WARC-Concurrent-To: "), build_record_id("answer")),
        "Content-Type: application/warc-fields",
    )
    is_revisit = col("original.capture") != col("capture")
    return [request, when(is_revisit, revisit).otherwise(response), metadata]


def _gzip_members(records: pa.Array) -> pa.Array:
    """Compress each record into a gzip member and strip the trailing NUL byte.

    The text writer restores that byte as its line separator. A member ends with the most
    significant byte of its uncompressed size, so if that is nonzero an empty member is appended.
    """

    def gzip(data: bytes) -> bytes:
        return zlib.compress(data, COMPRESSION_LEVEL, wbits=16 + zlib.MAX_WBITS)

    members = map(gzip, records.to_pylist())
    return pa.array(
        (member + gzip(b"") if member[-1] else member)[:-1] for member in members
    )


def _parse_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse records from blank-line-delimited chunks, which must arrive in order, file by file."""
    rows = (
        (archive, chunk)
        for batch in batches
        for archive, text in zip(
            batch[0].to_pylist(), batch[1].to_pylist(), strict=True
        )
        for chunk in text.split(BLANK_LINE.encode())
    )
    buffer, buffered_bytes = [], 0
    for archive, archive_rows in groupby(rows, itemgetter(0)):
        chunks = map(itemgetter(1), archive_rows)
        for header in filter(bytes.strip, chunks):
            buffer.append({"archive": archive, **_parse_record(header, chunks)})
            buffered_bytes += len(header) + len(buffer[-1]["payload"])
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)


def _parse_record(header: bytes, chunks: Iterator[bytes]) -> dict:
    """Parse the record starting at `header`, consuming `chunks` to cover its Content-Length."""
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.lstrip().decode(errors="replace"))
    version, *lines = unfolded.split("\r\n")
    record = {"concurrent_to": []}
    for name, _, value in (line.partition(":") for line in lines):
        if name.lower() == "warc-concurrent-to":
            record["concurrent_to"].append(value.strip())
        elif column := _COLUMNS_BY_FIELD.get(name.lower()):
            record[column] = value.strip()
    if not version.startswith("WARC/") or not re.fullmatch(
        "[0-9]{1,18}", record.get("length", "")
    ):
        return {"payload": header, "intact": False}

    length = int(record["length"])
    blank_line = BLANK_LINE.encode()
    data = bytearray()
    while len(data) < length and (chunk := next(chunks, None)) is not None:
        data += chunk + blank_line
    record["intact"] = len(data) >= length and not data[length:].strip()
    record["payload"] = bytes(data[:length])
    if record.get("content_type", "").startswith("application/http"):
        http_head, _, record["payload"] = record["payload"].partition(blank_line)
        record["http_head"] = http_head.decode(errors="replace")
    return record
