"""Read and write WARC 1.1 archives (ISO 28500) as a chunked record table, keyed by record ID and chunk number.

All I/O goes through Spark's text writer and reader, so archives can be stored on any filesystem Spark supports. Each
record is a separate gzip member. Payloads larger than one chunk use HTTP chunked transfer encoding, which limits every
line, and therefore every row and buffer, to one chunk regardless of record size. For archives written by other tools,
the longest line must fit in a row.
"""

import gzip
import hashlib
import io
import math
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import count, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronage.functions.expressions import literal, aliased_columns
from patronage.llm.execution import (
    SLICE_SIZE,
    column,
    row_identity,
    settle,
    slice_by_size,
    sanitize_text,
)
from patronage.operators.combine import create_small_dataframe, union_by_name
from patronage.sources.files import as_pattern, list_files, rename

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 256 << 20

_LINE_END = "\r\n"
# The text writer appends a separator to every row, so the stream is split where that byte already occurs.
_SEPARATOR = b"\0"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CHUNKS_SCHEMA = (
    "archive string, record_id string, chunk_no bigint, data binary, bytes_so_far bigint, digest_so_far string,"
    " fields map<string, string>"
)


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated, is not valid WARC, or has a payload digest mismatch."""


def write_pages(
    pages: DataFrame,
    output_dir: str,
    revisit_bytes: int = 100,
    chunk_bytes: int = CHUNK_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> DataFrame:
    """Write one WARC record per row to a new subdirectory and return each archive's ``path`` and ``n_bytes``.

    Payloads of at least ``revisit_bytes`` are deduplicated: the row with the smallest ID becomes the response record
    and the rest become revisit records. Payloads are chunked and shuffled once by record ID, so heavily duplicated
    payloads do not cause skew. Each archive holds about ``archive_bytes`` uncompressed, or less if that improves
    parallelism.

    Null payloads are written as empty, null or empty URLs as ``about:blank``, and null IDs are omitted from the header
    and sort last. Duplicate rows get separate records, one of which is the response. Other columns are ignored, and an
    empty DataFrame produces no archives.
    """
    payload = coalesce(column(payload_column).cast("binary"), lit(b""))
    url = sanitize_text(url_column)
    keyed = pages.select(row_identity(id_column, url, payload), url, payload).toDF(
        "page", "url", "payload"
    )
    is_small = f"length(payload) < {revisit_bytes}"
    payload_cols = aliased_columns(
        size="length(payload)",
        digest="sha2(payload, 256)",
        small=f"if({is_small}, payload, NULL)",
    )
    page_metadata = settle(keyed.groupBy("page", "url", *payload_cols).count())
    observation = Observation()
    records = _build_records(
        page_metadata, captured_at or datetime.now(UTC), chunk_bytes
    )
    records = settle(
        records.observe(
            observation,
            *aliased_columns(
                n_bytes="coalesce(sum(octet_length(head) + stored_bytes), 0)"
            ),
        )
    )

    large_payloads = keyed.where(f"NOT {is_small}").selectExpr(
        f"{_record_id('page', '1L')} AS record_id", "payload"
    )
    payloads = large_payloads.union(records.select("record_id", "small")).where(
        "length(payload) > 0"
    )
    chunks = payloads.selectExpr(
        "*",
        f"explode(sequence(0L, (length(payload) - 1) div {chunk_bytes})) AS chunk_no",
    )
    rows = union_by_name(
        [
            records.selectExpr(
                "record_id", "-1L AS chunk_no", "binary(head) AS data", "stored_bytes"
            ),
            chunks.selectExpr(
                "record_id",
                "chunk_no",
                f"substring(payload, int(1 + chunk_no * {chunk_bytes}), {chunk_bytes}) AS data",
            ),
        ]
    )
    spark = pages.sparkSession
    n_bytes = observation.get["n_bytes"]
    target_dir = f"{output_dir}/{uuid.uuid4().hex}"
    n_partitions = max(
        math.ceil(n_bytes / archive_bytes),
        min(spark.sparkContext.defaultParallelism, n_bytes // chunk_bytes),
        1,
    )
    sorted_rows = rows.repartition(n_partitions, "record_id").sortWithinPartitions(
        "record_id", "chunk_no"
    )
    text_rows = sorted_rows.mapInArrow(
        lambda batches: _bytes_to_text_rows(_compress_records(batches, chunk_bytes)),
        "piece binary",
    )
    text_rows.select(col("piece").cast("string")).write.text(
        target_dir, compression="none", lineSep=_SEPARATOR.decode()
    )
    part_files = sorted(
        (path, size)
        for path, size, _ in list_files(spark, target_dir)
        if size and path.endswith(".txt")
    )
    archives = (
        {"path": rename(spark, path, f"{index:06}.warc.gz"), "n_bytes": size}
        for index, (path, size) in enumerate(part_files)
    )
    return create_small_dataframe(spark, archives, "path string, n_bytes bigint")


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the plain or gzip archives in the ``path`` column into a chunked record table, one task per archive.

    Each row has ``archive``, ``record_id``, ``chunk_no``, ``data``, and the payload's running size (``bytes_so_far``)
    and SHA-256 digest (``digest_so_far``). Only a record's last row has the header ``fields``, with lowercase names.
    HTTP headers and transfer encoding are stripped from the payload, and an empty payload yields one empty chunk.
    A corrupt archive fails the read.
    """
    paths = {path for (path,) in archives.select("path").dropna().collect()}
    schema = StructType.fromDDL(_CHUNKS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_lines(files: Iterable[str]) -> DataFrame:
        reader = archives.sparkSession.read.options(
            lineSep="\n", ignoreCorruptFiles=False
        )
        sort_key = struct(
            "_metadata.file_block_start", monotonically_increasing_id()
        ).alias("order")
        return reader.text(sorted(map(as_pattern, files))).select(
            *aliased_columns(archive="_metadata.file_path", line="binary(value)"),
            sort_key,
        )

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path, segments in groupby(_concat_lines_by_archive(batches), itemgetter(0)):
            for row in _read_archive(
                path, _open_byte_stream(data for _, data in segments), chunk_bytes
            ):
                rows.append(row)
                buffered_bytes += len(row["data"]) + 1024
                if buffered_bytes >= SLICE_SIZE:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    # Spark never splits gzip files but may split uncompressed ones, so those lines are regrouped and sorted.
    gzip_paths = {path for path in paths if path.endswith(".gz")}
    line_dfs = []
    if gzip_paths:
        line_dfs.append(read_lines(gzip_paths))
    if plain_paths := paths - gzip_paths:
        line_dfs.append(
            read_lines(plain_paths)
            .repartition(len(plain_paths), "archive")
            .sortWithinPartitions("archive", "order")
        )
    chunk_dfs = (
        df.drop("order").mapInArrow(parse_partition, schema) for df in line_dfs
    )
    return union_by_name(
        [create_small_dataframe(archives.sparkSession, [], _CHUNKS_SCHEMA), *chunk_dfs]
    )


def summarize_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record with ``record_id``, ``page_id``, ``url``, ``record_type``, payload size and digest.

    Revisit records take ``payload_bytes`` and ``payload_digest`` from the record they reference, whose page ID is
    returned as ``refers_to``. All three are null if the referenced record is not in ``chunks``.
    """
    records = settle(
        chunks.where("fields IS NOT NULL").select(
            "record_id",
            *aliased_columns(
                page_id="url_decode(fields['warc-page-id'])",
                url="fields['warc-target-uri']",
                record_type="fields['warc-type']",
                original="if(record_type = 'revisit', nvl(fields['warc-refers-to'], ''), NULL)",
                payload_bytes="bytes_so_far",
                payload_digest="digest_so_far",
            ),
        )
    )
    non_revisits = records.where("original IS NULL")
    payload_cols = ["payload_bytes", "payload_digest"]
    originals = non_revisits.selectExpr(
        "record_id AS original", "page_id AS refers_to", *payload_cols
    )
    revisits = (
        records.where("original IS NOT NULL")
        .drop(*payload_cols)
        .join(originals, "original", "left")
    )
    return union_by_name([non_revisits, revisits]).drop("original")


def _record_id(page: str, copy_no: str) -> str:
    """Build SQL for a name-based UUID, so a record's chunks and revisits can derive the same ID independently."""
    name_hash = (
        f"md5(concat_ws(' ', {page}.unnamed, {page}.id, {page}.content, {copy_no}))"
    )
    return f"regexp_replace({name_hash}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.+)', '<urn:uuid:$1-$2-3$3-8$4-$5>')"


def _target_uri(url: str) -> str:
    escaped = (
        f"replace(replace(replace({url}, ' ', '%20'), '\\r', '%0D'), '\\n', '%0A')"
    )
    return f"if({url} = '', 'about:blank', {escaped})"


def _header(first_line: str, fields: dict[str, str]) -> str:
    """Build SQL for a header block, omitting null fields."""
    lines = [
        literal(first_line),
        *(f"'{name}: ' || {value}" for name, value in fields.items()),
        "''",
        "''",
    ]
    return f"concat_ws({literal(_LINE_END)}, {', '.join(lines)})"


def _build_records(
    page_metadata: DataFrame, captured_at: datetime, chunk_bytes: int
) -> DataFrame:
    """Return one row per record with its ID, headers, stored payload size and, if small, the payload itself."""
    large_pages = page_metadata.where("small IS NULL")
    originals = settle(
        large_pages.groupBy("digest").agg(
            *aliased_columns(original="min(struct(page, url))")
        )
    )
    pages = union_by_name(
        [
            large_pages.join(originals, "digest"),
            page_metadata.where("small IS NOT NULL"),
        ]
    )
    http_headers = {
        "Content-Type": "'text/html; charset=utf-8'",
        "Content-Length": f"if(stored_bytes > {chunk_bytes}, NULL, size)",
        "Transfer-Encoding": f"if(stored_bytes > {chunk_bytes}, 'chunked', NULL)",
    }
    last_chunk_bytes = f"(stored_bytes - 1) % {chunk_bytes} + 1"
    framing_bytes = f"(stored_bytes - 1) div {chunk_bytes} * {len(f'{chunk_bytes:x}') + 4} + length(hex({last_chunk_bytes})) + 4"
    encoding_overhead = f"if(stored_bytes > {chunk_bytes}, {framing_bytes} + {len(_encode_http_chunk(b''))}, 0)"
    records = pages.selectExpr("*", "explode(sequence(1L, count)) AS copy").select(
        "*",
        *aliased_columns(
            revisits="small IS NULL AND (page != original.page OR copy > 1)",
            record_id=_record_id("page", "copy"),
            stored_bytes="if(revisits, 0L, size)",
            http=_header("HTTP/1.1 200 OK", http_headers),
        ),
    )
    revisit_fields = {
        "WARC-Profile": "'http://netpreserve.org/warc/1.1/revisit/identical-payload-digest'",
        "WARC-Refers-To": _record_id("original.page", "1L"),
        "WARC-Refers-To-Target-URI": _target_uri("original.url"),
    }
    fields = {
        "WARC-Type": "if(revisits, 'revisit', 'response')",
        "WARC-Record-ID": "record_id",
        "WARC-Date": f"'{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}'",
        "WARC-Target-URI": _target_uri("url"),
        "WARC-Page-ID": "url_encode(string(page.id))",
        "WARC-Payload-Digest": "'sha256:' || digest",
        **{
            name: f"if(revisits, {value}, NULL)"
            for name, value in revisit_fields.items()
        },
        "Content-Type": "'application/http; msgtype=response'",
        "Content-Length": f"(length(http) + stored_bytes + {encoding_overhead})",
    }
    return records.selectExpr(
        "record_id",
        f"{_header('WARC/1.1', fields)} || http AS head",
        "stored_bytes",
        "small",
    )


def _encode_http_chunk(data: bytes) -> bytes:
    """Encode one chunk with HTTP chunked transfer encoding. An empty chunk terminates the payload."""
    return b"%x\r\n%b\r\n" % (len(data), data)


def _compress_records(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[bytes]:
    """Yield gzip-compressed records, skipping revisit payloads and duplicate chunks from repeated rows."""
    for record_id, rows in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("record_id")
    ):
        header = next(rows)
        compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_WBITS)
        yield compressor.compress(header["data"])
        remaining_bytes = header["stored_bytes"]
        next_chunk_no = 0
        encode = _encode_http_chunk if header["stored_bytes"] > chunk_bytes else bytes
        for row in rows:
            if remaining_bytes and row["chunk_no"] == next_chunk_no:
                yield compressor.compress(encode(row["data"]))
                remaining_bytes = remaining_bytes - len(row["data"])
                next_chunk_no = next_chunk_no + 1
        if remaining_bytes != 0:
            raise RuntimeError(
                f"the pages changed while record {record_id} was being written"
            )
        yield compressor.compress(
            encode(b"") + 2 * _LINE_END.encode()
        ) + compressor.flush()


def _bytes_to_text_rows(stream: Iterable[bytes]) -> Iterator[pa.RecordBatch]:
    """Split a byte stream into rows from which the text writer reproduces the exact bytes.

    An empty gzip member is appended if the stream does not end with the separator.
    """
    buffer = bytearray()
    for data in stream:
        buffer += data
        if len(buffer) > CHUNK_BYTES and _SEPARATOR in data:
            row_bytes, _, buffer = buffer.rpartition(_SEPARATOR)
            yield pa.record_batch({"piece": [bytes(row_bytes)]})
    if buffer:
        buffer += b"" if buffer.endswith(_SEPARATOR) else gzip.compress(b"", mtime=0)
        yield pa.record_batch({"piece": [bytes(buffer[:-1])]})


def _concat_lines_by_archive(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_size(batch["line"])
    ):
        runs = pc.run_end_encode(rows["archive"])
        lines = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], rows["line"])
        for path, data in zip(
            runs.values.to_pylist(), pc.binary_join(lines, b"\n").to_pylist()
        ):
            yield path, data + b"\n"


class _ByteIteratorReader(io.RawIOBase):
    def __init__(self, pieces: Iterable[bytes]):
        self._pieces = filter(None, pieces)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        self._rest = self._rest or memoryview(next(self._pieces, b""))
        size = min(len(buffer), len(self._rest))
        buffer[:size], self._rest = self._rest[:size], self._rest[size:]
        return size


def _open_byte_stream(pieces: Iterable[bytes]) -> BinaryIO:
    return io.BufferedReader(_ByteIteratorReader(pieces))


def _read_exactly(stream: BinaryIO, size: int) -> Iterator[bytes]:
    while size > 0:
        data = stream.read(min(size, CHUNK_BYTES))
        if not data:
            raise ValueError("a record is cut off")
        size -= len(data)
        yield data


def _decode_http_chunks(body: BinaryIO) -> Iterator[bytes]:
    """Decode HTTP chunked transfer encoding.

    Some crawlers decode the body but keep the header, so unchunked data is passed through.
    """
    line = body.readline(CHUNK_BYTES)
    while size_match := re.fullmatch(rb"([0-9a-fA-F]+)\s*(;.*)?\n", line):
        if not int(size_match[1], 16):
            return
        yield from _read_exactly(body, int(size_match[1], 16))
        body.readline(2)
        line = body.readline(CHUNK_BYTES)
    yield line
    yield from iter(lambda: body.read(CHUNK_BYTES), b"")


def _read_archive(path: str, stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    try:
        while version := stream.readline(64):
            if version.startswith(b"WARC/"):
                yield from (
                    {"archive": path} | chunk
                    for chunk in _read_record(stream, chunk_bytes)
                )
            elif version.strip():
                raise ValueError(f"expected a record, found {version!r}")
    except (ValueError, KeyError) as error:
        raise CorruptArchiveError(f"{path}: {error!r}") from error


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {"": ""}, ""
    while (line := stream.readline().decode(errors="replace")).strip():
        if line[0] in " \t":
            fields[name] += " " + line.strip()
        else:
            name = line.partition(":")[0].lower()
            fields[name] = line.partition(":")[2].strip()
    return {name: value for name, value in fields.items() if name}


def _read_record(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    fields = _read_fields(stream)
    record_id = fields["warc-record-id"]
    block = _open_byte_stream(_read_exactly(stream, int(fields["content-length"])))
    http_headers = (
        _read_fields(block)
        if fields.get("content-type", "").startswith("application/http")
        else {}
    )
    payload = (
        _open_byte_stream(_decode_http_chunks(block))
        if "chunked" in http_headers.get("transfer-encoding", "").lower()
        else block
    )

    declared_digest = re.fullmatch(
        "sha256:([0-9a-f]{64})", fields.get("warc-payload-digest", "")
    )
    digest = hashlib.sha256()
    size = 0
    next_chunk = payload.read(chunk_bytes)
    for chunk_no in count():
        data = next_chunk
        next_chunk = (
            payload.read(chunk_bytes) if len(next_chunk) == chunk_bytes else b""
        )
        digest.update(data)
        size += len(data)
        if (
            not next_chunk
            and declared_digest
            and fields["warc-type"] != "revisit"
            and declared_digest[1] != digest.hexdigest()
        ):
            raise ValueError(f"record {record_id} differs from its digest")
        chunk_metadata = {
            "bytes_so_far": size,
            "digest_so_far": digest.hexdigest(),
            "fields": None if next_chunk else fields,
        }
        yield {
            "record_id": record_id,
            "chunk_no": chunk_no,
            "data": data,
        } | chunk_metadata
        if not next_chunk:
            break
    while block.read1():
        pass
