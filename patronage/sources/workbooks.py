"""Read all worksheets of .xlsx workbooks (ECMA-376) into a single table.

A workbook is a ZIP archive of XML. One task decompresses it and splits its worksheets and shared strings into fragments
on row boundaries; the remaining work is distributed. Fragments are rebalanced and parsed with ``from_xml``, shared
strings are resolved with a join, and cells are mapped to columns using their sheet's header. Fragments that contain
only numbers and shared strings use the ``parse_plain_rows`` fast path.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Collection, Iterable, Iterator
from typing import BinaryIO
from urllib.parse import unquote
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, format_string, from_xml
from pyspark.sql.pandas.types import from_arrow_schema

from patronage.functions.expressions import literal, map_lookup, aliased_columns
from patronage.operators.combine import join_lookup, union_by_name
from patronage.runtime import (
    Limit,
    SizedCheckpoint,
    materialize,
    release_checkpoint,
    store,
)
from patronage.sources.files import get_size_bytes
from patronage.sources.plain_rows import IS_PLAIN, parse_plain_rows
from patronage.sources.schemas import HEADER_ALIASES, Schema
from patronage.sources.tables import (
    HEADER_PADDING,
    MissingInputError,
    conform_to_schema,
    header_key,
)

FRAGMENT_BYTES = Limit("spark.patronage.workbookFragmentBytes", 1 << 20)

_FRAGMENT_SCHEMA = pa.schema(
    (name, pa.int64() if name == "first_item" else pa.string())
    for name in ("file", "sheet_name", "epoch", "first_item", "xml", "damage")
)
_TEXT_SCHEMA = "t: string, r: array<struct<t: string>>"
_CELL_SCHEMA = f"_r: string, _t: string, v: string, is: struct<{_TEXT_SCHEMA}>"
_ITEMS_SCHEMA = f"si array<struct<{_TEXT_SCHEMA}>>, row array<struct<c: array<struct<{_CELL_SCHEMA}>>>>"
# The null sentinel is not a valid XML character, so no text is mistaken for null.
_XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "ignoreNamespace": "true",
    "nullValue": chr(0xFFFF),
}
_SHEET_KEY = ["book", "sheet_name"]
_FRAGMENTS_PER_TASK = 32
_POSITIVE_INTEGER_PATTERN = r"\A[1-9]\d*\z"
# Day 0 of each date system. The 1900 system treats 1900 as a leap year, so its first 59 days need one day added.
_EPOCH_1900 = "1899-12-30"
_EPOCH_1904 = "1904-01-01"


class CorruptWorkbookError(ValueError):
    """Raised when a file cannot be read as a workbook."""


def read_workbooks(
    spark: SparkSession, path: str, schema: Schema, optional: Collection[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Read the workbooks at a file, directory or glob path and return their data rows and per-sheet metadata.

    Rows have the declared columns plus ``book``, ``sheet_name`` and ``row_no``. Sheet metadata has ``file``, ``book``,
    ``sheet_name`` and the ``columns`` matched in the header row, ignoring order, case and padding. Blank sheets and
    rows are skipped, and unparseable values become null.

    Validation is eager: raises CorruptWorkbookError, or MissingInputError if a sheet lacks a required column.
    """
    is_plain_expr = f"sheet_name IS NOT NULL AND first_item > 0 AND {IS_PLAIN} AS plain"
    fragments = store(
        _read_xml_fragments(spark, path).selectExpr(
            "*", "xxhash64(file) AS book", is_plain_expr
        )
    )
    plain_df = fragments.rows.where("plain")
    parsed_df = materialize(_parse_fragments(fragments.rows.where("NOT plain")))
    _raise_on_violations(
        parsed_df.where("damage IS NOT NULL"),
        CorruptWorkbookError,
        "%s is damaged: %s",
        "file",
        "damage",
    )
    string_items = parsed_df.selectExpr(
        "book", "first_item", "posexplode(items.si) AS (place, item)"
    )
    shared_strings = store(
        string_items.selectExpr(
            "book",
            "first_item + place AS string_no",
            f"{_item_text_expr('item')} AS text",
        )
    )
    # Filter after materializing; predicate pushdown would otherwise compare every shared string with the headers.
    headers = materialize(_match_headers(parsed_df, shared_strings, schema)).dropna(
        subset="field"
    )
    sheets = _validate_sheets(
        parsed_df, plain_df, headers, [name for name in schema if name not in optional]
    )

    cells = join_lookup(
        _extract_cells(parsed_df, "items.row").where("row_no > 0"),
        headers,
        [*_SHEET_KEY, "column"],
    )
    is_timestamp_expr = map_lookup(
        "field",
        {name: True for name, dtype in schema.items() if dtype == "timestamp_ntz"},
        "false",
    )
    formatted_cells = cells.withColumn(
        "text",
        expr(
            f"if(kind = 'n', {_number_to_text_expr('text', is_timestamp_expr)}, text)"
        ),
    )
    row_aggs = aliased_columns(
        texts="map_from_entries(collect_list(struct(field, text)))",
        lost="any(kind = 's' AND text IS NULL)",
    )
    metadata_schema = {
        "book": "bigint",
        "sheet_name": "string",
        "row_no": "bigint",
        "lost": "boolean",
    }
    grouped_cells = (
        _resolve_shared_strings(formatted_cells, shared_strings)
        .groupBy(*_SHEET_KEY, "row_no")
        .agg(*row_aggs)
    )
    xml_rows = grouped_cells.select(
        *aliased_columns(**{name: f"texts['{name}']" for name in schema}),
        *metadata_schema,
    )

    n_partitions = max(
        spark.sparkContext.defaultParallelism, fragments.n_rows // _FRAGMENTS_PER_TASK
    )
    value_exprs = (
        f"coalesce({name}_text, {_number_to_text_expr(f'{name}_number', literal(dtype == 'timestamp_ntz'))})"
        for name, dtype in schema.items()
    )
    fast_path_rows = parse_plain_rows(
        plain_df, shared_strings.rows, headers, list(schema), n_partitions
    ).selectExpr(*value_exprs, *metadata_schema)
    rows = materialize(
        conform_to_schema(
            xml_rows.union(fast_path_rows), {**schema, **metadata_schema}, path
        )
    )
    for checkpoint_df in (fragments.rows, parsed_df, shared_strings.rows):
        release_checkpoint(checkpoint_df)
    _raise_on_violations(
        rows.where("lost").join(sheets, _SHEET_KEY),
        CorruptWorkbookError,
        "%s lacks some of its shared strings",
        "file",
    )
    return rows.drop("lost"), sheets


def _match_headers(
    parsed_df: DataFrame, shared_strings: SizedCheckpoint, schema: Schema
) -> DataFrame:
    """Map each declared ``field`` to the first matching ``column`` per sheet. Unmatched headers have a null field."""
    field_by_header = {
        header_key(alias): name
        for name in schema
        for alias in (name, HEADER_ALIASES.get(name, name))
    }
    field_expr = map_lookup(
        f"lower(regexp_replace(text, {literal(HEADER_PADDING)}, ''))", field_by_header
    )
    header_cells = _resolve_shared_strings(
        _extract_cells(parsed_df.where("first_item = 0"), "slice(items.row, 1, 1)"),
        shared_strings,
    )
    return header_cells.groupBy(*_SHEET_KEY, *aliased_columns(field=field_expr)).agg(
        *aliased_columns(column="min(column)")
    )


def _validate_sheets(
    parsed_df: DataFrame, plain_df: DataFrame, headers: DataFrame, required: list[str]
) -> DataFrame:
    non_empty_df = parsed_df.where(
        "exists(items.row, row -> exists(row.c, c -> c.v IS NOT NULL OR c.is IS NOT NULL))"
    )
    sheet_headers = (
        union_by_name(df.select("file", *_SHEET_KEY) for df in (non_empty_df, plain_df))
        .distinct()
        .join(headers, _SHEET_KEY, "left")
    )
    sheets = materialize(
        sheet_headers.groupBy("file", *_SHEET_KEY).agg(
            *aliased_columns(columns="collect_list(field)")
        )
    )
    missing_cols_df = sheets.selectExpr(
        "*", f"array_join(array_except({literal(required)}, columns), ', ') AS lacking"
    )
    message = "%s: sheet %s lacks the column(s) %s"
    _raise_on_violations(
        missing_cols_df.where("lacking != ''"),
        MissingInputError,
        message,
        "file",
        "sheet_name",
        "lacking",
    )
    return sheets


def _resolve_shared_strings(
    cells: DataFrame, shared_strings: SizedCheckpoint
) -> DataFrame:
    string_refs = cells.where("kind = 's'").selectExpr(
        "* EXCEPT (text)", "try_cast(text AS bigint) AS string_no"
    )
    resolved = join_lookup(
        string_refs, shared_strings, ["book", "string_no"], "left"
    ).drop("string_no")
    return cells.where("kind != 's'").unionByName(resolved)


def _raise_on_violations(
    violations: DataFrame, error_type: type[Exception], message: str, *columns: str
) -> None:
    if first_message := violations.select(
        F.min(format_string(message, *columns))
    ).first()[0]:
        raise error_type(first_message)


def _read_xml_fragments(spark: SparkSession, path: str) -> DataFrame:
    # Skip the tilde-prefixed lock files that spreadsheet applications create next to open workbooks.
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="[^~]*.{xlsx,XLSX,xlsm}", recursiveFileLookup=True
    )
    files_df = reader.load(path)
    input_paths = files_df.inputFiles()
    if not input_paths:
        raise MissingInputError(f"no workbooks in {path}")
    # Spark's scan silently skips zero-byte files.
    if files_df.count() < len(input_paths):
        raise CorruptWorkbookError(
            f"{next(file for file in map(unquote, input_paths) if not get_size_bytes(spark, file))} is empty"
        )
    fragment_bytes = FRAGMENT_BYTES.of(spark)

    def extract_fragments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for file, content in (
            pair for batch in batches for pair in zip(batch["path"], batch["content"])
        ):
            try:
                for fragment in _iter_fragments(
                    zipfile.ZipFile(io.BytesIO(content.as_py())), fragment_bytes
                ):
                    yield _to_fragment_batch(file.as_py(), *fragment, None)
            except (
                zipfile.BadZipFile,
                zlib.error,
                ElementTree.ParseError,
                EOFError,
                LookupError,
                ValueError,
            ) as error:
                yield _to_fragment_batch(
                    file.as_py(), None, None, 0, "", f"{type(error).__name__}: {error}"
                )

    return (
        files_df.select("path", "content")
        .mapInArrow(extract_fragments, from_arrow_schema(_FRAGMENT_SCHEMA))
        .hint("rebalance")
    )


def _parse_fragments(fragments: DataFrame) -> DataFrame:
    items = from_xml(
        expr("'<items>' || xml || '</items>'"),
        f"{_ITEMS_SCHEMA}, _corrupt_record string",
        _XML_OPTIONS,
    )
    return fragments.withColumn("items", items).select(
        *("file", *_SHEET_KEY, "epoch", "first_item", "items"),
        *aliased_columns(
            damage="if(items._corrupt_record IS NULL, damage, 'its XML is malformed')"
        ),
    )


def _to_fragment_batch(*values) -> pa.RecordBatch:
    return pa.record_batch([[value] for value in values], schema=_FRAGMENT_SCHEMA)


def _iter_fragments(
    archive: zipfile.ZipFile, fragment_bytes: int
) -> Iterator[tuple[str | None, str, int, str]]:
    """Yield (sheet name, epoch, first item index, XML) for each fragment. Shared strings have no sheet name."""

    def iter_relationships(part_path: str) -> Iterator[tuple[str, str, str]]:
        part_dir, name = posixpath.split(part_path)
        for rel in ElementTree.fromstring(
            archive.read(posixpath.join(part_dir, "_rels", f"{name}.rels"))
        ):
            target = posixpath.normpath(
                posixpath.join(part_dir, rel.attrib["Target"])
            ).lstrip("/")
            yield rel.attrib["Id"], posixpath.basename(rel.attrib["Type"]), target

    (workbook_path,) = (
        target
        for _, rel_type, target in iter_relationships("")
        if rel_type == "officeDocument"
    )
    workbook = ElementTree.fromstring(archive.read(workbook_path))
    uses_1904_epoch = any(
        props.get("date1904") in ("1", "true")
        for props in workbook.iterfind("{*}workbookPr")
    )
    sheet_names = {
        value: sheet.attrib["name"]
        for sheet in workbook.iterfind("{*}sheets/{*}sheet")
        for key, value in sheet.items()
        if key.endswith("}id")
    }
    relationships = list(iter_relationships(workbook_path))
    if missing_rel_ids := sheet_names.keys() - {rel_id for rel_id, *_ in relationships}:
        raise ValueError(f"sheet {sheet_names[min(missing_rel_ids)]} is missing")
    for rel_id, rel_type, target in relationships:
        if tags := {
            "worksheet": (b"sheetData", b"row"),
            "sharedStrings": (b"sst", b"si"),
        }.get(rel_type):
            with archive.open(target) as stream:
                for fragment in _iter_item_chunks(stream, *tags, fragment_bytes):
                    yield sheet_names.get(rel_id), (
                        _EPOCH_1904 if uses_1904_epoch else _EPOCH_1900
                    ), *fragment


def _iter_item_chunks(
    stream: BinaryIO, container_tag: bytes, item_tag: bytes, chunk_bytes: int
) -> Iterator[tuple[int, str]]:
    """Yield (first item index, XML) chunks of complete items. Regex matching is safe as text has no unescaped ``<``."""
    start_pattern = re.compile(rb"<(?:\w+:)?%b[\s/>]" % item_tag)
    end_pattern = re.compile(rb"</(?:\w+:)?%b\s*>" % container_tag)
    buffer, item_index = b"", 0
    while chunk := stream.read(chunk_bytes):
        buffer += chunk
        offsets = [match.start() for match in start_pattern.finditer(buffer)]
        if len(offsets) > 1 and not item_index:
            # Emit the first item (the header row in a worksheet) as a separate chunk.
            yield item_index, buffer[offsets[0] : offsets[1]].decode()
            buffer, offsets, item_index = (
                buffer[offsets[1] :],
                [offset - offsets[1] for offset in offsets[1:]],
                1,
            )
        if len(offsets) > 1:
            yield item_index, buffer[offsets[0] : offsets[-1]].decode()
            buffer, item_index = buffer[offsets[-1] :], item_index + len(offsets) - 1
    last_item = start_pattern.search(buffer)
    closing_tag = end_pattern.search(buffer)
    if last_item and closing_tag:
        yield item_index, buffer[last_item.start() : closing_tag.start()].decode()
    elif (
        last_item
        or ElementTree.fromstring(buffer).find(f".//{{*}}{item_tag.decode()}")
        is not None
    ):
        raise ValueError("a part is cut off or not in UTF-8")


def _extract_cells(fragments: DataFrame, rows_expr: str) -> DataFrame:
    """Return the cells that have a value, with a 1-based ``column``. Cells without a reference use their position."""
    exploded_rows = fragments.selectExpr(
        *_SHEET_KEY, "epoch", "first_item", f"posexplode({rows_expr}) AS (place, row)"
    )
    cells = exploded_rows.selectExpr(
        *_SHEET_KEY,
        "epoch",
        "first_item + place AS row_no",
        "posexplode(row.c) AS (position, cell)",
    )
    column_index_expr = " + ".join(
        f"{26**power} * (ascii(substr(letters, {3 - power})) - 64)"
        for power in range(3)
    )
    cell_cols = aliased_columns(
        letters="lpad(rtrim('0123456789', cell._r), 3, '@')",
        column=f"coalesce({column_index_expr}, position + 1)",
        kind="coalesce(cell._t, 'n')",
        text=f"CASE kind WHEN 'inlineStr' THEN {_item_text_expr('cell.is')}"
        f" WHEN 'str' THEN {_unescape_expr('cell.v')} ELSE cell.v END",
    )
    populated_cells = cells.where(
        "cell.is IS NOT NULL OR cell.v != '' OR cell._t = 'str'"
    ).where("NOT cell._t <=> 'e'")
    return populated_cells.select(*_SHEET_KEY, "epoch", "row_no", *cell_cols)


def _item_text_expr(item: str) -> str:
    """Build a SQL expression for a string item's plain text or concatenated rich text runs."""
    return _unescape_expr(f"concat_ws('', {item}.t, {item}.r.t)")


def _unescape_expr(text: str) -> str:
    """Build a SQL expression that decodes the ``_xHHHH_`` escapes used for characters not allowed in XML."""
    pattern = literal("_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")
    parts = f"split({text}, {pattern})"
    codes = f"regexp_extract_all({text}, {pattern})"
    character = "decode(unhex(code), 'UTF-16BE')"
    decoded_parts = (
        f"zip_with({parts}, {codes}, (part, code) -> concat_ws('', part, {character}))"
    )
    return f"if(contains({text}, '_x'), array_join({decoded_parts}, ''), {text})"


def _number_to_text_expr(text: str, is_timestamp_expr: str) -> str:
    """Build SQL that formats serial dates (to the millisecond) in timestamp columns, and integers elsewhere as digits."""
    number = f"try_cast({text} AS double)"
    days = f"if({number} BETWEEN 0 AND 3e6, {number} + int({number} < 60 AND epoch = '{_EPOCH_1900}'), NULL)"
    timestamp_text = f"string(timestampadd(MILLISECOND, bigint(round({days} * 864e5)), cast(epoch AS timestamp_ntz)))"
    number_text = f"if({number} % 1 = 0 AND abs({number}) < 1e15, string(bigint({number})), {text})"
    return f"CASE WHEN {is_timestamp_expr} THEN {timestamp_text} WHEN {text} RLIKE {literal(_POSITIVE_INTEGER_PATTERN)} THEN {text} ELSE {number_text} END"
