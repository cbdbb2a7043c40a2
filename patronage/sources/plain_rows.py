"""Fast path for plain worksheet rows, where every cell has a reference and values are numbers or shared string indices.

Nearly all fragments of a large sheet have this regular format, which needs no XML parser. Cells are never exploded
into rows. Instead, each fragment is joined with the shared strings it references and parsed directly into columns.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from patronage.functions.expressions import literal, aliased_columns
from patronage.operators.combine import join_lookup

_VALUE_PATTERN = r'(?: t="s"><v>\d{1,9}+|(?: t="n")?+><v>[\w.+-]++)</v></c>'
_CELL_PATTERN = rf'<c r="[A-Z]{{1,3}}+\d++"(?: s="\d++")?+(?:{_VALUE_PATTERN}|/>)'
_ROWS_PATTERN = rf'\A(?:<row(?: [a-z][\w:]*+="[\w.: ]*+")*+(?:>(?:{_CELL_PATTERN})*+</row>|/>)[ \t\r\n]*+)++\z'
# True if a fragment's ``xml`` consists entirely of plain rows and contains at least one value.
IS_PLAIN = f"contains(xml, '<v>') AND regexp_like(xml, {literal(_ROWS_PATTERN)})"

_SHARED_STRING_INDEX_PATTERN = r' t="s"><v>(\d+)'
_CELL_PARTS_PATTERN = (
    r'^(?P<letters>[A-Z]+)[^t>]*(?P<shared>t="s")?[^>]*><v>(?P<value>[^<]+)'
)
_FRAGMENT_KEY = ["book", "sheet_name", "first_item"]


def parse_plain_rows(
    fragments: DataFrame,
    shared_strings: DataFrame,
    headers: DataFrame,
    fields: Sequence[str],
    n_partitions: int,
) -> DataFrame:
    """Parse rows with a value in any mapped column. At most one of ``<field>_number`` and ``<field>_text`` is set.

    The ``lost`` column flags rows that reference a shared string missing from their workbook.
    """
    indices_expr = f"array_distinct(cast(regexp_extract_all(xml, {literal(_SHARED_STRING_INDEX_PATTERN)}) AS array<bigint>))"
    # References are deduplicated per fragment, so even the most frequent string does not skew the join.
    string_refs = fragments.selectExpr(
        *_FRAGMENT_KEY, f"explode({indices_expr}) AS string_no"
    )
    string_refs, string_lookup = (
        df.repartition(n_partitions, "book", "string_no")
        for df in (string_refs, shared_strings)
    )
    resolved = string_refs.join(
        string_lookup.hint("shuffle_hash"), ["book", "string_no"]
    ).repartition(n_partitions, *_FRAGMENT_KEY)
    fragment_strings = resolved.groupBy(*_FRAGMENT_KEY).agg(
        *aliased_columns(strings="collect_list(struct(string_no, text))")
    )
    layouts = headers.groupBy(*_FRAGMENT_KEY[:2]).agg(
        *aliased_columns(columns="collect_list(struct(field, column))")
    )
    with_layouts = join_lookup(fragments, layouts, _FRAGMENT_KEY[:2]).repartition(
        n_partitions, *_FRAGMENT_KEY
    )
    enriched = with_layouts.join(
        fragment_strings.hint("shuffle_hash"), _FRAGMENT_KEY, "left"
    )
    fields_ddl = "".join(
        f", {field}_number string, {field}_text string" for field in fields
    )
    schema = f"book bigint, sheet_name string, epoch string, row_no bigint, lost boolean{fields_ddl}"
    return enriched.select(
        *_FRAGMENT_KEY, "epoch", "xml", "columns", "strings"
    ).mapInArrow(partial(_cut, fields), schema)


def _cut(
    fields: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for fragment in (
        batch.slice(offset, 1) for batch in batches for offset in range(len(batch))
    ):
        tokens = pc.split_pattern(fragment["xml"], '<c r="').flatten()
        row_indices = np.cumsum(pc.count_substring(tokens, "<row").to_numpy())[:-1] - 1
        letters, cell_types, values = pc.extract_regex(
            tokens[1:], _CELL_PARTS_PATTERN
        ).flatten()
        is_shared, n_rows = (
            pc.not_equal(cell_types, "")
            .fill_null(False)
            .to_numpy(zero_copy_only=False),
            row_indices[-1] + 1,
        )
        string_ids, string_values = fragment["strings"].flatten().flatten()
        column_by_field = {
            header["field"]: header["column"]
            for header in fragment["columns"][0].as_py()
        }

        field_arrays = {}
        has_value = np.zeros(n_rows, bool)
        has_missing_string = np.zeros(n_rows, bool)
        for field in fields:
            field_cell_indices = pc.indices_nonzero(
                pc.equal(letters, _column_letters(column_by_field.get(field, 0)))
            ).to_numpy()
            cell_by_row = np.full(n_rows, -1)
            cell_by_row[row_indices[field_cell_indices]] = field_cell_indices
            shared_mask = (cell_by_row >= 0) & is_shared[cell_by_row]
            lookup_indices = pc.index_in(
                values.take(pa.array(cell_by_row, mask=~shared_mask)).cast(pa.int64()),
                string_ids,
            )
            field_arrays[f"{field}_number"] = values.take(
                pa.array(cell_by_row, mask=(cell_by_row < 0) | shared_mask)
            )
            field_arrays[f"{field}_text"] = string_values.take(lookup_indices)
            has_value |= cell_by_row >= 0
            has_missing_string |= shared_mask & lookup_indices.is_null().to_numpy(
                zero_copy_only=False
            )
        sheet_arrays = {
            name: pa.repeat(fragment[name][0], n_rows)
            for name in ("book", "sheet_name", "epoch")
        }
        row_numbers = fragment["first_item"][0].as_py() + np.arange(n_rows)
        yield pa.record_batch(
            sheet_arrays
            | {"row_no": row_numbers, "lost": has_missing_string}
            | field_arrays
        ).filter(has_value)


def _column_letters(column: int) -> str:
    """Convert a 1-based column index to its spreadsheet letters."""
    letters = ""
    while column > 0:
        column, remainder = divmod(column - 1, 26)
        letters = chr(ord("A") + remainder) + letters
    return letters
