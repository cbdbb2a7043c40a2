"""Parse user-uploaded files, stored as one row per physical line. Each file has its own header.

Headers are resolved to column positions in a DataFrame, so one job can process any number of uploads and a large
upload is distributed across tasks. An invalid upload is rejected without affecting the others.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from patronage.functions.expressions import (
    array_of,
    evaluate_once,
    finite_or_null,
    literal,
    aliased_columns,
)
from patronage.operators.combine import join_lookup
from patronage.operators.sales import UNKNOWN_COUNTRY
from patronage.runtime import materialize, repartition_small_scan

Aliases = Mapping[str, Sequence[str]]

# Accepted header names for each field, in order of preference.
ORDER_ALIASES: Aliases = {
    "invoice": ("invoice", "invoiceno"),
    "quantity": ("quantity", "qty"),
    "date": ("invoicedate", "date"),
    "price": ("price", "unitprice"),
    "customer": ("customer id", "customerid", "custid", "customer"),
    "country": ("country",),
}
TRIAL_ALIASES: Aliases = {
    "arm": ("treatment_flg", "treatment", "treat", "is_treated", "group", "w"),
    "outcome": (
        "converted",
        "conversion",
        "target",
        "outcome",
        "response",
        "purchase",
        "bought",
        "y",
    ),
    "value": (
        "value_proxy",
        "value",
        "monetary",
        "clv",
        "spend",
        "revenue",
        "amount",
        "sales",
    ),
    "score": ("uplift_score", "uplift", "score", "tau", "cate"),
}
ORDER_REQUIRED = ("quantity", "date", "price", "customer")
TRIAL_REQUIRED = ("arm", "outcome")

# Patterns for a CSV cell with its trailing comma, an unsigned number, and the two accepted timestamp formats.
_CELL_PATTERN = r'( *+"[^"]*+(?:""[^"]*+)*+" *+|[^,]*+),'
_DECIMAL_PATTERN = r"[0-9]+(\.[0-9]+)?"
_ISO_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-5][0-9]:[0-5][0-9])?\z"
)
_US_TIME_PATTERN = (
    r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4}) ([0-9]{1,2}:[0-5][0-9])\z"
)


def detect_order_layouts(uploads: DataFrame) -> DataFrame:
    """Return each field's position and header per order file, with a rejection reason if the file is unusable."""
    return _detect_layouts(uploads, ORDER_ALIASES, ORDER_REQUIRED, partial_match=False)


def detect_trial_layouts(uploads: DataFrame) -> DataFrame:
    """Like ``detect_order_layouts`` for experiment files, but fall back to a header that contains an alias."""
    return _detect_layouts(uploads, TRIAL_ALIASES, TRIAL_REQUIRED, partial_match=True)


def parse_order_lines(uploads: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse usable order files, keeping lines with a customer, a valid date and a positive quantity and price."""
    unsigned_pattern = literal(rf"\A{_DECIMAL_PATTERN}\z")
    iso_time_expr = (
        f"CASE WHEN date RLIKE {literal(_ISO_TIME_PATTERN)} THEN date "
        f"WHEN date RLIKE {literal(_US_TIME_PATTERN)} THEN regexp_replace(date, {literal(_US_TIME_PATTERN)}, '$3-$1-$2 $4') END"
    )
    fields_df = _fields(uploads, layouts, ORDER_ALIASES)
    typed_df = fields_df.filter(
        f"customer != '' AND quantity RLIKE {unsigned_pattern} AND price RLIKE {unsigned_pattern}"
    ).select(
        "upload_id",
        "line_no",
        "invoice",
        "country",
        evaluate_once(
            customer_ref="if(endswith(customer, '.0'), left(customer, length(customer) - 2), customer)",
            order_time=f"try_cast({iso_time_expr} AS timestamp_ntz)",
            quantity="try_cast(quantity AS double)",
            price="try_cast(price AS double)",
        ),
    )
    valid_df = typed_df.filter(
        "order_time IS NOT NULL AND quantity > 0 AND price > 0 AND quantity * price < double('inf')"
    )
    epoch_millis_expr = (
        "1000 * bigint(order_time - TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    )
    return valid_df.selectExpr(
        "upload_id",
        "line_no",
        "customer_ref",
        f"coalesce(invoice, concat(customer_ref, '|', {epoch_millis_expr})) AS invoice",
        "order_time",
        "quantity",
        "price",
        "quantity * price AS revenue",
        f"coalesce(nullif(country, ''), '{UNKNOWN_COUNTRY}') AS country",
    )


def parse_trial_lines(uploads: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse usable experiment files, keeping lines whose arm is 0 or 1. Unparseable numbers default to 0."""
    signed_pattern = literal(rf"\A-?{_DECIMAL_PATTERN}\z")

    def parse_number_expr(cell: str) -> str:
        digits_expr = (
            f"regexp_extract(translate({cell}, ', ', ''), {signed_pattern}, 0)"
        )
        return f"if({cell} IS NULL, NULL, coalesce({finite_or_null(f'try_cast({digits_expr} AS double)')}, 0D))"

    typed_df = _fields(uploads, layouts, TRIAL_ALIASES).select(
        "upload_id",
        "line_no",
        evaluate_once(**{field: parse_number_expr(field) for field in TRIAL_ALIASES}),
    )
    return typed_df.filter("arm IN (0, 1)").selectExpr(
        "upload_id",
        "line_no",
        "int(arm) AS treatment_flg",
        "int(outcome > 0) AS target_flg",
        "coalesce(value, 1D) AS client_value",
        "score",
    )


def build_upload_report(
    uploads: DataFrame, layouts: DataFrame, valid_lines: DataFrame
) -> DataFrame:
    """Summarize each upload: submitted and valid line counts, each field's matched header, and any rejection reason."""
    upload_stats = uploads.groupBy("upload_id").agg(
        *aliased_columns(n_sent="count_if(line_no > 0)", has_header="any(line_no = 0)")
    )
    counts = upload_stats.join(
        valid_lines.groupBy("upload_id").count(), "upload_id", "left"
    )
    reason_expr = "coalesce(if(has_header, rejection, 'no header line'), if(count IS NULL, 'no valid lines', NULL))"
    return counts.join(layouts, "upload_id", "left").select(
        "upload_id",
        "n_sent",
        *aliased_columns(
            n_kept="coalesce(count, 0)", reason=reason_expr, accepted="reason IS NULL"
        ),
        *(column for column in layouts.columns if column.endswith("_header")),
    )


def _split_cells_expr() -> str:
    quoted_split_expr = (
        f"regexp_extract_all(line_text || ',', {literal(_CELL_PATTERN)})"
    )
    return (
        f"""if(contains(line_text, '"'), {quoted_split_expr}, split(line_text, ','))"""
    )


def _unquote_expr(cell: str) -> str:
    trimmed = f"trim({cell})"
    return f"""if({trimmed} LIKE '"%"', trim(replace(substr({trimmed}, 2, length({trimmed}) - 2), '""', '"')), {trimmed})"""


def _detect_layouts(
    uploads: DataFrame, aliases: Aliases, required: Sequence[str], partial_match: bool
) -> DataFrame:
    def position_expr(names: Sequence[str]) -> str:
        matches_expr = (
            f"transform({literal(names)}, name -> array_position(headers, name))"
        )
        if partial_match:
            contains_alias_expr = "transform(headers, header -> contains(header, name))"
            matches_expr += f" || transform({literal(names)}, name -> array_position({contains_alias_expr}, true))"
        return f"int(get(array_remove({matches_expr}, 0L), 0)) - 1"

    headers = uploads.filter("line_no = 0").select(
        "upload_id",
        *aliased_columns(
            headers=f"transform({_split_cells_expr()}, cell -> lower({_unquote_expr('cell')}))"
        ),
    )
    positions = headers.select(
        "*",
        *aliased_columns(
            **{f"{field}_at": position_expr(names) for field, names in aliases.items()}
        ),
    )
    missing_fields_expr = array_of(
        f"if({field}_at IS NULL, '{field}', NULL)" for field in required
    )
    layouts = positions.select(
        "*",
        *aliased_columns(
            **{f"{field}_header": f"get(headers, {field}_at)" for field in aliases}
        ),
        *aliased_columns(
            rejection=f"'missing columns: ' || nullif(concat_ws(', ', {missing_fields_expr}), '')"
        ),
    )
    return materialize(layouts.drop("headers"))


def _fields(uploads: DataFrame, layouts: DataFrame, aliases: Aliases) -> DataFrame:
    """Extract each line's fields as strings: empty if the line is too short, null if the file lacks the column."""
    valid_layouts = layouts.filter("rejection IS NULL").select(
        "upload_id", *(f"{field}_at" for field in aliases)
    )
    records = repartition_small_scan(
        uploads.filter("line_no > 0 AND line_text != ''"), "upload_id", "line_no"
    )
    lines = join_lookup(records, valid_layouts, ["upload_id"])
    field_exprs = {
        field: f"if({field}_at IS NULL, NULL, coalesce({_unquote_expr(f'get(cells, {field}_at)')}, ''))"
        for field in aliases
    }
    return lines.selectExpr("*", f"{_split_cells_expr()} AS cells").select(
        "upload_id", "line_no", evaluate_once(**field_exprs)
    )
