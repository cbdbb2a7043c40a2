"""Parse monthly histories serialized as text, such as ``[np.float64(12.5), 0, 3.0]``, into arrays."""

from pyspark.sql import DataFrame

from patronage.functions.expressions import (
    finite_or_null,
    literal,
    aliased_columns,
    unpivot_expressions,
)
from patronage.runtime import repartition_small_scan

MEASURES = ("revenue", "frequency", "aov")
EXPORTED_MONTHS = 19
RETAINED_MONTHS = 18

_NUMBER_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
_PLAIN_OR_NUMPY_NUMBER_PATTERN = (
    rf"(?:{_NUMBER_PATTERN}|np\.float64\({_NUMBER_PATTERN}\))"
)


def parse_cells(exports: DataFrame) -> DataFrame:
    """Parse each text cell into a full-length numeric array, or null if the cell is missing or invalid."""
    # Casting through decimal keeps counts above 2^53 exact; the double is only used to guard against extreme exponents.
    magnitude_expr = "abs(double(item))"
    truncated_expr = f"CASE WHEN {magnitude_expr} < 0.5 THEN 0L WHEN {magnitude_expr} < 1e19 THEN try_cast(item::decimal(38, 18) AS bigint) END"
    count_expr = f"coalesce(try_cast(item AS bigint), {truncated_expr})"
    array_cols = aliased_columns(
        revenue=f"cast({_list_items_expr('revenue_text', _PLAIN_OR_NUMPY_NUMBER_PATTERN)} AS array<double>)",
        frequency=f"transform({_list_items_expr('frequency_text', _NUMBER_PATTERN)}, item -> {count_expr})",
        aov=f"cast({_list_items_expr('aov_text', _PLAIN_OR_NUMPY_NUMBER_PATTERN)} AS array<double>)",
    )
    validated_exprs = {
        name: f"if(exists({name}, x -> {finite_or_null('double(x)')} IS NULL), NULL, {name})"
        for name in MEASURES
    }
    return (
        repartition_small_scan(exports, "customer_id")
        .select("customer_id", *array_cols)
        .select("customer_id", *aliased_columns(**validated_exprs))
    )


def sequences(cells: DataFrame, retained_months: int = RETAINED_MONTHS) -> DataFrame:
    """Truncate each parsed array to ``retained_months``. Invalid cells are zero-filled and counted in ``n_bad_cells``."""
    sequence_exprs = {
        f"{name}_seq": f"slice(coalesce({name}, array_repeat(0L, {EXPORTED_MONTHS})), 1, {retained_months})"
        for name in MEASURES
    }
    invalid_count_expr = " + ".join(f"int({name} IS NULL)" for name in MEASURES)
    return cells.select(
        "customer_id",
        *aliased_columns(**sequence_exprs, n_bad_cells=invalid_count_expr),
    )


def count_sequence_lengths(cells: DataFrame) -> DataFrame:
    """Count the parsed arrays by measure and length. Invalid cells have a null length."""
    lengths = cells.select(
        unpivot_expressions(
            "measure", "length", {name: f"array_size({name})" for name in MEASURES}
        )
    )
    return lengths.groupBy("measure", "length").agg(
        *aliased_columns(n_lists="count(*)")
    )


def _list_items_expr(text_col: str, item_pattern: str) -> str:
    """Build a SQL expression that splits a serialized list into numeric strings, or is null if it is malformed."""
    list_pattern = literal(
        rf"\A *+\[ *+(?:{item_pattern} *+(?:, *+{item_pattern} *+)*+)?\] *+\z"
    )
    stripped_expr = f"translate(replace({text_col}, 'np.float64', ''), '[]() ', '')"
    return f"CASE WHEN {text_col} RLIKE {list_pattern} THEN array_remove(split({stripped_expr}, ','), '') END"
