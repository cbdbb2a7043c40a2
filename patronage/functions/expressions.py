"""SQL expression builders shared by the operators. They take and return SQL strings, so they can be composed."""

import datetime
from collections.abc import Iterable, Mapping
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import expr

SEED = 42
Z_95 = 1.96


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg``. An expression may reference earlier aliases."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def literal(value) -> str:
    """Convert a Python scalar, list or dict to a typed SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    if isinstance(value, datetime.datetime):
        return f"TIMESTAMP_NTZ '{value}'"
    if isinstance(value, datetime.date):
        return f"DATE '{value}'"
    if isinstance(value, Mapping):
        return struct_of(**{name: literal(item) for name, item in value.items()})
    if isinstance(value, Iterable):
        return array_of(literal(item) for item in value)
    return str(value)


def array_of(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def struct_of(**fields: str) -> str:
    return (
        "named_struct("
        + ", ".join(f"'{name}', {sql}" for name, sql in fields.items())
        + ")"
    )


def explode_values(values: Iterable) -> str:
    """Explode a list of literals into one row per value."""
    return f"explode({literal(values)})"


def unpivot_expressions(
    name: str, value: str, expressions: Mapping[str, str]
) -> Column:
    """Unpivot to one row per expression, with its key in column ``name`` and its result in column ``value``."""
    entries = (
        struct_of(**{name: literal(key), value: sql})
        for key, sql in expressions.items()
    )
    return expr(f"inline({array_of(entries)})")


def evaluate_once(**expressions: str) -> Column:
    """Like ``aliased_columns``, but as a one-row generator, so Catalyst cannot inline costly SQL into later filters."""
    return expr(f"inline(array({struct_of(**expressions)}))")


def case_when(cases: Mapping, otherwise=None) -> str:
    """Build a CASE expression that returns the first key whose condition is true."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(key)}" for key, condition in cases.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def map_lookup(key: str, mapping: Mapping, otherwise: str = "NULL") -> str:
    """Build a CASE expression that looks up ``key`` in a small Python mapping."""
    branches = " ".join(
        f"WHEN {literal(map_key)} THEN {literal(value)}"
        for map_key, value in mapping.items()
    )
    return f"CASE {key} {branches} ELSE {otherwise} END" if mapping else otherwise


def round_to_cents(amount: str) -> str:
    """Round half up to cents. An epsilon absorbs floating-point summation error, so row order cannot affect ties."""
    return f"(rint(100 * ({amount}) + 5e-5 * signum({amount})) / 100 + 0D)"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def has_variation(value: str) -> str:
    """Aggregate: check whether any values differ. Unlike a variance check, this has no floating-point error."""
    return f"(min({value}) < max({value}))"


def leader(name: str, score: str, condition: str = "true") -> str:
    """Aggregate: return the name with the highest score, or the smallest if tied. Null names and scores are ignored."""
    is_eligible = f"{condition} AND {name} IS NOT NULL AND {score} IS NOT NULL"
    return f"min(struct(-{score}, {name} AS name)) FILTER (WHERE {is_eligible}).name"


def full_days_between(start: str, end: str) -> str:
    """Count 24-hour periods between two TIMESTAMP_NTZ values, rounded down, regardless of the session time zone."""
    start_time, end_time = (
        f"({ts} - cast(cast({ts} AS date) AS timestamp_ntz))" for ts in (start, end)
    )
    calendar_days = f"datediff(cast({end} AS date), cast({start} AS date))"
    return f"({calendar_days} - cast({end_time} < {start_time} AS bigint))"


def month_start(timestamp: str) -> str:
    return f"trunc(cast({timestamp} AS date), 'month')"


def seeded_digest(key: str, seed: int = SEED) -> str:
    """Build a pseudorandom sort key that is reproducible across SQL engines."""
    return f"md5(concat(cast({key} AS string), '|{seed}'))"


def seeded_uniform(key: str, seed: int = SEED) -> str:
    """Map a key to a deterministic uniform value in [0, 1)."""
    return f"(cast(conv(substr({seeded_digest(key, seed)}, 1, 8), 16, 10) AS double) / {2**32})"


def top_count(pct: float, at_least: int = 1) -> str:
    """Compute the number of rows in the top ``pct`` percent of ``n`` rows, using exact arithmetic."""
    fraction = Fraction(str(pct)) / 100
    return (
        f"greatest({at_least}, (n * {fraction.numerator}) div {fraction.denominator})"
    )


def finite_or_null(value: str) -> str:
    """Replace infinite and NaN values with null."""
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def array_sum(values: str, term: str = "x") -> str:
    """Sum ``term`` over the elements ``x`` of an array."""
    return f"aggregate({values}, 0D, (subtotal, x) -> subtotal + {term})"


def dot(left: str, right: str) -> str:
    return array_sum(f"zip_with({left}, {right}, (a, b) -> a * b)")


def norm(vector: str) -> str:
    return f"sqrt({array_sum(vector, 'x * x')})"


def wilson_interval(successes: str, trials: str, z: float = Z_95) -> tuple[str, str]:
    """Return the lower and upper bounds of the Wilson score interval for a proportion."""
    centre = f"({successes} + {literal(z * z / 2)})"
    margin = f"{literal(z)} * sqrt({successes} * (1 - {successes} / {trials}) + {literal(z * z / 4)})"
    scale = f"({trials} + {literal(z * z)})"
    return (
        f"if({successes} = 0, 0D, ({centre} - {margin}) / {scale})",
        f"least(1D, ({centre} + {margin}) / {scale})",
    )
