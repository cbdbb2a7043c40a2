"""Pseudonymize personal data with keyed, format-preserving surrogates, using only DataFrame and SQL functions.

An entity is a kind and a value, normalized for case and formatting. All its mentions in the corpus get the same
surrogate, each in its original formatting, which preserves referential integrity. Surrogates are unique per entity and
never equal a value that occurs in the corpus. Known given names and initials are the exception to the latter: they are
permuted within the list for their script and gender.

Surrogates are sampled from the entity's format, with a retry on collision. For a dense format, where rejection
sampling would need many retries, the unused values are enumerated and assigned in keyed order instead. A format is
widened by one character only when it is exhausted.
"""

import hashlib
import hmac
import string
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    expr,
    lit,
    row_number,
    struct,
    when,
)

from patronage.functions.expressions import (
    evaluate_once,
    case_when,
    literal,
    map_lookup,
    aliased_columns,
)
from patronage.llm import name_lists, names
from patronage.llm import personal_data as personal
from patronage.llm.execution import (
    column,
    row_identity,
    settle,
    temp_column_name,
    sanitize_text,
)
from patronage.operators.combine import (
    join_lookup,
    create_small_dataframe,
    union_by_name,
)
from patronage.operators.ordering import with_ranks
from patronage.runtime import release_checkpoint, store

# Each character is replaced from the first alphabet whose pattern it matches, preserving script and vowel positions.
_ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouyà-æè-ïò-öø-ý]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхш",
    "[αεηιουωά-ίό-ώ]": "αειο",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsArabic}": "ابتجحدرسعفقكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחטילסעקרשת",
    r"\p{IsHan}": "王李张刘陈杨黄赵周吴林山田中川本",
    r"\p{IsHiragana}|\p{IsKatakana}": "あいうえおかきくけこさしすせそ",
    r"\p{IsHangul}": "김이박최정강조윤장임",
    r"\p{L}": "bcdfghklmnprstvz",
}
_INITIALS = (
    string.ascii_lowercase,
    "абвгдежзиклмнопрстуфхцчшэюя",
    "αβγδεζηθικλμνξοπρστυφχψω",
)
# A format's shape has one symbol per slot: the first character of its alphabet, or a code for a hex digit or an octet.
_OPTIONS = {alphabet[0]: list(alphabet) for alphabet in _ALPHABETS.values()} | {
    "f": list("0123456789abcdef")
}
_OPTIONS |= {
    str(size): list(map(str, range(10 ** (size - 1) * (size > 1), min(10**size, 256))))
    for size in (1, 2, 3)
}
_OPTIONS["4"] = list(map(str, range(256)))
_FORMAT_COLUMNS = ("kind", "before", "shape", "after")
# Number of attempts to map an unlisted given name of known gender to an unused name from the lists.
_MAX_LISTED_NAME_ATTEMPTS = 2
_MAX_ATTEMPTS = 40


def replace_personal_data(
    docs: DataFrame, key: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Pseudonymize the text column and add ``n_replaced``, ``n_widened`` and the sorted ``kinds`` of replaced entities.

    Replaces email and IP addresses, phone, card, IBAN and social security numbers, and the words of personal names;
    see ``personal_data`` and ``names``. Surrogates preserve type, script, gender, case, formatting and checksum validity.
    ``n_widened`` counts those lengthened because their format was exhausted. Surrogates are derived with HMAC-SHA256
    from ``key``, which is recoverable from the query plan, so protect the event logs as you would the key.

    Null texts and texts without personal data are unchanged and get counts of 0. Long texts are not truncated.
    Duplicate rows and null ids are kept and processed normally. On a collision, the entity that sorts first wins.
    Existing columns with the three output names are overwritten, and empty input yields an empty result.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    row_key = temp_column_name()
    sanitized_column = temp_column_name()
    edits_column = temp_column_name()
    keyed_docs = docs.withColumn(
        row_key, row_identity(id_column, sanitize_text(text_column))
    )
    texts = keyed_docs.select(row_key, sanitize_text(text_column)).toDF("row", "text")
    extracted = settle(
        texts.select("row", evaluate_once(mentions=personal.extract_mentions("text")))
    )
    mentions = _extract_entity_mentions(
        texts,
        extracted.selectExpr("row", "posexplode(mentions) AS (position, mention)"),
    )
    release_checkpoint(extracted)
    surrogates = assign_surrogates(
        mentions.groupBy("kind", "value").agg(*aliased_columns(gender="max(gender)")),
        key,
    )
    edits = settle(
        _build_edits(join_lookup(mentions, surrogates, ["kind", "value"])).toDF(
            row_key, edits_column
        )
    )

    output_columns = {
        text_column: when(col(edits_column).isNull(), column(text_column)).otherwise(
            expr(_rewrite_text(sanitized_column, edits_column))
        ),
        **{
            name: expr(f"nvl({edits_column}.{name}, 0)")
            for name in ("n_replaced", "n_widened")
        },
        "kinds": expr(f"nvl({edits_column}.kinds, array())"),
    }
    joined = keyed_docs.join(edits, row_key, "left").withColumn(
        sanitized_column, sanitize_text(text_column)
    )
    return joined.withColumns(output_columns).drop(
        row_key, sanitized_column, edits_column
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign a unique ``surrogate`` and a ``widened`` flag to each distinct (``kind``, ``value``), given its ``gender``."""
    spark = entities.sparkSession
    entities = settle(entities)
    name_lookup = broadcast(
        create_small_dataframe(
            spark,
            _build_name_substitutions(key),
            "kind string, value string, surrogate string",
        )
    )
    assigned = [
        entities.join(name_lookup, ["kind", "value"]).selectExpr(
            *name_lookup.columns, "false AS widened"
        )
    ]
    pending = settle(
        _with_format(entities.join(name_lookup, ["kind", "value"], "left_anti"), key)
    )
    collision_window = Window.partitionBy("surrogate").orderBy(
        asc_nulls_first("kind"), "value"
    )
    for attempt in range(_MAX_ATTEMPTS):
        reserved = union_by_name(
            [
                entities.selectExpr("value AS surrogate"),
                *(df.select("surrogate") for df in assigned),
            ]
        )
        candidates = union_by_name(
            [_candidates(pending, reserved, key, attempt), reserved]
        )
        ranked = settle(
            candidates.withColumn("place", row_number().over(collision_window)).filter(
                "kind IS NOT NULL"
            )
        )
        is_accepted = f"place = 1 AND {_is_unambiguous('surrogate')}"
        assigned.append(ranked.filter(is_accepted).select(*assigned[0].columns))
        pending = ranked.filter(f"NOT ({is_accepted})").drop("surrogate", "place")
        if pending.isEmpty():
            return union_by_name(assigned)
    raise RuntimeError(
        f"no free surrogates are left for the kind {pending.first()['kind']}"
    )


def hmac_sha256(message: str, key: str) -> str:
    """Return SQL for the hex-encoded HMAC-SHA256 (RFC 2104) of a string expression."""
    secret = key.encode()
    padded_key = (
        hashlib.sha256(secret).digest() if len(secret) > 64 else secret
    ).ljust(64, b"\0")
    inner_key, outer_key = (
        bytes(byte ^ pad for byte in padded_key).hex() for pad in (0x36, 0x5C)
    )
    return f"sha2(concat(X'{outer_key}', unhex(sha2(concat(X'{inner_key}', binary({message})), 256))), 256)"


def _extract_entity_mentions(texts: DataFrame, mentions: DataFrame) -> DataFrame:
    """Split formatted entities and name words (indexed by ``place``) into a ``body`` and a preserved head and tail."""
    formatted = mentions.filter(personal.is_formatted("mention")).withColumnRenamed(
        "mention", "token"
    )
    name_words = names.find_name_words(
        texts, mentions.filter(f"NOT {personal.is_formatted('mention')}")
    )
    token_parts = aliased_columns(
        head=personal.preserved_prefix("token", "kind"),
        tail=f"if(kind = 'family_name', {personal.gendered_ending('token')}, '')",
        body="substr(left(token, length(token) - length(tail)), length(head) + 1)",
        value=f"lower(if({personal.ignores_separators('kind')}, translate(body, '{personal.SEPARATORS}', ''), body))",
    )
    parsed = union_by_name(
        [
            formatted.select(
                "*", evaluate_once(kind=personal.classify_mention("token"))
            ),
            name_words,
        ]
    ).select("*", *token_parts)
    return settle(
        parsed.select(
            "*", evaluate_once(genuine=personal.passes_checksum("value", "kind"))
        ).filter("genuine")
    )


def _build_edits(mentions: DataFrame) -> DataFrame:
    """Aggregate ``edits`` per text with personal data, ordered by mention position and then by index in the mention."""
    replacement = f"concat(head, {_apply_layout('surrogate', 'body', 'kind')}, tail)"
    edit = f"named_struct('at', nvl(place, 0), 'new', {replacement}, 'kind', kind, 'widened', widened)"
    per_mention = mentions.groupBy("row", "position").agg(
        *aliased_columns(new=f"sort_array(collect_set({edit}))")
    )
    per_text = per_mention.groupBy("row").agg(
        *aliased_columns(edits="sort_array(collect_list(struct(position AS at, new)))")
    )
    summary = aliased_columns(
        n_replaced="bigint(size(flatten(edits.new)))",
        n_widened="bigint(size(filter(flatten(edits.new), edit -> edit.widened)))",
        kinds="sort_array(array_distinct(flatten(edits.new).kind))",
    )
    return per_text.select("row", struct("edits", *summary))


def _rewrite_text(text_column: str, edits_column: str) -> str:
    name_replacement = _apply_edits(
        "mention", literal(names.TOKEN), "own", "word", "surrogate", "surrogate"
    )
    replacement = (
        f"if({personal.is_formatted('mention')}, own[0].new, {name_replacement})"
    )
    return _apply_edits(
        text_column,
        personal.MENTION,
        f"{edits_column}.edits",
        "mention",
        "own",
        replacement,
    )


def _apply_edits(
    text: str, pattern: str, edits: str, match_var: str, new_var: str, replacement: str
) -> str:
    """Return SQL that replaces the match ``at`` each edit's index; ``replacement`` may use ``match_var`` and ``new_var``."""
    n_skipped = f"edit.at - nvl(get({edits}, number - 1).at, -1) - 1"
    aligned = f"flatten(transform({edits}, (edit, number) -> concat(array_repeat(NULL, {n_skipped}), array(edit.new))))"
    matches = f"regexp_extract_all({text}, {pattern}, 0)"
    replaced = f"zip_with({matches}, {aligned}, ({match_var}, {new_var}) -> if({new_var} IS NULL, {match_var}, {replacement}))"
    return f"array_join(zip_with(split({text}, {pattern}), {replaced}, (gap, part) -> concat_ws('', gap, part)), '')"


def _build_name_substitutions(key: str) -> Iterator[dict]:
    """Yield a keyed cyclic permutation of each list of given names or initials, mapping every entry to the next."""
    for kind, groups in (
        ("given_name", name_lists.GIVEN_NAMES.values()),
        ("initial", _INITIALS),
    ):
        for group in groups:
            cycle = sorted(
                map(str.lower, group),
                key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
            )
            yield from (
                {"kind": kind, "value": old, "surrogate": new}
                for old, new in zip(cycle, cycle[1:] + cycle[:1])
            )


def _with_format(entities: DataFrame, key: str) -> DataFrame:
    """Derive each entity's format: a ``shape`` between a fixed prefix and suffix. Email domains map consistently."""
    scripts = dict.fromkeys(script for script, _ in name_lists.GIVEN_NAMES)
    detected_script = case_when(
        {script: f"value RLIKE {literal(rf'^\p{{Is{script}}}')}" for script in scripts}
    )
    # Preserve the last letter of a given name of unknown gender, since it may be the only gender marker.
    default_ending = "if(kind = 'given_name', right(value, 1), '')"
    ending = map_lookup(
        "style",
        {
            " ".join(style): suffix
            for style, suffix in name_lists.GIVEN_NAME_ENDINGS.items()
        },
        default_ending,
    )
    domain = "regexp_extract(value, '@(.*)[.]', 1)"
    variable_part = """CASE kind
        WHEN 'email' THEN substring_index(value, '@', 1)
        WHEN 'card' THEN substr(value, 3)
        WHEN 'iban' THEN substr(value, 5)
        ELSE left(value, length(value) - length(ending)) END"""
    shape = f"""CASE kind
        WHEN 'ip' THEN array_join(transform(split(value, '[.]'), octet -> length(octet)), '.')
        WHEN 'ipv6' THEN regexp_replace(value, '[^:]', 'f')
        ELSE {_infer_shape(variable_part)} END"""
    new_domain = _fill_shape(_infer_shape(domain), "xxhash64(domain_seed, slot)")
    with_style = entities.select(
        "*",
        evaluate_once(
            style=f"{detected_script} || ' ' || gender",
            domain_seed=hmac_sha256(domain, key),
        ),
    )
    return with_style.select("*", evaluate_once(ending=ending)).select(
        *("kind", "value", "style"),
        *aliased_columns(
            before="left(value, CASE kind WHEN 'card' THEN 1 WHEN 'iban' THEN 2 ELSE 0 END)",
            shape=shape,
            after=f"if(kind = 'email', concat('@', {new_domain}, '.', substring_index(value, '.', -1)), ending)",
            widened="false",
        ),
    )


def _candidates(
    pending: DataFrame, reserved: DataFrame, key: str, attempt: int
) -> DataFrame:
    """Generate a candidate ``surrogate`` per entity. The capacity limit for enumerating a format grows with each attempt."""
    formats = (
        pending.groupBy(*_FORMAT_COLUMNS)
        .count()
        .selectExpr("*", f"{_shape_cardinality('shape')} AS capacity")
    )
    dense_formats = store(
        formats.filter(f"capacity <= count * {4 ** (attempt + 1)}D").drop("count")
    )
    if not dense_formats.n_rows:
        return _drawn(pending, key, attempt)

    available = (
        _enumerate_surrogates(dense_formats.rows)
        .filter(_is_unambiguous("surrogate"))
        .join(reserved, "surrogate", "left_anti")
    )

    def rank_by_hmac(df: DataFrame, column_name: str) -> DataFrame:
        return with_ranks(
            df, {"turn": [expr(hmac_sha256(column_name, key))]}, _FORMAT_COLUMNS
        ).drop("n", "capacity")

    with_capacity = join_lookup(pending, dense_formats, _FORMAT_COLUMNS, "left")
    ranked = rank_by_hmac(with_capacity.filter("capacity IS NOT NULL"), "value")
    allocations = settle(
        ranked.join(
            rank_by_hmac(available, "surrogate"), [*_FORMAT_COLUMNS, "turn"], "left"
        )
    )
    widened_shape = """CASE kind WHEN 'ip' THEN regexp_replace(shape, '^([4.]*)[1-3]', '$14')
        WHEN 'ipv6' THEN shape || if(shape LIKE '%ffff', ':f', 'f')
        ELSE shape || if(kind RLIKE 'name|initial|email', regexp_extract('b' || shape, '.*(\\\\p{L})'), '0') END"""
    widened = allocations.filter("surrogate IS NULL").withColumns(
        {"shape": expr(widened_shape), "widened": lit(True)}
    )
    to_sample = union_by_name(
        [with_capacity.filter("capacity IS NULL"), widened]
    ).select(*pending.columns)
    return union_by_name(
        [
            _drawn(to_sample, key, attempt),
            allocations.filter("surrogate IS NOT NULL").drop("turn"),
        ]
    )


def _enumerate_surrogates(formats: DataFrame) -> DataFrame:
    """Enumerate every ``surrogate`` of each format; the mixed-radix digits of its index select each slot's option."""
    chunk_starts = "explode(sequence(0L, bigint(capacity) - 1, 1000)) AS first"
    indices = (
        "explode(sequence(first, least(first + 1000, bigint(capacity)) - 1)) AS number"
    )
    indexed = (
        formats.selectExpr("*", chunk_starts)
        .hint("rebalance")
        .selectExpr(*_FORMAT_COLUMNS, indices)
    )
    body = _fill_shape(
        "shape", f"number div bigint({_shape_cardinality('left(shape, slot)')})"
    )
    return indexed.select("*", evaluate_once(drawn=body)).select(
        *_FORMAT_COLUMNS, evaluate_once(surrogate=_completed("drawn"))
    )


def _drawn(pending: DataFrame, key: str, attempt: int) -> DataFrame:
    seeded = pending.select(
        "*",
        evaluate_once(
            seed=hmac_sha256(f"concat_ws(' ', kind, value, '{attempt}')", key)
        ),
    )
    surrogate = _completed("drawn")
    if attempt < _MAX_LISTED_NAME_ATTEMPTS:
        known_names = map_lookup(
            "style",
            {
                " ".join(style): list(map(str.lower, group))
                for style, group in name_lists.GIVEN_NAMES.items()
            },
        )
        surrogate = f"coalesce({known_names}[pmod(xxhash64(seed), array_size({known_names}))], {surrogate})"
    sampled = seeded.select(
        "*", evaluate_once(drawn=_fill_shape("shape", "xxhash64(seed, slot)"))
    )
    return sampled.select(*pending.columns, evaluate_once(surrogate=surrogate))


def _completed(body: str) -> str:
    """Return SQL that adds the format's prefix, suffix and check digits to a generated body."""
    iban_check = (
        f"lpad(98 - {personal.iban_remainder(f"concat(before, '00', {body})")}, 2, '0')"
    )
    return f"""CASE kind
        WHEN 'card' THEN concat(before, {body}, pmod(-{personal.luhn_sum(f"before || {body} || '0'")}, 10))
        WHEN 'iban' THEN concat(before, {iban_check}, {body})
        ELSE concat(before, {body}, after) END"""


def _is_unambiguous(surrogate: str) -> str:
    return f"(kind != 'family_name' OR {personal.gendered_ending(surrogate)} = '')"


def _infer_shape(template: str) -> str:
    symbol = case_when(
        {
            alphabet[0]: f"letter RLIKE {literal(pattern)}"
            for pattern, alphabet in _ALPHABETS.items()
        }
    )
    return f"array_join(transform(regexp_extract_all({template}, '.', 0), letter -> nvl({symbol}, letter)), '')"


def _fill_shape(shape: str, option_index: str) -> str:
    """Return SQL that fills each ``slot`` of the shape with the option selected by ``option_index``."""
    choice = f"{map_lookup('mark', _OPTIONS, 'array(mark)')}[pmod({option_index}, {_n_options('mark')})]"
    return f"array_join(transform(regexp_extract_all({shape}, '.', 0), (mark, slot) -> {choice}), '')"


def _shape_cardinality(shape: str) -> str:
    return f"aggregate(regexp_extract_all({shape}, '.', 0), 1D, (product, sign) -> product * {_n_options('sign')})"


def _n_options(symbol: str) -> str:
    return map_lookup(
        symbol,
        {shape_symbol: len(options) for shape_symbol, options in _OPTIONS.items()},
        "1",
    )


def _apply_layout(value: str, template: str, kind: str) -> str:
    """Return SQL that applies the template's case, and separators that are only formatting, to a lowercase value."""
    is_separator = f"{personal.ignores_separators(kind)} AND contains('{personal.SEPARATORS}', symbol)"
    next_symbol = (
        "if(symbol = lower(symbol), left(state.rest, 1), upper(left(state.rest, 1)))"
    )
    return f"""aggregate(
        regexp_extract_all({template}, '.', 0),
        named_struct('done', '', 'rest', {value}),
        (state, symbol) -> if({is_separator},
            named_struct('done', state.done || symbol, 'rest', state.rest),
            named_struct('done', state.done || {next_symbol}, 'rest', substr(state.rest, 2))),
        state -> state.done || if({template} = upper({template}), upper(state.rest), state.rest))"""
