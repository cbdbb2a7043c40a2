"""Detect personal name tokens using only DataFrame and SQL functions.

A *run* is a sequence of capitalised words, including any initials, particles and context cues. Each token in a run is
tagged with a one-letter class, and a regex over the tags identifies the names. Common words are mostly inferred from
the corpus: a capitalised word is common if it appears often enough in lower case or after "the" or "in".

    T title    H greeting    I initial    p particle    v person verb    < > place prefix and suffix
    G listed given name      U uncommon word    O common word    X listed common word    A acronym or code
    R repeated word          N name in Han characters

Standalone name tokens are also detected: across the corpus if the word is uncommon and appears in names often enough,
and otherwise only in documents where it also appears as part of a name.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lower

from patronage.functions.expressions import (
    evaluate_once,
    case_when,
    literal,
    aliased_columns,
)
from patronage.llm import name_lists as lists
from patronage.llm.execution import settle
from patronage.operators.combine import (
    join_lookup,
    create_small_dataframe,
    union_by_name,
)
from patronage.runtime import store


def _any_of(words: Iterable[str], capitalised: bool | None = None) -> str:
    alternatives = (word for word in words if capitalised in (None, word[0].isupper()))
    return f"(?:{'|'.join(sorted(alternatives, key=len, reverse=True))})"


_TITLES = [title for titles in lists.TITLES.values() for title in titles]
_GIVEN_NAMES = [name for names in lists.GIVEN_NAMES.values() for name in names]
_WORD_END = r"(?![\p{L}\p{N}])"
_NOT_EMAIL = r"(?![\p{L}\p{N}._%+-]{0,64}+@)"
_WORD = rf"(?:\p{{Lu}}['’])?\p{{Lu}}[\p{{L}}\p{{M}}]{{1,40}}+{_WORD_END}"
_SHORT_TITLE = _any_of((title for title in _TITLES if len(title) <= 4), True)
_CAPITALISED = rf"(?:{_SHORT_TITLE}\.|\p{{Lu}}\.|{_WORD}){_NOT_EMAIL}"
_BEFORE_LONE_GIVEN_NAME = (
    rf"(?={_any_of(_GIVEN_NAMES, True)}{_WORD_END}(?! \p{{Lu}}\p{{L}}))"
)
_PARTICLES = f"{_any_of(lists.PARTICLES)} (?:{_any_of(lists.ARTICLES)} )?"
_NAME_CONNECTOR = rf"(?: (?:{_PARTICLES})?|-|(?<=\.)|, {_BEFORE_LONE_GIVEN_NAME})"
_ARABIC = r"[\p{IsArabic}&&\p{L}]{2,20}+"
_HAN_NAME = rf"{_any_of(lists.HAN_FAMILY_NAMES)}(?:\p{{IsHan}}{{0,2}}?(?={_any_of(lists.HAN_HONORIFICS)}|说))"
_STANDALONE_HAN_NAME = rf"(?<!\p{{IsHan}}){_any_of(lists.HAN_FAMILY_NAMES)}\p{{IsHan}}{{1,2}}(?!\p{{IsHan}})"
_CASED_RUN = rf"(?:(?:the|in) )?(?=\p{{Lu}}){_CAPITALISED}(?:{_NAME_CONNECTOR}{_CAPITALISED}){{0,11}}(?: {_any_of(lists.VERBS)}{_WORD_END})?"
# Arabic has no letter case, so a family name is identified by its article or a preceding particle.
_ARABIC_RUN = (
    rf"(?=\p{{IsArabic}})(?:{_any_of(_TITLES, False)} {_ARABIC}|{_any_of(_GIVEN_NAMES, False)}{_WORD_END})"
    rf"(?: {_any_of(_GIVEN_NAMES + lists.PARTICLES, False)}{_WORD_END}){{0,4}}(?: (?:(?=ال)|(?<=بن |بنت )){_ARABIC})?"
)
RUN_AT_WORD_START = f"{_CASED_RUN}|{_ARABIC_RUN}"
RUN_ANYWHERE = (
    rf"(?=\p{{InCJKUnifiedIdeographs}})(?:{_HAN_NAME}|{_STANDALONE_HAN_NAME})"
)
TOKEN = r"[\p{L}\p{M}'’]+|,"

_ACRONYM = r"^(?:\p{Lu}{2,3}|[A-Z&&[^AEIOUY]]+)$|(?<!^Mc|^Mac|^D[ei]|^L[ae])(?<=\p{Ll})\p{Lu}|\p{Lu}{2}\p{Ll}"
_INNER, _NO_PLACE = "[Ip]*", "(?![GUOA]*>)"
_NAME = "|".join(
    (
        rf"T+{_INNER}[GUOXA](?:{_INNER}[GUOA]){{0,3}}",
        rf"H[GU](?:{_INNER}[GUOA])*",
        rf"(?<!<)G(?:(?:{_INNER}[GU])+O?|{_INNER}[OA]|I*X)?+{_NO_PLACE}",
        rf"(?<!<[GUOA]{{0,4}})(?:U,G|U(?:{_INNER}[GU])+O?|U{_INNER}O(?![GUOA])|U[XA](?=v)){_NO_PLACE}",
        rf"(?<!<[GUOA]{{0,4}})(?:[UO]I+[GUO]|I+p*[GU]+){_NO_PLACE}",
        "N",
    )
)


def extract_tokens(run: str) -> str:
    return f"regexp_extract_all({run}, {literal(TOKEN)}, 0)"


def find_name_words(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """Find the name tokens in ``runs``, the materialized runs (``row``, ``position``, ``mention``) of all ``texts``.

    Returns each token's ``row``, ``position``, ``place`` (index within the run) and ``token``, along with the ``kind``
    and ``gender`` inferred for that word from the whole corpus.
    """
    tokenized = (
        runs.groupBy("mention")
        .count()
        .select("*", evaluate_once(tokens=extract_tokens("mention")))
    )
    tokens = settle(
        tokenized.selectExpr("*", "posexplode(tokens) AS (place, token)").withColumn(
            "word", lower("token")
        )
    )
    classified = _classify_tokens(tokens, _find_common_words(texts, tokens))
    tagged = settle(_with_roles(classified))

    is_given_name = "any(class = 'G') OR sum(CASE role WHEN 'g' THEN count WHEN 'f' THEN -count END) > 0"
    word_aggs = aliased_columns(
        in_names="sum(count) FILTER (WHERE role != '-')",
        is_usual="5 * in_names >= sum(count) OR any(role != '-' AND has_cue)",
        kind=case_when(
            {"initial": "any(role = 'i')", "given_name": is_given_name}, "family_name"
        ),
        leaning="sum(CASE gender WHEN 'female' THEN count WHEN 'male' THEN -count END)",
        gender=case_when(
            {
                None: "kind = 'family_name'",
                "female": "leaning > 0",
                "male": "leaning < 0",
            }
        ),
    )
    words = (
        tagged.groupBy("word")
        .agg(*word_aggs)
        .filter("in_names > 0")
        .select("word", "kind", "gender", "is_usual")
    )
    candidates = join_lookup(
        tagged.filter("role != '-' OR class IN ('U', 'O') AND NOT in_place").drop(
            "gender"
        ),
        words,
        ["word"],
    )
    is_confirmed = "role != '-' OR class = 'U' AND is_usual"
    candidates = candidates.drop("count", "in_place", "has_cue")
    confirmed = settle(join_lookup(runs, candidates.filter(is_confirmed), ["mention"]))
    doc_name_words = confirmed.filter("role != '-'").select("row", "word")
    same_doc_runs = join_lookup(runs, doc_name_words.select("row").distinct(), ["row"])
    standalone = join_lookup(
        same_doc_runs, candidates.filter(f"NOT ({is_confirmed})"), ["mention"]
    ).join(doc_name_words, ["row", "word"], "left_semi")
    return union_by_name([confirmed, standalone]).select(
        "row", "position", "place", "token", "kind", "gender"
    )


def _find_common_words(texts: DataFrame, tokens: DataFrame) -> DataFrame:
    """Find capitalised words that often follow "the" or "in", or appear in lower case outside addresses and paths."""
    follows_the_or_in = "lower(get(tokens, place - 1)) IN ('the', 'in')"
    count_aggs = aliased_columns(
        n_capitalised="sum(count)",
        n_as_thing=f"sum(count) FILTER (WHERE {follows_the_or_in})",
    )
    capitalised = store(tokens.filter("token != word").groupBy("word").agg(*count_aggs))
    lowercase_pattern = (
        r"(?<![^\s(\"])\p{Ll}[\p{Ll}\p{M}]*+(?![\p{L}\p{N}@_/]|\.[\p{L}\p{N}])"
    )
    lowercase_words = texts.selectExpr(
        f"explode(array_distinct(regexp_extract_all(text, {literal(lowercase_pattern)}, 0))) word"
    )
    common = join_lookup(
        lowercase_words.groupBy("word").count(), capitalised, ["word"]
    ).filter("10 * count >= n_capitalised")
    non_person_words = capitalised.rows.filter("20 * n_as_thing >= n_capitalised")
    return (
        union_by_name([common, non_person_words])
        .selectExpr("word", "true AS is_ordinary")
        .distinct()
    )


def _classify_tokens(tokens: DataFrame, common_words: DataFrame) -> DataFrame:
    lexicon = {}
    for tag, words in {
        "X": lists.COMMON_WORDS,
        "<": lists.PLACE_PREFIXES,
        ">": lists.PLACE_SUFFIXES,
    }.items():
        lexicon |= {word: (tag, None) for word in words}
    lexicon |= {word.lower(): ("H", None) for word in lists.GREETINGS}
    lexicon |= {
        word.lower(): ("T", gender)
        for gender, words in lists.TITLES.items()
        for word in words
    }
    lexicon |= {
        word.lower(): ("G", gender)
        for (_, gender), words in lists.GIVEN_NAMES.items()
        for word in words
    }
    records = (
        dict(zip(("word", "listed", "gender"), (word, *attributes)))
        for word, attributes in lexicon.items()
    )
    lexicon_df = broadcast(
        create_small_dataframe(
            tokens.sparkSession, records, "word string, listed string, gender string"
        )
    )
    class_rules = {
        ",": "token = ','",
        "p": f"array_contains({literal(lists.PARTICLES + lists.ARTICLES)}, token)",
        "v": f"array_contains({literal(lists.VERBS)}, token)",
        "R": "token IN (get(tokens, place - 1), get(tokens, place + 1)) AND length(token) > 1",
        "N": f"token RLIKE {literal(r'\p{IsHan}')}",
        "I": "length(token) = 1 AND (token NOT IN ('A', 'I') OR contains(mention, token || '.'))",
    }
    inferred_class = case_when(
        {"A": f"token RLIKE {literal(_ACRONYM)}", "O": "is_ordinary"}, "U"
    )
    enriched = join_lookup(tokens, common_words, ["word"], "left").join(
        lexicon_df, "word", "left"
    )
    return enriched.selectExpr(
        "* EXCEPT (tokens)",
        f"coalesce({case_when(class_rules)}, listed, {inferred_class}) AS class",
    )


def _with_roles(classified: DataFrame) -> DataFrame:
    """Add each token's ``role``: g for a given name, f for a family name, i for an initial, and - for none."""
    base_roles = "translate(name, 'GUOXNTHIp,', 'gffff--i--')"
    greeting_roles = f"if(name LIKE 'H_', '-g', {base_roles})"
    name_roles = f"if(name LIKE '%,%', {base_roles}, regexp_replace({greeting_roles}, '^(-*)f(?=[-i]*[fg])', '$1g'))"
    gaps = f"split(classes, {literal(_NAME)})"
    matches = f"regexp_extract_all(classes, {literal(_NAME)}, 0)"
    mention_roles = f"array_join(zip_with({gaps}, {matches}, (gap, name) -> repeat('-', length(gap)) || nvl({name_roles}, '')), '')"
    mentions = classified.groupBy("mention", "count").agg(
        *aliased_columns(
            parts="sort_array(collect_list(struct(place, token, word, class, gender)))"
        )
    )
    with_classes = mentions.select(
        "*", evaluate_once(classes="array_join(parts.class, '')")
    )
    tagged = with_classes.select("*", evaluate_once(roles=mention_roles))
    title_gender = "array_max(transform(filter(parts, part -> part.class = 'T' AND part.place < place), part -> part.gender))"
    return tagged.selectExpr("*", "inline(parts)").select(
        *("mention", "count", "place", "token", "word", "class"),
        *aliased_columns(
            role="substr(roles, place + 1, 1)",
            gender=f"if(role = 'g', coalesce(gender, {title_gender}), NULL)",
            in_place="classes RLIKE '[<>]'",
            has_cue="classes RLIKE '[TGHv]'",
        ),
    )
