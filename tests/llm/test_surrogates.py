"""Tests for PII pseudonymization. All names, addresses and numbers are fake test data."""

import hmac
import itertools
import random
import re

import pytest
from pyspark.sql.functions import lit

from patronage.llm import surrogates
from patronage.llm.name_lists import GIVEN_NAMES
from patronage.llm.surrogates import replace_personal_data
from tests.llm.support import get_executed_plan, generate_words, records, table

# An asterisk marks each word that must be replaced.
NAME_ANNOTATED_TEXTS = [
    "*Kevin *Brown met *Nancy *Wilson in Paris. Later *Brown left.",
    "Brown shoes. *Weber replied.",
    "*JOHN *SMITH and *Smith, *John. Dear *John, or Dear *Tariq,",
    "*Peter van *Dijk, *John *F. *Kennedy and *J. *K. *Quarrel",
    "Yesterday *Oluwaseun *Adeyemi-*Fox wrote to *Siobhan *O'Leary's team.",
    "Dr. *Kevin *Brown, Mrs. *Nancy *Wilson",
    "We saw *TESIN *VORLAK, *Ludwig van der *Moorsel and *Zelda *Fox and *Rory *McAdoo there.",
    "*Mary *Will said hi. Will you come?",
    "我和*王小明先生见面。*李娜，你好",
    "قال السيد *سمير *الخطيب إن *فاطمة في البيت",
]
TEXTS = {
    "mail": "jo.b7@mail.example.com, JO.B7@MAIL.EXAMPLE.COM, al@mail.example.com, иван@пример.рф",
    "phone": "+1 (212) 555-0147 10.20.133.4, 212-555-0147, +49 30 5550123",
    "national": "212 555 0147, 020 7946 0958, 01 23 45 67 89",
    "ipv6": "2001:db8:85a3::8a2e:370:7334 or 2001:0db8:0:0:0:0:0:1 at 12:30:45",
    "card": "4111 1111 1111 1111, 4111111111111111",
    "bank": "DE89 3704 0044 0532 0130 00, 078-05-1120",
    "people": "Anna Weber met Mr. Miller and Peter Weber. WEBER thanked Anna.",
    "scripts": "Ольга Петрова, Иван Петров, Νίκος Παπαδάκης",
    "clean": "Order 4111111111111112 of 2024-01-05, version 1.2.3.4.5, 999.1.1.1, New York, Anna Anna Anna, a@b.",
    "mixed": "4111111111111112 al@mail.example.com",
    "long": "a." * 200_000 + " 10.20.133.4" * 2000,
    "empty": "",
    "places": "She left the Eiffel Tower for San Francisco, Baker Street and Acme Widgets Inc. It was The Best Day.",
    "things": "Install Zephyr Quasar, then open the Zephyr shell and the Quasar tool. Try DataFrame PyArrow.",
    "lower": "the best day for a brown fox",
    **{text: text.replace("*", "") for text in NAME_ANNOTATED_TEXTS},
    "null": None,
}


@pytest.fixture(scope="module")
def rewritten(spark):
    rows = [*TEXTS.items(), ("mail", TEXTS["mail"]), (None, TEXTS["mail"])]
    docs = table(spark, rows, "doc_id string, text string").withColumns(
        {"row": lit(1), "kinds": lit(2)}
    )
    results = records(
        replace_personal_data(docs.withColumn("name", lit("clash")), "test key")
    )
    assert len(results) == len(rows) and all(row["row"] == 1 for row in results)
    return {row["doc_id"]: row for row in results}


def layout(text):
    for pattern, symbol in (
        ("[a-z]", "a"),
        ("[A-Z]", "A"),
        ("[а-я]", "я"),
        (r"\d", "9"),
    ):
        text = re.sub(pattern, symbol, text)
    return text


@pytest.mark.parametrize("name", ["mail", "phone", "national", "card", "bank"])
def test_replaces_every_value_and_preserves_format(rewritten, name):
    assert layout(rewritten[name]["text"]) == layout(TEXTS[name])
    assert not any(
        value in rewritten[name]["text"] for value in TEXTS[name].split(", ")
    )


def test_surrogates_are_consistent_across_formats_and_documents(rewritten):
    lowercase, uppercase, same_domain_email, _ = rewritten["mail"]["text"].split(", ")
    assert (
        lowercase.upper() == uppercase
        and lowercase.split("@")[1] == same_domain_email.split("@")[1]
    )
    assert rewritten["mixed"]["text"] == f"4111111111111112 {same_domain_email}"
    assert rewritten[None]["text"] == rewritten["mail"]["text"]
    ip_address = re.fullmatch(
        r"\+1 \((\d+)\) (\S+) (\S+), \1-\2, \+49 .*", rewritten["phone"]["text"]
    )[3]
    assert (
        rewritten["long"]["text"]
        == TEXTS["long"].replace("10.20.133.4", ip_address)
        != TEXTS["long"]
    )
    assert (rewritten["phone"]["n_replaced"], rewritten["phone"]["kinds"]) == (
        4,
        ["ip", "phone"],
    )


def test_checksums_stay_valid(rewritten):
    spaced_card, card = rewritten["card"]["text"].split(", ")
    assert spaced_card.replace(" ", "") == card and card[0] == "4"
    assert (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(card[::-1])
        )
        % 10
        == 0
    )
    iban = rewritten["bank"]["text"].split(", ")[0].replace(" ", "")
    assert (
        iban[:2] == "DE"
        and int("".join(str(int(symbol, 36)) for symbol in iban[4:] + iban[:4])) % 97
        == 1
    )


def test_names_preserve_gender_script_and_coreference(rewritten):
    pattern = r"(\w+) (\w+) met Mr\. (\w+) and (\w+) \2\. (\w+) thanked \1\."
    female, surname, other_surname, male, uppercase = re.fullmatch(
        pattern, rewritten["people"]["text"]
    ).groups()
    assert (
        female in GIVEN_NAMES["latin", "female"]
        and male in GIVEN_NAMES["latin", "male"]
        and uppercase == surname.upper()
    )
    assert len({female, surname, other_surname, male, "Weber", "Miller"}) == 6 and (
        female,
        male,
    ) != ("Anna", "Peter")

    pattern = r"(\w+) ([А-Я][а-я]{3})ова, (\w+) \2ов, (\w+) ([Α-Ω][α-ω]{6})ης"
    female, stem, male, greek, _ = re.fullmatch(
        pattern, rewritten["scripts"]["text"]
    ).groups()
    assert (
        female in GIVEN_NAMES["cyrillic", "female"]
        and male in GIVEN_NAMES["cyrillic", "male"]
        and stem != "Петр"
    )
    assert greek in GIVEN_NAMES["greek", "male"]


@pytest.mark.parametrize(
    "name", ["clean", "places", "things", "lower", "empty", "null"]
)
def test_texts_without_pii_are_unchanged(rewritten, name):
    assert (
        rewritten[name]["text"],
        rewritten[name]["n_replaced"],
        rewritten[name]["kinds"],
    ) == (TEXTS[name], 0, [])


@pytest.mark.parametrize("marked", NAME_ANNOTATED_TEXTS)
def test_replaces_full_names_and_preserves_surrounding_text(rewritten, marked):
    context = re.split(r"\*(?:(?!'s)[^\W先]|'(?!s))+", marked)
    names = re.findall(r"\*((?:[^\W先]|'(?!s))+)", marked)
    match = re.fullmatch(
        "([^ ,.]+)".join(map(re.escape, context)), rewritten[marked]["text"]
    )
    assert (
        match
        and all(map(str.__ne__, match.groups(), names))
        and rewritten[marked]["n_replaced"] == len(names)
    )


def test_infers_gender_from_titles_and_preserves_coreference_across_documents(
    rewritten,
):
    male, surname, female = re.match(
        r"Dr\. (\w+) (\w+), Mrs\. (\w+)", rewritten[NAME_ANNOTATED_TEXTS[5]]["text"]
    ).groups()
    assert female in GIVEN_NAMES["latin", "female"] and rewritten[
        NAME_ANNOTATED_TEXTS[0]
    ]["text"].startswith(f"{male} {surname} met {female}")
    assert (
        rewritten[NAME_ANNOTATED_TEXTS[1]]["text"].split()[2]
        == rewritten["people"]["text"].split()[1]
    )


def test_ipv6_surrogates_preserve_address_format(rewritten):
    assert re.sub("[0-9a-f]", "0", rewritten["ipv6"]["text"]) == re.sub(
        "[0-9a-f]", "0", TEXTS["ipv6"]
    )
    assert "db8" not in rewritten["ipv6"]["text"] and rewritten["ipv6"][
        "text"
    ].endswith("at 12:30:45")


def test_synthetic_names_are_detected_and_mapped_one_to_one(spark):
    rng = random.Random(7)

    def generate_name():
        return (
            "".join(
                rng.choice("bdgklmnprstvz") + rng.choice("aeiu") for _ in range(3)
            ).title()
            + "x"
        )

    def generate_sentence():
        return " ".join(generate_words(rng, rng.randrange(4, 12))).capitalize() + "."

    templates = [
        "{0} {1} said so.",
        "We saw {0} {1} there.",
        "Ask Dr. {1}.",
        "By {0} T. {1}.",
        "Then {0} {1} left. {1} ran.",
    ]
    texts = [
        f"{generate_sentence()} {rng.choice(templates).format(generate_name(), generate_name())} {generate_sentence()}"
        for _ in range(400)
    ]
    result_df = replace_personal_data(table(spark, enumerate(texts)), "test key")
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Arrow" not in get_executed_plan(result_df)
    pairs = {
        pair
        for row in records(result_df)
        for pair in zip(
            re.findall(r"\w+|\W+", texts[row["doc_id"]]),
            re.findall(r"\w+|\W+", row["text"]),
            strict=True,
        )
    }
    replacements = {before: after for before, after in pairs if before != after}
    original_names = {before for before, _ in pairs if before.endswith("x")} | {"T"}
    assert len(pairs) == len(dict(pairs)) and len(
        set(replacements.values()) - original_names
    ) == len(replacements)
    assert replacements.keys() <= original_names and len(replacements) >= 0.99 * len(
        original_names
    )


def make_entities_df(spark, kind, values):
    return table(
        spark,
        [(kind, value, None) for value in values],
        "kind string, value string, gender string",
    )


def test_preserves_format_until_value_space_is_exhausted(spark):
    addresses = [
        ".".join(digits) for digits in itertools.product("0123456789", repeat=4)
    ][:9000:2]
    names = [first + second for first in "bcdfghklmnprstvz" for second in "aei"]
    entities = make_entities_df(spark, "ip", addresses).union(
        make_entities_df(spark, "family_name", names)
    )
    assigned = records(surrogates.assign_surrogates(entities, "test key"))
    assert sorted(row["value"] for row in assigned) == addresses + names
    assert len({row["surrogate"] for row in assigned} - {*addresses, *names}) == len(
        assigned
    )
    assert all(
        row["widened"] == (len(row["surrogate"]) != len(row["value"]))
        for row in assigned
    )
    assert sum(row["widened"] for row in assigned) == 2 * len(names) - 16 * 5


def test_surrogates_depend_on_key_and_hmac_matches_stdlib(spark, rewritten):
    (other_key_row,) = records(
        replace_personal_data(table(spark, [(1, TEXTS["card"])]), "another key")
    )
    assert other_key_row["text"] not in (TEXTS["card"], rewritten["card"]["text"])
    for key in ("short", "long" * 20):
        (digest,) = spark.sql(f"SELECT {surrogates.hmac_sha256("'é'", key)}").first()
        assert digest == hmac.digest(key.encode(), "é".encode(), "sha256").hex()


def test_empty_input_returns_no_rows(spark):
    assert records(replace_personal_data(table(spark, []), "test key")) == []
