"""SQL expression builders for PII detection. Arguments and return values are SQL strings."""

from patronage.functions.expressions import case_when, literal
from patronage.llm import names
from patronage.llm.name_lists import GENDERED_ENDINGS

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IPV6_GROUP = "[0-9A-Fa-f]{1,4}"
FORMATS = {
    "email": r"[\p{L}\p{N}._%+-]{1,64}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "iban": r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)",
    "ip": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": rf"(?<!:)(?=[0-9A-Fa-f]{{4}}:)(?=[A-Fa-f:]*\d)"
    rf"(?:(?:{_IPV6_GROUP}:){{7}}|(?:{_IPV6_GROUP}:){{1,6}}:(?:{_IPV6_GROUP}:){{0,5}}){_IPV6_GROUP}(?!:[0-9A-Fa-f:])",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "card": r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "phone": r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}"
    r"|(?<!\d )(?:[2-9]\d\d \d{3}[ -]\d{4}|0\d{2,4}(?: \d{3,4} \d{3,4}|[ /]\d{6,8})|0\d(?: \d\d){4})(?! \d)"
    r"|\+\d{1,3}[ -]?(?:\(\d{1,4}\)[ -]?)?\d(?:[ -]?\d){6,11}(?!\.\d)",
}
SEPARATORS = " ()-."

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_FORMATTED = f"(?:{'|'.join(FORMATS.values())}){_END}"
# This lookahead rejects plain lowercase words early, before the other alternatives are tried.
_NOT_PLAIN_WORD = r"(?!\p{Ll}++(?:[,\n]|\. | \p{Ll}))"
MENTION = literal(
    f"{_START}{_NOT_PLAIN_WORD}(?:{_FORMATTED}|{names.RUN_AT_WORD_START})|{names.RUN_ANYWHERE}"
)
_GENDERED_ENDING_PATTERN = rf"(?<=\p{{L}}{{2}})({'|'.join(GENDERED_ENDINGS)})$"


def extract_mentions(text: str) -> str:
    """Extract all formatted entities and candidate name spans, in order of appearance."""
    return f"regexp_extract_all({text}, {MENTION}, 0)"


def is_formatted(mention: str) -> str:
    return f"{mention} RLIKE '[0-9@]'"


def classify_mention(mention: str) -> str:
    return case_when(
        {
            entity_type: f"{mention} RLIKE {literal(f'^(?:{pattern})$')}"
            for entity_type, pattern in FORMATS.items()
        }
    )


def preserved_prefix(mention: str, entity_type: str) -> str:
    """Extract the prefix that pseudonymization preserves: the start of a phone number's country code."""
    return f"if({entity_type} = 'phone', regexp_extract({mention}, '^[+]([17]|[0-9]{{2}})', 0), '')"


def gendered_ending(name: str) -> str:
    return f"regexp_extract({name}, {literal('(?iu)' + _GENDERED_ENDING_PATTERN)}, 0)"


def ignores_separators(entity_type: str) -> str:
    """Check whether values of this type identify the same entity with or without separators."""
    return f"{entity_type} IN ('iban', 'ssn', 'card', 'phone')"


def passes_checksum(value: str, entity_type: str) -> str:
    """Validate the checksum for the entity type. The value must be lowercase with separators removed."""
    checks = f"WHEN 'card' THEN {luhn_sum(value)} = 0 WHEN 'iban' THEN {iban_remainder(value)} = 1"
    return f"CASE {entity_type} {checks} ELSE true END"


def luhn_sum(digits: str) -> str:
    terms = f"transform(split(reverse({digits}), ''), (digit, place) -> int(digit) * (1 + place % 2))"
    return f"aggregate({terms}, 0, (total, term) -> (total + term % 10 + int(term > 9)) % 10)"


def iban_remainder(value: str) -> str:
    """Compute the ISO 7064 mod-97 remainder, moving the first four characters to the end and mapping A-Z to 10-35."""
    numbers = f"transform(split(substr({value}, 5) || left({value}, 4), ''), symbol -> int(conv(symbol, 36, 10)))"
    return f"aggregate({numbers}, 0, (rest, number) -> (rest * if(number > 9, 100, 10) + number) % 97)"
