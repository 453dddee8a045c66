"""High-recall PII candidate generation, at the cost of many false positives."""

import re

from vatloom.llm.pii.rules import Span

_AT = r"(?: ?@ ?| ?[\[({]at[\])}] ?)"
_SPELLED_DOT = r"(?: ?[\[({]dot[\])}] ?| dot )"
_MAILBOX = r"(?<![\w.%+-])[\w.%+-]{1,64}+"
_LABEL = r"[\w-]{1,63}+"
_SECRET_NAME = r"(?:password|passwd|pwd|secret|token|key)[\"']? ?[:=]"
_NAME = r"[A-ZÀ-Þ][^\W\d_]{1,24}+"
_NAMES = rf"{_NAME}(?:[ -]{_NAME}){{0,2}}"
_HOUSE = r"[0-9]{1,5}+[A-Za-z]?"
_ARTICLE = r"(?i:(?:de la|del|des|du|de) )?"
# Street types in English, German, French and Spanish.
_STREET = r"(?i:street|st|avenue|ave|road|rd|lane|drive|boulevard|blvd|court|way|place)"
_STRASSE = r"(?i:straße|strasse|str\.|weg|gasse|platz|allee)"
_RUE = r"(?i:rue|avenue|boulevard|impasse|chemin|allée)"
_CALLE = r"(?i:calle|avenida|plaza|paseo)"

# Every quantifier is bounded or possessive, so matching time is linear in the text length.
_CANDIDATE_PATTERNS = (
    ("email", rf"(?i){_MAILBOX}{_AT}{_LABEL}(?:(?:\.|{_SPELLED_DOT}){_LABEL}){{1,6}}"),
    ("email", rf"(?i){_MAILBOX} at {_LABEL}(?:{_SPELLED_DOT}{_LABEL}){{1,6}}"),
    ("ip", r"(?i)(?<![\w:])(?:[0-9a-f]{0,4}+:){2,7}[0-9a-f]{1,4}(?!\w)"),
    ("card", r"(?<!\w)[0-9]{13,19}(?!\w)"),
    (
        "card",
        r"(?<!\w)[0-9]{4}([ .-])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})(?!\w)",
    ),
    ("phone", r"(?<![\w+])[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?!\w)"),
    ("phone", r"(?<!\w)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?!\w)"),
    ("iban", r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)"),
    ("national_id", r"(?<!\w)[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?!\w)"),
    (
        "birth_date",
        r"(?<!\w)(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|(?:[0-9]{1,2}[./-]){2}[0-9]{4})(?!\w)",
    ),
    ("secret", r"(?a)(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{20,}+={0,2}"),
    ("secret", rf"(?i){_SECRET_NAME} ?[\"']?(?P<value>[^\s\"',;]{{6,}}+)"),
    (
        "address",
        rf"(?<!\w){_HOUSE}(?: {_NAMES} {_STREET}|,? {_RUE} {_ARTICLE}{_NAMES})(?!\w)",
    ),
    ("address", rf"(?<![\w-])[A-ZÄÖÜ][\w-]{{1,30}}{_STRASSE} {_HOUSE}(?!\w)"),
    ("address", rf"(?<!\w){_CALLE} {_ARTICLE}{_NAMES},? {_HOUSE}(?!\w)"),
)

# Texts that don't match this prefilter have no candidates or strict rule matches. It is also
# compatible with Arrow's regex search, which is many times faster than candidate generation.
PII_PREFILTER_PATTERN = (
    rf"(?i)[0-9@]|[\[({{](?:at|dot)[\])}}]| dot |:[0-9a-f]*:|{_SECRET_NAME}"
)


def generate_candidates(text: str) -> list[Span]:
    """Return the sorted, distinct spans matched by the candidate patterns. Spans may overlap."""
    spans = {
        Span(kind, *match.span(match.lastgroup or 0))
        for kind, pattern in _CANDIDATE_PATTERNS
        for match in re.finditer(pattern, text)
    }
    return sorted(spans)
