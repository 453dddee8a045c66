"""Format and context features for classifying PII candidates."""

import ipaddress
import re
from collections import Counter
from math import log2

from vatloom.llm.pii.rules import (
    PII_KINDS,
    Span,
    extract_digits,
    iban_remainder,
    passes_luhn,
)

# Keywords that typically precede each kind of PII, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write to", "courriel", "correo"),
    "ip": ("ip", "ipv6", "host", "client", "logged in from"),
    "card": ("card", "visa", "mastercard", "amex", "kreditkarte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "national_id": (
        "ssn",
        "social security",
        "national id",
        "passport",
        "tax id",
        "ausweis",
    ),
    "birth_date": (
        "born",
        "birth",
        "birthday",
        "dob",
        "geboren",
        "naissance",
        "nacimiento",
    ),
    "secret": (
        "password",
        "passwd",
        "pwd",
        "secret",
        "token",
        "key",
        "bearer",
        "passwort",
    ),
    "address": (
        "address",
        "lives",
        "live",
        "ship to",
        "adresse",
        "wohnt",
        "habite",
        "vive en",
    ),
}
# Keywords that typically precede non-PII numbers and codes.
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "tracking",
    "serial",
    "isbn",
    "sku",
    "part",
    "ref",
    "ticket",
    "version",
    "build",
    "commit",
    "sha",
    "checksum",
    "total",
    "price",
    "published",
    "updated",
    "timestamp",
    "bestellung",
    "rechnung",
    "commande",
    "facture",
    "pedido",
    "factura",
)

_CONTEXT_CHARS = 40
_ALPHANUMERIC_RUN = re.compile(r"[^\W_]+")
_LETTERS = re.compile(r"[^\W\d_]+")
_PUNCTUATION = " .-/:(@[_"
_KEYWORD_PATTERNS = {kind: "|".join(words) for kind, words in CONTEXT_KEYWORDS.items()}
_NON_PII_PATTERN = "|".join(NON_PII_KEYWORDS)


def extract_features(text: str, span: Span) -> list[float]:
    """Return the feature vector for a candidate span."""
    value = text[span.start : span.end]
    left_context = text[max(span.start - _CONTEXT_CHARS, 0) : span.start].lower()
    right_context = text[span.end : span.end + 2]
    features = [
        *(span.kind == kind for kind in PII_KINDS),
        *_extract_format_features(value),
        _passes_check(span.kind, value),
        _keyword_distance(_KEYWORD_PATTERNS[span.kind], left_context),
        _keyword_distance(_NON_PII_PATTERN, left_context),
        left_context[-1:] in ("'", '"'),
        left_context.rstrip("'\" ")[-1:] in ("=", ":"),
        left_context.rstrip()[-1:] in ("$", "€", "£"),
        left_context.rstrip(" ()./-")[-1:].isdigit(),
        right_context.lstrip(" ./-")[:1].isdigit(),
    ]
    return list(map(float, features))


def _extract_format_features(value: str) -> list[float]:
    length, char_counts = len(value), Counter(value)
    run_lengths = [len(run) for run in _ALPHANUMERIC_RUN.findall(value)] or [0]
    letters = "".join(_LETTERS.findall(value))
    return [
        length,
        len(extract_digits(value)),
        len(letters) / length,
        sum(map(str.isupper, letters)) / length,
        not letters.strip("abcdefABCDEF"),
        -sum(count / length * log2(count / length) for count in char_counts.values()),
        len(run_lengths),
        run_lengths[0],
        run_lengths[-1],
        min(run_lengths),
        max(run_lengths),
        value[0] == "0",
        value[0] == "+",
        *(char_counts[character] for character in _PUNCTUATION),
    ]


def _passes_check(kind: str, value: str) -> bool:
    if kind == "card":
        return passes_luhn(extract_digits(value))
    if kind == "iban":
        return iban_remainder(value.replace(" ", "")) == 1
    if kind == "ip":
        try:
            return not ipaddress.ip_address(value).is_reserved
        except ValueError:
            return False
    return False


def _keyword_distance(pattern: str, left_context: str) -> int:
    """Return the number of characters after the last keyword, or `_CONTEXT_CHARS` if none match."""
    ends = [
        match.end()
        for match in re.finditer(rf"(?<![^\W_])(?:{pattern})(?![^\W_])", left_context)
    ]
    return len(left_context) - ends[-1] if ends else _CONTEXT_CHARS
