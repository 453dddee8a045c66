"""Synthetic labelled training data: PII values and hard negatives embedded in filler text.

All values are randomly generated from templates. No real personal data is used.
"""

import string
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vatloom.llm.batches import Columns, rows_to_columns, flat_map_batches
from vatloom.llm.pii.features import CONTEXT_KEYWORDS, NON_PII_KEYWORDS
from vatloom.llm.pii.rules import (
    PII_KINDS,
    SPANS_TYPE,
    Span,
    extract_digits,
    iban_remainder,
    passes_luhn,
)
from vatloom.sources.scratch import materialize

# Template placeholders: # digit, % hex digit, ^ uppercase letter, * alphanumeric, ~ filler word.
_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}
# Formats that count as PII unless the context indicates otherwise.
_DISTINCTIVE_TEMPLATES = {
    "email": (
        "~@~.com",
        "~.##@~#.~.org",
        "~é~@~.fr",
        "~ [at] ~ [dot] com",
        "~(at)~.net",
        "~.~ at ~ dot org",
        "~ (at) ~ (dot) de",
        "~_~ @ ~.com",
    ),
    "ip": (
        "2%%%:" + "%%%%:" * 6 + "%%%%",
        "2%%%:%%%::%%%%:%%%:%%%%",
        "2%%%:%%%%:%%::%",
    ),
    "card": (
        "#" * 16,
        "#### #### #### ####",
        "####-####-####-####",
        "3### ###### #####",
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "0## #### ####",
        "0###/#######",
        "0#### ######",
        "+# (###) ###-####",
        "+## ## ########",
        "00## ### #######",
    ),
    "iban": (
        "^^00" + "#" * 18,
        "^^00 #### #### #### #### ##",
        "^^00 ^^^^ #### #### ##",
    ),
    "national_id": ("###-##-####",),
    "secret": ("~_#" + "*" * 31,),
}
# Formats that count as PII only with supporting context.
_AMBIGUOUS_TEMPLATES = {
    "card": ("#" * 15, "#" * 19),
    "phone": ("#" * 10, "###-####", "### ### ###", "### ### ####"),
    "national_id": ("#" * 9, "### ## ####"),
    "birth_date": ("19##-0#-1#", "20##-1#-2#", "2#/0#/19##", "1#.0#.200#", "#/#/19##"),
    "secret": ("%" * 32, "%" * 40, "%" * 64, "#" + "*" * 23, "#" + "*" * 42 + "="),
    "address": (
        "### ^~ Street",
        "## ^~ ^~ Road",
        "#### ^~ Ave",
        "^~strasse ##",
        "^~weg #a",
        "## rue de la ^~",
        "#, avenue ^~",
        "Calle ^~ ##",
        "Avenida del ^~, ###",
    ),
}
_PASSWORD_TEMPLATES = ("^~~##!", "#*********", "~_^~####")
_NON_PII_TEMPLATES = (
    "978-#-###-#####-#",
    "978##########",
    "19##-20##",
    "## ## ## ## ## ## ##",
    "#.###.###.###.###",
    "#.########",
    "#######.##",
    "1#:##:##",
    "%%:%%:%%:%%:%%:%%",
    "16###########",
    "#####-####",
    "^^##^^^^####",
    "~-~-~-~-~-20##",
    "~/~/20##/~/~_~",
    "~@#.#.#",
    "## @ #.##",
    "#.##.####.###",
    "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
    "key: ~~~",
    "token = ~~.~()",
    "secret: ~~~",
    "~::%%%",
)
_SYLLABLES = [consonant + vowel for consonant in "bdfghklmnprstv" for vowel in "aeiou"]
_CONNECTORS = (
    " ",
    " ",
    ": ",
    " is ",
    " no. ",
    " number ",
    " me on ",
    " = ",
    ' = "',
    "=",
    '": "',
)
_ENDINGS = (" ", " ", " ", ". ", ", ", ".\n", "\n", "!! ", ") ")


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 8000, seed: int = 0
) -> DataFrame:
    """Return a (text, spans) DataFrame with one value per text. About half the values are PII."""

    def generate_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield rows_to_columns(
            [
                _generate_example(Random(f"{seed}/{row_id}"))
                for row_id in batch["id"].to_pylist()
            ]
        )

    ids = spark.range(n_examples, numPartitions=n_examples // 2000 + 1)
    # Materialize so the next Python step doesn't run in the same task and double the worker count.
    return materialize(
        flat_map_batches(ids, generate_batch, f"text string, spans {SPANS_TYPE}")
    )


def _generate_example(random: Random) -> Columns:
    kind = random.choice(PII_KINDS)
    is_pii = random.random() < 0.5
    prefix, value = (_generate_positive if is_pii else _generate_hard_negative)(
        random, kind
    )
    before = _random_filler(random) + prefix
    after = (
        '"' * prefix.endswith('"') + random.choice(_ENDINGS) + _random_filler(random)
    )
    text = before + value + after
    return {
        "text": text.upper() if random.random() < 0.1 else text,
        "spans": [Span(kind, len(before), len(before) + len(value))] * is_pii,
    }


def _generate_positive(random: Random, kind: str) -> tuple[str, str]:
    """Return a context prefix and a PII value of the given kind."""
    if kind == "secret" and random.random() < 0.25:
        return random.choice(CONTEXT_KEYWORDS[kind][:4]) + ' = "', _fill_template(
            random, random.choice(_PASSWORD_TEMPLATES)
        )
    distinctive_templates = _DISTINCTIVE_TEMPLATES.get(kind, ())
    template = random.choice(distinctive_templates + _AMBIGUOUS_TEMPLATES.get(kind, ()))
    value = _fill_template(random, template)
    # Only fix the check digit half the time: mistyped card numbers are just as sensitive.
    if kind == "card" and random.random() < 0.5:
        value = next(
            value[:-1] + digit
            for digit in string.digits
            if passes_luhn(extract_digits(value[:-1] + digit))
        )
    if kind == "iban":
        value = (
            f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
        )
    omit_prefix = template in distinctive_templates and random.random() < 0.6
    return (
        ""
        if omit_prefix
        else random.choice(CONTEXT_KEYWORDS[kind]) + random.choice(_CONNECTORS)
    ), value


def _generate_hard_negative(random: Random, kind: str) -> tuple[str, str]:
    prefix = random.choice(NON_PII_KEYWORDS) + random.choice(_CONNECTORS)
    draw = random.random()
    if draw < 0.3 and kind in ("card", "phone", "national_id"):
        return prefix, _fill_template(
            random, random.choice(_DISTINCTIVE_TEMPLATES[kind])
        )
    templates = (
        _AMBIGUOUS_TEMPLATES[kind]
        if draw < 0.9 and kind in _AMBIGUOUS_TEMPLATES
        else _NON_PII_TEMPLATES
    )
    return prefix * (random.random() < 0.4), _fill_template(
        random, random.choice(templates)
    )


def _fill_template(random: Random, template: str) -> str:
    def expand_placeholder(char: str) -> str:
        return (
            _random_word(random)
            if char == "~"
            else random.choice(_ALPHABETS.get(char, char))
        )

    return "".join(map(expand_placeholder, template))


def _random_word(random: Random) -> str:
    return "".join(random.choices(_SYLLABLES, k=random.randint(1, 3)))


def _random_filler(random: Random) -> str:
    return "".join(
        _random_word(random) + random.choice(_ENDINGS)
        for _ in range(random.randint(0, 8))
    )
