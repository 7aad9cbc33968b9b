"""Synthetic annotated sentences for training the personal data (PII) detector when no labelled data is available.

Each sentence contains one or two random values, either PII or hard negatives, optionally preceded by a context
keyword. Ambiguous formats, such as a bare run of ten digits, are labelled as PII only after a matching keyword.
"""

import random
import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.span_candidates import (
    CONTEXT_KEYWORDS,
    NEGATIVE_CONTEXT_KEYWORDS,
    SECRET_KEY_PREFIXES,
    SPAN_KINDS,
    Span,
    iban_remainder,
    luhn_sum,
)
from tallyhouse.llm.tasks import ColumnBatch, map_batches

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"

# In a template, each placeholder expands to a random character from its alphabet, and ~ to a random word.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "^": "23456789",
    "%": "0123456789abcdef",
    "&": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}
_PII_TEMPLATES = {
    "email": [
        "~@~.com",
        "~é~.~##@~.de",
        "~ [at] ~ [dot] org",
        "~(at)~.net",
        "~ at ~ dot com",
        "~.~ @ ~.com",
    ],
    "ip": [
        "1##.^#.#.1##",
        "^#[.]1##[.]^#[.]#",
        "2001:db8:%%%%::%%%:%%%%",
        "2%%%:%%%%:%%%%:%%:%%%%:%%%%:%%%:%%%%",
    ],
    "card": [
        "#" * 16,
        "4" + "#" * 15,
        "#### #### #### ####",
        "5###-####-####-####",
        "4###.####.####.####",
        "37## ###### #####",
    ],
    "phone": [
        "(###) ###-####",
        "^##-###-####",
        "^##.###.####",
        "+1 (###) ###-####",
        "1-^##-###-####",
        "0^ ## ## ## ##",
        "0^# #### ####",
        "(0^#) #######",
    ],
    "iban": [
        "DE00 #### #### #### #### ##",
        "FR00" + "#" * 23,
        "GB00 BANK #### #### #### ##",
        "ES00" + "#" * 20,
    ],
    "ssn": ["1##-##-####", "4##-##-####", "7##-##-####", "0^#-##-####"],
    "secret": [
        prefix + body for prefix in SECRET_KEY_PREFIXES for body in ("&" * 18, "*" * 36)
    ],
}
_CONTEXTUAL_PII_TEMPLATES = {
    "phone": ["^#########", "^##-####", "0^## #######", "^## ### ####"],
    "ssn": ["1########", "5## ## ####"],
    "secret": [
        "%" * 32,
        "%" * 40,
        "%" * 64,
        "&" * 40,
        "*" * 24,
        "*" * 10,
        "~##!",
        "~~#",
    ],
}
_HARD_NEGATIVES_BY_CATEGORY = {
    "handles and sites": [
        "~@~",
        "~@^.#.#",
        "~ at ~.com",
        "~ at ~.~",
        "https://~.org/~/##",
    ],
    "versions": ["^.#.#.#.##", "^^#.9##.#.#"],
    "dates and times": [
        "##:##:##",
        "0^/1#/20##",
        "0^.1#.19##",
        "20##-0^-1#",
        "19## 19## 20## 20##",
    ],
    "amounts": ["^.###.###.9##", "0." + "#" * 16, "0^.##", "^######", "^########"],
    "timestamps": ["1" + "#" * 9, "1" + "#" * 12, "1" + "#" * 18],
    "article numbers": [
        "978" + "#" * 10,
        "978-#-###-#####-#",
        "#" * 12,
        "^##-####",
        "###-##-####-##",
        "9##-##-####",
    ],
    "serial numbers": ["AB##" + "&" * 12, "XY## #### #### ####", "%%:%%:%%:%%:%%:%%"],
    "digests": ["%" * 32, "%" * 40, "%" * 64, "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%"],
    "names": ["~-~-~-20##-~", "~_~#.txt", "~~"],
}
_NEGATIVE_TEMPLATES = [
    template
    for templates in _HARD_NEGATIVES_BY_CATEGORY.values()
    for template in templates
]
_KEYWORD_SEPARATORS = [
    " ",
    " ",
    ": ",
    ": ",
    " = ",
    "=",
    ' = "',
    ': "',
    " is ",
    " number ",
]


def generate_synthetic_examples(
    spark: SparkSession, count: int, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows, each with a sentence in ``text`` and its PII annotations in ``spans``."""

    def generate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            texts, spans = zip(
                *(
                    generate_synthetic_sentence(random.Random(f"{seed}:{row_id}"))
                    for row_id in batch["id"].to_pylist()
                )
            )
            yield {"text": texts, "spans": spans}

    return map_batches(
        spark.range(count), generate_batches, f"text string, spans {SPANS_SCHEMA}"
    )


def generate_synthetic_sentence(rng: random.Random) -> tuple[str, list[Span]]:
    text = _fill_template("~ " * rng.randint(0, 4), rng)
    spans = []
    for _ in range(rng.choice((1, 1, 2))):
        kind = rng.choice(SPAN_KINDS) if rng.random() < 0.5 else None
        has_keyword = rng.random() < 0.5
        templates = (
            _PII_TEMPLATES[kind]
            + _CONTEXTUAL_PII_TEMPLATES.get(kind, []) * 2 * has_keyword
            if kind
            else _NEGATIVE_TEMPLATES
        )
        if has_keyword:
            text += rng.choice(
                CONTEXT_KEYWORDS.get(kind, NEGATIVE_CONTEXT_KEYWORDS)
            ) + rng.choice(_KEYWORD_SEPARATORS)
        value = _with_check_digits(
            kind, _fill_template(rng.choice(templates), rng), rng
        )
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        suffix = (
            '"'
            if text.endswith('"')
            else "" if kind == "secret" else rng.choice(("", "", ".", ","))
        )
        text += value + suffix + " " + _fill_template("~ " * rng.randint(0, 5), rng)
    return text, spans


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(character: str) -> str:
        if character == "~":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        return rng.choice(_PLACEHOLDER_ALPHABETS.get(character, character))

    return "".join(map(expand_placeholder, template))


def _with_check_digits(kind: str | None, value: str, rng: random.Random) -> str:
    """Set valid check digits on all IBANs but only half of the cards, since a mistyped card number is still PII."""
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
    if kind == "card" and rng.random() < 0.5:
        return value[:-1] + str(
            -luhn_sum("".join(filter(str.isdigit, value[:-1])) + "0") % 10
        )
    return value
