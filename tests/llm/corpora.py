"""Helpers for building small test corpora. All texts, including low-quality and abusive ones, are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

WORD = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "é\xa0ß 😀\x1c\x85 İ",
    "a\x00b\nline\r\nline\r\n",
]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
_FUNCTION_WORDS = "the of and to in is that it".split()


def prose(chance: random.Random, words: int) -> str:
    """Generate sentences of random pseudo-words and English function words."""

    def generate_word() -> str:
        if chance.random() < 0.3:
            return chance.choice(_FUNCTION_WORDS)
        return "".join(chance.choices(_SYLLABLES, k=chance.randint(2, 4)))

    return "".join(
        generate_word() + chance.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        for _ in range(words)
    ).strip()


def junk(chance: random.Random, words: int) -> str:
    """Generate low-quality text by corrupting prose with symbols, uppercasing or repetition."""
    clean_words = prose(chance, words).split()
    corrupted_variants = [
        [word + "###" for word in clean_words],
        [word.upper() + "!!" for word in clean_words],
        sorted(clean_words[:4] * (words // 4)),
    ]
    return " ".join(chance.choice(corrupted_variants))


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with a sequential ``doc_id`` starting at 0."""
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(2)


def with_clashing_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus names that an operator might use internally or mishandle."""
    return rows.select(
        "*",
        *(
            lit("mine").alias(name)
            for name in (*names, "record", "Record_", "a.b", "count")
        )
    )


def assert_passed_through(rows: DataFrame, *names: str) -> None:
    """Assert that the pass-through columns from ``with_clashing_columns`` are unchanged and all names are unique."""
    distinct_rows = (
        rows.select(*names, "record", "Record_", "`a.b`", "count").distinct().collect()
    )
    assert [set(row) for row in distinct_rows] == [{"mine"}]
    assert len(set(rows.columns)) == len(rows.columns)


def by_id(rows: DataFrame, key: str = "doc_id") -> list[dict]:
    return sorted(
        rows.toArrow().to_pylist(), key=lambda row: (row[key] is None, row[key])
    )


def find_pii_brute_force(text: str) -> list[tuple[str, int, int]]:
    """Return the kind, start and end of each strict-format PII span. This is an unoptimised reference version."""

    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character in "0123456789"]

    def passes_luhn(digits: list[int]) -> bool:
        return (
            sum(digits[::-2])
            + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
        ) % 10 == 0

    formats = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    matches = (
        (kind, match)
        for kind, (pattern, _) in formats.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if formats[kind][1](match[0])
    ]
