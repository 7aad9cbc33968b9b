"""Personal data (PII) span detection: strict matching, candidate generation and feature extraction.

Every pattern runs in time linear in the text length, and none matches across a line break.
"""

import ipaddress
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

SPAN_KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "secret")


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int

    def position(self) -> tuple[int, int, int]:
        return self.start, SPAN_KINDS.index(self.kind), self.end


# The patterns below can only match in lines that match this prefilter. It is valid for both re and Arrow.
PREFILTER_PATTERN = r"[0-9@=:]|[ (\[](?:dot|DOT)[ )\]]|[(\[](?:at|AT)[)\]]"

# Formats that always count as PII if they pass validation. The email pattern consumes a run of characters even if no
# domain follows, so that a long run is not rescanned from every position.
_STRICT_PATTERNS = {
    "email": re.compile(
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
    ),
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

# Loose formats, with the span as group 1. Lookahead patterns are tried at every position, so their spans may overlap.
_CANDIDATE_PATTERNS = [
    (kind, re.compile(pattern))
    for kind, pattern in (
        (
            "email",
            r"(?<![\w.%+-])([\w.%+-]{1,64}+@[\w-]{1,63}+(?:\.[\w-]{1,63}+){0,8})",
        ),
        (
            "email",
            r"(?i)(?<![\w.%+-])([\w.%+-]{1,64}+(?: ?[(\[]at[)\]] ?| at | @ )[\w-]{1,63}+"
            r"(?:(?: ?[(\[]dot[)\]] ?| dot |\.)[\w-]{1,63}+){1,8})",
        ),
        ("ip", r"(?<![0-9])(?=([0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3})(?![0-9]))"),
        ("ip", r"(?<![\w:])((?:[0-9a-fA-F]{0,4}:){2,7}[0-9a-fA-F]{1,4})(?![\w:])"),
        ("card", r"(?<![0-9])([0-9]{12,19})(?![0-9])"),
        (
            "card",
            r"(?<![0-9])(?=([0-9]{4}([ .-])(?:[0-9]{4}\2[0-9]{4}\2[0-9]{4}|[0-9]{6}\2[0-9]{4,5}))(?![0-9]))",
        ),
        (
            "phone",
            r"(?<![0-9])(?=((?:\+?[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})(?![0-9]))",
        ),
        (
            "phone",
            r"(?<![0-9])((?:\(0[0-9]{1,4}\)|0[0-9]{1,4})(?:[ ./-][0-9]{2,8}){1,4})(?![0-9])",
        ),
        ("phone", r"(?<![0-9])([0-9]{3}-[0-9]{4}|[0-9]{7,11})(?![0-9])"),
        ("iban", r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b"),
        ("ssn", r"(?<![0-9])([0-9]{3}([ -]?)[0-9]{2}\2[0-9]{4})(?![0-9])"),
        ("secret", r"""[:=] {0,3}["']?([^\s"']{6,}+)"""),
        ("secret", r"(?<![\w+-])(?=[A-Za-z_+-]*+[0-9])([A-Za-z0-9_+-]{20,}+)"),
    )
]

# Context keywords that precede each kind of PII, and negative keywords that precede a non-PII number or code.
CONTEXT_KEYWORDS = {
    "email": "email e-mail mail contact write courriel correo".split(),
    "ip": "ip ipv6 host server client address from".split(),
    "card": "card visa mastercard amex credit payment karte carte tarjeta".split(),
    "phone": "phone tel call mobile fax telefon téléphone teléfono".split(),
    "iban": "iban account bank transfer konto compte cuenta".split(),
    "ssn": "ssn social taxpayer".split(),
    "secret": "token key apikey secret password passwd pwd bearer auth passwort contraseña".split(),
}
NEGATIVE_CONTEXT_KEYWORDS = """
    version release build section chapter order invoice tracking serial part item isbn ref id commit sha checksum hash
    uuid total price population timestamp date years name file url http https see note example
    """.split()

# Access key prefixes used by well-known services.
SECRET_KEY_PREFIXES = ("AKIA", "AIza", "ghp_", "sk-", "sk_live_", "xoxb-")

_COMPILED_PREFILTER = re.compile(PREFILTER_PATTERN)
_DIGIT_RUN_PATTERN = re.compile(r"[0-9]+")
_LETTER_RUN_PATTERN = re.compile(r"[^\W\d_]+")
_CONTEXT_CHARACTERS = 40
_CONTEXT_WORDS = 4


def find_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of every line that matches the prefilter."""
    end = 0
    while match := _COMPILED_PREFILTER.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.end())
        end = len(text) if end < 0 else end
        yield start, end


def find_strict_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each strict pattern, dropping those that fail validation."""
    return [
        Span(kind, *match.span())
        for start, end in find_candidate_lines(text)
        for kind, pattern in _STRICT_PATTERNS.items()
        if kind != "email" or text.find("@", start, end) >= 0
        for match in pattern.finditer(text, start, end)
        if _passes_strict_check(kind, match[0])
    ]


def find_candidate_spans(text: str) -> list[Span]:
    """Return all matches of the loose patterns. They may overlap and include many false positives."""
    spans = {
        Span(kind, *match.span(1))
        for start, end in find_candidate_lines(text)
        for kind, pattern in _CANDIDATE_PATTERNS
        for match in pattern.finditer(text, start, end)
    }
    return sorted(spans, key=Span.position)


def extract_span_features(text: str, span: Span) -> list[float]:
    """Return numeric features describing a span's format and its context within the line."""
    value = text[span.start : span.end]
    before = text[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start].rpartition(
        "\n"
    )[2]
    after = text[span.end : span.end + 2].partition("\n")[0]
    groups = _DIGIT_RUN_PATTERN.findall(value)
    char_counts = Counter(value)
    separators = [character for character in char_counts if not character.isalnum()]
    context_words = _LETTER_RUN_PATTERN.findall(before.lower())[
        : -_CONTEXT_WORDS - 1 : -1
    ]

    def keyword_proximity(keywords: list[str]) -> float:
        return next(
            (
                1 / distance
                for distance, word in enumerate(context_words, 1)
                if word in keywords
            ),
            0,
        )

    return [
        *(kind == span.kind for kind in SPAN_KINDS),
        len(value),
        sum(map(len, groups)),
        len(groups),
        max(map(len, groups), default=0),
        int(groups[0][0]) if groups else -1,
        all(len(group) == 4 and group[:2] in ("19", "20") for group in groups),
        len(separators),
        "(" in value or "[" in value or value.startswith("+"),
        "@" in value,
        " dot " in value,
        value.startswith(SECRET_KEY_PREFIXES),
        value != value.lower() and value != value.upper(),
        -sum(count * math.log2(count / len(value)) for count in char_counts.values())
        / len(value),
        _is_well_formed(span.kind, value),
        keyword_proximity(CONTEXT_KEYWORDS[span.kind]),
        keyword_proximity(NEGATIVE_CONTEXT_KEYWORDS),
        before.rstrip(" \"'").endswith(("=", ":")),
        _continuation_score(before[:-3:-1], separators),
        _continuation_score(after, separators),
    ]


def luhn_sum(digits: str) -> int:
    """Return the Luhn sum of ``digits``, which is a multiple of 10 if the trailing check digit is valid."""
    return sum(
        sum(divmod(int(digit) << index % 2, 10))
        for index, digit in enumerate(reversed(digits))
    )


def iban_remainder(iban: str) -> int:
    """Return the IBAN's mod-97 remainder, which is 1 if the check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _passes_strict_check(kind: str, value: str) -> bool:
    if kind == "email":
        return "@" in value
    groups = _DIGIT_RUN_PATTERN.findall(value)
    if kind == "ip":
        return all(
            len(group.lstrip("0")) <= 3 and int(group[-3:]) <= 255 for group in groups
        )
    digits = "".join(groups)
    return (
        9 <= len(digits) <= 15
        if kind == "phone"
        else 12 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
    )


def _is_well_formed(kind: str, value: str) -> bool:
    match kind:
        case "email":
            return bool(re.search(r"(?i)(\.|dot\W*)[^\W\d_]{2,}$", value))
        case "ip" if ":" in value:
            try:
                return not ipaddress.IPv6Address(value).is_loopback
            except ValueError:
                return False
        case "iban":
            return iban_remainder(value.replace(" ", "")) == 1
        case "ssn":
            return value[:3] not in ("000", "666") and value[0] != "9"
        case "secret":
            return bool(
                _DIGIT_RUN_PATTERN.search(value) and _LETTER_RUN_PATTERN.search(value)
            )
    return _passes_strict_check(kind, value)


def _continuation_score(adjacent_chars: str, separators: list[str]) -> int:
    """Score how strongly the two characters beside a span (nearest first) suggest it is part of a longer token."""
    nearest = adjacent_chars[:1]
    second = adjacent_chars[1:2]
    if nearest.isalnum() or nearest in ("+", "_"):
        return 3
    if second.isdigit():
        return 2 if nearest in separators or nearest != " " else 1
    return 0
