"""PII pattern matching: strict format validation, loose candidate patterns and feature extraction.

No pattern matches across a line break, and each runs in time linear in the line length on any input.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

# Also the sort order for spans with the same start offset.
PII_KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "secret")
# Every identifier contains a match, so texts and lines without one can be skipped.
PREFILTER_PATTERN = r"[0-9@]|[\[(]at[\])]"
CONTEXT_CHARS = 32
CONTEXT_BUCKETS = 32

_LOCAL_PART_CHARS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMBER_FORMATS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_CANDIDATE_PATTERNS = [
    (kind, re.compile(pattern))
    for kind, pattern in (
        (
            "email",
            r"(?<![\w.%+-])[\w.%+-]++ ?(?:@|[\[(]at[\])]) ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        ),
        ("ip", r"(?<![\w.])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?!\w)"),
        ("ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?!\w)"),
        ("card", r"(?<!\w)[0-9](?:[ .-]?[0-9]){12,18}(?!\w)"),
        ("card", r"(?<!\w)[0-9]{4}(?:[ .-]?[0-9]{4}){3}(?!\w)"),
        ("phone", r"(?<![\w+])\+?\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?!\w)"),
        (
            "iban",
            r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
        ),
        ("ssn", r"(?<![\w-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])"),
        ("secret", r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+(?!\w)"),
    )
]
# Context keywords for each of `PII_KINDS`, in order, followed by keywords that suggest a non-PII number.
_CONTEXT_PATTERNS = [
    re.compile(rf"(?<![a-z])(?:{keywords})(?![a-z])")
    for keywords in (
        "mail|email|write|contact",
        "ip|host|server|address",
        "card|visa|mastercard|amex",
        "phone|tel|call|mobile|cell|fax",
        "iban|account|bank",
        "ssn|social|taxpayer",
        "token|key|secret|password|bearer",
        "order|invoice|isbn|serial|ref|version|commit|sha|checksum|date|total",
    )
]
_PREFILTER_REGEX = re.compile(PREFILTER_PATTERN)


class Span(NamedTuple):
    """A text span with offsets in code points; `end` is exclusive."""

    kind: str
    start: int
    end: int


def iter_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each line that may contain an identifier."""
    end = 0
    while match := _PREFILTER_REGEX.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.end())
        end = len(text) if end < 0 else end
        yield start, end


def validated(text: str) -> Iterator[Span]:
    """Yield spans for emails and for valid IPv4 addresses, card numbers and international phone numbers.

    Per kind, matches are leftmost and non-overlapping. A match that fails validation is not rescanned.
    """
    for start, end in iter_candidate_lines(text):
        prev_end = start
        for domain in _DOMAIN.finditer(text, start, end):
            prefix = text[
                max(
                    prev_end, text.rfind("@", prev_end, domain.start())
                ) : domain.start()
            ]
            if local_part_length := len(prefix) - len(prefix.rstrip(_LOCAL_PART_CHARS)):
                yield Span("email", domain.start() - local_part_length, domain.end())
                prev_end = domain.end()
        for kind, pattern in _NUMBER_FORMATS.items():
            for match in pattern.finditer(text, start, end):
                if is_valid_identifier(kind, match[0]):
                    yield Span(kind, *match.span())


def candidates(text: str) -> list[Span]:
    """Return the distinct candidate spans. They may overlap and include false positives."""
    spans = (
        Span(kind, *match.span())
        for line_bounds in iter_candidate_lines(text)
        for kind, pattern in _CANDIDATE_PATTERNS
        for match in pattern.finditer(text, *line_bounds)
    )
    return list(dict.fromkeys(spans))


def is_valid_identifier(kind: str, value: str) -> bool:
    """Validate a value's ranges, length or checksum. Return False for kinds that have no such check."""
    groups = re.findall("[0-9]+", value)
    digits = "".join(groups)
    if kind == "ip":
        return len(groups) == 4 and all(
            len(g.lstrip("0")) <= 3 and int(g[-3:]) <= 255 for g in groups
        )
    if kind == "card" and 14 <= len(digits) <= 19:
        doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
        return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
    if kind == "iban":
        compact = value.replace(" ", "")
        return (
            int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
            == 1
        )
    return kind == "phone" and 10 <= len(digits) <= 15


def features(text: str, span: Span) -> list[float]:
    """Build a candidate's feature vector from its kind, format, and surrounding words and punctuation."""
    value = text[span.start : span.end]
    before = text[max(0, span.start - CONTEXT_CHARS) : span.start].lower()
    after = text[span.end : span.end + CONTEXT_CHARS].lower()
    group_lengths = [len(group) for group in re.findall("[0-9]+", value)] or [0]
    char_freqs = [count / len(value) for count in Counter(value).values()]
    context_words = (
        re.findall(r"[^\W\d_]+", before)[-2:] + re.findall(r"[^\W\d_]+", after)[:1]
    )
    buckets = {zlib.crc32(word.encode()) % CONTEXT_BUCKETS for word in context_words}
    return [
        *(kind == span.kind for kind in PII_KINDS),
        is_valid_identifier(span.kind, value),
        len(value),
        *(
            sum(group_lengths),
            len(group_lengths),
            group_lengths[0],
            group_lengths[-1],
            max(group_lengths),
        ),
        *(
            sum(map(predicate, value)) / len(value)
            for predicate in (str.isdigit, str.islower, str.isupper)
        ),
        *map(value.count, " .-:/([+_@"),
        -sum(freq * math.log2(freq) for freq in char_freqs),
        *(pattern.search(before) is not None for pattern in _CONTEXT_PATTERNS),
        any(pattern.search(before) for pattern in _CONTEXT_PATTERNS[:-1]),
        _CONTEXT_PATTERNS[PII_KINDS.index(span.kind)].search(before) is not None,
        before.rstrip(" \"'").endswith((":", "=")),
        re.search(r"[0-9]\W?\Z", before) is not None
        or re.match(r"\W?[0-9]", after) is not None,
        *(bucket in buckets for bucket in range(CONTEXT_BUCKETS)),
    ]
