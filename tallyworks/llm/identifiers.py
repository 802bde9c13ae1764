"""Recognisers for well-formed PII and other candidate identifiers in text."""

import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

MIN_IDENTIFIER_LENGTH = 6
CONTEXT_WINDOW_CHARS = 64
PLACEHOLDER = "_"
IDENTIFIER_PREFILTER_PATTERN = "[0-9@]"

# The email pattern also consumes runs without a domain, and the IP pattern only starts at a number's first
# digit. Neither affects the results, but both avoid quadratic time on very long words or numbers.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP_ADDRESS = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_QUOTED_VALUE = re.compile(r"""[=:] ?["'](?P<value>[A-Za-z0-9_+/=.-]{20,}+)["']""")
_SECRET_NAME = re.compile(
    r"""(?:token|secret|password|(?:api|access|private|secret)[ _-]?key)["']? ?\Z""",
    re.I,
)

_DIGIT = re.compile("[0-9]")
_DIGIT_OR_AT = re.compile(IDENTIFIER_PREFILTER_PATTERN)
_WORD = re.compile(r"\w+")
# Matches a number with optional group separators, or a word with optional internal punctuation.
_TOKEN = re.compile(
    r"[+(]?[0-9](?:[ ().-]{0,2}[0-9]){5,30}+(?![\w@])|[\w@]++(?:[.:%+/-][\w@]++)*+"
)
# Identifier shapes in priority order. The first full match is used, with "code" as the fallback.
_SHAPES = {
    "date": re.compile(
        r"(?:19|20)\d\d(?:([-./]?)(?:0?[1-9]|1[0-2])\1(?:[0-2]?\d|3[01])(?:[T ].*)?|-\d\d|-(?:19|20)\d\d)"
        r"|[0-3]?\d([-./])[0-3]?\d\2(?:19|20)?\d\d(?: .*)?"
    ),
    "time": re.compile(r"[0-2]?\d(?::[0-5]\d){1,2}(?:[ap]m|\.\d+)?", re.I),
    "amount": re.compile(r"\+?\d+\.\d\d?"),
    "number": re.compile(r"[\d ()+./-]+"),
    "address": re.compile(r"[^@]*+@.*", re.S),
    "name": re.compile(r"\D+"),
}


class Span(NamedTuple):
    """A text span in code point offsets; `end` is exclusive."""

    kind: str | None
    start: int
    end: int


class Context(NamedTuple):
    """A context `pattern` such as `me on _`. Patterns that share an `anchor`, here `on _`, are nested. `beyond` is
    the next word that would extend the pattern, or empty for the longest pattern of its type.
    """

    pattern: str
    anchor: str
    beyond: str


def may_contain_identifier(text: str) -> bool:
    return _DIGIT_OR_AT.search(text) is not None


def find_recognised_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, ordered by start and then kind."""
    recognisers = (
        ("email", _EMAIL.finditer(text) if "@" in text else (), lambda match: match[1]),
        (
            "ip",
            _IP_ADDRESS.finditer(text),
            lambda match: all(map(_is_octet, match[0].split("."))),
        ),
        (
            "card",
            _CARD.finditer(text),
            lambda match: _is_card_number(_DIGIT.findall(match[0])),
        ),
        (
            "phone",
            _PHONE.finditer(text),
            lambda match: 10 <= len(_DIGIT.findall(match[0])) <= 15,
        ),
        ("secret", _QUOTED_VALUE.finditer(text), _is_secret),
    )
    valid_matches = (
        (kind, match)
        for kind, matches, is_valid in recognisers
        for match in matches
        if is_valid(match)
    )
    spans = (
        Span(kind, *match.span(match.lastgroup or 0)) for kind, match in valid_matches
    )
    return sorted(spans, key=lambda span: span.start)


def find_candidate_spans(text: str, recognised: list[Span]) -> Iterator[Span]:
    """Yield spans of tokens that meet the minimum length, contain a digit or @, and overlap no recognised span."""
    max_end_before = build_max_end_lookup(recognised)
    for token in _TOKEN.finditer(text):
        start, end = token.span()
        if (
            end - start >= MIN_IDENTIFIER_LENGTH
            and _DIGIT_OR_AT.search(text, start, end)
            and max_end_before(end) <= start
        ):
            yield Span(None, start, end)


def build_max_end_lookup(spans: list[Span]) -> Callable[[int], int]:
    """Build a lookup for the maximum end of the spans starting before an offset. `spans` must be sorted by start."""
    starts = [span.start for span in spans]
    max_ends = list(accumulate((span.end for span in spans), max, initial=0))
    return lambda offset: max_ends[bisect_left(starts, offset)]


def shape_of(spelling: str) -> str:
    return next(
        (name for name, pattern in _SHAPES.items() if pattern.fullmatch(spelling)),
        "code",
    )


def extract_contexts(text: str, span: Span) -> list[Context]:
    """Return patterns such as `call me on _`: one to three words before a span, two after it, or one on each side."""
    before = _WORD.findall(
        _DIGIT.sub(
            "0", text[max(span.start - CONTEXT_WINDOW_CHARS, 0) : span.start].lower()
        )
    )[-3:]
    after = _WORD.findall(
        _DIGIT.sub("0", text[span.end : span.end + CONTEXT_WINDOW_CHARS].lower())
    )[:2]
    anchor = " ".join([*before[-1:], PLACEHOLDER])
    contexts = [
        Context(" ".join([*before[i:], PLACEHOLDER]), anchor, prev_word)
        for i, prev_word in enumerate(["", *before][:-1])
    ]
    if before and after:
        contexts.append(Context(f"{anchor} {after[0]}", anchor, ""))
    if len(after) == 2:
        contexts.append(
            Context(" ".join([PLACEHOLDER, *after]), f"{PLACEHOLDER} {after[0]}", "")
        )
    return contexts


def mask_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a tag such as [EMAIL]. Overlapping spans take the tag of the earliest, then longest."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _is_octet(digits: str) -> bool:
    significant = digits.lstrip("0")
    return len(significant) <= 3 and int(significant or 0) <= 255


def _is_card_number(digits: list[str]) -> bool:
    """Check for 14 to 19 digits with a valid Luhn checksum."""
    values = (
        int(digit) << (position % 2) for position, digit in enumerate(reversed(digits))
    )
    return (
        14 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in values) % 10 == 0
    )


def _is_secret(quoted: re.Match) -> bool:
    """Check for a value assigned to a name such as api_key. Requiring a digit excludes plain-word placeholders."""
    name_match = _SECRET_NAME.search(
        quoted.string, max(quoted.start() - CONTEXT_WINDOW_CHARS, 0), quoted.start()
    )
    return bool(name_match and _DIGIT.search(quoted["value"]))
