"""Extract identifier mentions from text: rule matches and unclassified candidates."""

import string
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex

# PII kinds detected by the base rules, in tie-breaking order for sorting spans.
BASE_KINDS = ("email", "ip", "card", "phone")

# Maximum number of context words captured directly before or after an identifier.
CONTEXT_WORDS = 3

MENTION_TYPE = pa.struct(
    [
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("kind", pa.string()),
        ("value", pa.string()),
        ("before", pa.list_(pa.string())),
        ("after", pa.list_(pa.string())),
    ]
)

_CONTEXT_CHARS = 120
_MIN_CANDIDATE_LENGTH = 6
_IDENTIFIER_PREFILTER = "[0-9@]|AKIA"
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)


def _extract_digits(match: str) -> str:
    return regex.sub("[^0-9]", "", match)


def _is_ip_address(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(match: str) -> bool:
    """Return whether the match has 12 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(match)[::-1]
    weighted_digits = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(digits)
    )
    return (
        12 <= len(digits) <= 19
        and sum(sum(divmod(n, 10)) for n in weighted_digits) % 10 == 0
    )


def _is_phone_number(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


# (kind, pattern, validator) triples. The lookbehinds don't affect which strings match. They only
# stop the search from restarting inside a run that just failed, which would take quadratic time.
_RULES: tuple[tuple[str, regex.Pattern, Callable[[str], bool]], ...] = (
    (
        "email",
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    ("ip", regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip_address),
    ("card", regex.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    ("phone", regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number),
)

# An AWS access key ID, or a value containing a digit that is assigned to a key such as "password".
_SECRET = regex.compile(
    r"\bAKIA[0-9A-Z]{16}\b"
    r"""|(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?"""
    r"\K(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{8,}"
)

# Alphanumeric groups, optionally joined by punctuation, containing at least one digit.
_CANDIDATE = regex.compile(
    r"(?<![\pL\pN][-_./]?)(?:[A-Za-z]++[-_./]?)*+[0-9][A-Za-z0-9]*+"
    r"(?:(?:[-_./]|(?<=[0-9]) (?=[0-9]))[A-Za-z0-9]++)*+"
)

# Alphanumeric groups of any script and length, optionally joined by punctuation.
_TOKEN = regex.compile(r"@?\w++(?:(?:[-./@+#'’]|(?<=[0-9]) (?=[0-9]))\w++)*+")

# Matches the same words as applying ``normalize_to_bytes`` and splitting on whitespace.
_NORMALIZED_WORD = regex.compile(
    f"[^{regex.escape(string.whitespace + string.punctuation)}]++"
)


def find_mentions(texts: pa.Array) -> pa.Array:
    """Return a list of ``MENTION_TYPE`` structs for each text.

    Offsets are in code points and ``end`` is exclusive. Candidates have a null ``kind``.
    ``before`` and ``after`` hold the normalised context words.
    """
    mentions: list[list] = [[]] * len(texts)
    prefilter_mask = pc.match_substring_regex(texts, _IDENTIFIER_PREFILTER).fill_null(
        False
    )
    for row in pc.indices_nonzero(prefilter_mask).to_pylist():
        text = texts[row].as_py()
        mentions[row] = [_build_mention(text, *span) for span in _spans(text)]
    return pa.array(mentions, pa.list_(MENTION_TYPE))


def extract_tokens_at(text: str, word_indices: Iterable[int]) -> list[tuple]:
    """Return a ``MENTION_TYPE`` tuple per token overlapping a normalised word at ``word_indices``.

    Tokens may have any format. Spans already reported by ``find_mentions`` are excluded.
    """
    word_spans = [match.span() for match in _NORMALIZED_WORD.finditer(text)]
    token_spans = [
        match.span() for match in _TOKEN.finditer(_mask_spans(text, list(_spans(text))))
    ]
    overlapping_spans = set()
    for start, end in (word_spans[index] for index in word_indices):
        first_index = bisect_right(token_spans, start, key=lambda span: span[1])
        overlapping_spans.update(
            token_spans[
                first_index : bisect_left(token_spans, end, key=lambda span: span[0])
            ]
        )
    return [_build_mention(text, *span, None) for span in sorted(overlapping_spans)]


def normalize_to_bytes(text: bytes) -> bytes:
    """Lowercase ASCII letters and replace ASCII punctuation with spaces in UTF-8 text."""
    return text.translate(_NORMALIZATION_TABLE)


def _spans(text: str) -> Iterator[tuple[int, int, str | None]]:
    """Yield ``(start, end, kind)`` for base rule matches, secrets and candidates.

    The base rules run independently of each other. Later searches run with earlier matches masked.
    """
    base_spans = [
        (*match.span(), kind)
        for kind, pattern, is_valid in _RULES
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    masked_text = _mask_spans(text, base_spans)
    secret_spans = [
        (*match.span(), "secret") for match in _SECRET.finditer(masked_text)
    ]
    yield from base_spans + secret_spans
    for match in _CANDIDATE.finditer(_mask_spans(masked_text, secret_spans)):
        if len(match[0]) >= _MIN_CANDIDATE_LENGTH:
            yield *match.span(), None


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, position = [], 0
    for start, end, _ in sorted(spans):
        parts += [text[position:start], "\0" * (end - max(start, position))]
        position = max(position, end)
    return "".join(parts) + text[position:]


def _build_mention(text: str, start: int, end: int, kind: str | None) -> tuple:
    before = normalize_to_bytes(
        text[max(start - _CONTEXT_CHARS, 0) : start].encode()
    ).split()
    after = normalize_to_bytes(text[end : end + _CONTEXT_CHARS].encode()).split()
    return (
        start,
        end,
        kind,
        text[start:end],
        before[-CONTEXT_WORDS:],
        after[:CONTEXT_WORDS],
    )
