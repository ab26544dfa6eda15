"""Text normalisation, whitespace collapsing and phrase matching for messages."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyard.functions import ColumnOrName, as_column
from tallyard.rules import LOCK_PHRASE

# A run of letters that is not adjacent to a digit.
_WORD = r"(?<!\p{Alnum})(?>[a-z]+)(?!\d)"

_PRINTABLE_ASCII = r"\A[ -~]*\z"

# Unicode whitespace, zero-width characters and the byte-order mark. Valid in both Java and RE2.
WHITESPACE_PATTERN = (
    r"[\t-\r\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200D}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"
)


def normalize_text(text: ColumnOrName) -> Column:
    """Normalise a message to lowercase ASCII words, removing numbers, codes and punctuation.

    ``'Rate-Gap_77 on GR12'`` becomes ``'rate gap on'`` and ``'12345'`` becomes ``''``.
    """
    return F.array_join(F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0), " ")


def canonical_whitespace(text: ColumnOrName) -> Column:
    """Trim and lowercase the text, collapsing each run of whitespace to a single space."""
    text = as_column(text)
    is_collapsed = text.rlike(_PRINTABLE_ASCII) & ~text.contains("  ")
    collapsed = F.when(is_collapsed, text).otherwise(
        F.regexp_replace(text, f"{WHITESPACE_PATTERN}+", " ")
    )
    return F.lower(F.trim(collapsed))


def contains_token(text: ColumnOrName, token: str) -> Column:
    """Check whether the text contains the token, ignoring case. False for null."""
    return F.coalesce(F.lower(text).contains(token.lower()), F.lit(False))


def is_lock_message(text: ColumnOrName, phrase: str = LOCK_PHRASE) -> Column:
    """Check whether the normalised text contains the phrase. False for null."""
    return _substring_prefilter(text, phrase) & normalize_text(text).contains(
        phrase.lower()
    )


def contains_phrase(text: ColumnOrName, phrase: str = LOCK_PHRASE) -> Column:
    """Check whether the raw text contains the phrase, ignoring case and spacing. False for null."""
    return _substring_prefilter(text, phrase) & canonical_whitespace(text).contains(
        phrase.lower()
    )


def _substring_prefilter(text: ColumnOrName, phrase: str) -> Column:
    """Check for the phrase's longest word so most rows skip the regex. Has no false negatives."""
    return contains_token(text, max(re.findall("[a-z]*", phrase.lower()), key=len))
