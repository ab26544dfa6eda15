"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.runtime import small_table
from tests.support.compare import get_physical_plan

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wé zü".split()
_SHORT_WORDS = "the of and to in a is it".split()

# Texts that tend to break tokenizers and offset calculations.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "no break space\x1c\x85 here",
    "🚚 İstanbul ΟΔΟΣ é \x00 ﻿",
    "a a a a a a a a a a a a",
    "same\n\nsame\n \n \nsame\r\nsame",
]


def prose(seed: int, words: int = 80) -> str:
    """Generate synthetic sentences, deterministic for a given seed."""
    rng, parts = random.Random(seed), []
    for _ in range(words):
        random_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        word = rng.choice(_SHORT_WORDS) if rng.random() < 0.3 else random_word
        parts.append(word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0])
    return "".join(parts).strip()


def junk(seed: int) -> str:
    """Generate low-quality text by corrupting prose in one of four ways."""
    words = prose(seed).split()
    return [
        "### ".join(words),
        "!! ".join(words).upper(),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(word for word in words[:4] for _ in range(20)),
    ][seed % 4]


def make_documents(
    spark, texts: Iterable[str | None], ids: Iterable[int | None] = ()
) -> DataFrame:
    """Create a documents DataFrame, with sequential IDs from 0 unless ``ids`` is given."""
    texts = list(texts)
    rows = [
        (doc_id, text, "en", "web", None if text is None else len(text))
        for doc_id, text in zip(list(ids) or range(len(texts)), texts, strict=True)
    ]
    return small_table(spark, rows, DOCUMENTS_SCHEMA)


def make_labels(spark, label_col: str, values: Iterable[int | None]) -> DataFrame:
    """Create a DataFrame with one label per document, with sequential IDs from 0."""
    return small_table(spark, enumerate(values), f"doc_id bigint, {label_col} int")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that may collide with an operator's internal columns, plus one with a dotted name."""
    names = (*names, "carried", "key", "label", "_bucket", "a.b")
    return df.withColumns({name: F.lit("mine") for name in names})


def preserves_input_columns(result: DataFrame) -> bool:
    """Return whether the default columns added by ``with_conflicting_columns`` are unchanged."""
    columns = ("carried", "key", "label", "_bucket", "`a.b`")
    return set(result.select(*columns).collect()) == {("mine",) * len(columns)}


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether the physical plan requires a Python worker."""
    return any(
        keyword in get_physical_plan(df)
        for keyword in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )
