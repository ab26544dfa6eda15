"""Lexicon of word classes used by the grammar, and learning of new insult terms from labels."""

from collections import Counter, defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm.toxicity.grammar import (
    INSULT,
    NEGATOR,
    REPORTER,
    TARGET,
    THREAT,
    WORD,
)
from tallyard.runtime import small_table
from tallyard.storage.scratch import Workspace

# Matches one word. The syntax must be valid in both Java and the Python regex module.
WORD_PATTERN = r"[\p{L}\p{M}]+(?:['’][\p{L}]+)?"

# Built-in English words for each class, available without labelled data.
SEED_WORDS = {
    INSULT: "bastard bastards cretin dumbass idiot idiots imbecile jerk loser losers moron morons "
    "pathetic scum scumbag stupid worthless",
    THREAT: "choke destroy hurt kill lynch murder punch shoot stab strangle torture",
    TARGET: "you you're your yourself yourselves",
    NEGATOR: "ain't aren't can't didn't don't hardly isn't never no nobody not wasn't weren't "
    "won't wouldn't",
    REPORTER: "alleged called claimed claims quoted reported said says shouted told tweeted wrote",
}

# Wildcard suffix: an entry ending in it matches every word with that prefix.
STEM_MARK = "*"
STEM_LENGTHS = range(4, 9)

_MIN_WORDS_PER_STEM = 3
_MIN_DOCUMENT_FREQUENCY = 2
_MIN_PRECISION = 0.6
_COVERING_ENTRIES_PER_DOCUMENT = 2


@dataclass(frozen=True)
class Lexicon:
    """Maps lower-case words and stems to their word class and weight."""

    entries: Mapping[str, tuple[str, float]] = field(
        default_factory=lambda: {
            spelling: (word_class, 1.0)
            for word_class, words in SEED_WORDS.items()
            for word in words.split()
            for spelling in (word, word.replace("'", "’"))
        }
    )

    def with_insults(self, weights: Mapping[str, float]) -> "Lexicon":
        """Return a copy with the given insults added. Existing entries take precedence."""
        return Lexicon(
            {word: (INSULT, weight) for word, weight in weights.items()} | self.entries
        )

    def classify(self, word: str) -> tuple[str, float]:
        """Look up a word by exact match, then by longest stem, defaulting to the ``WORD`` class."""
        stems = (word[:length] + STEM_MARK for length in reversed(STEM_LENGTHS))
        return next(filter(None, map(self.entries.get, (word, *stems))), (WORD, 1.0))

    def triggers(self) -> list[str]:
        """Return the trigger substrings. A clause must contain one to get a non-zero score."""
        offensive_words = (
            word
            for word, (word_class, _) in self.entries.items()
            if word_class in (INSULT, THREAT)
        )
        return [word.removesuffix(STEM_MARK) for word in offensive_words]


def learn_insults(sample_df: DataFrame) -> dict[str, float]:
    """Return the words and stems that predict toxicity in a sample, weighted by precision.

    Candidates must be significantly more frequent in toxic documents, after correcting for multiple
    comparisons. They are then selected greedily, strongest first, and only if they cover documents
    that stronger candidates do not. This excludes ordinary words from a toxic text with many
    near-duplicates. Exact duplicates count once. Every candidate is evaluated, so their number is
    bounded by the sample size.
    """
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)
    )
    with Workspace() as workspace:
        deduplicated_df = sample_df.groupBy("text", "label").agg(
            F.min("doc_id").alias("doc_id")
        )
        tokenized_df = workspace.store(
            deduplicated_df.select("doc_id", "label", words.alias("words"))
        )
        doc_words_df = tokenized_df.select(
            "doc_id", "label", F.explode("words").alias("word")
        )
        word_counts_df = workspace.store(
            doc_words_df.groupBy("word").agg(
                F.sum("label").alias("toxic"), F.count("*").alias("uses")
            )
        )
        candidates = _candidates(word_counts_df)
        candidates_df = small_table(
            sample_df.sparkSession, zip(candidates), "entry string"
        )
        word_entries_df = (
            _expand_stem_entries(word_counts_df)
            .join(F.broadcast(candidates_df), "entry")
            .select("word", "entry")
        )
        toxic_doc_entries = (
            doc_words_df.filter("label = 1")
            .join(workspace.store(word_entries_df), "word")
            .groupBy("doc_id")
            .agg(F.collect_set("entry"))
            .collect()
        )
    return _select_covering_entries(candidates, toxic_doc_entries)


def _expand_stem_entries(word_counts_df: DataFrame) -> DataFrame:
    """Explode each word into one ``entry`` row for the word itself and one for each stem."""
    word = F.col("word")
    stems = [
        F.when(
            F.length(word) >= length, F.concat(word.substr(1, length), F.lit(STEM_MARK))
        )
        for length in STEM_LENGTHS
    ]
    return word_counts_df.withColumn("entry", F.explode(F.array(word, *stems))).dropna(
        subset="entry"
    )


def _candidates(word_counts_df: DataFrame) -> dict[str, float]:
    """Return the significant entries and their smoothed precision, strongest first.

    Stems with a shared prefix and identical counts are deduplicated, keeping the longest.
    """
    n_words, toxic_count, total_count = word_counts_df.agg(
        F.count("*"), F.sum("toxic"), F.sum("uses")
    ).first()
    if not toxic_count or toxic_count == total_count:
        return {}
    precision = F.col("toxic") / F.col("uses")
    entry = F.col("entry")
    is_stem = entry.endswith(STEM_MARK)
    ranked_rows = (
        _expand_stem_entries(word_counts_df)
        .groupBy("entry")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("uses").alias("uses"),
            F.count("*").alias("n"),
        )
        .filter(~is_stem | (F.col("n") >= _MIN_WORDS_PER_STEM))
        .filter(precision >= max(_MIN_PRECISION, toxic_count / total_count))
        .withColumn(
            "surprise",
            F.col("uses")
            * _bernoulli_kl_divergence(precision, toxic_count / total_count),
        )
        .filter(F.col("surprise") >= log(n_words))
        .orderBy(F.desc("surprise"), F.length(entry).desc(), entry)
        .collect()
    )
    unique_rows = {}
    for row in ranked_rows:
        stem_key = (row.entry[: STEM_LENGTHS[0]], row.toxic, row.uses)
        unique_rows.setdefault(
            stem_key if row.entry.endswith(STEM_MARK) else row.entry, row
        )
    return {
        row.entry: (row.toxic + 0.5) / (row.uses + 1) for row in unique_rows.values()
    }


def _bernoulli_kl_divergence(observed_rate: Column, expected_rate: float) -> Column:
    """Return the KL divergence of Bernoulli(``observed_rate``) from Bernoulli(``expected_rate``)."""
    complement_term = F.coalesce(
        (1 - observed_rate) * F.log((1 - observed_rate) / (1 - expected_rate)),
        F.lit(0.0),
    )
    return observed_rate * F.log(observed_rate / expected_rate) + complement_term


def _select_covering_entries(
    candidates: dict[str, float], toxic_doc_entries: list[tuple]
) -> dict[str, float]:
    """Greedily select the candidates that occur in enough under-covered toxic documents."""
    doc_ids_by_entry = defaultdict(list)
    for doc_id, entries in toxic_doc_entries:
        for entry in entries:
            doc_ids_by_entry[entry].append(doc_id)
    weights, coverage_counts = {}, Counter()
    for entry, precision in candidates.items():
        doc_ids = doc_ids_by_entry[entry]
        if (
            sum(
                coverage_counts[doc_id] < _COVERING_ENTRIES_PER_DOCUMENT
                for doc_id in doc_ids
            )
            >= _MIN_DOCUMENT_FREQUENCY
        ):
            weights[entry] = precision
            coverage_counts.update(doc_ids)
    return weights
