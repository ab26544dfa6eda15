"""Match the grammar against document clauses and convert the matches to a toxicity probability."""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm.common.logistic import LinearModel, fit_logistic
from tallyard.llm.common.rows import (
    PASSTHROUGH_COLUMN,
    pack_passthrough_columns,
    unpack_passthrough_columns,
)
from tallyard.llm.common.tables import sample_labelled_documents
from tallyard.llm.toxicity.grammar import CLOSE_QUOTE, OPEN_QUOTE, Grammar
from tallyard.llm.toxicity.lexicon import WORD_PATTERN, Lexicon, learn_insults
from tallyard.storage.scratch import Workspace

_EVIDENCE_TYPE = pa.struct(
    [("weight", pa.float64()), ("clauses", pa.int64()), ("worst", pa.string())]
)

# A clause ends at a line break or punctuation mark, except for punctuation inside a short quote.
_CLAUSE = regex.compile(r"""(?:["“«][^"“”«»\n]{0,400}+["”»]|[^.,!?;\n"“«]++|["“«])++""")
_TOKEN = regex.compile(rf"""({WORD_PATTERN})|([“«]|(?<![^\s(:])")|["”»]""")
_WORD_CACHE_SIZE = 100_000

# Match density is measured per passage of this many characters. Shorter texts count as one passage.
_PASSAGE_CHARS = 500


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, a grammar, and a logistic calibration on total match weight and match density.

    The default model classifies a short text as toxic if it contains one targeted insult, one
    threat or two untargeted insults.
    """

    lexicon: Lexicon = field(default_factory=Lexicon)
    grammar: Grammar = field(default_factory=Grammar.compose)
    calibration: LinearModel = field(
        default_factory=lambda: LinearModel(np.array([2.5, 2.5]), bias=-4.0)
    )


def train_toxicity(
    documents_df: DataFrame,
    labels_df: DataFrame,
    training_rows: int = 10_000,
    ridge: float = 0.05,
) -> ToxicityModel:
    """Learn insults and the calibration from at most ``training_rows`` rows of ``labels_df.toxic``.

    Returns the default model unless the labels contain both classes.
    """
    with Workspace() as workspace:
        sample_df = workspace.store(
            sample_labelled_documents(
                documents_df.select("doc_id", "text"), labels_df, "toxic", training_rows
            )
        )
        model = ToxicityModel(Lexicon().with_insults(learn_insults(sample_df)))
        features_df = sample_df.select(
            "label", *_build_features(_extract_evidence(model)["weight"], F.col("text"))
        )
        examples = np.array(sorted(features_df.collect()), float).reshape(
            -1, len(features_df.columns)
        )
    if len(set(examples[:, 0])) < 2:
        return model
    return replace(
        model, calibration=fit_logistic(examples[:, 1:], examples[:, 0], ridge)
    )


def score_toxicity(
    documents_df: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 or 0), ``n_clauses`` matched and ``worst_clause``.

    The score depends only on the full ``text`` and is computed in a single pass with no shuffle.
    Null or empty text scores the same as text with no matches and has a null ``worst_clause``. Ties
    for the worst clause go to the first. Duplicate rows are each scored. Input columns with the
    same name as an output column are overwritten, and empty input produces empty output.
    """
    features = _build_features(
        F.col("evidence.weight"), F.col(PASSTHROUGH_COLUMN)["text"]
    )
    terms = (
        float(weight) * value
        for weight, value in zip(model.calibration.weights, features)
    )
    score = 1 / (1 + F.exp(-sum(terms, F.lit(model.calibration.bias))))
    output_columns = {
        "score": score,
        "predicted": (score >= threshold).cast("int"),
        "n_clauses": F.col("evidence.clauses"),
        "worst_clause": F.col("evidence.worst"),
    }
    return unpack_passthrough_columns(
        pack_passthrough_columns(documents_df, evidence=_extract_evidence(model)),
        output_columns,
    )


class ClauseScorer:
    """Scores the clauses of a text. Only clauses that contain a trigger are tokenized."""

    def __init__(self, lexicon: Lexicon, grammar: Grammar):
        self._grammar = grammar
        self._classify = lru_cache(_WORD_CACHE_SIZE)(lexicon.classify)
        self._triggers = ahocorasick.Automaton()
        for trigger in lexicon.triggers():
            self._triggers.add_word(trigger, trigger)
        self._triggers.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[float, str]]:
        """Yield the score and text of each clause that matches the grammar."""
        if self._is_triggered(text):
            for clause in filter(self._is_triggered, _CLAUSE.findall(text)):
                if score := self._grammar.score(self._symbols(clause)):
                    yield score, clause.strip()

    def _is_triggered(self, text: str) -> bool:
        return len(self._triggers) > 0 and any(self._triggers.iter(text.lower()))

    def _symbols(self, clause: str) -> Iterator[tuple[str, float]]:
        for word, open_quote in _TOKEN.findall(clause.lower()):
            yield (
                self._classify(word)
                if word
                else (OPEN_QUOTE if open_quote else CLOSE_QUOTE, 1.0)
            )


def _extract_evidence(model: ToxicityModel) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        scorer = ClauseScorer(model.lexicon, model.grammar)
        evidence = []
        for text in texts:
            matches = list(scorer.matches(text.as_py() or ""))
            _, worst_clause = max(
                matches, key=lambda match: match[0], default=(0.0, None)
            )
            evidence.append(
                (sum((score for score, _ in matches), 0.0), len(matches), worst_clause)
            )
        return pa.array(evidence, _EVIDENCE_TYPE)

    return F.arrow_udf(
        score_batch, "struct<weight:double,clauses:bigint,worst:string>"
    )("text")


def _build_features(weight: Column, text: Column) -> list[Column]:
    n_passages = F.greatest(F.length(text) / _PASSAGE_CHARS, F.lit(1.0))
    return [
        F.log1p(weight).alias("amount"),
        F.log1p(weight / n_passages).alias("density"),
    ]
