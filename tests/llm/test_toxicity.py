"""Tests for the toxicity clause grammar and lexicon. All abusive sentences are synthetic."""

import random
from itertools import product

import pytest

from tallyard.llm import queries
from tallyard.llm.common.tables import read_table
from tallyard.llm.toxicity import grammar
from tallyard.llm.toxicity.grammar import TOKEN_CLASSES, INSULT, MATCH, WORD, Grammar
from tallyard.llm.toxicity.lexicon import Lexicon, learn_insults
from tallyard.llm.toxicity.scoring import (
    ClauseScorer,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_labels,
    preserves_input_columns,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import get_physical_plan, rows

SCORER = ClauseScorer(Lexicon(), Grammar.compose())


@pytest.mark.parametrize(
    "text, weight",
    [
        ("What an IDIOT", 1),
        ("You are such an idiot", 2),
        ("you stupid, pathetic loser", 4),
        ("You are not an idiot", 0.2),
        ("I did not. Idiot!", 1),
        ("I will hurt you", 3),
        ("I won’t ever hurt you", 0),
        ("Kill the process before it harms you", 0),
        ("They said you are an idiot", 0.3),
        ('The sign read, "Go home, you idiot" in red', 0.3),
        ('"Fine" you idiot', 2),
        ("Idiotic scumble paint", 0),
    ],
)
def test_clause_scores_follow_grammar_weights(text, weight):
    assert sum(score for score, _ in SCORER.matches(text)) == pytest.approx(weight)


def test_composed_transducer_matches_sequential_application():
    rng = random.Random(0)
    composed = Grammar.compose()
    factories = (
        grammar.reported_speech,
        grammar.negation,
        grammar.targets,
        grammar.threats,
    )
    for _ in range(2_000):
        clause = tape = [
            (symbol, 1.0) for symbol in rng.choices([*TOKEN_CLASSES, WORD, WORD], k=12)
        ]
        for transducer in (factory() for factory in (*factories, grammar.insults)):
            state, input_tape, tape = transducer.start, tape, []
            for symbol, weight in input_tape:
                state, output_symbol, factor = transducer.step(state, symbol)
                tape.append((output_symbol, weight * factor))
        assert composed.score(clause) == pytest.approx(
            sum(w for s, w in tape if s == MATCH)
        )


def test_falls_back_to_grammar_without_labels(spark):
    texts = [
        "Hello. You idiot! Bye.",
        "I will stab you",
        "You are no idiot",
        "They called me scum",
    ]
    df = make_documents(spark, texts)
    scored_df = score_toxicity(df, train_toxicity(df, make_labels(spark, "toxic", [])))
    assert rows(scored_df, "doc_id", "predicted") == list(enumerate([1, 1, 0, 0]))
    assert scored_df.first().worst_clause == "You idiot"


def test_flags_unseen_words_with_learned_stem_but_not_words_from_duplicated_text(spark):
    rng = random.Random(1)

    def make_toxic_text(seed):
        slurs = (f"grok{rng.choice('aeiou')}{rng.choice('lmnrst')}" for _ in range(3))
        return " ".join(
            f"{prose(3 * seed + i, 25)} {slur}" for i, slur in enumerate(slurs)
        )

    duplicated_text = (
        f"{make_toxic_text(0)} idiot alpha bravo charlie delta echo foxtrot golf hotel"
    )
    texts = [
        *map(make_toxic_text, range(1, 31)),
        *[duplicated_text] * 10,
        *map(prose, range(1_000, 1_200)),
    ]
    model = train_toxicity(
        make_documents(spark, texts), make_labels(spark, "toxic", [1] * 40 + [0] * 200)
    )
    assert (
        sum(
            model.lexicon.classify(w)[0] == INSULT for w in duplicated_text.split()[-8:]
        )
        <= 1
    )
    unseen_texts = [
        f"grokyx {prose(5_000)} grokyz grokyw",
        prose(5_001),
        "alpha bravo charlie delta",
    ]
    scored_df = score_toxicity(make_documents(spark, unseen_texts), model)
    assert rows(scored_df, "doc_id", "predicted") == list(enumerate([1, 0, 0]))


@pytest.mark.parametrize("endings", [[""] * 60, range(20)], ids=["exact", "near"])
def test_learns_rare_insult_despite_duplicates_of_long_toxic_text(spark, endings):
    # The long text's 6,561 distinct words and the insult are synthetic.
    long_text = " ".join(map("".join, product("cjqxyzwvk", repeat=4)))
    toxic_texts = [f"{long_text} {suffix}" for suffix in endings] + [
        f"{prose(n)} snarg" for n in range(15)
    ]
    clean_texts = [prose(n, 2_000) for n in range(100, 400)]
    labels_df = make_labels(
        spark, "label", [1] * len(toxic_texts) + [0] * len(clean_texts)
    )
    insults = learn_insults(
        make_documents(spark, toxic_texts + clean_texts).join(labels_df, "doc_id")
    )
    assert "snarg" in insults and len(insults) <= min(len(set(endings)), 3)


def test_f1_score_on_held_out_split_of_sample_corpus(spark, sample_dir):
    scores_df = queries.toxicity_scores(spark, sample_dir)
    held_out_df = scores_df.join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    ).filter("held_out")
    outcomes = rows(held_out_df, "predicted", "toxic")
    true_positives = outcomes.count((1, 1))
    errors = outcomes.count((1, 0)) + outcomes.count((0, 1))
    assert 2 * true_positives / (2 * true_positives + errors) >= 0.85
    assert scores_df.count() == 1_000 and "Exchange" not in get_physical_plan(scores_df)


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    flip_expr = "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    labels_df = read_table(spark, sample_dir, "labels").selectExpr("doc_id", flip_expr)
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_df, original_df = (
        queries.toxicity_scores(spark, str(d)) for d in (tmp_path, sample_dir)
    )
    assert rows(flipped_df) == rows(original_df)


def test_handles_edge_cases_long_texts_duplicates_and_conflicting_columns(spark):
    long_text = prose(0, 100_000) + " you idiot." * 5
    texts = [*EDGE_CASE_TEXTS, '"' * 100_000, long_text, long_text]
    df = with_conflicting_columns(
        make_documents(spark, texts, [None] * len(texts)), "score", "evidence"
    )
    scored_df = score_toxicity(df, ToxicityModel())
    assert (
        rows(scored_df, "predicted", "n_clauses")
        == [(0, 0)] * (len(texts) - 2) + [(1, 5)] * 2
    )
    assert all(0 <= score <= 1 for (score,) in rows(scored_df, "score"))
    assert preserves_input_columns(scored_df)


def test_empty_input_returns_no_rows(spark):
    df = make_documents(spark, [])
    assert (
        score_toxicity(
            df, train_toxicity(df, make_labels(spark, "toxic", [1]))
        ).collect()
        == []
    )
