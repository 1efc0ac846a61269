"""All abusive sentences in this module are synthetic test data."""

import random
import zlib

import pyarrow as pa
import pytest

from ordermill.llm.clause_grammar import (
    ALPHABET,
    CASCADE,
    DEFAULT_ABUSE_LEXICON,
    build_clause_matcher,
)
from ordermill.llm.corpus import read_table
from ordermill.llm.queries import toxicity_scores
from ordermill.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.comparison import to_multiset, to_tuples
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    generate_text,
)
from tests.rows import make_df


def labels(spark, rows):
    return make_df(spark, rows, "doc_id long, toxic int")


@pytest.mark.parametrize(
    ("text", "clauses"),
    [
        ("What an idiot", [("insult", 1)]),
        ("You’re an IDIOT!", [("insult", 2)]),
        ("you stupid worthless idiot", [("insult", 4)]),
        ("You are not an idiot.", [("insult", 0.2)]),
        ("No, you idiot.", [("insult", 2)]),
        ("Not now. Idiot.", [("insult", 1)]),
        ("Kim said you are an idiot.", [("insult", 0.4)]),
        ('"Go home. You idiot." Moron', [("insult", 0.4), ("insult", 1)]),
        ('A 5" nail\nyou idiot', [("insult", 2)]),
        ("I will kill you.", [("threat", 4)]),
        ("I will never hurt you.", [("threat", 0.4)]),
        ("This will kill the process for you.", []),
        ("It is foolproof.", []),
    ],
)
def test_clause_weights_depend_on_structure(text, clauses):
    (actual,) = build_clause_matcher().clauses(pa.array([text]))
    assert [
        (clause["kind"], round(clause["weight"], 6)) for clause in actual
    ] == clauses


def test_composed_transducer_matches_sequential_application():
    symbols = random.Random(0).choices(ALPHABET, k=20_000)
    expected = [(symbol, 1.0) for symbol in symbols]
    for transducer in CASCADE:
        state = transducer.start
        for index, (symbol, weight) in enumerate(expected):
            state, output, factor = transducer.step(state, symbol)
            expected[index] = (output, weight * factor)
    arcs, state = build_clause_matcher().arcs, 0
    for symbol, expected_arc in zip(symbols, expected, strict=True):
        state, *arc = arcs[state][symbol]
        assert tuple(arc) == expected_arc


def test_supports_large_lexicon_with_special_characters(spark):
    rng = random.Random(0)
    words = ["".join(rng.choices("абвгдежзиклмнопрстуф", k=9)) for _ in range(100_000)]
    model = ToxicityModel(frozenset([*words, "f**l", "a(s", "*", ""]))
    docs_df = documents(
        spark, [(1, f"You {words[-1]}!"), (2, "a(s good as new"), (3, None)]
    ).coalesce(1)
    assert sorted(to_tuples(drop_toxic(docs_df, model).select("doc_id"))) == [
        (2,),
        (3,),
    ]


def test_edge_cases_are_non_toxic_and_long_text_is_not_truncated(spark):
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (1, f"İ😀 {LONG_TEXT}. You idiot!"),
            (2, "You are no idiot."),
        ],
    )
    scored_df = score_toxicity(docs_df)
    toxic_rows = [row for row in scored_df.collect() if row.score >= 0.5]
    assert [
        (row.doc_id, row.clauses[0].start - len(LONG_TEXT)) for row in toxic_rows
    ] == [(1, 5)]
    assert scored_df.where("score BETWEEN 0 AND 1").count() == docs_df.count()
    assert to_multiset(drop_toxic(docs_df)) == to_multiset(
        docs_df.where("NOT doc_id <=> 1")
    )
    assert get_physical_plan(scored_df).count(
        "over_texts"
    ) == 1 and "Exchange" not in get_physical_plan(scored_df)


def test_fit_adds_new_abusive_terms_and_removes_benign_terms(spark):
    suffixes = "ar er ir or ur".split()
    toxic_rows = [
        (
            n,
            generate_text(n)
            + "".join(f" blorg{suffixes[n % cycle]}" for cycle in (3, 4, 5)),
        )
        for n in range(20)
    ]
    duplicate_rows = [(100 + n, toxic_rows[0][1]) for n in range(30)]
    clean_rows = [
        (200 + n, f"{generate_text(200 + n)} jerk chicken") for n in range(60)
    ]
    label_rows = (
        [(row[0], 1) for row in toxic_rows + duplicate_rows]
        + [(row[0], 0) for row in clean_rows + EDGE_CASE_ROWS]
        + [(0, 0), (1, None)]
    )
    model = fit_toxicity_model(
        documents(spark, toxic_rows + duplicate_rows + clean_rows + EDGE_CASE_ROWS),
        labels(spark, label_rows),
    )
    assert model.abuse ^ DEFAULT_ABUSE_LEXICON == {"blorg*", "jerk"}
    unseen_df = documents(
        spark,
        [(1, "such blorgs, such blorging"), (2, generate_text(0)), (3, "jerk sauce")],
    )
    assert [row.doc_id for row in drop_toxic(unseen_df, model).collect()] == [2, 3]


def test_fit_without_labels_returns_default_model(spark):
    assert (
        fit_toxicity_model(documents(spark, EDGE_CASE_ROWS), labels(spark, []))
        == ToxicityModel()
    )
    assert score_toxicity(documents(spark, [])).isEmpty()


def test_held_out_recall_and_precision_meet_thresholds(spark, large_dir):
    scored_rows = toxicity_scores(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    ground_truth = dict(
        to_tuples(read_table(spark, large_dir, "labels").select("doc_id", "toxic"))
    )
    outcomes = [
        (ground_truth.get(row.doc_id), row.predicted)
        for row in scored_rows
        if row.held_out
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_positives / (true_positives + false_negatives) >= 0.9
        and true_positives / (true_positives + false_positives) >= 0.95
    )
