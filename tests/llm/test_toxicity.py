"""Tests for fuzzy lexicon matching, context weighting and model training. The insults are synthetic test data."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_other_columns_preserved,
    documents,
    edit_distance,
    edge_case_documents,
    random_text,
)
from viewtrail.llm.abuse import LexiconFeatureExtractor
from viewtrail.llm.lexicon import EDIT_DISCOUNT, Lexicon
from viewtrail.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

INSULTS = ["blockhead", "nitwit", "dunderhead"]
LEXICON = Lexicon(dict.fromkeys(INSULTS, 1.0))


def create_labels_df(session, rows):
    return session.createDataFrame(rows, "doc_id long, toxic int")


@settings(deadline=None, max_examples=200)
@given(
    st.dictionaries(
        st.from_regex(r"[aé]{1,11}-?", fullmatch=True),
        st.sampled_from([0.5, 1.0]),
        max_size=8,
    ),
    st.lists(st.text("aéx", min_size=1, max_size=13), max_size=30),
)
def test_automaton_matches_edit_distance_reference(terms, words):
    expected = {}
    for word in words:
        match_scores = []
        for term, weight in terms.items():
            stem = term.removesuffix("-")
            candidates = (
                [word] if term == stem else [word[:end] for end in range(len(word))]
            )
            distance = min(edit_distance(candidate, stem) for candidate in candidates)
            if distance <= (len(stem) >= 5) + (len(stem) >= 9):
                match_scores.append(weight * EDIT_DISCOUNT**distance)
        if match_scores:
            expected[word] = max(match_scores)
    assert Lexicon(terms).match(words) == expected


def test_matches_misspellings_but_not_allowlisted_or_overlong_words():
    lexicon = Lexicon(
        {"nitwit": 1.0, "blockhead": 1.0, "x" * 24: 1.0},
        innocent=["blockade", "blocked"],
    )
    words = [
        "n1twit",
        "itwit",
        "bl0ckh3ad",
        "blocked",
        "outwit",
        "x" * 26,
        "x" * 27,
        "x" * 10_000,
    ]
    assert set(lexicon.match(words)) == {"n1twit", "itwit", "bl0ckh3ad", "x" * 26}


def test_misspelled_stem_matches_with_any_suffix():
    lexicon = Lexicon(
        {"nitwit-": 1.0, "blockhead-": 1.0, "dolt-": 1.0}, innocent=["nitpits"]
    )
    words = [
        "nitwitted",
        "n1twitted",
        "n1tw1tted",
        "nitpits",
        "bl0ckh3aded",
        "doltish",
        "d0ltish",
    ]
    expected = {
        "nitwitted": 1.0,
        "n1twitted": EDIT_DISCOUNT,
        "bl0ckh3aded": EDIT_DISCOUNT**2,
        "doltish": 1.0,
    }
    assert lexicon.match(words) == expected


def test_context_separates_quotation_from_abuse(session):
    texts = [
        "You NITWIT, you utter bl*ckhead!",
        "What a nitwit and blockhead.",
        "The editor said that nitwit is rude.",
        'The letter had "you nitwit, you blockhead" in it.',
        "> you nitwit\nPlease be kind.",
        "Nothing to see here.",
    ]
    scored_df = score_toxicity(
        documents(session, list(enumerate(texts))), ToxicityModel(LEXICON)
    ).orderBy("doc_id")
    scores = [row.score for row in scored_df.collect()]
    assert scores == sorted(set(scores), reverse=True)
    assert [row.predicted for row in scored_df.collect()] == [1, 1, 0, 0, 0, 0]
    assert_other_columns_preserved(scored_df, "score")


def test_features_cover_end_of_long_text_and_score_clustered_matches_higher():
    filler = random_text("filler", 50_000)
    features = LexiconFeatureExtractor(LEXICON).read(
        pa.array([f"{filler} nitwit nitwit", f"nitwit {filler} nitwit", None])
    )
    assert features[:, :2].tolist() == [[2, 2], [2, 1], [0, 0]]


def test_fit_learns_toxic_terms_and_allowlist(session):
    toxic = [
        (n, f"{random_text(n, 30)} {INSULTS[n % 3]} {INSULTS[n % 2]}")
        for n in range(40)
    ]
    clean = [
        (n, random_text(n, 30) + " blocked" * (n % 9 == 0)) for n in range(40, 300)
    ]
    labels = [(n, int(n < 40)) for n in range(300)] + [
        (None, 1),
        (900, None),
        (901, 0),
        (0, 1),
        (5000, 1),
    ]
    model = fit_toxicity(
        documents(session, toxic + clean + edge_case_documents()),
        create_labels_df(session, labels),
    )
    assert set(model.lexicon.terms) == set(INSULTS) and model.lexicon.innocent == {
        "blocked"
    }

    holdout_rows = [
        (1, "a nitwitt and a dundrhead"),
        (2, "blocked and blocked again"),
        *edge_case_documents(),
    ]
    filtered_df = drop_toxic(documents(session, holdout_rows), model)
    assert (
        filtered_df.count() == len(holdout_rows) - 1
        and filtered_df.filter("doc_id = 1").isEmpty()
    )
    assert_other_columns_preserved(filtered_df)


@pytest.mark.parametrize(
    "rows, labels",
    [
        ([], []),
        (edge_case_documents(), []),
        (edge_case_documents(), [(903, 0), (905, 0)]),
    ],
)
def test_predicts_non_toxic_without_positive_examples(session, rows, labels):
    docs_df = documents(session, rows)
    predictions = score_toxicity(
        docs_df,
        fit_toxicity(
            docs_df, create_labels_df(session, labels), TrainingConfig(max_examples=1)
        ),
    ).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score < 0.5 and row.predicted == 0 for row in predictions
    )
