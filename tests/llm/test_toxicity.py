"""Test lexicon matching against a reference edit distance, and toxicity scores against labels.

The insults here are synthetic test data.
"""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from meterhouse.llm.lexicon import Lexicon, max_edit_distance
from meterhouse.llm.toxicity import TOXIC_SCORE, fit_toxicity
from meterhouse.runtime.session import create_local_dataframe
from tests.llm.prose import EDGE_CASE_TEXTS, RandomTextGenerator

LABEL_SCHEMA = "doc_id long, toxic int"


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@given(
    st.lists(st.text("abé", min_size=1, max_size=11), max_size=6),
    st.lists(st.text("abé", max_size=13), max_size=20),
)
def test_lexicon_finds_nearest_term(terms, words):
    for word, term_index, edits in zip(
        words, *Lexicon(terms).nearest(words), strict=True
    ):
        match_distances = [
            d for t in terms if (d := edit_distance(word, t)) <= max_edit_distance(t)
        ]
        assert (term_index >= 0) == bool(match_distances)
        assert term_index < 0 or edits == min(match_distances) == edit_distance(
            word, terms[term_index]
        )


def test_lexicon_matches_stems_and_masked_letters():
    term_indices, edits = Lexicon(["grub*", "scum"]).nearest(
        ["grubworm" * 9, "gru", "sc*m", "scumble"]
    )
    assert list(term_indices) == [0, -1, 1, -1]
    assert edits[0] == edits[2] == 0


@pytest.fixture(scope="module")
def scores_without_labels(spark, docs_of):
    model = fit_toxicity(docs_of([]), create_local_dataframe(spark, [], LABEL_SCHEMA))
    return lambda texts: [
        row.score for row in model.score(docs_of(texts)).sort("doc_id").collect()
    ]


def test_detects_obfuscated_insults(scores_without_labels):
    texts = [
        "an 1d10t!!",
        "so STUUPID.",
        "an imbecyle",
        "well,m*ron",
        "fine " * 50_000 + "scum",
    ]
    assert min(scores_without_labels(texts)) >= TOXIC_SCORE
    assert (
        max(scores_without_labels([*EDGE_CASE_TEXTS, "a closer look", "1005 ***"]))
        < TOXIC_SCORE
    )


def test_quoted_insults_score_below_toxicity_threshold(scores_without_labels):
    targeted, untargeted, after_quote, quoted, reported = scores_without_labels(
        [
            "you are an idiot",
            "what an idiot",
            'a "fine" idiot, a "great" one',
            "the book «the idiot» is long",
            'she said "you are an idiot" and left',
        ]
    )
    assert targeted > untargeted == after_quote >= TOXIC_SCORE > quoted > reported


def test_learns_stems_without_overfitting_to_duplicated_text(spark, docs_of):
    generator = RandomTextGenerator(1)
    common_words = generator.words(300)
    duplicated_text = generator.text(40)

    def make_filler():
        return " ".join(generator.choices(common_words, k=30))

    toxic_texts = [
        f"{make_filler()} zorgl{generator.word()} {make_filler()}" for _ in range(25)
    ]
    toxic_texts += [f"{duplicated_text} zorglub"] * 30
    texts = toxic_texts + [make_filler() + " " + make_filler() for _ in range(400)]
    labels = [(n, int(n < len(toxic_texts))) for n in range(len(texts))] + [
        (0, 0),
        (1, None),
        (None, 1),
    ]
    model = fit_toxicity(
        docs_of(texts), create_local_dataframe(spark, labels, LABEL_SCHEMA)
    )
    scores = dict(
        model.score(
            docs_of(["a zorglish one", duplicated_text, make_filler()])
        ).collect()
    )
    assert scores[0] >= TOXIC_SCORE > 0.1 > max(scores[1], scores[2])


def test_learns_all_predictive_terms_in_large_vocabulary(spark, docs_of):
    generator = RandomTextGenerator(2)
    common_words = generator.words(300)
    insults = [generator.word() + generator.word() for _ in range(1500)]

    def make_toxic_texts():
        words = generator.sample(insults, len(insults))
        return [" ".join(words[start : start + 3]) for start in range(0, len(words), 3)]

    toxic_texts = [text for _ in range(10) for text in make_toxic_texts()]
    texts = toxic_texts + [
        " ".join(generator.choices(common_words, k=40)) for _ in range(6000)
    ]
    labels = [(n, int(n < len(toxic_texts))) for n in range(len(texts))]
    model = fit_toxicity(
        docs_of(texts), create_local_dataframe(spark, labels, LABEL_SCHEMA)
    )
    n_known = (model.lexicon.nearest(insults)[1] == 0).sum()
    n_flagged = (
        model.score(docs_of(make_toxic_texts()))
        .where(f"score >= {TOXIC_SCORE}")
        .count()
    )
    assert (n_known, n_flagged) == (1500, 500)
    assert model.score(docs_of(texts[-1:])).first().score < 0.1
