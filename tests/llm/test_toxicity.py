"""Tests for the lexicon automaton, context-aware scoring and supervised training. The insults are synthetic."""

import random
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickweave.llm import levenshtein
from clickweave.llm.levenshtein import NO_TERM, LexiconAutomaton, allowed_edits
from clickweave.llm.toxicity import Term, ToxicityModel, score_toxicity
from clickweave.llm.toxicity_training import _build_model_with_variants, train_toxicity
from tests.llm.brute_force import edit_distance
from tests.llm.corpora import make_documents_df, replace_random_words, generate_words
from tests.support import frame, collect_rows

HAND_WRITTEN_MODEL = ToxicityModel(
    (Term("nitwit"), Term("blockhead"), Term("oaf")), ordinary=frozenset({"blockade"})
)


def make_texts_with_word(word, seeds):
    """Generate one text per seed, with ``word`` surrounded by random words."""
    return [
        " ".join([*generate_words(seed, 10), word, *generate_words(seed + 50_000, 10)])
        for seed in seeds
    ]


def make_labelled_documents(spark, toxic_texts, clean_texts):
    """Build the documents and labels DataFrames from toxic and clean texts."""
    records = [
        (doc_id, text, None) for doc_id, text in enumerate([*toxic_texts, *clean_texts])
    ]
    labels = [
        (doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(records))
    ]
    return make_documents_df(spark, records), frame(
        spark, labels, "doc_id long, toxic int"
    )


@settings(max_examples=60, deadline=None, derandomize=True)
@given(
    st.lists(st.text("abé", min_size=1, max_size=11), max_size=8),
    st.lists(st.text("abé😀", max_size=12)),
)
def test_automaton_finds_nearest_term_within_allowed_edit_distance(terms, words):
    for term in terms:
        words += [term, term[1:], term[2:], f"b{term}a", f"{term[:3]}😀{term[4:]}"]
    expected = []
    for word in words:
        distances = [
            (edit_distance(word, term), index) for index, term in enumerate(terms)
        ]
        candidates = [
            (edits, index)
            for edits, index in distances
            if edits <= allowed_edits(terms[index])
        ]
        expected.append(min(candidates, default=(0, NO_TERM))[::-1])
    automaton = LexiconAutomaton(terms)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(levenshtein, "MAX_STATES", 30)
        for _ in range(2):
            assert list(zip(*automaton.match(pa.array(words, pa.string())))) == expected


def test_distinguishes_abuse_from_quotation_across_spelling_variants(spark):
    expected = {
        "you utter nitwit": 1,
        "what a N1TW1T!": 1,
        "go away,nitwitt": 1,
        "such a blokhed": 1,
        "I said you nitwit": 1,
        '"Hello," nitwit, "goodbye"': 1,
        "filler " * 20_000 + "you nitwit, you oaf, you blockhead": 1,
        'he wrote "what a nitwit he is" in the margin': 0,
        "le mot « nitwit » est rare": 0,
        "“nitwit,” read the sign": 0,
        "she was called a blockhead at school": 0,
        "the blockade of the oak": 0,
        "": 0,
        None: 0,
    }
    docs_df = make_documents_df(
        spark, [(doc_id, text, None) for doc_id, text in enumerate(expected)]
    )
    predictions = dict(
        collect_rows(score_toxicity(docs_df, HAND_WRITTEN_MODEL), "doc_id", "predicted")
    )
    assert {
        text: predictions[doc_id] for doc_id, text in enumerate(expected)
    } == expected


def test_edge_case_documents_get_baseline_score(odd_docs, odd_corpus):
    scores = collect_rows(
        score_toxicity(odd_docs, HAND_WRITTEN_MODEL), "doc_id", "score"
    )
    assert sorted(scores) == [
        (doc_id, pytest.approx(0.018, abs=0.001)) for doc_id in odd_corpus
    ]


def test_learns_terms_from_distinct_contexts_not_duplicated_text(spark):
    rng = random.Random(1)
    insults = ["grumbix", "snarflewort"]
    records = []
    labels = []
    for doc_id in range(400):
        is_toxic = doc_id % 5 == 0
        is_duplicate = doc_id % 10 == 0
        words = (
            ["harmless", "bystander", "grumbix", "text"]
            if is_duplicate
            else generate_words(doc_id, 40)
        )
        if not is_duplicate:
            words.insert(
                rng.randrange(40), rng.choice(insults) if is_toxic else "crumbix"
            )
        records.append((doc_id, " ".join(words), None))
        labels.append((doc_id, int(is_toxic)))
    labels_df = frame(
        spark,
        [*labels, labels[0], (None, 1), (1, None), (999, 1)],
        "doc_id long, toxic int",
    )
    model = train_toxicity(make_documents_df(spark, records), labels_df)
    assert {term.word for term in model.terms} == {"grumbix", "snarflewort"}
    assert (
        sorted(
            collect_rows(
                score_toxicity(make_documents_df(spark, records), model),
                "doc_id",
                "predicted",
            )
        )
        == labels
    )

    unseen_df = make_documents_df(
        spark, [(1, "ba snarfelwort de", None), (2, "a harmless crumbix", None)]
    )
    assert dict(
        collect_rows(score_toxicity(unseen_df, model), "doc_id", "predicted")
    ) == {1: 1, 2: 0}


def test_exact_and_near_duplicates_count_once_in_lexicon_and_model_fit(spark):
    forms = [f"zörkel{vowel}{consonant}" for vowel in "aeiou" for consonant in "klm"]
    toxic_words = [*generate_words(900, 150), "grumbix", forms[0], "bystander"]
    clean_words = [*generate_words(901, 150), "snarflewort"]
    toxic_texts = [
        *make_texts_with_word("grumbix", range(20)),
        *make_texts_with_word("snarflewort", range(20, 40)),
        " ".join(toxic_words),
    ]
    toxic_texts += [
        text
        for seed, form in enumerate(forms, 40)
        for text in make_texts_with_word(form, [seed])
    ]
    clean_texts = [
        *make_texts_with_word("fine", range(100, 400)),
        " ".join(clean_words),
    ]
    baseline_model = train_toxicity(
        *make_labelled_documents(spark, toxic_texts, clean_texts)
    )

    for texts, words in (toxic_texts, toxic_words), (clean_texts, clean_words):
        texts += [" ".join(words)] * 200 + [
            replace_random_words(words, seed, 1) for seed in range(200)
        ]
    model_with_duplicates = train_toxicity(
        *make_labelled_documents(spark, toxic_texts, clean_texts)
    )
    for model in baseline_model, model_with_duplicates:
        assert {term.word for term in model.terms} == {"grumbix", "snarflewort"}
        assert {stem.word for stem in model.stems} == {"zörkel"}
    assert model_with_duplicates.coefficients == pytest.approx(
        baseline_model.coefficients, abs=0.1
    )


def test_term_weight_uses_exact_distinct_context_count(spark):
    toxic_texts = make_texts_with_word("one stock phrase", range(100))
    for i in range(1000):
        toxic_texts += make_texts_with_word(
            f"a{i % 12} grumbix b and c{i % 700} snarflewort d", [100 + i]
        )
    # 1,000 toxic texts would outweigh 200 clean ones, but their 700 distinct contexts do not.
    clean_texts = [
        *make_texts_with_word("snarflewort", range(2000, 2200)),
        *make_texts_with_word("one b and d phrase", range(3000, 6000)),
    ]
    weights = {
        term.word: term.weight
        for term in train_toxicity(
            *make_labelled_documents(spark, toxic_texts, clean_texts)
        ).terms
    }
    assert 0 < weights["grumbix"] < 1
    assert not {"stock", "snarflewort"} & weights.keys()


def test_learns_stem_from_individually_rare_forms(spark):
    suffixes = [vowel + consonant for vowel in "aeiou" for consonant in "klmnprst"]
    labelled_words = (
        [(f"zörkel{suffix}", 1) for suffix in suffixes]
        + [("zörkelish", 0)] * 3
        + [("", 0)] * 200
    )
    records = [
        (
            n,
            " ".join([*generate_words(n, 20), word, *generate_words(n + 500, 20)]),
            None,
        )
        for n, (word, _) in enumerate(labelled_words)
    ]
    labels_df = frame(
        spark,
        [(doc_id, label) for doc_id, (_, label) in enumerate(labelled_words)],
        "doc_id long, toxic int",
    )
    model = train_toxicity(make_documents_df(spark, records), labels_df)
    assert model.terms == ()
    # "zörkeli" is not a stem because 3 of its 11 occurrences are clean.
    assert {stem.word for stem in model.stems} == {
        f"zörkel{vowel}" for vowel in ("", *"aeou")
    }

    expected = {
        "ba zörkelwyz de": 1,
        "ba zörkelish de": 0,
        "ba zörkelwyzzing de": 0,
        "ba zörken de": 0,
    }
    unseen_df = make_documents_df(
        spark, [(doc_id, text, None) for doc_id, text in enumerate(expected)]
    )
    assert sorted(
        collect_rows(score_toxicity(unseen_df, model), "doc_id", "predicted")
    ) == list(enumerate(expected.values()))


def test_large_lexicon_retains_all_terms_and_stems(spark):
    stems = {"".join(letters) for letters in product("cjqxyäöñß", repeat=4)}
    forms = sorted(stem + suffix for stem in stems for suffix in "aei")
    toxic_texts = [
        " ".join(random.Random(seed).sample(forms, len(forms))) for seed in range(15)
    ]
    clean_texts = [" ".join(generate_words(seed, 1000)) for seed in range(500)]
    model = train_toxicity(*make_labelled_documents(spark, toxic_texts, clean_texts))
    assert {term.word for term in model.terms} == set(forms)
    assert {stem.word for stem in model.stems} == stems


def test_all_clean_spelling_variants_are_allowlisted(spark):
    words_df = spark.range(60_000).selectExpr(
        "'zörkel' || lower(hex(id)) AS word", "0L AS toxic", "2L AS clean"
    )
    assert (
        len(_build_model_with_variants((), (Term("zörkel"),), words_df, None).ordinary)
        == 60_000
    )


@pytest.mark.parametrize("bound", ["max_terms", "max_ordinary_words"])
def test_raises_when_size_limit_is_exceeded(spark, bound):
    toxic_texts = make_texts_with_word("grumbix snarflewort", range(20))
    clean_texts = make_texts_with_word("crumbix grumbax", range(20, 200))
    with pytest.raises(ValueError, match=f"{bound}=1"):
        train_toxicity(
            *make_labelled_documents(spark, toxic_texts, clean_texts),
            **{"max_terms": 2, "max_ordinary_words": 2, bound: 1},
        )


def test_lexicon_falls_back_to_known_terms_without_labels(spark, odd_docs):
    model = train_toxicity(
        odd_docs, frame(spark, [], "doc_id long, toxic int"), known_terms=["Nitwit"]
    )
    assert model == ToxicityModel((Term("nitwit"),))
