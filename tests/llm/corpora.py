"""Small test corpora. All texts, insults and vectors are synthetic."""

import random

import numpy as np

from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id row rank count host kept n_rows start length bucket score ids toxic".split()
)

_SYLLABLES = "ba de fi go hu ka lé mi no pu ra so tü ve wi zo".split()


def generate_words(seed, count):
    """Generate ``count`` synthetic words."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def replace_random_words(words, seed, num_replacements):
    """Replace ``num_replacements`` randomly chosen words and return the joined text."""
    rng, words = random.Random(seed), list(words)
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_documents():
    """Build (doc_id, text, source) rows with nulls, duplicate texts and ids, shared passages, and long or periodic text."""
    base_words = generate_words(1, 150)
    passage = " ".join(generate_words(2, 60))
    overlapping_texts = [
        " ".join(generate_words(3, 200)[start : start + 100])
        for start in range(0, 100, 8)
    ]
    texts = [
        *(
            None,
            None,
            "",
            "",
            " \t\n\x0b\x0c\r ",
            "one",
            "ONE",
            "a b c",
            "a b b c",
            "É é",
            "é é",
        ),
        "it's  we'll\n\n\nx   y 12,5 <|endoftext|> 日本語 😀\x00\x1c\x85 end  ",
        "# a | b $ c\nsame line\n \nsame line\n \nsame line\r\n<b> & *** % more words to follow",
        *("a" * 700, "ab " * 300, "é" * 99, "è" + "é" * 60 + "è", "😀" * 40),
        " ".join(generate_words(4, 30_000) + generate_words(4, 50)),
        *[" ".join(base_words)] * 5,
        " ".join(base_words).upper(),
        "\n".join(base_words),
        *(replace_random_words(base_words, seed, 1 + seed % 6) for seed in range(24)),
        *overlapping_texts,
        *(
            " ".join(
                [
                    *generate_words(seed, seed % 23),
                    passage,
                    *generate_words(seed + 500, seed % 7),
                ]
            )
            for seed in range(100, 140)
        ),
        *(" ".join(generate_words(seed, seed % 300)) for seed in range(1000, 1900, 17)),
    ]
    ids = random.Random(5).sample(range(-50, 400), len(texts) - 1) + [2**62]
    records = [
        (doc_id, text, (None, "big", "big", "small")[doc_id % 4])
        for doc_id, text in zip(ids, texts)
    ]
    return [
        *records,
        records[25],
        (records[26][0], "😀 a greater text under a used id", "big"),
        (None, passage, "big"),
    ]


def get_texts_by_id(records):
    """Map each non-null id to its lexicographically smallest text, in ascending id order."""
    pairs = sorted(
        ((doc_id, text or "") for doc_id, text, *_ in records if doc_id is not None),
        reverse=True,
    )
    return dict(sorted(dict(pairs).items()))


def make_documents_df(spark, records):
    """Create a three-partition DataFrame with extra columns that conflict with the operators' internal names."""
    return (
        frame(spark, records, DOCUMENTS_SCHEMA)
        .selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))
        .repartition(3)
    )


def sample_vectors_at_cosine(vectors, cosine, rng):
    """For each unit vector, sample a random unit vector with the given cosine similarity to it."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    return cosine * vectors + np.sqrt(1 - cosine**2) * normalize_vectors(orthogonal)


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
