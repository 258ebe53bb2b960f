"""Score text toxicity using fuzzy, context-aware lexicon matching.

Each word is matched with a :class:`LexiconAutomaton`, and each hit is classified by its context window. A term inside
quotation marks or after a reporting word counts as *quoted*. Any other counts as *abuse*, with extra weight near "you"
or another hit. A logistic model converts the two totals into a score. :mod:`clickweave.llm.toxicity_training` learns
the lexicon and the model from labels.
"""

import functools
import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, greatest, lit, log1p

from clickweave.llm.batches import to_binary_array, byte_view, map_blocks
from clickweave.llm.corpus import document_texts
from clickweave.llm.levenshtein import NO_TERM, LexiconAutomaton
from clickweave.llm.words import split_words

# Leetspeak substitutions used to evade filters.
LOOKALIKES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
QUOTATION_MARKS = "\"'«»‘’‚“”„‹›"

# Cues for reported speech or word mentions, and for second-person address, in English, French, German and Spanish.
REPORTING_WORDS = (
    *("called", "quote", "quoted", "said", "says", "slur", "term", "word", "wrote"),
    *("dit", "écrit", "mot", "terme", "traité"),
    *("begriff", "nannte", "sagte", "schrieb", "wort"),
    *("dijo", "escribió", "llamó", "palabra", "término"),
)
ADDRESSING_WORDS = (
    *("you", "you're", "your", "yourself"),
    *("toi", "tu", "vous"),
    *("bist", "dich", "dir", "euch"),
    *("eres", "tú", "usted"),
)

# Minimum stem length and maximum suffix length of an inflected form, in letters.
MIN_STEM, MAX_ENDING = 4, 4

# Extra weight for a hit that targets the reader, and for a hit near another hit.
_AIMED_BOOST, _CLUSTER_BOOST = 1.0, 0.25
_REPORTING_WINDOW = 3
_MISSPELLING_DISCOUNT = 0.85

_SEPARATORS = bytes(
    byte
    for byte in string.punctuation.encode()
    if chr(byte) not in (*LOOKALIKES, *QUOTATION_MARKS)
)
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


class Term(NamedTuple):
    """A lowercase abusive word, its weight, and the fraction of its fuzzy matches that are true matches."""

    word: str
    weight: float = 1.0
    misspelling_trust: float = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, an allowlist of ``ordinary`` words that only resemble its terms, and an intercept and feature weights.

    The default coefficients suit a hand-written lexicon. The context window extends ``window`` words to each side.
    ``stems`` match with any short suffix, to support inflected languages.
    """

    terms: tuple[Term, ...]
    ordinary: frozenset[str] = frozenset()
    coefficients: tuple[float, ...] = (-4.0, 2.5, 1.5, 1.0)
    window: int = 8
    stems: tuple[Term, ...] = ()


class Tokens(NamedTuple):
    """Dictionary-encoded texts: ``numbers`` indexes into ``words``, and ``offsets`` delimits the texts.

    ``opens`` and ``closes`` flag the words that open or close a quotation. A word can do both.
    """

    words: pa.Array
    opens: np.ndarray
    closes: np.ndarray
    numbers: np.ndarray
    offsets: np.ndarray


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's :func:`lexicon_evidence`, ``score`` (0 to 1) and ``predicted`` label (1 if score >= 0.5).

    A null or empty text gets the same score as any text without hits.
    """
    intercept, *weights = model.coefficients
    log_odds = intercept + sum(
        weight * feature
        for weight, feature in zip(weights, toxicity_features(), strict=True)
    )
    scored = lexicon_evidence(document_texts(docs), model).withColumn(
        "score", 1 / (1 + exp(-log_odds))
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def lexicon_evidence(corpus: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``n_words``, ``n_hits``, ``n_misspelled`` hits, and the ``abuse`` and ``quoted`` hit weights per text."""
    schema = "doc_id long, n_words long, n_hits long, n_misspelled long, abuse double, quoted double"
    return map_blocks(corpus.select("doc_id", "text"), _weigh_hits, schema, model=model)


def toxicity_features() -> list[Column]:
    """Return the log-scaled feature columns: abuse weight, abuse density and quoted weight."""
    density = 100 * col("abuse") / greatest("n_words", lit(1))
    return [log1p("abuse"), log1p(density), log1p("quoted")]


def tokenize(documents: pa.Array) -> Tokens:
    """Split on whitespace and ASCII punctuation into lowercase words, stripping their quotation marks."""
    data, offsets = byte_view(documents)
    normalized = np.frombuffer(data.tobytes().translate(_TO_SPACES), np.uint8)
    tokens, offsets = split_words(
        to_binary_array(normalized, offsets).view(pa.string())
    )
    encoded = tokens.dictionary_encode()
    raw_words = encoded.dictionary
    opens_quote, closes_quote = (
        pc.not_equal(trim(raw_words, QUOTATION_MARKS), raw_words).to_numpy(
            zero_copy_only=False
        )
        for trim in (pc.utf8_ltrim, pc.utf8_rtrim)
    )
    words = pc.utf8_lower(pc.utf8_trim(raw_words, QUOTATION_MARKS + "¡¿–—…"))
    return Tokens(words, opens_quote, closes_quote, encoded.indices.to_numpy(), offsets)


def match_terms(
    words: pa.Array, terms: tuple[Term, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Run :meth:`LexiconAutomaton.match` with lookalike substitutions. All-digit words never match."""
    term_ids, edits = _build_automaton(tuple(term.word for term in terms)).match(words)
    return (
        np.where(
            pc.utf8_is_digit(words).to_numpy(zero_copy_only=False), NO_TERM, term_ids
        ),
        edits,
    )


def stem_weights(words: pa.Array, stems: tuple[Term, ...]) -> np.ndarray:
    """Return the highest weight among the stems that each word is an inflected form of, or 0 if there are none."""
    weights = np.zeros(len(words))
    stem_words = pa.array([stem.word for stem in stems], pa.string())
    lookup = [*(stem.weight for stem in stems), 0.0]
    for suffix_length in range(1, MAX_ENDING + 1):
        stem_ids = pc.index_in(
            pc.utf8_slice_codeunits(words, 0, -suffix_length), stem_words
        ).fill_null(len(stems))
        np.maximum(weights, np.take(lookup, stem_ids.to_numpy()), out=weights)
    return weights


@functools.lru_cache(maxsize=1)
def _build_automaton(words: tuple[str, ...]) -> LexiconAutomaton:
    return LexiconAutomaton(words, LOOKALIKES)


def _weigh_hits(block: pa.RecordBatch, model: ToxicityModel) -> dict:
    tokens = tokenize(block["text"])
    term_ids, edits = match_terms(tokens.words, model.terms)
    weights = stem_weights(tokens.words, model.stems)
    candidate_ids = np.flatnonzero((term_ids != NO_TERM) | (weights > 0))
    for word_id, word in zip(
        candidate_ids, tokens.words.take(candidate_ids).to_pylist()
    ):
        if word in model.ordinary:
            weights[word_id] = 0
        elif term_ids[word_id] != NO_TERM:
            term = model.terms[term_ids[word_id]]
            confidence = (
                term.misspelling_trust * _MISSPELLING_DISCOUNT ** edits[word_id]
                if edits[word_id]
                else 1
            )
            weights[word_id] = max(weights[word_id], term.weight * confidence)

    hits = np.flatnonzero((weights > 0)[tokens.numbers])
    rows = tokens.offsets.searchsorted(hits, "right") - 1
    is_quoted, multipliers = _analyse_context(tokens, hits, rows, model.window)
    hit_weights = weights[tokens.numbers[hits]]
    is_misspelled = edits[tokens.numbers[hits]] > 0
    return {
        "doc_id": block["doc_id"],
        "n_words": np.diff(tokens.offsets),
        "n_hits": np.bincount(rows, minlength=len(block)),
        "n_misspelled": np.bincount(rows[is_misspelled], minlength=len(block)),
        "abuse": np.bincount(
            rows, hit_weights * multipliers * ~is_quoted, len(block)
        ).astype(float),
        "quoted": np.bincount(rows, hit_weights * is_quoted, len(block)).astype(float),
    }


def _analyse_context(
    tokens: Tokens, hits: np.ndarray, rows: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each hit is quoted, and the weight multiplier from its context window."""
    words_before = hits - tokens.offsets[rows]
    words_after = tokens.offsets[rows + 1] - 1 - hits

    def find_positions(is_cue: np.ndarray) -> np.ndarray:
        return np.flatnonzero(is_cue.take(tokens.numbers))

    def get_distances(cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hit's distance to the previous and next cue, or infinity if there is none in its window."""
        padded = np.concatenate([[-np.inf], cues, [np.inf]])
        before = hits - padded[cues.searchsorted(hits)]
        after = padded[cues.searchsorted(hits, "right") + 1] - hits
        before[before > np.minimum(words_before, window) + 0.5] = np.inf
        after[after > np.minimum(words_after, window) + 0.5] = np.inf
        return before, after

    def is_in(words: tuple[str, ...]) -> np.ndarray:
        return pc.is_in(tokens.words, pa.array(words)).to_numpy(zero_copy_only=False)

    # Position each quotation mark just before or after its word. A standalone mark can open or close a quotation.
    is_attached = ~is_in(("",))
    open_positions = find_positions(tokens.opens)
    close_positions = find_positions(tokens.closes)
    prev_open, next_open = get_distances(
        open_positions - 0.25 * is_attached[tokens.numbers[open_positions]]
    )
    prev_close, next_close = get_distances(
        close_positions + 0.25 * is_attached[tokens.numbers[close_positions]]
    )
    in_quotes = (
        np.isfinite(prev_open + next_close)
        & (prev_open <= prev_close)
        & (next_close <= next_open)
    )

    is_targeted = np.isfinite(
        np.minimum(*get_distances(find_positions(is_in(ADDRESSING_WORDS))))
    )
    is_reported = (
        get_distances(find_positions(is_in(REPORTING_WORDS)))[0] <= _REPORTING_WINDOW
    )
    is_clustered = np.isfinite(np.minimum(*get_distances(hits)))
    return (
        in_quotes | (is_reported & ~is_targeted),
        1 + _AIMED_BOOST * is_targeted + _CLUSTER_BOOST * is_clustered,
    )
