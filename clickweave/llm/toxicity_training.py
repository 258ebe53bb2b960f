"""Learn a toxicity lexicon and its feature weights from labelled documents."""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    desc,
    explode,
    least,
    left,
    lit,
    log,
    sequence,
    substring,
    when,
    xxhash64,
)

from clickweave.llm.batches import Batches, map_batches, map_blocks, run_bounds
from clickweave.llm.corpus import deduplicate_by_key, store, store_small, document_texts
from clickweave.llm.levenshtein import NO_TERM
from clickweave.llm.minhash import find_near_duplicates
from clickweave.llm.toxicity import (
    MAX_ENDING,
    MIN_STEM,
    Term,
    ToxicityModel,
    toxicity_features,
    lexicon_evidence,
    match_terms,
    stem_weights,
    tokenize,
)
from clickweave.llm.words import hash_values, mix64

# Minimum fraction of a term's documents that must be toxic, followed by the log-likelihood ratios (against the base
# rate) required for a term to be included and to get full weight.
_MIN_PRECISION = 0.8
_MIN_SURPRISE, _FULL_SURPRISE = 8.0, 25.0

# Minimum successor variety: the number of distinct letters that must follow a stem in toxic documents.
_MIN_BRANCHES = 3

_NEWTON_STEPS = 50


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[str] = (),
    max_examples: int = 250_000,
    max_terms: int | None = None,
    max_ordinary_words: int | None = None,
) -> ToxicityModel:
    """Fit a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1. Conflicting labels resolve to 1.

    At most ``max_examples`` labels are sampled by a hash of ``doc_id``, which bounds the data broadcast and collected
    for the fit. The lexicon contains ``known_terms`` plus every qualifying term and stem. If either class has no
    examples, the model uses only the known terms and the default coefficients.

    To limit model size, set ``max_terms`` (applied separately to learned terms and stems) or ``max_ordinary_words``
    (applied to allowlisted fuzzy matches). Exceeding either raises :class:`ValueError`.

    Exact and near duplicates with the same label count as one document containing the union of their words.
    """
    seed_terms = tuple(Term(word.lower()) for word in known_terms)
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("int")
    ).filter("toxic IN (0, 1)")
    sample = store(
        deduplicate_by_key(valid_labels, "doc_id", desc("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = store(document_texts(docs).join(broadcast(sample), "doc_id"))
    duplicate_groups = _group_duplicates(examples)
    grouped_docs = examples.drop("toxic").join(broadcast(duplicate_groups), "doc_id")

    word_counts = _word_counts(grouped_docs)
    toxic_total, clean_total = word_counts.agg(*_label_count_sums()).first()
    if not toxic_total or not clean_total:
        return ToxicityModel(seed_terms)

    base_rate = toxic_total / (toxic_total + clean_total)
    contexts = map_blocks(
        examples.filter("toxic = 1"), _word_contexts, "word string, context long"
    )
    terms = _select_predictive_terms(word_counts, contexts, base_rate, max_terms)
    stems = _select_predictive_terms(
        _stem_counts(word_counts), _explode_stems(contexts), base_rate, max_terms
    )
    model = _build_model_with_variants(
        seed_terms + terms, stems, word_counts, max_ordinary_words
    )

    evidence = lexicon_evidence(examples, model).join(
        broadcast(duplicate_groups), "doc_id"
    )
    train = evidence.select("doc_id", "toxic", "n_copies", *toxicity_features())
    _, targets, group_sizes, *features = (
        column.to_numpy() for column in train.toArrow().sort_by("doc_id").columns
    )
    design = np.column_stack([np.ones(len(targets)), *features])
    return replace(
        model,
        coefficients=_fit_logistic(
            design, targets, 1 / group_sizes, np.array(model.coefficients)
        ),
    )


def _group_duplicates(examples: DataFrame) -> DataFrame:
    """Return each example's ``toxic`` label, duplicate group (``component_id``) and ``n_copies`` with that label."""
    components = find_near_duplicates(examples).select("doc_id", "component_id")
    members = store_small(
        components.join(broadcast(examples.select("doc_id", "toxic")), "doc_id")
    )
    group_sizes = members.groupBy("component_id", "toxic").agg(
        F.count("*").alias("n_copies")
    )
    return store_small(members.join(broadcast(group_sizes), ["component_id", "toxic"]))


def _word_counts(grouped_docs: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` duplicate groups per word. Singleton groups are pre-aggregated per block."""
    singleton_counts = map_blocks(
        grouped_docs.filter("n_copies = 1"),
        _count_words,
        "word string, toxic long, clean long",
    )
    group_words = map_blocks(
        grouped_docs.filter("n_copies > 1"),
        _list_words,
        "word string, component_id long, toxic int",
    )
    group_counts = group_words.distinct().select(
        "word", "toxic", (1 - col("toxic")).alias("clean")
    )
    return store_small(
        singleton_counts.unionByName(group_counts)
        .filter("word != ''")
        .groupBy("word")
        .agg(*_label_count_sums())
    )


def _label_count_sums() -> list[Column]:
    return [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")]


def _explode_stems(words: DataFrame) -> DataFrame:
    """Emit one row per candidate stem, replacing ``word`` with the stem and storing the next letter in ``branch``."""
    length = F.length("word") - col("ending")
    exploded = words.withColumn(
        "ending", explode(sequence(lit(1), lit(MAX_ENDING)))
    ).filter(length >= MIN_STEM)
    return exploded.withColumns(
        {"word": left("word", length), "branch": substring("word", length + 1, 1)}
    )


def _stem_counts(word_counts: DataFrame) -> DataFrame:
    """Aggregate word counts by stem, since inflected forms that are too rare alone may be significant together."""
    toxic_branch = when(col("toxic") > col("clean"), col("branch"))
    stems = (
        _explode_stems(word_counts)
        .groupBy("word")
        .agg(count_distinct(toxic_branch).alias("branches"), *_label_count_sums())
    )
    return stems.filter(col("branches") >= _MIN_BRANCHES)


def _select_predictive_terms(
    word_counts: DataFrame, contexts: DataFrame, base_rate: float, max_terms: int | None
) -> tuple[Term, ...]:
    """The words that mark toxic documents, and do so in many contexts, unlike the words of one stock phrase.

    A word is credited with no more toxic documents than it has distinct contexts in ``uses``. That can only lower
    its rating, so contexts are counted just for the words that qualify on their documents.
    """
    candidates = store_small(_filter_significant_words(word_counts, base_rate))
    candidate_contexts = contexts.join(broadcast(candidates), "word", "semi")
    context_counts = candidate_contexts.groupBy("word").agg(
        count_distinct("context").alias("contexts")
    )
    capped_counts = candidates.join(context_counts, "word").withColumn(
        "toxic", least("toxic", "contexts")
    )
    scored = _filter_significant_words(capped_counts, base_rate).select(
        "word", "surprise"
    )
    ranked = sorted(
        _collect_bounded(scored, max_terms, "max_terms"),
        key=lambda row: (-row.surprise, row.word),
    )
    return tuple(
        Term(word, min(score / _FULL_SURPRISE, 1.0) ** 2) for word, score in ranked
    )


def _filter_significant_words(word_counts: DataFrame, base_rate: float) -> DataFrame:
    """Keep words that meet the precision and log-likelihood ratio thresholds, adding the ratio as ``surprise``."""
    toxic, clean = col("toxic"), col("clean")

    def log_ratio(count: Column, expected_rate: float) -> Column:
        return when(
            count > 0, count * log(count / (toxic + clean) / expected_rate)
        ).otherwise(0)

    high_precision = word_counts.filter(
        toxic >= max(_MIN_PRECISION, base_rate) * (toxic + clean)
    )
    scored = high_precision.withColumn(
        "surprise", log_ratio(toxic, base_rate) + log_ratio(clean, 1 - base_rate)
    )
    return scored.filter(col("surprise") >= _MIN_SURPRISE)


def _build_model_with_variants(
    terms: tuple[Term, ...],
    stems: tuple[Term, ...],
    word_counts: DataFrame,
    max_ordinary_words: int | None,
) -> ToxicityModel:
    """Allowlist fuzzy matches that recur mostly in clean documents; estimate ``misspelling_trust`` from the rest."""
    schema = "word string, toxic long, clean long, term int"
    matches = store(
        map_batches(word_counts, _near_terms, schema, terms=terms, stems=stems)
    )
    is_benign = (col("clean") > 1) & (col("clean") > col("toxic"))
    allowlist = _collect_bounded(
        matches.filter(is_benign).select("word"),
        max_ordinary_words,
        "max_ordinary_words",
    )
    precision = (F.sum("toxic") + 1) / (F.sum("toxic") + F.sum("clean") + 1)
    precisions = dict(
        matches.filter(~is_benign).groupBy("term").agg(precision).collect()
    )
    calibrated_terms = tuple(
        term._replace(misspelling_trust=precisions.get(i, 1.0))
        for i, term in enumerate(terms)
    )
    return ToxicityModel(
        calibrated_terms, frozenset(row.word for row in allowlist), stems=stems
    )


def _collect_bounded(words: DataFrame, limit: int | None, limit_name: str) -> list[Row]:
    """Collect all rows of ``words``, raising an error that cites ``limit_name`` if there are more than ``limit``."""
    if limit is None:
        return words.collect()
    rows = words.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"the model needs more words than {limit_name}={limit} allows")
    return rows


def _fit_logistic(
    design: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
) -> tuple[float, ...]:
    """Fit a logistic regression with a unit-variance Gaussian prior, using Newton's method with step halving.

    Each row counts as a fractional observation, given by ``sample_weights``.
    """

    def loss(coefs: np.ndarray) -> float:
        return (
            sample_weights @ np.logaddexp(0, (1 - 2 * targets) * (design @ coefs))
            + ((coefs - prior) ** 2).sum() / 2
        )

    coefs = prior
    for _ in range(_NEWTON_STEPS):
        probabilities = np.exp(-np.logaddexp(0, -design @ coefs))
        hessian = (
            design.T * (sample_weights * probabilities * (1 - probabilities))
        ) @ design + np.eye(len(prior))
        step = np.linalg.solve(
            hessian,
            design.T @ (sample_weights * (probabilities - targets)) + coefs - prior,
        )
        while loss(coefs - step) > loss(coefs):
            step /= 2
        coefs = coefs - step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(coefs.tolist())


def _index_words(block: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a block's distinct words, plus the row index and word id of each token."""
    tokens = tokenize(block["text"])
    encoded = tokens.words.dictionary_encode()
    rows = np.repeat(np.arange(len(block)), np.diff(tokens.offsets))
    return encoded.dictionary, rows, encoded.indices.to_numpy()[tokens.numbers]


def _distinct_words_per_row(
    block: pa.RecordBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Like :func:`_index_words`, but deduplicate the words within each row."""
    words, rows, word_ids = _index_words(block)
    packed_keys = np.sort(rows << 32 | word_ids)
    packed_keys = packed_keys[run_bounds(packed_keys)[:-1]]
    return words, packed_keys >> 32, packed_keys & 0xFFFFFFFF


def _count_words(block: pa.RecordBatch) -> dict:
    """Count the toxic and clean documents that contain each word."""
    words, rows, word_ids = _distinct_words_per_row(block)
    is_toxic = block["toxic"].to_numpy()[rows] == 1
    return {
        "word": words,
        "toxic": np.bincount(word_ids[is_toxic], minlength=len(words)),
        "clean": np.bincount(word_ids[~is_toxic], minlength=len(words)),
    }


def _list_words(block: pa.RecordBatch) -> dict:
    """List each document's distinct words with its duplicate group and label."""
    words, rows, word_ids = _distinct_words_per_row(block)
    return {
        "word": words.take(word_ids),
        **{name: block[name].take(rows) for name in ("component_id", "toxic")},
    }


def _word_contexts(block: pa.RecordBatch) -> dict:
    """Return each word occurrence with a 64-bit hash of the previous and next words."""
    words, rows, word_ids = _index_words(block)
    hashes = hash_values(words)[word_ids]
    is_same_row = rows[1:] == rows[:-1]
    prev_hashes = np.zeros_like(hashes)
    next_hashes = np.zeros_like(hashes)
    prev_hashes[1:], next_hashes[:-1] = (
        hashes[:-1] * is_same_row,
        hashes[1:] * is_same_row,
    )
    return {
        "word": words.take(word_ids),
        "context": (mix64(prev_hashes) ^ next_hashes).view(np.int64),
    }


def _near_terms(
    batches: Batches, terms: tuple[Term, ...], stems: tuple[Term, ...]
) -> Batches:
    for batch in batches:
        term_ids, edits = match_terms(batch["word"], terms)
        is_near_match = np.where(
            term_ids == NO_TERM, stem_weights(batch["word"], stems) > 0, edits > 0
        )
        yield batch.append_column("term", pa.array(term_ids, pa.int32())).filter(
            is_near_match
        )
