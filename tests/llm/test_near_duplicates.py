"""Test document MinHash and vector lattice hashing against brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from clickweave.llm import embedding_dedup, minhash
from clickweave.llm.lattice import LatticeHash, nearest_points, neighbour_steps
from clickweave.llm.minhash import MinHash, find_near_duplicates
from clickweave.llm.tiles import assign_tiles, tile_pairs
from tests.llm import brute_force
from tests.llm.corpora import sample_vectors_at_cosine, normalize_vectors
from tests.support import assert_same_rows, frame, collect_rows


def test_document_clusters_match_brute_force(odd_docs, odd_corpus, monkeypatch):
    monkeypatch.setattr(minhash, "TILE_DOCUMENTS", 4)
    expected = brute_force.near_duplicates(odd_corpus, 4)
    assert 30 < sum(not kept for *_, kept in expected) < 80
    assert_same_rows(
        collect_rows(find_near_duplicates(odd_docs, MinHash(shingle_words=4))), expected
    )


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shared", [0, 100, 160, 200])
def test_corrected_jaccard_estimate_is_unbiased(bits, shared):
    hasher = MinHash(bits=bits)
    num_exclusive = (200 - shared) // 2
    unions = np.random.default_rng(1).integers(0, 2**64, (300, 200), np.uint64)
    (_, left), (_, right) = hasher.sketch(
        list(unions[:, : 200 - num_exclusive])
    ), hasher.sketch(list(unions[:, num_exclusive:]))
    estimates = hasher.estimate(left, right)
    assert left.nbytes == 300 * 128 * bits // 8
    assert estimates.mean() == pytest.approx(shared / 200, abs=0.02)
    assert shared < 160 or estimates.min() >= hasher.least_estimate


def test_large_bucket_is_split_into_tiles_covering_each_pair_once(spark):
    entries = spark.range(200).selectExpr(
        "0L AS bucket", "id", "id % 3 > 0 AS left", "id % 3 < 2 AS right"
    )
    tiles = (
        assign_tiles(entries, lit(1 / 20))
        .toArrow()
        .sort_by("tile")
        .combine_chunks()
        .to_batches()[0]
    )
    ids = tiles["id"].to_numpy()
    pairs = [
        pair
        for left_idx, right_idx in tile_pairs(tiles)
        for pair in zip(ids[left_idx], ids[right_idx])
    ]
    assert sorted(pairs) == [
        (a, b) for a in range(200) for b in range(200) if a % 3 > 0 and b % 3 < 2
    ]
    assert pa.compute.max(tiles["tile"].value_counts().field("counts")).as_py() < 70


def test_decoded_lattice_point_has_no_closer_neighbour():
    points = np.random.default_rng(2).normal(0, 3, (500, 8))
    centres = nearest_points(points)
    assert len(neighbour_steps()) == 240
    assert (centres.sum(axis=1) % 2 == 0).all() and (
        np.ptp(centres % 1, axis=1) == 0
    ).all()
    min_neighbour_distances = np.linalg.norm(
        (points - centres)[:, None] - neighbour_steps(), axis=2
    ).min(axis=1)
    assert (np.linalg.norm(points - centres, axis=1) <= min_neighbour_distances).all()


def test_lattice_hash_has_high_recall_at_threshold_and_few_false_positives():
    rng = np.random.default_rng(3)
    vectors = normalize_vectors(rng.standard_normal((3000, 64)))
    probe_cells, index_cells = (
        LatticeHash().cells(batch, 0.2)
        for batch in (vectors, sample_vectors_at_cosine(vectors, 0.98, rng))
    )
    matches = probe_cells == index_cells[:, :, :1]
    assert matches.any(axis=(1, 2)).mean() >= 0.998
    assert matches.any(axis=2).mean() > 1.5 * matches[:, :, 0].mean()
    assert (probe_cells[1:] == index_cells[:-1, :, :1]).any(axis=(1, 2)).mean() < 0.002


def test_vector_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_VECTORS", 8)
    rng = np.random.default_rng(4)
    base = normalize_vectors(rng.standard_normal((30, 16)))
    dense_cluster = sample_vectors_at_cosine(np.repeat(base[:1], 60, axis=0), 0.99, rng)
    variants = [
        *base[:5],
        *base[:5],
        *(3 * base[:5]),
        *sample_vectors_at_cosine(base, 0.9801, rng),
        *sample_vectors_at_cosine(base, 0.9799, rng),
    ]
    valid_records = [
        (vector.tolist(), 1) for vector in (*base, *dense_cluster, *variants)
    ]
    valid_records += [(base[0].tolist(), 2), ([1.0, 2.0], 1), ([1.0, 2.1], 1)]
    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        [None, *[1.0] * 15],
        [float("nan")] * 16,
        [float("inf"), *[1.0] * 15],
    ]
    invalid_records = [(vector, 1) for vector in invalid_vectors] * 2 + [
        (base[0].tolist(), None)
    ] * 2
    records = [
        (vec_id, *record, "extra")
        for vec_id, record in enumerate(valid_records + invalid_records)
    ]

    edges = [
        (a, b)
        for (a, (vec_a, label_a)), (b, (vec_b, label_b)) in combinations(
            enumerate(valid_records), 2
        )
        if (label_a, len(vec_a)) == (label_b, len(vec_b))
        and np.dot(*normalize_vectors(np.array([vec_a, vec_b]))) >= 0.98
    ]
    roots = brute_force.find_connected_components(range(len(records)), edges)
    expected = [
        (vec_id, sum(vec_id in edge for edge in edges), root, root == vec_id)
        for vec_id, root in roots.items()
    ]
    schema = "vec_id long, embedding array<double>, label int, scope string"
    vectors = frame(spark, [*records, records[0], (None, *records[0][1:])], schema)
    assert_same_rows(
        collect_rows(
            embedding_dedup.find_near_duplicate_vectors(vectors, within="label")
        ),
        expected,
    )
