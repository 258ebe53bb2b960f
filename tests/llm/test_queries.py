"""Tests for the named corpus queries and the pipeline on a data directory, empty tables and edge cases."""

from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from itertools import accumulate
from zlib import crc32

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from clickweave.llm import queries
from clickweave.llm.corpus import store
from tests.llm import brute_force
from tests.llm.brute_force import packed, encode_text
from tests.llm.corpora import get_texts_by_id
from tests.support import assert_same_rows, collect_rows

EXPECTED_SCHEMAS = {
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.packed_pieces: (
        "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint"
    ),
    queries.near_duplicate_documents: "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean",
    queries.token_file_contents: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    queries.bpe_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.quality_verdicts: (
        "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
        "base_failed:boolean,kept:boolean"
    ),
    queries.near_duplicate_embeddings: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    queries.repeated_bytes: "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string",
    queries.token_length_histogram: "n_tokens:bigint,n_docs:bigint",
    queries.repeated_passages: "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
}
EXPECTED_SCHEMAS[corpus_pipeline.run] = EXPECTED_SCHEMAS[queries.packed_pieces]


def sha256_hex(content):
    return sha256(content).hexdigest()


def expected_token_files(corpus):
    ids = [[*encode_text(text), 0] for text in corpus.values()]
    return zip(
        corpus,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        (crc32(packed(token_ids)) for token_ids in ids),
    )


def expected_round_trip(corpus):
    for doc_id, text in corpus.items():
        yield doc_id, len(ids := encode_text(text)), sha256_hex(
            packed(ids)
        ), sha256_hex(text.encode())


def expected_bytes(corpus):
    encoded = {doc_id: text.encode() for doc_id, text in corpus.items()}
    for doc_id, (spans, kept_bytes) in brute_force.remove_repeated_spans(
        encoded, 100
    ).items():
        yield doc_id, len(encoded[doc_id]), len(encoded[doc_id]) - len(kept_bytes), len(
            spans
        ), sha256_hex(bytes(kept_bytes))


def expected_passages(corpus):
    words_by_doc = {
        doc_id: tuple(brute_force.words(text)) for doc_id, text in corpus.items()
    }
    for doc_id, (_, kept_words) in brute_force.remove_repeated_spans(
        words_by_doc, 20
    ).items():
        yield doc_id, len(words_by_doc[doc_id]), len(words_by_doc[doc_id]) - len(
            kept_words
        ), sha256_hex(" ".join(kept_words).encode())


EXPECTED = {
    queries.near_duplicate_documents: lambda corpus: brute_force.near_duplicates(
        corpus, 4
    ),
    queries.token_file_contents: expected_token_files,
    queries.bpe_round_trip: expected_round_trip,
    queries.repeated_bytes: expected_bytes,
    queries.repeated_passages: expected_passages,
}


@pytest.fixture(scope="module")
def results(spark, medium_dir, tmp_path_factory):
    """Run the queries concurrently on populated and empty tables, yielding futures keyed by (query, dataset)."""
    empty_dir = tmp_path_factory.mktemp("no_documents")
    for name in ("documents.parquet", "labels.parquet", "embeddings.parquet"):
        pq.write_table(
            pq.read_schema(f"{medium_dir}/{name}").empty_table(), empty_dir / name
        )
    data_dirs = {
        (query, "empty"): str(empty_dir) for query in reversed(EXPECTED_SCHEMAS)
    }
    data_dirs |= {
        (query, "data"): medium_dir for query in (*EXPECTED, queries.toxicity_scores)
    }
    with ThreadPoolExecutor(6) as pool:
        yield {
            run: pool.submit(lambda run=run: store(run[0](spark, data_dirs[run])))
            for run in data_dirs
        }


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_brute_force(spark, medium_dir, results, query):
    expected = list(
        EXPECTED[query](
            get_texts_by_id(collect_rows(queries.read_documents(spark, medium_dir)))
        )
    )
    assert_same_rows(collect_rows(results[query, "data"].result()), expected)


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_input_returns_expected_schema_and_no_rows(results, query):
    result_df = results[query, "empty"].result()
    assert (
        result_df.schema.simpleString().startswith(f"struct<{EXPECTED_SCHEMAS[query]}")
        and result_df.isEmpty()
    )


def test_predicts_toxicity_on_holdout_set(spark, medium_dir, results):
    scored_df = results[queries.toxicity_scores, "data"].result()
    assert all(
        held_out == (crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out in collect_rows(scored_df, "doc_id", "held_out")
    )
    labelled_df = scored_df.filter("held_out").join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id"
    )
    outcomes = collect_rows(labelled_df, "toxic", "predicted")
    assert outcomes.count((1, 1)) >= outcomes.count((1, 0))
    assert outcomes.count((0, 1)) <= 0.03 * outcomes.count((0, 0))


def test_each_pipeline_stage_transforms_edge_case_rows(spark, medium_dir, odd_docs):
    toxic_labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet").filter(
        "toxic = 1"
    )
    toxic_docs_df = queries.read_documents(spark, medium_dir).join(
        toxic_labels_df, "doc_id", "semi"
    )
    input_df = odd_docs.unionByName(
        toxic_docs_df.selectExpr("doc_id + 1000 AS doc_id", "text", "source"), True
    )
    docs_df = input_df = store(
        input_df.selectExpr("*", "bigint(length(text)) AS n_chars")
    )
    corpora = [get_texts_by_id(collect_rows(docs_df))]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(stage(spark, docs_df, medium_dir))
        corpora.append(get_texts_by_id(collect_rows(docs_df)))
        assert docs_df.dtypes == input_df.dtypes and docs_df.count() == len(corpora[-1])

    raw, non_toxic, high_quality, doc_deduped, span_deduped = corpora
    assert (
        min(raw.keys() - non_toxic.keys()) >= 1000
        and len(raw) - len(non_toxic) > toxic_docs_df.count() / 2
    )
    assert list(high_quality) == [
        doc_id
        for doc_id, text in non_toxic.items()
        if not brute_force.compute_quality_metrics(text)[-1]
    ]
    assert list(doc_deduped) == [
        doc_id
        for doc_id, *_, kept in brute_force.near_duplicates(high_quality, 5)
        if kept
    ]
    expected = brute_force.remove_repeated_spans(
        {doc_id: text.encode() for doc_id, text in doc_deduped.items()}, 100
    )
    assert all(
        0 <= len(kept_bytes) - len(span_deduped[doc_id].encode()) <= 6 * len(spans)
        for doc_id, (spans, kept_bytes) in expected.items()
    )
    assert (
        span_deduped != doc_deduped
        and docs_df.filter("n_chars != length(text) OR kept != 'extra'").isEmpty()
    )

    ids = dict.fromkeys(span_deduped, b"")
    pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, medium_dir)
    for doc_id, _, token_ids in sorted(
        collect_rows(pieces_df, "doc_id", "piece", "ids")
    ):
        ids[doc_id] += token_ids
    assert ids == {
        doc_id: packed([*encode_text(text), 2]) for doc_id, text in span_deduped.items()
    }
