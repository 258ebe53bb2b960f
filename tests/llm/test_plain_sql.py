"""Test queries that have a SQL equivalent against their reference SQL, on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickweave.llm import plain_sql, queries
from tests.llm.corpora import make_edge_case_documents
from tests.support import assert_same_rows, collect_rows

REFERENCE_SQL = {
    queries.near_duplicate_documents: plain_sql.NEAR_DUPLICATE_DOCUMENTS_SQL,
    queries.near_duplicate_embeddings: plain_sql.NEAR_DUPLICATE_EMBEDDINGS_SQL,
    queries.quality_verdicts: plain_sql.QUALITY_VERDICTS_SQL,
    queries.repeated_passages: plain_sql.REPEATED_PASSAGES_SQL,
}


@pytest.fixture(scope="module")
def folders(small_dir, tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("odd_corpus")
    spam_docs = [
        (1000 + i, "buy now" if i else "a b c d e f g h i j k", "junk")
        for i in range(60)
    ]
    columns = list(map(list, zip(*make_edge_case_documents(), *spam_docs)))
    pq.write_table(
        pa.table(columns, ["doc_id", "text", "source"]),
        edge_case_dir / "documents.parquet",
    )
    valid_vectors = [
        [1.0, 0.0],
        [2.0, 0.0],
        [1.0, 0.15],
        [1.0, 0.3],
        [0.0, 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors = [
        *valid_vectors,
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    labels = [label for label in (1, 1, 2, None) for _ in vectors]
    embeddings = {
        "vec_id": range(len(labels)),
        "embedding": vectors * 4,
        "label": labels,
    }
    pq.write_table(pa.table(embeddings), edge_case_dir / "embeddings.parquet")
    return {"data": small_dir, "odd": str(edge_case_dir)}


@pytest.fixture(scope="module")
def results(spark, folders):
    def run_query(query, data_dir):
        result = query(spark, data_dir)
        return result.columns, collect_rows(result)

    with ThreadPoolExecutor(8) as pool:
        yield {
            (query, kind): pool.submit(run_query, query, folders[kind])
            for query in REFERENCE_SQL
            for kind in folders
        }


@pytest.mark.parametrize("kind", ["data", "odd"])
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(folders, results, query, kind):
    with duckdb.connect() as conn:
        for table_name in ("documents", "embeddings"):
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{folders[kind]}/{table_name}.parquet'"
            )
        reference = conn.sql(REFERENCE_SQL[query])
        expected_columns = reference.columns
        expected = reference.fetchall()
    actual_columns, actual = results[query, kind].result()
    assert actual_columns == expected_columns
    assert_same_rows(actual, expected)
