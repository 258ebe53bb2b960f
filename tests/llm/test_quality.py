"""Tests for document quality metrics and host-level filtering."""

from clickweave.llm.quality import compute_document_metrics, evaluate_quality
from tests.llm.brute_force import compute_quality_metrics
from tests.llm.corpora import make_documents_df, generate_words
from tests.support import assert_same_rows, collect_rows


def test_metrics_match_brute_force(odd_docs, odd_corpus):
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    metrics = (
        (doc_id, *compute_quality_metrics(text)) for doc_id, text in odd_corpus.items()
    )
    assert_same_rows(
        collect_rows(evaluate_quality(odd_docs), *columns),
        [(*row, not row[-1]) for row in metrics],
    )


def test_rejects_host_only_with_sufficient_sample_size(spark):
    fail_pass_counts = {"spam": (45, 5), "unlucky": (2, 1), None: (9, 1)}
    fail_pass_counts |= {f"site{i}": (i % 3, 20) for i in range(12)}
    pages = [
        (host, text)
        for host, (n_failing, n_passing) in fail_pass_counts.items()
        for text in ["buy now"] * n_failing
        + [" ".join(generate_words(1, 30))] * n_passing
    ]
    quality_df = evaluate_quality(
        make_documents_df(
            spark, [(doc_id, text, host) for doc_id, (host, text) in enumerate(pages)]
        )
    )
    host_results = {
        row[0]: row[1:]
        for row in collect_rows(
            quality_df.where("NOT base_failed"), "host", "kept", "host_failure_rate"
        )
    }
    assert {host for host, (kept, _) in host_results.items() if not kept} == {"spam"}
    assert (
        0
        < host_results["site0"][1]
        < host_results["unlucky"][1]
        < 0.5
        < host_results["spam"][1]
        < 0.9
    )
    assert host_results[None] == (True, None)


def test_metrics_plan_has_no_python_udfs(odd_docs, capsys):
    compute_document_metrics(odd_docs).explain()
    plan = capsys.readouterr().out
    assert not any(name in plan for name in ("Python", "InArrow", "Pandas"))
