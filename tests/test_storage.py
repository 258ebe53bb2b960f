"""Tests for table storage and scratch space."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from clickweave.sources import files
from clickweave.sources.scratch import materialize, scratch_scope, get_shared_folder
from clickweave.sources.table import RETAINED_VERSIONS, MergedTable, Table
from tests.support import assert_same_rows, frame, collect_rows


@pytest.fixture
def pairs(spark):
    return lambda *records: frame(spark, records, "part int, value string")


def test_append_is_idempotent_per_load_id(spark, tmp_path, pairs):
    for load_id in ("a", "b", "a"):
        Table(spark, str(tmp_path)).append(pairs((1, load_id)), load_id)
    table = Table(spark, str(tmp_path))
    assert table.loads() == ["a", "b"]
    assert sorted(collect_rows(table.read())) == [(1, "a"), (1, "b")]


def test_failed_write_preserves_previous_version(spark, tmp_path, pairs, fail_commit):
    table = Table(spark, str(tmp_path), "part")
    table.replace(pairs((1, "old")))
    fail_commit("commits")
    with pytest.raises(OSError, match="stopped"):
        table.replace(pairs((1, "lost"), (2, "lost")))
    assert collect_rows(Table(spark, str(tmp_path)).read()) == [(1, "old")]


def test_replace_does_not_affect_existing_readers_or_unrelated_files(
    spark, tmp_path, pairs
):
    (tmp_path / "notes.txt").write_text("mine")
    table = Table(spark, str(tmp_path))
    table.replace(pairs((1, "old")))
    old_df = table.read()
    old_folders = table.folders()
    table.replace(pairs((2, "new")))
    assert (collect_rows(old_df), collect_rows(table.read())) == (
        [(1, "old")],
        [(2, "new")],
    )
    assert table.superseded_folders() == old_folders
    assert (tmp_path / "notes.txt").exists()


def test_merge_rewrites_only_affected_partitions(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path), "part")
    table.replace(pairs((1, "a"), (2, "b")))
    unaffected_folders = table.folders([1])
    table.merge(
        pairs((2, "c"), (3, "d")),
        "load",
        lambda existing_df, new_df: existing_df.union(new_df),
    )
    assert sorted(collect_rows(table.read())) == [
        (1, "a"),
        (2, "b"),
        (2, "c"),
        (3, "d"),
    ]
    assert table.folders([1]) == unaffected_folders
    assert len(table.folders()) == 3


def test_small_upserts_avoid_full_rewrite_and_keep_file_count_bounded(
    spark, tmp_path, pairs
):
    def get_max_value_per_key(df):
        return df.groupBy("part").agg(F.max("value").alias("value"))

    previous_run_table = Table(spark, str(tmp_path))
    previous_run_table.replace(pairs((1, "superseded")))
    previous_run_table.replace(
        spark.range(50_000).selectExpr("int(id) AS part", "'a' AS value")
    )
    preexisting_folders = [folder.name for folder in (tmp_path / "data").iterdir()]
    table = MergedTable(
        spark, str(tmp_path), "part int, value string", get_max_value_per_key
    )
    [base_folder] = table.folders()
    for batch_id in range(24):
        table.upsert(pairs((batch_id % 2, f"b{batch_id:02d}")), f"batch-{batch_id}")
        assert (
            table.folders()[0] == base_folder
            and len(table.folders()) <= table.MAX_FOLDERS
        )
    assert sorted(collect_rows(table.read().filter("part < 3"))) == [
        (0, "b22"),
        (1, "b23"),
        (2, "a"),
    ]
    assert table.loads() == ["batch-23"]
    assert len(files.list_names(spark, f"{tmp_path}/commits")) <= 3 + RETAINED_VERSIONS
    assert len(table.superseded_folders()) <= table.MAX_FOLDERS + 1
    assert all((tmp_path / "data" / folder).exists() for folder in preexisting_folders)


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_repeated_appends_are_compacted_without_losing_rows(
    spark, tmp_path, pairs, monkeypatch, partition_by
):
    monkeypatch.setattr(Table, "MAX_FOLDERS", 3)
    table = Table(spark, str(tmp_path), partition_by)
    partition_values = (1, 1, None)
    for batch_id in range(8):
        table.append(
            pairs(*((part, str(batch_id)) for part in partition_values)),
            f"batch-{batch_id}",
        )
        assert (
            len(table.folders([1] if partition_by else None)) <= 3
            and len(table.folders()) <= 6
        )
    assert_same_rows(
        collect_rows(table.read()),
        [(part, str(batch_id)) for batch_id in range(8) for part in partition_values],
    )


def test_failed_compaction_does_not_lose_or_duplicate_rows(
    spark, tmp_path, pairs, monkeypatch, fail_commit
):
    monkeypatch.setattr(Table, "MAX_FOLDERS", 1)
    Table(spark, str(tmp_path)).append(pairs((1, "a")), "a")
    fail_commit("commits/0000000002")
    with pytest.raises(OSError, match="stopped"):
        Table(spark, str(tmp_path)).append(pairs((1, "b")), "b")
    reopened_table = Table(spark, str(tmp_path))
    for load_id in "bc":
        reopened_table.append(pairs((1, load_id)), load_id)
    assert (
        sorted(collect_rows(reopened_table.read())),
        len(reopened_table.folders()),
    ) == ([(1, "a"), (1, "b"), (1, "c")], 1)


def test_read_raises_when_table_has_no_commits(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = f"{tmp_path}/note"
    files.publish_text(spark, path, "première")
    with pytest.raises(FileExistsError):
        files.publish_text(spark, path, "second")
    assert files.read_text(spark, path) == "première"


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3))
    folder = get_shared_folder(spark).removeprefix("file:")
    assert all(folder in path for path in materialized_df.inputFiles())
    assert sorted(collect_rows(materialized_df)) == [(0,), (1,), (2,)]


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope(spark):
        inner_df = materialize(spark.range(1))
    assert not any(files.exists(spark, path) for path in inner_df.inputFiles())
    assert collect_rows(outer_df) == [(0,)]


def _make_fake_cluster_session(conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_folder(
            _make_fake_cluster_session({"spark.checkpoint.dir": "/shared/checkpoints"})
        )
        == "/shared/checkpoints"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(_make_fake_cluster_session({}))
