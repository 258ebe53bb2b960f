"""The operators give whole results when every Python task is lost once, after it has done its work."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import TaskContext

from clickweave.llm import queries
from tests.llm.corpora import get_texts_by_id
from tests.llm.test_queries import EXPECTED
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def lost_tasks(spark, monkeypatch, tmp_path):
    """Fail the first attempt of each task when it has written its files and rows. Gives a folder of the losses."""
    frame_type = type(spark.range(0))
    folder = str(tmp_path)
    map_in_arrow = frame_type.mapInArrow

    def map_and_fail(frame, function, schema):
        def fail_once(batches):
            yield from function(batches)
            task = TaskContext.get()
            if not task.attemptNumber():
                open(f"{folder}/{function.__name__}", "w").close()
                raise OSError("lost on purpose")

        return map_in_arrow(frame, fail_once, schema)

    monkeypatch.setattr(frame_type, "mapInArrow", map_and_fail)
    return tmp_path


def test_retried_tasks_neither_lose_nor_double_anything(spark, small_dir, lost_tasks):
    corpus = get_texts_by_id(collect_rows(queries.read_documents(spark, small_dir)))
    with ThreadPoolExecutor(len(EXPECTED)) as pool:
        results = pool.map(
            lambda query: collect_rows(query(spark, small_dir)), EXPECTED
        )
        for result, expected in zip(results, EXPECTED.values()):
            assert_same_rows(result, list(expected(corpus)))
    assert {"_sign", "_write_shard", "_encode_words", "_cut_out"} <= {
        loss.name for loss in lost_tasks.iterdir()
    }
