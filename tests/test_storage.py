"""Stored tables that several jobs replace."""

import threading
import uuid
from concurrent.futures import ThreadPoolExecutor

from pricewire import jobs
from pricewire.session import work_path
from pricewire.sources import storage


def test_a_table_replaced_by_several_jobs_at_once(spark):
    name, start = uuid.uuid4().hex, threading.Barrier(4)

    def replace(rows: int) -> int:
        start.wait()
        return jobs._stored(spark.range(rows), name).count()

    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(replace, [1, 2, 3, 4])) == [1, 2, 3, 4]
    root = work_path(spark, "tables", name)
    assert len(storage.committed_versions(spark, root)) == 4
    jobs._stored(spark.range(9), name)
    assert storage.read_latest(spark, root).count() == 9


def test_the_tenth_version_follows_the_ninth(spark, tmp_path):
    for n in range(11):
        storage.write_version(spark.range(n), str(tmp_path))
    assert storage.read_latest(spark, str(tmp_path)).count() == 10
