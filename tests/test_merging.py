"""How much a merge into the hit store moves, on hits made up for the tests."""

import datetime as dt

import pytest

from tests.test_store_upkeep import hit, rows
from webtraffic.schema import HITS
from webtraffic.session import work_root
from webtraffic.sources import store
from webtraffic.sources.tables import read_hits


def test_a_merge_writes_whole_hits_once_besides_the_store(spark, tmp_path):
    def staged_tables():
        found = spark.sparkContext._jvm.java.io.File(work_root(spark).removeprefix("file:") + "/webtraffic").list() or []
        return {name for name in found if name.startswith("hit-staging")}

    path = str(tmp_path / "store")
    store.append_hits(spark.createDataFrame([hit(1), hit(None)], HITS), path)
    batch = spark.createDataFrame([hit(1, agent="late"), hit(2), hit(None)], HITS)
    before = staged_tables()
    added = store.merge_hits(spark, path, batch)
    assert len(staged_tables() - before) == 1
    # The rows stay the same after the store has changed.
    assert rows(added) == rows(spark.createDataFrame([hit(2), hit(None)], HITS))
    assert read_hits(spark, path).count() == 4


def test_a_written_table_is_merged_without_another_copy(spark, tmp_path):
    path, table = str(tmp_path / "store"), str(tmp_path / "new")
    spark.createDataFrame([hit(1), hit(2)], HITS).write.parquet(table)
    new = spark.read.schema(HITS).parquet(table)
    assert store.merge_hits(spark, path, new, written=True).count() == 2
    assert store.merge_hits(spark, path, new, written=True).count() == 0
    assert rows(read_hits(spark, path)) == rows(new)


@pytest.mark.parametrize("most", [0, 10])
def test_hits_are_not_shuffled_to_leave_stored_ones_out(spark, tmp_path, monkeypatch, most):
    monkeypatch.setattr(store, "BROADCAST_MAX_IDS", most)
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As if the ids were too many for Spark to broadcast them by itself.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        path, other = str(tmp_path / "store"), dt.date(2024, 5, 1)
        store.append_hits(spark.createDataFrame([hit(1), hit(None)], HITS), path)
        new = [hit(2), hit(None), hit(3, day=other), hit(None, day=other)]
        added = store.merge_hits(spark, path, spark.createDataFrame([hit(1), *new], HITS))
        assert rows(added) == rows(spark.createDataFrame(new, HITS))
        plan = added._jdf.queryExecution().executedPlan().toString()
        assert "Union" in plan if most == 0 else "SortMergeJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


@pytest.mark.parametrize("most", [0, 10])
def test_copies_are_told_apart_by_id_and_then_as_whole_rows(spark, tmp_path, monkeypatch, most):
    monkeypatch.setattr(store, "BROADCAST_MAX_IDS", most)
    table = str(tmp_path / "new")
    new = [hit(1), hit(1), hit(1, agent="other"), hit(2), hit(None), hit(None), hit(None, agent="other")]
    spark.createDataFrame(new, HITS).write.parquet(table)
    written = spark.read.schema(HITS).parquet(table)
    single = store.without_copies(written)
    assert rows(single) == rows(written.distinct())
    # Hits with an id of their own are not shuffled.
    assert "Exchange hashpartitioning" not in single._jdf.queryExecution().executedPlan().toString()
