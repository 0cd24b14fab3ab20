"""The dashboard kept current by a stream equals the one computed from all hits."""

import pytest
from pyspark.sql import functions as F

from tests.fixture_requests import SALT, domains_df, requests_df
from tests.sql_compare import rows_of
from webtraffic.operators import ingest
from webtraffic.plans.dashboard import dashboard_report
from webtraffic.sources.store import append_hits
from webtraffic.sources.tables import read_hits
from webtraffic.streaming import dashboard
from webtraffic.streaming import requests as streams

AS_OF = "2024-03-31"


@pytest.fixture
def folders(tmp_path):
    return [str(tmp_path / name) for name in ("store", "quarantine", "figures", "checkpoint")]


def test_figures_are_current_after_every_restart(spark, tmp_path, folders, monkeypatch):
    """Four runs, with sums over groups of two micro-batches; late copies and late days included."""
    monkeypatch.setattr(dashboard, "BATCHES_A_GROUP", 2)
    log, domains, source = requests_df(spark), domains_df(spark), str(tmp_path / "source")
    for first, last in [(5, 9), (1, 6), (10, 12), (3, 99)]:
        log.where(F.col("request_id").between(first, last)).write.mode("append").parquet(source)
        arriving = streams.read_request_stream(spark, source)
        for query in dashboard.start_live_dashboard(arriving, domains, SALT, *folders, available_now=True):
            query.awaitTermination()
        hits = ingest.ingest_hits(spark.read.parquet(source), domains, SALT)
        want = rows_of(dashboard_report(hits, AS_OF).collect())
        assert want and rows_of(dashboard.live_dashboard(spark, folders[2], AS_OF).collect()) == want
    assert rows_of(dashboard_report(read_hits(spark, folders[0]), AS_OF).collect()) == want
    assert spark.read.parquet(f"{folders[2]}/paths/summed").select("batch_id").distinct().count() == 2


@pytest.mark.parametrize("group", [1, 100])
def test_a_repeated_micro_batch_counts_once(spark, tmp_path, folders, monkeypatch, group):
    """The same hits are counted again under the same batch id, as after a failure before the checkpoint."""
    monkeypatch.setattr(dashboard, "BATCHES_A_GROUP", group)
    store, _, figures, checkpoint = folders
    hits = ingest.ingest_hits(requests_df(spark), domains_df(spark), SALT)
    append_hits(hits, store)
    for attempt in (1, 2):
        dashboard.start_figure_stream(spark, store, figures, f"{checkpoint}-{attempt}", available_now=True).awaitTermination()
    want = rows_of(dashboard_report(hits, AS_OF).collect())
    assert rows_of(dashboard.live_dashboard(spark, figures, AS_OF).collect()) == want


def test_no_requests_give_an_empty_dashboard(spark, tmp_path, folders):
    source = str(tmp_path / "source")
    requests_df(spark).limit(0).write.parquet(source)
    arriving = streams.read_request_stream(spark, source)
    for query in dashboard.start_live_dashboard(arriving, domains_df(spark), SALT, *folders, available_now=True):
        query.awaitTermination()
    assert dashboard.live_dashboard(spark, folders[2], AS_OF).isEmpty()
