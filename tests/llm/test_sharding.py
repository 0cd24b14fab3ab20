from collections import Counter, defaultdict

import pytest

from webtraffic.llm.sharding import interleaved_shards


@pytest.mark.parametrize("shards", [1, 7, 24])
def test_shards_are_even_and_hold_the_mixture(spark, shards):
    sources = ["hot"] * 400 + ["warm"] * 200 + [None] * 100 + ["", "rare"] * 12
    rows = [(i, s, i % 5) for i, s in enumerate(sources)] + [(3, "hot", 3)] * 4
    out = interleaved_shards(spark.createDataFrame(rows, "doc_id long, source string, extra int"), shards).collect()
    assert Counter((r.doc_id, r.source, r.extra) for r in out) == Counter(rows)
    places, mixture = defaultdict(list), defaultdict(Counter)
    for r in out:
        places[r.shard].append(r.slot)
        mixture[r.source][r.shard] += 1
    assert set(places) == set(range(shards))
    assert max(map(len, places.values())) - min(map(len, places.values())) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in places.values())
    for source, held in mixture.items():
        share = sum(held.values()) / shards
        assert all(abs(held[s] - share) <= 2 for s in range(shards)), source


def test_same_rows_get_the_same_places_and_none_for_no_rows(spark):
    docs = spark.range(500).selectExpr("id as doc_id", "cast(id % 3 as string) as source")
    first = interleaved_shards(docs.repartition(5), 4)
    assert sorted(first.collect()) == sorted(interleaved_shards(docs.repartition(2), 4).collect())
    assert interleaved_shards(docs.limit(0), 4).count() == 0
