"""Hit tables of single sites in one portfolio store; sites, rows and texts are made up for the tests."""

import datetime as dt
from collections import Counter

import pytest

from webtraffic.plans import jobs
from webtraffic.schema import DOMAINS, SITE_HITS
from webtraffic.sources.tables import read_hits

SITES = [(1, "a.example", None, None, None, None), (7, "b.example", None, None, None, None)]
ODD_TEXT = ["", " ", 'say "hi", twice', "two\nlines", "return\r\nand feed", "back\\slash", "żółć 🦊", "\ttab "]


def row(site, number, text="/", day="2024-03-01", bot=0):
    return (site, number, 1709280000 + number, day, "v1", "host", text, text, text, "en", bot, 1 - bot)


def hit(domain, number, text="/", day=dt.date(2024, 3, 1), bot=False):
    at = dt.datetime(2024, 3, 1, 8) + dt.timedelta(seconds=number)
    return (domain, at, day, "v1", "host", text, text, text, "en", bot, not bot)


@pytest.fixture
def deliver(spark, tmp_path):
    """Imports rows as one delivery and returns the number of rows that were new."""
    spark.createDataFrame(SITES, DOMAINS).write.parquet(f"{tmp_path}/domains.parquet")

    def run(name, rows, format="json"):
        writer = spark.createDataFrame(rows, SITE_HITS).coalesce(1).write.partitionBy("site").format(format)
        # Quotes inside a field are doubled, as databases write CSV.
        writer.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).save(
            f"{tmp_path}/{name}"
        )
        return jobs.import_site_tables(spark, str(tmp_path), f"{tmp_path}/{name}", f"{tmp_path}/store", format).count()

    return run


def stored(spark, tmp_path):
    return Counter(tuple(r)[1:] for r in read_hits(spark, f"{tmp_path}/store").collect())


def test_a_grown_table_adds_its_new_rows_only(spark, tmp_path, deliver):
    first = [row(1, 1), row(1, 3), row(7, 1, bot=1)]
    assert deliver("first", first) == 3
    assert deliver("again", first) == 0
    # Row 2 of site 1 comes late; row 2 of site 7 is stored under another day than its time.
    assert deliver("grown", [*first, row(1, 2), row(7, 2, day="2024-02-29"), row(7, 2, day="2024-02-29")]) == 2
    assert stored(spark, tmp_path) == Counter([
        hit("a.example", 1), hit("a.example", 2), hit("a.example", 3),
        hit("b.example", 1, bot=True), hit("b.example", 2, day=dt.date(2024, 2, 29)),
    ])


def test_rows_that_differ_only_in_their_number_all_count(spark, tmp_path, deliver):
    same_second = [(*row(1, n)[:2], 1709280000, *row(1, n)[3:]) for n in (1, 2, 3)]
    assert deliver("repeats", same_second) == 3
    assert stored(spark, tmp_path) == Counter({hit("a.example", 0): 3})


@pytest.mark.parametrize("format", ["json", "parquet", "csv"])
def test_text_arrives_as_it_was_stored(spark, tmp_path, deliver, format):
    rows = [row(7, n + 1, text) for n, text in enumerate(ODD_TEXT)]
    assert deliver("odd", rows, format) == len(rows)
    assert stored(spark, tmp_path) == Counter(hit("b.example", n + 1, text) for n, text in enumerate(ODD_TEXT))


@pytest.mark.parametrize("bad", [row(2, 1), row(1, 0), row(1, 2**40)])
def test_rows_that_could_not_be_told_apart_stop_the_import(spark, tmp_path, deliver, bad):
    with pytest.raises(Exception, match="not listed or a number does not fit"):
        deliver("bad", [row(1, 1), bad])
    assert read_hits(spark, f"{tmp_path}/store", missing_ok=True).isEmpty()
