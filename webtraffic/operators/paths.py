"""The structure of a former site, from the paths that people still ask for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtraffic.operators.joins import lookup_join
from webtraffic.operators.reports import human_hits
from webtraffic.session import staged

LEAST_PERCENT = 5
# Goes through a domain's prefixes and keeps those whose hits, less those of reported longer ones, are enough.
_REPORTED = """
    aggregate(
        nodes,
        cast(array() as array<struct<prefix: array<string>, own_hits: bigint, all_hits: bigint>>),
        (found, node) -> concat(found, filter(
            array(struct(
                node.prefix as prefix,
                node.all_hits - aggregate(
                    filter(found, longer -> slice(longer.prefix, 1, node.depth) = node.prefix),
                    0L, (hits, longer) -> hits + longer.own_hits
                ) as own_hits,
                node.all_hits as all_hits
            )),
            own -> 100 * own.own_hits >= {} * total
        ))
    )
"""


def path_tree(hits: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Path prefixes per domain that stay frequent without their own frequent parts.

    A human hit lies under every prefix of its path, whose parts stand between
    slashes before the first ``?``.  From the longest prefixes to the shortest,
    one is reported when ``own_hits``, its hits under no longer reported prefix,
    reach ``least_percent`` of the domain's hits below the front page.
    ``all_hits`` counts every hit under it.

    Hits are summed per path before prefixes are formed.  A prefix below the
    threshold can't be reported and is dropped at once, so at most ``100 /
    least_percent`` per depth are left of each domain, however large it is.
    """
    parts = F.filter(F.split(F.substring_index("path", "?", 1), "/"), lambda part: part != "")
    paths = staged(
        human_hits(hits).groupBy("domain", parts.alias("parts")).agg(F.count(F.lit(1)).alias("hits")).where("size(parts) > 0"),
        "path-counts",
    )
    prefixes = (
        paths.select("domain", "parts", "hits", F.explode(F.expr("sequence(1, size(parts))")).alias("depth"))
        .groupBy("domain", F.expr("slice(parts, 1, depth)").alias("prefix"))
        .agg(F.sum("hits").alias("all_hits"))
    )
    totals = paths.groupBy(F.col("domain").alias("_domain")).agg(F.sum("hits").alias("total"))
    frequent = lookup_join(prefixes, totals, "domain", "_domain", "inner", null_safe=True).where(
        100 * F.col("all_hits") >= least_percent * F.col("total")
    )
    # Longest first, so that a prefix finds every reported one below it.
    nodes = F.sort_array(F.collect_list(F.struct(F.size("prefix").alias("depth"), "prefix", "all_hits")), asc=False)
    tree = frequent.groupBy("domain", "total").agg(nodes.alias("nodes"))
    return tree.select("domain", F.inline(F.expr(_REPORTED.format(least_percent)))).select(
        "domain", F.concat(F.lit("/"), F.array_join("prefix", "/")).alias("prefix"), "own_hits", "all_hits"
    )
