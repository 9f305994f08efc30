"""Connected components over a table of links, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topupflow.llm.common import staged


def _with_least(links: DataFrame, node: str, other: str) -> DataFrame:
    """Each link with ``least``, the smallest ``other`` among all links of its ``node``."""
    least = staged(links.groupBy(node).agg(F.min(other).alias("least")), "components")
    return links.join(least, node)


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has two columns of comparable ids, in either order; links of a
    node to itself and repeats do no harm, and NULL ends are ignored.  Returns
    ``node`` and ``root``; a root has no row of its own.

    Two steps alternate until nothing moves.  Every node first links its
    larger neighbours, then its smaller ones, to the smallest node it knows,
    so long chains shrink by half each time.  Per-node minima are combined
    before the shuffle and joined back from a written table, which lets Spark
    split a node with very many links.
    """
    a, b = (F.col(c) for c in links.columns)
    links = staged(links.filter(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
                   .distinct(), "components")
    before = _fingerprint(links)
    while before[0]:
        both = links.select(F.col("hi").alias("node"), F.col("lo").alias("other")).unionAll(
            links.select(F.col("lo").alias("node"), F.col("hi").alias("other")))
        outward = _with_least(both, "node", "other").filter("other > node").select(
            F.col("other").alias("hi"), F.least("least", "node").alias("lo"))
        links = staged(outward.distinct(), "components")
        inward = _with_least(links, "hi", "lo")
        links = staged(inward.select("hi", F.col("least").alias("lo")).unionAll(
            inward.filter("lo > least").select(F.col("lo").alias("hi"), F.col("least").alias("lo")))
            .distinct(), "components")
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
