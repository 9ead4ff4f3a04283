"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirebell.llm.common import settle


def components(links: DataFrame) -> DataFrame:
    """(id, root) of every end of a link (a, b): root is the smallest id that it is linked to, over any way.

    Each round passes the smallest known root along the links and then follows
    roots to their own roots, so the number of rounds grows with the logarithm
    of the longest way.  Labels are stored between rounds.
    """
    both = settle(links.select(F.col("a").alias("id"), F.col("b").alias("other"))
                  .union(links.select(F.col("b").alias("id"), F.col("a").alias("other"))).distinct())
    labels = settle(both.groupBy("id").agg(F.min("other").alias("root"))
                    .select("id", F.least("id", "root").alias("root"), F.lit(True).alias("changed")))
    while labels.filter("changed").limit(1).count():
        known = labels.select(F.col("id").alias("other"), F.col("root").alias("near"))
        passed = both.join(known, "other").groupBy("id").agg(F.min("near").alias("near"))
        nearer = labels.select("id", "root").join(passed, "id").select("id", "root", F.least("root", "near").alias("near"))
        jump = labels.select(F.col("id").alias("near"), F.col("root").alias("far"))
        labels = settle(nearer.join(jump, "near").select(
            "id", F.least("near", "far").alias("new"), "root").select(
            "id", F.col("new").alias("root"), (F.col("new") < F.col("root")).alias("changed")))
    return labels.select("id", "root")
