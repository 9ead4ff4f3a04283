"""Symbol directory operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCREENED_MARKETS = ("KOSPI", "KOSDAQ")


def market_universe(listings: DataFrame, markets=SCREENED_MARKETS) -> DataFrame:
    """Listings of the screened markets, union by name with duplicates kept.

    Market names match exactly (case and spacing count).
    """
    parts = [listings.where(F.col("market") == F.lit(m)).select("code", "name", "market") for m in markets]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def duplicate_listings(listings: DataFrame) -> DataFrame:
    """Codes listed more than once with their distinct markets and names."""
    return (listings.groupBy("code")
            .agg(F.count("*").alias("n_rows"),
                 F.array_sort(F.collect_set("market")).alias("markets"),
                 F.array_sort(F.collect_set("name")).alias("names"))
            .where(F.col("n_rows") > 1))
