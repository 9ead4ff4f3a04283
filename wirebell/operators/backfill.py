"""Price histories delivered as one text file per symbol."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirebell.operators.bars import PRICE_COLS

HEADER = "Date,Open,High,Low,Close,Volume,Change"
DECIMAL = r"^-?[0-9]+([.][0-9]+)?\z"


def latest_files(files: DataFrame) -> DataFrame:
    """Each code's newest file; found on narrow columns, so that only chosen bodies move."""
    newest = files.groupBy("code").agg(F.max(F.struct("fetched_at", "file_id"))["file_id"].alias("file_id"))
    return files.join(newest.select("file_id"), "file_id", "left_semi")


def parsed_line(line: Column) -> Column:
    """The typed values of one line, and whether all of them could be read."""
    fields = F.split(line, ",", -1)
    text = {name: F.get(fields, F.lit(k)) for k, name in enumerate(("trade_date", *PRICE_COLS, "volume"))}
    missing = {name: text[name].isin("", "NaN") for name in text}
    day = F.when(text["trade_date"].rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text["trade_date"].try_cast("date"))
    prices = {c: F.when(text[c].rlike(DECIMAL), text[c].try_cast("double")) for c in PRICE_COLS}
    volume = F.regexp_extract(text["volume"], r"^(-?[0-9]+)([.]0+)?\z", 1).try_cast("bigint")
    good = (F.size(fields) == 7) & day.isNotNull() & (missing["volume"] | volume.isNotNull())
    for c in PRICE_COLS:
        good &= missing[c] | prices[c].isNotNull()
    return F.struct(day.alias("trade_date"), *[prices[c].alias(c) for c in PRICE_COLS], volume.alias("volume"),
                    F.coalesce(good, F.lit(False)).alias("good"))


def parse_histories(files: DataFrame) -> DataFrame:
    """Per file: ``good``, and ``lines`` with the typed values of every line after the header.

    A file is bad as a whole when its header differs or any line can't be read.
    """
    lines = F.split("body", r"\r?\n", -1)
    rows = F.filter(F.slice(lines, 2, F.size(lines)), lambda line: line != "")
    parsed = files.select("code", "file_id", "fetched_at", (F.get(lines, F.lit(0)) == HEADER).alias("headed"),
                          F.transform(rows, parsed_line).alias("lines"))
    good = F.col("headed") & F.forall("lines", lambda line: line["good"])
    return parsed.select("code", "file_id", "fetched_at", F.coalesce(good, F.lit(False)).alias("good"), "lines")


def history_bars(parsed: DataFrame) -> DataFrame:
    """Bars of the good files; of lines with the same date the last counts."""
    values = (*PRICE_COLS, "volume")
    lines = parsed.where("good").select("code", "fetched_at", F.posexplode("lines").alias("place", "line"))
    last = lines.groupBy("code", F.col("line.trade_date").alias("trade_date")).agg(
        F.max_by(F.struct("line.*", "fetched_at"), "place").alias("bar"))
    return last.select("code", "trade_date", *[f"bar.{c}" for c in values], F.col("bar.fetched_at").alias("loaded_at"))
