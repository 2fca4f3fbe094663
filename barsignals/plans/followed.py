"""What a reader of the published signals would have earned, trading at the first close after each one appeared."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsignals.functions import utc_date


def _filled(orders: DataFrame, bars: DataFrame) -> DataFrame:
    """``orders`` with ``fill``, time and close of the symbol's first bar after ``placed`` that has a close other than zero.

    Only the bars of the order's own day are looked through; of every later day the first bar is enough.
    """
    bars = bars.where("c is not null and c != 0").select("symbol", utc_date(F.col("ts")).alias("day"), F.struct("ts", "c").alias("bar"))
    wanted = orders.withColumn("day", utc_date(F.col("placed")))
    same_day = wanted.join(bars, ["symbol", "day"]).where(F.col("bar.ts") > F.col("placed")).select(*orders.columns, "bar")
    days = bars.groupBy("symbol", "day").agg(F.min("bar").alias("bar")).withColumnRenamed("day", "later")
    later = wanted.join(days, "symbol").where("later > day").select(*orders.columns, "bar")
    return same_day.union(later).groupBy(*orders.columns).agg(F.min("bar").alias("fill"))


def follow_published_signals(signal_log: DataFrame, bars: DataFrame) -> DataFrame:
    """One row for each trade: a published Buy opens it unless one is open, the next published Sell closes it.

    A signal counts once, from when it was first published.  Signals that no bar follows are left out, so a trade may still be open.
    """
    orders = signal_log.where(F.col("direction").isin("Buy", "Sell")).groupBy("symbol", "ts", "direction").agg(F.min("ingested_at").alias("placed"))
    in_order = Window.partitionBy("symbol").orderBy("placed", "ts", "direction")
    orders = _filled(orders, bars).withColumn("before", F.lag("direction").over(in_order))
    # Of several Buys or Sells in a row only the first one does anything, and a Sell needs a Buy before it.
    turns = orders.where((F.col("direction") != F.col("before")) | (F.col("before").isNull() & (F.col("direction") == "Buy")))
    trades = turns.withColumn("exit", F.lead("fill").over(in_order)).where("direction = 'Buy'")
    return trades.select(
        "symbol", F.col("ts").alias("signal_ts"), F.col("fill.ts").alias("entry_ts"), F.col("fill.c").alias("entry_close"),
        F.col("exit.ts").alias("exit_ts"), F.col("exit.c").alias("exit_close"), (F.col("exit.c") / F.col("fill.c") - 1).alias("ret"),
    )
