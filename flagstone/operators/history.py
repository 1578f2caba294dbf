"""Past states of the change log: how many listings of a feed were live on each day.

A version counts from its modification time until the next version of its key,
whenever it was delivered.  Instead of joining every key with every day, each
key only contributes the days on which its state changed, and a running sum
over a feed's daily changes gives the state at the end of each day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagstone.operators import versions as V


def daily_states(log: DataFrame, first: dt.date, last: dt.date, tagged: Column,
                 active_status: str = V.ACTIVE) -> DataFrame:
    """Per feed and day from ``first`` to ``last``: live listings, and those of them with ``tagged`` true.

    A day shows the state at its end.  Every non-null feed of the log has a
    row for every day; rows with a null key or time change nothing, and a null
    ``tagged`` counts as false.  Changes before ``first`` count on that day.

    Rows are reduced to one state per key and day before any window, so a key
    with very many versions brings at most one row a day to its task.
    """
    live = F.coalesce(F.col(V.STATUS) == active_status, F.lit(False))
    versions = log.where(
        F.col(V.PROVIDER).isNotNull() & F.col(V.LISTING_KEY).isNotNull()
        & (F.col(V.MODIFIED) < V.cutoff_literal(dt.datetime.combine(last + dt.timedelta(days=1), dt.time()))))
    states = versions.select(
        *V.VERSION_KEY, V.MODIFIED, V.PROCESSED, V.CHANGE_ID,
        F.greatest(F.to_date(V.MODIFIED), F.lit(first)).alias("day"), live.cast("long").alias("live"),
        (live & F.coalesce(tagged, F.lit(False))).cast("long").alias("tagged"),
    ).groupBy(*V.VERSION_KEY, "day").agg(F.max_by(F.struct("live", "tagged"), V.keep_last_order()).alias("state"))
    by_key = Window.partitionBy(*V.VERSION_KEY).orderBy("day")
    changes = states.select(
        V.PROVIDER, "day",
        *[(F.col(f"state.{c}") - F.coalesce(F.lag(f"state.{c}").over(by_key), F.lit(0))).alias(c) for c in ("live", "tagged")])
    daily = changes.groupBy(V.PROVIDER, "day").agg(F.sum("live").alias("live"), F.sum("tagged").alias("tagged"))
    calendar = log.where(F.col(V.PROVIDER).isNotNull()).select(V.PROVIDER).distinct() \
        .select(V.PROVIDER, F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    so_far = Window.partitionBy(V.PROVIDER).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return calendar.join(daily, [V.PROVIDER, "day"], "left").select(
        V.PROVIDER, "day", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("live", "tagged")])


# Columns that differ between deliveries of a listing without any change of the listing itself.
DELIVERY_COLUMNS = (V.CHANGE_ID, "event_type", V.MODIFIED, V.PROCESSED)

# A key with more rows than this is spread over its days; there are few such keys.
MANY_VERSIONS = 10_000


def listing_changes(log: DataFrame) -> DataFrame:
    """The versions that changed their listing, each compared with the one just before, and every first version.

    Versions of a key are ordered by modification time, processing time (null
    last) and change id; rows with a null key are ignored.  ``changed`` names
    the differing columns in table order, where NaN counts as null.
    ``gained`` and ``lost`` are the features that all ``_features`` columns
    together won or lost, sorted.  ``price_change`` is null where a price is
    null or negative.  A first version has null in all of these.

    Whole rows are shuffled once, to bring the versions of a key together.  A
    key with very many versions is spread over its days; there, a day's first
    version is compared with the last one of the key's day before.
    """
    kinds = dict(log.dtypes)
    compared = [c for c in log.columns if c not in (*DELIVERY_COLUMNS, *V.VERSION_KEY)]
    clean = {c: F.when(~F.isnan(c), F.col(c)) for c in compared if kinds[c] in ("double", "float")}
    rows = log.where(F.col(V.PROVIDER).isNotNull() & F.col(V.LISTING_KEY).isNotNull())
    large = rows.groupBy(*V.VERSION_KEY).count().where(F.col("count") > MANY_VERSIONS).select(*V.VERSION_KEY, F.lit(True).alias("_large"))
    versions = rows.join(F.broadcast(large), [*V.VERSION_KEY], "left").select(
        *V.VERSION_KEY, F.when(F.col("_large"), F.coalesce(F.to_date(V.MODIFIED), F.lit("0001-01-01").cast("date"))).alias("_day"),
        F.struct(V.MODIFIED, F.col(V.PROCESSED).isNull().alias("_late"), V.PROCESSED, V.CHANGE_ID).alias("_order"),
        F.struct(V.CHANGE_ID, *[clean.get(c, F.col(c)).alias(c) for c in compared]).alias("_new"))
    last = versions.where(F.col("_day").isNotNull()).groupBy(*V.VERSION_KEY, "_day").agg(F.max_by("_new", "_order").alias("_last"))
    days = last.select(*V.VERSION_KEY, "_day", F.lag("_last").over(
        Window.partitionBy(*V.VERSION_KEY).orderBy("_day")).alias("_day_before"))
    in_day = Window.partitionBy(*V.VERSION_KEY, "_day").orderBy("_order")
    # copies of a version follow each other
    pairs = versions.withColumn("_in_day", F.lag("_new").over(in_day)).where(
        F.col("_in_day").isNull() | (F.col(f"_in_day.{V.CHANGE_ID}") != F.col(f"_new.{V.CHANGE_ID}")))
    pairs = pairs.join(days, [*V.VERSION_KEY, "_day"], "left").select(
        *V.VERSION_KEY, "_new", F.coalesce("_in_day", "_day_before").alias("_old"))

    def features(side: str) -> Column:
        lists = [F.coalesce(f"{side}.{c}", F.array().cast("array<string>")) for c in compared if c.endswith("_features")]
        return F.filter(F.flatten(F.array(*lists)), lambda x: x.isNotNull())

    first = F.col("_old").isNull()
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"_new.{c}").eqNullSafe(F.col(f"_old.{c}")), F.lit(c)) for c in compared]))
    price = [F.when(F.col(f"{side}.list_price") >= 0, F.col(f"{side}.list_price")) for side in ("_new", "_old")]
    return pairs.select(
        F.col(f"_new.{V.CHANGE_ID}").alias(V.CHANGE_ID), *V.VERSION_KEY,
        F.col(f"_old.{V.CHANGE_ID}").alias("previous_change_id"), F.when(~first, differing).alias("changed"),
        (price[0] - price[1]).alias("price_change"),
        F.when(~first, F.array_sort(F.array_except(features("_new"), features("_old")))).alias("gained"),
        F.when(~first, F.array_sort(F.array_except(features("_old"), features("_new")))).alias("lost"),
    ).where(F.col("changed").isNull() | (F.size("changed") > 0))
