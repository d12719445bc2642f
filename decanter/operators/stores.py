"""Store-level analytics: entity resolution, monthly forecasts and anomalous sale lines.

Entity resolution finds store numbers that are one store: numbers linked by
a shared normalised store name, transitively. It is connected components on
the bipartite graph store number -- normalised name, found by label
propagation with DataFrames: every round, each name takes the smallest label
of its stores and each store the smallest label of its names. The edge list
is distinct (store, name) pairs, so a name used by millions of lines is one
edge per store, and no round ever pairs up the stores of a name. Each round
is checkpointed to the shared folder, which keeps the plan short and lets a
lost executor recompute one round rather than the whole history. Rounds stop
when no label changes; the number of rounds is the longest chain of links,
not the data size.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decanter.functions.columns import month_start, normalized_name
from decanter.session import shared_dir

#: The item's price everywhere counts as much as this many lines of the store.
ITEM_WEIGHT = 5
#: The least spread of prices, as a share of the usual price.
LEAST_SPREAD = 0.1


def store_entities(staging: DataFrame) -> DataFrame:
    """One row per non-null store number: the smallest store number (as text) of its group."""
    shared_dir(staging.sparkSession)
    edges = (
        staging.filter(F.col("store_number").isNotNull() & F.col("store_name").isNotNull())
        .select("store_number", normalized_name("store_name").alias("name"))
        .distinct()
        .checkpoint(eager=True)
    )
    labels = (
        staging.filter(F.col("store_number").isNotNull())
        .select("store_number")
        .distinct()
        .withColumn("entity", F.col("store_number"))
        .checkpoint(eager=True)
    )
    while True:
        by_name = edges.join(labels, "store_number").groupBy("name").agg(F.min("entity").alias("_name_label"))
        offered = edges.join(by_name, "name").groupBy("store_number").agg(F.min("_name_label").alias("_offer"))
        updated = (
            labels.join(offered, "store_number", "left")
            .select("store_number", F.least("entity", F.coalesce("_offer", "entity")).alias("entity"))
            .checkpoint(eager=True)
        )
        changed = (
            updated.alias("n").join(labels.alias("o"), "store_number")
            .filter(F.col("n.entity") != F.col("o.entity"))
            .limit(1)
            .count()
        )
        labels = updated
        if changed == 0:
            return labels


def monthly_store_history(sales: DataFrame) -> DataFrame:
    """Sales per store number and month (null dates and stores out)."""
    return (
        sales.filter(F.col("store_number").isNotNull() & F.col("date").isNotNull())
        .groupBy("store_number", month_start("date").alias("month"))
        .agg(F.sum("sale_dollars").alias("sales"))
    )


def forecast_next_month(sales: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Forecast every store's sales for the month after the last full one.

    A month is full once the newest sale of any store lies on its last day or
    later; an unfinished month is the one forecast. All full months since a
    store's first sale (months without sales count as zero) are fitted with a
    least-squares line, floored at zero. With one full month the forecast is
    that month's sales; with none it is null. Sales dated after ``as_of``, which can
    only be mistyped, are left out.
    """
    if as_of is not None:
        sales = sales.filter(F.col("date") <= F.lit(as_of.date()))
    newest = sales.agg(F.max("date")).first()[0] or dt.date(1970, 1, 1)
    upcoming = F.lit((newest + dt.timedelta(days=1)).replace(day=1))
    monthly = monthly_store_history(sales)
    months = F.sequence("first_month", F.add_months(upcoming, -1), F.expr("INTERVAL 1 MONTH"))
    grid = monthly.groupBy("store_number").agg(F.min("month").alias("first_month")).select(
        "store_number", F.explode_outer(F.when(F.col("first_month") < upcoming, months)).alias("month")
    )
    filled = grid.join(monthly, ["store_number", "month"], "left").select(
        "store_number",
        F.months_between("month", upcoming).alias("x"),
        F.when(F.col("month").isNotNull(), F.coalesce("sales", F.lit(0.0))).alias("sales"),
    )
    fit = filled.groupBy("store_number").agg(
        F.count("x").alias("history_months"),
        F.max(F.when(F.col("x") == -1, F.col("sales"))).alias("last_month_sales"),
        F.coalesce(F.regr_intercept("sales", "x"), F.avg("sales")).alias("_ahead"),
    )
    return fit.select(
        "store_number",
        upcoming.alias("forecast_month"),
        "history_months",
        "last_month_sales",
        F.when(F.col("_ahead") < 0, F.lit(0.0)).otherwise(F.col("_ahead")).alias("forecast_sales"),
    )


def sales_line_anomalies(staging: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Sale lines whose amounts look abnormal for their store and item.

    A line is flagged when:

    * its bottles and dollars have opposite signs, or bottles are zero with
      non-zero dollars (``sign_mismatch``); or
    * its unit price (dollars per bottle) lies more than ``threshold`` spreads
      from the usual price (``unit_price``).

    The usual price blends the median in the line's store with the item's
    median everywhere, which counts as much as ``ITEM_WEIGHT`` lines of the
    store, so that an item sold once in a store is judged too. The spread is
    blended likewise from quartiles, and is at least ``LEAST_SPREAD`` of the
    usual price, so that a gross outlier among equal prices stands out. Quartiles
    are mergeable sketches; no group is collected. A line without an item has no
    usual price.
    """
    lines = staging.select(
        "invoice_and_item_number", "store_number", "item_number", "date", "bottles_sold", "sale_dollars",
        F.when(F.col("bottles_sold") != 0, F.col("sale_dollars") / F.col("bottles_sold")).alias("unit_price"),
    )
    sold = lines.filter(F.col("item_number").isNotNull())
    quartiles = F.percentile_approx("unit_price", [0.25, 0.5, 0.75], 10000)
    in_store = sold.groupBy("store_number", "item_number").agg(
        F.count(F.when(F.col("store_number").isNotNull(), F.col("unit_price"))).alias("_n"), quartiles.alias("_own"))
    everywhere = sold.groupBy("item_number").agg(quartiles.alias("_all"))
    # One row per store and item, so the lines are joined once, and a pair with many lines can be split over tasks.
    usual = in_store.join(everywhere, "item_number").withColumnsRenamed({"store_number": "_store", "item_number": "_item"})

    def blended(value: Callable[[Column], Column]) -> Column:
        own = F.coalesce(value(F.col("_own")), F.lit(0.0))
        return (F.col("_n") * own + ITEM_WEIGHT * value(F.col("_all"))) / (F.col("_n") + ITEM_WEIGHT)

    spread = blended(lambda q: (q[2] - q[0]) / 1.349)
    scored = (
        lines.join(usual, F.col("store_number").eqNullSafe(F.col("_store")) & (F.col("item_number") == F.col("_item")), "left")
        .withColumn("usual_unit_price", blended(lambda q: q[1]))
        .withColumn("_spread", F.greatest(spread, LEAST_SPREAD * F.abs("usual_unit_price"), F.lit(0.01)))
        .withColumn("robust_z", (F.col("unit_price") - F.col("usual_unit_price")) / F.col("_spread"))
    )
    sign_mismatch = (
        ((F.col("bottles_sold") > 0) & (F.col("sale_dollars") < 0))
        | ((F.col("bottles_sold") < 0) & (F.col("sale_dollars") > 0))
        | ((F.col("bottles_sold") == 0) & (F.col("sale_dollars") != 0))
    )
    reason = F.when(sign_mismatch, F.lit("sign_mismatch")).when(
        F.abs(F.col("robust_z")) > threshold, F.lit("unit_price")
    )
    return scored.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "invoice_and_item_number", "store_number", "item_number", "date", "bottles_sold", "sale_dollars",
        "unit_price", "usual_unit_price", "robust_z", "reason",
    )


def store_name_history(staging: DataFrame) -> DataFrame:
    """When each store number went by each name: from the first load with the name to the next new name.

    Names compare in upper case with single spaces. A name that returns opens
    no new period, and names that came up in the same load share theirs.
    """
    first_seen = (
        staging.filter(F.col("store_number").isNotNull() & F.col("store_name").isNotNull())
        .groupBy("store_number", normalized_name("store_name").alias("name"))
        .agg(F.min("loaded_at").alias("valid_from"))
    )
    later = Window.partitionBy("store_number").orderBy(F.unix_micros("valid_from")).rangeBetween(1, Window.unboundedFollowing)
    return first_seen.withColumn("valid_to", F.min("valid_from").over(later))
