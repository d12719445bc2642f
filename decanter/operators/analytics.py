"""Sales summaries over staging and target lines.

Every summary is a ``groupBy`` with partial (map-side) aggregation, so the
shuffle carries one row per group and per input partition, never raw lines.
Groups compare text exactly: case and spaces matter and nulls form their own
group, as in SQL ``GROUP BY``. Sums ignore nulls and are null when every input
is null. Sale dollars are never recomputed from price and quantity: discounts
make them differ.

Rankings run over aggregated rows only. Their window partitions are a year,
or a year and a city, and hold one row per item or store, so a partition is
bounded by the product catalogue rather than by the number of sale lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decanter.functions.columns import in_year, month_start, normalized_name, year_of
from decanter.operators.ordering import with_position
from decanter.schemas import KEY, SALES_COLUMNS


# ---------------------------------------------------------------- projections


def year_column(sales: DataFrame) -> DataFrame:
    """Key, date and calendar year of every line."""
    return sales.select(KEY, "date", year_of("date").alias("yearly"))


def filter_year(sales: DataFrame, year: int) -> DataFrame:
    """Lines dated in calendar ``year``; null dates drop out."""
    return sales.filter(in_year("date", year))


def project_columns(sales: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Pick, reorder and rename columns: ``{output_name: input_column}``."""
    return sales.select(*[F.col(src).alias(out) for out, src in columns.items()])


def store_sales_lookup(sales: DataFrame, store_name: str) -> DataFrame:
    """Dollars, date and bottles of one store, matched on its exact name."""
    return sales.filter(F.col("store_name") == F.lit(store_name)).select(
        "store_name", "sale_dollars", "date", "bottles_sold"
    )


def invoice_lookup(sales: DataFrame, key: str) -> DataFrame:
    """Every row of one invoice line key; a null key matches nothing."""
    return sales.filter(F.col(KEY) == F.lit(key))


# ---------------------------------------------------------------- summaries


def _sum(c: str) -> Column:
    return F.sum(c)


def annual_store_sales(sales: DataFrame) -> DataFrame:
    """Sale dollars by calendar year, store name and city."""
    return (
        sales.groupBy(year_of("date").alias("yearly"), "store_name", "city")
        .agg(_sum("sale_dollars").alias("sales"))
        .select("store_name", "city", "sales", "yearly")
    )


def summary_order() -> list[Column]:
    """Year ascending with null last, then sales descending with null first."""
    return [F.col("yearly").asc_nulls_last(), F.col("sales").desc_nulls_first()]


def sort_year_sales(summary: DataFrame) -> DataFrame:
    """The annual summary ordered by year, then sales, highest first.

    Null years sort last and null sales first: null counts as the largest
    value. The order is carried in a ``position`` column and in the row order.
    """
    return with_position(summary, summary_order())


def ordered_summary(summary: DataFrame) -> DataFrame:
    """The annual summary as readers see it, in presentation order."""
    return summary.orderBy(*summary_order())


def year_store_totals(sales: DataFrame, year: int) -> DataFrame:
    """Dollars and bottles per store name for one calendar year."""
    return (
        filter_year(sales, year)
        .groupBy("store_name")
        .agg(_sum("sale_dollars").alias("total_sales"), _sum("bottles_sold").alias("total_bottles_sold"))
    )


def distinct_year_totals(sales: DataFrame, year: int) -> DataFrame:
    """The one-year totals with duplicate rows removed.

    The groups are already distinct, and the optimizer drops the extra
    ``distinct`` for that reason, so this costs nothing over the totals.
    """
    return year_store_totals(sales, year).distinct()


def sort_total_sales(totals: DataFrame) -> DataFrame:
    """Store totals ranked by total sales, highest first (null first)."""
    return with_position(totals, [F.col("total_sales").desc_nulls_first()])


def yearly_store_totals(sales: DataFrame, years: list[int]) -> DataFrame:
    """Store totals for several years in one pass over the lines."""
    lo, hi = min(years), max(years)
    in_range = (F.col("date") >= F.lit(f"{lo}-01-01").cast("date")) & (
        F.col("date") < F.lit(f"{hi + 1}-01-01").cast("date")
    )
    return (
        sales.filter(in_range)
        .withColumn("yearly", year_of("date"))
        .filter(F.col("yearly").isin(list(years)))
        .groupBy("yearly", "store_name")
        .agg(_sum("sale_dollars").alias("total_sales"), _sum("bottles_sold").alias("total_bottles_sold"))
    )


def monthly_store_sales(sales: DataFrame) -> DataFrame:
    """Sales, bottles and line count per month and store number."""
    return sales.groupBy(month_start("date").alias("month"), "store_number").agg(
        _sum("sale_dollars").alias("sales"),
        _sum("bottles_sold").alias("bottles"),
        F.count(F.lit(1)).alias("lines"),
    )


def county_year_sales(sales: DataFrame) -> DataFrame:
    """Sales, liters and distinct active stores per year and county."""
    return sales.groupBy(year_of("date").alias("yearly"), "county").agg(
        _sum("sale_dollars").alias("sales"),
        _sum("volume_sold_liters").alias("liters"),
        F.count_distinct("store_number").alias("stores"),
    )


def category_year_sales(sales: DataFrame) -> DataFrame:
    """Sales, bottles and liters per year and category name."""
    return sales.groupBy(year_of("date").alias("yearly"), "category_name").agg(
        _sum("sale_dollars").alias("sales"),
        _sum("bottles_sold").alias("bottles"),
        _sum("volume_sold_liters").alias("liters"),
    )


def vendor_year_sales(sales: DataFrame) -> DataFrame:
    """Sales and bottles per year and vendor name."""
    return sales.groupBy(year_of("date").alias("yearly"), "vendor_name").agg(
        _sum("sale_dollars").alias("sales"), _sum("bottles_sold").alias("bottles")
    )


def store_monthly_share(sales: DataFrame) -> DataFrame:
    """Each store's sales per month and county, and their share of the county's.

    The share is null where the county's sales cancel out to less than half a cent.
    """
    by_store = sales.groupBy(month_start("date").alias("month"), "county", "store_number").agg(_sum("sale_dollars").alias("sales"))
    county_sales = F.sum("sales").over(Window.partitionBy("month", "county"))
    share = F.when(F.abs("county_sales") >= 0.005, F.col("sales") / F.col("county_sales"))
    return by_store.withColumn("county_sales", county_sales).withColumn("share", share)


def vendor_price_drift(sales: DataFrame) -> DataFrame:
    """How the median retail price of each vendor's item changed against the calendar month before.

    The median is exact and comes from the number of lines at each price. These counts
    are added up inside tasks first, so an item with a large share of all lines
    sends one row per price and task, and no task ever sorts its lines.
    """
    group = ["vendor_name", "item_number", "month"]
    prices = (
        sales.select("vendor_name", "item_number", month_start("date").alias("month"), F.col("state_bottle_retail").alias("price"))
        .dropna()
        .groupBy(*group, "price").agg(F.count(F.lit(1)).alias("lines"))
    )
    upto = F.sum("lines").over(Window.partitionBy(*group).orderBy("price"))
    total = F.sum("lines").over(Window.partitionBy(*group))
    ranked = prices.select(*group, "price", upto.alias("upto"), total.alias("total"))
    # The first prices that reach the lower and the upper middle line; they differ only between two lines.
    lower, upper = (F.min(F.when(F.col("upto") >= F.floor((F.col("total") + n) / 2), F.col("price"))) for n in (1, 2))
    medians = ranked.groupBy(*group).agg(((lower + upper) / 2).alias("median_price"))
    before = Window.partitionBy("vendor_name", "item_number").orderBy("month")
    return (
        medians.withColumn("prev_median_price", F.lag("median_price").over(before))
        .withColumn("prev_month", F.lag("month").over(before))
        .filter(F.col("prev_month") == F.add_months("month", -1))
        .select(*group, "prev_median_price", "median_price",
                F.round(F.col("median_price") - F.col("prev_median_price"), 4).alias("change"))
    )


def top_items_by_year(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items with the highest sale dollars in each year, ties kept."""
    totals = (
        sales.filter(F.col("date").isNotNull() & F.col("item_number").isNotNull())
        .groupBy(year_of("date").alias("yearly"), "item_number")
        .agg(_sum("sale_dollars").alias("total_sales"))
        .filter(F.col("total_sales").isNotNull())
    )
    w = Window.partitionBy("yearly").orderBy(F.col("total_sales").desc())
    return totals.withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= k)


def store_rank_in_city(sales: DataFrame) -> DataFrame:
    """Store names ranked by yearly sales within their city."""
    totals = (
        sales.filter(F.col("date").isNotNull() & F.col("city").isNotNull())
        .groupBy(year_of("date").alias("yearly"), "city", "store_name")
        .agg(_sum("sale_dollars").alias("sales"))
        .filter(F.col("sales").isNotNull())
    )
    w = Window.partitionBy("yearly", "city").orderBy(F.col("sales").desc())
    return totals.withColumn("rank", F.rank().over(w))


def store_yoy_growth(sales: DataFrame) -> DataFrame:
    """Year-over-year sales growth per store number.

    The yearly totals are joined to themselves shifted by one year: an equi
    join on (store, year), which stays correct when a year is missing.
    """
    yearly = (
        sales.filter(F.col("date").isNotNull() & F.col("store_number").isNotNull())
        .groupBy("store_number", year_of("date").alias("yearly"))
        .agg(_sum("sale_dollars").alias("sales"))
        .filter(F.col("sales").isNotNull())
    )
    prev = yearly.select(
        "store_number", (F.col("yearly") + 1).alias("yearly"), F.col("sales").alias("prev_sales")
    )
    return yearly.join(prev, ["store_number", "yearly"]).select(
        "store_number",
        "yearly",
        "prev_sales",
        "sales",
        F.when(F.col("prev_sales") != 0, (F.col("sales") - F.col("prev_sales")) / F.col("prev_sales")).alias(
            "growth"
        ),
    )


def store_name_conflicts(sales: DataFrame) -> DataFrame:
    """Store numbers seen under more than one exact store name."""
    names = (
        sales.filter(F.col("store_number").isNotNull() & F.col("store_name").isNotNull())
        .select("store_number", "store_name")
        .distinct()
    )
    return (
        names.groupBy("store_number")
        .agg(
            F.count(F.lit(1)).alias("names"),
            F.count_distinct(normalized_name("store_name")).alias("normalized_names"),
        )
        .filter(F.col("names") > 1)
    )


def approx_distinct_items_by_county(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct item numbers per county (HyperLogLog++ sketch)."""
    return sales.groupBy("county").agg(
        F.approx_count_distinct("item_number", rsd).cast("double").alias("approx_items")
    )


def sale_dollars_quantiles_by_year(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line dollars per year.

    ``percentile_approx`` merges mergeable sketches, so it aggregates
    partially on each executor; with this accuracy the rank error is at most
    one ten-thousandth of the line count.
    """
    q = F.percentile_approx("sale_dollars", [0.5, 0.9, 0.99], accuracy)
    return (
        sales.filter(F.col("date").isNotNull() & F.col("sale_dollars").isNotNull())
        .groupBy(year_of("date").alias("yearly"))
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
        .select("yearly", "lines", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def late_line_report(staging: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per load month: all lines, late lines and the dollars of late lines."""
    load_date = F.to_date("loaded_at")
    late = F.col("date").isNotNull() & (F.datediff(load_date, F.col("date")) > late_after_days)
    return staging.groupBy(F.trunc(load_date, "month").alias("load_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(late).alias("late_lines"),
        F.sum(F.when(late, F.col("sale_dollars"))).alias("late_dollars"),
    )


def duplicate_invoice_keys(staging: DataFrame) -> DataFrame:
    """Keys delivered more than once, with distinct versions and load times.

    Versions are counted by hashing each row's 24 sales columns into one
    64-bit value, then counting distinct values per key, so the distinct
    step shuffles a key and a number instead of whole rows. A hash skips
    null values, so the row's pattern of nulls is hashed along with it:
    otherwise ``(x, null)`` and ``(null, x)`` would look alike. Two different
    versions of one key collide with probability about 2^-64.
    """
    nulls = F.concat(*[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in SALES_COLUMNS])
    version = F.xxhash64(nulls, *[F.col(c) for c in SALES_COLUMNS])
    return (
        staging.filter(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(version).alias("versions"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .filter(F.col("rows") > 1)
    )


def staging_target_reconciliation(staging: DataFrame, target: DataFrame) -> DataFrame:
    """Keys where staging and target disagree: missing, extra, or repeated in the target.

    Both sides are reduced to one count per key before the full outer join,
    so the join moves one row per distinct key rather than every line.
    """
    s = staging.filter(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("staging_rows"))
    t = target.filter(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("target_rows"))
    both = s.join(t, KEY, "full_outer").select(
        KEY,
        F.coalesce("staging_rows", F.lit(0)).alias("staging_rows"),
        F.coalesce("target_rows", F.lit(0)).alias("target_rows"),
    )
    status = (
        F.when(F.col("staging_rows") == 0, "target_only")
        .when(F.col("target_rows") == 0, "missing_in_target")
        .when(F.col("target_rows") > 1, "duplicated_in_target")
    )
    return both.withColumn("status", status).filter(F.col("status").isNotNull())
