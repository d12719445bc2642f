"""Analytics over whole invoices: lines that went missing, and items that sell together.

An invoice line's key is the invoice's id followed by the line's number in two digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decanter.schemas import KEY

#: Partners listed for an item.
PARTNERS = 5


def _numbered(lines: DataFrame) -> DataFrame:
    """Invoice and number of every line whose key ends in a line number; numbers start at 1."""
    number = F.substring(KEY, -2, 2)
    return lines.filter(number.rlike(r"\A[0-9]{2}\z") & (number != "00")).select(
        F.expr(f"left({KEY}, length({KEY}) - 2)").alias("invoice"), number.cast("int").alias("line")
    )


def incomplete_invoices(target: DataFrame, staging: DataFrame) -> DataFrame:
    """Invoices of the target that lack lines, with those that staging still holds and those that nobody has.

    The last line is the greatest number in either table. Two digits bound an
    invoice to 99 different lines, so its sets of numbers stay small however
    often lines are repeated.
    """
    held = _numbered(target).withColumn("in_target", F.lit(True)).union(_numbered(staging).withColumn("in_target", F.lit(False)))
    invoices = held.groupBy("invoice").agg(
        F.max("line").alias("last_line"),
        F.collect_set(F.when(F.col("in_target"), F.col("line"))).alias("loaded"),
        F.collect_set(F.when(~F.col("in_target"), F.col("line"))).alias("staged"),
    )
    missing = F.array_except(F.sequence(F.lit(1), "last_line"), "loaded")
    return invoices.filter(F.size("loaded") > 0).withColumn("missing", missing).filter(F.size("missing") > 0).select(
        "invoice",
        "last_line",
        F.array_intersect("missing", "staged").alias("recoverable_lines"),
        F.array_except("missing", "staged").alias("lost_lines"),
    )


def items_bought_together(lines: DataFrame, partners: int = PARTNERS) -> DataFrame:
    """For each item, the items most often found on the same invoices, with the lift of each pair.

    An item counts once for an invoice, so the pairs of an invoice are bounded by
    its line numbers. Pairs are counted inside tasks before they are shuffled, and
    ranked among the partners of one item, of which there are as many as items.
    """
    baskets = lines.filter(F.col(KEY).isNotNull() & F.col("item_number").isNotNull()).select(
        F.expr(f"left({KEY}, length({KEY}) - 2)").alias("invoice"), "item_number"
    ).distinct()
    others = baskets.withColumnRenamed("item_number", "other_item")
    pairs = baskets.join(others, "invoice").filter("item_number <> other_item")
    together = pairs.groupBy("item_number", "other_item").agg(F.count("*").alias("invoices_together"))
    sold = baskets.groupBy("item_number").agg(F.count("*").alias("invoices"))
    total = baskets.agg(F.count_distinct("invoice")).scalar()
    best = Window.partitionBy("item_number").orderBy(F.desc("invoices_together"), "other_invoices", "other_item")
    return (
        together.join(sold, "item_number")
        .join(sold.select(F.col("item_number").alias("other_item"), F.col("invoices").alias("other_invoices")), "other_item")
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= partners)
        .select(
            "item_number",
            "other_item",
            "invoices_together",
            (F.col("invoices_together") * total / (F.col("invoices").cast("double") * F.col("other_invoices"))).alias("lift"),
            "rank",
        )
    )
