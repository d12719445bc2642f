"""Connected components of a table of links, by contraction.

Every node moves to the smallest of itself and its neighbours, and the links
move with their ends. Links inside one node go, so each round leaves far fewer
links, whatever the length of the chains; the smallest node of a component never
moves. Rounds are written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.session import shared_dir


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node it is connected with, for all nodes of ``links`` (columns a and b)."""
    shared_dir(links.sparkSession)
    edges = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = edges.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node"))
    while edges.take(1):
        moves = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("to")).checkpoint()
        labels = (
            labels.join(moves, F.col("label") == F.col("a"), "left")
            .select("node", F.coalesce("to", "label").alias("label"))
            .checkpoint()
        )
        other = moves.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        edges = (
            edges.join(moves, "a").join(other, "b")
            .filter("to <> to_b").select(F.col("to").alias("a"), F.col("to_b").alias("b"))
            .distinct().checkpoint()
        )
    return labels
