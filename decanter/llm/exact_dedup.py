"""Exact duplicates by progressive refinement, with DataFrame functions only.

Texts are equal when they are identical without ASCII white space. Documents
are first grouped by length, then by length and the hash of a short prefix.
Only documents that still share a group have their full content hashed; a
fixed-size bitmap of the surviving groups decides this while the texts are
scanned, so texts never move between machines. Groups are then formed on the
full hash, so an accidental survivor cannot join a wrong group.

Groups of any size are reduced by partial aggregates to one row each before
anything is joined with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decanter.llm.sieve import bitmap_of, with_maybe
from decanter.session import shared_dir

PREFIX_CHARS = 128


def without_white_space(text: Column) -> Column:
    """``text`` without spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns; null is empty."""
    text = F.coalesce(text, F.lit(""))
    for char in " \t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def duplicate_groups(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", key_col: str | None = None
) -> DataFrame:
    """Rows that have at least one duplicate, with the row of their group that stays.

    Returns ``id_col``, ``keep_id``, ``group_size`` and ``text_sha256`` (of the
    text without white space), one row per duplicated input row. The longest
    original text stays, then the smallest id. Null texts equal empty ones. A
    row with a null id stays only if its group has no other longest text. Rows
    repeated with the same id count as members of their group each; they share
    the id and so share its fate, unless ``key_col`` names a column that differs in
    every row: then the result also has that column and ``kept``, which is true
    for exactly one row of each group. An empty table gives an empty result.
    """
    shared_dir(documents.sparkSession)
    bare = documents.select(
        F.col(id_col).alias("_id"),
        (F.col(key_col) if key_col else F.lit(None).cast("long")).alias("_key"),
        F.coalesce(F.length(text_col), F.lit(0)).alias("_points"),
        without_white_space(F.col(text_col)).alias("_bare"),
    )
    prefix = F.xxhash64(F.substring("_bare", 1, PREFIX_CHARS))
    prints = bare.select(F.octet_length("_bare").alias("_size"), prefix.alias("_prefix")).checkpoint()

    same_size = prints.groupBy("_size").count().filter("count > 1").select("_size")
    survivors = (
        prints.join(same_size, "_size", "left_semi")
        .groupBy("_size", "_prefix").count().filter("count > 1").select("_size", "_prefix")
    )

    hashed = (
        with_maybe(bare, bitmap_of(survivors), F.octet_length("_bare"), prefix)
        .filter("_maybe")
        .select("_id", "_key", "_points", F.sha2("_bare", 256).alias("text_sha256"))
        .checkpoint()
    )
    # The larger text wins, then the smaller id; a null id loses to any other. Keys decide between equal ids.
    rank = F.struct(-F.col("_points"), F.col("_id").isNull(), F.col("_id"), F.col("_key"))
    groups = (
        hashed.groupBy("text_sha256")
        .agg(F.min(rank).alias("_best"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
        .select("text_sha256", F.col("_best._id").alias("keep_id"), F.col("_best._key").alias("_keep_key"), "group_size")
    )
    by_row = [F.col("_key").alias(key_col), (F.col("_key") == F.col("_keep_key")).alias("kept")] if key_col else []
    return hashed.join(groups, "text_sha256").select(
        F.col("_id").alias(id_col), "keep_id", "group_size", "text_sha256", *by_row
    )
