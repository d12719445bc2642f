"""The operators applied to the tables of one folder, with production parameters."""

from __future__ import annotations

import os
from collections.abc import Callable
from hashlib import sha256
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.llm import bpe_codec, exact_dedup, near_dedup, packing, passages, quality_model, quality_rules, token_counts
from decanter.llm import hard_negatives as negatives
from decanter.llm import repeated_bytes, url_rules, vector_codes
from decanter.llm import toxicity as toxicity_model
from decanter.llm.row_keys import with_row_keys
from decanter.llm.sieve import without_ids
from decanter.session import new_run_dir
from decanter.sources.tables import read_table


TOKEN_LIMIT = 512
URL_RULES = [
    url_rules.UrlRule("allow", "org", "/"),
    url_rules.UrlRule("block", "example.org", "/es/"),
    url_rules.UrlRule("block", "example.org", "/en/1"),
    url_rules.UrlRule("allow", "com", "/fr/"),
    url_rules.UrlRule("block", "com", "/de/"),
]


def vocabulary(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of every document, and whether the base rules and the learned rules keep it."""
    return quality_rules.judge(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the document of its group of equal texts that stays, and the hash of its text."""
    documents = with_row_keys(read_table(spark, tables_dir, "documents"))
    found = exact_dedup.duplicate_groups(documents, key_col="_key").select("_key", "keep_id", "group_size", "kept")
    text_sha256 = F.sha2(exact_dedup.without_white_space(F.col("text")), 256).alias("text_sha256")
    return documents.select("_key", "doc_id", text_sha256).join(found, "_key", "left").select(
        "doc_id",
        F.when(F.col("kept").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce("kept", F.lit(True)).alias("kept"),
        "text_sha256",
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in the training sequences."""
    return packing.packed_sequences(read_table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.json"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the limit of 512 tokens."""
    counts = token_counts.token_counts(read_table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the ids of every document and of what they decode to."""
    return bpe_codec.encode_decode(
        read_table(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json"), digests=True
    )


def _with_whole_rows(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with a key for each row, and all columns in ``row``, where no name can clash with an operator's own."""
    return with_row_keys(documents.select("doc_id", "text", F.struct("*").alias("row")))


def _without_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents of ``rows`` whose key is not among ``keys``."""
    return without_ids(rows, keys.select("_key"), "_key").select("row.*")


def keep_good_quality(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """``documents`` without those that the quality rules reject."""
    keyed = _with_whole_rows(documents)
    verdicts = quality_rules.judge(keyed, read_table(spark, tables_dir, "labels"), key_col="_key")
    return _without_keys(keyed, verdicts.filter("NOT kept"))


def keep_one_of_equal_texts(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """``documents`` with one row of each group of equal texts."""
    keyed = _with_whole_rows(documents)
    found = exact_dedup.duplicate_groups(keyed, key_col="_key")
    return _without_keys(keyed, found.filter("NOT kept"))


def pack_for_training(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of ``documents`` in training sequences."""
    return packing.packed_sequences(documents, vocabulary("byte_bpe_50k.json"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many of them repeat an earlier document, and the hash of the rest."""
    left = passages.without_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), quality_rules.WHITE_SPACE), "")
    return left.select("doc_id", "n_removed", words.alias("words")).select(
        "doc_id",
        (F.size("words") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("words", " "), 256).alias("kept_sha256"),
    )


def drop_repeated_passages(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """``documents`` without passages that an earlier one has; one with nothing left goes."""
    left = passages.without_repeats(_with_whole_rows(documents), "_key")
    emptied = (F.col("n_removed") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return left.filter(~emptied).select(*[changed.get(c, F.col("row")[c]).alias(c) for c in documents.columns])


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest id among those it is linked with by similar word shingles."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"))


def keep_one_of_similar_texts(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """``documents`` with the first one of each group of near duplicates."""
    keyed = _with_whole_rows(documents)
    found = near_dedup.near_duplicates(keyed, "_key")
    return _without_keys(keyed, found.filter("_key <> component_id"))


def _scored(spark: SparkSession, tables_dir: str, scores: Callable, folds: int, held_out_fold: int) -> DataFrame:
    """Scores learned without the labels of one fold of documents, with the fold marked."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == held_out_fold
    labels = read_table(spark, tables_dir, "labels").filter(~held_out)
    return scores(read_table(spark, tables_dir, "documents"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out."""
    return _scored(spark, tables_dir, toxicity_model.toxicity_scores, 5, 0)


def quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out."""
    return _scored(spark, tables_dir, quality_model.quality_scores, 3, 1)


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document, how many lie in strings found elsewhere too, and the hash of the rest."""
    left = repeated_bytes.without_repeated_bytes(read_table(spark, tables_dir, "documents"))
    return left.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of another label that score just below an anchor's positives; every fiftieth vector is an anchor.

    The label of every seventh vector moves on by one first, so that some vectors lie
    close to those of another label.
    """
    vectors = read_table(spark, tables_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 50 == 0)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path and verdict of every page's url, with the curated rule that decided it, if one did."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_RULES).drop("url")


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete vector as 16 code bytes, its error and that of its label, and the digest of the codebooks."""
    vectors = read_table(spark, tables_dir, "embeddings")
    books = vector_codes.fit(vectors, "vec_id", "embedding")
    folder = new_run_dir(spark, "codes")
    vector_codes.encode(vectors, books, "vec_id", "embedding", "label").write.parquet(folder)
    codes = spark.read.parquet(folder)
    by_label = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, books.entries.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
