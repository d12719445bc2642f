"""The landing folder: listing its files and reading their lines with line numbers.

CSV has no row index, so line numbers are made while reading, without moving the lines:

* A file of up to ``WHOLE_BYTES`` is read as one value and cut into lines inside its task. The
  binary-file source reads it, as the text source sets up a Hadoop job for each file that it reads
  whole. Only compressed files go to the text source, which unpacks them.
* A larger file is split over tasks. Each line carries its file, the start of
  its split and ``monotonically_increasing_id()``, which counts rows within a task.
  A small aggregate with one row per split turns these into line numbers.

Only a newline ends a line. A carriage return before it is part of the line
break; one elsewhere is part of the line.

Files can be read through a mirror or mount but recorded under their
canonical location: ``recorded_root`` replaces the landing folder's own
prefix in every reported path.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decanter.session import ensure_grouped_files

#: Files up to this size are read as one text.
WHOLE_BYTES = 16 << 20
#: Names of files that the text source unpacks.
COMPRESSED = r"\.(gz|bz2|deflate|lz4|snappy|zst)$"


def _relative(path: Column, landing_dir: str) -> Column:
    """The part of a reported path after the landing folder."""
    root = landing_dir.rstrip("/") + "/"
    if "://" in root:
        root = root.split("://", 1)[1]
    root = root.lstrip("/")
    return F.substring_index(path, root, -1)


def decoded_path(path: Column) -> Column:
    """Undo the URI encoding of reported file paths (``%20`` and friends), keeping ``+``."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def recorded_path(path: Column, landing_dir: str, recorded_root: str | None) -> Column:
    """The name a file is recorded under: its canonical root plus its place in the folder."""
    if recorded_root is None:
        return path
    root = recorded_root if recorded_root.endswith("/") else recorded_root + "/"
    return F.concat(F.lit(root), _relative(path, landing_dir))


def list_files(spark: SparkSession, landing_dir: str, recorded_root: str | None = None) -> DataFrame:
    """Every non-empty file under ``landing_dir``: path, length in bytes, modification time.

    The binary-file source is used for its listing only: the content column is
    never selected, so no file is read. Zero-byte files are not listed.
    """
    ensure_grouped_files(spark)
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(landing_dir)
        .select("path", "length", "modificationTime")
    )
    return listing.select(
        recorded_path(F.col("path"), landing_dir, recorded_root).alias("path"),
        F.col("length").cast("long").alias("length"),
        F.col("modificationTime").alias("modification_time"),
    )


def number_lines(raw: DataFrame) -> DataFrame:
    """Turn (file_path, _block, _row, line) rows from a file scan into (file_path, line_number, line)."""
    splits = raw.groupBy("file_path", "_block").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_path", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    return raw.join(offsets, ["file_path", "_block"]).select(
        "file_path",
        (F.col("_offset") + (F.col("_row") - F.col("_first")) + F.lit(1)).cast("long").alias("line_number"),
        "line",
    )


def line_text(value: Column) -> Column:
    """A line without the carriage return before its newline; one inside the line is part of it."""
    return F.when(value.endswith("\r"), F.substring(value, F.lit(1), F.length(value) - 1)).otherwise(value)


def exact_path(path: str) -> str:
    """A path for Spark's readers that means this one file, whatever characters its name has."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def whole_lines(texts: DataFrame) -> DataFrame:
    """Cut (file_path, value) rows with the text of whole files into (file_path, line_number, line)."""
    cut = texts.select("file_path", F.split("value", "\n").alias("lines"))
    # What follows the last newline is a line only if it has characters.
    filled = F.when(F.element_at("lines", -1) == "", F.slice("lines", 1, F.size("lines") - 1)).otherwise(F.col("lines"))
    return cut.select("file_path", F.posexplode(filled).alias("place", "line")).select(
        "file_path", (F.col("place") + 1).cast("long").alias("line_number"), line_text(F.col("line")).alias("line")
    )


def read_lines(spark: SparkSession, landing_dir: str, recorded_root: str | None = None,
               files: list[str] | None = None, large_files: list[str] | None = None) -> DataFrame:
    """Every physical line under ``landing_dir``, or of these ``files`` in it, as (file_path, line_number, line).

    A caller that knows the sizes names in ``large_files`` those of ``files`` that are larger
    than ``WHOLE_BYTES``. Otherwise all files are listed once more to find them.
    """
    ensure_grouped_files(spark)
    size, path = F.col("_metadata.file_size"), F.col("_metadata.file_path")
    name = recorded_path(decoded_path(path), landing_dir, recorded_root).alias("file_path")
    packed = F.col("_metadata.file_name").rlike(COMPRESSED)
    binary = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    text = spark.read.option("recursiveFileLookup", "true")
    unpacked = large = None
    if large_files is None:
        source = landing_dir if files is None else [exact_path(path) for path in files]
        plain = binary.load(source).filter((F.col("length") <= WHOLE_BYTES) & ~packed)
        lines = text.option("lineSep", "\n").text(source)
        if lines.filter((size > WHOLE_BYTES) | packed).take(1):
            unpacked = text.text(source, wholetext=True).filter((size <= WHOLE_BYTES) & packed)
            large = lines.filter(size > WHOLE_BYTES)
    else:
        small = sorted(set(files) - set(large_files))
        plain_files = [exact_path(path) for path in small if not re.search(COMPRESSED, path)]
        packed_files = [exact_path(path) for path in small if re.search(COMPRESSED, path)]
        plain = binary.load(plain_files) if plain_files else None
        unpacked = text.text(packed_files, wholetext=True) if packed_files else None
        large = text.option("lineSep", "\n").text([exact_path(path) for path in large_files]) if large_files else None

    parts = []
    if plain is not None:
        parts.append(whole_lines(plain.select(name, F.col("content").cast("string").alias("value"))))
    if unpacked is not None:
        parts.append(whole_lines(unpacked.select(name, "value")))
    if large is not None:
        parts.append(number_lines(large.select(
            name, F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_row"),
            line_text(F.col("value")).alias("line"),
        )))
    return reduce(DataFrame.union, parts)
