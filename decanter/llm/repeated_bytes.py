"""Removing byte strings that occur more than once anywhere in the corpus, by sorting suffixes.

Only suffixes that can share ``length`` bytes have to meet. Every string of that length is
represented by the smallest hash among the short grams in it, and equal strings have equal
representatives. Neighbouring strings mostly share theirs; such a stretch of text is a segment.

1. Texts are cut into segments, and segments with a representative that no other has drop out.
2. Segments that occur twice as a whole are repeated throughout. One copy of each stays.
3. Strings that are equal also agree on one side of the representative, over half the
   remaining length. Segments that agree with no other on either side drop out.
4. The different segments of a representative go to the same shard. There all suffixes are
   sorted by induction (:mod:`decanter.llm.suffix_order`), and neighbours that share
   ``length`` bytes are repeated. The number of shards follows the bytes to sort.
5. Every byte that a repeated string covers is removed, in all its copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.llm.row_keys import with_row_keys
from decanter.llm.sieve import bitmap_of, with_maybe
from decanter.llm.suffix_order import repeated_starts
from decanter.llm.text import BYTE_VALUES, run_hashes, slices, text_bytes
from decanter.session import new_run_dir

LENGTH = 400
GRAM = 64
SLICE = 1 << 20
#: Bytes whose suffixes are sorted at once.
SHARD_BYTES = 2 << 20

SEGMENTS = "representative long, content long, key long, start long, strings long, recurs boolean"
PIECES = "representative long, key long, start long, open boolean, piece binary, sides array<long>, recurs boolean"
RANGES = "key long, start long, strings long"


def sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` of every ``width`` consecutive values."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    blocks = np.append(values, np.zeros(-len(values) % width, values.dtype)).reshape(-1, width)
    ahead = best.accumulate(blocks, axis=1).ravel()
    back = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(back[:n], ahead[width - 1 : width - 1 + n])


def _strings(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Byte values, the text of each byte, where texts begin, and whether a string that starts there fits into its text."""
    data, bounds = text_bytes(column)
    owners = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    fits = np.arange(len(data)) + length <= bounds[1:][owners]
    return BYTE_VALUES[data], owners, bounds, fits[: max(0, len(data) - length + 1)]


def _segments(values: np.ndarray, fits: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Representative, first string and number of strings of every segment, and whether its representative recurs in it."""
    if not fits.any():
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    starts = np.arange(len(values) - gram + 1)
    grams = run_hashes(values, starts, starts + gram)
    width = length - gram + 1
    least = sliding(np.minimum, grams, width)
    starts = np.flatnonzero(fits)
    new = np.flatnonzero((np.diff(starts, prepend=-2) != 1) | (np.diff(least[starts], prepend=~least[starts[:1]]) != 0))
    first, strings = starts[new], np.diff(new, append=len(starts))
    # Places of grams that represent some string, in the order of their hashes.
    edge = np.zeros(width - 1, np.uint64)
    places = np.flatnonzero(sliding(np.maximum, np.concatenate([edge, np.where(fits, least, np.uint64(0)), edge]), width) == grams)
    hashes, number = np.unique(grams[places], return_inverse=True)
    ordered = np.sort(number * len(values) + places)
    begin = np.searchsorted(hashes, least[first]) * len(values) + first
    within = np.searchsorted(ordered, begin + strings + width - 1) - np.searchsorted(ordered, begin)
    return least[first], first, strings, within > 1


def _sides(pieces: list[bytes], hashes: np.ndarray, length: int, gram: int) -> tuple[list[np.ndarray], np.ndarray]:
    """For each piece, hashes of the text on either side of its representative, and whether one occurs twice in it."""
    values = BYTE_VALUES[np.frombuffer(b"".join(pieces), np.uint8)]
    sizes = np.array([len(p) for p in pieces], np.int64)
    ends = np.cumsum(sizes)
    owners = np.repeat(np.arange(len(pieces)), sizes)[: max(0, len(values) - gram + 1)]
    starts = np.arange(len(owners))
    places = np.flatnonzero((run_hashes(values, starts, starts + gram) == hashes[owners]) & (starts + gram <= ends[owners]))
    side = (length - gram) // 2
    before = places[places - side >= (ends - sizes)[owners[places]]]
    after = places[places + gram + side <= ends[owners[places]]]
    found = np.concatenate([run_hashes(values, before - side, before + gram), ~run_hashes(values, after, after + gram + side)])
    holders = owners[np.concatenate([before, after])]
    order = np.lexsort((found, holders))
    found, holders = found[order], holders[order]
    again = (np.diff(found, prepend=~found[:1]) == 0) & (np.diff(holders, prepend=-1) == 0)
    recurs = np.zeros(len(pieces), bool)
    recurs[holders[again]] = True
    found, holders = found[~again], holders[~again]
    return np.split(found.view(np.int64), np.searchsorted(holders, np.arange(1, len(pieces)))), recurs


def without_repeated_bytes(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, gram: int = GRAM
) -> DataFrame:
    """``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the remaining bytes) of every row.

    Ids must be whole numbers; they only name documents, so repeated or missing
    ones do no harm. A null text is empty. A repeated row loses all strings of
    the given length, as its copy does. ``kept`` may cut a character in two.
    """
    spark = documents.sparkSession
    texts = with_row_keys(documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "id", "key")

    def saved(rows: DataFrame, label: str) -> DataFrame:
        folder = new_run_dir(spark, label)
        rows.write.parquet(folder)
        return spark.read.schema(rows.schema).parquet(folder)

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            values, owners, bounds, fits = _strings(batch.column("text"), length)
            hashes, first, strings, recurs = _segments(values, fits, length, gram)
            content = run_hashes(values, first, first + strings + length - 1)
            keys = batch.column("key").to_numpy()[owners[first]]
            columns = [hashes.view(np.int64), content.view(np.int64), keys, first - bounds[owners[first]], strings, recurs]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in SEGMENTS.split(", ")])

    segments = saved(texts.select("key", "text").mapInArrow(segment, SEGMENTS), "segments")
    met = segments.groupBy("representative").agg(F.count("*").alias("n"), F.max("recurs").alias("recurs")).filter("n > 1 OR recurs")
    shared = segments.join(met.select("representative"), "representative", "left_semi")
    # One row is kept for each content; which one does not matter, as the bytes are the same.
    contents = saved(
        shared.groupBy("representative", "content").agg(
            F.count("*").alias("copies"), F.max("recurs").alias("recurs"), *[F.first(c).alias(c) for c in ("key", "start", "strings")]
        ),
        "contents",
    )
    whole = segments.join(contents.filter("copies > 1").select("representative", "content"), ["representative", "content"], "left_semi")

    open_ = F.col("copies") == 1
    unsettled = contents.groupBy("representative").agg(
        F.count("*").alias("n"), F.max(open_).alias("open"), F.max(open_ & F.col("recurs")).alias("recurs")
    ).filter("open AND (n > 1 OR recurs)")
    to_sort = saved(contents.join(unsettled.select("representative"), "representative", "left_semi"), "unsettled")

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            data, bounds = text_bytes(batch.column("text"))
            places = batch.column("places")
            parts = places.flatten()
            owners = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy())
            begin = parts.field("start").to_numpy() + bounds[owners]
            end = begin + parts.field("strings").to_numpy() + length - 1
            pieces = [data[a:b].tobytes() for a, b in zip(begin, end, strict=True)]
            sides, recurs = _sides(pieces, parts.field("representative").to_numpy().view(np.uint64), length, gram)
            keys = pa.array(batch.column("key").to_numpy()[owners])
            columns = [parts.field("representative"), keys, parts.field("start"), parts.field("open"), pa.array(pieces, pa.binary())]
            columns += [pa.array(sides, pa.list_(pa.int64())), pa.array(recurs)]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in PIECES.split(", ")])

    def sort_shard(rows: pa.Table) -> pa.Table:
        pieces = rows.column("piece").to_pylist()
        begins = np.cumsum([0] + [len(p) + 1 for p in pieces])
        found = repeated_starts(pieces, length)
        owners = np.searchsorted(begins, found, "right") - 1
        new = np.flatnonzero((np.diff(found, prepend=-2) != 1) | (np.diff(owners, prepend=-1) != 0))
        strings, first, owners = np.diff(new, append=len(found)), found[new], owners[new]
        keys, starts, undecided = (rows.column(c).to_numpy()[owners] for c in ("key", "start", "open"))
        ranges = pa.table({"key": keys, "start": starts + first - begins[owners], "strings": strings})
        return ranges.filter(pa.array(undecided.astype(bool)))

    place = F.struct("representative", "start", "strings", open_.alias("open"))
    by_text = to_sort.groupBy("key").agg(F.collect_list(place).alias("places"))
    sources = with_maybe(texts.select("key", "text"), bitmap_of(to_sort.select("key")), F.col("key")).filter("_maybe")
    pieces = saved(sources.select("key", "text").join(by_text, "key").mapInArrow(cut_out, PIECES), "pieces")
    sides = pieces.select("key", "start", "open", F.explode("sides").alias("side"))
    agreed = sides.groupBy("side").agg(F.count("*").alias("n"), F.max("open").alias("open")).filter("n > 1 AND open").select("side")
    agreeing = sides.join(agreed, "side", "left_semi").select("key", "start").union(pieces.filter("recurs").select("key", "start"))
    close = saved(pieces.join(agreeing, ["key", "start"], "left_semi").select("representative", "key", "start", "open", "piece"), "close")
    shards = (close.agg(F.sum(F.octet_length("piece"))).first()[0] or 0) // SHARD_BYTES + 1
    in_part = close.withColumn("shard", F.pmod(F.xxhash64("representative"), F.lit(shards))).groupBy("shard").applyInArrow(sort_shard, RANGES)
    repeated = saved(whole.select("key", "start", "strings").union(in_part), "repeated")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            data, bounds = text_bytes(batch.column("text"))
            ranges = batch.column("ranges")
            parts = ranges.flatten()
            begin = parts.field("start").to_numpy() + np.repeat(bounds[:-1], ranges.value_lengths().fill_null(0).to_numpy())
            depth = np.zeros(len(data) + 1, np.int64)
            np.add.at(depth, begin, 1)
            np.add.at(depth, begin + parts.field("strings").to_numpy() + length - 1, -1)
            gone = np.cumsum(depth[:-1]) > 0
            rows = [(gone[a:b], data[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
            spans = [int(g[:1].sum() + (g[1:] & ~g[:-1]).sum()) for g, _ in rows]
            numbers = [[len(g) for g, _ in rows], [int(g.sum()) for g, _ in rows], spans]
            columns = [batch.column("id"), *(pa.array(n, pa.int64()) for n in numbers), pa.array([d[~g].tobytes() for g, d in rows], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    split = with_maybe(texts, bitmap_of(repeated.select("key")), F.col("key"))
    kind = texts.schema["id"].dataType.simpleString()
    none = F.lit(0).cast("long")
    data = F.coalesce("text", F.lit("")).cast("binary")
    untouched = split.filter("NOT _maybe").select("id", F.octet_length(data).cast("long").alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"), data.alias("kept"))
    ranges = repeated.groupBy("key").agg(F.collect_list(F.struct("start", "strings")).alias("ranges"))
    touched = split.filter("_maybe").select("key", "id", "text").join(ranges, "key", "left").select("id", "text", "ranges")
    done = touched.mapInArrow(cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    return untouched.union(done).withColumnRenamed("id", id_col)
