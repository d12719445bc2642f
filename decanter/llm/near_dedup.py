"""Near duplicates: an exact Jaccard join of word shingles, small sets apart from large ones.

A document is the set of its runs of ``SHINGLE`` words. Two sets whose Jaccard
similarity reaches the threshold share most of their elements, so when all
sets are put in one order, rare elements first, they share some among the
first few of each. What those few are used for depends on the size of the set:

* **Small sets** list every pair of their first elements. Equal pairs meet.
* **Large sets** would have too many pairs; they enter the inverted list of each of
  their first elements.

The boundary between small and large is the size at which the estimated work is
least. Sets near it take both ways, so no pair of sets is missed.

Documents with equal sets are one before anything is compared. In a list, every
member is first compared with one centre, which joins large groups with few
comparisons; only members that are still in different groups are compared with
each other afterwards.

Whole sets are compared last. Before that, every set has a sketch of ``SKETCH_WORDS`` words
of 64 bits, in which each element turns over one bit. Bits that differ between two
sketches stand for at least as many elements that only one set has, so a pair with
too many of them is surely not similar and its sets need not move. Pairs that
pass are tested once more with sketches as long as their sets require.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decanter.llm.links import components
from decanter.llm.sieve import bitmap_of, ids_apart, with_maybe
from decanter.llm.text import mix, run_hashes, slices, words_of
from decanter.session import new_run_dir

SHINGLE = 5
#: Similarity in hundredths.
SIMILAR = 80
SLOTS = 1 << 16
SMALL_LIMIT = 64
SKETCH_WORDS = 16
SKETCH = [f"s{i}" for i in range(SKETCH_WORDS)]
#: A sketch folded to a quarter, which is what travels with every member of a list.
SHORT_SKETCH = [f"t{i}" for i in range(SKETCH_WORDS // 4)]
#: Bytes of text handled at once inside a task. Hashes and their order take some hundred times as much.
SLICE = 1 << 20
#: Bytes kept of each hash when whole sets are compared.
KEPT_BYTES = 6
NO_ID = np.iinfo(np.int64).max


def shingle_sets(column: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all texts and the number of the text of each, by text, then hash.

    A text with fewer words has one shingle of all its words, one without words none.
    """
    words = words_of(column, lower=True)
    counts = np.diff(words.first)
    shingles = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    texts = np.repeat(np.arange(len(counts)), shingles)
    within = np.arange(len(texts)) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    starts = words.first[texts] + within
    hashes = run_hashes(words.hashes, starts, starts + np.minimum(counts, size)[texts])
    order = np.lexsort((hashes, texts))
    hashes, texts = hashes[order], texts[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
    return hashes[new], texts[new]


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int64)


def _least_shared(sizes: np.ndarray) -> np.ndarray:
    """The fewest elements that a set of each size shares with any similar one."""
    return -(-sizes * SIMILAR // 100)


def _rare_first(hashes: np.ndarray, texts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The elements of each text by ascending count, then hash; their places in it; the size of each text's set."""
    order = np.lexsort((hashes, counts[_slots(hashes)], texts))
    sizes = np.bincount(texts)
    return hashes[order], np.arange(len(texts)) - np.repeat(np.cumsum(sizes) - sizes, sizes), sizes


def signatures(hashes: np.ndarray, texts: np.ndarray, counts: np.ndarray, boundary: int) -> tuple[np.ndarray, np.ndarray]:
    """What each text is found by, and the text: pairs of elements up to ``boundary``, single ones for larger sets."""
    if not len(hashes):
        return hashes, texts
    hashes, places, sizes = _rare_first(hashes, texts, counts)
    spare = (sizes - _least_shared(sizes))[texts]
    size = sizes[texts]
    # A set just under the boundary can be similar to one above it.
    single = (places <= spare) & (size > boundary * SIMILAR // 100) & (size > 1)
    found, owners = [mix(hashes[single])], [texts[single]]
    small = (size <= boundary) & (size > 1)
    for step in range(1, SMALL_LIMIT):
        first = np.flatnonzero(small & (places + step <= spare + 1) & (places + step < size))
        if not len(first):
            break
        found.append(mix(hashes[first] + mix(hashes[first + step])) ^ np.uint64(1))
        owners.append(texts[first])
    return np.concatenate(found), np.concatenate(owners)


def sketches(hashes: np.ndarray, texts: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` texts, which bits an odd number of its elements turned over, as ``SKETCH_WORDS`` whole numbers."""
    bits = 64 * SKETCH_WORDS
    places = (mix(hashes + np.uint64(11)) % np.uint64(bits)).astype(np.int64)
    odd = (np.bincount(texts * bits + places, minlength=n * bits) % 2).astype(np.uint8)
    return np.packbits(odd).view(np.int64).reshape(n, SKETCH_WORDS)


def _may_be_similar(one: str, other: str, words: list[str]) -> Column:
    """False where the sketches of two sets, in columns ending in ``one`` and ``other``, differ in too many bits."""
    differing = sum((F.bit_count(F.col(s + one).bitwiseXOR(F.col(s + other))) for s in words), F.lit(0))
    return (100 + SIMILAR) * differing <= (100 - SIMILAR) * (F.col(f"n{one}") + F.col(f"n{other}"))


def _arrays(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: v.view(np.int64) if v.dtype == np.uint64 else v for k, v in columns.items()})


def _element_counts(texts: DataFrame) -> np.ndarray:
    """How often the elements of each of ``SLOTS`` groups of hashes occur; always the same small size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in slices(batches, "text", SLICE):
            total += np.bincount(_slots(shingle_sets(batch.column("text"))[0]), minlength=SLOTS)
        yield _arrays(slot=np.flatnonzero(total), n=total[total > 0])

    counts = np.zeros(SLOTS, np.int64)
    for row in texts.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect():
        counts[row["slot"]] = row["n"]
    return counts


def _cheapest_boundary(texts: DataFrame, counts: np.ndarray) -> int:
    """The largest size of a small set: listing pairs costs their number, scanning lists costs their length."""
    usual = int(np.median(counts))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            hashes, owners = shingle_sets(batch.column("text"))
            if not len(hashes):
                continue
            hashes, places, sizes = _rare_first(hashes, owners, counts)
            size = sizes[owners]
            first = (places <= size - _least_shared(size)) & (size <= SMALL_LIMIT)
            lengths = 1 + np.maximum(0, counts[_slots(hashes)] - usual)
            yield _arrays(
                size=np.arange(SMALL_LIMIT + 1),
                sets=np.bincount(sizes[sizes <= SMALL_LIMIT], minlength=SMALL_LIMIT + 1),
                scanned=np.bincount(size[first], lengths[first], SMALL_LIMIT + 1).astype(np.int64),
            )

    short = texts.filter(F.octet_length("text") < 32 * SMALL_LIMIT)
    per_size = short.mapInArrow(measure, "size long, sets long, scanned long").groupBy("size").agg(F.sum("sets"), F.sum("scanned"))
    pairs, scans = np.zeros(SMALL_LIMIT + 1), np.zeros(SMALL_LIMIT + 1)
    for size, sets, scanned in per_size.collect():
        spare = size - int(_least_shared(np.array(size)))
        pairs[size], scans[size] = sets * (spare + 2) * (spare + 1) / 2, scanned
    # Up to and with each size as small sets, the others as large ones.
    return int(np.argmin(np.cumsum(pairs) + scans.sum() - np.cumsum(scans)))


def _sketched(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those ``pairs`` (a, b) whose sketches allow that they are similar."""
    one, other = (sets.select(*[F.col(c).alias(f"{c}_{side}") for c in ("doc", "n", *SKETCH)]) for side in "ab")
    return (
        pairs.join(other, F.col("b") == F.col("doc_b"))
        .join(one, (F.col("a") == F.col("doc_a")) & _may_be_similar("_a", "_b", SKETCH)).select("a", "b")
    )


def _packed_sets(hashes: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """The elements of each text, ``KEPT_BYTES`` of each hash."""
    data = np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8)[:, :KEPT_BYTES]).tobytes()
    return [data[KEPT_BYTES * a : KEPT_BYTES * b] for a, b in pairwise(bounds)]


def _equal_enough(one: bytes, other: bytes) -> bool:
    both = np.frombuffer(one + other, np.uint8).reshape(-1, KEPT_BYTES)
    wide = np.zeros((len(both), 8), np.uint8)
    wide[:, :KEPT_BYTES] = both
    values = np.sort(wide.view(np.int64).ravel())
    shared = int((values[1:] == values[:-1]).sum())
    return 100 * shared >= SIMILAR * (len(both) - shared)


def _long_sketches(hashes: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """The size of each set and a sketch with at least two bits for each element, so that it also tells large sets apart."""
    packed = []
    for a, b in pairwise(bounds):
        bits = 1 << max(10, int(2 * (b - a) - 1).bit_length())
        places = (mix(hashes[a:b] + np.uint64(11)) & np.uint64(bits - 1)).astype(np.int64)
        odd = (np.bincount(places, minlength=bits) % 2).astype(np.uint8)
        packed.append(int(b - a).to_bytes(8, "little") + np.packbits(odd).tobytes())
    return packed


def _close_enough(one: bytes, other: bytes) -> bool:
    sizes = sum(int.from_bytes(sketch[:8], "little") for sketch in (one, other))
    short, long = sorted((np.frombuffer(sketch, np.uint8, offset=8) for sketch in (one, other)), key=len)
    while len(long) > len(short):
        long = long[: len(long) // 2] ^ long[len(long) // 2 :]
    return (100 + SIMILAR) * int(np.bitwise_count(long ^ short).sum()) <= (100 - SIMILAR) * sizes


def _compared(
    pairs: DataFrame, texts: DataFrame, pack: Callable[[np.ndarray, np.ndarray], list[bytes]], test: Callable[[bytes, bytes], bool]
) -> DataFrame:
    """Those ``pairs`` (a, b) that pass ``test`` on what ``pack`` makes of the sets of both."""
    pairs = pairs.checkpoint()
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct()

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            hashes, owners = shingle_sets(batch.column("text"))
            packed = pack(hashes, np.searchsorted(owners, np.arange(batch.num_rows + 1)))
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(packed, pa.binary())], ["doc", "items"])

    sets = with_maybe(texts, bitmap_of(ids), F.col("doc")).filter("_maybe").select("doc", "text").mapInArrow(
        pack_batches, "doc long, items binary")

    def test_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = (batch.column(c).to_pylist() for c in ("items_a", "items_b"))
            yield batch.select(["a", "b"]).filter(pa.array(list(map(test, *sides)), pa.bool_()))

    return (
        pairs.join(sets.select(F.col("doc").alias("b"), F.col("items").alias("items_b")), "b")
        .join(sets.select(F.col("doc").alias("a"), F.col("items").alias("items_a")), "a")
        .mapInArrow(test_batches, "a long, b long")
    )


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those ``pairs`` (a, b) whose whole sets are similar enough."""
    return _compared(_compared(pairs, texts, _long_sketches, _close_enough), texts, _packed_sets, _equal_enough)


def _without_copies(texts: DataFrame, copies: DataFrame, every: DataFrame) -> DataFrame:
    """``texts`` without nearly all of ``copies``; all three have their ids in ``doc``.

    The texts are read several times, so none is moved for this. A copy that stays is found
    similar to the first of its kind, which changes no component.
    """
    apart = ids_apart(copies, every, "doc").checkpoint()
    return with_maybe(texts, bitmap_of(apart), F.col("doc")).filter("NOT _maybe").select("doc", "text")


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id``, the smallest id that links lead to, for every row.

    Ids must be whole numbers. A null text or one without words has no shingles
    and is linked with nothing. Rows that share an id are in one component.
    A row without an id counts as coming after all others; its component is
    null only if it has no other member. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "near")
    texts = documents.select(F.coalesce(F.col(id_col).cast("long"), F.lit(int(NO_ID))).alias("doc"), F.col(text_col).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            hashes, owners = shingle_sets(batch.column("text"))
            sizes = np.bincount(owners, minlength=batch.num_rows)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(h)]) for h in (hashes, mix(hashes + np.uint64(7)))]
            ends = np.cumsum(sizes)
            names = [(s[ends] - s[ends - sizes]).view(np.int64) for s in sums]
            words = sketches(hashes, owners, batch.num_rows).T
            values = [batch.column("doc"), pa.array(sizes), *map(pa.array, names), *(pa.array(np.ascontiguousarray(w)) for w in words)]
            yield pa.RecordBatch.from_arrays(values, ["doc", "n", "x", "y", *SKETCH])

    described = ", ".join(f"{c} long" for c in ("doc", "n", "x", "y", *SKETCH))
    texts.mapInArrow(describe, described).write.parquet(f"{folder}/sets")
    sets = spark.read.schema(described).parquet(f"{folder}/sets")
    same = sets.filter("n > 0").groupBy("n", "x", "y").agg(F.min("doc").alias("first"), F.count("*").alias("rows")).filter("rows > 1")
    copies = sets.join(same, ["n", "x", "y"]).filter("doc <> first").select("doc", "first").checkpoint()
    distinct = _without_copies(texts, copies.select("doc"), sets.select("doc"))

    counts = _element_counts(distinct)
    boundary = _cheapest_boundary(distinct, counts)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            hashes, owners = shingle_sets(batch.column("text"))
            sizes = np.bincount(owners, minlength=batch.num_rows)
            found, owners = signatures(hashes, owners, counts, boundary)
            docs = batch.column("doc").to_numpy()
            yield _arrays(item=found, doc=docs[owners], n=sizes[owners])

    distinct.mapInArrow(sign, "item long, doc long, n long").write.parquet(f"{folder}/signatures")
    signed = spark.read.schema("item long, doc long, n long").parquet(f"{folder}/signatures")
    shared = signed.groupBy("item").count().filter("count > 1").select("item")
    with_maybe(signed, bitmap_of(shared), F.col("item")).filter("_maybe").drop("_maybe").write.parquet(f"{folder}/lists")
    lists = spark.read.schema("item long, doc long, n long").parquet(f"{folder}/lists")

    near_size = lambda n, m: (100 * F.least(n, m) >= SIMILAR * F.greatest(n, m))
    centres = (
        lists.groupBy("item").agg(F.min(F.struct("doc", "n")).alias("c"), F.max("doc").alias("last"))
        .filter("last > c.doc").select("item", "c")
    )
    to_centre = (
        lists.join(centres, "item")
        .filter((F.col("doc") != F.col("c.doc")) & near_size(F.col("n"), F.col("c.n")))
        .select(F.col("c.doc").alias("a"), F.col("doc").alias("b")).distinct().checkpoint()
    )
    links = _verified(_sketched(to_centre, sets), distinct).checkpoint()

    groups = components(links).withColumnRenamed("node", "doc")
    grouped = lists.join(groups, "doc", "left").select("item", "doc", "n", F.coalesce("label", "doc").alias("label"))
    mixed = grouped.groupBy("item").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low < high").select("item")
    folded = [reduce(Column.bitwiseXOR, map(F.col, SKETCH[i :: len(SHORT_SKETCH)])).alias(t) for i, t in enumerate(SHORT_SKETCH)]
    left = grouped.join(mixed, "item").join(sets.select("doc", "n", *folded), ["doc", "n"]).checkpoint()
    one, other = (left.select("item", *[F.col(c).alias(f"{c}_{side}") for c in ("doc", "n", "label", *SHORT_SKETCH)]) for side in "ab")
    across = (
        one.join(other, "item")
        .filter((F.col("doc_a") < F.col("doc_b")) & (F.col("label_a") != F.col("label_b")) & near_size(F.col("n_a"), F.col("n_b")))
        .filter(_may_be_similar("_a", "_b", SHORT_SKETCH))
        .select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b")).distinct()
        .join(to_centre, ["a", "b"], "left_anti")
    )
    every = links.union(_verified(_sketched(across, sets), distinct)).union(copies.select(F.col("first").alias("a"), F.col("doc").alias("b")))
    labels = components(every).select(F.col("node").alias("doc"), "label")
    component = F.nullif(F.coalesce("label", "doc"), F.lit(int(NO_ID)))
    return sets.join(labels, "doc", "left").select(
        F.nullif("doc", F.lit(int(NO_ID))).alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id")
    )
