"""Removing passages that an earlier document already has, with fixed blocks as anchors.

A passage is a run of ``window`` words. Half as many words make a block.
Every document is cut into blocks that do not overlap; these are the references.
Wherever a shared passage lies, it holds one whole block of the earlier document, so
probing the blocks with every rolling run of block length finds all passages.

1. Blocks and probes meet by hash. A hash is an anchor if a document has it as
   a block and a later document has it anywhere.
2. Anchors are extended: only windows that hold an anchor are compared, again
   by hash, and a window is repeated if its smallest document id is not its own.
   Repeated windows that overlap or touch merge into maximal repeats.
3. The words they cover are cut out of the later documents.

Hashes travel as packed arrays, one row per bucket and slice of the input. The
number of buckets follows the size of the input, so that a bucket fits into a
task. Texts are moved only for documents that hold an anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.llm.sieve import bitmap_of, with_maybe
from decanter.llm.text import Words, mix, slices, window_hashes, window_starts, words_of
from decanter.session import shared_dir

WINDOW = 50
BUCKET_BYTES = 20 << 20
#: Documents without an id come after all others.
NO_ID = np.iinfo(np.int64).max

CELLS = "bucket int, docs binary, counts binary, hashes binary"


def bucket_bits(documents: DataFrame, text_col: str) -> int:
    """Bits of a hash that name its bucket, so that a bucket holds the windows of about ``BUCKET_BYTES`` of text."""
    total = documents.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return min(15, max(3, (total // BUCKET_BYTES).bit_length()))


def cells(hashes: np.ndarray, buckets: np.ndarray, texts: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    """One row per bucket: the ids of the documents in it, the number of hashes of each, and the hashes."""
    order = np.argsort(buckets.astype(np.uint16), kind="stable")
    hashes, texts, buckets = hashes[order], texts[order], buckets[order]
    new = np.flatnonzero(np.diff(buckets, prepend=-1) | np.diff(texts, prepend=-1))
    counts = np.diff(new, append=len(hashes)).astype(np.int32)
    docs = ids[texts[new]]
    present, first = np.unique(buckets[new], return_index=True)
    runs = np.append(first, len(new))
    places = np.append(new, len(hashes))[runs]
    columns: list[list] = [[], [], []]
    for k in range(len(present)):
        columns[0].append(docs[runs[k] : runs[k + 1]].tobytes())
        columns[1].append(counts[runs[k] : runs[k + 1]].tobytes())
        columns[2].append(hashes[places[k] : places[k + 1]].tobytes())
    arrays = [pa.array(present, pa.int32()), *(pa.array(c, pa.binary()) for c in columns)]
    return pa.RecordBatch.from_arrays(arrays, ["bucket", "docs", "counts", "hashes"])


def _opened(rows: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of some cells and the document of each."""
    packed = [b"".join(rows.column(c).to_pylist()) for c in ("hashes", "docs", "counts")]
    return np.frombuffer(packed[0], kind), np.repeat(np.frombuffer(packed[1], np.int64), np.frombuffer(packed[2], np.int32))


def by_document(found: DataFrame, bits: int, kind: type, choose: Callable) -> DataFrame:
    """Brings the cells of each bucket together, lets ``choose`` pick hashes, and gathers these by document.

    ``choose`` gets sorted hashes with their documents, and returns hashes and
    whether each is picked. The result has one row per document: ``doc`` and
    ``found``, its picked hashes. Picked hashes travel in cells as well, by
    groups of documents.
    """

    def pick(rows: pa.Table) -> pa.Table:
        hashes, docs = _opened(rows, kind)
        order = np.argsort(hashes, kind="stable")
        hashes, picked = choose(hashes[order], docs[order])
        hashes, docs = hashes[picked], docs[order][picked]
        order = np.argsort(docs, kind="stable")
        ids, texts = np.unique(docs[order], return_inverse=True)
        parts = (mix(ids.astype(np.uint64)) >> np.uint64(64 - bits)).astype(np.int64)
        return pa.Table.from_batches([cells(hashes[order], parts[texts], texts, ids)])

    def gather(rows: pa.Table) -> pa.Table:
        hashes, docs = _opened(rows, kind)
        order = np.argsort(docs, kind="stable")
        ids, starts = np.unique(docs[order], return_index=True)
        own = [np.unique(part).tobytes() for part in np.split(hashes[order], starts[1:])] if len(ids) else []
        return pa.table({"doc": pa.array(ids, pa.int64()), "found": pa.array(own, pa.binary())})

    picked = found.groupBy("bucket").applyInArrow(pick, CELLS)
    return picked.groupBy("bucket").applyInArrow(gather, "doc long, found binary")


def _anchors(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest bit tells a block from a probe; a hash is an anchor if a block's document is before another's."""
    keys = hashes >> np.uint32(1)
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint32(1)))
    first_block = np.minimum.reduceat(np.where(hashes & np.uint32(1), docs, NO_ID), starts)
    last = np.maximum.reduceat(docs, starts)
    return keys, np.repeat(first_block < last, np.diff(starts, append=len(keys)))


def _repeated(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.diff(hashes, prepend=hashes[:1] + np.uint64(1)))
    first = np.minimum.reduceat(docs, starts)
    return hashes, docs > np.repeat(first, np.diff(starts, append=len(hashes)))


def ids_of(batch: pa.RecordBatch) -> np.ndarray:
    return pa.compute.fill_null(batch.column("doc").cast(pa.int64()), NO_ID).to_numpy(zero_copy_only=False)


def held_hashes(hashes: np.ndarray, texts: np.ndarray, found: pa.Array, kind: type) -> np.ndarray:
    """True for each hash that is in the packed arrays of its own text."""
    packed = [f or b"" for f in found.to_pylist()]
    members = np.frombuffer(b"".join(packed), kind)
    owners = np.repeat(np.arange(len(packed)), [len(p) // members.itemsize for p in packed])
    mixed = lambda values, owner: values.astype(np.uint64) ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return np.isin(mixed(hashes, texts), mixed(members, owners))


def _windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and start of every window of ``size`` words that lies in one text."""
    starts = np.flatnonzero(window_starts(words.first, size))
    return window_hashes(words.hashes, size)[starts], words.texts()[starts], starts


def _block_keys(hashes: np.ndarray, bits: int) -> np.ndarray:
    """31 bits of a hash below those that name the bucket."""
    return ((hashes >> np.uint64(33 - bits)) & np.uint64(0x7FFFFFFF)).astype(np.uint32)


def repeated_windows(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``doc`` and ``found``: the packed hashes of the windows that a document with a smaller id also has."""
    block = window // 2
    bits = bucket_bits(documents, text_col)
    texts = documents.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = words_of(batch.column("text"))
            hashes, owners, starts = _windows(words, block)
            is_block = (starts - words.first[owners]) % block == 0
            keys = _block_keys(hashes, bits) << np.uint32(1) | is_block.astype(np.uint32)
            yield cells(keys, (hashes >> np.uint64(64 - bits)).astype(np.int64), owners, ids_of(batch))

    anchors = by_document(texts.mapInArrow(probe, CELLS), bits, np.uint32, _anchors).checkpoint()

    key = F.coalesce("doc", F.lit(int(NO_ID)))
    anchored = (
        with_maybe(texts, bitmap_of(anchors.select("doc")), key).filter("_maybe")
        .select(key.alias("doc"), "text")
        .join(anchors, "doc")
    )

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = words_of(batch.column("text"))
            hashes, owners, starts = _windows(words, block)
            held = np.zeros(len(words.hashes) + window, np.int64)
            held[starts] = held_hashes(_block_keys(hashes, bits), owners, batch.column("found"), np.uint32)
            before = np.concatenate([[0], np.cumsum(held)])
            hashes, owners, starts = _windows(words, window)
            near = before[starts + window - block + 1] > before[starts]
            hashes, owners = hashes[near], owners[near]
            yield cells(hashes, (hashes >> np.uint64(64 - bits)).astype(np.int64), owners, ids_of(batch))

    return by_document(anchored.mapInArrow(extend, CELLS), bits, np.uint64, _repeated)


def without_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``documents`` with repeated passages cut out of ``text_col``, and ``n_removed``, the number of words cut.

    Ids must be whole numbers; the document with the smallest id keeps a
    passage. A row without an id comes after all others. Rows that share an id
    do not lose passages to each other. Null texts stay null, texts with fewer
    words than a window stay as they are, and so do all other columns. White
    space after a kept word stays.
    """
    shared_dir(documents.sparkSession)
    repeated = repeated_windows(documents, id_col, text_col, window).checkpoint()
    columns = documents.columns
    numbered = documents.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(int(NO_ID))).alias("_doc"), F.struct(*columns).alias("_row")
    )
    split = with_maybe(numbered, bitmap_of(repeated.select("doc")), F.col("_doc"))
    untouched = split.filter("NOT _maybe").select("_row", F.lit(0).cast("long").alias("n_removed"))
    touched = (
        split.filter("_maybe")
        .join(repeated.withColumnRenamed("doc", "_doc"), "_doc", "left")
        .select("_row", F.col("_row")[text_col].alias("text"), "found")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = words_of(batch.column("text"))
            hashes, owners, starts = _windows(words, window)
            starts = starts[held_hashes(hashes, owners, batch.column("found"), np.uint64)]
            depth = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(depth, starts, 1)
            np.add.at(depth, starts + window, -1)
            gone = np.cumsum(depth[:-1]) > 0
            removed = np.add.reduceat(np.append(gone, False), words.first[:-1], dtype=np.int64)
            removed[np.diff(words.first) == 0] = 0
            yield pa.RecordBatch.from_arrays(
                [batch.column("_row"), pa.array(_kept_texts(batch.column("text"), words, gone)), pa.array(removed)],
                ["_row", "_text", "n_removed"],
            )

    kind = documents.select(F.struct(*columns)).schema[0].dataType.simpleString()
    done = touched.mapInArrow(cut, f"_row {kind}, _text string, n_removed long")
    return untouched.select("_row.*", "n_removed").union(
        done.select(*[F.col("_text").alias(c) if c == text_col else F.col("_row")[c].alias(c) for c in columns], "n_removed")
    )


def _kept_texts(column: pa.Array, words: Words, gone: np.ndarray) -> list[str | None]:
    """Each text without the words in ``gone`` and the white space after them."""
    texts = column.to_pylist()
    for d in range(len(texts)):
        first, stop = int(words.first[d]), int(words.first[d + 1])
        if not gone[first:stop].any():
            continue
        data = texts[d].encode()
        begin = words.starts[first:stop] - words.starts[first]
        lead = len(data) - len(data.lstrip(b" \t\n\x0b\x0c\r"))
        edges = np.append(begin + lead, len(data))
        change = np.flatnonzero(np.diff(gone[first:stop], prepend=True, append=True))
        parts = [data[edges[a] : edges[b]] for a, b in zip(change[::2], change[1::2], strict=True)]
        texts[d] = b"".join(parts).decode()
    return texts
