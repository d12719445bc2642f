"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are refined in rounds: every part goes to its nearest entry, then every
entry moves to the mean of its parts.

To find nearest entries, the distinct parts are put in lexicographic order, which makes
them a trie: parts that begin alike are neighbours. It is traversed depth first.
What a prefix adds to the distance from every entry is computed once for all parts
below it. At the leaves, the least distance names the entry, and a part that
occurs often counts as often. Branches with few leaves are finished in one step.

Only sums for each entry leave a task, so vectors are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.llm.vectors import longest, whole_numbers

#: Leaves of a branch that are finished in one step.
LEAVES = 4_096


def distinct_rows(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows in lexicographic order, which of them each row is, and how often each occurs."""
    order = np.lexsort(parts.T[::-1]) if parts.shape[1] else np.arange(len(parts))
    ordered = parts[order]
    new = np.ones(len(parts), bool)
    new[1:] = (ordered[1:] != ordered[:-1]).any(1)
    which = np.empty(len(parts), np.int64)
    which[order] = np.cumsum(new) - 1
    return ordered[new], which, np.bincount(which)


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For distinct parts in lexicographic order: the nearest entry, the lower one of equals, and its squared distance."""
    nearest, distances = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    width = parts.shape[1]
    # The depth at which each part leaves the path of the one before it.
    leaves_at = np.append(-1, (parts[1:] != parts[:-1]).argmax(1)) if width else np.full(len(parts), -1)

    def visit(start: int, stop: int, depth: int, shared: np.ndarray) -> None:
        if stop - start > LEAVES:
            children = start + np.flatnonzero(leaves_at[start + 1 : stop] <= depth) + 1
            for first, last in pairwise([start, *children, stop]):
                visit(first, last, depth + 1, shared + (parts[first, depth] - entries[:, depth]) ** 2)
            return
        nodes, sums = np.array([start]), shared[None, :]
        for level in range(depth, width):
            begins = leaves_at[start:stop] <= level
            begins[0] = True
            children = start + np.flatnonzero(begins)
            parents = np.searchsorted(nodes, children, "right") - 1
            nodes, sums = children, sums[parents] + (parts[children, level, None] - entries[:, level]) ** 2
        nearest[start:stop] = sums.argmin(1)
        distances[start:stop] = sums.min(1)

    if len(parts):
        visit(0, len(parts), 0, np.zeros(len(entries), np.int64))
    return nearest, distances


class Codebooks:
    """``entries[part, entry]`` are the components of an entry; all are whole numbers."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries

    def sums(self, vectors: np.ndarray) -> np.ndarray:
        """For every part and entry, the number of parts nearest to it and the sum of each component."""
        n_parts, n_entries, width = self.entries.shape
        total = np.zeros((n_parts, n_entries, 1 + width), np.int64)
        for part, entries in enumerate(self.entries):
            distinct, _, counts = distinct_rows(vectors[:, part * width : (part + 1) * width])
            nearest, _ = nearest_entries(distinct, entries)
            np.add.at(total[part], nearest, np.column_stack([counts, distinct * counts[:, None]]))
        return total

    def moved(self, sums: np.ndarray) -> Codebooks:
        """Every entry at the mean of its parts, rounded down; an entry without parts stays."""
        counts = sums[:, :, :1]
        return Codebooks(np.where(counts > 0, sums[:, :, 1:] // np.maximum(counts, 1), self.entries))

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entry numbers of every vector, and its squared distance from what they stand for."""
        width = self.entries.shape[2]
        codes, errors = np.zeros((len(vectors), len(self.entries)), np.uint8), np.zeros(len(vectors), np.int64)
        for part, entries in enumerate(self.entries):
            distinct, which, _ = distinct_rows(vectors[:, part * width : (part + 1) * width])
            nearest, distances = nearest_entries(distinct, entries)
            codes[:, part] = nearest[which]
            errors += distances[which]
        return codes, errors


def fit(vectors: DataFrame, id_col: str, vector_col: str, parts: int = 16, entries: int = 64, rounds: int = 2) -> Codebooks:
    """Codebooks that start from the complete vectors with the smallest ids and are refined over all vectors."""
    width = -(-longest(vectors, vector_col) // parts)
    value = lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x) == float("inf"))
    complete = vectors.filter(F.col(vector_col).isNotNull() & ~F.exists(vector_col, value)).select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector")
    )
    first = complete.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    start = whole_numbers(first["vector"], parts * width)[1] if len(first) else np.zeros((0, parts * width), np.int64)
    books = Codebooks(start.reshape(len(start), parts, width).transpose(1, 0, 2))
    if not len(first):
        return books
    for _ in range(rounds):
        shape = (*books.entries.shape[:2], 1 + width)

        def add_up(batches: Iterator[pa.RecordBatch], books: Codebooks = books) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape, np.int64)
            for batch in batches:
                total += books.sums(whole_numbers(batch.column("vector"), parts * width)[1])
            places = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total.ravel()[places])], ["place", "n"])

        sums = complete.select("vector").mapInArrow(add_up, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
        total = np.zeros(shape, np.int64)
        total.ravel()[sums["place"].to_numpy()] = sums["n"].to_numpy()
        books = books.moved(total)
    return books


def encode(vectors: DataFrame, books: Codebooks, id_col: str, vector_col: str, *others: str) -> DataFrame:
    """``id_col``, the ``others``, ``code`` (a byte for each part) and ``error`` of every complete vector.

    Vectors that are null or hold a null or non-finite component have no row.
    Repeated rows and null ids are encoded like any other. Shorter vectors count
    as if they ended in zeros. Components count in whole steps of 1/256, rounded
    down. With an empty table there are no codebooks and no rows.
    """
    names = [f"_{i}" for i in range(1 + len(others))]
    rows = vectors.select(*[F.col(c).alias(n) for c, n in zip((id_col, *others), names, strict=True)], F.col(vector_col).alias("vector"))
    kinds = ", ".join(f"{n} {rows.schema[n].dataType.simpleString()}" for n in names)
    n_parts, n_entries, width = books.entries.shape

    def to_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            complete, whole = whole_numbers(batch.column("vector"), n_parts * width)
            codes, errors = books.encode(whole)
            kept = batch.select(names).filter(pa.array(complete))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors)], [*names, "code", "error"]
            )

    rows = rows if n_entries else rows.limit(0)
    return rows.mapInArrow(to_codes, f"{kinds}, code binary, error long").toDF(id_col, *others, "code", "error")
