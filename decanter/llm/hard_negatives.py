"""Hard negatives: rows of another label that an anchor scores almost as high as its positives.

The score of a row is its inner product with the anchor. Every positive opens a
window below its own score, in which negatives are looked for. The windows of an
anchor overlap, so they are not searched one by one:

* The upper limits of the windows cut all scores into disjoint slots. Each row
  falls into one slot at most.
* A task keeps the best few rows of each slot, and so does the whole job.
* In descending order, a window is a stretch of the suffix that begins at its
  slot.

Anchors are taken in blocks of fixed size, and each block is compared with all rows
where these lie. The anchors of a block are compared with each other first: what they
find sets a floor, below which no task needs to report anything.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decanter.llm.vectors import longest, whole_numbers
from decanter.session import new_run_dir

#: Anchors compared with all rows at once.
BLOCK = 8_192
#: Scores held at once inside a task.
CELLS = 1 << 22
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
BEST = "anchor int, slot int, id long, score long"
FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


class Rows:
    """Ids, labels and vectors as arrays."""

    def __init__(self, batch: pa.RecordBatch | pa.Table, width: int) -> None:
        complete, self.vectors = whole_numbers(batch.column("vector"), width)
        self.ids = batch.column("id").to_numpy()[complete]
        self.labels = batch.column("label").to_numpy()[complete]

    def length(self) -> float:
        """The length of the longest vector; no sum inside an inner product is larger than two of them multiplied."""
        return float(np.sqrt((self.vectors.astype(np.float64) ** 2).sum(1).max(initial=0)))


def scores(rows: np.ndarray, anchors: np.ndarray, bound: float) -> np.ndarray:
    """All inner products, in the fastest type that holds whole numbers up to ``bound`` exactly."""
    kind = np.float32 if bound < 2**23 else np.float64 if bound < 2**52 else np.int64
    return rows.astype(kind) @ anchors.astype(kind).T


class Best:
    """The best rows of every anchor and slot: higher scores first, then smaller ids."""

    def __init__(self, floors: np.ndarray, size: int) -> None:
        self.floors = floors
        self.scores = np.full((*floors.shape, size), LOWEST)
        self.ids = np.full((*floors.shape, size), HIGHEST)

    def least(self, slot: int) -> np.ndarray:
        """For every anchor, the score from which on a row can still enter the slot."""
        return np.maximum(self.floors[:, slot], self.scores[:, slot, -1])

    def add(self, slot: int, anchors: np.ndarray, found: np.ndarray, ids: np.ndarray) -> None:
        last_score, last_id = self.scores[anchors, slot, -1], self.ids[anchors, slot, -1]
        better = (found > last_score) | ((found == last_score) & (ids < last_id))
        if not better.any():
            return
        touched, size = np.unique(anchors[better]), self.scores.shape[2]
        owners = np.concatenate([anchors[better], np.repeat(touched, size)])
        found = np.concatenate([found[better], self.scores[touched, slot].ravel()])
        ids = np.concatenate([ids[better], self.ids[touched, slot].ravel()])
        order = np.lexsort((ids, ~found, owners))
        first = np.searchsorted(owners[order], touched)
        kept = order[first[:, None] + np.arange(size)]
        self.scores[touched, slot], self.ids[touched, slot] = found[kept], ids[kept]

    def rows(self) -> pa.RecordBatch:
        anchors, slots, places = np.nonzero(self.ids < HIGHEST)
        values = [anchors.astype(np.int32), slots.astype(np.int32), self.ids[anchors, slots, places], self.scores[anchors, slots, places]]
        return pa.RecordBatch.from_arrays([pa.array(v) for v in values], ["anchor", "slot", "id", "score"])


def add_same_label(best: Best, rows: Rows, anchors: Rows) -> None:
    """Enters rows of an anchor's own label, other than itself, into slot 0."""
    bound = rows.length() * anchors.length()
    for label in np.intersect1d(rows.labels, anchors.labels):
        ours, theirs = np.flatnonzero(anchors.labels == label), np.flatnonzero(rows.labels == label)
        step = max(1, CELLS // len(ours))
        for start in range(0, len(theirs), step):
            part = theirs[start : start + step]
            found = scores(rows.vectors[part], anchors.vectors[ours], bound)
            row, anchor = np.nonzero(found >= best.least(0)[ours].astype(found.dtype))
            other = rows.ids[part[row]] != anchors.ids[ours[anchor]]
            row, anchor = row[other], anchor[other]
            best.add(0, ours[anchor], found[row, anchor].astype(np.int64), rows.ids[part[row]])


def add_other_labels(best: Best, rows: Rows, anchors: Rows, upper: np.ndarray, lower: np.ndarray) -> None:
    """Enters rows of other labels into the slots that the ``upper`` limits of each anchor's windows bound."""
    bound = rows.length() * anchors.length()
    step = max(1, CELLS // max(1, len(anchors.ids)))
    below = np.append(upper[:, 1:], np.full((len(upper), 1), LOWEST), axis=1)
    for start in range(0, len(rows.ids), step):
        part = slice(start, start + step)
        found = scores(rows.vectors[part], anchors.vectors, bound)
        for slot in range(upper.shape[1]):
            # Without a positive the upper limit is LOWEST, and no score is that low.
            least = np.maximum(np.maximum(below[:, slot] + 1, lower[:, slot]), best.least(slot)).astype(found.dtype)
            row, anchor = np.nonzero((found <= upper[:, slot].astype(found.dtype)) & (found >= least))
            other = (rows.labels[part][row] != anchors.labels[anchor]) & (rows.ids[part][row] != anchors.ids[anchor])
            row, anchor = row[other], anchor[other]
            best.add(slot, anchor, found[row, anchor].astype(np.int64), rows.ids[part][row])


def _best(rows: DataFrame, anchors: Rows, slots: int, size: int, width: int, add: Callable[[Best, Rows], None]) -> DataFrame:
    """The best ``size`` rows of every anchor and slot over the whole table."""
    among_anchors = Best(np.full((len(anchors.ids), slots), LOWEST), size)
    add(among_anchors, anchors)
    floors = among_anchors.scores[:, :, -1]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(floors, size)
        for batch in batches:
            add(best, Rows(batch, width))
        yield best.rows()

    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return rows.mapInArrow(search, BEST).withColumn("place", F.row_number().over(order)).filter(F.col("place") <= size)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95,
) -> DataFrame:
    """For every anchor and each of its best ``positives``, the best ``negatives`` within the window.

    A negative's score is at least ``least_percent`` and at most ``most_percent``
    of the positive's. Components count in whole steps of 1/256, rounded down, so
    scores are exact as long as they fit into 64 bits. Labels are whole numbers.

    Rows without an id, a label or a complete vector take no part. Rows that share an
    anchor's id are never its positives or negatives; repeated anchors are each
    answered. Anchors that find nothing have no row, and an empty table gives none.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).alias("vector"), is_anchor.alias("chosen"),
    ).dropna(subset=["id", "label", "vector"])
    folder, width = new_run_dir(spark, "negatives"), longest(rows, "vector")
    chosen = rows.filter("chosen").drop("chosen")
    blocks = -(-chosen.count() // BLOCK)
    if not blocks:
        return spark.createDataFrame([], FOUND)
    number = F.pmod(F.monotonically_increasing_id(), F.lit(blocks))
    chosen.withColumn("block", number).write.parquet(f"{folder}/anchors")
    rows = rows.drop("chosen")

    for block in range(blocks):
        table = spark.read.parquet(f"{folder}/anchors").filter(F.col("block") == block).toArrow()
        anchors = Rows(table.combine_chunks(), width)
        nearest = _best(rows, anchors, 1, positives, width, lambda best, part: add_same_label(best, part, anchors))
        upper = np.full((len(anchors.ids), positives), LOWEST)
        lower = upper.copy()
        found = nearest.toArrow()
        at = found["anchor"].to_numpy(), found["place"].to_numpy() - 1
        upper[at], lower[at] = found["score"].to_numpy() * most_percent // 100, -(-found["score"].to_numpy() * least_percent // 100)

        below = _best(
            rows, anchors, positives, negatives, width,
            lambda best, part: add_other_labels(best, part, anchors, upper, lower),
        )
        # At most ``positives`` times ``negatives`` rows for each anchor.
        descending = below.groupBy("anchor").agg(
            F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "id", "slot"))).alias("suffix")
        )
        windows = spark.createDataFrame(pa.table({
            "anchor": found["anchor"], "anchor_id": anchors.ids[at[0]], "positive_id": found["id"],
            "positive_score": found["score"], "first_slot": at[1], "least": lower[at],
        }))
        inside = F.filter("suffix", lambda row: (row["slot"] >= F.col("first_slot")) & (-row["minus"] >= F.col("least")))
        (
            windows.join(descending, "anchor")
            .select("*", F.posexplode(F.slice(inside, 1, negatives)).alias("place", "negative"))
            .select(
                "anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("negative.id").alias("negative_id"),
                "positive_score", (-F.col("negative.minus")).alias("negative_score"),
            )
            .write.parquet(f"{folder}/found/block={block}")
        )
    return spark.read.schema(FOUND).parquet(f"{folder}/found").drop("block")
