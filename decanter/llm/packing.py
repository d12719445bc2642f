"""Packing documents into training sequences with little padding.

Each document is tokenized, ended with a separator id, and cut into full
sequences as far as it reaches. The rests are packed by best fit in decreasing
order of length: a segment tree over the remaining capacities finds the open
sequence that a rest fills best. Last, the emptiest sequences are dissolved
into the gaps that are left in the others, which may cut a piece once more.

A task packs the documents that it reads, some millions of ids at a time, so
nothing is shuffled and memory is bounded. At most one sequence per block of
ids is left partly empty.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from decanter.llm.text import slices
from decanter.llm.token_counts import byte_characters, special_ids

CAPACITY = 2048
SEPARATOR = 1
BLOCK_IDS = 8 << 20
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: (document, start in it, length, sequence, offset in it)
Piece = tuple[int, int, int, int, int]


class OpenSequences:
    """Open sequences by remaining capacity; finds the tightest one that a piece fits into."""

    def __init__(self, capacity: int) -> None:
        self.width = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.width)
        self.members: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.width
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, sequence: int, room: int) -> None:
        self.members[room].append(sequence)
        self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """A sequence with the least room of at least ``need``, and its room; it is no longer open."""
        node, counts = need + self.width, self.counts
        while not counts[node]:
            # Up while on a right branch, then over to the right neighbour.
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.width:
            node = 2 * node if counts[2 * node] else 2 * node + 1
        room = node - self.width
        self._add(room, -1)
        return self.members[room].pop(), room


def pack(lengths: list[int], capacity: int = CAPACITY) -> list[Piece]:
    """Pieces that hold every id of documents of the given lengths exactly once, in sequences numbered from 0."""
    contents: list[list[tuple[int, int, int]]] = []
    rests: list[tuple[int, int, int]] = []
    for document, length in enumerate(lengths):
        full = length - length % capacity
        contents += [[(document, start, capacity)] for start in range(0, full, capacity)]
        if length > full:
            rests.append((document, full, length - full))
    n_full = len(contents)

    rests.sort(key=lambda piece: -piece[2])
    open_ones = OpenSequences(capacity)
    for piece in rests:
        found = open_ones.take(piece[2])
        if found is None:
            contents.append([])
            found = len(contents) - 1, capacity
        sequence, room = found
        contents[sequence].append(piece)
        if room > piece[2]:
            open_ones.put(sequence, room - piece[2])

    contents = contents[:n_full] + _fill_gaps(contents[n_full:], capacity)
    pieces: list[Piece] = []
    for sequence, own in enumerate(contents):
        offset = 0
        for document, start, length in own:
            pieces.append((document, start, length, sequence, offset))
            offset += length
    return pieces


def _fill_gaps(contents: list[list[tuple[int, int, int]]], capacity: int) -> list[list[tuple[int, int, int]]]:
    """The same pieces, with the emptiest sequences moved into the gaps of the fullest."""
    used = lambda own: sum(piece[2] for piece in own)
    contents = sorted(contents, key=used)
    rooms = [capacity - used(own) for own in contents]
    emptiest, fullest = 0, len(contents) - 1
    while emptiest < fullest:
        if not rooms[fullest]:
            fullest -= 1
            continue
        document, start, length = contents[emptiest].pop()
        moved = min(length, rooms[fullest])
        contents[fullest].append((document, start, moved))
        rooms[fullest] -= moved
        if moved < length:
            contents[emptiest].append((document, start + moved, length - moved))
        if not contents[emptiest]:
            emptiest += 1
    return contents[emptiest:]


@lru_cache(maxsize=1)
def byte_level_encoding(vocabulary: str) -> tiktoken.Encoding:
    """The vocabulary of a byte-level tokenizer file, given as its JSON text, in a faster engine with equal ids."""
    parsed = json.loads(vocabulary)
    byte_of = {character: byte for byte, character in enumerate(byte_characters())}
    return tiktoken.Encoding(
        "byte_level",
        pat_str=PRE_TOKEN,
        mergeable_ranks={bytes(byte_of[c] for c in token): i for token, i in parsed["model"]["vocab"].items()},
        special_tokens=special_ids(parsed),
    )


def token_ids(text: str, encoding: tiktoken.Encoding, vocabulary: str) -> np.ndarray:
    """The ids of ``text`` in ``encoding``, made from ``vocabulary``. The fast engine gives up on about a million white-space characters in a row; the slower library does not."""
    try:
        return encoding.encode_to_numpy(text, allowed_special="all")
    except ValueError:
        tokenizer = Tokenizer.from_str(vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


SCHEMA = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def packed_sequences(
    documents: DataFrame,
    vocabulary: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = CAPACITY,
    with_ids: bool = False,
) -> DataFrame:
    """One row per piece of a document: where it starts, how long it is, and its place in a sequence.

    ``vocabulary`` is the JSON text of a byte-level tokenizer. ``ids_crc32`` is
    the checksum of the piece's ids as little-endian 32-bit numbers;
    ``with_ids`` adds the ids themselves as ``ids``. Every row is packed:
    a null or empty text is its separator alone, repeated rows are packed
    again, and null ids stay null. An empty table gives no sequences.
    """
    fields = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = fields.schema["id"].dataType.simpleString()

    def pack_block(documents: list, ids: list[np.ndarray], first: int, id_type: pa.DataType) -> tuple[pa.RecordBatch, int]:
        pieces = pack([len(i) for i in ids], capacity)
        own = [ids[d][start : start + length] for d, start, length, *_ in pieces]
        columns = {
            "id": pa.array([documents[p[0]] for p in pieces], id_type),
            "start": [p[1] for p in pieces],
            "length": [p[2] for p in pieces],
            "ids_crc32": [zlib.crc32(i.astype("<u4").tobytes()) for i in own],
            "doc_tokens": [len(ids[p[0]]) for p in pieces],
            "sequence_id": [first + p[3] for p in pieces],
            "offset": [p[4] for p in pieces],
        }
        arrays = {k: v if k == "id" else pa.array(v, pa.int64()) for k, v in columns.items()}
        if with_ids:
            arrays["ids"] = pa.array([i.astype(np.int32) for i in own], pa.list_(pa.int32()))
        return pa.RecordBatch.from_pydict(arrays), first + 1 + max((p[3] for p in pieces), default=-1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(vocabulary)
        next_sequence = TaskContext.get().partitionId() << 40
        documents, ids, total = [], [], 0
        id_type = pa.int64()
        for batch in slices(batches, "text"):
            id_type = batch.column("id").type
            documents += batch.column("id").to_pylist()
            texts = batch.column("text").to_pylist()
            encoded = [np.append(token_ids(t or "", encoding, vocabulary), np.uint32(SEPARATOR)) for t in texts]
            ids += encoded
            total += sum(map(len, encoded))
            if total >= BLOCK_IDS:
                packed, next_sequence = pack_block(documents, ids, next_sequence, id_type)
                yield packed
                documents, ids, total = [], [], 0
        if documents:
            yield pack_block(documents, ids, next_sequence, id_type)[0]

    schema = f"id {kind}, {SCHEMA}" + ", ids array<int>" * with_ids
    return fields.mapInArrow(run, schema).withColumnRenamed("id", id_col)
