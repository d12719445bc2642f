"""Token counts of a byte-level BPE vocabulary, without producing tokens.

A pre-token starts as one symbol a byte, in a linked list. A heap holds the
adjacent pairs that the vocabulary can merge; the pair of lowest rank is popped
and merged until none is left. The count is the number of bytes less the number
of merges.

Natural text repeats its words, so a task remembers the counts of words seen
lately. The memory is bounded and only saves time.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.llm.text import slices

#: Contractions, letters, digits and other characters, each with a space before; white space by itself.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
SPACE = regex.compile(r"\p{White_Space}")
REMEMBERED = 900_000
LONGEST_REMEMBERED = 48


def byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def special_ids(vocabulary: dict) -> dict[str, int]:
    """Strings that stand for one token wherever they occur in a text, and their ids."""
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in vocabulary["added_tokens"]):
        raise ValueError("special tokens that depend on their surroundings are not supported")
    return {t["content"]: t["id"] for t in vocabulary["added_tokens"]}


class _ByToken(dict):
    """Counts of pre-tokens, filled when asked."""

    def __init__(self, count: Callable[[bytes], int]) -> None:
        super().__init__()
        self.count = count

    def __missing__(self, token: str) -> int:
        n = self.count(token.encode())
        if len(token) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[token] = n
        return n


class _ByPart(dict):
    """Counts of the parts between single spaces, each with its space; filled when asked."""

    def __init__(self, counter: TokenCounter) -> None:
        super().__init__()
        self.counter = counter

    def __missing__(self, part: str) -> int:
        if not part or SPACE.match(part):
            raise ValueError("white space beside the space")
        n = self.counter.count_plain(" " + part)
        if len(part) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[part] = n
        return n


class TokenCounter:
    """Counts the tokens of texts under one vocabulary, given as the JSON text of its file."""

    def __init__(self, vocabulary: str) -> None:
        parsed = json.loads(vocabulary)
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in parsed["model"]["merges"]]
        symbols = {c: b for b, c in enumerate(byte_characters())}
        for left, right in pairs:
            symbols.setdefault(left + right, len(symbols))
        # A pair of symbols is one number, and so is a heap entry: the rank, then the place in the word.
        self.ranks = {symbols[a] << 20 | symbols[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [symbols[a + b] for a, b in pairs]
        self.specials = list(special_ids(parsed))
        self.split_special = regex.compile("|".join(map(regex.escape, self.specials)) or r"(?!)").split
        self.by_token = _ByToken(self.count_merged)
        self.by_part = _ByPart(self)

    def count_merged(self, data: bytes) -> int:
        """Tokens of one pre-token."""
        rank_of, n = self.ranks.get, len(data)
        heap = [
            rank << 32 | i
            for i, (a, b) in enumerate(zip(data, data[1:], strict=False))
            if (rank := rank_of(a << 20 | b)) is not None
        ]
        heapq.heapify(heap)
        symbols, left = [*data, -1], n
        before, after = [*range(-1, n)], [*range(1, n + 1), n]
        while heap:
            entry = heapq.heappop(heap)
            rank, i = entry >> 32, entry & 0xFFFFFFFF
            j = after[i]
            if symbols[i] < 0 or symbols[j] < 0 or rank_of(symbols[i] << 20 | symbols[j]) != rank:
                continue
            symbol = symbols[i] = self.merged[rank]
            symbols[j] = -1
            k = after[i] = after[j]
            before[k] = i
            left -= 1
            if k < n and (rank := rank_of(symbol << 20 | symbols[k])) is not None:
                heapq.heappush(heap, rank << 32 | i)
            h = before[i]
            if h >= 0 and (rank := rank_of(symbols[h] << 20 | symbol)) is not None:
                heapq.heappush(heap, rank << 32 | h)
        return left

    def count_plain(self, text: str) -> int:
        return sum(map(self.by_token.__getitem__, PRE_TOKEN.findall(text)))

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if any(s in text for s in self.specials):
            pieces = self.split_special(text)
            return len(pieces) - 1 + sum(self.count_piece(p) for p in pieces)
        return self.count_piece(text)

    def count_piece(self, text: str) -> int:
        """A space before another character always begins a pre-token, so the parts between spaces count alone."""
        first, *parts = text.split(" ")
        try:
            return self.count_plain(first) + sum(map(self.by_part.__getitem__, parts))
        except ValueError:
            return self.count_plain(text)


@lru_cache(maxsize=1)
def _counter(vocabulary: str) -> TokenCounter:
    return TokenCounter(vocabulary)


def token_counts(documents: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes`` and ``n_tokens`` of every row; ``vocabulary`` is the JSON text of a byte-level BPE file.

    Special strings inside a text count as one token each. A null or empty text
    has no tokens. Rows are counted one by one, so repeated rows and null ids
    come back as they are.
    """
    fields = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary)
        for batch in slices(batches, "text"):
            counts = [counter.count(text) for text in batch.column("text").to_pylist()]
            sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column("text")), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), sizes, pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"])

    kind = fields.schema["id"].dataType.simpleString()
    return fields.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)
