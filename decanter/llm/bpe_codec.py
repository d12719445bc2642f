"""BPE encoding and decoding with segment trees over the ranks of adjacent pairs.

A word is a row of symbols. The leaves of its tree hold the rank of the pair
that begins at each place, the root holds the lowest rank and its leftmost
place. A merge changes three leaves and the nodes above them. All words of a
batch that have about the same length are merged together, one step each at a
time, with numpy.

The vocabulary writes a mark at the end of each word, lower-cases and composes
characters first, and drops white space; decoding gives back the tokens with
single spaces between them.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.llm.text import slices
from decanter.llm.token_counts import byte_characters, special_ids

WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
REMEMBERED = 700_000
NO_PAIR = np.int64(1) << 62


class BpeCodec:
    """Encodes and decodes under one vocabulary, given as the JSON text of its file."""

    def __init__(self, vocabulary: str) -> None:
        parsed = json.loads(vocabulary)
        model = parsed["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.names = {i: t for t, i in [*self.ids.items(), *special_ids(parsed).items()]}
        self.mark: str = model["end_of_word_suffix"] or ""
        self.special_ids = special_ids(parsed)
        self.split_special = regex.compile(f"({'|'.join(map(regex.escape, self.special_ids)) or '(?!)'})").split
        characters = byte_characters()
        self.inner = np.array([self.ids[c] for c in characters], np.int64)
        self.last = np.array([self.ids[c + self.mark] for c in characters], np.int64)
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        keys = np.array([(self.ids[a] << 32) | self.ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([self.ids[a + b] for a, b in pairs], np.int64)
        self.numbers = {i: str(i) for i in self.names}
        self.known_ids: dict[str, str] = {}
        self.known_tokens: dict[str, str] = {}

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; ``NO_PAIR`` if it cannot merge or an end of the word is in it."""
        keys = (left << 32) | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((left >= 0) & (right >= 0) & (self.keys[at] == keys), self.ranks[at], NO_PAIR)

    def _merge_all(self, symbols: np.ndarray) -> np.ndarray:
        """Merges the rows of ``symbols`` (-1 after each word's end) to their ends; merged-away places become -1."""
        n, width = symbols.shape
        places = np.arange(width)
        after = np.broadcast_to(places + 1, (n, width)).copy()
        before = np.broadcast_to(places - 1, (n, width)).copy()
        # Node 1 is the root; leaf p is node width + p. Values are rank * width + place, so ties go left.
        tree = np.full((n, 2 * width), NO_PAIR)
        ranks = self._pair_ranks(symbols[:, :-1], symbols[:, 1:])
        tree[:, width:-1] = np.where(ranks < NO_PAIR, ranks * width + places[:-1], NO_PAIR)
        for node in range(width - 1, 0, -1):
            np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1], out=tree[:, node])

        def put(rows: np.ndarray, place: np.ndarray, ranks: np.ndarray) -> None:
            node = place + width
            tree[rows, node] = np.where(ranks < NO_PAIR, ranks * width + place, NO_PAIR)
            for _ in range(width.bit_length() - 1):
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        rows = np.flatnonzero(tree[:, 1] < NO_PAIR)
        while len(rows):
            rank, i = np.divmod(tree[rows, 1], width)
            j = after[rows, i]
            k = after[rows, j]
            symbols[rows, i] = self.merged[rank]
            symbols[rows, j] = -1
            after[rows, i] = k
            put(rows, j, np.full(len(rows), NO_PAIR))
            inside = k < width
            before[rows[inside], k[inside]] = i[inside]
            following = np.where(inside, symbols[rows, np.minimum(k, width - 1)], -1)
            put(rows, i, self._pair_ranks(symbols[rows, i], following))
            h = before[rows, i]
            some = h >= 0
            put(rows[some], h[some], self._pair_ranks(symbols[rows[some], h[some]], symbols[rows[some], i[some]]))
            rows = rows[tree[rows, 1] < NO_PAIR]
        return symbols

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each non-empty word."""
        data = [w.encode() for w in words]
        found: list[list[int]] = [[] for _ in words]
        sizes = np.array([len(d) for d in data], np.int64)
        widths = 1 << np.ceil(np.log2(np.maximum(sizes, 2))).astype(np.int64)
        for width in map(int, np.unique(widths)):
            same = np.flatnonzero(widths == width)
            for some in np.array_split(same, max(1, len(same) * width >> 20)):
                lengths = sizes[some]
                filled = np.arange(width) < lengths[:, None]
                symbols = np.full((len(some), width), -1, np.int64)
                symbols[filled] = self.inner[np.frombuffer(b"".join(data[i] for i in some), np.uint8)]
                ends = np.array([data[i][-1] for i in some], np.int64)
                symbols[np.arange(len(some)), lengths - 1] = self.last[ends]
                merged = self._merge_all(symbols)
                kept = merged >= 0
                flat, stops = merged[kept].tolist(), np.cumsum(kept.sum(1)).tolist()
                for i, start, stop in zip(some.tolist(), [0, *stops], stops, strict=False):
                    found[i] = flat[start:stop]
        return found

    @staticmethod
    def normalized(text: str) -> str:
        """Composed and lower-cased character by character, so a final sigma is like any other."""
        if text.isascii():
            return text.lower()
        text = unicodedata.normalize("NFC", text)
        return "".join(map(str.lower, text)) if "Σ" in text else text.lower()

    def learn(self, parts: set[str]) -> None:
        """Remembers the ids and tokens, as text, of the given parts of texts, which hold no space."""
        if len(self.known_ids) + len(parts) > REMEMBERED:
            self.known_ids, self.known_tokens = {}, {}
        find = WORD.findall
        words = {p: find(self.normalized(p)) for p in parts}
        distinct = list({w for ws in words.values() for w in ws})
        encoded = self.encode_words(distinct)
        numbers, names = self.numbers.__getitem__, self.names.__getitem__
        ids = dict(zip(distinct, [" ".join(map(numbers, e)) for e in encoded], strict=True))
        tokens = dict(zip(distinct, [" ".join(map(names, e)) for e in encoded], strict=True))
        for part, ws in words.items():
            self.known_ids[part] = ids[ws[0]] if len(ws) == 1 else " ".join([ids[w] for w in ws])
            self.known_tokens[part] = tokens[ws[0]] if len(ws) == 1 else " ".join([tokens[w] for w in ws])

    def decode(self, ids: list[int]) -> str:
        return " ".join(map(self.names.__getitem__, ids))

    def encode_texts(self, texts: list[str | None]) -> Iterator[tuple[str, str, int]]:
        """For each text: its ids as decimal numbers with spaces between, the decoded text, the number of ids."""
        split = [self._parts(t or "") for t in texts]
        every = set().union(*split)
        unknown = every - self.known_ids.keys()
        if len(self.known_ids) + len(unknown) > REMEMBERED:
            unknown = every
        self.learn(unknown - self.special_ids.keys())
        for special, i in self.special_ids.items():
            self.known_ids[special], self.known_tokens[special] = str(i), special
        for parts in split:
            ids = " ".join(filter(None, map(self.known_ids.__getitem__, parts)))
            tokens = " ".join(filter(None, map(self.known_tokens.__getitem__, parts)))
            yield ids, tokens, ids.count(" ") + 1 if ids else 0

    def _parts(self, text: str) -> list[str]:
        """The text cut at spaces and around special strings."""
        if not any(s in text for s in self.special_ids):
            return text.split(" ")
        return [p for piece in self.split_special(text) for p in ([piece] if piece in self.special_ids else piece.split(" "))]


@lru_cache(maxsize=1)
def _codec(vocabulary: str) -> BpeCodec:
    return BpeCodec(vocabulary)


def encode_decode(
    documents: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", digests: bool = False
) -> DataFrame:
    """``id_col``, ``n_tokens``, ``ids`` (decimal, with spaces between) and ``decoded`` of every row.

    With ``digests``, the last two are replaced by their SHA-256 in the task, as
    ``ids_sha256`` and ``decoded_sha256``, so that long results need not travel.
    A null or empty text has no ids and decodes to an empty text. Rows are
    handled one by one, so repeated rows and null ids come back as they are.
    """
    fields = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    names = ["ids_sha256", "decoded_sha256"] if digests else ["ids", "decoded"]
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary)
        for batch in slices(batches, "text"):
            rows = list(codec.encode_texts(batch.column("text").to_pylist()))
            texts = [[sha(r[k]) if digests else r[k] for r in rows] for k in (0, 1)]
            columns = [batch.column("id"), pa.array([r[2] for r in rows], pa.int64()), *(pa.array(t, pa.string()) for t in texts)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", *names])

    kind = fields.schema["id"].dataType.simpleString()
    return fields.mapInArrow(encode, f"id {kind}, n_tokens long, {names[0]} string, {names[1]} string").withColumnRenamed("id", id_col)
