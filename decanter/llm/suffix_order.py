"""Sorting all suffixes of some pieces of text by induction, with the lengths of common prefixes.

A suffix that is greater than the next one is *falling*, any other is *rising*. The order
of the rising suffixes that follow a falling one (the *turns*) induces the order of all:

1. A sweep over the sorted turns, from small to great, puts each falling suffix into the
   queue of its first symbol as soon as the suffix behind it comes up.
2. A second sweep, from great to small, does the same for the rising suffixes.
3. Queues carry places together with the number of symbols shared with the entry before.
   An entry shares one symbol more than the suffixes behind it do.

The turns themselves are sorted by the same two sweeps, which order the stretches from
turn to turn; the stretches then get numbers, and runs of numbers are ranked by doubling.
Entries leave a queue in blocks, so that numpy handles all of them at once.
"""

from __future__ import annotations

import numpy as np

from decanter.llm.text import mix, run_hashes

#: The end of everything, the end of a piece, and 256 byte values.
SYMBOLS = 258


def _least(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The smallest of ``values[first]`` to ``values[last]``, for many ranges."""
    longest = int((last - first).max(initial=0)) + 1
    levels = [values]
    while 2 << (len(levels) - 1) <= longest:
        half = 1 << (len(levels) - 1)
        level = levels[-1].copy()
        np.minimum(level[:-half], levels[-1][half:], out=level[:-half])
        levels.append(level)
    level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
    table = np.stack(levels)
    return np.minimum(table[level, first], table[level, last - (1 << level) + 1])


class _Queues:
    """One queue of suffixes for each first symbol; entries come in the order in which they will leave.

    Common prefixes count up to ``limit``; with a limit of 0 they are not worked out.
    """

    def __init__(self, limit: int) -> None:
        self.limit = limit
        self.waiting: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in range(SYMBOLS)]
        #: The least common prefix seen since a queue got its last entry; -1 where it got none.
        self.since = np.full(SYMBOLS, -1, np.int32)

    def take(self, symbol: int) -> tuple[np.ndarray, np.ndarray] | None:
        """All entries that wait in a queue now."""
        blocks, self.waiting[symbol] = self.waiting[symbol], []
        return tuple(np.concatenate(part) for part in zip(*blocks, strict=True)) if blocks else None

    def put(self, places: np.ndarray, symbols: np.ndarray, sources: np.ndarray, common: np.ndarray) -> None:
        """Adds ``places``; ``common`` belongs to the block just swept, of which ``sources`` are the positions that lead to them."""
        lowest = np.minimum.accumulate(common)
        if not len(places):
            np.minimum(self.since, lowest[-1], out=self.since)
            return
        order = np.argsort(symbols, kind="stable")
        places, symbols, sources = places[order], symbols[order], sources[order]
        starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        ends = np.append(starts[1:], len(symbols))
        shared = np.zeros(len(places), np.int32)
        if self.limit:
            inner = np.ones(len(places), bool)
            inner[starts] = False
            inner = np.flatnonzero(inner)
            shared[inner] = _least(common, sources[inner - 1] + 1, sources[inner])
        present = symbols[starts]
        shared[starts] = np.minimum(self.since[present], lowest[sources[starts]])
        np.minimum(shared + 1, self.limit, out=shared)
        np.minimum(self.since, lowest[-1], out=self.since)
        behind = np.append(np.minimum.accumulate(common[::-1])[::-1], self.limit)
        self.since[present] = behind[sources[ends - 1] + 1]
        for symbol, a, b in zip(present.tolist(), starts.tolist(), ends.tolist(), strict=True):
            self.waiting[symbol].append((places[a:b], shared[a:b]))


def _sweep(
    text: np.ndarray, wanted: np.ndarray, runs: np.ndarray, seeds: np.ndarray, shared: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """``seeds`` and all ``wanted`` suffixes that they induce, in order, each with the prefix it shares with the one before."""
    queues = _Queues(limit)
    bounds = np.searchsorted(text[seeds], np.arange(SYMBOLS + 1))
    swept: list[tuple[np.ndarray, np.ndarray]] = []

    def pass_on(places: np.ndarray, common: np.ndarray) -> None:
        swept.append((places, common))
        sources = np.flatnonzero((places > 0) & wanted[places - 1])
        before = places[sources] - 1
        queues.put(before, text[before], sources, common)

    for symbol in range(SYMBOLS):
        last = None
        while (block := queues.take(symbol)) is not None:
            pass_on(*block)
            last = block[0][-1]
        a, b = bounds[symbol : symbol + 2]
        if a < b:
            common = shared[a:b].copy()
            common[0] = 0 if last is None else min(runs[last], runs[seeds[a]])
            pass_on(seeds[a:b], common)
    return tuple(np.concatenate(part) for part in zip(*swept, strict=True))


def _induce(
    text: np.ndarray, rising: np.ndarray, runs: np.ndarray, turns: np.ndarray, shared: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes from great to small, induced from the sorted turns."""
    places, common = _sweep(text, ~rising, runs, turns, shared, limit)
    falling = np.flatnonzero(~rising[places])
    if not len(falling):
        return turns[:0], shared[:0]
    common = np.minimum.reduceat(common[: falling[-1] + 1], np.append(0, falling[:-1] + 1))
    downwards = np.append(common[1:], np.int32(0))[::-1]
    return _sweep(SYMBOLS - 1 - text, rising, runs, places[falling][::-1], downwards, limit)


def _values(text: np.ndarray) -> np.ndarray:
    return mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64))[text]


def _common(text: np.ndarray, first: np.ndarray, second: np.ndarray, limit: int) -> np.ndarray:
    """How many symbols two suffixes share, up to ``limit``."""
    padded = np.append(text, np.zeros(limit + 4, np.int16))
    in_fours = np.ndarray(len(padded) - 3, np.uint64, padded, strides=(2,))
    values = _values(padded)
    equal = run_hashes(values, first, first + limit) == run_hashes(values, second, second + limit)
    shared = np.where(equal, np.int32(limit), np.int32(0))
    for symbols, step in ((in_fours, 4), (padded, 1)):
        going = np.flatnonzero(~equal)
        while len(going):
            at = shared[going]
            going = going[(symbols[first[going] + at] == symbols[second[going] + at]) & (at < limit)]
            shared[going] += step
    return np.minimum(shared, limit)


def _sorted_turns(text: np.ndarray, rising: np.ndarray, runs: np.ndarray, turns: np.ndarray, limit: int) -> np.ndarray:
    """The turns in the order of their suffixes; those that share ``limit`` symbols may come in any order."""
    by_symbol = turns[np.argsort(text[turns], kind="stable")]
    places, _ = _induce(text, rising, runs, by_symbol, np.zeros(len(turns), np.int32), 0)
    number = np.full(len(text), -1, np.int64)
    number[turns] = np.arange(len(turns))
    order = np.append(len(turns) - 1, number[places[::-1]])
    order = order[order >= 0]
    stretches = run_hashes(_values(text), turns, np.append(turns[1:] + 1, len(text)))
    rank = np.empty(len(turns), np.int64)
    changes = np.diff(stretches[order], prepend=~stretches[order[:1]]) != 0
    rank[order] = np.maximum.accumulate(np.where(changes, np.arange(len(order)), 0))
    step = 1
    while step < limit:
        # A rank is the first place of a group of equals; only those are sorted further.
        same = np.diff(rank[order]) == 0
        tied = np.flatnonzero(np.append(same, False) | np.append(False, same))
        if not len(tied):
            break
        ahead = order[tied] + step
        keys = rank[order[tied]] * (len(turns) + 1) + np.where(ahead < len(turns), rank[np.minimum(ahead, len(turns) - 1)] + 1, 0)
        by_key = np.argsort(keys)
        keys, order[tied] = keys[by_key], order[tied][by_key]
        changes = np.diff(keys, prepend=-1) != 0
        rank[order[tied]] = tied[np.maximum.accumulate(np.where(changes, np.arange(len(tied)), 0))]
        step *= 2
    return turns[order]


def sorted_suffixes(pieces: list[bytes], limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in the joined pieces, each followed by one end mark, from the greatest suffix to the smallest, and common prefixes.

    The second array holds how many symbols a suffix shares with the one before it, up
    to ``limit``. Suffixes that share as many may come in any order.
    """
    ends = np.cumsum([len(p) + 1 for p in pieces]) - 1
    text = np.frombuffer(b"\0".join([*pieces, b""]), np.uint8).astype(np.int16) + np.int16(2)
    text[ends] = 1
    text = np.append(text, np.int16(0))
    last = np.append(np.flatnonzero(np.diff(text)), len(text) - 1)
    lengths = np.diff(last, prepend=-1)
    runs = np.minimum(np.repeat(last, lengths) - np.arange(len(text)) + 1, limit).astype(np.int32)
    rising = np.repeat(np.append(text[last[:-1] + 1] > text[last[:-1]], True), lengths)
    turns = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    turns = _sorted_turns(text, rising, runs, turns, limit)
    shared = np.append(np.int32(0), _common(text, turns[:-1], turns[1:], limit))
    return _induce(text, rising, runs, turns, shared, limit)


def repeated_starts(pieces: list[bytes], length: int) -> np.ndarray:
    """Where, in the joined pieces with their end marks, strings of ``length`` bytes start that start elsewhere too."""
    places, common = sorted_suffixes(pieces, length)
    same = common >= length
    found = np.sort(places[same | np.append(same[1:], False)])
    ends = np.cumsum([len(p) + 1 for p in pieces]) - 1
    return found[found + length <= ends[np.searchsorted(ends, found)]]
