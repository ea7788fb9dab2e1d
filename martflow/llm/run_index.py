"""A run-length index of many short texts that tells who held a string first."""

from __future__ import annotations

import numpy as np


def byte_words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place of ``data`` on as one number, with zeros after its end."""
    padded = np.append(data, np.zeros(8, dtype=np.uint8))
    return np.ndarray(len(data), dtype="<u8", buffer=padded, strides=(1,)).copy()


def suffix_order(symbols: np.ndarray, longest: int) -> np.ndarray:
    """The places of all suffixes in order; they must differ within ``longest`` symbols.

    Ranks by one symbol are doubled to ranks by two, four and more.
    """
    n = len(symbols)
    bits = np.int64(max(n, int(symbols.max()) + 1).bit_length())
    rank, length, order = symbols.astype(np.int64), 1, np.argsort(symbols)
    while length < longest:
        key = rank << bits
        key[:-length] |= rank[length:]
        if 3 * bits < 64:
            # Numbers sort faster than places do, so the place goes into the number.
            key = np.sort(key << bits | np.arange(n))
            order = key & ((1 << bits) - 1)
            key >>= bits
        else:
            order = np.argsort(key)
            key = key[order]
        rank[order] = np.append(0, np.cumsum(key[1:] != key[:-1]))
        length *= 2
        if rank[order[-1]] == n - 1:
            break
    return order


class RunIndex:
    """The Burrows-Wheeler transform of ``texts``, kept as its runs.

    ``owners`` says whom each text belongs to.  Where the suffixes that share ``width``
    bytes end in the transform, their smallest owner is sampled.  The texts themselves
    are not kept: ``first_owners`` reads them back from the runs.
    """

    def __init__(self, texts: list[bytes], owners: np.ndarray, width: int):
        self.width = width
        self.size = np.array([len(t) for t in texts])
        last = np.cumsum(self.size + 1) - 1
        data = np.frombuffer(b"\0".join([*texts, b""]), dtype=np.uint8)
        # Every text ends in a symbol of its own, all of them smaller than any byte.
        symbols = data.astype(np.int64) + len(texts)
        symbols[last] = np.arange(len(texts))
        order = suffix_order(symbols, int(self.size.max()) + 1)

        before = symbols[order - 1]
        self.start = np.flatnonzero(np.append(True, before[1:] != before[:-1]))
        length = np.diff(np.append(self.start, len(order)))
        by_symbol = np.argsort(before[self.start], kind="stable")
        self.leads_to = np.empty(len(self.start), dtype=np.int64)
        self.leads_to[by_symbol] = np.cumsum(length[by_symbol]) - length[by_symbol]

        words, same = byte_words(data), np.ones(len(order) - 1, dtype=bool)
        for at in {*range(0, width - 7, 8), width - 8}:
            word = words[np.minimum(order + at, len(data) - 1)]
            same &= word[1:] == word[:-1]
        text = np.searchsorted(last, order)
        owner = np.where(last[text] - order >= width, owners[text], np.iinfo(np.int64).max)
        self.sample = np.flatnonzero(np.append(True, ~same))
        self.owner = np.minimum.reduceat(owner, self.sample)

    def first_owners(self) -> list[np.ndarray]:
        """For each text, the smallest owner of each string of ``width`` bytes in it.

        All texts stream through the index at once, from their ends to their starts.
        """
        begin = np.cumsum(np.maximum(self.size - self.width + 1, 0))
        found = np.empty(begin[-1], dtype=np.int64)
        longest = np.argsort(-self.size, kind="stable")
        left, place = -self.size[longest], longest.copy()
        for step in range(1, int(self.size.max()) + 1):
            active = np.searchsorted(left, -step, side="right")
            place = place[:active]
            run = np.searchsorted(self.start, place, side="right") - 1
            place = self.leads_to[run] + place - self.start[run]
            if step >= self.width:
                sample = np.searchsorted(self.sample, place, side="right") - 1
                found[begin[longest[:active]] - 1 - (step - self.width)] = self.owner[sample]
        return np.split(found, begin[:-1])
