"""Hashed word shingles of whole batches of texts."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SPLIT = r"[\x20\x09-\x0D]+"


def scramble(h: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over the whole range, one to one."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes, end to end, and
    the offsets of the texts in them.

    Letters A to Z are lower-cased and words end at ASCII white space.  A text with
    fewer than ``words`` words has one shingle, all of them; without words, none.
    """
    parts = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), _SPLIT)
    text = np.repeat(np.arange(len(texts)), np.diff(parts.offsets.to_numpy()))
    coded = parts.flatten().dictionary_encode()
    names = coded.dictionary.to_numpy(zero_copy_only=False)
    code = coded.indices.to_numpy()
    real = (names != "")[code]
    word = pd.util.hash_array(names, categorize=False)[code][real]
    text = text[real]
    count = np.bincount(text, minlength=len(texts))
    first = np.cumsum(count) - count
    size = np.minimum(count, words)
    place = np.arange(len(word)) - first[text]
    starts = np.flatnonzero(place <= (count - size)[text])
    owner = text[starts]
    h = np.full(len(starts), _MIX, dtype=np.uint64)
    for i in range(words):
        inside = i < size[owner]
        at = np.minimum(starts + i, len(word) - 1)
        h = np.where(inside, scramble(h * _MIX + word[at]), h)
    order = np.lexsort((h, owner))
    h, owner = h[order], owner[order]
    new = np.ones(len(h), dtype=bool)
    new[1:] = (h[1:] != h[:-1]) | (owner[1:] != owner[:-1])
    return h[new], np.concatenate([[0], np.cumsum(np.bincount(owner[new], minlength=len(texts)))])
