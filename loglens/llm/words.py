"""Words of whole Arrow text columns as 64-bit hashes, without a Python loop per word.

A word is a maximal run of word bytes; ASCII capitals count as their small
letters and no other letter is folded. Equal words get equal hashes in every
process. Texts are read in blocks of about a megabyte, cut between words, so the
working memory does not follow the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, dtype=np.uint64)[_FOLD]


def _powers(base: int, n: int) -> np.ndarray:
    p = np.full(n, base, np.uint64)
    p[0] = 1
    return np.cumprod(p, dtype=np.uint64)


class _Powers:
    """Powers of the hash base and of its inverse modulo 2^64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up = _powers(_BASE, n)
            self.down = _powers(pow(_BASE, -1, 2**64), n)
        return self.up, self.down


_POWERS = _Powers()

#: Everything but the six ASCII white-space characters.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
#: ASCII letters and digits, and every character beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and each text's offsets in them; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8), at


def slices(batch: pa.RecordBatch, column: str = "text",
           max_bytes: int = 4 * BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows that hold about ``max_bytes`` of text, or one row."""
    if batch.num_rows == 0:
        return
    _, at = text_bytes(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(at, at[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def word_hashes(texts: pa.Array, is_word: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the index of its first word
    (one entry more than there are texts)."""
    data, at = text_bytes(texts)
    found, counts = [], np.zeros(len(at), np.int64)
    lo, end = int(at[0]), int(at[-1])
    while lo < end:
        hi = min(lo + BLOCK_BYTES, end)
        while hi < end and is_word[data[hi - 1]]:
            gaps = np.flatnonzero(~is_word[data[hi:hi + BLOCK_BYTES]])
            hi = hi + int(gaps[0]) + 1 if len(gaps) else min(hi + BLOCK_BYTES, end)
        block = data[lo:hi]
        word = is_word[block]
        cuts = at[np.searchsorted(at, lo, "right"):np.searchsorted(at, hi, "left")] - lo
        before = np.concatenate(([False], word[:-1]))
        before[cuts] = False
        starts = np.flatnonzero(word & ~before)
        after = np.concatenate((word[1:], [False]))
        after[cuts - 1] = False
        ends = np.flatnonzero(word & ~after)
        up, down = _POWERS.upto(len(block))
        sums = np.cumsum(_VALUES[block] * up[:len(block)], dtype=np.uint64)
        first = np.where(starts > 0, sums[starts - 1], np.uint64(0))
        found.append(mix((sums[ends] - first) * down[starts]))
        text_of = np.searchsorted(at, starts + lo, "right")
        counts += np.bincount(text_of, minlength=len(at))[:len(at)]
        lo = hi
    hashes = np.concatenate(found) if found else np.zeros(0, np.uint64)
    return hashes, np.cumsum(counts)


def word_runs(words: np.ndarray, k: int) -> np.ndarray:
    """A hash of every run of ``k`` consecutive words."""
    last = max(len(words) - k + 1, 0)
    out = words[:last]
    for j in range(1, k):
        out = mix(out * np.uint64(3) + words[j:last + j])
    return out
