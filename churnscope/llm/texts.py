"""Words, lines and word windows of many texts at once, as numpy arrays over one byte buffer.

Python tasks receive texts in Arrow batches. `text_blocks` cuts a batch into
blocks of bounded size, and `TextBlock` finds words, lines and their 64-bit
hashes for the whole block with array operations instead of a loop over words.
Equal content gives equal hashes in every block, task and run.

Memory: about 60 bytes per byte of text in a block. A block holds at most
`max_bytes` of text, or one single longer text, because a text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATORS = b" \t\n\x0b\x0c\r"

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_WINDOW = _U(0xD6E8FEB86659FD93)

_is_word_byte = np.ones(256, dtype=bool)
_is_word_byte[list(SEPARATORS)] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit (a bijection)."""
    x = x.astype(_U, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> _U(shift)
        x *= _U(factor)
    return x ^ (x >> _U(31))


_byte_value = mix(np.arange(1, 257, dtype=_U))


class _Powers:
    """Powers of the hash base and of its inverse, extended when a longer block comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=_U)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 20)
            steps = np.ones((2, size), dtype=_U)
            steps[0, 1:], steps[1, 1:] = _U(_BASE), _U(_INVERSE)
            self.up, self.down = np.multiply.accumulate(steps, axis=1)
        return self.up[:n], self.down[:n]


_powers = _Powers()


class TextBlock:
    """Bytes of several texts (null counts as empty) with their words and lines."""

    def __init__(self, texts: pa.Array):
        flat = texts.cast(pa.large_string()).fill_null("").cast(pa.large_binary())
        offsets = np.frombuffer(flat.buffers()[1], dtype=np.int64)[flat.offset : flat.offset + len(flat) + 1]
        data = flat.buffers()[2]
        self.n_docs = len(flat)
        self.data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
        self.offsets = offsets - offsets[0]
        up, self._down = _powers.get(len(self.data) + 1)
        self._prefix = np.zeros(len(self.data) + 1, dtype=_U)
        np.cumsum(_byte_value[self.data] * up[:-1], out=self._prefix[1:])

        self.is_word = _is_word_byte[self.data]
        edge = np.zeros(len(self.data) + 1, dtype=bool)
        edge[self.offsets] = True
        gap_before = np.ones(len(self.data), dtype=bool)
        gap_before[1:] = ~self.is_word[:-1]
        gap_after = np.ones(len(self.data), dtype=bool)
        gap_after[:-1] = ~self.is_word[1:]
        self.word_start = np.flatnonzero(self.is_word & (gap_before | edge[:-1]))
        self.word_end = np.flatnonzero(self.is_word & (gap_after | edge[1:])) + 1
        #: Index of each text's first word; the last entry is the number of words.
        self.first_word = np.searchsorted(self.word_start, self.offsets)
        self.word_doc = np.repeat(np.arange(self.n_docs), np.diff(self.first_word))

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hash of the bytes of each range; equal bytes give equal hashes wherever they lie."""
        return mix((self._prefix[end] - self._prefix[start]) * self._down[start] + (end - start).astype(_U))

    def word_hashes(self) -> np.ndarray:
        return self.hashes(self.word_start, self.word_end)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first word, and hash, of each run of `size` words inside one text."""
        n = len(self.word_start) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, _U)
        words = self.word_hashes()
        total = np.zeros(n, dtype=_U)
        for k in range(size):
            total = total * _WINDOW + words[k : k + n]
        inside = np.flatnonzero(self.word_doc[:n] == self.word_doc[size - 1 :])
        return inside, mix(total[inside])

    def runs(self, size: int) -> np.ndarray:
        """Hash of each run of `size` words, also across texts; as fast for long runs as for short ones."""
        words = self.word_hashes()
        up, down = _powers.get(len(words) + 1)
        prefix = np.zeros(len(words) + 1, dtype=_U)
        np.cumsum(words * up[:-1], out=prefix[1:])
        n = max(0, len(words) - size + 1)
        return mix((prefix[size : size + n] - prefix[:n]) * down[:n])

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text index, start and end of every line (split at line feeds; an empty text has one empty line)."""
        breaks = np.flatnonzero(self.data == 10)
        start = np.sort(np.concatenate([self.offsets[:-1], breaks + 1]))
        end = np.sort(np.concatenate([breaks, self.offsets[1:]]))
        per_doc = np.diff(np.searchsorted(breaks, self.offsets)) + 1
        return np.repeat(np.arange(self.n_docs), per_doc), start, end

    def per_doc(self, flags: np.ndarray) -> np.ndarray:
        """Sum over the bytes of each text."""
        total = np.zeros(len(flags) + 1, dtype=np.int64)
        np.cumsum(flags, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def repeated(doc: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For values of several texts: whether each occurs twice or more in its text, and whether it occurred earlier there."""
    key = mix(value ^ mix(doc.astype(_U)))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    more, later = np.zeros(len(key), dtype=bool), np.zeros(len(key), dtype=bool)
    later[order[1:][same]] = True
    more[order[:-1][same]] = True
    return more | later, later


def text_blocks(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold at most `max_bytes` together (or one longer text)."""
    sizes = batch.column(column).cast(pa.large_string()).fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(sizes.buffers()[1], dtype=np.int64)[sizes.offset : sizes.offset + len(sizes) + 1]
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop
