"""Words of Arrow string columns as numpy arrays, without a Python object per word.

A batch of texts is one byte buffer with an offset per text. Word borders, word hashes and
hashes of word sequences are computed over the whole buffer at once: a polynomial hash of
any stretch is the difference of two prefix sums times a power of the base's inverse, all
modulo 2^64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Space, tab, line feed, vertical tab, form feed and carriage return end a word.
SPACE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
CHUNK_BYTES = 1 << 20

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """The first n powers of base at least; kept for the next batch."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, dtype=_U64)
        steps[0] = 1
        have = np.cumprod(steps, dtype=_U64)
        if n <= 2 * CHUNK_BYTES:  # those for a huge text are not kept
            _powers[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the finaliser of SplitMix64)."""
    x = x ^ (x >> _U64(30))
    x = x * _U64(0xBF58476D1CE4E5B9)
    x ^= x >> _U64(27)
    x *= _U64(0x94D049BB133111EB)
    x ^= x >> _U64(31)
    return x


def byte_values(fold_case: bool = False, letters_only: bool = False) -> np.ndarray:
    """A random 64-bit value per byte; 0 for bytes that end a word.

    fold_case gives A-Z the values of a-z. letters_only ends words at all ASCII characters
    but letters and digits.
    """
    values = mix(np.arange(1, 257, dtype=_U64) * _U64(_BASE))
    if fold_case:
        values[65:91] = values[97:123]
    if letters_only:
        plain = np.array([not chr(b).isalnum() for b in range(128)])
        values[:128][plain] = 0
    values[list(SPACE)] = 0
    return values


WORDS = byte_values()
FOLDED_WORDS = byte_values(fold_case=True)
TERMS = byte_values(fold_case=True, letters_only=True)


@dataclass
class Words:
    """Words of a run of texts; word i is data[starts[i]:ends[i]]."""

    data: np.ndarray
    offsets: np.ndarray  # of each text in data, and the end
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # index of each text's first word, and the number of words
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def texts(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and their offsets; a null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, ends, data = column.buffers()
    if len(column) == 0 or ends is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(ends, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(column: pa.Array, cuts: np.ndarray | None = None) -> Iterator[tuple[int, int]]:
    """Row ranges of about a megabyte of text each, at least one row; never across a cut."""
    _, offsets = text_bytes(column)
    at, n = 0, len(offsets) - 1
    borders = np.append(cuts, n) if cuts is not None else np.array([n])
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
        to = min(to, int(borders[np.searchsorted(borders, at, "right")]))
        yield at, to
        at = to


#: ASCII characters that are neither letters, digits, white space nor control characters.
SIGNS = np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)])
#: ASCII letters and digits.
PLAIN = np.array([b < 128 and chr(b).isalnum() for b in range(256)])


def scan(column: pa.Array, values: np.ndarray = WORDS, part_signs: bool = False) -> Words:
    """Find and hash the words of every text; ``values`` says which bytes end a word."""
    data, offsets = text_bytes(column)
    return scan_bytes(data, offsets, values, part_signs)


def scan_bytes(data: np.ndarray, offsets: np.ndarray, values: np.ndarray = WORDS, part_signs: bool = False) -> Words:
    """As scan(); with part_signs, a word also ends where one of SIGNS follows one of PLAIN."""
    n = len(data)
    value = values[data]
    inside = value != 0
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    if part_signs:
        sign = SIGNS[data]
        border = sign[1:] & PLAIN[data[:-1]]
        begin[1:] |= border
        end[:-1] |= border
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < n)]
    begin[borders] = inside[borders]
    end[borders - 1] = inside[borders - 1]
    starts, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
    value *= _power(_BASE, n)
    hashes = mix(_stretches(value, starts, ends))
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), hashes)


def _stretches(value: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of value[start:end], whatever its place; value holds the powers already."""
    sums = np.zeros(len(value) + 1, _U64)
    np.cumsum(value, out=sums[1:])
    inverse = _power(pow(_BASE, -1, 1 << 64), len(value) + 1)
    return (sums[ends] - sums[starts]) * inverse[starts]


def sequences(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hashes of every run of ``length`` items of one text: (start of each, hash)."""
    n = len(hashes)
    if n < length:
        return np.zeros(0, np.int64), np.zeros(0, _U64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    starts = np.flatnonzero(text[: n - length + 1] == text[length - 1 :])
    value = hashes * _power(_BASE, n)
    return starts, mix(_stretches(value, starts, starts + length))


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of n places lie in a run of ``length`` from one of the starts, which are distinct."""
    step = np.zeros(n + 1, np.int32)
    step[starts] += 1
    step[starts + length] -= 1
    return np.cumsum(step[:-1]) > 0


def unique_by_text(texts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, hash) pairs, ordered by text, then hash; hashes of less than 40 bits."""
    keys = np.sort(texts.astype(_U64) << _U64(40) | hashes)
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    return (keys >> _U64(40)).astype(np.int64), keys & _U64((1 << 40) - 1)


def contains(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values occur in the ordered array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    at = np.searchsorted(ordered, values)
    at[at == len(ordered)] = 0
    return ordered[at] == values


#: A value for every byte, white space too.
_EVERY_BYTE = mix(np.arange(1, 257, dtype=_U64) * _U64(_BASE))


def character_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``length`` characters of each text: (text, hash); only the upper hash bits are well mixed."""
    begin = np.flatnonzero((data & 0xC0) != 0x80)
    if len(begin) < length:
        return np.zeros(0, np.int64), np.zeros(0, _U64)
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(begin, offsets)))
    ends = np.append(begin, len(data))[length:]
    hashes = _stretches(_EVERY_BYTE[data] * _power(_BASE, len(data)), begin[: len(ends)], ends) * _U64(0xD6E8FEB86659FD93)
    inside = texts[: len(ends)] == texts[length - 1 :]
    return texts[: len(ends)][inside], hashes[inside]


def stems(words: Words, values: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``length`` characters of each longer word: (index of the word, hash)."""
    begin = np.flatnonzero((words.data & 0xC0) != 0x80)
    place = np.searchsorted(begin, words.starts) + length
    ends = np.append(begin, len(words.data))[np.minimum(place, len(begin))]
    longer = np.flatnonzero(ends < words.ends)
    value = values[words.data] * _power(_BASE, len(words.data))
    return longer, mix(_stretches(value, words.starts[longer], ends[longer]) + _U64(length))


def stretch_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each data[start:end], white space counting like any byte."""
    return mix(_stretches(_EVERY_BYTE[data] * _power(_BASE, len(data)), starts, ends))


def prefix_sums(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows of bytes: sums and inverse such that mix((sums[:, end] - sums[:, start]) * inverse[start])
    is the stretch_hashes() value of bytes start to end."""
    n, width = rows.shape
    sums = np.zeros((n, width + 1), _U64)
    np.cumsum(_EVERY_BYTE[rows] * _power(_BASE, width), axis=1, out=sums[:, 1:])
    return sums, _power(pow(_BASE, -1, 1 << 64), width + 1)
