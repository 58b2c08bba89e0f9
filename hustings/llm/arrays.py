"""Array helpers for text held in Arrow buffers: slicing, splitting into words, ragged gathers."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from unicodedata import category

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1_000_000
OTHER, LETTER, NUMBER, SPACE = range(4)
# Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column into slices of about ``limit`` bytes: (first row, end row, bytes, row offsets).

    Null texts count as empty. A longer text makes a slice of its own.
    """
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Arrow binary values over ``data``, one per pair of neighbouring offsets."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def ragged_take(values: np.ndarray, offsets: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the segments ``values[offsets[i]:offsets[i + 1]]`` for i in ``index``; also their lengths."""
    lengths = np.diff(offsets)[index]
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    at = np.arange(total, dtype=np.int64)
    at += np.repeat(offsets[:-1][index] - (ends - lengths), lengths)
    return values[at], lengths


def pack_codes(codes: np.ndarray) -> bytes:
    """Compress 32-bit codes, their lowest bytes together, then the next ones."""
    planes = np.ascontiguousarray(codes.astype("<i4").view(np.uint8).reshape(-1, 4).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack_codes(packed: pa.Buffer | bytes, n: int) -> np.ndarray:
    """The ``n`` codes that ``pack_codes`` compressed."""
    planes = np.frombuffer(pa.decompress(packed, 4 * n, codec="zstd", asbytes=True), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<i4").ravel()


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum of each of the consecutive segments with these lengths; 0 for empty ones."""
    ends = np.cumsum(lengths)
    total = np.concatenate([[0], np.cumsum(values)])
    return total[ends] - total[ends - lengths]


@cache
def _char_classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    table[WHITE_SPACE] = SPACE
    return table


def pretoken_array(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Split texts as byte-level BPE vocabularies do; (pre-tokens in order, number of them per text).

    The rules: a contraction ending ('s 't 're 've 'm 'll 'd) stands alone;
    runs of letters, of numbers and of other symbols take one space before
    them along; the white space left over forms tokens of its own, its last
    character apart when text follows.
    """
    chars = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    n = len(chars)
    if not n:
        return pa.array([], pa.binary()), np.zeros(len(offsets) - 1, np.int64)
    width = 1 + (chars >= 0x80).astype(np.int8) + (chars >= 0x800) + (chars >= 0x10000)
    at_byte = np.concatenate([[0], np.cumsum(width, dtype=np.int64)])
    begins = np.searchsorted(at_byte, offsets)
    text_start = np.zeros(n + 4, bool)
    text_start[begins] = True
    text_start[n:] = True
    kind = _char_classes()[chars]
    starts = text_start[:n].copy()
    starts[1:] |= kind[1:] != kind[:-1]
    after = np.flatnonzero(starts & (kind != SPACE) & ~text_start[:n])
    after = after[kind[after - 1] == SPACE]
    starts[after - 1] = True
    starts[after[chars[after - 1] == 0x20]] = False
    quote = np.flatnonzero(starts & (chars == 0x27))
    ahead = np.concatenate([chars, np.zeros(3, np.uint32)])
    one, two = ahead[quote + 1], ahead[quote + 2]
    one_in, two_in = ~text_start[quote + 1], ~text_start[quote + 1] & ~text_start[quote + 2]
    short = one_in & np.isin(one, [ord(c) for c in "stmd"])
    long = two_in & np.logical_or.reduce([(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")])
    more = np.zeros(n + 4, bool)
    more[quote[short] + 2] = True
    more[quote[long] + 3] = True
    starts[quote[short | long] + 1] = False
    starts |= more[:n]
    first = np.flatnonzero(starts)
    counts = np.diff(np.searchsorted(first, begins))
    return binary_array(data, np.append(at_byte[first], len(data))), counts


def _is_blank(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z, all other bytes as they are."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each run without blanks (space, tab to carriage return), and runs per text."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~_is_blank(data)
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    first = np.flatnonzero(inside & (~before | cut))
    end = np.flatnonzero(before & (~inside | cut))
    return first, end, np.diff(np.searchsorted(first, offsets))


def word_array(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Lower-cased words (runs without blanks) in order, and the number of them per text."""
    first, end, counts = word_bounds(data, offsets)
    kept = lower_ascii(data[~_is_blank(data)])
    return binary_array(kept, np.concatenate([[0], np.cumsum(end - first)])), counts


@cache
def _hash_tables(seed: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random value of each byte; powers of an odd base and of its inverse modulo 2^64."""
    random = np.random.default_rng(seed)
    values = random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    base = int(random.integers(1 << 58, 1 << 60)) * 8 + 5
    powers = np.full(size, base, np.uint64)
    inverse = np.full(size, pow(base, -1, 1 << 64), np.uint64)
    powers[0] = inverse[0] = 1
    return values, np.multiply.accumulate(powers), np.multiply.accumulate(inverse)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    return x * np.uint64(0xD6E8FEB86659FD93) ^ (x >> np.uint64(29))


class RangeHasher:
    """64-bit hashes of any ranges of one array of small integers or 64-bit values, from prefix sums."""

    def __init__(self, data: np.ndarray, seed: int = 1):
        size = 1 << max(16, int(len(data) + 1).bit_length())
        values, powers, self._inverse = _hash_tables(seed, size)
        terms = values[data] if data.dtype == np.uint8 else mixed(data)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(terms * powers[:len(data)], out=self._sums[1:])

    def __call__(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._sums[end] - self._sums[first]) * self._inverse[first])


def word_hashes(data: np.ndarray, offsets: np.ndarray, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of each lower-cased word in order, and the number of words per text."""
    first, end, counts = word_bounds(data, offsets)
    return RangeHasher(lower_ascii(data), seed)(first, end), counts
