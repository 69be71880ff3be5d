"""Word shingles of many texts at once as sorted 64-bit hashes, and HyperMinHash sketches of them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

REGISTERS = 128
MANTISSA_BITS = 10
BATCH_BYTES = 1_000_000
BATCH_TEXTS = 2_000

_BUCKET_BITS = REGISTERS.bit_length() - 1
_VALUE_BITS = 64 - _BUCKET_BITS
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_IS_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# for every bucket, the order in which it looks for a filled one when it is empty itself
_BORROWING = np.argsort(np.random.default_rng(1).random((REGISTERS, REGISTERS)), axis=1)

# two different minima share a register when leading zeros and mantissa agree
CHANCE_AGREEMENT = 1 / 3 / 2**MANTISSA_BITS


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit numbers, so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each run of non-blank bytes: its bytes as digits of a number in an odd base."""
    blank = _IS_BLANK[data]
    starts = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    ends = np.flatnonzero(~blank & np.concatenate([blank[1:], [True]])) + 1
    within = np.arange(len(data))
    within[starts[0] :] -= np.repeat(starts, np.diff(np.append(starts, len(data))))
    digits = np.full(int((ends - starts).max()) + 1, 0x9E3779B97F4A7C15, np.uint64)
    digits[0] = 1
    powers = np.multiply.accumulate(digits)
    values = np.where(blank, np.uint64(0), (data.astype(np.uint64) + np.uint64(1)) * powers[np.minimum(within, len(powers) - 1)])
    return starts, mixed(np.add.reduceat(values, starts))


def hashed_words(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of all texts in order, and where each text's words begin (and the last one's end).

    A-Z count as lower case.
    """
    encoded = [text.encode().translate(_LOWER) for text in texts]
    data = np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8)
    begins = np.cumsum([0] + [len(x) + 1 for x in encoded])
    starts, hashes = _word_hashes(data)
    return hashes, np.searchsorted(starts, begins)


def shingle_sets(texts: Sequence[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles of each text: (text number, hash), sorted by both.

    A-Z count as lower case. A text with fewer words has its whole sequence as one
    shingle, a text without words has none.
    """
    hashes, first = hashed_words(texts)
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(texts)), counts)
    left = np.repeat(first[1:], counts) - np.arange(len(hashes))  # words from here to the text's end
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    combined = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        combined = mixed(combined + np.where(left > k, padded[k : k + len(hashes)], np.uint64(0)) + np.uint64(k + 1))
    whole = np.isin(np.arange(len(hashes)), first[:-1][counts > 0])
    kept = (left >= size) | whole
    owner, combined = owner[kept], combined[kept]
    order = np.lexsort((combined, owner))
    owner, combined = owner[order], combined[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (combined[1:] != combined[:-1])
    return owner[new], combined[new]


def batches(texts: Sequence[str]) -> Iterator[slice]:
    """Consecutive slices of about ``BATCH_BYTES`` and ``BATCH_TEXTS`` at most; a longer text has a slice of its own."""
    begin, total = 0, 0
    for at, text in enumerate(texts):
        if at > begin and (total + len(text) > BATCH_BYTES or at - begin == BATCH_TEXTS):
            yield slice(begin, at)
            begin, total = at, 0
        total += len(text)
    if begin < len(texts):
        yield slice(begin, len(texts))


def sketches(owner: np.ndarray, hashes: np.ndarray, n_texts: int) -> np.ndarray:
    """HyperMinHash of each text's shingles: 128 registers of 16 bits.

    The first bits of a hash choose the bucket, and the smallest rest in a bucket is
    kept as its number of leading zeros and the bits after its first one. Buckets
    without shingles copy a filled one, found in a fixed random order of their own.
    """
    bucket = (hashes >> np.uint64(_VALUE_BITS)).astype(np.int64)
    cell = owner * REGISTERS + bucket
    smallest = np.ones(len(cell), bool)
    smallest[1:] = cell[1:] != cell[:-1]  # hashes are sorted, so a bucket's first is its smallest
    value = hashes[smallest] & np.uint64(2**_VALUE_BITS - 1)
    top = np.frexp(np.maximum(value, np.uint64(1)).astype(np.float64))[1].astype(np.int64)  # bits in use
    mantissa = (value << (64 - top).astype(np.uint64)) << np.uint64(1) >> np.uint64(64 - MANTISSA_BITS)
    registers = np.zeros(n_texts * REGISTERS, np.uint16)
    filled = np.zeros(n_texts * REGISTERS, bool)
    registers[cell[smallest]] = ((_VALUE_BITS - top) << MANTISSA_BITS) | mantissa.astype(np.int64)
    filled[cell[smallest]] = True
    registers, filled = registers.reshape(-1, REGISTERS), filled.reshape(-1, REGISTERS)
    row, bucket = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    for choice in _BORROWING.T:
        source = choice[bucket]
        found = filled[row, source]
        registers[row[found], bucket[found]] = registers[row[found], source[found]]
        row, bucket = row[~found], bucket[~found]
        if not len(row):
            break
    return registers


def estimated_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Jaccard similarity from two arrays of sketches, corrected for chance agreement of registers."""
    agreeing = (left == right).mean(axis=1)
    return np.maximum(0, (agreeing - CHANCE_AGREEMENT) / (1 - CHANCE_AGREEMENT))
