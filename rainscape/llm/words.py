"""Vectorised tokenising and hashing of words inside Arrow batches.

Texts are handled as UTF-8 bytes. A class table gives every byte value a class:
0 separates tokens, and a token is a longest run of bytes of one other class.
Multi-byte characters consist of bytes from 0x80 on only, so ASCII separators
never cut one. Token hashes are 64-bit polynomial hashes of the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

#: Bytes hashed at once; bounds the working arrays to about 60 bytes per text byte.
BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def _class_table(separators: bytes) -> np.ndarray:
    table = np.ones(256, np.uint8)
    table[np.frombuffer(separators, np.uint8)] = 0
    return table


#: Words between ASCII white space.
SPACED = _class_table(b" \t\n\v\f\r")
#: Words of ASCII letters, digits and all non-ASCII characters; fold the case first.
ALPHANUMERIC = np.array(
    [chr(b).isalnum() if b < 128 else True for b in range(256)], np.uint8
)
#: Runs of letters and digits (class 1) and runs of other signs (class 2).
WORDS_AND_SIGNS = np.where(SPACED == 0, 0, np.where(ALPHANUMERIC == 1, 1, 2)).astype(np.uint8)

#: Byte map that lower-cases A-Z alone.
FOLD_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    def run(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return run(_BASE), run(pow(_BASE, -1, 2**64))


def _hash_block(data: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    kind = classes[data]
    bounds = np.concatenate(([0], np.flatnonzero(kind[1:] != kind[:-1]) + 1, [len(data)]))
    token = kind[bounds[:-1]] != 0
    starts, ends = bounds[:-1][token], bounds[1:][token]
    power, inverse = _powers(1 << max(19, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES.take(data) * power[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return starts, ends, hashes


def hash_words(data: bytes, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end offsets and hashes of all tokens of ``data``.

    Long data is hashed in blocks that end at a separator, so memory beyond the
    result stays bounded unless one single token is longer than a block.
    """
    whole, parts, at = np.frombuffer(data, np.uint8), [], 0
    while at < len(whole):
        end = min(at + BLOCK_BYTES, len(whole))
        while end < len(whole):
            cut = np.flatnonzero(classes[whole[at:end]] == 0)
            if len(cut):
                end = at + int(cut[-1]) + 1
                break
            end = min(at + 2 * (end - at), len(whole))
        starts, ends, hashes = _hash_block(whole[at:end], classes)
        parts.append((starts + at, ends + at, hashes))
        at = end
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(column) for column in zip(*parts))


def text_groups(texts: Sequence[bytes], size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of about ``size`` bytes together, or of one longer text."""
    first, total = 0, 0
    for i, text in enumerate(texts):
        if i > first and total + len(text) > size:
            yield first, i
            first, total = i, 0
        total += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def hash_texts(texts: Sequence[bytes], classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of several texts, and the offsets at which each text's tokens start."""
    starts, _, hashes = hash_words(b"\n".join(texts), classes)
    ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.concatenate(([0], np.searchsorted(starts, ends)))


def double(windows: np.ndarray, length: int, times: int = 1) -> tuple[np.ndarray, int]:
    """Hashes of windows of twice the length, from those of neighbouring shorter ones."""
    for _ in range(times):
        factor = np.uint64(pow(_BASE ^ 0x5851F42D4C957F2C | 1, length, 2**64))
        windows = windows[: max(0, len(windows) - length)] * factor + windows[length:]
        length *= 2
    return windows, length


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each window of ``length`` tokens, by doubling along the bits of the length."""
    base = _BASE ^ 0x5851F42D4C957F2C | 1
    result, done, power, size = None, 0, hashes, 1
    while length:
        if length & 1:
            if result is None:
                result, done = power, size
            else:
                n = max(0, len(result) - size)
                result = result[:n] * np.uint64(pow(base, size, 2**64)) + power[done : done + n]
                done += size
        length >>= 1
        if length:
            power, size = double(power, size)
    return result
