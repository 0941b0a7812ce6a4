"""Vectorised hashing of the words of a text and of runs of consecutive words.

A text is hashed as UTF-8 bytes. A table of 256 entries says what each byte
counts as; bytes that map to 0 separate words. All arithmetic is modulo 2**64.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
STEP = np.uint64(0xD6E8FEB86659FD93)
SEGMENT = 1 << 20

_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def byte_table(separators: bytes, fold_case: bool = False) -> np.ndarray:
    """Each byte's value within a word: 0 for separators, else 1 to 256."""
    table = np.arange(1, 257, dtype=np.uint64)
    if fold_case:
        table[ord("A"):ord("Z") + 1] = table[ord("a"):ord("z") + 1]
    table[list(separators)] = 0
    return table


#: Words between ASCII white space, in either letter case.
SPACED = byte_table(b" \t\n\r\x0b\x0c\x00", fold_case=True)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < size:
        size = max(size, 1 << 16)
        factors = np.full((2, size), BASE, np.uint64)
        factors[1] = BASE_INVERSE
        factors[:, 0] = 1
        _powers = tuple(np.multiply.accumulate(factors, axis=1))
    return _powers


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread differences in any bit over all bits."""
    values = (values ^ (values >> np.uint64(32))) * STEP
    values = (values ^ (values >> np.uint64(29))) * STEP
    return values ^ (values >> np.uint64(32))


def word_hashes(data: bytes, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words of ``data`` with their start and end offsets in bytes.

    Long texts are worked off in segments that end between words, so the
    scratch memory depends on the longest word, not on the text.
    """
    parts, begin, raw = [], 0, np.frombuffer(data, np.uint8)
    while begin < len(raw):
        end = min(len(raw), begin + SEGMENT)
        while end < len(raw) and table[raw[end]]:
            rest = np.flatnonzero(table[raw[end:end + SEGMENT]] == 0)
            end = end + int(rest[0]) if len(rest) else min(len(raw), end + SEGMENT)
        values = table[raw[begin:end]]
        inside = np.zeros(len(values) + 2, np.int8)
        inside[1:-1] = values != 0
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        powers, inverses = _power_tables(len(values) + 1)
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[:len(values)], out=sums[1:])
        parts.append((mixed((sums[ends] - sums[starts]) * inverses[starts]), starts + begin, ends + begin))
        begin = end
    if not parts:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(column) for column in zip(*parts)) if len(parts) > 1 else parts[0]


def run_hashes(words: np.ndarray, longest: int):
    """For 1 to ``longest`` consecutive words, the hashes of all runs of that length."""
    sums, factor = None, 1
    for length in range(1, longest + 1):
        count = len(words) - length + 1
        if count <= 0:
            return
        last = words[length - 1:] * np.uint64(factor)
        sums = last if sums is None else sums[:count] + last
        factor = factor * int(STEP) % (1 << 64)
        yield length, sums


def shingles(text: str, length: int = 5, table: np.ndarray = SPACED) -> np.ndarray:
    """Distinct hashes of all runs of ``length`` words, in ascending order.

    A text of fewer words, but not none, has one shingle of all its words.
    """
    words = word_hashes(text.encode("utf-8", "surrogatepass"), table)[0]
    sums = np.empty(0, np.uint64)
    for _, sums in run_hashes(words, length):
        pass
    if 0 < len(words) < length:
        sums = sums[:1]
    return np.unique(mixed(sums))
