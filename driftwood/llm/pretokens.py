"""Splitting text into the pre-tokens of a byte-level BPE, a batch at a time.

Most text consists of ASCII and of the accented Latin letters that UTF-8
writes with the lead byte C3. There the split needs only byte classes and is
done with array operations. Rows holding anything else are split one by one
with the pattern itself.
"""

from __future__ import annotations

import numpy as np
import regex

from driftwood.llm.textscan import hash_spans

#: The split pattern of the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPLIT = regex.compile(SPLIT_PATTERN)

_LETTER, _DIGIT, _SPACE, _OTHER, _FOREIGN = range(5)
_CLASS = np.full(256, _OTHER, np.uint8)
_CLASS[65:91] = _CLASS[97:123] = _LETTER
_CLASS[48:58] = _DIGIT
_CLASS[[9, 10, 11, 12, 13, 32]] = _SPACE
_CLASS[0x80:0xC0] = _LETTER
_CLASS[0xC0:] = _FOREIGN
_CLASS[0xC3] = _LETTER


def split_text(text: str) -> list[bytes]:
    """The pre-tokens of one text, by the pattern."""
    return [token.encode() for token in _SPLIT.findall(text)]


def plain_rows(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each row holds only ASCII and accented Latin letters."""
    foreign = _CLASS[data] == _FOREIGN
    signs = np.flatnonzero(data[:-1] == 0xC3) if len(data) else np.empty(0, np.int64)
    foreign[signs[np.isin(data[signs + 1], (0x97, 0xB7))]] = True  # the signs for times and divided by
    counts = np.zeros(len(data) + 1, np.int64)
    np.cumsum(foreign, out=counts[1:])
    return counts[offsets[1:]] == counts[offsets[:-1]]


def split_plain(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the pre-tokens of plain rows, and each row's range of them."""
    n = len(data)
    if not n:
        empty = np.empty(0, np.int64)
        return empty, empty, np.zeros(len(offsets), np.int64)
    kind = _CLASS[data]
    begins = np.ones(n, bool)
    begins[1:] = kind[1:] != kind[:-1]
    edges = offsets[offsets < n]
    begins[edges] = True
    row_ends = np.zeros(n + 1, bool)
    row_ends[offsets] = True
    # The last white space before a word starts a token of its own; a plain space joins the word.
    last = np.flatnonzero((kind[:-1] == _SPACE) & (kind[1:] != _SPACE) & ~row_ends[1:n])
    begins[last] = True
    begins[last[data[last] == 32] + 1] = False
    # 's 't 'm 'd 're 've 'll split off where a token starts with the apostrophe.
    quotes = np.flatnonzero((data == 39) & begins)
    if len(quotes):
        padded = np.concatenate([data, np.zeros(2, np.uint8)])
        one, two = padded[quotes + 1], padded[quotes + 2]
        inside = ~row_ends[quotes + 1]
        short = np.isin(one, np.frombuffer(b"stmd", np.uint8)) & inside
        pair = one.astype(np.int64) * 256 + two
        wide = np.isin(pair, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")]) & inside
        wide &= ~row_ends[np.minimum(quotes + 2, n)]
        begins[quotes[short | wide] + 1] = False
        after = np.concatenate([quotes[short] + 2, quotes[wide] + 3])
        begins[after[after < n]] = True
    starts = np.flatnonzero(begins)
    return starts, np.append(starts[1:], n), np.searchsorted(starts, offsets)


def hash_tokens(tokens: list[bytes]) -> np.ndarray:
    """The hashes that ``hash_spans`` gives these byte strings."""
    ends = np.cumsum([len(token) for token in tokens], dtype=np.int64)
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    return hash_spans(np.frombuffer(b"".join(tokens), np.uint8), starts, ends)
