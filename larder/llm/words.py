"""Vectorised word hashing over the UTF-8 bytes of an Arrow text column.

Tasks that count, classify or compare words need one 64-bit number per word, not
the word itself.  ``tokenize`` finds and hashes all words of a batch of texts with
a few numpy passes, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; a longer text still stays whole.
SLICE_BYTES = 4 << 20
#: Tokens hashed at once, which bounds the 8-byte-per-character scratch arrays.
_PIECE = 1 << 16
_MULTIPLIER = 0x9E3779B97F4A7C15

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_classes(separators: bytes, marks: bytes = b"") -> np.ndarray:
    """Class of every byte: 0 separates words, 1 belongs to a word, 2 to a run of marks."""
    classes = np.ones(256, dtype=np.uint8)
    classes[list(separators)] = 0
    classes[list(marks)] = 2
    return classes


#: White space separates; everything else belongs to a word.
SPACED_WORDS = byte_classes(b" \t\n\x0b\x0c\r")
_ASCII_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
#: Letters and digits make words, punctuation makes tokens of its own.
WORDS_AND_MARKS = byte_classes(bytes(range(33)) + b"\x7f", _ASCII_MARKS)
#: Letters and digits make words, everything else in ASCII separates.
PLAIN_WORDS = byte_classes(bytes(range(33)) + b"\x7f" + _ASCII_MARKS)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every output bit depends on every input bit."""
    z = values.astype(np.uint64, copy=True)
    z ^= z >> np.uint64(30)
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


@dataclass
class Tokens:
    """Tokens of a batch of texts, in order."""

    hashes: np.ndarray  # one 64-bit hash per token, A-Z folded to a-z
    starts: np.ndarray  # byte where each token starts
    ends: np.ndarray  # byte after each token
    first: np.ndarray  # first token of each text, and one closing entry


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows: (first row, bytes, offsets). Null reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


_powers = np.ones(1, np.uint64)


def _power_table(length: int) -> np.ndarray:
    global _powers
    if length > len(_powers):
        table = np.full(max(length, 2 * len(_powers)), _MULTIPLIER, np.uint64)
        table[0] = 1
        _powers = np.multiply.accumulate(table)
    return _powers


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span, A-Z folded to a-z; spans are not empty."""
    hashes = np.empty(len(starts), np.uint64)
    for at in range(0, len(starts), _PIECE):
        s, e = starts[at : at + _PIECE], ends[at : at + _PIECE]
        lengths = e - s
        firsts = np.cumsum(lengths) - lengths
        within = np.arange(int(lengths.sum())) - np.repeat(firsts, lengths)
        letters = _LOWER[data[np.repeat(s, lengths) + within]].astype(np.uint64) + np.uint64(1)
        letters *= _power_table(int(lengths.max()))[within]
        hashes[at : at + _PIECE] = np.add.reduceat(letters, firsts)
    return mix(hashes)


def tokenize(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> Tokens:
    """Find and hash the tokens of the texts that ``offsets`` cuts out of ``data``."""
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Tokens(np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64))
    kind = classes[data]
    edge = np.empty(n, bool)
    edge[0] = True
    np.not_equal(kind[1:], kind[:-1], out=edge[1:])
    edge[offsets[:-1][offsets[:-1] < n]] = True
    edges = np.flatnonzero(edge)
    inside = kind[edges] > 0
    starts, ends = edges[inside], np.append(edges[1:], n)[inside]
    return Tokens(hash_spans(data, starts, ends), starts, ends, np.searchsorted(starts, offsets))


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Order-dependent hash of every run of ``length`` tokens."""
    out = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
    for k in range(length):
        out = out * np.uint64(_MULTIPLIER) + hashes[k : k + len(out)]
    return mix(out)
