"""Byte-pair encoding and decoding with a segment tree over the ranks of adjacent pairs.

A word starts as its bytes.  The leaves of its tree hold the merge rank of every
neighbouring pair, each inner node the smaller of its two children, so the root names
the leftmost pair of lowest rank.  Merging that pair changes three leaves and the nodes
above them.  The tree is done when its root holds no rank.  Words of up to ``WIDEST``
bytes are merged side by side, one row of a matrix per tree; a longer one has a tree of
its own and takes n log n steps for n bytes.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larder.llm.labelled import add_columns
from larder.llm.words import mix

WIDEST = 64
#: Most different words whose ids a worker remembers; beyond that it starts afresh.
KNOWN_WORDS = 1_000_000
#: Characters of text worked on at once; a longer text stays whole.
SLICE_CHARACTERS = 2 << 20
#: Trees worked on at once, few enough for a processor's cache.
_TREES = 2_048
_DONE = 1 << 62
_MULTIPLIER = 0x9E3779B97F4A7C15
#: No word reaches over a space with more text behind it.
_WORD_START = re.compile(r" (?=\S)")
_UNSEEN, _MARK, _LETTER, _NUMBER, _SPACE = range(5)


def _letters() -> dict[str, int]:
    """Byte of each letter that byte-level vocabularies spell bytes with.

    Printable Latin-1 bytes stand for themselves, the others follow from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """The vocabulary, merges and word splitting of a byte-level tokenizer file (JSON text)."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        vocabulary, merges = parts["model"]["vocab"], [m.split(" ") if isinstance(m, str) else m for m in parts["model"]["merges"]]
        self._special = {token["content"]: token["id"] for token in parts["added_tokens"]}
        self._cut = re.compile("(" + "|".join(map(re.escape, sorted(self._special, key=len, reverse=True))) + ")")
        self._split = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str
        self._kinds = np.zeros(0x110000, np.uint8)
        letters = _letters()
        self._first = np.zeros(256, np.int64)
        self._first[list(letters.values())] = [vocabulary[letter] for letter in letters]
        self._size = max(vocabulary.values()) + 1
        pairs = np.array([vocabulary[a] * self._size + vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self._pairs, self._ranks = np.append(pairs[order], _DONE), np.append(order, 0)
        self._merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self._rank_of = dict(zip(pairs.tolist(), range(len(pairs))))
        spelled = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items()}
        spelled |= {i: token.encode() for token, i in self._special.items()}
        self._spelled = np.array([spelled.get(i, b"") for i in range(max(spelled) + 1)], object)
        self._forget()

    def _forget(self) -> None:
        self._known, self._starts, self._sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.int32)

    # Merging.

    def _keys(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, width: int) -> np.ndarray:
        """Rank and place of each pair as one number, the smallest first; ``_DONE`` if it can't merge."""
        pair = left * self._size + right
        at = np.searchsorted(self._pairs, pair)
        return np.where((self._pairs[at] == pair) & (left >= 0) & (right >= 0), self._ranks[at] * width + place, _DONE)

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Merge each row of a matrix of ids, padded with -1 to a power of two; merged places become -1."""
        n, width = ids.shape
        ids = np.hstack([ids, np.full((n, 1), -1)])
        place = np.arange(width)
        tree = np.full((n, 2 * width), _DONE)
        tree[:, width:] = self._keys(ids[:, :-1], ids[:, 1:], place, width)
        at = width
        while at > 1:
            tree[:, at // 2 : at] = np.minimum(tree[:, at : 2 * at : 2], tree[:, at + 1 : 2 * at : 2])
            at //= 2
        after = np.tile(np.append(place + 1, width), (n, 1))
        before = np.tile(np.append(place - 1, width), (n, 1))
        tree, ids, after, before = tree.ravel(), ids.ravel(), after.ravel(), before.ravel()
        rows = np.arange(n)
        while True:
            best = tree[rows * (2 * width) + 1]
            rows, best = rows[best < _DONE], best[best < _DONE]
            if not len(rows):
                return ids.reshape(n, width + 1)[:, :width]
            rank, i = np.divmod(best, width)
            row = rows * (width + 1)
            j = after[row + i]
            k, h = after[row + j], before[row + i]
            h = np.where(h < 0, j, h)  # nothing before: the emptied place stands in
            ids[row + i], ids[row + j] = self._merged[rank], -1
            after[row + i], before[row + k] = k, i
            changed = np.stack([j, i, h])
            keys = np.full(changed.shape, _DONE)
            keys[1:] = self._keys(ids[row + changed[1:]], ids[row + np.stack([k, i])], changed[1:], width)
            node = rows * (2 * width) + width + changed
            tree[node] = keys
            top = rows * (2 * width)
            inner = width + changed
            while inner[0, 0] > 1:
                tree[top + (inner >> 1)] = np.minimum(tree[top + inner], tree[top + (inner ^ 1)])
                inner >>= 1

    def _merge_long(self, ids: np.ndarray) -> list[int]:
        """Merge one word of any length; memory stays at a few machine words per byte."""
        n, width = len(ids), 1 << (len(ids) - 1).bit_length()
        ranks, size, merged = self._rank_of, self._size, self._merged.tolist()
        ids = array("q", ids.tobytes())
        tree = array("q", [_DONE]) * (2 * width)
        tree_at = np.frombuffer(tree, np.int64)
        values = np.frombuffer(ids, np.int64)
        tree_at[width : width + n - 1] = self._keys(values[:-1], values[1:], np.arange(n - 1), width)
        at = width
        while at > 1:
            tree_at[at // 2 : at] = np.minimum(tree_at[at : 2 * at : 2], tree_at[at + 1 : 2 * at : 2])
            at //= 2
        after, before = array("q", range(1, n + 1)), array("q", range(-1, n))

        def put(place: int, right: int) -> None:
            rank = ranks.get(ids[place] * size + ids[right]) if right < n else None
            node = width + place
            tree[node] = _DONE if rank is None else rank * width + place
            while node > 1:
                value = min(tree[node], tree[node ^ 1])
                node >>= 1
                if tree[node] == value:
                    break
                tree[node] = value

        while tree[1] < _DONE:
            rank, i = divmod(tree[1], width)
            j = after[i]
            k = after[j]
            ids[i], ids[j] = merged[rank], -1
            after[i], before[k] = k, i
            put(j, n)
            put(i, k)
            if before[i] >= 0:
                put(before[i], i)
        return [x for x in ids if x >= 0]

    def _encode_words(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of each word, one after the other, and their number; ``data`` holds the words' bytes."""
        ids, counts, firsts = np.full(len(data), -1, np.int32), np.zeros(len(lengths), np.int64), np.cumsum(lengths) - lengths
        for width in (1 << p for p in range(WIDEST.bit_length())):
            chosen = np.flatnonzero((lengths <= width) & (lengths > width // 2))
            for at in range(0, len(chosen), _TREES):
                rows = chosen[at : at + _TREES]
                inside = np.arange(width) < lengths[rows, None]
                places = (firsts[rows, None] + np.arange(width))[inside]
                trees = np.full(inside.shape, -1)
                trees[inside] = self._first[data[places]]
                trees = self._merge_rows(trees) if width > 1 else trees
                ids[places], counts[rows] = trees[inside], (trees >= 0).sum(axis=1)
        for row in np.flatnonzero(lengths > WIDEST):
            merged = self._merge_long(self._first[data[firsts[row] : firsts[row] + lengths[row]]])
            ids[firsts[row] : firsts[row] + len(merged)], counts[row] = merged, len(merged)
        return ids[ids >= 0], counts

    # Texts.

    def _kinds_of(self, points: np.ndarray) -> np.ndarray:
        """Kind of each character, as the file's own splitting rule sees it in its Unicode version."""
        kinds = self._kinds[points]
        for point in np.unique(points[kinds == _UNSEEN]).tolist():
            # In "!a?!1?" a letter joins the a, a number the 1, and a mark the second "!".
            ends = {end for _, (_, end) in self._split(f"!a{chr(point)}!1{chr(point)}")}
            self._kinds[point] = (
                _SPACE if point == 32 else _LETTER if 2 not in ends else _NUMBER if 5 not in ends else _MARK if 3 not in ends else _SPACE
            )
        return self._kinds[points]

    def _word_starts(self, points: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Where words start: runs of one kind, with a space before them; 's and its like stand alone."""
        kinds, n = self._kinds_of(points), len(points)
        opens = np.zeros(n + 3, bool)  # room behind the end
        opens[firsts] = True
        starts = opens.copy()
        starts[1:n] |= kinds[1:] != kinds[:-1]
        ended = np.flatnonzero(starts[1:n] & ~opens[1:n] & (kinds[:-1] == _SPACE)) + 1
        starts[ended - 1] = True
        starts[ended[points[ended - 1] == 32]] = False
        marks = np.flatnonzero(starts[:n] & (points == 39))
        text_end = np.append(firsts, n)[np.searchsorted(firsts, marks, side="right")]
        next_two = np.append(points, [0, 0])[marks[:, None] + [1, 2]]
        for ending in ("s", "t", "re", "ve", "m", "ll", "d"):
            letters = np.frombuffer(ending.encode("utf-32-le"), np.uint32)
            found = marks[(next_two[:, : len(letters)] == letters).all(axis=1) & (marks + len(letters) < text_end)]
            starts[found + 1], starts[found + 1 + len(letters)] = False, True
        return np.flatnonzero(starts[:n])

    def _encode_slice(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of non-empty parts of text, one after the other, and their number for each part."""
        points = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)
        firsts = np.append(0, np.cumsum([len(part) for part in parts]))
        special = np.array([part in self._special for part in parts])
        starts = self._word_starts(points, firsts[:-1])
        if special.any():
            part_of = np.searchsorted(firsts, starts, side="right") - 1
            starts = starts[~special[part_of] | (starts == firsts[part_of])]
        lengths = np.diff(np.append(starts, len(points)))
        powers = np.full(int(lengths.max()), _MULTIPLIER, np.uint64)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        hashes = mix(np.add.reduceat((points + np.uint64(1)) * powers[np.arange(len(points)) - np.repeat(starts, lengths)], starts))
        words, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)

        if len(self._known) + len(words) > KNOWN_WORDS:
            self._forget()
        at = np.searchsorted(self._known, words)
        new = first[np.append(self._known, np.uint64(0))[at] != words] if len(self._known) else first
        if len(new):
            sizes = lengths[new]
            places = np.repeat(starts[new] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            chosen = points[places]
            widths = 1 + (chosen > 0x7F).astype(np.int64) + (chosen > 0x7FF) + (chosen > 0xFFFF)
            data = np.frombuffer(chosen.tobytes().decode("utf-32-le").encode(), np.uint8)
            ids, counts = self._encode_words(data, np.add.reduceat(widths, np.cumsum(sizes) - sizes))
            known = np.append(self._known, hashes[new])
            order = np.argsort(known)
            self._starts = np.append(self._starts, len(self._ids) + np.cumsum(counts) - counts)[order]
            self._sizes, self._known, self._ids = np.append(self._sizes, counts)[order], known[order], np.append(self._ids, ids)
        at = np.searchsorted(self._known, words)[inverse]
        counts = self._sizes[at]
        counts[np.searchsorted(starts, firsts[:-1][special])] = 1
        ids = self._ids[np.repeat(self._starts[at] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
        ends = np.append(0, np.cumsum(counts))[np.searchsorted(starts, firsts)]
        for part in np.flatnonzero(special):
            ids[ends[part]] = self._special[parts[part]]
        return ids, np.diff(ends)

    def _parts(self, text: str) -> Iterator[str]:
        """Special tokens of a text and what lies between; very long parts are cut before a word."""
        for part in self._cut.split(text) if any(token in text for token in self._special) else [text]:
            at = 0
            while len(part) - at > SLICE_CHARACTERS and (start := _WORD_START.search(part, at + SLICE_CHARACTERS)):
                yield part[at : start.start()]
                at = start.start()
            if part:
                yield part[at:]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of each text, as a list; null reads as empty."""
        ids, totals, parts, owners, held = [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64), [], [], 0

        def finish() -> None:
            made, counts = self._encode_slice(parts)
            ids.append(made)
            np.add.at(totals, owners, counts)

        for row, text in enumerate(texts):
            for part in self._parts(text.as_py() or ""):
                parts.append(part)
                owners.append(row)
                held += len(part)
                if held > SLICE_CHARACTERS:
                    finish()
                    parts, owners, held = [], [], 0
        if parts:
            finish()
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(totals)), pa.int32()), pa.array(np.concatenate(ids)))

    def decode(self, ids: pa.Array) -> list[str]:
        """Text of each list of ids; bytes that are no UTF-8 become U+FFFD, null reads as empty."""
        return [
            b"".join(self._spelled[row.values.to_numpy()].tolist()).decode("utf-8", "replace") if row.is_valid else ""
            for row in ids
        ]


@lru_cache(maxsize=1)
def _byte_pairs(definition: str) -> BytePairs:
    return BytePairs(definition)


def read_tokenizer(path: str) -> str:
    """The definition of a byte-level tokenizer, from a JSON file that this process can open."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, definition: str, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of every row beside ``ids``, the token ids of its whole text.

    A null or empty text has no ids.  Special tokens are found in the text; none are added.
    Repeated rows are encoded each; other columns of the input play no role.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    return add_columns(docs, lambda texts: {"ids": _byte_pairs(shared.value).encode(texts)}, "ids array<int>", keep)


def decode_ids(rows: DataFrame, definition: str, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of every row beside ``text``, what its ``ids`` spell; null spells nothing."""
    shared = rows.sparkSession.sparkContext.broadcast(definition)
    rows = rows.select(*keep, F.col("ids").alias("text"))
    return add_columns(rows, lambda ids: {"text": pa.array(_byte_pairs(shared.value).decode(ids), pa.string())}, "text string", keep)


def document_tokens(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Number and checksum of every document's token ids, and checksum of the text that they spell.

    ``tokenizer`` is the path of the tokenizer's JSON file, by default ``byte_bpe_50k.json`` in the
    folder that TOKENIZER_DIR names.
    """
    shared = spark.sparkContext.broadcast(read_tokenizer(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        pairs = _byte_pairs(shared.value)
        ids = pairs.encode(texts)
        digest = lambda data: hashlib.sha256(data).hexdigest()
        return {
            "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
            "ids_sha256": pa.array([digest(row.values.to_numpy().astype("<u4")) for row in ids], pa.string()),
            "decoded_sha256": pa.array([digest(text.encode()) for text in pairs.decode(ids)], pa.string()),
        }

    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return add_columns(docs, compute, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", ["doc_id"])
