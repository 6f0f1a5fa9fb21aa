"""Byte pair merges of many words side by side, with the ids that the tokenizers library gives them.

Each word takes its best merge in every round: the one that the vocabulary lists first, leftmost
among equals. A merge is looked up by the ids of its two halves, in two tables that each
have one possible place for it.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa

#: Longest word in bytes that is merged here.
LONGEST = 63
#: Words merged at once; few enough to stay in the processor's cache.
_AT_ONCE = 4000
_RANK_BITS, _ID_BITS = 24, 20
_NO_MERGE = 1 << _RANK_BITS
_EMPTY = (1 << _ID_BITS) - 2  # two of them are not a free place
_FREE = np.uint64((1 << 64) - 1)
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def byte_signs() -> dict[int, str]:
    """The sign that stands for each byte in byte-level vocabularies: printable ones for themselves."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


def _two_tables(entries: np.ndarray, bits: int) -> np.ndarray:
    """Places every entry in one of two tables; one that finds its place taken moves the other out."""
    tables = np.full((2, 1 << bits), _FREE)
    for turn in range(200):
        if not len(entries):
            return tables
        table, at = tables[turn % 2], _place(entries >> np.uint64(_RANK_BITS), turn % 2, bits)
        before = np.unique(table[at])
        table[at] = entries
        entries = np.append(entries[table[at] != entries], before[before != _FREE])
    return _two_tables(np.concatenate([entries, tables[tables != _FREE]]), bits + 1)


def _place(pairs: np.ndarray, table: int, bits: int) -> np.ndarray:
    return (pairs * _MIX[table] >> np.uint64(64 - bits)).view(np.int64)


class BytePairs:
    """The merges of a byte-level vocabulary."""

    def __init__(self, tokenizer):
        model = json.loads(tokenizer.to_str())["model"]
        vocabulary = tokenizer.get_vocab()
        #: The smallest type of number that holds all ids.
        self.kind = "<u2" if max(vocabulary.values(), default=0) < 1 << 16 else "<u4"
        #: Whether words can be merged here at all; the library knows further kinds of vocabularies.
        self.usable = model.get("type") == "BPE" and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "ignore_merges"))
        if not self.usable:
            return
        ids, suffix, signs = model["vocab"], model.get("end_of_word_suffix") or "", byte_signs()
        # Ids of single bytes, within a word and at its end.
        self.bytes = np.array([[ids.get(signs[b] + end, -1) for b in range(256)] for end in ("", suffix)], np.int64)
        merges = {(ids[a] << _ID_BITS) + ids[b]: (rank, ids[a + b]) for rank, (a, b) in enumerate(model["merges"])}
        self.usable = self.bytes.min() >= 0 and max(ids.values()) < _EMPTY and 0 < len(model["merges"]) < _NO_MERGE
        if not self.usable:
            return
        ranks, joined = np.array(list(merges.values()), np.int64).T
        self.joined = np.zeros(len(model["merges"]), np.int64)
        self.joined[ranks] = joined
        entries = (np.array(list(merges), np.uint64) << np.uint64(_RANK_BITS)) + ranks.astype(np.uint64)
        self.tables = _two_tables(entries, 17)
        self.bits = self.tables.shape[1].bit_length() - 1

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each merge; ``_NO_MERGE`` if there is none."""
        pairs = ((left << _ID_BITS) + right).view(np.uint64)
        wanted = pairs << np.uint64(_RANK_BITS)
        first, second = (self.tables[t][_place(pairs, t, self.bits)] ^ wanted for t in (0, 1))
        return np.minimum(np.minimum(first, second), np.uint64(_NO_MERGE)).view(np.int64)

    def merge(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one word after another, and how many each has. Words have 1 to ``LONGEST`` bytes."""
        offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
        text, sizes = np.frombuffer(words.buffers()[2], np.uint8), np.diff(offsets)
        order, found = np.argsort(sizes, kind="stable"), []
        counts = np.empty(len(sizes), np.int64)
        for at in range(0, len(order), _AT_ONCE):
            some = order[at : at + _AT_ONCE]
            ids, counts[some] = self._merge(text, offsets[some], sizes[some])
            found.append(ids)
        # Back from the order of lengths to that of the words.
        ends = np.cumsum(counts[order])
        begins = np.empty(len(sizes), np.int64)
        begins[order] = ends - counts[order]
        ids = np.concatenate(found)
        return ids[np.repeat(begins - (np.cumsum(counts) - counts), counts) + np.arange(len(ids))], counts

    def _merge(self, text: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # A row for each place in a word, a column for each word. A piece stays where it begins; the last row is empty.
        n, width = len(sizes), int(sizes[-1])
        place = np.arange(width + 1)[:, None]
        spelt = text[np.minimum(begins + place, len(text) - 1)]
        piece = np.where(place < sizes - 1, self.bytes[0][spelt], np.where(place == sizes - 1, self.bytes[1][spelt], _EMPTY))
        # Merges are told apart by rank, then place.
        merge = np.full((width + 1, n), _NO_MERGE << 6, np.int32)
        merge[:-1] = (self._ranks(piece[:-1], piece[1:]) << 6) + place[:-1]
        column = np.arange(n)
        after = (np.minimum(place + 1, width) * n + column).ravel()
        before = (np.where(place > 0, place - 1, width) * n + column).ravel()
        piece, flat = piece.ravel(), merge.ravel()
        while True:
            best = merge.min(axis=0)
            live = np.flatnonzero(best < _NO_MERGE << 6)
            if not len(live):
                break
            best = best[live]
            left = (best & 63) * n + live
            right, new = after[left], self.joined[best >> 6]
            end, start = after[right], before[left]
            piece[left], piece[right], flat[right] = new, _EMPTY, _NO_MERGE << 6
            after[left], before[end] = end, left
            flat[left] = (self._ranks(new, piece[end]) << 6) + (best & 63)
            flat[start] = (self._ranks(piece[start], new) << 6) + start // n
        held = piece.reshape(width + 1, n).T
        kept = held != _EMPTY
        return held[kept], kept.sum(axis=1)
