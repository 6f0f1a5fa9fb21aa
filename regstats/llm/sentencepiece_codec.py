"""Encoding with a SentencePiece BPE vocabulary, with seeded merge-dropout, and decoding.

Merges are taken from an agenda, best score first, leftmost among equals. A candidate may
be skipped: a hash keyed by the seed, the document, the segment's place in the text and the place of the
merge decides. So every occurrence of a word draws anew, and the same call always gives
the same pieces, on any executor. Skipped merges leave smaller pieces, and every
segmentation decodes to the same text. Without dropout the ids are those of the SentencePiece library.

No piece reaches across the start of a word, so texts are cut into words with their
leading spaces. What becomes of a word depends only on which of its merges are skipped. A
task therefore keeps the pieces for each word and set of skipped merges that it has met,
with the merges that led there. An occurrence that skips none of these has these pieces; one
that skips some goes on to the set with the first of them added. New words of
up to ``SHORT`` characters are merged side by side, a step of each agenda at a time;
longer ones have an agenda of their own.

Characters outside the vocabulary become byte pieces. So does the sign U+2581, which
stands for a space inside pieces; texts that hold it therefore also decode to themselves.

Defined results: null stays null in both directions; an empty text has no ids; rows with a
null id draw alike; repeated rows get equal ids.
"""

from __future__ import annotations

import re
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regstats.llm.arrow_columns import with_arrow_column

#: Cases of words and skipped merges that a task keeps before it starts anew.
KNOWN_CASES = 400_000
_SPACE = "▁"
_SEGMENT = re.compile(r"\n| *[^ \n]+| +")
#: Longest segment that is merged side by side with others.
SHORT = 40
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def _merge_code(place, length):
    """One number for a merge: where its piece begins in the segment, and how long it is."""
    return (place << 32) + length


class Lists:
    """Lists of whole numbers, laid one after another; grows by doubling."""

    def __init__(self):
        self.values, self.ends, self.n = np.zeros(1 << 16, np.int64), np.zeros(1 << 12, np.int64), 0

    def add(self, values: np.ndarray, sizes: np.ndarray) -> None:
        """Adds lists that are laid one after another in ``values``."""
        start = self.ends[self.n - 1] if self.n else 0
        ends = start + np.cumsum(sizes)
        while ends[-1] > len(self.values):
            self.values = np.append(self.values, np.zeros_like(self.values))
        while self.n + len(sizes) > len(self.ends):
            self.ends = np.append(self.ends, np.zeros_like(self.ends))
        self.values[start : ends[-1]] = values
        self.ends[self.n : self.n + len(sizes)] = ends
        self.n += len(sizes)

    def places(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the values of some lists stand, in a row, and how many each has."""
        begins = np.where(which > 0, self.ends[which - 1], 0)
        sizes = self.ends[which] - begins
        return np.repeat(begins - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum()), sizes


def _vocabulary(model_file: str):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    pieces = [model.id_to_piece(i) for i in range(size)]
    special = [model.is_control(i) or model.is_unknown(i) for i in range(size)]
    return model, pieces, special, [model.is_byte(i) for i in range(size)]


def piece_bytes(model_file: str) -> list[bytes]:
    """What each piece stands for."""
    _, pieces, special, byte = _vocabulary(model_file)
    return [b"" if special[i] else bytes([int(p[3:5], 16)]) if byte[i] else p.replace(_SPACE, " ").encode() for i, p in enumerate(pieces)]


def decoded(ids: list[int], raw: list[bytes]) -> str:
    return b"".join(map(raw.__getitem__, ids)).decode("utf-8", "replace")[1:]


def decoded_column(column: pa.ListArray, raw: pa.Array) -> pa.Array:
    """The text of each list of piece ids; null for null. ``raw`` has the bytes of every piece."""
    flat = raw.take(column.flatten())
    counts = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
    ends = np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))
    _, offsets, held = flat.buffers()
    places = np.frombuffer(offsets, np.int64)[ends].tolist() if len(flat) else [0] * len(ends)
    held = memoryview(held or b"")
    texts = [str(held[begin:end], "utf-8", "replace")[1:] for begin, end in zip(places, places[1:])]
    return pa.array(texts, pa.string(), mask=column.is_null().to_numpy(zero_copy_only=False))


class PieceCodec:
    """A SentencePiece BPE vocabulary and the segments encoded so far."""

    def __init__(self, model_file: str, dropout: float = 0.0, seed: int = 0):
        model, pieces, special, byte = _vocabulary(model_file)
        self.ids = {p: i for i, p in enumerate(pieces) if not (special[i] or byte[i])}
        self.scores = {p: model.get_score(i) for p, i in self.ids.items()}
        self.bytes = {int(pieces[i][3:5], 16): i for i in range(len(pieces)) if byte[i]}
        self.limit, self.seed = int(dropout * (1 << 32)), seed
        self.forget()

        # For merging side by side. A character without a piece has the number size + code point.
        self.size = len(pieces)
        self.of_char = np.arange(0x110000, dtype=np.int64) + self.size
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = i
        self.of_char[ord(" ")], self.of_char[ord(_SPACE)] = self.of_char[ord(_SPACE)], self.size + ord(_SPACE)
        halves = [(self.ids[p[:k]], self.ids[p[k:]], i) for p, i in self.ids.items() for k in range(1, len(p)) if p[:k] in self.ids and p[k:] in self.ids]
        table = np.array(halves or [(0, 0, 0)], np.int64)
        pairs = table[:, 0] * self.size + table[:, 1]
        order = np.argsort(pairs)
        self.pairs, self.joined = pairs[order], table[order, 2]
        self.score_of = np.array([model.get_score(i) for i in range(self.size)], np.float32)

        # What two single characters make has a table of its own; number 0 makes nothing.
        single = self.of_char[self.of_char < self.size]
        self.char_number = np.zeros(self.size, np.int32)
        self.char_number[single] = np.arange(1, len(single) + 1)
        self.char_joined = np.zeros((len(single) + 1, len(single) + 1), np.int32)
        self.char_score = np.full(self.char_joined.shape, -np.inf, np.float32)
        left, right = self.char_number[self.pairs // self.size], self.char_number[self.pairs % self.size]
        both = (left > 0) & (right > 0)
        self.char_joined[left[both], right[both]] = self.joined[both]
        self.char_score[left[both], right[both]] = self.score_of[self.joined[both]]

    def forget(self) -> None:
        """Drops all cases: words with their skipped merges."""
        self.words: dict[str, int] = {}
        self.cases: list[tuple[str, tuple[int, ...]]] = []
        self.merges, self.pieces = Lists(), Lists()
        self.further = np.full(len(self.merges.values), -1)  # for each merge of a case, the case that skips it too

    def encode(self, text: str, key: int = 0) -> list[int]:
        return self.encode_all([text], [key])[0].tolist()

    def encode_all(self, texts: list[str], keys: list[int]) -> list[np.ndarray]:
        """Piece ids of every text; ``keys`` tell the documents apart."""
        if len(self.cases) >= KNOWN_CASES:
            self.forget()
        cut = [_SEGMENT.findall(" " + text) if text else [] for text in texts]
        sizes = np.array([len(c) for c in cut], np.int64)
        flat = [segment for segments in cut for segment in segments]
        if not flat:
            return [np.zeros(0, np.int64) for _ in texts]
        new = list(dict.fromkeys(s for s in flat if s not in self.words))
        self.words.update(zip(new, self._learn([(s, ()) for s in new]).tolist()))
        case = np.fromiter(map(self.words.__getitem__, flat), np.int64, len(flat))
        if self.limit:
            text_key = _mixed(np.array(keys, np.int64).view(np.uint64) + np.uint64(self.seed & ((1 << 64) - 1)))
            place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            self._drop(case, _mixed(np.repeat(text_key, sizes) + place.astype(np.uint64)))
        places, counts = self.pieces.places(case)
        ends = np.concatenate(([0], np.cumsum(counts)))[np.cumsum(sizes)]
        return np.split(self.pieces.values[places], ends[:-1])

    def _drop(self, case: np.ndarray, key: np.ndarray) -> None:
        """Moves each occurrence on until it skips none of the merges of its case."""
        left = np.arange(len(case))
        while len(left):
            places, counts = self.merges.places(case[left])
            row = np.repeat(np.arange(len(left)), counts)
            draws = _mixed(key[left][row] ^ self.merges.values[places].view(np.uint64)) >> np.uint64(32)
            skipped = np.flatnonzero(draws < np.uint64(self.limit))
            first = skipped[np.diff(row[skipped], prepend=-1) > 0]
            left, places = left[row[first]], places[first]
            unknown = np.flatnonzero(self.further[places] < 0)
            new, which = np.unique(places[unknown], return_index=True)
            parents = [self.cases[c] for c in case[left[unknown[which]]].tolist()]
            numbers = self._learn([(s, (*own, m)) for (s, own), m in zip(parents, self.merges.values[new].tolist())])
            self.further[new] = numbers
            case[left] = self.further[places]

    def _learn(self, cases: list[tuple[str, tuple[int, ...]]]) -> np.ndarray:
        """Merges new cases and returns their numbers."""
        sizes = np.fromiter((len(s) for s, _ in cases), np.int64, len(cases))
        order = np.argsort(sizes, kind="stable")
        numbers = np.empty(len(cases), np.int64)
        numbers[order] = np.arange(len(self.cases), len(self.cases) + len(cases))
        cases = [cases[i] for i in order.tolist()]
        self.cases += cases
        short = int((sizes <= SHORT).sum())
        for at in range(0, short, 3000):  # few enough to stay in the processor's cache
            merges, pieces = self._merge_side_by_side(cases[at : min(at + 3000, short)])
            self.merges.add(*merges)
            self.pieces.add(*pieces)
        for case in cases[short:]:
            for lists, found in zip((self.merges, self.pieces), self._merge(*case)):
                lists.add(np.array(found, np.int64), np.array([len(found)]))
        if len(self.further) < len(self.merges.values):
            self.further = np.append(self.further, np.full(len(self.merges.values) - len(self.further), -1))
        return numbers

    def _candidates(self, left, right, place, length, skipped):
        """The piece that two neighbours would make, and its score; none if skipped or unknown."""
        pair = np.where((left < self.size) & (right < self.size), left * self.size + right, -1)
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        found = self.pairs[at] == pair
        for column in skipped.T:
            found &= _merge_code(place, length) != column
        piece = self.joined[at]
        return piece, np.where(found, self.score_of[piece], -np.inf).astype(np.float32)

    def _merge_side_by_side(self, cases: list[tuple[str, tuple[int, ...]]]) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
        """Merges and pieces of short segments, each with how many a segment has.

        In each round, every segment takes its best merge.
        """
        sizes = np.array([len(s) for s, _ in cases])
        n, width = len(cases), int(sizes.max())
        codes = np.array([s for s, _ in cases], f"<U{width}").view(np.uint32).reshape(n, width)
        most = max(len(own) for _, own in cases)
        skipped = np.array([(*own, *(-1,) * (most - len(own))) for _, own in cases], np.int64).reshape(n, most)
        # A symbol stays in the column where it begins. The last column is empty, and so are those of taken symbols.
        empty, columns, first = self.size + 0x110000, np.arange(width + 1), np.arange(n) * (width + 1)
        piece = np.full((n, width + 1), empty)
        piece[:, :-1] = np.where(columns[:-1] < sizes[:, None], self.of_char[codes], empty)
        joined, score = np.zeros((n, width + 1), np.int64), np.full((n, width + 1), -np.inf, np.float32)
        number = np.where(piece < self.size, self.char_number[np.minimum(piece, self.size - 1)], 0)
        pair = number[:, :-1] * self.char_joined.shape[1] + number[:, 1:]
        joined[:, :-1], score[:, :-1] = self.char_joined.ravel()[pair], self.char_score.ravel()[pair]
        row, which = np.nonzero((skipped & 0xFFFFFFFF) == 2)
        score[row, skipped[row, which] >> 32] = -np.inf
        after = (first[:, None] + np.minimum(columns + 1, sizes[:, None])).ravel()
        before = (first[:, None] + np.where(columns > 0, columns - 1, width)).ravel()
        piece, joined = piece.ravel(), joined.ravel()
        taken = np.full((n, width), -1)
        rows, step = np.arange(n), 0
        while True:
            best = score.argmax(axis=1)
            live = score[np.arange(len(rows)), best] > -np.inf
            if not live.all():
                rows, first, score, skipped, best = (x[live] for x in (rows, first, score, skipped, best))
            if not len(rows):
                break
            each, left = np.arange(len(rows)), first + best
            right = after[left]
            end = after[right]
            taken[rows, step] = _merge_code(best, end - left)
            step += 1
            piece[left], piece[right] = joined[left], empty
            after[left], before[end] = end, left
            score[each, right - first] = -np.inf
            for a in (before[left], left):  # the new piece with its left and its right neighbour
                b = after[a]
                joined[a], score[each, a - first] = self._candidates(piece[a], piece[b], a - first, after[b] - a, skipped)
        held = (piece < empty).reshape(n, width + 1)
        pieces, sizes = piece[held.ravel()], held.sum(axis=1)
        unknown = np.flatnonzero(pieces >= self.size)
        if len(unknown):  # characters without a piece become the pieces of their bytes
            spelt = [self._byte_ids(chr(p - self.size)) for p in pieces[unknown].tolist()]
            more = np.array([len(b) for b in spelt]) - 1
            np.add.at(sizes, np.repeat(np.arange(n), held.sum(axis=1))[unknown], more)
            parts = np.split(pieces, np.ravel(np.column_stack([unknown, unknown + 1])))
            parts[1::2] = [np.array(b, np.int64) for b in spelt]
            pieces = np.concatenate(parts)
        return (taken[taken >= 0], (taken >= 0).sum(axis=1)), (pieces, sizes)

    def _byte_ids(self, char: str) -> list[int]:
        return [self.bytes[b] for b in char.encode()]

    def _merge(self, segment: str, skipped: tuple[int, ...]) -> tuple[list[int], list[int]]:
        """Merges and pieces of one segment, in the order of the agenda."""
        symbols = [_SPACE if c == " " else "\0" + c if c == _SPACE else c for c in segment]
        n, scores, taken = len(symbols), self.scores, []
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(-scores[p], i, p) for i in range(n - 1) if (p := symbols[i] + symbols[i + 1]) in scores]
        heapify(agenda)
        while agenda:
            _, i, piece = heappop(agenda)
            j = after[i]
            if j >= n or symbols[i] is None or symbols[i] + symbols[j] != piece:
                continue  # one side has changed since
            code = _merge_code(i, len(piece))
            if code in skipped:
                continue
            taken.append(code)
            symbols[i], symbols[j] = piece, None
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (p := piece + symbols[k]) in scores:
                    heappush(agenda, (-scores[p], i, p))
            h = before[i]
            if h >= 0 and (p := symbols[h] + piece) in scores:
                heappush(agenda, (-scores[p], h, p))
        ids, out = self.ids, []
        for piece in symbols:
            if piece is None:
                continue
            if piece in ids:
                out.append(ids[piece])
            else:
                out += self._byte_ids(piece if len(piece) == 1 else piece[1:])
        return taken, out


def encode_pieces(
    docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """``docs`` with ``piece_ids``, the ids of each text's pieces."""

    def convert():
        codec = PieceCodec(model_file, dropout, seed)

        def one(column: pa.Array) -> pa.Array:
            texts, found = column.field(1).to_pylist(), []
            keys = column.field(0).to_pylist()
            for at in range(0, len(texts), 64):
                found += codec.encode_all([t or "" for t in texts[at : at + 64]], keys[at : at + 64])
            return pa.array([None if t is None else i.astype(np.int32) for t, i in zip(texts, found)], pa.list_(pa.int32()))

        return one

    source = F.struct(F.xxhash64(id_col).alias("key"), F.col(text_col).cast("string").alias("text"))
    return with_arrow_column(docs, "piece_ids", T.ArrayType(T.IntegerType()), source, convert)


def decode_pieces(encoded: DataFrame, model_file: str, ids_col: str = "piece_ids", text_col: str = "decoded") -> DataFrame:
    """``encoded`` with ``text_col``, the text that each row's piece ids stand for."""

    def convert():
        raw = pa.array(piece_bytes(model_file), pa.large_binary())
        return lambda column: decoded_column(column, raw)

    return with_arrow_column(encoded, text_col, T.StringType(), F.col(ids_col), convert)
