"""Documents packed into training sequences beside others on the same subject.

Documents are dealt to shards of about ``SHARD_TOKENS`` tokens, and each shard has an
inverted BM25 index of all its words. The first unused document is the seed of a
sequence: the index returns its closest unused neighbours, and these fill the sequence up,
closest first. A document that does not fit is cut, and its rest opens the next
sequence, so every sequence but a shard's last is full. The last one is cut into sequences
whose lengths are powers of two, which need no padding.

Which shard a document goes to depends on a telling word: one that few other documents hold,
drawn so that documents with many rare words in common mostly draw the same one. How many
documents hold a word, and how long documents are, is counted over all of them. A word here is one of
``WORDS`` numbers that its tokens hash to, which bounds these counts.

Texts are encoded once, and their tokens stored, with the task's counts of words beside them. Of many
texts at once, each different word is encoded a single time. That gives the same
ids as encoding whole texts, as the tokens never reach across white space.

Defined results: a null text is empty and is packed as its end mark alone; repeated rows
are packed each on its own; an empty table gives no pieces; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstats.llm.byte_pairs import LONGEST, BytePairs
from regstats.sources.tables import scratch_folder

SEQUENCE = 4096
SHARD_TOKENS = 1_500_000
#: Bytes of text whose words are encoded together.
TEXT_AT_ONCE = 1 << 25
WORDS = 1 << 20
#: A telling word's documents are at most this share of a shard.
TELLING_SHARE = 1 / 8
_K1, _B = 1.2, 0.75
#: ASCII signs that may follow a word.
_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def _lists(ids: np.ndarray, counts: np.ndarray, kind: str) -> pa.BinaryArray:
    """Lists of ids that are laid one after another, each as bytes."""
    ids = ids.astype(kind)
    offsets = np.append(0, np.cumsum(counts) * ids.itemsize).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])


def in_parts(batch: pa.RecordBatch, texts: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, about ``TEXT_AT_ONCE`` bytes of the column ``texts`` at a time."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(texts)), 0).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // TEXT_AT_ONCE)) + 1
    for begin, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
        yield batch.slice(begin, end - begin)


class WordEncoder:
    """Token ids of texts, by way of their different words. Ids are held as bytes, in numbers of the type ``kind``."""

    def __init__(self, tokenizer_file: str, pairs: BytePairs | None = None):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.pairs = pairs or BytePairs(self.tokenizer)
        self.kind = self.pairs.kind

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """All words of some texts, and where each text's words end. A null text is empty."""
        words = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        return words.flatten().dictionary_encode(), words.offsets.to_numpy()[1:]

    def words(self, text: str) -> pa.DictionaryArray:
        return self.split(pa.array([text]))[0]

    def tokens(self, words: pa.DictionaryArray) -> np.ndarray:
        return flat_tokens(self.encode(words.dictionary).take(words.indices), self.kind)[0]

    def _by_library(self, words: pa.Array) -> pa.BinaryArray:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return _lists(np.fromiter(chain.from_iterable(found), np.int64, counts.sum()), counts, self.kind)

    def encode(self, words: pa.StringArray) -> pa.BinaryArray:
        """The ids of each word.

        Words that are one run of letters, with or without signs after it, are merged side by side:
        normalising such a word only lowers its case, and it is split nowhere but before the signs.
        """
        if not self.pairs.usable:
            return self._by_library(words)
        stems = pc.ascii_rtrim(words, _MARKS)
        plain = pc.and_not(pc.match_substring_regex(stems, r"^\pL+$"), pc.match_substring_regex(stems, "[\u0130\u03a3]"))
        low = pc.utf8_lower(stems.filter(plain)).dictionary_encode()
        known = pc.less_equal(pc.binary_length(low.dictionary), LONGEST)
        spelt = low.dictionary.to_pylist()
        if not is_normalized("NFC", "\n".join(spelt)):
            known = pc.and_(known, pa.array([is_normalized("NFC", w) for w in spelt]))
        if not pc.any(known).as_py():
            return self._by_library(words)
        plain = plain.to_numpy(zero_copy_only=False).copy()
        usable = known.take(low.indices)
        plain[plain] = usable.to_numpy(zero_copy_only=False)
        merged = _lists(*self.pairs.merge(low.dictionary.filter(known).cast(pa.binary())), self.kind)
        stem = (np.cumsum(known.to_numpy(zero_copy_only=False)) - 1)[low.indices.filter(usable).to_numpy()]
        signs = pc.replace_substring_regex(words.filter(pa.array(plain)), r"^\pL+", "").dictionary_encode()
        whole = pc.binary_join_element_wise(merged.take(pa.array(stem)), self._by_library(signs.dictionary).take(signs.indices), b"")
        rest = self._by_library(words.filter(pa.array(~plain)))
        order = np.where(plain, np.cumsum(plain) - 1, len(whole) + np.cumsum(~plain) - 1)
        return pa.concat_arrays([whole, rest]).take(pa.array(order))

    def texts(self, texts: pa.Array, end_id: int) -> pa.BinaryArray:
        """The ids of each text, with the end mark."""
        words, ends = self.split(texts)
        known = pa.concat_arrays([self.encode(words.dictionary), _lists(np.array([end_id]), np.array([1]), self.kind)])
        tokens = known.take(pa.array(np.insert(words.indices.to_numpy(), ends, len(known) - 1)))
        offsets = np.frombuffer(tokens.buffers()[1], np.int32)[np.append(0, ends + np.arange(1, len(ends) + 1))]
        return pa.BinaryArray.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), tokens.buffers()[2]])


def flat_tokens(texts: pa.BinaryArray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, and where each text ends."""
    texts = texts.cast(pa.binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    held = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return held.view(kind), (offsets[1:] - offsets[0]) // np.dtype(kind).itemsize


class WordNumbers:
    """Numbers the words of token sequences, by the tokens between two word ends."""

    def __init__(self, vocabulary: dict[str, int]):
        size = max(vocabulary.values()) + 1
        self.ends = np.zeros(size, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        if not self.ends.any():  # a vocabulary without word ends: each token is a word
            self.ends[:] = True
        self.sign, self.first = np.random.default_rng(0).integers(0, 1 << 63, (2, size), dtype=np.uint64)

    def of(self, tokens: np.ndarray, text_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words of texts that end with a mark, and how many words each text has."""
        last = text_ends - 1
        ends = self.ends[tokens]
        ends[last] = True
        begins = np.concatenate(([0], np.flatnonzero(ends)[:-1] + 1))
        number = (np.add.reduceat(self.sign[tokens], begins) + self.first[tokens[begins]]) % np.uint64(WORDS)
        return number.astype(np.int64), np.diff(np.searchsorted(begins, last, "right"), prepend=0)


class WordCounts:
    """In how many of all documents each word stands, and how many words a document has on average."""

    def __init__(self, held: np.ndarray, documents: int, mean_words: float):
        self.documents, self.mean_words = documents, max(mean_words, 1.0)
        self.rarity = np.log(1 + (documents - held + 0.5) / (held + 0.5)).astype(np.float32)
        self.held = held

    def telling(self, most: float) -> tuple[np.ndarray, np.ndarray]:
        """Each word's turn, and the words by turn. A document's telling word is the one whose turn comes first.

        Turns are drawn at random, early ones more likely for rare words; words of a single
        document, or of more than ``most``, come last.
        """
        wait = np.random.default_rng(1).exponential(size=len(self.held)) / self.rarity
        wait[(self.held < 2) | (self.held > most)] = np.inf
        order = np.argsort(wait, kind="stable")
        turn = np.empty(len(order), np.int64)
        turn[order] = np.where(np.isfinite(wait[order]), np.arange(len(order)), len(order))
        return turn, order


class LexicalIndex:
    """BM25 postings of a shard; a search scores all words and returns unused documents, closest first."""

    def __init__(self, words: np.ndarray, sizes: np.ndarray, counts: WordCounts):
        self.n = n = len(sizes)
        # One number for each word of each document, ordered by word, then document.
        pairs, times = np.unique(words * n + np.repeat(np.arange(n), sizes), return_counts=True)
        word, self.doc = pairs // n, pairs % n
        length = 1 - _B + _B * sizes / counts.mean_words
        self.weight = (counts.rarity[word] * times * (_K1 + 1) / (times + _K1 * length[self.doc])).astype(np.float32)
        begins = np.flatnonzero(np.diff(word, prepend=-1))
        self.begins, self.held = begins, np.diff(np.append(begins, len(word)))
        self.term = np.repeat(np.arange(len(begins)), self.held)
        order = np.argsort(self.doc, kind="stable")
        self.terms_of = np.split(self.term[order], np.cumsum(np.bincount(self.doc, minlength=n))[:-1])
        # Words of many documents are scored by a dense table, the others by their postings.
        common = np.flatnonzero(self.held > n / 16)
        self.column = np.full(len(begins), -1)
        self.column[common] = np.arange(len(common))
        self.table = np.zeros((n, len(common)), np.float32)
        dense = self.column[self.term] >= 0
        self.table[self.doc[dense], self.column[self.term[dense]]] = self.weight[dense]

    def scores(self, seed: int) -> np.ndarray:
        terms = self.terms_of[seed]
        column = self.column[terms]
        asked = np.zeros(self.table.shape[1], np.float32)
        asked[column[column >= 0]] = 1
        rare = terms[column < 0]
        held = self.held[rare]
        at = np.repeat(self.begins[rare] - (np.cumsum(held) - held), held) + np.arange(held.sum())
        return self.table @ asked + np.bincount(self.doc[at], self.weight[at], self.n)

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        score = self.scores(seed) * unused
        near = np.flatnonzero(score)
        return near[np.argsort(-score[near], kind="stable")]


class Sequences:
    """Pieces laid one after another; a full sequence starts the next."""

    def __init__(self, first_id: int):
        self.id, self.used, self.rows, self.open = first_id, 0, [], []

    def add(self, doc_id, tokens: np.ndarray) -> None:
        start = 0
        while start < len(tokens):
            taken = min(SEQUENCE - self.used, len(tokens) - start)
            self.open.append((doc_id, start, tokens[start : start + taken], len(tokens), self.id, self.used))
            start += taken
            self.used += taken
            if self.used == SEQUENCE:
                self.rows += self.open
                self.open, self.used, self.id = [], 0, self.id + 1

    def close(self) -> None:
        """Cuts what is left into sequences whose lengths are powers of two, longest first."""
        left, pieces = self.used, self.open
        self.open, self.used = [], 0
        room, used = (1 << left.bit_length() >> 1), 0
        for doc_id, start, tokens, total, _, _ in pieces:
            while len(tokens):
                taken = min(room - used, len(tokens))
                self.rows.append((doc_id, start, tokens[:taken], total, self.id, used))
                tokens, start, used, left = tokens[taken:], start + taken, used + taken, left - taken
                if used == room:
                    self.id, used, room = self.id + 1, 0, 1 << left.bit_length() >> 1

    def batch(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        columns = list(zip(*rows)) or [()] * 6
        types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        columns[2] = [t.astype("<u4").tobytes() for t in columns[2]]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
        )


def _pack_shard(ids: list, texts: list[np.ndarray], index: LexicalIndex, sequences: Sequences) -> Iterator[pa.RecordBatch]:
    """Lays every document down once."""
    unused = np.ones(len(ids), bool)
    for seed in range(len(ids)):
        if not unused[seed]:
            continue
        unused[seed] = False
        sequences.add(ids[seed], texts[seed])
        filling = sequences.id
        if sequences.used:
            for near in index.neighbours(seed, unused).tolist():
                unused[near] = False
                sequences.add(ids[near], texts[near])
                if sequences.id != filling:
                    break
        if len(sequences.rows) > 2000:
            yield sequences.batch()
    sequences.close()
    yield sequences.batch()


def _encoded(docs: DataFrame, tokenizer_file: str, end_id: int, pairs: BytePairs, numbers: WordNumbers) -> DataFrame:
    """``id`` and ``tokens`` of every row, with the end mark.

    Each task adds a row without tokens: in how many of its documents it found which ``words``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, held, documents, total = WordEncoder(tokenizer_file, pairs), np.zeros(WORDS, np.int64), 0, 0
        names, numbers_kind = ["id", "tokens", "words", "held"], pa.list_(pa.int64())
        for batch in batches:
            for part in in_parts(batch, 1):
                found, own = encoder.texts(part.column(1), end_id), []
                for at in range(0, len(found), 256):
                    texts = found.slice(at, 256)
                    words, sizes = numbers.of(*flat_tokens(texts, pairs.kind))
                    documents, total = documents + len(sizes), total + len(words)
                    each = np.sort(np.repeat(np.arange(len(sizes)) * WORDS, sizes) + words)
                    own.append(each[np.diff(each, prepend=-1) > 0] % WORDS)
                    none = pa.nulls(len(texts), numbers_kind)
                    yield pa.RecordBatch.from_arrays([part.column(0).slice(at, 256), texts, none, none], names)
                held += np.bincount(np.concatenate([np.zeros(0, np.int64), *own]), minlength=WORDS)
        words = np.flatnonzero(held)
        # After the words: the number of documents, and of words in all.
        sums = [np.append(words, [WORDS, WORDS + 1]), np.append(held[words], [documents, total])]
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), *(pa.array([x], numbers_kind) for x in sums)], names)

    return docs.mapInArrow(run, "id long, tokens binary, words array<long>, held array<long>")


def _word_counts(stored: DataFrame) -> WordCounts:
    """Counts over all documents: at most ``WORDS`` sums of the tasks' own counts reach the driver."""
    each = stored.where("words IS NOT NULL").select(F.explode(F.arrays_zip("words", "held")).alias("c"))
    sums = each.groupBy(F.col("c.words").alias("word")).agg(F.sum("c.held").alias("n")).toArrow()
    held = np.zeros(WORDS + 2, np.int64)
    held[sums["word"].to_numpy()] = sums["n"].to_numpy()
    return WordCounts(held[:WORDS], int(held[WORDS]), held[WORDS + 1] / max(held[WORDS], 1))


def pack(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 2) -> DataFrame:
    """One row per piece of a document: where it comes from, its token ids and where it went.

    ``ids`` are little-endian unsigned 32-bit numbers; ``doc_tokens`` counts the end mark.
    """
    from tokenizers import Tokenizer

    # What tasks need of the vocabulary is made once, not by each of them.
    tokenizer = Tokenizer.from_file(tokenizer_file)
    pairs, numbers = BytePairs(tokenizer), WordNumbers(tokenizer.get_vocab())
    kind = pairs.kind
    spark, path = docs.sparkSession, scratch_folder(docs.sparkSession, "tokens")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    _encoded(rows, tokenizer_file, end_id, pairs, numbers).write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    encoded = stored.where("tokens IS NOT NULL").select("id", "tokens")
    counts = _word_counts(stored)
    tokens = (encoded.agg(F.sum(F.octet_length("tokens"))).first()[0] or 0) // np.dtype(kind).itemsize
    shards = max(1, -int(-tokens // SHARD_TOKENS))
    turn, order = counts.telling(TELLING_SHARE * counts.documents / shards)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                words, sizes = numbers.of(*flat_tokens(part.column(1), kind))
                first = np.minimum.reduceat(turn[words], np.cumsum(sizes) - sizes)
                # A document without a telling word goes anywhere.
                anywhere = np.add.reduceat(words, np.cumsum(sizes) - sizes) + at + np.arange(len(sizes))
                word = np.where(first < WORDS, order[np.minimum(first, WORDS - 1)], anywhere)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array((word * 2654435761 % (1 << 32) * shards >> 32).astype(np.int32))], ["id", "tokens", "shard"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, shard = [], [], 0
        for batch in batches:
            if batch.num_rows:
                ids += batch.column(0).to_pylist()
                texts += [np.frombuffer(t, kind) for t in batch.column(1).to_pylist()]
                shard = batch.column(2)[0].as_py()
        if ids:
            index = LexicalIndex(*numbers.of(np.concatenate(texts), np.cumsum([len(t) for t in texts])), counts)
            yield from _pack_shard(ids, texts, index, Sequences(shard << 40))

    pieces = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
    return encoded.mapInArrow(dealt, "id long, tokens binary, shard int").repartitionById(shards, "shard").mapInArrow(packed, pieces)
