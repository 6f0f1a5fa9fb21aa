"""Token counts of whole texts, however long, as the tokenizer itself would count them.

Huge texts are cut into overlapping chunks, which tasks encode side by side. Two
neighbouring chunks are spliced where both start a word at the same place in their overlap. From
such a place on, both have the same tokens: a word's tokens depend only on the word, and
where it ends only on the text from its start. This holds away from the ends of the
chunks, where a word, a contraction or a special token could be cut, and where the character at
the place can't melt into the one before it. If an overlap holds no such place, the text is
cut anew with wider overlaps, in the end as one chunk.

In shorter texts, and for tokenizers that drop white space, words between spaces are counted
one by one, and of many texts at once each different word is encoded a single time.

Defined results: a null text is empty and has no tokens; repeated rows each get their
count; an empty table gives no rows. Special strings in a text count as the tokenizer's file has it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstats.llm.byte_pairs import BytePairs
from regstats.llm.packing import WordEncoder, in_parts
from regstats.sources.tables import ensure_checkpoint_dir

#: Characters of a chunk, and how far it reaches into the next one. Longer texts are huge.
CHUNK = 32_768
OVERLAP = 512
_TEXTS_AT_ONCE = 64


def _text_counter(tokenizer_file: str, pairs: BytePairs) -> Callable[[pa.Array], np.ndarray]:
    """Counts the tokens of whole texts."""
    encoder = WordEncoder(tokenizer_file, pairs)

    def count(texts: list[str]) -> list[int]:
        return [len(e.ids) for e in encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    if count([" \n"]) != [0]:  # tokens may hold white space
        return lambda texts: np.array([n for at in range(0, len(texts), _TEXTS_AT_ONCE) for n in count(texts.slice(at, _TEXTS_AT_ONCE).to_pylist())], np.int64)

    def by_words(texts: pa.Array) -> np.ndarray:
        words, ends = encoder.split(texts)
        sizes = pc.binary_length(encoder.encode(words.dictionary)).to_numpy() // np.dtype(encoder.kind).itemsize
        return np.diff(np.append(0, np.cumsum(sizes[words.indices.to_numpy()], dtype=np.int64))[ends], prepend=0)

    return by_words


def word_starts(tokenizer, text: str, margin: int, to_end: bool) -> tuple[int, dict[int, int]]:
    """The number of tokens, and where words start for certain: place in the text to place among the tokens."""
    found = tokenizer.encode(text, add_special_tokens=False)
    words, starts, last = found.word_ids, {}, None
    end = len(text) if to_end else len(text) - margin
    for token, ((place, _), word) in enumerate(zip(found.offsets, words)):
        # Combining marks and the later parts of a Hangul syllable belong to the character before them.
        if word != last and margin <= place < end and category(text[place])[0] != "M" and not "\u1160" <= text[place] <= "\u11ff":
            starts[place] = token
        last = word
    return len(found.ids), starts


def _chunks(texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """``digest``, ``part``, ``last`` and ``piece`` of every text, spread over tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, text in zip(batch["digest"], batch["text"]):
                text = text.as_py()
                parts = max(1, -(-(len(text) - overlap) // chunk))
                for part in range(parts):
                    piece = text[part * chunk : (part + 1) * chunk + overlap]
                    yield pa.RecordBatch.from_pydict({"digest": [digest.as_py()], "part": [part], "last": [part == parts - 1], "piece": [piece]})

    return texts.mapInArrow(run, "digest string, part long, last boolean, piece string").repartition("digest", "part")


def _spliced(chunks: DataFrame, tokenizer_file: str, chunk: int, overlap: int) -> DataFrame:
    """``digest`` and ``n_tokens`` of every text; null where two chunks have no common start of a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        margin = max([len(t.content) for t in tokenizer.get_added_tokens_decoder().values()], default=0) + 4
        for batch in batches:
            for row in range(batch.num_rows):
                digest, part, last, piece = (c[row].as_py() for c in batch.columns)
                tokens, starts = word_starts(tokenizer, piece, margin, last)
                # A chunk meets the one before it at cut ``part``, and the next one at ``part + 1``.
                before = [(p, t) for p, t in starts.items() if p < overlap] if part else None
                after = None if last else [(p - chunk, t) for p, t in starts.items() if p >= chunk]
                pairs = pa.map_(pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([digest] * 2), pa.array([part, part + 1]), pa.array([tokens if last else 0, 0]), pa.array([before, None], pairs), pa.array([None, after], pairs)],
                    ["digest", "cut", "n", "later", "earlier"],
                )

    kind = "digest string, cut long, n long, later map<long, long>, earlier map<long, long>"
    cuts = chunks.mapInArrow(run, kind).groupBy("digest", "cut").agg(
        F.sum("n").alias("n"), F.first("later", True).alias("later"), F.first("earlier", True).alias("earlier")
    )
    place = F.array_min(F.array_intersect(F.map_keys("earlier"), F.map_keys("later")))
    # Up to the splice the earlier chunk's tokens count, from there on the later one's.
    change = F.try_element_at("earlier", place) - F.try_element_at("later", place)
    is_cut = F.col("earlier").isNotNull() | F.col("later").isNotNull()
    each = cuts.select("digest", "n", is_cut.alias("is_cut"), F.when(is_cut, change).otherwise(0).alias("change"))
    return each.groupBy("digest").agg(F.when(F.every(F.col("change").isNotNull()), F.sum("n") + F.sum("change")).alias("n_tokens"))


def _huge_text_counts(texts: DataFrame, tokenizer_file: str, chunk: int, overlap: int) -> DataFrame:
    """``digest`` and ``n_tokens`` of different texts; overlaps grow where they were too short."""
    done = None
    while True:
        counted = _spliced(_chunks(texts, chunk, overlap), tokenizer_file, chunk, overlap).checkpoint()
        done = counted if done is None else done.where("n_tokens IS NOT NULL").unionByName(counted)
        left = counted.where("n_tokens IS NULL")
        if left.isEmpty():
            return done
        texts = texts.join(left.select("digest"), "digest", "left_semi")
        overlap *= 8
        chunk = max(chunk, 4 * overlap)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK, overlap: int = OVERLAP
) -> DataFrame:
    """``id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row. ``tokenizer_file`` is read by the tokenizers library."""
    from tokenizers import Tokenizer

    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    is_huge = F.char_length("text") > chunk + overlap
    pairs = BytePairs(Tokenizer.from_file(tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _text_counter(tokenizer_file, pairs)
        for batch in batches:
            for part in in_parts(batch, 1):
                yield pa.RecordBatch.from_arrays([part["id"], part["n_bytes"], pa.array(count(part["text"]))], ["id", "n_bytes", "n_tokens"])

    kind = f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long"
    short = rows.where(~is_huge).mapInArrow(run, kind)
    huge = rows.where(is_huge).withColumn("digest", F.sha2("text", 256))
    counts = _huge_text_counts(huge.select("digest", "text").dropDuplicates(["digest"]), tokenizer_file, chunk, overlap)
    return short.unionByName(huge.select("id", "n_bytes", "digest").join(counts, "digest").select("id", "n_bytes", "n_tokens"))
