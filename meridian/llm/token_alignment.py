"""Which tokens of two tokenizers cover the same bytes.

A text is encoded with a byte-level BPE (A) and a SentencePiece BPE (B). For both,
a dictionary leads from the byte at which a token ends to the token's index. The
ends that both dictionaries hold cut the two lists of ids into groups over the
same bytes, and the two tokens that end a group are linked. Counted over all
documents, the links tell which id of A stands for which id of B.

Neither tokenizer joins anything across a space that follows a word, so texts are
aligned word by word, and frequent words are remembered.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meridian.llm.scratch import saved
from meridian.llm.words import WordMemory
from meridian.operators.joins import broadcast_if_bounded

# Counted pairs broadcast at most: about 50 MB.
_PAIR_BROADCAST_ROWS = 500_000
_BATCH_BYTES = 8_000_000
# Where both tokenizers start anew: before a space that follows something else, and
# between a letter and punctuation. After other white space the next word belongs to
# it, because a run of white space is split by what comes after it.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
_MARKS = r"!-/:-@\[-`{-~"
_WORD = re.compile(rf" ?[{_LETTERS}]++(?=[ {_MARKS}]|\Z)"
                   r"| *[^ ]+(?:(?<=[^\S ]|\u180e) +[^ ]*)*| +")
_JOINED = re.compile(rf"[^▁]▁|[{_LETTERS}][{_MARKS}]")


def common_ends(sizes_a: Iterable[int], sizes_b: Iterable[int]) -> list[tuple[int, int]]:
    """How many tokens of each list lie before every place where tokens of both end.
    ``sizes`` are the tokens' lengths in bytes, all above 0."""
    ends_a = {end: i for i, end in enumerate(accumulate(sizes_a), 1)}
    ends_b = {end: i for i, end in enumerate(accumulate(sizes_b), 1)}
    return [(ends_a[end], ends_b[end]) for end in sorted(ends_a.keys() & ends_b.keys())]


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the
    others, in order, as the characters from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    return {**{chr(byte): byte for byte in printable}, **{chr(256 + k): byte for k, byte in enumerate(others)}}


class TokenAligner:
    """Aligns texts for one pair of tokenizer files."""

    def __init__(self, byte_level_file: str, piece_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_file(byte_level_file)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        byte = _byte_of_character()
        self.bytes_a = {i: bytes(byte[c] for c in token) if set(token) <= byte.keys() else token.encode()
                        for token, i in self.a.get_vocab().items()}
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.vocab_size())))]
        if any(_JOINED.search(piece) for piece in map(self.b.id_to_piece, range(self.b.vocab_size()))
               if piece[0] != "<"):
            raise ValueError(f"{piece_file} has pieces that go beyond a word")
        self.space = [self.b.piece_to_id("▁")]
        self.numbers = list(map(str, range(max(*self.bytes_a, len(self.bytes_b)) + 1)))
        self.words = WordMemory(self._word)

    def _word(self, word: str) -> tuple[str, bytes, int, int] | None:
        """Groups as text, links (A's id times 2 ** 32 plus B's) and numbers of tokens of a
        word, with its leading space if it has one; None if its tokens don't spell it."""
        ids_a = self.a.encode(word, add_special_tokens=False).ids
        # The second tokenizer puts a space before what it is given.
        ids_b = (self.b.encode(word[1:]) or self.space) if word[0] == " " else self.b.encode("a" + word)[1:]
        spelt_a = [self.bytes_a[i] for i in ids_a]
        spelt_b = [self.bytes_b[i] for i in ids_b]
        if not b"".join(spelt_a) == b"".join(spelt_b) == word.encode():
            return None
        text_a, text_b = [self.numbers[i] for i in ids_a], [self.numbers[i] for i in ids_b]
        groups, links, a, b = [], [], 0, 0
        for i, j in common_ends(map(len, spelt_a), map(len, spelt_b)):
            groups.append(f"{','.join(text_a[a:i])}|{','.join(text_b[b:j])}")
            links.append(ids_a[i - 1] << 32 | ids_b[j - 1])
            a, b = i, j
        return ";".join(groups), array("q", links).tobytes(), len(ids_a), len(ids_b)

    def align(self, text: str | None) -> tuple[str, np.ndarray, int, int]:
        """Groups (``a1,a2|b1;a3|b2,b3``), links (A's id times 2 ** 32 plus B's), and the
        numbers of tokens of both. A text that is NULL or empty, or that the tokens of
        either don't spell exactly, has none."""
        words = [self.words[word] for word in _WORD.findall(f" {text}")] if text else []
        if not words or None in words:
            return "", np.zeros(0, np.int64), 0, 0
        groups, links, n_a, n_b = zip(*words, strict=True)
        return ";".join(groups), np.frombuffer(b"".join(links), np.int64), sum(n_a), sum(n_b)


_aligners: dict[tuple[str, str], TokenAligner] = {}


def _aligner(*files: str) -> TokenAligner:
    """One per worker process, so that later tasks profit from earlier ones."""
    if files not in _aligners:
        _aligners[files] = TokenAligner(*files)
    return _aligners[files]


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """A row per document: id, n_a and n_b (tokens), groups (as text, see
    ``TokenAligner.align``), links (each distinct pair ``a * 2 ** 32 + b`` of linked
    ids) and times (how often each occurs in the document)."""
    for file in (byte_level_file, piece_file):
        docs.sparkSession.sparkContext.addFile(file)
    names = os.path.basename(byte_level_file), os.path.basename(piece_file)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    fields = ["id", "n_a", "n_b", "groups", "links", "times"]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*map(SparkFiles.get, names))
        rows, size = [], 0

        def batch_of(kind: pa.DataType) -> pa.RecordBatch:
            ids, n_a, n_b, groups, links, times = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, kind), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()),
                 pa.array(groups, pa.string()), pa.array(links, pa.list_(pa.int64())),
                 pa.array(times, pa.list_(pa.int64()))], fields)

        for batch in batches:
            for name, text in zip(*batch.columns, strict=True):
                groups, links, n_a, n_b = aligner.align(text.as_py())
                rows.append((name.as_py(), n_a, n_b, groups, *np.unique(links, return_counts=True)))
                size += len(groups) + 8 * len(links)
                if size > _BATCH_BYTES:
                    yield batch_of(batch.schema.types[0])
                    rows, size = [], 0
            if rows:
                yield batch_of(batch.schema.types[0])
                rows, size = [], 0

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(aligned, f"id {kind}, n_a long, n_b long, groups string, links array<long>, "
                                      "times array<long>").withColumnRenamed("id", id_col)


def linked_ids(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all documents: link, count, and best
    (whether no other id of A is linked with this id of B more often)."""
    pairs = aligned.select(F.explode(F.arrays_zip("links", "times")).alias("x")).groupBy(
        F.col("x.links").alias("link")).agg(F.sum("x.times").alias("count"))
    # At most as many rows for an id of B as A has ids.
    same_b = Window.partitionBy(F.col("link").bitwiseAND(2 ** 32 - 1))
    return pairs.withColumn("best", F.col("count") == F.max("count").over(same_b))


def rate_links(aligned: DataFrame) -> DataFrame:
    """The rows of ``align_tokens`` with n_links, n_best (links whose ids are each
    other's best over all documents, seen from B) and count_sum (how often the
    pairs of the links are linked in all documents, summed over the links)."""
    rows = saved(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    pairs = saved(linked_ids(rows), "links")
    rated = rows.select("_row", F.explode(F.arrays_zip("links", "times")).alias("x")) \
        .select("_row", F.col("x.links").alias("link"), F.col("x.times").alias("times")) \
        .join(broadcast_if_bounded(pairs, _PAIR_BROADCAST_ROWS), "link") \
        .groupBy("_row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                             F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    return rows.join(rated, "_row", "left").drop("_row").withColumns({
        "n_links": F.aggregate("times", F.lit(0).cast("long"), lambda a, b: a + b),
        "n_best": F.coalesce("n_best", F.lit(0)), "count_sum": F.coalesce("count_sum", F.lit(0))})
