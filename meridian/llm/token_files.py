"""Token ids in directly addressable files.

An id is split into 8-bit chunks. Level 0 holds the lowest chunk of every id
and one bit each that tells whether more chunks follow; level 1 holds the next
chunk of those that continue, and so on. A directory counts the set bits before
every 512th, so the place of an id's next chunk is found by counting at most 512
bits: any token can be read alone, without decoding a block, and frequent small
ids take 9 bits.

Files are Parquet tables with one row per segment of about a million tokens, in
ascending order of document id: Spark commits them as a whole and any task can
read them from shared storage. A segment holds whole documents.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meridian.llm.words import WordMemory
from meridian.settings import scratch_path

_BLOCK = 512
_ONES = np.array([bin(x).count("1") for x in range(256)], np.uint32)
_LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
_LEVELS_DDL = "array<struct<chunks: binary, more: binary, ranks: binary>>"


def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of ``ids`` (unsigned 32-bit), from the lowest chunk up."""
    levels, rest = [], np.asarray(ids, np.uint32)
    while True:
        more = rest > 255
        packed = np.packbits(more, bitorder="little")
        blocks = np.add.reduceat(_ONES[packed], np.arange(0, len(packed), _BLOCK // 8)) \
            if len(packed) else np.zeros(0, np.uint32)
        ranks = np.concatenate(([0], np.cumsum(blocks)[:-1])) if len(blocks) else blocks
        levels.append({"chunks": (rest & 255).astype(np.uint8).tobytes(), "more": packed.tobytes(),
                       "ranks": ranks.astype("<u4").tobytes()})
        if not more.any():
            return levels
        rest = rest[more] >> 8


def token_at(levels: list[dict[str, bytes]], place: int) -> int:
    """The id at one place, from one chunk and one count per level."""
    value = 0
    for k, level in enumerate(levels):
        value |= level["chunks"][place] << (8 * k)
        byte, bit = divmod(place, 8)
        if not level["more"][byte] >> bit & 1:
            break
        block = place // _BLOCK
        before = level["more"][block * _BLOCK // 8:byte]
        place = int.from_bytes(level["ranks"][4 * block:4 * block + 4], "little") \
            + int.from_bytes(before, "little").bit_count() \
            + (level["more"][byte] & ((1 << bit) - 1)).bit_count()
    return value


def decode_levels(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.zeros(0, np.uint32)
    for level in reversed(levels):
        chunks = np.frombuffer(level["chunks"], np.uint8).astype("<u4")
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(chunks), bitorder="little")
        chunks[more.astype(bool)] |= ids << 8
        ids = chunks
    return ids


class TextEncoder:
    """Ids of texts as little-endian bytes, remembered by word.

    The tokenizer must drop white space and never join across it, as those with
    word ends do. Most words recur, so the library sees each only now and then."""

    # Punctuation is a word of its own after a letter that stays one letter in lower case.
    _ENDING = re.compile(r"(.*[A-Za-zÀ-ÖØ-öø-ÿ])([.,;:!?|()]+)", re.DOTALL)
    _PLAIN = re.compile(r"[a-z]+")

    def __init__(self, tokenizer: Tokenizer, most_words: int = 400_000):
        self.tokenizer = tokenizer
        self.words = WordMemory(self._word, most_words)

    def _word(self, coded: bytes) -> bytes:
        word = coded.decode()
        lower = word.lower() if word.isascii() else word
        if "<|" not in word and "|>" not in word:
            if parts := self._ENDING.fullmatch(lower):
                return self.words[parts[1].encode()] + self.words[parts[2].encode()]
            if self._PLAIN.fullmatch(lower):  # neither normalised nor split
                return array("I", [t.id for t in self.tokenizer.model.tokenize(lower)]).tobytes()
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, text: bytes) -> bytes:
        """``text`` is UTF-8, which Python splits at ASCII white space only."""
        return b"".join(map(self.words.__getitem__, text.split()))


_encoders: dict[str, TextEncoder] = {}


def _encoder(path: str, content: str) -> TextEncoder:
    """One per worker process, so that later tasks profit from earlier ones."""
    key = f"{path}:{zlib.crc32(content.encode())}"
    if key not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders[key] = TextEncoder(Tokenizer.from_str(content))
    return _encoders[key]


def _segments(documents: Iterable[tuple[object, bytes]], kind: pa.DataType,
              segment_tokens: int) -> Iterator[pa.RecordBatch]:
    """A row for each segment of (id, token bytes) documents."""
    part = TaskContext.get().partitionId() if TaskContext.get() else 0
    names, texts, size, number = [], [], 0, 0

    def row() -> pa.RecordBatch:
        lengths = [len(x) // 4 for x in texts]
        levels = encode_levels(np.frombuffer(b"".join(texts), "<u4"))
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([number], pa.int32()),
             pa.array([sum(lengths)], pa.int64()), pa.array([names], pa.list_(kind)),
             pa.array([lengths], pa.list_(pa.int64())), pa.array([levels], pa.list_(_LEVEL))],
            ["part", "segment", "n_tokens", "ids", "lengths", "levels"])

    for name, tokens in documents:
        names.append(name)
        texts.append(tokens)
        size += len(tokens) // 4
        if size >= segment_tokens:
            yield row()
            names, texts, size, number = [], [], 0, number + 1
    if names:
        yield row()


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1,
                      id_col: str = "doc_id", text_col: str = "text",
                      segment_tokens: int = 1_000_000) -> None:
    """Encode whole texts, append ``end_id`` to each, and write the ids to the new
    folder ``path`` in ascending order of ``id_col``. NULL counts as an empty
    text; documents without an id come first; repeated rows are all written."""
    with open(tokenizer_file, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()
    # Texts are sorted before they are encoded: they compress better than ids,
    # and finding the range boundaries must not encode everything a first time.
    ordered = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")) \
        .repartitionByRange("id").sortWithinPartitions("id")
    kind = ordered.schema["id"].dataType.simpleString()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file, content.value)
        first = next(batches, None)
        if first is None:
            return

        def documents() -> Iterator[tuple[object, bytes]]:
            batch = first
            while batch is not None:
                for name, text in zip(batch.column(0), batch.column(1), strict=True):
                    yield name.as_py(), encoder.encode(text.as_py() or b"") + end
                batch = next(batches, None)

        yield from _segments(documents(), first.column(0).type, segment_tokens)

    ordered.mapInArrow(encoded, f"part int, segment int, n_tokens long, ids array<{kind}>, "
                                f"lengths array<long>, levels {_LEVELS_DDL}") \
        .write.option("compression", "zstd").parquet(path)


def read_token_index(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """A row per document of the files: id, start (tokens of all documents
    before it), n_tokens, ids_crc32 (of its ids as little-endian 32-bit)."""
    files = spark.read.parquet(path)
    # A running sum in two steps: over the segments of a part, and over the
    # parts, of which there are as many as partitions were written.
    inside = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = files.select("part", "segment", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n")) \
        .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    starts = sizes.join(parts, "part").select(
        "part", "segment",
        (F.col("part_start") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).alias("base"))

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, segment, ids, lengths, levels in zip(*batch.columns, strict=True):
                data = decode_levels(levels.as_py()).tobytes()
                n = np.array(lengths.as_py(), np.int64)
                ends = np.cumsum(n)
                sums = [zlib.crc32(data[4 * (e - k):4 * e]) for k, e in zip(n, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array(np.full(len(n), part.as_py(), np.int32)),
                     pa.array(np.full(len(n), segment.as_py(), np.int32)), pa.array(ends - n),
                     pa.array(n), pa.array(sums, pa.int64())],
                    ["id", "part", "segment", "offset", "n_tokens", "ids_crc32"])

    kind = files.schema["ids"].dataType.elementType.simpleString()
    rows = files.select("part", "segment", "ids", "lengths", "levels").mapInArrow(
        checked, f"id {kind}, part int, segment int, offset long, n_tokens long, ids_crc32 long")
    return rows.join(starts, ["part", "segment"]).select(
        F.col("id").alias(id_col), (F.col("base") + F.col("offset")).alias("start"),
        "n_tokens", "ids_crc32")


def token_index(docs: DataFrame, tokenizer_file: str, end_id: int = 1, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Write the token files of ``docs`` to a fresh shared folder and index them."""
    path = scratch_path(docs.sparkSession, "tokens")
    write_token_files(docs, path, tokenizer_file, end_id, id_col, text_col)
    return read_token_index(docs.sparkSession, path, id_col)
