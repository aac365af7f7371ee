"""Finds short benchmark items inside long documents.

MinHash compares sets of like size, but an item is far smaller than a document
that contains it. So items are partitioned by size, and each class is searched
in windows of a document that are at most four times as long as its items: the
document's shingles are cut into blocks, the MinHash values of a block of 2n
shingles come from its two halves, and a window is two adjacent blocks. An item
that lies in the document lies in such a window, with a Jaccard similarity of
0.25 or more, and then shares at least one of 48 values with it with
probability 0.999998. Every candidate is verified by its exact shingle containment in the
whole document.

Items of up to three shingles are too small even for the smallest window, so their
shingles are looked up as they are. An item shorter than a shingle is looked up as
one sequence of words.

Documents stay in their partitions; nothing is shuffled. Items are read in
blocks of bounded size, each sent to all tasks, so any number of them fits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.scratch import without_ids
from meridian.llm.shingles import MinHasher, shingle_sequence, word_hashes

_SMALLEST_BLOCK = 8
_FEW_SHINGLES = 3
_HASHES = 48
_SLAB = 4096  # shingles hashed at once
_TABLE_BITS = 20


class ItemIndex:
    """MinHash values of items by size class, with each item's shingles."""

    def __init__(self, items: list[tuple[object, bytes]], words: int):
        self.words, self.hasher = words, MinHasher(_HASHES, seed=3)
        self.items: list[tuple[object, np.ndarray]] = []
        classes: dict[int, list[tuple[int, np.ndarray]]] = {}
        small: dict[int, list[tuple[int, int]]] = {}
        for name, text in items:
            hashes = word_hashes(text)
            if not len(hashes):
                continue
            sequence = shingle_sequence(hashes, words)
            distinct = np.unique(sequence)
            if len(distinct) <= _FEW_SHINGLES:
                small.setdefault(min(len(hashes), words), []).extend(
                    (x, len(self.items)) for x in distinct.tolist())
                self.items.append((name, distinct))
                continue
            level = max(0, int(np.ceil(np.log2(len(sequence) / _SMALLEST_BLOCK))))
            classes.setdefault(level, []).append((len(self.items), self.signature(sequence)))
            self.items.append((name, distinct))
        # By the number of words in a shingle: sorted shingles and their items.
        self.small = {}
        for width, pairs in small.items():
            values, owners = zip(*sorted(pairs), strict=True)
            self.small[width] = np.array(values, np.uint64), np.array(owners)
        self.levels = {}
        for level, found in classes.items():
            values = np.concatenate([x for _, x in found])
            owners = np.repeat([k for k, _ in found], _HASHES)
            order = np.argsort(values)
            values = values[order]
            table = np.zeros(1 << _TABLE_BITS, bool)
            table[values >> np.uint64(64 - _TABLE_BITS)] = True
            self.levels[level] = table, values, owners[order]

    def numbered(self, minima: np.ndarray) -> np.ndarray:
        """Values with the number of their hash function in the lowest bits."""
        return (minima & ~np.uint64(63)) | np.arange(_HASHES, dtype=np.uint64)

    def signature(self, sequence: np.ndarray) -> np.ndarray:
        return self.numbered(self.hasher.minima(sequence))

    def candidates(self, sequence: np.ndarray) -> set[int]:
        """Items that share a value with a window of their size class."""
        blocks = []
        for i in range(0, len(sequence), _SLAB):
            part = self.hasher.values(sequence[i:i + _SLAB])
            blocks.append(np.minimum.reduceat(part, np.arange(0, len(part), _SMALLEST_BLOCK)))
        minima, found = np.concatenate(blocks), set()
        for level in range(max(self.levels) + 1):
            if level:
                minima = np.minimum.reduceat(minima, np.arange(0, len(minima), 2))
            if level in self.levels:
                table, values, owners = self.levels[level]
                windows = np.minimum(minima[:-1], minima[1:]) if len(minima) > 1 else minima
                shown = self.numbered(windows).ravel()
                shown = shown[table[shown >> np.uint64(64 - _TABLE_BITS)]]
                first = np.searchsorted(values, shown)
                after = np.searchsorted(values, shown, "right")
                for a, b in {*zip(first.tolist(), after.tolist(), strict=True)}:
                    found.update(owners[a:b].tolist())
        return found

    def small_candidates(self, sequence: np.ndarray, width: int) -> set[int]:
        """Items of few shingles that share one of ``width`` words with ``sequence``."""
        values, owners = self.small[width]
        at = np.minimum(np.searchsorted(values, sequence), len(values) - 1)
        shared = np.unique(sequence[values[at] == sequence])
        return set(owners[np.isin(values, shared)].tolist()) if len(shared) else set()

    def matches(self, text: bytes, containment: float) -> Iterator[tuple[object, float]]:
        """(item, share of its shingles that the text holds)."""
        hashes = word_hashes(text)
        for width in sorted({*self.small, self.words}):
            if len(hashes) < width:
                break
            sequence = shingle_sequence(hashes, width)
            candidates = self.small_candidates(sequence, width) if width in self.small else set()
            if width == self.words and self.levels:
                candidates |= self.candidates(sequence)
            if not candidates:
                continue
            held = np.unique(sequence)
            for k in sorted(candidates):
                name, wanted = self.items[k]
                at = np.minimum(np.searchsorted(held, wanted), len(held) - 1)
                share = float(np.mean(held[at] == wanted))
                if share >= containment:
                    yield name, share


def _item_blocks(items: DataFrame, block_bytes: int) -> Iterator[list[tuple[object, bytes]]]:
    block, size = [], 0
    for name, text in items.toLocalIterator():
        block.append((name, bytes(text)))
        size += len(text)
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_matches(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text", item_id: str = "item_id", item_text: str = "text",
                      words: int = 5, containment: float = 0.8,
                      block_bytes: int = 8_000_000) -> DataFrame:
    """(id_col, item_id, containment) for every document that holds at least
    ``containment`` of an item's distinct word shingles, or the whole of an item
    shorter than a shingle. Items and documents that are NULL or empty match
    nothing; repeated rows give repeated matches. Every block of items reads the documents once."""
    source = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("doc"), F.col(text_col).cast("binary").alias("text"))
    wanted = items.where(F.col(item_text).isNotNull()).select(
        F.col(item_id).alias("item"), F.col(item_text).cast("binary").alias("text"))
    kinds = [x.schema[c].dataType.simpleString() for x, c in ((source, "doc"), (wanted, "item"))]
    item_type = pa.string() if kinds[1] == "string" else pa.int64()
    schema = f"doc {kinds[0]}, item {'string' if kinds[1] == 'string' else 'long'}, containment double"

    def search(block: list[tuple[object, bytes]]) -> DataFrame:
        sent = docs.sparkSession.sparkContext.broadcast(block)

        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(sent.value, words)
            for batch in batches:
                rows = [(i, *match) for i, text in enumerate(batch.column(1))
                        for match in index.matches(text.as_py(), containment)]
                at, names, shares = zip(*rows, strict=True) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at, pa.int64())), pa.array(names, item_type),
                     pa.array(shares, pa.float64())], ["doc", "item", "containment"])

        return source.mapInArrow(found, schema)

    results = [search(block) for block in _item_blocks(wanted, block_bytes)] or [search([])]
    return reduce(DataFrame.union, results) \
        .select(F.col("doc").alias(id_col), F.col("item").alias(item_id), "containment")


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text", item_text: str = "text", least_words: int = 8) -> DataFrame:
    """``docs`` without the documents that hold an item of ``items``.

    Items of fewer than ``least_words`` words drop nothing, since ordinary texts
    hold such phrases by chance; ``benchmark_matches`` reports them all the same."""
    words = F.regexp_count(F.col(item_text), F.lit(r"[^\x20\x09-\x0D]+"))
    return without_ids(docs, benchmark_matches(docs, items.where(words >= least_words), id_col, text_col,
                                               item_text=item_text), id_col)
