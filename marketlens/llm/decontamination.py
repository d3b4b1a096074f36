"""Finding benchmark passages in documents with a prefix-filtered join.

A benchmark window (some consecutive words of an item) can only stand in a document that has all its shingles, so one
necessary shingle is enough to find candidates: the one that is rarest over all documents. Where a document has it, the
window must fit before the document's ends, and its words are compared one by one.

The benchmark is taken in blocks of bounded size. A block's shingles are sent to all executors to be counted, then its
windows, each with its rarest shingle, to be found; documents themselves are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm import text as tx

#: Words in a shingle, and bytes of benchmark text in a block.
SHINGLE = 3
BLOCK_BYTES = 8 << 20


def _units(column: pa.Array | np.ndarray, offsets: np.ndarray | None = None):
    data, offsets = tx.flat(column) if offsets is None else (column, offsets)
    data = tx.LOWER[data]
    return data, *tx.words(data, offsets, tx.ALPHANUMERIC)


@dataclass
class _Block:
    """Windows of some items: their first word, number of words and item. By shingle length, ``seen`` has the distinct
    shingles, sorted, and ``shingles`` the one that each window is looked up by, its window and its place there."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    length: np.ndarray
    item: np.ndarray
    names: list[str | None]
    shingles: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    seen: dict[int, np.ndarray]

    @classmethod
    def of(cls, ids: list[str | None], texts: pa.Array, window: int) -> _Block:
        data, starts, ends, firsts = _units(texts)
        starts, ends, counts = starts.astype(np.int32), ends.astype(np.int32), np.diff(firsts)
        n = np.where(counts >= window, counts - window + 1, np.minimum(counts, 1))
        item, first = (x.astype(np.int32) for x in (np.repeat(np.arange(len(ids)), n), tx.ranges(firsts[:-1], n)))
        length = np.repeat(np.minimum(counts, window), n).astype(np.int32)
        codes, seen = tx.span_hashes(data, starts, ends), {}
        for size in range(1, SHINGLE + 1):
            own = np.flatnonzero(counts == size if size < SHINGLE else counts >= size)
            places = tx.ranges(firsts[own], counts[own] - size + 1)
            seen[size] = np.unique(tx.grams(codes, size)[places]) if len(places) else np.zeros(0, np.uint64)
        return cls(data, starts, ends, first, length, item, ids, {}, seen)

    def keep_rarest(self, counts: dict[int, np.ndarray]) -> None:
        """Choose the rarest shingle of each window, given how often documents have each of ``seen``."""
        codes = tx.span_hashes(self.data, self.starts, self.ends)
        for size, keys in self.seen.items():
            of = np.flatnonzero(self.length == size if size < SHINGLE else self.length >= size).astype(np.int32)
            if not len(of):
                self.shingles[size] = keys, of, of
                continue
            # The place of every word's shingle in the order from rare to common.
            place = np.empty(len(keys), np.int32)
            place[np.argsort(counts[size], kind="stable")] = np.arange(len(keys), dtype=np.int32)
            hashes = tx.grams(codes, size)
            place = place[np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)]
            first, last = self.first[of], self.length[of] - size
            best, shift = place[first], np.zeros(len(of), np.int32)
            for step in range(1, int(last.max()) + 1):
                at = np.flatnonzero(last >= step)
                at = at[place[first[at] + step] < best[at]]
                best[at], shift[at] = place[first[at] + step], step
            hashes = hashes[first + shift]
            order = np.argsort(hashes, kind="stable")
            self.shingles[size] = hashes[order], of[order], shift[order]
            self.seen[size] = np.unique(hashes)


def _places(codes: np.ndarray, firsts: np.ndarray, size: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the documents have one of the shingles, and which."""
    found = tx.grams(codes, size)
    if not len(found) or not len(keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    marks = np.zeros(1 << 16, bool)
    marks[keys & np.uint64(0xFFFF)] = True
    at = np.flatnonzero(marks[found & np.uint64(0xFFFF)])
    slot = np.minimum(np.searchsorted(keys, found[at]), len(keys) - 1)
    real = keys[slot] == found[at]
    return at[real], slot[real]


def _count(shared):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = shared.value
        totals = {size: np.zeros(len(keys), np.int64) for size, keys in seen.items()}
        for batch in batches:
            for _, data, offsets in tx.pieces(batch.column("text")):
                data, starts, ends, firsts = _units(data, offsets)
                codes = tx.span_hashes(data, starts, ends)
                for size, keys in seen.items():
                    if len(keys):
                        totals[size] += np.bincount(_places(codes, firsts, size, keys)[1], minlength=len(keys))
        for size, total in totals.items():
            some = np.flatnonzero(total)
            yield pa.record_batch([pa.array(np.full(len(some), size, np.int32)), pa.array(some), pa.array(total[some])], ["size", "slot", "n"])

    return count


def _match(block: _Block, data, starts, ends, firsts) -> tuple[np.ndarray, np.ndarray]:
    """(first word, window) of every occurrence of a window in the documents."""
    codes = tx.span_hashes(data, starts, ends)
    rows_of = lambda word: np.searchsorted(firsts, word, "right") - 1
    places, windows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for size, (hashes, of, shift) in block.shingles.items():
        at, slot = _places(codes, firsts, size, block.seen[size])
        if not len(at):
            continue
        begin, end = (np.searchsorted(hashes, block.seen[size][slot], side) for side in ("left", "right"))
        entry = tx.ranges(begin, end - begin)
        at = np.repeat(at, end - begin)
        place, window = at - shift[entry], of[entry]
        row = rows_of(at)
        fits = (place >= firsts[row]) & (place + block.length[window] <= firsts[row + 1])
        place, window = place[fits], window[fits]
        if not len(place):
            continue
        length = block.length[window]
        mine, theirs = tx.ranges(place, length), tx.ranges(block.first[window], length)
        size_of = ends[mine] - starts[mine]
        head = np.cumsum(length) - length
        same = np.logical_and.reduceat(size_of == block.ends[theirs] - block.starts[theirs], head)
        place, window, length = place[same], window[same], length[same]
        if not len(place):
            continue
        mine, theirs = tx.ranges(place, length), tx.ranges(block.first[window], length)
        size_of = ends[mine] - starts[mine]
        equal = data[tx.ranges(starts[mine], size_of)] == block.data[tx.ranges(block.starts[theirs], size_of)]
        per_window = np.add.reduceat(size_of, np.cumsum(length) - length)
        same = np.logical_and.reduceat(equal, np.cumsum(per_window) - per_window)
        places.append(place[same])
        windows.append(window[same])
    return np.concatenate(places), np.concatenate(windows)


def _lists(values: pa.Array, rows: np.ndarray, n: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)).astype(np.int32)), values)


def _mark(shared):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        for batch in batches:
            for row, data, offsets in tx.pieces(batch.column("text")):
                n = len(offsets) - 1
                rows = batch.slice(row, n)
                data, starts, ends, firsts = _units(data, offsets)
                place, window = _match(block, data, starts, ends, firsts)
                # Earlier blocks' hits and these: longest runs of hit words.
                known = rows.column("hits")
                owner = np.repeat(np.arange(n), pc.list_value_length(known).to_numpy(zero_copy_only=False))
                begin, end = (known.flatten().field(x).to_numpy() + firsts[owner] for x in ("start", "end"))
                hit = tx.covered(len(starts), np.append(place, begin), np.append(place + block.length[window], end))
                edge = np.zeros(len(hit) + 1, bool)
                edge[firsts] = True
                edge[1:-1] |= hit[1:] != hit[:-1]
                edge = np.flatnonzero(edge)
                begin, end = edge[:-1], edge[1:]
                begin, end = (begin[hit[begin]], end[hit[begin]]) if len(begin) else (begin, end)
                of = np.searchsorted(firsts, begin, "right") - 1
                spans = pa.StructArray.from_arrays([pa.array((x - firsts[of]).astype(np.int32)) for x in (begin, end)], ["start", "end"])
                items = [set(x) for x in rows.column("items").to_pylist()]
                found = np.unique(np.stack([np.searchsorted(firsts, place, "right") - 1, block.item[window]]), axis=1)
                for doc, item in found.T.tolist():
                    if block.names[item] is not None:
                        items[doc].add(block.names[item])
                columns = {
                    "n_words": pa.array(np.diff(firsts)),
                    "hits": _lists(spans, of, n),
                    "items": pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                }
                yield pa.RecordBatch.from_arrays([columns.get(x, rows.column(x)) for x in rows.schema.names], rows.schema.names)

    return mark


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    window: int = 10,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Find every place where ``window`` consecutive words of a benchmark item stand in a document.

    Words are runs of digits, letters and all characters beyond ASCII, with A-Z in lower case. An item with fewer words
    is one window. Returns one row per row of ``docs``: doc_id, text, n_words, hits (array of start and end: the longest
    runs of words inside any occurrence) and items (sorted ids, as text, of the items found). A null text has no words;
    items without words are never found, and an item without an id marks words but is not listed. Columns of ``docs``
    named in ``carry`` come after the text; other columns of both tables are ignored.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), *carry)
    given = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes)
    found = docs.selectExpr(
        *(f"`{x}`" for x in docs.columns), "0L as n_words", "cast(array() as array<struct<start: int, end: int>>) as hits", "cast(array() as array<string>) as items"
    )
    for i in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == i).toArrow().combine_chunks()
        block = _Block.of(rows["item"].to_pylist(), pa.array(rows["text"].to_pylist(), pa.string()), window)
        counts = {k: np.zeros(len(keys), np.int64) for k, keys in block.seen.items()}
        seen = docs.select("text").mapInArrow(_count(spark.sparkContext.broadcast(block.seen)), "size int, slot long, n long")
        total = seen.groupBy("size", "slot").agg(F.sum("n").alias("n")).toArrow()  # at most the shingles of the block
        size, slot, n = (total[x].to_numpy() for x in ("size", "slot", "n"))
        for k in counts:
            counts[k][slot[size == k]] = n[size == k]
        block.keep_rarest(counts)
        found = found.mapInArrow(
            _mark(spark.sparkContext.broadcast(block)),
            f"{given}, n_words long, hits array<struct<start: int, end: int>>, items array<string>",
        )
    return found
