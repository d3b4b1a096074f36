"""Finding windows of documents that also start earlier in the corpus, without comparing documents in pairs.

A window is a fixed number of consecutive units (bytes, or words) of one document. Every window belongs to the bucket
named by its minimiser, the smallest hash of the grams inside it, so equal windows always meet in one bucket, and
consecutive windows with the same minimiser travel as one piece of text.

1. *Copies.* A document with the same text as an earlier one repeats all of it and needs no comparison.
2. *Sift.* Only (minimiser, document) goes through the first shuffle. A window whose minimiser occurs once in the
   corpus has no equal, so most text ends here.
3. *Buckets.* Pieces of text with a repeated minimiser go to their bucket, where windows are compared exactly. A bucket
   with very many pieces is split into parts; each part passes on only windows that it has not seen before.
4. *Across parts.* Each of these windows goes its own way, by a 128-bit name made from all of its text. Only equal windows
   meet, at most one from each part, so a passage that very many documents share never gathers in one task, nor do the
   windows at its edges, which differ in every document.

Earlier means: a smaller document id (a null id comes last), or the same row at an earlier place. Rows that share
an id are told apart by their text; which of them counts as earlier follows from a hash of the text, and identical
rows count as one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm import text as tx

#: Pieces of one minimiser that one task may take; more are split into parts.
PIECES_PER_PART = 2_000
#: Bytes of distinct text compared at a time.
SHARD_BYTES = 1 << 19

_LAST_ID = (1 << 63) - 1
_PIECES = "bucket long, part int, parts int, doc long, version long, start int, windows int, piece binary"
_COLUMNS = [x.split()[0] for x in _PIECES.split(", ")]
_RUNS = "name long, other_name long, doc long, version long, start int, windows int, found boolean"
_RUN_COLUMNS = [x.split()[0] for x in _RUNS.split(", ")]


@dataclass(frozen=True)
class Windows:
    """What a window is and how windows are compared.

    ``spans`` gives the units of flat text: where they start and end, and the first unit of every row.
    ``compare(data, offsets, size)`` gets distinct pieces in document order and says for each of their windows, end to
    end, whether an equal one comes earlier.
    """

    size: int
    gram: int
    spans: Callable
    compare: Callable


def _runs(windows: Windows, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Consecutive windows with one minimiser: row, first unit within the row, number of windows, minimiser, whether it
    stands in them at several places; then where the text of each run starts and ends."""
    starts, ends, firsts = windows.spans(data, offsets)
    codes = tx.BYTE_CODES[data] if len(starts) == len(data) else tx.span_hashes(data, starts, ends)
    counts = np.maximum(np.diff(firsts) - windows.size + 1, 0)
    at = tx.ranges(firsts[:-1], counts)
    if not len(at):
        none = np.zeros(0, np.int64)
        return none, none, none, np.zeros(0, np.uint64), none.astype(bool), none, none
    grams = tx.grams(codes, windows.gram)
    # The low bits hold the place, so the least key is the leftmost of the smallest grams.
    bits = np.uint64(len(grams).bit_length())
    least = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    width, reach = windows.size - windows.gram + 1, 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if width > reach:
        least = np.minimum(least[: reach - width], least[width - reach :])
    place = (least[at] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    rows = np.repeat(np.arange(len(counts)), counts)
    moved = np.concatenate([[True], (place[1:] != place[:-1]) | (rows[1:] != rows[:-1])])
    steps = np.flatnonzero(moved)
    least, of = grams[place[steps]], rows[steps]
    new = np.concatenate([[True], (least[1:] != least[:-1]) | (of[1:] != of[:-1])])
    several = np.diff(np.append(np.flatnonzero(new), len(steps))) > 1
    least, new = least[new], steps[new]
    lengths = np.diff(np.append(new, len(at)))
    first, rows = at[new], rows[new]
    return rows, first - firsts[rows], lengths, least, several, starts[first], ends[first + lengths + windows.size - 2]


def _minimisers(windows: Windows) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column("doc").to_numpy()
            for row, data, offsets in tx.pieces(batch.column("text")):
                rows, _, _, least, several, _, _ = _runs(windows, data, offsets)
                rows, least = np.append(rows, rows[several]), np.append(least, least[several])
                yield pa.RecordBatch.from_arrays([pa.array(least.view(np.int64)), pa.array(docs[row + rows])], ["bucket", "doc"])

    return find


def _cut(windows: Windows) -> Callable:
    """The pieces of each document whose minimiser is among its ``repeated`` ones."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch.column("repeated")))
            docs, versions = batch.column("doc").to_numpy(), batch.column("version").to_numpy()
            repeated = batch.column("repeated")
            per_doc = np.append(0, np.cumsum(pc.list_value_length(repeated).to_numpy(zero_copy_only=False)))
            known = repeated.flatten()
            buckets, parts = (known.field(x).to_numpy() for x in ("bucket", "parts"))
            for row, data, offsets in tx.pieces(batch.column("text")):
                rows, start, n, least, _, begin, end = _runs(windows, data, offsets)
                own = slice(per_doc[row], per_doc[row + len(offsets) - 1])
                keys, at = np.unique(buckets[own], return_index=True)
                if not len(keys) or not len(rows):
                    continue
                least = least.view(np.int64)
                found = np.minimum(np.searchsorted(keys, least), len(keys) - 1)
                keep = np.flatnonzero(keys[found] == least)
                rows, least, of = row + rows[keep], least[keep], parts[own][at[found[keep]]]
                part = tx.mix(docs[rows].astype(np.uint64)) % of.astype(np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (least, part.astype(np.int32), of, docs[rows], versions[rows], start[keep].astype(np.int32), n[keep].astype(np.int32))]
                    + [tx.slices(data, begin[keep], end[keep]).cast(pa.binary())],
                    _COLUMNS,
                )

    return cut


def _flag_runs(flags: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of equal flags that do not cross pieces: where they start and end, and the piece."""
    new = np.zeros(len(flags), bool)
    new[firsts[:-1]] = True
    new[1:] |= flags[1:] != flags[:-1]
    new = np.flatnonzero(new)
    return new, np.append(new[1:], len(flags)), np.searchsorted(firsts, new, "right") - 1


def _names(windows: Windows, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Two independent 64-bit hashes of the window that begins at each unit."""
    names = []
    for flip in (0x00, 0x55):  # flipped bytes have other random codes
        flipped = data ^ np.uint8(flip)
        starts, ends, _ = windows.spans(data, offsets)
        codes = tx.BYTE_CODES[flipped] if len(starts) == len(data) else tx.span_hashes(flipped, starts, ends)
        names.append(tx.grams(tx.grams(codes, windows.gram), windows.size - windows.gram + 1).view(np.int64))
    return names


def _found(doc: np.ndarray, version: np.ndarray, start: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Runs of windows that start earlier; their names only spread them evenly."""
    name = tx.mix(doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + start.astype(np.uint64)).view(np.int64)
    columns = (name, np.zeros(len(doc), np.int64), doc, version, start.astype(np.int32), n.astype(np.int32), np.ones(len(doc), bool))
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], _RUN_COLUMNS)


def _compare(windows: Windows, rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Rows of whole parts of buckets; out come runs of windows that also start earlier and, one by one,
    the windows that a part of a split bucket sees for the first time."""
    # Several parts of one bucket may be here, so documents need their order again.
    rows = rows.sort_by([(x, "ascending") for x in ("doc", "version", "start")])
    # Equal pieces: all windows of all but the first start earlier.
    codes = pc.dictionary_encode(rows["piece"].combine_chunks())
    which = codes.indices.to_numpy().astype(np.int64)
    first = np.unique(which, return_index=True)[1]
    again = np.ones(len(which), bool)
    again[first] = False
    doc, version, at, counts, parts = (rows[x].to_numpy() for x in ("doc", "version", "start", "windows", "parts"))
    yield _found(doc[again], version[again], at[again], counts[again])
    data, offsets = tx.flat(codes.dictionary)
    flags = windows.compare(data, offsets, windows.size)
    firsts = np.append(0, np.cumsum(counts[first].astype(np.int64)))
    begin, end, piece = _flag_runs(flags, firsts)
    begin, end, piece = (x[flags[begin]] for x in (begin, end, piece))
    of = first[piece]
    yield _found(doc[of], version[of], at[of] + begin - firsts[piece], end - begin)
    fresh = np.flatnonzero(~flags & np.repeat(parts[first] > 1, counts[first]))
    if not len(fresh):
        return
    names, units = _names(windows, data, offsets), windows.spans(data, offsets)[2]
    for i in range(0, len(fresh), 100_000):
        own = fresh[i : i + 100_000]
        piece = np.searchsorted(firsts, own, "right") - 1
        of, start = first[piece], own - firsts[piece]
        columns = [x[units[piece] + start] for x in names] + [doc[of], version[of], (at[of] + start).astype(np.int32)]
        columns += [np.ones(len(own), np.int32), np.zeros(len(own), bool)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], _RUN_COLUMNS)


def _buckets(windows: Windows) -> Callable:
    """Compares pieces sorted by bucket and part and then in document order, at least one part at a time."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size, last = 0, None
        for batch in batches:
            for row in range(0, len(batch), 2_000):
                piece = batch.slice(row, 2_000)
                keys = np.stack([piece.column(x).to_numpy().astype(np.int64) for x in ("bucket", "part")])
                before = np.column_stack([keys[:, 0] if last is None else last, keys[:, :-1]])
                cut, last = np.flatnonzero((keys != before).any(axis=0)), keys[:, -1]
                if size >= SHARD_BYTES and len(cut):
                    yield from _compare(windows, pa.Table.from_batches([*held, piece.slice(0, cut[0])]))
                    held, size, piece = [], 0, piece.slice(cut[0])
                held.append(piece)
                size += piece.column("piece").nbytes
        if held:
            yield from _compare(windows, pa.Table.from_batches(held))

    return compare


def _across_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by name and then in document order, the runs found before and all but the first of equal windows."""
    last = None
    for batch in batches:
        if not len(batch):
            continue
        found = batch.column("found").to_numpy(zero_copy_only=False)
        keys = np.stack([batch.column("name").to_numpy(), batch.column("other_name").to_numpy(), found.astype(np.int64)])
        again = np.append(last is not None and (keys[:, 0] == last).all(), (keys[:, 1:] == keys[:, :-1]).all(axis=0))
        last = keys[:, -1]
        yield batch.filter(pa.array(found | again)).select(["doc", "version", "start", "windows"])


def repeated_windows(docs: DataFrame, windows: Windows) -> DataFrame:
    """``docs`` (doc, version, other_version, text and any other columns) with ``repeats``: an array of (version, start,
    windows), the runs of windows that also start earlier, where -1 windows are all of the document; null for none."""
    text = ["version", "other_version"]
    first = docs.groupBy(*text).agg(F.min("doc").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = docs.select("doc", *text).join(first, text).where("doc > first").select("doc", "version").distinct()
    whole = copies.select("doc", F.struct("version", F.lit(0).alias("start"), F.lit(-1).alias("windows")).alias("run"))
    # Texts are shuffled once: every step below reads the same exchange.
    known = copies.groupBy("doc").agg(F.collect_set("version").alias("copied"))
    rest = docs.join(known, "doc", "left").where("copied is null or not array_contains(copied, version)")
    lines = rest.mapInArrow(_minimisers(windows), "bucket long, doc long")
    counts = lines.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / PIECES_PER_PART).cast("int").alias("parts")
    repeated = (
        lines.join(counts.select("bucket", parts), "bucket")
        .groupBy("doc")
        .agg(F.collect_set(F.struct("bucket", "parts")).alias("repeated"))
    )
    order = ["doc", "version", "start"]
    pieces = (
        rest.join(repeated, "doc", "left")
        .mapInArrow(_cut(windows), _PIECES)
        .repartition("bucket", "part")
        .sortWithinPartitions("bucket", "part", *order)
        .mapInArrow(_buckets(windows), _RUNS)
        .repartition("name")
        .sortWithinPartitions("found", "name", "other_name", *order)
        .mapInArrow(_across_parts, "doc long, version long, start int, windows int")
    )
    runs = pieces.select("doc", F.struct("version", "start", "windows").alias("run")).union(whole)
    return docs.join(runs.groupBy("doc").agg(F.collect_set("run").alias("repeats")), "doc", "left")


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The id as given, the text, and the keys that ``repeated_windows`` orders documents by."""
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(text_col).alias("text"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST_ID)).alias("doc"),
        F.xxhash64(text_col).alias("version"),
        F.xxhash64(F.lit("again"), text_col).alias("other_version"),
    )


def removed(repeats: pa.Array, versions: np.ndarray, row: int, size: int, units: np.ndarray) -> np.ndarray:
    """Which units of the rows from ``row`` on a repeated window covers; ``units``: the first unit of every row."""
    repeats = repeats.slice(row, len(units) - 1)
    counts = pc.fill_null(pc.list_value_length(repeats), 0).to_numpy(zero_copy_only=False)
    known = repeats.flatten()
    version, start, n = (known.field(x).to_numpy() for x in ("version", "start", "windows"))
    rows = np.repeat(np.arange(len(counts)), counts)
    n = np.where(n < 0, np.diff(units)[rows] - size + 1, n)
    own = (versions[row + rows] == version) & (n > 0)
    start = units[rows[own]] + start[own]
    return tx.covered(int(units[-1]), start, start + n[own] + size - 1)
