"""Removing byte strings that repeat anywhere in the corpus, with suffix arrays.

Text that may repeat comes in shards (``marketlens.llm.repeats``). Each shard gets a suffix array by Larsson and
Sadakane's refinement (sort by a short prefix, then double the sorted depth, touching only suffixes that are still
tied) and the lengths of common prefixes by Kasai's rule (one place further on, a common prefix is one byte shorter).
Suffixes that share at least the window's length hold the same window. Where one
bucket has more text than a shard takes, its shards are merged by binary search in their sorted windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlens.llm import repeats
from marketlens.llm import text as tx


def _sorted(keys: np.ndarray, places: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in the order of their keys, and the keys. Both fit in one number for texts of up to two million bytes."""
    bits = np.uint64(n.bit_length())
    if 3 * n.bit_length() > 64:
        by = np.argsort(keys)
        return places[by], keys[by]
    both = np.sort((keys << bits) | places.astype(np.uint64))
    return (both & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), both >> bits


def suffix_array(data: np.ndarray) -> np.ndarray:
    """The places of ``data`` (bytes) in the order of their suffixes; a suffix comes after its own prefixes."""
    n, depth = len(data), 4
    if n == 0:
        return np.zeros(0, np.int64)
    # The first bytes and how many there are: the end of the text sorts before any byte.
    padded = np.append(data, np.zeros(depth, np.uint8)).astype(np.uint64)
    keys = np.minimum(n - np.arange(n), depth).astype(np.uint64)
    for i in range(depth):
        keys |= padded[i : i + n] << np.uint64(8 * (depth - 1 - i) + 3)
    order, keys = _sorted(keys, np.arange(n), n)
    rank = np.zeros(n + 1, np.uint64)  # the last is the empty suffix
    slots = np.arange(n)
    while True:
        heads = np.concatenate([[True], keys[1:] != keys[:-1]])
        places = order[slots]
        rank[places] = slots[np.flatnonzero(heads)[np.cumsum(heads) - 1]] + 1
        slots = slots[~heads | ~np.append(heads[1:], True)]  # those of groups with more than one suffix
        if not len(slots):
            return order
        places = order[slots]
        keys = rank[places] * np.uint64(n + 1) + rank[np.minimum(places + depth, n)]
        order[slots], keys = _sorted(keys, places, n)
        depth *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For every slot of the suffix array, the bytes its suffix shares with that of the slot before (0 for the first).

    Where the bytes before two neighbours are equal too, Kasai's rule gives the length from the place before. Only the
    other places are compared, eight bytes at a time.
    """
    n = len(data)
    if n == 0:
        return np.zeros(0, np.int64)
    before = np.full(n, n, np.int64)
    before[order[1:]] = order[:-1]
    place = np.arange(n)
    follows = (before < n) & (before > 0) & (place > 0)
    follows[follows] = data[place[follows] - 1] == data[before[follows] - 1]
    own = np.flatnonzero(~follows)
    shared = np.zeros(len(own), np.int64)
    padded = np.append(data, np.zeros(16, np.uint8))
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    active = np.flatnonzero(before[own] < n)
    while len(active):
        at, other = own[active] + shared[active], before[own[active]] + shared[active]
        room = np.minimum(np.minimum(n - at, n - other), 8)
        equal = words[np.minimum(at, n)] == words[np.minimum(other, n)]
        run = np.minimum(np.where(equal.all(axis=1), 8, np.argmin(equal, axis=1)), room)
        shared[active] += run
        active = active[run == 8]
    lengths = np.zeros(n, np.int64)
    lengths[own] = shared
    last = np.maximum.accumulate(np.where(follows, 0, place))
    return np.maximum(lengths[last] - (place - last), 0)[order]


def _byte_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    places = np.arange(len(data) + 1)
    return places[:-1], places[1:], offsets


def _window_places(offsets: np.ndarray, size: int) -> np.ndarray:
    return tx.ranges(offsets[:-1], np.maximum(np.diff(offsets) - size + 1, 0))


def _sorted_windows(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of all windows in the order of their text, and where each group of equal ones begins."""
    order = suffix_array(data)
    group = np.cumsum(common_prefixes(data, order) < size)
    valid = np.zeros(len(data), bool)
    valid[_window_places(offsets, size)] = True
    keep = valid[order]
    order, group = order[keep], group[keep]
    return order, np.flatnonzero(np.append(np.ones(min(len(order), 1), bool), group[1:] != group[:-1]))


def repeated(data: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """For every window of ``size`` bytes, whether an equal one comes earlier in the rows."""
    return _repeated(data, offsets, size)[0]


def _repeated(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """As above, and the first place of every distinct window in the order of their text."""
    order, heads = _sorted_windows(data, offsets, size)
    again = np.zeros(len(data), bool)
    again[order] = True
    first = np.minimum.reduceat(order, heads) if len(heads) else order
    again[first] = False
    return again[_window_places(offsets, size)], first


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every place on as one number that sorts as they do."""
    padded, out = np.append(data, np.zeros(8, np.uint8)), np.zeros(len(data) + 1, np.uint64)
    for i in range(8):
        out[:-1] = (out[:-1] << np.uint64(8)) | padded[i : i + len(data)]
    return out


def _among(known: np.ndarray, ordered: np.ndarray, text: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """Which windows of ``text`` are among the ``ordered`` ones of ``known``, by binary search; texts as ``_eights``."""
    short = np.uint64(8 * max(0, 8 - size))

    def compare(slots: np.ndarray, of: np.ndarray) -> np.ndarray:
        sign, open_ = np.zeros(len(of), np.int8), np.arange(len(of))
        for step in range(0, size, 8):
            step = max(0, min(step, size - 8))
            a, b = known[ordered[slots[open_]] + step] >> short, text[places[of[open_]] + step] >> short
            sign[open_] = (a > b).astype(np.int8) - (a < b)
            open_ = open_[a == b]
            if not len(open_):
                break
        return sign

    low, high = np.zeros(len(places), np.int64), np.full(len(places), len(ordered))
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) // 2
        less = compare(middle, open_) < 0
        low[open_[less]], high[open_[~less]] = middle[less] + 1, middle[~less]
    found = low < len(ordered)
    own = np.flatnonzero(found)
    found[own] = compare(low[own], own) == 0
    return found


def merged(data: np.ndarray, offsets: np.ndarray, size: int, shard: int = 1 << 21) -> np.ndarray:
    """As ``repeated``, for any amount of text: rows are cut into shards of about ``shard`` bytes, each gets its own suffix
    array, and windows that are new in their shard are looked up in the sorted windows of the shards before."""
    flags, before, row = [], [], 0
    while row < len(offsets) - 1:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + shard, "right")) - 1)
        text, bounds = data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        again, first = _repeated(text, bounds, size)
        if end < len(offsets) - 1 or before:
            places, eights = _window_places(bounds, size), _eights(text)
            for known, ordered in before:
                new = np.flatnonzero(~again)
                again[new] = _among(known, ordered, eights, places[new], size)
            before.append((eights, first))
        flags.append(again)
        row = end
    return np.concatenate(flags) if flags else np.zeros(0, bool)


def _rest(size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            versions = batch.column("version").to_numpy()
            for row, data, offsets in tx.pieces(batch.column("text")):
                gone = repeats.removed(batch.column("repeats"), versions, row, size, offsets)
                begin, end, rows = repeats._flag_runs(gone, np.unique(offsets)) if len(gone) else (offsets[:0],) * 3
                cut = gone[begin] if len(begin) else np.zeros(0, bool)
                begin, end = begin[cut], end[cut]
                kept = np.append(0, np.cumsum(~gone))[offsets]
                first = np.searchsorted(begin, offsets)
                rows = np.searchsorted(offsets, begin, "right") - 1
                spans = pa.StructArray.from_arrays([pa.array(begin - offsets[rows]), pa.array(end - offsets[rows])], ["start", "end"])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(row, len(offsets) - 1),
                        pa.array(np.diff(offsets)),
                        pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), spans),
                        tx.slices(data[~gone], kept[:-1], kept[1:]).cast(pa.binary()),
                    ],
                    ["doc_id", "n_bytes", "spans", "kept"],
                )

    return cut


def drop_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 100) -> DataFrame:
    """Remove every byte covered by a string of ``size`` bytes that also starts earlier in the corpus.

    Returns one row per row of ``docs``: doc_id, n_bytes, spans (array of start and end: the longest runs of removed
    bytes) and kept (the remaining bytes; a cut can fall inside a character, so they may not be valid text). The first
    place of a string stays: that of the smallest id, and in one document the earliest. A null text counts as empty; a
    null id comes after all others; repeated rows count as one document and lose the same bytes. Other columns of ``docs``
    are ignored.
    """
    windows = repeats.Windows(size, max(1, size // 4 & ~7), _byte_spans, merged)
    found = repeats.repeated_windows(repeats.keyed(docs, id_col, text_col), windows)
    kind = dict(docs.dtypes)[id_col]
    return found.mapInArrow(
        _rest(size), f"doc_id {kind}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    )
