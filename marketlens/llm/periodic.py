"""Passages that repeat one phrase over and over: every stretch of words with a short period, in whole texts.

A stretch with period p that is at least 2 p long holds two neighbouring multiples of p, and the words there are equal.
So for every p only the multiples are compared, about n log n places in all; how far two of them go on equal, in both
directions, is read off the grammar of the text (``marketlens.llm.grammar``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm import text as tx
from marketlens.llm.grammar import extensions, recompress

#: Places that are looked up in the grammar at a time.
LOOKUPS = 1 << 20


def find_runs(words: np.ndarray, longest: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of every run in ``words``, by start and period.

    A run is a longest stretch with its smallest period, at least ``least`` words and two periods long. The first and the
    last word must be unique, and so must be what separates documents, of which the longest has ``longest`` words.
    """
    levels = recompress(words)
    found = np.zeros((3, 0), np.int64)
    places, periods, waiting = [], [], 0

    def look_up() -> np.ndarray:
        a, p = np.concatenate(places), np.concatenate(periods)
        before = extensions(levels, a, a + p, back=True)
        start, length = a - before, before + extensions(levels, a, a + p) + p
        whole = length >= np.maximum(2 * p, least)
        return _smallest_periods(np.concatenate([found, [start[whole], length[whole], p[whole]]], axis=1))

    for period in range(1, longest // 2 + 1):
        at = (words[:-period:period] == words[period::period]).nonzero()[0] * period
        if at.size:
            places.append(at)
            periods.append(np.full(at.size, period))
            waiting += at.size
        if waiting >= LOOKUPS:
            found = look_up()
            places, periods, waiting = [], [], 0
    if waiting:
        found = look_up()
    start, length, period = found
    order = np.lexsort([period, start])
    return start[order], length[order], period[order]


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Each stretch once, with the smallest of its periods (they come in ascending order)."""
    start, length, _ = runs
    return runs[:, np.unique(start * (int(length.max(initial=0)) + 1) + length, return_index=True)[1]]


def _search(least: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in tx.pieces(batch.column("text")):
                starts, ends, firsts = tx.words(data, offsets, tx.NOT_SPACE)
                n, docs = np.diff(firsts), len(firsts) - 1
                # A unique number in front of every document, and one at the end.
                numbers = pc.dictionary_encode(tx.slices(data, starts, ends)).indices.to_numpy()
                fronts = firsts + np.arange(docs + 1)
                words = np.full(len(starts) + docs + 1, -1, np.int64)
                words[fronts] = len(starts) + np.arange(docs + 1)
                words[words < 0] = numbers
                start, length, period = find_runs(words, int(n.max()), least)
                doc = np.searchsorted(fronts, start) - 1
                first = start - doc - 1  # without the numbers in front
                kept = np.flatnonzero(~tx.covered(len(starts), first + period, first + length))
                per_doc = np.append(0, np.cumsum(np.bincount(doc, minlength=docs)))
                runs = pa.StructArray.from_arrays(
                    [pa.array(x) for x in (first - firsts[doc], length, period)], ["start", "length", "period"]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(row, docs),
                        pa.array(n),
                        pa.ListArray.from_arrays(pa.array(per_doc, pa.int32()), runs),
                        tx.joined_words(data, starts, ends, kept, firsts),
                    ],
                    ["doc_id", "n_words", "runs", "collapsed"],
                )

    return search


def find_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 12) -> DataFrame:
    """Every stretch of ``least`` words or more that repeats a phrase at least twice, end to end.

    Words are runs of anything but white space. Returns one row per row of ``docs``: doc_id; n_words; runs, an array of
    (start, length, period) in words from 0, by start and then period, each with its smallest period and as long as that
    period lasts; and collapsed, the words joined by one space without those that a run repeats after its first period.
    A null, empty or blank text has no words and no runs. Ids may be null or repeated; other columns of ``docs`` are
    ignored. Nothing is shuffled. A task holds about a hundred kilobytes of text at a time, or one document and some
    200 bytes for each of its words.
    """
    kind = dict(docs.dtypes)[id_col]
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    runs = "array<struct<start: long, length: long, period: long>>"
    return texts.mapInArrow(_search(least), f"doc_id {kind}, n_words long, runs {runs}, collapsed string")
