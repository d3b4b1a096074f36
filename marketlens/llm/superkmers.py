"""Removing passages that repeat word for word, by sorting windows of words in minimiser buckets.

Consecutive windows that share a minimiser travel as one packed string to its bucket (``marketlens.llm.repeats``).
There every word gets an exact number, and sorting windows by the numbers of their halves, doubled step by step, gives
equal windows equal ranks. Only between the parts of a very large bucket do 128-bit names decide which windows are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketlens.llm import repeats
from marketlens.llm import text as tx


def _word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return tx.words(data, offsets, tx.NOT_SPACE)


def _ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Numbers that are equal exactly where both halves are."""
    return np.unique(left * (int(right.max(initial=0)) + 1) + right, return_inverse=True)[1]


def repeated(data: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """For every window of ``size`` words, whether an equal one comes earlier in the rows."""
    starts, ends, firsts = _word_spans(data, offsets)
    ranks = pc.dictionary_encode(tx.slices(data, starts, ends)).indices.to_numpy().astype(np.int64)
    width, joined, done = 1, None, 0
    while done < size:
        if size & width:
            joined = ranks if joined is None else _ranks(joined[: len(starts) - done - width + 1], ranks[done:])
            done += width
        if done < size:
            ranks, width = _ranks(ranks[:-width], ranks[width:]), width * 2
    windows = joined[tx.ranges(firsts[:-1], np.maximum(np.diff(firsts) - size + 1, 0))]
    again = np.ones(len(windows), bool)
    again[np.unique(windows, return_index=True)[1]] = False
    return again


def _rest(size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            versions = batch.column("version").to_numpy()
            for row, data, offsets in tx.pieces(batch.column("text")):
                starts, ends, firsts = _word_spans(data, offsets)
                gone = repeats.removed(batch.column("repeats"), versions, row, size, firsts)
                kept = np.flatnonzero(~gone)
                # Every kept word with the byte after it, which becomes the space between words.
                lengths = ends[kept] - starts[kept] + 1
                words = np.append(data, np.uint8(32))[tx.ranges(starts[kept], lengths)]
                after = np.cumsum(lengths)
                words[after - 1] = 32
                per_row = np.searchsorted(kept, firsts)
                bounds = np.append(0, after)[per_row]
                n = np.diff(firsts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(row, len(n)),
                        pa.array(n),
                        pa.array(n - np.diff(per_row)),
                        tx.slices(words, bounds[:-1], np.maximum(bounds[1:] - 1, bounds[:-1])).cast(pa.binary()).cast(pa.string()),
                    ],
                    ["doc_id", "n_words", "n_removed", "kept"],
                )

    return cut


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 20) -> DataFrame:
    """Remove every word inside a window of ``size`` words that also starts earlier in the corpus.

    Words are runs of anything but white space. Returns one row per row of ``docs``: doc_id, n_words, n_removed and kept
    (the words that stay, joined by one space). The first place of a passage stays: that of the smallest id, and in one
    document the earliest. A null text has no words; a null id comes after all others; repeated rows count as one document
    and keep the same words. Other columns of ``docs`` are ignored. Texts must be valid UTF-8, as Spark's own are.
    """
    windows = repeats.Windows(size, min(8, size), _word_spans, repeated)
    found = repeats.repeated_windows(repeats.keyed(docs, id_col, text_col), windows)
    kind = dict(docs.dtypes)[id_col]
    return found.mapInArrow(_rest(size), f"doc_id {kind}, n_words long, n_removed long, kept string")
