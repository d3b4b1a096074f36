"""Language identification by rank-order profiles.

A profile lists the letter groups that a language uses most, by rank. A text gets the same list of its own, and the
language whose profile has the same groups at the nearest ranks wins: the sum of differences in rank is the out-of-place
distance, and a group that a profile lacks counts as far out as the profile is long. Groups have one to three characters
of one word; the word's ends count as characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.text import PIECE_BYTES

#: Ranks in a profile, and in the list of a text.
RANKS = 400
#: The prediction for texts without letters.
UNDETERMINED = "und"

#: Characters below this number may have a lower-case form; of those above, all up to LAST_LETTER count as letters.
CASED = 0x20000
LAST_LETTER = 0xDFFFF
#: Stands for the end of a word; below every letter.
END = 1
_letters: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    """The lower-case letter of every character below CASED, or END for characters that are no letters."""
    if not _letters:
        lower = (chr(i).lower()[0] if chr(i).isalpha() else chr(END) for i in range(CASED))
        _letters.append(np.array([ord(x) for x in lower], np.uint32))
    return _letters[0]


def _pieces(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, letters, row of every letter) for successive groups of whole texts. A text begins and ends with
    END, and END stands once for each stretch of other characters."""
    table, texts, size, first = _letter_table(), [], 0, 0
    for i, text in enumerate(column.cast(pa.large_binary())):
        texts.append((text.as_py() or b"").decode("utf-8", "replace"))
        size += len(texts[-1])
        if size >= PIECE_BYTES or i == len(column) - 1:
            # Spaces around every text end its first and last word.
            codes = np.frombuffer("".join(f" {x} " for x in texts).encode("utf-32-le"), np.uint32)
            codes = np.where(codes < CASED, table[np.minimum(codes, CASED - 1)], np.where(codes <= LAST_LETTER, codes, END))
            rows = np.repeat(np.arange(len(texts)), [len(x) + 2 for x in texts])
            keep = np.ones(len(codes), bool)
            keep[1:] = (codes[1:] != END) | (codes[:-1] != END) | (rows[1:] != rows[:-1])
            yield first, codes[keep], rows[keep]
            texts, size, first = [], 0, i + 1


def _count(codes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, group, count) of every letter group of every row, by row and group. A group is one number: its
    characters in 21 bits each, from the left."""
    known, at = np.unique(codes, return_inverse=True)
    at, n = at.astype(np.int64) + 1, len(known) + 1  # 0: no character
    end = codes == END
    codes_3 = np.append(at, [0, 0])
    ends = np.append(end, [True, True])
    same = np.append(rows, [-1, -1])
    key = rows * n
    one = ((key + at) * n * n)[~end]
    # The first and the last character of a group may be END, but not both of a pair, nor the middle one.
    two = ((key + at) * n + codes_3[1:-1]) * n
    two = two[(same[1:-1] == rows) & ~(end & ends[1:-1])]
    three = ((key + at) * n + codes_3[1:-1]) * n + codes_3[2:]
    three = three[(same[2:] == rows) & ~ends[1:-1]]
    keys = np.sort(np.concatenate([one, two, three]))
    firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(firsts, len(keys)))
    keys = keys[firsts]
    codes_of = np.append(0, known).astype(np.int64)
    group = (codes_of[keys // (n * n) % n] << 42) | (codes_of[keys // n % n] << 21) | codes_of[keys % n]
    return keys // (n * n * n), group, counts


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each language has each letter group, added up over the texts of a piece."""
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        of = langs.indices.to_numpy().astype(np.int64)
        for first, codes, rows in _pieces(batch.column("text")):
            # Whole languages instead of rows: texts of one language count together once they are neighbours.
            order = np.argsort(of[first + rows], kind="stable")
            lang, group, count = _count(codes[order], of[first + rows][order])
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(lang)), pa.array(group), pa.array(count.astype(np.int64))], ["lang", "letters", "n"]
            )


class Profiles(NamedTuple):
    """Letter groups in ascending order, and their rank in each language (RANKS where it lacks them)."""

    languages: list[str]
    letters: np.ndarray
    ranks: np.ndarray


def learn_profiles(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", most: int = 20_000, languages: int = 1_000
) -> Profiles:
    """The profiles of the languages in ``lang_col``.

    Of each language about ``most`` documents are read, chosen by a hash of their id, and only the ``languages`` most
    frequent values of ``lang_col`` are learnt; both bound the work and what reaches the driver. Rows without a language
    or a text teach nothing. Without any labelled row there are no profiles.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    docs = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = docs.groupBy("lang").agg(F.count("*").alias("size")).orderBy(F.desc("size"), "lang").limit(languages)
    chosen = docs.join(F.broadcast(sizes), "lang").where(F.expr("pmod(xxhash64(id), size)") < most)
    tallied = chosen.select("lang", "text").mapInArrow(_tally, "lang string, letters long, n long")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "letters"))
    top = tallied.groupBy("lang", "letters").agg(F.sum("n").alias("n")).select("lang", "letters", rank.alias("rank"))
    found = top.where(F.col("rank") <= RANKS).toPandas()
    names, lang = np.unique(found["lang"].to_numpy(str), return_inverse=True)
    letters, at = np.unique(found["letters"].to_numpy(np.int64), return_inverse=True)
    ranks = np.full((len(letters), len(names)), RANKS, np.int32)
    ranks[at, lang] = found["rank"].to_numpy(np.int32) - 1
    return Profiles(names.tolist(), letters, ranks)


def nearest(profiles: Profiles, n: int, rows: np.ndarray, letters: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest language (-1: none) and the closeness for each of ``n`` rows with these letter groups."""
    order = np.argsort(rows * (int(counts.max(initial=0)) + 1) - counts, kind="stable")
    rows, letters = rows[order], letters[order]
    firsts = np.searchsorted(rows, np.arange(n))
    rank = np.arange(len(rows)) - firsts[rows]
    listed = rank < RANKS
    rows, letters, rank = rows[listed], letters[listed], rank[listed]
    best, score = np.full(n, -1), np.zeros(n)
    if not len(rows) or not profiles.languages:
        return best, score
    at = np.minimum(np.searchsorted(profiles.letters, letters), len(profiles.letters) - 1)
    places = profiles.ranks[at]
    places[profiles.letters[at] != letters] = RANKS
    out_of_place = np.where(places < RANKS, np.abs(places - rank[:, None]), RANKS)
    starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    with_letters, groups = rows[starts], np.diff(np.append(starts, len(rows)))
    distance = np.add.reduceat(out_of_place, starts, axis=0, dtype=np.int64)
    best[with_letters] = distance.argmin(axis=1)
    score[with_letters] = 1 - distance.min(axis=1) / (groups * RANKS)
    return best, score


def _predict(profiles: Profiles):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*profiles.languages, UNDETERMINED])
        for batch in batches:
            ids = batch.column("doc_id")
            for first, codes, rows in _pieces(batch.column("text")):
                n = int(rows[-1]) + 1
                best, score = nearest(profiles, n, *_count(codes, rows))
                lang = names.take(pa.array(np.where(best < 0, len(names) - 1, best)))
                yield pa.RecordBatch.from_arrays([ids.slice(first, n), lang, pa.array(score)], ["doc_id", "lang_pred", "score"])

    return predict


def identify_languages(docs: DataFrame, profiles: Profiles, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every text: doc_id, lang_pred and score, one row per row of ``docs``.

    The score is 1 for a text with the very ranks of its language and 0 for one that shares no letter group with it. Ties
    go to the name that sorts first. A null text, a text without letters and any text when no language was learnt are
    ``und`` with score 0. Ids may be null or repeated; other columns of ``docs`` are ignored. Whole texts count; a task
    holds about a hundred kilobytes of text at a time, or one document and some 200 bytes for each of its characters.
    """
    kind = dict(docs.dtypes)[id_col]
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_predict(profiles), f"doc_id {kind}, lang_pred string, score double")
