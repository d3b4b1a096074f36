"""Groups of near-duplicate documents with a MinHash forest.

Documents with equal shingle sets count as one. The others are sorted by several signature orders (the trees of the
forest). Neighbours in an order share its first hashes at least and, where many documents do, as many further hashes as
any other, so the depth at which documents meet adapts to how crowded their part of the tree is. Only neighbours whose
whole signatures agree as well as near-duplicates' do fall into one region; texts that share a template but not most of
their words stay apart. Every region's documents are then compared on their full shingle sets, so a link is never a guess,
and large regions are compared in blocks.

Two documents of similarity 0.8 share no tree's first hashes with a chance of three in a million.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm import text as tx
from marketlens.llm.components import components
from marketlens.session import shared_dir

#: Trees, the hashes that documents must share in one, and further hashes by which its documents are sorted.
TREES, DEPTH, DEEPER = 24, 4, 8
#: Hashes of a signature, of which four bits each are compared, and the documents compared after each one in every tree.
HASHES, NEIGHBOURS = 128, 4
#: Documents of a region compared in one step.
BLOCK = 1_000

BITS = [f"bits{i}" for i in range(HASHES // 16)]

_LAST_ID = (1 << 63) - 1
_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MASKS = _random.integers(0, 2**32, HASHES, dtype=np.uint32)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every row end to end, and where rows begin."""
    data = tx.LOWER[data]
    starts, ends, firsts = tx.words(data, offsets, tx.NOT_SPACE)
    codes, counts = tx.span_hashes(data, starts, ends), np.diff(firsts)
    per_row = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.append(0, np.cumsum(per_row))
    shingles = np.zeros(bounds[-1], np.uint64)
    long = counts >= size
    shingles[tx.ranges(bounds[:-1][long], per_row[long])] = tx.grams(codes, size)[tx.ranges(firsts[:-1][long], per_row[long])]
    for n in range(1, size):  # a shorter text is one shingle
        short = counts == n
        if short.any():
            shingles[bounds[:-1][short]] = tx.grams(codes, n)[firsts[:-1][short]] ^ np.uint64(n)
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        shingles[begin:end].sort()
    new = np.ones(len(shingles), bool)
    new[1:] = shingles[1:] != shingles[:-1]
    new[bounds[:-1][per_row > 0]] = True
    return shingles[new], np.append(0, np.cumsum(new))[bounds]


def _signatures(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in tx.pieces(batch.column("text")):
                shingles, bounds = shingle_sets(data, offsets, size)
                counts = np.diff(bounds)
                full = np.flatnonzero(counts)
                heads = bounds[:-1][full]
                names = np.zeros((2, len(counts)), np.uint64)
                least = np.zeros((HASHES, len(counts)), np.uint64)
                if len(full):
                    for i in range(2):
                        names[i, full] = np.add.reduceat(tx.mix(shingles + np.uint64(i)), heads)
                    narrow = (shingles >> np.uint64(32)).astype(np.uint32)
                    for i, (factor, mask) in enumerate(zip(_FACTORS, _MASKS, strict=True)):
                        least[i, full] = np.minimum.reduceat((narrow ^ mask) * factor, heads)
                trees = np.zeros((len(counts), TREES), np.uint64)
                for tree in range(TREES):
                    key = np.full(len(counts), tree, np.uint64)
                    for i in range(DEPTH):
                        key = tx.mix(key * np.uint64(3) + least[tree * DEPTH + i])
                    trees[:, tree] = key
                # What sorts the documents that share a tree's first hashes: eight bits of each hash that comes next.
                after = np.zeros((len(counts), TREES), np.uint64)
                for i in range(DEEPER):
                    after = after << np.uint64(8) | (least[(np.arange(1, TREES + 1) * DEPTH + i) % HASHES] >> np.uint64(16) & np.uint64(255)).T
                bits = np.zeros((len(counts), HASHES // 16), np.uint64)
                for i in range(HASHES):
                    bits[:, i // 16] |= (least[i] >> np.uint64(9) & np.uint64(15)) << np.uint64(i % 16 * 4)
                lists = pa.array(np.arange(len(counts) + 1, dtype=np.int32) * TREES)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc").slice(row, len(counts)),
                        pa.array(counts),
                        *(pa.array(x.view(np.int64)) for x in names),
                        *(pa.ListArray.from_arrays(lists, pa.array(x.ravel().view(np.int64))) for x in (trees, after)),
                        *(pa.array(x.view(np.int64)) for x in bits.T.copy()),
                    ],
                    ["doc", "n_shingles", "name1", "name2", "trees", "after", *BITS],
                )

    return sign


def _sets(size: int):
    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in tx.pieces(batch.column("text")):
                shingles, bounds = shingle_sets(data, offsets, size)
                n = len(bounds) - 1
                keys = [batch.column(x).slice(row, n) for x in ("region", "blocks", "doc")]
                own = tx.slices(shingles.view(np.uint8), bounds[:-1] * 8, bounds[1:] * 8)
                yield pa.RecordBatch.from_arrays([*keys, own.cast(pa.binary())], ["region", "blocks", "doc", "shingles"])

    return take


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every set, the first of those that it is connected with through links."""
    counts = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), counts)
    together = np.concatenate(sets)
    by = np.argsort(together, kind="stable")
    together, owner = together[by], owner[by]
    heads = np.flatnonzero(np.concatenate([[True], together[1:] != together[:-1]]))
    runs = np.diff(np.append(heads, len(together)))
    column = np.repeat(np.cumsum(runs > 1) - 1, runs)  # shingles of one set alone cannot be shared
    shared = np.repeat(runs > 1, runs)
    column, owner = column[shared], owner[shared]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 8_192
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        own = slice(*np.searchsorted(column, [first, first + width]))
        has = np.zeros((len(sets), width), np.float32)
        has[owner[own], column[own] - first] = 1
        common += has @ has.T
    common = common.astype(np.int64)
    links = 100 * common >= percent * (counts[:, None] + counts - common)
    np.fill_diagonal(links, True)
    first = np.arange(len(sets))
    while True:
        lower = np.where(links, first, len(sets)).min(axis=1)
        lower = lower[lower]
        if (lower == first).all():
            return first
        first = lower


def _compare(percent: int):
    """Links within groups of rows with one key: every document with the smallest id it is connected with."""

    def flush(ids: list[int], sets: list[bytes]) -> pa.RecordBatch:
        first = _linked([np.frombuffer(x, np.uint64) for x in sets], percent) if len(ids) > 1 else np.zeros(len(ids), int)
        ids = np.array(ids, np.int64)
        return pa.record_batch([pa.array(ids), pa.array(ids[first])], ["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets = None, [], []
        for batch in batches:
            columns = (batch.column(x).to_pylist() for x in ("region", "i", "j", "doc", "shingles"))
            for *new, doc, shingles in zip(*columns, strict=True):
                if new != key:
                    if len(ids) > 1:
                        yield flush(ids, sets)
                    key, ids, sets = new, [], []
                ids.append(doc)
                sets.append(shingles)
        if len(ids) > 1:
            yield flush(ids, sets)

    return compare


def _alike(one: str, other: str, percent: int) -> Column:
    """Whether two signatures agree in as many hashes as a similarity of ``percent`` gives, less five standard deviations.
    Of different hashes, one in 16 has the same four bits."""
    chance = percent / 100 + (1 - percent / 100) / 16
    least = HASHES * chance - 5 * math.sqrt(HASHES * chance * (1 - chance))
    different = F.lit(0)
    for x in BITS:
        bits = F.col(f"{one}.{x}").bitwiseXOR(F.col(f"{other}.{x}"))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        different += F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))
    return different <= HASHES - math.floor(least)


def group_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles have at least ``percent`` per cent in common.

    Words are runs of anything but white space, with A-Z in lower case; a text with fewer words is one shingle. Returns
    one row per row of ``docs``: doc_id, n_shingles and component_id, the smallest id that links lead to. A text without
    words is linked with nothing. A null id counts as the largest; rows that share an id are in one group. Other columns
    of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST_ID)).alias("doc"), F.col(text_col).alias("text"))
    signed = docs.mapInArrow(
        _signatures(size),
        f"doc long, n_shingles long, name1 long, name2 long, trees array<long>, after array<long>, {' long, '.join(BITS)} long",
    ).checkpoint()
    # One document stands for all with the same set.
    alike = (
        signed.where("n_shingles > 0")
        .groupBy("name1", "name2")
        .agg(F.min("doc").alias("first"), F.any_value(F.struct("trees", "after", *BITS)).alias("s"))
    )
    order = Window.partitionBy("tree.trees").orderBy("tree.after", "own.first")
    rows = alike.select(F.struct("first", *(f"s.{x}" for x in BITS)).alias("own"), F.explode(F.arrays_zip("s.trees", "s.after")).alias("tree"))
    rows = rows.select("own", *(F.lead("own", i).over(order).alias(f"next{i}") for i in range(1, NEIGHBOURS + 1)))
    close = (F.when(_alike("own", f"next{i}", percent), F.col(f"next{i}.first")) for i in range(1, NEIGHBOURS + 1))
    near = rows.select(F.col("own.first").alias("a"), F.explode(F.array_compact(F.array(*close))).alias("b")).distinct()
    found = components(near)
    members = found.select(F.col("node").alias("doc"), F.col("component").alias("region")).union(
        found.select("component", "component").distinct()
    )
    blocks = members.groupBy("region").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    # A region of several blocks is compared block by block: a document goes to each pair with its own block.
    block = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    pairs = (
        docs.join(members.join(blocks, "region"), "doc")
        .mapInArrow(_sets(size), "region long, blocks int, doc long, shingles binary")
        .withColumn("own", block)
        .withColumn("other", F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1))))
        .where("blocks = 1 or other != own")
        .select("region", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "doc", "shingles")
    )
    links = pairs.repartition("region", "i", "j").sortWithinPartitions("region", "i", "j", "doc").mapInArrow(_compare(percent), "a long, b long")
    groups = components(links.where("a != b"))
    named = alike.select("name1", "name2", "first").join(groups.withColumnRenamed("node", "first"), "first", "left")
    named = named.select("name1", "name2", F.coalesce("component", "first").alias("component"))
    given = lambda x: F.when(x != _LAST_ID, x).cast(dict(docs.dtypes)["doc"])
    return signed.select("doc", "n_shingles", "name1", "name2").join(named, ["name1", "name2"], "left").select(
        given(F.col("doc")).alias("doc_id"), "n_shingles", given(F.coalesce("component", "doc")).alias("component_id")
    )
