"""The trie of conversation prefixes: which openings conversations share, and how much text the sharing would save.

Conversations are sorted by their turns and cut into shards, so that a shard holds whole branches of the trie, and only
the nodes on the paths at its two edges go on in other shards. In a shard every distinct prefix gets a slot by a minimal
perfect hash, counts are scattered into flat arrays by slot, and subtree totals flow from slot to parent slot, deepest
first. All figures are sums or minima that count a node in one shard only, so the few nodes at the edges are then added up.
An opening that a third of all conversations share is spread over as many shards as those conversations fill.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.text import mix
from marketlens.operators.joins import join_small
from marketlens.session import shared_dir

#: Ids that travel in one row where the list of a node's conversations is put together from several shards.
IDS_A_ROW = 1_000

NODE = (
    "high long, low long, parent_high long, parent_low long, depth long, conv_id long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_bytes long, ends_sha256 string, shard int, part int, ends string, cut boolean"
)


class PerfectHash:
    """A minimal perfect hash: n different 64-bit keys to the slots 0 to n - 1.

    Each round spreads the keys that are left over twice as many places; those alone in their place keep it, and the slot
    is the number of kept places before it.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.size, self.rounds, taken = len(keys), [], 0
        while len(keys):
            place = self._places(keys, len(self.rounds), 2 * len(keys))
            alone = np.bincount(place, minlength=2 * len(keys)) == 1
            self.rounds.append(np.where(alone, np.cumsum(alone) - 1 + taken, -1))
            taken += np.count_nonzero(alone)
            keys = keys[~alone[place]]

    @staticmethod
    def _places(keys: np.ndarray, number: int, places: int) -> np.ndarray:
        return (mix(keys + np.uint64((number + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(places)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        slots, left = np.full(len(keys), -1), np.arange(len(keys))
        for number, kept in enumerate(self.rounds):
            slots[left] = kept[self._places(keys[left], number, len(kept))]
            left = left[slots[left] < 0]
        return slots


def _prefixes(codes: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """A code for every prefix from the codes of its turns (one entry each, and one of depth 0 in front of each row)."""
    codes = mix(codes.astype(np.uint64) + depth.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    codes[depth == 0] = 0
    sums = np.cumsum(codes)
    fronts = np.flatnonzero(depth == 0)
    return sums - np.repeat(sums[fronts], np.diff(np.append(fronts, len(codes))))


def _numbered(high: np.ndarray, low: np.ndarray) -> tuple[int, np.ndarray]:
    """The number of distinct prefixes, and the slot of each entry; entries with one slot are equal in both codes."""
    salt = 0
    while True:
        keys = mix(high + low * np.uint64(2 * salt)) if salt else high
        table = PerfectHash(np.unique(keys))
        slots = table.slots(keys)
        highs, lows = np.zeros((2, table.size), np.uint64)
        highs[slots], lows[slots] = high, low
        if (highs[slots] == high).all() and (lows[slots] == low).all():
            return table.size, slots
        salt += 1


def _shard(ids: np.ndarray, lengths: np.ndarray, turns: np.ndarray, before: int, after: int) -> tuple[pa.RecordBatch, list[dict]]:
    """The nodes of one shard, and the ids of conversations that end at its cut nodes. ``turns`` has the two codes and the size of every turn; the first conversation shares
    ``before`` turns with the one before the shard, and the last one ``after`` with the next (-1: there is none)."""
    fronts = np.cumsum(lengths + 1) - lengths - 1
    n = len(ids) + int(lengths.sum())
    depth = np.arange(n) - np.repeat(fronts, lengths + 1)
    entries = np.zeros((3, n), np.int64)
    entries[:, depth > 0] = turns
    high, low = _prefixes(entries[0], depth), _prefixes(entries[1], depth)
    nodes, slots = _numbered(high, low)
    tails = fronts + lengths

    # Counts and properties, scattered by slot.
    inner = np.flatnonzero(depth > 0)
    codes = np.zeros((2, nodes), np.int64)
    codes[:, slots] = high.view(np.int64), low.view(np.int64)
    deep, size, parent = np.zeros(nodes, np.int64), np.zeros(nodes, np.int64), np.full(nodes, -1)
    deep[slots], size[slots] = depth, entries[2]
    parent[slots[inner]] = slots[inner - 1]
    members = np.bincount(slots, minlength=nodes)
    smallest = np.full(nodes, np.iinfo(np.int64).max)
    np.minimum.at(smallest, slots, np.repeat(ids, lengths + 1))

    # What began in an earlier shard was counted there; what goes on in a later one may have children there.
    earlier, later = np.zeros(nodes, bool), np.zeros(nodes, bool)
    earlier[slots[fronts[0] : fronts[0] + before + 1]] = True
    later[slots[fronts[-1] : fronts[-1] + after + 1]] = True
    cut, child = earlier | later, parent >= 0
    has_child = np.zeros(nodes, bool)
    has_child[parent[child]] = True
    children = np.bincount(parent[child & ~earlier], minlength=nodes)
    totals = np.stack([(~has_child & ~later).astype(np.int64), (members - ~earlier) * size])
    order = np.argsort(-deep, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(deep[order])) + 1)[:-1]:
        np.add.at(totals, (slice(None), parent[level]), totals[:, level])

    # Conversations that end at a node are neighbours, in the order of their ids.
    digests = np.full(nodes, hashlib.sha256().hexdigest(), object)
    open_ends = []
    bounds = np.flatnonzero(np.append(True, np.diff(slots[tails]) != 0))
    for start, end in zip(bounds, np.append(bounds[1:], len(ids))):
        node = slots[tails[start]]
        if cut[node]:
            key = {"high": codes[0, node], "low": codes[1, node], "cut": True}
            for part, x in enumerate(range(start, end, IDS_A_ROW)):
                open_ends.append(key | {"part": part, "ends": ",".join(map(str, ids[x : min(x + IDS_A_ROW, end)].tolist()))})
        else:
            digests[node] = hashlib.sha256(",".join(map(str, ids[start:end].tolist())).encode()).hexdigest()

    known = child & ~cut[parent]
    batch = pa.RecordBatch.from_arrays(
        [
            *(pa.array(x) for x in codes),
            *(pa.array(x, mask=~child) for x in codes[:, parent]),
            pa.array(deep),
            pa.array(smallest),
            pa.array(smallest[parent], mask=~known),
            *(pa.array(x) for x in (members, children, *totals)),
            pa.array(digests, pa.string(), mask=cut),
            *(pa.nulls(nodes, x) for x in (pa.int32(), pa.int32(), pa.string())),
            pa.array(cut),
        ],
        [x.split()[0] for x in NODE.split(", ")],
    )
    return batch, open_ends


def _build(edges: dict[int, tuple[int, int]]):
    names = [x.split()[0] for x in NODE.split(", ")]
    flat = lambda column: column.flatten().to_numpy(zero_copy_only=False)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(found) if (found := [x for x in batches if x.num_rows]) else None
        if table is None:
            return
        shard = table.column("shard")[0].as_py()
        turns = np.stack([np.concatenate([flat(x) for x in table.column(k).chunks]) for k in ("path", "check", "sizes")])
        lengths = np.concatenate([np.diff(x.offsets.to_numpy()) for x in table.column("path").chunks]).astype(np.int64)
        whole, ends = _shard(table.column("conv_id").to_numpy(), lengths, turns, *edges[shard])
        yield whole
        for i in range(0, len(ends), IDS_A_ROW):
            rows = [x | {"shard": shard} for x in ends[i : i + IDS_A_ROW]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x.get(k) for x in rows], whole.schema.field(k).type) for k in names], names
            )

    return build


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of the ids of every node, whose rows come one after the other."""
    last, state = None, None
    row = lambda: pa.RecordBatch.from_pylist([{"high": last[0], "low": last[1], "joined_sha256": state.hexdigest()}])
    for batch in batches:
        for high, low, text in zip(*(batch.column(x).to_pylist() for x in ("high", "low", "ends"))):
            if (high, low) != last:
                if last:
                    yield row()
                last, state = (high, low), hashlib.sha256()
                state.update(text.encode())
            else:
                state.update(b"," + text.encode())
    if last:
        yield row()


def gather_turns(
    rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
    beside: Column | None = None,
) -> DataFrame:
    """Rows of single turns to one row per conversation: conv_id, and turns as an array of (role, text).

    Turns are ordered by number, a missing one first, then by role and text; repeated rows are repeated turns. Missing roles
    and texts become empty. Rows without an id belong to no conversation and are left out. Conversations with the same
    ``beside`` come to lie in one partition, and the result has that column, so that a window over it needs no shuffle.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), *(F.coalesce(x, F.lit("")).alias(x) for x in ("role", "text")))
    keys = ["conv_id"] if beside is None else ["beside", "conv_id"]
    columns = [F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text")]
    rows = rows.select(*columns, *([] if beside is None else [beside.alias("beside")])).where("conv_id is not null")
    rows = rows.select(*keys, turn.alias("item"))
    rows = rows if beside is None else rows.repartition("beside")
    turns = F.transform(F.sort_array(F.collect_list("item")), lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text")))
    return rows.groupBy(*keys).agg(turns.alias("turns"))


def build_trie(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """One row for every distinct prefix (role and text of the first turns) of ``conversations``, the empty one included.

    ``conversations`` has a whole number as id and an array of (role, text), as ``gather_turns`` makes it. Returns:
    conv_id, the smallest conversation with that prefix; depth, its number of turns; parent_conv_id, the conv_id of the
    prefix one turn shorter (null for the empty one); n_convs, the conversations with it; n_children, its continuations by
    one turn; n_leaves, the prefixes beginning with it that nothing continues; saved_bytes, the UTF-8 bytes of text from its
    last turn on that need not be repeated if conversations share it; ends_sha256, the SHA-256 of the ids, in ascending order
    and joined by commas, of the conversations that end there.

    A null array is a conversation without turns, which ends at the empty prefix; null roles and texts are empty. A row
    without an id is left out; a repeated one counts again. Without conversations there are no rows. Other columns are
    ignored. A conversation is never split: a task holds about 200 bytes for each turn of its shard.
    """
    shared_dir(conversations.sparkSession)
    part = lambda x, name: F.coalesce(x[name], F.lit(""))
    each = lambda what: F.coalesce(F.transform("turns", what), F.expr("array()"))
    sorted_paths = (
        conversations.select(F.col(id_col).cast("long").alias("conv_id"), F.col(turns_col).alias("turns"))
        .where("conv_id is not null")
        .select(
            "conv_id",
            each(lambda x: F.xxhash64(part(x, "role"), part(x, "text"))).cast("array<long>").alias("path"),
            each(lambda x: F.xxhash64(F.lit("check"), part(x, "role"), part(x, "text"))).cast("array<long>").alias("check"),
            each(lambda x: F.octet_length(part(x, "text"))).cast("array<long>").alias("sizes"),
        )
        .repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
        .withColumn("shard", F.spark_partition_id())
        .checkpoint()
    )
    # How many turns the conversations on both sides of each cut share; a row for every shard.
    shared = F.array_position(F.zip_with("last_before", "first", lambda x, y: x.eqNullSafe(y)), False)
    edges = sorted_paths.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    edges = edges.withColumn("last_before", F.lag("last").over(Window.orderBy("shard")))
    edges = edges.withColumn("before", F.coalesce(F.when(shared > 0, shared - 1).otherwise(F.size("first")), F.lit(-1)))
    edges = edges.select("shard", F.when(F.col("last_before").isNull(), -1).otherwise(F.col("before")).alias("before"))
    cuts = sorted((r.shard, r.before) for r in edges.collect())
    edge = {shard: (before, after) for (shard, before), after in zip(cuts, [*(x for _, x in cuts[1:]), -1])}

    nodes = sorted_paths.mapInArrow(_build(edge), NODE).checkpoint()
    sums = ("n_convs", "n_children", "n_leaves", "saved_bytes")
    pieces = nodes.where("ends is not null").select("high", "low", "shard", "part", "ends")
    ends = pieces.repartition("high", "low").sortWithinPartitions("high", "low", "shard", "part")
    ends = ends.mapInArrow(_digest_ends, "high long, low long, joined_sha256 string")
    joined = nodes.where("cut").groupBy("high", "low").agg(
        *(F.max(x).alias(x) for x in ("parent_high", "parent_low", "depth")), F.min("conv_id").alias("conv_id"), *(F.sum(x).alias(x) for x in sums)
    )
    joined = joined.join(ends, ["high", "low"], "left").withColumn("ends_sha256", F.coalesce("joined_sha256", F.sha2(F.lit(""), 256)))
    parents = joined.select(F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.col("conv_id").alias("cut_parent"))
    columns = ["parent_high", "parent_low", "conv_id", "depth", "parent_conv_id", *sums, "ends_sha256"]
    every = nodes.where("not cut").select(columns).unionByName(joined.withColumn("parent_conv_id", F.lit(None).cast("long")).select(columns))
    every = join_small(every, parents, ["parent_high", "parent_low"], "left")
    return every.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "cut_parent")).select(columns[2:])
