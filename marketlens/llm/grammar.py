"""A run-length grammar of a sequence by recompression, and longest common extensions read off it.

Two steps alternate. Block compression replaces every stretch of one repeated symbol by a new symbol; pair compression
splits the symbols into left and right ones and replaces every left symbol with a right one behind it. Both look at a
symbol and its neighbour only, so equal parts of the sequence get equal symbols except near their edges. Two places are
then compared by climbing to the longest symbols that they share and down again where they part.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Ways to split the symbols of which the one with the most pairs is taken.
SPLITS = 4


class Level(NamedTuple):
    """The symbols of one level. ``starts`` has the word where each begins; ``up`` the symbol of the next level that
    begins there (-1: none does) and ``down`` the first symbol of the level below that each stands for. In a level
    that blocks are made of, ``left`` and ``right`` bound the stretch of equal symbols around each symbol."""

    symbols: np.ndarray
    starts: np.ndarray
    down: np.ndarray
    up: np.ndarray | None
    left: np.ndarray | None
    right: np.ndarray | None


def _heads(symbols: np.ndarray, blocks: bool, depth: int) -> np.ndarray:
    """Which symbols begin a symbol of the next level. The splits change with the depth, so that no level stays stuck."""
    heads = np.ones(len(symbols), bool)
    if blocks:
        heads[1:] = symbols[1:] != symbols[:-1]
        return heads
    most = 0
    for split in range(SPLITS * depth, SPLITS * (depth + 1)):
        # A fixed pseudo-random side for each symbol.
        code = (symbols + (split + 1) * 0x10001).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        side = (code ^ (code >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(63)
        tails = (side[:-1] == 0) & (side[1:] == 1)
        if (n := np.count_nonzero(tails)) > most:
            most, heads[1:] = n, ~tails
    return heads


def recompress(words: np.ndarray) -> list[Level]:
    """The levels of the grammar of ``words`` (whole numbers), from the words up, until no symbol occurs twice.

    The first and the last word must be unique. Levels shrink geometrically, so all together hold a few times as many
    symbols as there are words.
    """
    levels, blocks = [], True
    symbols, starts, down = words.astype(np.int64), np.arange(len(words)), np.arange(len(words))
    while True:
        ordered = np.sort(symbols)
        if not (ordered[1:] == ordered[:-1]).any():
            return [*levels, Level(symbols, starts, down, None, None, None)]
        heads = _heads(symbols, blocks, len(levels))
        first = np.flatnonzero(heads)
        number = np.cumsum(heads) - 1
        ends = np.append(first[1:], len(symbols))
        sides = (first[number], ends[number]) if blocks else (None, None)
        levels.append(Level(symbols, starts, down, np.where(heads, number, -1), *sides))
        joined = ends - first > 1
        # New names for what is joined: the symbol with its number of repetitions, or with the symbol behind it.
        second = (ends - first if blocks else symbols[ends - 1])[joined]
        top = int(ordered[-1]) + 1
        _, left = np.unique(symbols[first[joined]], return_inverse=True)
        names = np.unique(left * (int(second.max(initial=0)) + 1) + second, return_inverse=True)[1]
        symbols = symbols[first]
        symbols[joined] = top + names
        starts, down, blocks = starts[first], first, not blocks


def _step(level: Level, a: np.ndarray, b: np.ndarray, back: int) -> tuple[np.ndarray, np.ndarray]:
    """Both places after the equal symbols at ``a`` and ``b`` (before them if ``back``): one symbol, or as many
    repetitions as both have."""
    if level.left is None:
        n = 1
    elif back:
        n = np.minimum(a - level.left[a - 1], b - level.left[b - 1])
    else:
        n = np.minimum(level.right[a] - a, level.right[b] - b)
    return (a - n, b - n) if back else (a + n, b + n)


def extensions(levels: list[Level], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """For every pair of different places: how many equal words follow both, or end before both if ``back``."""
    back, result = int(back), np.zeros(len(a), np.int64)
    origin, at = a, np.arange(len(a))
    parted: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for level in levels:
        # Climbing: equal symbols lead on; where the next level has no symbol that begins at both places, one step does.
        equal = level.symbols[a - back] == level.symbols[b - back]
        parted.append((at[~equal], a[~equal], b[~equal]))
        a, b, at = a[equal], b[equal], at[equal]
        if not len(at):
            break
        low = (level.up[a] < 0) | (level.up[b] < 0)
        a[low], b[low] = _step(level, a[low], b[low], back)
        high = (level.up[a] >= 0) & (level.up[b] >= 0)
        # Of a longer and a shorter block only one has ended: the places part here.
        parted.append((at[~high], a[~high], b[~high]))
        a, b, at = level.up[a[high]], level.up[b[high]], at[high]
    a = b = at = np.zeros(0, np.int64)
    for i in range((len(parted) - 1) // 2, -1, -1):
        # Descending: symbols that differ may begin with equal parts.
        level, more = levels[i], parted[2 * i : 2 * i + 2]
        at, a, b = (np.concatenate(x) for x in zip((at, a, b), *more))
        while (equal := np.flatnonzero(level.symbols[a - back] == level.symbols[b - back])).size:
            a[equal], b[equal] = _step(level, a[equal], b[equal], back)
        if i:
            a, b = level.down[a], level.down[b]
    result[at] = np.abs(a - origin[at])
    return result
