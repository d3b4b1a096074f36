"""Finding secrets in texts: known shapes, and strings that look random.

Besides assignments, access keys and hexadecimal runs, every longer token is tested for randomness. Its characters
suggest an encoding (hexadecimal, base 32 or base 64); under it three tests ask whether the symbols could be drawn
independently and evenly: chi-squared for their frequencies, runs above and below the middle, and serial correlation.
A token that fails any is ordinary text or a counter. For those that pass, the p-value says how seldom ordinary text is
so much likelier to be random symbols of that encoding than text, and the Benjamini-Hochberg rule over all tokens of the
document keeps the expected share of false discoveries below a limit. Short tokens rarely reach it.

A key can stand in a path or a name, so a token with signs is also tested in parts: between slashes, between dashes, and
between any signs. Of parts that overlap, the least likely text is reported.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile(r"[0-9a-f]{16,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}")
#: Only texts with one of these can hold an assignment.
KEYWORDS = ("passw", "secret", "token", "api")
#: Encodings from the narrowest: symbols in the order of their values.
ENCODINGS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
)
#: How often a lower-case letter, capital, digit or sign is followed by each of them in ordinary words, names and paths.
KIND_AFTER = ((0.85, 0.05, 0.05, 0.05), (0.10, 0.80, 0.05, 0.05), (0.07, 0.05, 0.80, 0.08), (0.55, 0.20, 0.20, 0.05))
#: For each letter from a to z, how rare each letter is after it in English text and program code: halvings of its share.
#: Six at most, as other languages have other pairs.
RARITY = (
    "65446656566343656343666666 36562666436366466556366636 36663664564466266563566666 46651666366666466556466666 "
    "56445466666353656333666466 36664466266466266355466666 56662665366464566436466666 36661666366666366565666666 "
    "66556356666442466533666666 56561666666666366666366666 56661666466465666646564666 46652366366466466645466656 "
    "35662666466656336656566666 36433636566666366643566666 65546566666542646254465666 36662666566466346363566656 "
    "66666666666666666566166666 36662646466654366444566656 56661665466666556642566666 46663662366666466355466656 "
    "65663566566343646243666666 16661666466666666666666666 36663663266665466356666666 46264666466666636662666666 "
    "66664666466655526633665666 56661666366666566666666666 "
).split()
#: Level of the randomness tests, and the share of false discoveries.
LEVEL, FALSE_SHARE = 0.001, 0.001
KINDS = ("assign", "access", "hex", "random")
LEAST = 20
PARTS = tuple(map(re.compile, (r"[^+/]+", r"[^_-]+", r"[^+/_-]+")))


def _text_model() -> dict[tuple[str, str], float]:
    """The logarithm of the chance of every symbol after every other in ordinary text."""
    kinds = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "+/-_")
    model = {}
    for i, before in enumerate(kinds):
        for row, a in enumerate(before):
            for j, after in enumerate(kinds):
                shares = [2.0 ** -int(x) for x in RARITY[row]] if i < 2 and j < 2 else [1.0] * len(after)
                model |= {(a, b): math.log(KIND_AFTER[i][j] * x / sum(shares)) for b, x in zip(after, shares, strict=True)}
    return model


_IN_TEXT = _text_model()


def _tail(z: float) -> float:
    """Chance of a standard normal value beyond ``z`` on either side."""
    return math.erfc(abs(z) / math.sqrt(2))


def _alphabet(token: str) -> str | None:
    """The narrowest encoding that has all symbols of ``token``."""
    symbols = set(token)
    return next((x for x in ENCODINGS if symbols <= set(x)), None)


def looks_random(token: str) -> bool:
    """Whether the symbols of ``token`` pass all three tests under its narrowest encoding."""
    alphabet = _alphabet(token)
    if alphabet is None:
        return False
    size, n = len(alphabet), len(token)
    chi = sum(c * c for c in Counter(token).values()) * size / n - n
    free = size - 1  # Wilson and Hilferty: the cube root of chi-squared is nearly normal
    uneven = ((max(chi, 0) / free) ** (1 / 3) - (1 - 2 / (9 * free))) / math.sqrt(2 / (9 * free))
    values = [alphabet.index(x) for x in token]
    high = [2 * x >= size for x in values]
    above = sum(high)
    if not 0 < above < n:
        return False
    runs, mean = 1 + sum(a != b for a, b in zip(high, high[1:])), 1 + 2 * above * (n - above) / n
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    middle = sum(values) / n
    power = sum((x - middle) ** 2 for x in values)
    serial = sum((a - middle) * (b - middle) for a, b in zip(values, values[1:])) / power * math.sqrt(n)
    return math.erfc(uneven / math.sqrt(2)) / 2 > LEVEL and _tail((runs - mean) / spread) > LEVEL and _tail(serial) > LEVEL


def chance_in_text(token: str) -> float:
    """The logarithm of a p-value: at most this share of ordinary tokens is as much likelier under the inferred encoding, with all symbols evenly drawn,
    than as text: by Markov's inequality, the inverse of that ratio. 0 for a token that fits no encoding."""
    alphabet = _alphabet(token)
    if alphabet is None:
        return 0.0
    # The first symbol counts as one that follows a sign.
    as_text = sum(map(_IN_TEXT.__getitem__, zip("_" + token, token)))
    return min(0.0, as_text + len(token) * math.log(len(alphabet)))


def _candidates(text: str) -> dict[tuple[int, int], int]:
    """Where tokens and their parts start and end, with the start of the token."""
    found = {}
    for m in TOKEN.finditer(text):
        found[m.span()] = m.start()
        if not m[0].isalnum():
            found |= {x.span(): m.start() for part in PARTS for x in part.finditer(text, *m.span()) if x.end() - x.start() >= LEAST}
    return found


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, place in ``KINDS``, end) of everything found, in that order; places are code points, the end exclusive."""
    found = []
    low = text.lower()
    if any(x in low for x in KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end()) for m in HEXADECIMAL.finditer(text)]
    tokens = sorted((chance_in_text(text[start:end]), start, end, token) for (start, end), token in _candidates(text).items())
    last = max((i for i, x in enumerate(tokens, 1) if x[0] <= math.log(FALSE_SHARE * i / len(tokens))), default=0)
    taken: dict[int, list[tuple[int, int]]] = {}
    for _, start, end, token in tokens[:last]:
        own = taken.setdefault(token, [])
        if all(end <= a or b <= start for a, b in own) and looks_random(text[start:end]):
            own.append((start, end))
            found.append((start, 3, end))
    return sorted(found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), 1_000):
            part = batch.slice(first, 1_000)
            spans = [
                [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in find_secrets(x or "")]
                for x in part.column("text").to_pylist()
            ]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])


def scan_for_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id and spans, an array of (kind, start, end) sorted by start and then kind.

    Kinds are assign (a keyword, then a value of 12 characters or more), access (cloud access keys), hex (16 digits or more)
    and random (tokens that the tests pick out). Places count code points, the end exclusive. A null text counts as empty;
    ids are passed on as they are, null or repeated. Other columns of ``docs`` are ignored.
    """
    kind = dict(docs.dtypes)[id_col]
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        _scan, f"doc_id {kind}, spans array<struct<kind: string, start: long, end: long>>"
    )
