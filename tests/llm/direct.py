"""Direct versions of the corpus operators in plain Python, for small tables: they compare everything with everything."""

from __future__ import annotations

import hashlib
import math
import re

SPACE = " \t\n\v\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def spaced(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def benchmark_passages(docs: dict, items: list[tuple], window: int = 10) -> dict:
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = alphanumeric(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            windows.setdefault(tuple(words[i : i + window]), set()).add(item)
    lengths, out = {len(x) for x in windows}, {}
    for doc, text in docs.items():
        words = alphanumeric(text)
        hit, found = set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if own := windows.get(tuple(words[i : i + n])):
                    hit.update(range(i, i + n))
                    found |= own
        names = sorted(str(x) for x in found if x is not None)
        out[doc] = (len(words), len(hit), len(names), sha(",".join(names)), bool(hit))
    return out


def nearest(vectors: dict, k: int = 20, every: int = 20) -> set:
    steps = {
        i: [math.floor(64 * x) for x in v]
        for i, v in vectors.items()
        if v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    out = set()
    for i in steps:
        if i % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(steps[i], v)), j) for j, v in steps.items() if j != i)
            out |= {(i, rank, j, -score) for rank, (score, j) in enumerate(scores[:k], 1)}
    return out


def secrets(text: str | None) -> tuple:
    text = text or ""
    assign = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    n = [sum(x[1] == kind for x in spans) for kind in range(3)]
    return (*n, sha(",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(spans))))


def repeated_lines(docs: dict, least: int = 20, documents: int = 3) -> dict:
    key = lambda line: line.strip(SPACE).translate(LOWER)
    holders: dict[str, set] = {}
    for doc, text in docs.items():
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    common = {k: max(x) for k, x in holders.items() if len(k) >= least and len(x) >= documents}
    out = {}
    for doc, text in docs.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if common.get(key(x), doc) == doc]
        out[doc] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    return out


def near_duplicates(docs: dict, size: int = 4, percent: int = 80) -> dict:
    sets = {}
    for doc, text in docs.items():
        words = spaced((text or "").translate(LOWER))
        sets[doc] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    top = {x: x for x in docs}

    def root(x):
        while top[x] != x:
            x = top[x]
        return x

    having: dict[tuple, list] = {}
    for doc, own in sets.items():
        for x in own:
            having.setdefault(x, []).append(doc)
    for doc in sorted(docs):
        common: dict = {}
        for x in sets[doc]:
            for other in having[x]:
                if other < doc:
                    common[other] = common.get(other, 0) + 1
        for other, n in common.items():
            if 100 * n >= percent * (len(sets[doc]) + len(sets[other]) - n):
                a, b = root(doc), root(other)
                top[max(a, b)] = min(a, b)
    return {x: (len(sets[x]), root(x), root(x) == x) for x in docs}


def license_phrases(text: str | None) -> tuple:
    words, places, labels = alphanumeric(text), [], set()
    for phrase, label in {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}.items():
        phrase = phrase.split()
        own = [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
        places += own
        labels |= {label} if own else set()
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def source_targets(docs: list[tuple], weights=(5, 2, 1), total: float = 1.5, most: float = 2.0) -> dict:
    """(source, text) rows: what every source is to give, sharing out the excess until none is above its limit."""
    sizes: dict = {}
    for source, text in docs:
        sizes[source] = sizes.get(source, 0) + len(spaced(text))
    order = sorted(sizes, key=lambda x: (x is None, x or ""))
    weight = {x: weights[i % len(weights)] for i, x in enumerate(order)}
    full: set = set()
    while True:
        left = total * sum(sizes.values()) - sum(most * sizes[x] for x in full)
        rest = sum(w for x, w in weight.items() if x not in full)
        target = {x: most * sizes[x] if x in full else left * weight[x] / rest for x in order}
        over = {x for x in order if x not in full and target[x] > most * sizes[x]}
        if not over:
            return {x: (sizes[x], target[x]) for x in order}
        full |= over
