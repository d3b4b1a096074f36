"""Brute-force versions of the listing job in plain Python (``json`` and ``pandas``), used as independent checks.

They read the same Parquet files and follow the written rules literally, row by row, with no Spark involved.
"""

from __future__ import annotations

import hashlib
import json
import math

import pandas as pd


def load(base_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{base_dir}/{name}.parquet")


def parse(text):
    if text is None:
        return None
    try:
        return json.loads(text)
    except (ValueError, RecursionError):
        return None


def text(d, key):
    v = d.get(key) if isinstance(d, dict) else None
    return v if isinstance(v, str) else None


def number(d, key):
    v = d.get(key) if isinstance(d, dict) else None
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def integer(d, key):
    v = d.get(key) if isinstance(d, dict) else None
    if isinstance(v, bool) or not isinstance(v, int) or not (-(2**63) <= v < 2**63):
        return None
    return v


def _none(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def _records(df: pd.DataFrame) -> list[dict]:
    return [{k: _none(v) for k, v in r.items()} for r in df.to_dict("records")]


def distinct(records: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in records:
        key = tuple(sorted((k, repr(v)) for k, v in r.items()))
        if key not in seen:
            seen.add(key)
            out.append(r)
    return out


def version(r: dict) -> tuple:
    """Orders the fetches of one request."""
    payload = r["payload"]
    digest = hashlib.sha256(payload.encode()).hexdigest() if payload is not None else ""
    return (r["fetched_at"], -1 if payload is None else len(payload), digest, r["status"])


def counted_pages(base_dir: str) -> dict:
    best = {}
    for r in _records(load(base_dir, "search_pages")):
        k = (r["term"], r["page_offset"])
        pref = version(r)
        if k not in best or pref > best[k][0]:
            best[k] = (pref, r)
    return {k: v[1] for k, v in best.items()}


def results_of(payload):
    d = parse(payload)
    if isinstance(d, dict) and isinstance(d.get("results"), list):
        return d["results"]
    return None


def search_results(base_dir: str) -> list[tuple]:
    out = []
    for (term, off), r in counted_pages(base_dir).items():
        for pos, e in enumerate(results_of(r["payload"]) or []):
            out.append((term, off, pos, text(e, "id"), text(e, "title"), number(e, "price"), text(e, "category_id")))
    return out


def accepted_pages(base_dir: str, cap: int, size: int = 50) -> list[tuple]:
    pages = counted_pages(base_dir)
    out = []
    for term in sorted({t for t, _ in pages}):
        off = 0
        while off < cap and (term, off) in pages:
            r = pages[(term, off)]
            res = results_of(r["payload"])
            n = len(res) if res is not None else 0
            out.append((term, off, n, r["status"], res or []))
            if n < size:
                break
            off += size
    return out


def search_listings(base_dir: str, cap: int) -> list[tuple]:
    terms = _records(load(base_dir, "terms"))
    per_text = {}
    for term, off, n, status, res in accepted_pages(base_dir, cap):
        per_text.setdefault(term, []).extend((off, pos, e) for pos, e in enumerate(res))
    out = []
    for t in terms:
        rows = per_text.get(t["term"], [])[:cap]
        for rank, (off, pos, e) in enumerate(rows, start=1):
            out.append((t["term_no"], t["term"], rank, off, pos, text(e, "id"), text(e, "title"),
                        number(e, "price"), text(e, "category_id")))
    return out


def _ok_batches(base_dir: str) -> list[dict]:
    rows = distinct(_records(load(base_dir, "batch_responses")))
    return [r for r in rows if r["status"] == 200 and isinstance(parse(r["payload"]), list)]


def _bodies(batch_row: dict):
    for pos, e in enumerate(parse(batch_row["payload"])):
        if isinstance(e, dict) and isinstance(e.get("body"), dict):
            yield pos, e["body"]


def scalar_text(v):
    return ("true" if v else "false") if isinstance(v, bool) else v


def written_bodies(batch_row: dict):
    """The scalar fields of every body as text, numbers in their own spelling."""
    for e in json.loads(batch_row["payload"], parse_int=str, parse_float=str):
        if isinstance(e, dict) and isinstance(e.get("body"), dict):
            yield {k: scalar_text(v) for k, v in e["body"].items() if not isinstance(v, (dict, list))}


def listing_details(base_dir: str) -> list[tuple]:
    latest = {}
    for r in _ok_batches(base_dir):
        pref = version(r)
        if r["batch_no"] not in latest or pref > latest[r["batch_no"]][0]:
            latest[r["batch_no"]] = (pref, r)
    out = []
    for b, (_, r) in latest.items():
        for (pos, body), scal in zip(_bodies(r), written_bodies(r)):
            out.append((b, pos, text(body, "id"), text(body, "title"), number(body, "price"),
                        text(body, "category_id"), integer(body, "seller_id"), scal))
    return out


def details_by_id(base_dir: str) -> dict:
    best = {}
    for r in _ok_batches(base_dir):
        for pos, body in _bodies(r):
            i = text(body, "id")
            if i is None:
                continue
            pref = (r["batch_no"], pos, r["fetched_at"])
            if i not in best or pref > best[i][0]:
                best[i] = (pref, body)
    return {k: v[1] for k, v in best.items()}


def listed_item_details(base_dir: str, cap: int) -> list[tuple]:
    det = details_by_id(base_dir)
    out = []
    for term_no, _, rank, _, _, i, *_ in search_listings(base_dir, cap):
        if i in det:
            d = det[i]
            out.append((term_no, rank, i, text(d, "title"), number(d, "price"), text(d, "category_id")))
    return out


def item_by_id(base_dir: str) -> list[tuple]:
    best = {}
    for r in _records(load(base_dir, "item_responses")):
        d = parse(r["payload"]) if r["status"] == 200 else None
        if not isinstance(d, dict):
            continue
        pref = (r["fetched_at"], len(r["payload"]), r["payload"])
        if r["item_id"] not in best or pref > best[r["item_id"]][0]:
            best[r["item_id"]] = (pref, r, d)
    return [
        (k, r["fetched_at"], text(d, "id"), text(d, "title"), number(d, "price"), text(d, "category_id"),
         integer(d, "seller_id"))
        for k, (_, r, d) in best.items()
    ]


def failed_responses(base_dir: str) -> list[tuple]:
    out = []
    specs = [
        ("search_pages", lambda r: f"{r['term']}|{r['page_offset']}",
         lambda d: isinstance(d, dict) and isinstance(d.get("results"), list)),
        ("item_responses", lambda r: r["item_id"], lambda d: isinstance(d, dict)),
        ("batch_responses", lambda r: str(r["batch_no"]), lambda d: isinstance(d, list)),
    ]
    for source, ref, ok in specs:
        for r in distinct(_records(load(base_dir, source))):
            d = parse(r["payload"])
            if r["status"] != 200:
                reason = "status"
            elif d is None and (r["payload"] is None or r["payload"].strip() != "null"):
                reason = "broken"
            elif not ok(d):
                reason = "shape"
            else:
                continue
            out.append((source, ref(r), r["status"], reason, r["fetched_at"]))
    return out


def id_list(base_dir: str, cap: int) -> list[str]:
    rows = sorted(search_listings(base_dir, cap), key=lambda r: (r[0], r[2]))
    return [r[5] for r in rows if r[5] is not None]


def finite_prices(rows, idx: int) -> list[float]:
    return [r[idx] for r in rows if r[idx] is not None and math.isfinite(r[idx])]


def latest_item_details(base_dir: str) -> list[tuple]:
    """Per id the newest document from single lookups and latest-per-batch bodies (ties: batch first, then higher
    batch and position, then the longer payload)."""
    docs = []
    for r in distinct(_records(load(base_dir, "item_responses"))):
        d = parse(r["payload"]) if r["status"] == 200 else None
        if isinstance(d, dict):
            docs.append(((r["fetched_at"], 0, -1, -1, len(r["payload"])), "item_responses", r["fetched_at"], d))
    latest = {}
    for r in _ok_batches(base_dir):
        pref = version(r)
        if r["batch_no"] not in latest or pref > latest[r["batch_no"]][0]:
            latest[r["batch_no"]] = (pref, r)
    for b, (_, r) in latest.items():
        for pos, body in _bodies(r):
            docs.append(((r["fetched_at"], 1, b, pos, len(r["payload"])), "batch_responses", r["fetched_at"], body))
    best = {}
    for pref, source, fetched, d in docs:
        i = text(d, "id")
        if i is not None and (i not in best or pref > best[i][0]):
            best[i] = (pref, source, fetched, d)
    return [(i, s, f, text(d, "title"), number(d, "price"), text(d, "category_id"), integer(d, "seller_id"))
            for i, (_, s, f, d) in best.items()]


def document_keys(base_dir: str) -> set[str]:
    keys = set()
    for r in _records(load(base_dir, "item_responses")):
        d = parse(r["payload"]) if r["status"] == 200 else None
        if isinstance(d, dict):
            keys |= {k for k, v in d.items() if not isinstance(v, (dict, list))}
    for r in _ok_batches(base_dir):
        for _, body in _bodies(r):
            keys |= {k for k, v in body.items() if not isinstance(v, (dict, list))}
    return keys
