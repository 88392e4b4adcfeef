"""Plain-Python versions of the feed rules, row by row, for checking the Spark jobs.

They follow the same written rules (latest attempt per page, decoding with
field names in any case, sequences, all-or-nothing feeds) with Python's own
JSON parser, on small inputs collected to the test process.
"""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import json
import re

RFC3339 = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$")
ZERO_MICROS = -62135596800000000


class Bad(Exception):
    pass


def _reject_constant(name):
    raise Bad(name)


def loads(text):
    if text is None or text.strip() == "":
        raise Bad("blank")
    try:
        return json.loads(text, parse_constant=_reject_constant, parse_float=decimal.Decimal)
    except (ValueError, RecursionError) as e:
        raise Bad(str(e)) from e


def field(obj, name):
    if name in obj:
        return obj[name]
    for k, v in obj.items():
        if k.lower() == name.lower():
            return v
    return None


def as_obj(v):
    if v is None:
        return {}
    if not isinstance(v, dict):
        raise Bad("object expected")
    return v


def as_list(v):
    if v is None:
        return []
    if not isinstance(v, list):
        raise Bad("list expected")
    return v


def as_int(v):
    if v is None:
        return 0
    if isinstance(v, bool) or not isinstance(v, int):
        raise Bad("integer expected")
    if not -(2**63) <= v < 2**63:
        raise Bad("range")
    return v


def as_str(v):
    if v is None:
        return ""
    if not isinstance(v, str):
        raise Bad("string expected")
    return v


def as_num(v):
    if v is None:
        return decimal.Decimal(0)
    if isinstance(v, bool) or not isinstance(v, (int, decimal.Decimal)):
        raise Bad("number expected")
    return decimal.Decimal(v)


def as_instant(v):
    """Epoch microseconds of an RFC 3339 text, truncated; None gives the zero instant."""
    if v is None:
        return ZERO_MICROS
    if not isinstance(v, str) or not RFC3339.match(v):
        raise Bad("instant expected")
    m = re.match(r"^(.{19})(\.\d+)?(.*)$", v)
    frac = (m.group(2) or ".0")[1:7].ljust(6, "0")
    zone = m.group(3)
    try:
        base = dt.datetime.strptime(m.group(1), "%Y-%m-%dT%H:%M:%S")
    except ValueError as e:
        raise Bad("date") from e
    if zone == "Z":
        offset = 0
    else:
        sign = 1 if zone[0] == "+" else -1
        offset = sign * (int(zone[1:3]) * 3600 + int(zone[4:6]) * 60)
    delta = base - dt.datetime(1970, 1, 1)
    seconds = delta.days * 86400 + delta.seconds - offset
    return seconds * 1_000_000 + int(frac)


def round_half_up(x: decimal.Decimal, places: int) -> decimal.Decimal:
    return x.quantize(decimal.Decimal(1).scaleb(-places), rounding=decimal.ROUND_HALF_UP)


def decode(feed, body):
    """(api_error, items) of a page body, or raise Bad."""
    doc = loads(body)
    if feed == "user":
        o = as_obj(doc)
        as_int(field(o, "userId"))
        return False, [tuple(as_str(field(o, k)) for k in ("userReference", "firstName", "lastName", "email"))]
    if feed == "reservations":
        items = []
        for e in as_list(doc):
            e = as_obj(e)
            items.append(
                (
                    as_str(field(e, "licencePlate")),
                    as_int(field(e, "openCallSuccessfulTime")),
                    as_int(field(e, "closeCallSuccessfulTime")),
                )
            )
        return False, items
    o = as_obj(doc)
    errors = field(o, "errors")
    api_error = errors is not None and errors != []
    viewer = as_obj(field(as_obj(field(o, "data")), "viewer"))
    items = []
    if feed == "invoices":
        for e in as_list(field(viewer, "invoices")):
            e = as_obj(e)
            amount = as_num(field(as_obj(field(e, "total")), "amount"))
            items.append((as_instant(field(e, "date")), round_half_up(amount, 2)))
    else:
        for e in as_list(field(as_obj(field(viewer, "creditVouchers")), "edges")):
            n = as_obj(field(as_obj(e), "node"))
            items.append((as_instant(field(n, "grantedAt")), round_half_up(as_num(field(n, "value")), 4)))
    return api_error, items


def seq_index(feed, cursor):
    if feed == "user":
        return 0 if cursor == 0 else None
    if feed == "reservations":
        return cursor - 1 if cursor >= 1 else None
    if feed == "invoices":
        return cursor // 10 if cursor >= 0 and cursor % 10 == 0 else None
    if feed == "vouchers":
        return cursor if cursor >= 0 else None
    return None


def cursor_at(feed, idx):
    return {"user": 0, "reservations": 1 + idx, "invoices": 10 * idx, "vouchers": idx}[feed]


def pages_model(rows):
    """rows: (user_id, feed, cursor, status, body, fetched_micros) -> per-page dict."""
    by_page = collections.defaultdict(list)
    for r in rows:
        by_page[r[:3]].append(r)
    out = {}
    for key, rs in by_page.items():
        latest = max(r[5] for r in rs)
        tied = {(r[3], r[4]) for r in rs if r[5] == latest}
        page = {"attempts": len(rs), "latest": latest, "conflict": len(tied) > 1}
        status, body = next(iter(tied))
        page["status"], page["body"] = status, body
        page["idx"] = seq_index(key[1], key[2])
        good, api_error, items, decodes = False, False, None, False
        if not page["conflict"] and status == 200:
            try:
                api_error, items = decode(key[1], body)
                decodes = True
            except Bad:
                decodes = False
        good = page["idx"] is not None and not page["conflict"] and status == 200 and decodes and not api_error
        page.update(good=good, decodes=decodes, api_error=api_error, items=items)
        page["empty"] = good and key[1] != "user" and len(items) == 0
        out[key] = page
    return out


def feeds_model(pages):
    """Per (user_id, feed): complete, next_cursor, first_empty index."""
    feeds = collections.defaultdict(dict)
    for (u, f, c), p in pages.items():
        if p["idx"] is not None:
            feeds[(u, f)][p["idx"]] = p
        else:
            feeds.setdefault((u, f), {})
    out = {}
    for (u, f), by_idx in feeds.items():
        first_empty = min((i for i, p in by_idx.items() if p["empty"]), default=None)
        i = 0
        while True:
            p = by_idx.get(i)
            if p is None or not p["good"]:
                out[(u, f)] = (False, cursor_at(f, i), first_empty)
                break
            if f == "user" or p["empty"]:
                out[(u, f)] = (True, None, first_empty)
                break
            i += 1
    return out


def loaded_items(rows, feed):
    """Items of the complete ``feed`` feeds: (user_id, item tuple)."""
    pages = pages_model(rows)
    feeds = feeds_model(pages)
    out = []
    for (u, f, c), p in sorted(pages.items(), key=lambda kv: (kv[0][0], kv[0][2])):
        if f != feed or p["idx"] is None:
            continue
        complete, _, first_empty = feeds[(u, f)]
        if not complete:
            continue
        if f == "user":
            if p["idx"] == 0:
                out.extend((u,) + it for it in p["items"])
        elif p["idx"] < first_empty:
            out.extend((u,) + it for it in p["items"])
    return out


def decode_cache(file_name, doc):
    """Items of a cached document, or raise Bad; None for an unknown kind."""
    d = loads(doc)
    if file_name == "reservations.json":
        out = []
        for e in as_list(d):
            e = as_obj(e)
            out.append(
                (
                    as_str(field(e, "licencePlate")),
                    as_int(field(e, "openCallSuccessfulTime")),
                    as_int(field(e, "closeCallSuccessfulTime")),
                )
            )
        return {"null": d is None, "reservations": out}
    if file_name == "financials.json":
        o = as_obj(d)
        bills = [
            (as_instant(field(as_obj(b), "date")), round_half_up(as_num(field(as_obj(b), "amount")), 4))
            for b in as_list(field(o, "bills"))
        ]
        vouchers = [
            (as_instant(field(as_obj(v), "grantedAt")), round_half_up(as_num(field(as_obj(v), "value")), 4))
            for v in as_list(field(o, "vouchers"))
        ]
        return {"null": d is None, "bills": bills, "vouchers": vouchers}
    return None


def classify_cache(file_name, doc):
    if file_name not in ("reservations.json", "financials.json"):
        return "unknown", None, None, None
    try:
        r = decode_cache(file_name, doc)
    except Bad:
        return "undecodable", None, None, None
    if file_name == "reservations.json":
        n = len(r["reservations"])
        counts = (n, None, None)
    else:
        n = len(r["bills"]) + len(r["vouchers"])
        counts = (None, len(r["bills"]), len(r["vouchers"]))
    outcome = "null" if r["null"] else ("empty" if n == 0 else "items")
    return (outcome,) + counts
