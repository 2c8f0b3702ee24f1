"""A plain, sequential reading of the dump format, used as the expected result in tests.

It walks each file line by line, exactly as the format is specified, with
no Spark: records start at 'Id:' lines, 'categories: k' and 'reviews: ...
downloaded: d' consume the following lines of the record, fields are the
remaining lines with a colon.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

SIMILAR_WORD = re.compile(r"(?<!\w)\w{10}(?!\w)")
PATH_NODE = re.compile(r"\|([^|]+?)\s*\[([0-9]+)\]")


def decode(raw: bytes) -> str:
    text = raw.decode("utf-8", "replace")
    return text[:-1] if text.endswith("\r") else text


def records(rows):
    """rows: iterable of (file, line_no, bytes). Yields dicts, one per record."""
    by_file = defaultdict(list)
    for f, n, b in rows:
        by_file[f].append((n, decode(bytes(b))))
    for f in sorted(by_file):
        lines = sorted(by_file[f])
        cur = None
        for n, text in lines:
            if text.startswith("Id:"):
                if cur:
                    yield cur
                rid = re.sub(r"\s", "", text[3:])
                cur = {"file": f, "record_line": n, "id": int(rid) if re.fullmatch(r"[+-]?\d+", rid) else None,
                       "lines": [(n, text)]}
            elif cur is not None:
                cur["lines"].append((n, text))
        if cur:
            yield cur


def parse_record(rec):
    lines = rec["lines"]
    fields, paths, reviews = {}, [], []
    terminated = any(t.lstrip().startswith("reviews:") or t.strip() == "discontinued product" for _, t in lines)
    discontinued = any(t.strip() == "discontinued product" for _, t in lines)
    i = 0
    while i < len(lines):
        n, text = lines[i]
        i += 1
        if ":" not in text:
            continue
        key, value = text.split(":", 1)
        key, value = key.lstrip(), value.lstrip()
        fields[key] = value
        if key == "categories":
            try:
                k = int(value.strip())
            except ValueError:
                k = -1
            if k >= 0:
                for pn, pt in lines[i:i + k]:
                    paths.append((pn, len(paths) + 1, pt))
                i += max(k, 0)
        elif key == "reviews":
            m = value.find("downloaded:")
            d = 0
            if m >= 0:
                mm = re.match(r" *([0-9]+)", value[m + 11:])
                d = int(mm.group(1)) if mm else 0
            for rn, rt in lines[i:i + d]:
                t = rt.split()
                if len(t) >= 9:
                    y, mo, da = (int(x) for x in t[0].split("-"))
                    reviews.append((rn, dt.date(y, mo, da), t[2], int(t[4]), int(t[6]), int(t[8])))
            i += d
    return {"fields": fields, "paths": paths, "reviews": reviews, "terminated": terminated,
            "discontinued": discontinued}


def model(rows):
    """Every dump-derived table the format defines, as plain Python lists."""
    out = defaultdict(list)
    first_name, last_parent = {}, {}
    for rec in records(rows):
        p = parse_record(rec)
        text = "\n".join(t for _, t in rec["lines"])
        out["read_dump"].append((rec["file"], rec["record_line"], rec["id"], len(rec["lines"]), text))
        if not p["terminated"]:
            out["quarantine"].append((rec["file"], rec["record_line"], rec["id"], len(rec["lines"])))
            continue
        f = p["fields"]
        rank = f.get("salesrank")
        last_id = re.sub(r"\s", "", f["Id"])  # a later Id field gives the product another id
        product_id = int(last_id) if re.fullmatch(r"[+-]?\d+", last_id) else None
        out["products"].append((product_id, f.get("ASIN"), f.get("title"), f.get("group"),
                                int(rank) if rank is not None else None, not p["discontinued"]))
        if p["discontinued"]:
            out["discontinued"].append((product_id, f.get("ASIN")))
        if f.get("similar") is not None:
            for w in SIMILAR_WORD.findall(f["similar"]):
                out["similar"].append((rec["id"], w))
        for pn, path_no, pt in p["paths"]:
            nodes = PATH_NODE.findall(pt)
            prev = None
            for depth, (name, cid) in enumerate(nodes, start=1):
                cid = int(cid)
                out["paths"].append((rec["file"], rec["record_line"], rec["id"], path_no, depth, cid, name))
                first_name.setdefault(cid, name)
                out["category_product"].append((rec["id"], cid))
                if prev is not None:
                    last_parent[cid] = prev
                prev = cid
        for r in p["reviews"]:
            out["reviews"].append((rec["id"], *r[1:]))
    out["similar"] = sorted(set(out["similar"]))
    out["category_product"] = sorted(set(out["category_product"]))
    out["categories"] = sorted(first_name.items())
    out["hierarchy"] = sorted(last_parent.items())
    return out
