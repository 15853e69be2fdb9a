"""Brute-force Python versions of the forum jobs, used as an independent check."""

from __future__ import annotations

import collections
import datetime as dt
import math
import re
import statistics
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq

INT_RE = re.compile(r"-?[0-9]+")
TIME_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}")
STATES = set("AL AK AZ AR CA CO CT DE FL GA HI ID IL IN IA KS KY LA ME MD MA MI MN MS MO MT NE NV NH NJ "
             "NM NY NC ND OH OK OR PA RI SC SD TN TX UT VT VA WA WV WI WY".split())


def lines(tables, name):
    t = pq.read_table(f"{tables}/{name}.parquet").to_pylist()
    return t


def parse_row(line):
    try:
        el = ET.fromstring(line)
    except ET.ParseError:
        return None
    if el.tag != "row" or len(el) or (el.text or "").strip():
        return None
    return el.attrib


def to_int(v, bits):
    if v is None or not INT_RE.fullmatch(v):
        return None
    n = int(v)
    return n if -(1 << (bits - 1)) <= n < (1 << (bits - 1)) else None


def to_time(v):
    if v is None or not TIME_RE.fullmatch(v):
        return None
    try:
        return dt.datetime.strptime(v, "%Y-%m-%dT%H:%M:%S.%f")
    except ValueError:
        return None


SPECS = {
    "forum_users": [("Id", "id", "long"), ("Reputation", "reputation", "int"), ("CreationDate", "creation_date", "time"),
                    ("DisplayName", "display_name", "text"), ("LastAccessDate", "last_access_date", "time"),
                    ("Location", "location", "text"), ("Views", "views", "int"), ("UpVotes", "up_votes", "int"),
                    ("DownVotes", "down_votes", "int")],
    "forum_posts": [("Id", "id", "long"), ("PostTypeId", "post_type_id", "int"), ("ParentId", "parent_id", "long"),
                    ("CreationDate", "creation_date", "time"), ("Score", "score", "int"), ("Body", "body", "text"),
                    ("OwnerUserId", "owner_user_id", "long"), ("Title", "title", "text"), ("Tags", "tags", "text")],
    "forum_comments": [("Id", "id", "long"), ("PostId", "post_id", "long"), ("Score", "score", "int"),
                       ("Text", "text", "text"), ("CreationDate", "creation_date", "time"),
                       ("UserId", "user_id", "long")],
}


def rows(tables, name):
    out = []
    for r in lines(tables, name):
        a = parse_row(r["line"])
        if a is None:
            continue
        row = {"file_name": r["file_name"], "line_no": r["line_no"], "line": r["line"]}
        for attr, col, kind in SPECS[name]:
            v = a.get(attr)
            row[col] = (to_int(v, 64) if kind == "long" else to_int(v, 32) if kind == "int"
                        else to_time(v) if kind == "time" else v)
        out.append(row)
    return out


def state_label(loc):
    if loc is None or loc == "":
        return "Null or Empty"
    for tok in re.split(r"[ \t\n\r\f\v]", loc.upper()):
        if tok in STATES:
            return tok
    return "Unknown"


def median(vals):
    return float(statistics.median(vals))


def stdev(vals):
    return statistics.stdev(vals) if len(vals) > 1 else None


def comment_lengths(tables):
    out = collections.defaultdict(list)
    for c in rows(tables, "forum_comments"):
        if c["creation_date"] is not None and c["text"] is not None:
            out[c["creation_date"].hour].append(len(c["text"]))
    return out


def comma_tokens(text):
    parts = text.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def activity(tables):
    posts = collections.Counter(p["owner_user_id"] for p in rows(tables, "forum_posts") if p["owner_user_id"] is not None)
    rep = {}
    for u in rows(tables, "forum_users"):
        if u["id"] is None or u["reputation"] is None:
            continue
        rep[u["id"]] = max(rep.get(u["id"], u["reputation"]), u["reputation"])
    mean = sum(posts.values()) / len(posts)
    return {uid: (n, rep.get(uid), "below" if n < mean else "above") for uid, n in posts.items()}


def isclose(a, b):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
