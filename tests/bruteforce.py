"""Straightforward single-process versions of the reports, used only as test oracles.

They read the same Parquet files with pandas and follow the definitions line by
line with Python loops, so a disagreement points at the Spark plan.
"""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pandas as pd

from lodgekit.functions.labels import extract_first_label, extract_labels


def load(source_dir: str, table: str) -> list[dict]:
    df = pd.read_parquet(f"{source_dir}/{table}.parquet")
    rows = df.astype(object).where(df.notna(), None).to_dict("records")
    for r in rows:
        for k, v in r.items():
            if isinstance(v, float) and math.isnan(v):
                r[k] = None
            elif isinstance(v, pd.Timestamp):
                r[k] = v.to_pydatetime()
    return rows


TIEBREAK = [
    "id", "loaded_at", "name", "location", "location_type", "booking_type",
    "scholar_pct", "wp_pct", "hydra_pct", "coaching_pct", "status",
]


def _newest_key(row):
    # NULL update time is newest; then each tie-break column greatest, NULL least.
    ts = row["updated_at"]
    rest = tuple((row[c] is not None, row[c] if row[c] is not None else 0) for c in TIEBREAK)
    return (ts is None, ts if ts is not None else datetime.min) + rest


def latest_per(rows, key):
    best = {}
    for r in rows:
        k = r[key]
        if k not in best or _newest_key(r) > _newest_key(best[k]):
            best[k] = r
    return list(best.values())


def active(rows):
    return [r for r in rows if r["status"] == "ACTIVE"]


def cascade(rows):
    return latest_per(latest_per(active(rows), "location"), "name")


def not_denied(rows, deny):
    names = {d["name"] for d in deny}
    return [r for r in cascade(rows) if r["name"] is None or r["name"] not in names]


def tokens_of(text):
    joined = ", ".join(extract_labels(text))
    return [p.strip() for p in joined.split(",") if p.strip()]


def _pct(v):
    return None if v is None else f"{Decimal(v):.2f}"


def report_rows(rows, deny):
    out = []
    for r in not_denied(rows, deny):
        booking = extract_labels(r["booking_type"])

        def gate(label, value):
            return value if label in booking else "-"

        base = (
            r["id"],
            r["name"],
            r["scholar_pct"],
            r["wp_pct"],
            r["hydra_pct"],
            r["coaching_pct"],
            extract_first_label(r["location_type"]),
        )
        tail = (
            ", ".join(booking),
            gate("S21", "100%"),
            gate("Scholar", _pct(r["scholar_pct"])),
            gate("Working Professional", _pct(r["wp_pct"])),
            gate("Hydra", _pct(r["hydra_pct"])),
            gate("Coaching", _pct(r["coaching_pct"])),
        )
        for token in tokens_of(r["location"]) or [""]:
            out.append(base + (token,) + tail)
    return out


def allocation_report(source_dir: str):
    return report_rows(load(source_dir, "allocation_rules"), load(source_dir, "deny_names"))


def title_case(text):
    if text is None:
        return None
    out, start = [], True
    for ch in text:
        if ch.isalnum():
            out.append(ch.upper() if start else ch.lower())
            start = False
        else:
            out.append(ch)
            start = True
    return "".join(out)


def roster_rows(source_dir: str):
    res = load(source_dir, "residences")
    mms = defaultdict(list)
    for m in load(source_dir, "micromarkets"):
        mms[m["uuid"]].append(m)
    cities = defaultdict(list)
    for c in load(source_dir, "cities"):
        cities[c["uuid"]].append(c)
    out = []
    for r in res:
        name, core = r["residence_name"], r["core_residence_name"]
        if name is None or core is None or "Dropped" in name or core.endswith("Dropped"):
            continue
        for m in mms.get(r["micromarket_id"], []) or [None]:
            city_id = None if m is None else m["city_id"]
            for c in cities.get(city_id, []) or [None]:
                out.append(
                    (
                        name,
                        core,
                        title_case(r["residence_category"]),
                        r["estate_gender"],
                        r["room_count"],
                        r["bed_count"],
                        None if m is None else m["micromarket_name"],
                        r["micromarket_id"],
                        None if c is None else c["city_name"],
                    )
                )
    return out


# ---------------------------------------------------------------- label documents

GATES = ["S21", "Scholar", "Working Professional", "Hydra", "Coaching"]


def py_strip_lower(text):
    return text.strip().lower()


def booking_gates(source_dir: str):
    out = []
    for r in load(source_dir, "allocation_rules"):
        booking = extract_labels(r["booking_type"])

        def gate(label, value):
            return value if label in booking else "-"

        out.append(
            (
                r["id"],
                r["booking_type"],
                gate("S21", "100%"),
                gate("Scholar", _pct(r["scholar_pct"])),
                gate("Working Professional", _pct(r["wp_pct"])),
                gate("Hydra", _pct(r["hydra_pct"])),
                gate("Coaching", _pct(r["coaching_pct"])),
            )
        )
    return out


def combined_booking_labels(source_dir: str):
    counts = defaultdict(int)
    for r in load(source_dir, "allocation_rules"):
        for label in set(extract_labels(r["booking_type"])):
            counts[label] += 1
    out = []
    lowered = {g.lower(): g for g in GATES}
    for label, n in counts.items():
        if label in GATES:
            continue
        norm = py_strip_lower(label)
        if norm in lowered or "," in label:
            forms = {norm} | {py_strip_lower(p) for p in label.split(",")}
            out.append((label, n, sorted(g for g in GATES if g.lower() in forms)))
    return out


def label_components(source_dir: str):
    rules = [r for r in not_denied(load(source_dir, "allocation_rules"), load(source_dir, "deny_names"))]
    nodes = [(r["location"], r["id"], set(tokens_of(r["location"]))) for r in rules]
    nodes = [n for n in nodes if n[2]]
    parent = list(range(len(nodes)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    first_with = {}
    for i, (_, _, toks) in enumerate(nodes):
        for t in toks:
            if t in first_with:
                parent[find(i)] = find(first_with[t])
            else:
                first_with[t] = i
    groups = defaultdict(list)
    for i in range(len(nodes)):
        groups[find(i)].append(i)
    out = []
    for members in groups.values():
        least = min(nodes[i][1] for i in members)
        for i in members:
            out.append((nodes[i][0], nodes[i][1], least, len(members)))
    return out
