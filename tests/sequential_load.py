"""A row-at-a-time reference for the load rules, for tests only.

It walks each table's rows in ``line_no`` order and applies the rules exactly
as stated, keeping the accepted keys in Python sets: the slow, obvious version
that the distributed load must agree with.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pyarrow.parquet as pq

from shoplake.spec import TABLES, TableSpec

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def clean(v):
    if v is None:
        return None
    t = v.strip(" ")
    return None if t in ("", "NA") else t


def _date(y, m, d):
    try:
        return dt.date(int(y), int(m), int(d))
    except ValueError:
        return None


def parse(col, raw):
    """(value, failed) for one raw value of a column spec."""
    if col.kind == "id":
        return raw, False
    t = clean(raw)
    if col.kind == "text" or t is None:
        return t, False
    if col.kind == "count":
        if re.fullmatch(r"-?[0-9]+", t) and INT_MIN <= int(t) <= INT_MAX:
            return int(t), False
        return None, True
    if col.kind == "day_first":
        m = re.fullmatch(r"([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{4})", t)
        v = _date(m.group(3), m.group(2), m.group(1)) if m else None
        return v, v is None
    if col.kind == "year_first":
        m = re.fullmatch(r"([0-9]{4})[/-]([0-9]{1,2})[/-]([0-9]{1,2})", t)
        v = _date(m.group(1), m.group(2), m.group(3)) if m else None
        return v, v is None
    if col.kind == "decimal":
        whole, scale = col.precision - col.scale, col.scale
        if re.fullmatch(rf"-?[0-9]{{1,{whole}}}(\.[0-9]{{1,{scale}}})?", t):
            return Decimal(t).quantize(Decimal(1).scaleb(-scale)), False
        return None, True
    raise ValueError(col.kind)


def read_rows(feed_dir: str, spec: TableSpec, batch: int | None = None) -> list[dict]:
    rows = pq.read_table(f"{feed_dir}/{spec.feed}.parquet").to_pylist()
    if batch is not None:
        rows = [r for r in rows if r["batch_no"] == batch]
    by_line = {}
    for r in rows:
        by_line.setdefault(r["line_no"], r)
    return [by_line[k] for k in sorted(by_line)]


def _key(spec, typed):
    return tuple(typed[c] for c in spec.primary_key)


def sequential_load(feed_dir: str, compat: bool = False, tables=None, stored=None, batch=None):
    """Runs the load rules one row at a time.

    Returns ``(accepted, rejects)``: accepted typed rows per table, and
    ``{(table, line_no): (rule, column)}``. ``stored`` carries accepted rows of
    earlier loads (as returned before) whose keys count as existing.
    """
    specs = [s for s in TABLES if tables is None or s.name in tables]
    stored = stored or {}
    accepted: dict[str, list[dict]] = {s.name: [] for s in specs}
    rejects: dict = {}
    raw_rows = {s.name: read_rows(feed_dir, s, batch) for s in specs}

    kept_raw: dict[str, list[dict]] = {}
    compat_fk: dict = {}
    if compat:
        for s in specs:
            rows = raw_rows[s.name]
            keep = []
            parent_keys = {fk.column: {p[fk.parent_column] for p in kept_raw[fk.parent]} for fk in s.foreign_keys}
            for r in rows:
                bad = None
                for fk in s.foreign_keys:
                    if r[fk.column] is None or r[fk.column] not in parent_keys[fk.column]:
                        bad = fk.column
                        break
                if bad:
                    compat_fk[(s.name, r["line_no"])] = bad
                else:
                    keep.append(r)
            kept_raw[s.name] = keep

    for s in specs:
        old = stored.get(s.name, [])
        old_keys = [{_key(s, o) for o in old}] + [{(o[u],) for o in old if o[u] is not None} for u in s.unique]
        key_sets = [set()] + [set() for _ in s.unique]
        fk_cols = {fk.column for fk in s.foreign_keys}
        parent_sets = {
            fk.column: {a[fk.parent_column] for a in accepted.get(fk.parent, []) + stored.get(fk.parent, [])}
            for fk in s.foreign_keys
        }
        for r in raw_rows[s.name]:
            typed, type_col = {}, None
            for c in s.columns:
                v, failed = parse(c, r[c.name])
                typed[c.name] = v
                if failed and type_col is None:
                    type_col = c.name
            rule = None
            if compat and (s.name, r["line_no"]) in compat_fk:
                rule = ("foreign_key", compat_fk[(s.name, r["line_no"])])
            if rule is None and type_col:
                rule = ("type", type_col)
            if rule is None and not compat:
                for fk in s.foreign_keys:
                    if typed[fk.column] is None or typed[fk.column] not in parent_sets[fk.column]:
                        rule = ("foreign_key", fk.column)
                        break
            if rule is None:
                for c in s.columns:
                    if c.required and c.name not in fk_cols and typed[c.name] is None:
                        rule = ("not_null", c.name)
                        break
            if rule is None:
                for c, values in s.enums.items():
                    if typed[c] is not None and typed[c] not in values:
                        rule = ("enum", c)
                        break
            keys = [_key(s, typed)] + [(typed[u],) for u in s.unique]
            names = [s.primary_key[0]] + list(s.unique)
            if rule is None:
                for k, ks, name in zip(keys, old_keys, names):
                    if k[0] is not None and k in ks:
                        rule = ("existing_key", name)
                        break
            if rule is None and keys[0] in key_sets[0]:
                rule = ("primary_key", names[0])
            if rule is None:
                for k, ks, name in zip(keys[1:], key_sets[1:], names[1:]):
                    if k[0] is not None and k in ks:
                        rule = ("unique", name)
                        break
            if rule:
                rejects[(s.name, r["line_no"])] = rule
            else:
                accepted[s.name].append(typed)
                for k, ks in zip(keys, key_sets):
                    if k[0] is not None:
                        ks.add(k)
    return accepted, rejects
