"""The lake load against a plain-Python load of the same feed.

The brute-force version walks every dataset line by line: it reads the CUIT,
skips blocked merchants, applies repairs in rule order, keeps the first line
per raw four-field key for listed merchants, types every field by hand
(Decimal rounding half up), counts repeated and partly null keys, then accepts
datasets of each dump in name order unless they share a key with one already
accepted. Status, reason and row counts must equal the manifest.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd
import pytest

from shelfprice.plans.feed import feed_load_snapshots

FILES = ("productos.csv", "sucursales.csv", "comercio.csv")
INT32 = (-2**31, 2**31 - 1)
INT64 = (-2**63, 2**63 - 1)
# Field kinds by position: i int, l bigint, d decimal(10,2), c decimal(10,6), s text.
PRICE_KINDS = "iiilisdssdddsdsds"
STORE_KINDS = "iiissssccssssssssssss"
BANNER_KINDS = "iissssss"
LAYOUTS = {"productos.csv": (PRICE_KINDS, (17,), 4),
           "sucursales.csv": (STORE_KINDS, (21,), 3),
           "comercio.csv": (BANNER_KINDS, (7, 8), 2)}


def _ignored(text: str) -> bool:
    if re.sub(r"&#032;|[ \x00]", "", text) == "":
        return True
    return not re.search(r"[|;]", text) and re.match(r'(?i)^"?(u|ú|Ãš)ltima', text) is not None


def _int(s: str, lo: int, hi: int) -> int:
    if not re.fullmatch(r"\s*[+-]?[0-9]+\s*", s):
        raise ValueError(s)
    v = int(s.strip())
    if not lo <= v <= hi:
        raise ValueError(s)
    return v


def _dec(s: str, scale: int) -> Decimal:
    if not re.fullmatch(r"\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\s*", s):
        raise ValueError(s)
    d = Decimal(s.strip()).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    if abs(d) >= Decimal(10) ** (10 - scale):
        raise ValueError(s)
    return d


def _typed(text: str, kinds: str, widths: tuple[int, ...]):
    fields = text.split("|")
    if len(fields) not in widths:
        return None
    out = []
    for v, k in zip(fields, kinds):
        if v == "":
            out.append(None)
            continue
        try:
            out.append({"i": lambda: _int(v, *INT32), "l": lambda: _int(v, *INT64),
                        "d": lambda: _dec(v, 2), "c": lambda: _dec(v, 6), "s": lambda: v}[k]())
        except (ValueError, InvalidOperation):
            return None
    return out


def brute_force_manifest(lines: pd.DataFrame, rules: pd.DataFrame) -> pd.DataFrame:
    lines = lines[~lines.text.map(_ignored)]
    block = rules[rules.rule == "block"].groupby("cuit").reason.min().to_dict()
    repairs = {c: list(g.sort_values("seq")[["find", "replacement"]].itertuples(index=False))
               for c, g in rules[rules.rule == "repair"].groupby("cuit")}
    dedup = set(rules[rules.rule == "dedup"].cuit)

    verdicts = []
    for (dump, dataset), g in lines.groupby(["dump", "dataset"]):
        if not (g.file == "productos.csv").any():
            continue
        banner = g[(g.file == "comercio.csv") & (g.line_no > 1)].sort_values("line_no")
        cuit = None
        if len(banner):
            parts = re.split(r"[|;]", banner.text.iloc[0])
            cuit = (parts[2].strip() if len(parts) > 2 else "") or None
        if cuit in block:
            verdicts.append((dump, dataset, "skipped", block[cuit], None, None))
            continue
        data = g[g.line_no > 1].sort_values("line_no")
        bad, dup, keys, counts = 0, 0, {}, {}
        for file, (kinds, widths, n_key) in LAYOUTS.items():
            texts = data[data.file == file].text.tolist()
            if file == "productos.csv":
                for find, repl in repairs.get(cuit, []):
                    if find:
                        texts = [t.replace(find, repl or "") for t in texts]
                if cuit in dedup:
                    seen, kept = set(), []
                    for t in texts:
                        k = "|".join(t.split("|")[:4])
                        if k not in seen:
                            seen.add(k)
                            kept.append(t)
                    texts = kept
            found = []
            for t in texts:
                v = _typed(t, kinds, widths)
                if v is None:
                    bad += 1
                else:
                    found.append(tuple(v[:n_key]))
            counts[file] = len(texts)
            for k, n in Counter(found).items():
                if any(p is None for p in k):
                    dup += n
                elif n > 1:
                    dup += 1
            keys[file] = {k for k in found if all(p is not None for p in k)}
        complete = set(g.file) >= set(FILES)
        if complete and bad == 0 and dup == 0:
            verdicts.append((dump, dataset, "valid", None, keys, counts))
        else:
            reason = "missing file" if not complete else "bad rows" if bad else "duplicate key"
            verdicts.append((dump, dataset, "rejected", reason, None, None))

    out = []
    for dump in sorted({v[0] for v in verdicts}):
        accepted = []
        for _, dataset, status, reason, keys, counts in sorted(v for v in verdicts if v[0] == dump):
            if status != "valid":
                out.append((dataset, status, reason, 0, 0, 0))
            elif any(keys[f] & a[f] for a in accepted for f in keys):
                out.append((dataset, "rejected", "key overlap", 0, 0, 0))
            else:
                accepted.append(keys)
                out.append((dataset, "loaded", None, *[counts[f] for f in FILES]))
    return pd.DataFrame(out, columns=["dataset", "status", "reason", "n_prices", "n_stores", "n_banners"])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_load_equals_brute_force(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    cols = ["dataset", "status", "reason", "n_prices", "n_stores", "n_banners"]
    lines = pd.read_parquet(os.path.join(root, "feed_lines.parquet")).drop_duplicates()
    rules = pd.read_parquet(os.path.join(root, "merchant_rules.parquet"))
    got = sorted(tuple(r) for r in feed_load_snapshots(spark, root).select(*cols).collect())
    want = sorted(tuple(None if pd.isna(x) else (int(x) if isinstance(x, (int, float)) else x)
                        for x in r) for r in brute_force_manifest(lines, rules).itertuples(index=False))
    assert got == want
