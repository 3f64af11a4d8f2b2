"""Plain-Python statements of the text rules, used as brute-force checks."""

from __future__ import annotations

import ast
import math
import re

NORMALISE = re.compile(r"@[A-Za-z0-9]+|[^0-9A-Za-z \t]|\w+://\S+")


def decode_literal(tweet: str) -> str:
    if len(tweet) >= 3 and tweet.startswith(("b'", 'b"')) and tweet[-1] == tweet[1]:
        return ast.literal_eval(tweet).decode("utf-8", errors="replace")
    return tweet


def normalise(text: str) -> str:
    return " ".join(NORMALISE.sub(" ", text).split())


def score(text: str, valences: dict, kinds: dict):
    toks = []
    for t in text.split():
        low = t.lower()
        bare = re.sub(r"^[\W_]+|[\W_]+$", "", low)
        v = valences.get(low, valences.get(bare))
        k = kinds.get(low, kinds.get(bare))
        if v is None and bare == "":
            continue
        toks.append((t, v, k))
    if not toks:
        return (0.0, 0.0, 0.0, 0.0)
    has_lower = any(c.islower() for c in text)
    kinds_seq = [k for _, _, k in toks]
    contrast = kinds_seq.index("contrast") + 1 if "contrast" in kinds_seq else 0
    vals = []
    for i, (t, v0, _) in enumerate(toks):
        if v0 is None:
            vals.append(0.0)
            continue
        sign = math.copysign(1.0, v0)
        v = v0
        if t.upper() == t and t.lower() != t and has_lower:
            v += sign * 0.733
        prev = kinds_seq[i - 1] if i >= 1 else None
        if prev == "booster":
            v += sign * 0.293
        elif prev == "dampener":
            v -= sign * 0.293
        if "negator" in kinds_seq[max(0, i - 3):i]:
            v *= -0.74
        pos = i + 1
        if contrast:
            if pos < contrast:
                v *= 0.5
            elif pos > contrast:
                v *= 1.5
        vals.append(v)
    s = sum(vals)
    if s != 0:
        s += math.copysign(1.0, s) * 0.292 * min(text.count("!"), 4)
    pm = sum(v + 1 for v in vals if v > 0)
    nm = sum(1 - v for v in vals if v < 0)
    nc = sum(1 for v in vals if v == 0)
    total = pm + nm + nc
    return (nm / total, nc / total, pm / total, s / math.sqrt(s * s + 15))
