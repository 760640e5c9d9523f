"""Plain-Python statement of the headline scoring rules, used as a test oracle.

It follows the rules one token at a time with ordinary loops, independently
of the Spark expressions it checks.
"""

from __future__ import annotations

import math
import string

PUNCT = string.punctuation


def _is_upper(tok: str) -> bool:
    return tok.isupper()


def tokens(text: str | None) -> list[str]:
    if text is None:
        return []
    out = []
    for raw in text.split():
        stripped = raw.strip(PUNCT)
        tok = raw if len(stripped) < 3 else stripped
        if len(tok) > 1:
            out.append(tok)
    return out


def compound(text: str | None, lexicon: dict[str, float], roles: dict[str, str]) -> float:
    toks = tokens(text)
    if not toks:
        return 0.0
    n_upper = sum(1 for t in toks if _is_upper(t))
    cap = 0 < n_upper < len(toks)
    lower = [t.lower() for t in toks]
    but = lower.index("but") if "but" in lower else None
    total = 0.0
    for i, tok in enumerate(toks):
        if lower[i] not in lexicon:
            continue
        v = lexicon[lower[i]]
        if _is_upper(tok) and cap:
            v = v + 0.733 if v > 0 else v - 0.733
        for d, damp in ((1, 1.0), (2, 0.95), (3, 0.9)):
            if i - d < 0:
                break
            prev = toks[i - d]
            role = roles.get(prev.lower())
            if role in ("booster", "dampener"):
                step = 0.293 if role == "booster" else -0.293
                if v < 0:
                    step = -step
                if _is_upper(prev) and cap:
                    step = step + 0.733 if v > 0 else step - 0.733
                v += step * damp
            if role == "negator":
                v *= -0.74
        if but is not None:
            if i < but:
                v *= 0.5
            elif i > but:
                v *= 1.5
        total += v
    if total != 0:
        q = text.count("?")
        amp = min(text.count("!"), 4) * 0.292 + (0.96 if q > 3 else (q * 0.18 if q > 1 else 0.0))
        total = total + amp if total > 0 else total - amp
    return round(total / math.sqrt(total * total + 15), 4)
