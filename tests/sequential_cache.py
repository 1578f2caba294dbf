"""A plain one-row-at-a-time semantic cache, used to check the parallel plan."""

from __future__ import annotations

import collections
import math

import regex

WORD = regex.compile(r"[\p{L}\p{N}]+")


def word_counts(text: str) -> collections.Counter:
    return collections.Counter(WORD.findall(text.lower()))


def similarity(a: str, b: str, ca=None, cb=None) -> float:
    if a == b:
        return 1.0
    ca = ca if ca is not None else word_counts(a)
    cb = cb if cb is not None else word_counts(b)
    if not ca or not cb:
        return 0.0
    dot = sum(n * cb.get(w, 0) for w, n in ca.items())
    na = sum(n * n for n in ca.values())
    nb = sum(n * n for n in cb.values())
    return dot / math.sqrt(na * nb)


def keyword_answer(text: str) -> bool:
    low = (text or "").lower()
    if "doorman" in low or "concierge" in low:
        return "24/7" in low or "full-time" in low
    if "pet" in low:
        return "allowed" in low and "no pet" not in low
    if "microwave" in low:
        return True
    return False


def run(rows, entries, threshold, answer=None):
    """rows: (arrival, key, text, prompt); entries: (entry_id, text, value, created_at).

    Returns {key: (value, is_hit, score)} and the list of missed texts in order.
    """
    answer = answer or keyword_answer
    cache = [(text, value, word_counts(text))
             for _, text, value, _ in sorted(entries, key=lambda e: (e[3], e[0]))]
    out, missed = {}, []
    for arrival, key, text, prompt in sorted(rows, key=lambda r: r[0]):
        counts = word_counts(text)
        best = None
        for e_text, e_value, e_counts in cache:
            s = similarity(text, e_text, counts, e_counts)
            if s >= threshold and (best is None or s > best[1]):
                best = (e_value, s)
        if best is not None:
            out[key] = (best[0], True, best[1])
        else:
            value = answer(prompt)
            cache.append((text, value, counts))
            missed.append(text)
            out[key] = (value, False, 1.0)
    return out, missed
