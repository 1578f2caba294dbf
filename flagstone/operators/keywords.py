"""Deterministic keyword classifier: ordered, case-insensitive substring rules.

It stands in for a chat model when no model is configured.  The text is
lower-cased (full Unicode lower-casing, nothing else); the first rule whose
trigger words occur decides, and the default answer is false.  The rules are
plain data, so other rule sets plug in the same way.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class KeywordRule:
    """Fires when the text contains any trigger.

    Its answer is true when the text contains at least one ``any_of`` word
    (if given), every ``all_of`` word and no ``none_of`` word.
    """

    triggers: tuple[str, ...]
    any_of: tuple[str, ...] = ()
    all_of: tuple[str, ...] = ()
    none_of: tuple[str, ...] = field(default_factory=tuple)


# The stand-in classifier's rules, in order: doorman or concierge (true with
# 24/7 or full-time), pets (true when allowed and not "no pet"), microwave.
DEFAULT_RULES = (
    KeywordRule(triggers=("doorman", "concierge"), any_of=("24/7", "full-time")),
    KeywordRule(triggers=("pet",), all_of=("allowed",), none_of=("no pet",)),
    KeywordRule(triggers=("microwave",)),
)


def _contains_any(text: Column, words: Sequence[str]) -> Column:
    out = F.lit(False)
    for word in words:
        out = out | text.contains(word)
    return out


def classify_keywords(text: Column, rules: Sequence[KeywordRule] = DEFAULT_RULES) -> Column:
    """Boolean answer of the rules for a text column; never null."""
    lowered = F.lower(F.coalesce(text, F.lit("")))
    result = None
    for rule in rules:
        answer = F.lit(True)
        if rule.any_of:
            answer = answer & _contains_any(lowered, rule.any_of)
        for word in rule.all_of:
            answer = answer & lowered.contains(word)
        for word in rule.none_of:
            answer = answer & ~lowered.contains(word)
        condition = _contains_any(lowered, rule.triggers)
        result = F.when(condition, answer) if result is None else result.when(condition, answer)
    if result is None:
        return F.lit(False)
    return result.otherwise(F.lit(False))
