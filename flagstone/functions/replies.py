"""Reading yes/no answers out of raw chat-model replies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around a reply before the lenient test: the characters
# Python's str.isspace() accepts.
_SPACE = r"[\t\n\x0B\f\r\x1C-\x1F \u0085\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"


def parse_boolean(reply: Column) -> Column:
    """True exactly when the reply is the string 'True'; never null."""
    return reply.eqNullSafe(F.lit("True"))


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space (blanks, tabs, line breaks)."""
    return F.regexp_replace(text, f"^{_SPACE}+|{_SPACE}+$", "")


def parse_boolean_lenient(reply: Column) -> Column:
    """True for 'true', false for 'false' (any case, outer blanks ignored), else null."""
    word = F.lower(strip_space(reply))
    return F.when(word == "true", F.lit(True)).when(word == "false", F.lit(False))
