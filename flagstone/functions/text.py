"""Rendering listing fields into text.

Two texts matter: the feature text the semantic cache compares (one
``field: value`` line per relevant field) and the one-line listing text the
search index stores.  Both render an array as its elements joined by ``", "``
with a null element written ``None``, and a null value as ``None``.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TEXT = "None"

# Labels of the six feature groups in the listing text, in rendering order.
LISTING_TEXT_PARTS = (
    ("building_features", "Building features"),
    ("lot_features", "Lot features"),
    ("community_features", "Community features"),
    ("exterior_features", "Exterior features"),
    ("interior_features", "Interior features"),
    ("pool_features", "Pool features"),
)


def render_value(col: Column, dtype: T.DataType) -> Column:
    """Render one value: arrays joined by ', ' (null elements 'None'), null as 'None'."""
    if isinstance(dtype, T.ArrayType):
        elements = col if isinstance(dtype.elementType, T.StringType) else \
            F.transform(col, lambda x: x.cast("string"))
        return F.coalesce(F.array_join(elements, ", ", NULL_TEXT), F.lit(NULL_TEXT))
    if isinstance(dtype, T.StringType):
        return F.coalesce(col, F.lit(NULL_TEXT))
    return F.coalesce(col.cast("string"), F.lit(NULL_TEXT))


def render_field(df: DataFrame, name: str) -> Column:
    """Render column ``name`` of ``df``; a name that is not a column renders empty."""
    types = {f.name: f.dataType for f in df.schema.fields}
    if name not in types:
        return F.lit("")
    return render_value(F.col(name), types[name])


def feature_text(df: DataFrame, fields: Sequence[str]) -> Column:
    """One ``field: value`` line per field, joined by a line feed."""
    lines = [F.concat(F.lit(f"{name}: "), render_field(df, name)) for name in fields]
    if not lines:
        return F.lit("")
    return F.concat_ws("\n", *lines)


def listing_text(df: DataFrame) -> Column:
    """The search-index text: six labelled feature groups joined by ';'."""
    parts = [F.concat(F.lit(f"{label}: "), render_field(df, name))
             for name, label in LISTING_TEXT_PARTS]
    return F.concat_ws(";", *parts)


def template_fields(template: str) -> list[str]:
    """Names of the ``{name}`` placeholders of a format template, in order."""
    return [field for _, field, _, _ in string.Formatter().parse(template) if field is not None]


def fill_template(template: str, value: Callable[[str], Column]) -> Column:
    """A format template with each ``{name}`` placeholder replaced by ``value(name)``.

    Literal text (line breaks included) is kept exactly; ``{{`` and ``}}``
    are literal braces.
    """
    parts: list[Column] = []
    for literal, field, _, _ in string.Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if field is not None:
            parts.append(value(field))
    return F.concat(*parts) if parts else F.lit("")


def render_template(df: DataFrame, template: str) -> Column:
    """Fill ``{name}`` placeholders with the row's rendered values.

    A placeholder that is not a column raises KeyError.
    """
    types = {f.name: f.dataType for f in df.schema.fields}

    def value(field: str) -> Column:
        if field not in types:
            raise KeyError(f"template placeholder {{{field}}} is not a column")
        return render_value(F.col(field), types[field])

    return fill_template(template, value)


def field_of_text(text: Column, name: str, fields: Sequence[str]) -> Column:
    """Read one field back out of a `feature_text` of ``fields``; empty when the text lacks it.

    The value begins after the first line start ``name: `` and ends before the
    next line that starts with another of the fields, so it may span lines.
    """
    others = "|".join(re.escape(f) for f in fields if f != name)
    end = rf"(?=\n(?:{others}): |\z)" if others else r"\z"
    return F.regexp_extract(text, rf"(?s)(?:\A|\n){re.escape(name)}: (.*?){end}", 1)
