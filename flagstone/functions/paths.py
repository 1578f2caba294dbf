"""Object paths: splitting ``s3://bucket/key`` into bucket and key prefix."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCHEME = "s3://"


def _without_scheme(path: Column) -> Column:
    return F.when(path.startswith(SCHEME), F.substring(path, len(SCHEME) + 1, 1 << 30)).otherwise(path)


def object_bucket(path: Column) -> Column:
    """Text before the first '/' after one leading lower-case 's3://'; null without '/'."""
    rest = _without_scheme(path)
    return F.when(F.instr(rest, "/") > 0, F.substring_index(rest, "/", 1))


def object_prefix(path: Column) -> Column:
    """Text after the first '/' (possibly empty); null when there is no '/'."""
    rest = _without_scheme(path)
    pos = F.instr(rest, "/")
    return F.when(pos > 0, rest.substr(pos + 1, F.lit(1 << 30)))
