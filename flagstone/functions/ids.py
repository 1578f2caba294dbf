"""Name-based UUIDs computed inside the JVM.

A version-5 UUID is the SHA-1 of a namespace id followed by the UTF-8 name,
with the version and variant bits set.  Re-indexing a listing therefore
reproduces its point id, so an upsert replaces the point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The RFC 4122 DNS namespace id, 6ba7b810-9dad-11d1-80b4-00c04fd430c8, as hex.
NAMESPACE_DNS_HEX = "6ba7b8109dad11d180b400c04fd430c8"


def uuid5(name: Column, namespace_hex: str = NAMESPACE_DNS_HEX) -> Column:
    """Version-5 UUID of ``name`` (a string column) in the given namespace."""
    digest = F.sha1(F.concat(F.unhex(F.lit(namespace_hex)), F.encode(name, "UTF-8")))
    variant = F.lower(F.hex(
        (F.conv(F.substring(digest, 17, 1), 16, 10).cast("int").bitwiseAND(3)).bitwiseOR(8)))
    return F.concat(
        F.substring(digest, 1, 8), F.lit("-"),
        F.substring(digest, 9, 4), F.lit("-"),
        F.lit("5"), F.substring(digest, 14, 3), F.lit("-"),
        variant, F.substring(digest, 18, 3), F.lit("-"),
        F.substring(digest, 21, 12),
    )
