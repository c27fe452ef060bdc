"""User ids: the UUID form the keyed table accepts, and stable record ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 8-4-4-4-12 hexadecimal digits of either case, nothing before or after.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"


def is_uuid(raw: Column) -> Column:
    """True when ``raw`` is exactly a UUID.  The length test also rules out a
    trailing line break, which ``$`` alone would let through."""
    return F.coalesce((F.length(raw) == 36) & raw.rlike(UUID_PATTERN), F.lit(False))


def uuid_key(raw: Column) -> Column:
    """The table key of a raw id: its lower case when it is a UUID, else NULL."""
    return F.when(is_uuid(raw), F.lower(raw))


def stable_uuid(*parts: Column, namespace: str = "record") -> Column:
    """A version-4-shaped UUID derived from ``parts``; the same parts always give
    the same id, so a rerun or replay assigns the same ids."""
    h = F.md5(F.concat_ws(":", F.lit(namespace), *[p.cast("string") for p in parts]))
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat(
        F.substring(h, 1, 8),
        F.lit("-"),
        F.substring(h, 9, 4),
        F.lit("-4"),
        F.substring(h, 14, 3),
        F.lit("-"),
        variant,
        F.substring(h, 18, 3),
        F.lit("-"),
        F.substring(h, 21, 12),
    )
