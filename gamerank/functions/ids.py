"""Deterministic player IDs used in published output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import conv, lit, md5, substring

# RFC 4122 sets the top two bits of a UUID's low 64 bits to 10.
_VARIANT_BITS = -(1 << 63)
_NON_VARIANT_MASK = (1 << 62) - 1


def player_id(name: Column | str) -> Column:
    """Return a stable, always negative ID: the low 64 bits of the name-based (MD5) UUID of a UTF-8 name."""
    low_bits = conv(substring(md5(name), 17, 16), 16, -10).cast("long")
    return low_bits.bitwiseAND(lit(_NON_VARIANT_MASK)).bitwiseOR(lit(_VARIANT_BITS))
