"""Hash keys and hashdiffs.

Keys are the MD5 of the fields' text joined by '-', with a fixed token in
place of a null field, so a null business key still gets a key and keys stay
compatible with warehouses built by other tools the same way.  No trimming or
case folding is applied: ``'A1'`` and ``'a1 '`` are different keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text hashed in place of a null field (the usual surrogate-key convention).
NULL_KEY_TOKEN = "_dbt_utils_surrogate_key_null_"


def key_text(*cols: Column | str) -> Column:
    """The text that is hashed: each field as text, null replaced by the token, joined by '-'."""
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_KEY_TOKEN))
        for c in cols
    ]
    return F.concat_ws("-", *parts)


def hex_key(*cols: Column | str) -> Column:
    """Lower-case 32-character hex MD5 key of the fields."""
    return F.md5(key_text(*cols))


def binary_key(*cols: Column | str) -> Column:
    """16-byte binary MD5 key of the fields (hub keys, link keys and hashdiffs)."""
    return F.unhex(hex_key(*cols))
