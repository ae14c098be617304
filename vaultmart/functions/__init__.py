"""Column expressions shared by the staging, vault and mart jobs."""

from vaultmart.functions.casting import (
    iso_instant,
    iso_wall_clock,
    money,
    utc_date,
    utc_wall_clock,
    whole_number,
)
from vaultmart.functions.hashing import NULL_KEY_TOKEN, binary_key, hex_key, key_text
from vaultmart.functions.json_fields import record_fields

__all__ = [
    "NULL_KEY_TOKEN",
    "binary_key",
    "hex_key",
    "iso_instant",
    "iso_wall_clock",
    "key_text",
    "money",
    "record_fields",
    "utc_date",
    "utc_wall_clock",
    "whole_number",
]
