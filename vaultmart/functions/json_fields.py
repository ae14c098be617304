"""Reading top-level fields of landed JSON records."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def record_schema(names: Iterable[str]) -> StructType:
    """Declared schema of a raw record: every named field read as text."""
    return StructType([StructField(name, StringType(), True) for name in names])


#: A valid number outside strings, with all that stands between it and the number before.
NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*[,}\]])'


#: How the parser gives numbers with a fraction or an exponent: in a form of its own, 1.5 for 1.50.
REWRITTEN = r"^-?\d+\.\d+(?:E-?\d+)?$"
#: Shorter texts of numbers have all their digits.
EXACT_LENGTH = 17


def record_fields(raw: Column | str, names: Iterable[str], numeric: Mapping[str, int] | None = None) -> Column:
    """Parse a JSON record and return a struct of the named top-level fields as text.

    Field names match with exact case.  A missing field, a JSON null, a
    malformed record or an element that is not an object gives null.  A string
    field yields its text, a number its written text (``42``, ``1.50``), any
    other JSON value its JSON text (``true``).  ``numeric`` names fields that
    are only used as numbers, with the decimal places that count; they may come
    in another form of the same value.  Fields not named are skipped by the
    parser without being materialised, so long unread payloads cost little.
    """
    raw_col = F.col(raw) if isinstance(raw, str) else raw
    names, places = list(names), numeric or {}
    parse = lambda text, wanted: F.from_json(text, record_schema(wanted), {"mode": "PERMISSIVE"})
    parsed = parse(raw_col, names)

    def field(name: str) -> Column:
        """Read again with all numbers as strings where the parser may have written it anew."""
        found = parsed.getField(name)
        doubtful = found.rlike(rf"\.\d{{{places[name] + 1}}}|E|.{{{EXACT_LENGTH}}}" if name in places else REWRITTEN)
        exact = parse(F.regexp_replace(raw_col, NUMBER, '$1"$2"'), [name]).getField(name)
        return F.when(doubtful, exact).otherwise(found).alias(name)

    return F.struct(*map(field, names))
