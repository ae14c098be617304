"""Personal data in texts: patterns propose spans, checksums confirm them, context words weigh them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultmart.llm.arrays import once, running_totals


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``hint`` is text that every match contains (a pattern), so that texts
    without it are not searched.  ``score`` is that of a confirmed span far from
    any of the ``context`` words.
    """

    name: str
    pattern: str
    hint: str
    score: float
    context: str


#: Characters of a bank account number by country, without spaces.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def account_pattern() -> str:
    """Account numbers, in groups of four or without spaces, that end where their country's do; others as far as they go."""
    known = "|".join(ACCOUNT_LENGTHS.values()).replace(" ", "|")
    kinds = [f"(?!{known})[A-Z]{{2}}[0-9]{{2}}(?:\\x20?[A-Z0-9]{{4}}){{2,7}}(?:\\x20?[A-Z0-9]{{1,3}})?"]
    for length, countries in ACCOUNT_LENGTHS.items():
        groups, rest = divmod(length - 4, 4)
        tail = f"\\x20?[A-Z0-9]{{{rest}}}" if rest else ""
        kinds.append(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\\x20?[A-Z0-9]{{4}}){{{groups}}}{tail}")
    return f"(?<![A-Za-z0-9])(?:{'|'.join(kinds)})(?![A-Za-z0-9])"


# Repetitions are possessive and a match cannot begin inside a run that was tried from its start, so that
# time stays in proportion to the text on long runs of letters or digits.
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@", 0.9, "e-?mail|contact|write|schreib|correo|courriel",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"[0-9]\.[0-9]", 0.6, r"ip|address|host|server|login|adresse|direcci",
    ),
    Kind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        r"[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9]", 0.7, "card|credit|visa|master|pay|karte|carte|tarjeta",
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+[0-9]", 0.7, "phone|call|tel|mobile|fax|anruf|llam|appel",
    ),
    Kind(
        "iban",
        account_pattern(),
        "[A-Z]{2}[0-9]{2}", 0.8, "iban|bank|account|konto|compte|cuenta",
    ),
)
#: Characters before and after a span that are searched for context words, and what one adds to the score.
CONTEXT_REACH = 40
CONTEXT_BONUS = 0.1
#: Characters of the pieces in which a text is searched for context words.
PIECE = 1024


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.when(d.cast("int") > 4, d.cast("int") * 2 - 9).otherwise(d.cast("int") * 2)))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.coalesce(v, F.lit(0))) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an international bank account number leaves 1 when divided by 97, letters counting from A = 10."""
    bare = F.regexp_replace(account, " ", "")
    turned = F.split(F.concat(F.substring(bare, 5, 99), F.substring(bare, 1, 4)), "")
    value = lambda c: F.conv(c, 36, 10).cast("int")
    step = lambda rest, c: F.when(value(c) > 9, rest * 100 + value(c)).otherwise(rest * 10 + F.coalesce(value(c), F.lit(0))) % 97
    return F.aggregate(F.filter(turned, lambda c: c != ""), F.lit(0), step) == 1


def confirmed(kind: str, match: Column) -> Column:
    """Whether a proposed match is one: digit counts, value ranges and checksums."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return F.length(digits).between(14, 19) & luhn(digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return mod97(match) if kind == "iban" else F.lit(True)


def text_pieces(text: Column) -> Column:
    """A text cut into pieces of PIECE characters."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))


def part_of(pieces: Column, start: Column, length: Column) -> Column:
    """``length`` characters from ``start`` on, of a text in pieces; only the pieces that hold them are read."""
    first, last = F.floor(start / PIECE).cast("int"), F.floor((start + length) / PIECE).cast("int")
    held = F.array_join(F.slice(pieces, first + 1, last - first + 1), "")
    return F.substring(held, start - first * PIECE + 1, length)


def kind_spans(text: Column, pieces: Column, kind: Kind) -> Column:
    """The confirmed spans of one kind: start and end (in characters, end exclusive), kind and score."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    between = F.split(text, kind.pattern, -1)
    # Each match ends where the texts between matches and all matches so far do; after the last there is no match.
    ends = running_totals(F.zip_with(between, matches, lambda gap, match: F.length(gap) + F.coalesce(F.length(match), F.lit(0))))
    placed = F.zip_with(matches, ends, lambda match, end: F.struct(
        (end.cast("int") - F.length(match)).alias("start"), end.cast("int").alias("end"), match.alias("match")))
    valid = F.filter(placed, lambda s: s["match"].isNotNull() & confirmed(kind.name, s["match"]))

    def score(s: Column) -> Column:
        begin = F.greatest(s["start"] - CONTEXT_REACH, F.lit(0))
        near = part_of(pieces, begin, F.length(s["match"]) + 2 * CONTEXT_REACH)
        bonus = F.when(near.rlike(f"(?i)(?:{kind.context})"), CONTEXT_BONUS).otherwise(0.0)
        return F.round(F.lit(kind.score) + bonus, 2)

    number = [k.name for k in KINDS].index(kind.name)
    spans = F.transform(valid, lambda s: F.struct(
        s["start"].alias("start"), F.lit(number).alias("number"), s["end"].alias("end"),
        F.lit(kind.name).alias("kind"), score(s).alias("score")))
    none = F.expr("cast(array() as array<struct<start: int, number: int, end: int, kind: string, score: double>>)")
    return F.when(text.rlike(kind.hint), spans).otherwise(none)


def find_personal_data(df: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """``df`` with an array of the personal data in each whole text, by start and then kind.

    Each element has start, number (of the kind), end, kind and score.  Spans of
    one kind do not overlap; those of different kinds may.  Null and empty texts
    have an empty array.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = once(text_pieces(whole), lambda pieces: F.concat(*[kind_spans(whole, pieces, kind) for kind in KINDS]))
    return df.withColumn(spans, F.array_sort(found))


def span_list(spans: Column) -> Column:
    """The spans as text, kind:start:end joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
