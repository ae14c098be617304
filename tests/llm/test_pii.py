"""Personal data against Python patterns.  All addresses, numbers and accounts are made up for the tests."""

import random
import re

from tests.llm.rows import DOCUMENTS, documents
from vaultmart.llm.pii import find_personal_data, span_list

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, match):
    digits = [int(d) for d in match if d.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return 10 <= len(digits) <= 15 if kind == "phone" else True


def expected(t):
    spans = [
        (m.start(), number, f"{kind}:{m.start()}:{m.end()}")
        for number, (kind, pattern) in enumerate(PATTERNS.items())
        for m in re.finditer(pattern, t or "")
        if passes(kind, m[0])
    ]
    return ",".join(s for *_, s in sorted(spans))


def check(spark, rows):
    found = find_personal_data(documents(spark, rows))
    found = found.select("text", span_list(found.spans).alias("all")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert ",".join(s for s in r["all"].split(",") if not s.startswith("iban")) == expected(r.text), r.text


def test_odd_rows(spark):
    check(spark, DOCUMENTS)


def test_random_strings(spark):
    pick = random.Random(7)
    parts = ["4111 1111 1111 1111", "a@b.c", "_d@e.f", "@", ".", "10.0.0.1", "300.1.1.1", "0001.2.3.4", "+49 (30) 123-456", "é", "😀",
             " ", "-", "1", "7", "+", "99999999999999999999", "\n", "x.y@z", "%", "4111-1111-1111-1111"]
    check(spark, [(n, "".join(pick.choice(parts) for _ in range(pick.randint(1, 14)))) for n in range(3000)])


def test_long_runs(spark):
    check(spark, [(1, "1 " * 50_000), (2, "a" * 20_000), (3, "7" * 20_000), (4, "a@b.co " * 20_000), (5, "+1" + " (" * 20_000)])


def test_accounts_and_context(spark):
    rows = [(1, "IBAN DE89 3704 0044 0532 0130 00 please"), (2, "IBAN DE88 3704 0044 0532 0130 00"), (3, "Z GB82WEST12345698765432.")]
    found = {r.doc_id: [s for s in r.spans if s.kind == "iban"] for r in find_personal_data(documents(spark, rows)).collect()}
    assert [(s.start, s.end, s.score) for s in found[1]] == [(5, 32, 0.9)]
    assert not found[2]
    assert [(s.start, s.end, s.score) for s in found[3]] == [(2, 24, 0.8)]


def test_context_across_a_long_text(spark):
    """Words near a span count wherever in the text it is."""
    rows = [(n, "é" * n + " contact " + "." * 20 + " a@b.co " + "." * 50) for n in range(940, 1100, 3)]
    rows += [(-n, "é" * n + " contact " + "." * 45 + " a@b.co " + "." * 50) for n in range(940, 1100, 3)]
    for r in find_personal_data(documents(spark, rows)).collect():
        assert [s.score for s in r.spans] == [1.0 if r.doc_id > 0 else 0.9]


def test_accounts_before_other_words(spark):
    accounts = ["BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "ES91 2100 0418 4502 0005 1332", "PL61 1090 1014 0000 0712 1981 2874",
                "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947", "ES9121000418450200051332"]
    after = ["", " BIC", " 250 EUR", " BANK 1234", " 12.50", ", GB82 WEST 1234 5698 7654 32", " GB82 WEST 1234 5698 7654 32"]
    rows = [(n, a + b) for n, (a, b) in enumerate((a, b) for a in accounts for b in after)]
    for r in find_personal_data(documents(spark, rows)).collect():
        found = [r.text[s.start : s.end] for s in r.spans if s.kind == "iban"]
        assert found == [a for a in (*accounts, "GB82 WEST 1234 5698 7654 32") if a in r.text], r.text
