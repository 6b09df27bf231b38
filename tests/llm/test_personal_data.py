"""Personal data found around anchors, against plain regular expressions. All addresses and numbers are made up."""

from __future__ import annotations

import hashlib
import random
import re

from gridclimate.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d if d < 5 else 2 * d - 9)
    return total % 10 == 0


def valid(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def by_patterns(text: str) -> list[tuple[str, int, int]]:
    return [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m[0])]


def test_fixed_kinds_equal_regular_expressions():
    draw = random.Random(3)
    parts = ["@", ".", "+", "-", " ", "(", ")", "a", "Z9", "ü", "€", "x.y", "a@b.c", "1.2.3.4", "300", "0012", "+1 (555) 010-4477"]
    parts += ["4111 1111 1111 1111", "4111111111111111", "%", "_", "\n", "٣", *"0123456789"]
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randrange(1, 25)))
        found = [s for s in personal_data.find_spans(text) if s[0] in PATTERNS]
        assert found == by_patterns(text), text


def test_added_kinds():
    def items(text):
        return [(kind, text[start:end]) for kind, start, end in personal_data.find_spans(text)]

    assert items("see ftp://anna:pw@files/x, now") == [("address", "ftp://anna:pw@files/x")]
    assert items("see https://example.com/a") == []
    assert ("address", "jörg@bücher.example") in items("An jörg@bücher.example.")
    assert items("IBAN: GB82 WEST 1234 5698 7654 32 AND MORE") == [("account", "GB82 WEST 1234 5698 7654 32")]
    assert items("IBAN: GB83 WEST 1234 5698 7654 32") == []
    assert items("Konto Nr. 1234567, Accountant 1234567") == [("account", "1234567")]


def test_long_runs_take_linear_time():
    for text in ("1" * 300_000, "1." * 150_000, "a" * 300_000 + "@", "+1" + " " * 300_000, "a@" * 150_000, "1 " * 150_000):
        personal_data.find_spans(text)


def test_odd_rows(spark, odd_docs):
    rows = personal_data.personal_data(odd_docs.withColumn("spans", odd_docs.text)).collect()
    assert len(rows) == 7 and all(r.spans == [] for r in rows)
    assert personal_data.personal_data(odd_docs.limit(0)).count() == 0


def test_masked_text(make_docs):
    masked = {r.doc_id: r.text for r in personal_data.mask(make_docs([(1, "to a@b.example, from 1.2.3.4!"), (2, None), (3, "")])).collect()}
    assert masked == {1: "to <email>, from <ip>!", 2: None, 3: ""}


def test_counts_and_digest(make_docs, tmp_path):
    text = "1.2.3.4 and a@b.example, or ftp://me@host/ +1 (555) 010-4477"
    make_docs([(1, text), (2, None)]).write.parquet(str(tmp_path / "documents.parquet"))
    one, two = personal_data.document_personal_data(make_docs([]).sparkSession, str(tmp_path)).orderBy("doc_id").collect()
    fixed = "email:12:23,ip:0:7,phone:43:60"
    assert tuple(one) == (1, 1, 1, 0, 1, hashlib.sha256(fixed.encode()).hexdigest(), fixed + ",address:28:42")
    assert tuple(two) == (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
