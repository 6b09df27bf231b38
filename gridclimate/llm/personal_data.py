"""Personal data in texts, found by expanding around anchors.

One Aho-Corasick automaton reads each text once and reports the anchors: at
signs, plus signs before a digit, digits, the schemes of web addresses and
words that announce an account. At each anchor a local parser follows fixed
rules to both ends of the item and checks it, so the text between anchors is
never looked at twice.

Kinds, in the order in which they are listed:

- ``email``: mail address in ASCII
- ``ip``: four numbers of at most 255 with dots between them
- ``card``: 16 to 19 digits, single spaces or hyphens allowed, that pass the Luhn check
- ``phone``: international number, from a plus sign on, with 8 to 15 digits
- ``address``: web address that names a user before its host, or mail address with letters beyond ASCII
- ``account``: bank account number behind a word that announces it; international ones must pass their check digits
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from functools import cache

import ahocorasick
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridclimate.llm.common import map_rows, table

KINDS = ("email", "ip", "card", "phone", "address", "account")
FIXED_KINDS = KINDS[:4]

SCHEMES = ("http://", "https://", "ftp://", "sftp://", "ssh://")
ACCOUNT_CUES = ("iban", "account", "acct", "konto", "kontonummer", "compte", "cuenta")

LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
WIDE_DOMAIN = re.compile(r"[\w-]+(?:\.[\w-]+)+")
DIGITS = re.compile(r"[0-9]+")
FOUR_NUMBERS = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
SPACED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
USER_ADDRESS = re.compile(r"[^\s/?#@<>\"']+@[^\s<>\"']+")
ACCOUNT_LEAD = re.compile(r"(?:[ \t]{0,3}(?:number|nummer|no|nr|n°|is|[.:#])){0,3}[ \t]{0,3}", re.IGNORECASE)
# Written in one piece or in groups of four, of which the last may be shorter.
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
ACCOUNT = re.compile(r"[0-9](?:[ -]?[0-9]){5,16}(?![0-9])")


@cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    found.add_word("@", ("email", 1))
    for digit in string.digits:
        found.add_word(digit, ("digit", 1))
        found.add_word(f"+{digit}", ("phone", 2))
    for kind, words in (("scheme", SCHEMES), ("account", ACCOUNT_CUES)):
        for word in words:
            for written in (word, word.upper(), word.capitalize()):
                found.add_word(written, (kind, len(word)))
    found.make_automaton()
    return found


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every item, by kind and start; positions count code points, the end is exclusive.

    Items of one kind never overlap: each begins at the first place that fits
    after the one before it. An item that fails its check is dropped whole.
    """
    if not text:
        return []
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    mail_end = ip_from = card_from = 0
    for last, (anchor, length) in _anchors().iter(text):
        at = last + 1 - length
        if anchor == "digit":
            if at >= card_from:
                card_from = _card(text, at, spans["card"])
            if at >= ip_from:
                ip_from = _ip(text, at, spans["ip"])
        elif anchor == "email":
            mail_end = _mail(text, at, mail_end, spans)
        elif anchor == "phone":
            found = PHONE.match(text, at)
            if found and 8 <= _count_digits(found[0]) <= 15:
                spans["phone"].append(found.span())
        elif anchor == "scheme":
            found = USER_ADDRESS.match(text, last + 1)
            if found:
                spans["address"].append((at, found.start() + len(found[0].rstrip(".,;:!?)"))))
        elif not (at and text[at - 1].isalnum()):
            _account(text, last + 1, spans["account"])
    taken = {span for kind in FIXED_KINDS for span in spans[kind]}
    for kind in KINDS[4:]:
        spans[kind] = _apart(set(spans[kind]) - taken)
    return [(kind, start, end) for kind in KINDS for start, end in spans[kind]]


def _apart(spans: set[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, without those that begin inside the one before."""
    kept: list[tuple[int, int]] = []
    for start, end in sorted(spans, key=lambda s: (s[0], -s[1])):
        if not kept or start >= kept[-1][1]:
            kept.append((start, end))
    return kept


def _count_digits(text: str) -> int:
    return sum(map(text.count, string.digits))


def _card(text: str, at: int, spans: list) -> int:
    """Read the digits that begin at ``at``; returns where the next card may begin."""
    found = SPACED_DIGITS.match(text, at)
    if not found:
        return at + 1
    if found.end() - at <= 37:
        digits = [int(c) for c in found[0] if c not in " -"]
        if 16 <= len(digits) <= 19:
            doubled = sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
            if (sum(digits[::-2]) + doubled) % 10 == 0:
                spans.append(found.span())
    return found.end()


def _ip(text: str, at: int, spans: list) -> int:
    """Read four numbers from ``at`` on; returns where the next ones may begin."""
    found = FOUR_NUMBERS.match(text, at)
    if not found:
        return DIGITS.match(text, at).end()
    numbers = [part.lstrip("0") or "0" for part in found.groups()]
    if all(len(n) <= 3 and int(n) <= 255 for n in numbers):
        spans.append(found.span())
    return found.end()


def _mail(text: str, at: int, free: int, spans: dict[str, list]) -> int:
    """Expand around an at sign, to the left no further than ``free``; returns the end of the last address."""
    start = at
    while start > free and text[start - 1] in LOCAL:
        start -= 1
    found = DOMAIN.match(text, at + 1) if start < at else None
    wide = start
    while wide > free and (text[wide - 1] in LOCAL or text[wide - 1].isalpha()):
        wide -= 1
    wide_found = WIDE_DOMAIN.match(text, at + 1) if wide < at else None
    if wide_found and not text[wide : wide_found.end()].isascii():
        spans["address"].append((wide, wide_found.end()))
    if not found:
        return free
    spans["email"].append((start, found.end()))
    return found.end()


def _account(text: str, at: int, spans: list) -> None:
    """Read the account number that a cue ending at ``at`` announces."""
    at = ACCOUNT_LEAD.match(text, at).end()
    found = IBAN.match(text, at)
    end = found.end() if found else at
    while end - at >= 15:
        plain = text[at:end].replace(" ", "")
        if int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1:
            spans.append((at, end))
            return
        # The last group may already be the next word.
        end = max(text.rfind(" ", at, end), at)
    found = ACCOUNT.match(text, at)
    if found:
        spans.append(found.span())


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row of ``docs``; a span is a struct of kind, start and end.

    Null and empty texts have no spans. Repeated rows stay, an empty table
    gives an empty result, and columns other than doc_id and text are ignored.
    """

    def rows(ids: list, texts: list) -> Iterator[tuple]:
        for doc_id, text in zip(ids, texts):
            found = find_spans(text)
            yield doc_id, [s[0] for s in found], [s[1] for s in found], [s[2] for s in found]

    schema = "doc_id long, kind array<string>, start array<long>, end array<long>"
    return map_rows(docs, ["doc_id", "text"], schema, rows).select("doc_id", F.arrays_zip("kind", "start", "end").alias("spans"))


def mask(docs: DataFrame) -> DataFrame:
    """(doc_id, text) with every item replaced by its kind in angle brackets; null texts stay null."""

    def rows(ids: list, texts: list) -> Iterator[tuple]:
        for doc_id, text in zip(ids, texts):
            parts, done = [], 0
            for start, end, kind in sorted((s[1], -s[2], s[0]) for s in find_spans(text)):
                if start >= done:
                    parts += [text[done:start], f"<{kind}>"]
                done = max(done, -end)
            yield doc_id, text and "".join(parts) + text[done:]

    return map_rows(docs, ["doc_id", "text"], "doc_id long, text string", rows)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each fixed kind per document, a digest of their spans, and all spans."""
    found = personal_data(table(spark, folder, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("spans", lambda s: s["kind"].isin(*FIXED_KINDS))
    return found.select(
        "doc_id", *map(count, FIXED_KINDS), F.sha2(_joined(fixed), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans")
    )
