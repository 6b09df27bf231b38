"""Spelling variants against a comparison of all words. The texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from gridclimate.llm import spelling


def edits(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[at + (len(a) == len(b)) :] == b[at + 1 :]


def brute(texts: list[str | None]) -> dict:
    counts: Counter = Counter()
    for text in texts:
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        counts.update(w for w in re.findall("[a-zÀ-ÿ]+", lowered) if len(w) >= 6)
    words = {w: n for w, n in counts.items() if n >= 5}
    out, forms = {}, {}
    for w, n in words.items():
        near = sorted((-m, v) for v, m in words.items() if edits(w, v))
        forms[w] = near[0][1] if near and -near[0][0] >= 5 * n else None
        out[w] = (n, len(near))
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        out[w] = (forms[w], root, *out[w], words.get(forms[w]))
    return out


def similar_words(draw: random.Random, n: int, letters: str) -> list[str]:
    """Words of which many are few edits apart or hold the same letters in another order."""
    words = ["".join(draw.choices(letters, k=draw.randint(5, 9))) for _ in range(20)]
    while len(words) < n:
        w = list(draw.choice(words))
        at = draw.randrange(len(w))
        change = draw.randrange(4)
        if change == 0:
            w[at] = draw.choice(letters)
        elif change == 1:
            w.insert(at, draw.choice(letters))
        elif change == 2 and len(w) > 5:
            del w[at]
        else:
            draw.shuffle(w)
        words.append("".join(w))
    return words


@pytest.mark.parametrize("box_words", [4_000, 20])
def test_variants_equal_all_pairs(spark, make_docs, monkeypatch, box_words):
    monkeypatch.setattr(spelling, "BOX_WORDS", box_words)
    draw = random.Random(box_words)
    words = similar_words(draw, 600, "aeinrstÉéüß×")
    texts = [None, "", "İstanbul " * 5 + "漢字abcdef漢字 " * 6]
    for word in words:
        texts.append(f"{word}, " * (draw.choice([1, 5, 6, 30, 200])))
    found = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(make_docs(enumerate(texts))).collect()}
    assert found == brute(texts)


def test_inner_boxes_lose_no_pair():
    draw = random.Random(8)
    words = sorted({w.encode("latin-1") for w in similar_words(draw, 6_000, "aeinrst") if len(w) in (7, 8)})
    short, long = ([w for w in words if len(w) == n] for n in (7, 8))
    box = spelling.Box(long, [1] * len(long))
    for asking in (short[:300], long[:300]):
        expected = {(i, j) for i, a in enumerate(asking) for j, b in enumerate(long) if edits(a.decode(), b.decode())}
        assert expected and set(box.near(asking)) == expected


def test_empty_table(odd_docs):
    assert spelling.spelling_variants(odd_docs.limit(0)).count() == 0
    assert spelling.spelling_variants(odd_docs).count() == 0
