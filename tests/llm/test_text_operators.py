"""Text operators against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from gridclimate.llm import decontaminate, html_text, line_templates, neighbours, packing, quality
from gridclimate.llm import simhash, substrings, token_files, toxicity
from gridclimate.llm.tokens import TextEncoder, default_tokenizer
from gridclimate.session import fresh_path


def plain_ids(text):
    return Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids


def test_fingerprint_counts_every_shingle():
    text = "The cat Sat on\tthe mat the cat sat on the mat"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text, 4) % 2**64 == expected
    assert simhash.fingerprint(None, 4) == simhash.fingerprint(" ", 4) == 0


def test_links_equal_all_pairs(spark):
    draw = random.Random(1)
    centre = draw.getrandbits(63)
    prints = {centre ^ sum(1 << draw.randrange(63) for _ in range(draw.randrange(7))) for _ in range(150)}
    prints |= {draw.getrandbits(63) for _ in range(100)}
    found = simhash.links(spark.createDataFrame([(p,) for p in prints], "fp long"), 4).collect()
    assert all((r.u ^ r.v).bit_count() <= 4 for r in found)

    def groups(pairs):
        root = {p: p for p in prints}

        def top(p):
            while root[p] != p:
                p = root[p]
            return p

        for u, v in pairs:
            a, b = sorted((top(u), top(v)))
            root[b] = a
        return {p: top(p) for p in prints}

    every = [(u, v) for u in prints for v in prints if u < v and (u ^ v).bit_count() <= 4]
    assert groups([(r.u, r.v) for r in found]) == groups(every)


def test_groups_of_odd_rows(odd_docs):
    rows = simhash.near_duplicate_groups(odd_docs).collect()
    assert len(rows) == 7
    assert {r.doc_id: r.component_id for r in rows} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6}
    assert simhash.near_duplicate_groups(odd_docs.limit(0)).count() == 0


def test_packing_holds_every_id_once(odd_docs, make_docs, words):
    docs = odd_docs.unionByName(make_docs([(100 + i, " ".join(words[i * 9 : i * 9 + i])) for i in range(200)])).repartition(5)
    pieces = packing.pack(docs, default_tokenizer(), length=256, open_windows=4).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        texts[p.doc_id].append((p.start, p.ids))
        sequences[p.sequence_id].append((p.offset, len(p.ids) // 4))
    for row in docs.where("doc_id != 5").collect():
        ids = np.frombuffer(b"".join(ids for _, ids in sorted(texts[row.doc_id])), "<u4").tolist()
        assert ids == plain_ids(row.text) + [packing.DOC_END]
    short = 0
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 256
        short += end < 256
    assert short <= 4


@pytest.mark.parametrize("ids", [[7], [5] * 600, [0, 2**32 - 1] * 300, list(range(1500))])
def test_token_file_round_trip(ids):
    flat = np.array(ids, "<u4")
    raw = token_files.encode_file([3, 4], [flat, flat[:1]], 10)
    (a, start, first), (b, later, second) = token_files.decode_file(raw)
    assert (a, start, first.tolist()) == (3, 10, ids) and (b, later, second.tolist()) == (4, 10 + len(ids), ids[:1])


def test_written_tokens_read_back_in_order(spark, odd_docs):
    folder = fresh_path(spark, "tokens-test")
    counts = token_files.write_tokens(odd_docs, default_tokenizer(), folder)
    rows = sorted(token_files.read_tokens(spark, folder, counts).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [1, 2, 3, 4, 5, 5, 6]
    texts, start = {r.doc_id: r.text for r in odd_docs.collect()}, 0
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == start and ids == plain_ids(texts[r.doc_id]) + [token_files.TEXT_END]
        start += len(ids)


def test_recurring_lines_stay_once(make_docs, odd_docs):
    docs = make_docs([(i, f"Own line {'abcdefghijkl'[i]} here\nPosted on {i} May by staff of desk {i}") for i in range(12)])
    rows = {r.doc_id: r for r in line_templates.drop_recurring_lines(docs).collect()}
    assert rows[0].text.count("\n") == 1 and rows[0].dropped_lines == 0
    assert all(rows[i].text == f"Own line {'abcdefghijkl'[i]} here" and rows[i].dropped_lines == 1 for i in range(1, 12))
    kept = line_templates.drop_recurring_lines(odd_docs).select(odd_docs.columns)
    assert sorted(map(str, kept.collect())) == sorted(map(str, odd_docs.collect()))


def test_boilerplate_that_differs_in_a_name_goes(make_docs, words):
    """Bylines and their names are made up."""
    docs = make_docs([(i, f"{' '.join(words[i * 9 : i * 9 + 9])}\nWritten by {words[500 + i]} {words[600 + i]} for the evening news desk") for i in range(12)])
    rows = {r.doc_id: r for r in line_templates.drop_recurring_lines(docs).collect()}
    assert [rows[i].dropped_lines for i in range(12)] == [0] + [1] * 11 and words[500] in rows[0].text
    one = make_docs([(1, "\n".join(f"Written by {w} for the news" for w in words[:20])), (2, "Written by me for the news")])
    assert line_templates.drop_recurring_lines(one).where("dropped_lines > 0").count() == 0


def test_long_boilerplate_that_differs_in_a_name_goes(make_docs, words):
    """Notices and their names are made up."""
    for at in (2, 19, 20, 38):
        notice = [[*words[:at], words[500 + i], words[600 + i], *words[at : 38]] for i in range(12)]
        docs = make_docs([(i, f"{' '.join(words[700 + i * 9 : 709 + i * 9])}\n{' '.join(notice[i])}") for i in range(12)])
        rows = {r.doc_id: r.dropped_lines for r in line_templates.drop_recurring_lines(docs).collect()}
        assert rows == {0: 0, **dict.fromkeys(range(1, 12), 1)}


@pytest.mark.parametrize("length", [5, 7, 8, 30])
def test_boilerplate_that_begins_with_a_name_goes(make_docs, words, length):
    """Notices and their names are made up."""
    for at in (0, 1):
        names = [words[500 + i : 501 + i + (length >= 8)] for i in range(12)]
        notices = [" ".join([*words[:at], *name, *words[at : length - len(name)]]) for name in names]
        docs = make_docs([(i, f"{' '.join(words[700 + i * 9 : 709 + i * 9])}\n{notice}") for i, notice in enumerate(notices)])
        rows = {r.doc_id: r.dropped_lines for r in line_templates.drop_recurring_lines(docs).collect()}
        assert rows == {0: 0, **dict.fromkeys(range(1, 12), 1)}


def test_edits_of_a_common_line_stay(make_docs, words):
    line = words[:12]
    edited = {i: " ".join([*line[: i % 10 + 2], "edited" + "abcde"[i % 5], *line[i % 10 + 3 :]]) for i in range(30, 40)}
    docs = make_docs([*((i, " ".join(line)) for i in range(30)), *edited.items()])
    kept = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()}
    assert kept == {0: " ".join(line), **dict.fromkeys(range(1, 30), ""), **edited}


def test_paragraphs_with_a_common_opening_stay(make_docs, words):
    opening = "In this part of the report"
    docs = make_docs([(i, f"{opening} {' '.join(words[i * 30 : i * 30 + 30])}") for i in range(12)])
    kept = line_templates.drop_recurring_lines(docs)
    assert kept.where("dropped_lines > 0").count() == 0 and {r.text for r in kept.collect()} == {r.text for r in docs.collect()}


def test_leaks_survive_edits(spark, make_docs, odd_docs, words):
    item = words[:40]
    edited = [w if i % 9 else "changed" for i, w in enumerate(item)]
    docs = make_docs(
        [(10, " ".join(words[50:90] + item + words[90:120])), (11, " ".join(words[200:260] + edited)), (12, " ".join(words[300:400]))]
    ).unionByName(odd_docs)
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "a b")], "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate.find_leaks(docs, items).collect()}
    assert set(found) == {10, 11} and found[10].score == 1 and 0.6 < found[11].score < 1
    assert (found[10].first_word, found[10].end_word) == (40, 80) and found[10].passage == " ".join(item)


def test_edited_copies_are_found_beside_intact_ones(spark, make_docs, words):
    item = words[:40]
    edited = ["changed" if i % 5 == 4 else w for i, w in enumerate(item)]
    docs = make_docs([(1, " ".join(words[50:90] + item)), (2, " ".join(words[200:260] + edited))])
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: r.score for r in decontaminate.find_leaks(docs, items).collect()}
    assert found == {1: 1, 2: pytest.approx(0.7, abs=0.02)}


def test_repeated_passage_is_found_despite_shifts(make_docs, odd_docs, words):
    passage = " ".join(words[:60])
    docs = make_docs(
        [(20 + i, " ".join(words[100 * i + 200 : 100 * i + 230 + i]) + " " + passage + " " + words[i + 2000]) for i in range(5)]
        + [(40, " ".join(words[1000:1100]))]
    ).unionByName(odd_docs)
    found = substrings.repeated_passages(docs)
    rows = found.collect()
    assert {r.doc_id for r in rows} == {20, 21, 22, 23, 24} and [r.doc_id for r in rows if r.is_first] == [20]
    left = {r.doc_id: r.text for r in substrings.drop_repeats(docs, found).collect()}
    assert passage in left[20] and len(left[21]) < len(passage) and left[1] is None


def test_copies_that_open_with_an_earlier_line_stay_once(make_docs, words):
    line, passage = " ".join(words[:40]), "é".join(words[100:300])
    docs = make_docs([(1, line + " " + " ".join(words[400:450])), *((i, f"{line} {passage}") for i in (2, 3, 4))])
    found = substrings.repeated_passages(docs)
    left = {r.doc_id: r.text for r in substrings.drop_repeats(docs, found).collect()}
    assert line in left[1] and passage[300:] in left[2] and len(left[2]) < len(line + passage) - 100
    assert len(left[3]) < 100 and len(left[4]) < 100


def test_neighbours_reach_recall_and_exact_scores(spark):
    x = np.random.default_rng(3).standard_normal((3000, 32))
    rows = [(i, v) for i, v in enumerate(x.tolist())]
    # Rows that take no part: null, zero, not finite, holding a null.
    rows += [(5000, None), (5001, [0.0] * 32), (5002, [float("nan")] * 32), (5003, [None] + [1.0] * 31)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10, block_rows=1000).orderBy("rank").collect():
        found[r.query_id].append(r.vec_id)
        assert r.score == pytest.approx(x[r.query_id] @ x[r.vec_id])
    assert len(found) == 30 and all(len(ids) == 10 for ids in found.values())
    hits = 0
    for q, ids in found.items():
        scores = x @ x[q]
        scores[q] = -np.inf
        hits += len(set(ids) & set(np.argsort(-scores)[:10].tolist()))
    assert hits >= 0.9 * 300


@pytest.mark.parametrize("size", [1, 2, 15, 21, 40])
def test_small_tables_give_all_neighbours(spark, size):
    x = np.random.default_rng(size).standard_normal((size, 8))
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors).groupBy("query_id").count().collect()
    assert [r["count"] for r in found] == [min(20, size - 1)] * (size if size > 1 else 0)


def test_empty_tables(spark, odd_docs):
    none = odd_docs.limit(0)
    folder = fresh_path(spark, "tokens-test")
    assert token_files.read_tokens(spark, folder, token_files.write_tokens(none, default_tokenizer(), folder)).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.classify(none, labels).count() == 0
    assert [r.predicted for r in quality.classify(odd_docs, labels).collect()] == [1] * 7
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert neighbours.nearest(vectors, vectors).count() == 0
    assert line_templates.drop_recurring_lines(none).count() == 0
    assert decontaminate.find_leaks(none, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_main_text_of_pages():
    page = """<html><head><title>T</title></head><body class="x"><header>Top</header><nav><a href=a>Menu</a></nav>
      <div id=story><h1>Head &amp; tail</h1><p>First  <b>paragraph</b>
      of text.<p>Second paragraph, also long.</div><div class="comments"><p>Reader words</p></div>
      <script>var a = "</p>";</script><footer>End</footer>"""
    assert html_text.main_text(page) == "Head & tail\nFirst paragraph of text.\nSecond paragraph, also long."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p></div>") == ""


def test_main_text_keeps_titles_and_lesser_sections():
    long, short = ("<section>" + f"<p>{'word ' * n}</p>" * 5 + "</section>" for n in (80, 40))
    menu = "<div>" + "<a href=x>Other page</a> " * 5 + "</div>"
    lines = html_text.main_text(f"<body>{menu}<div><h1>Title</h1>{long}{short}</div></body>").split("\n")
    assert lines[0] == "Title" and [len(line) for line in lines[1:]] == [399] * 5 + [199] * 5


@pytest.mark.parametrize("tag", ["article", "div"])
def test_labels_skip_no_wrapper_of_the_text(tag):
    story = f"<{tag}><p>{'word ' * 80}</p></{tag}>"
    page = f"<body><div class='content has-sidebar'>{story}<div class=sidebar><p>Aside</p></div></div></body>"
    assert html_text.main_text(page) == ("word " * 80).strip()
    comments = f"<div class=comments><p>{'reply ' * 200}</p></div>"
    assert html_text.main_text(f"<body><article><p>{'word ' * 80}</p></article>{comments}</body>") == ("word " * 80).strip()


def test_text_in_forms_and_named_sections_stays():
    words = ("word " * 80).strip()
    login = "<form><label>Name</label><input name=user></form>"
    assert html_text.main_text(f"<body><form id=page><div><p>{words}</p></div></form></body>") == words
    assert html_text.main_text(f"<body><article><p>{words}</p>{login}</article></body>") == words
    section = "<section id='search-strategy'><p>How it was searched.</p></section><div class='ad-slot top'>Buy</div>"
    assert html_text.main_text(f"<body><article><p>{words}</p>{section}</article></body>") == f"{words}\nHow it was searched."


def test_page_cut_off_inside_a_tag():
    attributes = " ".join(f"a{i}='x' b{i}=\"y\" c{i}" for i in range(20_000))
    assert html_text.main_text(f"<p>Text</p><div {attributes}") == "Text"
    assert html_text.main_text("<p title=\"a > b\">One</p><p title=\"open>Two</p>") == "One\nTwo"


@pytest.mark.parametrize("module, column, accuracy", [(toxicity, "toxic", 0.9), (quality, "quality", 0.95)])
def test_held_out_accuracy(spark, sf01, module, column, accuracy):
    docs, labels = (spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("documents", "labels"))
    scored = module.classify(docs, labels)
    assert scored.count() == docs.count() and scored.where("score is null or score < 0 or score > 1").count() == 0
    rows = scored.where("held_out").join(labels, "doc_id").where(f"{column} is not null").collect()
    assert np.mean([r.predicted == r[column] for r in rows]) > accuracy
    folds, left_out = module.FOLDS, module.HELD_OUT
    assert all(zlib.crc32(str(r.doc_id).encode()) % folds == left_out for r in rows)


def test_toxic_documents_are_found_in_every_language(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("documents", "labels"))
    toxic = toxicity.classify(docs, labels).where("held_out").join(labels.where("toxic = 1"), "doc_id").join(docs.select("doc_id", "lang"), "doc_id")
    recall = {r.lang: r.recall for r in toxic.groupBy("lang").agg({"predicted": "avg"}).toDF("lang", "recall").collect()}
    assert set(recall) == {"en", "de", "fr", "es"} and min(recall.values()) > 0.75


def test_classifiers_score_odd_rows(spark, sf01, odd_docs):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    docs = spark.read.parquet(f"{sf01}/documents.parquet").where("doc_id > 6").unionByName(odd_docs)
    for module in (toxicity, quality):
        assert module.classify(docs, labels).where("doc_id <= 6 and score between 0 and 1").count() == 7


def test_toxic_stems_are_learnt(spark, words, make_docs):
    """Toxic texts are made up: each holds a few rare forms of two invented stems."""
    draw = random.Random(6)
    texts = []
    for i in range(1200):
        text = draw.choices(words, k=60)
        if i % 4 == 0:
            for _ in range(3):
                text[draw.randrange(60)] = draw.choice(["grumpfl", "zwickst"]) + draw.choice(words)
        texts.append((i, " ".join(text)))
    docs = make_docs([*texts, (9_000, None), (9_001, "")])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in texts], "doc_id long, toxic int")
    rows = {r.doc_id: r for r in toxicity.classify(docs, labels).collect()}
    right = [rows[i].predicted == (i % 4 == 0) for i, _ in texts if rows[i].held_out]
    assert len(rows) == 1202 and sum(right) / len(right) > 0.95
    assert rows[9_000].score == rows[9_001].score < 0.5


def test_toxicity_without_labels_or_documents(spark, odd_docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in toxicity.classify(odd_docs, labels).collect()] == [0.0] * 7
    assert toxicity.classify(odd_docs.limit(0), labels).count() == 0


def test_encoder_keeps_what_it_met_lately(monkeypatch):
    monkeypatch.setattr("gridclimate.llm.tokens.REMEMBERED", 40)
    own = TextEncoder(default_tokenizer())
    draw = random.Random(2)
    for _ in range(40):
        text = " ".join(draw.choices(["alpha", "beta", *(f"w{i}" for i in range(60))], k=12))
        assert own.encode([text], 7)[0].tolist() == [*plain_ids(text), 7]
