"""Dropping boilerplate lines that recur across documents, found by a tree of line templates.

Words with digits are variable, so lines that differ in nothing but digits share
a template. So do lines with the same number of words that differ in one field
anywhere, such as a name. A field counts as variable only if
no single wording of it makes up more than half of the template; else the rest
are edits of one line. In very short lines a different word is another line.

A line of n words has about n such templates. Two lines of one template also
share one half of their words, or all but the two in the middle. Lines are
therefore parsed by these parts first, and only those with a recurring part
list their templates.

A template that occurs in many documents is boilerplate: it stays in the
document with the smallest id and is dropped from all others.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridclimate.llm.common import map_rows, table
from gridclimate.session import store_and_reload, work_dir

VARIABLE = re.compile(r"[0-9]")
ANY = "<*>"
FIELD_LINE = 5  # words of the shortest line that may have a variable field
TWO_WORD_FIELDS = 8  # from so many words on, a field has two words, as most names do


def words_of(line: str) -> list[str]:
    words = line.split()
    return [ANY if VARIABLE.search(w) else w for w in words] if VARIABLE.search(line) else words


def digest(words: list[str]) -> int:
    return xxhash.xxh3_64_intdigest(" ".join(words).encode("utf-8", "replace")) - (1 << 63)


def parts(words: list[str]) -> list[int]:
    """Hashes of which two lines that share a template share at least one; none for very short lines."""
    n, middle = len(words), len(words) // 2
    if n < FIELD_LINE:
        return []
    found = [digest([f"{n} first", *words[:middle]]), digest([f"{n} last", *words[middle:]])]
    if n >= TWO_WORD_FIELDS:
        found.append(digest([f"{n} around", *words[: middle - 1], ANY, *words[middle + 1 :]]))
    return found


def fields(words: list[str]) -> list[int]:
    """Hashes of the templates that a line has with one field left open."""
    n = len(words)
    width = 2 if n >= TWO_WORD_FIELDS else 1
    before, after = running_digests(words), running_digests(words[::-1])
    ends = ((before[at], after[n - width - at]) for at in range(n - width + 1))
    return [xxhash.xxh3_64_intdigest(struct.pack("<3Q", n, *end)) - (1 << 63) for end in ends]


def running_digests(words: list[str]) -> list[int]:
    """Hashes of the first 0, 1, 2, ... words."""
    state = xxhash.xxh3_64()
    found = [state.intdigest()]
    for word in words:
        state.update(f"{word} ".encode("utf-8", "replace"))
        found.append(state.intdigest())
    return found


def parsed_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line, parts): the distinct lines of every row, blank ones left out."""

    def rows(ids: list, texts: list) -> Iterator[tuple]:
        for doc_id, text in zip(ids, texts):
            found = {}
            for line in (text or "").split("\n"):
                words = words_of(line)
                if words:
                    found[digest(words)] = words
            for line, words in found.items():
                yield doc_id, line, parts(words)

    return map_rows(docs, ["doc_id", "text"], "doc_id long, line long, parts array<long>", rows)


def open_templates(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(line, field): the templates of the lines that ``wanted`` (doc_id, lines) names, read from their documents."""

    def rows(texts: list, named: list) -> Iterator[tuple]:
        for text, lines in zip(texts, named):
            left = set(lines)
            for words in map(words_of, (text or "").split("\n")):
                line = digest(words)
                if line in left:
                    left.remove(line)
                    yield line, fields(words)

    found = map_rows(docs.join(wanted, "doc_id"), ["text", "lines"], "line long, fields array<long>", rows)
    # Rows that share a doc_id may name a line twice.
    return found.dropDuplicates(["line"]).select("line", F.explode("fields").alias("field"))


def boilerplate(docs: DataFrame, held: DataFrame, min_documents: int) -> DataFrame:
    """(line, kept_in): lines of recurring templates, and the documents that keep them.

    ``held`` is ``parsed_lines(docs)``, stored. Lines are counted before
    anything else is done with them, so a very common one is a single row.
    """
    spark = held.sparkSession
    counted = held.groupBy("line", "parts").agg(F.count("*").alias("documents"), F.min("doc_id").alias("first_doc"))
    lines = store_and_reload(counted, spark, "line-counts")
    often = F.col("documents") >= min_documents
    varied = F.col("most") * 2 <= F.col("documents")
    sums = F.sum("documents").alias("documents"), F.max("documents").alias("most")
    by_part = lines.select("line", "documents", "first_doc", F.explode("parts").alias("part"))
    shared = by_part.groupBy("part").agg(F.sum("documents").alias("documents"), F.count("*").alias("lines"))
    shared = store_and_reload(shared.where(often & (F.col("lines") > 1)).select("part"), spark, "line-parts")
    alike = by_part.join(shared, "part", "left_semi").groupBy("first_doc").agg(F.collect_set("line").alias("lines"))
    wanted = store_and_reload(alike.withColumnRenamed("first_doc", "doc_id"), spark, "lines-alike")
    open_lines = store_and_reload(open_templates(docs, wanted), spark, "line-templates").join(lines.select("line", "documents"), "line")
    likely = open_lines.groupBy("field").agg(*sums).where(often & varied).select("field")
    members = store_and_reload(open_lines.join(likely, "field", "left_semi").select("line", "field"), spark, "line-fields")
    # A document may hold several lines of a template, so documents are counted anew.
    holders = held.select("doc_id", "line").join(members, "line").select("doc_id", "field").distinct()
    recurring = holders.groupBy("field").agg(F.count("*").alias("documents"), F.min("doc_id").alias("first_doc")).where(often)
    found = lines.where(often).select("line", "first_doc").union(members.join(recurring, "field").select("line", "first_doc"))
    return found.groupBy("line").agg(F.collect_set("first_doc").alias("kept_in"))


def drop_recurring_lines(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``, and ``dropped_lines``, their number.

    A template recurs if at least ``min_documents`` documents hold it. All
    rows and columns stay, but a column called dropped_lines is replaced. A
    document without recurring lines keeps its text unchanged, null included;
    one that held nothing else gets an empty text. Rows that share a doc_id
    count once each and lose the same lines.
    """
    spark = docs.sparkSession
    work_dir(spark)
    docs = docs.drop("dropped_lines")
    held = store_and_reload(parsed_lines(docs), spark, "document-lines")
    hits = (
        held.select("doc_id", "line")
        .join(boilerplate(docs, held, min_documents), "line")
        .where(~F.array_contains("kept_in", F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.collect_set("line").alias("dropped_lines"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, dropped = [], []
            for text, found in zip(batch["text"].to_pylist(), batch["dropped_lines"].to_pylist()):
                if text is not None and found:
                    recurring = set(found)
                    lines = text.split("\n")
                    kept = [line for line in lines if digest(words_of(line)) not in recurring]
                    text = "\n".join(kept)
                    dropped.append(len(lines) - len(kept))
                else:
                    dropped.append(0)
                texts.append(text)
            at = batch.schema.get_field_index("text")
            columns = batch.columns[:-1] + [pa.array(dropped, pa.int32())]
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    schema = T.StructType([*docs.schema.fields, T.StructField("dropped_lines", T.IntegerType())])
    return docs.join(hits, "doc_id", "left").select(*docs.columns, "dropped_lines").mapInArrow(run, schema)


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return drop_recurring_lines(table(spark, folder, "documents").select("doc_id", "text"))
