"""Near-duplicate documents by SimHash fingerprints, linked through meet-in-the-middle ball hashing.

A fingerprint has 64 bits. Two fingerprints that differ in at most d bits
differ in at most d/2 bits in one of their two 32-bit halves. Each half
therefore emits every variant within half of that distance: the variants of
two close halves meet in the middle. Fingerprints are shuffled on those
variants and every pair that meets is verified on all 64 bits.

A variant at which more than three fingerprints meet comes from a large
family of near copies. Its members emit all variants of the whole fingerprint
instead: fingerprints that meet there are certainly within the distance, so a
chain through each meeting point links them and no pairs are enumerated.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridclimate.llm.common import map_rows, table
from gridclimate.operators.components import connected_components
from gridclimate.session import store_and_reload, work_dir

LOWER_BYTES = bytes(range(256)).lower()
HALF = 0xFFFFFFFF
BLOCK = 1 << 15
MASKS_PER_ROW = 32


def fingerprint(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 for a text without words.

    Words are separated by ASCII white space. A bit is 1 if it is set in more
    than half of the XXH64 hashes of all shingles, repeats included.
    """
    words = (text or "").encode("utf-8", "replace").translate(LOWER_BYTES).split()
    if not words:
        return 0
    joined = b" ".join(words)
    bounds = np.cumsum([0] + [len(w) + 1 for w in words]).tolist()
    last = min(shingle_words, len(words))
    spans = list(zip(bounds, bounds[last:]))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(spans), BLOCK):
        hashes = [xxhash.xxh64_intdigest(joined[a : b - 1], seed) for a, b in spans[at : at + BLOCK]]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fp) for every row; a null text counts as empty."""

    def rows(ids: list, texts: list) -> Iterator[tuple]:
        for doc_id, text in zip(ids, texts):
            yield doc_id, fingerprint(text, shingle_words)

    return map_rows(docs, ["doc_id", "text"], "doc_id long, fp long", rows)


def _masks(bits: int, radius: int) -> list[int]:
    """Every pattern of at most ``radius`` set bits, as signed 64-bit numbers."""
    found = [sum(1 << b for b in chosen) for r in range(radius + 1) for chosen in combinations(range(bits), r)]
    return [m - (1 << 64) if m >> 63 else m for m in found]


def _variants(value: Column, masks: list[int]) -> Column:
    return F.transform(F.lit(masks), lambda m: m.bitwiseXOR(value))


def links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """(u, v): pairs of distinct fingerprints that join everything within ``max_bits`` differing bits.

    ``prints`` has one row per fingerprint, in column ``fp``. Every returned
    pair is within the distance, and two fingerprints within the distance are
    always connected through returned pairs.
    """
    masks = _masks(32, (max_bits // 2 + 1) // 2)
    low = F.col("fp").bitwiseAND(F.lit(HALF))
    high = F.shiftrightunsigned("fp", 32)
    near = prints.select(
        "fp",
        F.explode(
            F.concat(_variants(low, masks), F.transform(_variants(high, masks), lambda v: v + F.lit(HALF + 1)))
        ).alias("variant"),
    )
    met = (
        near.groupBy("variant")
        .agg(F.count("*").alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b"), F.bit_xor("fp").alias("x"))
        .where("n > 1")
    )
    met = store_and_reload(met, prints.sparkSession, "simhash-meetings")
    # Of three fingerprints, the middle one is what remains of their exclusive or.
    middle = F.col("x").bitwiseXOR(F.col("a")).bitwiseXOR(F.col("b"))

    def pair(u: Column, v: Column) -> Column:
        return F.struct(u.alias("u"), v.alias("v"))

    two = met.where("n = 2").select("a", "b").distinct().select(F.col("a").alias("u"), F.col("b").alias("v"))
    three = (
        met.where("n = 3")
        .select("a", "b", middle.alias("m"))
        .distinct()
        .select(F.inline(F.array(pair(F.col("a"), F.col("m")), pair(F.col("m"), F.col("b")), pair(F.col("a"), F.col("b")))))
    )
    verified = two.unionByName(three).where(F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= max_bits)

    crowd = near.join(met.where("n > 3").select("variant"), "variant", "left_semi").select("fp").distinct()
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Variants are many for each fingerprint, so they are dealt to the tasks in small parts.
    masks = _masks(64, (max_bits + 1) // 2)
    shares = [masks[at : at + MASKS_PER_ROW] for at in range(0, len(masks), MASKS_PER_ROW)]
    whole = (
        crowd.select("fp", F.posexplode(F.array(*map(F.lit, shares))).alias("share", "masks"))
        .repartition(parts, "fp", "share")
        .select("fp", F.explode(F.transform("masks", lambda m: m.bitwiseXOR(F.col("fp")))).alias("variant"))
    )
    chained = whole.select(
        "fp", F.lag("fp").over(Window.partitionBy("variant").orderBy("fp")).alias("before")
    ).where("before is not null")
    chained = chained.select(F.col("before").alias("u"), F.col("fp").alias("v")).distinct()
    return verified.unionByName(chained.where(F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= max_bits)).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fp, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable through fingerprints
    that differ in at most ``max_bits`` bits. Documents without words have
    fingerprint 0 and are linked like any other. Repeated rows stay; columns
    other than doc_id and text are ignored.
    """
    spark = docs.sparkSession
    work_dir(spark)
    prints = store_and_reload(fingerprints(docs, shingle_words), spark, "simhash-fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_doc"))
    found = store_and_reload(links(distinct.select("fp"), max_bits), spark, "simhash-links")
    ends = found.select(F.explode(F.array("u", "v")).alias("id")).distinct()
    groups = connected_components(ends, found).withColumnRenamed("id", "fp").join(distinct, "fp")
    smallest = groups.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    linked = groups.join(smallest, "component").select("fp", "component_id")
    by_print = distinct.join(linked, "fp", "left").select("fp", F.coalesce("component_id", "first_doc").alias("component_id"))
    return prints.join(by_print, "fp").select("doc_id", "fp", "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(table(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
