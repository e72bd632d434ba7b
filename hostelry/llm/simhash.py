"""SimHash near-duplicates by multi-index hashing.

A fingerprint is two segments of 32 bits.  For each segment the small Hamming
ball around its value is enumerated, the other segment left as it is, and the
values so reached are the index.  Two fingerprints that differ in at most two
bits reach a common value, and each match is verified on all 64 bits.

Equal fingerprints are merged first and an index value has at most 65
neighbours, so no bucket outgrows a few dozen rows however many copies the
corpus holds.  In a bucket everything is linked to its smallest member only,
which keeps groups together without listing their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostelry.operators.components import connected_components
from hostelry.llm.text import with_text_id
from hostelry.session import materialize

SEED = 42
SEGMENTS = (range(0, 32), range(32, 64))
#: Shingles hashed at a time, which bounds the memory that a very long text takes.
BLOCK = 1 << 15


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    A bit is set when more than half of the shingles' XXH64 values have it.
    A text shorter than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII letters and spaces only
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle_words + 1)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    stops = (ends[min(shingle_words, len(words)) - 1:] - 1).tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for at in range(0, n, BLOCK):
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[at:min(n, at + BLOCK)], stops[at:at + BLOCK])]
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fp)`` for every row; ``fp`` is the fingerprint as a signed long."""
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fps = np.array([simhash(t, shingle_words) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fp": fps.view(np.int64)})

    return with_text_id(docs, "doc_id", lambda rows: rows.select("doc_id", "text").mapInPandas(
        hashed, "doc_id string, fp long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Every row's ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Fingerprints link at up to ``max_bits`` (0 to 2) differing bits, and
    ``component_id`` is the smallest ``doc_id`` that links reach, itself
    included.  ``docs`` needs ``doc_id`` and ``text``; other columns are
    ignored.  Texts without words share fingerprint zero and link like any
    other.  Repeated rows are kept; a null ``doc_id`` never names a component.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    marked = materialize(fingerprints(docs, shingle_words), "fingerprints")
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first"))
    if max_bits == 0:
        return marked.join(distinct, "fp").select("doc_id", _hex("fp"), F.col("first").alias("component_id"))

    ball = F.array(F.lit(0).cast("long"), *[F.lit(int(np.uint64(1 << bit).view(np.int64))) for seg in SEGMENTS for bit in seg])
    reached = distinct.select("fp", F.explode(F.transform(ball, lambda flip: F.col("fp").bitwiseXOR(flip))).alias("value"))
    buckets = reached.groupBy("value").agg(F.min("fp").alias("src"), F.collect_list("fp").alias("members"))
    links = (buckets.where(F.size("members") > 1).select("src", F.explode("members").alias("dst"))
             .where((F.col("src") != F.col("dst")) & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits)))
    groups = connected_components(links).withColumnRenamed("node", "fp")

    placed = materialize(distinct.join(groups, "fp", "left")
                         .select("fp", "first", F.coalesce("component", "fp").alias("component")), "fingerprint-groups")
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = materialize(placed.join(least, "component").select("fp", "component_id"), "fingerprint-names")
    return marked.join(named, "fp").select("doc_id", _hex("fp"), "component_id")


def _hex(fp: str):
    return F.lower(F.lpad(F.hex(fp), 16, "0")).alias("fingerprint")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without near-duplicates of an earlier one, all columns kept.

    Of each group the row with the smallest ``doc_id`` stays.  Where a
    ``doc_id`` is repeated, rows of equal text count as one document.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    stay = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_stays")).distinct()
    rows = docs.join(stay, docs["doc_id"].eqNullSafe(stay["_stays"]), "left_semi")
    repeated = found.groupBy("doc_id").count().where("count > 1")
    return rows if repeated.isEmpty() else rows.dropDuplicates(["doc_id", "text"])
