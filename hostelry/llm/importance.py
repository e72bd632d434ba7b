"""Draw the documents that look most like a target text collection.

Texts become counts of hashed word n-grams.  A bucket's gain is the logarithm
of how much more often the target uses it than the documents do; a document's
weight is the sum of gains over its n-grams.  Adding Gumbel noise to the
weights and taking the highest scores draws documents without replacement, in
proportion to the ratio of the two distributions.

Only two tables of ``buckets`` numbers, whose size does not depend on the
data, pass through the driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostelry.llm.arrow_text import text_blocks
from hostelry.operators.ranking import global_position
from hostelry.session import materialize

#: What separates words: ASCII characters other than digits and lower-case letters.
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
N_GRAM = 3


def text_features(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bucket of every n-gram, text it is from, words of each text), n-grams of 1 to N_GRAM words.

    N-grams that occur more than once are hashed once: a longer n-gram's
    checksum goes on from that of the n-gram without its last word.
    """
    words = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), SEPARATOR)
    owner, words = pc.list_parent_indices(words), pc.list_flatten(words)
    filled = pc.not_equal(words, "")
    owner, words = owner.filter(filled).to_numpy(), words.filter(filled).dictionary_encode()
    n_words = np.bincount(owner, minlength=len(texts))
    word = words.indices.to_numpy().astype(np.int64)
    known = words.dictionary.cast(pa.binary()).to_pylist()
    sums = np.fromiter(map(zlib.crc32, known), dtype=np.int64, count=len(known))
    spaced = np.array([b" " + w for w in known] + [None], dtype=object)[:-1]
    gram, start = word, np.arange(len(word))
    found, owners = [sums[gram] % buckets], [owner]
    for more in range(1, N_GRAM):
        inside = np.flatnonzero(start + more < len(word))
        inside = inside[owner[start[inside]] == owner[start[inside] + more]]
        start = start[inside]
        pairs, gram = np.unique(gram[inside] * max(len(known), 1) + word[start + more], return_inverse=True)
        before, last = np.divmod(pairs, max(len(known), 1))
        sums = np.fromiter(map(zlib.crc32, spaced[last], sums[before].tolist()), dtype=np.int64, count=len(pairs))
        found.append(sums[gram] % buckets)
        owners.append(owner[start])
    return np.concatenate(found), np.concatenate(owners), n_words


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for block in text_blocks(batches):
            total += np.bincount(text_features(block.column("text"), buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target to source share, with one added to every count."""
    s, t, size = source.astype(float), target.astype(float), len(source)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + size) / ((s + 1) * (t.sum() + size)))).astype(np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, buckets: int = 10_000,
             seed: int = 42) -> DataFrame:
    """Rank the ``percent`` of documents drawn towards the distribution of ``target``.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other
    columns are ignored.  Gives one row per document: doc_id, n_features,
    weight, score, and rank (1 for the highest score; null if not drawn).
    Only documents of ``least_words`` words or more take part in the draw, and
    the share is one of their number.

    A null text has no words, weight 0 and is never drawn.  Equal scores rank
    by id, a null id last; rows that share an id share their noise.  With an
    empty target, documents of rare n-grams rank first.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            bucket, owner, n_words = text_features(block.column("text"), buckets)
            n = np.bincount(owner, minlength=len(block))
            weight = np.bincount(owner, weights=gains[bucket], minlength=len(block)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(n), pa.array(weight), pa.array(n_words >= least_words)],
                names=["doc_id", "n_features", "weight", "fit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(4294967296.0))))
    scored = materialize(
        docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, n_features long, weight long, fit boolean")
        .withColumn("score", F.col("weight") + noise), "scored-documents")
    drawn = percent * scored.where("fit").count() // 100
    ranked = global_position(scored.where("fit"), [F.desc("score"), F.asc_nulls_last("doc_id")], "rank")
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    return (ranked.withColumn("rank", rank).unionByName(scored.where("NOT fit").withColumn("rank", F.lit(None).cast("long")))
            .select("doc_id", "n_features", "weight", "score", "rank"))
