"""Remove passages that already occurred, found with suffix trees built part by part.

A window is a fixed number of consecutive words.  Every window whose words
also start at an earlier place is removed; what remains of a document keeps
its order.

Two windows can only be equal if their least five-word piece (by a hash) is
equal and lies at the same distance from their starts.  So runs of neighbouring
windows with one least piece are compared first, by digest: a run that
occurred before is a repeat as a whole, and a run whose piece occurs in no
other run has no repeat.  Only the first copy of each other run sends its
suffixes on to the trees.

The suffixes are split by prefixes as long as it takes to fill a task evenly
(the bounds of a range partitioning), and sorted.  Sorted neighbours that share
a window's length of words are leaves below one deep node of the task's suffix
tree; all but its earliest leaf are repeats.  A node may spread over tasks:
one row from each end of a task settles it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hostelry.llm.arrow_text import text_blocks
from hostelry.session import materialize

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ODD = 0x9E3779B97F4A7C15
#: Longer words stand in suffixes as a digest, so that a suffix has a bounded size.
LONG_WORD = 64
#: Suffixes in one batch of rows.
SENT = 50_000


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Every document without the words that lie in a window seen before.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Gives
    doc_id, n_words, n_removed and text (the kept words joined by one space).

    Earlier means a smaller id (a null id comes last), or the same document
    and an earlier word.  A null text has no words.  Rows that share an id are
    separate documents, in the order of a hash of their texts; rows equal in
    id and text count as one document, so neither removes the other.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("twin"))
    with _shuffles_freed(docs.sparkSession):
        runs = materialize(_window_runs(docs, window), "window-runs")
        sorted_runs = _sorted(runs, "piece", "digest")
        judged = materialize(sorted_runs.mapInArrow(_judge_runs, _schema(runs, "start int, n int, seen boolean")),
                             "judged-runs")
        suffixes = materialize(_suffixes(docs, judged.where("NOT seen"), window), "suffixes")
        leaves = materialize(_sorted(suffixes, "words").mapInArrow(
            _repeated_leaves, _schema(suffixes, "start int, words binary")), "repeated-leaves")
    across = Window.partitionBy("words").orderBy(*_earlier())
    later = leaves.where("words IS NOT NULL").withColumn("nth", F.rank().over(across)).where("nth > 1")
    single = leaves.where("words IS NULL").unionByName(later.drop("nth")).withColumn("n", F.lit(1))
    spans = (judged.where("seen").select("doc_id", "twin", "start", "n")
             .union(single.select("doc_id", "twin", "start", "n"))
             .groupBy("doc_id", "twin").agg(F.collect_list(F.struct("start", "n")).alias("spans")))
    return _without(_joined(docs, spans, "left"), window)


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Delete each written table's shuffle files as soon as the table stands."""
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def _earlier() -> list[Column]:
    return [F.asc_nulls_last("doc_id"), F.asc("twin"), F.asc("start")]


def _sorted(df: DataFrame, *keys: str) -> DataFrame:
    order = [*(F.asc(key) for key in keys), *_earlier()]
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def _schema(df: DataFrame, more: str) -> str:
    return f"doc_id {df.schema['doc_id'].dataType.simpleString()}, twin long, {more}"


def _joined(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    found = found.withColumnsRenamed({"doc_id": "found_id", "twin": "found_twin"})
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("twin") == F.col("found_twin"))
    return docs.join(found, same, how).drop("found_id", "found_twin")


def _words(block: pa.RecordBatch) -> list[list[bytes]]:
    return [text.split() if text else [] for text in block.column("text").cast(pa.binary()).to_pylist()]


# Runs of windows --------------------------------------------------------------

def _window_runs(docs: DataFrame, window: int) -> DataFrame:
    """Runs of windows that share their least piece: piece and digest of all their words, start, and windows n."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = _words(block)
            sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
            codes = np.fromiter(map(xxh64_intdigest, chain.from_iterable(words)), dtype=np.uint64, count=sizes.sum())
            if len(codes) < window:
                continue
            owner = np.repeat(np.arange(len(words)), sizes)
            piece, digest, start, n = _runs(codes, owner, window)
            own = owner[start]
            row = pa.array(own)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").take(row), block.column("twin").take(row),
                 pa.array((start - (np.cumsum(sizes) - sizes)[own]).astype(np.int32)), pa.array(n.astype(np.int32)),
                 pa.array(piece.view(np.int64)), pa.array(digest.view(np.int64))],
                names=["doc_id", "twin", "start", "n", "piece", "digest"])

    return docs.select("doc_id", "twin", "text").mapInArrow(
        cut, _schema(docs, "start int, n int, piece long, digest long"))


def _runs(codes: np.ndarray, owner: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(least piece, digest, start, number of windows) of every run, from the word codes of many texts."""
    size = max(1, window // 4)
    pieces = np.zeros(len(codes) - size + 1, dtype=np.uint64)
    for i in range(size):
        pieces = (pieces ^ codes[i:len(codes) - size + 1 + i]) * np.uint64(ODD)
        pieces ^= pieces >> np.uint64(32)
    least = _least(pieces, window - size + 1)
    inside = owner[:len(least)] == owner[window - 1:]
    begins = inside & np.concatenate([[True], ~inside[:-1] | (least[1:] != least[:-1])])
    start = np.flatnonzero(begins)
    breaks = np.append(np.flatnonzero(begins | ~inside), len(inside))
    n = breaks[np.searchsorted(breaks, start, side="right")] - start
    powers = np.cumprod(np.full(len(codes), ODD, dtype=np.uint64))
    back = np.cumprod(np.full(len(codes), pow(ODD, -1, 2 ** 64), dtype=np.uint64))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(codes * powers)])
    return pieces[least[start]], (sums[start + n + window - 1] - sums[start]) * back[start], start, n


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Where the least of every ``width`` neighbouring values is; the first of equal ones."""
    at, span = np.arange(len(values)), 1
    while span < width:
        step = min(span, width - span)
        left, right = at[:-step], at[step:]
        at, span = np.where(values[right] < values[left], right, left), span + step
    return at


def _same(rows: pa.RecordBatch, names: list[str], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether the rows at ``left`` and ``right`` agree in the named columns, nulls being equal."""
    equal = np.ones(len(left), dtype=bool)
    for name in names:
        a, b = rows.column(name).take(pa.array(left)), rows.column(name).take(pa.array(right))
        both_null = pc.and_(a.is_null(), b.is_null())
        equal &= pc.or_(pc.fill_null(pc.equal(a, b), False), both_null).to_numpy(zero_copy_only=False)
    return equal


def _firsts(rows: pa.RecordBatch, keys: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For sorted rows: whether each is the first with its keys, and where that first one is."""
    at = np.arange(len(rows))
    first = np.concatenate([[True], ~_same(rows, keys, at[1:], at[:-1])])
    return first, np.maximum.accumulate(np.where(first, at, 0))


def _judge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of runs sorted by piece and digest: those seen before, and the first ones that other runs may overlap.

    The first and the last new run of a task may have relatives in the next
    task, so they always stay in.
    """
    held, related = None, True
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.concat_batches([held, batch]) if held else batch
        first, of = _firsts(rows, ["piece", "digest"])
        new = np.flatnonzero(first)
        seen = np.flatnonzero(~first)
        seen = seen[~_same(rows, ["doc_id", "twin", "start"], seen, of[seen])]
        next_to = _same(rows, ["piece"], new[:-1], new[1:])
        out = new[:-1][np.concatenate([[related], next_to[:-1]])[:len(next_to)] | next_to]
        yield _judged(rows, out, False)
        yield _judged(rows, seen, True)
        related = bool(next_to[-1]) if len(next_to) else related
        held = rows.slice(int(new[-1]), 1)
    if held:
        yield _judged(held, np.zeros(1, dtype=np.int64), False)


def _judged(rows: pa.RecordBatch, at: np.ndarray, seen: bool) -> pa.RecordBatch:
    part = rows.select(["doc_id", "twin", "start", "n"]).take(pa.array(at))
    return part.append_column("seen", pa.array(np.full(len(at), seen)))


# Suffix trees -----------------------------------------------------------------

def _suffixes(docs: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """The first ``window`` words of every suffix that starts in one of ``runs``."""
    starts = runs.groupBy("doc_id", "twin").agg(F.collect_set(F.struct("start", "n")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            rows, places, found = [], [], []
            for row, (words, runs) in enumerate(zip(_words(block), block.column("runs"))):
                start, n = (field.to_numpy() for field in runs.values.flatten())
                line, bounds = _line(words)
                for first, end in zip(start.tolist(), (start + n).tolist()):
                    found += [line[bounds[at]:bounds[at + window] - 1] for at in range(first, end)]
                    places += range(first, end)
                    rows += [row] * (end - first)
                    if len(rows) >= SENT:
                        yield _suffix_rows(block, rows, places, found)
                        rows, places, found = [], [], []
            yield _suffix_rows(block, rows, places, found)

    return _joined(docs, starts, "inner").select("doc_id", "twin", "text", "runs").mapInArrow(
        cut, _schema(docs, "start int, words binary"))


def _suffix_rows(block: pa.RecordBatch, rows: list[int], places: list[int], found: list[bytes]) -> pa.RecordBatch:
    at = pa.array(rows, type=pa.int64())
    return pa.RecordBatch.from_arrays(
        [block.column("doc_id").take(at), block.column("twin").take(at), pa.array(places, type=pa.int32()),
         pa.array(found, type=pa.binary())], names=["doc_id", "twin", "start", "words"])


def _line(words: list[bytes]) -> tuple[bytes, list[int]]:
    """The words joined by spaces, and where each begins; a tab marks the digest of a long word."""
    short = [w if len(w) <= LONG_WORD else b"\t" + hashlib.blake2b(w, digest_size=16).hexdigest().encode() for w in words]
    return b" ".join(short), list(accumulate((len(w) + 1 for w in short), initial=0))


def _repeated_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted suffixes: those below a deep node, other than its first leaf.

    The task's first and last suffix come back once more with their words,
    since their node may go on in another task.
    """
    held = last = None
    for batch in batches:
        if not len(batch):
            continue
        if held is None:
            yield batch.slice(0, 1)
        rows = pa.concat_batches([held, batch]) if held else batch
        first, of = _firsts(rows, ["words"])
        seen = np.flatnonzero(~first)
        seen = seen[~_same(rows, ["doc_id", "twin", "start"], seen, of[seen])]
        part = rows.select(["doc_id", "twin", "start"]).take(pa.array(seen))
        yield part.append_column("words", pa.nulls(len(seen), pa.binary()))
        held, last = rows.slice(int(of[-1]), 1), rows.slice(len(rows) - 1, 1)
    if last:
        yield last


# Kept text --------------------------------------------------------------------

def _without(docs: DataFrame, window: int) -> DataFrame:
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            spans, n_words, n_removed, texts = block.column("spans"), [], [], []
            for i, words in enumerate(_words(block)):
                kept = words
                if spans[i].is_valid:
                    start, n = (field.to_numpy() for field in spans[i].values.flatten())
                    change = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(change, start, 1)
                    np.subtract.at(change, start + n + window - 1, 1)
                    kept = [words[at] for at in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
                n_words.append(len(words))
                n_removed.append(len(words) - len(kept))
                texts.append(b" ".join(kept))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(n_words, type=pa.int64()), pa.array(n_removed, type=pa.int64()),
                 pa.array(texts, type=pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "spans").mapInArrow(
        keep, f"doc_id {kind}, n_words long, n_removed long, text string")
