"""Document likelihood under a subword lattice.

The pieces of an existing vocabulary span every way to cut a word, weighed by
the vocabulary's own scores.  A word's probability is the sum over all its
cuts, found by a forward recursion over the pieces that an Aho-Corasick
automaton finds in it; a cut never crosses a word, so the recursion runs once
per distinct word instead of once per occurrence.

Words seen in training also stand in the lattice as one whole arc, with a
discounted share of their count; the discounts go to the cuts:

    P(word) = (max(count - D, 0) + (D * types + 1) * cuts(word)) / (tokens + 2)
    P(end)  = (documents + 1) / (tokens + 2)

which sums to one over all words and the end of the text.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostelry.llm.arrow_text import text_blocks
from hostelry.llm.pieces import SPACE_MARK, is_byte, is_control, piece_scores
from hostelry.session import materialize

DISCOUNT = 0.75
#: Words that hold at least one in so many training tokens are sent to every task: at most so many words.
FREQUENT_SHARE = 250_000
#: Longer words are never sent to every task.
LONG_WORD = 64
#: Distinct words that a task counts before it passes the counts on.
COUNTED = 300_000


class Lattice:
    """Sums over all cuts of a word.

    Sums run on plain probabilities below a logarithm that takes up their
    scale, which costs far less than a logarithm per arc and holds for words
    of any length.
    """

    def __init__(self, log_p: dict[str, float]):
        self.log_p = log_p
        self.p = {piece: math.exp(x) for piece, x in log_p.items()}
        self.longest = max(map(len, log_p))
        self.pieces = ahocorasick.Automaton()
        for piece, p in self.p.items():
            if not is_byte(piece):
                self.pieces.add_word(piece, (len(piece), p))
        self.pieces.make_automaton()

    def spelled(self, character: str) -> float:
        """Probability of a character that is no piece: that of its UTF-8 bytes."""
        return math.prod(self.p.get(f"<0x{b:02X}>", 1e-9) for b in character.encode("utf-8", "surrogatepass"))

    def log_sum(self, text: str) -> float:
        """Natural logarithm of the summed probability of all cuts of ``text``."""
        forward, scale = [1.0] + [0.0] * len(text), 0.0
        at = 0  # forward is complete up to here

        def complete(end: int) -> None:
            nonlocal at, scale
            while at < end:
                at += 1
                if text[at - 1] not in self.p:
                    forward[at] += forward[at - 1] * self.spelled(text[at - 1])
                if forward[at] < 1e-150:
                    total, recent = forward[at], max(0, at - self.longest)
                    forward[recent:at + 1] = [x / total for x in forward[recent:at + 1]]
                    scale += math.log(total)

        for last, (length, p) in self.pieces.iter(text):
            if at < last:
                complete(last)
            forward[last + 1] += forward[last + 1 - length] * p
        complete(len(text))
        return math.log(forward[-1]) + scale


@functools.lru_cache(maxsize=2)
def vocabulary_lattice(vocabulary: tuple[tuple[str, float], ...]) -> Lattice:
    """The lattice that the vocabulary's own scores give.

    Log probabilities (scores of a unigram vocabulary) are used as they are.
    Merge-order scores (0, -1, -2, ...) say only which piece is more frequent;
    they become the harmonic probabilities that ranks of words follow.
    """
    usable = {piece: score for piece, score in vocabulary if not is_control(piece) and score > -1e8}
    if 0.9 < sum(math.exp(s) for p, s in usable.items() if not is_byte(p)) < 1.1:
        return Lattice({p: max(s, -100.0) if not is_byte(p) else -20.0 for p, s in usable.items()})
    weight = {p: 1 / (2 - s) if not is_byte(p) else 1e-6 for p, s in usable.items()}
    total = sum(weight.values())
    return Lattice({p: math.log(w / total) for p, w in weight.items()})


def held_out(doc_id: Column, folds: int = 7, fold: int = 2) -> Column:
    """True for documents whose checksum puts them in the fold kept out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def score_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Log10 probability of every text, learned from the documents not held out.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Gives
    one row per input row: doc_id, held_out, n_tokens (words and one end),
    n_known (tokens seen in training), train_tokens, base_score (add-one
    unigram model over words) and score (the lattice).  A null text is empty
    and has only its end; a null id is never held out.
    """
    texts = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    counted = materialize(texts.mapInArrow(_count_words, "word string, c long").groupBy("word").agg(F.sum("c").alias("c")),
                          "word-counts")
    ends = texts.where(~F.col("held_out")).count()
    seen = counted.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0)).first()
    n, types = seen[0] + ends, seen[1]
    base_size = n + types + int(ends > 0) + 1
    scored = materialize(_word_scores(counted, tuple(piece_scores(vocabulary_path)), n, types, base_size), "word-scores")

    frequent = (F.col("c") * FREQUENT_SHARE >= n + 1) & (F.length("word") <= LONG_WORD)
    found = materialize(_looked_up(texts, scored.where(frequent)), "looked-up-words")
    rest = (found.where("word IS NOT NULL").select("row", "word").join(scored.where(~frequent), "word").groupBy("row")
            .agg(F.count_if(F.col("c") > 0).alias("_known"), F.sum("base").alias("_base"), F.sum("lattice").alias("_score")))
    end = [math.log10((ends + 1) / size) for size in (base_size, n + 2)]
    return found.where("word IS NULL").join(rest, "row", "left").select(
        "doc_id", "held_out", (F.col("n_tokens") + 1).alias("n_tokens"),
        (F.col("n_known") + F.coalesce("_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("_base", F.lit(0.0)) + end[0]).alias("base_score"),
        (F.col("score") + F.coalesce("_score", F.lit(0.0)) + end[1]).alias("score"))


def _words(block: pa.RecordBatch) -> list[list[bytes]]:
    """The words of each text with A to Z in lower case; only ASCII white space separates them."""
    return [text.lower().split() if text else [] for text in block.column("text").cast(pa.binary()).to_pylist()]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts per word in training documents; 0 for words that only others hold."""
    counts: Counter[bytes] = Counter()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), type=pa.binary()).cast(pa.string()),
                                           pa.array(list(counts.values()), type=pa.int64())], names=["word", "c"])

    for block in text_blocks(batches):
        for words, out in zip(_words(block), block.column("held_out").to_pylist()):
            counts.update(dict.fromkeys(words, 0) if out else words)
        if len(counts) > COUNTED:
            yield rows()
            counts.clear()
    yield rows()


def _word_scores(counted: DataFrame, vocabulary: tuple[tuple[str, float], ...], n: int, types: int,
                 base_size: int) -> DataFrame:
    """``(word, c, base, lattice)``: log10 probabilities of each distinct word."""
    shared = counted.sparkSession.sparkContext.broadcast(vocabulary)
    spare, ln10 = math.log(DISCOUNT * types + 1), math.log(10)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cuts_of = vocabulary_lattice(shared.value).log_sum
        for batch in batches:
            out = []
            for word, c in zip(batch["word"], batch["c"]):
                cuts = spare + cuts_of(SPACE_MARK + word)
                out.append(cuts if c == 0 else math.log(c - DISCOUNT + math.exp(min(cuts, 700))))
            yield batch.assign(lattice=[x / ln10 - math.log10(n + 2) for x in out])

    return counted.mapInPandas(score, "word string, c long, lattice double").withColumn(
        "base", F.log10((F.col("c") + 1) / F.lit(float(base_size))))


def _looked_up(texts: DataFrame, frequent: DataFrame) -> DataFrame:
    """Per document the sums over its frequent words, and a row for each other word.

    ``row`` numbers the documents; rows with a null ``word`` hold the sums.
    """
    known = frequent.select("word", "c", "base", "lattice").collect()
    shared = texts.sparkSession.sparkContext.broadcast(
        ({row.word.encode(): i for i, row in enumerate(known)},
         np.array([(row.c > 0, row.base, row.lattice) for row in known] + [(0, 0, 0)], dtype=float).T))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, values = shared.value
        row = TaskContext.get().partitionId() << 33
        for block in text_blocks(batches):
            words = _words(block)
            sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
            whole = list(chain.from_iterable(words))
            found = np.array([places.get(word, -1) for word in whole], dtype=np.int64)
            owner = np.repeat(np.arange(len(words)), sizes)
            sums = [np.bincount(owner, weights=value[found], minlength=len(words)).astype(float) for value in values]
            numbers, other = row + np.arange(len(words)), np.flatnonzero(found < 0)
            row += len(words)
            empty = pa.nulls(len(words), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers), block.column("doc_id"), block.column("held_out"), pa.array(sizes),
                 pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2]), empty], names=names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers[owner[other]]), *(pa.nulls(len(other), column) for column in (
                    block.schema.field("doc_id").type, pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64())),
                 pa.array([whole[i] for i in other.tolist()], type=pa.binary()).cast(pa.string())], names=names)

    names = ["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "score", "word"]
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(look_up, f"row long, doc_id {kind}, held_out boolean, n_tokens long, n_known long, "
                                     "base double, score double, word string")
