"""Packing tokenised documents into training sequences of fixed capacity.

Only the number of pieces of each length decides how full sequences can get,
and there are at most ``capacity`` lengths.  So the plan is made on those
counts alone: pieces above a third of the capacity are matched greedily, at
most two to a sequence, then smaller ones go, longest first, into the tightest
gap that holds them.  The plan says which ranks of each length go where; each
piece then finds its own place from its length and rank, without any task
seeing more than its own rows.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hostelry.llm.text import with_text_id
from hostelry.session import materialize

#: Characters of words whose ids a Python worker remembers before it starts afresh.
REMEMBERED = 6_000_000
#: How a pattern ends that takes runs of letters, single digits and runs of other marks.
LETTERS_OR_MARKS = r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Latin letters, whose lower case is one letter too, between ASCII marks other than the apostrophe.
PLAIN_WORD = re.compile(r"([!-&(-/:-@\[-`{-~]*)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)").fullmatch
#: Documents tokenised at a time, which bounds a task's memory.
BLOCK = 500
#: Up to so many (task, length) rows are sent to every task; more are joined by a shuffle.
SENT_ROWS = 1_000_000


class Placement(NamedTuple):
    """Pieces of one length, from rank ``first`` on, ``each`` to a sequence from ``sequence`` on."""

    length: int
    first: int
    each: int
    sequence: int
    offset: int


def plan(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Where the pieces of each length go, given how many there are."""
    left = dict(counts)
    taken: dict[int, int] = defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: (first sequence, how many)
    made, sequences = [], 0

    def place(length: int, number: int, each: int, sequence: int, offset: int) -> None:
        made.append(Placement(length, taken[length], each, sequence, offset))
        taken[length] += number
        left[length] -= number

    large = sorted((n for n in counts if 3 * n > capacity), reverse=True)
    for length in large:
        while left[length]:
            fits = (n for n in large if n <= min(length, capacity - length) and left[n] > (n == length))
            mate = next(fits, None)
            number = left[length] if mate is None else min(left[length], left[mate]) if mate < length else left[length] // 2
            place(length, number, 1, sequences, 0)
            if mate is not None:
                place(mate, number, 1, sequences, length)
            gaps[capacity - length - (mate or 0)].append((sequences, number))
            sequences += number

    for length in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
        for gap in sorted(g for g in gaps if g >= length):
            groups = gaps.pop(gap)
            while groups and left[length]:
                sequence, number = groups.pop()
                each = gap // length
                full = min(number, left[length] // each)
                if full:
                    place(length, full * each, each, sequence, capacity - gap)
                    gaps[gap - each * length].append((sequence, full))
                elif left[length]:
                    rest, full = left[length], 1
                    place(length, rest, rest, sequence, capacity - gap)
                    gaps[gap - rest * length].append((sequence, 1))
                if number > full:
                    groups.append((sequence + full, number - full))
            gaps[gap] += groups
            if not left[length]:
                break
        while left[length]:
            each = min(capacity // length, left[length])
            number = left[length] // each
            place(length, number * each, each, sequences, 0)
            gaps[capacity - each * length].append((sequences, number))
            sequences += number
    return made


def takes_runs_apart(tokenizer_json: str) -> bool:
    """Whether the tokenizer lower-cases a text and then takes every run of letters and of marks by itself."""
    config = json.loads(tokenizer_json)
    prepare = (config.get("normalizer") or {}).get("normalizers", [])
    steps = (config.get("pre_tokenizer") or {}).get("pretokenizers", [])
    replaced = [step["pattern"] for step in prepare if step["type"] == "Replace"]
    return ({step["type"] for step in prepare} == {"NFC", "Replace", "Lowercase"} and replaced == [{"Regex": r"\s+"}]
            and [step["type"] for step in steps] == ["Split", "ByteLevel"]
            and steps[0]["pattern"].get("Regex", "").endswith(LETTERS_OR_MARKS))


class WordIds(dict):
    """Token ids of words as little-endian 32-bit bytes, remembered between documents.

    The tokenizer drops white space and never joins what it separates, so a
    text's ids are those of its words in order.  Where it also separates
    letters from marks, words that differ only in case or punctuation share
    the work, except those that hold the text of an added token: such a text
    is one id, marks included.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.in_runs = takes_runs_apart(tokenizer_json)
        added = [re.escape(token.content.lower()) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.has_added = re.compile("|".join(added) or r"(?!)", re.IGNORECASE).search
        self.parts = PartIds(self.tokenizer)
        self.characters = 0

    def of(self, words: list[str]) -> bytes:
        """The ids of a text's words."""
        if self.characters > REMEMBERED:
            self.clear()
            self.parts.clear()
            self.characters = 0
        found = list(map(self.get, words))
        if None in found:
            self.learn({word for word, ids in zip(words, found) if ids is None})
            found = map(self.__getitem__, words)
        return b"".join(found)

    def learn(self, new: set[str]) -> None:
        self.characters += sum(map(len, new))
        part, whole = self.parts, []
        for word in new:
            if self.in_runs and (found := PLAIN_WORD(word)) and not self.has_added(word):
                before, letters, after = found.groups()
                self[word] = part[before] + part[letters.lower()] + part[after]
            else:
                whole.append(word)
        for word, found in zip(whole, self.tokenizer.encode_batch_fast(whole, add_special_tokens=False)):
            self[word] = np.array(found.ids, dtype="<u4").tobytes()


class PartIds(dict):
    """Token ids of runs of letters or marks, worked out once and remembered.

    ASCII runs need none of the tokenizer's preparation, so they go straight to
    its model.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.tokenize = tokenizer, tokenizer.model.tokenize
        self.id_bytes = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]

    def __missing__(self, text: str) -> bytes:
        ids = ([token.id for token in self.tokenize(text)] if text.isascii()
               else self.tokenizer.encode(text, add_special_tokens=False).ids)
        found = self[text] = b"".join([self.id_bytes[i] for i in ids])
        return found


@functools.lru_cache(maxsize=2)
def _word_ids(tokenizer_json: str) -> WordIds:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on every core
    return WordIds(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of up to ``capacity``.

    Besides doc_id, piece, start, length and tokens (the ids as little-endian
    32-bit bytes), ``task`` and ``nth`` number the pieces of each length within
    the task that made them.  A null text is empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, task, nth = _word_ids(shared.value), TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.iloc[at:at + BLOCK]
                rows = []
                for doc_id, text in zip(part["doc_id"], part["text"]):
                    tokens = ids.of((text or "").replace("\n", " ").split(" ")) + end
                    for piece, start in enumerate(range(0, len(tokens) // 4, capacity)):
                        own = tokens[4 * start:4 * (start + capacity)]
                        length = len(own) // 4
                        rows.append((doc_id, piece, start, length, own, task, nth[length]))
                        nth[length] += 1
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "tokens", "task", "nth"])

    return with_text_id(docs, "doc_id", lambda rows: rows.select("doc_id", "text").mapInPandas(
        cut, "doc_id string, piece int, start long, length long, tokens binary, task int, nth long"))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Every piece of every document with its place: ``sequence_id`` and ``offset``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Gives
    doc_id, piece, start (ids of the document before it), length, tokens,
    sequence_id and offset; the pieces of a sequence follow each other without
    gaps.  Repeated rows are documents of their own and a null text is just
    its end id.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        pieces = materialize(token_pieces(docs, file.read(), capacity, end_id), "token-pieces")
    counts = materialize(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    made = plan({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    if counts.count() <= SENT_ROWS:
        before = F.broadcast(before)
    place = _placer(made)
    return (pieces.join(before, ["length", "task"])
            .withColumn("place", place("length", F.col("before") + F.col("nth")))
            .select("doc_id", "piece", "start", "length", "tokens", "place.sequence_id", "place.offset"))


def _placer(made: list[Placement]):
    """A function of (length, rank) that looks a piece's place up in the plan."""
    table = np.array(sorted(made) or [(0, 0, 1, 0, 0)], dtype=np.int64)
    firsts = {int(n): np.flatnonzero(table[:, 0] == n) for n in np.unique(table[:, 0])}

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        rows = np.zeros(len(length), dtype=np.int64)
        for n, where in length.groupby(length).indices.items():
            own = firsts[int(n)]
            rows[where] = own[np.searchsorted(table[own, 1], rank.to_numpy()[where], side="right") - 1]
        _, first, each, sequence, offset = table[rows].T
        nth = rank.to_numpy() - first
        return pd.DataFrame({"sequence_id": sequence + nth // each, "offset": offset + nth % each * length.to_numpy()})

    return place


def sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, tokens)``: the packed sequences themselves, ready to train on."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "tokens")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda acc, x: F.concat(acc, x.tokens)).alias("tokens"))
