"""Token counts under a unigram vocabulary, without producing the tokens.

An Aho-Corasick automaton lists every piece that ends at each position; the
best score and the number of pieces on the best path are all that is carried
along.  Ties and unknown characters follow the unigram model of the
``tokenizers`` library: of equally good paths the one whose last piece starts
first wins, a character that is no piece costs ten more than the worst piece,
and it counts one token for each of its UTF-8 bytes.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostelry.llm.pieces import SPACE_MARK, piece_scores
from hostelry.llm.text import with_text_id

UNKNOWN_PENALTY = 10.0
#: Words whose counts a Python worker remembers before it starts afresh.
REMEMBERED = 500_000


class PieceCounter(dict):
    """Number of pieces of a word, worked out once and remembered."""

    def __init__(self, vocabulary: tuple[tuple[str, float], ...]):
        super().__init__()
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        count = self[word] = self.count(word)
        return count

    def count(self, word: str) -> int:
        ending: list[list[tuple[int, float]]] = [[] for _ in word]
        for last, match in self.pieces.iter(word):
            ending[last].append(match)
        scores, counts = [0.0], [0]
        for end, matches in enumerate(ending, 1):
            best, number = None, 0
            for length, score in sorted(matches, reverse=True):  # the longest piece starts first and wins ties
                total = scores[end - length] + score
                if best is None or total > best:
                    best, number = total, counts[end - length] + 1
            if not any(length == 1 for length, _ in matches):
                total = scores[-1] + self.unknown
                if best is None or total > best:
                    best, number = total, counts[-1] + len(word[end - 1].encode("utf-8", "surrogatepass"))
            scores.append(best)
            counts.append(number)
        return counts[-1]

    def count_text(self, text: str | None) -> int:
        """Tokens of a text: each space starts a word, and so does the text itself."""
        if not text:
            return 0
        marked = text.replace(" ", SPACE_MARK)
        parts = marked.split(SPACE_MARK)
        if marked[0] == SPACE_MARK:
            parts = parts[1:]
        return sum(map(self.__getitem__, [SPACE_MARK + part for part in parts]))


@functools.lru_cache(maxsize=2)
def _counter(vocabulary: tuple[tuple[str, float], ...]) -> PieceCounter:
    return PieceCounter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``(doc_id, n_chars, n_tokens)`` for every row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    or empty text has no tokens; repeated rows are counted each.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tuple(piece_scores(vocabulary_path)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _counter(vocabulary.value)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_chars": [len(t or "") for t in batch["text"]],
                                "n_tokens": [counter.count_text(t) for t in batch["text"]]})

    return with_text_id(docs, "doc_id", lambda rows: rows.select("doc_id", "text").mapInPandas(
        count, "doc_id string, n_chars long, n_tokens long"))
