"""Fill-in-the-middle form of documents.

A model learns to fill gaps from texts whose middle part is moved to the end.
Two cuts, drawn from a hash of the document's id, split a text into prefix,
middle and suffix; marks name the parts in their new order:

* ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
* ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
* ``plain``: the text as it is, for a share of the documents, for empty texts
  and for texts that hold a mark themselves

All texts of a block are moved together: every byte gets the distance to its
place in the output as a running sum over the few places where that distance
changes, and one scatter writes them all.  Restoring is the reverse gather.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostelry.llm.arrow_text import text_array, text_blocks, text_bytes

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = 3  # bytes of a mark
PLAIN, PSM, SPM = "plain", "psm", "spm"


def fill_in_middle(docs: DataFrame, seed: int = 1, moved_percent: int = 90, spm_percent: int = 20) -> DataFrame:
    """Every document in its fill-in-the-middle form.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Gives
    doc_id, n (tokens: runs of the letters A-Z and a-z, and every other
    character by itself; cuts lie between tokens), form, prefix_chars and
    middle_chars (null where the form is plain), and output.

    A null text counts as empty.  A null id draws the cuts of an empty id.
    Repeated rows give repeated results.
    """
    spark_type = docs.schema["doc_id"].dataType.simpleString()
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            data, bounds = text_bytes(block.column("text"))
            h = np.stack([block.column(f"h{i}").to_numpy(zero_copy_only=False) for i in (1, 2, 3, 4)])
            n, cuts = _cuts(data, bounds, h[0], h[1])
            plain = (n == 0) | (h[2] % 100 >= moved_percent)
            plain[_marks(data, bounds)[1]] = True
            spm = ~plain & (h[3] % 100 < spm_percent)
            chars = np.concatenate([[0], np.cumsum(_starts_character(data))])
            lengths = np.diff(chars[np.stack([bounds[:-1], *cuts])], axis=0)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(n), pa.array(np.where(plain, PLAIN, np.where(spm, SPM, PSM))),
                 pa.array(lengths[0], mask=plain), pa.array(lengths[1], mask=plain),
                 text_array(*_moved(data, bounds, cuts, plain, spm))],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return (docs.select("doc_id", "text", digest.alias("digest")).select("doc_id", "text", *draws)
            .mapInArrow(move, f"doc_id {spark_type}, n long, form string, prefix_chars long, middle_chars long, "
                              "output string"))


def restore(moved: DataFrame, name: str = "restored") -> DataFrame:
    """Add the original text, rebuilt from the columns ``output`` and ``form`` alone.

    A null or empty output gives an empty text.  An output that lacks the
    marks of its form is damaged and stops the job.
    """
    kept = [field for field in moved.schema.fields if field.name != name]

    def back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "output"):
            form = np.array(block.column("form").to_pylist(), dtype=object)
            text = text_array(*_restored(*text_bytes(block.column("output")), form == PSM, form == SPM))
            yield pa.RecordBatch.from_arrays([*block.columns, text], names=[*(f.name for f in kept), name])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return moved.select(*(f"`{f.name}`" for f in kept)).mapInArrow(back, f"{schema}, `{name}` string")


def _starts_character(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def _cuts(data: np.ndarray, bounds: np.ndarray, *draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each text, and the byte positions of its two cuts, the smaller first."""
    letter = ((data | 0x20) - np.uint8(ord("a"))) < 26
    goes_on = np.concatenate([[False], letter[:-1]])[:len(data)] & letter
    goes_on[bounds[:-1][bounds[:-1] < len(data)]] = False
    tokens = np.flatnonzero(_starts_character(data) & ~goes_on)
    first = np.searchsorted(tokens, bounds)
    n = np.diff(first)
    places = np.sort(np.stack([draw % (n + 1) for draw in draws]), axis=0)
    tokens = np.append(tokens, len(data))
    return n, np.where(places < n, tokens[np.minimum(first[:-1] + places, len(tokens) - 1)], bounds[1:])


def _marks(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the marks begin that lie within one text, and which text that is."""
    at = np.flatnonzero(data[:-2] == PREFIX[0]) if len(data) >= MARK else np.zeros(0, dtype=np.int64)
    at = at[(data[at + 2] == PREFIX[2]) & np.isin(data[at + 1], [PREFIX[1], SUFFIX[1], MIDDLE[1]])]
    owner = np.searchsorted(bounds, at, side="right") - 1
    whole = at + MARK <= bounds[owner + 1]
    return at[whole], owner[whole]


def _distances(size: int, starts: np.ndarray, distances: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For every byte the distance of the part [start, end) that holds it."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, starts.ravel(), distances.ravel())
    np.subtract.at(change, ends.ravel(), distances.ravel())
    return np.cumsum(change[:-1])


def _moved(data: np.ndarray, bounds: np.ndarray, cuts: np.ndarray, plain: np.ndarray,
           spm: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    made = np.concatenate([[0], np.cumsum(np.diff(bounds) + 3 * MARK * ~plain)])
    starts, ends, out = np.stack([bounds[:-1], *cuts]), np.stack([*cuts, bounds[1:]]), made[:-1]
    prefix, middle, suffix = ends - starts
    # where prefix, middle and suffix begin in the output
    to = np.where(plain, out + starts - bounds[:-1],
                  np.where(spm, [out + 2 * MARK + suffix, out + 3 * MARK + suffix + prefix, out + MARK],
                           [out + MARK, out + 3 * MARK + prefix + suffix, out + 2 * MARK + prefix]))
    output = np.empty(made[-1], dtype=np.uint8)
    output[np.arange(len(data)) + _distances(len(data), starts, to - starts, ends)] = data
    for mark, places in zip((PREFIX, MIDDLE, SUFFIX), to[:, ~plain] - MARK):
        output[places[:, None] + np.arange(MARK)] = np.frombuffer(mark, dtype=np.uint8)
    return output, made


def _restored(data: np.ndarray, bounds: np.ndarray, psm: np.ndarray, spm: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    moved = psm | spm
    at, owner = _marks(data, bounds)
    at, owner = at[moved[owner]], owner[moved[owner]]
    if not np.array_equal(owner, np.repeat(np.flatnonzero(moved), 3)):
        raise ValueError("an output lacks the marks of its form")
    first, second, third = at.reshape(-1, 3).T
    swapped, end = spm[moved], bounds[1:][moved]
    starts = np.stack([np.where(swapped, second, first), third, np.where(swapped, first, second)]) + MARK
    ends = np.stack([np.where(swapped, third, second), end, np.where(swapped, second, third)])
    made = np.concatenate([[0], np.cumsum(np.diff(bounds) - 3 * MARK * moved)])
    lengths = ends - starts
    to = made[:-1][moved] + np.concatenate([np.zeros_like(lengths[:1]), np.cumsum(lengths[:2], axis=0)])
    to = np.concatenate([to.ravel(), made[:-1][~moved]])
    starts = np.concatenate([starts.ravel(), bounds[:-1][~moved]])
    lengths = np.concatenate([lengths.ravel(), np.diff(bounds)[~moved]])
    return data[np.arange(made[-1]) + _distances(made[-1], to, starts - to, to + lengths)], made
