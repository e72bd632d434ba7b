"""Line-first cleaning of documents.

Each line is judged on its own: punctuation (it must end like a sentence and
must not be strewn with marks), navigation (menu separators) and boilerplate
(short legal or site notices).  Lines that fail are removed.  A document goes
when too little of its text is left, when it is very short, or when too many
of its words lie in repeated five-word runs.

Everything is built-in SQL functions, evaluated in one pass without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostelry.llm.text import let, occurrences, settled, trimmed, words

SYMBOLS = r"[#*$%&|<>]"
RUN = 5

#: A sentence may be followed by closing quotes or brackets.
SENTENCE_END = r"[.!?…:;。！？][\"'”’»)\]]*$"
#: Characters that prose uses rarely and damaged or shouted text uses in every word.
MARKS = r"[#*$%&|<>{}~^\\!]"
MENU_SEPARATORS = r"[|»›•·]"
#: Notices that sites and licence headers repeat, looked for in lines of up to NOTICE_WORDS words.
NOTICES = (r"(?i)all rights reserved|privacy policy|terms of (?:use|service)|cookies?\b|enable javascript"
           r"|subscribe to|sign up for|log ?in to|click here|(?:released|licensed) under|©|copyright \d{4}")
NOTICE_WORDS = 25


def line_fails(line: Column) -> Column:
    """True for a line with words that breaks a rule."""
    def judge(text):
        n = F.size(F.split(text, r"[\x20\x09-\x0D]+"))
        return (~text.rlike(SENTENCE_END)
                | (occurrences(text, MARKS) * 4 > n + 3)
                | (occurrences(text, MENU_SEPARATORS) > 2)
                | ((n <= NOTICE_WORDS) & text.rlike(NOTICES)))
    return let(trimmed(line), lambda text: (text != "") & judge(text))


def repeated_run_words(runs: Column) -> Column:
    """Words covered by runs that occur twice or more, the first occurrence included.

    ``runs`` holds one hash for each run of RUN words.  Only texts with a
    repeated run pay for the sort.
    """
    placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    starts = let(placed, lambda s: F.sort_array(F.transform(
        F.filter(s, lambda x, k: x.h.eqNullSafe(F.get(s, k - 1).h) | x.h.eqNullSafe(F.get(s, k + 1).h)),
        lambda x: x.i)))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda acc, i: F.struct((i + RUN).alias("end"), (acc.n + i + RUN - F.greatest(acc.end, i)).alias("n")),
        lambda acc: acc.n)
    return F.when(F.size(F.array_distinct(runs)) < F.size(runs), covered).otherwise(0)


def judge_documents(docs: DataFrame, min_words: int = 10, max_repeated_percent: int = 20,
                    min_left_percent: int = 50) -> DataFrame:
    """One row per document with its measures, its cleaned text and the verdict.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Adds
    to ``doc_id``: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_failed_lines, left_chars (characters in lines kept), cleaned_text,
    base_failed and kept.  A null or blank text has no words, so it fails; a
    null ``doc_id`` and repeated rows are passed through row by row.
    """
    lines = F.split("text", "\n")
    measured = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                .select("doc_id", "text", words(F.col("text")).alias("w"),
                        F.filter(lines, lambda x: trimmed(x) != "").alias("lines"))
                .select("doc_id", "text", "w", "lines", _run_hashes(F.col("w")).alias("runs"),
                        F.filter("lines", lambda x: ~line_fails(x)).alias("good")))
    judged = measured.select(
        "doc_id",
        F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        occurrences(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_run_words(F.col("runs")).cast("long").alias("n_repeat_words"),
        (F.size("lines") - F.size("good")).cast("long").alias("n_failed_lines"),
        F.length(F.array_join("lines", "")).cast("long").alias("line_chars"),
        F.length(F.array_join("good", "")).cast("long").alias("left_chars"),
        F.array_join("good", "\n").alias("cleaned_text"))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeated_percent)
    return (judged.withColumn("base_failed", failed)
            .withColumn("kept", settled(~failed & (F.col("left_chars") * 100 >= F.col("line_chars") * min_left_percent)))
            .drop("line_chars"))


def _run_hashes(w: Column) -> Column:
    return F.when(F.size(w) >= RUN, F.transform(
        F.sequence(F.lit(0), F.size(w) - RUN), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(RUN)])
    )).otherwise(F.array().cast("array<bigint>"))


def clean_documents(docs: DataFrame, **limits) -> DataFrame:
    """The documents that pass, with failed lines removed and all columns kept.

    ``n_chars``, where present, is counted again.
    """
    whole = docs.select(F.struct("*").alias("doc_id"), "text")  # the whole row stands in for its id
    kept = judge_documents(whole, **limits).where("kept")
    out = {"text": F.col("cleaned_text"), "n_chars": F.length("cleaned_text").cast("long")}
    return kept.select(*[(out[c] if c in out else F.col("doc_id")[c]).alias(c) for c in docs.columns])
