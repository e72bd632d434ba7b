"""Operators that work on Arrow batches, against plain Python versions of the same definitions."""

import hashlib
import math
import random
import re
import zlib

import pytest

from hostelry.llm import fill_middle, importance, repeated_text

SCHEMA = "doc_id long, text string, output string, start int, rank string"
TOKEN = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.S)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, rows, parts=3):
    """Rows of (id, text) with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 7, "y") for i, t in rows], SCHEMA).repartition(parts)


# Fill in the middle -----------------------------------------------------------

def expected_form(doc_id, text):
    h = [int(hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()[8 * i:8 * i + 8], 16) for i in range(4)]
    text = text or ""
    tokens = TOKEN.findall(text)
    n = len(tokens)
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(tokens[:low]), "".join(tokens[low:high]), "".join(tokens[high:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def made_up_documents():
    """Made-up texts in several scripts, with marks, halves of marks, and very long runs."""
    rng = random.Random(3)
    odd = [None, "", " ", "a", "<P>", "a <M> b", "<P", "S>", "<", ">", "<P<S<M", "\x00\x01", "Zürich–Bern 12:30", "漢字かな交じり文",
           "🙂🙃 ok", "<p>x</p>", "é" * 50, "x" * 5000, "a b " * 900_000]
    rows = list(enumerate(odd)) + [(None, "no id at all"), (5, "a repeated id"), (5, "a repeated id"), (2 ** 53 + 1, "big id")]
    return rows + [(100 + i, "".join(rng.choices("ab Z<>PSM\né漢🙂.", k=rng.randint(1, 60)))) for i in range(600)]


def test_middles_move_and_come_back(spark):
    rows = made_up_documents()
    got = fill_middle.restore(fill_middle.fill_in_middle(documents(spark, rows))).collect()
    assert sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in got), key=str) == \
        sorted(((i, *expected_form(i, t)) for i, t in rows), key=str)
    assert sorted((str(r.doc_id), r.restored) for r in got) == sorted((str(i), t or "") for i, t in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_no_documents_to_move(spark):
    moved = fill_middle.fill_in_middle(documents(spark, []))
    assert fill_middle.restore(moved).collect() == []


def test_damaged_output_is_not_restored(spark):
    # made up for the test: an output whose last mark is cut off
    damaged = spark.createDataFrame([("psm", "<P>a<S>b")], "form string, output string")
    with pytest.raises(Exception, match="lacks the marks"):
        fill_middle.restore(damaged).collect()


# Repeated passages ------------------------------------------------------------

def expected_kept(rows, window):
    """Remove every window that starts earlier, by comparing all windows."""
    seen, kept = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        words = WORD.findall(text or "")
        drop = set()
        for at in range(len(words) - window + 1):
            passage = tuple(words[at:at + window])
            if passage in seen:
                drop.update(range(at, at + window))
            seen.add(passage)
        kept.append((doc_id, len(words), len(drop), " ".join(w for i, w in enumerate(words) if i not in drop)))
    return kept


def passages(rng, letters, count, longest):
    """Made-up texts that share passages, some changed in one word."""
    pool = [rng.choices(letters, k=rng.randint(1, longest)) for _ in range(12)]
    texts = []
    for _ in range(count):
        words = [w for _ in range(rng.randint(0, 5)) for w in rng.choice(pool)]
        if words and rng.random() < 0.5:
            words[rng.randrange(len(words))] = rng.choice(letters)
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    return texts


@pytest.mark.parametrize("window, letters, longest", [(20, [f"w{i}" for i in range(300)], 60), (20, ["a", "b"], 60),
                                                      (5, ["a", "b", "cé"], 12), (3, ["a"], 9), (1, ["a", "b", "c"], 3)])
def test_repeats_equal_comparing_all_windows(spark, window, letters, longest):
    rng = random.Random(window)
    texts = passages(rng, letters, 80, longest)
    rows = list(enumerate(texts + texts[:10] + [None, "", " ", "lone"], start=3)) + [(None, texts[0])]
    got = repeated_text.remove_repeats(documents(spark, rows, 5), window).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected_kept(rows, window), key=str)


def test_long_words_and_repeated_rows(spark):
    # made-up words: long ones differ in their last letter only
    long = ["x" * 5000 + c for c in "abcdefgh"]
    rows = [(1, " ".join(long)), (1, " ".join(long)), (2, " ".join(long[:7] + ["z"])), (3, " ".join(long[:7] + ["y"]))]
    got = sorted(map(tuple, repeated_text.remove_repeats(documents(spark, rows), 5).collect()))
    assert [r[:3] for r in got] == [(1, 8, 0), (1, 8, 0), (2, 8, 7), (3, 8, 7)]
    assert got[3][3] == "y"


def test_no_repeats_in_an_empty_table(spark):
    assert repeated_text.remove_repeats(documents(spark, [])).collect() == []


# Resampling -------------------------------------------------------------------

def features(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    grams = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(g.encode()) % 10_000 for g in grams]


def expected_draw(rows, target):
    source, wanted = [0] * 10_000, [0] * 10_000
    for counts, texts in ((source, [t for _, t in rows]), (wanted, target)):
        for text in texts:
            for bucket in features(text)[1]:
                counts[bucket] += 1
    S, T = sum(source), sum(wanted)
    gain = [math.floor(1000 * math.log((t + 1) * (S + 10_000) / ((s + 1) * (T + 10_000)))) for s, t in zip(source, wanted)]
    made = []
    for doc_id, text in rows:
        n_words, buckets = features(text)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        made.append((doc_id, len(buckets), weight, score, n_words >= 20))
    fit = sorted((r for r in made if r[4]), key=lambda r: (-r[3], r[0] is None, r[0]))
    rank = {r[0]: i for i, r in enumerate(fit[:5 * len(fit) // 100], start=1)}
    return sorted(((*r[:4], rank.get(r[0]) if r[4] else None) for r in made), key=str)


def test_draw_towards_a_target(spark):
    rng = random.Random(9)
    words = ["Alpha", "beta", "Größe", "naïve", "x1", "42", "漢字", "ÀB", "o'clock", "snow-white", "\x00nul", "end."]
    texts = [" ".join(rng.choices(words[:4 + i % 9], k=rng.randint(0, 70))) for i in range(400)]
    rows = list(enumerate(texts + [None, "", "...", "word " * 3000])) + [(None, " ".join(words * 4))]
    target = [" ".join(rng.choices(words[4:], k=30)) for _ in range(30)] + [None, ""]
    drawn = importance.resample(documents(spark, rows), documents(spark, list(enumerate(target))))
    assert sorted(map(tuple, drawn.collect()), key=str) == expected_draw(rows, target)


def test_draw_with_empty_tables_and_equal_scores(spark):
    empty = documents(spark, [])
    assert importance.resample(empty, empty).collect() == []
    # one made-up text under one id twice: equal scores, and both rows are drawn
    rows = [(1, "same words again " * 10)] * 2
    ranks = sorted(r["rank"] for r in importance.resample(documents(spark, rows), empty, percent=100).collect())
    assert ranks == [1, 2]
