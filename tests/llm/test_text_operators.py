"""Text operators against plain Python versions of the same definitions."""

import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
import xxhash

from hostelry.llm import lattice_lm, mixing, packing, quality_rules, simhash, token_counts
from hostelry.llm.pieces import is_control, piece_scores, vocabulary_file

SCHEMA = "doc_id long, text string, source string, words string, size int, fp string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts():
    """Made-up prose with repeats, copies, odd spaces and one very long text."""
    rng = random.Random(5)
    words = ["".join(rng.choices(["ka", "lo", "mi", "ré", "tz", "un"], k=rng.randint(1, 4))) for _ in range(400)]
    texts = [None, "", " \n\t ", "One.", "a b", "a b c d.", "X" * 3000, "\n".join(["Same old line here."] * 9)]
    for n in (5, 12, 40, 300, 3000):
        lines = [" ".join(rng.choices(words, k=rng.randint(3, 20))).capitalize() + "." for _ in range(max(1, n // 10))]
        texts += ["\n".join(lines), "\n".join(lines), "\n".join(lines + lines[:2]), " | ".join(words[:n]), "### ".join(words[:n])]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["b", "a", None][i % 3], "x", 1, "y") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def by_id(df):
    return {r["doc_id"]: r.asDict() for r in df.collect()}


def test_quality_measures(docs):
    found = by_id(quality_rules.judge_documents(docs))
    for i, text in enumerate(made_up_texts()):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        runs = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often = Counter(runs)
        covered = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(5)}
        row = found[i]
        assert row["n_words"] == len(words) and row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(covered), i
        assert row["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert row["kept"] in (True, False) and not (row["kept"] and row["base_failed"])


def test_failed_lines_go_and_columns_stay(spark):
    text = "A first full sentence with enough words in it.\nHome | News | About | Contact\nA second sentence that stays as well.\nAll rights reserved."
    docs = spark.createDataFrame([(1, text, 0), (2, "Home | News | Shop | Cart | Help | Jobs\n" * 9, 0)], "doc_id long, text string, n_chars long")
    row, = quality_rules.clean_documents(docs).collect()
    assert row["text"].split("\n") == [text.split("\n")[0], text.split("\n")[2]] and row["n_chars"] == len(row["text"])


def plain_simhash(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components(spark, docs, monkeypatch):
    rows = [(i, t) for i, t in enumerate(made_up_texts())]
    fps = [plain_simhash(t) for _, t in rows]
    assert [simhash.simhash(t) for _, t in rows] == fps
    found = by_id(simhash.near_duplicates(docs))
    assert_components(found, dict(enumerate(fps)))


def assert_components(found, fps):
    least = {i: i for i in fps}
    while True:
        before = dict(least)
        for a in fps:
            least[a] = min(least[b] for b in fps if (fps[a] ^ fps[b]).bit_count() <= 2)
        if least == before:
            break
    assert {i: r["component_id"] for i, r in found.items()} == least
    assert {i: r["fingerprint"] for i, r in found.items()} == {i: f"{fp:016x}" for i, fp in fps.items()}


def test_fingerprints_link_in_chains(spark, monkeypatch):
    rng, fps = random.Random(1), {}
    for start in range(6):
        value = rng.getrandbits(64)
        for step in range(12):
            fps[len(fps)] = value
            value ^= (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) * (step == 6)
    marked = spark.createDataFrame([(i, fp - (1 << 64) if fp >> 63 else fp) for i, fp in fps.items()], "doc_id long, fp long")
    monkeypatch.setattr(simhash, "fingerprints", lambda *_: marked)
    assert_components(by_id(simhash.near_duplicates(None)), fps)


def test_one_of_each_group_stays(spark):
    text = "the quick brown fox jumps over the lazy dog again and again"
    docs = spark.createDataFrame([(3, text, "a"), (1, text, "b"), (1, text, "b"), (2, "something else entirely is said here", "c"), (None, text, "d")],
                                 "doc_id long, text string, _stays string")
    assert sorted(r["doc_id"] for r in simhash.keep_one_of_each(docs).collect()) == [1, 2]


def test_remembered_words_have_the_ids_the_tokenizer_gives():
    with open(vocabulary_file("word_bpe_49k.json"), encoding="utf-8") as file:
        ids = packing.WordIds(file.read())
    # Made-up words: marks, digits, contractions, combining marks and letters with unusual lower case.
    odd = ["Ünder_score,x", "ÉTÉ!!", "(don't)", "'S", "x'St", "<\u0338", "e\u0301t.", "Straße", "İstanbul", "ΟΔΟΣ", "A1b",
           "``a``", "\\#", "»a«", "ª", "a\u00a0b", "", "...", "µm", "ÿŸ", "a\tB,", "[x]^{y}~", "Plain,", "plain",
           "<|endoftext|>", "<|startoftext|>", "(<|endoftext|>)", "..<|startoftext|>,", "<|EndOfText|>", "a<|endoftext|>b", "<|endoftext", "endoftext|>"]
    ids.learn(set(odd))
    for word in odd:
        expected = ids.tokenizer.encode(word, add_special_tokens=False).ids
        assert ids[word] == b"".join(i.to_bytes(4, "little") for i in expected), word


def test_packing_matches_tokenizer_and_is_tight(docs):
    from tokenizers import Tokenizer
    path, capacity = vocabulary_file("word_bpe_49k.json"), 256
    tokenizer = Tokenizer.from_file(path)
    packed = packing.pack_documents(docs, path, capacity)
    rows = sorted(packed.collect(), key=lambda r: (r["doc_id"], r["piece"]))
    for i, text in enumerate(made_up_texts()):
        own = [r for r in rows if r["doc_id"] == i]
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert b"".join(r["tokens"] for r in own) == b"".join(n.to_bytes(4, "little") for n in ids)
        assert [r["start"] for r in own] == list(range(0, len(ids), capacity))
    places = {}
    for r in rows:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= capacity
    assert len(places) <= -(-sum(r["length"] for r in rows) // capacity) + 3
    assert {len(r["tokens"]) for r in packing.sequences(packed).collect()} <= set(range(4, 4 * capacity + 1, 4))


@pytest.mark.parametrize("seed", range(30))
def test_plan_places_every_piece_once(seed):
    rng = random.Random(seed)
    capacity = rng.choice([7, 30, 100])
    counts = {n: rng.choice([1, 2, 3, 50, 1000]) for n in rng.sample(range(1, capacity + 1), rng.randint(1, min(capacity, 20)))}
    made = packing.plan(counts, capacity)
    filled = {}
    for length, n in counts.items():
        own = sorted((p for p in made if p.length == length), key=lambda p: p.first)
        assert own[0].first == 0
        for rank in range(n):
            p = [p for p in own if p.first <= rank][-1]
            nth = rank - p.first
            filled.setdefault(p.sequence + nth // p.each, []).append((p.offset + nth % p.each * length, length))
    for own in filled.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= capacity
        assert sum(3 * length > capacity for _, length in own) <= 2


def test_token_counts_equal_the_tokenizer(docs):
    from tokenizers import Tokenizer, models, pre_tokenizers
    path = vocabulary_file("piece_bpe_32k.model")
    tokenizer = Tokenizer(models.Unigram(piece_scores(path), unk_id=0, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="first")
    found = by_id(token_counts.count_tokens(docs, path))
    for i, text in enumerate(made_up_texts()):
        assert found[i]["n_tokens"] == len(tokenizer.encode(text or "", add_special_tokens=False).ids), i
    counter = token_counts.PieceCounter(tuple(piece_scores(path)))
    for text in (" two  spaces ", "日本語 emoji 🙂🙂 ok", "tabs\tand\nlines", "͸͹ x", "▁mark"):
        assert counter.count_text(text) == len(tokenizer.encode(text, add_special_tokens=False).ids), text


def test_lattice_base_counts_and_normalisation(docs):
    found = by_id(lattice_lm.score_documents(docs, vocabulary_file("piece_bpe_32k.model")))
    texts = {i: WORD.findall("".join(c.lower() if c.isascii() else c for c in t or "")) + [None] for i, t in enumerate(made_up_texts())}
    out = {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(w for i, ws in texts.items() if i not in out for w in ws)
    n, v = sum(counts.values()), len(counts)
    for i, ws in texts.items():
        row = found[i]
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (i in out, len(ws), sum(w in counts for w in ws), n)
        assert math.isclose(row["base_score"], sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in ws), rel_tol=1e-9)
        assert row["score"] < 0


def test_lattice_sums_all_cuts():
    lattice = lattice_lm.Lattice({p: math.log(w) for p, w in {"▁": .1, "a": .2, "b": .1, "ab": .15, "▁a": .25, "ba": .05, "▁ab": .15}.items()})

    def cuts(text):
        return 1.0 if not text else sum(math.exp(p) * cuts(text[len(piece):]) for piece, p in lattice.log_p.items() if text.startswith(piece))
    for word in ("▁a", "▁ab", "▁abba", "▁babab"):
        assert math.isclose(math.exp(lattice.log_sum(word)), cuts(word))
    assert math.isclose(lattice.log_sum("a" * 5000), 5000 * math.log(.2))


def test_mix_reaches_targets(spark):
    rng = random.Random(3)
    rows = [(i, " ".join("w" * rng.randint(1, 30)), None if i % 10 == 0 else f"s{i % 10}") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sizes(docs).collect()
    source = {i: s for i, _, s in rows}
    size, taken, target = Counter(), Counter(), {}
    for r in found:
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        size[source[r["doc_id"]]] += r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
    assert math.isclose(sum(target.values()), 1.5 * sum(size.values()))
    order = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    level = max(target[s] / weight[s] for s in order)
    for s in order:
        assert math.isclose(target[s], min(2 * size[s], level * weight[s])) and abs(taken[s] - target[s]) < 0.1 * size[s]
    assert sorted(found) == sorted(mixing.mix_sizes(docs.repartition(7)).collect())
    mixed = Counter(r["doc_id"] for r in mixing.mix_documents(docs).collect())
    assert mixed == Counter({r["doc_id"]: r["copies"] for r in found if r["copies"]})


@pytest.mark.parametrize("job", [
    lambda d: quality_rules.judge_documents(d), lambda d: quality_rules.clean_documents(d),
    lambda d: simhash.near_duplicates(d), lambda d: simhash.keep_one_of_each(d),
    lambda d: mixing.mix_sizes(d), lambda d: mixing.mix_documents(d),
    lambda d: packing.pack_documents(d, vocabulary_file("word_bpe_49k.json")),
    lambda d: token_counts.count_tokens(d, vocabulary_file("piece_bpe_32k.model")),
    lambda d: lattice_lm.score_documents(d, vocabulary_file("piece_bpe_32k.model"))])
def test_empty_table_and_null_rows(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0
    job(spark.createDataFrame([(None,) * 6] * 2 + [(1, "a b c", None, None, None, None)] * 2, SCHEMA)).count()
