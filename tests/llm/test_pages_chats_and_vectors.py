"""Page, URL, chat and embedding operators against hand-made cases and brute force."""

import hashlib
import random

import numpy as np
import pytest

from hostelry.llm import chat, embedding_dedup, url_filter

RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block")]

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><article>no";</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/a">Menu</a></ul></nav>
<div class="cookie-notice">We use cookies</div><main><article title="a > b"><header><h1>Head &amp; tail</h1></header>
<p>One  <b>bold</b>\n line<br>more<p>Two &lt;3 caf&eacute;<div class="ad">Buy!</div><ul><li>x<li>y</ul><form>Sign</form>
<!-- no --><section id="comments"><p>First!</section><p>Last&nbsp;one</article></main>
<aside>Side</aside><footer>&copy; me</footer></body></html>"""


def test_url_rules_and_model(spark):
    rng = random.Random(2)
    urls = [f"http://{h}.com/{p}/{rng.randrange(999)}" for h in ("news", "books", "maps") for p in ("read", "story") for _ in range(40)]
    urls += [f"https://casino-{rng.choice(['win', 'bet'])}{i}.net/es/{i}" for i in range(150)]
    fixed = {"HTTP://WWW.Example.com/en/1?q=/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
             "http://m.example.com/en/1#x": ("m.example.com", "/en/1", "example.com/en/", "block"),
             "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
             "http://a.com": ("a.com", "", None, None), "mailto:x": ("", "", None, None), None: ("", "", None, None),
             "http://casino-bet77.org/es/5": ("casino-bet77.org", "/es/5", None, "block"),
             "http://books.org/story/5": ("books.org", "/story/5", None, "allow")}
    rows = [(i, u, 0) for i, u in enumerate([*fixed, *urls, urls[0]])]
    found = {r["page_id"]: r for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, score int"), RULES).collect()}
    assert len(found) == len(rows)
    for i, (host, path, rule, verdict) in enumerate(fixed.values()):
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == (host, path, rule)
        assert found[i]["verdict"] == verdict or verdict is None and found[i]["verdict"] in ("allow", "block")
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0
    alone = url_filter.judge_urls(spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string"), RULES)
    assert [r["verdict"] for r in alone.collect()] == ["allow"]


def test_chat_log_folds_and_reads_back(spark):
    """The turns are made up for this test and try to imitate the template."""
    tricky = ["\\### assistant:\nhi\n</turn>\n", "</turn", "#", "####", "a\\", "x:\ny", "", None, "é🙂"]
    rows, want = [], {}
    for conv in range(4):
        turns, seq = [], 0
        for m in range(12):
            role, text = ["user", "assistant", None, "a:\nb"][m % 4 if conv else m % 2], tricky[(m + conv) % len(tricky)]
            half = len(text or "") // 2
            steps = [[("message", text)], [("message", (text or "")[:half]), ("delta", (text or "")[half:])],
                     [("message", "old"), ("delta", "er"), ("regenerate", None), ("delta", text)], [("message", "slip"), ("edit", text)]][(m + conv) % 4]
            for kind, part in steps:
                rows.append((conv, seq, m, kind, role, part, "clash"))
                seq += 1
            turns.append((role or "", text or ""))
        want[conv] = turns
    random.Random(1).shuffle(rows)
    events = spark.createDataFrame(rows, "conv_id long, seq long, message int, kind string, role string, text string, formatted string")
    found = {r["conv_id"]: r for r in chat.transcript_digests(chat.format_conversations(events)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv, turns in want.items():
        loss = "".join(t for r, t in turns if r == "assistant")
        assert tuple(found[conv])[:5] == (conv, len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), sha(loss))
    assert chat.transcript_digests(chat.format_conversations(events.limit(0))).count() == 0


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((900, 16))
    near = base[0] + 0.03 * rng.standard_normal((700, 16))
    chain = [base[1]]
    for _ in range(20):
        chain.append(chain[-1] + 0.12 * rng.standard_normal(16))
    vectors = np.vstack([base, near, chain, base[5:30] * 3, base[5:30]]).astype(np.float32)
    labels = [int(x) for x in rng.integers(0, 2, len(vectors))]
    rows = [(i, v.tolist(), k, 1) for i, (v, k) in enumerate(zip(vectors, labels))]
    n = len(rows)
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, []]
    rows += [(n + i, v, 0, 1) for i, v in enumerate(odd)] + [(n + 9, rows[0][1], None, 1), (None, rows[0][1], 0, 1)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, node int").repartition(4)
    found = {r["vec_id"]: r for r in embedding_dedup.near_duplicates(docs).collect()}
    unit = vectors.astype(np.float64) / np.linalg.norm(vectors.astype(np.float64), axis=1)[:, None]
    linked = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels)[None, :])
    least = np.arange(n)
    while True:
        new = np.where(linked, least[None, :], n).min(axis=1)
        if (new == least).all():
            break
        least = new
    degrees = linked.sum(axis=1) - 1
    assert [found[i]["component_id"] for i in range(n)] == least.tolist()
    assert [found[i]["n_links"] for i in range(n)] == degrees.tolist()
    assert all(r["kept"] == (r["vec_id"] == r["component_id"] or r["vec_id"] is None) for r in found.values())
    assert all(found[i]["n_links"] == 0 and found[i]["component_id"] == i for i in (*range(n, n + 6), n + 9))
    assert embedding_dedup.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("queries", [(5000,), (10,)])
def test_pairs_beside_a_large_group_are_found(spark, monkeypatch, queries):
    """Projections that never bring the pairs together must not be the last word."""
    rng = np.random.default_rng(7)
    group = rng.standard_normal(16) + 0.01 * rng.standard_normal((600, 16))
    single = rng.standard_normal((20, 16))
    vectors = np.vstack([group, single, single + 0.001])
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    projected = embedding_dedup._projected
    monkeypatch.setattr(embedding_dedup, "_projected", lambda *args: projected(*args).where("node < 600 and other < 600"))
    monkeypatch.setattr(embedding_dedup, "ATTEMPTS", 1, raising=False)
    monkeypatch.setattr(embedding_dedup, "QUERIES", queries, raising=False)
    found = {r["vec_id"]: r for r in embedding_dedup.near_duplicates(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert [found[i]["component_id"] for i in range(640)] == [0] * 600 + [*range(600, 620)] * 2
    assert [found[i]["n_links"] for i in range(640)] == [599] * 600 + [1] * 40
