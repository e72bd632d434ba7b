"""Null and very large ids, repeated events and few examples. All rows are made up for these tests."""

import pytest

from hostelry.llm import chat, packing, simhash, token_counts, url_filter
from hostelry.llm.pieces import vocabulary_file

LARGE = 2 ** 53 + 1


@pytest.mark.parametrize("job", [
    simhash.near_duplicates, lambda d: token_counts.count_tokens(d, vocabulary_file("piece_bpe_32k.model")),
    lambda d: packing.pack_documents(d, vocabulary_file("word_bpe_49k.json"))])
def test_large_ids_beside_a_null_one(spark, job):
    docs = spark.createDataFrame([(LARGE, "one two three"), (None, "four five six")], "doc_id long, text string").coalesce(1)
    assert {r.doc_id for r in job(docs).collect()} == {LARGE, None}


def test_edit_without_role_and_event_sent_twice(spark):
    events = spark.createDataFrame(
        [(1, 1, 1, "message", "assistant", "slip"), (1, 2, 1, "edit", None, "right"), (1, 3, 1, "delta", None, "!"),
         (1, 3, 1, "delta", None, "!"), (1, 4, 2, "delta", None, "?")],
        "conv_id long, seq long, message int, kind string, role string, text string")
    found = sorted((r.position, r.role, r.text) for r in chat.final_messages(events).collect())
    assert found == [(1, "assistant", "right!"), (4, "", "?")]


@pytest.mark.parametrize("kind", ["casino", "poker", "pills", "loans"])
def test_few_blocked_addresses_still_teach(spark, kind):
    rules = [("good.example/", "allow"), ("bad.example/", "block")]
    urls = [f"https://good.example/news/story-{w}" for w in "abcdefghijkl"]
    urls += [f"https://bad.example/{kind}-{kind}/{kind}-{i}" for i in range(3)] + [f"https://new.example/{kind}-{kind}/{kind}-9"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert {r.page_id: r.verdict for r in url_filter.judge_urls(pages, rules).collect()}[len(urls) - 1] == "block"
