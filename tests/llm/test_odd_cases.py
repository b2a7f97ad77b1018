"""Ties, quoted keys, unusual pages and very long runs of blank lines. All pages, keys and texts are made up."""

from __future__ import annotations

import base64
import json
import time

from changefeed.llm import licenses, main_text, nearest, secret_scan

STORY = "The lighthouse keeper counted the ships again and wrote their names in the long book by the lamp. " * 2


def test_ties_go_to_the_smaller_id(spark):
    one_hot = [(i, [float(i == j) for j in range(40)]) for i in range(40)]
    scaled = [(100 + i, [2.0 ** i] * 3) for i in range(20)] + [(119, [1.0, 0.0, 0.0])]
    vectors = spark.createDataFrame(one_hot + scaled, "vec_id long, embedding array<double>").repartition(5)
    queries = vectors.where("vec_id IN (0, 3, 105)")
    found = nearest.nearest(nearest.build_index(vectors, shard_rows=15), queries, factor=1.0).collect()
    by_query = {q: [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] for q in (0, 3, 105)}
    assert by_query == {0: [1, 2, 3, 4, 5], 3: [0, 1, 2, 4, 5], 105: [100, 101, 102, 103, 104]}


def test_keys_in_json_strings_are_found():
    integer = lambda n: b"\x02\x40" + bytes([n]) * 64
    key = b"\x30\x81\xc6" + integer(1) + integer(2) + integer(3)
    lines = base64.encodebytes(key).decode()
    for newline in ("\n", "\r\n"):
        text = json.dumps({"private_key": "-----BEGIN KEY-----\n" + lines + "-----END KEY-----\n"}).replace(
            "\\n", json.dumps(newline)[1:-1])
        (start, end, kind), = secret_scan.confirmed_spans(text)
        assert kind == "der_key"
        assert text[start:end].replace("\\r", "").replace("\\n", "") == base64.b64encode(key).decode()


def test_the_story_wins_over_a_teaser_in_an_article_element():
    page = f"<body><div><p>{STORY}</p><p>{STORY}</p></div><article><h2>Teaser</h2></article></body>"
    assert main_text.main_text(page) == "\n\n".join([STORY.strip()] * 2)


def test_a_short_last_paragraph_after_links_stays():
    links = "".join(f'<p><a href="/{i}">Another page number {i}</a></p>' for i in range(3))
    assert main_text.main_text(f"<div><p>{STORY}</p>{links}<p>The end.</p></div>") == f"{STORY.strip()}\n\nThe end."


def test_a_section_of_the_article_named_discussion_stays():
    page = f'<article><p>{STORY}</p><div class="section" id="discussion"><p>We compare both lamps.</p></div></article>'
    assert main_text.main_text(page).endswith("We compare both lamps.")
    remark = page.replace('class="section" id="discussion"', 'class="comments"')
    assert main_text.main_text(remark) == STORY.strip()


def test_long_runs_of_nothing_take_no_time():
    started = time.monotonic()
    licenses.digest("word" + "\n" * 100_000 + "copyright")
    licenses.digest("word\n" + "*\n\n" * 50_000 + "end")
    main_text.main_text("<i>" * 100_000 + "</b>" * 100_000)
    assert time.monotonic() - started < 4
