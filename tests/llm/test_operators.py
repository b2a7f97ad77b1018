"""The corpus operators against plain statements of their rules. All texts, secrets and pages here are made up."""

from __future__ import annotations

import base64
import json
import random
import re
import string
import textwrap
import time
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from changefeed.llm import (components, decontaminate, licenses, main_text, mixing, near_duplicates, nearest, repeats,
                            secret_scan, token_counts, toxicity)

DOCS = "doc_id long, text string, source string, n_words string, row string"


def _texts() -> list[str | None]:
    """Odd texts, exact and near copies, shared passages and repetition, from a small vocabulary."""
    r = random.Random(3)
    word = lambda: "".join(r.choice("abcdeéß") for _ in range(r.randint(2, 6)))
    prose = lambda n: [word() for _ in range(n)]
    passage, base = prose(40), prose(120)
    texts = [None, "", " \t\n", "one", "Two words", " ".join(prose(19)), "x " * 300, " ".join(passage)]
    for _ in range(12):
        near = list(base)
        for _ in range(r.randint(0, 7)):
            near[r.randrange(len(near))] = word()
        texts += [" ".join(near), "\n".join(prose(r.randint(5, 60)) + passage[r.randint(0, 15):] + prose(9))]
    return [*texts, texts[-1], texts[8], texts[8].upper()]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "a", "b"][i % 3], "clash", "clash") for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, (None, "no id", "a", None, None), rows[9]], DOCS).cache()


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_duplicates_match_all_pairs(docs):
    sets = {}
    for row in docs.where("doc_id IS NOT NULL").collect():
        words = _words(re.sub("[A-Z]", lambda m: m[0].lower(), row.text or ""))
        runs = {tuple(words[i:i + 5]) for i in range(len(words) - 4)}
        sets[row.doc_id] = runs or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {
        i: (len(s), group[i]) for i, s in sets.items()}


def test_edits_of_long_documents_link_over_their_original(spark):
    r = random.Random(4)
    prose = lambda n: [f"w{r.randrange(10**6)}" for _ in range(n)]
    rows = []
    for i in range(0, 60, 3):
        base = prose(5000)
        edits = [prose(520) + base[520:], base[:3000] + prose(520) + base[3520:]]
        rows += [(i + k, " ".join(words)) for k, words in enumerate([*edits, base])]
    r.shuffle(rows)
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {x.doc_id: x.component_id for x in found} == {i: i // 3 * 3 for i in range(60)}


def test_repeats_match_a_scan_in_order(docs):
    rows = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    seen, expected = set(), {}
    for row in sorted(rows.collect(), key=lambda r: r.doc_id):
        words, cut = _words(row.text), set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            cut |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        expected[row.doc_id] = (len(words), len(cut), " ".join(w for i, w in enumerate(words) if i not in cut))
    found = repeats.cut_repeats(rows).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == expected


def test_decontamination_marks_and_removes(spark):
    item = " ".join(f"w{i}" for i in range(15))
    docs = spark.createDataFrame([(1, f"Intro, {item.upper()}! End.", "x"), (2, "clean text", "x"), (3, None, None),
                                  (4, "a short, item", "x"), (5, " ".join(f"w{i}" for i in range(12)), "x")],
                                 "doc_id long, text string, words string")
    items = spark.createDataFrame([(7, item), (8, "Short ITEM"), (9, None), (7, item)], "item_id long, text string")
    found = {r.doc_id: (r.hit_words, r.item_ids) for r in decontaminate.find_contamination(docs, items).collect()}
    assert found == {1: (list(range(1, 16)), ["7"]), 4: ([1, 2], ["8"])}
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()} == {2, 3, 5}
    cut = {r.doc_id: r.text for r in decontaminate.cut_contaminated_spans(docs, items).collect()}
    assert "W3" not in cut[1] and cut[1].startswith("Intro, ") and cut[1].endswith(" End.") and cut[2] == "clean text"
    assert decontaminate.find_contamination(docs, items.limit(0)).count() == 0


def test_words_are_runs_of_letters_digits_and_other_scripts(spark):
    texts = spark.createDataFrame([("".join(map(chr, range(256))) * 2,), ("a^b-c]d\\e&&f[g",), (" ",)], "text string")
    found = [(r.words, r.n) for r in texts.select(decontaminate.words_of(F.col("text")).alias("words"),
                                                  decontaminate.word_count(F.col("text")).alias("n")).collect()]
    high = "".join(map(chr, range(128, 256)))
    assert found == [(["0123456789", *[string.ascii_lowercase] * 2, high] * 2, 8), (list("abcdefg"), 7), ([], 0)]


def test_decontamination_cuts_each_text_into_words_once_and_quickly(spark):
    body = F.repeat(F.lit("some plain words, "), 1000).alias("body")
    docs = spark.range(400).select(F.col("id").alias("doc_id"), body).localCheckpoint()
    items = spark.createDataFrame([(1, "a short item")], "item_id long, text string")
    plan = decontaminate.find_contamination(docs, items, text="body")._jdf.queryExecution()
    filters = [line for line in plan.optimizedPlan().toString().splitlines() if "Filter" in line]
    assert filters and not [line for line in filters if "translate(body" in line]

    def seconds(count):
        times = []
        for _ in range(4):
            start = time.perf_counter()
            docs.agg(F.sum(count)).collect()
            times.append(time.perf_counter() - start)
        return min(times)
    assert seconds(decontaminate.word_count(F.col("body"))) < 4 * seconds(F.regexp_count("body", F.lit("[^ ,]+")))


def test_piece_counts_are_those_of_greedy_cutting():
    r = random.Random(1)
    piece = lambda: bytes(r.choice(b"abc") for _ in range(r.randint(1, 4)))
    for _ in range(30):
        first, rest = {piece() for _ in range(8)}, {piece() for _ in range(8)}
        counter = token_counts.PieceCounter(sorted(first), sorted(rest))
        for _ in range(60):
            word, at, pieces = bytes(r.choice(b"abc") for _ in range(r.randint(1, 12))), 0, 0
            while at < len(word) and pieces >= 0:
                step = max((len(p) for p in (rest if at else first) if word.startswith(p, at)), default=0)
                at, pieces = at + step, pieces + 1 if step else -1
            assert counter[word] == pieces


def test_words_of_any_script_are_cut_into_pieces(tmp_path):
    letters = {b: c for c, b in token_counts.byte_letters().items()}
    spelt = lambda word: "".join(letters[b] for b in word.encode())
    pieces = [*letters.values(), "Ġth", "Ġ" + spelt("п"), spelt("ст"), spelt("中文"), spelt("ไทย")]
    path = tmp_path / "vocabulary.json"
    path.write_text(json.dumps({"model": {"vocab": {p: i for i, p in enumerate(pieces)}}}), encoding="utf-8")
    counter = token_counts.PieceCounter(*token_counts.read_vocabulary(str(path)))
    for word in ("the", "стол", "рост", "中文字", "䀀中文", "ภาษาไทย", "한국어", "t", "ст"):
        left, count = "Ġ" + spelt(word), 0
        while left:
            left, count = left[max(len(p) for p in pieces if left.startswith(p)):], count + 1
        assert counter[word.encode()] == count


def test_nearest_is_exact_with_factor_one_and_finds_most_otherwise(spark):
    random_ = np.random.default_rng(2)
    vectors = random_.normal(size=(900, 16))
    vectors[100:160] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, []), (1002, [0.0] * 16), (1003, [float("nan")] * 16), (1004, [1.0, None])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = {}
    for q in range(0, 900, 50):
        near = np.round(units @ units[q], 12)
        near[q] = -2
        expected[q] = [int(i) for i in np.lexsort((np.arange(900), -near))[:5]]
    index = nearest.build_index(table, shard_rows=450)
    for factor, least in ((1.0, 1.0), (nearest.FACTOR, 0.9)):
        found = defaultdict(list)
        for r in nearest.nearest(index, table.where("vec_id % 50 = 0"), factor=factor).orderBy("rank").collect():
            found[r.query_id].append(r.vec_id)
        assert set(found) == set(expected)
        assert np.mean([len(set(found[q]) & set(e)) / 5 for q, e in expected.items()]) >= least


def test_main_text_leaves_out_side_matter():
    body = "A paragraph of the article that is long enough to count as the body of the page, by any measure."
    page = (f"<html><head><title>T</title><style>p{{}}</style></head><body><div class='top-menu'><a href=/>Home</a></div>"
            f"<div><h1>Head &amp; line</h1><p>{body}<p>Short\n end.<div class='cookie-notice'>We use cookies</div></div>"
            "<div id=comments><p>First!</div><footer>(c)</footer></body></html>")
    assert main_text.main_text(page) == f"Head & line\n\n{body}\n\nShort end."
    assert main_text.main_text(f"<nav>Menu</nav><article><p>Hi.</p></article><p>{body}</p>") == "Hi."
    assert [main_text.main_text(x) for x in (None, "", "<p>", "plain")] == ["", "", "", "plain"]


def test_sections_named_after_their_heading_stay():
    text = "A paragraph of the article that is long enough to count as the body of the page, by any measure."
    names = ("discussion", "related-work", "search-algorithms")
    sections = "".join(f'<section id="{n}"><h2 id="{n}">{n}</h2><p>{text}</p></section>' for n in names)
    side = ('<section class="related"><p><a href="/a">Another article</a></p><p><a href="/b">One more</a></p></section>'
            '<section id="comments"><p>First!</p><form><textarea></textarea></form></section>'
            '<section role="search"><p>Find</p></section>')
    page = f'<article><p>{text}</p>{sections}<h2 id="privacy">Privacy</h2><p>{text}</p>{side}<p>End.</p></article>'
    expected = [text, *(x for n in names for x in (n, text)), "Privacy", text, "End."]
    assert main_text.main_text(page) == "\n\n".join(expected)


def test_toxicity_learns_fragments_of_words(spark):
    r = random.Random(5)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(5))
    text = lambda toxic: " ".join([word() for _ in range(60)] + ["zzxyq" + word()] * toxic)
    model = toxicity.fit_toxicity(spark.createDataFrame([(text(i % 3 == 0), int(i % 3 == 0)) for i in range(600)],
                                                        "text string, toxic int"))
    fresh = spark.createDataFrame([(i % 2, text(i % 2)) for i in range(40)] + [(0, None), (0, "")], "toxic int, text string")
    scored = fresh.select("toxic", toxicity.toxicity_score(fresh["text"], model, spark).alias("score")).collect()
    assert all((r.score >= toxicity.THRESHOLD) == bool(r.toxic) and 0 <= r.score <= 1 for r in scored)
    assert not len(toxicity.fit_toxicity(spark.createDataFrame([], "text string, toxic int")).buckets)


def test_toxicity_scores_do_not_follow_the_size_of_the_sample(spark):
    r = random.Random(6)
    words = [["".join(r.choice("abcdefgh") for _ in range(6)) for _ in range(40)] for _ in range(2)]
    text = lambda toxic: " ".join(r.choice(words[r.random() < (0.6 if toxic else 0.4)]) for _ in range(12))
    rows = [(i, text(i % 10 == 0), int(i % 10 == 0)) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").cache()
    models = [toxicity.fit_toxicity(toxicity.labelled_sample(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), n))
              for n in (600, 6000)]
    means = [docs.select(toxicity.toxicity_score(docs["text"], m, spark).alias("s")).agg({"s": "avg"}).first()[0]
             for m in models]
    assert means == pytest.approx([0.1, 0.1], abs=0.03)


def test_secrets_are_found_confirmed_and_redacted(spark):
    token = ".".join(base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
                     for x in ({"alg": "HS256"}, {"sub": "made up"})) + ".c2lnbmF0dXJl"
    der = bytes([0x30, 37, 2, 1, 0, 4, 32, *range(32)])
    texts = {"api_key = 'abcdef' end": ["assign"], "password: abc": [], f"see {token} here": ["signed_token"],
             f"key {der.hex()} x": ["hex", "der_key"], base64.b64encode(der).decode(): ["der_key"],
             "AKIA" + "X" * 16: ["access"], "é " + "0f" * 12: ["hex"], "ſecret=abcdefg": [], "": []}
    docs = spark.createDataFrame([(t,) for t in [*texts, None]], "text string")
    found = {r.text: [s.kind for s in r.secrets] for r in secret_scan.find_secrets(docs).collect()}
    assert found == {**texts, None: []}
    clean = {r.text for r in secret_scan.redact_secrets(docs).collect()}
    assert {"password: abc", None, "", f"see {secret_scan.MARK} here", f"é {secret_scan.MARK}"} <= clean


def test_encoded_keys_are_found_beside_other_lines():
    # Made-up keys: the right structure around counted bytes.
    field = lambda data: len(data).to_bytes(4, "big") + data
    ssh = base64.b64encode(field(b"ssh-rsa") + field(b"\1\0\1") + field(bytes(range(100, 220)))).decode().rstrip("=")
    der = base64.b64encode(bytes([0x30, 0x81, 126, 2, 1, 0, 4, 121, *range(121)])).decode().rstrip("=")
    lines = [der[i:i + 64] for i in range(0, len(der), 64)]
    found = lambda text: [(text[s:e], kind) for s, e, kind in secret_scan.confirmed_spans(text)]
    assert found(f"ssh-rsa {ssh}\nssh-rsa {ssh}\nend") == [(ssh, "ssh_key")] * 2
    body = "\n".join(lines)
    assert found(f"Public key\n{body}\nThanks for reading") == [(body, "der_key")]
    body = "\n    ".join(lines)
    assert found(f"key: |\n    {body}\n    next: value") == [(body, "der_key")]
    assert found("some\nplain\nwords\n" * 20) == []


def test_source_targets_and_sample(spark):
    assert mixing.source_targets({"a": 10, "b": 100, "c": 100}, {"a": 5, "b": 2, "c": 1}) == pytest.approx(
        {"a": 30, "b": 120, "c": 60})
    docs = spark.createDataFrame([(i, "w " * (i % 40 + 1), f"s{i % 3}") for i in range(1500)] + [(None, None, None)],
                                 "doc_id long, text string, source string")
    sized = docs.select(docs["doc_id"].alias("id"), "source", mixing.text_size(docs["text"]).alias("size"))
    rows = mixing.plan_copies(sized).collect()
    assert len(rows) == 1501 and max(r.copies for r in rows) <= 3
    for name in ("s0", "s1", "s2"):
        own = [r for r in rows if r.source == name]
        assert sum(r.copies * r["size"] for r in own) == pytest.approx(own[0].target, rel=0.02)
    assert sorted(mixing.plan_copies(sized).collect(), key=str) == sorted(rows, key=str)
    assert mixing.mix_sources(docs).columns == docs.columns
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_whole_license_texts_match_by_canonical_digest(spark):
    texts = spark.createDataFrame([("L", "Copyright (c) 2001 A\n\nThe Licence is granted, \"as is\".")], "license_id string, text string")
    docs = spark.createDataFrame([(1, "(c) 2020 Someone else\nthe license IS granted as is"), (2, "the license"), (3, None)],
                                 "doc_id long, text string")
    found = licenses.find_licenses(docs, licenses.license_texts(texts)).collect()
    assert {r.doc_id: r.license_id for r in found} == {1: "L", 2: None, 3: None}


def test_known_licenses_match_in_every_line_width():
    folder = Path("/usr/share/common-licenses")
    if not folder.is_dir():
        pytest.skip("no license texts on this machine")
    for name, license_id in {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0-only", "GPL-3": "GPL-3.0-only",
                             "LGPL-2.1": "LGPL-2.1-only", "MPL-2.0": "MPL-2.0", "GFDL-1.3": "GFDL-1.3-only"}.items():
        paragraphs = re.split(r"\n\s*\n", (folder / name).read_text())
        for width in (40, 60, 79, 10**6):
            text = "\n\n".join(textwrap.fill(" ".join(p.split()), width, break_long_words=False, break_on_hyphens=False)
                               for p in paragraphs)
            assert licenses.LICENSE_DIGESTS.get(licenses.digest(text)) == license_id, (name, width)


def test_bsd_licenses_match_whoever_holds_them():
    text = """Copyright (c) 2020, {0}
All rights reserved.

Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

{1} Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
{1} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{2}
THIS SOFTWARE IS PROVIDED BY {0} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {0} BE
LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND
ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
    names = ("Neither the name of {0} nor the names of its contributors may be used to endorse or promote products derived "
             "from this software without specific prior written permission.")
    for holder, mark in (("Example Works", "*"), ("the copyright holders and contributors", "1.")):
        for third, license_id in (("", "BSD-2-Clause"), (f"{mark} {names.format(holder)}", "BSD-3-Clause")):
            assert licenses.LICENSE_DIGESTS.get(licenses.digest(text.format(holder, mark, third))) == license_id


def test_repeated_rows_are_near_duplicates_of_their_own_text(spark):
    prose = lambda name: " ".join(f"{name}{i}" for i in range(50))
    rows = [(1, prose("a")), (1, prose("a")), (2, prose("b")), (3, prose("c")), (3, prose("b")), (4, prose("c")), (None, "x")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[2], rows[3], rows[6]], key=str)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20, 60)] + [(1, i) for i in range(100, 150)] + [(5, 5), (None, 3), (149, 1)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 20 for i in range(21, 61)} | {i: 1 for i in range(100, 150)}
