"""Operators on small tables that hold nulls, empty and long texts, ties, repeated rows and clashing columns."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidemark.llm import (
    decontaminate, language, licences, main_text, pieces, quality, rules, sampling, simhash, token_files, web_archive)

# All texts here are made up for the tests.
ENGLISH = "the river was high and the boats stayed at the quay until the rain had stopped in the evening "
GERMAN = "der fluss war hoch und die boote blieben am ufer bis der regen am abend endlich aufgehört hatte "
ODD_TEXTS = [None, "", "  \n\t ", "x", "Word " * 30_000, "a\x00b ﬁ 日本 𐍈  end", "| -- |", "12 34"]


def documents(spark, texts, first=0):
    """Rows with columns that clash with what the operators add."""
    rows = [(first + i, text, "mine", 1.0, 5) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, score double, n_words int")


def test_quality_separates_held_out_texts_and_handles_odd_ones(spark):
    rng = random.Random(3)
    words = ENGLISH.split()
    good = [" ".join(rng.choices(words, k=80)) for _ in range(80)]
    bad = [" | ".join(rng.choices(words, k=50)).upper() for _ in range(80)]
    examples = pd.DataFrame({"label": [1, 0] * 60, "text": [t for pair in zip(good[:60], bad[:60]) for t in pair], "weight": 1.0})
    model = quality.fit_quality(examples)
    assert (model.score(good[60:]) > 0.7).mean() > 0.9 and (model.score(bad[60:]) < 0.7).mean() > 0.9
    scores = [r["score"] for r in quality.score_quality(documents(spark, ODD_TEXTS), model).collect()]
    assert len(scores) == len(ODD_TEXTS) and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
    assert quality.fit_quality(examples[:0]).score(["a"])[0] == 0.5


def test_language(spark):
    texts = [(" ".join(random.Random(i).sample(source.split(), 12)), name)
             for i in range(40) for source, name in ((ENGLISH, "en"), (GERMAN, "de"))]
    model = language.fit_language(pd.DataFrame(texts[:60], columns=["text", "label"]))
    assert (model.predict([t for t, _ in texts[60:]])["language"] == [n for _, n in texts[60:]]).all()
    found = [(r["lang_pred"], r["score"]) for r in language.identify_language(documents(spark, ODD_TEXTS), model).orderBy("doc_id").collect()]
    assert [found[i] for i in (0, 1, 2, 6, 7)] == [("und", 0.0)] * 5 and found[4][0] in ("en", "de")
    assert language.fit_language(pd.DataFrame({"text": [], "label": []})).predict(["a"])["language"][0] == "und"


def test_rules_against_plain_counting(spark):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        twice = {w for w in windows if windows.count(w) > 1}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
                len({i + j for i, w in enumerate(windows) if w in twice for j in range(3)}))

    rng = random.Random(5)
    texts = ["".join(rng.choice("ab \n# |") for _ in range(rng.randrange(60))) for _ in range(300)]
    texts += [t for t in ODD_TEXTS if len(t or "") < 1000]
    assert [rules.measure_text(t)[:5] for t in texts] == [plain(t) for t in texts]
    ledger = rules.rule_ledger(documents(spark, [ENGLISH * 2 + "now", ENGLISH * 2, "a b", None]))
    assert [r["failed"] for r in ledger.orderBy("doc_id").collect()] == [3, 3, 1 | 16, 1]  # "a b" also has too short words
    failed = {r["rule"]: (r["n_failed"], r["n_failed_alone"]) for r in rules.ablation(ledger, "base").collect()}
    assert failed["few_words"][0] == 4 and failed["few_words"][1] == 2


def test_near_links_lose_no_connection(spark):
    rng = random.Random(7)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for value in list(prints)[:20]:  # chains and crowds of close fingerprints
        for _ in range(8):
            value ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            prints.add(value)
    signed = [v - (1 << 64) if v >> 63 else v for v in prints]
    table = spark.createDataFrame(list(enumerate(signed)), "node long, fingerprint long")

    def components(links):
        parent = list(range(len(signed)))
        def root(i):
            while parent[i] != i:
                i = parent[i]
            return i
        for a, b in links:
            parent[root(a)] = root(b)
        groups = {}
        for i in range(len(signed)):
            groups.setdefault(root(i), set()).add(i)
        return {frozenset(g) for g in groups.values()}

    values = list(prints)
    brute = [(a, b) for a in range(len(values)) for b in range(a) if (values[a] ^ values[b]).bit_count() <= 2]
    for crowded in (1500, 1):  # pairs, and the way around crowded keys
        links = [tuple(r) for r in simhash.near_links(table, crowded=crowded).collect()]
        assert components(links) == components(brute)


def test_simhash_groups(spark):
    texts = [ENGLISH * 3, (ENGLISH * 3).upper(), GERMAN * 3, None, "", "hello", "Hello"]
    got = {r["doc_id"]: r["component_id"] for r in simhash.simhash_groups(documents(spark, texts, 10)).collect()}
    assert got == {10: 10, 11: 10, 12: 12, 13: 13, 14: 13, 15: 15, 16: 15}
    assert simhash.simhash_groups(documents(spark, [None]).limit(0)).count() == 0


def test_licences(spark):
    texts = ["Licensed under the Apache-License, (Version 2.0)! mit license MIT LICENSE", None, "cc by",
             "under the terms of the GNU General Public License (GPL) as published by the Free Software Foundation", "mité license"]
    got = {r["doc_id"]: tuple(r)[1:] for r in licences.scan_licences(documents(spark, texts)).collect()}
    assert got[0] == (12, 3, 3, 10, "apache,mit", "apache,mit", 1.0)
    assert got[1] == (0, 0, None, None, "", "", 0.0) and got[2][1:4] == (1, 0, 0)
    assert got[3][4:6] == ("gpl", "gpl") and got[4] == (2, 0, None, None, "", "", 0.0)
    twice = documents(spark, ["cc by"] * 2).selectExpr("1 as doc_id", "text")
    assert [r["n_base"] for r in licences.scan_licences(twice).collect()] == [1, 1]


def test_leaks_are_found_with_other_values_if_these_are_consistent(spark):
    item = "A train leaves the town of Arden at 9 with 40 people and reaches the coast after 9 hours of slow travel"
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    texts = [f"We asked this. {item} Then we left.", item.replace("9", "7").replace("40", "52").replace("Arden", "Burley"),
             item.replace("at 9", "at 6").replace("after 9", "after 8"), ENGLISH, *ODD_TEXTS]
    got = {(r["doc_id"], r["item_id"]): r["n_changed"] for r in decontaminate.find_leaks(documents(spark, texts), benchmark).collect()}
    assert got == {(0, 1): 0, (1, 1): 3}


def test_main_text():
    page = """<html><head><title>t</title><script>x='<p>no</p>'</script></head><body><header><a href=/>Home</a></header>
      <nav><ul><li><a>One</a><li><a>Two</a></ul></nav><div class="cookie notice">We use cookies on this page.</div>
      <article><h1>The  quay &amp;\n the river</h1><p>The river was high, and the <b>boats</b> stayed at the quay.<p>So.
      <form>Your name<input></form><div class="comments"><p>A reader says a very long thing about boats and rivers.</div>
      </article><aside>More to read</aside><footer>&copy; us</footer></body></html>"""
    assert main_text.extract_main_text(page) == \
        "The quay & the river\nThe river was high, and the boats stayed at the quay.\nSo."
    assert [main_text.extract_main_text(t) for t in (None, "", "<nav>a</nav>", "</p></div>")] == [""] * 4
    assert main_text.extract_main_text("plain &lt;text&gt;") == "plain <text>"


def test_main_text_where_end_tags_are_left_out():
    for start in ("<html><head><title>t</title><body><p>", "<title>t</title><p>", "<head><meta charset=utf-8><title>t</title><p>",
                  "<head><style>p {}</style>\n"):
        assert main_text.extract_main_text(start + "The river was high.") == "The river was high."
    for part in ("<select><option>A<option>B</select>", "<select><optgroup label=x><option>A<optgroup label=y><option>B</select>",
                 "<datalist><option>A<option>B</datalist>", "<p class=share>Share", "<ul><li class=share>Share<li>", "<dl><dt class=share>Share<dd>",
                 "<table><tr><td class=share>Share<td>", "<table><tr class=share><td>Share<tr><td>", "<table><thead class=menu><tr><td>A<tbody><tr><td>"):
        page = f"<article><p>The river was high.{part}<p>The boats stayed at the quay.</article>"
        assert main_text.extract_main_text(page) == "The river was high.\nThe boats stayed at the quay.", part


def test_main_text_without_an_article_element_keeps_short_sections():
    long, short = ENGLISH * 6, "So."
    menu = "<div><a href=/>Home</a> | <a href=/new>New</a></div>"
    for texts in ([long, short, long, short], [long, long, long, short, short, short, "The end."], [short, long * 9, short, ENGLISH]):
        for tag in ("div", "section", "blockquote"):
            parts = "".join(f"<{tag}><p>{text}</p></{tag}>" for text in texts)
            for page in (f"<body>{menu}<div>{parts}</div>{menu}", f"<body>{menu}{parts}<div class=footer>us</div>"):
                assert main_text.extract_main_text(page) == "\n".join(text.strip() for text in texts)


def test_main_text_keeps_headings_by_any_id_and_captions():
    page = """<article><h2 id="related-work">Related work</h2><p id="search">The river was high.</p>
      <figure><img src=a><figcaption>Boats at the quay</figcaption></figure><p class="share">Share this</p>
      <div id="related-posts"><h2>More</h2></div></article>"""
    assert main_text.extract_main_text(page) == "Related work\nThe river was high.\nBoats at the quay"


def test_leaks_are_found_in_any_case(spark):
    item = ("On Monday the baker Arden sold 12 loaves to his neighbour Burley and then 9 to the teacher Corwin who "
            "gave half of them to Dorset before the long walk home to the river")
    texts = [item, item.lower(), item.upper(), item.title(), item.replace("Arden", "Egbert"), ENGLISH]
    for form in (item, item.lower(), item.upper()):
        benchmark = spark.createDataFrame([(1, form)], "item_id long, text string")
        found = {r["doc_id"]: r["covered"] for r in decontaminate.find_leaks(documents(spark, texts), benchmark).collect()}
        assert [found.get(i) for i in range(4)] == [1.0] * 4 and 5 not in found
        assert form != item or found[4] == 1.0


def test_language_of_very_long_texts_with_many_characters():
    weights = [1 / (i + 20) for i in range(6000)]
    scripts = {name: random.Random(name).sample([chr(0x4E00 + i) for i in range(6000)], 6000) for name in ("one", "two")}
    write = lambda name, seed, length: "".join(random.Random(seed).choices(scripts[name], weights, k=length))
    examples = [(write(name, f"{name}{i}", 600), name) for i in range(40) for name in scripts]
    model = language.fit_language(pd.DataFrame(examples, columns=["text", "label"]))
    found = model.predict([write(name, 7, 500_000) for name in scripts])
    assert list(found["language"]) == list(scripts) and found["score"].min() > 0.8


def test_every_language_is_learned_however_many_there_are(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = {f"l{i}": ["".join(random.Random(f"{i} {j}").choices(random.Random(i).sample(letters, 9), k=5)) for j in range(99)]
             for i in range(70)}
    rows = [(f"{name} {i}", " ".join(random.Random(f"{name} {i}").choices(part, k=60)), name)
            for name, part in words.items() for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, lang string")
    model = language.train_language(docs.where("doc_id not like '% 5'"))
    assert set(model.languages) == set(words)
    found = language.identify_language(docs.where("doc_id like '% 5'"), model).collect()
    assert all(r["lang_pred"] == r["lang"] and r["score"] > 0.3 for r in found) and len(found) == 70
    few = sampling.sample_texts(docs, docs, "doc_id", "lang", "text", per_label=5, max_examples=150)
    assert few.groupby("label").size().to_dict() == dict.fromkeys(words, 2)


def test_pieces_equal_the_library(spark):
    path = pieces.default_model()
    library = SentencePieceProcessor(model_file=path)
    rng = random.Random(11)
    texts = ODD_TEXTS + ["".join(rng.choice(" ▁\n\taeéß日ﬁ<s>0x.,'’") for _ in range(rng.randrange(90))) for _ in range(500)]
    got = {r["doc_id"]: r["pieces"] for r in pieces.encode_pieces(documents(spark, texts), path, column="pieces").collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert (got[i]["ids"], got[i]["decoded"]) == (np.array(ids, "<u4").tobytes(), library.decode(ids))


def test_token_files_round_trip(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(13)
    texts = ODD_TEXTS + ["".join(rng.choice(" \n\taeéß日.,'s12<|") for _ in range(rng.randrange(90))) for _ in range(300)]
    token_files.write_token_files(documents(spark, texts).repartition(5), str(tmp_path / "t"), path, tokens_per_segment=2000)
    want = [tokenizer.encode(text or "", add_special_tokens=False).ids + [0] for text in texts]
    stored = [s for file in sorted((tmp_path / "t").glob("part-*")) for s in token_files.segments(file.read_bytes())]
    assert np.concatenate([s.tokens(0, s.n_tokens) for s in stored]).tolist() == [i for ids in want for i in ids]
    assert [stored[0].token(i) for i in range(50)] == stored[0].tokens(0, 50).tolist()
    index = token_files.read_token_index(spark, str(tmp_path / "t")).orderBy("doc_id").collect()
    starts = np.cumsum([0, *map(len, want)]).tolist()
    assert [(r["doc_id"], r["start"], r["n_tokens"]) for r in index] == [(i, starts[i], len(ids)) for i, ids in enumerate(want)]


@pytest.mark.parametrize("count", [4, 400])  # without and with enough records for a dictionary
def test_web_archive_round_trip(spark, tmp_path, count):
    pages = [(i, f"http://example.org/{i}", f"<p>{ENGLISH} {i % (count - 2)}</p>" * (1 + i % 3)) for i in range(count)]
    pages += [(count, None, None), (count + 1, "http://example.org/ü x", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    web_archive.write_archive(table, str(tmp_path / "w"))
    got = {r["page_id"]: r for r in web_archive.read_archive_index(spark, str(tmp_path / "w")).collect()}
    last = {html or "": i for i, _, html in pages}
    for i, _, html in pages:
        first = last[html or ""]
        assert (got[i]["payload_bytes"], got[i]["record_type"], got[i]["refers_to"]) == (
            len((html or "").encode()), "response" if first == i else "revisit", None if first == i else first)
    blocks = [block for file in (tmp_path / "w").glob("part-*") for _, block in web_archive.read_records(file.read_bytes())]
    digests = {hashlib.sha1((html or "").encode()).hexdigest() for _, _, html in pages}
    assert {hashlib.sha1(b.partition(b"\r\n\r\n")[2]).hexdigest() for b in blocks} >= digests
