"""Every column that the jobs over whole tables return, against plain versions on small tables."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidemark.llm import language, licences, main_text, pieces, quality, rules, simhash, token_files, web_archive

# All texts and pages here are made up for the tests.
WORDS = {
    "en": "the river was high and boats stayed at a quay until rain had stopped in evening light of town".split(),
    "de": "der fluss war hoch und die boote blieben am ufer bis abends endlich kein regen mehr fiel über stadt".split(),
}
ODD_TEXTS = [None, "", "  \n\t ", "x", "a b", "Word " * 9_000, "a\x00b ﬁ 日本 𐍈  end x", "| -- | #tag $5", "12 34", "one\ntwo\n\none\ntwo\n",
             "GNU General Public License, the mit licence; MIT License. CC-BY cc by Apache\nLicense apache license"]


def _texts() -> list[tuple[int, str | None, str | None]]:
    """(doc_id, text, lang) in no order of doc_id; some texts are near or exact copies."""
    draw = random.Random(5)
    rows = [(1000 - 7 * i, text, None) for i, text in enumerate(ODD_TEXTS)]
    for i in range(160):
        lang = "de" if i % 2 else "en"
        text = " ".join(draw.choices(WORDS[lang], k=draw.randrange(20, 160)))
        rows.append((2000 + 3 * i, text if i % 8 < 4 else text.upper() + " | # |" * 20, lang))
        if i % 10 == 0:
            rows.append((5000 - i, text + " Evening", lang))
            rows.append((6000 + i, text, lang))
    return rows


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    rows = _texts()
    docs = spark.createDataFrame([(*row, "made up", len(row[1] or "")) for row in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{root}/documents.parquet")
    labels = [(doc_id, int("|" not in text)) for doc_id, text, lang in rows if lang]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    article = "<html><body><article><h1>Boats</h1><p>{} &amp; more</p></article><footer>Imprint</footer></body></html>"
    pages = [(i, f"http://a.example/{i}", article.format(" ".join(WORDS["en"] * (1 + i % 4)))) for i in range(20)]
    pages += [(30, None, None), (31, "u", ""), (32, "u", "é" * 10)]
    spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3).write.parquet(f"{root}/pages.parquet")
    return root, {doc_id: text for doc_id, text, _ in rows}, {page_id: html for page_id, _, html in pages}


def _rows(df, key: str = "doc_id") -> dict:
    rows = df.collect()
    found = {row[key]: row for row in rows}
    assert len(found) == len(rows)
    return found


def _held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def _digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_quality_columns(spark, tables):
    root, texts, _ = tables
    found = _rows(quality.document_quality(spark, root))
    assert found.keys() == texts.keys()
    for doc_id, row in found.items():
        assert row.held_out == _held_out(doc_id) and 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    judged = [row.predicted == ("|" not in texts[i]) for i, row in found.items() if row.held_out and i >= 2000]
    assert sum(judged) > 0.9 * len(judged)


def test_language_columns(spark, tables):
    root, texts, _ = tables
    found = _rows(language.document_language(spark, root))
    assert found.keys() == texts.keys()
    for doc_id, row in found.items():
        assert row.held_out == _held_out(doc_id) and 0 <= row.score <= 1
        assert (row.lang_pred == "und") == (not any(c.isalpha() for c in texts[doc_id] or ""))
    langs = {doc_id: lang for doc_id, _, lang in _texts() if lang}
    right = [found[doc_id].lang_pred == lang for doc_id, lang in langs.items() if _held_out(doc_id)]
    assert sum(right) > 0.95 * len(right)


def test_token_columns(spark, tables):
    root, texts, _ = tables
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    found, start = _rows(token_files.document_tokens(spark, root)), 0
    assert found.keys() == texts.keys()
    for doc_id in sorted(texts):
        ids = tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
        row = found[doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_piece_columns(spark, tables):
    root, texts, _ = tables
    model = SentencePieceProcessor(model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    found = _rows(pieces.document_pieces(spark, root))
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = model.encode(text or "", add_bos=True, add_eos=True)
        row = found[doc_id]
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (
            len(ids), _digest(np.array(ids, "<u4").tobytes()), _digest(model.decode(ids).encode()))


def test_rule_columns(spark, tables):
    root, texts, _ = tables
    found = _rows(rules.document_rules(spark, root))
    assert found.keys() == texts.keys()
    word = re.compile(r"[^\x20\x09-\x0D]+")
    for doc_id, text in texts.items():
        words = word.findall(text or "")
        lines = [line for line in (text or "").split("\n") if word.search(line)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        row = found[doc_id]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed)
        assert not (row.kept and failed)
    assert any(row.kept for row in found.values())


def test_near_duplicate_columns(spark, tables):
    root, texts, _ = tables
    prints = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
        prints[doc_id] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    group = {doc_id: doc_id for doc_id in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            least = min(group[b] for b in texts if (prints[a] ^ prints[b]).bit_count() <= 2)
            changed |= least < group[a]
            group[a] = min(least, group[a])
    found = _rows(simhash.near_duplicate_documents(spark, root))
    assert {i: (row.fingerprint, row.component_id) for i, row in found.items()} == {i: (f"{prints[i]:016x}", group[i]) for i in texts}
    assert len(set(group.values())) < len(texts)


def test_licence_columns(spark, tables):
    root, texts, _ = tables
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    found = _rows(licences.document_licences(spark, root))
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        starts, labels = [i for i, _ in places], sorted({label for _, label in places})
        row = found[doc_id]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(labels))
        assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1
    assert sum(row.n_base for row in found.values()) == 6


def test_page_text_columns(spark, tables):
    root, _, pages = tables
    found = _rows(main_text.page_text(spark, root), "page_id")
    assert found.keys() == pages.keys()
    for page_id, row in found.items():
        assert row.n_chars == len(row.text)
        if page_id < 20:
            assert row.text == "Boats\n" + " ".join(WORDS["en"] * (1 + page_id % 4)) + " & more"
    assert found[30].text == found[31].text == "" and found[30].url is None


def test_archive_columns(spark, tables):
    root, _, pages = tables
    payloads = {page_id: (html or "").encode() for page_id, html in pages.items()}
    found = _rows(web_archive.page_archive(spark, root), "page_id")
    assert found.keys() == pages.keys()
    for page_id, payload in payloads.items():
        last = max(i for i, other in payloads.items() if other == payload)
        row = found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (row.record_type, row.refers_to) == (("response", None) if last == page_id else ("revisit", last))
