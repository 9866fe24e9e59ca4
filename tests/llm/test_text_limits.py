"""Short items, scripts without spaces or beyond the basic plane, many files and bounded memory. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import shutil
import sys
import time

import numpy as np
import pandas as pd
from tokenizers import Tokenizer
from tokenizers.normalizers import Lowercase

from tidemark.llm import decontaminate, language, pieces, token_files, web_archive
from tidemark.llm.units import UnitEncoder

from test_text_operators import ENGLISH, documents


def _leaks(spark, items, texts):
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(documents(spark, texts), benchmark).collect()}


def test_short_items_and_scripts_without_spaces(spark):
    items = ["Who wrote the Iliad?", "船长在港口的小镇上卖掉了多少条旧渔网", "谁写的", "of the"]
    texts = ["We ask: who wrote the iliad? Nobody knew.", "有人问：船长在港口的小镇上卖掉了多少条旧渔网？没有人回答。", "Who wrote the Aeneid?", ENGLISH, "他不知道这是谁写的。", "of the"]
    assert _leaks(spark, items, texts) == {(0, 0), (1, 1), (4, 2)}


def test_slots_are_compared_over_added_words(spark):
    item = "A train leaves the old town of the river at 9 with all its people and then reaches the coast after 9 hours"
    apart = item.replace("its people", "its many people")
    texts = [apart, apart.replace("9", "5"), apart.replace("at 9", "at 6").replace("after 9", "after 8"),
             f"{item.replace('9', '4')} {item.replace('9', '7')}"]
    assert _leaks(spark, [item], texts) == {(0, 0), (1, 0), (3, 0)}


def test_letters_beyond_the_basic_plane_are_learned():
    adlam = [chr(0x1E900 + i) for i in range(34)]
    write = lambda letters, seed: " ".join("".join(random.Random(seed + j).choices(letters, k=5)) for j in range(40))
    examples = [(write(adlam, 100 * i), "ff") for i in range(20)] + [(write("abcdefghij", 100 * i), "xx") for i in range(20)]
    model = language.fit_language(pd.DataFrame(examples, columns=["text", "label"]))
    assert list(model.predict([write(adlam, 7777), write("abcdefghij", 7777), "𝟘 1 🙂"])["language"]) == ["ff", "xx", "und"]


def test_texts_without_spaces_are_not_remembered():
    encoder = UnitEncoder(lambda text: text.split(" "), lambda units: [unit.encode() for unit in units], remembered=50_000)
    most = 0
    for i in range(300):
        text = f"{'船' * 2000}{i} word{i} again"
        assert list(encoder.ids([text])) == ["".join(text.split(" ")).encode()]
        most = max(most, sum(map(sys.getsizeof, encoder.known)) + sum(map(sys.getsizeof, encoder.known.values())))
    assert most < 51_000 and encoder.known
    with open(pieces.default_model(), "rb") as model:
        encoder = pieces.PieceEncoder(model.read())
    draw = random.Random(1)
    for _ in range(40):
        list(encoder.encode(["".join(chr(0x4E00 + draw.randrange(5000)) for _ in range(2000))]))
    assert sum(map(len, encoder.units.known)) < 100


def test_new_words_cost_less_than_texts_of_their_own(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, tokenizer = token_files._encoder(path), Tokenizer.from_file(path)
    draw = random.Random(4)
    ours, plain = [], []
    for _ in range(5):
        words = list({"".join(draw.choices("etaoinshré", k=draw.randrange(6, 14))) for _ in range(10_000)})
        start = time.process_time()
        [found] = encoder.ids([" " + " ".join(words)])
        between = time.process_time()
        want = [i for one in tokenizer.encode_batch_fast([f" {word}" for word in words]) for i in one.ids]
        ours.append(between - start)
        plain.append(time.process_time() - between)
        assert np.frombuffer(found, "<u4").tolist() == want
    assert min(ours) < 0.8 * min(plain)


def test_units_keep_what_a_tokenizer_does_before_its_model(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    units = ["The", " Quay", "'s", " 12", "...", "\n", "  ", " Überfahrt", " 日本語", "<|endoftext|>"]
    lower, added, space = (Tokenizer.from_file(path) for _ in range(3))
    lower.normalizer = Lowercase()
    added.add_tokens(["Quay"])
    space.add_tokens([" "])
    for tokenizer in [Tokenizer.from_file(path), lower, added, space]:
        found = token_files._unit_encoding(tokenizer)(units)
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [tokenizer.encode(unit).ids for unit in units]


def test_files_are_read_in_the_order_of_their_numbers(spark, tmp_path):
    """Names as a job of more than 100,000 tasks gives them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    (tmp_path / "all").mkdir()
    for i, name in enumerate(["part-10001-x-c000.txt", "part-100000-x-c000.txt", "part-100000-x-c999.txt", "part-100000-x-c1000.txt"]):
        table = spark.createDataFrame([(i, "one " * (i + 1))], "doc_id long, text string")
        token_files.write_token_files(table, str(tmp_path / f"{i}"), tokenizer)
        [file] = [file for file in (tmp_path / f"{i}").glob("part-*") if file.stat().st_size]
        shutil.copy(file, tmp_path / "all" / name)
    index = token_files.read_token_index(spark, str(tmp_path / "all")).orderBy("doc_id").collect()
    sizes = [r["n_tokens"] for r in index]
    assert [r["start"] for r in index] == [0, sizes[0], sum(sizes[:2]), sum(sizes[:3])]


def test_archives_are_divided_by_size(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"http://example.org/{i}", f"<p>{i} {ENGLISH * 30}</p>") for i in range(300)],
                                  "page_id long, url string, html string").coalesce(1)
    web_archive.write_archive(pages, str(tmp_path / "w"), file_bytes=5_000)
    files = [file for file in (tmp_path / "w").glob("part-*") if file.stat().st_size]
    assert len(files) > 3
    assert sum(len(list(web_archive.read_records(file.read_bytes()))) for file in files) == 300
    assert web_archive.read_archive_index(spark, str(tmp_path / "w")).distinct().count() == 300
