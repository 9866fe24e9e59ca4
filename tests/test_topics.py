"""Topics of headlines, on invented headlines whose themes are known."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

from tidemark.plans.topics import associated_terms, headline_topics

THEMES = {
    "storm": ["storm", "flood", "wind", "rain", "coast", "warning"],
    "court": ["court", "judge", "trial", "jury", "appeal", "verdict"],
    "match": ["match", "goal", "coach", "league", "final", "injury"],
}


def _made_up_headlines(seed: int = 1) -> list[tuple[str, str, str]]:
    """(year, text, theme): three words of one theme and two of many that belong to none."""
    draw = random.Random(seed)
    rows = []
    for year, weights in {"2001": (6, 3, 1), "2002": (1, 3, 6)}.items():
        for _ in range(200):
            theme = draw.choices(list(THEMES), weights)[0]
            words = draw.sample(THEMES[theme], 3) + [f"other{draw.randrange(4000)}" for _ in range(2)] + ["the"]
            draw.shuffle(words)
            rows.append((year, " ".join(words), theme))
    return rows


def _tables(spark, rows):
    return spark.createDataFrame(rows, "year string, text string"), spark.createDataFrame([("the",)], "term string")


def test_themes_become_topics_with_their_yearly_shares(spark):
    made = _made_up_headlines()
    # Headlines without a word, and one text printed very often: they are in the totals but make no topic.
    more = [("2001", ""), ("2002", None)] + [("2002", "alpha beta gamma delta epsilon")] * 99
    found = headline_topics(*_tables(spark, [row[:2] for row in made] + more)).collect()
    topic_of = {row.topic: next((name for name, words in THEMES.items() if row.topic in words), None) for row in found}
    assert sorted(topic_of.values()) == sorted(THEMES)
    for row in found:
        assert set(THEMES[topic_of[row.topic]]) == set(row.words)
    counts = Counter((theme, year) for year, _, theme in made)
    totals = {"2001": 201, "2002": 300}
    assert {(topic_of[row.topic], row.year): (row.headlines, row.share) for row in found} == {
        (theme, year): (n, round(n / totals[year], 6)) for (theme, year), n in counts.items()}


def test_associated_terms_equal_brute_force(spark):
    texts = sorted({tuple(dict.fromkeys(text.split())) for _, text, _ in _made_up_headlines(2)})
    n, total = Counter(itertools.chain.from_iterable(texts)), len(texts)
    shared = Counter(pair for text in texts for pair in itertools.permutations(text, 2))
    expected = {}
    for (a, b), both in shared.items():
        table = [[both, n[a] - both], [n[b] - both, total - n[a] - n[b] + both]]
        rows, columns = [sum(row) for row in table], [sum(column) for column in zip(*table)]
        score = 2 * sum(cell * math.log(cell * total / (rows[i] * columns[j]))
                        for i, row in enumerate(table) for j, cell in enumerate(row) if cell)
        if both >= 3 and both * total > n[a] * n[b] and score >= 10.83 and "the" not in (a, b):
            expected[a, b] = round(math.log(both * total / (n[a] * n[b])), 9)
    stop_terms = spark.createDataFrame([("the",)], "term string")
    found = associated_terms(spark.createDataFrame([(list(text),) for text in texts], "terms array<string>"), stop_terms, 3, 10.83)
    assert expected and {(row.term, row.other): round(row.closeness, 9) for row in found.collect()} == expected


def test_no_headlines_give_no_topics(spark):
    assert headline_topics(*_tables(spark, [])).collect() == []
