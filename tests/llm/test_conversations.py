"""Repaired conversations against a plain search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import random
import time
from functools import lru_cache

from tidemark.llm.conversations import cheapest_edits, repair_conversations


def _searched(codes: str) -> tuple[int, str]:
    """The cheapest edits, from every choice at every turn. States: start, after the system turn, to the assistant, done."""
    follow = {("start", "s"): "opened", ("start", "u"): "asked", ("opened", "u"): "asked", ("asked", "a"): "done", ("done", "u"): "asked"}

    @lru_cache(None)
    def rest(i: int, state: str) -> tuple[int, str]:
        choices = [(0, "")] if i == len(codes) and state in ("start", "done") else []

        def add(cost, letter, following):
            choices.append((cost + following[0], letter + following[1]))

        if i < len(codes):
            add(4, "D", rest(i + 1, state))
            if codes[i] != "-":
                here = 3 if codes[i].isupper() else 0
                if (state, codes[i].lower()) in follow:
                    add(here, "K", rest(i + 1, follow[state, codes[i].lower()]))
                for role in "ua":
                    if (state, role) in follow and codes[i].lower() != role:
                        add(here + 3, "R", rest(i + 1, follow[state, role]))
        return min(choices + inserted(i, state)) if choices or inserted(i, state) else (1 << 40, "")

    def inserted(i: int, state: str) -> list[tuple[int, str]]:
        """One or two inserted turns; more of them in a row never pay."""
        found = []
        after = {"start": "asked", "opened": "asked", "asked": "done", "done": "asked"}
        steps, cost = after[state], 3
        for letters in ("I", "II"):
            here = _without_insert(i, steps)
            found.append((cost + here[0], letters + here[1]))
            steps, cost = after[steps], cost + 3
        return found

    @lru_cache(None)
    def _without_insert(i: int, state: str) -> tuple[int, str]:
        choices = [(0, "")] if i == len(codes) and state in ("start", "done") else []
        if i < len(codes):
            cost, audit = rest(i + 1, state)
            choices.append((4 + cost, "D" + audit))
            if codes[i] != "-":
                here = 3 if codes[i].isupper() else 0
                for role in "sua":
                    if (state, role) in follow:
                        same = codes[i].lower() == role
                        if same or role != "s":
                            cost, audit = rest(i + 1, follow[state, role])
                            choices.append((here + (0 if same else 3) + cost, ("K" if same else "R") + audit))
        return min(choices, default=(1 << 40, ""))

    return rest(0, "start")


def test_edits_equal_those_of_a_search_over_all():
    draw = random.Random(1)
    for _ in range(4000):
        codes = "".join(draw.choice("uauauauasoUASO-") for _ in range(draw.randrange(9)))
        assert cheapest_edits(codes) == _searched(codes), codes


def test_long_conversations_take_little_time():
    draw = random.Random(2)
    codes = "".join("ua"[i % 2] for i in range(3000) if draw.random() > 0.05)
    begin = time.perf_counter()
    cost, audit = cheapest_edits(codes)
    assert time.perf_counter() - begin < 30 and 0 < cost < 900 and len(audit) - audit.count("I") == len(codes)


def test_repaired_turns_and_counts(spark):
    rows = [
        (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi! "), (1, 3, "user", " \n"), (1, 5, "user", "And then"), (1, 5, "assistant", "Hi! "),
        (2, None, "system", "Be brief."), (2, 0, "assistant", "What is it?"), (2, 1, "assistant", "Yes."),
        (3, 7, None, None), (None, 1, "user", "Alone."),
    ]
    table = spark.createDataFrame([(*row, 0) for row in rows], "conv_id long, turn int, role string, text string, cost int")
    found = {row["conv_id"]: row for row in repair_conversations(table).collect()}
    get = lambda key: tuple(found[key])[1:8]
    # Deleting the truncated turn costs less than keeping it and adding an answer.
    assert get(1) == (1, 1, 1, 1, 0, 12, "KKDDD")
    assert [tuple(turn) for turn in found[1]["repaired"]] == [("user", "Hello."), ("assistant", "Hi! ")]
    assert get(2) == (0, 0, 0, 0, 2, 3, "KRK")
    assert [tuple(turn) for turn in found[2]["repaired"]] == [("system", "Be brief."), ("user", "What is it?"), ("assistant", "Yes.")]
    assert get(3) == (0, 1, 0, 0, 0, 4, "D") and found[3]["repaired"] == []
    assert get(None) == (0, 0, 0, 0, 0, 3, "KI")
    assert [tuple(turn) for turn in found[None]["repaired"]] == [("user", "Alone."), ("assistant", "")]
    assert repair_conversations(table.where("turn > 100")).count() == 0
