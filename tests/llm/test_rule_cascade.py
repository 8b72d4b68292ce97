"""The cascade of quality rules against rules applied one by one."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from chronomart.llm import rule_cascade
from chronomart.llm.rule_cascade import Rule, Text, rule_profile, rule_verdicts

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated))


def _texts(prose):
    rng = random.Random(2)
    texts = [prose(i, rng.choice([3, 19, 20, 21, 60])) for i in range(20)]
    texts += [f"{prose(i, 12)}\n{prose(i + 1, 9)} x\n \n{prose(i, 12)}\r\n" for i in range(6)]
    texts += ["a b c " * 40, "SHOUT! " * 9 + prose(3, 20).upper(), "ü*# é| \x1c\x85b\xa0c " * 30, "", None, " \n\t\x0b\x0c\r", "a b c d e f g h"]
    return texts + [prose(7, 30) + " " + prose(8, 8) + " mid " + prose(8, 8), "one two three four five six seven " * 2]


def test_measures_and_verdicts_equal_brute_force(documents, prose):
    texts = _texts(prose)
    rows = {r["doc_id"]: r for r in rule_verdicts(documents(list(enumerate(texts))).repartition(3), measures=MEASURES).collect()}
    assert {i: tuple(r[m] for m in MEASURES) for i, r in rows.items()} == dict(enumerate(map(_measures, texts)))
    rejecting = {i: {rule.name for rule in rule_cascade.RULES if rule.rejects(Text((t or "").encode()))} for i, t in enumerate(texts)}
    assert all((rows[i]["rejected_by"] in names) if names else rows[i]["rejected_by"] is None for i, names in rejecting.items())
    assert any(rejecting.values()) and not all(rejecting.values())


def test_rules_run_by_rejections_per_second_and_stop_early(documents, monkeypatch):
    def slow(text):
        return sum(i * i for i in range(20_000)) < 0 or text.data.startswith(b"s")

    rules = [Rule("slow", slow), Rule("never", lambda t: False), Rule("fast", lambda t: b"f" in t.data)]
    docs = documents([(i, ["sf", "s", "f", "x"][i % 4]) for i in range(200)])
    assert [p["rule"] for p in rule_profile(docs, rules)] == ["fast", "slow", "never"]
    found = {r["doc_id"] % 4: r["rejected_by"] for r in rule_verdicts(docs, rules).collect()}
    assert found == {0: "fast", 1: "slow", 2: "fast", 3: None}
    # A document that the first rule rejects never meets the second, which would fail on it.
    monkeypatch.setattr(rule_cascade, "rule_profile", lambda *_: [{"rule": "fast"}, {"rule": "strict"}])
    strict = Rule("strict", lambda t: 1 // (b"f" not in t.data) > 1)
    assert rule_verdicts(docs, [strict, rules[2]]).where("rejected_by is null").count() == 100


@pytest.mark.parametrize("rows", [[], [(None, None), (1, ""), (1, "")]])
def test_small_tables(documents, rows):
    docs = documents(rows or [(1, "")]).limit(len(rows))
    found = rule_verdicts(docs, measures=["n_words"])
    assert found.columns == ["doc_id", "rejected_by", "n_words"]
    assert found.where("rejected_by = 'too few words'").count() == len(rows)
