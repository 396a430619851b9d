"""All texts here are made up for the tests."""

import random
import re

import numpy as np
import pytest

from meterline.llm import rules

WORDS = [a + b + c for a in ("ba", "ce", "di", "fo", "gu", "ha") for b in ("n", "rt", "l", "st", "m") for c in ("", "a", "een", "oru")]
ODD_TEXTS = [None, "", " \n\t ", "one", "a b c a b c", "x x x x", "a b c d\n\nb c d\na b c d\n \n ", "é ü ß\x1fa # $|<", "\nq\nq\nq",
             " ".join(["go on now"] * 40)]


def prose(n, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = text.split("\n")
    again = [i for i, line in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", line) and line in lines[:i]]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(again), len(inside)


@pytest.mark.parametrize("slice_size", [3, 1_000_000])
def test_counts_of_whole_texts(monkeypatch, slice_size):
    cut = rules._slices
    monkeypatch.setattr(rules, "_slices", lambda text: cut(text, slice_size))
    for text in [*ODD_TEXTS, prose(300, 1), prose(20, 2) + "\n" + prose(20, 2)]:
        assert rules.rule_counts(text)[:5] == plain_counts(text), text


def test_isolation_forest_finds_the_outliers():
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.normal(0, 1, (600, 3)), rng.normal(7, 1, (12, 3))])
    scores = rules.fit_forest(x).scores(x)
    assert scores[600:].min() > np.quantile(scores[:600], 0.99)
    # Equal rows cannot be split, and one row alone is as usual as any.
    assert len(set(rules.fit_forest(np.ones((50, 2))).scores(np.ones((5, 2))))) == 1
    assert np.isfinite(rules.fit_forest(np.zeros((0, 2))).scores(np.ones((5, 2)))).all()


def test_calibration_keeps_good_rows():
    scores, good = np.array([0.3, 0.4, 0.5, 0.5, 0.8, 0.9]), np.array([True, True, True, True, False, False])
    assert 0.5 < rules.calibrate(scores, good) < 0.8
    assert rules.calibrate(scores, np.ones(6, bool)) == rules.calibrate(np.zeros(0), np.zeros(0, bool)) == 1.0


def test_junk_is_dropped_and_prose_kept(spark):
    junk = [" ".join(w.upper() + "!!$$" for w in prose(80, s).split()) for s in range(30)]
    texts = [prose(100 + s * 37 % 101, s) for s in range(300)] + junk + ODD_TEXTS
    # Further columns bear names that the operator uses itself.
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, kept string, n_words int")
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(0, 330, 2)] + [(0, 1), (1, None)], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in rules.judge_documents(docs, labels).collect()}
    assert len(got) == len(texts)
    assert np.mean([got[i]["kept"] for i in range(300)]) > 0.97
    assert not any(got[i]["kept"] for i in range(300, 330))
    for i, text in enumerate(texts):
        n_words, _, _, _, n_repeat = plain_counts(text)
        assert got[i]["base_failed"] == (n_words < 50 or 100 * n_repeat > 50 * n_words)
    # Without labels only the fixed rules decide; without documents there is nothing to judge.
    assert all(r["kept"] != r["base_failed"] for r in rules.judge_documents(docs, labels.limit(0)).collect())
    assert rules.judge_documents(docs.limit(0), labels).count() == 0


def test_paths_and_threshold_count_all_rows():
    rng = np.random.default_rng(5)
    x = rng.normal(0, 1, (5000, 2))
    forest = rules.fit_forest(x[:300], trees=20)
    ends = np.array([np.bincount(tree, minlength=forest.feature.shape[1]) for tree in forest.leaves(x).T])
    assert (ends.sum(axis=1) == 5000).all()
    # A second crowd where the drawn rows had few makes that place usual.
    crowd = np.full((20_000, 2), 3.0)
    more = ends + np.array([np.bincount(tree, minlength=ends.shape[1]) for tree in forest.leaves(crowd).T])
    assert forest.weighed(more).scores(crowd[:1])[0] < forest.weighed(ends).scores(crowd[:1])[0]
    scores, good, rows = np.array([0.3, 0.5, 0.8]), np.array([True, True, False]), np.array([5, 1, 9])
    assert rules.calibrate(scores, good, rows=rows) == rules.calibrate(np.repeat(scores, rows), np.repeat(good, rows))
