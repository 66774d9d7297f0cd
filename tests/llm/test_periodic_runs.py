"""Periodic runs compared with a direct search by period."""

import random

import numpy as np

from fieldsurvey.llm.periodic_runs import collapse_runs, find_runs, lyndon_groups


def direct_runs(words, shortest, copies):
    """Try every period; of equal stretches the smallest period counts."""
    found = {}
    for period in range(1, len(words) // copies + 1):
        place = 0
        while place + period < len(words):
            end = place
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > place and end - place + period >= max(shortest, copies * period):
                found.setdefault((place, end - place + period), period)
            place = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def _sequence(pick, size):
    """Few different words, often with a periodic end."""
    words = [pick.randrange(pick.choice([1, 2, 3, 6])) for _ in range(size)]
    if pick.random() < 0.7:
        at = pick.randrange(size)
        period = 1 + pick.randrange(max(1, (size - at) // 3))
        words = [words[at + (k - at) % period] if k >= at and at + period <= size else w for k, w in enumerate(words)]
    return words


def test_longest_lyndon_words():
    pick = random.Random(1)
    for _ in range(300):
        words = _sequence(pick, pick.randrange(1, 30))
        length, group = lyndon_groups(words, max(words) + 1)
        n = len(words)
        assert length == [next((j for j in range(i + 1, n) if words[j:] < words[i:]), n) - i for i in range(n)]
        own = [tuple(words[i:i + length[i]]) for i in range(n)]
        assert all((own[i] == own[j]) == (group[i] == group[j]) for i in range(n) for j in range(n))


def test_runs_of_sequences():
    pick = random.Random(2)
    for _ in range(400):
        words = _sequence(pick, pick.randrange(1, 70))
        for shortest in (3, 9, 24):
            assert find_runs(np.array(words, np.uint64), shortest, 3) == direct_runs(words, shortest, 3)


def test_runs_and_texts_of_documents(spark):
    pick = random.Random(4)
    names = ["Tide", "tide", "é", "a", "zz,", "b"]
    texts = [None, "", " \t ", "a " * 30, "\n a b c"]
    texts += [pick.choice([" ", "\n", " \t "]).join(names[w] for w in _sequence(pick, pick.randrange(1, 90))) for _ in range(200)]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, runs int").repartition(2)
    found = 0
    for row in collapse_runs(docs).collect():
        text = texts[row["doc_id"]] or ""
        words = text.translate(dict.fromkeys(range(9, 14), " ")).split(" ")
        words = [w for w in words if w]
        runs = direct_runs(words, 24, 3)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in row["runs"]] == runs and row["n_words"] == len(words)
        assert row["text"] == " ".join(w for k, w in enumerate(words) if k not in gone)
        found += len(runs)
    assert found > 50


def test_null_ids_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, "x " * 24), (1, "x " * 24), (1, "x " * 24)], "doc_id long, text string")
    got = collapse_runs(docs).collect()
    assert [(row["text"], len(row["runs"])) for row in got] == [("x", 1)] * 3
    assert collapse_runs(docs.limit(0)).count() == 0
