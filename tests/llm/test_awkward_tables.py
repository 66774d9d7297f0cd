"""Empty tables, and columns named like those that the operators work with."""

import numpy as np
import pytest

from fieldsurvey.llm.line_dedup import remove_repeated_runs
from fieldsurvey.llm.neighbours import nearest_neighbours
from fieldsurvey.llm.packing import Capacities, packing_plan
from fieldsurvey.llm.queries import nearest_vectors
from fieldsurvey.llm.sharding import hypergeometric, shuffle_into_shards


def test_line_dedup_keeps_columns_of_any_name(spark):
    names = ["gone", "_key", "key", "own", "d", "h", "at"]
    text = "one line\ntwo lines\nthree lines\n"
    docs = spark.createDataFrame([(k, text + str(k), *range(k, k + 7)) for k in (1, 2)], ["doc_id", "text", *names])
    got = sorted(remove_repeated_runs(docs).collect(), key=lambda r: r["doc_id"])
    assert [r["text"] for r in got] == [text + "1", "2"]
    assert [[r[n] for n in names] for r in got] == [list(range(k, k + 7)) for k in (1, 2)]
    assert remove_repeated_runs(docs.limit(0)).count() == 0


def test_shards_keep_columns_of_any_name(spark):
    names = ["_order", "_at", "_part", "_ends", "_bucket", "_first", "row", "count"]
    docs = spark.createDataFrame([(k, *range(k, k + 8)) for k in range(100)], ["doc_id", *names]).checkpoint()
    got = shuffle_into_shards(docs, 7).collect()
    assert sorted((r["doc_id"], *(r[n] for n in names)) for r in got) == [(k, *range(k, k + 8)) for k in range(100)]
    assert len({(r["shard"], r["slot"]) for r in got}) == 100
    assert shuffle_into_shards(docs.limit(0)).count() == 0


@pytest.mark.parametrize("good, bad, drawn", [(30, 50, 20), (5, 3, 7), (400, 6000, 900)])
def test_draws_follow_the_law_of_drawing_without_replacement(good, bad, drawn):
    random = np.random.default_rng(5)
    own = np.array([hypergeometric(random, good, bad, drawn) for _ in range(20_000)])
    numpy_own = random.hypergeometric(good, bad, drawn, 20_000)
    top = max(own.max(), numpy_own.max()) + 1
    apart = np.cumsum(np.bincount(own, minlength=top) - np.bincount(numpy_own, minlength=top)) / 20_000
    assert np.abs(apart).max() < 0.02
    large = [hypergeometric(random, 10 ** 12, 15 * 10 ** 12, 50_000) for _ in range(2000)]
    assert abs(np.mean(large) - 3125) < 6 and abs(np.std(large) - 54.1) < 4


def test_no_vectors_have_no_neighbours(spark, tmp_path):
    schema = "id long, vector array<double>"
    for rows in ([], [(1, None), (2, [0.0, 0.0]), (3, [1.0, None])]):
        vectors = spark.createDataFrame(rows, schema)
        assert nearest_neighbours(vectors, vectors).count() == 0
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert nearest_vectors(spark, str(tmp_path)).count() == 0


def test_packing_equals_a_direct_best_fit():
    random = np.random.default_rng(2)
    for _ in range(30):
        lengths = random.integers(1, 65, 200)
        rooms = []
        for length in sorted(lengths.tolist(), reverse=True):
            fitting = [k for k, room in enumerate(rooms) if room >= length]
            if fitting:
                rooms[min(fitting, key=lambda k: rooms[k])] -= length
            else:
                rooms.append(64 - length)
        counts = dict(zip(*(a.tolist() for a in np.unique(lengths, return_counts=True))))
        plan = packing_plan(counts, 64)
        used = {}
        for length in counts:
            rows = plan[plan[:, 0] == length]
            rows = rows[np.argsort(rows[:, 1])]
            for rank in range(counts[length]):
                _, start, per, first, _ = rows[np.searchsorted(rows[:, 1], rank, side="right") - 1]
                sequence = first + (rank - start) // per
                used[sequence] = used.get(sequence, 0) + length
        assert len(used) == len(rooms) and max(used.values()) <= 64


def test_tightest_open_capacity():
    tree = Capacities(100)
    for room in (7, 30, 31, 100):
        tree.set(room, True)
    assert [tree.tightest(n) for n in (1, 7, 8, 31, 32, 100)] == [7, 7, 30, 31, 100, 100]
    tree.set(100, False)
    assert tree.tightest(32) is None
