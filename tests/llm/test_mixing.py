"""Targets against direct water-filling; the mix stays close to them and repeats itself."""

import random

import pytest

from ratepanel.llm import mixing


def filled(sizes, weights=(1, 2, 3), limit=3):
    """Share by weight; sources above their limit stop and the rest is shared again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    out, free = {}, set(names)
    while True:
        left = sum(sizes.values()) - sum(out.values())
        rate = left / max(sum(weight[s] for s in free), 1)
        over = {s for s in free if rate * weight[s] > limit * sizes[s]}
        if not over:
            return out | {s: rate * weight[s] if sizes[s] else 0.0 for s in free}
        out |= {s: limit * sizes[s] for s in over}
        free -= over


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 1000, "b": 10, "c": 5, None: 20}, {"a": 7}, {"a": 0, "b": 50, "c": 1},
    {"B": 10, "a": 400, "é": 3, "z": 900, "zz": 2}])
def test_targets(spark, sizes):
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.targets(df).collect()}
    assert got == pytest.approx(filled(sizes))


@pytest.mark.parametrize("group_rows", [mixing.GROUP_ROWS, 8])
def test_mix_is_close_whole_and_repeatable(spark, monkeypatch, group_rows):
    monkeypatch.setattr(mixing, "GROUP_ROWS", group_rows)
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(1, 60), rng.choice(["a", "a", "a", "b", "c", None]), 1) for i in range(600)]
    rows += [(1000, None, "a", 2), (1001, " \n", "b", 2), (None, "x y", "c", 3), (7, "x y", "c", 3), (7, "x y", "c", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    taken = mixing.mixed(docs)[1].collect()
    assert len(taken) == len(rows)
    for size in {r.source_size for r in taken}:
        own = [r for r in taken if r.source_size == size]
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 60
    assert all(0 <= r.copies <= 3 and (r.size or not r.copies) for r in taken)
    assert sorted(map(tuple, mixing.mixed(docs)[1].drop("row").collect()), key=str) \
        == sorted((tuple(r)[1:] for r in taken), key=str)
    mix = mixing.repeat_to_weights(docs)
    assert mix.columns == docs.columns and mix.count() == sum(r.copies for r in taken)
    assert mixing.repeat_to_weights(docs.limit(0)).count() == 0


def test_rows_without_id_trade_in_groups_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP_ROWS", 50)
    groups, trade = [], mixing._settled_groups

    def watched(undecided, *arguments):
        groups.append(undecided.groupBy("source", "branch").count().agg({"count": "max"}).first()[0])
        return trade(undecided, *arguments)

    monkeypatch.setattr(mixing, "_settled_groups", watched)
    docs = spark.createDataFrame([(None, f"word {i}", "ab"[i % 2]) for i in range(2_000)],
                                 "doc_id long, text string, source string")
    assert mixing.mixed(docs)[1].count() == 2_000
    assert max(groups) < 150
