"""Exact deduplication against a plain-Python reading of the rule."""

import hashlib
import re

import pytest

from ratepanel.llm.exact_dedup import directory, drop_copies, duplicate_groups

SCHEMA = "doc_id long, text string, key string, row int"
ROWS = [
    (5, "a b  c", "x", 1), (3, "abc", "x", 1), (9, "a\tb\nc ", "y", 2), (4, "a b  c", None, 3),
    (1, None, None, None), (2, "", "z", 0), (7, " \n", "z", 0), (8, "Abc", "q", 1),
    (10, "a bc", "q", 1), (None, "solo", "q", 1), (11, "solo", "q", 1), (12, "twin", "q", 1), (12, "twin", "q", 1),
    (13, "long " * 50_000, None, 1), (14, "long" * 50_000, None, 1), (15, "\U0001f600 é", None, 1),
]


def expected(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((doc_id, text or ""))
    out = []
    for plain, members in groups.items():
        best = min(members, key=lambda m: (-len(m[1]), m[0] is None, m[0] or 0))
        out += [(m[0], best[0], len(members), hashlib.sha256(plain.encode()).hexdigest()) for m in members]
    return sorted(out, key=repr), len(groups)


@pytest.mark.parametrize("key_bits, capacity", [(63, 1_000_000), (2, 1), (0, 1)])
def test_groups_match_rule_even_when_keys_collide(spark, key_bits, capacity):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    _, groups = duplicate_groups(docs, capacity=capacity, key_bits=key_bits)
    got = groups.collect()
    want, n_groups = expected(ROWS)
    assert sorted(((g.doc_id, g.keep_id, g.group_size, g.text_sha256) for g in got), key=repr) == want
    kept = [g for g in got if g.kept]
    assert len(kept) == n_groups and all(g.doc_id == g.keep_id for g in kept)


def test_one_row_of_each_group_stays_whole(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    rows = {tuple(r) for r in kept.collect()}
    assert rows <= set(ROWS) and kept.count() == expected(ROWS)[1]
    # Six code points each: the smaller doc_id stays.
    assert (4, "a b  c", None, 3) in rows and (9, "a\tb\nc ", "y", 2) not in rows


def test_empty_table(spark):
    assert drop_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_directory_doubles_only_where_buckets_overflow(spark):
    # 8 keys in the lowest cells, one in the highest: only the low half is split further.
    keys = spark.createDataFrame([(k << 51,) for k in range(8)] + [((1 << 63) - 1,)], "key long")
    buckets = {r.cell: r.bucket for r in directory(keys, capacity=2, max_depth=12).collect()}
    assert [buckets[c] for c in range(8)] == [0, 0, 2, 2, 4, 4, 6, 6]
    assert buckets[4095] == 2048
