"""Every word has exactly one place, and no sequence overflows or repeats a text."""

import random
from collections import Counter, defaultdict

from ratepanel.llm.packing import best_fit, packed


def test_pieces_cover_texts_without_conflicts(spark):
    rng = random.Random(6)
    rows = [(i, f"t{i} " + "w " * rng.randint(0, 90), rng.choice(["hot", "hot", "b", "c", None]), "x") for i in range(400)]
    rows += [(1000 + i, "the same text " * 5, "hot", "x") for i in range(50)] + [(5, "again", "b", "x")] * 3
    rows += [(2000, None, None, None), (2001, "", "b", None), (2002, "long " * 1_234, "b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, words string")
    pieces = packed(docs, capacity=100).collect()
    words = Counter()
    for p in pieces:
        words[p.doc_id] += p.words
    expected = Counter()
    for doc_id, text, *_ in rows:
        expected[doc_id] += len((text or "").split())
    assert words == expected
    bins = defaultdict(list)
    for p in pieces:
        assert (p.sequence_id is None) == (p.words == 0)
        if p.words:
            bins[p.sequence_id].append(p)
    texts = {doc_id: text for doc_id, text, *_ in rows}
    for own in bins.values():
        own.sort(key=lambda p: p.position)
        assert own[0].position == 0 and sum(p.words for p in own) <= 100
        assert all(a.position + a.words == b.position for a, b in zip(own, own[1:]))
        assert len({texts[p.doc_id] for p in own}) == len(own)
    assert packed(docs.limit(0)).count() == 0


def test_search_continues_past_incompatible_bins():
    # The tightest bin holds the same cluster, so the piece goes to the next roomier one.
    assert best_fit([(70, 0, 0), (50, 1, 1), (20, 2, 0)], 100) == [(0, 0), (1, 0), (1, 50)]
    # A source that fills half of a bin is not let in again.
    assert best_fit([(60, 0, 0), (30, 0, 1), (30, 1, 2)], 100) == [(0, 0), (1, 0), (0, 60)]


def test_pieces_of_one_source_stay_within_half_a_sequence():
    assert best_fit([(1_023, 0, 0), (1_023, 0, 1)], 2_048) == [(0, 0), (1, 0)]
    rng = random.Random(8)
    pieces = sorted(((rng.randint(1, 100), rng.choice([0, 0, 1, 2]), n) for n in range(500)), reverse=True)
    filled = defaultdict(list)
    for (size, source, _), (sequence, _) in zip(pieces, best_fit(pieces, 100)):
        filled[sequence, source].append(size)
    assert all(len(sizes) == 1 or sum(sizes) <= 50 for sizes in filled.values())
