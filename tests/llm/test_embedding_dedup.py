"""Links and components of embeddings against brute force."""

import numpy as np

from ratepanel.llm.embedding_dedup import near_duplicates


def test_matches_brute_force_with_large_groups_and_odd_rows(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(500, 16))
    family = base[0] + rng.normal(size=(120, 16)) * 0.03
    vectors = np.vstack([base, base[:60] + rng.normal(size=(60, 16)) * 0.05, family, base[3:4], base[3:4], 2 * base[3:4]])
    vectors = vectors.astype("f4")
    rows = [(i, v.tolist(), i % 3 if i < 400 else 0) for i, v in enumerate(vectors)]
    odd = [(9000, None, 0), (9001, [0.0] * 16, 0), (9002, [None] + [1.0] * 15, 0), (9003, [float("nan")] * 16, 0),
           (9004, vectors[3].tolist(), None), (9005, [1.0, 2.0], 0), (9006, [2.0, 4.0], 0), (9007, [], 0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicates(df).collect()}

    unit = vectors.astype("f8") / np.linalg.norm(vectors.astype("f8"), axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    close = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(close, False)
    low = np.arange(len(rows))
    while True:
        following = np.minimum(low, np.where(close, low, len(rows)).min(1))
        if (following == low).all():
            break
        low = following
    for i in range(len(rows)):
        assert got[i] == (close[i].sum(), low[i], low[i] == i)
    for i in (9000, 9001, 9002, 9003, 9004, 9007):
        assert got[i] == (0, i, True)
    assert got[9005] == (1, 9005, True) and got[9006] == (1, 9005, False)
    assert near_duplicates(df.limit(0)).count() == 0


def test_linked_families_larger_than_a_neighbour_list_are_one_component(spark):
    rng = np.random.default_rng(2)
    first, second = np.eye(16)[0], np.eye(16)[0] * 0.985 + np.eye(16)[1] * (1 - 0.985 ** 2) ** 0.5
    vectors = np.repeat([first, second], 12, axis=0) + rng.normal(size=(24, 16)) * 1e-3
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)],
                               "vec_id long, embedding array<double>, label int")
    assert {(r.n_links, r.component_id) for r in near_duplicates(df).collect()} == {(23, 0)}


def test_rare_pairs_in_a_crowd_are_found(spark):
    rng = np.random.default_rng(3)
    crowd = 2 * np.eye(64)[0] + rng.normal(size=(3000, 64)) * 0.12
    pairs = crowd[:20] + rng.normal(size=(20, 64)) * 0.04
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(np.vstack([crowd, pairs]))],
                               "vec_id long, embedding array<double>, label int")
    unit = np.vstack([crowd, pairs]) / np.linalg.norm(np.vstack([crowd, pairs]), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98).sum(1) - 1
    assert 20 <= links.sum() <= 60
    assert {r.vec_id: r.n_links for r in near_duplicates(df).collect()} == dict(enumerate(links))
