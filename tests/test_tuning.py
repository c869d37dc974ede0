"""Choice of the rating predictor's setting, and cluster membership row by row."""

from __future__ import annotations

import hashlib

from tessera.operators import recommend
from tessera.operators.recommend import evaluate_recommender, few_blocks, tune
from tessera.plans import movies


def test_best_validated_setting_is_tested_once(spark, data_root):
    split = movies.split_ratings(spark, str(data_root / "sf0.001")).cache()
    rows = tune(split, ranks=(2, 5), regs=(0.3,)).collect()
    assert [(r.rank, r.regularisation) for r in rows] == [(2, 0.3), (5, 0.3)]
    best = min(rows, key=lambda r: (r.validation_mse, r.rank, r.regularisation))
    assert [r for r in rows if r.chosen] == [best] == [r for r in rows if r.test_mse is not None]
    again = evaluate_recommender(split, best.rank, reg=best.regularisation).first()
    assert abs(again.mse - best.test_mse) < 0.05 * again.mse
    train = [(r.user_id, r.movie_id) for r in split.where("is_train").collect()]
    held = [p for p in train if hashlib.md5(f"{p[0]}:{p[1]}:54321".encode()).hexdigest() < "3333"]
    fitted = set(train) - set(held)
    users, items = {u for u, _ in fitted}, {m for _, m in fitted}
    assert {r.n_scored for r in rows} == {sum(u in users and m in items for u, m in held)}


def test_tuning_sends_factors_to_few_blocks(spark, monkeypatch):
    blocks = []

    def noting_blocks(model, pairs, predict=recommend.predict):
        blocks.append((model.rank, model.userFactors.rdd.getNumPartitions(), model.itemFactors.rdd.getNumPartitions()))
        return predict(model, pairs)

    monkeypatch.setattr(recommend, "predict", noting_blocks)
    split = spark.createDataFrame([(u, m, float(1 + u * m % 5), (u + m) % 3 > 0) for u in range(30) for m in range(20)],
                                  "user_id long, movie_id long, rating double, is_train boolean")
    rows = tune(split, ranks=(2, 1), regs=(0.1, 0.3)).collect()
    assert [(r.rank, r.regularisation) for r in rows] == [(2, 0.1), (2, 0.3), (1, 0.1), (1, 0.3)]
    chosen = next(r.rank for r in rows if r.chosen)
    assert sorted(blocks) == sorted([(r, 2, 2) for r in (1, 1, 2, 2, chosen)])


def test_blocks_grow_in_number_rather_than_size():
    most = recommend.RATINGS_PER_BLOCK
    assert [few_blocks(n) for n in (0, 1, 2 * most, 2 * most + 1, 30 * most)] == [2, 2, 2, 3, 30]


def test_every_valid_vector_is_in_one_cluster(spark, data_root):
    folder = str(data_root / "sf0.001")
    found = {r.movie_id: r.cluster for r in movies.cluster_membership(spark, folder).collect()}
    lists = {m: r.cluster for r in movies.cluster_members(spark, folder).collect() for m in r.members}
    assert found and found == lists
