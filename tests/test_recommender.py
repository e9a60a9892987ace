"""The ALS recommender: error laws, ranking laws and the saved model."""

from tessera.models import recommender as M
from tessera.plans import ratings as R


def test_evaluation_beats_the_mean(spark, sf01):
    r = M.als_evaluation(spark, sf01).collect()[0]
    assert r.test_pairs > 0
    assert 0 <= r.false_positives <= r.test_pairs
    assert r.mae < r.baseline_mae


def test_recommendations_for_all_users(spark, sf001):
    recs = M.als_recommend_all_users(spark, sf001).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r.user_id, []).append(r)
    train, _ = M.train_side(spark, sf001)
    users = {r.user_id for r in train.select("user_id").distinct().collect()}
    movies = train.select("product").distinct().count()
    assert set(by_user) == users
    for rows in by_user.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, min(10, movies) + 1))
        assert len({r.product for r in rows}) == len(rows)
        scores = [r.score for r in rows]
        assert all(a >= b for a, b in zip(scores, scores[1:]))


def test_saved_model_is_reused(spark, sf001, scratch):
    folder = f"{scratch}/model"
    first = M.als_recommendations(spark, sf001, user_id=1, model_dir=folder).collect()
    assert 1 <= len(first) <= 10
    scores = [r.score for r in first]
    assert scores == sorted(scores, reverse=True)
    again = M.als_recommendations(spark, sf001, user_id=1, model_dir=folder).collect()
    assert [(r.product, round(r.score, 9)) for r in again] == \
        [(r.product, round(r.score, 9)) for r in first]
    assert M.als_recommendations(spark, sf001, user_id=-1, model_dir=folder).count() == 0


def test_split_sides_are_disjoint_and_complete(spark, sf001):
    df = R.ratings(spark, sf001)
    train, test = R.split_ratings(df)
    assert train.count() + test.count() == df.count()
    assert train.join(test, ["user_id", "product"], "left_semi").count() == 0


def test_listed_misses_match_the_evaluation_count(spark, sf01):
    misses = M.als_false_positives(spark, sf01).collect()
    assert all(r.rating <= 1.0 and r.prediction >= 4.0 for r in misses)
    assert len(misses) == M.als_evaluation(spark, sf01).collect()[0].false_positives


def test_selection_saves_the_best_model_of_all_ratings(spark, sf01, scratch):
    rows = M.als_model_selection(spark, sf01, model_dir=f"{scratch}/model").collect()
    assert sorted((r.rank, r.regularisation) for r in rows) == [(10, 0.01), (10, 0.1), (20, 0.01), (20, 0.1)]
    assert len({(r.test_pairs, r.baseline_mae) for r in rows}) == 1 and rows[0].test_pairs > 0
    best, = (r for r in rows if r.chosen)
    assert best.mae == min(r.mae for r in rows) < best.baseline_mae
    model = M.ALSModel.load(f"{scratch}/model")
    everyone = R.ratings(spark, sf01)
    assert model.rank == best.rank
    assert model.userFactors.count() == everyone.select("user_id").distinct().count()
    assert model.itemFactors.count() == everyone.select("product").distinct().count()
