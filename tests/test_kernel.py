"""The kernel predictor against hand-computed values and its laws."""

import math

import numpy as np
import pandas as pd
import pytest

from contextcast.operators import kernel as K


def ctx_frame(rows, n_estimators=1, seed=42):
    """Collected-context rows (key, x..., y) as ``collect_context`` returns them."""
    import hashlib

    out = []
    for key, *xs, y in rows:
        digests = [hashlib.md5(f"{seed}:member:{e}:{key}".encode()).hexdigest()
                   for e in range(1, n_estimators + 1)]
        rec = {"_key": key, "_y": y, "_members": digests}
        rec.update({f"_x{i}": x for i, x in enumerate(xs)})
        out.append(rec)
    return pd.DataFrame(out)


def brute(model, q):
    """Direct restatement of the rule for one query and the whole context."""
    keep = model.std > 0
    z = lambda x: (np.asarray(x)[keep] - model.mean[keep]) / model.std[keep]
    d = np.array([((z(q) - z(x)) ** 2).sum() for x in model.X])
    w = np.exp(-(d - d.min()) / (2 * model.h ** 2))
    return (w * model.y).sum() / w.sum()


def test_two_rows_hand_computed():
    m = K.model_from_pandas(ctx_frame([(1, 0.0, 1.0), (2, 2.0, 3.0)]), ["a"], 1, 0.5)
    # Standardized context: -1 and +1. A query at 0 is equally far: mean of targets.
    assert m.predict(np.array([[1.0]]))[0] == pytest.approx(2.0)
    # Query at 2 (z = 1): d = (4, 0); w = (exp(-8), 1).
    w = math.exp(-4 / 0.5)
    assert m.predict(np.array([[2.0]]))[0] == pytest.approx((w * 1 + 3) / (w + 1))


def test_matches_brute_force_and_stays_in_target_range():
    rng = np.random.default_rng(7)
    rows = [(i, *rng.normal(size=3), rng.uniform(0, 5)) for i in range(60)]
    m = K.model_from_pandas(ctx_frame(rows), ["a", "b", "c"], 1, 0.5)
    Q = rng.normal(size=(40, 3)) * 3
    got = m.predict(Q)
    want = np.array([brute(m, q) for q in Q])
    assert np.allclose(got, want, rtol=1e-12, atol=1e-12)
    assert got.min() >= m.y.min() - 1e-12 and got.max() <= m.y.max() + 1e-12


def test_far_query_gets_nearest_target_not_nan():
    m = K.model_from_pandas(ctx_frame([(1, 0.0, 1.0), (2, 1.0, 2.0), (3, 2.0, 5.0)]), ["a"], 1, 0.5)
    p = m.predict(np.array([[1e6]]))[0]
    assert p == pytest.approx(5.0)


def test_constant_feature_adds_no_distance():
    rows = [(1, 0.0, 7.0, 1.0), (2, 2.0, 7.0, 3.0)]
    m = K.model_from_pandas(ctx_frame(rows), ["a", "b"], 1, 0.5)
    assert m.std[1] == 0.0
    one = K.model_from_pandas(ctx_frame([(1, 0.0, 1.0), (2, 2.0, 3.0)]), ["a"], 1, 0.5)
    Q = np.array([[0.5, 100.0], [1.7, -3.0]])
    assert np.allclose(m.predict(Q), one.predict(Q[:, :1]))


def test_single_row_context_predicts_its_target():
    m = K.model_from_pandas(ctx_frame([(9, 1.0, 2.0, 4.2)]), ["a", "b"], 1, 0.5)
    assert np.allclose(m.predict(np.array([[0.0, 0.0], [5.0, 9.0]])), 4.2)


def test_ensemble_members_keep_ceil_80_percent_and_average():
    rows = [(i, float(i), float(i % 7)) for i in range(1, 12)]
    m = K.model_from_pandas(ctx_frame(rows, n_estimators=3, seed=5), ["a"], 3, 0.5)
    assert m.members.shape == (3, 11)
    assert (m.members.sum(axis=1) == 9).all()  # ceil(0.8 * 11) = 9
    Q = np.array([[3.3], [8.0]])
    per_member = []
    for e in range(3):
        sub = K.KernelModel(m.features, m.ids[m.members[e]], m.X[m.members[e]], m.y[m.members[e]],
                            m.mean, m.std, np.ones((1, 9), bool), m.h)
        per_member.append(sub.predict(Q))
    assert np.allclose(m.predict(Q), np.mean(per_member, axis=0))


def test_member_whose_rows_are_all_far_does_not_underflow():
    # Member rows far from the query relative to the nearest context row.
    rows = [(1, 0.0, 1.0), (2, 0.01, 2.0), (3, 1000.0, 3.0), (4, 1001.0, 4.0)]
    m = K.model_from_pandas(ctx_frame(rows, n_estimators=2), ["a"], 2, 0.05)
    m.members = np.array([[True, True, False, False], [False, False, True, True]])
    p = m.predict(np.array([[0.0]]))[0]
    assert np.isfinite(p)
    # Member 2's weights relative to the global nearest row are exp(-800):
    # each member must shift by its own nearest row.
    per_member = []
    for keep in m.members:
        sub = K.KernelModel(m.features, m.ids[keep], m.X[keep], m.y[keep], m.mean, m.std,
                            np.ones((1, keep.sum()), bool), m.h)
        per_member.append(brute(sub, [0.0]))
    assert p == pytest.approx(np.mean(per_member), rel=1e-12)
    assert per_member[1] > 3.0


def test_class_probabilities_sum_to_one_and_ties_resolve():
    frame = ctx_frame([(1, 0.0, 0.0), (2, 2.0, 0.0)])
    frame["_label"] = ["mid", "low"]
    m = K.model_from_pandas(frame, ["a"], 1, 0.5)
    P = m.class_probabilities(np.array([[1.0], [0.0]]))
    assert list(m.classes) == ["low", "mid"]
    assert np.allclose(P.sum(axis=1), 1.0)
    assert np.allclose(P[0], [0.5, 0.5])


def test_top_weights_break_ties_by_smaller_key():
    m = K.model_from_pandas(ctx_frame([(30, 1.0, 1.0), (10, 1.0, 2.0), (20, 5.0, 3.0)]), ["a"], 1, 0.5)
    idx, w = m.top_weights(np.array([[1.0]]), 2)
    assert list(m.ids[idx[0]]) == [10, 30]
    assert w[0, 0] == pytest.approx(w[0, 1])


def test_nearest_rows_with_whole_context_is_exact():
    rng = np.random.default_rng(3)
    rows = [(i, *rng.normal(size=2), rng.uniform(0, 5)) for i in range(30)]
    m = K.model_from_pandas(ctx_frame(rows), ["a", "b"], 1, 0.5)
    Q = rng.normal(size=(10, 2))
    assert np.allclose(m.predict_nearest(Q, 30), m.predict(Q))


def test_empty_context_is_an_error():
    with pytest.raises(K.ContextError):
        K.model_from_pandas(ctx_frame([]).reindex(columns=["_key", "_y", "_members", "_x0"]), ["a"])


def test_spark_scoring_independent_of_partitioning_and_marks_bad_rows(spark):
    rows = [(i, float(i % 5), float((i * 7) % 11), 1.0 + i / 10.0) for i in range(1, 41)]
    ctx = spark.createDataFrame(rows, "block_id long, a double, b double, y double")
    model = K.fit(ctx, ["a", "b"], "y", "block_id", n_estimators=2, seed=1)
    # Made-up query rows, including null, NaN, infinite and negative features.
    queries = [(1, 1.0, 2.0), (2, None, 1.0), (3, float("nan"), 1.0), (4, float("inf"), 1.0),
               (5, -1.0, 3.0), (6, 4.0, 10.0), (7, 0.0, 0.0)]
    q = spark.createDataFrame(queries, "id long, a double, b double")
    one = {r["id"]: r["prediction"] for r in K.predict(model, q.coalesce(1)).collect()}
    many = {r["id"]: r["prediction"] for r in K.predict(model, q.repartition(5)).collect()}
    assert one == many
    assert one[2] is None and one[3] is None and one[4] is None and one[5] is None
    direct = model.predict(np.array([[1.0, 2.0], [4.0, 10.0], [0.0, 0.0]]))
    assert np.allclose([one[1], one[6], one[7]], direct)


def test_oversized_context_is_refused(spark):
    ctx = spark.createDataFrame([(i, float(i), 1.0) for i in range(20)], "block_id long, a double, y double")
    with pytest.raises(K.ContextError):
        K.fit(ctx, ["a"], "y", max_rows=10)


def test_per_task_cogroup_path_equals_collected_path(spark):
    from pyspark.sql import functions as F

    # One hot task with most rows, a few small tasks, a task without context
    # and a null task (made-up rows).
    rows = []
    for i in range(600):
        task = "hot" if i % 10 < 7 else f"t{i % 3}"
        rows.append((i, task, float(i % 17), float((i * 7) % 23), 1.0 + (i % 13) / 3.0))
    rows += [(1002, "no_context", 1.0, 2.0, 1.0), (1001, None, 1.0, 2.0, 1.0)]
    df = spark.createDataFrame(rows, "block_id long, task string, a double, b double, y double")
    ctx = df.where((F.col("block_id") % 5 == 0) & (F.col("task") != "no_context"))
    queries = df.where(F.col("block_id") % 5 != 0)
    small = K.predict_by_task(queries, ctx, "task", "block_id", ["a", "b"], "y", n_estimators=2, seed=3)
    big = K.predict_by_task(queries, ctx, "task", "block_id", ["a", "b"], "y", n_estimators=2, seed=3,
                            max_rows=10, rows_per_group=50)
    a = {r["block_id"]: r["prediction"] for r in small.collect()}
    b = {r["block_id"]: r["prediction"] for r in big.collect()}
    assert a.keys() == b.keys() and len(a) == queries.count()
    assert a[1002] is None and b[1002] is None and a[1001] is None and b[1001] is None
    assert all((a[k] is None and b[k] is None) or abs(a[k] - b[k]) < 1e-12 for k in a)


def test_nearest_index_with_all_lists_probed_equals_exact_top_k():
    from contextcast.operators.nearest import build_index

    rng = np.random.default_rng(11)
    rows = [(i, *rng.normal(size=3), rng.uniform(0, 5)) for i in range(400)]
    m = K.model_from_pandas(ctx_frame(rows), ["a", "b", "c"], 1, 0.5)
    index = build_index(m, k=16, n_probe=1000)
    Q = rng.normal(size=(50, 3))
    assert np.allclose(index.predict(Q), m.predict_nearest(Q, 16), rtol=1e-12, atol=1e-12)
    coarse = build_index(m, k=16, n_probe=3)
    assert np.abs(coarse.predict(Q) - m.predict_nearest(Q, 16)).mean() < 0.1
