"""Split, scaling, percentiles, both detectors, fusion and reports."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lookout.operators import autoencoder as AE
from lookout.operators import forest as IF
from lookout.operators.features import weekly_feature_table, domain_features
from lookout.operators.fusion import anomaly_rate, fuse, fuse_subsets
from lookout.operators.prepare import SPLIT_USER_WEEKS_SQL, assign_split, check_split_sizes, standardize
from lookout.operators.quantiles import exact_percentile
from lookout.operators.reports import count_grid, histogram, top_by
from lookout.operators.scoring import validation_thresholds
from lookout.plans import detection
from lookout.sources.tables import read_sources
from tests.conftest import assert_same_rows, data_dir, duck


# --------------------------------------------------------------------------- split


@pytest.fixture(scope="module")
def weekly(spark):
    base = data_dir("sf0.01")
    return weekly_feature_table(domain_features(read_sources(spark, base))), duck(base)


def test_split_matches_sql_and_sizes(weekly):
    wk, con = weekly
    split = assign_split(wk)
    assert_same_rows(split.select("domain", "user", "week", "split"), SPLIT_USER_WEEKS_SQL, con)
    sizes = check_split_sizes(split)
    for d, s in sizes.items():
        n = sum(s.values())
        assert s["train"] == math.floor(0.8 * n) and s["validation"] == math.floor(0.1 * n)


def test_split_ignores_partitioning(weekly):
    wk, _ = weekly
    a = {(r.domain, r.user, r.week): r.split for r in assign_split(wk).collect()}
    b = {(r.domain, r.user, r.week): r.split for r in assign_split(wk.repartition(13).sortWithinPartitions("user")).collect()}
    assert a == b


def test_split_small_domain_fails(spark):
    rows = [("CERT", f"u{i}", None, f"u{i}|x", [1.0]) for i in range(9)]
    df = spark.createDataFrame(rows, "domain string, user string, week date, key string, features array<double>")
    with pytest.raises(ValueError, match="CERT"):
        check_split_sizes(assign_split(df))


# --------------------------------------------------------------------------- scaling and percentiles


def test_scaler_hand_worked(spark):
    rows = [("D", f"u{i}", [float(x), 5.0]) for i, x in enumerate([1, 2, 3, 4, 10])]
    df = spark.createDataFrame(rows, "domain string, user string, features array<double>")
    z = {r.user: r.z for r in standardize(df).collect()}
    assert math.isclose(z["u0"][0], (1 - 4) / math.sqrt(10))
    assert math.isclose(z["u4"][0], (10 - 4) / math.sqrt(10))
    assert all(v[1] == 0.0 for v in z.values())


def test_exact_percentile_matches_numpy(spark):
    rng = np.random.default_rng(7)
    vals = {"A": [1.0, 2.0, 3.0, 4.0, 10.0], "B": list(rng.normal(size=3001)), "C": [2.0] * 500 + list(rng.random(40))}
    vals["D"] = list(np.round(rng.random(2000), 2))  # many ties
    rows = [(g, float(v)) for g, vs in vals.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r.g: (r.n, r.thr) for r in exact_percentile(df, "g", "v", 0.95, buckets=16).collect()}
    assert got["A"] == (5, pytest.approx(8.8))
    for g, vs in vals.items():
        assert got[g][0] == len(vs)
        assert got[g][1] == pytest.approx(float(np.percentile(vs, 95)), abs=1e-12)


# --------------------------------------------------------------------------- autoencoder


def test_gradient_matches_finite_differences():
    sizes = AE.layer_sizes(3)
    theta = AE.init_params(sizes, 1)
    x = np.random.default_rng(2).normal(size=(7, 3))
    _, g = AE.loss_and_grad(theta, sizes, x)
    eps = 1e-6
    for i in np.random.default_rng(3).choice(len(theta), 25, replace=False):
        t1, t2 = theta.copy(), theta.copy()
        t1[i] += eps
        t2[i] -= eps
        num = (AE.loss_and_grad(t1, sizes, x)[0] - AE.loss_and_grad(t2, sizes, x)[0]) / (2 * eps)
        assert num == pytest.approx(g[i], rel=1e-4, abs=1e-8)


def test_zero_weights_error_is_mean_square():
    sizes = AE.layer_sizes(4)
    x = np.random.default_rng(0).normal(size=(5, 4))
    assert np.allclose(AE.row_errors(np.zeros(AE.n_params(sizes)), sizes, x), (x**2).mean(axis=1))
    assert AE.n_params(AE.layer_sizes(9)) == 665
    assert AE.n_params(AE.layer_sizes(6)) == 494
    assert AE.n_params(AE.layer_sizes(3)) == 395


def _correlated(spark, n=2000, outliers=20, seed=5):
    """Seeded correlated rows in two domains plus far outliers marked 'test'."""
    rng = np.random.default_rng(seed)
    rows = []
    for d, dim in (("CERT", 4), ("LANL", 3)):
        base = rng.normal(size=(n, 1))
        x = np.hstack([base + 0.1 * rng.normal(size=(n, 1)) for _ in range(dim)])
        for i in range(n):
            split = "train" if i < 0.8 * n else ("validation" if i < 0.9 * n else "test")
            rows.append((d, f"k{i}", split, i, [float(v) for v in x[i]]))
        for j in range(outliers):
            far = rng.normal(size=dim) * 2 + np.array([6.0, -6.0] * dim)[:dim]
            rows.append((d, f"o{j}", "test", n + j, [float(v) for v in far]))
    return spark.createDataFrame(rows, "domain string, key string, split string, rank long, z array<double>")


def test_autoencoder_learns_and_ranks_outliers(spark):
    df = _correlated(spark)
    counts = {"CERT": 1600, "LANL": 1600}
    cfg = AE.AutoencoderConfig(epochs=15)
    model = AE.train_autoencoders(df, counts, cfg)
    h = model.history
    assert len(h) == 30 and (h["train_loss"] >= 0).all() and (h["val_loss"] >= 0).all()
    for d in counts:
        hd = h[h["domain"] == d].sort_values("epoch")
        assert hd["best"].sum() == 1
        assert hd.loc[hd["best"], "val_loss"].iloc[0] <= hd["val_loss"].iloc[0]
        assert hd["train_loss"].iloc[-1] < hd["train_loss"].iloc[0]
    test = df.where(F.col("split") == "test").collect()
    for d in counts:
        rows = [r for r in test if r.domain == d]
        x = np.array([r.z for r in rows])
        err = AE.row_errors(model.params[d], model.sizes[d], x)
        is_out = np.array([r.key.startswith("o") for r in rows])
        assert err[is_out].min() > np.percentile(err[~is_out], 90)


def test_sharded_training_is_deterministic(spark):
    df = _correlated(spark, n=600, outliers=0)
    cfg = AE.AutoencoderConfig(epochs=3)
    a = AE.train_autoencoders(df, {"CERT": 480, "LANL": 480}, cfg)
    b = AE.train_autoencoders(df.repartition(7), {"CERT": 480, "LANL": 480}, cfg)
    for d in a.params:
        assert np.allclose(a.params[d], b.params[d])


def test_training_does_not_depend_on_the_number_of_tasks(spark):
    df, counts = _correlated(spark, n=600, outliers=0), {"CERT": 480, "LANL": 480}
    one, two, four = (
        AE.train_autoencoders(df, counts, AE.AutoencoderConfig(epochs=3, shard_rows=60, tasks=n)) for n in (1, 2, 4)
    )
    for d in counts:
        assert (one.params[d] == two.params[d]).all() and (one.params[d] == four.params[d]).all()
    assert one.history.equals(two.history) and one.history.equals(four.history)


def test_training_holds_one_shard_in_memory(monkeypatch):
    """Eight shards of made-up rows take 29 MB; a task that has them all reads them one by one."""
    frames = (
        pd.DataFrame({"domain": "CERT", "shard": s, "role": 0, "z": list(np.random.default_rng(s).normal(size=(5000, 9)))})
        for _ in range(10)
        for s in range(8)
    )

    class OneTask:
        get = classmethod(lambda cls: cls())
        partitionId = staticmethod(lambda: 0)
        allGather = staticmethod(lambda message: [message])

    monkeypatch.setattr(AE, "TaskContext", OneTask)
    monkeypatch.setattr(AE, "BarrierTaskContext", OneTask)
    monkeypatch.setattr(AE, "_MEASURED_AT_ONCE", 1000, raising=False)
    work = AE._train(AE.AutoencoderConfig(epochs=1), {"CERT": AE.layer_sizes(9)}, {"CERT": 8}, 1)
    tracemalloc.start()
    found = pd.concat(work(frames))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 1 and found["train_loss"][0] > 0
    assert peak < 15e6


def test_every_row_is_scored_once(spark, monkeypatch):
    rows = _correlated(spark, n=200, outliers=0).selectExpr("*", "key AS user", "DATE'2024-01-01' AS week")
    sizes = {"CERT": AE.layer_sizes(4), "LANL": AE.layer_sizes(3)}
    params = {d: AE.init_params(s, 1) for d, s in sizes.items()}
    forests = IF.fit_forests(rows, {"CERT": 160, "LANL": 160}, IF.ForestConfig(trees=5))
    calls, score_rows = spark.sparkContext.accumulator(0), detection.score_rows

    def counted(df, *models):
        def count(batches):
            for batch in batches:
                calls.add(len(batch))
                yield batch

        return score_rows(df.mapInPandas(count, df.schema), *models)

    monkeypatch.setattr(detection, "score_rows", counted)
    scored = detection.materialize(score_rows(rows.where("split != 'train'"), sizes, params, forests))
    found = detection.score_everything(
        detection.Detection(
            prepared=detection.Prepared(per_domain={}, rows=rows, sizes={}, scaler=None),
            autoencoder=AE.TrainedAutoencoder(sizes=sizes, params=params, history=None),
            forests=forests,
            scored=scored,
            thresholds=validation_thresholds(scored),
            signals=None,
            fused=None,
        )
    ).collect()
    assert len(found) == 400 and calls.value == 320
    whole = {(r.domain, r.user): (r.ae_err, r.iso_raw) for r in score_rows(rows, sizes, params, forests).collect()}
    assert {(r.domain, r.user): (r.ae_err, r.iso_raw) for r in found} == {k: pytest.approx(v) for k, v in whole.items()}


# --------------------------------------------------------------------------- isolation forest


def test_tree_over_two_rows():
    x = np.array([[0.0], [1.0]])
    f, t, left, right, value = IF.grow_tree(x, np.random.default_rng(0), max_depth=1)
    assert f[0] == 0 and value[left[0]] == 1.0 and value[right[0]] == 1.0
    forest = IF.Forest(
        feature=np.array([f]), threshold=np.array([t]), left=np.array([left]), right=np.array([right]),
        value=np.array([value]), sample_size=2, max_depth=1,
    )
    assert np.allclose(forest.raw_scores(x) + 0.5, 0.5)
    assert IF.average_path(1) == 0.0 and IF.average_path(2) == 1.0


def test_forest_ranks_outliers(spark):
    df = _correlated(spark)
    forests = IF.fit_forests(df, {"CERT": 1600, "LANL": 1600}, IF.ForestConfig(trees=100))
    test = df.where(F.col("split") == "test").collect()
    for d, fo in forests.items():
        assert fo.feature.shape[0] == 100 and fo.max_depth == 8
        rows = [r for r in test if r.domain == d]
        s = fo.raw_scores(np.array([r.z for r in rows]))
        assert ((s > -0.5) & (s <= 0.5)).all()
        is_out = np.array([r.key.startswith("o") for r in rows])
        assert s[is_out].min() > np.percentile(s[~is_out], 90)


# --------------------------------------------------------------------------- fusion and reports


def _signals(spark):
    # Each key: per-domain (flag, error, iso) as worked out by hand.
    cases = {
        "k1": {"CERT": (0, 0.2, 0.4)},
        "k2": {"CERT": (1, 3.0, 0.8), "LANL": (0, 0.1, 0.1)},
        "k3": {"CERT": (1, 4.0, 0.9), "LANL": (0, 0.3, 0.2), "ENRON": (0, 0.4, 0.2)},
        "k4": {"CERT": (1, 4.0, 0.9), "LANL": (1, 6.0, 0.7), "ENRON": (0, 0.2, 0.2)},
    }
    rows = [(d, k, f, e, i) for k, ds in cases.items() for d, (f, e, i) in ds.items()]
    return spark.createDataFrame(rows, "domain string, key string, ae_flag int, ae_err double, iso double")


def test_fusion_hand_worked(spark):
    got = {r.key: (r.models_present, r.votes, r.fused_flag, r.composite_score) for r in fuse(_signals(spark)).collect()}
    assert got["k1"] == (1, 0, 0, pytest.approx(0.3))
    assert got["k2"] == (2, 1, 1, pytest.approx(1.0))
    assert got["k3"] == (3, 1, 0, pytest.approx(1.0))
    assert got["k4"] == (3, 2, 1, pytest.approx(2.0))
    r = anomaly_rate(fuse(_signals(spark))).collect()[0]
    assert (r.n_keys, r.n_flagged, r.rate) == (4, 2, 0.5)


def test_fusion_subsets_match_single_fusions(spark):
    sig = _signals(spark)
    sub = fuse_subsets(sig, ["CERT", "LANL", "ENRON"])
    assert {r.subset for r in sub.select("subset").distinct().collect()} == {
        "CERT", "LANL", "ENRON", "CERT+LANL", "CERT+ENRON", "LANL+ENRON", "CERT+LANL+ENRON"
    }
    for name in ("LANL+ENRON", "CERT"):
        alone = {r.key: r.asDict() for r in fuse(sig, name.split("+")).collect()}
        mine = {r.key: {k: v for k, v in r.asDict().items() if k != "subset"} for r in sub.where(F.col("subset") == name).collect()}
        assert alone == mine


def test_top_by_order_and_rank(spark):
    df = spark.createDataFrame(
        [("b", 1, 2.0), ("a", 1, 2.0), ("c", 0, 9.0), ("d", 1, None), ("e", 1, 5.0)],
        "key string, fused_flag int, composite_score double",
    )
    out = top_by(df, 4, [("fused_flag", True), ("composite_score", True), ("key", False)], ["key"]).collect()
    assert [(r.rank, r.key) for r in out] == [(1, "e"), (2, "a"), (3, "b"), (4, "d")]


def test_histogram_and_grid(spark):
    vals = [("D", float(v)) for v in [0.0, 1.0, 2.0, 10.0]] + [("F", 3.0), ("F", 3.0)]
    df = spark.createDataFrame(vals, "g string, v double")
    h = histogram(df, ["g"], "v").collect()
    d = {r.bin: r.n for r in h if r.g == "D"}
    assert len(d) == 50 and sum(d.values()) == 4 and d[50] == 1 and d[1] == 1 and d[6] == 1 and d[11] == 1
    f = [r for r in h if r.g == "F"]
    assert sum(r.n for r in f) == 2 and min(r.lo for r in f) == 2.5 and max(r.hi for r in f) == 3.5
    pairs = spark.createDataFrame([("D", 0.0, 0.0), ("D", 1.0, 1.0), ("D", 1.0, 1.0)], "g string, x double, y double")
    grid = {(r.x_bin, r.y_bin): r.n for r in count_grid(pairs, ["g"], "x", "y").collect()}
    assert grid == {(1, 1): 1, (50, 50): 2}
