"""Split, encoding, metrics and model jobs: SQL where the result is exact, laws otherwise."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from delaylab.operators import features as FE
from delaylab.plans import training as P
from delaylab.schema import MODEL_CATEGORICAL, MODEL_NUMERIC
from tests.oracle import assert_same

WITH_SQL = ["split_train_test", "index_categories", "fit_feature_encoders", "confusion_counts",
            "binary_metrics", "roc_auc", "multiclass_metrics", "index_labels", "screen_features_by_correlation"]


@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_sql(spark, sf_dir, name):
    assert_same(getattr(P, name)(spark, sf_dir), getattr(P, name.upper() + "_SQL"), sf_dir)


@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(P, name)(spark, odd_dir), getattr(P, name.upper() + "_SQL"), odd_dir)


def test_indexer_agrees_with_category_table(spark, sf_dir):
    train = P.labelled_split(spark, sf_dir).where("split = 'train'")
    model = FE.fit_features(train, MODEL_CATEGORICAL, [])
    labels = model.stages[0].labelsArray
    table = FE.category_index(train, MODEL_CATEGORICAL).collect()
    for col, values in zip(MODEL_CATEGORICAL, labels):
        mine = sorted((r.category_index, r.value) for r in table if r.column_name == col)
        assert [v for _, v in mine] == list(values)


def test_ties_sort_as_text(spark):
    df = spark.createDataFrame([(8,), (9,), (10,), (11,)], "m int")
    rows = FE.category_index(df, ["m"]).orderBy("category_index").collect()
    assert [r.value for r in rows] == ["10", "11", "8", "9"]


def test_encoded_vectors_follow_layout(spark, small_dir):
    enc = P.encode_features(spark, small_dir).collect()
    layout = {r.slot: (r.column_name, r.value) for r in P.fit_feature_encoders(spark, small_dir).collect()}
    for r in enc[:200]:
        assert r.size == len(layout)
        assert r.indices == sorted(r.indices)
        for i, v in zip(r.indices, r["values"]):
            col, value = layout[i]
            if value is None:
                assert v == float(r[col])
            else:
                assert v == 1.0 and str(r[col]) == value


def test_sparse_encoding_equals_assembled_vectors(spark, small_dir):
    split = P.labelled_split(spark, small_dir)
    encoder = FE.fit_features(split.where("split = 'train'"), MODEL_CATEGORICAL, P.MODEL_NUMERIC)
    full = encoder.transform(split).select(*FE.sparse_parts(F.col("features"))).collect()
    fast = P.encode_features(spark, small_dir).select("size", "indices", "values").collect()
    assert sorted(map(tuple, full)) == sorted(map(tuple, fast))


def test_screen_matches_pearson(spark, small_dir):
    rows = {(r.column_name, r.level): r for r in P.screen_features_by_correlation(spark, small_dir).collect()}
    cleaned = P.cleaned_flights(spark, small_dir).toPandas()
    y = (cleaned["ARRIVAL_DELAY"] > 0).astype(float)
    for (col, level), r in list(rows.items())[:200]:
        x = cleaned[col].astype(float) if level is None else (cleaned[col].astype(str) == level).astype(float)
        expected = x.corr(y) if x.std() > 0 else None
        if expected is None or math.isnan(expected):
            assert r.r is None and r.kept is False
        else:
            assert r.r == pytest.approx(expected, abs=1e-9)
            assert r.kept == (abs(expected) > 0.01)


def test_models_meet_quality_laws(spark, sf_dir):
    tree = {r.label_name: r for r in P.fit_decision_tree(spark, sf_dir).collect()}
    boosted = {r.label_name: r for r in P.fit_boosted_trees(spark, sf_dir).collect()}
    assert tree["binaryArrDelay"].auc >= 0.65 and tree["binaryArrDelay"].depth <= 5
    assert boosted["binaryArrDelay"].auc >= 0.70 and boosted["binaryArrDelay"].rounds == 10
    assert boosted["binaryArrDelay"].auc >= tree["binaryArrDelay"].auc - 0.02


def test_naive_bayes_closed_form(spark, small_dir):
    rows = P.fit_naive_bayes(spark, small_dir).collect()
    split = P.labelled_split(spark, small_dir)
    enc = P.encode(split)
    try:
        train = enc.train.select("multiClassArrDelay", "features").toPandas()
    finally:
        enc.release()
    n = len(train)
    k = train["multiClassArrDelay"].nunique()
    for r in rows:
        if r.label_name != "multiClassArrDelay":
            continue
        members = train[train["multiClassArrDelay"] == r["class"]]
        if r.slot is None:
            assert r.log_prob == pytest.approx(math.log(len(members) + 1) - math.log(n + k))
    sums = {}
    for c, grp in train.groupby("multiClassArrDelay"):
        total = None
        for v in grp["features"]:
            a = v.toArray()
            total = a if total is None else total + a
        sums[int(c)] = total
    d = len(next(iter(sums.values())))
    for r in rows:
        if r.label_name == "multiClassArrDelay" and r.slot is not None and r.slot % 97 == 0:
            s = sums[r["class"]]
            assert r.log_prob == pytest.approx(math.log(s[r.slot] + 1) - math.log(s.sum() + d))


def test_importances_sum_to_one(spark, sf_dir):
    rows = P.feature_importance(spark, sf_dir).collect()
    for model in ("decision_tree", "boosted_trees"):
        mine = [r for r in rows if r.model == model]
        assert sum(r.importance for r in mine) == pytest.approx(1.0)
        assert [r.slot for r in sorted(mine, key=lambda r: r.rank) if r.top] == \
            [r.slot for r in sorted(mine, key=lambda r: (-r.importance, r.slot))][:3]


def test_saved_stream_model_scores_identically(spark, sf_dir):
    r = P.train_and_save_stream_model(spark, sf_dir).first()
    assert r.identical and r.auc >= 0.70 and r.test_rows > 0


def test_label_indexer_mapping_matches_frequency_table(spark, small_dir):
    train = P.labelled_split(spark, small_dir).where("split = 'train'")
    model, mapping, back = FE.fit_label_indexer(train, P.FOUR_LABELS)
    mine = {(r.label_name, str(r.value), r.label_index) for r in FE.label_index(train, P.FOUR_LABELS).collect()}
    assert {(r.label_name, r.value, r.label_index) for r in mapping.collect()} == mine
    indexed = model.transform(train)
    for stage in back:
        indexed = stage.transform(indexed)
    r = indexed.select("binaryArrDelay", "binaryArrDelay__value").first()
    assert str(r[0]) == r[1]


def test_strict_encoders_refuse_constant_columns(spark):
    df = spark.createDataFrame([(1, "a", 1.0), (1, "b", 2.0)], "c int, d string, x double")
    assert FE.constant_columns(df, ["c", "d"]) == ["c"]
    with pytest.raises(ValueError):
        FE.fit_features(df, ["c", "d"], ["x"], strict=True)


def test_reports_of_saved_models(spark, sf_dir):
    first = P.saved_model_reports(spark, sf_dir)
    rows = {(x.model, x.label_name): x for x in first.collect()}
    assert len(rows) == 4
    sizes = {x.split: x["count"] for x in P.split_train_test(spark, sf_dir).groupBy("split").count().collect()}
    for (model, label), x in rows.items():
        assert (x.train_rows, x.test_rows, len(x.top_features)) == (sizes["train"], sizes["test"], 3)
        assert spark.read.parquet(f"{first.reports}/predictions/{model}_{label}").count() == x.test_rows
        assert (x.leaves is None) == (model == "boosted_trees")
        if x.leaves:
            rules = spark.read.parquet(f"{first.reports}/leaf_rules/{model}_{label}")
            assert rules.count() == x.leaves and rules.agg(F.sum("row_count")).first()[0] == x.train_rows
    assert rows["decision_tree", "binaryArrDelay"].auc >= 0.65 and rows["boosted_trees", "binaryArrDelay"].auc >= 0.70
    again = P.saved_model_reports(spark, sf_dir, first.model_dir)
    assert {(x.model, x.label_name): x for x in again.collect()} == rows


def test_ranges_have_their_share_of_rows(spark):
    values = [1] * 50 + [2] + [3] * 2 + list(range(10, 100)) + [None, 1000]
    table = spark.createDataFrame([(x, None) for x in values], "x int, y int")
    ends = FE.step_ends(table, ["x", "y"], steps=8)
    assert ends["y"] == [] and ends["x"][0] == 1 and ends["x"][-1] == 1000 and len(ends["x"]) <= 8
    counts = table.where("x is not null").groupBy(FE.in_steps("x", ends["x"]).alias("end")).count().collect()
    assert {x.end for x in counts} == set(ends["x"]) and min(x["count"] for x in counts) >= 144 / 8
