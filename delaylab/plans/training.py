"""Offline delay-model jobs: split, encode, screen, fit, evaluate and report.

The cleaned, labelled flight table is split by a keyed hash; encoders are fitted on
training rows only and applied to both sides. Metrics and reports come back as
DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel, GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.functions.labels import add_labels, band_label, binary_label
from delaylab.operators import features as FE
from delaylab.operators import metrics as ME
from delaylab.operators import models as MO
from delaylab.operators.cleaning import clean
from delaylab.operators.features import with_season
from delaylab.plans.profiles import cleaned_flights
from delaylab.schema import (
    FLIGHT_NAMES,
    MODEL_CATEGORICAL,
    MODEL_NUMERIC,
    SCREEN_CATEGORICAL,
    SCREEN_NUMERIC,
    STREAM_CATEGORICAL,
    STREAM_NUMERIC,
)
from delaylab.session import at_once, fresh_path
from delaylab.sources.tables import read_table

KEPT = FLIGHT_NAMES[:25]
BINARY_LABELS = ["binaryArrDelay", "binaryDeptDelay"]
BAND_LABELS = ["multiClassArrDelay", "multiClassDeptDelay"]
FOUR_LABELS = BINARY_LABELS + BAND_LABELS


def labelled_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned flights with season, labels and the keyed train/test tag."""
    return FE.split_rows(add_labels(with_season(cleaned_flights(spark, sf_dir))))


@dataclass
class Encoded:
    """Encoders fitted on training rows and both sides, encoded and plain, read from the persisted model inputs."""

    encoder: PipelineModel
    train: DataFrame
    test: DataFrame
    inputs: DataFrame

    def release(self) -> None:
        self.inputs.unpersist()


#: Partitions of the model inputs for each partition of the flights; there is at least one for each core.
SPREAD = 4


def encode(split: DataFrame, categorical: list[str] = MODEL_CATEGORICAL,
           numeric: list[str] = MODEL_NUMERIC, keep: list[str] | None = None,
           partitions: int | None = None) -> Encoded:
    """Fit the encoders on the training side and encode all rows, whose plain columns are persisted.

    Beside ``features``, ``steps`` has a code for each column. Trees are fitted on it: they try every
    range's end as a split, instead of values that they sample by partition, and so come out the same
    however the rows are partitioned. Vectors are made when they are read, since they take several times the room.
    """
    keep = keep if keep is not None else FOUR_LABELS
    inputs = split.select("split", *dict.fromkeys([*categorical, *numeric, *keep]))
    partitions = partitions or max(split.sparkSession.sparkContext.defaultParallelism, SPREAD * inputs.rdd.getNumPartitions())
    inputs = inputs.repartition(partitions).persist(StorageLevel.MEMORY_AND_DISK)
    train_rows = inputs.where(F.col("split") == "train")
    encoder = FE.fit_features(train_rows, categorical, numeric)
    encoded = FE.with_codes(inputs, train_rows, encoder, categorical, numeric).select("features", "steps", *inputs.columns)
    train, test = encoded.where(F.col("split") == "train"), encoded.where(F.col("split") == "test")
    return Encoded(encoder, train, test, inputs)


def split_train_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned flights tagged 'train' (about 80%) or 'test' by a keyed hash."""
    return FE.split_rows(cleaned_flights(spark, sf_dir)).select(*KEPT, "split")


_HASH_TEXT = ("concat_ws('|', " + ", ".join(f"CAST({c} AS VARCHAR)" for c in
              ["YEAR", "MONTH", "DAY", "AIRLINE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT", "SCHEDULED_DEPARTURE"])
              + ") || ':2021'")
_CLEANED = ("cleaned AS (SELECT " + ", ".join(KEPT) + " FROM flights WHERE "
            + " AND ".join(f"{c} IS NOT NULL" for c in KEPT) + ")")
SPLIT_CTE = (f"{_CLEANED}, split AS (SELECT *, CASE WHEN (('0x' || substr(md5({_HASH_TEXT}), 1, 8))::BIGINT % 100) < 80 "
          "THEN 'train' ELSE 'test' END AS split FROM cleaned)")

SPLIT_TRAIN_TEST_SQL = f"WITH {SPLIT_CTE} SELECT * FROM split"

_SEASON = """CASE WHEN MONTH BETWEEN 3 AND 5 THEN 'Spring' WHEN MONTH BETWEEN 6 AND 8 THEN 'Summer'
  WHEN MONTH BETWEEN 9 AND 11 THEN 'Autumn' ELSE 'Winter' END"""


def index_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Category indexes of the model's categorical columns on training rows."""
    train = labelled_split(spark, sf_dir).where(F.col("split") == "train")
    return FE.category_index(train, MODEL_CATEGORICAL)


INDEX_CATEGORIES_SQL = f"""WITH {SPLIT_CTE}, t AS (SELECT *, {_SEASON} AS SEASON FROM split WHERE split = 'train'),
c AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS frequency FROM t GROUP BY {c}"
    for c in MODEL_CATEGORICAL
) + """)
SELECT column_name, value, frequency,
       (row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value) - 1)::INTEGER AS category_index
FROM c
"""


def fit_feature_encoders(spark: SparkSession, sf_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit the feature encoders on training rows, save them (``df.model_path``), and report every slot."""
    train = labelled_split(spark, sf_dir).where(F.col("split") == "train")
    encoder = FE.fit_features(train, MODEL_CATEGORICAL, MODEL_NUMERIC)
    model_path = model_path or fresh_path(spark, "feature-encoders")
    encoder.write().overwrite().save(model_path)
    slots = FE.slot_layout(FE.category_index(train, MODEL_CATEGORICAL), MODEL_CATEGORICAL, MODEL_NUMERIC)
    slots.model_path = model_path
    return slots


FIT_FEATURE_ENCODERS_SQL = f"""WITH idx AS ({INDEX_CATEGORIES_SQL}),
blocks AS (SELECT column_name, count(*) AS n,
                  CASE column_name """ + " ".join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(MODEL_CATEGORICAL)) + """ END AS o
           FROM idx GROUP BY column_name),
offs AS (SELECT column_name, coalesce(sum(n) OVER (ORDER BY o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off,
                sum(n) OVER () AS total FROM blocks)
SELECT (offs.off + idx.category_index)::INTEGER AS slot, idx.column_name, idx.value, idx.frequency
FROM idx JOIN offs USING (column_name)
UNION ALL
SELECT ((SELECT max(total) FROM offs) + n.i)::INTEGER, n.c, NULL, NULL
FROM (SELECT unnest([""" + ", ".join(f"'{c}'" for c in MODEL_NUMERIC) + """]) AS c,
             unnest(range(""" + str(len(MODEL_NUMERIC)) + """)) AS i) n
"""


def encode_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every cleaned row's sparse feature vector under the layout fitted on training rows."""
    split = labelled_split(spark, sf_dir)
    encoder = FE.fit_features(split.where(F.col("split") == "train"), MODEL_CATEGORICAL, MODEL_NUMERIC)
    indexer = encoder.stages[0]
    sizes = [len(labels) for labels in indexer.labelsArray]
    indexed = indexer.transform(split)
    return indexed.select(*MODEL_CATEGORICAL, *MODEL_NUMERIC,
                          *FE.sparse_encoding(indexed, MODEL_CATEGORICAL, MODEL_NUMERIC, sizes))


def index_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Frequency indexes of the four delay labels on training rows, with their values."""
    train = labelled_split(spark, sf_dir).where(F.col("split") == "train")
    return FE.label_index(train, FOUR_LABELS)


def screen_features_by_correlation(spark: SparkSession, sf_dir: str, min_abs: float = 0.01) -> DataFrame:
    """Correlation of the binary arrival label with numeric columns and category levels."""
    cleaned = cleaned_flights(spark, sf_dir)
    return FE.screen_correlations(cleaned, binary_label(F.col("ARRIVAL_DELAY")), SCREEN_NUMERIC,
                                  SCREEN_CATEGORICAL, min_abs)


def _stand_in(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule-based predictions: departure delay predicts arrival delay."""
    c = cleaned_flights(spark, sf_dir)
    return c.select(
        binary_label(F.col("ARRIVAL_DELAY")).alias("label"),
        binary_label(F.col("DEPARTURE_DELAY")).alias("prediction"),
        band_label(F.col("ARRIVAL_DELAY")).alias("band_label"),
        band_label(F.col("DEPARTURE_DELAY")).alias("band_prediction"),
        F.col("DEPARTURE_DELAY").cast("double").alias("score"),
    )


def confusion_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per (label, prediction) for the binary and the three-class stand-in task."""
    s = _stand_in(spark, sf_dir)
    b = ME.confusion(s, "label", "prediction").select(F.lit("binary").alias("task"), "*")
    m = ME.confusion(s, "band_label", "band_prediction").select(F.lit("multiclass").alias("task"), "*")
    return b.unionByName(m)


def roc_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact AUC of departure delay as a score for the binary arrival label."""
    return ME.roc_auc(_stand_in(spark, sf_dir), "label", "score")


def binary_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Confusion counts and ratios of the binary stand-in prediction."""
    return ME.binary_metrics(_stand_in(spark, sf_dir), "label", "prediction")


def multiclass_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accuracy and weighted precision and recall of the three-class stand-in prediction."""
    return ME.multiclass_metrics(_stand_in(spark, sf_dir), "band_label", "band_prediction")


_STAND_IN = (f"WITH {_CLEANED}, s AS (SELECT (ARRIVAL_DELAY > 0)::INTEGER AS label, "
             "(DEPARTURE_DELAY > 0)::INTEGER AS prediction, "
             "(CASE WHEN ARRIVAL_DELAY < 5 THEN 0 WHEN ARRIVAL_DELAY > 20 THEN 2 ELSE 1 END) AS band_label, "
             "(CASE WHEN DEPARTURE_DELAY < 5 THEN 0 WHEN DEPARTURE_DELAY > 20 THEN 2 ELSE 1 END) AS band_prediction, "
             "DEPARTURE_DELAY::DOUBLE AS score FROM cleaned)")

CONFUSION_COUNTS_SQL = _STAND_IN + """
SELECT 'binary' AS task, label, prediction, count(*) AS count FROM s GROUP BY label, prediction
UNION ALL
SELECT 'multiclass', band_label, band_prediction, count(*) FROM s GROUP BY band_label, band_prediction
"""

BINARY_METRICS_SQL = _STAND_IN + """, c AS (
  SELECT count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp,
         count(*) FILTER (WHERE prediction <> 1 AND label <> 1) AS tn,
         count(*) FILTER (WHERE prediction = 1 AND label <> 1) AS fp,
         count(*) FILTER (WHERE prediction <> 1 AND label = 1) AS fn FROM s)
SELECT tp, tn, fp, fn, (tp + tn) / nullif(tp + tn + fp + fn, 0)::DOUBLE AS accuracy,
       tp / nullif(tp + fp, 0)::DOUBLE AS precision, tp / nullif(tp + fn, 0)::DOUBLE AS recall,
       2 * tp / nullif(2 * tp + fp + fn, 0)::DOUBLE AS f1
FROM c
"""

ROC_AUC_SQL = _STAND_IN + """, r AS (SELECT label, rank() OVER (ORDER BY score) AS lo, count(*) OVER (PARTITION BY score) AS ties FROM s),
p AS (SELECT count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg,
             sum(CASE WHEN label = 1 THEN lo + (ties - 1) / 2.0 END) AS rank_sum FROM r)
SELECT CASE WHEN pos = 0 OR neg = 0 THEN NULL ELSE (rank_sum - pos * (pos + 1) / 2.0) / (pos * neg) END AS auc,
       pos AS positives, neg AS negatives FROM p
"""

MULTICLASS_METRICS_SQL = _STAND_IN + """, per AS (
  SELECT c, sum(labelled) AS labelled, sum(predicted) AS predicted, sum(correct) AS correct
  FROM (SELECT band_label AS c, 1 AS labelled, 0 AS predicted, (band_label = band_prediction)::INTEGER AS correct FROM s
        UNION ALL SELECT band_prediction, 0, 1, 0 FROM s) u
  GROUP BY c HAVING sum(labelled) > 0)
SELECT sum(correct) / sum(labelled)::DOUBLE AS accuracy,
       sum(labelled * coalesce(correct / nullif(predicted, 0)::DOUBLE, 0)) / sum(labelled) AS weighted_precision,
       sum(correct) / sum(labelled)::DOUBLE AS weighted_recall
FROM per
"""


@contextmanager
def _scored(models: dict[tuple[str, str], object], enc: Encoded, model_dir: str) -> Iterator[Callable[[str, str], DataFrame]]:
    """Scores the test rows by all saved models in one pass, and keeps the plain scores while they are evaluated.

    Gives a function from a model's kind and label to its rows: ``label``, ``probability`` and ``prediction``.
    Single trees ask for a few plain columns of each row, so no vectors are made for them.
    """
    rows, names = enc.test, {key: "_".join(key) for key in models}
    layout = {slot: (column, value) for slot, column, value in FE.encoder_slots(enc.encoder, MODEL_CATEGORICAL, MODEL_NUMERIC)}
    for (kind, lab), model in models.items():
        if kind == "decision_tree":
            late = MO.tree_probability(MO.tree_nodes(enc.inputs.sparkSession, f"{model_dir}/{names[kind, lab]}"), layout)
            scored = rows.withColumn("probability", late).withColumn("prediction", (F.col("probability") > 0.5).cast("double"))
            found = F.struct(F.col(lab).alias("label"), "probability", "prediction")
        elif kind == "naive_bayes":
            scored = model.transform(rows).drop("rawPrediction", "probability")
            found = F.struct(F.col(lab).alias("label"), "prediction")
        else:
            scored = MO.class_one(model, rows)
            found = F.struct(F.col(lab).alias("label"), "probability", "prediction")
        rows = scored.withColumn(names[kind, lab], found).drop("raw_score", "probability", "prediction")
    kept = rows.select(*names.values()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield lambda kind, lab: kept.select(f"{names[kind, lab]}.*")
    finally:
        kept.unpersist()


ESTIMATORS = {
    "decision_tree": lambda label: MO.decision_tree(label, "steps"), "boosted_trees": lambda label: MO.boosted_trees(label, "steps"),
    "naive_bayes": MO.naive_bayes,
}
LOADERS = {"decision_tree": DecisionTreeClassificationModel, "boosted_trees": GBTClassificationModel}


def _fit_and_save(enc: Encoded, labels: dict[str, list[str]], model_dir: str) -> dict[tuple[str, str], object]:
    """Fits each kind of model for its labels and saves all of them with their encoders."""
    models = MO.fit_all(enc.train, {(kind, lab): ESTIMATORS[kind](lab) for kind in labels for lab in labels[kind]})
    for model in models.values():
        model.setFeaturesCol("features")
    parts = {"encoders": enc.encoder} | {f"{kind}_{lab}": model for (kind, lab), model in models.items()}
    at_once(enc.inputs.sparkSession, lambda name: parts[name].write().overwrite().save(f"{model_dir}/{name}"), parts)
    return models


def fit_decision_tree(spark: SparkSession, sf_dir: str, model_dir: str | None = None) -> DataFrame:
    """A depth-5 Gini tree per binary label on training rows, with held-out AUC.

    The models and their encoders are saved under ``model_dir`` (``df.model_dir``), from
    where the reports can load them.
    """
    enc = encode(labelled_split(spark, sf_dir))
    model_dir = model_dir or fresh_path(spark, "decision-trees")
    try:
        models = _fit_and_save(enc, {"decision_tree": BINARY_LABELS}, model_dir)
        n_test = enc.test.count()
        with _scored(models, enc, model_dir) as scored:
            rows = [(lab, m.depth, (m.numNodes + 1) // 2, ME.roc_auc_value(scored(kind, lab), "label", "probability"), n_test)
                    for (kind, lab), m in models.items()]
    finally:
        enc.release()
    out = spark.createDataFrame(rows, "label_name string, depth int, leaves int, auc double, test_rows bigint")
    out.model_dir = model_dir
    return out


def fit_boosted_trees(spark: SparkSession, sf_dir: str, model_dir: str | None = None) -> DataFrame:
    """Ten rounds of boosted depth-5 trees per binary label, with held-out AUC; saved like the trees."""
    enc = encode(labelled_split(spark, sf_dir))
    model_dir = model_dir or fresh_path(spark, "boosted-trees")
    try:
        models = _fit_and_save(enc, {"boosted_trees": BINARY_LABELS}, model_dir)
        n_test = enc.test.count()
        with _scored(models, enc, model_dir) as scored:
            rows = [(lab, m.getNumTrees, ME.roc_auc_value(scored(kind, lab), "label", "probability"), n_test)
                    for (kind, lab), m in models.items()]
    finally:
        enc.release()
    out = spark.createDataFrame(rows, "label_name string, rounds int, auc double, test_rows bigint")
    out.model_dir = model_dir
    return out


def fit_naive_bayes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Multinomial naive Bayes (smoothing 1) per three-class label: log priors and likelihoods."""
    enc = encode(labelled_split(spark, sf_dir))
    try:
        models = MO.fit_all(enc.train, {lab: MO.naive_bayes(lab) for lab in BAND_LABELS})
        rows = []
        for lab, m in models.items():
            classes = sorted(r[0] for r in enc.train.select(lab).distinct().collect())
            rows += MO.bayes_table(m, lab, classes)
    finally:
        enc.release()
    return spark.createDataFrame(rows, "label_name string, class int, slot int, log_prob double")


def _arrival_models(spark: SparkSession, sf_dir: str, kinds: list[str]) -> str:
    """Fits models of the arrival label and returns the folder that they are saved in."""
    enc = encode(labelled_split(spark, sf_dir))
    model_dir = fresh_path(spark, "arrival-models")
    try:
        _fit_and_save(enc, {kind: ["binaryArrDelay"] for kind in kinds}, model_dir)
    finally:
        enc.release()
    return model_dir


def _saved_slots(model_dir: str) -> list[tuple]:
    return FE.encoder_slots(PipelineModel.load(f"{model_dir}/encoders"), MODEL_CATEGORICAL, MODEL_NUMERIC)


def predict_held_out(spark: SparkSession, sf_dir: str, model_dir: str | None = None) -> DataFrame:
    """Held-out rows scored by the arrival tree and boosted trees (score, probability, class).

    Both models come from ``model_dir``, as ``train_delay_classifiers`` saves them; without
    it they are fitted first. So it is with the two reports below.
    """
    model_dir = model_dir or _arrival_models(spark, sf_dir, list(LOADERS))
    test = labelled_split(spark, sf_dir).where(F.col("split") == "test")
    scored = PipelineModel.load(f"{model_dir}/encoders").transform(test)
    for kind, loader in LOADERS.items():
        by_model = MO.class_one(loader.load(f"{model_dir}/{kind}_binaryArrDelay"), scored)
        found = F.struct(F.lit(kind).alias("model"), "raw_score", "probability", "prediction")
        scored = by_model.withColumn(kind, found).drop("raw_score", "probability", "prediction")
    rows = scored.select(*KEPT, F.col("binaryArrDelay").alias("label"), F.explode(F.array(*LOADERS)).alias("by"))
    return rows.select("by.model", *KEPT, "label", "by.raw_score", "by.probability", "by.prediction")


def feature_importance(spark: SparkSession, sf_dir: str, k: int = 3, model_dir: str | None = None) -> DataFrame:
    """Slot importances of the arrival tree and boosted trees, ranked, top three flagged."""
    model_dir = model_dir or _arrival_models(spark, sf_dir, list(LOADERS))
    slots = _saved_slots(model_dir)
    rows = [(kind, *row) for kind, loader in LOADERS.items()
            for row in MO.feature_importance(loader.load(f"{model_dir}/{kind}_binaryArrDelay"), slots, k)]
    return spark.createDataFrame(
        rows, "model string, slot int, column_name string, value string, importance double, rank int, top boolean"
    )


def tree_leaf_rules(spark: SparkSession, sf_dir: str, model_dir: str | None = None) -> DataFrame:
    """The arrival decision tree as leaves with rule, prediction and training row count."""
    model_dir = model_dir or _arrival_models(spark, sf_dir, ["decision_tree"])
    layout = {slot: (column, value) for slot, column, value in _saved_slots(model_dir)}
    rules = MO.tree_leaf_rules(MO.tree_nodes(spark, f"{model_dir}/decision_tree_binaryArrDelay"), layout)
    return MO.leaf_rule_table(labelled_split(spark, sf_dir).where(F.col("split") == "train"), rules)


def saved_model_reports(spark: SparkSession, sf_dir: str, model_dir: str | None = None) -> DataFrame:
    """Held-out quality, leading features and size of the saved trees of both labels, with full reports stored.

    All of it comes from the models in ``model_dir``, as ``train_delay_classifiers`` saves them; without it they are
    fitted and saved first. The folder ``df.reports`` has ``predictions``, ``importances`` and ``leaf_rules`` of each model.
    """
    if model_dir is None:
        enc, model_dir = encode(labelled_split(spark, sf_dir)), fresh_path(spark, "saved-models")
        try:
            _fit_and_save(enc, {kind: BINARY_LABELS for kind in LOADERS}, model_dir)
        finally:
            enc.release()
    reports, slots = fresh_path(spark, "model-reports"), _saved_slots(model_dir)
    layout, names = {slot: (column, value) for slot, column, value in slots}, ["slot", "column_name", "value", "importance", "rank", "top"]
    split = labelled_split(spark, sf_dir)
    sizes = {x.split: x["count"] for x in split.groupBy("split").count().collect()}
    test = PipelineModel.load(f"{model_dir}/encoders").transform(split.where("split = 'test'"))
    rows = []
    for kind, loader in LOADERS.items():
        for label in BINARY_LABELS:
            name = f"{kind}_{label}"
            model, leaves = loader.load(f"{model_dir}/{name}"), None
            scored = MO.class_one(model, test).select(*KEPT, label, "raw_score", "probability", "prediction")
            scored.write.parquet(f"{reports}/predictions/{name}")
            importance = MO.feature_importance(model, slots)
            table = spark.createDataFrame(importance, "slot int, column_name string, value string, importance double, rank int, top boolean")
            table.write.parquet(f"{reports}/importances/{name}")
            if kind == "decision_tree":
                rules = MO.tree_leaf_rules(MO.tree_nodes(spark, f"{model_dir}/{name}"), layout)
                MO.leaf_rule_table(split.where("split = 'train'"), rules).write.parquet(f"{reports}/leaf_rules/{name}")
                leaves = len(rules)
            best = [dict(zip(names, x, strict=True)) for x in importance[:3]]
            features = [x["column_name"] if x["value"] is None else f"{x['column_name']}={x['value']}" for x in best]
            auc = ME.roc_auc_value(spark.read.parquet(f"{reports}/predictions/{name}"), label, "probability")
            rows.append((kind, label, sizes.get("train", 0), sizes.get("test", 0), auc, features, leaves))
    out = spark.createDataFrame(
        rows, "model string, label_name string, train_rows bigint, test_rows bigint, auc double, top_features array<string>, leaves int"
    )
    out.model_dir, out.reports = model_dir, reports
    return out


def train_delay_classifiers(spark: SparkSession, sf_dir: str, model_dir: str | None = None) -> DataFrame:
    """Whole offline job: clean, label, split, encode, fit three model kinds, evaluate.

    Removed columns are reported on the result (``df.removed_columns``) and each
    fitted model is saved under ``model_dir``.
    """
    flights = read_table(spark, sf_dir, "flights")
    cleaning = clean(flights)
    split = FE.split_rows(add_labels(with_season(cleaning.table)))
    enc = encode(split)
    model_dir = model_dir or fresh_path(spark, "delay-models")
    rows = []
    try:
        models = _fit_and_save(enc, {"decision_tree": BINARY_LABELS, "boosted_trees": BINARY_LABELS, "naive_bayes": BAND_LABELS}, model_dir)
        n_test = enc.test.count()
        with _scored(models, enc, model_dir) as scored:
            for kind, lab in models:
                if kind == "naive_bayes":
                    mc = ME.multiclass_metrics(scored(kind, lab), "label", "prediction").first()
                    rows.append((kind, lab, n_test, None, mc.accuracy, None, None, None,
                                 mc.weighted_precision, mc.weighted_recall))
                else:
                    bm = ME.binary_metrics(scored(kind, lab), "label", "prediction").first()
                    auc = ME.roc_auc_value(scored(kind, lab), "label", "probability")
                    rows.append((kind, lab, n_test, auc, bm.accuracy, bm.precision, bm.recall, bm.f1, None, None))
    finally:
        enc.release()
    out = spark.createDataFrame(
        rows, "model string, label_name string, test_rows bigint, auc double, accuracy double, precision double, "
              "recall double, f1 double, weighted_precision double, weighted_recall double")
    out.removed_columns = cleaning.removed_shares()
    return out


def train_and_save_stream_model(spark: SparkSession, sf_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit encoders and boosted trees together for streaming, save with overwrite, reload,
    and check the reloaded model scores the held-out rows identically."""
    split = FE.split_rows(cleaned_flights(spark, sf_dir)).withColumn(
        "DELAYED", binary_label(F.col("ARRIVAL_DELAY")).cast("double"))
    path = model_path or fresh_path(spark, "stream-model")
    features = ["DELAYED", *STREAM_CATEGORICAL, *STREAM_NUMERIC]
    train, test = (split.where(F.col("split") == side).select(*features) for side in ("train", "test"))
    train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = MO.stream_model(STREAM_CATEGORICAL, STREAM_NUMERIC, "DELAYED").fit(train)
    finally:
        train.unpersist()
    fitted.write().overwrite().save(path)
    prob = ME.class_one_probability(F.col("probability"))
    scored = fitted.transform(test).select(*features, prob.alias("fitted"))
    both = PipelineModel.load(path).transform(scored).select("DELAYED", "fitted", prob.alias("reloaded"))
    both.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        agg = both.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("fitted") != F.col("reloaded")).alias("diff")).first()
        auc = ME.roc_auc_value(both, "DELAYED", "reloaded")
    finally:
        both.unpersist()
    return spark.createDataFrame([(agg["n"], auc, agg["diff"] == 0)], "test_rows bigint, auc double, identical boolean")


INDEX_LABELS_SQL = f"""WITH {SPLIT_CTE}, t AS (
  SELECT (ARRIVAL_DELAY > 0)::INTEGER AS binaryArrDelay, (DEPARTURE_DELAY > 0)::INTEGER AS binaryDeptDelay,
         (CASE WHEN ARRIVAL_DELAY < 5 THEN 0 WHEN ARRIVAL_DELAY > 20 THEN 2 ELSE 1 END) AS multiClassArrDelay,
         (CASE WHEN DEPARTURE_DELAY < 5 THEN 0 WHEN DEPARTURE_DELAY > 20 THEN 2 ELSE 1 END) AS multiClassDeptDelay
  FROM split WHERE split = 'train'),
c AS (""" + " UNION ALL ".join(
    f"SELECT '{n}' AS label_name, {n} AS value, count(*) AS frequency FROM t GROUP BY {n}" for n in FOUR_LABELS
) + """)
SELECT label_name, value, frequency,
       (row_number() OVER (PARTITION BY label_name ORDER BY frequency DESC, CAST(value AS VARCHAR)) - 1)::INTEGER
         AS label_index
FROM c
"""

_SCREEN_NUMERIC_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, NULL::VARCHAR AS level, "
    f"CASE WHEN stddev_pop({c}) = 0 OR stddev_pop(y) = 0 THEN NULL "
    f"ELSE covar_pop({c}, y) / (stddev_pop({c}) * stddev_pop(y)) END AS r FROM s"
    for c in SCREEN_NUMERIC
)
_SCREEN_LEVELS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS level, count(*) AS n, sum(y) AS p FROM s GROUP BY {c}"
    for c in SCREEN_CATEGORICAL
)

SCREEN_FEATURES_BY_CORRELATION_SQL = f"""WITH {_CLEANED}, s AS (SELECT *, (ARRIVAL_DELAY > 0)::INTEGER::DOUBLE AS y FROM cleaned),
tot AS (SELECT count(*)::DOUBLE AS big_n, sum(y) AS big_p FROM s),
num AS ({_SCREEN_NUMERIC_SQL}),
lv AS ({_SCREEN_LEVELS_SQL}),
lt AS (SELECT *, (SELECT big_n FROM tot) AS big_n, (SELECT big_p FROM tot) AS big_p FROM lv),
cat AS (SELECT column_name, level,
               CASE WHEN n * (big_n - n) * big_p * (big_n - big_p) > 0
                    THEN (big_n * p - n * big_p) / sqrt(n * (big_n - n) * big_p * (big_n - big_p)) END AS r
        FROM lt)
SELECT column_name, level, r, coalesce(abs(r) > 0.01, false) AS kept FROM num
UNION ALL
SELECT column_name, level, r, coalesce(abs(r) > 0.01, false) FROM cat
"""
