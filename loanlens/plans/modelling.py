"""Modelling jobs: feature sets, splits, preprocessing, training, evaluation,
model bundles, attributions and decisions on application forms.

Boosted models are expensive to fit, so the deployed application model is
trained once per input snapshot into a bundle below the shared checkpoint
folder (keyed by the input files' sizes and times) and reused by the jobs that
score or explain with it. Models that are compared or
cross-validated are fitted together, in shared passes over their rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions.ordering import attach_row
from loanlens.operators import calibrate, explain, features as feat, metrics, models, thresholds, validate
from loanlens.operators.bundle import load_bundle, read_manifest, save_bundle, validate_manifest
from loanlens.operators.scores import decide
from loanlens.operators.smote import nearest_neighbours, smote
from loanlens.operators.treeshap import sum_attributions
from loanlens.operators.treeshap import tree_shap as shap_table
from loanlens.plans.portfolio import features_of, pending_features
from loanlens.schema import APPLICATION_CATEGORICALS, APPLICATION_NUMERICS, model_inputs
from loanlens.session import checkpoint_root, code_version, concurrently, cut_lineage
from loanlens.sources.tables import Tables, table_path

DEFAULT_CUTOFF = 0.53
K_FOLDS = 5

SELECT_FEATURE_SET_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{fs}', {i}, '{c}', '{'categorical' if c in ('loan_intent', 'home_ownership', 'default_on_file', 'country', 'education_level', 'employment_type', 'loan_grade') else 'numeric'}')"
    for fs, cols in (
        ("at_application", ["loan_intent", "loan_amnt", "loan_percent_income", "debt_to_income_ratio", "age", "income",
                            "home_ownership", "emp_length", "default_on_file", "cred_hist_length",
                            "credit_utilization_ratio", "past_delinquencies", "country", "loan_term_months",
                            "other_debt", "education_level", "employment_type", "open_accounts"]),
        ("portfolio", ["loan_intent", "loan_grade", "loan_amnt", "loan_int_rate", "loan_percent_income",
                       "debt_to_income_ratio", "age", "income", "home_ownership", "emp_length", "default_on_file",
                       "cred_hist_length", "credit_utilization_ratio", "past_delinquencies", "country",
                       "loan_term_months", "other_debt", "education_level", "employment_type", "open_accounts"]),
    )
    for i, c in enumerate(cols, start=1)
) + ") t(feature_set, position, \"column\", kind)"


def _complete_sql(cols) -> str:
    from loanlens.plans.portfolio import ML_FEATURES_CTE

    return ML_FEATURES_CTE + ", fit AS (SELECT * FROM ml_features WHERE " + " AND ".join(
        f"{c} IS NOT NULL" for c in cols) + ")\n"


CLASS_WEIGHTS_SQL = _complete_sql(APPLICATION_NUMERICS) + """
SELECT count(*) FILTER (WHERE loan_status = 1)::BIGINT AS n_pos, count(*) FILTER (WHERE loan_status = 0)::BIGINT AS n_neg,
       n_neg / n_pos AS scale_pos_weight, (n_pos + n_neg) / (2.0 * n_pos) AS weight_pos,
       (n_pos + n_neg) / (2.0 * n_neg) AS weight_neg
FROM fit"""

_VALID_FORMS_SQL = """
, forms AS (SELECT DISTINCT * FROM application_forms),
  valid AS (SELECT * FROM forms WHERE """ + " AND ".join([
    "loan_intent IN ('DEBTCONSOLIDATION','EDUCATION','HOMEIMPROVEMENT','MEDICAL','PERSONAL','VENTURE')",
    "home_ownership IN ('MORTGAGE','OTHER','OWN','RENT')", "default_on_file IN ('N','Y')",
    "country IN ('Canada','UK','USA')", "education_level IN ('Bachelor','High School','Master','PhD')",
    "employment_type IN ('Full-time','Part-time','Self-employed','Unemployed')", "loan_term_months IN (12,24,36,60)",
    "loan_amnt BETWEEN 500 AND 40000", "loan_percent_income BETWEEN 0 AND 1", "debt_to_income_ratio BETWEEN 0 AND 1.2",
    "income BETWEEN 0 AND 10000000", "emp_length BETWEEN 0 AND 60", "credit_utilization_ratio BETWEEN 0 AND 1",
    "other_debt BETWEEN 0 AND 2000000", "age BETWEEN 18 AND 100", "cred_hist_length BETWEEN 0 AND 30",
    "past_delinquencies BETWEEN 0 AND 20", "open_accounts BETWEEN 0 AND 20", "emp_length <= age - 14",
]) + ")\n"

STANDARD_SCALE_SQL = _complete_sql(APPLICATION_NUMERICS) + _VALID_FORMS_SQL + """
, stats AS (SELECT """ + ", ".join(
    f"avg({c}::DOUBLE) AS m_{c}, CASE WHEN stddev_pop({c}::DOUBLE) = 0 THEN 1 ELSE stddev_pop({c}::DOUBLE) END AS s_{c}"
    for c in APPLICATION_NUMERICS) + """ FROM fit)
SELECT form_id, """ + ", ".join(f"({c} - m_{c}) / s_{c} AS {c}" for c in APPLICATION_NUMERICS) + """ FROM valid, stats"""

ONE_HOT_ENCODE_SQL = _complete_sql(APPLICATION_NUMERICS) + _VALID_FORMS_SQL + """
, cats AS (""" + " UNION ALL ".join(
    f"SELECT DISTINCT '{c}' AS field, {c} AS category FROM fit WHERE {c} IS NOT NULL" for c in APPLICATION_CATEGORICALS
) + """)
SELECT form_id, field || '_' || category AS feature,
       (CASE field """ + " ".join(f"WHEN '{c}' THEN {c}" for c in APPLICATION_CATEGORICALS) + """ END = category)::INT AS value
FROM valid, cats"""


def _fingerprint(spark: SparkSession, folder: str, names, extra: str) -> str:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [folder, extra]
    for name in names:
        p = jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
        fs = p.getFileSystem(conf)
        for st in fs.listStatus(p):
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha256("|".join(parts).encode()).hexdigest()[:24]


def labelled_rows(spark: SparkSession, folder: str) -> DataFrame:
    return features_of(Tables(spark, folder)).where(F.col("loan_status").isNotNull())


def fitting_rows(spark: SparkSession, folder: str, feature_set: str = "at_application") -> DataFrame:
    return feat.complete_rows(features_of(Tables(spark, folder)), feature_set)


def valid_forms(spark: SparkSession, folder: str) -> DataFrame:
    return validate.split_valid(Tables(spark, folder).application_forms)[0]


def select_feature_set(spark: SparkSession, folder: str) -> DataFrame:
    return feat.select_feature_set(spark, features_of(Tables(spark, folder)).columns)


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    return feat.stratified_split(labelled_rows(spark, folder))


def stratified_kfold(spark: SparkSession, folder: str) -> DataFrame:
    return feat.stratified_kfold(labelled_rows(spark, folder), K_FOLDS)


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    return feat.class_weights(fitting_rows(spark, folder))


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    pre = feat.fit_preprocessor(fitting_rows(spark, folder))
    return valid_forms(spark, folder).select(
        "form_id", *[c.alias(n) for c, n in zip(pre.scaled(), pre.numeric)]
    )


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    pre = feat.fit_preprocessor(fitting_rows(spark, folder))
    names = pre.feature_names[len(pre.numeric):]
    pairs = F.array(*[F.struct(F.lit(n).alias("feature"), c.cast("int").alias("value"))
                      for n, c in zip(names, pre.indicators())])
    return valid_forms(spark, folder).select("form_id", F.explode(pairs).alias("kv")).select(
        "form_id", "kv.feature", "kv.value"
    )


def preprocess_features(spark: SparkSession, folder: str) -> DataFrame:
    pre = feat.fit_preprocessor(fitting_rows(spark, folder))
    names = F.array(*[F.lit(n) for n in pre.feature_names])
    return valid_forms(spark, folder).select("form_id", pre.features_column().alias("features"),
                                             names.alias("feature_names"))


def smote_oversample(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    rows = fitting_rows(spark, folder)
    pre = feat.fit_preprocessor(rows)
    return smote(models.feature_frame(rows, pre), seed=seed)


def approx_default_neighbours(spark: SparkSession, folder: str, recall: float = 0.95) -> DataFrame:
    """Each defaulted loan's five nearest other defaults, searched so that ``recall`` of them are true ones."""
    rows = fitting_rows(spark, folder)
    defaults = models.feature_frame(rows, feat.fit_preprocessor(rows)).where("label = 1")
    return nearest_neighbours(cut_lineage(defaults.select("loan_id", "features")), recall=recall).select(
        F.col("query_id").alias("loan_id"), F.col("rank").alias("position"), F.col("cand_id").alias("neighbour_id"), F.col("dist").alias("distance"))


def _logistic(spark: SparkSession, folder: str) -> models.ScoringModel:
    return models.fit_scoring_model(cut_lineage(fitting_rows(spark, folder)), "at_application", "logistic")


def train_logistic(spark: SparkSession, folder: str) -> DataFrame:
    coefs = models.logistic_coefficients(_logistic(spark, folder))
    return spark.createDataFrame(coefs, "feature string, coefficient double")


def score_applications(spark: SparkSession, folder: str) -> DataFrame:
    model = _logistic(spark, folder)
    return model.score(valid_forms(spark, folder), keep=["form_id"])


def fit_scoring_model(spark: SparkSession, folder: str, kind: str = "logistic", sampler: str | None = None) -> DataFrame:
    """Fit the whole scoring model on the fitting rows and score them with it."""
    rows = cut_lineage(fitting_rows(spark, folder))
    model = models.fit_scoring_model(rows, "at_application", kind, sampler)
    return model.score(rows, keep=["loan_id"])


def train_boosted(spark: SparkSession, folder: str, feature_set: str = "at_application",
                  n_trees: int = models.N_TREES) -> DataFrame:
    """Fit class-weighted boosted trees and report each slot's split importance."""
    rows = cut_lineage(fitting_rows(spark, folder, feature_set))
    model = models.fit_scoring_model(rows, feature_set, "boosted", n_trees=n_trees)
    imp = model.classifier.featureImportances.toArray()
    out = [(feature_set, model.classifier.getNumTrees, model.n_rows_fit, name, float(v))
           for name, v in zip(model.feature_names, imp)]
    return spark.createDataFrame(out, "feature_set string, n_trees int, n_rows_fit bigint, feature string, importance double")


def _fold_metrics(scored: DataFrame) -> list[dict]:
    auc = metrics.roc_auc(scored, by=["fold"])
    ap = metrics.average_precision(scored, by=["fold"])
    return [r.asDict() for r in auc.join(ap, "fold").orderBy("fold").collect()]


def _dealt(rows: DataFrame, k: int = K_FOLDS) -> DataFrame:
    return cut_lineage(rows.join(feat.stratified_kfold(rows, k), "loan_id"))


def _without_each_fold(data: DataFrame, feature_set: str, kind: str, sampler: str | None = None, k: int = K_FOLDS) -> list[models.Training]:
    return [models.Training(data.where(F.col("fold") != f), feature_set, kind, sampler) for f in range(k)]


def _held_out(data: DataFrame, fitted: list[models.ScoringModel]) -> DataFrame:
    """Score each fold by the model that was fitted without it."""
    def one(f: int) -> DataFrame:
        scored = fitted[f].score(data.where(F.col("fold") == f), keep=["loan_id", "loan_status"])
        return cut_lineage(scored.select("loan_id", F.lit(f).alias("fold"), "score",
                                         F.col("loan_status").cast("int").alias("label")))

    return reduce(DataFrame.unionByName, concurrently(one, list(range(len(fitted)))))


def held_out_scores(rows: DataFrame, feature_set: str, kind: str, sampler: str | None = None,
                    k: int = K_FOLDS, n_trees: int = models.N_TREES) -> DataFrame:
    """Score every row once, by a model refitted on the other folds: loan_id, fold, score and label."""
    data = _dealt(rows, k)
    return _held_out(data, models.fit_scoring_models(_without_each_fold(data, feature_set, kind, sampler, k), n_trees))


def cross_validated(rows: DataFrame, feature_set: str, kind: str, sampler: str | None = None,
                    k: int = K_FOLDS, n_trees: int = models.N_TREES) -> list[dict]:
    """Per-fold out-of-fold ROC-AUC and average precision; each fold refits the whole model."""
    return _fold_metrics(held_out_scores(rows, feature_set, kind, sampler, k, n_trees))


def _summary(per_fold: list[dict]) -> dict:
    out = {}
    for key, name in (("roc_auc", "roc_auc"), ("average_precision", "pr_auc")):
        vals = [r[key] for r in per_fold if r[key] is not None]
        mean = sum(vals) / len(vals) if vals else None
        std = math.sqrt(sum((v - mean) ** 2 for v in vals) / len(vals)) if vals else None
        out[name], out[f"{name}_std"] = mean, std
    return out


def cross_validate(spark: SparkSession, folder: str, kind: str = "logistic") -> DataFrame:
    """Stratified 5-fold cross-validation of the scoring model: per fold, mean and population deviation."""
    per_fold = cross_validated(fitting_rows(spark, folder), "at_application", kind)
    s = _summary(per_fold)
    rows = [(str(r["fold"]), r["roc_auc"], r["average_precision"]) for r in per_fold]
    rows += [("mean", s["roc_auc"], s["pr_auc"]), ("std", s["roc_auc_std"], s["pr_auc_std"])]
    return spark.createDataFrame(rows, "fold string, roc_auc double, pr_auc double")


def _holdout(spark: SparkSession, folder: str) -> DataFrame:
    labelled = labelled_rows(spark, folder)
    return cut_lineage(labelled.join(feat.stratified_split(labelled), "loan_id"))


def _holdout_metrics(data: DataFrame, feature_set: str, kind: str, sampler: str | None = None,
                     n_trees: int = models.N_TREES) -> dict:
    return _all_holdout_metrics(data, [(feature_set, kind, sampler)], n_trees)[0]


def _all_holdout_metrics(data: DataFrame, configs: list[tuple], n_trees: int = models.N_TREES) -> list[dict]:
    """Metrics on the test part for each feature set, estimator and sampler, fitted on the training part."""
    train, test = data.where(F.col("part") == "train"), data.where(F.col("part") == "test")
    fitted = models.fit_scoring_models([models.Training(feat.complete_rows(train, c[0]), *c) for c in configs], n_trees)

    def measured(model: models.ScoringModel) -> dict:
        rows = feat.complete_rows(test, model.params["feature_set"])
        scored = model.score(rows, keep=["loan_id", "loan_status"]).withColumn("label", F.col("loan_status").cast("int"))
        return {"roc_auc": metrics.roc_auc(scored).first()["roc_auc"],
                "pr_auc": metrics.average_precision(scored).first()["average_precision"]}

    return concurrently(measured, fitted)


def compare_models(spark: SparkSession, folder: str, n_trees: int = models.N_TREES) -> DataFrame:
    """Feature sets x estimators on one holdout split, with a no-skill row; the
    leakage premium is the portfolio set's gain over the application set."""
    data = _holdout(spark, folder)
    configs = [(k, fs) for k in ("logistic", "boosted") for fs in ("at_application", "portfolio")]
    results = _all_holdout_metrics(data, [(fs, k, None) for k, fs in configs], n_trees)
    test = data.where(F.col("part") == "test").select("loan_id", F.col("loan_status").cast("int").alias("label"))
    base_rate = data.where(F.col("part") == "train").agg(F.avg("loan_status")).first()[0]
    no_skill = test.withColumn("score", F.lit(float(base_rate)))
    ns = {"roc_auc": metrics.roc_auc(no_skill).first()["roc_auc"],
          "pr_auc": metrics.average_precision(no_skill).first()["average_precision"]}
    by = {c: r for c, r in zip(configs, results)}
    rows = [("no_skill", "none", ns["roc_auc"], ns["pr_auc"], None, None)]
    for (k, fs), r in by.items():
        prem_auc = prem_ap = None
        if fs == "portfolio":
            app = by[(k, "at_application")]
            prem_auc, prem_ap = r["roc_auc"] - app["roc_auc"], r["pr_auc"] - app["pr_auc"]
        rows.append((k, fs, r["roc_auc"], r["pr_auc"], prem_auc, prem_ap))
    return spark.createDataFrame(rows, "model string, feature_set string, roc_auc double, pr_auc double, "
                                       "leakage_premium_roc_auc double, leakage_premium_pr_auc double")


def compare_imbalance(spark: SparkSession, folder: str, n_trees: int = models.N_TREES, tie_gap: float = 0.01) -> DataFrame:
    """Class weighting against SMOTE for the boosted application model: holdout
    average precision decides; a gap under ``tie_gap`` is settled by cross-validation."""
    data = _holdout(spark, folder)
    methods = [("class_weight", None), ("smote", "smote")]
    hold = _all_holdout_metrics(data, [("at_application", "boosted", m[1]) for m in methods], n_trees)
    gap = hold[0]["pr_auc"] - hold[1]["pr_auc"]
    cv = [None, None]
    decided_by = "holdout"
    if abs(gap) < tie_gap:
        dealt = _dealt(fitting_rows(spark, folder))
        fitted = models.fit_scoring_models([t for m in methods for t in _without_each_fold(dealt, "at_application", "boosted", m[1])], n_trees)
        cv = [_summary(_fold_metrics(_held_out(dealt, f)))["pr_auc"] for f in (fitted[:K_FOLDS], fitted[K_FOLDS:])]
        decided_by = "cross_validation"
        winner = 0 if cv[0] >= cv[1] else 1
    else:
        winner = 0 if gap > 0 else 1
    out = [(m[0], h["roc_auc"], h["pr_auc"], c, i == winner, decided_by)
           for i, (m, h, c) in enumerate(zip(methods, hold, cv))]
    return spark.createDataFrame(out, "method string, holdout_roc_auc double, holdout_pr_auc double, "
                                      "cv_pr_auc double, winner boolean, decided_by string")


def holdout_cv_agreement(spark: SparkSession, folder: str, kind: str = "logistic", tol: float = 0.02) -> DataFrame:
    """Holdout against cross-validated mean metrics of the same model."""
    hold = _holdout_metrics(_holdout(spark, folder), "at_application", kind)
    cv = _summary(cross_validated(fitting_rows(spark, folder), "at_application", kind))
    rows = [(m, hold[m], cv[m], abs(hold[m] - cv[m]), abs(hold[m] - cv[m]) < tol) for m in ("roc_auc", "pr_auc")]
    return spark.createDataFrame(rows, "metric string, holdout double, cv_mean double, gap double, ok boolean")


def count_complete(features: DataFrame, feature_set: str) -> int:
    """An independent count of the rows a fit may use (complete and labelled), written as SQL text."""
    numerics, _ = model_inputs(feature_set)
    cond = " AND ".join(["loan_status IS NOT NULL"] + [f"{c} IS NOT NULL" for c in numerics])
    return features.selectExpr(f"count_if({cond}) AS n").first()["n"]


class RowCountMismatch(RuntimeError):
    pass


def bundle_path(spark: SparkSession, folder: str, feature_set: str = "at_application",
                n_trees: int = models.N_TREES) -> str:
    key = _fingerprint(spark, folder, ("loans", "customers", "credit_bureau", "cities"),
                       f"{feature_set}:{n_trees}:{models.MAX_DEPTH}:{models.STEP_SIZE}:{models.SEED}:{code_version()}")
    return f"{checkpoint_root(spark)}/bundles/{key}"


def ensure_bundle(spark: SparkSession, folder: str, feature_set: str = "at_application",
                  n_trees: int = models.N_TREES) -> str:
    """The deployed model's bundle for this input snapshot, trained and saved if absent.

    Fits class-weighted boosted trees on every complete row, checks the fitted
    row count against an independent count, cross-validates, prices the
    cross-validated scores to find the model's own cutoff, validates the
    manifest and publishes the bundle by renaming a finished staging folder.
    The priced scores stay beside the model as ``cutoffs``, the
    cross-validated ones as ``held_out``.
    """
    from loanlens.plans.publish import _fs, path_exists

    path = bundle_path(spark, folder, feature_set, n_trees)
    if path_exists(spark, f"{path}/manifest.json"):
        return path
    features = features_of(Tables(spark, folder))
    rows = cut_lineage(feat.complete_rows(features, feature_set))
    n_counted = count_complete(features, feature_set)
    dealt = _dealt(rows)
    model, *without_fold = models.fit_scoring_models(
        [models.Training(rows, feature_set, "boosted"), *_without_each_fold(dealt, feature_set, "boosted")], n_trees)
    if model.n_rows_fit != n_counted:
        raise RowCountMismatch(f"fit used {model.n_rows_fit} rows but {n_counted} complete rows exist")
    scored = _held_out(dealt, without_fold)
    cv = _summary(_fold_metrics(scored))
    cutoffs = cut_lineage(price_cutoffs(scored, rows))
    manifest = {
        "cutoff": float(cutoffs.first()["recommended"]),
        "feature_set": feature_set,
        "trained_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(timespec="seconds"),
        "trained_on_n_rows": int(model.n_rows_fit),
        "metrics": cv,
        "params": model.params,
    }
    staging = f"{path}.staging-{uuid.uuid4().hex}"
    cutoffs.coalesce(1).write.parquet(f"{staging}/cutoffs")
    scored.write.parquet(f"{staging}/held_out")
    save_bundle(spark, staging, model, manifest, expected_n_rows=n_counted)
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, path)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst) and not path_exists(spark, f"{path}/manifest.json"):
        raise RuntimeError(f"could not publish bundle {path}")
    return path


def price_cutoffs(scored: DataFrame, features: DataFrame) -> DataFrame:
    """The cheapest cutoff for each recovery rate, priced on scores of rows that their model was not fitted on."""
    scored = scored.where("label is not null")
    terms = features.select("loan_id", F.col("loan_amnt").cast("double").alias("loan_amnt"), F.col("loan_int_rate").cast("double").alias("loan_int_rate"), "loan_term_months")
    best = thresholds.cost_optimal_threshold(thresholds.cost_sweep(thresholds.costed(scored.join(terms, "loan_id"))))
    return attach_row(best, scored.agg(F.count("*").alias("n"))).select("recovery", "n", "threshold", "avg_cost", "recommended")


def tune_bundle_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """The deployed model's own cutoff, from the cost of its errors on rows held out of its fits."""
    return spark.read.parquet(f"{ensure_bundle(spark, folder)}/cutoffs")


def train_and_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """The saved application model's manifest."""
    path = ensure_bundle(spark, folder)
    m = read_manifest(spark, path)
    row = [("at_application" if m.get("feature_set") is None else m["feature_set"], int(m["trained_on_n_rows"]),
            list(m["feature_names"]), m["metrics"]["roc_auc"], m["metrics"]["pr_auc"],
            m["metrics"]["roc_auc_std"], m["metrics"]["pr_auc_std"], dt.datetime.fromisoformat(m["trained_at"]))]
    return spark.createDataFrame(row, "feature_set string, n_rows_fit bigint, features array<string>, roc_auc double, "
                                      "pr_auc double, roc_auc_std double, pr_auc_std double, trained_at timestamp")


def model_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the saved bundle against the current count of complete rows."""
    path = ensure_bundle(spark, folder)
    expected = count_complete(features_of(Tables(spark, folder)), "at_application")
    errors = validate_manifest(read_manifest(spark, path), expected)
    return spark.createDataFrame([(not errors, errors)], "valid boolean, errors array<string>")


def refit_full(spark: SparkSession, folder: str, feature_set: str = "at_application", n_trees: int = models.N_TREES) -> DataFrame:
    """Refit on every complete row and compare the fitted row count with an independent count."""
    features = features_of(Tables(spark, folder))
    n_counted = count_complete(features, feature_set)
    n_fit = models.fit_scoring_model(cut_lineage(feat.complete_rows(features, feature_set)), feature_set, "boosted", n_trees=n_trees).n_rows_fit
    if n_fit != n_counted:
        raise RowCountMismatch(f"fit used {n_fit} rows but {n_counted} complete rows exist")
    return spark.createDataFrame([(feature_set, int(n_fit), int(n_counted), n_fit == n_counted)],
                                 "feature_set string, n_rows_fit bigint, n_rows_counted bigint, ok boolean")


def _layout(pre: feat.Preprocessor):
    fields, first, slots = [], {}, {}
    for i, f in enumerate(pre.slot_fields):
        if f not in first:
            first[f] = i
            fields.append(f)
        slots.setdefault(f, []).append(i)
    return [(first[f], f, slots[f]) for f in fields]


def tree_shap(spark: SparkSession, folder: str) -> DataFrame:
    """Log-odds attributions of the deployed boosted model for every complete modelling row."""
    path = ensure_bundle(spark, folder)
    model, _ = load_bundle(spark, path)
    rows = feat.complete_rows(features_of(Tables(spark, folder)), "at_application")
    x = model.preprocessor.transform(rows, keep=("loan_id",))
    out = shap_table(x, "features", f"{path}/model/classifier", len(model.feature_names))
    total = F.aggregate("contributions", F.lit(0.0), lambda a, v: a + v)
    return out.select("loan_id", "base_value", "contributions",
                      (1.0 / (1.0 + F.exp(-(F.col("base_value") + total)))).alias("margin_score"))


def decide_forms(forms: DataFrame, model: models.ScoringModel, classifier_path: str,
                 cutoff: float = DEFAULT_CUTOFF, n: int = 3) -> DataFrame:
    """Validate, score, decide and explain application forms, one row per form_id.

    Invalid forms keep their errors and get no score, decision or reasons.
    Everything is row-local: the same function serves batch and stream.
    """
    d = validate.distinct_forms(forms).withColumn("errors", validate.form_errors())
    d = d.withColumn("valid", F.size("errors") == 0)
    raw_fields = list(dict.fromkeys(model.preprocessor.slot_fields))
    valid = d.where("valid")
    scored = model.score(valid, keep=["form_id", "valid", "errors", *raw_fields], features=True)
    scored = scored.select("form_id", "valid", "errors", "score", "feature_values",
                           *[F.col(c).cast("string").alias(f"__raw_{c}") for c in raw_fields])
    attributed = shap_table(scored, "feature_values", classifier_path, len(model.feature_names),
                            keep=["form_id", "valid", "errors", "score", *[f"__raw_{c}" for c in raw_fields]])
    layout = _layout(model.preprocessor)
    sums = F.array(*[
        F.struct(F.lit(first).alias("first_slot"), F.lit(field).alias("field"),
                 F.aggregate(F.array(*[F.element_at("contributions", s + 1) for s in slots]), F.lit(0.0),
                             lambda a, v: a + v).alias("contribution"))
        for first, field, slots in layout
    ])
    values = F.create_map(*[x for c in raw_fields for x in (F.lit(c), F.col(f"__raw_{c}"))])
    decided = attributed.select(
        "form_id", "valid", "errors", "score", decide(F.col("score"), cutoff).alias("decision"),
        explain.top_reasons_column(sums, values, n).alias("reasons"),
    )
    rejected = d.where(~F.col("valid")).select(
        "form_id", "valid", "errors", F.lit(None).cast("double").alias("score"),
        F.lit(None).cast("string").alias("decision"), F.lit(None).cast(explain.REASON_TYPE).alias("reasons"),
    )
    return decided.unionByName(rejected)


def decide_and_explain(spark: SparkSession, folder: str, cutoff: float | None = DEFAULT_CUTOFF) -> DataFrame:
    """Decide every application form with the deployed model; without a cutoff its own one, tuned by cost, applies."""
    path = ensure_bundle(spark, folder)
    model, manifest = load_bundle(spark, path)
    cutoff = manifest["cutoff"] if cutoff is None else cutoff
    return decide_forms(Tables(spark, folder).application_forms, model, f"{path}/model/classifier", cutoff)


def rank_features(rows: DataFrame, model: models.ScoringModel, classifier_path: str) -> DataFrame:
    """Mean absolute attribution of every model feature over some rows, largest first.

    The attributions are summed where they are computed; none is stored.
    """
    x = rows.select(model.preprocessor.features_column().alias("features"))
    totals = sum_attributions(x, "features", classifier_path, len(model.feature_names))
    names = F.array(*[F.struct(F.lit(n).alias("feature"), F.lit(f).alias("field")) for n, f in zip(model.feature_names, model.preprocessor.slot_fields, strict=True)])
    means = totals.withColumn("name", F.get(names, F.col("slot"))).select("slot", "name.feature", "name.field", "n", (F.col("total") / F.col("n")).alias("mean_abs"))
    # One row for each feature, so a single task ranks them.
    return means.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("mean_abs"), "slot")))


def bundle_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Which features drive the deployed model, over every row it was fitted on."""
    path = ensure_bundle(spark, folder)
    model, _ = load_bundle(spark, path)
    return rank_features(fitting_rows(spark, folder).where("loan_status is not null"), model, f"{path}/model/classifier")


def score_pending(pending: DataFrame, model: models.ScoringModel, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Score loans that have all numbers the model reads, and name the missing ones of the others, which get no decision."""
    numeric = sorted(model.preprocessor.numeric)
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in numeric])).alias("missing")
    flagged = pending.select("*", missing)
    ids = ["loan_id", "application_ref", "missing"]
    scored = model.score(flagged.where(F.size("missing") == 0), keep=ids)
    unscored = flagged.where(F.size("missing") > 0).select(*ids, F.lit(None).cast("double").alias("score"))
    return scored.unionByName(unscored).withColumn("decision", decide(F.col("score"), cutoff))


def score_pending_loans(spark: SparkSession, folder: str, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Default score and decision of every daily loan that has no outcome yet.

    The predictions are written as a table of their own below the shared
    checkpoint folder; the loans keep their empty label.
    """
    model, _ = load_bundle(spark, ensure_bundle(spark, folder))
    path = f"{checkpoint_root(spark)}/predictions/{uuid.uuid4().hex}"
    score_pending(pending_features(Tables(spark, folder)), model, cutoff).write.parquet(path)
    return spark.read.parquet(path)


def forecast_pending_losses(spark: SparkSession, folder: str, n_trees: int = models.N_TREES) -> DataFrame:
    """Expected defaults and losses per grade of the daily loans without an outcome.

    The loans are on the books, so the portfolio model may read their grade and
    rate; it is kept as a bundle of its own. Its scores become probabilities by
    what happened to loans that it scored without having seen them.
    """
    path = ensure_bundle(spark, folder, "portfolio", n_trees)
    model, _ = load_bundle(spark, path)
    calibration = calibrate.fit_calibration(calibrate.outcome_rates(spark.read.parquet(f"{path}/held_out")))
    pending = cut_lineage(pending_features(Tables(spark, folder)))
    complete = feat.complete_rows(pending, "portfolio")
    missing = pending.where(F.array_contains(F.array(*[F.col(c).isNull() for c in model.preprocessor.numeric]), True))
    return calibrate.forecast_losses(model.score(complete, keep=["loan_grade", "loan_amnt"]), missing, calibration)
