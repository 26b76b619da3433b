import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from loanlens.operators import boosting
from loanlens.operators.boosting import fit_all_boosted, fit_boosted


def _rows(spark, n=800):
    """Made-up rows: two-valued, few-valued and constant features, all with at most 32 values, so that both fits see equal thresholds."""
    rng = np.random.default_rng(6)
    x = np.column_stack([rng.integers(0, 30, n), rng.integers(0, 2, (n, 9)), rng.integers(0, 5, n), np.ones(n)]).astype(float)
    y = (x[:, 0] / 10 + x[:, 1] - x[:, 9] * x[:, 10] / 2 + rng.normal(size=n) > 1.5).astype(int)
    rows = [(i, x[i].tolist(), int(y[i]), 2.5 if y[i] else 1.0) for i in range(n)]
    return spark.createDataFrame(rows, "id long, features array<double>, label int, weight double")


def _scores(model, rows):
    x = rows.withColumn("features", array_to_vector("features"))
    return [r[0] for r in model.transform(x).orderBy("id").select(vector_to_array("probability")[1]).collect()]


def test_trees_equal_those_of_spark_ml(spark):
    rows = _rows(spark)
    x = rows.withColumn("features", array_to_vector("features"))
    theirs = GBTClassifier(weightCol="weight", maxIter=7, maxDepth=3, stepSize=0.1).fit(x)
    ours = fit_boosted(rows, 7, 3, 0.1)
    assert np.allclose(_scores(ours, rows), _scores(theirs, rows), atol=1e-4)
    assert np.allclose(ours.featureImportances.toArray(), theirs.featureImportances.toArray(), atol=1e-3)


def test_scores_do_not_depend_on_the_order_of_rows(spark):
    rows = _rows(spark)
    assert _scores(fit_boosted(rows, 6, 4, 0.1), rows) == _scores(fit_boosted(rows.repartition(5), 6, 4, 0.1), rows)


def _spread(monkeypatch):
    """Let 200 rows fill a task."""
    monkeypatch.setattr(boosting, "TASK_ROWS", (200, 200))


def test_a_tree_reads_the_rows_once_for_each_level(spark, monkeypatch):
    """Fits run hundreds of trees, so jobs that a tree needs besides its levels decide how long they take."""
    _spread(monkeypatch)
    spark.sparkContext.setJobGroup("boosting", "count jobs")
    fit_boosted(_rows(spark).repartition(4), 12, 3, 0.1)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("boosting")
    spark.sparkContext._jsc.clearJobGroup()
    assert 12 * 3 <= len(jobs) <= 12 * 3 + 6


def _fit_three(spark, rows):
    """Three models fitted together, the frames they are fitted to, the number of jobs and that of the last job's tasks."""
    parts = [rows, rows.where("id % 3 > 0"), rows.where("id % 3 < 2").withColumn("weight", F.lit(1.0))]
    spark.sparkContext.setJobGroup("together", "count jobs")
    before = set(spark.sparkContext.statusTracker().getJobIdsForGroup("together"))
    together = fit_all_boosted(parts, 12, 3, 0.1)
    tracker = spark.sparkContext.statusTracker()
    jobs = set(tracker.getJobIdsForGroup("together")) - before
    last_pass = tracker.getStageInfo(max(tracker.getJobInfo(max(jobs)).stageIds))
    spark.sparkContext._jsc.clearJobGroup()
    return together, parts, len(jobs), last_pass.numTasks


def test_models_fitted_together_share_their_passes(spark, monkeypatch):
    rows = _rows(spark).repartition(4).persist()
    alone = [_scores(fit_boosted(p, 12, 3, 0.1), rows) for p in _fit_three(spark, rows)[1]]
    _spread(monkeypatch)
    together, _, n_jobs, n_tasks = _fit_three(spark, rows)
    assert 12 * 3 <= n_jobs <= 12 * 3 + 3 * 6
    assert n_tasks == 4 + 3 + 3
    assert [_scores(m, rows) for m in together] == alone


def test_models_of_few_rows_are_each_grown_in_one_task(spark):
    """A job for each level of each tree would take minutes, however few the rows."""
    rows = _rows(spark)
    together, parts, n_jobs, n_tasks = _fit_three(spark, rows)
    assert n_jobs <= 3 * 6
    assert n_tasks == 3
    assert [_scores(m, rows) for m in together] == [_scores(fit_boosted(p, 12, 3, 0.1), rows) for p in parts]


def test_building_a_model_takes_no_call_to_the_jvm_for_each_node(spark, monkeypatch):
    """Hundreds of trees have thousands of nodes; a call for each would take longer than the fit."""
    client = spark.sparkContext._gateway._gateway_client
    send = client.send_command

    def built(depth: int):
        splits = [[boosting.Split(0, 31, 3, k, k + 0.5) for k in range(2 ** level)] for level in range(depth)]
        nodes = [np.column_stack([np.full(2 ** level, 16.0 / 2 ** level), np.arange(2 ** level), np.ones(2 ** level)]) for level in range(depth + 1)]
        sent = []
        monkeypatch.setattr(client, "send_command", lambda command, *args, **kwargs: sent.append(command) or send(command, *args, **kwargs))
        model = boosting._as_model(spark, [boosting.Tree(splits, np.zeros(2 ** depth), nodes)] * 20, [1.0] * 20, 5)
        monkeypatch.undo()
        assert (model.getNumTrees, model.totalNumNodes, model.numFeatures) == (20, 20 * (2 ** (depth + 1) - 1), 5)
        # The release of objects that are no longer used depends on Python's memory alone.
        return len([c for c in sent if not c.startswith("m\nd\n")])

    assert built(3) == built(1)


def test_rows_that_one_task_fits_sooner_need_no_job_for_each_level(spark):
    x = F.array((F.col("id") % 30).cast("double"), (F.col("id") % 7).cast("double"))
    rows = spark.range(0, 120_000, 1, 4).select(x.alias("features"), F.expr("int(id % 30 + id % 7 > 17)").alias("label"), F.lit(1.0).alias("weight"))
    spark.sparkContext.setJobGroup("middling", "count jobs")
    fit_boosted(rows, 12, 3, 0.1)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("middling")
    spark.sparkContext._jsc.clearJobGroup()
    assert len(jobs) <= 6
