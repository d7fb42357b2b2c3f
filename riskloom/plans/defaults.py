"""Jobs on observed defaults: training table, classifiers, back-test of stored models, approval cut-off."""

from __future__ import annotations

import math
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import materialize, output_path
from riskloom.functions import scoring as sf
from riskloom.functions import time as tf
from riskloom.operators import calibration
from riskloom.operators import features as feat
from riskloom.operators import linear_model as lm
from riskloom.operators import metrics as mt
from riskloom.operators import outcomes as oc
from riskloom.operators import scorecard
from riskloom.operators.stages import BinEvidence, LogisticRisk
from riskloom.plans import training
from riskloom.plans.scoring import DEFAULT_MODEL
from riskloom.sources import tables

LABEL = "defaulted"
CUTOFFS = range(5, 100, 5)
#: Months of a back-test that are fitted at the same time.
MONTHS_AT_ONCE = 4


def default_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers' features as known when the credit was granted, with the real outcome; written and read back."""
    names = [f.name for f in tables.request_fields(spark, data_dir)]
    known = oc.latest_outcomes(tables.credit_outcomes(spark, data_dir))
    table = oc.features_at_grant(tables.transactions(spark, data_dir), known, names)
    out = output_path(spark, "default_training_table")
    table.write.parquet(out)
    return spark.read.schema(table.schema).parquet(out)


def default_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both classifiers on real outcomes; predictions, metrics and the forest are written."""
    names = [f.name for f in tables.request_fields(spark, data_dir)]
    table = default_training_table(spark, data_dir).drop("granted_at")
    run = training.train_models(training.hold_out(table, names, LABEL, output_path(spark, "default_model_training")))
    aucs = [(m, mt.probability_auc(run.predictions.where(F.col("model") == m), LABEL)) for m in training.MODELS]
    return (run.metrics.join(F.broadcast(spark.createDataFrame(aucs, "model string, probability_auc double")), "model")
            .select("model", "params", F.col("n_test").cast("long"), "accuracy", "precision", "recall", "f1",
                    "roc_auc", "probability_auc"))


def fit_scorecard(borrowers: DataFrame, names: list[str]) -> PipelineModel | None:
    """Bins, weights of evidence and coefficients as one model; None unless some borrowers defaulted and some repaid."""
    if borrowers.select(LABEL).distinct().count() < 2:
        return None
    return Pipeline(stages=[BinEvidence(names, LABEL), LogisticRisk([f"{n}_woe" for n in names], LABEL)]).fit(borrowers)


def default_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """A scorecard learned from observed defaults: what each bin of each feature does to the odds of default.

    A borrower's odds are the product of the factors of their bins and the
    intercept.  The model is saved, loaded again and used to score the borrowers;
    both the model and the scores stay in the job's folder.
    """
    names = [f.name for f in tables.request_fields(spark, data_dir)]
    table = default_training_table(spark, data_dir)
    model, base = fit_scorecard(table, names), output_path(spark, "default_scorecard")
    weights: dict[str, float] = {}
    if model is None:
        known = scorecard.fit_bins(table, names, LABEL)
    else:
        model.save(f"{base}/model")
        loaded = PipelineModel.load(f"{base}/model")
        loaded.transform(table).select("CustomerId", LABEL, "log_odds", "risk_probability").write.parquet(f"{base}/borrowers")
        known, weights = loaded.stages[0].bins(), loaded.stages[1].weights()
    rows = [(b.feature, b.number, b.lo, b.hi, b.n, b.n_bad, b.woe, math.exp(weights[f"{b.feature}_woe"] * b.woe) if weights else None) for b in known]
    n, bad = table.agg(F.count(F.lit(1)), F.coalesce(F.sum(LABEL), F.lit(0))).first()
    rows.append((lm.INTERCEPT, 0, None, None, n, bad, None, math.exp(weights[lm.INTERCEPT]) if weights else None))
    return spark.createDataFrame(rows, "feature string, bin int, lo double, hi double, n bigint, n_defaulted bigint, woe double, odds_factor double")


def scorecard_monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a scorecard refitted every month would have predicted that month's new credits.

    Each month's scorecard learns only from outcomes recorded before the month
    began.  The feed is summed up once for all grants; each month then picks the
    borrowers known by then.  Without defaults or without repaid credits among
    them there is no scorecard, and the month has counts only.
    """
    names = [f.name for f in tables.request_fields(spark, data_dir)]
    outcomes = tables.credit_outcomes(spark, data_dir)
    sums = materialize(oc.sums_at_grant(tables.transactions(spark, data_dir), outcomes, names))
    borrowers = (oc.features_from_grant_sums(sums, oc.latest_outcomes(outcomes), names)
                 .withColumn("month", tf.utc_month_start("granted_at")))
    base = output_path(spark, "scorecard_monthly_backtest")

    def test_month(month):
        known = oc.latest_outcomes(outcomes.where(F.col("observed_at") < tf.day_start(F.lit(month))))
        train = oc.features_from_grant_sums(sums, known, names)
        model = fit_scorecard(train, names)
        test = feat.with_engagement(borrowers.where(F.col("month") == F.lit(month)), feat.minmax_bounds(train, feat.RFM))
        if model is None:
            scored = test.withColumn("z", F.lit(None).cast("double"))
        else:
            model.save(f"{base}/models/{month}")
            scored = model.transform(test).withColumn("z", F.round("log_odds", 6))
        scored.select("month", LABEL, "z").write.parquet(f"{base}/scores/{month}")
        return month, train.count()

    months = sorted(r.month for r in borrowers.select("month").distinct().collect())
    with ThreadPool(MONTHS_AT_ONCE) as pool:
        trained = pool.map(inheritable_thread_target(spark)(test_month), months, chunksize=1)
    trained = spark.createDataFrame(trained, "month date, n_train bigint")
    if not months:
        return trained.selectExpr("month", "n_train", "0L n_test", "0D default_share", "0D mean_probability", "0D roc_auc")
    scores = spark.read.schema(f"month date, {LABEL} int, z double").parquet(*[f"{base}/scores/{m}" for m in months])
    fit = scores.groupBy("month").agg(F.count(F.lit(1)).alias("n_test"), F.avg(LABEL).alias("default_share"),
                                      F.avg(sf.sigmoid(F.col("z"))).alias("mean_probability"))
    # Six decimals of the log odds are nine of a thousandth of them.
    ranked = scores.where("z is not null").withColumn("z", F.col("z") / 1000)
    ranking = mt.ranking_metrics(ranked, "month", LABEL, "z").select("month", "roc_auc")
    return (fit.join(F.broadcast(trained), "month").join(ranking, "month", "left")
            .select("month", "n_train", "n_test", "default_share", "mean_probability", "roc_auc"))


def calibrated_default_probabilities(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Every customer's real probability of default, read off a curve from a stored model's probability.

    The curve is learned from observed outcomes, saved in the job's folder and
    loaded again for scoring.  Without borrowers the default probability, score
    and label are null.
    """
    names = [f.name for f in tables.request_fields(spark, data_dir)]
    p = F.round(lm.probability(tables.model_weights(spark, data_dir, model_id), names), 9).alias("model_probability")
    curve = calibration.fit_curve(default_training_table(spark, data_dir).select(p, LABEL), "model_probability", LABEL)
    if curve is not None:
        path = f"{output_path(spark, 'calibrated_default_probabilities')}/curve"
        curve.save(path)
        curve = IsotonicRegressionModel.load(path)
    customers = feat.customer_features(tables.transactions(spark, data_dir), names).select("CustomerId", p)
    real = F.round("default_probability", 9)
    return (calibration.calibrate(customers, curve, "model_probability", "default_probability")
            .withColumn("default_probability", real)
            .select("CustomerId", "model_probability", "default_probability",
                    sf.credit_score(F.col("default_probability")).alias("credit_score"),
                    sf.policy_label(F.col("default_probability")).alias("policy_label")))


def stored_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each stored model's probability at grant time ranks and matches later defaults."""
    names = [f.name for f in tables.request_fields(spark, data_dir)]
    table = default_training_table(spark, data_dir)
    models = tables.model_ids(spark, data_dir)
    scores = [F.struct(F.lit(m).alias("model_id"),
                       F.round(lm.probability(tables.model_weights(spark, data_dir, m), names), 9).alias("p"))
              for m in models]
    scored = table.select(LABEL, F.inline(F.array(*scores)))
    fit = scored.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("n_defaulted"), F.avg("p").alias("mean_probability"),
        F.avg(F.pow(F.col("p") - F.col(LABEL), 2)).alias("brier"))
    ranking = mt.ranking_metrics(scored, "model_id", LABEL, "p")
    return (spark.createDataFrame([(m,) for m in models], "model_id string")
            .join(fit, "model_id", "left").join(ranking, "model_id", "left")
            .select("model_id", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    F.coalesce("n_defaulted", F.lit(0)).cast("long").alias("n_defaulted"),
                    "mean_probability", "brier", "roc_auc", "ks"))


def approval_cutoff_curve(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """For each probability limit, the borrowers approved and the default share on either side of it."""
    names = [f.name for f in tables.request_fields(spark, data_dir)]
    p = lm.probability(tables.model_weights(spark, data_dir, model_id), names)
    scored = default_training_table(spark, data_dir).select(p.alias("p"), F.col(LABEL).alias("d"))
    counts = scored.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("d") == 1).alias("bad"),
        *[F.count_if(F.col("p") <= c / 100).alias(f"n{c}") for c in CUTOFFS],
        *[F.count_if((F.col("p") <= c / 100) & (F.col("d") == 1)).alias(f"bad{c}") for c in CUTOFFS])
    rows = counts.select("n", "bad", F.inline(F.array(*[
        F.struct(F.lit(c).alias("cutoff_pct"), F.col(f"n{c}").alias("n_approved"), F.col(f"bad{c}").alias("bad_approved"))
        for c in CUTOFFS])))
    return rows.select(
        "cutoff_pct", "n_approved", F.try_divide("n_approved", "n").alias("approved_share"),
        F.try_divide("bad_approved", "n_approved").alias("default_share_approved"),
        F.try_divide(F.col("bad") - F.col("bad_approved"), F.col("n") - F.col("n_approved")).alias("default_share_declined"))
