"""Modelling jobs on the 70/30 holdout split of the valid labeled rows, and
scoring of the unlabeled cohort."""

from __future__ import annotations

from pyspark.ml.feature import IndexToString, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.functions import metrics
from coursecast.functions.joins import side_by_side
from coursecast.operators import knn, lda, naive_bayes as nb, trees
from coursecast.operators.transforms import (apply_scaling, feature_vector, fit_label_indexer,
                                             scaling_stats)
from coursecast.operators.validate import quarantined_rows
from coursecast.plans.common import best_features, labeled, shared_labeled, split_labeled, unlabeled
from coursecast.schema import FEATURES, ID, LABEL
from coursecast.sources.tables import read_table
from coursecast.storage import run_folder

K_NEIGHBOURS = 50


# ---------------------------------------------------------------- neighbours

def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout rows voted by their 50 nearest training rows on the 20 best features."""
    train, hold = split_labeled(spark, data_dir)
    feats = best_features(shared_labeled(spark, data_dir))
    votes = knn.knn_vote(train, hold, feats, K_NEIGHBOURS)
    return hold.select(ID, LABEL).join(votes, ID).select(ID, LABEL, "votes_1", "prediction")


def scaled_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """As knn_classify, after standardizing with training-row statistics."""
    train, hold = split_labeled(spark, data_dir)
    feats = best_features(shared_labeled(spark, data_dir))
    stats = scaling_stats(train, feats).first().asDict()
    votes = knn.knn_vote(apply_scaling(train, stats, feats), apply_scaling(hold, stats, feats),
                         feats, K_NEIGHBOURS)
    return hold.select(ID, LABEL).join(votes, ID).select(ID, LABEL, "votes_1", "prediction")


def knn_score_unlabeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote every valid unlabeled enrollment by its 50 nearest labeled ones; write."""
    v, u = labeled(spark, data_dir), unlabeled(spark, data_dir)
    votes = knn.knn_vote(v, u, best_features(v), K_NEIGHBOURS)
    path = run_folder(spark, "knn_score_unlabeled")
    votes.select(ID, "votes_1", "prediction").write.parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------- linear and Bayes

def lda_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    train, hold = split_labeled(spark, data_dir)
    feats = best_features(shared_labeled(spark, data_dir))
    model = lda.fit_lda(train, feats)
    return lda.predict_lda(hold, model).select(ID, LABEL, "score", "prediction")


def gaussian_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    train, hold = split_labeled(spark, data_dir)
    feats = best_features(shared_labeled(spark, data_dir))
    model = nb.fit_gaussian_nb(train, feats)
    return nb.predict_nb(hold, model).select(ID, LABEL, "prob_1", "prediction")


def nb_score_unlabeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes fitted on all labeled rows, applied to the unlabeled cohort; write."""
    v, u = labeled(spark, data_dir), unlabeled(spark, data_dir)
    feats = best_features(v)
    scored = nb.predict_nb(u, nb.fit_gaussian_nb(v, feats)).select(ID, "prob_1", "prediction")
    path = run_folder(spark, "nb_score_unlabeled")
    scored.write.parquet(path)
    return spark.read.parquet(path)


def holdout_report(scored: DataFrame, score: str) -> DataFrame:
    """One row: ``n_holdout, accuracy, auc, mcc, abs_mcc``."""
    acc = metrics.accuracy(scored).select(F.col("n").alias("n_holdout"), "accuracy")
    auc = metrics.roc_auc(scored, score=score)
    mcc = metrics.matthews_correlation(scored)
    return side_by_side(acc, auc, mcc)


def nb_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_report(gaussian_nb(spark, data_dir), "prob_1")


def lda_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_report(lda_classify(spark, data_dir), "score")


# ------------------------------------------------------------------- trees

def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fully grown Gini tree on the 20 best features."""
    train, hold = split_labeled(spark, data_dir)
    feats = best_features(shared_labeled(spark, data_dir))
    model = trees.fit_tree(train, feats)
    return (model.transform(trees.assemble(hold, feats))
            .select(ID, LABEL, F.col("prediction").cast("double")))


def _fixed_forest(spark: SparkSession, data_dir: str):
    train, hold = split_labeled(spark, data_dir)
    model = trees.fit_forest(train, FEATURES, **trees.FIXED_FOREST)
    return model, train, hold


def random_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tree of the fixed forest: depth, node count and leaf count."""
    model, _, _ = _fixed_forest(spark, data_dir)
    return trees.tree_summary(model)


def forest_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _, _ = _fixed_forest(spark, data_dir)
    return trees.forest_nodes(spark, model, FEATURES)


def forest_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout rows predicted by majority of the fixed forest's 15 tree votes."""
    model, _, hold = _fixed_forest(spark, data_dir)
    votes = trees.hard_votes(trees.assemble(hold, FEATURES), model, [ID, LABEL])
    half = model.getNumTrees // 2 + 1
    return votes.withColumn("prediction", F.when(F.col("votes_1") >= half, 1.0).otherwise(0.0))


def score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soft-vote scores of the fixed forest for holdout and unlabeled rows."""
    model, _, hold = _fixed_forest(spark, data_dir)
    rows = hold.select(ID, LABEL, *FEATURES).unionByName(
        unlabeled(spark, data_dir).select(ID, F.lit(None).cast("double").alias(LABEL), *FEATURES))
    probs = vector_to_array(F.col("probability"))
    return (model.transform(trees.assemble(rows, FEATURES))
            .select(ID, LABEL, probs[0].alias("prob_0"), probs[1].alias("prob_1"))
            .withColumn("prediction", F.when(F.col("prob_1") > F.col("prob_0"), 1.0).otherwise(0.0)))


def forest_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC, precision and recall by threshold, and error of the fixed forest's votes."""
    scored = forest_vote(spark, data_dir)
    auc = metrics.roc_auc(scored, score="prediction").select(
        F.lit("auc").alias("metric"), F.lit(None).cast("double").alias("threshold"),
        F.col("auc").alias("value"))
    prec = metrics.precision_by_threshold(scored, score="prediction").select(
        F.lit("precision").alias("metric"), "threshold", F.col("precision").alias("value"))
    rec = metrics.recall_by_threshold(scored, score="prediction").select(
        F.lit("recall").alias("metric"), "threshold", F.col("recall").alias("value"))
    err = metrics.error_rate(scored).select(
        F.lit("error").alias("metric"), F.lit(None).cast("double").alias("threshold"),
        F.col("error_rate").alias("value"))
    return auc.unionByName(prec).unionByName(rec).unionByName(err)


def score_unlabeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed forest trained on all labeled rows votes on every valid unlabeled
    enrollment; invalid unlabeled rows are quarantined.  Both are written."""
    v = labeled(spark, data_dir)
    model = trees.fit_forest(v, FEATURES, **trees.FIXED_FOREST)
    raw_u = read_table(spark, data_dir, "features_unlabeled")
    out = run_folder(spark, "score_unlabeled")
    quarantined_rows(raw_u, FEATURES, None).write.parquet(f"{out}/quarantine")
    votes = trees.hard_votes(trees.assemble(unlabeled(spark, data_dir), FEATURES), model, [ID])
    n = model.getNumTrees
    scored = votes.select(ID, (F.col("votes_1") / F.lit(float(n))).alias("probability")).withColumn(
        "prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0))
    scored.write.parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")


# ---------------------------------------------------------- indexed forest

def indexed_inputs(v: DataFrame, rows: DataFrame):
    """Label dictionary and categorical feature indexing, both fitted on ``v``,
    applied to ``rows``.  Returns (rows with indexedLabel/indexedFeatures,
    label texts, index of class '1.0')."""
    label_model = fit_label_indexer(v)
    vec_model = VectorIndexer(inputCol="features", outputCol="indexedFeatures",
                              maxCategories=2).fit(v.select(feature_vector(FEATURES).alias("features")))
    assembled = rows.withColumn("features", feature_vector(FEATURES)).withColumn(
        "__label_text", F.col(LABEL).cast("string"))
    indexed = label_model.setInputCol("__label_text").setOutputCol("indexedLabel").setHandleInvalid(
        "keep").transform(assembled)
    indexed = vec_model.transform(indexed).drop("__label_text")
    labels = list(label_model.labels)
    return indexed, labels, labels.index("1.0") if "1.0" in labels else 1


def indexed_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label indexing, categorical indexing, a 10-tree forest and label decoding."""
    v = labeled(spark, data_dir)
    train, hold = split_labeled(spark, data_dir)
    train_ix, labels, one = indexed_inputs(v, train)
    hold_ix, _, _ = indexed_inputs(v, hold)
    cfg = trees.TUNED_FOREST
    model = trees.fit_forest(train_ix, FEATURES, cfg["num_trees"], cfg["max_depth"], cfg["max_bins"],
                             cfg["subset"], label="indexedLabel", features_col="indexedFeatures",
                             assembled=True)
    scored = model.transform(hold_ix)
    decoded = IndexToString(inputCol="prediction", outputCol="predicted_label",
                            labels=labels).transform(scored)
    return decoded.select(ID, LABEL, F.col("indexedLabel").alias("indexed_label"),
                          vector_to_array("probability")[one].alias("prob_1"),
                          "prediction", "predicted_label")


# ------------------------------------------------------------ explanations

def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini importance of each feature in the fixed forest (trees' impurity
    decrease per feature, normalised to sum to 1), with its rank."""
    model, _, _ = _fixed_forest(spark, data_dir)
    imp = model.featureImportances.toArray()
    rows = [(f, i, float(imp[i])) for i, f in enumerate(FEATURES)]
    ranked = sorted(rows, key=lambda r: (-r[2], r[1]))
    return spark.createDataFrame([(f, i, w, k + 1) for k, (f, i, w) in enumerate(ranked)],
                                 "feature string, position int, importance double, rank int")


def course_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per course: enrollments without an outcome, scored by the fixed forest
    trained on all valid labeled rows, and the share predicted to drop out.

    The enrollments' features are built from the raw activity log, so the
    report follows the courses as they run."""
    from coursecast.plans.activity_jobs import prepared
    from coursecast.operators import features as fe

    model = trees.fit_forest(labeled(spark, data_dir), FEATURES, **trees.FIXED_FOREST)
    p = prepared(spark, data_dir)
    open_rows = fe.feature_matrix(p, labeled=False)
    votes = trees.hard_votes(trees.assemble(open_rows, FEATURES), model, [ID])
    n = float(model.getNumTrees)
    scored = votes.join(p.enrollments.select(ID, "course_id"), ID)
    return scored.groupBy("course_id").agg(
        F.count("*").alias("n_enrollments"),
        F.count_if(F.col("votes_1") / n > 0.5).alias("n_predicted_dropouts"),
        F.avg((F.col("votes_1") / n > 0.5).cast("double")).alias("predicted_dropout_rate"),
        F.avg(F.col("votes_1") / n).alias("mean_dropout_vote"))


def calibration_curve(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Naive Bayes holdout probabilities in equal-width bins: rows, mean
    predicted probability and observed dropout rate per bin."""
    scored = gaussian_nb(spark, data_dir)
    b = F.least(F.floor(F.col("prob_1") * bins), F.lit(bins - 1)).cast("int")
    return scored.groupBy(b.alias("bin")).agg(
        F.count("*").alias("n"), F.avg("prob_1").alias("mean_probability"),
        F.avg("label").alias("observed_rate"))
