"""Model selection: cross-validated comparisons and forest tuning.

Cross-validation folds are stratified and unshuffled (each class ordered by
enrollment id, cut into five contiguous runs).  Naive Bayes, the linear
discriminant and chi-squared selection are fitted for all five folds from a
single pass of per-(fold, class) statistics; nearest neighbours scores all
folds in one blocked job that ignores same-fold candidates.  Trees and
forests are fitted per fold with Spark ML.

Forest tuning evaluates the full grid (tree counts 20, 23, ..., 200 and depths 1,
3, 5, 7, 9).  Every fold gets one forest of the largest size and depth; its trees
grow independently and level by level, so the first n trees, cut at a depth, are the
forest of n trees of that depth.  The search costs 5 forest fits instead of 1,525 and
skips no grid point.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.functions import metrics
from coursecast.functions.joins import side_by_side
from coursecast.operators import knn, lda, naive_bayes as nb, trees
from coursecast.operators.moments import Moments, grouped_moments
from coursecast.operators.selection import chi2_scores_without_fold, rank_features
from coursecast.operators.splits import random_folds, stratified_folds
from coursecast.operators.transforms import apply_scaling, fit_label_indexer
from coursecast.plans.common import K_BEST, best_features, labeled, shared_labeled, split_labeled, unlabeled
from coursecast.plans.model_jobs import K_NEIGHBOURS, indexed_inputs
from coursecast.schema import FEATURES, ID, LABEL
from coursecast.sources.tables import read_table
from coursecast.storage import run_folder, stored

MODEL_ORDER = ["K Neighbors", "Decision Tree", "Random Forest", "LDA", "Naive Bayes"]
GRID_TREES = list(range(20, 201, 3))
GRID_DEPTHS = [1, 3, 5, 7, 9]
#: Models that are fitted at the same time: a fit is many short steps, each of which
#: alone leaves most of a cluster idle.
PARALLEL_FITS = 4


def folded(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Valid labeled rows with their stratified fold, and the 20 best features
    (selected on all rows before the folds)."""
    v = shared_labeled(spark, data_dir)
    return stratified_folds(v).checkpoint(), best_features(v)


def fold_accuracy(scored: DataFrame) -> DataFrame:
    """``(fold, n_rows, accuracy)`` from rows with fold, label and prediction."""
    return (metrics.accuracy(scored, group_cols=("fold",))
            .select(F.col("fold").cast("int"), F.col("n").alias("n_rows"), "accuracy"))


def _nb_cv(df: DataFrame, feats: list[str]) -> DataFrame:
    return fold_accuracy(nb.predict_nb_folds(df, nb.fit_gaussian_nb_folds(df, feats)))


def _lda_cv(df: DataFrame, feats: list[str]) -> DataFrame:
    return fold_accuracy(lda.predict_lda_folds(df, lda.fit_lda_folds(df, feats)))


def _knn_cv(df: DataFrame, feats: list[str]) -> DataFrame:
    votes = knn.knn_vote(df, df, feats, K_NEIGHBOURS, fold="fold")
    return fold_accuracy(df.select(ID, LABEL, "fold").join(votes, ID))


def cross_val_accuracy_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    df, feats = folded(spark, data_dir)
    return _nb_cv(df, feats)


def cross_val_accuracy_lda(spark: SparkSession, data_dir: str) -> DataFrame:
    df, feats = folded(spark, data_dir)
    return _lda_cv(df, feats)


def cross_val_accuracy_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    df, feats = folded(spark, data_dir)
    return _knn_cv(df, feats)


def leaderboard(fold_scores: dict[str, DataFrame]) -> DataFrame:
    """Mean and sample deviation of fold accuracies, models in declared order."""
    tagged = [s.select(F.lit(name).alias("model"), "accuracy") for name, s in fold_scores.items()]
    summary = metrics.fold_summary(reduce(DataFrame.unionByName, tagged), "model")
    order = F.array_position(F.array(*[F.lit(m) for m in MODEL_ORDER]), F.col("model"))
    return summary.orderBy(order).select("model", "accuracy_mean", "accuracy_stdev")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    df, feats = folded(spark, data_dir)
    return leaderboard({"K Neighbors": _knn_cv(df, feats), "LDA": _lda_cv(df, feats),
                        "Naive Bayes": _nb_cv(df, feats)})


#: Takes training rows and feature names; returns a function that adds ``prediction``.
Classifier = Callable[[DataFrame, list[str]], Callable[[DataFrame], DataFrame]]


def spark_classifier(estimator: Estimator) -> Classifier:
    """Any ``pyspark.ml`` classifier that reads ``features`` and ``label``."""
    def fit(train: DataFrame, feats: list[str]) -> Callable[[DataFrame], DataFrame]:
        model = estimator.fit(trees.stable_rows(trees.assemble(train, feats)))
        return lambda rows: model.transform(trees.assemble(rows, feats))
    return fit


def logistic_regression() -> LogisticRegression:
    """Lightly regularized and run until it settles; expects standardized features."""
    return LogisticRegression(regParam=0.01, standardization=False, maxIter=1000, tol=1e-12)


def majority_class(train: DataFrame, feats: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Always the most frequent training label; 0 on a tie."""
    ones, n = train.agg(F.count_if(F.col(LABEL) == 1), F.count("*")).first()
    return lambda rows: rows.withColumn("prediction", F.lit(1.0 if 2 * ones > n else 0.0))


def neighbours(train: DataFrame, feats: list[str]) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: rows.join(knn.knn_vote(train, rows, feats, K_NEIGHBOURS), ID)


def decision_tree(train: DataFrame, feats: list[str]) -> Callable[[DataFrame], DataFrame]:
    model = trees.fit_tree(train, feats)
    return lambda rows: model.transform(trees.assemble(rows, feats))


def random_forest(train: DataFrame, feats: list[str]) -> Callable[[DataFrame], DataFrame]:
    model = trees.fit_forest(train, feats, **trees.COMPARE_FOREST)
    return lambda rows: model.transform(trees.assemble(rows, feats))


def discriminant(train: DataFrame, feats: list[str]) -> Callable[[DataFrame], DataFrame]:
    model = lda.fit_lda(train, feats)
    return lambda rows: lda.predict_lda(rows, model)


def naive_bayes(train: DataFrame, feats: list[str]) -> Callable[[DataFrame], DataFrame]:
    model = nb.fit_gaussian_nb(train, feats)
    return lambda rows: nb.predict_nb(rows, model)


def fold_pairs(df: DataFrame, feats: list[str], scaled: bool = False) -> list[tuple[DataFrame, DataFrame]]:
    """(training rows, held-out rows) of every fold.

    With ``scaled`` both are standardized by the training rows' statistics, merged
    from one pass of per-fold moments.
    """
    if not scaled:
        folds = sorted(r[0] for r in df.select("fold").distinct().collect())
        return [(df.where(F.col("fold") != f), df.where(F.col("fold") == f)) for f in folds]
    per_fold = grouped_moments(df, feats, ["fold"])
    pairs = []
    for f in sorted(k[0] for k in per_fold):
        train = Moments.merge([m for k, m in per_fold.items() if k[0] != f])
        stats = {**{f"__mean_{c}": m for c, m in zip(feats, train.mean, strict=True)},
                 **{f"__sd_{c}": v ** 0.5 for c, v in zip(feats, train.var, strict=True)}}
        rows = apply_scaling(df, stats, feats)
        pairs.append((rows.where(F.col("fold") != f), rows.where(F.col("fold") == f)))
    return pairs


def cross_validated(pairs: list[tuple[DataFrame, DataFrame]], feats: list[str],
                    classifier: Classifier) -> DataFrame:
    """``(fold, n_rows, accuracy)`` of a classifier fitted on each fold's training rows."""
    return all_cross_validated(pairs, feats, {"": classifier})[""]


def all_cross_validated(pairs: list[tuple[DataFrame, DataFrame]], feats: list[str],
                        classifiers: dict[str, Classifier]) -> dict[str, DataFrame]:
    """As ``cross_validated`` for each classifier by name; the fits of all folds and
    classifiers share the cluster."""
    def predicted(fit: tuple[Classifier, DataFrame, DataFrame]) -> DataFrame:
        classifier, train, held_out = fit
        return classifier(train, feats)(held_out).select("fold", LABEL, "prediction")

    fits = [(classifier, *pair) for classifier in classifiers.values() for pair in pairs]
    with ThreadPool(PARALLEL_FITS) as pool:
        found = pool.map(inheritable_thread_target(pairs[0][0].sparkSession)(predicted), fits, chunksize=1)
    return {name: fold_accuracy(reduce(DataFrame.unionByName, found[i * len(pairs):(i + 1) * len(pairs)]))
            for i, name in enumerate(classifiers)}


def cross_validate_any_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold accuracies of standardized logistic regression and of the majority class,
    the baseline that a useful model has to beat."""
    df, feats = folded(spark, data_dir)
    scores = {
        "Logistic Regression": cross_validated(fold_pairs(df, feats, scaled=True), feats,
                                               spark_classifier(logistic_regression())),
        "Majority Class": cross_validated(fold_pairs(df, feats), feats, majority_class),
    }
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(model).alias("model"), "fold", "n_rows", "accuracy") for model, rows in scores.items()])


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five classifiers by five-fold cross-validated accuracy on the 20 best features."""
    df, feats = folded(spark, data_dir)
    grown = all_cross_validated(fold_pairs(df, feats), feats,
                                {"Decision Tree": decision_tree, "Random Forest": random_forest})
    return leaderboard({
        "K Neighbors": _knn_cv(df, feats),
        **grown,
        "LDA": _lda_cv(df, feats),
        "Naive Bayes": _nb_cv(df, feats),
    })


def compare_models_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """As compare_models, each model preceded by standardization fitted on its training folds."""
    df, feats = folded(spark, data_dir)
    pairs = fold_pairs(df, feats, scaled=True)
    models = [neighbours, decision_tree, random_forest, discriminant, naive_bayes]
    return leaderboard(all_cross_validated(pairs, feats, dict(zip(MODEL_ORDER, models, strict=True))))


def _fold_selection(df: DataFrame) -> DataFrame:
    return rank_features(chi2_scores_without_fold(df.select("fold", LABEL, *FEATURES)), K_BEST,
                         ("fold",))


def fold_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best features chosen inside each fold, from the other folds only."""
    df, _ = folded(spark, data_dir)
    return _fold_selection(df).select(F.col("fold").cast("int"), "feature", "position", "rank")


def leak_free_nb_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes cross-validation with feature selection refitted inside each fold."""
    df, _ = folded(spark, data_dir)
    chosen: dict[int, list[tuple[int, str]]] = {}
    for r in _fold_selection(df).collect():
        chosen.setdefault(r["fold"], []).append((r["position"], r["feature"]))
    moments = grouped_moments(df, FEATURES, ["fold", LABEL])
    models = {}
    for f, picks in chosen.items():
        feats = [name for _, name in sorted(picks)]
        idx = [FEATURES.index(c) for c in feats]
        per_class = {}
        for c in nb.CLASSES:
            parts = [Moments(m.n, m.mean[idx], m.m2[idx]) for (g, y), m in moments.items()
                     if g != f and float(y) == c]
            if parts:
                per_class[c] = Moments.merge(parts)
        models[f] = nb.nb_from_moments(per_class, feats)
    return fold_accuracy(nb.predict_nb_folds(df, models))


# ------------------------------------------------------------------ tuning

def grid_search(spark: SparkSession, data_dir: str, tree_counts=GRID_TREES, depths=GRID_DEPTHS,
                max_bins: int = 32, k: int = 5):
    """Mean five-fold AUC of the indexed forest for every grid point.

    Returns (search table, indexed train rows, holdout rows, label texts,
    index of class '1.0')."""
    v = labeled(spark, data_dir)
    train, hold = split_labeled(spark, data_dir)
    indexed, labels, one = indexed_inputs(v, random_folds(train, k=k))
    indexed = indexed.checkpoint()

    grid = [(n, d) for d in depths for n in tree_counts]

    def scored(fold: int) -> DataFrame:
        model = trees.fit_forest(indexed.where(F.col("fold") != fold), FEATURES, max(tree_counts), max(depths),
                                 max_bins, "auto", label="indexedLabel", features_col="indexedFeatures",
                                 assembled=True)
        held_out = indexed.where(F.col("fold") == fold)
        return stored(metrics.roc_aucs(trees.nested_forest_scores(
            held_out, model, [LABEL], tree_counts, depths, one)), "forest-search")

    with ThreadPool(PARALLEL_FITS) as pool:
        parts = pool.map(inheritable_thread_target(spark)(scored), range(k), chunksize=1)
    points = spark.createDataFrame([(i, n, d) for i, (n, d) in enumerate(grid)],
                                   "position int, num_trees int, max_depth int")
    search = (reduce(DataFrame.unionByName, parts).join(F.broadcast(points), "position")
              .groupBy("num_trees", "max_depth").agg(F.avg("auc").alias("mean_auc")))
    return search, indexed, hold, v, labels, one


def grid_search_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    search = grid_search(spark, data_dir)[0]
    return search.select(F.col("num_trees").cast("int"), F.col("max_depth").cast("int"), "mean_auc")


def _winner(search: DataFrame):
    return search.orderBy(F.col("mean_auc").desc(), "num_trees", "max_depth").first()


def _refit(indexed: DataFrame, num_trees: int, max_depth: int, max_bins: int = 32):
    return trees.fit_forest(indexed, FEATURES, num_trees, max_depth, max_bins, "auto",
                            label="indexedLabel", features_col="indexedFeatures", assembled=True)


def save_tuned_forest(spark: SparkSession, data_dir: str, folder: str):
    """Search the grid, refit the winner on all training rows and save it under
    ``folder`` as one model that takes the feature columns and gives
    ``probability``, ``prediction`` and ``predicted_label``.  Returns the winning
    grid point and the index of class '1.0' in ``probability``."""
    search, indexed, _, v, labels, one = grid_search(spark, data_dir)
    best = _winner(search)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="skip")
    indexer = VectorIndexer(inputCol="features", outputCol="indexedFeatures", maxCategories=2,
                            handleInvalid="skip").fit(assembler.transform(v))
    # Rows to be scored have no label; the label indexer is then skipped.
    label_indexer = fit_label_indexer(v).setInputCol(LABEL).setOutputCol("indexedLabel").setHandleInvalid("keep")
    decoder = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels)
    forest = _refit(indexed, best["num_trees"], best["max_depth"])
    PipelineModel([label_indexer, assembler, indexer, forest, decoder]).write().save(folder)
    return best, one


def best_params(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Winning grid point; its refitted model is saved under ``folder``."""
    best, _ = save_tuned_forest(spark, data_dir, folder or run_folder(spark, "best_forest"))
    return spark.createDataFrame([(int(best["num_trees"]), int(best["max_depth"]),
                                   float(best["mean_auc"]))],
                                 "num_trees int, max_depth int, mean_auc double")


def saved_forest_scoring(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Save the tuned forest with its indexers and decoder, load it and score the
    unlabeled enrollments.  Rows that it cannot score are written to
    ``<folder>-unscored``."""
    folder = folder or run_folder(spark, "tuned_forest")
    _, one = save_tuned_forest(spark, data_dir, folder)
    scored = PipelineModel.load(folder).transform(unlabeled(spark, data_dir))
    rows = read_table(spark, data_dir, "features_unlabeled")
    rows.join(scored.select(ID), ID, "left_anti").write.parquet(f"{folder}-unscored")
    return scored.select(ID, vector_to_array("probability")[one].alias("prob_1"), "prediction",
                         "predicted_label")


def tuned_forest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, refit on all training rows, and report holdout AUC and Matthews correlation."""
    search, indexed, hold, v, labels, one = grid_search(spark, data_dir)
    best = _winner(search)
    model = _refit(indexed, best["num_trees"], best["max_depth"])
    hold_ix, _, _ = indexed_inputs(v, hold)
    scored = IndexToString(inputCol="prediction", outputCol="predicted_label",
                           labels=labels).transform(model.transform(hold_ix))
    scored = scored.select(LABEL, vector_to_array("probability")[one].alias("prob_1"),
                           F.col("predicted_label").cast("double").alias("prediction"))
    auc = metrics.roc_auc(scored, score="prob_1")
    mcc = metrics.matthews_correlation(scored)
    return side_by_side(auc, mcc).select(
        F.lit(int(best["num_trees"])).alias("num_trees"),
        F.lit(int(best["max_depth"])).alias("max_depth"), "auc", "mcc", "abs_mcc")
