"""Binary-classification metrics as DataFrame aggregates.

Every metric takes column names and optional grouping columns and returns a
DataFrame, so it runs as a distributed aggregate (partial aggregation on each
executor, then a small merge) instead of collecting predictions.  Class 1 is
the positive class.  Counts are cast to double before products, so nothing
overflows however many rows are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursecast.functions.prefix import running_totals
from coursecast.storage import shared_root


def _ratio(num: Column, den: Column) -> Column:
    """``num / den``, null when ``den`` is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction",
                     group_cols: tuple[str, ...] = ()) -> DataFrame:
    """One row (per group) with ``n, tp, fp, tn, fn`` as bigints."""
    y, p = F.col(label), F.col(prediction)
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    )


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction",
             group_cols: tuple[str, ...] = ()) -> DataFrame:
    """``n`` and the share of rows whose prediction equals the label."""
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        _ratio(F.count_if(F.col(label) == F.col(prediction)), F.count("*")).alias("accuracy"),
    )


def error_rate(df: DataFrame, label: str = "label", prediction: str = "prediction",
               group_cols: tuple[str, ...] = ()) -> DataFrame:
    """``n`` and the share of rows whose prediction differs from the label."""
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        _ratio(F.count_if(F.col(label) != F.col(prediction)), F.count("*")).alias("error_rate"),
    )


def confusion_matrix(df: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """``(label, prediction, n)`` for all four cells of the 2 x 2 table, empty ones too."""
    c = confusion_counts(df, label, prediction)
    def cell(y: float, p: float, n: str) -> Column:
        return F.struct(F.lit(y).alias("label"), F.lit(p).alias("prediction"),
                        F.col(n).alias("n"))

    return c.select(F.inline(F.array(cell(0.0, 0.0, "tn"), cell(0.0, 1.0, "fp"),
                                     cell(1.0, 0.0, "fn"), cell(1.0, 1.0, "tp"))))


def _chi2_from_counts() -> Column:
    """Pearson statistic of the 2 x 2 table in columns ``tp, fp, tn, fn, n``."""
    tp, fp, tn, fn, n = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn", "n"))
    row1, row0 = tp + fn, tn + fp          # actual class totals
    col1, col0 = tp + fp, tn + fn          # predicted class totals

    def cell(obs: Column, r: Column, c: Column) -> Column:
        e = r * c / n
        return F.when(e > 0, (obs - e) * (obs - e) / e).otherwise(F.lit(0.0))

    return F.when(n > 0, cell(tp, row1, col1) + cell(fn, row1, col0)
                  + cell(fp, row0, col1) + cell(tn, row0, col0))


def chi2_independence(df: DataFrame, label: str = "label",
                      prediction: str = "prediction") -> DataFrame:
    """Pearson chi-squared statistic of the confusion matrix, one degree of freedom."""
    c = confusion_counts(df, label, prediction)
    return c.select(_chi2_from_counts().alias("statistic"), F.lit(1).alias("dof"))


def _mcc_from_counts() -> Column:
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    den = (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)
    return F.when(den > 0, (tp * tn - fp * fn) / F.sqrt(den)).otherwise(F.lit(0.0))


def matthews_correlation(df: DataFrame, label: str = "label", prediction: str = "prediction",
                         group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Signed Matthews correlation and ``abs_mcc = sqrt(chi2 / n)``."""
    c = confusion_counts(df, label, prediction, group_cols)
    return c.select(
        *group_cols,
        _mcc_from_counts().alias("mcc"),
        F.sqrt(_chi2_from_counts() / F.col("n").cast("double")).alias("abs_mcc"),
    )


def hard_label_auc(df: DataFrame, label: str = "label",
                   prediction: str = "prediction") -> DataFrame:
    """AUC of 0/1 predictions, ``(TPR + TNR) / 2``, and the value with label and
    prediction swapped, ``(PPV + NPV) / 2``."""
    c = confusion_counts(df, label, prediction)
    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    return c.select(
        ((_ratio(tp, tp + fn) + _ratio(tn, tn + fp)) / 2).alias("auc"),
        ((_ratio(tp, tp + fp) + _ratio(tn, tn + fn)) / 2).alias("auc_swapped"),
    )


def class_rates(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """True- and false-positive rate with each class in turn as the positive one."""
    c = confusion_counts(df, label, prediction)
    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    def rates(y: float, tpr: Column, fpr: Column) -> Column:
        return F.struct(F.lit(y).alias("label"), tpr.alias("tpr"), fpr.alias("fpr"))

    return c.select(F.inline(F.array(rates(0.0, _ratio(tn, tn + fp), _ratio(fn, fn + tp)),
                                     rates(1.0, _ratio(tp, tp + fn), _ratio(fp, fp + tn)))))


def _score_counts(df: DataFrame, label: str, score: str, group_cols: tuple[str, ...]) -> DataFrame:
    """One row per (group, distinct score) with its positive and negative counts."""
    return df.groupBy(*group_cols, F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )


def roc_curve(df: DataFrame, label: str = "label", score: str = "score",
              group_cols: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct score: ``threshold, tp, fp, tpr, fpr``.

    A row counts as positive when its score is >= the threshold.
    """
    # one row per (group, distinct score); read several times below, so kept
    shared_root(df.sparkSession)
    counts = _score_counts(df, label, score, group_cols).checkpoint()
    cum = running_totals(counts, list(group_cols), "threshold", ["pos", "neg"], descending=True)
    totals = counts.groupBy(*group_cols).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    if group_cols:
        joined = cum.join(totals, list(group_cols))
    else:  # one row of class totals, attached to every threshold
        joined = cum.withColumn("__all", F.lit(0)).join(
            F.broadcast(totals.withColumn("__all", F.lit(0))), "__all").drop("__all")
    return joined.select(
        *group_cols, "threshold",
        F.col("cum_pos").alias("tp"), F.col("cum_neg").alias("fp"),
        _ratio(F.col("cum_pos"), F.col("P")).alias("tpr"),
        _ratio(F.col("cum_neg"), F.col("N")).alias("fpr"),
        "pos", "neg", "P", "N",
    )


def roc_auc(df: DataFrame, label: str = "label", score: str = "score",
            group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Exact area under the ROC curve; tied scores earn half credit.

    Equals the chance that a random positive outscores a random negative.
    Null when a class is absent.
    """
    curve = roc_curve(df, label, score, group_cols)
    # Each negative at score s is beaten by positives above s and tied with those at s.
    area = F.sum(F.col("neg").cast("double") * (F.col("tp") - F.col("pos") / 2.0))
    pn = F.first("P").cast("double") * F.first("N").cast("double")
    return curve.groupBy(*group_cols).agg(F.when(pn > 0, area / pn).alias("auc"))


#: Rows with a score in one range of scores, when these are spread evenly.
ROWS_PER_RANGE = 500_000


def _sorted_parts(n_ranges: int):
    """Counts rows by distinct score, batch by batch, one output row per score column and range."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            positive, negative = (batch.column(0).to_numpy() == y for y in (1, 0))
            table = batch.column(1).flatten().to_numpy().reshape(len(batch), -1)
            out = []
            for i in range(table.shape[1]):
                order = np.argsort(table[:, i])
                score = table[order, i]
                new = np.flatnonzero(np.append(True, score[1:] != score[:-1]))
                score = score[new]
                pos, neg = (np.add.reduceat(y[order].astype(np.int32), new) for y in (positive, negative))
                cuts = np.searchsorted(score, np.arange(1, n_ranges) / n_ranges)
                for part, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(score)], strict=True)):
                    if b > a:
                        out.append((i, part, score[a:b], pos[a:b], neg[a:b]))
            position, part, score, pos, neg = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(position, pa.int32()), pa.array(part, pa.int32()), pa.array(score, pa.list_(pa.float64())),
                 pa.array(pos, pa.list_(pa.int32())), pa.array(neg, pa.list_(pa.int32()))],
                ["position", "part", "score", "pos", "neg"])
    return count


def _part_area(rows: pa.Table) -> pa.Table:
    """Positives, negatives and area of one range of one score column."""
    score, pos, neg = (rows[c].combine_chunks().flatten().to_numpy() for c in ("score", "pos", "neg"))
    order = np.argsort(score)
    new = np.flatnonzero(np.append(True, np.diff(score[order]) != 0))
    pos, neg = (np.add.reduceat(n[order].astype(np.int64), new) for n in (pos, neg))
    above = pos.sum() - np.cumsum(pos)
    return pa.table({"position": rows["position"][:1], "part": rows["part"][:1], "pos": [pos.sum()],
                     "neg": [neg.sum()], "area": [float((neg * (above + pos / 2)).sum())]})


def roc_aucs(df: DataFrame, label: str = "label", scores: str = "scores") -> DataFrame:
    """``(position, auc)``: exact area under the ROC curve of each score in an array column.

    ``scores`` holds equally many probabilities in every row.  As :func:`roc_auc`, but the
    rows of many scores travel as packed arrays, cut into ranges that are summed up apart.
    """
    n_ranges = -(-df.count() // ROWS_PER_RANGE) or 1
    parts = df.select(F.col(label).cast("double"), scores).mapInArrow(
        _sorted_parts(n_ranges), "position int, part int, score array<double>, pos array<int>, neg array<int>")
    areas = parts.groupBy("position", "part").applyInArrow(
        _part_area, "position int, part int, pos bigint, neg bigint, area double")
    higher = Window.partitionBy("position").orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    above = F.coalesce(F.sum("pos").over(higher), F.lit(0))
    pn = F.sum("pos").cast("double") * F.sum("neg").cast("double")
    return (areas.withColumn("area", F.col("area") + F.col("neg").cast("double") * above)
            .groupBy("position").agg(F.when(pn > 0, F.sum("area") / pn).alias("auc")))


def precision_by_threshold(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """``TP / (TP + FP)`` with each distinct score as the threshold."""
    curve = roc_curve(df, label, score)
    return curve.select("threshold", _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"))


def recall_by_threshold(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """``TP / positives`` with each distinct score as the threshold."""
    curve = roc_curve(df, label, score)
    return curve.select("threshold", F.col("tpr").alias("recall"))


def fold_summary(scores: DataFrame, group_col: str, value: str = "accuracy") -> DataFrame:
    """Unweighted mean and sample standard deviation of per-fold scores."""
    return scores.groupBy(group_col).agg(
        F.avg(value).alias(f"{value}_mean"), F.stddev_samp(value).alias(f"{value}_stdev"))
