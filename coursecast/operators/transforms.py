"""Feature and label transforms.

* Label indexing and decoding use ``StringIndexer`` / ``IndexToString``: the
  most frequent class gets index 0, ties in ascending text order.
* Categorical feature indexing uses ``VectorIndexer``: a feature with at most
  ``max_categories`` distinct values becomes categorical, its values numbered
  in ascending order except that 0.0 always gets 0.
* Standardization centres each feature and divides by its *population*
  deviation (divisor 1 for a constant feature), unlike ``StandardScaler``,
  which does not centre by default and uses the sample deviation.
* Polynomial terms follow the order 1, x1..xd, then x_i * x_j for i <= j.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import IndexToString, StringIndexer, StringIndexerModel, VectorIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursecast.schema import FEATURES, ID, LABEL, POSITION


def feature_array(features: list[str]) -> Column:
    return F.array(*[F.col(c) for c in features])


def feature_vector(features: list[str]) -> Column:
    return array_to_vector(feature_array(features))


def labeled_vectors(df: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """``(enrollment_id, label, features array<double>)`` in column order."""
    return df.select(ID, LABEL, feature_array(features).alias("features"))


def label_text(col: str = LABEL) -> Column:
    return F.col(col).cast("string")


def fit_label_indexer(df: DataFrame, label: str = LABEL,
                      output: str = "indexedLabel") -> StringIndexerModel:
    """Index labels as text by falling frequency (ties alphabetical)."""
    indexer = StringIndexer(inputCol="__label_text", outputCol=output,
                            stringOrderType="frequencyDesc")
    return indexer.fit(df.select(label_text(label).alias("__label_text")))


def index_labels(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Dictionary table ``(label, label_text, indexed_label, n)``."""
    model = fit_label_indexer(df, label)
    dictionary = df.sparkSession.createDataFrame(
        [(text, float(i)) for i, text in enumerate(model.labels)],
        "label_text string, indexed_label double")
    counts = df.groupBy(label_text(label).alias("label_text")).agg(F.count("*").alias("n"))
    return (dictionary.join(counts, "label_text")
            .select(F.col("label_text").cast("double").alias("label"), "label_text",
                    "indexed_label", "n"))


def with_indexed_label(df: DataFrame, model: StringIndexerModel, label: str = LABEL,
                       output: str = "indexedLabel") -> DataFrame:
    return (model.setOutputCol(output)
            .transform(df.withColumn("__label_text", label_text(label)))
            .drop("__label_text"))


def decode_predictions(df: DataFrame, labels: list[str], prediction_index: str,
                       output: str = "predicted_label") -> DataFrame:
    """Map predicted indices back to label text with ``IndexToString``."""
    return IndexToString(inputCol=prediction_index, outputCol=output, labels=labels).transform(df)


def decode_labels(scored: DataFrame, dictionary_source: DataFrame,
                  prediction: str = "prediction") -> DataFrame:
    """``(enrollment_id, prediction_index, predicted_label)`` for each scored row.

    The dictionary is fitted on ``dictionary_source``; a prediction is first
    indexed through it, then decoded back to text.
    """
    model = fit_label_indexer(dictionary_source)
    indexed = (model.setInputCol("__pred_text").setOutputCol("prediction_index")
               .transform(scored.withColumn("__pred_text", F.col(prediction).cast("string"))))
    decoded = decode_predictions(indexed, list(model.labels), "prediction_index")
    return decoded.select(ID, "prediction_index", "predicted_label")


@dataclass
class CategoryMaps:
    """Categorical features found by ``VectorIndexer``: position -> {value: index}."""

    maps: dict[int, dict[float, int]]


def fit_category_maps(df: DataFrame, features: list[str] = FEATURES,
                      max_categories: int = 2):
    """Fit a ``VectorIndexer`` on the assembled features; returns the model."""
    vec = df.select(feature_vector(features).alias("features"))
    return VectorIndexer(inputCol="features", outputCol="indexedFeatures",
                         maxCategories=max_categories).fit(vec)


def index_categorical_features(df: DataFrame, features: list[str] = FEATURES,
                               max_categories: int = 2) -> DataFrame:
    """``(feature, position, value, category_index)`` for every categorical feature."""
    model = fit_category_maps(df, features, max_categories)
    rows = [
        (features[pos], pos, float(value), float(index))
        for pos, mapping in sorted(model.categoryMaps.items())
        for value, index in sorted(mapping.items())
    ]
    return df.sparkSession.createDataFrame(
        rows, "feature string, position int, value double, category_index double")


def scaling_stats(df: DataFrame, features: list[str],
                  group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Mean and population deviation of each feature (per group)."""
    return df.groupBy(*group_cols).agg(
        *[F.avg(c).alias(f"__mean_{c}") for c in features],
        *[F.stddev_pop(c).alias(f"__sd_{c}") for c in features],
    )


def apply_scaling(df: DataFrame, stats_row: dict, features: list[str]) -> DataFrame:
    """Replace each feature by ``(x - mean) / sd``, with sd 1 when it is 0."""
    out = df
    for c in features:
        mean = float(stats_row[f"__mean_{c}"])
        sd = float(stats_row[f"__sd_{c}"] or 0.0)
        out = out.withColumn(c, (F.col(c) - F.lit(mean)) / F.lit(sd if sd > 0 else 1.0))
    return out


def standardize(df: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Centre each feature and divide it by its population deviation.

    The statistics are one aggregate row; the scaling is plain column
    arithmetic, so it stays in generated code.
    """
    stats = scaling_stats(df, features).first().asDict()
    return apply_scaling(df, stats, features).select(ID, LABEL, *features)


def polynomial_terms(features: list[str]) -> Column:
    """Array of 1, each feature, then every product x_i * x_j with i <= j."""
    cols = [F.col(c) for c in features]
    terms = [F.lit(1.0), *cols]
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            terms.append(cols[i] * cols[j])
    return F.array(*terms)


def polynomial_features(df: DataFrame, features: list[str]) -> DataFrame:
    return df.select(ID, LABEL, polynomial_terms(features).alias("terms"))


def positions(features: list[str]) -> list[int]:
    return [POSITION[c] for c in features]
