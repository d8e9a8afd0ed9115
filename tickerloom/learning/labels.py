"""Train classifiers on LLM-enriched articles to label news without calling the LLM."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    avg,
    col,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    unwrap_udt,
    when,
)

from tickerloom.functions.text import extract_words
from tickerloom.operators.ordering import with_position
from tickerloom.schemas import EVENT_TYPES, IMPACTS, TIME
from tickerloom.session import materialize

TRAIN_PERCENT = 80

_NUM_FEATURES = 2**18
_MIN_DOC_FREQ = 3
# Chi-square critical value for a significance level of roughly 0.05.
_MIN_CHI_SQUARE = 8.0
_SMOOTHING = 3.0


class Target(NamedTuple):
    """A metadata field to predict and its valid class labels."""

    field: str
    labels: Sequence[str]


EVENT_TYPE = Target("type_evenement", EVENT_TYPES)
IMPACT = Target("impact_attendu", IMPACTS)


@dataclass(frozen=True)
class TextClassifier:
    """Naive Bayes classifier on title and summary terms, with chi-square feature selection.

    Feature selection reduces noise from names and filler words on small training sets. Feature
    hashing bounds the model size regardless of the number of informative terms.
    """

    target: Target
    model: PipelineModel

    @classmethod
    def fit(cls, target: Target, train_df: DataFrame) -> "TextClassifier":
        """Fit a classifier on examples with ``terms`` and ``label`` columns."""
        label_index = array_position(lit(list(target.labels)), col("label")) - 1
        # One empty example per label keeps class indices stable when a label has no training data.
        placeholders = train_df.sparkSession.range(
            len(target.labels), numPartitions=1
        ).select(col("id").alias("label"), array().alias("terms"))
        indexed_df = train_df.select(label_index.alias("label"), "terms").union(
            placeholders
        )
        hashing_tf = HashingTF(
            numFeatures=_NUM_FEATURES, inputCol="terms", outputCol="counts"
        )
        term_counts = hashing_tf.transform(indexed_df)
        feature_indices = _select_informative_features(term_counts) or [0]
        selector = VectorSlicer(
            inputCol="counts", outputCol="features", indices=feature_indices
        )
        nb_model = NaiveBayes(smoothing=_SMOOTHING).fit(selector.transform(term_counts))
        return cls(target, PipelineModel([hashing_tf, selector, nb_model]))

    @classmethod
    def load(cls, target: Target, path: str) -> "TextClassifier":
        """Load a classifier written by :meth:`save`."""
        return cls(target, PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Write the model to a new folder."""
        self.model.save(path)

    def predict(self, articles: DataFrame) -> DataFrame:
        """Add the most likely label as ``predicted`` and its probability as ``confidence``."""
        return self.predict_from_terms(with_terms(articles)).drop("terms")

    def predict_from_terms(self, articles: DataFrame) -> DataFrame:
        """Like :meth:`predict`, for articles that already have a ``terms`` column."""
        label = lit(list(self.target.labels))[col("prediction").cast("int")]
        return self.model.transform(articles).select(
            *articles.columns,
            label.alias("predicted"),
            array_max(vector_to_array("probability")).alias("confidence"),
        )


def with_terms(articles: DataFrame) -> DataFrame:
    """Add ``terms``: the distinct title words followed by the distinct summary words."""
    term_arrays = (
        array_distinct(extract_words(col_name)) for col_name in ("title", "summary")
    )
    return articles.withColumn("terms", concat(*term_arrays))


def split_by_time(articles: DataFrame) -> DataFrame:
    """Add ``split``: a chronological train/test split of the articles that have a ``label``."""
    sort_cols = ["ingested_at", "link"]
    labelled = with_position(
        articles.filter(isnotnull("label")).select(*sort_cols), sort_cols
    )
    train_size = labelled.count() * TRAIN_PERCENT // 100
    boundary_df = labelled.filter(col("position") == train_size)
    boundary_row = boundary_df.select(col("ingested_at").cast("string"), "link").first()
    is_train = lit(False)
    if boundary_row is not None:
        cutoff = struct(
            lit(boundary_row.ingested_at).cast(TIME), lit(boundary_row.link)
        )
        is_train = struct(*sort_cols) <= cutoff
    split = (
        when(isnull("label"), "unlabelled").when(is_train, "train").otherwise("test")
    )
    return articles.withColumn("split", split)


def train_and_label(
    news: DataFrame, target: Target, path: str
) -> tuple[DataFrame, float | None]:
    """Train a classifier, save it to ``path``, and return all predictions and the test accuracy."""
    raw_label = col("metadata")[target.field]
    label = when(raw_label.isin(*target.labels), raw_label).alias("label")
    articles = materialize(
        with_terms(news).select("link", "ingested_at", label, "terms")
    )
    split_df = split_by_time(articles).select("link", "split", "label", "terms")
    train_df = split_df.filter(col("split") == "train")
    if train_df.isEmpty():
        null_col = lit(None)
        predictions = split_df.withColumns(
            {
                "predicted": null_col.cast("string"),
                "confidence": null_col.cast("double"),
            }
        )
    else:
        classifier = TextClassifier.fit(target, train_df)
        classifier.save(path)
        predictions = classifier.predict_from_terms(split_df)
    is_correct = (col("predicted") == col("label")).cast("int")
    accuracy = (
        predictions.filter(col("split") == "test").agg(avg(is_correct)).first()[0]
    )
    return predictions.drop("terms"), accuracy


def label_with_saved(news: DataFrame, path: str, target: Target) -> DataFrame:
    """Predict each article's label using the model saved at ``path``."""
    return (
        TextClassifier.load(target, path)
        .predict(news)
        .select("link", "predicted", "confidence")
    )


def _select_informative_features(train_df: DataFrame) -> list[int]:
    """Return the indices of features that meet the chi-square and document frequency thresholds."""
    class_counts = dict(train_df.groupBy("label").count().collect())
    doc_freq = count("*")
    chi_square = lit(0.0)
    for label, class_count in sorted(class_counts.items()):
        expected = doc_freq * (class_count / sum(class_counts.values()))
        chi_square += (count_if(col("label") == label) - expected) ** 2 / expected
    selected_features = (
        train_df.select(
            "label", explode(unwrap_udt("counts")["indices"]).alias("feature")
        )
        .groupBy("feature")
        .agg(doc_freq.alias("articles"), chi_square.alias("chi_square"))
        .filter(
            (col("articles") >= _MIN_DOC_FREQ) & (col("chi_square") >= _MIN_CHI_SQUARE)
        )
    )
    return sorted(
        feature for (feature,) in selected_features.select("feature").collect()
    )
