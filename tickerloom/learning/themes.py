"""Discover recurring themes in articles with unsupervised clustering."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    ElementwiseProduct,
    HashingTF,
    IndexToString,
    Normalizer,
    StopWordsRemover,
    VectorSlicer,
)
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    least,
    length,
    lit,
    log1p,
    size,
    split,
    struct,
    unwrap_udt,
    when,
)

from tickerloom.functions.text import extract_words
from tickerloom.session import materialize

NUM_THEMES = 40

_NUM_FEATURES = 2**16
_MIN_DOC_FREQ = 2
# Terms in more than this fraction of articles are less informative and increasingly down-weighted.
_MAX_DOC_FRACTION = 0.1
_MAX_IMBALANCE = 4
_TERMS_PER_THEME = 6


def with_terms(news: DataFrame) -> DataFrame:
    """Add the distinct title and summary words, excluding French and English stop words.

    The results are ``title_terms`` and ``summary_terms``. The combined ``terms`` column includes
    the title terms twice, because the title states the subject while the summary adds detail.
    """
    french, english = map(StopWordsRemover.loadDefaultStopWords, ("french", "english"))
    token_cols = {
        f"{col_name}_words": F.filter(
            array_distinct(extract_words(col_name)), lambda word: length(word) > 2
        )
        for col_name in ("title", "summary")
    }
    remover = StopWordsRemover(
        inputCols=list(token_cols),
        outputCols=["title_terms", "summary_terms"],
        stopWords=french + english,
        caseSensitive=True,
    )
    terms = concat("title_terms", "title_terms", "summary_terms")
    return remover.transform(news.withColumns(token_cols)).withColumn("terms", terms)


def discover_themes(news: DataFrame, path: str, themes: int = NUM_THEMES) -> DataFrame:
    """Cluster TF-IDF vectors, save the model to ``path``, and assign a theme to each article.

    ``theme_terms`` holds the theme's highest-weighted terms. Both it and ``theme_id`` are null
    for articles with no term that meets the minimum document frequency.
    """
    articles = materialize(
        with_terms(news).select("link", "title_terms", "summary_terms", "terms")
    )
    hashing_tf = HashingTF(
        numFeatures=_NUM_FEATURES, inputCol="terms", outputCol="all_counts"
    )
    features = _select_frequent_features(articles, hashing_tf)
    if not features:
        null_col = lit(None)
        return articles.select(
            "link",
            null_col.cast("int").alias("theme_id"),
            null_col.cast("array<string>").alias("theme_terms"),
        )
    feature_indices, weights, vocabulary = zip(*features)
    stages = [
        hashing_tf,
        VectorSlicer(
            inputCol="all_counts", outputCol="counts", indices=feature_indices
        ),
        ElementwiseProduct(scalingVec=weights, inputCol="counts", outputCol="weights"),
        Normalizer(inputCol="weights", outputCol="features"),
    ]
    vectors = PipelineModel(stages).transform(articles).filter(_has_known_terms())
    k_means_model = KMeans(k=themes, seed=1, maxIter=12, predictionCol="theme").fit(
        vectors
    )
    theme_titles = [
        " ".join(
            vocabulary[i]
            for i in (-centre).argsort()[:_TERMS_PER_THEME]
            if centre[i] > 0
        )
        for centre in k_means_model.clusterCenters()
    ]
    index_to_title = IndexToString(
        inputCol="theme", outputCol="theme_title", labels=theme_titles
    )
    model = PipelineModel([*stages, k_means_model, index_to_title])
    model.save(path)
    return _assign_themes(articles, model)


def assign_saved_themes(news: DataFrame, path: str) -> DataFrame:
    """Assign a theme to each article using the model saved at ``path``."""
    return _assign_themes(with_terms(news), PipelineModel.load(path))


def _assign_themes(articles: DataFrame, model: PipelineModel) -> DataFrame:
    theme = when(_has_known_terms(), col("theme"))
    terms = when(_has_known_terms(), split("theme_title", " ")).alias("theme_terms")
    return model.transform(articles).select("link", theme.alias("theme_id"), terms)


def _has_known_terms() -> Column:
    return size(unwrap_udt("counts")["indices"]) > 0


def _select_frequent_features(articles: DataFrame, hashing_tf: HashingTF) -> list[Row]:
    """Return the index, weight and most frequent term of each feature meeting ``_MIN_DOC_FREQ``.

    Topical terms appear in both titles and summaries. Among articles with both fields, terms
    confined to one field are treated as headline jargon or boilerplate and down-weighted, as are
    very common terms. Weights are never zero, so adding articles never leaves a previously
    assigned article without a theme.
    """
    num_docs = articles.count()
    term_cols = ("title_terms", "summary_terms")
    has_both = least(*map(size, term_cols)) > 0
    field_counts = (
        count_if(has_both & array_contains(c, col("term"))).alias(c) for c in term_cols
    )
    term_stats = (
        articles.withColumn("term", explode(array_distinct("terms")))
        .groupBy("term")
        .agg(count("*").alias("articles"), *field_counts)
    )
    feature_stats = (
        hashing_tf.transform(term_stats.withColumn("terms", array("term")))
        .groupBy(unwrap_udt("all_counts")["indices"][0].alias("number"))
        .agg(
            F.max(struct("articles", "term"))["term"].alias("name"),
            *(F.sum(c).alias(c) for c in ("articles", *term_cols)),
        )
    )
    balance_factor = least(
        _MAX_IMBALANCE * (least(*term_cols) + 1) / (greatest(*term_cols) + 1), lit(1)
    )
    doc_freq_factor = least(
        max(_MAX_DOC_FRACTION * num_docs, 10 * _MIN_DOC_FREQ) / col("articles"), lit(1)
    )
    weight = log1p(num_docs / col("articles")) * balance_factor * doc_freq_factor
    frequent_features = feature_stats.filter(col("articles") >= _MIN_DOC_FREQ)
    return sorted(frequent_features.select("number", weight, "name").collect())
