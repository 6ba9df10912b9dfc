"""Topic modelling of low-score reviews, comparing late and on-time orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.functions.numbers import percent
from marketloom.marketplace import Marketplace
from marketloom.operators.combine import lookup_join
from marketloom.plans import sales
from marketloom.plans.sellers import LOW_SCORE
from marketloom.runtime import stage

NUM_TOPICS = 6
NO_TOPIC = 0
NUM_TOP_WORDS = 8

# Feature hashing keeps the model size fixed regardless of vocabulary size.
NUM_WORD_FEATURES = 2**16
MIN_COMMENTS_PER_WORD = 2
TRAINING_ITERATIONS = 20
# With a sparser prior, topics converge on stock phrases instead of the broader themes behind them.
TOPIC_PRIOR = 0.8


def complaints(
    market: Marketplace, languages: Sequence[str] = ("english",)
) -> DataFrame:
    """Return non-empty low-score reviews of timestamped deliveries, with distinct title and message ``words``."""
    text = F.lower(F.concat_ws(" ", "review_comment_title", "review_comment_message"))
    tokens = F.array_distinct(
        F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}]{2,}+"), 0)
    )
    stop_words = [
        word
        for language in languages
        for word in StopWordsRemover.loadDefaultStopWords(language)
    ]
    remover = StopWordsRemover(
        inputCol="tokens", outputCol="words", stopWords=stop_words, caseSensitive=True
    )
    low_score_reviews = remover.transform(
        market.reviews.filter(F.col("review_score") <= LOW_SCORE).withColumn(
            "tokens", tokens
        )
    )
    delivered_orders = sales.get_delivered_orders(market, sales.DELAY_TIMESTAMP_COLS)
    return (
        low_score_reviews.filter(F.size("words") > 0)
        .join(delivered_orders, "order_id")
        .select("order_id", sales.is_late().alias("is_late"), "review_score", "words")
    )


def fit_topics(hashed: DataFrame, topics: int = NUM_TOPICS, seed: int = 0) -> LDAModel:
    """Fit an LDA model on hashed ``features``. Each iteration draws a sample the size of the full corpus."""
    lda = LDA(
        k=topics,
        seed=seed,
        maxIter=TRAINING_ITERATIONS,
        subsamplingRate=1.0,
        learningOffset=1.0,
        docConcentration=[TOPIC_PRIOR],
        optimizeDocConcentration=False,
    )
    return lda.fit(hashed)


def with_topic(
    comments: DataFrame,
    topics: int = NUM_TOPICS,
    seed: int = 0,
    min_doc_freq: int = MIN_COMMENTS_PER_WORD,
) -> DataFrame:
    """Add the dominant ``topic`` (1-based) and its ``top_words`` to each order's comment.

    Words in fewer than ``min_doc_freq`` comments are too rare to indicate a topic and are ignored; pass 1 to keep
    all words. A comment with no remaining words is assigned ``NO_TOPIC``.
    """
    comments = stage(comments)
    order_words = comments.select("order_id", F.explode("words").alias("word"))
    vocabulary = (
        order_words.groupBy("word").count().filter(F.col("count") >= min_doc_freq)
    )
    bags_of_words = (
        lookup_join(order_words, vocabulary, "word")
        .groupBy("order_id")
        .agg(F.collect_list("word").alias("bag"))
    )
    hashed = stage(
        HashingTF(
            inputCol="bag", outputCol="features", numFeatures=NUM_WORD_FEATURES
        ).transform(bags_of_words)
    )
    if hashed.isEmpty():
        return comments.withColumns(
            {"topic": F.lit(NO_TOPIC), "top_words": F.lit(None).cast("string")}
        )

    distribution = vector_to_array(F.col("topicDistribution"))
    dominant_topic = F.array_position(distribution, F.array_max(distribution)).cast(
        "int"
    )
    assignments = stage(
        fit_topics(hashed, topics, seed)
        .transform(hashed)
        .select("order_id", "bag", dominant_topic.alias("topic"))
    )
    top_words = _get_top_words(assignments)
    top_words_array = F.array(
        *(F.lit(top_words.get(topic)).cast("string") for topic in range(topics + 1))
    )
    labelled = comments.join(assignments.drop("bag"), "order_id", "left").fillna(
        NO_TOPIC, ["topic"]
    )
    return labelled.withColumn("top_words", F.get(top_words_array, "topic"))


def _get_top_words(assignments: DataFrame) -> dict[int, str]:
    """Return, for each topic, the words that are frequent in its comments and rare in other topics."""
    counts = (
        assignments.select("topic", F.explode("bag").alias("word"))
        .groupBy("topic", "word")
        .count()
    )
    weighted = counts.withColumn(
        "weight", F.col("count") ** 2 / F.sum("count").over(Window.partitionBy("word"))
    )
    rank = F.row_number().over(
        Window.partitionBy("topic").orderBy(F.desc("weight"), "word")
    )
    top_words = weighted.withColumn("rank", rank).filter(F.col("rank") <= NUM_TOP_WORDS)
    joined_words = F.array_join(
        F.sort_array(F.collect_list(F.struct("rank", "word"))).word, ", "
    )
    return dict(top_words.groupBy("topic").agg(joined_words).collect())


def summarize_complaint_topics(
    market: Marketplace,
    topics: int = NUM_TOPICS,
    languages: Sequence[str] = ("english",),
) -> DataFrame:
    """Return each topic's top words, complaint count, and share of the complaints on late and on-time orders."""
    topic_stats = (
        with_topic(complaints(market, languages), topics)
        .groupBy("topic", "top_words")
        .agg(
            F.count("*").alias("complaints"),
            F.avg("review_score").alias("avg_review_score"),
            F.count_if("is_late").alias("late_orders"),
            F.count_if(~F.col("is_late")).alias("punctual_orders"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per topic.
    global_window = Window.partitionBy()
    shares = {
        f"{status}_share_pct": percent(
            F.col(f"{status}_orders"), F.sum(f"{status}_orders").over(global_window)
        )
        for status in ("late", "punctual")
    }
    return topic_stats.withColumns(shares).orderBy(F.desc("complaints"), "topic")


def run_complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on low-score review comments and compare late and on-time orders."""
    return summarize_complaint_topics(Marketplace.from_parquet(spark, data_dir))
