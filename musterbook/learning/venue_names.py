"""Learn from the catalog which text features predict each venue, for tasks that no rule matches.

The model is a table of feature weights, so it is trained, stored and applied like any other data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, array_union, count, desc, explode, expr

from musterbook.functions.text import fold, distinct_char_ngrams, trim
from musterbook.operators.ordering import top_per_group
from musterbook.operators.skew import skew_join
from musterbook.scratch import checkpoint
from musterbook.sources.datasets import store

_CHAR_NGRAM_LENGTH = 5


def suggest_unknown_venues(
    located_signups: DataFrame, shifts: DataFrame, output_dir: str
) -> DataFrame:
    """Suggest a venue for each task without one, saving and reloading the model in ``output_dir``."""
    unmatched_tasks = (
        located_signups.filter("task IS NOT NULL AND location IS NULL")
        .groupBy("task")
        .agg(count("*").alias("signups"))
    )
    return suggest_venues(
        checkpoint(unmatched_tasks),
        store(learn_feature_weights(shifts), f"{output_dir}/model"),
    )


def learn_feature_weights(shifts: DataFrame) -> DataFrame:
    """Return the most frequent venue and a ``weight`` for each feature of the catalog's tasks.

    The weight drops steeply for features shared between venues, so role names have little effect.
    """
    examples = (
        shifts.dropna(subset=["task", "location"])
        .select(fold("task").alias("text"), fold(trim("location")).alias("venue"))
        .distinct()
    )
    return (
        _explode_features(examples)
        .groupBy("cue", "venue")
        .count()
        .groupBy("cue")
        .agg(
            expr("min(struct(-count, venue)).venue AS venue"),
            expr(
                "CAST(pow(max(count) / (sum(count) + 1), 3) AS decimal(18, 16)) AS weight"
            ),
        )
    )


def suggest_venues(tasks: DataFrame, feature_weights: DataFrame) -> DataFrame:
    """Add the top-scoring venue to distinct ``tasks``; ``confidence`` is its share of the weight."""
    task_features = _explode_features(tasks.select("task", fold("task").alias("text")))
    votes = (
        skew_join(task_features, feature_weights, ["cue"])
        .groupBy("task", "venue")
        .agg(F.sum("weight").alias("votes"))
    )
    top_venues = top_per_group(votes, ["task"], [desc("votes"), "venue"], 1, "_place")
    totals = votes.groupBy("task").agg(F.sum("votes").alias("all_votes"))
    return tasks.join(top_venues.join(totals, "task"), "task", "left").selectExpr(
        *tasks.columns,
        "venue AS suggested_location",
        "IF(all_votes = 0, 0D, CAST(votes AS double) / all_votes) AS confidence",
    )


def _explode_features(texts: DataFrame) -> DataFrame:
    """Explode ``text`` into its words, character n-grams and an empty-string bias feature."""
    words = expr(r"regexp_extract_all(text, r'[\pL\pN]+', 0)")
    features = array_union(
        array_append(words, ""), distinct_char_ngrams("text", _CHAR_NGRAM_LENGTH)
    )
    return texts.withColumn("cue", explode(features)).drop("text")
