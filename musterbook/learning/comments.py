"""Keyword-based classification of free-text comments into actionable topics."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    split,
)

from musterbook.functions.text import fold, to_sql_literal, trim
from musterbook.operators.ordering import top_per_group
from musterbook.operators.rows import union_by_name
from musterbook.operators.skew import HotKeys, skew_join
from musterbook.scratch import checkpoint, stage_table

OTHER_TOPIC = "other"
# Common English keywords for each topic. Community-specific terms and other languages are
# learned from the comments or passed as ``seed_words``.
SEED_WORDS = {
    "access": """access accessible disabled disability mobility wheelchair crutch cane ramp stairs
        blind deaf hearing injury pregnant seat lifting""",
    "food": """food eat meal breakfast lunch dinner snack diet dietary vegan vegetarian halal kosher
        allergy allergic intolerant intolerance gluten dairy nut""",
    "travel": """travel transport commute ride carpool car drive parking bus train tram shuttle taxi
        bike traffic""",
    "pairing": """pair together partner friend spouse wife husband sister brother daughter son
        alongside""",
    "timing": """available availability leave stay arrive late until earlier later minute hour
        morning afternoon evening weekend monday tuesday wednesday thursday friday saturday
        sunday""",
    "paperwork": "paperwork form waiver certificate signature letter badge document permit",
    "experience": "experience experienced beginner newcomer first trained veteran qualified",
    "equipment": "equipment bring tool radio glove vest uniform laptop",
}
# Uninformative words that may co-occur with a single topic by chance.
STOP_WORDS = """about also could from have just like must need only please should thank that then
    there they this very want when will with without would"""

_SEED_WEIGHT = 16.0
_CLAUSE_BREAK_PATTERN = r"[\r\n;!?。]+|[.,]\s+"
# Scripts written without spaces are tokenized at boundaries between ideographs and other letters.
_WORD_PATTERN = r"\p{IsHan}+|[\pL\pM&&[^\p{IsHan}]]+"
_PLURAL_SUFFIX_PATTERN = r"(?<=[a-z][cs]h|ss|x)es\b|(?<=[a-z]{2}[a-rt-z])s\b"


def classify_comment_topics(
    signups: DataFrame, seed_words: Mapping[str, str] = SEED_WORDS, min_support: int = 3
) -> DataFrame:
    """Return one row per commented signup and topic, with its clause count and first clause.

    Comments are split into clauses, which are deduplicated before classification. The lexicon is
    bootstrapped from clauses containing a known keyword: a word is added if it occurs in at least
    ``min_support`` of them, nearly always with the same topic. This repeats, halving the weight
    each iteration, until no new keywords are found. Clauses with no keyword are labeled ``other``.
    """
    clauses = checkpoint(
        signups.select("src_ord", posexplode(split("comment", _CLAUSE_BREAK_PATTERN)))
        .select("src_ord", "pos", trim("col").alias("clause"))
        .filter("clause != ''")
    )
    words = checkpoint(
        clauses.select("clause").distinct().withColumn("word", _explode_words("clause"))
    )
    hot_keys = HotKeys.of(words, ["word"])

    def classify_clauses(lexicon: DataFrame) -> DataFrame:
        matches = hot_keys.join(words, lexicon)
        scores = matches.groupBy("clause", "topic").agg(F.sum("weight").alias("votes"))
        top_topics = top_per_group(
            scores, ["clause"], [desc("votes"), "topic"], 1, "_place"
        )
        return top_topics.select("clause", "topic")

    lexicon, weight = _build_seed_lexicon(signups.sparkSession, seed_words), 1.0
    while True:
        keywords = _learn_topic_keywords(
            words.join(classify_clauses(lexicon), "clause", "left"), min_support
        )
        new_keywords = stage_table(keywords.join(lexicon, "word", "left_anti"))
        if new_keywords.isEmpty():
            break
        lexicon, weight = (
            union_by_name(lexicon, new_keywords.withColumn("weight", lit(weight))),
            weight / 2,
        )
    return (
        skew_join(clauses, classify_clauses(lexicon), ["clause"], "left")
        .fillna(OTHER_TOPIC, ["topic"])
        .groupBy("src_ord", "topic")
        .agg(count("*").alias("clauses"), min_by("clause", "pos").alias("first_clause"))
    )


def _learn_topic_keywords(labeled_words: DataFrame, min_support: int) -> DataFrame:
    return (
        labeled_words.groupBy("word", "topic")
        .agg(count("topic").alias("themed"), count("*").alias("seen"))
        .groupBy("word")
        .agg(
            max_by("topic", "themed").alias("topic"),
            expr(
                f"""max(themed) >= greatest({min_support}, 0.9 * sum(themed), 0.4 * sum(seen))
                AS telling"""
            ),
        )
        .filter("telling AND octet_length(word) > 3")
        .filter(~col("word").isin(STOP_WORDS.split()))
        .select("word", "topic")
    )


def _explode_words(text: str) -> Column:
    """Tokenize into one row per distinct case-folded word, stripping English plural suffixes."""
    normalized = regexp_replace(fold(text), r"(?<=[a-z]{3})ies\b", "y")
    tokens = regexp_extract_all(
        regexp_replace(normalized, _PLURAL_SUFFIX_PATTERN, ""), lit(_WORD_PATTERN), 0
    )
    return explode(array_distinct(tokens))


def _build_seed_lexicon(
    spark: SparkSession, seed_words: Mapping[str, str]
) -> DataFrame:
    """Build the initial lexicon, in which each seed word outweighs several learned keywords."""
    values_sql = ", ".join(
        f"({to_sql_literal(topic)}, {to_sql_literal(words)})"
        for topic, words in seed_words.items()
    )
    topics = spark.sql(f"VALUES {values_sql} AS seeds (topic, words)")
    weight = lit(_SEED_WEIGHT).alias("weight")
    return topics.select(_explode_words("words").alias("word"), "topic", weight)
