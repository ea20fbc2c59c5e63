"""Derive a signup's venue from its task text.

A rule matches when its keyword is a literal, case-sensitive substring of the task. The lowest
matching ``rule_no`` takes priority, regardless of the keyword's position in the text.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    explode,
    expr,
    from_json,
    get,
    length,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType

from musterbook.functions.text import (
    fold,
    to_sql_literal,
    distinct_char_ngrams,
    title_case,
)
from musterbook.operators.rows import with_columns_evaluated_once
from musterbook.operators.skew import skew_join
from musterbook.session import shuffle_partitions

# With many more rules, the generated method would be too large for the JVM to compile.
MAX_INLINE_RULES = 128

_VENUE_COLUMNS = ("location", "location_key", "roster_location")
_RULE_COLUMNS = ("rule_no", *_VENUE_COLUMNS)


class VenueRules:
    """Venue classification rules from a ``rule_no, keyword, location`` table.

    Up to ``inline_limit`` rules are compiled into one expression, which needs no shuffle. A
    larger table stays distributed and is joined to the distinct tasks instead.
    """

    def __init__(self, table: DataFrame, inline_limit: int = MAX_INLINE_RULES) -> None:
        self.table = table.withColumns(
            {
                "location_key": fold("location"),
                "roster_location": title_case("location"),
            }
        )
        self._inline_limit = inline_limit

    def classify(self, signups: DataFrame) -> DataFrame:
        """Add ``location``, a normalized ``location_key`` and a title-cased ``roster_location``."""
        if self._inline_rules is not None:
            return self._add_winner(signups, _VENUE_COLUMNS)
        if signups.isStreaming:
            raise ValueError(
                f"a stream needs its rules inline: {self._inline_limit} at most"
            )
        venues = self.match(signups.select("task").distinct()).select(
            "task", *_VENUE_COLUMNS
        )
        return skew_join(signups, venues, ["task"], "left", row_id=["src_ord"])

    def match(self, tasks: DataFrame) -> DataFrame:
        """Add the highest-priority matching rule and ``rules_matched`` count to distinct tasks."""
        if self._inline_rules is not None:
            matches_sql = (
                f"array_remove(array({', '.join(['false', *self._tests()])}), false)"
            )
            return self._add_winner(tasks, _RULE_COLUMNS).withColumn(
                "rules_matched", expr(f"IF(task IS NULL, 0L, size({matches_sql}))")
            )

        # Substring search as an equi-join: explode each task into n-grams of every keyword length.
        keyword_lengths = self.table.agg(collect_set(length("keyword"))).scalar()
        task_ngrams = (
            tasks.repartition(shuffle_partitions(tasks.sparkSession), "task")
            .select("task", explode(keyword_lengths).alias("size"))
            .select(
                "task", explode(distinct_char_ngrams("task", "size")).alias("keyword")
            )
        )
        matches = (
            skew_join(task_ngrams, self.table, ["keyword"], row_id=["task"])
            .groupBy("task")
            .agg(
                F.min(struct(*_RULE_COLUMNS)).alias("winner"),
                count("*").alias("rules_matched"),
            )
            .select("task", "winner.*", "rules_matched")
        )
        return tasks.join(matches, "task", "left").fillna(0, ["rules_matched"])

    def _add_winner(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        branches = " ".join(
            f"WHEN {predicate} THEN {index}"
            for index, predicate in enumerate(self._tests())
        )
        first_match = expr(f"CASE WHEN task IS NULL THEN -1 {branches} ELSE -1 END")
        rule_outputs = from_json(
            lit(f"[{','.join(rule.outcome for rule in self._inline_rules)}]"),
            ArrayType(self.table.select(*columns).schema),
        )
        return (
            with_columns_evaluated_once(df, {"_rule": first_match})
            .withColumns({name: get(rule_outputs[name], "_rule") for name in columns})
            .drop("_rule")
        )

    def _tests(self) -> list[str]:
        return [
            f"contains(task, {to_sql_literal(rule.keyword)})"
            for rule in self._inline_rules
        ]

    @cached_property
    def _inline_rules(self) -> list[Row] | None:
        rules = (
            self.table.orderBy("rule_no")
            .limit(self._inline_limit + 1)
            .select("keyword", to_json(struct(*_RULE_COLUMNS)).alias("outcome"))
            .collect()
        )
        return rules if len(rules) <= self._inline_limit else None


def classify_task_venues(signups: DataFrame, rules: VenueRules) -> DataFrame:
    """Return each distinct task with its selected rule, matching rule count and signup count."""
    tasks = (
        signups.filter("task IS NOT NULL")
        .groupBy("task")
        .agg(count("*").alias("signups"))
    )
    return rules.match(tasks).select(
        "task", "rule_no", "location", "rules_matched", "signups"
    )
