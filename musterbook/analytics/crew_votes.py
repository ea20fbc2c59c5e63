"""The running tally by which persons and shifts choose their crews.

A node's choice can change only after one of its neighbors has moved. So a move is logged as weight
taken from one crew and given to another, and only the nodes that it reaches choose again. What a
round shuffles and writes then follows the number of moves, and not the size of the network.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, max_by

from musterbook.operators.lookup import bitmap_prefilter
from musterbook.operators.rows import union_by_name, sum_by
from musterbook.operators.skew import HotKeys
from musterbook.scratch import new_scratch_path, stage_table

BROADCAST_ENTRIES = 100_000

_ENTRY_SCHEMA = "node bigint, crew bigint, pull bigint, before bigint, step int"


class TallyDelta(NamedTuple):
    """The entries that one step added to a tally, and how many they are."""

    entries: DataFrame
    size: int


class VoteTally:
    """For each node of one ``side``, the ``pull`` of every crew and the crew that it is in."""

    def __init__(
        self, labeled: DataFrame, side: str, other: str, hot_others: HotKeys
    ) -> None:
        self._labeled = labeled
        self._side = side
        self._other = other
        self._hot_others = hot_others
        self._step = 0
        both = f"stack(2, {other}_crew, weight, NULL, {side}_crew, 0L, 0) AS (crew, pull, joined)"
        self._start_from(labeled.selectExpr(f"{side} AS node", both))

    def hear(self, moves: TallyDelta) -> TallyDelta:
        """Log what these moves on the other side take from each node's crews, and give to them."""
        moved = moves.entries.selectExpr(f"node AS {self._other}", "before", "crew")
        if moves.size <= BROADCAST_ENTRIES:
            reached = self._labeled.join(broadcast(moved), self._other)
        else:
            reached = self._hot_others.join(
                bitmap_prefilter(self._labeled, moved.select(self._other)), moved
            )
        swing = "stack(2, before, -weight, crew, weight) AS (crew, pull)"
        swings = sum_by(
            ["node", "crew"], reached.selectExpr(f"{self._side} AS node", swing)
        )
        return self._log(swings.selectExpr("*", "CAST(NULL AS bigint) AS before"))

    def choose(self, *news: TallyDelta) -> TallyDelta:
        """Let the nodes in the ``news``, or else all, move to the crew that pulls them most."""
        entries = self._entries
        if news:
            nodes = union_by_name(*(it.entries.select("node") for it in news))
            if sum(it.size for it in news) <= BROADCAST_ENTRIES:
                entries = entries.join(broadcast(nodes), "node", "left_semi")
            else:
                entries = bitmap_prefilter(entries, nodes)
        chosen = (
            _sum_votes(entries)
            .groupBy("node")
            .agg(
                expr("min(struct(-pull, crew)).crew AS crew"),
                expr("max_by(crew, joined) AS before"),
            )
        )
        return self.move(chosen.filter("crew != before"))

    def move(self, moves: DataFrame) -> TallyDelta:
        """Log that each ``node`` went from ``before`` to ``crew``."""
        return self._log(moves.selectExpr("node", "crew", "0L AS pull", "before"))

    def pulls(self) -> DataFrame:
        """Sum up the log, go on from the sums, and return them as ``node, crew, pull``."""
        self._start_from(stage_table(_sum_votes(self._entries)))
        return self._entries.filter("pull > 0").drop("joined")

    def crews(self) -> DataFrame:
        """Each node with its present crew, in columns named after the side."""
        return (
            self._entries.filter("joined IS NOT NULL")
            .groupBy(col("node").alias(self._side))
            .agg(max_by("crew", "joined").alias(f"{self._side}_crew"))
        )

    def _start_from(self, entries: DataFrame) -> None:
        self._start = self._entries = entries
        self._folder = new_scratch_path(entries.sparkSession, "tally")
        self._files = set()

    def _log(self, entries: DataFrame) -> TallyDelta:
        self._step += 1
        entries.withColumn("step", lit(self._step)).write.parquet(
            self._folder, "append"
        )
        log = entries.sparkSession.read.schema(_ENTRY_SCHEMA).parquet(self._folder)
        joined = "IF(before IS NULL, NULL, step) AS joined"
        self._entries = union_by_name(
            self._start, log.selectExpr("node", "crew", "pull", joined)
        )
        # Picked by name, the files of earlier steps need not be opened.
        earlier, self._files = self._files, {
            it.rpartition("/")[2] for it in log.inputFiles()
        }
        added = log.filter(col("_metadata.file_name").isin(self._files - earlier))
        return TallyDelta(added, added.count())


def _sum_votes(entries: DataFrame) -> DataFrame:
    return (
        entries.groupBy("node", "crew")
        .agg(F.sum("pull").alias("pull"), F.max("joined").alias("joined"))
        .filter("pull > 0 OR joined IS NOT NULL")
    )
