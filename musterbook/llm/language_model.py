"""A hierarchical Pitman-Yor bigram model (Teh, 2006) with distributed training and scoring.

In Chinese restaurant process terms, each word is a customer in the restaurant of the preceding word
(its context). Each table there adds one customer to the parent restaurant shared by all contexts,
whose base distribution is uniform over the vocabulary plus one unknown word. A Gibbs sweep resamples
the shared restaurant on the word shards and then the context restaurants on the bigram shards; only
table counts and weights are exchanged. Predictive probabilities are averaged over the samples taken
after burn-in.

Nothing is pruned, and neither the model nor the vocabulary is collected or broadcast. Random draws
are seeded by sweep and shard, so task retries are deterministic.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from musterbook.llm import arrays
from musterbook.llm import bigram_counts as counting
from musterbook.llm.bigram_counts import (
    BlockPairs,
    ShardedTable,
    make_single_row_table,
    unpack_single_row,
)
from musterbook.llm.parcels import (
    MESSAGE_SCHEMA,
    Arrays,
    Shards,
    map_packed_rows,
    restore_request_order,
    pack,
    unpack,
)
from musterbook.llm.restaurants import PitmanYor
from musterbook.llm.workspace import Workspace, stage
from musterbook.operators.rows import union_by_name

BLOCK_BYTES = 6 << 20
# Additive smoothing pseudo-count for the baseline unigram model.
BASE_SMOOTHING = 0.1
_STEP_SCHEMA = (
    f"{MESSAGE_SCHEMA}, seating boolean, customers long, tables long, mass long"
)
# Per-word counts that are stored as word frequency minus the count, since that delta is usually 0.
_DEFICIT_FIELDS = ("own_tables", "customers")
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class SamplingConfig:
    """Priors for both model levels, and the Gibbs sampler's sweep counts and seed."""

    contexts: PitmanYor = PitmanYor(discount=0.85, strength=10.0)
    shared: PitmanYor = PitmanYor(discount=0.75, strength=10.0)
    burn_in: int = 4
    samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.burn_in, self.samples) < 1:
            raise ValueError(
                "the sampler needs at least one sweep of burn-in and one sample"
            )


@dataclass(frozen=True)
class ModelTotals:
    """Totals for the training corpus, and per-sample totals for the shared restaurant."""

    tokens: int
    types: int
    customers: tuple[int, ...]
    tables: tuple[int, ...]


@dataclass(frozen=True)
class PitmanYorModel:
    """A fitted model, with its Gibbs samples stored in staged word and bigram tables."""

    words: ShardedTable
    pairs: ShardedTable
    totals: ModelTotals
    sampling: SamplingConfig

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sampling: SamplingConfig = SamplingConfig(),
        block_bytes: int = BLOCK_BYTES,
    ) -> "PitmanYorModel":
        """Train on every token of every row. With empty input, every token gets probability 1."""
        with Workspace(docs.sparkSession) as workspace:
            words, pairs = _count_words_and_bigrams(docs, block_bytes, workspace)
            num_tokens, vocab_size = _sum_columns(words.rows, "tokens", "types")
            sampler = _Sampler(sampling, words.shards, pairs.shards, vocab_size)
            shared_samples, context_samples, sample_totals = sampler.run(
                words.rows, pairs.rows, workspace
            )
            customers, tables = zip(*sample_totals)
            return cls(
                replace(
                    words,
                    rows=stage(
                        _with_samples(
                            words, "words", shared_samples, _merge_word_samples
                        )
                    ),
                ),
                replace(
                    pairs,
                    rows=stage(
                        _with_samples(
                            pairs, "pairs", context_samples, _merge_bigram_samples
                        )
                    ),
                ),
                ModelTotals(num_tokens, vocab_size, customers, tables),
                sampling,
            )

    def score(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, base_score, score, perplexity`` for each input row.

        ``score`` is the log10 probability of the words and the end token; ``base_score`` is the
        same under an additively smoothed unigram model. A null or empty text has only the end token.
        Null and duplicate ids pass through, and empty input produces no rows.
        """
        sample_zeros = np.zeros((1, self.sampling.samples), np.int64)
        defaults = _make_zero_row("id", "count") | dict.fromkeys(
            (*_DEFICIT_FIELDS, "tables"), sample_zeros
        )
        with Workspace(docs.sparkSession) as workspace:
            word_blocks = counting.stage_word_blocks(docs, block_bytes, workspace)
            blocks = counting.look_up_words(word_blocks, self.words, defaults)
            blocks = replace(blocks, rows=stage(blocks.rows))
        responses = counting.look_up_bigrams(
            blocks, self.pairs, _make_zero_row("count", "more_tables")
        )
        scorer = _Scorer(self.sampling, self.totals, self.pairs.shards)
        scores = blocks.shards.meet(
            blocks.rows, [responses], scorer.score, _SCORES_SCHEMA
        )
        return scores.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


@dataclass(frozen=True)
class _Sampler:
    """Runs the two steps of a Gibbs sweep. Each emits messages for the other and a state row per shard."""

    sampling: SamplingConfig
    word_shards: Shards
    pair_shards: Shards
    types: int

    def run(
        self, words: DataFrame, pairs: DataFrame, workspace: Workspace
    ) -> tuple[list[DataFrame], list[DataFrame], list[tuple[int, int]]]:
        """Return both levels' post-burn-in samples and the shared level's customer and table totals.

        The chain starts with one table per distinct bigram. A bigram that occurs once always has
        one table, so sweeps only visit repeated bigrams and report the tables beyond the first.
        """
        initial_messages = map_packed_rows(
            pairs,
            "pairs",
            lambda shard, bigrams: self._report(
                shard, counting.dictionary_encode_bigrams(bigrams), 1
            ),
            MESSAGE_SCHEMA,
        )
        base_counts = workspace.stage(
            self.word_shards.receive(initial_messages, self._menu, MESSAGE_SCHEMA)
        )
        repeated_bigrams = pairs.select("shard", "repeated")
        count_messages = map_packed_rows(
            repeated_bigrams,
            "repeated",
            lambda *row: self._report(*row, 0),
            MESSAGE_SCHEMA,
        )
        shared_step = workspace.stage(
            self._reseat_shared(base_counts, count_messages, self.types, sweep=0)
        )
        tables, mass = _sum_columns(shared_step, "tables", "mass")
        shared_samples = []
        context_samples = []
        sample_totals = []
        for sweep in range(1, self.sampling.burn_in + self.sampling.samples):
            context_step = workspace.stage(
                self._reseat_contexts(
                    repeated_bigrams, _select_messages(shared_step), mass, sweep
                )
            )
            shared_step = workspace.stage(
                self._reseat_shared(
                    base_counts, _select_messages(context_step), tables, sweep
                )
            )
            customers, tables, mass = _sum_columns(
                shared_step, "customers", "tables", "mass"
            )
            if sweep >= self.sampling.burn_in:
                shared_samples.append(shared_step.filter("seating"))
                context_samples.append(context_step.filter("seating"))
                sample_totals.append((customers, tables))
        return shared_samples, context_samples, sample_totals

    def _reseat_shared(
        self,
        base_counts: DataFrame,
        count_messages: DataFrame,
        total_tables: int,
        sweep: int,
    ) -> DataFrame:
        prior = self.sampling.shared
        uniform_prob = 1 / (self.types + 1)
        weight = (
            prior.draw_openness(total_tables, self._rng(sweep, 0, 0)) * uniform_prob
        )

        def resample_shard(
            shard: int, shard_data: pa.Table, received: Arrays
        ) -> pa.Table:
            rng = self._rng(sweep, 1, shard)
            base = unpack_single_row(shard_data, "arrays")
            extra = self._add_up(received, len(base["customers"]))
            context_tables, customers = (base[name] + extra[name] for name in extra)
            tables = prior.draw_tables(customers, np.full(len(customers), weight), rng)
            masses = prior.draw_masses(customers, tables, weight, rng)
            new_table_weights = self.sampling.contexts.draw_openness(
                context_tables, rng
            )
            requested_indices = self._rank(received["id"])
            messages = self.pair_shards.send(
                shard,
                received["source"],
                openness=new_table_weights.astype(np.float32)[requested_indices],
                mass=masses.astype(np.float32)[requested_indices],
            )
            state = {
                "own_tables": context_tables,
                "customers": customers,
                "tables": tables,
            }
            return _step(
                messages, shard, state, customers.sum(), tables.sum(), masses.sum()
            )

        return self.word_shards.meet(
            base_counts, [count_messages], resample_shard, _STEP_SCHEMA
        )

    def _reseat_contexts(
        self,
        repeated_bigrams: DataFrame,
        weight_messages: DataFrame,
        total_mass: int,
        sweep: int,
    ) -> DataFrame:
        def resample_shard(
            shard: int, shard_data: pa.Table, responses: Arrays
        ) -> pa.Table:
            bigrams = unpack_single_row(shard_data, "repeated")
            ids = bigrams["id"]
            contexts = bigrams["context"]
            words = bigrams["word"]
            extra_tables = np.zeros(len(words), np.int64)
            if len(ids):
                word_weights = restore_request_order(
                    responses, ids % self.word_shards.count
                )
                weight = word_weights["openness"][contexts] * (
                    word_weights["mass"][words] / max(total_mass, 1)
                )
                rng = self._rng(sweep, 2, shard)
                extra_tables = (
                    self.sampling.contexts.draw_tables(bigrams["count"], weight, rng)
                    - 1
                )
            return _step(
                self._report(shard, bigrams, extra_tables),
                shard,
                {"more_tables": extra_tables},
            )

        return self.pair_shards.meet(
            repeated_bigrams, [weight_messages], resample_shard, _STEP_SCHEMA
        )

    def _report(
        self, shard: int, bigrams: Arrays, tables: np.ndarray | int
    ) -> pa.Table:
        """Send each word's table counts, as a context and as a predicted word, to its shard."""
        ids = bigrams["id"]
        contexts = bigrams["context"]
        words = bigrams["word"]
        tables = np.broadcast_to(tables, len(words))
        return self.word_shards.send(
            shard,
            ids % self.word_shards.count,
            id=ids,
            own_tables=arrays.sum_by_group(contexts, tables, len(ids)),
            customers=arrays.sum_by_group(words, tables, len(ids)),
        )

    def _menu(self, shard: int, received: Arrays) -> pa.Table:
        return make_single_row_table(
            shard=shard, arrays=pack(self._add_up(received, 0))
        )

    def _add_up(self, received: Arrays, size: int) -> Arrays:
        ranks = self._rank(received["id"])
        return {
            name: arrays.sum_by_group(ranks, received[name], size)
            for name in ("own_tables", "customers")
        }

    def _rank(self, ids: np.ndarray) -> np.ndarray:
        return ids // self.word_shards.count - 1

    def _rng(self, sweep: int, step: int, shard: int) -> np.random.Generator:
        return np.random.default_rng([self.sampling.seed, sweep, step, shard])


@dataclass(frozen=True)
class _Scorer:
    sampling: SamplingConfig
    totals: ModelTotals
    pair_shards: Shards

    def score(self, _: int, shard_data: pa.Table, responses: Arrays) -> pa.Table:
        block = unpack_single_row(shard_data, "arrays")
        pairs = BlockPairs.of(block)
        probs = self._chances(
            block, pairs, pairs.align(block, responses, self.pair_shards)
        )
        smoothed_total = self.totals.tokens + BASE_SMOOTHING * (self.totals.types + 1)
        base_log_probs = np.log10((block["count"] + BASE_SMOOTHING) / smoothed_total)
        starts = arrays.lengths_to_offsets(block["lengths"])[:-1]
        tokens = block["tokens"]
        return pa.table(
            {
                "doc_id": pa.array(block["doc_id"], mask=block["unnamed"]),
                "n_tokens": block["lengths"],
                "n_known": np.add.reduceat(
                    (block["count"] > 0)[tokens], starts, dtype=np.int64
                ),
                "base_score": np.add.reduceat(base_log_probs[tokens], starts),
                "score": np.add.reduceat(pairs.per_token(np.log10(probs)), starts),
            }
        )

    def _chances(
        self, block: Arrays, pairs: BlockPairs, bigram_stats: Arrays
    ) -> np.ndarray:
        """Return each bigram's predictive probability, averaged over the samples."""
        sampling, totals = self.sampling, self.totals
        context_tables, customers = (
            block["count"][:, None] - block[name] for name in _DEFICIT_FIELDS
        )
        parent_probs = sampling.shared.predict(
            customers,
            block["tables"],
            np.array(totals.customers),
            np.array(totals.tables),
            1 / (totals.types + 1),
        )
        # The prediction is linear in the bigram's table count, so its mean can be used for every sample.
        mean_tables = (bigram_stats["count"] > 0) + bigram_stats[
            "more_tables"
        ] / sampling.samples
        context_counts = block["count"][pairs.contexts]
        prob_sums = sum(
            sampling.contexts.predict(
                bigram_stats["count"],
                mean_tables,
                context_counts,
                sample_tables[pairs.contexts],
                sample_probs[pairs.words],
            )
            for sample_tables, sample_probs in zip(
                context_tables.T.copy(), parent_probs.T.copy()
            )
        )
        return prob_sums / sampling.samples


def _count_words_and_bigrams(
    docs: DataFrame, block_bytes: int, workspace: Workspace
) -> tuple[ShardedTable, ShardedTable]:
    def stage_table(table: ShardedTable) -> ShardedTable:
        return replace(table, rows=workspace.stage(table.rows))

    word_blocks = counting.stage_word_blocks(docs, block_bytes, workspace)
    words = stage_table(counting.count_words(word_blocks))
    blocks = stage_table(
        counting.look_up_words(word_blocks, words, _make_zero_row("id"))
    )
    workspace.discard(word_blocks.rows)
    pairs = stage_table(counting.count_bigrams(blocks))
    workspace.discard(blocks.rows)
    return words, pairs


def _with_samples(
    table: ShardedTable, column: str, sample_dfs: list[DataFrame], merge_fn
) -> DataFrame:
    """Replace each shard's packed ``column`` with ``merge_fn(unpacked_column, shard_samples)``."""

    def merge_shard(
        key: tuple[pa.Scalar], shard_data: pa.Table, samples: pa.Table
    ) -> pa.Table:
        shard_samples = [
            unpack(packed) for packed in samples.sort_by("sample")["arrays"].to_pylist()
        ]
        return make_single_row_table(
            shard=key[0].as_py(),
            **{
                column: pack(
                    merge_fn(unpack_single_row(shard_data, column), shard_samples)
                )
            },
        )

    numbered_dfs = (
        df.selectExpr("shard", "arrays", f"{n} AS sample")
        for n, df in enumerate(sample_dfs)
    )
    left, right = map(
        table.shards.group,
        (table.rows.select("shard", column), union_by_name(*numbered_dfs)),
    )
    return left.cogroup(right).applyInArrow(merge_shard, f"shard long, {column} binary")


def _merge_word_samples(words: Arrays, samples: list[Arrays]) -> Arrays:
    ranks = np.argsort(np.argsort(words["id"]))
    stacked = {
        name: np.stack([sample[name][ranks] for sample in samples], 1)
        for name in samples[0]
    }
    return (
        words
        | stacked
        | {name: words["count"][:, None] - stacked[name] for name in _DEFICIT_FIELDS}
    )


def _merge_bigram_samples(pairs: Arrays, samples: list[Arrays]) -> Arrays:
    extra_tables = np.zeros(len(pairs["count"]), np.int64)
    extra_tables[pairs["count"] > 1] = sum(sample["more_tables"] for sample in samples)
    return {
        "key": counting.compute_bigram_keys(pairs),
        "count": pairs["count"],
        "more_tables": extra_tables,
    }


def _step(
    messages: pa.Table, shard: int, state: Arrays, customers=0, tables=0, mass=0.0
) -> pa.Table:
    # Masses are rounded so that their sum does not depend on the order of addition.
    totals = {"customers": customers, "tables": tables, "mass": round(mass)}
    state_row = make_single_row_table(
        shard=shard, arrays=pack(state), seating=True, **totals
    )
    return pa.concat_tables([state_row, messages], promote_options="default")


def _select_messages(step_df: DataFrame) -> DataFrame:
    return step_df.filter("seating IS NULL").select("shard", "arrays")


def _sum_columns(df: DataFrame, *columns: str) -> list[int]:
    return [total or 0 for total in df.agg(*map(F.sum, columns)).first()]


def _make_zero_row(*names: str) -> Arrays:
    return dict.fromkeys(names, np.zeros(1, np.int64))
