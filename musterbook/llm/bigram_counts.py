"""Build and query sharded tables of exact word and bigram counts for a corpus.

Words are split on ASCII whitespace with A-Z lowercased, and identified by a 64-bit hash. Every text
ends with one end token, which also serves as the context of its first word. Counts are
pre-aggregated per block, then sharded by word hash or bigram hash, so frequent words and contexts
do not cause skew.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from musterbook.llm import arrays
from musterbook.llm.parcels import (
    MESSAGE_SCHEMA,
    Arrays,
    Shards,
    map_packed_rows,
    restore_request_order,
    pack,
    unpack,
)
from musterbook.llm.text_blocks import Block, TextBlocks
from musterbook.llm.workspace import Workspace

_END_TOKEN_HASH = np.uint64(0)
_BLOCKS_PER_WORD_SHARD = 4


@dataclass(frozen=True)
class ShardedTable:
    """A table with one row of packed columns per non-empty shard."""

    rows: DataFrame
    shards: Shards


def stage_word_blocks(
    docs: DataFrame, block_bytes: int, workspace: Workspace
) -> ShardedTable:
    """Stage blocks with a ``lexicon`` of distinct words and ``texts`` encoded as indices into it."""
    blocks = TextBlocks.of(docs, block_bytes)
    encoded = blocks.visit(_index_words, "shard long, lexicon binary, texts binary")
    return ShardedTable(workspace.stage(encoded), blocks.shards)


def count_words(blocks: ShardedTable) -> ShardedTable:
    """Build the ``words`` table of each word's ``hash``, ``count`` and ``id``, sorted by hash.

    An id is ``rank * shard_count + shard``, using the word's 1-based frequency rank in its shard.
    Frequent words thus get small ids, which compress well, and 0 is reserved for unknown words.
    """
    shards = Shards.holding(blocks.shards.count, _BLOCKS_PER_WORD_SHARD)

    def send_counts(block: int, lexicon: Arrays) -> pa.Table:
        return shards.send(block, shards.of_hash(lexicon["hash"]), **lexicon)

    def merge_counts(shard: int, partial_counts: Arrays) -> pa.Table:
        hashes, word_indices = np.unique(partial_counts["hash"], return_inverse=True)
        counts = arrays.sum_by_group(word_indices, partial_counts["count"], len(hashes))
        ids = np.empty(len(hashes), np.int64)
        ids[np.argsort(-counts, kind="stable")] = (
            np.arange(1, len(ids) + 1) * shards.count + shard
        )
        words = pack({"hash": hashes, "count": counts, "id": ids})
        return make_single_row_table(
            shard=shard, words=words, types=len(ids), tokens=counts.sum()
        )

    partial_counts = map_packed_rows(
        blocks.rows, "lexicon", send_counts, MESSAGE_SCHEMA
    )
    schema = "shard long, words binary, types long, tokens long"
    return ShardedTable(shards.receive(partial_counts, merge_counts, schema), shards)


def look_up_words(
    blocks: ShardedTable, words: ShardedTable, defaults: Arrays
) -> ShardedTable:
    """Look up each block's words and pack the results with its texts into ``arrays``.

    ``defaults`` names the columns to fetch and holds one row of values for unknown words.
    """
    block_shards = blocks.shards
    word_shards = words.shards

    def send_requests(block: int, lexicon: Arrays) -> pa.Table:
        return word_shards.send(
            block, word_shards.of_hash(lexicon["hash"]), hash=lexicon["hash"]
        )

    def handle_requests(
        shard: int, shard_rows: pa.Table, shard_requests: Arrays
    ) -> pa.Table:
        results = _look_up_rows(
            unpack_single_row(shard_rows, "words"),
            "hash",
            shard_requests["hash"],
            defaults,
        )
        return block_shards.send(shard, shard_requests["source"], **results)

    def attach_responses(
        block: int, block_rows: pa.Table, responses: Arrays
    ) -> pa.Table:
        # The lexicon is sorted by hash, so the responses already arrive in lexicon order.
        word_columns = {name: responses[name] for name in defaults}
        return make_single_row_table(
            shard=block,
            arrays=pack({**unpack_single_row(block_rows, "texts"), **word_columns}),
        )

    requests = map_packed_rows(blocks.rows, "lexicon", send_requests, MESSAGE_SCHEMA)
    responses = word_shards.meet(
        words.rows.select("shard", "words"), [requests], handle_requests, MESSAGE_SCHEMA
    )
    texts = blocks.rows.select("shard", "texts")
    return ShardedTable(
        block_shards.meet(texts, [responses], attach_responses, MESSAGE_SCHEMA),
        block_shards,
    )


def count_bigrams(blocks: ShardedTable) -> ShardedTable:
    """Count bigrams in blocks from :func:`look_up_words`, as ``pairs`` of ``context, word, count``.

    Those that occur more than once are also in ``repeated``; see :func:`dictionary_encode_bigrams`.
    """
    shards = blocks.shards

    def send_counts(block_id: int, block: Arrays) -> pa.Table:
        bigrams = BlockPairs.of(block)
        ids = bigrams.ids(block)
        return shards.send(
            block_id, _assign_shards(ids, shards), **ids, count=bigrams.counts
        )

    def merge_counts(shard: int, partial_counts: Arrays) -> pa.Table:
        keys = compute_bigram_keys(partial_counts)
        order = np.argsort(keys)
        run_starts = np.flatnonzero(arrays.mark_run_starts(keys[order]))
        bigrams = {
            name: partial_counts[name][order[run_starts]]
            for name in ("context", "word")
        }
        bigrams["count"] = np.add.reduceat(partial_counts["count"][order], run_starts)
        repeated = {
            name: values[bigrams["count"] > 1] for name, values in bigrams.items()
        }
        return make_single_row_table(
            shard=shard,
            pairs=pack(bigrams),
            repeated=pack(dictionary_encode_bigrams(repeated)),
        )

    partial_counts = map_packed_rows(blocks.rows, "arrays", send_counts, MESSAGE_SCHEMA)
    schema = "shard long, pairs binary, repeated binary"
    return ShardedTable(shards.receive(partial_counts, merge_counts, schema), shards)


def look_up_bigrams(
    blocks: ShardedTable, bigrams: ShardedTable, defaults: Arrays
) -> DataFrame:
    """Return messages with the columns of ``defaults`` for each block's bigrams.

    The table's ``pairs`` must be sorted by a ``key`` from :func:`compute_bigram_keys`. Use
    :meth:`BlockPairs.align` to put the responses in bigram order.
    """
    block_shards = blocks.shards
    bigram_shards = bigrams.shards

    def send_requests(block_id: int, block: Arrays) -> pa.Table:
        ids = BlockPairs.of(block).ids(block)
        return bigram_shards.send(block_id, _assign_shards(ids, bigram_shards), **ids)

    def handle_requests(
        shard: int, shard_rows: pa.Table, shard_requests: Arrays
    ) -> pa.Table:
        results = _look_up_rows(
            unpack_single_row(shard_rows, "pairs"),
            "key",
            compute_bigram_keys(shard_requests),
            defaults,
        )
        return block_shards.send(shard, shard_requests["source"], **results)

    requests = map_packed_rows(blocks.rows, "arrays", send_requests, MESSAGE_SCHEMA)
    return bigram_shards.meet(bigrams.rows, [requests], handle_requests, MESSAGE_SCHEMA)


@dataclass(frozen=True)
class BlockPairs:
    """A block's distinct bigrams after word lookup, as lexicon indices sorted by word id."""

    contexts: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    # One bigram code per token; codes sort in the same order as the bigrams.
    codes: np.ndarray

    @classmethod
    def of(cls, block: Arrays) -> "BlockPairs":
        id_order = np.argsort(block["id"], kind="stable")
        codes = np.argsort(id_order)[block["tokens"]]
        # Every text ends with the end token, so rolling makes it the context of each first word.
        codes |= np.roll(codes, 1) << 32
        unique_codes, counts = np.unique(codes, return_counts=True)
        return cls(
            id_order[unique_codes >> 32],
            id_order[unique_codes & 0xFFFFFFFF],
            counts,
            codes,
        )

    def per_token(self, values: np.ndarray) -> np.ndarray:
        """Expand one value per distinct bigram to one value per token."""
        token_values = np.empty(len(self.codes), values.dtype)
        token_values[np.argsort(self.codes)] = np.repeat(values, self.counts)
        return token_values

    def ids(self, block: Arrays) -> Arrays:
        """Return the bigrams as word ids."""
        return {"context": block["id"][self.contexts], "word": block["id"][self.words]}

    def align(self, block: Arrays, responses: Arrays, shards: Shards) -> Arrays:
        """Reorder lookup responses from a table with the given ``shards`` to match the bigrams."""
        return restore_request_order(responses, _assign_shards(self.ids(block), shards))


def dictionary_encode_bigrams(bigrams: Arrays) -> Arrays:
    """Encode ``context`` and ``word`` as indices into an ``id`` array of distinct word ids."""
    ids, indices = np.unique(
        np.append(bigrams["context"], bigrams["word"]), return_inverse=True
    )
    context, word = np.split(indices, 2)
    return {"id": ids, "context": context, "word": word, "count": bigrams["count"]}


def compute_bigram_keys(bigrams: Arrays) -> np.ndarray:
    """Pack both ids into a 64-bit key, falling back to a hash if either exceeds 32 bits."""
    context = bigrams["context"].view(np.uint64)
    word = bigrams["word"].view(np.uint64)
    keys = context << 32 ^ word
    oversized = np.flatnonzero(context | word > 0xFFFFFFFF)
    keys[oversized] = arrays.mix64(arrays.mix64(context[oversized]) + word[oversized])
    return keys


def unpack_single_row(rows: pa.Table, column: str) -> Arrays | None:
    """Unpack ``column`` from a shard's row, or return None if the shard is empty."""
    return unpack(rows[column][0].as_py()) if len(rows) else None


def make_single_row_table(**values) -> pa.Table:
    """Build a single-row Arrow table from the given column values."""
    return pa.table({name: [value] for name, value in values.items()})


def _index_words(block: Block) -> pa.Table:
    hashes, word_indices, lengths = arrays.split_words(block.texts)
    tokens = np.insert(word_indices, np.cumsum(lengths), len(hashes))
    hashes = np.append(hashes, _END_TOKEN_HASH)
    counts = np.bincount(tokens)
    used_indices = np.flatnonzero(counts)
    used_indices = used_indices[np.argsort(hashes[used_indices])]
    lexicon_indices = np.empty(len(hashes), np.int32)
    lexicon_indices[used_indices] = np.arange(len(used_indices))
    texts = {
        "tokens": lexicon_indices[tokens],
        "lengths": lengths + 1,
        "doc_id": block.doc_ids.fill_null(0).to_numpy(),
        "unnamed": block.doc_ids.is_null().to_numpy(zero_copy_only=False),
    }
    lexicon = {"hash": hashes[used_indices], "count": counts[used_indices]}
    return make_single_row_table(
        shard=block.number, lexicon=pack(lexicon), texts=pack(texts)
    )


def _look_up_rows(
    table: Arrays | None, key_column: str, keys: np.ndarray, defaults: Arrays
) -> Arrays:
    if table is None:
        return {
            name: np.repeat(default, len(keys), axis=0)
            for name, default in defaults.items()
        }
    indices = arrays.find(table[key_column], keys.astype(np.uint64))
    return {
        name: np.concatenate([table[name], default])[indices]
        for name, default in defaults.items()
    }


def _assign_shards(bigrams: Arrays, shards: Shards) -> np.ndarray:
    return shards.of_hash(arrays.mix64(compute_bigram_keys(bigrams)))
