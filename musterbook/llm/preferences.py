"""Format preference pairs for training: a prompt plus chosen and rejected completions and masks."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    format_string,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from musterbook.llm import arrays
from musterbook.llm.columns import sanitize_utf8
from musterbook.llm.tokenizing import Encoder, Vocabulary, encoder_for
from musterbook.llm.workspace import ship_package, stage
from musterbook.operators.ordering import (
    add_row_numbers,
    add_running_aggregates,
    sum_before,
)
from musterbook.operators.rows import union_by_name

TURNS_PER_PAGE = 512
_PARTS = ("prompt", "chosen", "rejected")
_ROWS_PER_BATCH = 256
_ENCODED_SCHEMA = """prompt_ids array<int>, chosen_ids array<int>, chosen_mask array<boolean>,
    rejected_ids array<int>, rejected_mask array<boolean>"""


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a turn: ``header``, then the text, then the special token ``end``."""

    header: str = "<|%s|>\n"
    end: str = "<|endoftext|>"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
    page_turns: int = TURNS_PER_PAGE,
) -> DataFrame:
    """Pair two tables of ``conv_id, turn, role, text`` by ``conv_id``, then render and tokenize.

    The prompt is the longest common prefix of turns, compared by role and text. Each side's
    remaining turns form its completion, even if later turns match again. Returns ``conv_id, page``,
    the texts ``prompt, chosen, rejected``, their ``_turns`` and ``_ids``, and a ``_mask`` per
    completion that is true for the text and end token of the trained role's turns. Special token
    strings inside a turn are encoded as plain text, so they cannot terminate the turn early.

    Each page holds up to ``page_turns`` turns per side, so no conversation has to fit in one row or
    task. Pages are numbered from 1; concatenate them in order to reconstruct the pair.

    Turns are sorted by ``turn``, nulls last, with ties broken by role and text hash. Duplicate
    rows are kept. Null text becomes empty, a null role becomes ``missing_role``, and rows with a
    null ``conv_id`` form one conversation. Identical sides produce empty completions, and a missing
    side produces an empty prompt and completion. Empty inputs produce no rows.
    """
    end_id = vocabulary.id_of(template.end)
    spark = chosen.sparkSession
    ship_package(spark)
    vocabulary_broadcast = spark.sparkContext.broadcast(vocabulary)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(vocabulary_broadcast.value, literal_specials=True)
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                yield _with_token_ids(
                    batch.slice(start, _ROWS_PER_BATCH), encoder, end_id
                )

    split_df = _split_common_prefix(
        _paginate_pairs(chosen, rejected, template, page_turns), page_turns
    )
    rendered_df = split_df.select(
        "pair.conv_id",
        "page",
        *(_render_turns(part, template).alias(part) for part in _PARTS),
        *(size(part).alias(f"{part}_turns") for part in _PARTS),
        struct(*_PARTS).alias("turns"),
    )
    passthrough_schema = rendered_df.drop("turns").schema.toNullable().toDDL()
    return rendered_df.mapInArrow(
        encode_batches, f"{passthrough_schema}, {_ENCODED_SCHEMA}"
    )


def _paginate_pairs(
    chosen: DataFrame, rejected: DataFrame, template: ChatTemplate, page_turns: int
) -> DataFrame:
    """Group both sides' turns by ``pair, page``; ``agreed`` is the page's common prefix length."""
    sides = {"chosen": chosen, "rejected": rejected}
    role = coalesce(
        make_valid_utf8(col("role").cast("string")), lit(template.missing_role)
    )
    columns = (
        struct("conv_id").alias("pair"),
        "turn",
        role.alias("role"),
        sanitize_utf8(),
    )
    turns_df = union_by_name(
        *(df.select(*columns, lit(side).alias("side")) for side, df in sides.items())
    )
    numbered_df = add_row_numbers(
        turns_df.withColumn("digest", xxhash64("text")),
        ["turn", "role", "digest"],
        ["pair", "side"],
    )
    turn = struct(
        "position",
        format_string(template.header, "role").alias("header"),
        "text",
        (col("role") == template.trained_role).alias("trained"),
    )
    turns_by_side = {
        side: collect_list(when(col("side") == side, turn)) for side in sides
    }
    first_difference = (
        "array_position(zip_with(chosen, rejected, (a, b) -> a <=> b), false)"
    )
    return stage(
        numbered_df.groupBy(
            "pair", expr(f"(position - 1) div {page_turns} + 1 AS page")
        )
        .agg(*(sort_array(turns).alias(side) for side, turns in turns_by_side.items()))
        .withColumn("difference", expr(first_difference))
        .selectExpr(
            "* EXCEPT (difference)",
            "difference > 0 AS differs",
            "CAST(IF(difference > 0, difference - 1, size(chosen)) AS int) AS agreed",
        )
    )


def _split_common_prefix(pages_df: DataFrame, page_turns: int) -> DataFrame:
    """Move the turns before the pair's first difference into ``prompt``."""
    is_single_page = (
        f"page = 1 AND greatest(size(chosen), size(rejected)) < {page_turns}"
    )
    running_aggs = {"forks": sum_before("CAST(differs AS int)")}
    multi_page_df = add_running_aggregates(
        pages_df.filter(f"NOT ({is_single_page})"), ["pair"], ["page"], running_aggs
    )
    return (
        union_by_name(pages_df.filter(is_single_page), multi_page_df)
        .withColumn("agreed", expr("IF(forks > 0, 0, agreed)"))
        .selectExpr(
            "pair",
            "page",
            "slice(chosen, 1, agreed) AS prompt",
            f"slice(chosen, agreed + 1, {page_turns}) AS chosen",
            f"slice(rejected, agreed + 1, {page_turns}) AS rejected",
        )
    )


def _render_turns(part: str, template: ChatTemplate) -> Column:
    turns = transform(
        part, lambda turn: concat(turn.header, turn.text, lit(template.end))
    )
    return array_join(turns, "")


def _with_token_ids(
    batch: pa.RecordBatch, encoder: Encoder, end_id: int
) -> pa.RecordBatch:
    result = batch.drop_columns(["turns"])
    for part in _PARTS:
        ids, mask = _encode_turns(batch["turns"].field(part), encoder, end_id)
        result = result.append_column(f"{part}_ids", ids)
        if part != "prompt":
            result = result.append_column(f"{part}_mask", mask)
    return result


def _encode_turns(
    turn_lists: pa.ListArray, encoder: Encoder, end_id: int
) -> tuple[pa.Array, pa.Array]:
    """Return the token ids and loss mask for each list of turns.

    Headers and texts are encoded separately so that no token crosses a mask boundary.
    """
    turns = turn_lists.flatten()
    interleave_indices = np.arange(2 * len(turns)).reshape(2, -1).T.ravel()
    segments = pa.concat_arrays([turns.field("header"), turns.field("text")]).take(
        interleave_indices
    )
    ids, offsets = encoder.encode(segments)
    ids = np.insert(ids.astype(np.int32), offsets[2::2], end_id)

    lengths = np.diff(offsets) + np.tile([0, 1], len(turns))
    segment_mask = np.zeros(len(segments), bool)
    segment_mask[1::2] = turns.field("trained").to_numpy(zero_copy_only=False)
    row_offsets = arrays.lengths_to_offsets(lengths)[
        2 * arrays.lengths_to_offsets(turn_lists.value_lengths().to_numpy())
    ]
    return tuple(
        pa.ListArray.from_arrays(row_offsets.astype(np.int32), values)
        for values in (ids, np.repeat(segment_mask, lengths))
    )
