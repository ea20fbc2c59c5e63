"""Test preference formatting against a plain Python reference. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from musterbook.llm.preferences import format_preferences
from musterbook.llm.tokenizing import Vocabulary
from tests.compare import records
from tests.llm.corpora import random_text, table

END, END_ID = "<|endoftext|>", 50256


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("byte_bpe_50k.json")


def formatted(spark, vocabulary, chosen, rejected, **options):
    """Return formatted preference pairs by ``conv_id``, with each pair's pages concatenated."""
    types = {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}
    input_dfs = (table(spark, rows, **types) for rows in (chosen, rejected))
    pairs = defaultdict(dict)
    for page in records(
        format_preferences(*input_dfs, vocabulary, **options).orderBy("page")
    ):
        pair = pairs[page.pop("conv_id")]
        del page["page"]
        pair |= {
            name: pair[name] + part if pair else part for name, part in page.items()
        }
    return pairs


def reference_pair(tokenizer, chosen, rejected):
    prefix_len = 0
    while (
        prefix_len < min(len(chosen), len(rejected))
        and chosen[prefix_len] == rejected[prefix_len]
    ):
        prefix_len += 1
    parts = {
        "prompt": chosen[:prefix_len],
        "chosen": chosen[prefix_len:],
        "rejected": rejected[prefix_len:],
    }
    pair = {}
    for name, turns in parts.items():
        text, ids, mask = "", [], []
        for role, content in turns:
            header = f"<|{role or 'unknown'}|>\n"
            header_ids = tokenizer.encode(header).ids
            body_ids = [*tokenizer.encode(content or "").ids, END_ID]
            text = f"{text}{header}{content or ''}{END}"
            ids = ids + header_ids + body_ids
            mask += [False] * len(header_ids) + [role == "assistant"] * len(body_ids)
        pair |= {
            name: text,
            f"{name}_turns": len(turns),
            f"{name}_ids": ids,
            f"{name}_mask": mask,
        }
    del pair["prompt_mask"]
    return pair


@pytest.mark.parametrize("page_turns", [512, 3])
def test_splits_pairs_at_first_differing_turn(spark, vocabulary, request, page_turns):
    if page_turns == 3:
        request.getfixturevalue("split_groups")
    rng = random.Random(0)

    def make_turns(num_turns):
        roles = ["user", "assistant", "assistant", None]
        texts = ["yes", " no\n", None, f"a{END}b"]
        return [(rng.choice(roles), rng.choice(texts)) for _ in range(num_turns)]

    prompts = {n: make_turns(n % 8) for n in range(60)} | {
        None: make_turns(3),
        99: make_turns(150),
    }
    pairs = {
        n: [prompt + make_turns(rng.randrange(5)) for _ in range(2)]
        for n, prompt in prompts.items()
    }
    pairs[100] = [
        [("assistant", text), *prompts[99][:9]]
        for text in (random_text(1, 30_000), "short")
    ]
    chosen, rejected = (
        [
            (n, step * i, *turn)
            for n, pair in pairs.items()
            for i, turn in enumerate(pair[side])
        ]
        for side, step in ((0, 1), (1, 10))
    )
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.encode_special_tokens = True
    expected = {
        n: reference_pair(tokenizer, *pair) for n, pair in pairs.items() if any(pair)
    }
    assert (
        formatted(spark, vocabulary, chosen, rejected, page_turns=page_turns)
        == expected
    )


def test_aligns_tied_duplicate_and_unnumbered_turns(spark, vocabulary):
    shared_turns = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (1, 0, "user", "b"),
        (1, 0, "system", "c"),
    ]
    chosen, rejected = ([(1, None, "assistant", text)] for text in ("good", "bad"))
    pair = formatted(
        spark, vocabulary, chosen + shared_turns, rejected + shared_turns[::-1]
    )[1]
    assert (pair["prompt_turns"], pair["chosen"]) == (4, f"<|assistant|>\ngood{END}")


def test_empty_tables(spark, vocabulary):
    assert not formatted(spark, vocabulary, [], [])
