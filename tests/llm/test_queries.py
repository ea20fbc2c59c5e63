"""Test the jobs against their equivalent SQL, and the pipeline on synthetic documents."""

import pytest

import corpus_pipeline
from musterbook.llm import queries
from musterbook.llm.workspace import stage
from tests.compare import assert_same_rows, run_sql, values
from tests.llm.corpora import random_text, table


@pytest.mark.parametrize(
    "job",
    [
        queries.exact_duplicates,
        queries.benchmark_overlap,
        queries.near_duplicate_groups,
    ],
)
def test_job_matches_equivalent_sql(spark, medium_tables, job):
    expected = run_sql(medium_tables, queries.get_equivalent_sql(job))
    assert len(expected) == 1000
    assert_same_rows(job(spark, medium_tables), expected)


def write_tables(spark, data_dir, rows, items):
    docs = table(spark, rows, doc_id="int64", text="string", lang="string")
    docs.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, items, item_id="int64", text="string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return queries.read_table(spark, data_dir, "documents")


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    texts = {n: random_text(n, 100) for n in range(20)}
    texts |= {20: None, 21: "", 22: "1234 !!", 30: texts[1], 31: texts[2] + " more"}
    texts |= {
        40: f"{random_text(40, 50)} {random_text(99, 12)}",
        41: random_text(41, 50_000),
        None: random_text(42, 30),
    }
    rows = [
        (doc_id, text, None if doc_id == 3 else "xx") for doc_id, text in texts.items()
    ]
    docs = write_tables(spark, tmp_path, [*rows, rows[0]], [(1, random_text(99, 30))])

    remaining_ids, columns = set(texts), docs.columns
    for (_, run_stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{20, 21, 22}, {1}, {31}, {40}, set()]
    ):
        assert docs.columns == columns
        docs, remaining_ids = (
            stage(run_stage(spark, docs, str(tmp_path))),
            remaining_ids - dropped_ids,
        )
        assert {doc_id for doc_id, in values(docs, "doc_id")} == remaining_ids
    assert docs.filter("start = 0").count() == len(remaining_ids)
    assert set(values(corpus_pipeline.run(spark, str(tmp_path)))) == set(values(docs))


def test_pipeline_on_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
