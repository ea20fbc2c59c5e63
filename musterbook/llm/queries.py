"""Jobs that take ``(spark, data_dir)`` and run one corpus operator over its full input table.

The jobs return digests instead of large outputs so that runs can be compared cheaply. Jobs that
can be expressed in SQL have a DuckDB ``.sql`` file of the same name in this directory.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from musterbook.llm import (
    decontamination,
    exact_dedup,
    html_text,
    packing,
    substring_dedup,
)
from musterbook.llm.jaccard_join import JaccardJoin
from musterbook.llm.language_id import LanguageModel
from musterbook.llm.language_model import PitmanYorModel
from musterbook.llm.token_store import TokenStore
from musterbook.llm.tokenizing import Vocabulary, tokenize
from musterbook.scratch import new_scratch_path

STORE_TOKENIZER = "byte_bpe_50k.json"
STORE_END_ID = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return html_text.extract_main_text(read_table(spark, data_dir, "pages"))


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(2, of=4)
    predictions_df = LanguageModel.fit(docs.filter(~is_held_out)).predict(docs)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def round_trip_token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a new token store, then read back and summarize each one."""
    docs = read_table(spark, data_dir, "documents")
    store = TokenStore(spark, new_scratch_path(spark, "tokens"))
    store.write(tokenize(docs, Vocabulary.load(STORE_TOKENIZER), STORE_END_ID))
    return store.read().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy retained by exact deduplication."""
    return exact_dedup.mark_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and a digest of the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(items) AS long) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def report_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much text is removed from each document for duplicating earlier documents."""
    return substring_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "CAST(size(removed) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its connected component in the near-duplicate graph."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).components()


def score_document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log probability, holding out a tenth of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(0, of=10)
    model = PitmanYorModel.fit(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.totals.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def report_packed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document chunk in the packed training sequences."""
    return build_chunk_report(read_table(spark, data_dir, "documents"))


def build_chunk_report(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``, returning each chunk with a checksum of its token ids."""
    tokenized_docs = tokenize(docs, Vocabulary.load(PACKING_TOKENIZER), PACKING_END_ID)
    chunks_df = packing.pack(tokenized_docs).withColumn("ids_crc32", crc32("ids"))
    return chunks_df.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def get_equivalent_sql(job) -> str | None:
    """Return the SQL query over the input tables equivalent to ``job``, or None if it has none."""
    sql_file = resources.files(__package__) / f"{job.__name__}.sql"
    return sql_file.read_text("utf-8") if sql_file.is_file() else None


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` among ``of`` folds. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
