"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. The first
four stages filter documents and preserve the schema. See each operator's module for how it handles
nulls, ties and duplicate rows. All stages accept empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from musterbook.llm.decontamination import drop_contaminated
from musterbook.llm.exact_dedup import drop_duplicates
from musterbook.llm.jaccard_join import JaccardJoin
from musterbook.llm.language_id import LanguageModel
from musterbook.llm.queries import build_chunk_report, read_table
from musterbook.llm.workspace import Workspace, stage


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a classifier on the language labels and drop documents with no letters or no match."""
    return LanguageModel.fit(docs).keep_identified(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by five-word shingles and keep the smallest id per component."""
    return JaccardJoin(docs).one_per_component()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the remaining documents and return the chunks of each training sequence."""
    return build_chunk_report(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materializing to Parquet between stages."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    with Workspace(spark) as workspace:
        for _, filter_stage in filter_stages:
            docs = workspace.stage(filter_stage(spark, docs, sf_dir))
            workspace.discard(*previous_outputs)
            previous_outputs = [docs]
        return stage(final_stage(spark, docs, sf_dir))
