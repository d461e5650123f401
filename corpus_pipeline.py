"""Corpus preprocessing pipeline: quality filtering, exact and near deduplication, decontamination, tokenization.

Every stage takes the Spark session, the output of the previous stage, and the data directory. All stages
except the last only filter rows and leave the columns unchanged. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from facetwise.llm.decontamination import drop_contaminated
from facetwise.llm.exact_dedup import drop_exact_duplicates
from facetwise.llm.jaccard_join import drop_near_duplicates
from facetwise.llm.jobs import QUALITY_THRESHOLD, encode_documents, quality_score
from facetwise.sources.store import Store
from facetwise.sources.tables import read_table
from facetwise.sources.workspace import new_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``; null and blank texts fail."""
    return docs.filter(quality_score(spark, sf_dir) >= QUALITY_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Rows with no id or no words are always kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark table, or contain an entire shorter item.

    Null and empty texts have no words and are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents as SentencePiece ids (none for null or empty text) and flag whether they round-trip."""
    return encode_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the token ids of the remaining documents.

    Each stage is checkpointed as Parquet under its name in the table store at ``output``, and the next stage
    reads that checkpoint. Rerunning with the same ``output`` resumes after the last completed stage, so use
    a new directory for each corpus. The default is a new scratch path in the shared directory.
    """
    store = Store(spark, output or new_scratch_path(spark, "corpus"))
    completed = store.latest()
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = (
            completed.read(name)
            if name in completed
            else store.save(name, stage(spark, docs, sf_dir))
        )
    return docs
