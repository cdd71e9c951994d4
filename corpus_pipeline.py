"""Convert raw documents to token ids for training: filter by language, deduplicate, decontaminate, tokenize.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve their input columns, regardless of name. In every stage, long texts are never truncated, nulls in columns
other than ``text`` never cause a document to be dropped, null ids sort last where order matters, and empty input gives
empty output. Duplicate rows are kept or dropped together, except in the third stage, which keeps only one of them.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from zonetrail.llm.decontamination import drop_contaminated
from zonetrail.llm.language import fit_language_model, filter_by_language_score
from zonetrail.llm.lines import remove_repeated_lines
from zonetrail.llm.queries import read_table
from zonetrail.llm.simhash import drop_near_duplicates
from zonetrail.llm.tokenization import encode_and_verify
from zonetrail.llm.vocabulary import read_vocabulary
from zonetrail.session import get_session
from zonetrail.sinks.folders import ManagedFolder
from zonetrail.sinks.parquet import overwrite
from zonetrail.sinks.scratch import new_scratch_path, scratch_scope


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop texts with no letters or a low language score.

    If no document has a ``lang`` label, the model has no languages and all documents are dropped.
    """
    return filter_by_language_score(docs, fit_language_model(docs, read_vocabulary()))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents with no remaining lines.

    Null and empty texts are kept. ``n_chars`` is recomputed for modified texts.
    """
    passthrough_columns = struct("*").withField("text", lit("")).alias("row")
    deduped_df = remove_repeated_lines(
        docs.select("doc_id", "text", passthrough_columns)
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("row.n_chars"))
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return (
        deduped_df.filter("n_removed = 0 OR n_removed < n_lines")
        .select(row.alias("row"))
        .select("row.*")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with a benchmark item in ``sf_dir``. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids`` (null for null text), token count, and whether the text round-trips."""
    return encode_and_verify(docs, read_vocabulary())


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output in the shared checkpoint directory.

    Each checkpoint is deleted once the next one is written, so at most two are stored at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for name, stage in STAGES:
        checkpoint = ManagedFolder(spark, new_scratch_path(spark, name))
        with scratch_scope(spark):
            docs = overwrite(stage(spark, docs, sf_dir), checkpoint.path)
        if previous_checkpoint:
            previous_checkpoint.remove()
        previous_checkpoint = checkpoint
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument("--output", required=True, help="new folder for the token ids")
    arguments = parser.parse_args()
    run(get_session("corpus pipeline"), arguments.data).write.parquet(arguments.output)
