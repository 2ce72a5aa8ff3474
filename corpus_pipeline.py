"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns them in
the same columns, the last one the packed pieces. :func:`run` writes every
stage's result to the shared folder, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyledger.llm.batches import maybe_listed, stored
from supplyledger.llm.jobs import TOXIC_SCORE, held_out, tokenizer_file
from supplyledger.llm.repeated_passages import remove_repeated_words
from supplyledger.llm.retrieval_packing import pack_documents
from supplyledger.llm.secret_scan import redacted, scan_secrets
from supplyledger.llm.shingle_join import near_documents
from supplyledger.llm.toxicity import fit_toxicity, labelled_examples, score_toxicity
from supplyledger.session import read_table

# The fewest words of a passage that may not be repeated.
REPEATED_WORDS = 51


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents that a model fitted on the labels finds toxic; the others stay as they are."""
    labels = read_table(spark, tables_dir, "labels").filter(~held_out()).select("doc_id", "toxic")
    model = fit_toxicity(labelled_examples(docs.select("doc_id", "text"), labels))
    return score_toxicity(docs, model).filter(F.col("score") < TOXIC_SCORE).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates; ids may repeat, so rows are numbered.

    The numbers depend on how files are split, so they are written once.
    """
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered-documents")
    groups = near_documents(rows.select("row", "doc.text"), id_col="row")
    later = stored(groups.filter(F.col("row") != F.col("component_id")).select("row"), "later-duplicates")
    rows = maybe_listed(rows, "row", later)
    kept = rows.filter("maybe_listed").join(later, "row", "left_anti")
    return rows.filter("not maybe_listed").unionByName(kept).select("doc.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take passages of over 50 words that occur more than once out of the texts; every document stays."""
    return _with_text(remove_repeated_words(docs, REPEATED_WORDS), F.col("kept"), docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put a mark in the place of every secret; every document stays."""
    return _with_text(scan_secrets(docs), redacted(F.col("text"), F.col("secrets")), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences with related neighbours."""
    return pack_documents(docs, tokenizer_file())


def _with_text(docs: DataFrame, text, columns: list[str]) -> DataFrame:
    """The documents with another text; a null text stays null."""
    docs = docs.withColumn("text", F.when(F.col("text").isNotNull(), text))
    return docs.withColumn("n_chars", F.char_length("text").cast("long")).select(columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus")
    return docs
