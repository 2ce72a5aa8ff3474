"""Ready-to-run jobs over the shared tables: each reads whole tables and returns one digest row per result.

The digests (hashes, counts, spans) let two runs be compared without moving
texts or token ids; the operators behind them return the real outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyledger.llm.bpe_automaton import encode_decode
from supplyledger.llm.hilbert_shards import hilbert_shards
from supplyledger.llm.near_vectors import near_vectors
from supplyledger.llm.repeated_passages import remove_repeats
from supplyledger.llm.retrieval_packing import pack_documents
from supplyledger.llm.secret_scan import scan_secrets
from supplyledger.llm.section_tokens import section_tokens
from supplyledger.llm.shingle_join import near_documents
from supplyledger.llm.text_quality import fit_quality, score_quality
from supplyledger.llm.top_products import top_products, whole_weights
from supplyledger.llm.toxicity import fit_toxicity, labelled_examples, score_toxicity
from supplyledger.session import read_table

SHARDS = 24
NEAR_COSINE = 0.98
TOXIC_SCORE = 0.3
GOOD_SCORE = 0.5


def tokenizer_file() -> str:
    """The byte-level BPE tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; token count and hashes of ids and decoded text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_decode(docs, tokenizer_file()).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut all documents into equal shards along a curve over source, language and length."""
    text = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        "source",
        "lang",
    )
    return hilbert_shards(docs, ["source", "lang", "size"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find secrets in every document; counts per known format and all spans as text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")

    def listed(secrets):
        return F.array_join(F.transform(secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")

    return scan_secrets(docs).select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(listed(F.filter("secrets", lambda x: x["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def held_out(doc_id: str = "doc_id"):
    """Whether a document belongs to the quarter whose labels are never learnt."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model fitted on the labels outside the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").filter(~held_out()).select("doc_id", "toxic")
    model = fit_toxicity(labelled_examples(docs, labels))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality with a model fitted on the labels outside the held-out third."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    is_held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").filter(~is_held_out).select("doc_id", "quality")
    model = fit_quality(labelled_examples(docs, labels, label_col="quality"))
    return score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link embeddings of one label whose cosine is at least 0.98; links and component per vector."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"), NEAR_COSINE)


def top_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best inner products, in whole 256ths, of every fiftieth vector with all others."""
    rows = read_table(spark, tables_dir, "embeddings").select("vec_id", whole_weights(F.col("embedding"), 256).alias("weights"))
    return top_products(rows, F.col("vec_id") % 50 == 0, 5)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share three quarters of their five-word shingles."""
    return near_documents(read_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens with related neighbours; one row per piece."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove from every document what lies in a 400-byte string that also starts elsewhere."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document, counted in the encoding of the whole document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    lines = section_tokens(docs, tokenizer_file()).select("doc_id", F.explode("tokens").alias("line"))
    return lines.select("doc_id", F.col("line.section").cast("long").alias("line"), "line.start", "line.end", "line.n_tokens")
