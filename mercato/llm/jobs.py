"""One function per operator, taking ``(spark, folder)`` and reading the staging tables of the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.parquet import read_table
from . import decontamination, hmm, infilling, line_quality, mixing, ngram_join, secret_ledger, token_records, toxicity, vector_codes
from .staging import Scratch
from .token_ids import tokenizer_json

END_ID = 2


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    mix = mixing.mix_sources(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts of the base kinds, a digest of their spans, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = secret_ledger.scan_versions(docs, Scratch(spark, "secrets").path("ledger"))
    base = F.filter("spans", lambda s: s["kind_no"] < len(secret_ledger.BASE_RULES))
    return found.select(
        "doc_id",
        *(secret_ledger.span_count(F.col("spans"), rule.kind).alias(f"n_{rule.kind}") for rule in secret_ledger.BASE_RULES),
        F.sha2(secret_ledger.spans_text(base), 256).alias("base_sha256"),
        secret_ledger.spans_text(F.col("spans")).alias("spans"),
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token records and return their index, read back from the files."""
    files = Scratch(spark, "tokens")
    token_records.write_records(read_table(spark, folder, "documents"), files.path("records"), tokenizer_json(), END_ID)
    index = files.write(token_records.index_records(spark, f"{files.root}/records"), "index")
    return token_records.with_global_start(index).select("doc_id", "start", "n_tokens", "ids_crc32", "file", "offset", "length")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of each toxicity category per document, and whether to reject it."""
    scored = toxicity.classify(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "labels"))
    return scored.drop("text").withColumn("toxic", F.col("p_toxic") >= toxicity.THRESHOLD)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the edits between the two."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates that each document belongs to."""
    return ngram_join.near_duplicates(read_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model that never saw a seventh of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return hmm.score_corpus(read_table(spark, folder, "documents"), held_out)


def vector_codes_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Short code of each embedding, and what the codes lose per embedding and per label."""
    return vector_codes.compress(read_table(spark, folder, "embeddings"), "embedding")


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged for infilling, with digests of the output and of the text restored from it."""
    moved = infilling.restore(infilling.infill(read_table(spark, folder, "documents")))
    digests = (F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document by its lines, learned from the labels of two thirds of the ids."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    scored = line_quality.score(docs, line_quality.fit(docs, labels.where(~held_out)))
    predicted = (F.col("score") >= line_quality.THRESHOLD).cast("int").alias("predicted")
    bad_lines = F.size(F.filter("line_quality", lambda p: p < line_quality.THRESHOLD)).alias("bad_lines")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted, F.size("line_quality").alias("lines"), bad_lines)
