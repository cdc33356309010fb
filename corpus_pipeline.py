"""From crawled documents to token files for training, in five stages.

Each stage gets the documents that the one before kept and returns those to go on with, in
the same columns; the last one writes token files and returns their index.  ``run`` stores
every stage's result under the session's checkpoint folder, so a failed run loses one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.llm import decontamination, mixing, ngram_join, token_records, toxicity
from mercato.llm.staging import Scratch
from mercato.llm.token_ids import tokenizer_json
from mercato.sources.parquet import read_table

END_ID = 50256  # <|endoftext|>


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier chain doesn't call toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return ngram_join.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.drop_leaks(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mixing.take_mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Index of the token records written for the documents."""
    files = Scratch(spark, "corpus-tokens")
    token_records.write_records(docs, files.path("records"), tokenizer_json(), END_ID, escape=True, words_kept=20_000)
    return token_records.with_global_start(files.write(token_records.index_records(spark, f"{files.root}/records"), "index"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs, stored = read_table(spark, folder, "documents"), Scratch(spark, "corpus")
    for name, stage in STAGES:
        docs = stored.write(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
