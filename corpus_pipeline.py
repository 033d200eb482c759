"""Turns a folder of raw documents into packed training sequences.

Five stages follow each other. Each works on all that the one before has kept;
all but the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalfold.llm import line_dedup, mixing, packing, quality_rules, simhash
from signalfold.llm.common import table
from signalfold.session import discard, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return quality_rules.good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that an earlier document or line already has, and count characters anew."""
    return line_dedup.without_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with nearly equal fingerprints."""
    return simhash.first_of_each_group(docs, shingle=4, distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents once, twice or not at all, so that sources weigh 3, 1 and 2 in turn."""
    return mixing.mix(docs, weights=(3, 1, 2), share=1.5, max_passes=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and pack their ids into sequences of at most 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.token_pieces(docs, tokenizer))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is stored before the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        before, docs = docs, stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        discard(before)
    return STAGES[-1][1](spark, docs, sf_dir)
