"""From raw documents to packed training sequences, one stage after another.

Each stage reads what the one before it kept. All but the last return documents
with the columns they came with.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlab.llm.decontamination import contamination
from matchlab.llm.language import fit_models, gram_counts, identify_language
from matchlab.llm.lines import drop_shared_lines
from matchlab.llm.near_copies import near_copy_groups
from matchlab.llm.packing import pack_documents
from matchlab.llm.queries import vocabulary_path
from matchlab.session import shared_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the corpus itself teaches."""
    models = fit_models(gram_counts(docs, "text", "lang"))
    return docs.where(identify_language(docs, models)["accepted"])


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many of them share; ``n_chars`` follows."""
    found = docs.withColumn("text", drop_shared_lines(docs)["text"])
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    gone = near_copy_groups(docs).where("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no benchmark item contaminates."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return docs.where(~contamination(docs, benchmark)["contaminated"])


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of all documents that are left."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("language", known_language),
    ("shared lines", without_shared_lines),
    ("near copies", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written and read back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    base = shared_dir(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs
