"""Jobs over a folder of tables; each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlab.llm.common import id_share
from matchlab.llm.decontamination import contamination
from matchlab.llm.filters import FILTER_INTERACTIONS_SQL, failed_filters, filter_interactions
from matchlab.llm.language import fit_models, gram_counts, identify_language
from matchlab.llm.licenses import find_licenses
from matchlab.llm.lines import drop_shared_lines
from matchlab.llm.near_copies import near_copy_groups
from matchlab.llm.packing import pack_documents
from matchlab.llm.phrases import COLLOCATIONS_SQL, collocations
from matchlab.llm.quality import score_quality
from matchlab.llm.secrets import BASE_RULES, find_secrets
from matchlab.llm.toxicity import learn_lexicon, toxicity
from matchlab.llm.vectors import near_vector_groups
from matchlab.llm.word_model import word_scores


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out from learning."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    lexicon = learn_lexicon(docs, labels.where(id_share("doc_id", 5) != 0))
    scored = docs.select("doc_id", (id_share("doc_id", 5) == 0).alias("held_out"), toxicity(docs, lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy group of every document, by shingles of four words."""
    return near_copy_groups(_table(spark, data_dir, "documents"), width=4)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return find_licenses(_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    docs = _table(spark, data_dir, "documents")
    return docs.select("doc_id", contamination(docs, _table(spark, data_dir, "benchmark")).alias("found")).select("doc_id", "found.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out from learning."""
    labels = _table(spark, data_dir, "labels").where(id_share("doc_id", 4) != 2)
    scored = score_quality(_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", (id_share("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy group of every embedding."""
    return near_vector_groups(_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a third of the documents is held out from learning."""
    docs = _table(spark, data_dir, "documents")
    models = fit_models(gram_counts(docs.where(id_share("doc_id", 3) != 1), "text", "lang"))
    found = docs.select("doc_id", (id_share("doc_id", 3) == 1).alias("held_out"), identify_language(docs, models).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"), vocabulary_path())


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document has and loses, and the hash of what stays."""
    docs = _table(spark, data_dir, "documents")
    found = docs.select("doc_id", drop_shared_lines(docs).alias("found"))
    return found.select("doc_id", "found.n_lines", "found.n_dropped", F.sha2("found.text", 256).alias("kept_sha256"))


def _spans(found: str) -> F.Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _is_kind(kind: str):
    return lambda span: span["kind"] == kind


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts of the three general kinds and all spans."""
    found = _table(spark, data_dir, "documents").select("doc_id", find_secrets().alias("found"))
    kinds = [rule.kind for rule in BASE_RULES]
    counts = [F.size(F.filter("found", _is_kind(k))).cast("long").alias(f"n_{k}") for k in kinds]
    base = found.select("*", F.filter("found", lambda s: s["kind"].isin(kinds)).alias("base"))
    return base.select("doc_id", *counts, F.sha2(_spans("base"), 256).alias("base_sha256"), _spans("found").alias("spans"))




def filter_order_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each source, in every order in which they can run."""
    return filter_interactions(failed_filters(_table(spark, data_dir, "documents")), _table(spark, data_dir, "labels"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases of two to five words that stand out in each language."""
    return collocations(_table(spark, data_dir, "documents"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document's words; a fifth of the documents is held out from learning."""
    scored = word_scores(_table(spark, data_dir, "documents"), id_share("doc_id", 5) != 1)
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
