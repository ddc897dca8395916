"""Cleans a document corpus in stages and turns it into tokens.

Every stage is a function of a session, the documents that the stage before
kept and the data folder.  ``run`` applies them in order; each result is
written to the shared checkpoint folder and read again, so a stage that fails
can be repeated without those before it.

All stages but the last return the columns they were given, whatever else these
are called.  Each row is a document of its own, also with a null or repeated
id, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm import decontamination, language, line_templates, simhash
from cohortscope.llm.queries import token_digests
from cohortscope.llm.stored import stored


def _packed(docs: DataFrame) -> DataFrame:
    """Each row as one column beside its text, so that no name clashes with a result's."""
    return docs.select(F.struct("*").alias("doc"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose language can't be told, null and empty texts among
    them; the others stay as they are."""
    model = language.learn_languages(docs)
    return language.identify_language(_packed(docs), model, ["doc"]).where("not rejected").select("doc.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes shared passages and lines of a common template out of all documents
    but one.  Texts may end up empty; null texts stay null."""
    cleaned = line_templates.drop_template_lines(docs.select(F.struct("*").alias("doc"), "doc_id", "text"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return cleaned.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first row of each group of near duplicates.

    Rows are told apart by their place in the table, so of a repeated row one
    stays, and null ids are no group.  Texts without words, null ones included, are copies of
    each other.
    """
    numbered = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered-documents")
    texts = numbered.select("row", F.col("doc.text").alias("text"))
    groups = simhash.near_duplicates(texts, id_col="row", shingle_words=4, max_bits=4)
    return numbered.join(groups.where("row = component_id").select("row"), "row", "left_semi").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which benchmark passages make up at least a twentieth.
    Null and empty texts stay."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontamination.contamination(decontamination.benchmark_hits(_packed(docs), items, ["doc"]))
    return found.where("not contaminated").select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes the remaining documents; one row of counts and digests for each."""
    return token_digests(spark, docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_shared_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("tokenisation", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
