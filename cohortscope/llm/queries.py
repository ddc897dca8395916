"""The operators applied to the whole tables of a data folder.

Each function takes a session and the folder and returns one result table.
``TOKENIZER_DIR`` names the folder with the tokenizers' rank files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm import (
    alignment,
    bpe,
    decontamination,
    divergence,
    embeddings,
    language,
    licenses,
    line_templates,
    simhash,
    substrings,
    top_scores,
    training_order,
)
from cohortscope.llm.stored import stored
from cohortscope.session import scratch_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _ranks(spark: SparkSession) -> bytes:
    return bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def documents_without_template_lines(spark: SparkSession, root: str) -> DataFrame:
    """The documents without passages that another has, and without lines whose
    template at least ten documents share."""
    return line_templates.drop_template_lines(_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, by 4-word
    shingles and at most 4 differing bits."""
    return simhash.near_duplicates(_table(spark, root, "documents"), shingle_words=4, max_bits=4)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, root, "documents")
    model = language.learn_languages(docs.where(~language.held_out()))
    return language.identify_language(docs.withColumn("held_out", language.held_out()), model, ["doc_id", "held_out"])


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded bytes."""
    return token_digests(spark, _table(spark, root, "documents"))


def token_digests(spark: SparkSession, docs: DataFrame) -> DataFrame:
    ranks = _ranks(spark)
    encoded = bpe.encode_texts(docs, ranks, ["doc_id"])
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode_ids(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which benchmark items occur in each document, by 13-word windows, and
    whether they make up at least a twentieth of it."""
    docs, items = _table(spark, root, "documents"), _table(spark, root, "benchmark")
    found = decontamination.contamination(decontamination.benchmark_hits(docs, items, ["doc_id"]))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its links to others of a cosine of at least 0.95."""
    return embeddings.near_duplicate_vectors(_table(spark, root, "embeddings"), min_cosine=0.95)


def training_sequences(spark: SparkSession, docs: DataFrame, layout: training_order.Layout) -> DataFrame:
    """The documents' tokens as sequences in a random but fixed order.

    The two ids after the vocabulary mark the end of a document and the
    padding.  The tokens are stored, so that each text is encoded once.
    """
    ranks = _ranks(spark)
    end = bpe.encoding(ranks).n_vocab
    tokens = bpe.encode_texts(docs, ranks, ["doc_id"], id_bytes=layout.id_bytes).select("doc_id", "ids")
    tokens = stored(tokens, "training-tokens", compression="zstd")
    end_id, pad_id = (i.to_bytes(layout.id_bytes, "little") for i in (end, end + 1))
    return training_order.order_sequences(tokens, layout, key=42, end_id=end_id, pad_id=pad_id)


def documents_in_training_order(spark: SparkSession, root: str) -> DataFrame:
    """Writes the tokens of the corpus as shards in a random but fixed order and
    returns where each sequence is."""
    layout = training_order.Layout(id_bytes=2)  # the vocabulary and both marks fit
    ordered = training_sequences(spark, _table(spark, root, "documents"), layout)
    training_order.write_shards(ordered, layout, scratch_path(spark, "training-shards"))
    slot = F.col("slot")
    return ordered.select(
        "slot", F.floor(slot / layout.shard_records).alias("shard"),
        ((slot % layout.shard_records) * layout.stride).alias("byte_offset"), "first_doc", "last_doc",
        F.sha2("sequence", 256).alias("sequence_sha256"),
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License names and notices in every document."""
    found = licenses.scan_licenses(_table(spark, root, "documents"), ["doc_id"])
    phrases = F.filter("matches", lambda m: m["phrase"])
    joined = lambda hits: F.array_join(F.array_sort(F.array_distinct(F.transform(hits, lambda m: m["label"]))), ",")
    starts = F.transform(phrases, lambda m: m["first_word"])
    best = F.array_max(F.transform("matches", lambda m: m["containment"]))
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), joined(phrases).alias("base_labels"),
        joined(F.col("matches")).alias("labels"), F.coalesce(best, F.lit(0.0)).alias("score"),
    )


def documents_without_repeated_substrings(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document without the 35-word windows that occur more than once."""
    cut = substrings.drop_repeated_substrings(_table(spark, root, "documents"), window=35)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def source_divergences(spark: SparkSession, root: str) -> DataFrame:
    """How far each source's wording lies from the other sources of its language,
    and the terms that set it apart."""
    return divergence.source_divergences(_table(spark, root, "documents"), min_docs=3, top_terms=200)


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a piece model align in every document."""
    files = alignment.read_tokenizers(
        spark, *(os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    )
    aligned = alignment.align_tokens(_table(spark, root, "documents"), files, ["doc_id"])
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    counted = alignment.with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps", "n_group_links"
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five embeddings with the highest inner product with each fiftieth one."""
    return top_scores.top_scores(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
