"""The operators applied to whole tables: each function takes a session and the tables' folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.llm import (alignment, fingerprints, mixing, nearest_vectors, packing, phrases, quality, sharding, similar_vectors, text_rules,
                         toxicity, url_rules)
from cabcast.storage import read_table

URL_RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block"))


def similar_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings joined by cosines of 0.95 or more, with each vector's number of links."""
    return similar_vectors.link_similar_vectors(read_table(spark, tables_dir, "embeddings"), threshold=0.95)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in training sequences of 4,096 tokens, with its ids' checksum."""
    pieces = packing.tokenised_pieces(read_table(spark, tables_dir, "documents"), packing.tokenizer_file())
    checked = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.packed(checked)


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints of 3-word shingles and the groups joined by at most 2 differing bits."""
    return fingerprints.group_by_fingerprint(read_table(spark, tables_dir, "documents"), shingle=3, radius=2)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest embeddings of every row whose vec_id is divisible by 50."""
    return nearest_vectors.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.expr("vec_id % 50 = 0"), k=5)


def _split(docs: DataFrame, parts: int, part: int) -> DataFrame:
    """Add held_out: whether the remainder of the id's checksum by `parts` is `part`; false without an id."""
    remainder = F.crc32(F.col("doc_id").cast("string")) % parts
    return docs.withColumn("held_out", F.coalesce(remainder == part, F.lit(False)))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the labels of the held-out third."""
    docs = _split(read_table(spark, tables_dir, "documents").select("doc_id", "text"), 3, 1)
    labels = _split(read_table(spark, tables_dir, "labels"), 3, 1).where("not held_out")
    model = toxicity.toxicity_model(docs.where("not held_out"), labels)
    return toxicity.with_toxicity(docs, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= toxicity.REJECT_AT).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by a model that never saw the labels of the held-out fifth."""
    docs = _split(read_table(spark, tables_dir, "documents").select("doc_id", "text"), 5, 0)
    labels = _split(read_table(spark, tables_dir, "labels"), 5, 0).where("not held_out")
    return quality.with_quality(docs, quality.quality_model(docs, labels)).select(
        "doc_id", "held_out", "score", (F.col("score") >= quality.REJECT_BELOW).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes, with equal texts together."""
    return sharding.shard_documents(read_table(spark, tables_dir, "documents"), shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), rules)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the training mix takes, by source weights of 5, 2 and 1."""
    return mixing.mix_plan(read_table(spark, tables_dir, "documents"))


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, base rules and n-gram verdict of every document, by a model fitted on the table's labels."""
    docs = read_table(spark, tables_dir, "documents")
    return text_rules.judge_quality(docs, text_rules.ngram_model(docs, read_table(spark, tables_dir, "labels")))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer meet in every document."""
    return alignment.align_tokenizers(read_table(spark, tables_dir, "documents"), packing.tokenizer_file(name="byte_bpe_50k.json"),
                                      packing.tokenizer_file(name="piece_bpe_32k.model"))


def frequent_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of 2 or 3 words of each language whose words attract each other most."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))
