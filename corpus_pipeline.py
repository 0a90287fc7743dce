"""From raw documents to packed training sequences: each stage works on what its predecessor kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabcast.llm import fingerprints, mixing, packing, quality, toxicity
from cabcast.llm.tables import FILE, ROW, stored, with_places
from cabcast.storage import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the rejecting score."""
    model = toxicity.toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    scored = toxicity.with_toxicity(docs, model, "__toxicity")
    return scored.where(scored["__toxicity"] < toxicity.REJECT_AT).select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality reaches the accepting score."""
    scored = quality.with_quality(docs, quality.quality_model(docs, read_table(spark, sf_dir, "labels")), "__quality")
    return scored.where(scored["__quality"] >= quality.REJECT_BELOW).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked."""
    return fingerprints.keep_one_of_each(docs, shingle=3, radius=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, each as often as its source's weight asks for."""
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences that follow the order of the stored `docs`."""
    order = ["training_file", "training_row"]
    docs = with_places(docs).withColumnsRenamed({FILE: order[0], ROW: order[1]})
    return packing.packed_in_order(packing.tokenised_pieces(docs, packing.tokenizer_file(), order=order), order)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", keep_good_quality),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`, each written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return docs
