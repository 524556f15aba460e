"""A training corpus from raw documents: rules, line and document deduplication, mixing, packing.

``run(spark, tables_dir)`` applies the stages in order to the documents table.
Each stage works on the table that the stage before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convfunnel.llm.jobs import tokenizer_file
from convfunnel.llm.line_frequency import drop_site_boilerplate
from convfunnel.llm.mixing import mix_documents
from convfunnel.llm.packing import pack_by_powers_of_two
from convfunnel.llm.quality_rules import quality_verdicts
from convfunnel.llm.setsketch import near_duplicates
from convfunnel.llm.tables import read, stored


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose doc_id isn't among those dropped; rows without a doc_id stay."""
    return docs.join(stored(dropped.select("doc_id").distinct(), "dropped-ids"), "doc_id", "left_anti").select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return _without(docs, quality_verdicts(docs).filter("not kept"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop each source's boilerplate lines from its documents; n_chars follows the text."""
    cleaned = drop_site_boilerplate(docs).select(docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one row of each doc_id."""
    kept = _without(docs, near_duplicates(docs, percent=80).filter("not kept"))
    repeated = stored(docs.groupBy("doc_id").count().filter("count > 1 and doc_id is not null").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return _without(kept, repeated).unionByName(once)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that the sources come near their target weights."""
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of power-of-two lengths.

    The workers still hold memory from the stages before, so they remember fewer word pieces here.
    """
    return pack_by_powers_of_two(docs, tokenizer_file("word_bpe_49k.json"), kept=300_000)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_boilerplate),
    ("near dedup", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the documents table and return the packed sequences."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
