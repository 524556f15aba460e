"""The corpus operators as jobs over a folder of tables, each with its production parameters.

Every job takes (spark, tables_dir), reads whole tables and returns one row per
document, piece or vector, with digests in place of long texts and token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from convfunnel.llm import (
    collocations,
    compression_quality,
    line_frequency,
    mixing,
    packing,
    pieces,
    quality_rules,
    setsketch,
    sharding,
    token_files,
    toxic_segments,
    vector_graph,
)
from convfunnel.llm.calibration import labelled_texts
from convfunnel.llm.tables import read, stored
from convfunnel.session import run_folder


def tokenizer_file(name: str) -> str:
    """A tokenizer of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(parts: int, part: int) -> Column:
    """Whether a document's labels are kept for tests: one part of a hash of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def _predicted(scores: DataFrame, held_out: Column, least: float) -> DataFrame:
    return scores.withColumns({"held_out": held_out, "predicted": (F.col("score") >= least).cast("int")})


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between embeddings of one label with a cosine of 0.93 or more, and the audited recall of the search."""
    vectors = read(spark, tables_dir, "embeddings")
    found = stored(vector_graph.near_duplicate_vectors(vectors, least=0.93), "vector-links")
    recall, links = vector_graph.audited_recall(vectors, found, least=0.93)
    return found.withColumns({"recall": F.lit(recall).cast("double"), "audited_links": F.lit(links).cast("long")})


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by compression, learnt from 4,000 labelled texts at most."""
    docs, held_out = read(spark, tables_dir, "documents"), _held_out(3, 1)
    labelled = labelled_texts(docs, read(spark, tables_dir, "labels").filter(~held_out), "quality", most=4000)
    return _predicted(compression_quality.compression_scores(docs, labelled), held_out, least=0.5)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by its worst passages, learnt from 20,000 labelled texts at most."""
    docs, held_out = read(spark, tables_dir, "documents"), _held_out(4, 2)
    labelled = labelled_texts(docs, read(spark, tables_dir, "labels").filter(~held_out), "toxic", most=20_000)
    return _predicted(toxic_segments.toxicity_scores(docs, labelled), held_out, least=0.3)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards whose document counts differ by one at most, equal texts together."""
    dealt = sharding.shard_documents(read(spark, tables_dir, "documents"), shards=24)
    return dealt.withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their five-word shingles."""
    return setsketch.near_duplicates(read(spark, tables_dir, "documents"), percent=85)


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    return quality_rules.quality_verdicts(read(spark, tables_dir, "documents"))


def documents_without_site_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that are frequent on its source."""
    cleaned = line_frequency.drop_site_boilerplate(read(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "source", "dropped_lines", "text")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every document: sources weigh 5, 2, 1 in turn and share 150% of all words."""
    return mixing.mix_sources(read(spark, tables_dir, "documents"), weights=(5, 2, 1), share=1.5, max_epochs=2)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of power-of-two lengths up to 4096, with a checksum of each one's ids."""
    packed = packing.pack_by_powers_of_two(read(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "bucket"
    )


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to seekable files, and digest what is read back from them."""
    path = run_folder(spark, "token-files")
    token_files.write_token_files(read(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    found = token_files.read_token_files(spark, path)
    digests = stored(found.select("file", "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")), "token-digests")
    return token_files.with_corpus_starts(digests).drop("file")


def frequent_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of two or three words of each language whose words belong together most."""
    return collocations.collocations(read(spark, tables_dir, "documents"))


def piece_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and the text they give back, as counts and digests."""
    encoded = pieces.encode_documents(read(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), end_id=2, decoded=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
