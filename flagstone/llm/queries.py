"""Ready-made jobs over the training-data tables, each a function of session and data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagstone.llm import (
    byte_bpe,
    decontamination,
    hard_negatives,
    language_id,
    near_duplicates,
    nearest_vectors,
    ranked_search,
    repeated_passages,
    secrets,
    surrogates,
    token_files,
    vector_blocks,
    vector_graph,
    web_archive,
)
from flagstone.llm.word_tokens import read_tokenizer_file
from flagstone.session import data_table, scratch_path


def tokenizer_file(name: str) -> str:
    return read_tokenizer_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back and return each document's place and checksum."""
    shards = token_files.write_token_files(
        data_table(spark, data_dir, "documents"), scratch_path(spark, "token-files"),
        tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(shards).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in benchmark passages, and which items they come from."""
    docs = data_table(spark, data_dir, "documents")
    found = decontamination.benchmark_passages(F.col("text"), data_table(spark, data_dir, "benchmark"))
    return docs.select("doc_id", found.alias("found")).select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"),
        decontamination.contaminated(F.col("found")).alias("contaminated"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, learned from four fifths of the labelled ones."""
    docs = data_table(spark, data_dir, "documents")
    learned = language_id.train_languages(docs.where(~language_id.held_out(F.col("doc_id"))))
    return docs.select("doc_id", language_id.held_out(F.col("doc_id")).alias("held_out"),
                       language_id.predicted_language(F.col("text"), learned).alias("found")).select(
        "doc_id", "held_out", "found.*")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE ids of each document and the text they decode to, as digests."""
    coded = byte_bpe.encode_documents(data_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


#: Session setting with the key of the surrogates; whoever has it can repeat the replacement. Without it each run draws its own.
SURROGATE_KEY = "spark.flagstone.surrogateKey"


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with surrogates in place of personal data."""
    return surrogates.replace_personal_data(data_table(spark, data_dir, "documents"), spark.conf.get(SURROGATE_KEY, None) or os.urandom(32).hex())


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document, and how many of them only one source has."""
    found = secrets.find_secrets(data_table(spark, data_dir, "documents"))
    kind = lambda *names: F.filter("spans", lambda x: x["kind"].isin(*names))
    return found.select("doc_id", *(F.size(kind(k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")),
                        F.sha2(secrets.written(kind("assign", "access", "hex")), 256).alias("base_sha256"),
                        secrets.written(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda x: x["owners"] == 1)).cast("long").alias("n_one_owner"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, index the captures, and read every page back through the index."""
    pages, folder = data_table(spark, data_dir, "pages"), scratch_path(spark, "archive")
    captures = web_archive.write_archives(pages, folder, date="2024-01-01T00:00:00Z")
    return web_archive.read_captures(pages, web_archive.write_index(captures, folder + "/index"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word runs."""
    return near_duplicates.near_duplicates(data_table(spark, data_dir, "documents"), size=4, percent=85)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages of 13 words or more that an earlier one has."""
    return repeated_passages.remove_repeats(data_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equally labelled vectors with a cosine of 0.93 or more."""
    return vector_graph.near_duplicate_vectors(data_table(spark, data_dir, "embeddings"), least=0.93)


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector, where every seventh vector's label is shifted to the next class."""
    rows = data_table(spark, data_dir, "embeddings")
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    finite = vector_blocks.finite_vector(F.col("embedding"))
    return hard_negatives.mine_hard_negatives(
        rows.select("vec_id", shifted.alias("label"), F.when(finite, whole).alias("vector")), F.col("vec_id") % 100 == 0)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    rows = data_table(spark, data_dir, "embeddings").withColumnRenamed("embedding", "vector")
    return nearest_vectors.nearest_vectors(rows, F.col("vec_id") % 20 == 0)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.rank_documents(data_table(spark, data_dir, "documents"), data_table(spark, data_dir, "benchmark"))
