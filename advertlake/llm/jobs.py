"""Runnable corpus jobs: each takes a session and a folder of Parquet tables
(``documents``, ``labels``, ``pages``, ``benchmark``, ``conversations``) and
applies one operator to the whole of its table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from advertlake.llm import archive, benchmarks, chats, lines, main_text, packing, passages, quality_model, quality_rules, repeated_bytes, simhash, vector_codes
from advertlake.llm.tokens import vocabulary
from advertlake.llm.words import stored
from advertlake.sources.tables import read_table


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, lines before and lines dropped because many documents share them."""
    cleaned = lines.drop_shared_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 4096 tokens."""
    return pack_table(read_table(spark, folder, "documents"))


def pack_table(docs: DataFrame) -> DataFrame:
    pieces = packing.token_pieces(docs, vocabulary("word_bpe_49k.json"))
    slim = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(stored(slim, "pieces"))


#: Documents scoring below this are predicted, and filtered, as low quality.
QUALITY_THRESHOLD = 0.7


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by a hash of their id, is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def learned_model(docs: DataFrame, labels: DataFrame) -> quality_model.QualityModel:
    return quality_model.fit_on_labels(docs, labels.where(~held_out(F.col("doc_id"))))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document from a classifier learned from the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return quality_model.score_documents(docs, learned_model(docs, read_table(spark, folder, "labels"))).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold, with the number of edits."""
    return benchmarks.find_benchmark_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def unspecific_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that are not looked for, as ordinary text holds them by chance."""
    return benchmarks.unspecific_items(read_table(spark, folder, "benchmark"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, words before and words dropped because the corpus holds their passage earlier."""
    cleaned = passages.remove_repeated_passages(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    texts = main_text.page_texts(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every maximal conversation as one text with role markers."""
    return chats.format_conversations(read_table(spark, folder, "conversations"))


def page_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata and plain-text archive records derived from every web page."""
    return archive.derive_archive(read_table(spark, folder, "pages"))


def text_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts, vocabulary measures and verdict of the quality rules for every document."""
    vocabularies = [vocabulary(name) for name in ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")]
    return quality_rules.apply_quality_rules(read_table(spark, folder, "documents"), vocabularies)


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as a code of 8 entry numbers, with its error and that of all rows of its label."""
    codes, books = vector_codes.compress_vectors(read_table(spark, folder, "embeddings"))
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    code = F.array_join(F.transform("codes", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0"))), "")
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(vector_codes.codebooks_digest(books)).alias("codebooks_sha256"))


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, bytes before and bytes dropped because an earlier document holds them."""
    cleaned = repeated_bytes.remove_repeated_bytes(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
