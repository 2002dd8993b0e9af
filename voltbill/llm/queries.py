"""One query for each text operator: ``query(spark, data_dir) -> DataFrame``.

Each reads whole stored tables, applies its operator with production settings
and returns one row for each input row, with digests in place of large results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltbill.llm import (
    byte_bpe,
    chat_format,
    collocations,
    host_reputation,
    licenses,
    line_templates,
    ngram_join,
    periodic_runs,
    simhash,
    string_tiling,
    token_fertility,
    toxicity,
    warc_archive,
)
from voltbill.session import fresh_path
from voltbill.sources.tables import read_table

# Which pages to take whatever their host's reputation, and which to leave.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(documents(spark, data_dir))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of word n-grams and group of documents that share most of them, for every document."""
    return ngram_join.similar_documents(documents(spark, data_dir))


def collocated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words attract each other most."""
    return collocations.collocations(documents(spark, data_dir))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the ids is held out from learning."""
    docs = documents(spark, data_dir)
    grammar = toxicity.learn_grammar(docs, toxicity.outside_fold(read_table(spark, data_dir, "labels")))
    return toxicity.score_toxicity(docs, grammar).select(
        "doc_id",
        (toxicity.fold() == 2).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.REJECT_FROM).cast("int").alias("predicted"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then find and read each again through the index."""
    pages = read_table(spark, data_dir, "pages")
    root = fresh_path(spark, "warc")
    archives = warc_archive.write_archives(pages, least_revisit_bytes=0, root=root)
    found = warc_archive.look_up(pages, archives, root)
    kind = pages.schema["page_id"].dataType
    return warc_archive.read_captures(found, root).select(
        F.col("record_id").cast(kind).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )


def recurring_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs in other documents."""
    return line_templates.drop_recurring_lines(documents(spark, data_dir)).select("doc_id", "text")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    encoded = byte_bpe.encode_texts(documents(spark, data_dir), byte_bpe.read_ranks(), with_decoded=True)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document."""
    return licenses.scan_licenses(documents(spark, data_dir))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's url, by rule or by the reputation of its host.

    The number in a page's path names the document that the page shows, whose
    quality label is the page's outcome.
    """
    pages = read_table(spark, data_dir, "pages")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("good"))
    shown = F.regexp_extract(host_reputation.url_path(F.col("url")), r"/(\d{1,18})", 1)
    outcomes = pages.select("url", F.when(shown != "", shown).cast("long").alias("doc_id"))
    return host_reputation.filter_urls(pages, outcomes.join(labels, "doc_id"), URL_RULES)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition, symbols and token measures of every document, and whether to keep it."""
    return token_fertility.quality(documents(spark, data_dir), byte_bpe.read_ranks())


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that covers a benchmark passage, with the passage."""
    return string_tiling.contaminated(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations for training and read turns and learned texts back."""
    return chat_format.read_conversations(chat_format.format_conversations(turns, chat_format.read_definition()))


def repetitive_documents(docs: DataFrame) -> DataFrame:
    """Stretches of each document that repeat themselves, the longest one in full."""
    found = periodic_runs.periodic_runs(docs)
    longest = F.expr("""
        array_max(transform(runs, r -> struct(r.length, -r.start as start, -r.period as period)))
    """)
    listed = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n'), '')")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
