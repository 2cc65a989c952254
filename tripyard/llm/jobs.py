"""Ready-made corpus jobs over a folder of input tables.

Each function takes a Spark session and the folder that holds the tables
``documents``, ``pages``, ``embeddings``, ``benchmark`` and ``conversations``,
and returns a DataFrame that covers every row of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import chat, contamination, infill, jaccard, language, lines, neighbours, packing, phrases, repeats, scoring, secrets, warc
from tripyard.session import scratch_location


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, with how many of them look live or are copied examples.

    A document counts as a repository and its source as the owner.
    """
    found = secrets.scan_secrets(_table(spark, folder, "documents"), "doc_id", "text", owner="source", repository="doc_id")
    kinds = [name for name, *_ in secrets.PATTERNS]

    def number(test) -> Column:
        return F.size(F.filter("secrets", test)).cast("long")

    def of_kind(kind: str):
        return lambda s: s["kind"] == kind

    return found.select(
        "doc_id",
        *[number(of_kind(kind)).alias(f"n_{kind}") for kind in kinds],
        F.sha2(_joined(F.filter("secrets", lambda s: s["kind"].isin(kinds))), 256).alias("base_sha256"),
        _joined(F.col("secrets")).alias("spans"),
        number(lambda s: s["live"]).alias("n_live"),
        number(lambda s: ~s["live"]).alias("n_copied"),
    )


def summarise_chat(conversations: DataFrame) -> DataFrame:
    """Format conversations for training and read them back: sizes and digests of turns and of the text with loss."""
    formatted = chat.format_conversations(conversations)
    read = chat.read_conversations(formatted.withColumn("conv_id", F.struct("conv_id", F.length("text").alias("chars"))))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id.conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.col("conv_id.chars").cast("long").alias("formatted_chars"),
    )


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives, repeated pages as revisits, and list the records read back from them."""
    pages = _table(spark, folder, "pages")
    archives = warc.write_warc(pages, scratch_location(spark, "warc"), "page_id", "url", "html")
    return warc.read_warc(archives).select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings with the highest inner product for every twentieth embedding, exactly."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", neighbours.integer_vectors(F.col("embedding")).alias("vector"))
    return neighbours.top_k(vectors, "vec_id", "vector", is_query=F.col("vec_id") % 20 == 0, k=20)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 4096 tokens, with a checksum of the tokens."""
    pieces = packing.tokenize(_table(spark, folder, "documents"), "doc_id", "text", tokenizer_file(), capacity=4096)
    summed = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_pieces(summed, capacity=4096)


#: Languages that the corpus tables are written in.
LANGUAGES = ("en", "de", "fr", "es")


def identify_page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page, from its text, markup, address suffix and host."""
    profiles = language.language_profiles(_table(spark, folder, "documents"), "text", "lang", LANGUAGES)
    host = language.host_of(F.col("url"))
    return language.identify_languages(
        _table(spark, folder, "pages"),
        "page_id",
        text=language.visible_text(F.col("html")),
        declared=language.declared_language(F.col("html")),
        host=host,
        suffix=F.substring_index(host, ".", -1),
        profiles=profiles,
        languages=LANGUAGES,
    )


def deduplicate_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of the corpus, exactly or but for one word."""
    return lines.deduplicate_lines(_table(spark, folder, "documents").select("doc_id", "text"), "doc_id", "text")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, exact or edited, with the item and its similarity."""
    items = _table(spark, folder, "benchmark")
    return contamination.find_contamination(_table(spark, folder, "documents"), "doc_id", "text", items, "item_id", "text")


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by 90 percent similarity of their word triples."""
    return jaccard.similar_components(_table(spark, folder, "documents"), "doc_id", "text", words=3, least=90)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a language model that a seventh of the documents is held out from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = scoring.score_texts(_table(spark, folder, "documents"), "doc_id", "text", training=~held_out)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), *scored.columns[2:])


def rearrange_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with digests of the output and of the text rebuilt from it."""
    cut = infill.fill_in_middle(_table(spark, folder, "documents"), "doc_id", "text")
    return cut.select(
        "doc_id",
        "n",
        "form",
        F.col("prefix").alias("prefix_chars"),
        F.col("middle").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infill.restore_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def find_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language of the documents."""
    return phrases.collocations(_table(spark, folder, "documents"), "text", "lang")


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes and digest of every document without the strings of 100 bytes that occur earlier in the corpus."""
    cut = repeats.remove_repeats(_table(spark, folder, "documents"), "doc_id", "text", length=100)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
