"""Runnable jobs of the text operators: each takes a session and the folder of the input tables.

``documents`` holds doc_id, text, lang, source and n_chars; ``labels`` holds
doc_id and quality (1 good, 0 poor) for some of them; ``pages`` holds page_id,
url and html; ``benchmark`` holds item_id and text. Jobs that need a tokenizer
read its vocabulary file from ``tokenizer_dir``, by default the folder in
TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm import bpe, decontamination, html_text, language_id, quality_model, quality_rules, simhash
from riskweave.llm import source_divergence as divergence
from riskweave.llm import token_counts as counts
from riskweave.llm import token_files, web_archive
from riskweave.llm.frames import in_fold
from riskweave.llm.url_filter import HostRule
from riskweave.llm.url_filter import with_verdicts as with_url_verdicts
from riskweave.llm.word_ids import tokenizer_file
from riskweave.session import scratch_path

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"

# A document with more tokens does not fit the context that it is meant for.
MAX_TOKENS = 2048

# Hosts whose verdict is known.
URL_RULES = [
    HostRule("allow", "com", "/"),
    HostRule("block", "example.com", "/en/"),
    HostRule("allow", "www.example.com", "/en/"),
    HostRule("block", "net", "/es/"),
    HostRule("block", "net", "/fr/"),
]


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page may be used, by its URL: the known hosts first, then what they teach about the others."""
    judged = with_url_verdicts(_table(spark, sf_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = _table(spark, sf_dir, "pages").select("page_id", "url", "html")
    return html_text.with_main_text(pages).select("page_id", "url", "text", "n_chars")


def token_counts(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """UTF-8 bytes and tokens of every document, and whether it exceeds the context length."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    counted = counts.token_counts(docs, tokenizer_file(WORD_VOCABULARY, tokenizer_dir))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document by boosted trees; a fifth of the documents is never trained on."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = in_fold("doc_id", 5, 0)
    model = quality_model.train(docs.filter(~held_out), _table(spark, sf_dir, "labels").filter(~held_out))
    accepted = (F.col("score") >= quality_model.ACCEPTED_SCORE).cast("int")
    scored = quality_model.with_scores(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", accepted.alias("predicted"))


def encoded_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its token ids and of the text decoded from them."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return id_digests(bpe.encode_and_decode(docs, tokenizer_file(BYTE_VOCABULARY, tokenizer_dir)))


def id_digests(encoded: DataFrame, *others: str) -> DataFrame:
    """Digests of the columns ids and decoded: SHA-256 of the comma-joined decimal ids and of the UTF-8 text."""
    joined = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        *others,
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(joined.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest doc_id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row for each document and benchmark item that it holds a copy of, with the copy's similarity and first word."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    found = decontamination.with_leaks(docs, _table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document by the nearest centroid; a quarter of the documents is never trained on."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = in_fold("doc_id", 4, 2)
    found = language_id.with_languages(docs, language_id.train(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def token_file_digests(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents to compressed files and return what these hold for each document."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(_table(spark, sf_dir, "documents"), tokenizer_file(WORD_VOCABULARY, tokenizer_dir), path)
    n_tokens = (F.octet_length("ids") / 4).cast("bigint")
    found = token_files.read_token_files(spark, path)
    return found.select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word and repetition counts of every document, and whether the learned quality rules keep it."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    judged = quality_rules.with_verdicts(docs, quality_rules.train(docs, _table(spark, sf_dir, "labels")))
    counted = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *counted, "base_failed", "kept", "failed_rule")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to a web archive, look each up in it by its URL, and return what the archive holds."""
    pages, path = _table(spark, sf_dir, "pages"), scratch_path(spark, "web-archive")
    web_archive.write_archive(pages, path)
    found = web_archive.read_records(spark, path, pages, with_payload=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and the terms that set each source apart."""
    return divergence.source_divergence(_table(spark, sf_dir, "documents"))
