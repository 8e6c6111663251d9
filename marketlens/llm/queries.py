"""Each text operator applied to a folder of tables.

Every function takes the session and the folder and returns one row per
document, page or query vector, over whole tables and whole texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (
    bpe, languages, lexical_search, main_text, mixing, near_duplicates, personal_data,
    quality, repeated_passages, secret_scan, token_counts, vector_search,
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language from its text.

    A quarter of the documents (by checksum of the id) is held out: the model
    never sees them, so ``held_out`` rows measure its accuracy.
    """
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = languages.train_language_model(docs.where(~held_out))
    found = languages.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document to BPE tokens and decode them again, with
    checksums of the ids and of the decoded text."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    vocabulary = bpe.read_vocabulary()
    tokens = bpe.encode_documents(docs, vocabulary).select("doc_id", "token_ids", "n_tokens")
    texts = bpe.decode_documents(tokens, vocabulary)
    return texts.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts, and all spans as
    kind:start:end; ``base_sha256`` digests those of the four base kinds."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs)
    return _span_digests(found, "personal_data", [k.name for k in personal_data.BASE_KINDS])


def _span_digests(found: DataFrame, spans: str, base: Sequence[str]) -> DataFrame:
    """doc_id, the number of spans of each ``base`` kind, the checksum of those
    spans, and all spans as text."""

    def listed(spans):
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
        )

    def counted(kind):
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", spans).select(
        "doc_id",
        *[counted(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(listed(F.filter(spans, lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        listed(F.col(spans)).alias("spans"),
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts of the kinds found by pattern, whose
    spans ``base_sha256`` digests, and all spans as kind:start:end."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return _span_digests(secret_scan.find_secrets(docs), "secrets", secret_scan.BASE_KINDS)


def document_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match the words of each benchmark item best."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return lexical_search.rank_documents(docs, _table(spark, root, "benchmark").select("item_id", "text"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Repetition and symbol statistics of every document, whether to keep it,
    and its text without the lines that recur on its source."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "source")
    return quality.judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "own_text",
    )


def section_tokens(spark: SparkSession, root: str) -> DataFrame:
    """BPE tokens of every document's title and body, from one encoding of the whole."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return token_counts.count_section_tokens(docs, bpe.read_vocabulary())


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every document's weight and sampling probability in a balanced mix of
    sources, languages and topics, and whether it is in the sample."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "source", "lang")
    docs = docs.withColumn("topic", mixing.topic_of(F.col("text")))
    return mixing.mix(docs, mixing.BALANCED).drop("text")


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every web page, without the page's furniture."""
    pages = _table(spark, root, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the highest inner product."""
    vectors = _table(spark, root, "embeddings").select(
        "vec_id", vector_search.scaled_components(F.col("embedding")).alias("components")
    )
    return vector_search.top_inner_products(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shingle count and the group of near copies it is in."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicates(docs)


def unrepeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes or more that
    earlier documents have, as a checksum."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    left = repeated_passages.remove_repeated_passages(docs)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
