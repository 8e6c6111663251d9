"""From raw documents to token ids for training, in five stages.

Each stage takes the session, the documents the stage before it kept and the
folder of tables, and returns documents again; the last returns token ids.
``run`` writes every stage's result to the shared folder and reads it back, so
a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import bpe, languages, mixing, near_duplicates, personal_data
from marketlens.runtime import run_folder

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
LEAST_LANGUAGE_SCORE = 0.15  # under this, a text is like no known language


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and texts like no language that is labelled."""
    found = languages.identify_languages(docs, languages.train_language_model(docs))
    known = (F.col("lang_pred") != languages.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).select(*COLUMNS)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies,
    and one row of it where it is repeated."""
    rows = docs.withColumn("row", F.struct("doc_id", F.xxhash64("text").alias("hash")))
    path = run_folder(spark, "near_copies")
    near_duplicates.near_duplicates(rows, key="row").write.parquet(path)
    groups = spark.read.parquet(path)
    copies = groups.where("row != component_id").select("row")
    repeated = groups.groupBy("row").count().where("count > 1").select("row")
    once = rows.join(copies.union(repeated), "row", "left_anti")
    first = rows.join(repeated, "row", "left_semi").join(copies, "row", "left_anti").dropDuplicates(["row"])
    return once.union(first).select(*COLUMNS)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    hidden = personal_data.redact(personal_data.find_personal_data(docs))
    return hidden.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Thin out sources, languages and topics that exceed their target shares,
    as little as the targets allow."""
    mixed = mixing.mix(docs.withColumn("topic", mixing.topic_of(F.col("text"))), mixing.BALANCED, keep=1.0)
    return mixed.where("sampled").select(*COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and whether they decode to the same text."""
    found = docs.withColumn("found", bpe.encoded_and_checked(docs, F.col("text"), bpe.read_vocabulary()))
    return found.select(
        "doc_id", "lang", "source", bpe.token_count(F.col("found.ids")).alias("n_tokens"),
        F.col("found.ids").alias("token_ids"), F.col("found.same").alias("decodes"),
    )


STAGES = [
    ("known languages", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of the folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        path = run_folder(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
