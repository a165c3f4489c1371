"""The corpus jobs: each applies one operator to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.byte_bpe import Tokenizer
from cohortkit.llm.contamination import phrase_matches
from cohortkit.llm.jaccard_join import near_duplicates
from cohortkit.llm.language import train_language_model
from cohortkit.llm.licenses import license_matches, notices
from cohortkit.llm.line_dedup import dedup_lines
from cohortkit.llm.mixing import cyclic_weights, plan_mix, repeats
from cohortkit.llm.sampling import fold
from cohortkit.llm.storage import stored
from cohortkit.llm.toxicity import train_toxicity_model
from cohortkit.llm.warc import archive, read_records
from cohortkit.llm.whitening import Whitening


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and its group of near duplicates."""
    return near_duplicates(documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that a fourth of the labelled documents is held out from."""
    docs = documents(spark, data_dir)
    held_out = fold(F.col("doc_id"), 4) == 2
    model = train_language_model(docs.where(~held_out))
    found = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        model.predict(F.col("text")).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line up to one edit."""
    return dedup_lines(documents(spark, data_dir)).select("doc_id", "text", "lines_removed")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how many of its words lie in phrases of benchmark items, and in which items."""
    found = phrase_matches(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"), *contamination_digest())


def contamination_digest() -> list[Column]:
    """Counts from `matches`: contaminated if phrases cover at least a twentieth of the words."""
    covered = F.flatten(F.transform("matches", lambda m: F.sequence(m["first"], m["last"])))
    n_hit = F.size(F.array_distinct(covered)).cast("long")
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item"].cast("string"))))
    return [n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
            F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
            ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated")]


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 1, 2, 3 in turn, with 3 epochs at most."""
    sized = stored(documents(spark, data_dir).select("doc_id", "source", word_count(F.col("text")).alias("size")),
                   "document-sizes")
    taken = repeats(sized, source_plan(sized, "size"), "doc_id", "source", "size")
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def word_count(text: Column) -> Column:
    """Number of words between blanks; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_plan(sized: DataFrame, size: str) -> DataFrame:
    """The plan of a mix whose sources weigh 1, 2, 3 in turn."""
    return plan_mix(sized, cyclic_weights(sized, "source"), "doc_id", "source", size)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its WARC record tells after a round trip through the archives."""
    index = archive(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return read_records(index).select(F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                      "refers_to")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, by a model that a third of the documents is held out from."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 3) == 1
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    model = train_toxicity_model(docs.where(~held_out), labels.where(~held_out))
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in every document."""
    return license_matches(documents(spark, data_dir), notices(spark))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every text's tokens, and the digest of the text decoded from them.

    `tokenizer_dir` holds the rank file; unless given, TOKENIZER_DIR names it.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer(spark, os.path.join(folder, "byte_bpe_50k.tiktoken"))
    tokens = documents(spark, data_dir).select("doc_id", tokenizer.encode(F.col("text")).alias("ids"))
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode(F.col("ids")), 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding's first eight whitened components, a row each, with the quality of the whitening."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    whitening = Whitening.fit(vectors)
    rows = vectors.select("vec_id", whitening.transform(F.col("embedding")).alias("w")).where("w is not null")
    explained = F.array(*map(F.lit, whitening.explained.tolist())).cast("array<double>")
    return rows.select("vec_id", F.col("w.deviation").try_cast("long").alias("deviation"),
                       F.posexplode("w.whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(whitening.n).cast("long").alias("n"), "deviation",
        "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(whitening.identity_error).alias("identity_error"))
