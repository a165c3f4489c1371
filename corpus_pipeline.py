"""From raw documents to a training mix, in five stages.

Every stage takes the documents that the one before it kept. `run` writes each
stage's result to the session's checkpoint folder and reads it again, so that
a lost executor never sends the work back to the start.

Rows with a null doc_id pass the stages that decide by document; a stage's own
module says how it treats null and empty texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.contamination import phrase_matches
from cohortkit.llm.jaccard_join import near_duplicates
from cohortkit.llm.language import train_language_model
from cohortkit.llm.line_dedup import dedup_lines
from cohortkit.llm.queries import contamination_digest, documents, source_plan, word_count
from cohortkit.llm.mixing import repeats
from cohortkit.llm.storage import stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language the model knows; it learns from those with a language tag."""
    return docs.where(train_language_model(docs).accepts(F.col("text")))


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated lines. Those that had nothing else are gone."""
    short = dedup_lines(docs).where((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        short = short.withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.length("text"))
                                 .otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return short.select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; repeated rows once."""
    kept = _without(docs, near_duplicates(docs).where("component_id != doc_id").select("doc_id"))
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    return kept.join(repeated, "doc_id", "left_anti").unionByName(
        kept.join(repeated, "doc_id", "left_semi").distinct()).select(*docs.columns)


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which benchmark phrases cover less than a twentieth."""
    found = phrase_matches(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(docs, found.select("doc_id", "n_words", *contamination_digest()).where("contaminated")
                    .select("doc_id"))


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: every document once per epoch that the mix takes it, numbered in `epoch`.

    `words`, `source_size`, `target` and `repeats` tell how the mix came about.
    """
    sized = docs.withColumn("words", word_count(F.col("text")))
    plan = source_plan(stored(sized.select("doc_id", "source", "words"), "document-sizes"), "words")
    return (repeats(sized, plan, "doc_id", "source", "words").where("repeats > 0")
            .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("repeats")))))


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents but those of the given ids; the written ids tell Spark whether they are few enough to broadcast."""
    return docs.join(stored(ids.distinct(), "rejected-ids"), "doc_id", "left_anti").select(*docs.columns)


STAGES = [
    ("language", known_language),
    ("lines", new_lines),
    ("near duplicates", one_of_each_group),
    ("decontamination", uncontaminated),
    ("mix", weighted_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of a folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
