"""Cohort splits: stratified hash split, exact stratified split, folds, balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.split import TEST, TRAIN, exact_stratified_split, hash_split, kfold
from cohortkit.sources.tables import Tables

LABEL = "pasc_code_after_four_weeks"


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).person_outcome.select("person_id", LABEL)


def cohort_split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 train/test by a seeded hash of person_id, about 80/20 per class."""
    return hash_split(labelled(spark, data_dir), "person_id", seed="42")


def cohort_split_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly floor(0.8 n) persons of each label class in train, by hash order."""
    return exact_stratified_split(labelled(spark, data_dir), "person_id", LABEL, seed="123")


def kfold_assignment(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Cross-validation fold 0..k-1 per labelled person by a seeded hash."""
    return kfold(labelled(spark, data_dir), "person_id", k=k, seed="42")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test counts per label value of the stratified split."""
    split = cohort_split_stratified(spark, data_dir)
    return (split.groupBy(LABEL)
            .agg(F.count_if(F.col("split") == TRAIN).alias("train_rows"),
                 F.count_if(F.col("split") == TEST).alias("test_rows"))
            .withColumn("total_rows", F.col("train_rows") + F.col("test_rows")))
