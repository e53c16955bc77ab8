"""Prepares a corpus for training: each stage reads what the one before it kept.

All stages take rows as they come: a null text counts as an empty one and stays null, repeated rows
are rows of their own, further columns stay whatever their names, and no documents give no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfinder.llm.common import read_table, spare_name, stored, with_row_ids
from shopfinder.llm.contamination import benchmark_overlaps
from shopfinder.llm.disclosure import sanitise
from shopfinder.llm.packing import packed_documents
from shopfinder.llm.simhash import near_duplicate_groups
from shopfinder.llm.tokens import default_tokenizer
from shopfinder.llm.toxicity import fit_labelled, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps documents that the classifier scores below one half."""
    model = fit_labelled(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity(docs["text"], model) < 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first document of every group of near duplicates, and one of all empty texts."""
    row = spare_name(docs, "_row")
    rows = with_row_ids(docs, row)
    groups = near_duplicate_groups(rows, key=row)
    return rows.join(groups.where(f"{row} != component_id"), row, "left_anti").drop(row)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    row = spare_name(docs, "_row")
    rows = with_row_ids(docs, row)
    found = benchmark_overlaps(rows, read_table(spark, data_dir, "benchmark"), key=row)
    return rows.join(found, row, "left_anti").drop(row)


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data, and words that reveal it, in every text."""
    return sanitise(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places the remaining documents' tokens in training sequences."""
    return packed_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table of documents, each written before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
