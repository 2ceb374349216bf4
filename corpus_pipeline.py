"""Prepare a corpus for training: from raw documents to packed rows of token ids.

Each stage works on what the one before it kept. All but the last return documents with the
columns they came with; `run` stores every stage's result and reads it back for the next.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatstream.llm import decontamination, language, mixing, near_duplicates, packing
from vatstream.llm.staging import keep_batches_small, stage
from vatstream.session import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: those without text or letters, and
    those unlike all labelled texts, as encoded data and other languages are."""
    keep_batches_small(spark)
    found = language.identify_languages(docs, language.fit_languages(docs), reject=True)
    return found.filter(F.col("lang_pred") != language.UNKNOWN).select("record.*")


_PART_FILE = r"part-(\d+)-.*-c(\d+)\."


def _with_row_keys(docs: DataFrame) -> DataFrame:
    """The documents (`record`) with a key for every row, as doc_ids may repeat or be null.

    A row's key is its place in the stored files: the numbers in the file's name and the row's
    number in the file. Documents that Spark hasn't stored as one table are stored first.
    """
    names = [path.rsplit("/", 1)[-1] for path in docs.inputFiles()]
    numbers = {found.groups() for name in names if (found := re.match(_PART_FILE, name))}
    if not names or len(numbers) < len(names):
        docs = stage(docs, "documents")
    part, piece = (F.regexp_extract("_metadata.file_name", _PART_FILE, i).cast("long") for i in (1, 2))
    row = F.shiftleft(part, 40).bitwiseOR(F.shiftleft(piece, 32)).bitwiseOR(F.col("_metadata.row_index"))
    return docs.select(row.alias("row"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record"))


def _texts(keyed: DataFrame) -> DataFrame:
    return keyed.select(F.col("row").alias("doc_id"), "record.text")


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every group of near duplicates.

    If several rows of the group have that doc_id, one of them stays. One without a doc_id only
    stays if the whole group has none.
    """
    keyed = _with_row_keys(docs)
    groups = near_duplicates.near_duplicate_groups(_texts(keyed)).select(F.col("doc_id").alias("row"), "component_id")
    # Only groups of several rows lose any; a row that names its group alone needs no look.
    several = stage(groups.filter("row <> component_id"), "near-duplicates")
    members = several.union(several.select(F.col("component_id").alias("row"), "component_id").distinct())
    members = stage(members.join(keyed.select("row", "record.doc_id"), "row"), "group-members")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first.row")
    dropped = stage(members.select("row").join(kept, "row", "left_anti"), "dropped-rows")
    return keyed.join(dropped, "row", "left_anti").select("record.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    keyed = _with_row_keys(docs)
    found = decontamination.find_items(_texts(keyed), read_table(spark, sf_dir, "benchmark"))
    bad = stage(decontamination.contaminated(found).filter("contaminated").select(F.col("doc_id").alias("row")), "contaminated")
    return keyed.join(bad, "row", "left_anti").select("record.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share of words."""
    return mixing.apply_mix(mixing.mix_sources(docs))


def pack_rows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and pack them into rows of token ids."""
    return packing.pack_tokens(docs, packing.default_vocabulary())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_near_duplicate),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("packing", pack_rows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), f"corpus-{name}")
    return docs
