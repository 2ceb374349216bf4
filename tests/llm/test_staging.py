"""Stored intermediate tables leave no shuffle files behind."""

from __future__ import annotations

import time
from pathlib import Path

from vatstream.llm.staging import stage


def test_a_stored_table_frees_its_shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()

    def shuffled():
        return {f for folder in folders for f in Path(folder.getPath()).rglob("shuffle_*.data")}

    before = shuffled()
    counts = spark.range(1000).selectExpr("id % 100 as k").groupBy("k").count()
    assert len(stage(counts, "test-stage").collect()) == 100
    stop = time.time() + 20
    while shuffled() - before and time.time() < stop:  # Spark deletes them in the background
        time.sleep(0.2)
    assert not shuffled() - before
