"""Mix sources to target weights with hash-threshold histograms.

Every document gets a seeded hash. For each source the words are summed by hash bucket, and
the bucket in which the running sum crosses the source's budget is refined by the next hash
bits until it holds a single hash value. The result is one threshold per source: documents
below it are in the mix. Nothing is sorted, and a larger budget only ever adds documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vatstream.llm.staging import stage
from vatstream.session import read_table

WORD = "[^\\x20\\x09-\\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
LEVEL_BITS = 12
LEVELS = 5  # 60 of 64 bits; documents that agree in all of them share the remainder


def word_count(text: Column) -> Column:
    """Runs of anything but space and the control characters tab to carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float, limit: float,
                   weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """A word budget per source from (source, source_size).

    Sources in code-point order, null last, weigh `weights`, repeating. Together they get `share`
    of all words by weight, but none more than `limit` times its own; what is over goes to the
    others by weight. Sorted by the weight at which each source reaches its limit, those that
    reach it come first. The level for the rest rises while sources below it are taken out and
    falls afterwards, so it is the highest along one running sum. One row per source meets in
    one task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    everything = Window.partitionBy()
    most = F.col("source_size") * F.lit(limit)
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    return (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")))
            .withColumn("full_at", most / F.col("weight"))
            .withColumn("budget", F.sum("source_size").over(everything) * F.lit(share))
            # The level if the sources before this one have their limit and the others share the rest.
            .withColumn("level", (F.col("budget") - F.coalesce(F.sum(most).over(before), F.lit(0.0)))
                        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
            .withColumn("final", F.max("level").over(everything))
            .select("source", "source_size",
                    F.least(most, F.col("weight") * F.col("final")).alias("target")))


def _hash_cell(level: int) -> Column:
    """The hash bits of one level; level 0 has the highest."""
    return F.shiftrightunsigned("place", 64 - LEVEL_BITS * (level + 1)).bitwiseAND(F.lit((1 << LEVEL_BITS) - 1))


def _hash_start(level: int) -> Column:
    """The hash bits of all levels above one."""
    return F.shiftrightunsigned("place", 64 - LEVEL_BITS * level) if level else F.lit(0).cast("long")


def budget_thresholds(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: the hash value at which its budget ends and what is left for that value.

    `rows` has source, size and place (the hash). Adds to `targets`: epochs (whole passes over
    the source), edge (hash prefix of the boundary), rest (words left for it) and edge_size.
    """
    # In whole words, so the rest is always less than the source and some document crosses it.
    rest = F.coalesce(F.try_mod(F.floor("target"), F.col("source_size")), F.lit(0))
    epochs = F.coalesce(F.try_divide(F.floor("target") - rest, F.col("source_size")), F.lit(0))
    found = stage(targets.withColumns({"epochs": epochs.cast("long"), "rest": rest.cast("long")})
                  .withColumn("edge", F.lit(0).cast("long"))
                  .withColumn("edge_size", F.col("source_size")), "mix-targets")
    for level in range(LEVELS):
        bound = found.select(F.col("source").alias("of"), "edge", "rest")
        cells = (rows.join(bound, F.col("source").eqNullSafe(F.col("of")) & (_hash_start(level) == F.col("edge")))
                 .groupBy("of", "edge", "rest", _hash_cell(level).alias("cell")).agg(F.sum("size").alias("words")))
        upward = Window.partitionBy("of").orderBy("cell")  # 4,096 cells at most
        crossed = (cells.withColumn("until", F.sum("words").over(upward))
                   .filter(F.col("until") > F.col("rest"))
                   .groupBy("of").agg(F.min(F.struct(
                       "cell", (F.col("rest") - F.col("until") + F.col("words")).alias("rest"), "words",
                       "edge")).alias("at")))
        found = stage(found.drop("edge", "rest", "edge_size")
                      .join(crossed, F.col("source").eqNullSafe(F.col("of")), "left")
                      .select("source", "source_size", "target", "epochs",
                              (F.col("at.edge") * (1 << LEVEL_BITS) + F.col("at.cell")).alias("edge"),
                              F.col("at.rest").alias("rest"), F.col("at.words").alias("edge_size")), "mix-edges")
    return found


def mix_sources(docs: DataFrame, share: float = 1.5, limit: float = 2.0, seed: int = 29) -> DataFrame:
    """Decide how many words of every document a mix of all sources takes.

    Returns `docs` in a struct `record`, with size (words), source_size, target (the source's
    budget) and taken. A document is taken whole, once or more; only at a source's threshold
    its first words alone fill the budget, so a source misses its target by less than one word
    for each document at the threshold. Rows that repeat a doc_id share a hash and are treated
    alike. A null text has no words; a null source is a source of its own. Columns of `docs`
    cannot clash with the added ones. An empty table gives an empty result.
    """
    record = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    place = F.xxhash64(F.lit(seed), F.col("doc_id"))
    rows = stage(docs.select("source", word_count(F.col("text")).alias("size"), place.alias("place")), "mix-sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    edges = budget_thresholds(rows, source_targets(sizes, share, limit)).withColumnRenamed("source", "of")
    return _with_taken(docs.select(record.alias("record"), F.col("source"), place.alias("place"),
                                   word_count(F.col("text")).alias("size")), edges)


def _with_taken(rows: DataFrame, edges: DataFrame) -> DataFrame:
    prefix = F.shiftrightunsigned("place", 64 - LEVEL_BITS * LEVELS)
    part = (F.when(prefix < F.col("edge"), F.col("size"))
            .when(prefix == F.col("edge"), F.floor(F.col("rest") * F.col("size") / F.col("edge_size")))
            .otherwise(0))
    return (rows.join(edges, F.col("source").eqNullSafe(F.col("of")))
            .select(*[c for c in rows.columns if c not in ("source", "place")], "source_size", "target",
                    (F.col("epochs") * F.col("size") + F.coalesce(part, F.lit(0))).cast("long").alias("taken")))


def apply_mix(mixed: DataFrame) -> DataFrame:
    """The mixed corpus: a row for every time a document is taken, with the input's columns.

    A document at its source's threshold is cut after the words taken; separators are kept.
    """
    text, size, taken = F.col("record.text"), F.col("size"), F.col("taken")
    whole = F.when(size > 0, F.floor(taken / size)).otherwise(0).cast("int")
    rest = F.when(size > 0, taken % size).otherwise(0).cast("int")
    # Pieces of one word and the separators after it; leading separators are a piece of their own.
    pieces = F.split(text, "(?<=[\\x20\\x09-\\x0D])(?=[^\\x20\\x09-\\x0D])")
    leading = F.when(F.col("record.text").rlike("^[\\x20\\x09-\\x0D]"), 1).otherwise(0)
    words = F.array_join(F.slice(pieces, F.lit(1), rest + leading), "")
    copies = F.concat(F.array_repeat(F.lit(-1), whole), F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<int>")))
    rows = mixed.withColumn("part", F.explode(copies))
    record = mixed.schema["record"].dataType.names
    cut = F.when(F.col("part") < 0, text).otherwise(words)
    return rows.select(*[cut.alias(c) if c == "text" else F.col(f"record.`{c}`") for c in record])


def mix_documents(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document the mix takes: 150 % of the corpus, no source over twice."""
    return mix_sources(read_table(spark, base, "documents")).select(
        "record.doc_id", "size", "source_size", "target", "taken")
