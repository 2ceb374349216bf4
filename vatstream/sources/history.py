"""Recorded batch runs: CSV files with a header, one scan per line, in file order.

Files arrive as text lines (file_name, line_no, line), which is what a line-oriented
read of many files gives (`spark.read.text` plus the file name and a line number).
Line 1 of each file is its header: "Time (h)" then instrument labels, possibly
quoted. Data lines hold elapsed hours then one value per label; an empty field is
missing. Lines may end in a carriage return and files may end with empty lines.

Fields are matched to the canonical reading columns by header label, per file, so
files whose columns come in another order, or lack some, still land correctly.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vatstream.operators.sequence import running_count
from vatstream.schemas import MEASUREMENT_COLUMNS, MEASUREMENT_KEYS
from vatstream.session import new_work_dir
from vatstream.sources.versions import VersionLog

TIME_LABEL = "Time (h)"
HISTORY_LABELS = [TIME_LABEL, *MEASUREMENT_KEYS]
HISTORY_COLUMNS = ["time_h", *MEASUREMENT_COLUMNS]


def _csv_fields(line: Column) -> Column:
    """A CSV line's fields as an array of strings, however many there are.

    A comma separates fields where an even number of quotes follows it. Only lines with
    quotes pay for that test; doubled quotes inside a quoted field become one.
    """
    quoted = F.split(line, ',(?=(?:[^"]*"[^"]*")*[^"]*$)')
    plain = F.transform(quoted, lambda f: F.when(
        f.rlike('(?s)^".*"$'), F.replace(F.regexp_replace(f, '(?s)^"(.*)"$', "$1"), F.lit('""'), F.lit('"'))).otherwise(f))
    return F.when(line.contains('"'), plain).otherwise(F.split(line, ","))


def clean_lines(lines: DataFrame) -> DataFrame:
    """Drop a trailing carriage return from every line."""
    return lines.withColumn("line", F.regexp_replace("line", "\r$", ""))


def header_layouts(lines: DataFrame) -> DataFrame:
    """Per file: for each canonical history column, the 1-based field position of its label.

    A label missing from a file's header gives position 0, which reads as null.
    """
    headers = lines.where(F.col("line_no") == 1).select("file_name", _csv_fields(F.col("line")).alias("_h"))
    return headers.select(
        "file_name",
        F.array(*[F.array_position(F.col("_h"), F.lit(label)).cast("int") for label in HISTORY_LABELS]).alias(
            "layout"
        ),
    )


def _to_double(text: Column) -> Column:
    t = F.trim(text)
    return F.when(t == F.lit(""), F.lit(None).cast("double")).otherwise(t.try_cast("double"))


def parse_history(lines: DataFrame, block_size: int | None = None) -> DataFrame:
    """Typed rows of recorded runs: file_name, row_no, time_h and the 35 measurements.

    Each non-empty line after the header is one row, repeated lines included;
    row_no numbers a file's data lines 1, 2, ... in line order. The numbering is an
    exact running count computed block-wise, so one very large file never sits in
    a single task; each line's file layout is attached by a join that adaptive
    execution turns into a broadcast when the layouts are small and splits when a
    file is hot.
    """
    cleaned = clean_lines(lines.select("file_name", "line_no", "line"))
    body = cleaned.where(F.col("line_no") > 1)
    kwargs = {} if block_size is None else {"block_size": block_size}
    numbered = running_count(body, ["file_name"], "line_no", F.col("line") != F.lit(""), "row_no", **kwargs)
    data = numbered.where(F.col("line") != F.lit(""))
    # A file whose header line is missing keeps its rows, with every field null.
    with_layout = data.join(header_layouts(cleaned), on="file_name", how="left")
    # Parse each line once into a column; the per-label lookups then index it.
    with_layout = with_layout.select("file_name", "row_no", "layout", _csv_fields(F.col("line")).alias("_f"))
    fields = F.col("_f")
    values = [
        _to_double(F.get(fields, F.col("layout")[i] - 1))  # position 0 and short lines give null
        for i in range(len(HISTORY_LABELS))
    ]
    return with_layout.select(
        "file_name",
        F.col("row_no").cast("int").alias("row_no"),
        *[v.alias(name) for v, name in zip(values, HISTORY_COLUMNS)],
    )


def _path_within(path: Column, folder: str) -> Column:
    """A file's path below the folder, decoded; both may have a scheme and host in front."""
    host = r"^[A-Za-z][\w+.-]*:(//[^/]*)?"
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.substring(F.regexp_replace(decoded, host, ""), len(re.sub(host, "", folder).rstrip("/")) + 2, 1 << 30)


def read_history_files(spark: SparkSession, folder: str, files: list[str] | None = None) -> DataFrame:
    """The lines of recorded CSV files below a folder as (file_name, line_no, line).

    Spark cuts large files into splits that any task may read, and no split knows how many lines
    come before it. The lines are stored once, split by split; the numbers of lines of a file's
    earlier splits then add up to where each begins. `files` are paths to read, all by default.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
    lines = reader.text(files if files is not None else folder).select(
        _path_within(F.col("_metadata.file_path"), folder).alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"), F.col("value").alias("line"))
    path = new_work_dir(spark, "history-lines")
    lines.write.parquet(path)
    stored = spark.read.schema(lines.schema).parquet(path).select(
        "*", F.col("_metadata.file_name").alias("part"), F.col("_metadata.row_index").alias("row"))
    piece = ["file_name", "split", "part"]  # a split's lines lie side by side in one part file
    before = Window.partitionBy("file_name").orderBy("split", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (stored.groupBy(*piece).agg(F.min("row").alias("first"), F.count("*").alias("n"))
              .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))))
    return stored.join(starts, piece).select(
        "file_name", (F.col("before") + F.col("row") - F.col("first") + 1).alias("line_no"), "line")


class RecordedRuns:
    """A table of readings imported from recorded CSV files, each file once.

    Every import stores the rows and names of the files that are new, then commits them together,
    so a file's rows are all there or none. Files are known by their path below the folder; one
    that changes after its import isn't read again, and an empty one counts once it has lines.
    """

    def __init__(self, path: str) -> None:
        self.path = path.rstrip("/")
        self.log = VersionLog(f"{self.path}/versions")

    def _table(self, spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
        imports = (self.log.latest(spark) or {"imports": []})["imports"]
        if not imports:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*[f"{self.path}/{one}/{name}" for one in imports])

    def files(self, spark: SparkSession) -> DataFrame:
        """The names of all imported files."""
        return self._table(spark, "files", T.StructType([T.StructField("file_name", T.StringType())]))

    def read(self, spark: SparkSession) -> DataFrame:
        """All imported readings: file_name, row_no, time_h and the 35 measurements."""
        fields = [("file_name", T.StringType()), ("row_no", T.IntegerType()), *((c, T.DoubleType()) for c in HISTORY_COLUMNS)]
        return self._table(spark, "rows", T.StructType([T.StructField(*f) for f in fields]))

    def add_folder(self, spark: SparkSession, folder: str) -> int:
        """Import the CSV files below a folder that haven't been yet; returns their number."""
        found = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .option("pathGlobFilter", "*.csv").load(folder))
        named = found.select("path", _path_within(F.col("_metadata.file_path"), folder).alias("file_name"))
        fresh = named.join(self.files(spark), "file_name", "left_anti").collect()  # names, as Spark's own listing holds
        if not fresh:
            return 0
        before, name = self.log.latest(spark), uuid.uuid4().hex
        lines = read_history_files(spark, folder, [r.path for r in fresh])
        parse_history(lines).write.parquet(f"{self.path}/{name}/rows")
        spark.createDataFrame([(r.file_name,) for r in fresh], "file_name string").write.parquet(f"{self.path}/{name}/files")
        self.log.commit(spark, before["version"] + 1 if before else 0,
                        {"imports": [*(before["imports"] if before else []), name]})
        return len(fresh)
