"""Removal of lines that many sites share, in Spark's own functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpulse.llm.tables import all_columns_kept, attached, saved, small

#: Sites from which on a line is boilerplate.
SITES = 10
#: The sketches' size, as a power of two, and the relative error that they may have.
SKETCH, ERROR = 10, 0.2
#: Characters from which on a line is a paragraph. Texts that have one in common are
#: copies of one document; shorter lines, such as notices, may stand together on many sites.
PARAGRAPH = 120


def _distinct_lines(text: Column) -> Column:
    """The distinct codes of a text's lines that are not blank."""
    return F.array_distinct(F.filter(_codes(text), lambda code: code.isNotNull()))


def _paragraphs(text: Column) -> Column:
    """The codes of a text's two longest paragraphs, the longest first."""
    long = F.transform(F.filter(F.split(text, "\n"), lambda x: F.length(F.trim(x)) >= PARAGRAPH), lambda x: F.struct(
        F.length(F.trim(x)).alias("n"), F.xxhash64(F.trim(x)).alias("code")))
    return F.slice(F.array_distinct(F.transform(F.sort_array(long, asc=False), lambda x: x["code"])), 1, 2)


def _codes(text: Column) -> Column:
    """A code for each line of a text, null for blank ones."""
    return F.transform(F.split(text, "\n"), lambda line: F.when(F.trim(line) != "", F.xxhash64(F.trim(line))))


def without_site_lines(docs: DataFrame, text_column: str = "text", site_column: str = "source", sites: int = SITES) -> DataFrame:
    """Take lines out of texts that stand on at least ``sites`` different sites.

    Lines are compared without surrounding spaces; blank ones always stay. A
    HyperLogLog sketch for each line estimates its sites, and lines that may
    reach the limit are counted exactly. So that a document copied to many sites
    keeps its lines, texts that also share their longest other paragraph count
    for one site together, as do texts with the same lines. A text that has no
    other lines stays whole. All columns
    are kept, and n_lines, n_removed and kept (the text left) are added,
    replacing columns of those names. A null text has no lines and stays null; a
    null site counts for no line.
    """
    docs = docs.drop("n_lines", "n_removed", "kept", "text_code", "shared")
    text = F.col(text_column)
    docs = docs.withColumn("text_code", F.xxhash64(text))
    lines = saved(docs.select("text_code", F.col(site_column).cast("string").alias("site"),
                              _distinct_lines(text).alias("lines"), _paragraphs(text).alias("long")))
    seen = lines.select("site", F.get("long", F.lit(0)).alias("longest"), F.get("long", F.lit(1)).alias("second"),
                        F.xxhash64(F.sort_array("lines")).alias("all"), F.explode("lines").alias("line"))
    spread = saved(seen.groupBy("line").agg(F.hll_sketch_agg("site", SKETCH).alias("s")).select(
        "line", F.hll_sketch_estimate("s").alias("n")).where(F.col("n") >= sites * (1 - ERROR)))
    # Copies of a document are one text, which counts for one of its sites, picked by a hash.
    other = F.coalesce(F.when(F.col("line") == F.col("longest"), F.col("second")).otherwise(F.col("longest")), F.col("all"))
    different = seen.where("site is not null").join(small(spread.select("line")), "line").groupBy("line", other.alias("other")).agg(
        F.min_by("site", F.xxhash64("site", other)).alias("site"))
    shared = saved(different.select("line", "site").distinct().groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") >= sites).select("line"))
    found = saved(lines.select("text_code", F.explode("lines").alias("line")).join(small(shared), "line")
                  .groupBy("text_code").agg(F.collect_set("line").alias("shared")))
    left = F.array_join(F.transform(F.filter(
        F.arrays_zip(F.split(text, "\n").alias("line"), _codes(text).alias("code")),
        lambda x: x["code"].isNull() | ~F.array_contains("shared", x["code"])), lambda x: x["line"]), "\n")
    return (
        attached(docs, found, "text_code")
        .withColumn("kept", F.when(F.col("shared").isNull(), text).otherwise(left))
        .withColumn("kept", F.when(F.trim(F.translate("kept", "\n", "")) == "", text).otherwise(F.col("kept")))
        .withColumn("n_lines", F.coalesce(F.size(F.split(text, "\n")), F.lit(0)))
        .withColumn("n_removed", F.when(F.col("kept") == text, 0).otherwise(
            F.coalesce(F.col("n_lines") - F.size(F.split("kept", "\n")), F.lit(0))))
        .drop("text_code", "shared")
    )


def documents_without_site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that ten or more sources share."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return without_site_lines(docs).select("doc_id", "n_lines", "n_removed", "kept")


@all_columns_kept
def site_lines_removed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that many sources share. Null, empty and blank
    texts stay as they are, and rows that repeat stay repeated."""
    changed = F.col("n_removed") > 0
    return without_site_lines(docs).withColumns({
        "text": F.col("kept"), "n_chars": F.when(changed, F.length("kept").cast("long")).otherwise(F.col("n_chars"))}).select(docs.columns)
