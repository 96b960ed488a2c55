"""Prepare a corpus of documents for training a language model.

Each stage takes the documents that the one before it kept, and is written as
Parquet and read again: documents in no known language go, then lines that many
sites share, near-duplicates, and repeated passages; what is left is packed into
training sequences.
"""

from pyspark.sql import DataFrame, SparkSession

from fieldpulse.llm.languages import in_known_languages
from fieldpulse.llm.near_texts import one_of_each_group
from fieldpulse.llm.packing import sequences
from fieldpulse.llm.repeated_passages import repeats_removed
from fieldpulse.llm.site_lines import site_lines_removed
from fieldpulse.session import work_dir

STAGES = [
    ("keep documents in known languages", in_known_languages),
    ("remove lines that many sites share", site_lines_removed),
    ("keep one of each group of near-duplicates", one_of_each_group),
    ("remove repeated passages", repeats_removed),
    ("pack into sequences", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        path = work_dir(spark, "corpus")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
