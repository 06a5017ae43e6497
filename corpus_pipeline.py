"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All but the last preserve the
input columns. Every result is written to Parquet and read back, so an executor failure recomputes only part of
one stage, and an application failure only the stage in progress.

The first stage drops null and empty texts as too short. The second drops rows with a null id and deduplicates
by id. Empty input produces no sequences.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from gaugeline.llm.compression_quality import fit_bands, judge_quality
from gaugeline.llm.corpus import load_trusted_ids, read, materialize_table
from gaugeline.llm.decontamination import find_benchmark_passages
from gaugeline.llm.jaccard_join import drop_near_duplicates
from gaugeline.llm.packing import pack_by_retrieval
from gaugeline.llm.sanitisation import sanitise
from gaugeline.session import build_session
from gaugeline.sources.folders import Folder, new_run_folder


def keep_prose(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, using bands fitted on the documents labelled as good."""
    return (
        judge_quality(
            _wrap_row_in_struct(docs),
            fit_bands(docs, load_trusted_ids(spark, data_dir)),
        )
        .filter("kept")
        .select("row.*")
    )


def keep_originals(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that share a passage with the benchmark."""
    scanned = find_benchmark_passages(
        _wrap_row_in_struct(docs), read(spark, data_dir, "benchmark")
    )
    return scanned.filter(col("n_hit") == 0).select("row.*")


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Redact identifiers and the terms that reveal them, and recompute ``n_chars`` if present."""
    text = when(col("text").isNotNull(), col("sanitised"))
    row = col("row").withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", length(text).cast("long"))
    return sanitise(_wrap_row_in_struct(docs)).select(row.alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each segment with its token ids and their checksum."""
    return pack_by_retrieval(docs, window=1024).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", keep_prose),
    ("near_duplicates", keep_originals),
    ("decontamination", keep_uncontaminated),
    ("personal_data", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, writing each result to ``<output_dir>/<stage name>``.

    A result is committed only once complete, and committed stages are skipped. A failed run therefore resumes
    where it stopped, and a different input needs a different ``output_dir``. The default is a new directory
    under the cluster's shared folder.
    """
    output_folder = Folder(spark, output_dir or new_run_folder(spark, "corpus"))
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        if not output_folder.has(name):
            staging_dir = output_folder.new_draft()
            materialize_table(stage(spark, docs, data_dir), output_folder / staging_dir)
            output_folder.commit(staging_dir, name)
        docs = spark.read.parquet(output_folder / name)
    return docs


def main() -> None:
    """Prepare a corpus for training, or resume an earlier run, and print the row count after each stage."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir",
        help="a folder with the tables documents, benchmark and, if there are any, labels",
    )
    parser.add_argument("output", help="a folder for the result of each stage")
    arguments = parser.parse_args()
    spark = build_session()
    run(spark, arguments.data_dir, arguments.output)
    for name, _ in STAGES:
        print(
            f"{name:20}{spark.read.parquet(f'{arguments.output}/{name}').count():>16,}"
        )


def _wrap_row_in_struct(docs: DataFrame) -> DataFrame:
    """Select ``text`` and a ``row`` struct of all input columns, so that operators cannot overwrite them."""
    return docs.select("text", struct("*").alias("row"))


if __name__ == "__main__":
    main()
