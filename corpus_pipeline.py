"""Build a training mix from raw documents: filter, deduplicate, decontaminate, mask and mix.

Each stage takes the session, the previous stage's output, and the data directory containing the
labelled documents and the benchmark. Null, empty and very long texts, null and duplicate ids,
extra columns and empty tables are accepted; see each operator for how they are handled.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm.decontamination import drop_contaminated
from ledgerflow.llm.mixing import mix_sources
from ledgerflow.llm.pii.detection import fit_span_classifier, mask_personal_data
from ledgerflow.llm.quality_rules import drop_low_quality
from ledgerflow.llm.queries import fit_quality_model, read_table
from ledgerflow.llm.rows import store
from ledgerflow.llm.simhash import drop_near_duplicates


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, repetitive or classified as low quality."""
    return drop_low_quality(docs, fit_quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row that contains a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. All rows are kept, and rows without PII are unchanged."""
    return mask_personal_data(docs, fit_span_classifier(docs), length_col="n_chars")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy, in reading order. Texts without words are excluded."""
    return mix_sources(docs).documents()


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii", mask),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output", help="where to write the mix, as a new Parquet table")
    options = parser.parse_args()
    builder = SparkSession.builder.appName("corpus-pipeline").config(
        "spark.ui.enabled", False
    )
    run(builder.getOrCreate(), options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
