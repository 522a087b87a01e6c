"""Build a training mix from raw documents: `python corpus_pipeline.py data/ out/`.

Each stage takes the output of the previous stage and preserves its schema. Null and empty texts are treated
as a single near-duplicate cluster, from which one row is kept. Other columns pass through unchanged, and
empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.decontamination import drop_contaminated
from starmart.llm.mixing import mix_sources
from starmart.llm.near_duplicates import drop_near_duplicates
from starmart.llm.pii.detection import redact
from starmart.llm.presets import MIXTURE, build_toxicity_classifier
from starmart.llm.tables import read_corpus_table
from starmart.llm.weak.toxicity import drop_toxic
from starmart.runtime.output import write_and_reload
from starmart.runtime.scratch import materialize
from starmart.runtime.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on these documents and the labels in `sf_dir`, and drop the rows it flags."""
    return drop_toxic(docs, build_toxicity_classifier(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each SimHash cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and recompute `n_chars`. No rows are dropped."""
    return redact(docs, length_column="n_chars")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the source weights. Each document appears zero to three times."""
    return mix_sources(docs, MIXTURE)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", mask_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    options = parser.parse_args()
    write_and_reload(
        run(build_session("corpus-pipeline"), options.data_dir),
        options.output,
        "training_mix",
    )
