"""Default configuration shared by the named queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.mixing import MixtureConfig
from starmart.llm.tables import read_corpus_table
from starmart.llm.weak.classifier import Classifier
from starmart.llm.weak.toxicity import train_toxicity_classifier

# Source weights cycle through 1, 2, 3 in source name order.
MIXTURE = MixtureConfig(
    weight=lambda _name, index: index % 3 + 1, budget=1.0, max_copies=3
)


def is_language_model_holdout() -> Column:
    """Return a predicate for the one-seventh of documents held out for unbiased perplexity evaluation."""
    return _in_fold(2, of=7)


def is_toxicity_holdout() -> Column:
    """Return a predicate for the one-fifth of documents whose labels are held out for classifier evaluation."""
    return _in_fold(0, of=5)


def build_toxicity_classifier(docs: DataFrame, data_dir: str) -> Classifier:
    """Train a toxicity classifier on the documents and the labels in `data_dir`, excluding holdout labels."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return train_toxicity_classifier(docs, labels.filter(~is_toxicity_holdout()))


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of `doc_id` assigns the row to the given fold. Null IDs belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
