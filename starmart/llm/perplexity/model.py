"""Score texts with a saved Kneser-Ney model, without a shuffle.

Texts are tokenised by splitting on ASCII whitespace, lowercasing A to Z and appending one end token. Words and
n-grams are identified by 64-bit hashes.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.core.rows import to_struct_array, per_text
from starmart.llm.core.shared_files import qualify_uri
from starmart.llm.core.sorting import unique_with_inverse
from starmart.llm.core.words import Words, hash_rows
from starmart.llm.perplexity.counts import downcast_unsigned
from starmart.llm.perplexity.hash_arrays import ShardedHashTable
from starmart.runtime import files

# Like word hashes, the start and end tokens differ in their high bits, so a single sort pass separates them.
START_HASH, END_HASH = 1 << 63, 2
# Id 0 is reserved for out-of-vocabulary words.
START_ID, FIRST_WORD_ID = 1, 2

# Below the highest order, an n-gram's row holds its adjusted count followed by statistics of its continuations:
# the sum of their counts, and how many of those counts are 1, 2, and 3 or more.
CONTEXT_ROW_WIDTH = 5

CHUNK_BYTES = 4 << 20
METADATA_FILE = "model.json"
SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


class Tokens:
    """A batch of texts flattened into one sequence, each as a start token, its words and an end token."""

    def __init__(self, texts: Sequence[bytes]):
        words = Words(texts)
        self.sizes = words.per_text + 2
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.hashes = np.full(self.sizes.sum(), END_HASH, np.uint64)
        self.hashes[self.starts] = START_HASH
        self.hashes[np.arange(len(words.text)) + 2 * words.text + 1] = words.hashes()
        self.predicted = self.hashes != START_HASH

    def look_up(
        self, vocabulary: ShardedHashTable
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the training count and id of each distinct word, and each token's index into those words."""
        words, inverse = unique_with_inverse(self.hashes)
        counts, ids = vocabulary.look_up(hash_rows([words])).T
        return (
            counts,
            downcast_unsigned(np.where(words == START_HASH, START_ID, ids)),
            inverse,
        )

    def ngrams(self, ids: np.ndarray, order: int) -> list[np.ndarray]:
        """Return the id columns of the n-gram ending at each token, left-padded with start tokens."""
        columns = [ids]
        while len(columns) < order:
            columns.insert(0, np.roll(columns[0], 1))
            columns[0][self.starts] = START_ID
        return columns


@dataclass(frozen=True)
class LanguageModel:
    """Metadata of a saved model: the location of its tables and its global statistics."""

    folder: str
    arrays: str
    order: int
    word_shards: int
    ngram_shards: int = 0
    n_tokens: int = 0
    n_distinct: int = 0
    # For each order, the discounts for counts of 0, 1, 2, and 3 or more.
    discounts: Sequence[Sequence[float]] = ()
    # Continuation statistics of the empty context, laid out like the last four values of a context row.
    unigram_totals: Sequence[int] = (0, 0, 0, 0)

    def describe(self) -> str:
        """Serialise the model to JSON for the metadata file."""
        return json.dumps(
            {name: value for name, value in asdict(self).items() if name != "folder"}
        )

    def table_uri(self, n: int) -> str:
        """Return the folder URI of the n-gram table, or of the vocabulary for n = 0."""
        return f"{self.folder}/{self.arrays}-{n}"

    def share(self, spark: SparkSession, n: int) -> None:
        """Distribute a table to each executor for memory-mapping, unless it is already on a mounted file system."""
        if not self.folder.startswith("file:"):
            spark.sparkContext.addFile(self.table_uri(n), recursive=True)

    def table(self, n: int) -> ShardedHashTable:
        """Open the shared n-gram table from within a task, or the vocabulary of word counts and ids for n = 0."""
        uri = self.table_uri(n)
        path = (
            fs.FileSystem.from_uri(uri)[1]
            if uri.startswith("file:")
            else SparkFiles.get(uri.rpartition("/")[2])
        )
        if n == 0:
            return ShardedHashTable(path, self.word_shards, 2)
        return ShardedHashTable(path, self.ngram_shards, self.row_width(n))

    def row_width(self, n: int) -> int:
        """Return the number of values stored per n-gram."""
        return 1 if n == self.order else CONTEXT_ROW_WIDTH


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the model that `train_language_model` saved to `folder`."""
    return LanguageModel(
        qualify_uri(spark, folder),
        **json.loads(files.read_text(spark, f"{folder}/{METADATA_FILE}")),
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `n_tokens`, `n_known` (tokens seen in training), `base_score`, `score` and `perplexity` per `doc_id`.

    `score` is the text's log10 probability, and `base_score` is the same under a unigram baseline with add-one
    smoothing. All out-of-vocabulary words are treated as one extra vocabulary entry. A null or empty text has
    only its end token. A model trained on an empty corpus assigns every text a probability of 1.
    """
    for n in range(model.order + 1):
        model.share(docs.sparkSession, n)
    scored = docs.select(
        "doc_id", per_text(_Scorer(model), SCORE_SCHEMA, CHUNK_BYTES).alias("scores")
    )
    return scored.select("doc_id", "scores.*").withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


class _Scorer:
    def __init__(self, model: LanguageModel):
        self._model = model

    @cached_property
    def _tables(self) -> list[ShardedHashTable]:
        return [self._model.table(n) for n in range(self._model.order + 1)]

    def __call__(self, texts: list[bytes]) -> pa.Array:
        model, tokens = self._model, Tokens(texts)
        counts, ids, inverse = tokens.look_up(self._tables[0])
        baseline_probabilities = (counts + 1.0) / (
            model.n_tokens + model.n_distinct + 1
        )
        unigrams = self._tables[1].look_up(hash_rows([ids])).take(inverse, axis=0)
        probabilities = self._probabilities(
            unigrams, tokens.ngrams(ids.take(inverse), model.order)
        )

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(np.where(tokens.predicted, values, 0), tokens.starts)

        return to_struct_array(
            n_tokens=tokens.sizes - 1,
            n_known=sum_per_text((counts > 0).take(inverse)),
            base_score=sum_per_text(np.log10(baseline_probabilities).take(inverse)),
            score=sum_per_text(np.log10(probabilities)),
        )

    def _probabilities(
        self, unigrams: np.ndarray, columns: list[np.ndarray]
    ) -> np.ndarray:
        """Interpolate from the uniform distribution upwards. Unseen contexts keep the lower-order estimate."""
        estimates = np.full(len(columns[0]), 1 / (self._model.n_distinct + 1))
        contexts = np.array([self._model.unigram_totals])
        for n, discounts in enumerate(map(np.array, self._model.discounts), start=1):
            backoff_mass = sum(
                contexts[:, count] * discounts[count] for count in (1, 2, 3)
            )
            # A token's context is the (n - 1)-gram ending at the previous position.
            totals = np.roll(contexts[:, 0], 1)
            backoff_mass = np.roll(backoff_mass, 1)
            rows = (
                unigrams if n == 1 else self._tables[n].look_up(hash_rows(columns[-n:]))
            )
            counts, contexts = rows[:, 0], rows[:, 1:]
            smoothed_counts = (
                counts - discounts[np.minimum(counts, 3)] + backoff_mass * estimates
            )
            np.divide(smoothed_counts, totals, out=estimates, where=totals > 0)
        return estimates
