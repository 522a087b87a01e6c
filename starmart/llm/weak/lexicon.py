"""Match lexicons of words and stems against texts, and learn lexicons from labelled texts."""

import math
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.core.words import Words, concat_with_offsets, find_sorted, hash_spans
from starmart.operators.joins import semi_join_skewed
from starmart.runtime.scratch import Workspace

WORD_PATTERN = r"[a-zA-Z0-9\P{ASCII}]+"
STEM_LENGTHS = range(3, 9)

# A term counts as frequent in a text if it makes up at least this fraction of the text's words.
MIN_TERM_DENSITY = 0.005
# A learned term needs this many positive texts, and a log-likelihood ratio unlikely to be reached by chance.
MIN_TEXTS, MIN_EVIDENCE = 3, 10.0


class Lexicon:
    """A set of words and stems (ending in `*`). ASCII letters match in any case, others as given or capitalised."""

    def __init__(self, terms: Iterable[str]):
        self.terms = list(terms)
        forms = {
            form.encode().lower()
            for term in self.terms
            for form in (term, term.capitalize(), term.upper())
        }
        stems = [form[:-1] for form in forms if form.endswith(b"*")]
        self._words = _hash_terms([form for form in forms if not form.endswith(b"*")])
        self._stems = _hash_terms(stems)
        self._stem_lengths = sorted({len(stem) for stem in stems})
        self._starts_stem = np.isin(np.arange(256), [stem[0] for stem in stems])

    def matches(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the words, given their hashes, that are in the lexicon or start with one of its stems."""
        is_match = _is_in_sorted(self._words, hashes)
        candidates = np.flatnonzero(
            self._starts_stem[np.frombuffer(words.lowered, np.uint8)[words.starts]]
        )
        for length in self._stem_lengths:
            candidates = candidates[words.lengths[candidates] >= length]
            prefix_hashes = hash_spans(
                words.lowered,
                words.starts[candidates],
                np.full(len(candidates), length),
            )
            is_match[candidates[_is_in_sorted(self._stems, prefix_hashes)]] = True
        return is_match


def learn_lexicon(labelled_df: DataFrame, workspace: Workspace) -> Lexicon:
    """Learn the words and stems that are frequent in texts with `label` 1 but not in the others.

    The input must be bounded in size. Terms are selected greedily, each scored on the texts that no earlier term
    covers. This excludes words that merely co-occur with a predictive term, even in a heavily duplicated text.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)
    tokenized_df = labelled_df.select(
        F.xxhash64("text").alias("example"), "label", words.alias("words")
    )
    tokens_df = tokenized_df.select(
        "example",
        "label",
        F.size("words").alias("n_words"),
        F.explode("words").alias("word"),
    )
    stems = (
        F.when(F.length("word") >= n, F.concat(F.left("word", F.lit(n)), F.lit("*")))
        for n in STEM_LENGTHS
    )
    tokens_df = (
        tokens_df.groupBy(*tokens_df.columns)
        .count()
        .withColumn("term", F.explode(F.array("word", *stems)))
    )
    term_counts_df = (
        tokens_df.dropna(subset="term")
        .groupBy("example", "label", "n_words", "term")
        .agg(F.sum("count").alias("n"))
    )
    frequent_df = workspace.save(
        term_counts_df.filter(F.col("n") >= MIN_TERM_DENSITY * F.col("n_words"))
    )

    term_stats_df = frequent_df.groupBy("term").agg(
        F.sum("label").alias("positive"), F.count("*").alias("n_texts")
    )
    candidates_df = workspace.save(
        term_stats_df.filter(f"positive >= {MIN_TEXTS} AND 2 * positive > n_texts")
    )
    postings = (
        semi_join_skewed(frequent_df, candidates_df, "term")
        .select("term", "example", "label", "n")
        .toArrow()
    )
    n_texts, n_positive = labelled_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    terms = postings["term"].combine_chunks().dictionary_encode()
    columns = terms.indices.to_numpy(), *(
        postings[name].to_numpy() for name in ("example", "label", "n")
    )
    return Lexicon(
        _greedy_set_cover(
            terms.dictionary.to_pylist(), np.array(columns), n_texts, n_positive
        )
    )


def _greedy_set_cover(
    terms: list[str], postings: np.ndarray, n_texts: int, n_positive: int
) -> list[str]:
    selected = []
    specificity = [(len(term.rstrip("*")), not term.endswith("*")) for term in terms]
    while postings.size and 0 < n_positive < n_texts:
        term_ids, example_ids, labels, term_freqs = postings
        doc_freqs, pos_doc_freqs, pos_term_freqs = (
            np.bincount(term_ids, weights, len(terms))
            for weights in (None, labels, labels * term_freqs)
        )
        # Break ties by term frequency in positive texts, then by specificity.
        scores = [
            _log_likelihood_ratio(*counts, n_positive / n_texts)
            for counts in zip(pos_doc_freqs, doc_freqs)
        ]
        best_score, *_, best_id = max(
            zip(scores, pos_term_freqs, specificity, terms, range(len(terms)))
        )
        if best_score < MIN_EVIDENCE:
            break
        selected.append(terms[best_id])
        covered = example_ids[(term_ids == best_id) & (labels == 1)]
        postings = postings[:, ~np.isin(example_ids, covered)]
        n_texts, n_positive = n_texts - len(covered), n_positive - len(covered)
    return selected


def _log_likelihood_ratio(n_positive: float, n_texts: float, base_rate: float) -> float:
    if n_positive < MIN_TEXTS or n_positive <= max(base_rate, 0.5) * n_texts:
        return 0.0
    outcomes = (n_positive, base_rate), (n_texts - n_positive, 1 - base_rate)
    return sum(n * math.log(n / n_texts / rate) for n, rate in outcomes if n)


def _hash_terms(terms: list[bytes]) -> np.ndarray:
    data, offsets = concat_with_offsets(terms)
    return np.sort(hash_spans(data, offsets[:-1], np.diff(offsets) - 1))


def _is_in_sorted(sorted_hashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a membership mask. A lookup table on the low 16 bits rejects nearly all hashes before the search."""
    prefilter = np.zeros(1 << 16, bool)
    prefilter[sorted_hashes.astype(np.uint16)] = True
    found = prefilter[hashes.astype(np.uint16)]
    found[found] = find_sorted(sorted_hashes, hashes[found]) >= 0
    return found
