"""A text quality classifier trained only on heuristic labelling functions. Label 1 means usable prose."""

import numpy as np
from pyspark.sql import DataFrame

from starmart.llm.core.words import Words, hash_rows
from starmart.llm.weak.classifier import Classifier, RuleOutput, train_classifier
from starmart.llm.weak.lexicon import Lexicon

# The most common stop words in English, German, French and Spanish.
STOP_WORDS = """
    a and are as at be by for from in is it of on that the this to was with
    auf das den der die ein eine für ist mit nicht sich und von zu
    au dans de des du en est et la le les par pour que sur un une
    con del el es las lo los no para por se una y
"""

# `bytes.translate` tables that each flag one character class. Non-ASCII bytes count as lowercase letters.
IS_UPPERCASE = bytes(bytes([byte]).isupper() for byte in range(256))
IS_LETTER = bytes(byte >= 0x80 or bytes([byte]).isalpha() for byte in range(256))
IS_SYMBOL = bytes(byte in rb"#$%&*+<=>@[\]^_`{|}~" for byte in range(256))
SENTENCE_ENDS = list(b".?!\"')")

# Ratios are also binarised at these thresholds, so the classifier can learn its own cutoffs.
RATIO_THRESHOLDS = np.array([0.03, 0.1, 0.25, 0.5])
MIN_WORDS_TO_VOTE = 30


class QualityRules:
    """Quality labelling functions. Several cover each defect, so their agreement indicates each one's accuracy."""

    voters = {
        "many_symbols": 0,
        "words_with_symbols": 0,
        "words_without_letters": 0,
        "few_letters": 0,
        "few_plain_words": 0,
        "mostly_capitals": 0,
        "shouted_words": 0,
        "many_exclamations": 0,
        "stutters": 0,
        "few_distinct_words": 0,
        "repeated_pairs": 0,
        "repeated_triples": 0,
        "no_function_words": 0,
        "unfinished_lines": 0,
        "very_short": 0,
        "plain_and_varied": 1,
        "fluent": 1,
        "whole_sentences": 1,
    }

    def __init__(self):
        self._function_words = Lexicon(STOP_WORDS.split())

    def read(self, texts: list[bytes]) -> RuleOutput:
        """Apply all labelling functions to a batch of texts."""
        words = Words(texts)
        hashes = words.hashes()
        is_long = words.per_text >= MIN_WORDS_TO_VOTE
        ratios = {**_character_ratios(words), **_repetition_ratios(words, hashes)}
        ratios["function_words"] = _safe_ratio(
            words.count(self._function_words.matches(words, hashes)), words.per_text
        )
        is_plain = ratios["odd_words"] < 0.15
        is_varied = ratios["repeated_pairs"] < 0.4
        votes = {
            "many_symbols": ratios["symbols"] > 0.05,
            "words_with_symbols": ratios["words_with_symbols"] > 0.2,
            "words_without_letters": ratios["words_without_letters"] > 0.25,
            "few_letters": ratios["not_letters"] > 0.2,
            "few_plain_words": ratios["odd_words"] > 0.35,
            "mostly_capitals": ratios["capitals"] > 0.4,
            "shouted_words": ratios["shouted_words"] > 0.3,
            "many_exclamations": ratios["exclamations"] > 0.2,
            "stutters": ratios["stutters"] > 0.2,
            "few_distinct_words": ratios["repeated_words"] > 0.8,
            "repeated_pairs": ratios["repeated_pairs"] > 0.5,
            "repeated_triples": ratios["repeated_triples"] > 0.35,
            "no_function_words": is_long & (ratios["function_words"] < 0.03),
            "unfinished_lines": ratios["unfinished_lines"] > 0.5,
            "very_short": words.per_text < 3,
            "plain_and_varied": is_plain
            & is_varied
            & (ratios["stutters"] < 0.1)
            & (words.per_text >= 3),
            "fluent": is_long
            & (ratios["function_words"] > 0.1)
            & (ratios["repeated_triples"] < 0.2)
            & is_plain,
            "whole_sentences": (ratios["unfinished_lines"] < 0.1)
            & (ratios["symbols"] < 0.01)
            & is_varied,
        }
        features = np.column_stack(list(ratios.values()))
        return RuleOutput(
            words,
            hashes,
            votes,
            np.hstack(
                [
                    features,
                    (features[:, :, None] > RATIO_THRESHOLDS).reshape(len(texts), -1),
                ]
            ),
        )


def train_quality_classifier(docs: DataFrame, max_examples: int = 8000) -> Classifier:
    """Train a classifier from the labelling functions' votes on all documents, without ground-truth labels.

    The linear scorer is fitted on at most `max_examples` texts. Null or empty texts have no letters, plain
    words or complete lines, so the labelling functions vote them low quality.
    """
    return train_classifier(docs, QualityRules(), max_examples, correlated=False)


def drop_low_quality(
    docs: DataFrame, classifier: Classifier, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose quality score is at or above the threshold."""
    return docs.filter(classifier.score() >= threshold)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _character_ratios(words: Words) -> dict[str, np.ndarray]:
    def count_per_word(char_class: bytes) -> np.ndarray:
        cumulative = np.cumsum(
            np.frombuffer(words.data.translate(char_class), np.uint8), dtype=np.int32
        )
        return np.diff(cumulative[ends], prepend=0)

    def byte_ratio(counts: np.ndarray) -> np.ndarray:
        return _safe_ratio(np.bincount(words.text, counts, len(n_bytes)), n_bytes)

    def word_ratio(mask: np.ndarray) -> np.ndarray:
        return _safe_ratio(words.count(mask), words.per_text)

    data = np.frombuffer(words.data, np.uint8)
    ends = words.starts + words.lengths
    n_bytes = np.bincount(words.text, words.lengths, len(words.per_text))
    n_letters, n_uppercase, n_symbols = map(
        count_per_word, (IS_LETTER, IS_UPPERCASE, IS_SYMBOL)
    )
    ends_line = (data[ends] == ord("\n")) | (data[ends] == ord("\r"))
    n_complete_lines = words.count(ends_line & np.isin(data[ends - 1], SENTENCE_ENDS))
    return {
        "symbols": byte_ratio(n_symbols),
        "capitals": byte_ratio(n_uppercase),
        "not_letters": 1 - byte_ratio(n_letters),
        "words_with_symbols": word_ratio(n_symbols > 0),
        "words_without_letters": 1 - word_ratio(n_letters > 0),
        "odd_words": 1
        - word_ratio(
            (n_letters > 0) & (n_letters + 1 >= words.lengths) & (n_uppercase <= 1)
        ),
        "shouted_words": word_ratio(n_uppercase > 1),
        "exclamations": word_ratio(data[ends - 1] == ord("!")),
        "unfinished_lines": 1 - _safe_ratio(n_complete_lines, words.count(ends_line)),
    }


def _repetition_ratios(words: Words, hashes: np.ndarray) -> dict[str, np.ndarray]:
    """Return per-text ratios of consecutive duplicate words and of repeated unigrams, bigrams and trigrams."""
    repeats_previous = (hashes[1:] == hashes[:-1]) & (words.text[1:] == words.text[:-1])
    ratios = {
        "stutters": _safe_ratio(
            words.count(np.flatnonzero(repeats_previous)), words.per_text
        )
    }
    text_id_bits = len(words.per_text).bit_length()
    for n, name in enumerate(
        ("repeated_words", "repeated_pairs", "repeated_triples"), start=1
    ):
        n_ngrams = max(len(hashes) - n + 1, 0)
        text_ids = words.text[:n_ngrams]
        ngrams = hash_rows(
            [hashes[offset : offset + n_ngrams] for offset in range(n)]
        ) << text_id_bits | text_ids.astype(np.uint64)
        ngrams = np.sort(ngrams[text_ids == words.text[n - 1 :]])
        repeat_text_ids = (
            ngrams[1:][ngrams[1:] == ngrams[:-1]] & (1 << text_id_bits) - 1
        ).astype(int)
        ratios[name] = _safe_ratio(
            np.bincount(repeat_text_ids, minlength=len(words.per_text)), words.per_text
        )
    return ratios
