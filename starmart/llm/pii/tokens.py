"""Tokenization, feature extraction and skip-edge construction for the CRF."""

from collections.abc import Sequence

import numpy as np

from starmart.llm.core.words import (
    ALPHANUMERIC,
    concat_with_offsets,
    find_sorted,
    hash_rows,
    hash_spans,
    find_true_runs,
)

# These characters do not split a token when they appear between letters or digits.
JOINERS = b"-._/@"
SEPARATORS = bytes(byte for byte in range(256) if not ALPHANUMERIC[byte])

SMALL = 1
CAPITAL = 2
DIGIT = 4
JOINER = 8
LEADS = 16
BYTE_CLASS_FLAGS = bytes(
    SMALL * (byte >= 0x80 or char.islower())
    + CAPITAL * char.isupper()
    + DIGIT * char.isdigit()
    + JOINER * (char in JOINERS)
    for byte, char in ((byte, bytes([byte])) for byte in range(256))
)
# Uppercase letters encoded as two bytes in UTF-8, including Latin, Greek and Cyrillic.
TWO_BYTE_UPPERCASE = [
    int.from_bytes(chr(code).encode())
    for code in range(0x80, 0x800)
    if chr(code).isupper()
]

LENGTH_CLASSES = np.searchsorted(
    [2, 3, 4, 5, 8, 11, 14, 20, 32], np.arange(33), side="right"
)
N_FORMS = 32
N_SHAPES = N_FORMS * (LENGTH_CLASSES[-1] + 1)
DELIMITERS = b" \n.,:=\"'()"
DELIMITER_CLASSES = np.array([DELIMITERS.find(byte) + 1 for byte in range(256)])
N_DELIMITER_CLASSES = len(DELIMITERS) + 1
N_LOOKS, LONG_NUMBER = 5, 6


def feature_cardinalities(vocabulary: np.ndarray) -> list[int]:
    """Return the number of possible values for each feature in `Tokens.features`."""
    return [
        N_SHAPES,
        N_FORMS,
        *[N_FORMS**2] * 2,
        *[N_DELIMITER_CLASSES * N_FORMS] * 2,
        *[(len(vocabulary) + 1) * N_LOOKS] * 5,
    ]


class Tokens:
    """Alphanumeric tokens of a batch of texts: `starts` and `ends` in `data`, `hashes`, and source `text` indices."""

    def __init__(self, texts: Sequence[bytes]):
        self.texts = texts
        self.data, self.offsets = concat_with_offsets(texts)
        self._bytes = np.frombuffer(self.data, np.uint8)
        byte_flags = np.frombuffer(self.data.translate(BYTE_CLASS_FLAGS), np.uint8)
        is_alnum = (byte_flags & JOINER - 1) > 0
        in_token = is_alnum.copy()
        in_token[1:-1] |= (byte_flags[1:-1] == JOINER) & is_alnum[:-2] & is_alnum[2:]
        self.starts, lengths = find_true_runs(in_token)
        self.ends = self.starts + lengths
        self.hashes = hash_spans(self.data.lower(), self.starts, lengths)
        self.text = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(self.starts, self.offsets))
        )

        # A token's form is a bitmask of the byte classes it contains, plus a flag for a leading capital.
        leading_bytes = (
            self._bytes[self.starts].astype(int) << 8 | self._bytes[self.starts + 1]
        )
        self._capitalised = (byte_flags[self.starts] == CAPITAL) | np.isin(
            leading_bytes, TWO_BYTE_UPPERCASE, kind="table"
        )
        self._forms = (
            np.bitwise_or.reduceat(byte_flags * in_token, self.starts)
            | (CAPITAL | LEADS) * self._capitalised
        )

    def features(self, vocabulary: np.ndarray) -> list[np.ndarray]:
        """Return per-token features: shape, neighbouring forms, preceding delimiters and context words."""
        word_ids = find_sorted(vocabulary, self.hashes) + 1
        forms = self._forms
        # Cross cue words with the token type, since a cue's effect differs between plain words, first and
        # subsequent capitalised words, and short and long numbers.
        lengths = self.ends - self.starts
        case_types = self._capitalised * (1 + self._neighbour(self._capitalised, -1))
        token_types = np.where(forms & DIGIT, 3 + (lengths >= LONG_NUMBER), case_types)
        prev_delimiter = self._neighbour(self._bytes[self.ends], -1, outside=ord("\n"))
        return [
            LENGTH_CLASSES[np.minimum(lengths, len(LENGTH_CLASSES) - 1)] * N_FORMS
            + forms,
            forms,
            *(self._neighbour(forms, offset) * N_FORMS + forms for offset in (-1, 1)),
            *(
                DELIMITER_CLASSES[delimiter] * N_FORMS + forms
                for delimiter in (prev_delimiter, self._bytes[self.starts - 1])
            ),
            *(
                self._neighbour(word_ids, offset) * N_LOOKS + token_types
                for offset in (-3, -2, -1, 1)
            ),
            word_ids * N_LOOKS + token_types,
        ]

    def skip_edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return edges from a token's first mention in a text to each later mention, ignoring case and joiners.

        Only tokens that start with a capital or contain a digit are linked. The star topology needs just one
        edge per mention and propagates evidence between any two mentions in two hops.
        """
        mentions = np.flatnonzero(
            (self._capitalised | (self._forms & DIGIT > 0))
            & (self.ends - self.starts > 2)
        )
        keys = self.hashes[mentions]
        with_joiner = np.flatnonzero(self._forms[mentions] & JOINER)
        spans = zip(
            self.starts[mentions[with_joiner]].tolist(),
            self.ends[mentions[with_joiner]].tolist(),
        )
        stripped, offsets = concat_with_offsets(
            [self.data[start:end].translate(None, SEPARATORS) for start, end in spans]
        )
        keys[with_joiner] = hash_spans(
            stripped.lower(), offsets[:-1], np.diff(offsets) - 1
        )
        _, first_indices, group_ids = np.unique(
            hash_rows([keys, self.text[mentions]]),
            return_index=True,
            return_inverse=True,
        )
        first_mentions = mentions[first_indices[group_ids]]
        return (
            first_mentions[first_mentions != mentions],
            mentions[first_mentions != mentions],
        )

    def overlapping(self, text_idx: int, start: int, end: int) -> slice:
        """Return the slice of tokens that overlap a byte span of the given text."""
        base = self.offsets[text_idx]
        return slice(
            np.searchsorted(self.ends, base + start, side="right"),
            np.searchsorted(self.starts, base + end),
        )

    def _neighbour(
        self, values: np.ndarray, offset: int, outside: int = 0
    ) -> np.ndarray:
        shifted = np.full(len(values), outside, values.dtype)
        dst = slice(None, -abs(offset))
        src = slice(abs(offset), None)
        if offset < 0:
            dst, src = src, dst
        shifted[dst] = np.where(self.text[dst] == self.text[src], values[src], outside)
        return shifted
