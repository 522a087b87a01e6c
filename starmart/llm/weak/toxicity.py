"""A toxicity classifier trained on lexicon- and pattern-based labelling functions. Label 1 means toxic."""

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.core.rows import deduplicate_by_key, stepwise
from starmart.llm.core.words import ALPHANUMERIC, Words
from starmart.llm.weak.classifier import Classifier, RuleOutput, train_classifier
from starmart.llm.weak.lexicon import Lexicon, learn_lexicon

# Seed lexicons of abusive terms, and of the pronouns that direct them at the reader.
INSULTS = "bastard* cretin* dimwit* dumbass* halfwit* idiot* imbecile* jerk loser losers moron* scum scumbag* stupid"
DEROGATORY_TERMS = """
    clown clowns disgusting dumb filthy freak garbage pathetic repulsive trash ugly useless vermin vile worthless
"""
PROFANITY = "asshole* bitch* bullshit crap dickhead* fuck* motherfuck* prick shit shithead* shitty wanker*"
FOREIGN_INSULTS = """
    abruti* connard* crétin* salaud* arschloch* dummkopf* trottel vollidiot* estúpid* gilipollas imbécil*
"""
THREAT_VERBS = "beat destroy hate hurt kill punch shoot stab strangle"
SECOND_PERSON_PRONOUNS = "you your yourself"

MASKED_PROFANITY_PATTERN = re.compile(
    rb"\*(?:(?<=\bf\*)[*c]k|(?<=\bsh\*)t|(?<=\bb\*)tch|(?<=\ba\*)\*hole)"
)

# Term density thresholds as fractions of a text's word count, from an isolated mention to sustained abuse.
DENSITY_THRESHOLDS = np.array([0, 0.001, 0.002, 0.003, 0.005, 0.007, 0.01, 0.02])
PASSING, DENSE = 0.002, 0.006
MAX_WORD_DISTANCE = 3


class ToxicityRules:
    """Toxicity labelling functions. They overlap by design, and the label model estimates each one's accuracy."""

    voters = {
        "abuse_is_dense": 1,
        "abuse_is_repeated": 1,
        "insult": 1,
        "repeated_contempt": 1,
        "profanity": 1,
        "foreign_insult": 1,
        "learned_term": 1,
        "learned_terms_are_dense": 1,
        "aimed_at_reader": 1,
        "threat": 1,
        "exclaimed_abuse": 1,
        "masked_swearing": 1,
        "nothing_abusive": 0,
        "passing_mention_at_most": 0,
    }

    def __init__(self, learned_lexicon: Lexicon):
        self.learned = learned_lexicon
        seed_lists = (
            INSULTS,
            DEROGATORY_TERMS,
            PROFANITY,
            FOREIGN_INSULTS,
            THREAT_VERBS,
            SECOND_PERSON_PRONOUNS,
        )
        self._lists = [Lexicon(terms.split()) for terms in seed_lists]

    def read(self, texts: list[bytes]) -> RuleOutput:
        """Apply all labelling functions to a batch of texts."""
        words = Words(texts, ALPHANUMERIC)
        hashes = words.hashes()
        n_words = np.maximum(words.per_text, 1)
        *category_masks, is_threat_verb, is_second_person = (
            lexicon.matches(words, hashes) for lexicon in (self.learned, *self._lists)
        )
        is_abusive = np.any(category_masks, axis=0)
        n_learned, n_insults, n_derogatory, n_profanity, n_foreign = map(
            words.count, category_masks
        )
        n_targeted = _count_proximity_matches(
            words, is_second_person, is_abusive, MAX_WORD_DISTANCE
        )
        n_threats = _count_proximity_matches(words, is_threat_verb, is_second_person, 1)
        masked_offsets = [
            match.start() for match in MASKED_PROFANITY_PATTERN.finditer(words.lowered)
        ]
        n_masked = np.diff(np.searchsorted(masked_offsets, words.offsets))
        precedes_exclamation = np.frombuffer(words.data, np.uint8)[
            words.starts + words.lengths
        ] == ord("!")
        n_abusive = words.count(is_abusive) + n_threats + n_masked
        votes = {
            "abuse_is_dense": n_abusive >= DENSE * n_words,
            "abuse_is_repeated": (n_abusive >= 2) & (n_abusive >= PASSING * n_words),
            "insult": n_insults > 0,
            "repeated_contempt": n_derogatory >= 2,
            "profanity": n_profanity > 0,
            "foreign_insult": n_foreign > 0,
            "learned_term": n_learned > 0,
            "learned_terms_are_dense": n_learned >= DENSE * n_words,
            "aimed_at_reader": n_targeted > 0,
            "threat": n_threats > 0,
            "exclaimed_abuse": words.count(is_abusive & precedes_exclamation) > 0,
            "masked_swearing": n_masked > 0,
            "nothing_abusive": n_abusive == 0,
            "passing_mention_at_most": n_abusive < PASSING * n_words,
        }
        counts = np.column_stack(
            [
                n_abusive,
                n_learned,
                n_insults,
                n_derogatory,
                n_profanity,
                n_foreign,
                n_targeted + n_threats + n_masked,
            ]
        )
        density_flags = (counts / n_words[:, None])[:, :, None] > DENSITY_THRESHOLDS
        return RuleOutput(
            words,
            hashes,
            votes,
            np.hstack([density_flags.reshape(len(texts), -1), counts >= 2]).astype(
                float
            ),
        )


def train_toxicity_classifier(
    docs: DataFrame, labels: DataFrame | None = None, max_examples: int = 8000
) -> Classifier:
    """Train a classifier from the votes on all documents and optional `labels` (`toxic` 0 or 1 for some `doc_id`s).

    Labels anchor the label model and are used to learn abusive terms in languages that the seed lexicons do not
    cover. Null labels are ignored, and conflicting labels resolve to toxic. `max_examples` caps both the labelled
    texts used to learn those terms and the texts used to fit the linear classifier.
    """
    if labels is None:
        return train_classifier(
            docs, ToxicityRules(Lexicon([])), max_examples, correlated=True
        )
    with stepwise(docs.sparkSession, "toxicity") as workspace:
        valid_labels_df = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        doc_id = F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id")
        known_labels_df = workspace.save(
            valid_labels_df.groupBy(doc_id).agg(
                F.max(F.col("toxic").cast("int")).alias("label")
            )
        )
        sample_df = F.broadcast(
            known_labels_df.orderBy(F.xxhash64("doc_id")).limit(max_examples)
        )
        texts_df = docs.select(
            "doc_id", F.xxhash64("text").alias("digest"), "text"
        ).join(sample_df, "doc_id")
        labelled_df = (
            deduplicate_by_key(texts_df, "doc_id")
            .groupBy("text")
            .agg(F.max("label").alias("label"))
        )
        rules = ToxicityRules(learn_lexicon(workspace.save(labelled_df), workspace))
        return train_classifier(
            docs, rules, max_examples, correlated=True, known=known_labels_df
        )


def drop_toxic(
    docs: DataFrame, classifier: Classifier, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose toxicity score is below the threshold. Null or empty texts count as non-abusive."""
    return docs.filter(classifier.score() < threshold)


def _count_proximity_matches(
    words: Words, first_mask: np.ndarray, second_mask: np.ndarray, max_distance: int
) -> np.ndarray:
    """Count, per text, the `first_mask` words followed by a `second_mask` word within `max_distance` positions."""
    is_followed = np.zeros(len(first_mask), bool)
    for distance in range(1, max_distance + 1):
        is_followed[:-distance] |= second_mask[distance:] & (
            words.text[distance:] == words.text[:-distance]
        )
    return words.count(first_mask & is_followed)
