"""Dense feature extraction for toxicity classification, vectorized over batches of full texts.

A hit is a word that matches a lexicon. Hits are measured as rates rather than counts, since any
sufficiently long text contains some.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.llm.arrays import (
    distinct,
    offsets_to_parent_indices,
    lookup_indices,
    sums,
)
from tillwatch.llm.words import TokenizedTexts, split_words

# Seed list of common English insults for when labels are scarce. Training adds terms in any language.
INSULTS = """
    asshole bastard bitch clown coward creep cretin disgusting dumb dumbass filth fool freak fuck
    garbage idiot imbecile jerk liar loser moron pathetic scum scumbag shit stupid trash ugly
    useless vile worthless
""".split()

# Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON_PRONOUNS = """
    you your yours yourself you're tu toi ton vous votre du dich dir dein deine ihr euch tú ti
    usted ustedes vosotros
""".split()

# Characters substituted for letters in obfuscated words.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "!": "i",
    "$": "s",
    "@": "a",
}

STEM_LENGTH = 5
PROXIMITY_WINDOW = 5

# A burst is at least BURST_HITS hits within a window of BURST_WORDS words.
BURST_HITS, BURST_WORDS = 4, 50

FEATURE_NAMES = (
    "log_words",
    "insult_density",
    "word_density",
    "stem_density",
    "hit_density",
    "distinct_hit_density",
    "weighted_density",
    "densest_burst",
    "second_person_rate",
    "addressed_hit_density",
    "second_person_closeness",
    "capital_rate",
    "shouted_word_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "obfuscated_hit_density",
)


@dataclass(frozen=True)
class Lexicon:
    """Normalized words and hyphen-suffixed stems, each with its fraction of toxic documents."""

    terms: list[str]
    shares: np.ndarray

    def look_up(self, terms: pa.Array) -> np.ndarray:
        """Return each term's toxic fraction, or 0 if the term is not in the lexicon."""
        return np.append(self.shares, 0.0)[
            lookup_indices(terms, pa.array(self.terms, pa.string()))
        ]


def normalize_words(vocabulary: pa.Array) -> pa.Array:
    """Normalize case, leetspeak and punctuation: ``Id10t!`` and ``i.d.i.o.t`` become ``idiot``."""
    normalized = pc.utf8_rtrim(pc.utf8_lower(vocabulary), "!?.,")
    for symbol, letter in LEETSPEAK_MAP.items():
        normalized = pc.replace_substring(normalized, symbol, letter)
    has_non_alpha = pc.invert(pc.utf8_is_alpha(normalized))
    letters_only = pc.replace_substring_regex(
        normalized.filter(has_non_alpha), r"[^\pL\pM]+", ""
    )
    return pc.replace_with_mask(normalized, has_non_alpha, letters_only).cast(
        pa.string()
    )


def extract_stems(normalized_words: pa.Array) -> pa.Array:
    """Return each word's prefix plus a hyphen, as a stem shared by inflections and compounds."""
    return pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(normalized_words, 0, STEM_LENGTH), "", "-"
    )


def extract_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one feature row per text, in ``FEATURE_NAMES`` order. Texts with no words get zeros."""
    words = split_words(texts, lower=False)
    vocabulary = words.vocabulary
    normalized = normalize_words(words.vocabulary)

    def sum_per_text(vocab_values) -> np.ndarray:
        return sums(np.asarray(vocab_values)[words.codes], words.offsets)

    def match_words(word_list: list[str]) -> np.ndarray:
        return lookup_indices(normalized, normalize_words(pa.array(word_list))) >= 0

    is_insult = match_words(INSULTS)
    is_second_person = match_words(SECOND_PERSON_PRONOUNS)
    word_scores = lexicon.look_up(normalized)
    stem_scores = lexicon.look_up(extract_stems(normalized))
    hit_weights = np.maximum(is_insult, np.maximum(word_scores, stem_scores))
    is_hit = hit_weights > 0
    is_obfuscated = np.asarray(
        pc.match_substring_regex(vocabulary, r"\pL[0-9!$@*#._]+\pL")
    )
    word_lengths = np.asarray(pc.utf8_length(vocabulary))
    num_words = np.maximum(np.diff(words.offsets), 1)
    num_chars = np.maximum(sum_per_text(word_lengths), 1)

    features = {
        "log_words": np.log(num_words),
        "insult_density": sum_per_text(is_insult) / num_words,
        "word_density": sum_per_text(word_scores > 0) / num_words,
        "stem_density": sum_per_text(stem_scores > 0) / num_words,
        "hit_density": sum_per_text(is_hit) / num_words,
        "weighted_density": sum_per_text(hit_weights) / num_words,
        "second_person_rate": sum_per_text(is_second_person) / num_words,
        "capital_rate": sum_per_text(pc.count_substring_regex(vocabulary, r"\p{Lu}"))
        / num_chars,
        "shouted_word_rate": sum_per_text(
            np.asarray(pc.utf8_is_upper(vocabulary)) & (word_lengths > 2)
        )
        / num_words,
        "punctuation_rate": sum_per_text(
            pc.count_substring_regex(vocabulary, r"[\pP\pS]")
        )
        / num_chars,
        "exclamation_rate": sum_per_text(pc.count_substring(vocabulary, "!"))
        / num_words,
        "obfuscation_rate": sum_per_text(is_obfuscated) / num_words,
        "obfuscated_hit_density": sum_per_text(is_obfuscated & is_hit) / num_words,
        **_positional_features(words, is_hit, is_second_person),
    }
    return np.column_stack([features[name] for name in FEATURE_NAMES])


def _positional_features(
    words: TokenizedTexts, is_hit: np.ndarray, is_second_person: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute features for hit diversity, burstiness and proximity to second-person pronouns."""
    num_texts = len(words.offsets) - 1
    parent_indices = offsets_to_parent_indices(words.offsets)
    hit_positions = np.flatnonzero(is_hit[words.codes])
    text_indices = parent_indices[hit_positions]
    hit_codes = words.codes[hit_positions]

    def compute_density(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, num_texts) / np.maximum(
            np.diff(words.offsets), 1
        )

    pronoun_positions = np.concatenate(
        ([-1], np.flatnonzero(is_second_person[words.codes]), [len(parent_indices)])
    )
    next_indices = np.searchsorted(pronoun_positions, hit_positions)
    prev_pronoun = pronoun_positions[next_indices - 1]
    next_pronoun = pronoun_positions[next_indices]
    distance = np.minimum(
        np.where(
            prev_pronoun >= words.offsets[text_indices],
            hit_positions - prev_pronoun,
            np.inf,
        ),
        np.where(
            next_pronoun < words.offsets[text_indices + 1],
            next_pronoun - hit_positions,
            np.inf,
        ),
    )
    window_ends = np.minimum(
        hit_positions + BURST_WORDS, words.offsets[text_indices + 1]
    )
    hits_per_window = np.searchsorted(hit_positions, window_ends) - np.arange(
        len(hit_positions)
    )
    max_burst_hits = np.zeros(num_texts)
    np.maximum.at(
        max_burst_hits, text_indices, hits_per_window * (hits_per_window >= BURST_HITS)
    )
    return {
        "distinct_hit_density": compute_density(
            distinct(text_indices << 32 | hit_codes) >> 32
        ),
        "densest_burst": max_burst_hits / BURST_WORDS,
        "addressed_hit_density": compute_density(
            text_indices[distance <= PROXIMITY_WINDOW]
        ),
        "second_person_closeness": compute_density(
            text_indices, 1 / np.maximum(distance, 1)
        ),
    }
