"""Dense feature extraction for toxicity classification."""

import string
from collections.abc import Collection
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from partflow.llm.words import NOT_SPACE, SliceHasher, bytes_and_offsets, split_words

# Second-person words in English, German, French and Spanish.
SECOND_PERSON = (
    *("you", "your", "you're", "yours", "yourself", "u", "ur"),
    *("du", "dich", "dir", "dein", "deine"),
    *("tu", "toi", "ton", "vous", "votre"),
    *("tú", "usted", "ustedes", "vosotros", "eres"),
)
# Minimum toxic document rate for a learned term to count towards each tier.
TIERS = (0.5, 0.65, 0.8, 0.9)

# Terms are whole words plus prefixes of these byte lengths, which generalize to unseen inflections.
_STEM_BYTES = (4, 5, 7)
_PRIOR_DOCUMENTS = 2
# Detect digits or symbols inside a word and separator-delimited letters, then decode leetspeak.
_OBFUSCATION_PATTERN = r"[a-z][0-9@$!*#]+[a-z]|^(?:[a-z][._-]){2,}[a-z]$"
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")
_BYTE_CLASSES = (string.ascii_uppercase, string.punctuation, "!?")

# Lexicon features come first and can only raise the score. Style and length are unconstrained.
MONOTONE_CONSTRAINTS = np.array(
    [True] * (2 * (2 * len(TIERS) + 1) + 2) + [False] * (len(_BYTE_CLASSES) + 3)
)


class Lexicon(NamedTuple):
    """Sorted hashes of learned terms, their document counts, and a ``listed`` word blocklist."""

    terms: np.ndarray
    toxic: np.ndarray
    total: np.ndarray
    base_rate: float
    listed: Collection[str]

    def strengths(
        self, terms: np.ndarray, held_out_label: int | None = None
    ) -> np.ndarray:
        """Return each term's ``smoothed_toxic_rate``, or 0 for unknown or weak terms.

        If ``held_out_label`` is given, exclude one example with that label from the counts.
        """
        indices = pc.index_in(pa.array(terms.ravel()), pa.array(self.terms)).fill_null(
            -1
        )
        toxic, total = self.toxic, self.total
        if held_out_label is not None:
            toxic, total = toxic - held_out_label, total - 1
        rates = smoothed_toxic_rate(toxic, total, self.base_rate)
        rates = np.append(np.where((rates >= TIERS[0]) & (toxic > 1), rates, 0), 0)
        return rates[indices.to_numpy()].reshape(terms.shape)


def smoothed_toxic_rate(toxic_count, total_count, base_rate: float):
    """Return the toxic fraction of documents containing a term, smoothed towards ``base_rate``."""
    return (toxic_count + _PRIOR_DOCUMENTS * base_rate) / (
        total_count + _PRIOR_DOCUMENTS
    )


class TokenizedTexts:
    """A batch of texts split into normalized words, with their word and stem hashes."""

    def __init__(self, texts: pa.Array) -> None:
        self._texts = texts
        self._words = split_words(texts, NOT_SPACE)
        self._owners = self._words.owners()
        unique_words, self._places = self._words.distinct()
        unique_words = pc.utf8_lower(pc.ascii_trim(unique_words, string.punctuation))
        is_obfuscated = pc.match_substring_regex(unique_words, _OBFUSCATION_PATTERN)
        obfuscated = (
            unique_words.filter(is_obfuscated).cast(pa.large_binary()).to_pylist()
        )
        decoded = pa.array(
            [word.translate(_LEETSPEAK_TABLE, b"._-") for word in obfuscated],
            unique_words.type,
        )
        self._spellings = pc.replace_with_mask(unique_words, is_obfuscated, decoded)
        self._obfuscated = is_obfuscated.to_numpy(zero_copy_only=False)

        word_bytes, offsets = bytes_and_offsets(self._spellings)
        starts = offsets[:-1]
        ends = offsets[1:]
        hasher = SliceHasher(word_bytes)
        stem_hashes = (
            hasher(starts, np.minimum(starts + size, ends), size)
            for size in _STEM_BYTES
        )
        self._terms = np.array([hasher(starts, ends), *stem_hashes]).view(np.int64)

    def term_counts(self, labels: np.ndarray) -> pa.RecordBatch:
        """Return the ``total`` and ``toxic`` document counts for each term."""
        terms, term_ids = np.unique(self._terms, return_inverse=True)
        pairs = np.sort(term_ids[:, self._places] << 32 | self._owners, axis=None)
        term_ids, text_ids = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 2**32)
        toxic = np.bincount(term_ids[labels[text_ids] > 0], minlength=len(terms))
        return pa.record_batch(
            {"term": terms, "toxic": toxic, "total": np.bincount(term_ids)}
        )

    def features(
        self, lexicon: Lexicon, labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a feature matrix with one row per text.

        Pass ``labels`` for the examples the lexicon was trained on. Their features are then
        computed leave-one-out, which avoids leaking the target to the tree model.
        """
        if labels is None:
            term_scores = lexicon.strengths(self._terms)
            indices = self._places
        else:
            term_scores = np.hstack(
                [lexicon.strengths(self._terms, label) for label in (0, 1)]
            )
            indices = self._places + labels[self._owners] * len(self._spellings)
        word_scores = term_scores[0][indices]
        stem_scores = term_scores[1:].max(axis=0)[indices]
        is_listed = self._among(lexicon.listed)
        is_second_person = self._among(SECOND_PERSON)
        is_abusive = is_listed | (word_scores > 0) | (stem_scores > 0)
        columns = [
            *self._lexicon_evidence(word_scores),
            *self._lexicon_evidence(stem_scores),
            self._density(is_listed),
            self._proximity(
                np.flatnonzero(is_abusive), np.flatnonzero(is_second_person)
            ),
            *self._byte_rates(),
            self._density(is_second_person),
            self._density(self._obfuscated[self._places]),
            self._words.counts,
        ]
        return np.stack(columns, axis=1)

    def _lexicon_evidence(self, scores: np.ndarray) -> list[np.ndarray]:
        """Return each text's maximum score, plus hit density and distinct hit count per tier."""
        hits = np.flatnonzero(scores)
        columns = [self._greatest(hits, scores[hits])]
        for tier in TIERS:
            hits = hits[scores[hits] >= tier]
            text_ids = np.unique(self._owners[hits] << 32 | self._places[hits]) >> 32
            columns += [
                self._density(hits),
                np.bincount(text_ids, minlength=len(self._texts)),
            ]
        return columns

    def _proximity(self, hits: np.ndarray, pronouns: np.ndarray) -> np.ndarray:
        """Return the inverse of the minimum word distance from a hit to a second-person pronoun."""
        proximity = np.zeros(len(hits))
        for offset in (-1, 0) if len(pronouns) else ():
            nearest = pronouns.take(
                np.searchsorted(pronouns, hits) + offset, mode="clip"
            )
            same_text = self._owners[nearest] == self._owners[hits]
            proximity = np.maximum(
                proximity, same_text / np.maximum(np.abs(nearest - hits), 1)
            )
        return self._greatest(hits, proximity)

    def _byte_rates(self) -> list[np.ndarray]:
        """Return each text's fractions of uppercase, punctuation, and ``!`` or ``?`` bytes."""
        data, offsets = bytes_and_offsets(self._texts)
        raw, rates = data.tobytes(), []
        for byte_class in _BYTE_CLASSES:
            mask = raw.translate(bytes(chr(byte) in byte_class for byte in range(256)))
            hits = np.flatnonzero(np.frombuffer(mask, bool))
            rates.append(
                np.diff(np.searchsorted(hits, offsets))
                / np.maximum(np.diff(offsets), 1)
            )
        return rates

    def _among(self, words: Collection[str]) -> np.ndarray:
        mask = pc.is_in(self._spellings, pa.array(list(words), self._spellings.type))
        return mask.to_numpy(zero_copy_only=False)[self._places]

    def _density(self, selection: np.ndarray) -> np.ndarray:
        counts = np.bincount(self._owners[selection], minlength=len(self._texts))
        return counts / np.maximum(self._words.counts, 1)

    def _greatest(self, hits: np.ndarray, values: np.ndarray) -> np.ndarray:
        max_per_text = np.zeros(len(self._texts))
        np.maximum.at(max_per_text, self._owners[hits], values)
        return max_per_text
