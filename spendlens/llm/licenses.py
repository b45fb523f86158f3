"""Licence scanning with a positional index of rare terms.

Each template is indexed by its pivot: the key phrase term with the highest inverse document frequency (IDF) across
templates. A text cannot match without the pivot, so only its occurrences are checked. Each occurrence gives a
candidate alignment of the template in the text. The template's other terms are intersected with the text's postings
by relative position, and the key phrases must match exactly. No shuffle is required.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spendlens.llm.core.arrays import HashIndex
from spendlens.llm.core.tasks import Columns, add_computed_columns
from spendlens.llm.core.words import TokenizedTexts, alphanumeric, split_words
from spendlens.llm.license_templates import BASE_PHRASES, NOTICES, Template

_MATCHES_TYPE = "array<struct<label: string, word: bigint, score: double>>"
_SCHEMA = f"n_words bigint, phrases {_MATCHES_TYPE}, notices {_MATCHES_TYPE}"


def _hash_words(text: str) -> list[int]:
    return split_words(pa.array([text]), alphanumeric).hashes().tolist()


class _IndexedTemplate(NamedTuple):
    """A template encoded as term ids, with its key phrase spans and the position of its pivot term."""

    label: str
    terms: np.ndarray
    key_phrases: list[range]
    pivot: int


class _Postings:
    """Positional postings lists for the indexed terms in a batch of texts."""

    def __init__(self, positions: np.ndarray, terms: np.ndarray, vocabulary_size: int):
        sort_idx = np.argsort(terms, kind="stable")
        self._positions = positions[sort_idx]
        self._offsets = np.searchsorted(terms[sort_idx], np.arange(vocabulary_size + 1))

    def of(self, term: int) -> np.ndarray:
        """Return the positions of a term in ascending order."""
        return self._positions[self._offsets[term] : self._offsets[term + 1]]

    def of_phrase(self, terms: np.ndarray) -> np.ndarray:
        """Return the start positions of exact phrase matches in ascending order."""
        starts = self.of(terms[0])
        for offset, term in enumerate(terms[1:], 1):
            starts = starts[
                _any_between(self.of(term), starts + offset, starts + offset)
            ]
        return starts


def _any_between(
    positions: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    return np.searchsorted(positions, highs, "right") > np.searchsorted(positions, lows)


class TemplateIndex:
    """An index of templates, keyed by the rarest term in their key phrases.

    Args:
        templates: The templates to match.
        drift: The maximum distance, in words, of a term from its expected position. Allows insertions and deletions.
        min_score: The minimum IDF-weighted fraction of a template's words that must match.
    """

    def __init__(self, templates: Sequence[Template], drift: int, min_score: float):
        self._drift, self._min_score = drift, min_score
        term_ids: dict[int, int] = {}
        template_terms = [
            [
                term_ids.setdefault(word, len(term_ids))
                for word in _hash_words(template.wording)
            ]
            for template in templates
        ]
        doc_freq = np.bincount(
            [term for terms in template_terms for term in set(terms)],
            minlength=len(term_ids),
        )
        self._idf = np.log1p(len(templates) / doc_freq)
        self._vocabulary = HashIndex(np.array(list(term_ids), np.uint64))
        self._by_rare_term: dict[int, list[_IndexedTemplate]] = defaultdict(list)
        for template, terms in zip(templates, template_terms, strict=True):
            spans = [self._locate(phrase, template) for phrase in template.key_phrases]
            if not spans:
                raise ValueError(
                    f"The template for {template.label} needs a key phrase"
                )
            pivot = max(
                (position for span in spans for position in span),
                key=self._idf[terms].__getitem__,
            )
            self._by_rare_term[terms[pivot]].append(
                _IndexedTemplate(template.label, np.array(terms), spans, pivot)
            )

    @staticmethod
    def _locate(key_phrase: str, template: Template) -> range:
        phrase_hashes = _hash_words(key_phrase)
        template_hashes = _hash_words(template.wording)
        for start in range(len(template_hashes)):
            if (
                phrase_hashes
                and template_hashes[start : start + len(phrase_hashes)] == phrase_hashes
            ):
                return range(start, start + len(phrase_hashes))
        raise ValueError(
            f"The wording for {template.label} lacks its key phrase {key_phrase!r}"
        )

    def matches(self, words: TokenizedTexts, hashes: np.ndarray) -> list[list[dict]]:
        """Return the label, starting word offset and score of every match in each text, ordered by position."""
        postings = _Postings(*self._vocabulary.find(hashes), len(self._idf))
        all_matches = []
        for term, entries in self._by_rare_term.items():
            if len(pivot_positions := postings.of(term)):
                all_matches.extend(
                    match
                    for entry in entries
                    for match in self._align(entry, pivot_positions, words, postings)
                )
        matches_by_text: list[list[dict]] = [[] for _ in words.counts]
        for text_idx, word_offset, label, score in sorted(all_matches):
            matches_by_text[text_idx].append(
                {"label": label, "word": word_offset, "score": score}
            )
        return matches_by_text

    def _align(
        self,
        entry: _IndexedTemplate,
        pivot_positions: np.ndarray,
        words: TokenizedTexts,
        postings: _Postings,
    ) -> Iterator[tuple]:
        """Yield the matches for one template, given the positions of its pivot term."""
        text_indices = words.text_of(pivot_positions)
        match_starts = pivot_positions - entry.pivot
        text_starts = words.offsets[text_indices]
        text_ends = words.offsets[text_indices + 1]

        def is_aligned(positions: np.ndarray, span: range) -> np.ndarray:
            expected = match_starts + span.start
            drift = 0 if entry.pivot in span else self._drift
            lows = np.maximum(expected - drift, text_starts)
            highs = np.minimum(expected + drift, text_ends - len(span))
            return _any_between(positions, lows, highs)

        has_key_phrases = np.all(
            [
                is_aligned(postings.of_phrase(entry.terms[span]), span)
                for span in entry.key_phrases
            ],
            axis=0,
        )
        if not has_key_phrases.any():
            return
        missing_weight = np.zeros(len(pivot_positions))
        for position, term in enumerate(entry.terms):
            missing_weight += self._idf[term] * ~is_aligned(
                postings.of(term), range(position, position + 1)
            )
        scores = 1 - missing_weight / self._idf[entry.terms].sum()
        for i in np.flatnonzero(has_key_phrases & (scores >= self._min_score)):
            yield int(text_indices[i]), int(
                max(0, match_starts[i] - text_starts[i])
            ), entry.label, float(scores[i])


def _scan_batch(
    docs: pa.RecordBatch, phrases: TemplateIndex, notices: TemplateIndex
) -> Columns:
    words = split_words(docs["text"], alphanumeric)
    hashes = words.hashes()
    return {
        "n_words": words.counts,
        "phrases": phrases.matches(words, hashes),
        "notices": notices.matches(words, hashes),
    }


def scan_licenses(
    docs: DataFrame,
    phrases: Sequence[Template] = BASE_PHRASES,
    notices: Sequence[Template] = NOTICES,
    drift: int = 3,
    min_score: float = 0.5,
) -> DataFrame:
    """Find every licence phrase and notice in each text.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared by 64-bit hash after
    lowercasing A to Z. A text with no words has no matches. Overlapping matches are all reported.

    Args:
        docs: The documents to scan.
        phrases: Templates that require an exact phrase match.
        notices: Templates whose key phrases must match exactly. The rest is fuzzy-matched; see ``TemplateIndex``.
        drift: The maximum distance, in words, of a notice term from its expected position.
        min_score: The minimum IDF-weighted fraction of a notice's words that must match.

    Returns:
        ``docs`` with ``n_words`` and the array columns ``phrases`` and ``notices``. Each match has a ``label``,
        a zero-based starting ``word`` offset, and a ``score`` between 0 and 1.
    """
    scan_fn = partial(
        _scan_batch,
        phrases=TemplateIndex(phrases, 0, 1.0),
        notices=TemplateIndex(notices, drift, min_score),
    )
    return add_computed_columns(docs, scan_fn, _SCHEMA, "text")
