"""Detect licences by matching the words of each text against automata compiled from templates.

The markup follows SPDX licence templates. Text between ``<<beginOptional>>`` and
``<<endOptional>>`` may be omitted as a whole, and optional regions may nest. ``<<var;words=1-4>>``
matches any one to four words. All other text is mandatory and must match word for word.
Words are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

import re
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from helpside.llm.batches import chunked_udf
from helpside.llm.documents import text_or_empty
from helpside.llm.license_templates import TEMPLATES, Template
from helpside.llm.words import WordSpans

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_MARKUP = re.compile(rb"<<(?P<tag>.*?)>>|(?P<word>[0-9a-z\x80-\xff]+)", re.DOTALL)
_VARIABLE_WORDS = (0, 20)

_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "kind": pa.string(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
        "n_mandatory": pa.int64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "licenses": pa.list_(_MATCH_TYPE)}
)


class Automaton:
    """A nondeterministic finite automaton over words. State ``n`` consumes ``expected[n]``.

    Attributes:
        expected: the word that advances each state to the next, or None for a wildcard.
        reachable: the epsilon closure of each state, i.e. the states reachable without input.
        mandatory: the states of the words that every match must contain.
        opening: the sequence of words that every match starts with.
    """

    def __init__(self, markup: str):
        self.expected: list[bytes | None] = []
        self.mandatory: list[int] = []
        epsilon_edges = self._parse(markup)
        if not self.mandatory:
            raise ValueError(f"The template has no mandatory wording: {markup}")
        self.reachable = [{state} for state in range(len(self.expected) + 1)]
        for source, target in sorted(epsilon_edges, reverse=True):
            self.reachable[source] |= self.reachable[target]
        indexed_states = enumerate(self.mandatory, self.mandatory[0])
        self.opening = [
            self.expected[state] for index, state in indexed_states if state == index
        ]

    def longest_match(self, words: Iterable[bytes]) -> int:
        """Return the word count of the longest match from the first mandatory word, or 0."""
        final = len(self.expected)
        states, longest = {self.mandatory[0]}, 0
        for count, word in enumerate(words, 1):
            next_states = [
                s + 1 for s in states - {final} if self.expected[s] in (word, None)
            ]
            if not next_states:
                break
            states = set().union(*(self.reachable[state] for state in next_states))
            if final in states:
                longest = count
        return longest

    def _parse(self, markup: str) -> list[tuple[int, int]]:
        """Build the states from ``markup`` and return the epsilon transitions between them."""
        epsilon_edges, open_regions = [], []
        for match in _MARKUP.finditer(markup.encode().lower()):
            state, tag = len(self.expected), match["tag"]
            if tag is None:
                self.expected.append(match["word"])
                if not open_regions:
                    self.mandatory.append(state)
            elif tag == b"beginoptional":
                open_regions.append(state)
            elif tag == b"endoptional" and open_regions:
                epsilon_edges.append((open_regions.pop(), state))
            elif tag.split(b";")[0] == b"var":
                limits = re.search(rb";words=(\d+)-(\d+)", tag)
                min_words, max_words = (
                    map(int, limits.groups()) if limits else _VARIABLE_WORDS
                )
                self.expected += [None] * max_words
                epsilon_edges += [
                    (state + n, state + max_words) for n in range(min_words, max_words)
                ]
            else:
                raise ValueError(
                    f"Unexpected <<{tag.decode()}>> in the template: {markup}"
                )
        if open_regions:
            raise ValueError(
                f"An optional region is not closed in the template: {markup}"
            )
        return epsilon_edges


class LicenseScanner:
    """Runs each template's automaton at every position where its opening words occur."""

    def __init__(self, templates: Sequence[Template]):
        self.templates = list(templates)
        self.automata = [Automaton(template.markup) for template in templates]
        self.openings = [
            WordSpans(pa.array(automaton.opening), _SEPARATORS).hashes
            for automaton in self.automata
        ]
        self.first_words = np.unique(
            np.array([opening[0] for opening in self.openings], np.uint64)
        )

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's word count and its matches, sorted by position."""
        words = WordSpans(texts, _SEPARATORS)
        candidate_starts = np.flatnonzero(np.isin(words.hashes, self.first_words))
        matches_by_text: list[list[tuple]] = [[] for _ in range(len(texts))]
        for template, automaton, opening in zip(
            self.templates, self.automata, self.openings
        ):
            starts = candidate_starts
            for offset, word_hash in enumerate(opening):
                starts = starts[
                    words.hashes.take(starts + offset, mode="clip") == word_hash
                ]
            for start, text_index, position in zip(starts, *words.locate(starts)):
                word_indices = range(start, words.bounds[text_index + 1])
                lowercased = (
                    words.raw[words.starts[i] : words.ends[i]].lower()
                    for i in word_indices
                )
                if length := automaton.longest_match(lowercased):
                    match_stats = (int(position), length, len(automaton.mandatory))
                    matches_by_text[text_index].append(
                        (template.label, template.kind, *match_stats)
                    )
        sorted_matches = [
            sorted(matches, key=lambda match: match[2:]) for matches in matches_by_text
        ]
        return pa.array(
            list(zip(np.diff(words.bounds).tolist(), sorted_matches)), _SCAN_RESULT_TYPE
        )


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Add ``n_words`` and a ``licenses`` array of all template matches to ``docs``.

    Each match has its template's ``label`` and ``kind``, a zero-based ``first_word``, its length
    ``n_words`` and its mandatory word count ``n_mandatory``. Matches may overlap.

    Each row's result depends only on its own full text, so there is no shuffle, and duplicate rows
    or null ids have no effect. A null or empty text has no words and no matches. Existing
    ``n_words`` and ``licenses`` columns are overwritten.
    """
    result = chunked_udf(LicenseScanner(templates).scan, _SCAN_RESULT_TYPE)(
        text_or_empty()
    )
    return docs.withColumns({name: result[name] for name in _SCAN_RESULT_TYPE.names})
