"""License detection in text using the Dice coefficient over word bigrams.

A passage with the bigram set P matches a template T if 2 |P & T| / (|P| + |T|) reaches a threshold
t. Both |P & T| and |P| are then at least |T| t / (2 - t), and |P| is at most |T| (2 - t) / t. The
lower bound prunes nearly all templates for a given text, and the upper bound limits how far a
passage is extended. This detects one-line notices in long texts as well as full license files.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, groupby, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.license_templates import TEMPLATES, TERMS, Template
from starloom.llm.rows import with_struct_fields
from starloom.llm.tasks import applied, cache_per_worker, to_utf8_bytes

Bigram = tuple[str, str]

_MAX_TEMPLATE_CHARS = 2**23
_WORD = re.compile(r"[^\W_]+")
_POINT_ZERO = re.compile(r"\.(?<=\d\.)0(?!\d)")
_SHORT_VERSION = re.compile(r"v(?<!\wv)\.? ?(?=\d)")
# Maps spelling variants in license texts to their canonical form.
_SPELLINGS = {"licenc": "licens", "https:": "http:", "non-commercial": "noncommercial"}
_MATCH_SCHEMA = """
    license string, terms string, dice double,
    matches array<struct<license: string, terms: string, dice: double, start: int, end: int>>"""


class Match(NamedTuple):
    """A matching passage spanning word offsets [`start`, `end`) of the normalised text."""

    license: str
    terms: str
    dice: float
    start: int
    end: int


def normalised_words(text: str) -> list[str]:
    """Split into lowercase alphanumeric tokens, normalising "licence", "v2", "2.0" and the like."""
    text = text.lower()
    for variant, canonical in _SPELLINGS.items():
        text = text.replace(variant, canonical)
    return _WORD.findall(_SHORT_VERSION.sub("version ", _POINT_ZERO.sub("", text)))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    threshold: float = 0.8,
) -> DataFrame:
    """Annotate every row of `docs` (text, ...) with its detected licenses, without a shuffle.

    `matches` lists the matching passages in text order. When passages overlap, the one with the
    highest shared bigram count, weighted by its Dice coefficient, is kept. `license`, `terms` and
    `dice` come from the match with the strictest terms. A rights-reserved notice is used only if
    no grant matches, since many grants begin with one. All three are null if there is no match,
    including for null and empty texts. Duplicate rows get identical results.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be in (0, 1]")
    if sum(len(template.text) for template in templates) > _MAX_TEMPLATE_CHARS:
        raise ValueError(
            "too many templates to broadcast; scan for them in several calls"
        )
    for template in templates:
        if template.terms not in TERMS or len(normalised_words(template.text)) < 2:
            raise ValueError(
                f"a template of {template.license} needs known terms and two words"
            )
    template_tuples = [tuple(template) for template in templates]
    get_matcher = cache_per_worker(
        docs.sparkSession, LicenseMatcher, template_tuples, threshold
    )

    def scan_text(text: bytes) -> tuple:
        matches = get_matcher().matches(text.decode(errors="replace"))
        grants = [match for match in matches if match.terms != "reserved"] or matches
        strictest = max(
            grants, key=lambda m: (TERMS.index(m.terms), m.dice), default=[None] * 3
        )
        return (*strictest[:3], [tuple(match) for match in matches])

    return with_struct_fields(
        docs, applied(scan_text, _MATCH_SCHEMA, to_utf8_bytes(F.col("text")))
    )


class LicenseMatcher:
    """Matches text against template bigram sets using a bigram-to-template inverted index."""

    def __init__(self, templates: Sequence[tuple], threshold: float) -> None:
        self._templates = [Template(*template) for template in templates]
        self._sets = [set(pairwise(normalised_words(t.text))) for t in self._templates]
        self._marks = [set(normalised_words(t.marks)) for t in self._templates]
        self._threshold = threshold
        # Subtract an epsilon so rounding error never prunes a passage exactly at the threshold.
        self._least_share = threshold / (2 - threshold) - 1e-9
        self._holders: dict[Bigram, list[int]] = defaultdict(list)
        for template_idx, bigrams in enumerate(self._sets):
            for bigram in bigrams:
                self._holders[bigram].append(template_idx)
        self._known = frozenset(self._holders)

    def candidates(self, words: Sequence[str]) -> list[int]:
        """Return indices of templates whose overlap with the whole text meets the lower bound."""
        shared = self._known.intersection(pairwise(words))
        overlaps = Counter(chain.from_iterable(map(self._holders.get, shared)))
        return [
            i
            for i, size in overlaps.items()
            if size >= self._least_share * len(self._sets[i])
        ]

    def matches(self, text: str) -> list[Match]:
        words = normalised_words(text)
        candidates = self.candidates(words)
        if not candidates:
            return []
        word_set = set(words)
        candidates = [i for i in candidates if self._marks[i] <= word_set]
        bigrams = list(pairwise(words))
        hit_positions = [
            pos for pos, bigram in enumerate(bigrams) if bigram in self._known
        ]
        passages = chain.from_iterable(
            self._passages(i, words, bigrams, hit_positions) for i in candidates
        )
        covered, selected = bytearray(len(words)), []
        for _, match in sorted(passages):
            if 1 not in covered[match.start : match.end]:
                covered[match.start : match.end] = b"\1" * (match.end - match.start)
                selected.append(match)
        return sorted(selected, key=lambda match: match.start)

    def _passages(
        self,
        template_idx: int,
        words: Sequence[str],
        bigrams: Sequence[Bigram],
        hit_positions: Sequence[int],
    ) -> Iterator[tuple[float, Match]]:
        """Yield (rank, match) for the best passage at each start position; lower ranks are better.

        Adding an adjacent shared bigram never lowers a passage's coefficient, so passages begin
        and end with complete runs of shared bigrams.
        """
        template = self._templates[template_idx]
        template_bigrams = self._sets[template_idx]
        positions = enumerate(
            pos for pos in hit_positions if bigrams[pos] in template_bigrams
        )
        runs = [
            [pos for _, pos in run]
            for _, run in groupby(positions, lambda p: p[1] - p[0])
        ]
        max_bigrams = len(template_bigrams) / self._least_share
        # Extend passages one run at a time. Only the first extension containing a bigram changes
        # the bigram set, so repetitive text costs no more per start position than other text.
        extensions: list[tuple[set[Bigram], int]] = []
        for run_idx in reversed(range(len(runs))):
            start = runs[run_idx][0]
            end = runs[run_idx][-1] + 1
            seen: set[Bigram] = set()
            best, overlap, used_extensions = None, 0, []
            for new_bigrams, last_word in [(set(bigrams[start:end]), end), *extensions]:
                if not (new_bigrams := new_bigrams - seen):
                    continue
                seen |= new_bigrams
                overlap += len(new_bigrams & template_bigrams)
                if len(seen) > max_bigrams:
                    break
                used_extensions.append((new_bigrams, last_word))
                dice = 2 * overlap / (len(seen) + len(template_bigrams))
                if dice >= self._threshold and (best is None or dice > best[1].dice):
                    if self._marks[template_idx].issubset(chain.from_iterable(seen)):
                        best = (
                            -dice * overlap,
                            Match(*template[:2], dice, start, last_word + 1),
                        )
            gap_start = runs[run_idx - 1][-1] + 1 if run_idx else start
            extensions = [(set(bigrams[gap_start:end]), end), *used_extensions[1:]]
            if best:
                yield best
