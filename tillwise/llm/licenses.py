"""Detect each file's licence from its own notice, falling back to the nearest licence file up the directory tree.

Notices are matched by cosine similarity between sparse TF-IDF vectors of unigrams and bigrams. Each template is
compared with sliding windows of its own length, so a header is found regardless of its position or surrounding text.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.documents import let, make_text_udf, sanitise_text
from tillwise.llm.license_texts import ALL_RIGHTS_RESERVED, TEMPLATES
from tillwise.plans.joins import lookup
from tillwise.plans.stages import materialize

LICENSE_FILE_PATTERN = r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:[-_][^/.]*|\.lesser|\.lib)?(?:\.(?:txt|md|rst))?$"

_TOKEN = re.compile(r"[a-z]+(?=v[0-9])|[a-z]+|[0-9]+")
_CANONICAL_SPELLINGS = {"licence": "license", "v": "version"}
_RESULT_TYPE = pa.struct(
    [
        ("license", pa.string()),
        ("similarity", pa.float64()),
        ("licenses", pa.list_(pa.string())),
    ]
)
_SLICE_BYTES = 1 << 22


class Match(NamedTuple):
    """A template match over the token span from `start` to `end`. Matches sort by their `evidence` score."""

    evidence: float
    similarity: float
    license: str
    start: int
    end: int


class LicenseMatcher:
    """Match text against TF-IDF vectors of templates, given as (licence name, text of two or more words) pairs.

    A term's document frequency is the number of licences that use it, so results do not depend on the other files.
    """

    def __init__(
        self, templates: Sequence[tuple[str, str]] = TEMPLATES, threshold: float = 0.8
    ):
        self._threshold = threshold
        tokenised = [(name, _tokens(text)) for name, text in templates]
        doc_freqs = Counter(
            term
            for _, term in {
                (name, term)
                for name, tokens in tokenised
                for term in _extract_terms(tokens)
            }
        )
        num_licenses = len({name for name, _ in templates})
        self._idf = {
            term: math.log(1 + num_licenses / count)
            for term, count in doc_freqs.items()
        }
        # Out-of-vocabulary terms such as names and years should count, but less than a discriminative term.
        self._unknown_idf = math.log(1 + num_licenses) / 2
        self._templates = [
            (name, len(tokens), *self._vector(tokens)) for name, tokens in tokenised
        ]
        self._anchors = defaultdict(list)
        for index, (_, _, template, norm) in enumerate(self._templates):
            for term in self._anchors_of(template, norm):
                self._anchors[term].append(index)
        self._any_anchor = "|".join(sorted(map(_term_pattern, self._anchors)))

    def identify_all(self, texts: pa.Array) -> pa.Array:
        """Detect the licences in each text. A single-pass regex prefilter skips texts with no anchor term."""
        has_anchor = pc.match_substring_regex(
            pc.utf8_lower(texts), self._any_anchor
        ).to_pylist()
        return pa.array(
            [
                self._finding(text.as_py()) if hit else None
                for text, hit in zip(texts, has_anchor)
            ],
            _RESULT_TYPE,
        )

    def identify(self, text: str) -> tuple[str, float] | None:
        """Return the first licence in `text` and its cosine similarity. Any grant overrides "All rights reserved"."""
        result = self._finding(text)
        return result and result[:2]

    def notices(self, text: str) -> list[Match]:
        """Return all licence notices in `text`, in order of appearance.

        Among overlapping matches, the one with the highest evidence score is kept, so a licence is not mistaken for a
        shorter one whose words it contains. Any grant takes precedence over "All rights reserved".
        """
        tokens, notices = _tokens(text), []
        covered = bytearray(len(tokens))
        for match in sorted(
            self._matches(tokens),
            key=lambda match: (match.license != ALL_RIGHTS_RESERVED, match),
            reverse=True,
        ):
            if not any(span := covered[match.start : match.end]):
                covered[match.start : match.end] = [1] * len(span)
                notices.append(match)
        return sorted(notices, key=lambda match: match.start)

    def _finding(self, text: str) -> tuple[str, float, list[str]] | None:
        notices = self.notices(text)
        if not notices:
            return None
        primary = next(
            (match for match in notices if match.license != ALL_RIGHTS_RESERVED),
            notices[0],
        )
        return (
            primary.license,
            primary.similarity,
            list(dict.fromkeys(match.license for match in notices)),
        )

    def _anchors_of(self, template: dict, norm: float) -> Iterator:
        """Yield anchor terms such that every matching window contains at least one, bigrams of rare words first."""
        remaining = set(template)
        bigrams = [term for term in template if isinstance(term, tuple)]
        bigrams.sort(key=lambda bigram: -self._idf[bigram[0]] - self._idf[bigram[1]])
        for term in [*bigrams, *(term for term in template if isinstance(term, str))]:
            if self._can_match(template, norm, remaining):
                remaining.remove(term)
                yield term

    def _can_match(self, template: dict, norm: float, terms: Iterable) -> bool:
        """Check whether `terms` can reach the threshold. Their fraction of the template's norm bounds the cosine."""
        return (
            math.hypot(*(template[term] for term in template.keys() & terms)) / norm
            >= self._threshold - 1e-9
        )

    def _places(self, tokens: list[str]) -> set[tuple[int, int]]:
        """Return (template index, start) for each window that contains an anchor with enough template terms nearby."""
        candidates = set()
        for pos, term in chain(enumerate(tokens), enumerate(pairwise(tokens))):
            for index in self._anchors.get(term, ()):
                _, length, template, norm = self._templates[index]
                min_start = max(pos - length + 1, 0)
                if self._can_match(
                    template, norm, _extract_terms(tokens[min_start : pos + length])
                ):
                    candidates.update(
                        (index, start) for start in range(min_start, pos + 1)
                    )
        return candidates

    def _matches(self, tokens: list[str]) -> Iterator[Match]:
        for index, start in self._places(tokens):
            name, length, template, template_norm = self._templates[index]
            window_vector, window_norm = self._vector(tokens[start : start + length])
            dot_product = sum(
                weight * template.get(term, 0) for term, weight in window_vector.items()
            )
            cosine = round(dot_product / (window_norm * template_norm), 9)
            if cosine >= self._threshold:
                # Trim the span so that a notice shorter than its template does not include neighbouring tokens.
                bigrams = enumerate(pairwise(tokens[start : start + length]), start)
                positions = [pos for pos, bigram in bigrams if bigram in template] or [
                    start,
                    start + length - 2,
                ]
                yield Match(
                    template_norm * (cosine - self._threshold),
                    cosine,
                    name,
                    positions[0],
                    positions[-1] + 2,
                )

    def _vector(self, tokens: list[str]) -> tuple[dict, float]:
        counts = Counter(_extract_terms(tokens))
        weights = {
            term: (1 + math.log(n)) * self._idf.get(term, self._unknown_idf)
            for term, n in counts.items()
        }
        return weights, math.hypot(*weights.values())


def scan_licenses(
    files: DataFrame,
    matcher: LicenseMatcher | None = None,
    path_pattern: str = LICENSE_FILE_PATTERN,
) -> DataFrame:
    """Detect the licence of each file (`doc_id`, `path`, `text`), returning one row per input row.

    Returns `doc_id`, `path`, `license`, the `similarity` of its notice to the template, `origin` ("own",
    "inherited" or "none") and `source_path`, the file containing the notice. A file without its own notice inherits
    from the nearest directory, from its own upwards, that has a recognised file whose path matches `path_pattern`. If
    there are several, the most similar is used, with ties broken by licence and path. `license` is the first licence
    granted in the file at `source_path`, and `licenses` lists the distinct licences of all its notices in order.

    Empty path segments are ignored. A null or empty text has no notice, and a file with a null path neither inherits
    nor propagates a licence. Ids are passed through unchanged, duplicate rows get identical results, other columns
    are ignored, and an empty input returns no rows.
    """
    matcher = matcher or LicenseMatcher()
    result_schema = "struct<license string, similarity double, licenses array<string>>"
    identify_udf = make_text_udf(matcher.identify_all, result_schema, _SLICE_BYTES)
    folder = F.regexp_replace(
        F.regexp_replace(F.concat(F.lit("/"), "path"), "/+", "/"), "/[^/]*+\\z", ""
    )
    # Drop the text column here so that only narrow rows are shuffled.
    detections = materialize(
        files.select(
            "doc_id",
            "path",
            folder.alias("folder"),
            identify_udf(sanitise_text()).alias("own"),
        )
    )

    license_files = detections.filter(
        F.col("own.license").isNotNull() & F.col("path").rlike(path_pattern)
    )
    best_match = F.min(
        F.struct(
            (-F.col("own.similarity")).alias("doubt"),
            "own.license",
            "path",
            "own.licenses",
        )
    )
    folder_licenses = license_files.groupBy(F.col("folder").alias("ancestor")).agg(
        best_match.alias("above")
    )
    ancestors = let(
        F.split("folder", "/"),
        lambda parts: F.transform(
            parts, lambda _, depth: _path_prefix(parts, depth + 1)
        ),
    )
    hierarchy = (
        detections.select("folder")
        .distinct()
        .select("folder", F.posexplode(ancestors).alias("depth", "ancestor"))
    )
    inherited = (
        lookup(hierarchy, folder_licenses, "ancestor")
        .groupBy("folder")
        .agg(F.max_by("above", "depth").alias("above"))
    )
    return lookup(detections, inherited, "folder", "left").selectExpr(
        "doc_id",
        "path",
        "coalesce(own.license, above.license) AS license",
        "coalesce(own.similarity, -above.doubt) AS similarity",
        "nvl2(own.license, 'own', nvl2(above, 'inherited', 'none')) AS origin",
        "nvl2(own.license, path, above.path) AS source_path",
        "coalesce(own.licenses, above.licenses, array()) AS licenses",
    )


def _path_prefix(parts: Column, length: Column) -> Column:
    return F.array_join(F.slice(parts, 1, length), "/")


def _tokens(text: str) -> list[str]:
    return [
        _CANONICAL_SPELLINGS.get(token, token) for token in _TOKEN.findall(text.lower())
    ]


def _extract_terms(tokens: list[str]) -> list:
    return [*tokens, *pairwise(tokens)]


def _term_pattern(term: str | tuple[str, str]) -> str:
    """Build a regex that finds a term wherever `_tokens` does. It has no word boundaries, so it may overmatch."""
    if isinstance(term, str):
        return _spelling_pattern(term)
    return ("[^a-z0-9]+" if "".join(term).isdigit() else "[^a-z0-9]*").join(
        map(_spelling_pattern, term)
    )


def _spelling_pattern(token: str) -> str:
    """Build a regex that matches all spelling variants of a token."""
    return f"(?:{'|'.join([token, *(variant for variant, canonical in _CANONICAL_SPELLINGS.items() if canonical == token)])})"
