"""Detect license notices using dictionary compression against known templates.

A block that contains a notice compresses better with that notice as the dictionary, even if the notice has been
rewrapped or edited. The templates with the largest savings are then aligned with the block word by word, which
distinguishes similar licenses and shows exactly what was changed.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from difflib import SequenceMatcher
from itertools import accumulate, product
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsmith.llm.frames import valid_utf8_text, select_id_and_text
from pairsmith.llm.license_templates import (
    LICENSE_KEYWORDS,
    EQUIVALENTS,
    TEMPLATES,
    Template,
)

_WORD_PATTERN = re.compile(r"[^\W_]+(?:(?<=\d)\.\d+)*")
# When ranking alignments within tolerance, one more matched template word is worth this many inserted words.
_INSERTIONS_PER_MATCHED_WORD = 4
# A template is only aligned if it saves at least this fraction of the bytes it saves on its own text.
_SAVING_THRESHOLD = 0.2

_FINDING_TYPE = pa.struct(
    {
        "license": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "bytes_saved": pa.int64(),
        "missing_words": pa.list_(pa.string()),
        "added_words": pa.list_(pa.string()),
    }
)
_FINDINGS_DDL = (
    "array<struct<license:string,start:bigint,end:bigint,bytes_saved:bigint,"
    "missing_words:array<string>,added_words:array<string>>>"
)


class _Match(NamedTuple):
    """A template's word span within a block, and the word-level diff between the two."""

    license: str
    start: int
    end: int
    bytes_saved: int
    missing_words: list[str]
    added_words: list[str]

    def merit(self) -> int:
        """Return the match score: the number of matched words, minus two per added or missing word."""
        return (
            self.end
            - self.start
            - 3 * len(self.added_words)
            - 2 * len(self.missing_words)
        )


def _normalize_words(words: Sequence[str]) -> list[str]:
    return [EQUIVALENTS.get(word, word) for word in map(str.lower, words)]


def _words_to_bytes(words: Sequence[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _make_compressed_size_fn(dictionary: bytes) -> Callable[[bytes], int]:
    """Return a function that computes a block's compressed size using `dictionary` as a raw-content dictionary.

    Padding keeps a notice out of the trailing bytes of the dictionary and the block, where zstd does not find matches.
    """
    zstd_dict = zstandard.ZstdCompressionDict(
        b"\0" + dictionary + bytes(8), zstandard.DICT_TYPE_RAWCONTENT
    )
    # The fast strategy with a target length disables literal compression, so savings come only from matches.
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=4,
        hash_log=12,
        window_log=17,
    )
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=parameters
    ).compress
    return lambda block: len(compress(b"\1" + block + bytes(range(2, 12))))


class _CompiledTemplate:
    """A template preprocessed for matching against blocks."""

    def __init__(self, template: Template, baseline_size_fn: Callable[[bytes], int]):
        self.license = template.license
        self.words = _normalize_words(_WORD_PATTERN.findall(template.text))
        template_bytes = _words_to_bytes(self.words)
        self.size = _make_compressed_size_fn(template_bytes)
        self.full_saving = baseline_size_fn(template_bytes) - self.size(template_bytes)

    def align(
        self, matcher: SequenceMatcher, bytes_saved: int, max_edits: float
    ) -> _Match | None:
        """Align around the longest matching run. Return None if missing or added words would exceed `max_edits`."""
        matcher.set_seq1(self.words)
        words = matcher.b
        runs = matcher.get_matching_blocks()[:-1]
        longest_idx = max(range(len(runs)), key=lambda i: runs[i].size, default=0)
        cumulative_matches = [0, *accumulate(run.size for run in runs)]
        candidates = []
        for first, last in product(
            range(longest_idx + 1), range(longest_idx, len(runs))
        ):
            n_matched = cumulative_matches[last + 1] - cumulative_matches[first]
            n_added = runs[last].b + runs[last].size - runs[first].b - n_matched
            if max(len(self.words) - n_matched, n_added) <= max_edits:
                candidates.append(
                    (_INSERTIONS_PER_MATCHED_WORD * n_matched - n_added, first, last)
                )
        if not candidates:
            return None
        _, first, last = max(candidates)
        missing = []
        added = []
        template_pos = 0
        end = runs[first].b
        for run in runs[first : last + 1]:
            missing += self.words[template_pos : run.a]
            added += words[end : run.b]
            template_pos = run.a + run.size
            end = run.b + run.size
        return _Match(
            self.license,
            runs[first].b,
            end,
            bytes_saved,
            missing + self.words[template_pos:],
            added,
        )


class _LicenseScanner:
    def __init__(
        self,
        templates: Sequence[Template],
        cue_pattern: str,
        tolerance: float,
        exact_words: int,
    ):
        self._plain_size = _make_compressed_size_fn(b"")
        self._wordings = [
            _CompiledTemplate(template, self._plain_size) for template in templates
        ]
        self._cue = re.compile(cue_pattern, re.IGNORECASE)
        self._tolerance = tolerance
        self._exact_words = exact_words
        between_cues = (
            part for template in templates for part in self._cue.split(template.text)
        )
        self._reach = 2 * max(map(len, between_cues))
        self._longest = 2 * max(len(template.words) for template in self._wordings)

    def _blocks(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the character ranges around cue keywords, merging ranges that overlap."""
        start = end = 0
        for cue in self._cue.finditer(text):
            if cue.start() - self._reach > end:
                yield start, end
                start = cue.start() - self._reach
            end = cue.end() + self._reach
        yield start, end

    def _best(self, words: list[str]) -> _Match | None:
        """Shortlist templates by relative compression savings and return the best-scoring match, if any."""
        block = _words_to_bytes(words)
        matcher = SequenceMatcher(b=words, autojunk=False)
        baseline_size = self._plain_size(block)
        savings = [
            (baseline_size - template.size(block), template)
            for template in self._wordings
        ]
        matches = []
        for bytes_saved, template in sorted(
            savings, key=lambda entry: -entry[0] / max(entry[1].full_saving, 1)
        ):
            if bytes_saved < _SAVING_THRESHOLD * template.full_saving:
                break
            max_edits = self._tolerance * max(
                len(template.words) - self._exact_words, 0
            )
            if match := template.align(matcher, bytes_saved, max_edits):
                matches.append(match)
        return max(matches, key=_Match.merit, default=None)

    def _matches(self, words: list[str]) -> Iterator[_Match]:
        """Yield all notices in a block. Long blocks are scanned in overlapping windows to keep the runtime linear."""
        pending = [(0, len(words))]
        while pending:
            start, end = pending.pop()
            window_end = min(end, start + 3 * self._longest)
            # A notice that starts beyond the cutoff may extend past this window, so defer it to the next one.
            cutoff = end if window_end == end else window_end - self._longest
            match = self._best(words[start:window_end])
            if match and start + match.start < cutoff:
                yield match._replace(start=start + match.start, end=start + match.end)
                remaining = [(start, start + match.start), (start + match.end, end)]
            elif match:
                remaining = [(start, start + match.start), (start + match.start, end)]
            else:
                remaining = [(cutoff, end)]
            pending += [(start, end) for start, end in remaining if start < end]

    def __call__(self, text: str) -> list[tuple]:
        findings = []
        for block in self._blocks(text):
            tokens = list(_WORD_PATTERN.finditer(text, *block))
            for match in self._matches(
                _normalize_words([token[0] for token in tokens])
            ):
                findings.append(
                    match._replace(
                        start=tokens[match.start].start(),
                        end=tokens[match.end - 1].end(),
                    )
                )
        return sorted(findings, key=lambda finding: finding.start)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    cues: Sequence[str] = LICENSE_KEYWORDS,
    tolerance: float = 0.25,
    exact_words: int = 12,
) -> DataFrame:
    """Return one row per notice: `doc_id`, `license`, `start` and `end` character offsets, and `bytes_saved`.

    `missing_words` lists template words absent from the notice, `added_words` lists extra words in the notice, and
    `is_exact` is true when both are empty. Case, punctuation and line breaks are ignored. `tolerance` is the allowed
    difference as a fraction of the template's word count beyond `exact_words`, so a one-line notice, where a single
    word can change the license, must match exactly. Among overlapping matches the best word-level match wins, with ties
    broken by compression rank. The full text is searched for the keywords in `cues`, and no shuffle is needed.

    Texts without a notice, including null and empty ones, produce no rows. Runtime is linear in text length.
    Duplicate rows each produce their own findings, and `doc_id` is passed through and may be null. Other columns are
    dropped. Empty input returns an empty DataFrame.
    """
    cue_pattern = "|".join(r"\W+".join(map(re.escape, cue.split())) for cue in cues)
    if not templates or not cues:
        raise ValueError("A scan needs at least one template and one cue")
    if licenses_without_cue := [
        license
        for license, text in templates
        if not re.search(cue_pattern, text, re.IGNORECASE)
    ]:
        raise ValueError(
            f"These templates contain no cue and could never be found: {', '.join(licenses_without_cue)}"
        )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _LicenseScanner(templates, cue_pattern, tolerance, exact_words)
        for batch in batches:
            candidates = batch.filter(
                pc.match_substring_regex(batch["text"], cue_pattern, ignore_case=True)
            )
            findings = pa.array(
                [scanner(text.as_py()) for text in candidates["text"]],
                pa.list_(_FINDING_TYPE),
            )
            yield pa.record_batch(
                {"doc_id": candidates["doc_id"], "findings": findings}
            )

    texts = select_id_and_text(docs).withColumn("text", valid_utf8_text())
    findings = texts.mapInArrow(
        scan_batches, f"doc_id bigint, findings {_FINDINGS_DDL}"
    ).select("doc_id", F.inline("findings"))
    return findings.withColumn(
        "is_exact", F.size("missing_words") + F.size("added_words") == 0
    )
