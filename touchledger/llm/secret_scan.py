"""Detect credentials in documents using three regex patterns and a neural classifier.

Candidates are key-like tokens, plus any value of eight or more non-whitespace characters following
"=", ":" or a credential keyword. A character-level network scores each candidate in context and
adds it to the regex matches if its calibrated probability meets a threshold. The threshold is tuned
by scanning held-out findings to achieve a target recall.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    greatest,
    inline,
    length,
    lit,
    right,
    struct,
    substr,
    substring,
    when,
)

from touchledger.llm.batches import TextBatchFunction, apply_text_udf
from touchledger.llm.calibration import PlattScale, recall_threshold
from touchledger.llm.char_network import (
    AFTER,
    BEFORE,
    FRAME_SIZE,
    INSIDE,
    CharNetwork,
    extract_frames,
)
from touchledger.llm.columns import bounded_sample
from touchledger.runtime import checkpoint

# kind -> (regex, minimum length of the captured value, or of the full match if there is no group).
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 16),
    "hex": (r"[0-9a-f]{32,}", 32),
}
LEARNED = "learned"

# Ten or more key characters, including a digit or a lowercase-to-uppercase transition.
_KEY_CHAR_PATTERN = "[A-Za-z0-9+/_.-]"
_KEY_HINT_PATTERN = "[0-9]|[a-z][A-Z]"
_CANDIDATE_RE = re.compile(
    f"(?<!{_KEY_CHAR_PATTERN})(?={_KEY_CHAR_PATTERN}*?(?:{_KEY_HINT_PATTERN})){_KEY_CHAR_PATTERN}{{10,}}(?<![.])={{0,2}}"
)
# Prefixes that introduce a value, regardless of the characters it contains.
_CREDENTIAL_PATTERN = (
    "pass(?:word|wd|phrase|code)?|pwd|secret|token|key|credential|bearer|auth"
)
_VALUE_PREFIX_PATTERN = rf"""(?i:[=:][ \t-\r]*|(?:{_CREDENTIAL_PATTERN})s?["']?[ \t-\r]+(?:(?:is|was)[ \t-\r]+)?)"""
_MIN_VALUE_LENGTH = 8
_MIN_LENGTH_PATTERN = rf"\S{{{_MIN_VALUE_LENGTH}}}"
_VALUE_PREFIX_RE = re.compile(
    f"{_VALUE_PREFIX_PATTERN}(?={_MIN_LENGTH_PATTERN})", re.ASCII
)
_VALUE_RE = re.compile(r"\S+", re.ASCII)
# A nested value, such as a URL query parameter, ends at the next separator.
_FIELD_RE = re.compile(rf"""["']?([^\s=:&,;"']{{{_MIN_VALUE_LENGTH},}})""", re.ASCII)
_OPENERS, _CLOSERS = "\"'`", "\"'`,;.)]}"

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "chance": pa.float64(),
    }.items()
)
_FINDING_TYPE = pa.struct(
    {
        "before": pa.string(),
        "value": pa.string(),
        "after": pa.string(),
        "label": pa.int32(),
    }.items()
)


@dataclass(frozen=True)
class SecretModel:
    """A fixed-size trained network with its calibration and decision threshold."""

    network: CharNetwork
    scale: PlattScale
    threshold: float
    # Fraction of held-out secrets fully covered by a scan; non-candidates count as misses.
    recall: float | None = None

    def chances(self, candidates: list[tuple[str, int, int]]) -> np.ndarray:
        """Return the secret probability of each (text, start, end): the maximum over its frames."""
        frame_groups = [list(extract_frames(*candidate)) for candidate in candidates]
        frames = np.array(
            [frame for group in frame_groups for frame in group], np.uint8
        ).reshape(-1, FRAME_SIZE)
        candidate_indices = np.repeat(
            np.arange(len(frame_groups)), [len(group) for group in frame_groups]
        )
        max_logits = np.full(len(frame_groups), -np.inf)
        np.maximum.at(max_logits, candidate_indices, self.network.logits(frames))
        return self.scale(max_logits)


def label_candidates(docs: DataFrame) -> DataFrame:
    """Return all candidates as findings (``before``, ``value``, ``after``) for review or training.

    The initial ``label`` is 1 if regex matches cover at least half of the value, otherwise 0.
    """
    return docs.select(
        inline(apply_text_udf(lambda: _extract_findings, pa.list_(_FINDING_TYPE)))
    )


def train_secret_model(
    findings: DataFrame,
    target_recall: float = 0.98,
    max_examples: int = 6_000,
    steps: int = 1_000,
) -> SecretModel | None:
    """Train a model on labelled findings, hash-sampling at most ``max_examples`` per label.

    Each example is a finding's first frame. A quarter are held out to calibrate the network and to
    lower the threshold from 0.5 until both the network and a scan of their text achieve
    ``target_recall`` with 95% confidence. If candidate extraction misses too many secrets for that,
    the threshold retains all the others, and the model's ``recall`` reports the recall achieved.

    Findings are deduplicated, those without a value or label are dropped, and null context is
    treated as empty. Returns None if either label has fewer than four findings.
    """
    distinct_df = checkpoint(
        findings.where((length("value") > 0) & col("label").isin(0, 1))
        .select(
            right(coalesce("before", lit("")), lit(BEFORE)).alias("before"),
            substring("value", 1, INSIDE + AFTER).alias("value"),
            substring(coalesce("after", lit("")), 1, AFTER).alias("after"),
            "label",
        )
        .distinct()
    )
    negative_df, positive_df = (
        bounded_sample(
            distinct_df.where(col("label") == label), max_examples, *distinct_df.columns
        )
        for label in (0, 1)
    )
    examples = negative_df.union(positive_df).collect()
    labels = np.array([example.label for example in examples])
    if min(labels.sum(), len(labels) - labels.sum()) < 4:
        return None
    frames = np.array([_first_frame(*example[:3]) for example in examples])
    held_out = np.arange(len(labels)) % 4 == 0
    network = CharNetwork()
    network.fit(frames[~held_out], labels[~held_out], steps)
    logits = network.logits(frames[held_out])
    scale = PlattScale.fit(logits, labels[held_out])
    threshold = recall_threshold(scale(logits[labels[held_out] == 1]), target_recall)
    model = SecretModel(network, scale, min(threshold, 0.5))
    secrets = [examples[i][:3] for i in np.flatnonzero(held_out & (labels == 1))]
    return _tune_threshold_for_recall(model, secrets, target_recall)


def find_secrets(docs: DataFrame, model: SecretModel | None) -> DataFrame:
    """Add a ``secrets`` column of (``kind``, ``start``, ``end``) spans, sorted by start, then kind.

    Offsets are in code points and ``end`` is exclusive. Each pattern's leftmost non-overlapping
    matches are reported if they meet its minimum length, regardless of the model. The model adds
    candidates not fully covered by those matches as kind ``learned``, with their probability in
    ``chance``. Rows are scanned independently, so duplicate rows get identical results. Null and
    empty texts produce an empty list.
    """
    return docs.withColumn(
        "secrets", apply_text_udf(partial(_make_scanner, model), pa.list_(_SPAN_TYPE))
    )


def redact_secrets(
    text: Column, secrets: Column, placeholder: str = "[SECRET]"
) -> Column:
    """Replace each group of overlapping spans in the text with ``placeholder``."""

    def redact_span(acc: Column, span: Column) -> Column:
        gap = substring(text, acc["place"] + 1, span["start"] - acc["place"])
        segment = when(
            span["start"] >= acc["place"], concat(gap, lit(placeholder))
        ).otherwise("")
        offset = greatest(acc["place"], span["end"])
        return struct(concat(acc["text"], segment).alias("text"), offset.alias("place"))

    def append_remainder(acc: Column) -> Column:
        return concat(acc["text"], substr(text, acc["place"] + 1))

    initial = struct(lit("").alias("text"), lit(0).cast("long").alias("place"))
    return aggregate(secrets, initial, redact_span, append_remainder)


def _tune_threshold_for_recall(
    model: SecretModel, secrets: list[tuple], target_recall: float
) -> SecretModel:
    """Lower the model's threshold until a scan of the given secrets meets the target recall."""
    spans_by_text = _find_spans(
        list(map("".join, secrets)), replace(model, threshold=0.0)
    )
    secret_scores = np.empty(len(secrets))
    for i, ((before, value, _), spans) in enumerate(zip(secrets, spans_by_text)):
        char_scores = np.full(len(before) + len(value), -1.0)
        for _, start, end, probability in spans:
            char_scores[start:end] = np.maximum(
                char_scores[start:end], 1 if probability is None else probability
            )
        secret_scores[i] = char_scores[len(before) :].min()
    required_threshold = max(
        recall_threshold(secret_scores, target_recall),
        secret_scores[secret_scores >= 0].min(initial=1),
    )
    threshold = float(min(model.threshold, required_threshold))
    return replace(
        model, threshold=threshold, recall=float(np.mean(secret_scores >= threshold))
    )


def _make_scanner(model: SecretModel | None) -> TextBatchFunction:
    return lambda texts: [
        list(_drop_nested_learned_spans(spans)) for spans in _find_spans(texts, model)
    ]


def _find_spans(texts: list[str], model: SecretModel | None) -> list[list[tuple]]:
    spans = _find_pattern_spans(texts)
    if model:
        candidates = [
            candidate for candidate in _candidates(texts, spans) if candidate[-1] < 1
        ]
        probabilities = model.chances(
            [(texts[i], start, end) for i, start, end, _ in candidates]
        )
        for (i, start, end, _), probability in zip(candidates, probabilities.tolist()):
            if probability >= model.threshold:
                spans[i].append((LEARNED, start, end, probability))
    return spans


def _drop_nested_learned_spans(spans: list[tuple]) -> Iterator[tuple]:
    """Yield a text's spans in start order, skipping learned spans inside another learned span."""
    max_end = 0
    for kind, start, end, probability in sorted(spans, key=lambda span: span[1]):
        if kind != LEARNED:
            yield kind, start, end, probability
        elif end > max_end:
            max_end = end
            yield kind, start, end, round(probability, 4)


def _extract_findings(texts: list[str]) -> list[list[tuple]]:
    findings = [[] for _ in texts]
    for i, start, end, coverage in _candidates(texts, _find_pattern_spans(texts)):
        text = texts[i]
        before = text[max(start - BEFORE, 0) : start]
        after = text[end : end + AFTER]
        findings[i].append((before, text[start:end], after, int(coverage >= 0.5)))
    return findings


def _find_pattern_spans(texts: list[str]) -> list[list[tuple]]:
    spans = [[] for _ in texts]
    for kind, (pattern, min_length) in PATTERNS.items():
        for i in _matching_text_indices(texts, pattern):
            for match in re.finditer(pattern, texts[i], re.ASCII):
                if len(match[match.lastindex or 0]) >= min_length:
                    spans[i].append((kind, *match.span(), None))
    return spans


def _candidates(texts: list[str], spans: list[list[tuple]]) -> Iterator[tuple]:
    """Yield (text index, start, end, fraction covered by ``spans``) for each candidate."""
    offsets_by_text = defaultdict(set)
    for i in _matching_text_indices(texts, _KEY_HINT_PATTERN):
        offsets_by_text[i].update(
            match.span() for match in _CANDIDATE_RE.finditer(texts[i])
        )
    for i in _matching_text_indices(texts, _VALUE_PREFIX_PATTERN + _MIN_LENGTH_PATTERN):
        offsets_by_text[i].update(_find_prefixed_values(texts[i]))
    for i, offsets in offsets_by_text.items():
        covered = np.zeros(len(texts[i]), bool)
        for _, start, end, _ in spans[i]:
            covered[start:end] = True
        for start, end in sorted(offsets, key=lambda span: (span[0], -span[1])):
            yield i, start, end, covered[start:end].mean()


def _find_prefixed_values(text: str) -> Iterator[tuple[int, int]]:
    """Yield value offsets, trimming quotes and punctuation if the result is still long enough."""
    end = 0
    for prefix in _VALUE_PREFIX_RE.finditer(text):
        start = prefix.end()
        if start >= end:
            value = _VALUE_RE.match(text, start)[0]
            end = start + len(value)
            trim_start = end - len(value.lstrip(_OPENERS))
            trim_end = start + len(value.rstrip(_CLOSERS))
            yield (
                (trim_start, trim_end)
                if trim_end - trim_start >= _MIN_VALUE_LENGTH
                else (start, end)
            )
        elif field := _FIELD_RE.match(text, start):
            yield field.span(1)


def _matching_text_indices(texts: list[str], pattern: str) -> list[int]:
    """Return the indices of matching texts. This Arrow prefilter is much faster than ``re``."""
    is_match = pc.match_substring_regex(pa.array(texts, pa.large_string()), pattern)
    return pc.indices_nonzero(is_match).to_pylist()


def _first_frame(before: str, value: str, after: str) -> np.ndarray:
    return next(
        extract_frames(before + value + after, len(before), len(before) + len(value))
    )
