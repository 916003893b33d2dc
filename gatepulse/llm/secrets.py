"""Secret detection using fixed rules, plus a character-level neural network for what they miss.

Heuristic patterns generate candidates: long non-prose tokens, values after a keyword such as
"password", and passwords in URLs. The network scores each candidate with its surrounding context.
Scores are calibrated to probabilities on held-out findings, which are also used to choose a
threshold at which the patterns and the network together meet a target recall.
"""

from __future__ import annotations

import math
import re
import warnings
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    left,
    lit,
    right,
    xxhash64,
)

from gatepulse.llm.character_network import Example, Network, sigmoid, train
from gatepulse.llm.frames import (
    sample_by_label,
    flat_map_texts,
    make_text_udf,
    expand_struct_fields,
)

CONTEXT_CHARS = 24
MASK = "[SECRET]"

# Rules that are always trusted, as (pattern, minimum secret length). Group 1 captures the secret.
RULES = {
    "assign": (
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        12,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile(r"([0-9a-f]{16,})"), 16),
}
# Heuristic candidates include long tokens with a digit, an underscore or a camelCase boundary.
LEARNED_KIND = "learned"
_TOKEN_PATTERN = re.compile(
    r"[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{10,}[A-Za-z0-9+/_-]={0,2}"
)
_NON_PROSE_PATTERN = re.compile(r"[0-9_]|[a-z][A-Z]")
# They also include URL passwords and any value after a keyword, which may be part of a longer name.
_SECRET_KEYWORDS = (
    r"pass(?:word|wd|phrase|code)|(?:\b|_)(?:pass|pw|auth)\b|pwd|secret|token|credential|bearer"
    r"|authorization|(?:api|access|private)[_ -]?key"
)
# Consume the name even when no separator follows, so that the search runs in linear time.
_KEYWORD_PATTERN = re.compile(
    rf"""(?:{_SECRET_KEYWORDS}) [\w-]*+ (?:[ ]key\b)? (?P<separator>
        (?: ["'\]]*+ \s*+ (?:=>|:=|={{2,3}}(?=\s)|[:=]) \s*+ | \s++ (?:(?:is|was):?\s++)? | \( )
        (?:(?:basic|bearer|token)[ ]++(?![:=]))?
    )?""",
    re.IGNORECASE | re.ASCII | re.VERBOSE,
)
_QUOTED_VALUE_PATTERN = re.compile(
    r"""(["'`])(?P<value>(?:\\.|(?!\1)[^\\])*+)\1""", re.DOTALL
)
_UNQUOTED_VALUE_PATTERN = re.compile(r"""["'`]?(?P<value>\S*[^\s"'`,;.])""")
_URL_PASSWORD_PATTERN = re.compile(r"://[^\s:/]*+:(?P<value>(?:(?!://)\S)+)@")
# Matches every text that contains a candidate, with few false positives.
_PREFILTER_PATTERN = (
    rf"{_NON_PROSE_PATTERN.pattern}|(?i:{_SECRET_KEYWORDS})|://|AKIA|[a-f]{{16}}"
)

_EXAMPLE_COLUMNS = ("before", "value", "after")
_SPAN_FIELDS = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
_CANDIDATES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        **_SPAN_FIELDS,
        **dict.fromkeys(_EXAMPLE_COLUMNS, pa.string()),
    }
)
_SECRET_TYPE = pa.struct({**_SPAN_FIELDS, "probability": pa.float64()})
_RESULT_TYPE = pa.struct(
    {"secrets": pa.list_(_SECRET_TYPE), "masked_text": pa.string()}
)


class _Candidate(NamedTuple):
    kind: str
    start: int
    end: int
    example: Example


class SecretModel(NamedTuple):
    """Calibrated classifier returned by ``fit_secret_model``. It can be pickled for later runs."""

    network: Network
    slope: float
    intercept: float
    threshold: float
    # Fraction of the held-out secrets that a scan masks completely.
    recall: float | None = None

    def probabilities(self, examples: Sequence[Example]) -> np.ndarray:
        logits = self.network.logits(examples).astype(np.float64)
        return sigmoid(self.slope * logits + self.intercept)


def find_candidates(docs: DataFrame) -> DataFrame:
    """Return every string matched by the rules or the heuristic patterns, for labelling.

    Each row has ``doc_id``, the ``kind``, ``start`` and ``end`` as in ``scan_secrets``, the
    ``value``, and the context ``before`` and ``after`` it.
    """

    def explode_candidates(batch):
        rows = [
            (batch["doc_id"][row_index].as_py(), *candidate[:3], *candidate.example)
            for row_index, _, candidates in _texts_with_candidates(batch["text"])
            for candidate in candidates
        ]
        if rows:
            yield dict(
                zip(_CANDIDATES_SCHEMA.names, zip(*rows, strict=True), strict=True)
            )

    return flat_map_texts(
        docs.select("doc_id", "text"), explode_candidates, _CANDIDATES_SCHEMA
    )


def fit_secret_model(
    findings: DataFrame,
    min_recall: float = 0.99,
    sample_per_label: int = 4000,
    steps: int = 300,
    seed: int = 0,
) -> SecretModel | None:
    """Train on ``findings``: candidates (``before``, ``value``, ``after``) labelled ``is_secret``.

    At most ``sample_per_label`` distinct findings per label are used. A quarter are held out for
    Platt scaling and threshold selection. The threshold starts at 0.5 and is lowered until a scan
    of the held-out texts completely masks ``min_recall`` of their secrets. If too few secrets are
    extracted as candidates to reach that, the threshold accepts all that are, and a warning is
    issued. The model's ``recall`` is the recall achieved. Null texts are treated as empty, and
    unlabelled rows are skipped.
    Return None unless each label has at least two distinct findings.
    """
    if not 0 < min_recall <= 1:
        raise ValueError("The recall must be above 0 and at most 1.")
    before, value, after = (coalesce(name, lit("")) for name in _EXAMPLE_COLUMNS)
    context_chars = lit(CONTEXT_CHARS)
    labelled = findings.where("is_secret IS NOT NULL").select(
        right(before, context_chars),
        value,
        left(after, context_chars),
        col("is_secret").cast("boolean"),
    )
    labelled = labelled.toDF(*_EXAMPLE_COLUMNS, "is_secret")
    distinct_count = approx_count_distinct(xxhash64(*_EXAMPLE_COLUMNS))
    label_counts = dict(labelled.groupBy("is_secret").agg(distinct_count).collect())
    if len(label_counts) < 2:
        return None
    sample = sample_by_label(
        labelled, "is_secret", label_counts, sample_per_label
    ).collect()
    sample.sort(key=lambda row: (row["is_secret"], row["draw"]))
    labels = np.array([row["is_secret"] for row in sample], bool)
    if min(labels.sum(), (~labels).sum()) < 2:
        return None

    examples = np.array([row[:3] for row in sample], object)
    is_held_out = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % 4 == 1
    network = train(examples[~is_held_out], labels[~is_held_out], steps, seed)
    calibration = _calibrate(network.logits(examples[is_held_out]), labels[is_held_out])
    model = SecretModel(network, *calibration, threshold=0.5)
    scores = np.sort(
        [
            _max_masking_threshold(model, example)
            for example in examples[is_held_out & labels]
        ]
    )
    # An unseen secret scores below the k-th lowest of n scores with probability k / (n + 1).
    k = max(math.floor((1 - min_recall) * (len(scores) + 1)), 1)
    required_scores = scores[k - 1 :]
    threshold = float(
        required_scores[required_scores >= 0].min(initial=model.threshold)
    )
    recall = float(np.mean(scores >= threshold))
    if recall < min_recall:
        warnings.warn(
            f"Only {recall:.1%} of the held-out secrets become candidates.",
            stacklevel=2,
        )
    return model._replace(threshold=threshold, recall=recall)


def scan_secrets(docs: DataFrame, model: SecretModel | None) -> DataFrame:
    """Add a ``secrets`` column, and ``masked_text`` with their values replaced by ``[SECRET]``.

    Each secret has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and the model's
    ``probability``. Rule matches (assign, access, hex) are reported regardless of probability, and
    an assignment's span includes its name. Candidates not covered by rule matches are reported as
    ``learned`` if they reach the model's threshold. Secrets are sorted by start, then by kind in
    the order above. Without a model, only the rules apply and probabilities are null.

    Rows are scanned independently, so duplicate rows get the same result. A null text has no
    secrets and stays null.
    """
    result = expand_struct_fields(
        docs,
        make_text_udf(lambda t: _scan_batch(t, model), _RESULT_TYPE)("text"),
        _RESULT_TYPE,
    )
    return result.withColumn("masked_text", coalesce("masked_text", "text"))


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling, using smoothed targets so that separable data gives a finite slope."""
    num_positive = labels.sum()
    num_negative = (~labels).sum()
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    inputs = np.column_stack([logits.astype(np.float64), np.ones(len(logits))])

    def loss(params):
        return (np.logaddexp(0, inputs @ params) - targets * (inputs @ params)).sum()

    params = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(inputs @ params)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + 1e-9 * np.eye(2)
        newton_step = np.linalg.solve(hessian, inputs.T @ (targets - probs))
        params = min(
            (params + newton_step * 0.5**halvings for halvings in range(10)), key=loss
        )
    return float(params[0]), float(params[1])


def _max_masking_threshold(model: SecretModel, secret: Example) -> float:
    """Return the highest threshold at which a scan masks the whole value, or -1 if none does."""
    before, value, _ = secret
    text = "".join(secret)
    char_scores = np.full(len(text), -1.0)
    for candidate in _extract_candidates(text):
        score = (
            model.probabilities([candidate.example])[0]
            if candidate.kind == LEARNED_KIND
            else 1.0
        )
        value_span = slice(candidate.end - len(candidate.example[1]), candidate.end)
        char_scores[value_span] = np.maximum(char_scores[value_span], score)
    return float(char_scores[len(before) : len(before) + len(value)].min(initial=1.0))


def _find_heuristic_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the spans matched by the heuristic patterns. They may overlap or repeat."""
    yield from (
        match.span()
        for match in _TOKEN_PATTERN.finditer(text)
        if _NON_PROSE_PATTERN.search(match[0])
    )
    yield from (match.span("value") for match in _URL_PASSWORD_PATTERN.finditer(text))
    starts = [
        keyword.end()
        for keyword in _KEYWORD_PATTERN.finditer(text)
        if keyword["separator"]
    ]
    covered_end = 0
    for start, next_start in pairwise([*starts, len(text)]):
        # Inside a value already yielded in full, an unquoted match stops where the next value starts.
        limit = next_start if start < covered_end else len(text)
        match = _QUOTED_VALUE_PATTERN.match(
            text, start
        ) or _UNQUOTED_VALUE_PATTERN.match(text, start, limit)
        if match and match["value"]:
            covered_end = max(covered_end, match.end())
            yield match.span("value")


def _extract_candidates(text: str) -> list[_Candidate]:
    def make_example(start: int, end: int) -> Example:
        before = text[max(start - CONTEXT_CHARS, 0) : start]
        after = text[end : end + CONTEXT_CHARS]
        return before, text[start:end], after

    candidates = [
        _Candidate(kind, *match.span(), make_example(*match.span(1)))
        for kind, (pattern, min_length) in RULES.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    covered_by_rule = np.zeros(len(text), bool)
    for _, start, end, _ in candidates:
        covered_by_rule[start:end] = True
    candidates += [
        _Candidate(LEARNED_KIND, start, end, make_example(start, end))
        for start, end in sorted(set(_find_heuristic_spans(text)))
        if not covered_by_rule[start:end].all()
    ]
    return sorted(candidates, key=lambda candidate: candidate.start)


def _texts_with_candidates(
    texts: pa.Array,
) -> Iterator[tuple[int, str, list[_Candidate]]]:
    for row_index in np.flatnonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(False)
    ):
        text = texts[row_index].as_buffer().to_pybytes().decode(errors="replace")
        if candidates := _extract_candidates(text):
            yield row_index, text, candidates


def _scan_batch(texts: pa.Array, model: SecretModel | None) -> pa.Array:
    results = [([], None)] * len(texts)
    for row_index, text, candidates in _texts_with_candidates(texts):
        examples = [candidate.example for candidate in candidates]
        probs = (
            model.probabilities(examples).tolist() if model else [None] * len(examples)
        )
        secrets = [
            (candidate, prob)
            for candidate, prob in zip(candidates, probs, strict=True)
            if candidate.kind != LEARNED_KIND or (model and prob >= model.threshold)
        ]
        if secrets:
            masked_text = _mask_secrets(text, [candidate for candidate, _ in secrets])
            results[row_index] = [
                (*candidate[:3], prob) for candidate, prob in secrets
            ], masked_text
    return pa.array(results, _RESULT_TYPE)


def _mask_secrets(text: str, secrets: Sequence[_Candidate]) -> str:
    parts, cursor = [], 0
    for start, end in sorted(
        (secret.end - len(secret.example[1]), secret.end) for secret in secrets
    ):
        if start >= cursor:
            parts += [text[cursor:start], MASK]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
