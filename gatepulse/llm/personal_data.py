"""Redact personal data (PII) and the terms that could disclose it.

Identifiers are detected by pattern matching and treated as protected entities. The disclosure risk
of a term ``t`` for an entity ``c`` is based on their pointwise mutual information, estimated from
co-occurrence counts in the corpus:

    disclosure = PMI(c; t) / IC(c) = log(p(c | t) / p(c)) / -log p(c)

The score is 0 if the term is independent of the entity and 1 if it fully discloses it. See Sanchez
and Batet, "C-sanitized: a privacy model for document redaction and sanitization" (JASIST 2016).
Tasks emit entities and terms only as hashes, so intermediate tables contain no plaintext.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    explode_outer,
    log,
    posexplode,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from gatepulse.llm.arrays import (
    counts_to_offsets,
    to_list_array,
    sorted_unique,
    split_by_offsets,
)
from gatepulse.llm.frames import (
    DOC_KEY_COLUMN,
    WORK_COLUMN,
    join_doc_results,
    document_key,
    flat_map_texts,
    materialize_and_free_shuffles,
    prepare_for_join,
    split_text_batches,
    make_text_udf,
    expand_struct_fields,
)
from gatepulse.llm.words import ALPHANUMERIC_TABLE, TokenizedBatch

# Patterns that start with a run of characters consume it even if the rest does not match, which
# keeps the search linear. Such partial matches have no capture group value and are discarded.
PII_PATTERNS = {
    "email": re.compile(rb"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
    "ip": re.compile(rb"[0-9]++((?:\.[0-9]++){3})?"),
    "card": re.compile(rb"([0-9](?:[ -]?[0-9])++)"),
    "phone": re.compile(rb"(\+[0-9][ ().0-9-]+[0-9])"),
}
# The patterns above match adjacent numbers as one run that is too long to be valid. Within such a
# run, detect cards by issuer prefix and standard digit grouping, and phones by the leading plus.
_EMBEDDED_NUMBER_PATTERNS = {
    "card": re.compile(
        rb"""(?<![0-9]) (?=[3-6]|2[2-7]) (?=(
            [0-9]{13,19} | [0-9]{4} (?:[ -][0-9]{4}){3} | [0-9]{4} [ -][0-9]{6} [ -][0-9]{4,5}
        ) (?![0-9]))""",
        re.VERBOSE,
    ),
    "phone": re.compile(rb"(\+[0-9](?:[ ().-]{0,2}[0-9]){8,14})(?![0-9])"),
}
_DIGIT_RUN_PATTERN = re.compile(rb"[+0-9][ ().0-9-]{9,}")
_NON_DIGIT_BYTES = bytes(byte for byte in range(256) if not bytes([byte]).isdigit())

_TERMS_TYPE = pa.list_(pa.int64())
_MENTIONS_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "entities": pa.list_(pa.binary()),
        "free": _TERMS_TYPE,
        "inner": _TERMS_TYPE,
    }
)
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_RESULT_TYPE = pa.struct({"spans": pa.list_(_SPAN_TYPE), "sanitised_text": pa.string()})


class _Span(NamedTuple):
    """A labelled byte range within a single text."""

    kind: str
    start: int
    end: int


def sanitise(
    docs: DataFrame,
    names: Sequence[str] = (),
    broader_terms: Mapping[str, str] | None = None,
    generalise_from: float = 0.95,
    remove_from: float = 0.99,
    min_contexts: int = 3,
) -> DataFrame:
    """Add ``spans``, the personal data found in each text, and the redacted ``sanitised_text``.

    Protected entities are email addresses, IPv4 addresses, card numbers that pass the Luhn check,
    phone numbers in international format, and the given ``names``. Each is replaced by a
    placeholder for its kind, such as ``[EMAIL]``. A card or phone number embedded in a longer run
    of digits has the kind ``number``.

    A term (a run of letters and digits, with A-Z lowercased) co-occurs with an entity in every
    document that contains both, at any distance. A document's context is the set of its terms
    outside identifiers. A term is scored only if it appears in at least ``min_contexts`` distinct
    contexts of the entity, so exact duplicates add no contexts, while near-duplicates with
    different terms do.

    A term with a disclosure score of at least ``remove_from`` is removed from every text. One that
    reaches ``generalise_from`` is replaced by its entry in ``broader_terms``, falling back to its
    class: ``[NUMBER]``, ``[NAME]`` or ``[WORD]``.

    Each span has a ``kind`` (email, ip, card, phone, number, name, generalised or removed), a
    ``start`` and an exclusive ``end`` in code points. Spans are sorted by kind in that order, then
    by start. ``number`` spans and spans of different kinds may overlap. Texts with no spans are
    unchanged, and null stays null. Duplicate rows count as separate documents and each get the
    same result.
    """
    if not 0 < generalise_from <= remove_from:
        raise ValueError("Need 0 < generalise_from <= remove_from.")
    name_pattern = _compile_name_pattern(names)
    texts = docs.select(document_key(), "text")
    mentions = flat_map_texts(
        texts.select("text"),
        lambda batch: _generate_mention_rows(batch, name_pattern),
        _MENTIONS_SCHEMA,
    )
    mentions = materialize_and_free_shuffles(
        mentions.withColumn("context", xxhash64("free")), "mentions"
    )
    n_docs = texts.count()
    entities = _find_recurring_entities(mentions, n_docs, generalise_from, min_contexts)
    pairs = _count_co_occurrences(
        mentions, entities, _aggregate_term_counts(texts), min_contexts
    )
    scores = _compute_disclosure_scores(pairs, n_docs).where(
        col("score") >= generalise_from
    )
    sensitive_terms = scores.select(
        "term", (col("score") >= remove_from).alias("is_removed")
    )

    term_sets_udf = make_text_udf(
        lambda text_batch: to_list_array(_extract_term_sets(text_batch)), _TERMS_TYPE
    )
    doc_terms = texts.select(
        DOC_KEY_COLUMN, explode_outer(term_sets_udf("text")).alias("term")
    )
    matched_terms = doc_terms.join(prepare_for_join(sensitive_terms, "term"), "term")
    terms_by_doc = matched_terms.groupBy(DOC_KEY_COLUMN).agg(
        collect_set(struct(*sensitive_terms.columns)).alias(WORK_COLUMN)
    )

    replacements = {
        term.encode().lower(): replacement.encode()
        for term, replacement in (broader_terms or {}).items()
    }
    redact_udf = make_text_udf(
        lambda texts, terms: _redact_batch(texts, terms, name_pattern, replacements),
        _RESULT_TYPE,
    )
    result = expand_struct_fields(
        join_doc_results(docs, terms_by_doc),
        redact_udf("text", WORK_COLUMN),
        _RESULT_TYPE,
    )
    return result.withColumn("sanitised_text", coalesce("sanitised_text", "text"))


def _compile_name_pattern(names: Sequence[str]) -> re.Pattern | None:
    alternatives = [
        re.escape(name.encode())
        for name in sorted(names, key=len, reverse=True)
        if name
    ]
    word_char = rb"[0-9A-Za-z\x80-\xff]"
    pattern = b"(?<!%b)(?:%b)(?!%b)" % (word_char, b"|".join(alternatives), word_char)
    return re.compile(pattern, re.IGNORECASE) if alternatives else None


def _is_valid_entity(kind: str, value: bytes) -> bool:
    digits = value.translate(None, _NON_DIGIT_BYTES)
    if kind == "ip":
        octets = [octet.lstrip(b"0") for octet in value.split(b".")]
        return all(len(octet) <= 3 and int(octet or b"0") <= 255 for octet in octets)
    if kind == "card":
        luhn_values = (
            (digit - 48) << (index % 2) for index, digit in enumerate(reversed(digits))
        )
        return (
            13 <= len(digits) <= 19
            and sum(n // 10 + n % 10 for n in luhn_values) % 10 == 0
        )
    return kind == "email" or 9 <= len(digits) <= 15


def _find_entities(data: bytes, name_pattern: re.Pattern | None) -> list[_Span]:
    spans = [
        _Span(kind, *match.span())
        for kind, pattern in PII_PATTERNS.items()
        if kind != "email" or b"@" in data
        for match in pattern.finditer(data)
        if match[1] and _is_valid_entity(kind, match[0])
    ]
    name_matches = name_pattern.finditer(data) if name_pattern else ()
    return [
        *spans,
        *_find_embedded_numbers(data, spans),
        *(_Span("name", *match.span()) for match in name_matches),
    ]


def _find_embedded_numbers(data: bytes, known_spans: Sequence[_Span]) -> list[_Span]:
    """Find card and phone numbers inside longer runs of digits, excluding ``known_spans``."""
    masked = bytearray(data)
    for _, start, end in known_spans:
        masked[start:end] = bytes(end - start)
    return sorted(
        _Span("number", *match.span(1))
        for run in _DIGIT_RUN_PATTERN.finditer(masked)
        for kind, pattern in _EMBEDDED_NUMBER_PATTERNS.items()
        for match in pattern.finditer(masked, *run.span())
        if _is_valid_entity(kind, match[1])
    )


def _may_have_entities(texts: pa.Array, name_pattern: re.Pattern | None) -> np.ndarray:
    is_candidate = (
        texts.is_valid() if name_pattern else pc.match_substring_regex(texts, "[0-9@]")
    )
    return is_candidate.fill_null(False).to_numpy(zero_copy_only=False)


def _extract_non_entity_terms(
    text: pa.Array, spans: Sequence[_Span]
) -> tuple[np.ndarray, ...]:
    """Return the starts, ends and hashes of a single text's terms that do not overlap ``spans``."""
    terms = TokenizedBatch(text, ALPHANUMERIC_TABLE, lower=True)
    keep_mask = np.ones(len(terms.starts), bool)
    for _, start, end in spans:
        keep_mask[
            terms.ends.searchsorted(start, "right") : terms.starts.searchsorted(end)
        ] = False
    return (
        terms.starts[keep_mask],
        terms.ends[keep_mask],
        terms.hashes().view(np.int64)[keep_mask],
    )


def _digest(value: bytes) -> bytes:
    return hashlib.blake2b(value, digest_size=16).digest()


def _generate_mention_rows(
    batch: pa.RecordBatch, name_pattern: re.Pattern | None
) -> Iterator[dict]:
    """Yield the text digest, entities and terms of each document that contains an entity.

    ``inner`` holds the terms that occur only within identifiers, and ``free`` holds the rest.
    """
    texts = batch["text"]
    rows = []
    digests = []
    entities = []
    context_terms = []
    for row in np.flatnonzero(_may_have_entities(texts, name_pattern)):
        data = texts[row].as_buffer().to_pybytes()
        if not (spans := _find_entities(data, name_pattern)):
            continue
        values = set()
        for kind, start, end in spans:
            ignored_bytes = (
                _NON_DIGIT_BYTES if kind in ("card", "phone", "number") else b""
            )
            values.add(data[start:end].lower().translate(None, ignored_bytes))
        rows.append(row)
        digests.append(_digest(data))
        entities.append(sorted(map(_digest, values)))
        context_terms.append(
            sorted_unique(_extract_non_entity_terms(texts[row : row + 1], spans)[2])
        )
    if rows:
        term_sets = zip(
            _extract_term_sets(texts.take(rows)), context_terms, strict=True
        )
        entity_terms = to_list_array(
            [
                np.setdiff1d(all_terms, context, assume_unique=True)
                for all_terms, context in term_sets
            ]
        )
        yield {
            "digest": digests,
            "entities": entities,
            "free": to_list_array(context_terms),
            "inner": entity_terms,
        }


def _find_recurring_entities(
    mentions: DataFrame, n_docs: int, min_score: float, min_contexts: int
) -> DataFrame:
    """Return entities with at least ``min_contexts`` contexts, one row per entity and unique text.

    A term co-occurs with an entity in at most ``n_entity`` documents, so if its document frequency
    exceeds ``max_n_term``, its disclosure score cannot reach ``min_score``.
    """
    doc_entities = mentions.select(
        "digest", "context", explode("entities").alias("entity")
    )
    counts = doc_entities.groupBy("entity").agg(
        count("*").alias("n_entity"), count_distinct("context").alias("n_contexts")
    )
    max_doc_frequency = ceil(
        col("n_entity") * F.pow(n_docs / col("n_entity"), 1.0 - min_score)
    )
    recurring = counts.where(col("n_contexts") >= min_contexts)
    recurring = recurring.select(
        "entity", "n_entity", max_doc_frequency.alias("max_n_term")
    )
    recurring_mentions = doc_entities.drop("context").join(
        prepare_for_join(recurring, "entity"), "entity"
    )
    return materialize_and_free_shuffles(recurring_mentions.distinct(), "entities")


def _count_co_occurrences(
    mentions: DataFrame, entities: DataFrame, term_counts: DataFrame, min_contexts: int
) -> DataFrame:
    """Return joint and marginal document counts for entity-term pairs with enough shared contexts.

    Terms too rare or too common to disclose any entity in a text are pruned before pairing.
    """
    may_disclose = col("n_term") <= col("max_n_term")
    frequency_limits = entities.groupBy("digest").agg(
        F.max("max_n_term").alias("max_n_term")
    )
    doc_terms = mentions.join(
        prepare_for_join(frequency_limits, "digest"), "digest"
    ).withColumn("n_free", size("free"))
    doc_terms = doc_terms.select(
        "*", posexplode(concat("free", "inner")).alias("place", "term")
    )
    doc_terms = doc_terms.join(
        prepare_for_join(term_counts.where(col("n_term") >= min_contexts), "term"),
        "term",
    )
    context = when(col("place") < col("n_free"), col("context")).alias("context")
    doc_terms = doc_terms.where(may_disclose).select(
        "digest", "term", "n_term", context
    )

    co_occurrences = doc_terms.join(entities, "digest").where(may_disclose)
    pairs = co_occurrences.groupBy("entity", "term", "n_entity", "n_term").agg(
        count("*").alias("n_both"), count_distinct("context").alias("n_contexts")
    )
    return pairs.where(col("n_contexts") >= min_contexts)


def _extract_term_sets(texts: pa.Array) -> list[np.ndarray]:
    terms = TokenizedBatch(texts, ALPHANUMERIC_TABLE, lower=True)
    return [
        sorted_unique(hashes)
        for hashes in split_by_offsets(terms.hashes().view(np.int64), terms.bounds)
    ]


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        term_sets = [
            terms
            for chunk in split_text_batches([batch])
            for terms in _extract_term_sets(chunk["text"])
        ]
        yield pa.record_batch(
            [*np.unique_counts(np.concatenate(term_sets))], names=["term", "n"]
        )


def _aggregate_term_counts(texts: DataFrame) -> DataFrame:
    partial_counts = texts.select("text").mapInArrow(
        _count_document_frequencies, "term bigint, n bigint"
    )
    return partial_counts.groupBy("term").agg(F.sum("n").alias("n_term"))


def _compute_disclosure_scores(pairs: DataFrame, n_docs: int) -> DataFrame:
    """Return each term's maximum disclosure score.

    An entity that appears in every document has zero information content and is not scored.
    """
    information_content = log(n_docs / col("n_entity"))
    pmi = information_content + log(col("n_both") / col("n_term"))
    return pairs.groupBy("term").agg(
        F.max(try_divide(pmi, information_content)).alias("score")
    )


def _redact_batch(
    texts: pa.Array,
    sensitive_terms: pa.Array,
    name_pattern: re.Pattern | None,
    replacements: Mapping[bytes, bytes],
) -> pa.Array:
    """Return the spans and sanitised text for each row; the text is null if nothing is redacted."""
    results = [([], None)] * len(texts)
    has_terms = sensitive_terms.is_valid().to_numpy(zero_copy_only=False)
    for row in np.flatnonzero(_may_have_entities(texts, name_pattern) | has_terms):
        data = texts[row].as_buffer().to_pybytes()
        spans = _find_entities(data, name_pattern)
        if has_terms[row]:
            starts, ends, hashes = _extract_non_entity_terms(
                texts[row : row + 1], spans
            )
            term_actions = sensitive_terms[row].as_py()
            for kind, is_removed in (("generalised", False), ("removed", True)):
                terms = [
                    action["term"]
                    for action in term_actions
                    if action["is_removed"] == is_removed
                ]
                indices = np.flatnonzero(np.isin(hashes, np.array(terms, np.int64)))
                spans += [_Span(kind, int(starts[i]), int(ends[i])) for i in indices]
        if spans:
            char_offsets = counts_to_offsets(
                np.frombuffer(data, np.uint8) & 0xC0 != 0x80
            )
            char_spans = [
                (kind, char_offsets[start], char_offsets[end])
                for kind, start, end in spans
            ]
            results[row] = char_spans, _replace(data, spans, replacements).decode(
                errors="replace"
            )
    return pa.array(results, _RESULT_TYPE)


def _replace(
    data: bytes, spans: Sequence[_Span], replacements: Mapping[bytes, bytes]
) -> bytes:
    """Replace each span in ``data``. Overlapping spans are merged and use the first replacement."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [
                data[cursor:start],
                _get_replacement(kind, data[start:end], replacements),
            ]
        cursor = max(cursor, end)
    return b"".join([*parts, data[cursor:]])


def _get_replacement(
    kind: str, value: bytes, replacements: Mapping[bytes, bytes]
) -> bytes:
    if kind == "removed":
        return b""
    if kind != "generalised":
        return f"[{kind.upper()}]".encode()
    term_class = (
        b"[NUMBER]"
        if value.isdigit()
        else b"[NAME]" if value[:1].isupper() else b"[WORD]"
    )
    return replacements.get(value.lower(), term_class)
