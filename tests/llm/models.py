"""Brute-force reference implementations of the corpus operators, in plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text):
    return (text or "").encode().lower().decode()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def windows(items, width):
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]


def find_repeated_positions(items, width, counts):
    """Return the positions covered by any window that occurs more than once in ``counts``."""
    starts = (i for i, window in enumerate(windows(items, width)) if counts[window] > 1)
    return {start + offset for start in starts for offset in range(width)}


def remove_repeated_passages(texts, width):
    docs = [words(text) for text in texts]
    counts = Counter(window for doc in docs for window in windows(doc, width))
    repeats = [find_repeated_positions(doc, width, counts) for doc in docs]
    return [
        [w for i, w in enumerate(doc) if i not in drop]
        for doc, drop in zip(docs, repeats)
    ]


def find_phrase_occurrences(text, phrases):
    """Return the word count and the (start, label) of every phrase occurrence."""
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))
    occurrences = [
        (start, label)
        for phrase, label in phrases.items()
        for start, window in enumerate(windows(tokens, len(phrase.split())))
        if " ".join(window) == phrase
    ]
    return len(tokens), occurrences


def compute_text_statistics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    return {
        "n_words": len(tokens),
        "word_chars": len("".join(tokens)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            find_repeated_positions(tokens, 8, Counter(windows(tokens, 8)))
        ),
    }


def shingles(text, width):
    tokens = words(lowercase_ascii(text))
    return frozenset(windows(tokens, min(width, len(tokens))) if tokens else ())


def find_similar_pairs(sets, threshold):
    """Return the Jaccard similarity of each index pair whose sets meet the threshold."""
    min_score = Fraction(str(threshold))
    pairs = (
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a]
        and threshold - 0.01 <= len(sets[b]) / len(sets[a]) <= 1.01 / threshold
    )
    scores = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    return {pair: score for pair, score in scores.items() if score >= min_score}


def find_connected_components(num_nodes, edges):
    """Return, for each node, the set of nodes in its connected component."""
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return components


def passes_luhn(digits):
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, doubled + digits[::-2])) % 10 == 0


def personal_spans(text):
    def extract_digits(value):
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda v: 13 <= len(extract_digits(v)) <= 19
            and passes_luhn(extract_digits(v)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda v: 9 <= len(extract_digits(v)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def secret_spans(text):
    key_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    rules = {
        "assign": (
            key_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 18),
        "hex": ("[0-9a-f]+", 0, 16),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def format_spans(spans):
    return ",".join(":".join(map(str, span)) for span in spans)


def compute_mix_targets(sizes, weights, budget_fraction=1, max_epochs=3):
    """Return each source's token target, iteratively redistributing capped sources' excess."""
    targets, budget = dict.fromkeys(sizes, 0), budget_fraction * sum(sizes.values())
    uncapped = {source for source in sizes if weights[source]}
    while uncapped:
        total_weight = sum(weights[source] for source in uncapped)
        targets |= {
            source: budget * weights[source] / total_weight for source in uncapped
        }
        capped = {
            source
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        }
        if not capped:
            break
        targets |= {source: max_epochs * sizes[source] for source in capped}
        uncapped, budget = uncapped - capped, budget - sum(
            targets[source] for source in capped
        )
    return targets


def compute_paragraph_similarity(old_text, new_text):
    a, b = (
        Counter(re.findall(r"[^\n\r]+", text or "")) for text in (old_text, new_text)
    )
    return (a & b).total() / (a | b).total() if a or b else 1.0
