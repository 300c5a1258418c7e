"""Naive reference implementations of the operators. Documents are passed as {doc_id: text}."""

import re
from calendar import monthrange
from collections import Counter
from fractions import Fraction
from hashlib import sha256
from itertools import combinations, groupby

import numpy as np
import xxhash


def repeated_substrings(texts, length):
    """Return each document's maximal removed byte ranges and its remaining bytes."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        is_removed = [False] * len(data)
        for pos in range(len(data) - length + 1):
            if data[pos : pos + length] in seen:
                is_removed[pos : pos + length] = [True] * length
            seen.add(data[pos : pos + length])
        runs = groupby(range(len(data)), is_removed.__getitem__)
        removed_runs = [list(run) for removed, run in runs if removed]
        remaining_bytes = bytes(
            byte for byte, removed in zip(data, is_removed) if not removed
        )
        results[doc_id] = (
            [(run[0], run[-1] + 1) for run in removed_runs],
            remaining_bytes,
        )
    return results


def find_duplicate_lines(texts, threshold):
    """Return, per document, the indices of lines that are Jaccard-similar to an earlier line."""
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    seen, results = set(), {}
    for doc_id in sorted(texts):
        results[doc_id] = []
        for line_no, line in enumerate((texts[doc_id] or "").encode().split(b"\n")):
            if tokens := frozenset(line.split()):
                if any(
                    len(tokens & other) * denominator >= len(tokens | other) * numerator
                    for other in seen
                ):
                    results[doc_id].append(line_no)
                seen.add(tokens)
    return results


def find_contaminated_words(text, items, window, shingle_size, containment):
    """Return the positions of contaminated words and the IDs of the matching benchmark items."""
    words = text.split()
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items.items():
        item = item.split()
        size = min(window, len(item))
        width = shingle_size if size >= shingle_size else 1
        for item_start in range(len(item) - size + 1):
            for doc_start in range(len(words) - size + 1):
                aligned_matches = [
                    words[doc_start + i : doc_start + i + width]
                    == item[item_start + i : item_start + i + width]
                    for i in range(size - width + 1)
                ]
                if sum(aligned_matches) >= Fraction(str(containment)) * len(
                    aligned_matches
                ):
                    hit_positions.update(range(doc_start, doc_start + size))
                    matched_ids.add(item_id)
    return hit_positions, matched_ids


def build_contamination_report(texts, items, window):
    """Return (ID, word count, hit count, item count, item ID digest, contaminated) per document."""

    def split_words(text):
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))

    ngram_index, report = {}, []
    for item_id, words in zip(items, map(split_words, items.values())):
        for pos in range(max(len(words) - window + 1, bool(words))):
            ngram_index.setdefault(words[pos : pos + window], set()).add(str(item_id))
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        hit_positions = set()
        matched_ids = set()
        for size in range(1, window + 1):
            for pos in range(len(words) - size + 1):
                if words[pos : pos + size] in ngram_index:
                    hit_positions.update(range(pos, pos + size))
                    matched_ids |= ngram_index[words[pos : pos + size]]
        digest = sha256(",".join(sorted(matched_ids)).encode()).hexdigest()
        report.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(matched_ids),
                digest,
                bool(hit_positions),
            )
        )
    return report


def classify_url(url, rules):
    """Return a URL's host, path, matching rule and verdict. Wildcard rules are not supported."""
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(rule.name), rule.name, rule.verdict)
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return host, path, *max(matching_rules, default=(0, None, "allow"))[1:]


def compute_mixing_weights(token_counts, target_entropy, max_epochs):
    """Grid-search the exponent for the most uniform weights within the entropy and epoch limits."""
    sizes = np.array(list(token_counts.values()))
    powers = sizes ** np.linspace(0, 1, 2**20 + 1)[:, None]
    weights = powers / powers.sum(axis=1, keepdims=True)
    is_feasible = -(weights * np.log(weights)).sum(axis=1) <= target_entropy * np.log(
        len(sizes)
    )
    is_feasible &= (weights * sizes.sum() / sizes).max(axis=1) <= max_epochs
    return dict(
        zip(token_counts, weights[is_feasible.argmax() if is_feasible.any() else -1])
    )


def simhash(text, shingle_size=3):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    hashes = [
        xxhash.xxh64(" ".join(words[pos : pos + shingle_size]).encode(), 42)
        for pos in starts
    ]
    digests = [h.intdigest() for h in hashes]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in digests) > len(digests)
    )


def components(nodes, has_edge):
    """Map each node to the smallest node in its connected component."""
    component_ids = {}
    for root in sorted(nodes):
        frontier = [] if root in component_ids else [root]
        while frontier:
            component_ids.update(dict.fromkeys(frontier, root))
            unvisited = [node for node in nodes if node not in component_ids]
            frontier = [
                node
                for node in unvisited
                if any(has_edge(node, other) for other in frontier)
            ]
    return component_ids


def compute_quality_signals(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + i
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def hard_negatives(rows, is_anchor, n_positives=5, n_negatives=3):
    """Mine hard negatives from (ID, integer vector, label) tuples and return the sorted rows."""
    triplets = []
    for anchor_id, anchor_vector, anchor_label in (
        row for row in rows if is_anchor(row[0])
    ):
        ranked = sorted(
            (-int(np.dot(anchor_vector, vector)), vec_id, label)
            for vec_id, vector, label in rows
        )
        positives = [
            (vec_id, -score)
            for score, vec_id, label in ranked
            if label == anchor_label and vec_id != anchor_id
        ]
        negatives = [
            (vec_id, -score) for score, vec_id, label in ranked if label != anchor_label
        ]
        for positive_id, pos_score in positives[:n_positives]:
            candidates = [
                (vec_id, neg_score)
                for vec_id, neg_score in negatives
                if 50 * pos_score <= 100 * neg_score <= 95 * pos_score
            ]
            for rank, (negative_id, neg_score) in enumerate(
                candidates[:n_negatives], 1
            ):
                triplets.append(
                    (anchor_id, positive_id, rank, negative_id, pos_score, neg_score)
                )
    return sorted(triplets)


def cluster_similar_vectors(rows, threshold=0.93):
    """Return each ID's degree and connected component, given (ID, vector, label) tuples."""
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        labels[:, None] == labels
    )
    component_ids, previous_ids = ids, None
    while not np.array_equal(component_ids, previous_ids):
        component_ids, previous_ids = (
            np.where(adjacency, component_ids, ids.max()).min(axis=1),
            component_ids,
        )
    return dict(
        zip(
            ids.tolist(),
            zip((adjacency.sum(axis=1) - 1).tolist(), component_ids.tolist()),
        )
    )


def _is_card(value):
    digits = re.sub(r"\D", "", value)[::-1]
    return sum(sum(divmod(int(d) << i % 2, 10)) for i, d in enumerate(digits)) % 10 == 0


def _is_iban(value):
    iban = value.replace(" ", "")
    number = int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4]))
    return (
        number % 97 == 1
        and len(iban) == {"NO": 15, "BE": 16, "GB": 22, "MT": 31}[iban[:2]]
    )


def _is_date(value):
    a, b, c = map(int, re.findall(r"\d+", value))
    candidates = [(a, b, c)] if a > 99 else [(c, a, b), (c, b, a)]
    return any(
        1900 <= year < 2100
        and 1 <= month <= 12
        and 1 <= day <= monthrange(year, month)[1]
        for year, month, day in candidates
    )


NUMBER_FORMATS = {
    "card": (
        r"\d{13,19}|\d{4}([ -]\d{4}){3}([ -]\d{3})?|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _is_card,
    ),
    "iban": (r"(NO|BE|GB|MT)\d\d([0-9A-Z]+|( [0-9A-Z]{4})+ [0-9A-Z]{1,4})", _is_iban),
    "date": (r"\d{4}([-/.])\d\d?\1\d\d?|\d\d?([-/.])\d\d?\2\d{4}", _is_date),
    "ssn": (r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", bool),
    "phone": (
        r"(\+?1[ .-]?)?(\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+[2-9]([ -]?\d){7,14}",
        bool,
    ),
}


def find_pii_numbers(text):
    """Score every substring that is a valid PII number, keyed by (start, stop, kind)."""
    span_scores = {}
    for start, stop in combinations(range(len(text) + 1), 2):
        if re.search("[0-9A-Za-z]", text[:start][-1:] + text[stop : stop + 1]):
            continue
        value = text[start:stop]
        for kind, (pattern, is_valid) in NUMBER_FORMATS.items():
            if re.fullmatch(pattern, value) and is_valid(value):
                penalty = kind == "card" and (value[0] not in "3456") + 6 * (
                    len(value) > 19
                )
                span_scores[start, stop, kind] = len(value) - 1 - penalty
    return span_scores


def max_non_overlapping_score(span_scores):
    """Return the maximum total score of non-overlapping spans (weighted interval scheduling)."""
    best_by_end = {0: 0}
    for (start, stop, _), score in sorted(span_scores.items()):
        best_prefix = max(total for end, total in best_by_end.items() if end <= start)
        best_by_end[stop] = max(best_by_end.get(stop, 0), best_prefix + score)
    return max(best_by_end.values())
