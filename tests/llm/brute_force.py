"""Brute-force reference implementations that compute the operators' expected results."""

import re
from collections import Counter
from itertools import combinations, groupby


def lower(text):
    return (text or "").encode().lower().decode()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def remove_repeated_spans(texts, width):
    """Return the removed spans and the remaining bytes for each document ID."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removed_mask[start : start + width] = b"\1" * width
            seen.add(data[start : start + width])
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results[doc_id] = (
            [match.span() for match in re.finditer(b"\1+", removed_mask)],
            remaining_bytes,
        )
    return results


def compute_text_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def contamination(text, benchmark_items):
    """Return the word count, the matched word count and the sorted IDs of the matched benchmark items."""
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in benchmark_items:
        item = tokenize(item)
        ngram_size = min(len(item), 13)
        ngrams = {
            tuple(item[start : start + ngram_size])
            for start in range(len(item) - ngram_size + 1)
            if ngram_size
        }
        for start in range(len(words) - ngram_size + 1):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_ids - {None})


def build_shingles(text):
    words = split_on_whitespace(lower(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def find_near_duplicate_groups(texts):
    """Map each document ID to its shingle count and the minimum ID in its connected component."""
    shingle_sets = {doc_id: build_shingles(text) for doc_id, text in texts.items()}
    component_ids = {doc_id: doc_id for doc_id in texts}
    for left_id, right_id in combinations(texts, 2):
        n_shared = len(shingle_sets[left_id] & shingle_sets[right_id])
        if n_shared and 100 * n_shared >= 75 * (
            len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - n_shared
        ):
            min_id, max_id = sorted([component_ids[left_id], component_ids[right_id]])
            component_ids = {
                doc_id: min_id if component_id == max_id else component_id
                for doc_id, component_id in component_ids.items()
            }
    return {
        doc_id: (len(shingle_sets[doc_id]), component_ids[doc_id]) for doc_id in texts
    }


def allocate_budgets(capacities, get_weight, total_budget, depth=0):
    """Return the budget for each leaf path, redistributing the excess from children at capacity until convergence."""
    if depth == len(next(iter(capacities))):
        return dict.fromkeys(capacities, total_budget)
    children = {
        name: list(paths)
        for name, paths in groupby(sorted(capacities), key=lambda path: path[depth])
    }
    child_capacities = {
        name: sum(capacities[path] for path in paths)
        for name, paths in children.items()
    }
    shares = dict.fromkeys(children, 0.0)
    while (remaining := total_budget - sum(shares.values())) > 1e-6 and (
        below_capacity := [
            n for n in child_capacities if shares[n] < child_capacities[n]
        ]
    ):
        total_weight = sum(get_weight(depth, name) for name in below_capacity)
        shares |= {
            name: min(
                child_capacities[name],
                shares[name] + remaining * get_weight(depth, name) / total_weight,
            )
            for name in below_capacity
        }
    budgets = {}
    for name, paths in children.items():
        budgets |= allocate_budgets(
            {path: capacities[path] for path in paths},
            get_weight,
            shares[name],
            depth + 1,
        )
    return budgets
