"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def detected_spans(text):
    def is_valid_match(pii_type, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        if pii_type == "ip":
            return all(
                len(octet.lstrip("0")) < 4 and int(octet[-3:]) <= 255
                for octet in value.split(".")
            )
        if pii_type == "card":
            luhn_doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
            return (
                16 <= len(digits) <= 19
                and (sum(digits[::-2]) + sum(luhn_doubled)) % 10 == 0
            )
        return pii_type == "email" or 8 <= len(digits) <= 15

    return [
        (pii_type, *match.span())
        for pii_type, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid_match(pii_type, match[0])
    ]


def compute_text_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def count_shingles(text, shingle_size=5):
    tokens = words((text or "").lower())
    return Counter(
        tuple(tokens[start : start + shingle_size])
        for start in range(max(1, len(tokens) - shingle_size + 1))
    )


def weighted_jaccard(left, right):
    return (left & right).total() / (left | right).total()


def find_duplicate_clusters(texts):
    """Map each id to the smallest id in its connected component, comparing all pairs that share a shingle."""
    shingle_counts = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, counts in shingle_counts.items():
        for shingle in counts:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter()
    for shingle, doc_ids in inverted_index.items():
        for left, right in combinations(doc_ids, 2):
            overlaps[left, right] += min(
                shingle_counts[left][shingle], shingle_counts[right][shingle]
            )
    totals, clusters = {
        doc_id: counts.total() for doc_id, counts in shingle_counts.items()
    }, {doc_id: {doc_id} for doc_id in shingle_counts}
    for (left, right), overlap in overlaps.items():
        if (
            overlap / (totals[left] + totals[right] - overlap) >= 0.8
            and right not in clusters[left]
        ):
            merged = clusters[left] | clusters[right]
            clusters |= dict.fromkeys(merged, merged)
    return {doc_id: min(members) for doc_id, members in clusters.items()}


def parse_greedy_phrases(text, sample):
    num_phrases = start = 0
    while start < len(text):
        stop = start + 1
        while stop < len(text) and text[start : stop + 1] in sample:
            stop += 1
        num_phrases, start = num_phrases + 1, stop
    return num_phrases


def compute_capped_targets(sizes, weights, budget=1.0, max_epochs=3):
    capped_sources = set()
    while True:
        remaining_budget = budget * sum(sizes.values()) - sum(
            max_epochs * sizes[source] for source in capped_sources
        )
        uncapped_weight = sum(
            weights.get(source, 0) for source in sizes if source not in capped_sources
        )
        targets = {
            source: (
                max_epochs * size
                if source in capped_sources
                else uncapped_weight
                and remaining_budget * weights.get(source, 0) / uncapped_weight
            )
            for source, size in sizes.items()
        }
        if not (
            over_cap := {
                source
                for source, target in targets.items()
                if target > max_epochs * sizes[source]
            }
        ):
            return targets
        capped_sources |= over_cap


def compute_best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        if candidate_loads := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidate_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


def nearest(queries, corpus, k):
    """Return the top `k` (query id, rank, neighbour id, Hamming distance) tuples per query, given dicts of binary codes."""
    results = []
    for query_id, query_code in queries.items():
        distances = sorted(
            (
                (
                    int.from_bytes(query_code, "big") ^ int.from_bytes(code, "big")
                ).bit_count(),
                neighbour_id,
            )
            for neighbour_id, code in corpus.items()
            if len(code) == len(query_code)
        )
        results += [
            (query_id, rank, neighbour_id, distance)
            for rank, (distance, neighbour_id) in enumerate(distances[:k], 1)
        ]
    return sorted(results)
