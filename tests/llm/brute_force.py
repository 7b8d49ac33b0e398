"""Brute-force reference implementations used to verify the corpus operators."""

from __future__ import annotations

import math
import re
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from hashlib import sha256
from itertools import accumulate, combinations, cycle, pairwise
from os.path import commonprefix
from statistics import fmean

import xxhash

_PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _is_valid(pii_type: str, candidate: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
    if pii_type == "ip":
        return all(int(octet) <= 255 for octet in candidate.split("."))
    if pii_type == "card":
        luhn_digits = "".join(
            str(digit * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
        )
        return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return pii_type == "email" or 10 <= len(digits) <= 15


def seed_spans(text: str | None) -> list[tuple[int, int, str]]:
    spans = [
        (match.start(), match.end(), pii_type)
        for pii_type, pattern in _PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if _is_valid(pii_type, match[0])
    ]
    return sorted(spans, key=lambda span: (span[0], list(_PII_PATTERNS).index(span[2])))


def quality_counts(text: str | None) -> dict:
    all_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(all_words[i : i + 8]) for i in range(len(all_words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return {
        "n_words": len(all_words),
        "word_chars": sum(map(len, all_words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(all_words) < 20
        or 100 * len(repeated_positions) > 30 * len(all_words),
    }


def murmur3(data: bytes, state: int = 42) -> int:
    """Compute Spark's 32-bit MurmurHash3, unsigned. Each trailing byte is mixed as a full block."""

    def rotate_left(value: int, bits: int) -> int:
        value %= 2**32
        return value << bits | value >> 32 - bits

    aligned_len = len(data) - len(data) % 4
    blocks = [data[i : i + 4] for i in range(0, aligned_len, 4)] + [
        bytes([b]) for b in data[aligned_len:]
    ]
    for block in blocks:
        mixed = (
            rotate_left(int.from_bytes(block, "little", signed=True) * 0xCC9E2D51, 15)
            * 0x1B873593
        )
        state = (rotate_left(state ^ mixed, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(data)
    for shift, factor in (16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1):
        state = (state ^ state >> shift) * factor % 2**32
    return state


def ngram_hashes(text: str) -> list[int]:
    unigrams = [murmur3(token.encode()) for token in re.findall(r"\w+|[^\s\w]+", text)]
    unigram_bytes = [unigram.to_bytes(4, "little") for unigram in unigrams]
    bigrams = [
        murmur3(second, murmur3(first)) for first, second in pairwise(unigram_bytes)
    ]
    return unigrams + bigrams + list(map(murmur3, unigram_bytes[-1:]))


def simhash(text: str | None) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [tokens[i : i + 4] for i in range(max(len(tokens) - 3, bool(tokens)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    """Map each id to the smallest id in its component, linking fingerprints by Hamming distance."""
    labels = {doc_id: doc_id for doc_id in fingerprints}
    for left, right in combinations(fingerprints, 2):
        differing_bits = (fingerprints[left] ^ fingerprints[right]) % 2**64
        if labels[left] != labels[right] and differing_bits.bit_count() <= max_distance:
            low, high = sorted([labels[left], labels[right]])
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def mix_targets(sizes: dict[str | None, int]) -> dict[str | None, Fraction]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    targets = {}
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        shares = {
            name: Fraction(remaining * w, sum(weights.values()))
            for name, w in weights.items()
        }
        capped_sources = [
            name for name, share in shares.items() if share > 3 * sizes[name]
        ]
        if not capped_sources:
            return targets | shares
        for name in capped_sources:
            targets[name] = 3 * sizes[name]
            del weights[name]


def near_duplicate_groups(
    texts: dict[int, str | None], shingle_size: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        shingles[doc_id] = {tuple(tokens[i : i + shingle_size]) for i in starts}
    labels = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if (
            100 * len(shingles[left] & shingles[right])
            >= 80 * len(shingles[left] | shingles[right])
            > 0
        ):
            low, high = sorted([labels[left], labels[right]])
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return sorted(
        (node, len(shingles[node]), label, node == label)
        for node, label in labels.items()
    )


def _one_edit_apart(left: str, right: str) -> bool:
    if left == right or abs(len(left) - len(right)) > 1:
        return False
    prefix_len = len(commonprefix([left, right]))
    left = left[prefix_len:]
    right = right[prefix_len:]
    return left[1:] in (right, right[1:]) or left == right[1:]


def spelling_groups(counts: dict[str, int]) -> list[tuple]:
    neighbors = {
        word: [other for other in counts if _one_edit_apart(word, other)]
        for word in counts
    }
    corrections = {}
    for word, candidates in neighbors.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        corrections[word] = (
            best if candidates and counts[best] >= 2 * counts[word] else None
        )

    def find_root(word: str) -> str:
        return word if corrections[word] is None else find_root(corrections[word])

    return [
        (
            word,
            corrections[word],
            find_root(word),
            counts[word],
            len(neighbors[word]),
            counts.get(corrections[word]),
        )
        for word in sorted(counts)
    ]


def infill_document(doc_id: int | None, text: str | None) -> tuple:
    text, digest = (
        text or "",
        sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest(),
    )
    draws = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return doc_id, len(text), "plain", None, None, text
    start, end = sorted(draw % (len(text) + 1) for draw in draws[:2])
    segments = {
        "p": "<P>" + text[:start],
        "m": "<M>" + text[start:end],
        "s": "<S>" + text[end:],
    }
    fim_mode = "spm" if draws[3] % 100 < 20 else "psm"
    return (
        doc_id,
        len(text),
        fim_mode,
        start,
        end - start,
        "".join(segments[key] for key in fim_mode),
    )


def bootstrap_instances(
    edges: set[tuple[int, int]], seeds: dict[int, int]
) -> dict[int, tuple]:
    """Propagate seeds over (pattern, instance) edges, mapping instances to (confidence, label)."""
    labeled = {instance: (Decimal(1), label) for instance, label in seeds.items()}
    while True:
        newly_labeled = {}
        for pattern in {pattern for pattern, _ in edges}:
            instances = [
                instance for edge_pattern, instance in edges if edge_pattern == pattern
            ]
            evidence = [
                labeled[instance] for instance in instances if instance in labeled
            ]
            weight = sum((confidence for confidence, _ in evidence), Decimal(0))
            for label in {label for _, label in evidence}:
                label_scores = [
                    confidence
                    for confidence, other_label in evidence
                    if other_label == label
                ]
                confidence = round(
                    sum(label_scores) / (weight + (len(instances) - weight) / 4 + 1), 6
                )
                if len(label_scores) >= 3 and confidence >= Decimal("0.7"):
                    for instance in set(instances) - set(labeled):
                        newly_labeled[instance] = max(
                            newly_labeled.get(instance, ()), (confidence, label)
                        )
        if not newly_labeled:
            return labeled
        labeled |= newly_labeled


def best_mixture(likelihoods: list[list[float]], penalty: float) -> dict[int, float]:
    """Return the mixture weights of the column subset with the highest penalised log-likelihood."""
    columns = range(len(likelihoods[0]))
    candidates = []
    for subset in (
        combo for size in columns for combo in combinations(columns, size + 1)
    ):
        weights = dict.fromkeys(subset, 1 / len(subset))
        for _ in range(60):
            marginals = [
                sum(weights[i] * row[i] for i in subset) for row in likelihoods
            ]
            rows = list(zip(likelihoods, marginals))
            weights = {
                i: fmean(weights[i] * row[i] / marginal for row, marginal in rows)
                for i in subset
            }
        candidates.append(
            (sum(map(math.log, marginals)) - penalty * len(subset), weights)
        )
    return max(candidates, key=lambda candidate: candidate[0])[1]


def systematic_copies(expected_counts: list[Fraction], offset: Fraction) -> list[int]:
    """Return systematic sampling counts: how many integers each cumulative sum step crosses."""
    cumulative_counts = map(math.floor, accumulate(expected_counts, initial=offset))
    return [current - previous for previous, current in pairwise(cumulative_counts)]
