"""Brute-force reference implementations of the corpus operators."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import groupby

import numpy as np
import regex
import xxhash


def encoded(text):
    return (text or "").encode()


def base_quality_metrics(text):
    """Return ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed``."""
    words = [word.decode() for word in encoded(text).split()]
    lines = [line for line in encoded(text).split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def quality_keep_flags(rows, iqr_multiplier=3, prior_documents=20):
    """Return a keep flag per ``text, lang, source`` row. Sorted lists emulate quantile sketches, including rounding."""
    gamma = 1.01 / 0.99
    base_metrics = [base_quality_metrics(text) for text, *_ in rows]
    patterns = r"\p{Lu}{2,}", r"[^\p{L}\p{M} \t-\r]+"
    match_counts = [
        [len(regex.findall(pattern, text or "")) for pattern in patterns]
        for text, *_ in rows
    ]
    keep_flags = [not base[-1] for base in base_metrics]

    def quantile(values, q):
        return values[math.ceil(q * len(values)) - 1]

    for metric_idx, counts in enumerate(
        zip(*([*base[1:4], *extra] for base, extra in zip(base_metrics, match_counts)))
    ):
        values = defaultdict(list)
        for (_, *group), (n_words, *_), count in zip(rows, base_metrics, counts):
            for depth in range(3 if n_words else 0):
                bucket = math.ceil(math.log((count + 0.5) / n_words, gamma))
                values[tuple(group[:depth])].append(2 * gamma**bucket / (gamma + 1))
        for group in sorted(values, key=len):
            quantile_levels = [
                Fraction(2 * i + 1, 2 * prior_documents)
                for i in range(prior_documents)
                if group
            ]
            prior_values = [
                quantile(values[group[:-1]], min(max(q, 0.25), 0.75))
                for q in quantile_levels
            ]
            values[group] = sorted(values[group] + prior_values)
        for row_idx, ((_, *group), (n_words, *_), count) in enumerate(
            zip(rows, base_metrics, counts)
        ):
            if keep_flags[row_idx]:
                q1, q3 = (quantile(values[tuple(group)], q) for q in (0.25, 0.75))
                low = max(0, q1 - iqr_multiplier * (q3 - q1)) * (metric_idx == 0)
                high = q3 + iqr_multiplier * (q3 - q1)
                keep_flags[row_idx] = (
                    math.sqrt(low * n_words) - 1
                    <= math.sqrt(count)
                    <= math.sqrt(high * n_words) + 1
                )
    return keep_flags


def sample_copy_count(doc_id, text, rate, seed=0):
    """Return a document's copy count. Like Spark, seed each column's hash with the previous hash and skip nulls."""
    state = 42
    for value in (seed, doc_id, text):
        if value is not None:
            data = (
                value.encode()
                if isinstance(value, str)
                else value.to_bytes(8, "little", signed=True)
            )
            state = xxhash.xxh64_intdigest(data, state)
    return math.floor(rate) + ((state >> 11) / 2**53 < rate % 1)


def allocate_capped_budget(sizes, weights, budget, max_rate):
    """Allocate the budget by weight, redistributing any excess over a source's cap until none remains."""
    targets, excess, uncapped_sources = (
        dict.fromkeys(sizes, 0.0),
        budget * sum(sizes.values()),
        set(sizes),
    )
    while excess > 1e-9 and (
        total_weight := sum(weights[source] for source in uncapped_sources)
    ):
        for source in uncapped_sources:
            targets[source] += excess * weights[source] / total_weight
        capped_sources = {
            source
            for source in uncapped_sources
            if targets[source] >= max_rate * sizes[source]
        }
        excess = sum(
            targets[source] - max_rate * sizes[source] for source in capped_sources
        )
        targets |= {
            source: float(max_rate * sizes[source]) for source in capped_sources
        }
        uncapped_sources -= capped_sources
    return targets


def language_posteriors(pages, country_languages, smoothing):
    """Return a posterior per ``host, domain, suffix, declared language, text likelihoods`` page. Languages are indices."""
    n_languages = len(pages[0][-1])
    confusion = smoothing * (0.9 * np.eye(n_languages) + 0.1 / n_languages)
    for *_, declared, text_probs in pages:
        if declared is not None:
            confusion[declared] += np.maximum(2 * text_probs - 1, 0)
    confusion /= confusion.sum(axis=0)

    def normalize(weights):
        return weights / weights.sum()

    votes = [
        normalize(text_probs * (1 if declared is None else confusion[declared]))
        for *_, declared, text_probs in pages
    ]
    global_prior = normalize(1 + sum(votes))
    page_keys = [(idx, *page[:3]) for idx, page in enumerate(pages)]
    posteriors = []
    for key, vote in zip(page_keys, votes):
        prior = (
            0.7 * np.eye(n_languages)[country_languages[key[3]]] + 0.3 * global_prior
            if key[3] in country_languages
            else global_prior
        )
        for level in (3, 2, 1):
            peers = [
                other[0]
                for other in page_keys
                if other[level] == key[level] and other[level - 1] != key[level - 1]
            ]
            prior = normalize(smoothing * prior + sum(votes[idx] for idx in peers))
        posteriors.append(normalize(vote * prior))
    return posteriors


def top_inner_products(vectors, queries, k):
    results = []
    for query_id, query in queries:
        neg_scores = [
            (-sum(map(math.prod, zip(query, vector))), vector_id)
            for vector_id, vector in vectors
            if vector_id != query_id
        ]
        results += [
            (query_id, rank, vector_id, -neg_score)
            for rank, (neg_score, vector_id) in enumerate(sorted(neg_scores)[:k], 1)
        ]
    return results


def remove_duplicate_spans(texts, window_size):
    """Return the removed spans and remaining bytes of each text. Texts must be in corpus order."""
    seen, results = set(), []
    for data in map(encoded, texts):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                duplicate_mask[start : start + window_size] = b"\1" * window_size
            seen.add(data[start : start + window_size])
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(([(run[0], run[-1] + 1) for run in runs], kept_bytes))
    return results


def simhash(text, shingle_words=4):
    words = encoded(text).lower().split()
    shingles = [
        words[start : start + shingle_words]
        for start in range(max(1, len(words) - shingle_words + 1))
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest()
        for shingle in shingles
        if shingle
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def simhash_component_labels(rows, max_distance):
    """Map each fingerprint in ``id, fingerprint`` rows to the smallest id in its connected component."""
    unvisited, labels = {fingerprint for _, fingerprint in rows}, {}
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbors = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbors
            component += neighbors
        members = set(component)
        ids = [
            doc_id
            for doc_id, fingerprint in rows
            if fingerprint in members and doc_id is not None
        ]
        labels |= dict.fromkeys(component, min(ids, default=None))
    return labels


def bm25_top_k(docs, items, k, k1_tenths=8, b_percent=75):
    """Return each item's top-k BM25 matches as ``item_id, rank, doc_id, score``. Both inputs are ``id, text`` rows."""

    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", encoded(text).lower()
        )

    doc_term_counts = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if tokenize(text)
    ]
    n_docs = len(doc_term_counts)
    total_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freq = Counter(term for _, counts in doc_term_counts for term in counts)
    results = []

    def score(query_counts, counts):
        length_norm = (
            100 - b_percent + b_percent * counts.total() * n_docs // total_terms
        )
        return sum(
            query_counts[term]
            * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + k1_tenths * length_norm))
            for term in query_counts.keys() & counts.keys()
        )

    for item_id, text in set(items):
        query_counts = Counter(tokenize(text))
        ranked = sorted(
            (-score(query_counts, counts), doc_id is None, doc_id)
            for doc_id, counts in doc_term_counts
        )
        results += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(ranked[:k], 1)
            if neg_score
        ]
    return results


def trie_nodes(conversations):
    """Return one row per distinct conversation prefix, given a mapping of ids to lists of ``role, text`` turns."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    leaf_counts, saved_bytes, rows = {}, {}, []
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        ids, child_nodes = ids_by_prefix[node], children[node]
        leaf_counts[node] = sum(leaf_counts[child] for child in child_nodes) or 1
        saved_bytes[node] = sum(saved_bytes[child] for child in child_nodes) + (
            len(ids) - 1
        ) * len(encoded(node and node[-1][1]))
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        stats = (
            len(ids),
            len(child_nodes),
            leaf_counts[node],
            saved_bytes[node],
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )
        rows.append(
            (ids[0], len(node), ids_by_prefix[node[:-1]][0] if node else None, *stats)
        )
        children[node[:-1]].append(node)
    return rows


def shingle_set(text, shingle_words):
    words = encoded(text).lower().split()
    return {
        tuple(words[start : start + shingle_words])
        for start in range(max(1, len(words) - shingle_words + 1))
    } - {()}


def near_duplicate_groups(
    rows, shingle_words, threshold_percent, is_candidate_pair=lambda i, j: True
):
    """Cluster ``doc_id, text`` rows by all-pairs Jaccard similarity into ``doc_id, n_shingles, component_id, kept``."""
    shingle_sets = [shingle_set(text, shingle_words) for _, text in rows]

    def has_edge(i, j):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        is_similar = (
            100 * overlap
            >= threshold_percent
            * (len(shingle_sets[i]) + len(shingle_sets[j]) - overlap)
            > 0
        )
        return is_similar and is_candidate_pair(i, j)

    unvisited, results = set(range(len(rows))), []
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbors = {other for other in unvisited if has_edge(member, other)}
            unvisited -= neighbors
            component += neighbors
        min_id = min(
            (rows[member][0] for member in component if rows[member][0] is not None),
            default=None,
        )
        results += [
            (
                rows[member][0],
                len(shingle_sets[member]),
                min_id,
                rows[member][0] == min_id,
            )
            for member in component
        ]
    return results
