"""Brute-force, single-machine reference implementations of the operators."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from tailmark.llm.words import WORD_PATTERN

BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def shingle_counts(text: str | None, shingle_size: int = 5) -> Counter:
    words = re.findall(WORD_PATTERN, (text or "").lower())
    return Counter(
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def probability_jaccard(x: Counter, y: Counter) -> float:
    count_pairs = Counter((x[shingle], y[shingle]) for shingle in x.keys() | y.keys())
    return sum(
        n / sum(m * max(xj / xi, yj / yi) for (xj, yj), m in count_pairs.items())
        for (xi, yi), n in count_pairs.items()
        if xi * yi
    )


def jaccard(x: Counter, y: Counter) -> float:
    return len(x.keys() & y.keys()) / len(x.keys() | y.keys())


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: [node] for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            smaller, larger = sorted(
                (component_by_node[a], component_by_node[b]), key=len
            )
            larger += smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in component_by_node.items()}


def cluster_by_similarity(texts: dict, similarity, threshold: float = 0.8) -> dict:
    """Cluster exact and near-duplicate texts, mapping each key to the smallest key in its cluster."""
    first_key_by_text = {}
    inverted_index = defaultdict(list)
    exact_edges = [
        (key, first_key_by_text.setdefault(text or "", key))
        for key, text in texts.items()
    ]
    shingles_by_key = {
        key: shingle_counts(text) for text, key in first_key_by_text.items()
    }
    for key, shingles in shingles_by_key.items():
        for shingle in shingles:
            inverted_index[shingle].append(key)
    candidate_pairs = {
        pair
        for keys in set(map(tuple, inverted_index.values()))
        for pair in combinations(keys, 2)
    }
    return components(
        texts,
        exact_edges
        + [
            (a, b)
            for a, b in candidate_pairs
            if similarity(shingles_by_key[a], shingles_by_key[b]) >= threshold - 1e-12
        ],
    )


def deduplicate_paragraphs(texts: dict, min_words: int = 20) -> dict:
    lines = {
        (doc_id, line_no): line
        for doc_id, text in texts.items()
        for line_no, line in enumerate((text or "").split("\n"))
    }
    canonical_keys = cluster_by_similarity(
        {
            line_key: line
            for line_key, line in lines.items()
            if len(line.split()) >= min_words
        },
        jaccard,
    )
    retained_lines = defaultdict(list)
    for line_key, line in lines.items():
        if canonical_keys.get(line_key, line_key) == line_key:
            retained_lines[line_key[0]].append(line)
    return {doc_id: "\n".join(retained_lines[doc_id]) for doc_id in texts}


def deduplicate_passages(texts: dict, window_size: int = 50) -> dict:
    """Return each text's words, removing the span each near-duplicate window shares with its best earlier match."""
    windows_by_shingle, result = defaultdict(list), {}
    for doc_id in sorted(texts):
        words, removed_positions = texts[doc_id].split(), set()
        shingles = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        windows = [
            frozenset(shingles[start : start + window_size - 4])
            for start in range(len(words) - window_size + 1)
        ]
        for start in range(len(windows) + window_size):
            for shingle in windows[start - window_size] if start >= window_size else ():
                windows_by_shingle[shingle].append(windows[start - window_size])
            window = windows[start] if start < len(windows) else frozenset()
            candidates = dict.fromkeys(
                candidate
                for shingle in window
                for candidate in windows_by_shingle[shingle]
            )
            best_match = max(
                candidates,
                key=lambda candidate: len(window & candidate) / len(window | candidate),
                default=None,
            )
            if best_match and len(window & best_match) >= 0.8 * len(
                window | best_match
            ):
                shared_positions = [
                    pos
                    for pos in range(start, start + window_size - 4)
                    if shingles[pos] in best_match
                ]
                removed_positions.update(
                    range(shared_positions[0], shared_positions[-1] + 5)
                )
        result[doc_id] = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
    return result


def contamination(texts: dict, benchmark_items, ngram_size: int = 10) -> dict:
    """Return each text's word count, contaminated word positions and matching benchmark item IDs."""

    def tokenize(text):
        return tuple(re.findall(WORD_PATTERN, (text or "").encode().lower().decode()))

    ngram_index, result = defaultdict(set), {}
    for item_id, text in benchmark_items:
        words = tokenize(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index[words[start : start + ngram_size]].add(item_id)
    indexed_sizes = set(map(len, ngram_index))
    for doc_id, text in texts.items():
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in indexed_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        result[doc_id] = (
            len(words),
            sorted(matched_positions),
            sorted(matched_ids - {None}),
        )
    return result


def deduplicate_substrings(texts: dict, min_length: int = 100) -> dict:
    """Remove repeated substrings and return each text's removed byte spans and remaining bytes."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        is_removed = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            if (substring := data[start : start + min_length]) in seen:
                is_removed[start : start + min_length] = True
            seen.add(substring)
        spans = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).reshape(-1, 2)
        result[doc_id] = (
            list(map(tuple, spans.tolist())),
            np.frombuffer(data, np.uint8)[~is_removed].tobytes(),
        )
    return result


def find_base_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(pii_type: str, value: str) -> bool:
        digits = [int(char) for char in value if char.isdigit()]
        if pii_type == "ip":
            return all(float(octet) <= 255 for octet in value.split("."))
        if pii_type == "card":
            luhn_doubled = [2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]]
            return (
                13 <= len(digits) <= 19
                and (sum(digits[::-2]) + sum(luhn_doubled)) % 10 == 0
            )
        return pii_type == "email" or 9 <= len(digits) <= 15

    matches = (
        (pii_type, match)
        for pii_type, pattern in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (pii_type, *match.span())
        for pii_type, match in matches
        if is_valid(pii_type, match[0])
    ]


def mix_targets(sizes: dict, weights: dict, max_repeats: int = 3) -> dict:
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_repeats * sizes[source]
            for source in uncapped_weights
            if targets[source] > max_repeats * sizes[source]
        }
        if not newly_capped:
            return targets | capped_targets
        capped_targets |= newly_capped


def cluster_by_cosine(vectors: dict, threshold: float = 0.9) -> dict:
    """Return each vector's neighbor count and the smallest ID in its cluster. Expects valid, equal-length vectors."""
    ids = list(vectors)
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    norms = np.linalg.norm(matrix, axis=1)
    adjacency = matrix @ matrix.T / np.outer(norms, norms) >= threshold
    cluster_ids = components(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency).tolist()]
    )
    return {
        vector_id: (int(row.sum()) - 1, cluster_ids[vector_id])
        for vector_id, row in zip(ids, adjacency)
    }


def rank_documents(texts, queries, top_k: int = 10) -> list[tuple]:
    """Return each query's top BM25 matches as (query ID, rank, document ID, score). Inputs are (ID, text) pairs."""

    def count_terms(text):
        return Counter(re.findall(WORD_PATTERN, (text or "").encode().lower().decode()))

    term_freqs = [(doc_id, tf) for doc_id, text in texts if (tf := count_terms(text))]
    n_terms = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    length_norms = [
        25 + 75 * tf.total() * len(term_freqs) // n_terms for _, tf in term_freqs
    ]
    idf = {
        term: math.floor(1000 * math.log((2 * len(term_freqs) + 2) / (2 * n + 1)))
        for term, n in doc_freqs.items()
    }
    rows = []
    for query_id, text in set(queries):
        query_tf = count_terms(text)
        scores = [
            (
                doc_id,
                sum(
                    query_tf[t] * idf[t] * (10**9 * tf[t] // (1000 * tf[t] + 8 * norm))
                    for t in query_tf.keys() & tf
                ),
            )
            for (doc_id, tf), norm in zip(term_freqs, length_norms)
        ]
        top_hits = sorted(scores, key=lambda hit: (-hit[1], hit[0] is None, hit[0]))[
            :top_k
        ]
        rows += [
            (query_id, rank, doc_id, score)
            for rank, (doc_id, score) in enumerate(top_hits, 1)
            if score > 0
        ]
    return sorted(rows, key=repr)


def hard_negatives(rows, is_anchor) -> list[tuple]:
    """Return (anchor, positive, rank, negative, positive score, negative score) from valid (ID, vector, label) rows."""
    ids, vectors, labels = zip(*rows)
    quantized = np.floor(256 * np.array(vectors, np.float32).astype(float)).astype(
        np.int64
    )
    result = []
    for anchor in (i for i, vector_id in enumerate(ids) if is_anchor(vector_id)):
        scores = (quantized @ quantized[anchor]).tolist()
        candidates = sorted(
            set(range(len(ids))) - {anchor}, key=lambda i: (-scores[i], ids[i])
        )
        for positive in [i for i in candidates if labels[i] == labels[anchor]][:5]:
            positive_score = scores[positive]
            negatives = [
                n
                for n in candidates
                if labels[n] != labels[anchor]
                and 80 * positive_score <= 100 * scores[n] <= 100 * positive_score
            ]
            result += [
                (ids[anchor], ids[positive], rank, ids[n], positive_score, scores[n])
                for rank, n in enumerate(negatives[:5], 1)
            ]
    return sorted(result, key=repr)


def text_counts(text: str | None) -> tuple:
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    word_pattern, text = r"[^\x20\x09-\x0D]+", text or ""
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text)
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


class KneserNey:
    """Per-class Kneser-Ney language models fit on (text, label) pairs. Probabilities are [toxic, non-toxic] arrays."""

    def __init__(self, examples, discount: float = 1.0):
        self.discount = discount
        self.votes = [defaultdict(list) for _ in range(4)]
        labels_by_trigram = defaultdict(list)
        for text, label in set(examples):
            bigrams = self.pairs_of(text)
            for (context, _), bigram in zip([(b"", b""), *bigrams], bigrams):
                labels_by_trigram[context, bigram].append(label)
        for (_, bigram), labels in labels_by_trigram.items():
            self.votes[0][bigram].append(np.mean(labels))
        for (_, word), votes in self.votes[0].items():
            self.votes[1][word].append(np.mean(votes))
        for word, votes in self.votes[1].items():
            self.votes[2][word[:6]].append(np.mean(votes))
            self.votes[3][word[:4]].append(np.mean(votes))
        self.overall = np.mean(
            [vote for votes in self.votes[1].values() for vote in votes]
        )
        self.kinds = Counter()
        self.totals = defaultdict(float)
        for level, terms in enumerate(self.votes):
            for term in terms:
                context = level or term[0]
                self.kinds[context] += 1
                self.totals[context] += self.counts(level, term) + discount

    @staticmethod
    def pairs_of(text: str | None) -> list:
        words = [
            word.encode() for word in re.findall(WORD_PATTERN, (text or "").lower())
        ]
        return list(zip([b"", *words], [*words, b""]))

    @staticmethod
    def backoff(level: int, term):
        return term[1] if level == 0 else term[: (6, 4, 0)[level - 1]]

    def share(self, level: int, term) -> float:
        prior_rate = (
            self.overall
            if level == 3
            else self.share(level + 1, self.backoff(level, term))
        )
        n, n_toxic = len(votes := self.votes[level][term]), sum(votes)
        term_rate = (n_toxic + prior_rate) / (n + 1)
        log_likelihood_ratio = n_toxic * math.log(term_rate / prior_rate) + (
            n - n_toxic
        ) * math.log((1 - term_rate) / (1 - prior_rate))
        odds = 1e-4 * math.exp(
            log_likelihood_ratio / (1 + 0.2 * n * term_rate * (1 - term_rate))
        )
        return min(max((odds * term_rate + prior_rate) / (odds + 1), 1e-6), 1 - 1e-6)

    def counts(self, level: int, term) -> np.ndarray:
        if term not in self.votes[level]:
            return np.zeros(2)
        toxic_rate = self.share(level, term)
        n = len(self.votes[level][term])
        return np.array(
            [toxic_rate / self.overall, (1 - toxic_rate) / (1 - self.overall)]
        ) * (n - self.discount)

    def chances(self, level: int, term) -> np.ndarray:
        backoff_term = self.backoff(level, term)
        context = level or term[0]
        backoff_probs = (
            np.ones(2) / (self.kinds[3] + 1)
            if level == 3
            else self.chances(level + 1, backoff_term)
        )
        if level in (1, 2):
            backoff_probs /= len(self.votes[level + 1].get(backoff_term, ())) + 1
        if not self.kinds[context]:
            return backoff_probs
        return (
            self.counts(level, term)
            + self.discount * self.kinds[context] * backoff_probs
        ) / self.totals[context]

    def log_ratio(self, text: str | None) -> float:
        return np.mean(
            [
                np.log(np.divide(*self.chances(0, bigram)))
                for bigram in self.pairs_of(text)
            ]
        )


def main_text(blocks) -> str:
    """Extract the main text by classifying blocks in two passes. Zones 0-3 are boilerplate, aside, unmarked and article."""
    is_foreign_language = (
        sum(
            block.n_chars * (block.stop_word_density - 0.05)
            for block in blocks
            if block.zone
        )
        < 0
    )

    def classify_context_free(block) -> str:
        stop_word_density = 1 if is_foreign_language else block.stop_word_density
        if not block.zone or block.link_density > (0.7 if block.zone == 3 else 0.3):
            return "bad"
        if "©" in block.text and block.n_chars < 200:
            label = "bad"
        elif block.is_heading:
            label = "heading"
        elif block.n_chars < 70:
            label = "near" if block.text[-1] in ".!?。！？" else "short"
        else:
            label = (
                "good"
                if stop_word_density >= 0.18 and block.n_chars >= 200
                else "near" if stop_word_density >= 0.1 else "bad"
            )
        if block.zone == 3:
            return "near" if label in ("bad", "short") else "good"
        return "short" if block.zone == 1 and label in ("good", "near") else label

    labels = list(map(classify_context_free, blocks))
    for index in (index for index, label in enumerate(labels) if label == "heading"):
        next_labels = [
            label
            for label in labels[index + 1 : index + 5]
            if label not in ("heading", "short")
        ]
        labels[index] = "near" if next_labels and next_labels[0] != "bad" else "short"
    if "good" not in labels:
        labels = ["good" if label == "near" else label for label in labels]

    def is_main_content(index: int) -> bool:
        contexts = [[*labels[:index][::-1], "bad"], [*labels[index + 1 :], "bad"]]
        nearest_definite = [
            next(label for label in context if label in ("good", "bad"))
            for context in contexts
        ]
        nearest_non_short = [
            next(label for label in context if label != "short") for context in contexts
        ]
        has_good_context = "good" in nearest_definite and (
            labels[index] == "near" or "bad" not in nearest_non_short
        )
        return labels[index] == "good" or (labels[index] != "bad" and has_good_context)

    return "\n".join(
        block.text for index, block in enumerate(blocks) if is_main_content(index)
    )
