"""Brute-force reference implementations of the operators. A corpus is a dict of id to text, in ascending id order."""

import functools
import re
from collections import Counter
from itertools import combinations, groupby

import numpy as np
from tokenizers import Tokenizer

from clickweave.llm.queries import TOKENIZER_FILENAME
from clickweave.llm.tokenizing import tokenizer_file


def words(text):
    return re.findall("[^ \t\n\x0b\x0c\r]+", text)


@functools.cache
def tokenizer(name=TOKENIZER_FILENAME):
    loaded = Tokenizer.from_file(tokenizer_file(name))
    loaded.encode_special_tokens = True
    return loaded


def encode_text(text, name=TOKENIZER_FILENAME):
    return tokenizer(name).encode(text, add_special_tokens=False).ids


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def near_duplicates(corpus, width):
    shingles = {}
    for doc_id, text in corpus.items():
        tokens = tuple(text.encode().lower().split())
        shingles[doc_id] = {
            tokens[i : i + width]
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, count in overlaps
        if count and 100 * count >= 80 * len(shingles[a] | shingles[b])
    ]
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in find_connected_components(shingles, edges).items()
    ]


def remove_repeated_spans(sequences, width):
    """For each id, return the spans covered by previously seen n-grams and the remaining elements."""
    seen, result = set(), {}
    for doc_id, sequence in sequences.items():
        removal_mask = [False] * len(sequence)
        for start in range(len(sequence) - width + 1):
            if sequence[start : start + width] in seen:
                removal_mask[start : start + width] = [True] * width
            seen.add(sequence[start : start + width])
        runs = [
            list(run)
            for removed, run in groupby(range(len(sequence)), removal_mask.__getitem__)
            if removed
        ]
        spans = [{"start": run[0], "length": len(run)} for run in runs]
        result[doc_id] = spans, [
            element for element, removed in zip(sequence, removal_mask) if not removed
        ]
    return result


def compute_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    failed = len(tokens) < 10 or 100 * len(repeated) > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]
