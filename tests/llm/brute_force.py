"""Brute-force reference implementations that compute the operators' expected results."""

import base64
import os
import re
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations, groupby
from pathlib import Path

import tiktoken

from tilewright.llm.corpus import MULTILINGUAL_RANKS

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@cache
def library_tokenizer(name=MULTILINGUAL_RANKS):
    lines = (Path(os.environ["TOKENIZER_DIR"]) / name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def shingles(text, length):
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    starts = range(max(len(words) - length, 0) + 1) if words else ()
    return {tuple(words[start : start + length]) for start in starts}


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def near_duplicate_groups(rows, threshold, length):
    shingle_sets = {doc_id: shingles(text, length) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    candidates = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    min_jaccard = Fraction(str(threshold))
    edges = [
        (a, b)
        for a, b in candidates
        if len(shingle_sets[a] & shingle_sets[b])
        >= min_jaccard * len(shingle_sets[a] | shingle_sets[b])
    ]
    component_ids = connected_components(shingle_sets, edges)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, _ in rows
    ]


def remove_repeated_spans(rows, length):
    """Yield the ID, remaining bytes and removed spans for each (ID, bytes) row."""
    min_id_by_window = {}
    for doc_id, data in sorted(rows, reverse=True):
        min_id_by_window |= {
            data[i : i + length]: doc_id for i in range(len(data) - length + 1)
        }
    for doc_id, data in rows:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if min_id_by_window[data[i : i + length]] < doc_id:
                removal_mask[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, b"".join(
            data[slice(*match.span())] for match in re.finditer(b"\0+", removal_mask)
        ), spans


def base_statistics(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated 8-grams."""
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = list(zip(*[words[offset:] for offset in range(8)]))
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def tokenize_words(text):
    runs = groupby((text or "").casefold(), str.isalnum)
    return ["".join(characters) for is_word, characters in runs if is_word]


def substring_distance(pattern, text):
    costs = [0] * (len(text) + 1)
    for i, pattern_word in enumerate(pattern, 1):
        prev_costs, costs = costs, [i]
        for j, word in enumerate(text):
            costs.append(
                min(
                    prev_costs[j] + (word != pattern_word),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)
