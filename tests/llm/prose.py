"""Synthetic text generation and pure-Python reference implementations for the corpus operators."""

import itertools
import random
import re
import string

import pyarrow.parquet as pq

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One",
    "two words",
    "İ ß Σ é É 😀",
    "\n\n",
    "a\x00b c d",
]


class RandomTextGenerator(random.Random):
    """Generates words from random letters to avoid accidental overlap between texts."""

    def word(self):
        return "".join(
            self.choices(string.ascii_lowercase + "éñ", k=self.randint(3, 8))
        )

    def words(self, count):
        return [self.word() for _ in range(count)]

    def text(self, num_words):
        return " ".join(self.words(num_words))

    def edited(self, text, num_edits):
        words = text.split(" ")
        for index in self.sample(range(len(words)), num_edits):
            words[index] = self.word()
        return " ".join(words)


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWER)


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def load_sample_texts(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def find_component_roots(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    parents = {node: node for node in nodes}

    def find(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parents[high] = low
    return {node: find(node) for node in parents}


def find_similarity_roots(sets, threshold_pct=80):
    """Run ``find_component_roots`` on all pairs of sets that meet the Jaccard threshold."""
    pairs = itertools.combinations(sets.items(), 2)
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if x and 100 * len(x & y) >= threshold_pct * len(x | y)
    ]
    return find_component_roots(sets, edges)
