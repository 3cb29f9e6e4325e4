"""Small synthetic test corpora and brute-force reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations, groupby

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Synthetic texts that tokenizers tend to get wrong.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces   and more     ",
    "ends in white space \n ",
    "It's O'Neil's; they'LL 1234.5 x2",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <s> </s> <unk> <0x41>",
    "ΟΔΟΣ İstanbul ẞ e\u0301 \u212b \u1100\u1161 한국어 中文 हिन्दी",
    "a\u00a0 b \u00a0c\u2003 \u3000d \u0085 e\x1c f\x00g\r\n\th",
    "\u2581 marks\u2581\u2581 \u2581 inside 🙂👍🏽 \U0001e4d0\U00010d50 \ufffd",
    "a" * 3_001 + " " + "ab" * 1_000 + " " * 37 + "=" * 999,
]


def documents(spark, texts, ids=None, langs=None, sources=None):
    """Build a documents DataFrame. IDs are sequential by default."""
    num_docs = len(texts)
    columns = (
        ids or range(num_docs),
        texts,
        langs or ["en"] * num_docs,
        sources or ["web"] * num_docs,
    )
    return spark.createDataFrame(
        [(*row, row[1] and len(row[1]) or 0) for row in zip(*columns)], DOCUMENTS
    )


def random_prose(
    seed, num_words, syllables=("ta", "ko", "mi", "ren", "sul", "é", "or", "ñi")
):
    """Generate a text of ``num_words`` words built from random syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def random_edge_case_texts(seed, count):
    """Generate short texts by randomly mixing characters and words from ``EDGE_CASE_TEXTS``."""
    rng = random.Random(seed)
    sample = " ".join(EDGE_CASE_TEXTS[1:-1])
    fragments = [
        *sample,
        *sample.split(" "),
        *["the", " information", "ing", "   "] * 10,
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(count)]


def make_near_duplicate(text, seed, num_edits):
    """Return a near-duplicate of ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.random()}"
    return " ".join(words)


def repeated_runs(byte_strings, length):
    """Return each byte string's maximal ranges covered by ``length``-byte windows that repeat in the corpus."""
    windows = [
        [data[i : i + length] for i in range(len(data) - length + 1)]
        for data in byte_strings
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    all_runs = []
    for data, doc_windows in zip(byte_strings, windows):
        covered = bytearray(len(data))
        for i, window in enumerate(doc_windows):
            if counts[window] > 1:
                covered[i : i + length] = b"\1" * length
        runs = [
            list(run)
            for is_covered, run in groupby(range(len(data)), covered.__getitem__)
            if is_covered
        ]
        all_runs.append([(run[0], run[-1] + 1) for run in runs])
    return all_runs


def shingle_set(text, width):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return (
        {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}
        if words
        else set()
    )


def components(texts, width):
    """Label each text with the lowest index in its connected component, linking pairs with Jaccard >= 0.8."""
    shingle_sets, labels = [shingle_set(text, width) for text in texts], list(
        range(len(texts))
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and labels[i] != labels[j]
            and 100 * len(left & right) >= 80 * len(left | right)
        ):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels
