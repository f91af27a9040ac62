"""Backoff scores against a plain count of all n-grams."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from plantwatch.llm import backoff
from plantwatch.llm.backoff import DISCOUNT, score_documents


def brute_scores(texts, order):
    said = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for t in texts]
    grams = [Counter(tuple(s[k:k + n]) for n in range(1, order + 1) for k in range(len(s) - n + 1)) for s in said]
    total = sum(grams, Counter())
    everything = sum(map(len, said))
    for words, own in zip(said, grams, strict=True):
        score = 0.0
        for k in range(len(words)):
            longest = min(k + 1, order)
            for n in range(longest, 0, -1):
                gram = tuple(words[k - n + 1:k + 1])
                others = total[gram] - own[gram]
                if others > 0 or n == 1:
                    below = total[gram[:-1]] - own[gram[:-1]] if n > 1 else everything
                    score += math.log(max(others, 0.5) / below) + (longest - n) * math.log(DISCOUNT)
                    break
        yield len(words), score


@pytest.mark.parametrize("order, block_bytes", [(1, 1 << 20), (2, 200), (3, 200)])
def test_scores_match_brute_force(documents, order, block_bytes):
    rng = np.random.default_rng(1)
    texts = [" ".join(f"w{x}" for x in rng.zipf(1.4, rng.integers(1, 40)) % 50) for _ in range(60)]
    texts += [None, "", " ", "once", "w1", "same text here", "same text here", "W1 É"]
    rows = sorted(score_documents(documents(texts), order, block_bytes).collect())
    for row, (size, score) in zip(rows, brute_scores(texts, order), strict=True):
        assert row["n_words"] == size and row["log_score"] == pytest.approx(score)
        assert (row["mean_log_score"] is None) == (size == 0)


def test_no_documents(documents):
    assert score_documents(documents([])).count() == 0


def test_known_pairs_in_a_new_order_score_lower(documents):
    texts = ["a b c"] * 3 + ["x b d"] * 3 + ["a b d"]
    scores = {r["doc_id"]: r["log_score"] for r in score_documents(documents(texts)).collect()}
    assert scores[6] < scores[0]


def test_ngrams_are_sent_in_few_bytes():
    text = " ".join(map(str, range(60_000)))
    sent = backoff._count_block(3, 4)(pa.table({"text": [text], "block": [0]}))
    steps = [backoff._unpack(x) for x in sent["grams"].to_pylist()]
    grams = np.concatenate([np.cumsum(x) for x in steps])
    assert len(grams) == 3 * 60_000 - 3 and (grams[1:] > grams[:-1]).all()
    assert sum(len(x) for name in ("grams", "counts") for x in sent[name].to_pylist()) < 5.5 * len(grams)
