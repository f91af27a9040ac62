"""Helpers for the corpus operators' tests."""

from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    """Build documents from texts, numbered from 0, with columns whose names clash with those the operators add."""
    def build(texts, **columns):
        rows = [(i, t, "kept", "kept") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, score string, items string").repartition(3)
    return build
