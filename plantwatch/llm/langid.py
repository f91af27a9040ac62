"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.llm.arrow import append_columns
from plantwatch.llm.textvec import chunks, text_bytes

ORDERS = (2, 3)
BITS = 16
BUCKETS = 1 << BITS
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities per hashed n-gram and language, with a last row of zeros for "no n-gram"."""

    languages: list[str]
    prior: np.ndarray
    table: np.ndarray


def _characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the lower-cased texts and the texts' n + 1 offsets in them."""
    raw, offsets = text_bytes(pc.utf8_lower(texts))
    codes = np.frombuffer(raw.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    firsts = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    return codes, firsts[offsets]


def _gram_ids(codes: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """The bucket of the n-gram that starts at each character; BUCKETS where the text ends before it does."""
    joined = codes * np.uint32(0x9E3779B1) + np.uint32(n)
    for k in range(1, n):
        joined[:len(codes) - k] ^= joined[:len(codes) - k] >> np.uint32(15)
        joined[:len(codes) - k] *= np.uint32(0x85EBCA77)
        joined[:len(codes) - k] += codes[k:] * np.uint32(0xC2B2AE3D)
    joined ^= joined >> np.uint32(15)
    joined *= np.uint32(0x2C1B3C6D)
    ids = (joined >> np.uint32(32 - BITS)).astype(np.intp)
    for k in range(1, n):
        last = at[1:] - k
        ids[last[last >= at[:-1]]] = BUCKETS
    return ids


def _counts(texts: pa.Array) -> np.ndarray:
    codes, at = _characters(texts)
    total = np.zeros(BUCKETS + 1, dtype=np.int64)
    for n in ORDERS:
        total += np.bincount(_gram_ids(codes, at, n), minlength=BUCKETS + 1)
    return total[:BUCKETS]


def train(documents: DataFrame, docs_per_language: int = 2000) -> LanguageModel:
    """Fit on the whole texts of about ``docs_per_language`` documents of each value of ``lang``.

    Rows with a null ``lang`` or ``text`` teach nothing. The sample is picked
    by a hash of ``doc_id``. The model holds one column of 2**16 weights per
    language.
    """
    labelled = documents.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros(0), np.zeros((BUCKETS + 1, 0), dtype=np.float32))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, docs_per_language / n)])
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in chunks(batch):
                for lang in part.column("lang").unique():
                    own = part.filter(pc.equal(part.column("lang"), lang)).column("text")
                    totals[lang.as_py()] = totals.get(lang.as_py(), 0) + _counts(own)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(seen), "gram": seen, "n": total[seen]})

    # Each task adds up its own texts, and only the counts are shuffled and collected.
    grams = (sample.select("text", "lang").mapInArrow(count, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    counted = {}
    for lang in grams.column("lang").unique().to_pylist():
        own = grams.filter(pc.equal(grams.column("lang"), lang))
        counted[lang] = np.zeros(BUCKETS, dtype=np.int64)
        counted[lang][own.column("gram").to_numpy()] = own.column("n").to_numpy()
    languages = sorted(counted)
    counts = np.stack([counted[x] for x in languages], axis=1) + 0.5
    logs = np.log(counts / counts.sum(axis=0))
    logs -= logs.mean(axis=1, keepdims=True)  # what all languages share decides nothing
    prior = np.log(np.array([sizes[x] for x in languages], dtype=float) / sum(sizes.values()))
    return LanguageModel(languages, prior, np.vstack([logs, np.zeros(len(languages))]).astype(np.float32))


def log_odds(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Each text's summed log-probabilities, one column per language."""
    sums = np.tile(model.prior, (len(texts), 1))
    codes, at = _characters(texts)
    filled = np.flatnonzero(np.diff(at))
    if len(filled):
        for n in ORDERS:
            ids = _gram_ids(codes, at, n)
            for k in range(len(model.languages)):
                sums[filled, k] += np.add.reduceat(model.table[:, k].take(ids), at[filled])
    return sums


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the prediction's posterior probability.

    A null text, a text without a letter and any text under an untrained model
    get ``und`` with score 0. Ties go to the language that sorts first.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batch: pa.RecordBatch) -> list[pa.Array]:
        model = shared.value
        if not model.languages:
            return [pa.array([UNDETERMINED] * len(batch)), pa.array(np.zeros(len(batch)))]
        sums = log_odds(batch.column("text"), model)
        odds = np.exp(sums - sums.max(axis=1, keepdims=True))
        best = odds.argmax(axis=1)
        return [pa.array(np.array(model.languages, dtype=object)[best], pa.string()),
                pa.array(1 / odds.sum(axis=1))]

    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = append_columns(documents.withColumn("_has_letter", known), "lang_pred string, score double", predict)
    return found.withColumns({
        "lang_pred": F.when(F.col("_has_letter"), F.col("lang_pred")).otherwise(UNDETERMINED),
        "score": F.when(F.col("_has_letter"), F.col("score")).otherwise(0.0),
    }).drop("_has_letter")
