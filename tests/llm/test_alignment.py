"""Token alignment against a plain version that walks over every token, with the ids of other libraries."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from plantwatch.llm import alignment, queries
from plantwatch.llm.packing import token_ids

TEXTS = [
    "The pump runs hot, it's 25.5 degrees.", "The pump runs hot, it's 25.5 degrees.", None, "", " ", "\n\n  a\tb  ",
    "naïve café 漢字かな 🙂🙂 é", "a ▁ b", "<|endoftext|> <s> plain</s>", "x　y\r\nz\x00q\x85", "word " * 3000, "ab" * 5000, "…" * 7,
]


def byte_level() -> dict[str, int]:
    """The byte that each character of the vocabulary stands for."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return dict(zip(map(chr, shown), shown)) | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in shown)}


def plain_alignment(texts):
    """For each text: A's and B's ids, groups and links, from whole-token loops."""
    a = Tokenizer.from_file(queries.default_tokenizer())
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=queries.default_pieces())
    names = byte_level()
    made = []
    for text in texts:
        sides = []
        for ids, as_bytes in ((a.encode(f" {text or ''}", add_special_tokens=False).ids, lambda i: bytes(names[c] for c in a.id_to_token(i))),
                              (b.encode(text or ""), lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                               else b.id_to_piece(i).replace("▁", " ").encode())):
            spans, at, joined = [], 0, b""
            for i in ids:
                joined += as_bytes(i)
                spans.append((at, len(joined), i))
                at = len(joined)
            sides.append((spans, joined))
        if not text or any(joined != f" {text}".encode() for _, joined in sides):
            made.append(([], [], [], []))
            continue
        (spans_a, _), (spans_b, _) = sides
        both = sorted({end for _, end, _ in spans_a} & {end for _, end, _ in spans_b})
        groups, links, start = [], [], 0
        for cut in both:
            inside = [[s for s in spans if start <= s[0] and s[1] <= cut] for spans in (spans_a, spans_b)]
            groups.append("|".join(",".join(str(i) for *_, i in side) for side in inside))
            links += [(i, j) for s, e, i in inside[0] for t, f, j in inside[1] if s < f and t < e]
            start = cut
        made.append((spans_a, spans_b, groups, links))
    return made


def test_every_document_equals_the_plain_version(spark, tmp_path):
    spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, run string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r.asDict() for r in queries.align_tokenizers(spark, str(tmp_path)).collect()}
    plain = plain_alignment(TEXTS)
    counts = Counter(link for *_, links in plain for link in links)
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    for doc_id, (a, b, groups, links) in enumerate(plain):
        assert found[doc_id] == {
            "doc_id": doc_id, "n_a": len(a), "n_b": len(b), "n_groups": len(groups), "n_links": len(links),
            "n_best": sum(counts[link] == most[link[1]] for link in links), "count_sum": sum(counts[link] for link in links),
            "groups_sha256": hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""}, TEXTS[doc_id]
    assert [i for i, (a, *_) in enumerate(plain) if not a] == [2, 3, 7]


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    aligned = alignment.align(empty, queries.default_tokenizer(), queries.default_pieces())
    assert alignment.count_links(aligned, queries.default_pieces()).count() == 0


@pytest.mark.parametrize("space", [" ", "\n", "\t "])
def test_long_white_space_keeps_the_ids(space):
    text = "start" + space * (3_000_000 // len(space)) + "end <|endoftext|>"
    with open(queries.default_tokenizer(), encoding="utf-8") as f:
        definition = f.read()
    tokenizer = Tokenizer.from_str(definition)
    assert token_ids(text, definition).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    short = text.replace(space * 1000, "")
    assert token_ids(short, definition).tolist() == tokenizer.encode(short, add_special_tokens=False).ids
    tokenizer.encode_special_tokens = True
    assert token_ids(short, definition, special=False).tolist() == tokenizer.encode(short, add_special_tokens=False).ids
