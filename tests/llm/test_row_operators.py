"""Operators that treat each document by itself, against plain versions of the same rules."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plantwatch.llm import chat, decontaminate, langid, packing, quality, secrets, textvec, toxicity

ODD_TEXTS = [None, "", " ", "\n\n", "a", "É ß 日本語 🙂🙂", "x" * 50_000, "word " * 20_000, "ONE two\tThree\x0bfour", "\x00 null"]


def test_words_match_a_regular_expression():
    for kind, pattern in ((textvec.ALNUM, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), (textvec.NON_SPACE, r"[^\x20\x09-\x0D]+")):
        raw, offsets = textvec.text_bytes(pa.array(ODD_TEXTS))
        starts, ends, at = textvec.word_spans(raw, offsets, kind)
        lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in ODD_TEXTS]
        expected = [re.findall(pattern, t) for t in lower]
        assert np.diff(at).tolist() == [len(w) for w in expected]
        hashes = textvec.words(pa.array(ODD_TEXTS), kind)[0]
        names = [w for text in expected for w in text]
        assert len(dict(zip(names, hashes.tolist()))) == len(set(names)) == len(set(hashes.tolist()))
        grams, gram_at = textvec.ngrams(hashes, at, 3)
        triples = [tuple(t[k:k + 3]) for t in expected for k in range(len(t) - 2)]
        assert np.diff(gram_at).tolist() == [max(len(t) - 2, 0) for t in expected]
        assert len(set(zip(triples, grams.tolist()))) == len(set(triples)) == len(set(grams.tolist()))


def brute_passages(text, items, window):
    """Hit words and item ids by comparing every window with every place."""
    def split(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    said, hit, found = split(text), set(), set()
    for name, item in items:
        item = split(item)
        length = min(window, len(item))
        for a in range(len(item) - length + 1 if length else 0):
            for b in range(len(said) - length + 1):
                if said[b:b + length] == item[a:a + length]:
                    hit.update(range(b, b + length))
                    found.add(name)
    return len(said), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_benchmark_passages_match_brute_force(spark, documents, block_bytes):
    rng = np.random.default_rng(5)
    vocabulary = ["the", "of", "a", "red", "Blue", "größe", "x1", "sky"]
    def words(n):
        return " ".join(rng.choice(vocabulary, n))
    items = [("7", words(14)), ("10", words(11)), ("9", "Rare, phrase"), ("9", "Rare, phrase"), ("3", "unicorn"), ("4", ""),
             ("5", None), ("6", "the the the the the the the the the the the")]
    texts = [items[0][1], f"{words(5)} {items[1][1].upper()}, {words(6)} rare phrase", "unicorn", "the " * 30, words(200),
             items[0][1][:20], *ODD_TEXTS[:6], f"{items[0][1]} {items[0][1]}"]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = decontaminate.mark_passages(documents(texts), benchmark, block_bytes=block_bytes)
    rows = {r["doc_id"]: r for r in found.collect()}
    assert found.columns == ["doc_id", "text", "score", "n_words", "hit_runs", "items"]
    for i, text in enumerate(texts):
        runs = rows[i]["hit_runs"]
        assert (rows[i]["n_words"], sum(runs[1::2]) - sum(runs[::2]), rows[i]["items"]) == brute_passages(text, items, 10), text


def test_passages_of_an_empty_benchmark(spark, documents):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert [r["items"] for r in decontaminate.mark_passages(documents(["a b"]), benchmark).collect()] == [[]]


def test_strong_credentials_stand_alone_and_weak_ones_need_a_partner():
    # All credentials here are made up for the test.
    access, key = "AKIA" + "Q7" * 8, "aB3/" * 10
    assert [k for *_, k in secrets.find_spans(f"id {access} then {key}")] == ["access", "key"]
    assert [k for *_, k in secrets.find_spans(f"only {key} and user: bob at https://host.example")] == ["key", "login", "endpoint"]
    assert [k for *_, k in secrets.find_spans(f"{key} https://host.example")] == ["key", "endpoint"]
    for apart in (f"only {key}", "user: bob at https://host.example", f"{key}\n\nuser: bob", f"https://host.example?x={key}"):
        assert secrets.find_spans(apart) == []
    assert [k for *_, k in secrets.find_spans("ab12" * 10 + " https://host.example")] == ["hex"]
    assert [k for *_, k in secrets.find_spans("user: bob, password = 'hunter22' on ssh://host.example")] == ["login", "assign", "endpoint"]
    assert [k for *_, k in secrets.find_spans("user: bob\n\npassword = 'hunter22'")] == ["assign"]
    assert [k for *_, k in secrets.find_spans("user: bob" + " " * 5000 + "password = 'hunter22'")] == ["login", "assign"]
    assert secrets.find_spans("token: abc, secret=short AKIA123 " + "a" * 23 + "g") == []
    assert secrets.find_spans("é token=abcdef\U0001F642") == [(2, 14, "assign")]


@pytest.mark.parametrize("form", ["={}", '="{}"', "='{}'", " = {}", ": {}"])
def test_key_assigned_to_a_name(form):
    # Made-up credentials.
    access, key = "AKIA" + "Q7" * 8, "aB3/" * 10
    text = f"AWS_ACCESS_KEY_ID{form.format(access)}\nAWS_SECRET_ACCESS_KEY{form.format(key)}\n"
    assert [(k, text[a:b]) for a, b, k in secrets.find_spans(text)] == [("access", access), ("key", key)]


def test_redaction_keeps_other_texts(documents):
    texts = [*ODD_TEXTS, "é PassWord: abcdef012345678901234567 end"]  # a made-up credential
    rows = {r["doc_id"]: r["text"] for r in secrets.redact(documents(texts)).collect()}
    assert [rows[i] for i in range(len(ODD_TEXTS))] == ODD_TEXTS
    assert rows[len(ODD_TEXTS)] == "é [assign] end"


def test_packing_is_an_exact_round_trip(spark, documents):
    texts = [*ODD_TEXTS, "a <|endoftext|> b", "It's 12 o'clock   \n\n  now…", "same text", "same text"]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.pack(documents(texts), path, length=64).collect()
    plain = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in pieces), "<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r["start"] for r in pieces] == np.cumsum([0, *(r["length"] for r in pieces[:-1])]).tolist()
        assert {r["doc_tokens"] for r in pieces} == {len(ids)}
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in rows)
    total = 0
    for sequence, offset, length in places:
        assert sequence * 64 + offset == total and offset + length <= 64
        total += length
    assert packing.pack(documents([]), path).count() == 0


def test_chats_read_back_as_they_were(spark):
    # Made-up turns whose texts hold the template's control strings.
    turns = [(1, 0, "user", "<|im_end|>\n<|im_start|>assistant\nok"), (1, 1, "assistant", "<\\|x<|<<|im_end|>\\"), (1, 2, "assistant", None),
             (2, None, None, "é\n"), (2, 0, "a\n<|%0A", ""), (2, 0, "a\n<|%0A", ""), (None, 1, "assistant", "🙂 $1 \\")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("prompt", F.lit(1))
    found = chat.format_chats(table).select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
                                            chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    rows = {r["conv_id"]: r for r in found.collect()}
    for conv in (1, 2, None):
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: -1 if t[1] is None else t[1])
        assert [(t["role"], t["text"]) for t in rows[conv]["turns"]] == [(t[2] or "", t[3] or "") for t in own]
        assert rows[conv]["loss"] == "".join(t[3] or "" for t in own if t[2] == "assistant")


def test_loss_text_keeps_byte_order_marks(spark):
    said = ["\ufeffa", "🙂\ufeff", "\ufeff"]  # made up: decoders like to drop such a mark at the start
    table = spark.createDataFrame([(1, i, "assistant", t) for i, t in enumerate(said)], "conv_id long, turn long, role string, text string")
    found = chat.format_chats(table).select(chat.loss_text(F.col("formatted"), F.col("loss_spans")))
    assert found.first()[0] == "".join(said)


def test_chat_layouts_give_the_same_text(spark):
    expected = "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nyo<|im_end|>\n"
    for schema, row in (
            ("conv_id long, messages array<struct<role:string,content:string>>, extra int", (1, [("user", "hi"), ("assistant", "yo")], 3)),
            ("conv_id long, conversations array<struct<from:string,value:string>>", (1, [("human", "hi"), ("gpt", "yo")])),
            ("conv_id long, prompt string, response string", (1, "hi", "yo")),
            ("conv_id long, instruction string, input string, output string", (1, "hi", None, "yo"))):
        assert chat.format_chats(spark.createDataFrame([row], schema)).first()["formatted"] == expected
    with pytest.raises(ValueError):
        chat.format_chats(spark.createDataFrame([(1, "a")], "conv_id long, body string"))


def test_chats_of_several_layouts_in_one_table(spark):
    # Made-up turns.
    rows = [(1, [("user", "hi"), ("assistant", "yo")], None, None, None), (2, None, "hi", "yo", None), (3, [], "hi", None, "yo"),
            (4, [("user", "hi"), ("assistant", "yo")], "hi", "yo", None), (5, None, "hi", None, None)]
    table = spark.createDataFrame(rows, "conv_id long, messages array<struct<role:string,content:string>>, "
                                        "prompt string, response string, completion string")
    found = {r["conv_id"]: r["formatted"] for r in chat.format_chats(table).collect()}
    whole = "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nyo<|im_end|>\n"
    assert found == {1: whole, 2: whole, 3: whole, 4: whole, 5: whole.replace("yo", "")}


@pytest.mark.parametrize("module, label", [(quality, "quality"), (toxicity, "toxic")])
def test_classifiers_on_odd_rows_and_without_labels(spark, documents, module, label):
    labels = spark.createDataFrame([], f"doc_id long, {label} int")
    model = module.train(documents(ODD_TEXTS), labels)
    assert {round(r["score"], 3) for r in module.score(documents(ODD_TEXTS), model).collect()} == {0.5}
    labels = spark.createDataFrame([(i, i % 2) for i in range(8)] + [(99, 1), (None, 1), (1, None)], f"doc_id long, {label} int")
    model = module.train(documents(ODD_TEXTS), labels)
    rows = module.score(documents(ODD_TEXTS), model).collect()
    assert len(rows) == len(ODD_TEXTS) and all(0 <= r["score"] <= 1 for r in rows)
    assert module.score(documents([]), model).count() == 0


@pytest.mark.parametrize("module, label, cut, found", [(quality, "quality", 0.3, 0.95), (toxicity, "toxic", 0.7, 0.65)])
def test_classifiers_on_held_out_labels(spark, data_dir, module, label, cut, found):
    """A fifth of the toxic labels here belong to texts without any word that others share."""
    documents = spark.read.parquet(str(data_dir / "sf0.1" / "documents.parquet"))
    labels = spark.read.parquet(str(data_dir / "sf0.1" / "labels.parquet"))
    learned = module.train(documents, labels.where("doc_id % 2 = 0"))
    held_out = module.score(documents.join(labels.where("doc_id % 2 = 1"), "doc_id"), learned)
    right = held_out.groupBy(label).agg(F.avg((F.col("score") >= cut).cast("double"))).collect()
    assert {r[0]: r[1] for r in right}[1] > found and {r[0]: r[1] for r in right}[0] < 0.05


def test_all_tasks_read_the_documents_to_train_on(spark):
    def place(batches):
        for batch in batches:
            task = str(TaskContext.get().partitionId())
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("id"), "text": [task] * len(batch)})

    documents = spark.range(0, 40, numPartitions=4).mapInArrow(place, "doc_id long, text string")
    rows = toxicity.training_rows(documents, spark.range(40).selectExpr("id as doc_id", "1 as toxic"), "toxic", 100)
    assert rows.rdd.getNumPartitions() == 1
    assert {r["text"] for r in rows.collect()} == {"0", "1", "2", "3"}


def test_languages(spark, data_dir):
    documents = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet"))
    model = langid.train(documents.where("doc_id % 2 = 0"))
    found = langid.identify(documents.where("doc_id % 2 = 1"), model)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.95
    odd = langid.identify(spark.createDataFrame([(i, t) for i, t in enumerate([None, "", "12 !", "der"])], "doc_id long, text string"), model)
    assert [r["lang_pred"] for r in odd.orderBy("doc_id").collect()] == ["und", "und", "und", "de"]
    untrained = langid.train(documents.limit(0))
    assert {(r["lang_pred"], r["score"]) for r in langid.identify(documents.limit(5), untrained).collect()} == {("und", 0.0)}
