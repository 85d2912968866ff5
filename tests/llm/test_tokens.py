"""Token counts and ids against the tokenizer libraries themselves."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelframe.llm.byte_codec import ByteCodec
from reelframe.llm.token_counts import TokenCounter, whole_tokens
from reelframe.llm.vocabularies import SPLIT, ranked_tokens, read_bytes


def odd_texts():
    rng = random.Random(3)
    # U+A7CE and U+0558 are letters only in recent character tables.
    alphabet = "abcdehinrst THE'’0129.,!?\n\t  éß中文😀꟎՘"
    texts = [None, "", " ", "  \n\n ", "x", "a" * 3000, "ab " * 500, "!?" * 700, "it's 'RE we'll"]
    texts += ["<|endoftext|>", "a<|endoftext|> b<|endoftext|><|endoftext|>", "<|endoftext", "the end\r\n"]
    return texts + ["".join(rng.choices(alphabet, k=rng.choice([3, 40, 600]))) for _ in range(120)]


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


def test_counts_match_the_library(spark, docs, vocabularies):
    counter = TokenCounter(spark, vocabularies[0])
    got = {r["doc_id"]: r["n"] for r in docs.select("doc_id", counter.count("text").alias("n")).collect()}
    library = Tokenizer.from_file(vocabularies[0])
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(odd_texts())}
    assert docs.limit(0).select(counter.count("text")).count() == 0


def test_most_of_the_vocabulary_is_whole(vocabularies):
    whole = whole_tokens(read_bytes(vocabularies[0]))
    assert " the" in whole and " a b" not in whole and len(whole) > 45_000


def test_ids_match_the_library_and_decode_to_the_text(spark, docs, vocabularies):
    codec = ByteCodec(spark, vocabularies[1])
    encoded = docs.select("doc_id", codec.encode("text").alias("ids"))
    got = {r["doc_id"]: r for r in encoded.select("doc_id", "ids", codec.decode("ids").alias("b")).collect()}
    ranks = ranked_tokens(read_bytes(vocabularies[1]))
    library = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    for i, text in enumerate(odd_texts()):
        assert got[i]["ids"] == library.encode_ordinary(text or ""), i
        assert bytes(got[i]["b"]) == (text or "").encode()
    assert encoded.limit(0).select(F.size("ids")).count() == 0


def test_round_trip_digests(spark, docs, vocabularies):
    codec = ByteCodec(spark, vocabularies[1])
    got = docs.select("doc_id", codec.round_trip("text").alias("d"), codec.encode("text").alias("ids")).collect()
    for row in got:
        text, ids = odd_texts()[row["doc_id"]] or "", row["ids"]
        digests = [hashlib.sha256(value.encode()).hexdigest() for value in (" ".join(map(str, ids)), text)]
        assert tuple(row["d"]) == (len(ids), *digests)
    assert docs.limit(0).select(codec.round_trip("text")).count() == 0
