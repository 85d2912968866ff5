"""Digests of whole tables against plain statements of what they hold."""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict

import pytest
import tiktoken
from tokenizers import Tokenizer

from reelframe.llm import jobs
from reelframe.llm.vocabularies import SPLIT, ranked_tokens, read_bytes
from .test_passage_dedup import plain as plain_passages
from .test_simhash import plain_components, plain_fingerprint

WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def texts(spark, folder):
    """Every text by id, null as empty."""
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def sha(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def by_id(df):
    rows = df.collect()
    found = {r[0]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_exact_duplicates(spark, folder, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups["".join(re.findall(WORD, text))].append(i)
    expected = {}
    for content, ids in groups.items():
        stays = min(ids, key=lambda i: (-len(texts[i]), i))
        expected |= {i: (i, stays, len(ids), i == stays, sha(content)) for i in ids}
    got = by_id(jobs.exact_duplicates(spark, folder).select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))
    assert {i: tuple(r) for i, r in got.items()} == expected


def test_url_verdicts(spark, folder):
    rules = {("com", "/"): "allow", ("example.com", "/en/"): "block", ("www.example.com", "/en/"): "allow"}
    rules |= {("net", "/es/"): "block", ("net", "/fr/"): "block"}
    got = by_id(jobs.url_verdicts(spark, folder).select("page_id", "host", "path", "rule", "verdict"))
    pages = spark.read.parquet(f"{folder}/pages.parquet").collect()
    assert len(got) == len(pages)
    for page in pages:
        _, found, rest = (page["url"] or "").partition("://")
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda c: c[0].lower(), host)
        fits = [h + p for h, p in rules if ("." + host).endswith("." + h) and path.startswith(p)]
        rule = max(fits, key=len, default=None)
        verdict = next((v for (h, p), v in rules.items() if h + p == rule), "allow")
        assert tuple(got[page["page_id"]]) == (page["page_id"], host, path, rule, verdict)


def test_tokens(spark, folder, texts):
    vocabulary = os.environ["TOKENIZER_DIR"]
    counter = Tokenizer.from_file(f"{vocabulary}/byte_bpe_50k.json")
    ranks = ranked_tokens(read_bytes(f"{vocabulary}/byte_bpe_50k.tiktoken"))
    coder = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    counts = by_id(jobs.token_counts(spark, folder).select("doc_id", "n_bytes", "n_tokens", "over_limit"))
    digests = by_id(jobs.token_ids(spark, folder).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256"))
    assert len(counts) == len(digests) == len(texts)
    for i, text in texts.items():
        n = len(counter.encode(text, add_special_tokens=False).ids)
        assert tuple(counts[i]) == (i, len(text.encode()), n, n > 1024)
        ids = coder.encode_ordinary(text)
        assert tuple(digests[i]) == (i, len(ids), sha(" ".join(map(str, ids))), sha(text))


def test_near_duplicates(spark, folder, texts):
    prints = {i: plain_fingerprint(text) for i, text in sorted(texts.items())}
    distinct = {value: i for i, value in reversed(prints.items())}
    values = sorted(distinct, key=distinct.get)
    first = {value: distinct[values[root]] for value, root in zip(values, plain_components(values))}
    got = by_id(jobs.near_duplicates(spark, folder).select("doc_id", "fingerprint", "component_id"))
    assert {i: tuple(r) for i, r in got.items()} == {i: (i, f"{v:016x}", first[v]) for i, v in prints.items()}


def test_repeated_passages(spark, folder, texts):
    order = sorted(texts)
    expected = plain_passages([texts[i] for i in order], 50)
    got = by_id(jobs.repeated_passages(spark, folder).select("doc_id", "n_words", "n_removed", "kept_sha256"))
    assert {i: tuple(r) for i, r in got.items()} == {i: (i, *expected[n][:2], sha(expected[n][2])) for n, i in enumerate(order)}


def plain_personal_data(text):
    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(n - 9 * (n > 9) for n in doubled) % 10 == 0

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    return sorted(
        (m.start(), rank, kind, m.end())
        for rank, (kind, (pattern, valid)) in enumerate(kinds.items())
        for m in re.finditer(pattern, text)
        if valid(m[0])
    )


def test_personal_data(spark, folder, texts):
    got = by_id(jobs.personal_data_findings(spark, folder))
    for i, text in texts.items():
        spans = plain_personal_data(text)
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in spans]
        counts = [sum(s[2] == kind for s in spans) for kind in ("email", "ip", "card", "phone")]
        assert tuple(got[i])[:6] == (i, *counts, sha(",".join(listed)))
        assert set(listed) <= set(got[i]["spans"].split(","))
