"""Personal data against plain regular expressions, and the model on held-out texts.

All addresses and numbers are made up for the test.
"""

from __future__ import annotations

import random
import re

from reelframe.llm import personal_data
from reelframe.llm.span_model import SpanModel, luhn

ODD = [
    None,
    "",
    "no data here, only 12 words at 10:30",
    "é😀 anna.b@mail.example.com, x@y.z@w.example.org @@ a@b",
    "1.2.3.4.5.6.7.8 and 256.1.1.1 and 001.002.003.004.",
    "4111 1111 1111 1111 4111-1111-1111-1112 " + "4" * 40,
    "+1 (974) 555-3436 +44 20 7946 0958. +12 +1-2-3",
    "a" * 50_000 + "@" + "b" * 50_000,
    "1" * 50_000,
    "anna.b@mail.example.com " * 30,
    "+1    2    3    4 (    5 )    6    7    8    9    0",
    "0" * 3000 + "1.2.3.4",
]


def plain(text):
    spans = []
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == "card" and not (14 <= len(digits) <= 19 and luhn(digits)):
                continue
            if kind == "phone" and not 10 <= len(digits) <= 15:
                continue
            spans.append((*m.span(), kind))
    return sorted(spans)


def test_rules_match_plain_expressions(spark):
    texts = [t for t in ODD if t is None or len(t) < 40_000]
    model = SpanModel(personal_data.KINDS)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = docs.select("doc_id", personal_data.personal_spans("text", model).alias("found")).collect()
    for r in rows:
        assert sorted((s["start"], s["end"], s["kind"]) for s in r["found"]) == plain(texts[r["doc_id"]] or "")
        assert all(s["ruled"] for s in r["found"])
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices("ab1234.@+- ()", k=40))
        assert sorted(personal_data.rule_spans(text)) == plain(text), text


def test_very_long_runs_are_quick():
    assert [personal_data.rule_spans(t) for t in ODD[7:9]] == [[], []]
    assert personal_data.rule_spans("0" * 50_000 + "1.2.3.4") == [(0, 50_007, "ip")]
    many = "(974) 555-3436 or x@y.example.com " * 20_000
    ruled = personal_data.rule_spans(many)
    assert personal_data.added_spans(many, ruled, SpanModel(personal_data.KINDS)) == []


def made_up(rng):
    word = lambda: "".join(rng.choices("abdehinorst", k=rng.randrange(2, 9)))
    words = [word() for _ in range(60)]
    phone = f"+1 ({rng.randrange(200, 999)}) {rng.randrange(200, 999)}-{rng.randrange(1000, 9999)}"
    card = next(c for c in iter(lambda: str(rng.randrange(10**15, 10**16)), "") if luhn(c))
    for value in (phone, card, f"{word()}.{rng.randrange(99)}@{word()}.example.com"):
        words.insert(rng.randrange(60), value)
    return " ".join(words)


def test_the_model_finds_rewritten_forms_in_held_out_texts(spark):
    rng = random.Random(3)
    texts = [made_up(rng) for _ in range(160)]
    model = personal_data.learn(spark.createDataFrame([(t,) for t in texts], "text string"))
    right = wrong = missed = 0
    for _ in range(60):
        for text, labels in personal_data.examples(made_up(rng), rng):
            found = set(model.find(text))
            right, wrong, missed = right + len(found & set(labels)), wrong + len(found - set(labels)), missed + len(set(labels) - found)
    assert right / (right + missed) > 0.85 and right / (right + wrong) > 0.95
    text = "é call (974) 555-3436 or mail x@y.example.com"
    assert personal_data.rule_spans(text) == [(30, 45, "email")]
    assert personal_data.added_spans(text, [(30, 45, "email")], model) == [(7, 21, "phone")]


def trained(spark):
    rng = random.Random(3)
    return personal_data.learn(spark.createDataFrame([(made_up(rng),) for _ in range(160)], "text string"))


def test_values_close_together_are_all_found(spark):
    model = trained(spark)
    numbers = [f"({200 + i}) 555-{1000 + 37 * i}" for i in range(120)]
    for text in (f"Phone {numbers[0]} and the office line is {numbers[1]}.", " or ".join(numbers), " and the office line is ".join(numbers)):
        found = [text[a:b] for a, b, _ in personal_data.added_spans(text, [], model)]
        assert found == [n for n in numbers if n in text]


def test_values_next_to_ruled_ones_are_found(spark):
    model = trained(spark)
    for text in ("192.168.0.1, 415-555-2671", "415-555-2671, 192.168.0.1, (212) 555-7890", "x@y.example.com 415-555-2671"):
        found = [text[a:b] for a, b, _ in personal_data.added_spans(text, personal_data.rule_spans(text), model)]
        assert found == re.findall(r"\(?[0-9]{3}\)?[ -]555-[0-9]{4}", text)


def test_nothing_to_learn(spark):
    model = personal_data.learn(spark.createDataFrame([("plain",), (None,)], "text string"))
    assert personal_data.added_spans("974-555-3436", [], model) == []
