"""Texts far longer than usual, made up to need the most memory or recursion."""

from __future__ import annotations

import random
import re
import subprocess
import sys

import pytest

from ledgerlens.llm import language, personal

SCHEMA = "doc_id long, text string"


def strict(spark, texts):
    found = personal.find_personal_data(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    return {r["doc_id"]: [(personal.KINDS[s["kind"]], s["start"], s["end"]) for s in r["strict"]] for r in found}


def test_long_numbers_and_domains_end_no_run(spark):
    row = " ".join(str(n) for n in range(40_000))
    domain = "made.up@" + ".".join(["host"] * 20_000)
    got = strict(spark, ["7" * 200_000, row, domain, "a@" + "b" * 200_000, "(" * 100_000 + "+" + "1" * 100_000])
    assert got[0] == got[1] == got[3] == got[4] == []
    assert got[2] == [("email", 0, len(domain))]


def plain_spans(text: str) -> list[tuple]:
    """The base rules written with Python's own expressions."""
    digits = lambda m: re.sub("[^0-9]", "", m)

    def luhn(m):
        values = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits(m)))]
        return sum(v - 9 * (v > 9) for v in values) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(m)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    spans = [(m.start(), i, kind, m.end()) for i, (kind, (rule, ok)) in enumerate(rules.items()) for m in re.finditer(rule, text) if ok(m[0])]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def test_strict_spans_match_plain_python(spark):
    rng = random.Random(8)
    parts = ["4111 1111 1111 1111", "4111-1111-1111-1111", "+49 (30) 1234-5678", "10.0.0.255", "1.2.3.256", "me.too@ex-ample.co.uk", "@", ".", "-", " ", "+", "0", "12", "é", "🙂", "x@y", ".de", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(1500)]
    got = strict(spark, texts)
    assert {i: plain_spans(t) for i, t in enumerate(texts)} == got


def test_a_text_of_many_different_trigrams_needs_little_memory():
    code = """
import random, resource
from ledgerlens.llm.language import profiles
text = "".join(chr(random.randrange(0x4E00, 0x9FA5)) for _ in range(300_000))
list(profiles(["warm up"]))
used = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
list(profiles([text]))
print((resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - used) // 1024)
"""
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True)
    assert int(done.stdout) < 300


@pytest.mark.parametrize("length", [language.RUN_BYTES - 1, language.RUN_BYTES + 1, 3 * language.RUN_BYTES])
def test_a_very_long_text_is_judged_like_a_short_one(length):
    part = "the quick brown fox jumps over the lazy dog "
    (short,), (long,) = (next(language.profiles([t])) for t in (part * 10, (part * (length // len(part) + 1))[:length]))
    assert short @ long > 0.99


def test_many_texts_need_little_memory():
    code = """
import random, resource
from ledgerlens.llm.language import profiles
words = ["".join(random.choices("abcdefghijklmnoprstu", k=6)) for _ in range(3000)]
texts = [" ".join(random.choices(words, k=450)) for _ in range(2000)]
list(profiles(["warm up"]))
used = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
for _ in profiles(texts):
    pass
print((resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - used) // 1024)
"""
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True)
    assert int(done.stdout) < 75
