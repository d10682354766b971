"""Personal data by shape, against plain patterns, and by the words around it."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from starmart.llm.personal_data import find_personal_data
from starmart.llm.spans import running_sums

SCHEMA = "doc_id long, text string"


def test_running_sums(spark):
    for size in (0, 1, 128, 129, 20_000):
        row = spark.range(1).select(running_sums(F.transform(F.sequence(F.lit(1), F.lit(size + 1)), lambda i: i.cast("int"))).alias("x")).first()
        assert row.x == [i * (i + 1) // 2 for i in range(1, size + 2)]


def luhn(digits):
    values = [int(d) for d in digits[::-1]]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def digits(match):
    return re.sub("[^0-9]", "", match)


KINDS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
]


def test_entities_equal_plain_patterns(spark):
    rnd = random.Random(3)
    # These addresses and numbers are made up for the test.
    parts = ["a.b+c", "@", "x-1.org", ".", "me@mail.example", "é", "😀", " ", "-", "10.0.0.", "255", "256", "0001", "4539 1488 0343 6467", "4539148803436467", "+", "+49 (30) 1234-567", "7", "1.2.3.4", "\n", "("]
    rows = [(i, "".join(rnd.choices(parts, k=rnd.randrange(30)))) for i in range(600)]
    rows += [(900, None), (901, ""), (902, "a" * 20_000), (903, "1" * 20_000), (904, "1 " * 10_000 + "@"), (905, "a@b.c " * 3_000)]
    found = find_personal_data(spark.createDataFrame(rows, SCHEMA).repartition(4)).orderBy("doc_id").collect()
    for (_, text), row in zip(rows, found, strict=True):
        spans = [(m.start(), k, m.end()) for k, (_, p, ok) in enumerate(KINDS) for m in re.finditer(p, text or "") if ok(m[0])]
        assert row.base == ",".join(f"{KINDS[k][0]}:{a}:{b}" for a, k, b in sorted(spans))
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(k == i for _, k, _ in spans) for i in range(4)]


def test_words_next_to_known_values_tell_new_ones(spark):
    # These addresses and numbers are made up for the test.
    seeds = [f"please write to contact: user{i}@mail.example soon" for i in range(6)]
    told = ["the contact: KX-20931 soon"] * 2 + [f"member contact: AB-{7000 + i} now" for i in range(3)]
    # Known by now, these make their own neighbour a pattern.
    second = [f"account# AB-{7000 + i} closed" for i in range(3)] + [f"account# u{i}@mail.example" for i in range(5)] + ["account# 55-1234 open"]
    plain = ["the year 2024-2025 and the size 12345 of the", "the user9@mail.example and the", "in 19991 we"] * 5
    rows = list(enumerate(seeds + told + second + plain + ["contact: me"]))
    found = {r.doc_id: r for r in find_personal_data(spark.createDataFrame([(*r, 1) for r in rows], f"{SCHEMA}, row_key int")).collect()}
    names = {text: found[i].spans for i, text in rows}
    assert names["the contact: KX-20931 soon"] == "identifier:13:21"
    assert names["account# 55-1234 open"] == "identifier:9:16"
    assert all(found[i].n_identifier == 0 and found[i].spans == found[i].base for i, text in rows if text in plain)
    assert find_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0
