"""Personal data against Python's own patterns, and the words that give it away. All names and numbers are made up."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from hourlake.llm import jobs, personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str | None) -> list[str]:
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {
                "email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15,
            }
            if valid[kind]:
                found.append(f"{kind}:{m.start()}:{m.end()}")
    return found


def random_text(rng: random.Random) -> str:
    pieces = ["a", "é", "𝒳", " ", "\n", ".", "-", "@", "+", "x.y@b.com", "1.2.3.4", "255.0256.1.0", "4111 1111 1111 1111", "+1 (743) 555-3824", "7", "00", "@b-c.d", ")"]
    return "".join(rng.choices(pieces, k=rng.randrange(30)))


def test_values_match_plain_patterns(spark):
    rng = random.Random(11)
    texts = [None, "", "+1 23456789", "4111-1111 11111111.", "1." * 400, "5 " * 30_000, "x" * 50_000 + "@b.c", "a@b.c.@d.e"] + [random_text(rng) for _ in range(3000)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "a@b.cd", "clash"), (3, texts[3], "clash"), (3, "b@b.cd 1.1.1.1", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, personal string").repartition(5)
    found = personal_data.scan(docs).select("doc_id", "text", personal_data.spans(F.col("personal"))).collect()
    assert len(found) == len(rows)
    for _, text, spans in found:
        assert spans == ",".join(plain_spans(text)), text
    assert personal_data.scan(docs.limit(0)).collect() == []


def test_words_that_stand_only_by_a_value_reveal_it(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]

    def line(*extra: str) -> str:
        return " ".join(rng.sample(words, 8) + list(extra))

    rows = [line() for _ in range(3000)]
    rows += [line("Rosenhof", "+49 30 5550 1234") for _ in range(12)] + ["am ROSENHOF vorbei"]
    rows += [line("Lindenau", "li@example.org") for _ in range(12)] + [line("Lindenau") for _ in range(20)]
    rows += [line("Ulmenweg", "ul@example.org")] * 400  # copies are no evidence
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id long, text string")
    found = personal_data.scan(docs, least=0.8, remove=0.95).withColumn("safe", personal_data.hide(F.col("text"), F.col("personal")))
    terms = {(r["text"][x["start"] : x["end"]].lower(), x["form"]) for r in found.collect() for x in r["personal"] if x["kind"] == "term"}
    assert terms == {("rosenhof", ""), ("lindenau", "[word]")}
    safe = {r["text"]: r["safe"] for r in found.collect()}
    assert safe["am ROSENHOF vorbei"] == "am  vorbei"
    assert safe[rows[3000]] == rows[3000].replace("Rosenhof", "").replace("+49 30 5550 1234", "[phone]")
    assert safe[rows[0]] == rows[0]


def test_stored_documents_get_the_spans_of_plain_patterns(spark, small_dir):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    for row in jobs.personal_spans(spark, small_dir).collect():
        spans = plain_spans(texts[row["doc_id"]])
        assert [row[f"n_{k}"] for k in PATTERNS] == [sum(s.startswith(k) for s in spans) for k in PATTERNS]
        assert row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
