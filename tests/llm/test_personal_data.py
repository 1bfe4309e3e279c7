import hashlib
import random
import re

from pyspark.sql import functions as F
from tables import save_texts

from shelfwise.llm import personal_data

# All addresses, numbers and keys here are made up.
TEXTS = [
    None, "", "Write to jo.doe+x@mail.example.org, or a@b.c.d- now", "ip 10.0.0.1 and 300.1.1.1 and 1.2.3.4.5.6.7.8", "🙂 card 4111 1111 1111 1111 or 4111-1111-1111-1112",
    "call +49 (30) 1234-5678 or +1 2 or + 12", "x@y x@@y.z a.b@c..d %@a.b", "0000000000000 42424242424242424242424242", "+1.2.3.4.5.6.7.8.9 4.4.4.4", "1-2 3-4  5 6 7 8 9 0 1 2 3 4 5 6 7",
    "256.1.1.1 255.255.255.255 001.002.003.004 0.0.0.0255", "a@b.c@d.e", "user@host.com 1.1.1.1 +123456789 79927398713 799273987130",
]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def spans_of(text):
    """All spans that patterns settle, by Python's own expressions."""
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else 0, "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}
            if good[kind]:
                yield m.start(), order, kind, m.end()


def test_patterns_equal_plain_expressions(spark, tmp_path):
    for row in personal_data.document_personal_data(spark, save_texts(spark, tmp_path, TEXTS)).collect():
        spans = sorted(spans_of(TEXTS[row.doc_id]))
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        assert tuple(row[1:5]) == tuple(sum(s[2] == kind for s in spans) for kind in PATTERNS), TEXTS[row.doc_id]
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(row.spans.split(","))


def test_secrets_are_found_by_votes(spark):
    keys = [f"AKIA{i:04d}QWERTYUIOPAS" for i in range(20)]  # made up
    texts = [(i, f"config: api_key = {k} end") for i, k in enumerate(keys)] + [(100 + i, f"flight number ab-2020-{i:07d} left") for i in range(40)]
    found = {r.doc_id: [s.kind for s in r.spans] for r in personal_data.with_spans(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert all(found[i] == ["secret"] for i in range(20)) and not any("secret" in found[100 + i] for i in range(40))


def test_short_and_odd_passwords_are_found(spark):
    # All passwords and keys here are made up.
    passwords = {"password: {}": "hunter2", "db_passwd={}, then": "swordfish", 'my "pwd": "{}" is': "a!b&c", "Token = '{}'": "correct horse", "login with Password:{}.": "x&Y!9-longer-one"}
    texts = [(i, form.format(p)) for i, (form, p) in enumerate(passwords.items())]
    others = [(10 + i, f"config: api_key = AKIA{i:04d}QWERTYUIOPAS end") for i in range(20)] + [(100 + i, f"flight number ab-2020-{i:07d} left; monkey: banana") for i in range(40)]
    for corpus in (texts, texts + others):
        rows = personal_data.with_spans(spark.createDataFrame(corpus, "doc_id long, text string")).collect()
        found = {r.doc_id: [r.text[s.start : s.end] for s in r.spans if s.kind == "secret"] for r in rows}
        assert [found[i] for i in range(5)] == [[p] for p in passwords.values()]
        assert not any(found.get(100 + i) for i in range(40))


def test_very_many_spans_in_one_text(spark):
    count = 100_000
    text = " ".join(f"é{i} user{i}@mail.example" for i in range(count))  # made up
    found = personal_data.with_spans(spark.createDataFrame([(text,)], "text string"))
    row = found.select(F.size("spans").alias("n"), F.element_at("spans", -1)["end"].alias("end"), personal_data.redacted(F.col("text"), F.col("spans")).alias("text")).first()
    assert (row.n, row.end) == (count, len(text))
    assert row.text == " ".join(f"é{i} [email]" for i in range(count))


def test_redaction_equals_a_loop(spark):
    draw = random.Random(4)
    rows = []
    for _ in range(60):
        text = "".join(draw.choice("aé🙂 ") for _ in range(draw.randint(1, 60)))
        places = sorted(sorted(draw.choices(range(len(text) + 1), k=2)) for _ in range(draw.randint(0, 12)))
        rows.append((text, [(a, 0, b, "card") for a, b in places]))
    want = []
    for text, spans in rows:
        shown, at = "", 0
        for start, _, end, kind in spans:
            shown += text[at:start] + f"[{kind}]" if start >= at else ""
            at = max(at, end)
        want.append(shown + text[at:])
    frame = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], f"i int, text string, spans {personal_data.SPANS}")
    got = frame.select("i", personal_data.redacted(F.col("text"), F.col("spans"))).orderBy("i").collect()
    assert [r[1] for r in got] == want


def test_empty_table(spark, tmp_path):
    assert personal_data.document_personal_data(spark, save_texts(spark, tmp_path, [])).count() == 0
