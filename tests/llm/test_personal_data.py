"""Personal data spans against a plain search; masking. All data here is made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from basketry.llm.personal_data import masked_documents, span_digest

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match.split(".")),
            "card": 14 <= len(digits) <= 19 and luhn(digits),
            "phone": 10 <= len(digits) <= 15}[kind]


def plain_search(text):
    found = sorted((m.start(), rank, m.end(), kind)
                   for rank, (kind, pattern) in enumerate(PATTERNS.items())
                   for m in re.finditer(pattern, text or "") if valid(kind, m.group()))
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in found)


def test_base_spans_equal_a_plain_search(make_documents, clashing):
    rng = random.Random(5)
    parts = ["a@b.co", "a@b.c_d@e.fg", "@", ".", "1.2.3.4", "256.1.1.1", "007.0.0.255", "9", " ",
             "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (830) 555-5433", "+", "(", "é", "𝒳",
             "x.y-z%", "-", "\n", "+49.30.1234567", "card", "12345678901234567890"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 14))) for _ in range(1500)]
    texts += [None, "", "a@b.c " * 900, "a." * 500 + "@", "a@" + "b." * 900 + "c", "1.2.3.4." * 500]
    rows = {r.doc_id: r for r in span_digest(
        clashing(make_documents(list(enumerate(texts)))).repartition(8)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        expected = plain_search(text)
        assert rows[i].base_sha256 == hashlib.sha256(expected.encode()).hexdigest(), (i, text[:80])
        assert rows[i].n_email == expected.count("email:")
        assert set(filter(None, expected.split(","))) <= set(rows[i].spans.split(","))


def test_very_long_runs_finish(make_documents):
    texts = ["x" * 300_000, "1" * 200_000, "1 " * 100_000, "a." * 100_000 + "@", "+" + "(" * 100_000,
             "a@" + "b." * 100_000 + "c", "1.2.3.4 " * 20_000]
    rows = {r.doc_id: r for r in span_digest(make_documents(list(enumerate(texts)))).collect()}
    assert [rows[i].spans for i in range(5)] == [""] * 5
    assert rows[5].spans == "email:0:200003"
    assert rows[6].n_ip == 20_000 and rows[6].spans.endswith("ip:159992:159999")


def test_bank_accounts_and_context_scores(make_documents):
    rows = span_digest(make_documents([
        (1, "IBAN GB82 WEST 1234 5698 7654 32, thanks"), (2, "IBAN GB83 WEST 1234 5698 7654 32"),
        (3, "my ssn is 123-45-6789"), (4, "take 123-45-6789 now"),
        (5, "order 4111111111111111"), (6, "visa 4111111111111111")])).orderBy("doc_id").collect()
    assert "iban:5:32" in rows[0].spans and "iban" not in rows[1].spans
    assert rows[2].spans == "national_id:10:21" and rows[3].spans == ""
    assert rows[4].scores[0] < rows[5].scores[0] and rows[4].n_card == 1


def test_masking_keeps_the_rest(make_documents, clashing):
    long = "é" * 1500 + " a@b.co " + "z" * 2000 + " 1.2.3.4"
    documents = clashing(make_documents([
        (1, "write a@b.co or +1 (830) 555-5433!"), (2, None), (3, ""), (4, "clean"), (5, long)]))
    masked = masked_documents(documents)
    assert masked.columns == documents.columns
    rows = {r[0]: r for r in masked.collect()}
    assert rows[1][1] == "write <EMAIL> or <PHONE>!" and rows[1][4] == len(rows[1][1])
    assert (rows[2][1], rows[3][1], rows[4][1]) == (None, "", "clean")
    assert rows[5][1] == long.replace("a@b.co", "<EMAIL>").replace("1.2.3.4", "<IP>")
