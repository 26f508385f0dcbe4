import hashlib
import random
import re

import pytest

from feedpulse.llm import personal_data

SCHEMA = "doc_id long, text string, spans string, rest int"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def valid(kind, hit):
    digits = re.sub("[^0-9]", "", hit)
    return {"email": True, "ip": kind != "ip" or max(map(int, hit.split("."))) <= 255, "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def certain(text):
    return [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if valid(k, m[0])]


def texts():
    # Made up for the test: addresses, card and phone numbers that belong to nobody, and near misses.
    fixed = [
        None, "", "é😀 a.b@c.de", "a@b.cc@d.ee x_y@z.w", "a@b.c-d.x_y@z.w.q", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.004", "4111 1111-1111 1111", "x4111111111111111y 41111111111111111111111",
        "+1 (131) 555-7634 +12 34 +1234567890123456 ++49 30 1234567.", "@@ a@b a@b. @c.d +", "0" * 5000, "a" * 5000 + "@", "+1 " + "." * 3000, "mail a@b.co " * 700]
    random.seed(5)
    parts = ["@", ".", "a", "b-c", "%", "_", " ", "-", "+", "(", ")", "\n", "é", "12", "255", "4", "4111111111111111", "5555 5555 5555 4444", "+1 202 555 0100", "10.0.0.1", "x@y.z"]
    return fixed + ["".join(random.choices(parts, k=random.randint(1, 40))) for _ in range(800)]


def test_certain_spans_match_plain_patterns(spark):
    rows = [(i, t, "s", 0) for i, t in enumerate(texts())]
    got = {r.doc_id: r for r in personal_data.personal_spans(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, text, _, _ in rows:
        want = certain(text)
        assert [tuple(x) for x in got[i].certain] == want, text
        assert set(want) <= {tuple(x) for x in got[i].spans}


def test_keys_are_found_and_other_numbers_left(spark):
    # Made up for the test: keys without any meaning, and identifiers that only look like personal data.
    random.seed(7)
    word = lambda: "".join(random.choices("abcdefgh", k=6))
    key = lambda: hashlib.sha256(str(random.random()).encode()).hexdigest()[:40]
    rows, planted = [], {}
    for i in range(300):
        before = " ".join(word() for _ in range(20))
        kind = i % 5
        hit = [f"{word()}@{word()}.com", key(), str(10**15 + random.randrange(9 * 10**15)), f"part_{word()}_{i}_{word()}_{word()}", f"+49 30 {random.randrange(10**6, 10**7)}"][kind]
        lead = ["write to ", "token = \"", "order ", "page ", "phone "][kind]
        rows.append((i, f"{before} {lead}{hit}\" {word()}", "", 0))
        planted[i] = hit if kind in (0, 1, 4) else None
    got = {r.doc_id: [rows[r.doc_id][1][x.start : x.end] for x in r.spans] for r in personal_data.personal_spans(spark.createDataFrame(rows, SCHEMA)).collect()}
    certain_too = {i: [t[1][a:b] for _, a, b in certain(t[1])] for i, t in enumerate(rows)}
    assert all(got[i] == ([hit] if hit else certain_too[i]) for i, hit in planted.items())


def test_reliable_labelers_outweigh_noise():
    random.seed(2)
    votes, real = {}, {}
    for _ in range(4000):
        true = random.random() < 0.4
        vote = (0, *(random.choices([1, -1], [p, 1 - p] if true else [1 - p, p])[0] for p in (0.95, 0.9, 0.55)))
        votes[vote] = votes.get(vote, 0) + 1
        real[vote] = real.get(vote, 0) + true
    found = personal_data.likelihoods(votes)
    assert max(abs(found[v] - real[v] / n) for v, n in votes.items() if n > 200) < 0.1


@pytest.mark.parametrize("rows", [[], [(None, None, None, 1)], [(1, "a@b.com", "x", 2)] * 3])
def test_odd_tables(spark, rows):
    out = personal_data.personal_spans(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [len(r.spans) for r in out] == [len(certain(r[1])) for r in rows]
