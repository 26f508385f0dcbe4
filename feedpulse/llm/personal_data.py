"""Personal data and credentials in texts, found by weakly supervised spans.

Strict patterns give spans that are certain. Wide patterns give candidates that may be something else: a phone
number without a country code, an address with "(at)", a key. No labels exist, so several labelers vote on every
span, certain ones included: one by its shape, one by lists of known names and prefixes, two by the words before
it, one by its surroundings. Expectation-maximisation estimates how reliable each labeler is and how likely each
span is real; a logistic classifier learns these likelihoods from the votes and the span's build, and decides on
the candidates.

Texts are read once, within Spark's own expressions. Only counts of equal votes, of which there are a bounded
number, reach the driver.
"""

from __future__ import annotations

import math
import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.frames import read_documents, stored

KINDS = ["email", "ip", "card", "phone", "secret"]
CERTAIN = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
POSSIBLE = {
    "email": r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++(?:@| ?[(\[] ?(?:at|AT|@) ?[)\]] ?)[\p{L}0-9-]++(?:(?:\.| ?[(\[] ?(?:dot|DOT|\.) ?[)\]] ?)[\p{L}0-9-]++)*+",
    "ip": r"(?=[0-9A-Fa-f:])(?<![\p{L}0-9:.])[0-9A-Fa-f]{0,4}+(?::[0-9A-Fa-f]{0,4}+){3,7}+(?![\p{L}0-9:])",
    "card": r"(?=[0-9])(?<![\p{L}0-9.+])[0-9](?:[ .-]?[0-9]){12,18}+(?![\p{L}0-9])",
    "phone": r"(?=[0-9(])(?<![\p{L}0-9.,+-])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ ./-]{1,2}[0-9]{2,5}){2,4}+(?![\p{L}0-9]|[.,-][0-9])",
    "secret": r"(?<![\p{L}0-9_/+.-])(?=[A-Za-z_/+-]{0,200}+[0-9])(?=[0-9_/+-]{0,200}+[A-Za-z])[A-Za-z0-9_/+-]{16,}+={0,2}",
}
#: What every match holds. Few texts do, and it is found much faster than the patterns.
SIGN = {"email": r"@|[(\[] ?(?:at|AT)", "ip": r"[.:][0-9A-Fa-f]{0,4}[.:]", "card": r"[0-9](?:[ .-]?[0-9]){12}", "phone": r"[0-9][) ./-]", "secret": r"[0-9](?:(?<=[A-Za-z_/+-][0-9])|(?=[A-Za-z_/+-]))"}
#: What speaks for and against a kind in the span itself.
SHAPE = {
    "email": (r"\p{L}{2,}\z", r"(?i)@\d|\A\W|@[^.(\[]+\z"),
    "ip": (r"\A[0-9]+\.|(?:[0-9A-Fa-f]+:){4}|\A[0-9A-Fa-f]{4}:.*::", r"\A[0-9]{1,2}(?::[0-9]{2})+\z|\A:|:\z"),
    "card": (r"\A[0-9]{13,19}\z|\A[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}\z", r"([0-9])\1{7}|\."),
    "phone": (r"\A\+|\A\(|\A0", r"\A(?:19|20)[0-9]{2}[./-]|[./-](?:19|20)[0-9]{2}\z|\A1 2|([0-9])\1{6}"),
    "secret": (r"\A[0-9a-f]{16,}\z|\A[A-Z0-9]{20}\z|\A(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9_-]{24,}\z", r"[A-Za-z][a-z]{4,}[_/+-]|[_/+-][a-z]{5,}|/.*/"),
}
#: Names and prefixes in use: top-level domains, address blocks, card issuers, dialling prefixes, key formats.
KNOWN = {
    "email": r"(?i)(?:com|org|net|edu|gov|info|io|eu|de|fr|es|uk|it|nl|ch|at)\z",
    "ip": r"(?i)\A(?:2001|2a|26|fe80|fd|fc)|\A[0-9]+\.",
    "card": r"\A(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"\A(?:\+|00|\(0?[1-9]|0[1-9])",
    "secret": r"\A(?:AKIA|ASIA|ghp_|gho_|sk-|pk_|xox[bp]-|AIza|eyJ|glpat-)",
}
CUES = {
    "email": "e-?mail|mailto|contact|write to|correo|courriel|kontakt",
    "ip": "ip|host|server|client|address|adresse|dirección",
    "card": "card|visa|mastercard|amex|payment|tarjeta|carte|karte",
    "phone": "phone|tel|call|fax|mobile|móvil|teléfono|téléphone|telefon|handy",
    "secret": "token|secret|password|passwd|pwd|api.?key|access.?key|bearer|private.?key",
}
OTHER_CUES = "order|invoice|isbn|issn|doi|version|page|ref|reference|commit|sha-?1|sha-?256|md5|checksum|uuid|serial|build|article"
NEAR = r"(?i)(?<!\p{L})(?:%s)s?[^\p{L}\n]{0,8}\z"
LABELERS = 5
SPAN = "array<struct<start:bigint,end:bigint,hit:string,before:string,after:string>>"


def raw(pattern: str) -> str:
    """``pattern`` as an SQL literal."""
    return "r'" + pattern.replace("'", r"\x27") + "'"


def let(name: str, value: str, body: str) -> str:
    """``body``, in which ``name`` is ``value``, computed once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def matches(text: str, pattern: str, sign: str) -> str:
    """All matches of ``pattern``, which hold a match of ``sign``, with their start and end in code points and the text around them.

    Positions are sums over the gaps and matches before; sums over each 256 of these keep long lists cheap.
    """
    total = lambda part: f"aggregate({part}, 0L, (a, x) -> a + x)"
    heads = f"transform(sequence(0, cast(size(steps) div 256 AS int)), b -> {total('slice(steps, 1, 256 * b)')})"
    end = f"heads[cast(i div 256 AS int)] + {total('slice(steps, cast(i - i % 256 + 1 AS int), i % 256 + 1)')}"
    span = "struct(end - length(hit) AS start, end, hit, substring(gaps[i], -40, 40) AS before, substring(gaps[i + 1], 1, 20) AS after)"
    found = let("heads", heads, f"transform(hits, (hit, i) -> {let('end', end, span)})")
    found = let("steps", "transform(hits, (hit, i) -> length(gaps[i]) + length(hit))", found)
    found = let("gaps", f"split({text}, {raw(pattern)})", let("hits", f"regexp_extract_all({text}, {raw(pattern)}, 0)", found))
    return f"CASE WHEN {text} RLIKE {raw(sign)} AND {text} RLIKE {raw(pattern)} THEN {found} ELSE cast(array() AS {SPAN}) END"


def is_certain(kind: str, hit: str) -> str:
    """Whether a match of the strict pattern is a valid address or number; cards must pass their checksum."""
    if kind == "ip":
        return rf"{hit} RLIKE r'\A(?:0*(?:[0-9]{{1,2}}|1[0-9]{{2}}|2[0-4][0-9]|25[0-5])(?:\.|\z)){{4}}\z'"
    if kind == "card":
        doubled = let("v", "int(substring(digits, -k, 1)) * (2 - k % 2)", "if(v > 9, v - 9, v)")
        luhn = f"aggregate(sequence(1, length(digits)), 0, (a, k) -> a + {doubled}) % 10 = 0"
        return let("digits", f"regexp_replace({hit}, '[^0-9]', '')", f"if(length(digits) BETWEEN 13 AND 19, {luhn}, false)")
    return f"length(regexp_replace({hit}, '[^0-9]', '')) BETWEEN 9 AND 15" if kind == "phone" else "true"


def _without_certain(text: str, kind: str) -> str:
    """``text`` with the certain spans of a kind blanked, at their length."""
    pattern = raw(CERTAIN[kind])
    hit = let("hit", "get(hits, i)", f"CASE WHEN hit IS NULL THEN '' WHEN {is_certain(kind, 'hit')} THEN repeat('\\0', length(hit)) ELSE hit END")
    blanked = let("hits", f"regexp_extract_all({text}, {pattern}, 0)", f"array_join(transform(split({text}, {pattern}), (gap, i) -> concat(gap, {hit})), '')")
    return f"CASE WHEN {text} RLIKE {raw(SIGN[kind])} AND {text} RLIKE {pattern} THEN {blanked} ELSE {text} END"


def _described(kind: str, spans: str) -> str:
    """Spans as (start, end, features): for each labeler whether it votes for and against the kind, then the span's build."""
    (fits, odd), known = map(raw, SHAPE[kind]), raw(KNOWN[kind])
    own, other = raw(NEAR % CUES[kind]), raw(NEAR % "|".join([OTHER_CUES, *(c for k, c in CUES.items() if k != kind)]))
    valid = is_certain(kind, "x.hit") if kind == "card" else "true"
    votes = [
        f"valid AND x.hit RLIKE {fits}", f"NOT valid OR x.hit RLIKE {odd}", f"x.hit RLIKE {known}", "false" if kind == "secret" else f"NOT x.hit RLIKE {known}",
        f"x.before RLIKE {own}", "false", "false", f"x.before RLIKE {other}", "false", r"x.before RLIKE r'[0-9]\W{1,3}\z' OR x.after RLIKE r'\A\W{1,3}[0-9]'"]
    build = ["length(x.hit) >= 16", "2 * length(regexp_replace(x.hit, '[^0-9]', '')) > length(x.hit)", r"x.before RLIKE r'[=:\x22\x27]\s*\z'", r"x.before RLIKE r'(?:\A|[\s(])\z'"]
    features = let("valid", valid, f"array({', '.join(f'int({c})' for c in votes + build)})")
    return f"transform({spans}, x -> struct(x.start, x.end, {features} AS features))"


def label_spans(docs: DataFrame) -> DataFrame:
    """doc_id with the certain and the possible spans of its text, one column for each kind of either."""
    df = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("rest", F.col("text"))
    for kind in CERTAIN:
        certain = f"filter({matches('text', CERTAIN[kind], SIGN[kind])}, x -> {is_certain(kind, 'x.hit')})"
        df = df.selectExpr("*", f"{_described(kind, certain)} AS certain_{kind}", f"{_without_certain('rest', kind)} AS less").drop("rest").withColumnRenamed("less", "rest")
    possible = [f"{_described(k, matches('rest', POSSIBLE[k], SIGN[k]))} AS possible_{k}" for k in KINDS]
    return df.selectExpr("doc_id", *[f"certain_{k}" for k in CERTAIN], "slice(certain_email, 1, 0) AS certain_secret", *possible)


def likelihoods(votes: dict[tuple, int], rounds: int = 50) -> dict[tuple, float]:
    """How likely a span with such votes (1 for, -1 against, 0 none) is real, by expectation-maximisation.

    Every labeler has its own rates of votes for real and for other spans. They start better than chance and
    are held there by a few imagined votes, so that kinds with few spans keep sensible rates. The first
    labeler is the strict pattern, which hardly ever errs when it votes for a span.
    """
    width = len(next(iter(votes), ()))
    guess = {1: [{1: 0.6, 0: 0.3, -1: 0.1} for _ in range(width)], 0: [{1: 0.01 if i == 0 else 0.1, 0: 0.3, -1: 0.6} for i in range(width)]}
    rates, share, found = guess, 0.5, {}
    for _ in range(rounds):
        for v in votes:
            real, other = (math.log(p) + sum(math.log(rates[k][i][x]) for i, x in enumerate(v)) for k, p in ((1, share), (0, 1 - share)))
            found[v] = 1 / (1 + math.exp(min(700.0, other - real)))
        held = {k: {v: n * (found[v] if k else 1 - found[v]) for v, n in votes.items()} for k in (0, 1)}
        totals = {k: sum(held[k].values()) for k in held}
        share = (totals[1] + 5) / (totals[0] + totals[1] + 10)
        rates = {k: [{x: (10 * guess[k][i][x] + sum(n for v, n in held[k].items() if v[i] == x)) / (10 + totals[k]) for x in (1, 0, -1)} for i in range(width)] for k in held}
    return found


def logistic_weights(rows: list[tuple[list[int], float, int]], steps: int = 20) -> list[float]:
    """A constant and one weight per feature from ``(features, likelihood, count)``, by damped Newton steps."""
    x = np.array([[1, *features] for features, _, _ in rows], dtype=float)
    y, n = np.array([r[1] for r in rows]), np.array([r[2] for r in rows], dtype=float)
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        change = np.linalg.solve((x.T * (n * p * (1 - p))) @ x + ridge, x.T @ (n * (y - p)) - w)
        w += change * min(1, 5 / max(1e-9, np.abs(change).max()))
    return w.tolist()


def learn_classifiers(labelled: DataFrame) -> dict[str, list[float]]:
    """The weights for each kind, from all spans that :func:`label_spans` found; kinds without any have none."""
    spans = lambda kind, certain: F.transform(f"{'certain' if certain else 'possible'}_{kind}", lambda x: F.struct(F.lit(kind).alias("kind"), F.lit(certain).alias("certain"), x["features"].alias("features")))
    every = labelled.select(F.explode(F.concat(*[spans(k, c) for k in KINDS for c in (True, False)])).alias("x"))
    counts, out = every.groupBy("x.kind", "x.certain", "x.features").count().collect(), {}
    for kind in KINDS:
        own = [r for r in counts if r["kind"] == kind]
        strict = lambda r: (1 if r["certain"] else -1) if kind in CERTAIN else 0
        voted = lambda r: (strict(r), *(r["features"][i] - r["features"][i + 1] for i in range(0, 2 * LABELERS, 2)))
        votes: dict[tuple, int] = {}
        for r in own:
            votes[voted(r)] = votes.get(voted(r), 0) + r["count"]
        real = likelihoods(votes)
        if own:
            out[kind] = logistic_weights([(r["features"], real[voted(r)], r["count"]) for r in own])
    return out


def personal_spans(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """doc_id with ``certain`` and ``spans``: (kind, start, end) by kind, then start, in code points, the end excluded.

    ``spans`` are the certain ones and the candidates that are real with a likelihood of ``least``. One row per
    row of ``docs``, repeated or null doc_ids included; a null text has no spans; other columns are ignored.
    """
    labelled = stored(label_spans(docs), "labelled-spans")
    classifiers = learn_classifiers(labelled)
    cut = math.log(least / (1 - least))

    def accepted(kind: str) -> Column:
        constant, *weights = classifiers.get(kind, [0.0])
        score = lambda x: F.aggregate(F.zip_with(x["features"], F.array(*map(F.lit, weights)), lambda f, w: f * w), F.lit(constant), lambda a, b: a + b)
        return F.filter(f"possible_{kind}", lambda x: score(x) >= cut) if weights else F.slice(f"possible_{kind}", 1, 0)

    placed = lambda kind, spans: F.transform(F.sort_array(spans), lambda x: F.struct(F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    return labelled.select(
        "doc_id", F.concat(*[placed(k, F.col(f"certain_{k}")) for k in KINDS]).alias("certain"),
        F.concat(*[placed(k, F.concat(f"certain_{k}", accepted(k))) for k in KINDS]).alias("spans"))


def document_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many certain spans of each kind every document has, a digest of them, and all its spans as text."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    number = lambda kind: F.size(F.filter("certain", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    df = personal_spans(read_documents(spark, data_dir))
    return df.select("doc_id", *[number(k) for k in CERTAIN], F.sha2(listed("certain"), 256).alias("base_sha256"), listed("spans").alias("spans"))
