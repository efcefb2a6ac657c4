"""Find personal data and secrets in texts, with DataFrame functions alone.

E-mail addresses, IP addresses, card numbers and phone numbers have fixed patterns and
checks. Secrets such as passwords and access keys have none that is sure, so weak
labelers vote on every opaque word: its shape, a list of known key beginnings, and the
words before it. Expectation maximisation estimates how reliable each labeler is from
the votes on all candidates of the corpus; the estimated truth then trains a naive Bayes
classifier on votes and word features, which makes the decision. Only counts per
combination of votes and features reach the driver, a few hundred rows at any size.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "secret")
#: Possessive groups match the same text as plain ones but need no stack; the first group
#: of the first two keeps long runs of name characters or digits from being tried again at each character.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{12,}+",
}
#: Beginnings of access keys and tokens of common services.
KEY_BEGINNINGS = ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "glpat-", "sk-", "xoxb-", "xoxp-")
#: Words that announce a secret.
SECRET_WORDS = ("password", "passwd", "pwd", "secret", "token", "api_key", "apikey", "access_key", "auth")
_SPAN = "struct<start: int, end: int, value: string, before: string>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_like(part, F.lit(
            r"^0*+(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])?$")))
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _matches(text: Column, kind: str) -> Column:
    """Leftmost matches of a kind that do not overlap, with code point offsets and the text before each."""
    pattern = PATTERNS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast(f"array<{_SPAN}>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["before"])
        end = begin + F.length(part["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), part["value"].alias("value"),
                        F.right(part["before"], F.lit(24)).alias("before"))
        keep = F.when(_valid(kind, part["value"]), F.array(span)).otherwise(none)
        return F.struct(end.alias("at"), F.concat(state["spans"], keep).cast(f"array<{_SPAN}>").alias("spans"))

    parts = F.filter(F.zip_with(F.split(text, pattern, -1), found, lambda before, value: F.struct(
        before.alias("before"), value.alias("value"))), lambda part: part["value"].isNotNull())
    # Most texts have no match: one search settles them.
    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(parts, start, step)["spans"]).otherwise(none)


def _any(options: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, options)


def _votes(span: Column) -> list[Column]:
    """What each labeler says of a candidate: its shape, a known beginning, the words before it."""
    value, before = span["value"], F.lower(span["before"])
    shape = F.regexp_like(value, F.lit("^(?:[0-9a-f]{16,}|[A-Z0-9]{16,}|[A-Za-z0-9_-]{32,})$")) & (
        F.regexp_like(value, F.lit("[A-Za-z]")))
    return [shape, _any([value.startswith(p) for p in KEY_BEGINNINGS]), _any([before.contains(w) for w in SECRET_WORDS])]


def _features(span: Column) -> list[Column]:
    """Small whole numbers: length class, share of digits, letter cases, and an assignment before the word."""
    value = span["value"]
    length = F.length(value)
    cases = (F.regexp_like(value, F.lit("[A-Z]")).cast("int") + 2 * F.regexp_like(value, F.lit("[a-z]")).cast("int"))
    return [F.least(F.floor(length / 8), F.lit(5)).cast("int"), F.floor(4 * F.length(_digits(value)) / length).cast("int"),
            cases, F.regexp_like(span["before"], F.lit("[=:][\\s\"']*$")).cast("int")]


def _code(span: Column) -> Column:
    """Votes and features as one text, the key of all statistics."""
    return F.concat_ws(",", *[v.cast("int").cast("string") for v in [*_votes(span), *_features(span)]])


def estimate_truth(votes: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that a candidate with these votes is real, by expectation maximisation.

    Labelers err independently, with their own rates of hits and false alarms. The start
    trusts the majority a little. One imagined candidate of each kind keeps rates off 0 and 1.
    """
    n = len(next(iter(votes), ()))
    truth = {v: 0.9 if 2 * sum(v) > n else 0.3 if sum(v) else 0.02 for v in votes}
    for _ in range(rounds):
        real = sum(votes[v] * truth[v] for v in votes)
        false = sum(votes.values()) - real
        hit = [(1 + sum(votes[v] * truth[v] * v[i] for v in votes)) / (2 + real) for i in range(n)]
        alarm = [(1 + sum(votes[v] * (1 - truth[v]) * v[i] for v in votes)) / (10 + false) for i in range(n)]
        share = (1 + real) / (2 + real + false)
        for v in votes:
            yes = share * math.prod(h if x else 1 - h for h, x in zip(hit, v, strict=True))
            no = (1 - share) * math.prod(a if x else 1 - a for a, x in zip(alarm, v, strict=True))
            truth[v] = yes / (yes + no)
    return truth


def train_classifier(counts: dict[str, int]) -> set[str]:
    """The combinations of votes and features that are taken for secrets.

    Naive Bayes: the estimated truth of the votes labels the candidates, softly, and each
    vote and feature adds its log odds.
    """
    rows = [(tuple(map(int, code.split(","))), n) for code, n in counts.items()]
    labelers = 3
    votes: dict[tuple[int, ...], int] = {}
    for values, n in rows:
        votes[values[:labelers]] = votes.get(values[:labelers], 0) + n
    truth = estimate_truth(votes)
    real = sum(n * truth[v[:labelers]] for v, n in rows)
    total = sum(n for _, n in rows)
    odds: dict[tuple[int, int], float] = {}
    for i, value in {(i, v[i]) for v, _ in rows for i in range(len(v))}:
        yes = sum(n * truth[v[:labelers]] for v, n in rows if v[i] == value)
        no = sum(n for v, n in rows if v[i] == value) - yes
        odds[i, value] = math.log((yes + 0.5) / (real + 1)) - math.log((no + 0.5) / (total - real + 1))
    prior = math.log((real + 1) / (total - real + 1))
    return {",".join(map(str, v)) for v, _ in rows if prior + sum(odds[i, x] for i, x in enumerate(v)) > 0}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, counts ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``n_secret``, and ``base`` and ``spans``.

    Both lists are texts ``kind:start:end`` in code points with exclusive ends, in order of
    start and then of kind; ``base`` has the four fixed kinds only, ``spans`` all. A secret
    that overlaps a span of a fixed kind is left to that kind. NULL counts as an empty
    text, without spans. Every row returns, repeated rows with equal results.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", *[_matches(text, kind).alias(kind) for kind in KINDS])
    fixed = F.concat(*KINDS[:4])
    alone = F.filter("secret", lambda s: ~F.exists(fixed, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    found = found.withColumn("secret", alone)
    candidates = found.select(F.explode("secret").alias("span")).select(_code(F.col("span")).alias("code"))
    secrets = train_classifier({r["code"]: r["count"] for r in candidates.groupBy("code").count().collect()})
    chosen = F.filter("secret", lambda s: _code(s).isin(*sorted(secrets)) if secrets else F.lit(False))
    found = found.withColumn("secret", chosen)

    def placed(number: int) -> Column:
        return F.transform(KINDS[number], lambda s: F.struct(
            s["start"].alias("start"), F.lit(number).alias("kind"), s["end"].alias("end")))

    def listed(kinds: tuple[str, ...]) -> Column:
        spans = map(placed, range(len(kinds)))
        names = F.array(*map(F.lit, kinds))
        return F.array_join(F.transform(F.array_sort(F.concat(*spans)), lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
                        listed(KINDS[:4]).alias("base"), listed(KINDS).alias("spans"))
