"""Personal data in texts: checked patterns, and credentials found by weak supervision.

E-mail addresses, IP addresses, payment cards and phone numbers follow patterns with a check of
their digits. Credentials have no such check. Their candidates (long words that mix letters and
digits) are judged by labelers that vote or abstain: a pattern of published key formats, a gazetteer
of words that stand before a credential, the context's punctuation, and the mix of characters.
Expectation-maximisation estimates how reliable each labeler is from how they agree over the whole
corpus, and its judgements train the final classifier of spans, a naive Bayes model of a span's
shape and context. Only counts for each pattern of votes and features, a small fixed number, reach
Spark's driver; the rest are DataFrame functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each pattern starts where a run of its characters starts (or the last match ended) and never
# gives characters back, so that a long run costs no more than its length.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "credential"]
CANDIDATE = r"(?<![A-Za-z0-9_])(?=[A-Za-z_]*+[0-9])(?=[0-9_]*+[A-Za-z])[A-Za-z0-9_]{12,}+"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
#: Words that name a credential when they stand before it.
CREDENTIAL_WORDS = ["password", "passwd", "pwd", "passphrase", "token", "secret", "key", "apikey", "credential", "auth", "bearer"]
_CONTEXT = 24
LABELERS = ("key_format", "gazetteer", "context", "mixture")
FEATURES = ("length", "letters", "switches", "assigned")


def _luhn(digits: Column) -> Column:
    """Whether the last digit checks the others."""
    backwards = F.reverse(digits)
    each = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.substring(backwards, i, F.lit(1)).cast("int") * (
        F.when(i % 2 == 0, 2).otherwise(1)))
    return F.aggregate(each, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def _holds(kind: str, text: Column) -> Column:
    digits = F.regexp_replace(text, "[^0-9]", "")
    if kind == "ip":
        return text.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _matches(text: Column, pattern: str) -> Column:
    """Matches in order as structs (start, end, text, before), in code points, end exclusive.

    Splitting a text at a pattern leaves the gaps between its matches, so the lengths of gaps and
    matches add up to the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
    pairs = F.zip_with(gaps, found, lambda g, f: F.struct(F.length(g).alias("gap"), F.right(g, F.lit(_CONTEXT)).alias("before"), f.alias("text")))
    empty = F.array().cast("array<struct<start:int,end:int,text:string,before:string>>")
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + pair["gap"]
        end = begin + F.length(pair["text"])
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(F.struct(
            begin.alias("start"), end.alias("end"), pair["text"].alias("text"), pair["before"].alias("before")))).alias("spans"))

    return F.aggregate(pairs, start, add, lambda state: state["spans"])


def _ranked(spans: Column, kind: str) -> Column:
    """Spans as structs (start, rank of the kind, end), which sort as they are listed."""
    return F.transform(spans, lambda m: F.struct(m["start"], F.lit(KINDS.index(kind)).alias("rank"), m["end"]))


def _base_spans(text: Column, kind: str) -> Column:
    """Matches of a kind's pattern that pass its check."""
    return _ranked(F.filter(_matches(text, PATTERNS[kind]), lambda m: _holds(kind, m["text"])), kind)


def _votes(span: Column) -> dict[str, Column]:
    """What each labeler says of a candidate: 1 a credential, -1 none, 0 nothing."""
    text, before = span["text"], span["before"]
    return {
        "key_format": F.when(text.rlike("^(?:AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}|[0-9a-f]{16,})$"), 1)
        .when(text.rlike("^[A-Za-z_]+[0-9]{1,4}$"), -1).otherwise(0),
        "gazetteer": F.when(F.lower(before).rlike(f"(?:{'|'.join(CREDENTIAL_WORDS)})[^a-z0-9]*$"), 1).otherwise(0),
        "context": F.when(before.rlike("[=:]\\s*[\"']?$"), 1).otherwise(0),
        "mixture": F.when(F.length(F.regexp_replace(text, "[A-Za-z_]+|[0-9]+", ".")) >= 4, 1).otherwise(-1),
    }


def _features(span: Column) -> dict[str, Column]:
    """The shape and context of a candidate in a few classes each."""
    text = span["text"]
    return {
        "length": F.least(F.floor(F.length(text) / 8), F.lit(5)).cast("int"),
        "letters": F.when(text.rlike("^[0-9a-f]+$"), 0).when(text.rlike("^[0-9A-Z]+$"), 1).otherwise(2),
        "switches": F.least(F.length(F.regexp_replace(text, "[A-Za-z_]+|[0-9]+", ".")), F.lit(8)),
        "assigned": F.when(span["before"].rlike("[=:]\\s*[\"']?$"), 1).otherwise(0),
    }


def fit_labelers(patterns: list[tuple[tuple[int, ...], float]], rounds: int = 50) -> tuple[list[float], dict[tuple[int, ...], float]]:
    """Reliability of every labeler, and the probability of a credential for every vote pattern.

    ``patterns`` are (votes, number of candidates). A labeler that speaks is right with its own
    probability, which begins at 0.8 and keeps ten such judgements as a prior; so does an even share
    of credentials.
    """
    right, share = [0.8] * len(LABELERS), 0.5
    judged: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for votes, _ in patterns:
            odds = math.log(share / (1 - share)) + sum(v * math.log(r / (1 - r)) for v, r in zip(votes, right))
            judged[votes] = 1 / (1 + math.exp(-odds))
        total = sum(n for _, n in patterns)
        share = (5 + sum(n * judged[v] for v, n in patterns)) / (10 + total)
        for i in range(len(right)):
            spoken = sum(n for v, n in patterns if v[i])
            agreed = sum(n * (judged[v] if v[i] > 0 else 1 - judged[v]) for v, n in patterns if v[i])
            right[i] = min((8 + agreed) / (10 + spoken), 0.999)
    return right, judged


@dataclass(frozen=True)
class SpanClassifier:
    """Log odds that a span is a credential: a base and one weight for each value of each feature."""

    base: float
    weights: dict[tuple[str, int], float]
    reliability: dict[str, float]

    def accepts(self, span: Column) -> Column:
        odds = F.lit(self.base)
        for name, value in _features(span).items():
            known = {v: w for (n, v), w in self.weights.items() if n == name}
            if known:
                pairs = [F.lit(x) for v, w in sorted(known.items()) for x in (v, w)]
                odds = odds + F.coalesce(F.try_element_at(F.create_map(*pairs), value), F.lit(0.0))
        return odds > 0


def fit(docs: DataFrame, text: str = "text") -> SpanClassifier:
    """Estimate the labelers and train the span classifier on every candidate in ``docs``."""
    spans = _with_digits(docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"))).where("has_digits").select(
        F.explode(_matches(F.col("text"), CANDIDATE)).alias("span"))
    columns = {**_votes(F.col("span")), **_features(F.col("span"))}
    counts = spans.select(*[c.alias(n) for n, c in columns.items()]).groupBy(*columns).count().collect()
    votes: dict[tuple[int, ...], float] = {}
    for r in counts:
        pattern = tuple(r[n] for n in LABELERS)
        votes[pattern] = votes.get(pattern, 0) + r["count"]
    right, judged = fit_labelers(sorted(votes.items()))
    yes = no = 1.0
    seen: dict[tuple[str, int], list[float]] = {}
    for r in counts:
        chance = judged[tuple(r[n] for n in LABELERS)]
        yes, no = yes + r["count"] * chance, no + r["count"] * (1 - chance)
        for n in FEATURES:
            pair = seen.setdefault((n, r[n]), [1.0, 1.0])
            pair[0] += r["count"] * chance
            pair[1] += r["count"] * (1 - chance)
    weights = {k: math.log(a / yes) - math.log(b / no) for k, (a, b) in seen.items()}
    return SpanClassifier(math.log(yes / no), weights, dict(zip(LABELERS, right)))


def _with_digits(docs: DataFrame) -> DataFrame:
    return docs.withColumn("has_digits", F.col("text").rlike("[0-9]"))


def with_spans(docs: DataFrame, classifier: SpanClassifier, text: str = "text", name: str = "spans") -> DataFrame:
    """Add ``name``: the text's spans as structs (start, rank, end) by start, then rank in ``KINDS``.

    Positions are code points, ends exclusive; spans of different kinds may overlap. Null and empty
    texts have no spans; a column already called ``name`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    added = _ranked(F.filter(_matches(whole, CANDIDATE), lambda m: classifier.accepts(m)), "credential")
    none = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    spans = F.when(whole.rlike("[0-9]|@"), F.sort_array(F.concat(*[_base_spans(whole, kind) for kind in PATTERNS], added))).otherwise(none)
    return docs.withColumn(name, spans)


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    kinds = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def add(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        fresh = span["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(state["done"], gap, F.get(kinds, span["rank"]))).otherwise(state["done"]).alias("done"))

    redacted = F.aggregate(spans, start, add, lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, redacted).otherwise(text)
