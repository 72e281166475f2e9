"""Finding personal data by weak supervision.

Patterns with a check of their own (e-mail addresses, IP addresses, payment cards and
international phone numbers) are always reported.  Looser patterns only give candidates:
national phone numbers, identity numbers and names after a form of address.  Labelers vote
on each candidate or abstain: by its format, by word lists, by the words before it and by
what it is glued to.  Expectation-maximisation estimates from all votes in the corpus how
reliable each labeler is, and a logistic classifier, fitted to the resulting
probabilities, decides which candidates are reported as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.llm.tables import saved
from lakemill.llm.words import blocks

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "identity", "name"]

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Candidates: two to four groups of digits, and a capitalised word after a form of address.
NUMBER = re.compile(r"\(?(?<![0-9])[0-9]{2,5}\)?(?:[\x20./-]{1,2}[0-9]{2,5}){1,3}(?![0-9])")
NAME = re.compile(r"\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Monsieur|Madame|Señor|Señora|Sr|Sra)\.?\x20((?:[^\W\d_][\w'-]+\x20?){1,3})")

#: Words that announce each kind of candidate, and words that speak against personal data.
CUES = {
    "phone": {"phone", "tel", "telephone", "call", "mobile", "cell", "fax", "telefon", "handy", "téléphone", "appelez", "teléfono", "móvil"},
    "identity": {"ssn", "social", "security", "passport", "identity", "id", "ausweis", "reisepass", "passeport", "dni", "pasaporte"},
    "name": {"dear", "contact", "signed", "patient", "liebe", "lieber", "cher", "chère", "estimado", "estimada"},
}
AGAINST = {"version", "isbn", "page", "pages", "vol", "chapter", "section", "order", "item", "seite", "kapitel", "página", "$", "€", "usd", "eur"}
#: Common given names in the four languages of the corpus.
GIVEN_NAMES = set("""anna antonio carlos carmen charles christine claude david elizabeth emma françois hans isabel james jean
jennifer john jose juan julia karl klaus laura linda louis lucas manuel maria marie mary michael michel miguel monique
patricia paul peter philippe pierre pilar richard robert sabine sarah stefan thomas ursula werner william wolfgang""".split())

LABELERS = ("format", "lists", "context", "surroundings")


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def checked_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans with a check of their own, as (start, kind, end) in order."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if domain and start < at:
            found.append((start, 0, domain.end()))
            done = domain.end()
        at = text.find("@", max(at + 1, done))
    if re.search("[0-9]", text):
        for m in IP.finditer(text):
            if all(int(part[-4:]) <= 255 and len(part.lstrip("0")) <= 3 for part in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in CARD.finditer(text):
            digits = re.sub("[^0-9]", "", m[0]) if m.end() - m.start() <= 38 else ""
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
        for m in PHONE.finditer(text):
            if 9 <= sum(c in "0123456789" for c in m[0]) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def candidates(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Other possible spans with their votes: (start, kind, end, votes).

    ``votes`` has one digit in base 3 per labeler: 0 against, 1 abstains, 2 for.
    """
    taken = {i for start, _, end in known for i in range(start, end)}
    out = []
    numbers = NUMBER.finditer(text) if re.search("[0-9]", text) else ()
    for m in [*numbers, *NAME.finditer(text)]:
        name = m.re is NAME
        start, end = m.span(1) if name else m.span()
        end = start + len(text[start:end].rstrip())
        if not taken.isdisjoint(range(start, end)):
            continue
        span = text[start:end]
        groups = re.findall("[0-9]+", span)
        digits = "".join(groups)
        identity = [len(g) for g in groups] == [3, 2, 4]
        kind = "name" if name else "identity" if identity else "phone"
        before = re.findall(r"[\w$€]+", text[max(0, start - 40) : start].lower())[-4:]
        votes = [1, 1, 1, 1]
        if name:
            words = span.split()
            votes[0] = 2 if all(w[0].isupper() for w in words) else 0
            votes[1] = 2 if words[0].lower() in GIVEN_NAMES else 1
        else:
            date = re.fullmatch(r"(?:[0-9]{4}[./-][0-9]{2}[./-][0-9]{2}|[0-9]{2}[./-][0-9]{2}[./-](?:[0-9]{2}){1,2})", span)
            votes[0] = 0 if date or not 7 <= len(digits) <= 12 else 2 if identity or re.match(r"\(|0|[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}$", span) else 1
            votes[1] = 0 if len(set(digits)) <= 2 or digits in "01234567890123456789" else 1
        votes[2] = 0 if AGAINST & set(before) else 2 if CUES[kind] & set(before) else 1
        glued = text[max(0, start - 1) : start] + text[end : end + 1]
        votes[3] = 0 if re.search(r"[\w#=/%]", glued) else 1
        out.append((start, KINDS.index(kind), end, sum(v * 3**k for k, v in enumerate(votes))))
    return out


@dataclass(frozen=True)
class SpanClassifier:
    """Weights of a logistic model over labelers' votes and kinds."""

    weights: tuple[float, ...]

    def accepts(self, kind: int, votes: int) -> bool:
        return float(_features(np.array([kind]), np.array([votes]))[0] @ np.array(self.weights)) > 0


def _votes(codes: np.ndarray) -> np.ndarray:
    return codes[:, None] // 3 ** np.arange(len(LABELERS)) % 3


def _features(kinds: np.ndarray, codes: np.ndarray) -> np.ndarray:
    votes = _votes(codes)
    extra = len(KINDS) - len(BASE_KINDS)
    return np.column_stack([votes == 2, votes == 0, kinds[:, None] == len(BASE_KINDS) - 1 + np.arange(extra + 1)]).astype(float)


def fit_classifier(kinds: np.ndarray, codes: np.ndarray, n: np.ndarray) -> SpanClassifier:
    """Fit to counts ``n`` of candidates with equal kind and votes.

    The estimate starts from labelers that are right four times in five; this counts as much
    as ten candidates, so a corpus with hardly any candidates keeps it.
    """
    votes = _votes(codes)
    right, share = np.full(len(LABELERS), 0.8), 0.3
    for _ in range(100):
        log = np.log(right / (1 - right))
        p = 1 / (1 + np.exp(-(np.log(share / (1 - share)) + (votes - 1) @ log)))
        agree = (n * p) @ (votes == 2) + (n * (1 - p)) @ (votes == 0)
        right = np.clip((agree + 8) / (n @ (votes != 1) + 10), 0.55, 0.99)
        share = (n @ p + 3) / (n.sum() + 10)
    # The classifier sees kinds too, and also learns from one made-up candidate per pattern of votes.
    patterns = np.arange(3 ** len(LABELERS))
    prior = 1 / (1 + np.exp(-(np.log(share / (1 - share)) + (_votes(patterns) - 1) @ np.log(right / (1 - right)))))
    x = np.concatenate([_features(kinds, codes), *[_features(np.full(len(patterns), k), patterns) for k in range(3, len(KINDS))]])
    repeats = len(KINDS) - 3
    target, weight = np.concatenate([p, *[prior] * repeats]), np.concatenate([n, np.full(len(patterns) * repeats, 0.1)])
    w = np.zeros(x.shape[1])
    for _ in range(30):  # Newton's method with a small penalty
        guess = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (weight * (target - guess)) - 0.1 * w
        w += np.linalg.solve((x * (weight * guess * (1 - guess))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
    return SpanClassifier(tuple(w))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        sure, maybe = [], []
        for text in batch.column("text").to_pylist():
            found = checked_spans(text or "")
            sure.append([{"start": s, "kind": k, "end": e} for s, k, e in found])
            maybe.append([{"start": s, "kind": k, "end": e, "votes": v} for s, k, e, v in candidates(text or "", found)])
        span = [("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sure, pa.list_(pa.struct(span))),
             pa.array(maybe, pa.list_(pa.struct([*span, ("votes", pa.int32())])))], ["doc_id", "sure", "maybe"])


def _scanned(docs: DataFrame) -> DataFrame:
    kind = docs.schema["doc_id"].dataType.simpleString()
    span = "start: int, kind: int, end: int"
    shape = f"doc_id {kind}, sure array<struct<{span}>>, maybe array<struct<{span}, votes: int>>"
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(_scan, shape)


def learn_classifier(scanned: DataFrame) -> SpanClassifier:
    """The span classifier from all candidates; their patterns are a few hundred at most."""
    counts = scanned.select(F.inline("maybe")).groupBy("kind", "votes").count().toPandas()
    return fit_classifier(*[counts[c].to_numpy(dtype=np.int64) for c in ("kind", "votes", "count")])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every row of ``docs(doc_id, text)``.

    Returns ``doc_id``, the counts ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` of spans with a
    check of their own, ``base_sha256`` (a digest of these spans) and ``spans`` (all spans as
    ``kind:start:end``, in order, joined by commas; code points, end exclusive).  Null and
    empty texts have none; repeated rows get equal results.
    """
    scanned = saved(_scanned(docs), "spans")
    model = learn_classifier(scanned)
    accepted = [(k, v) for k in range(3, len(KINDS)) for v in range(3 ** len(LABELERS)) if model.accepts(k, v)]
    code = F.array(*[F.lit(k * 100 + v) for k, v in accepted] or [F.lit(-1)])
    added = F.filter("maybe", lambda s: F.array_contains(code, s["kind"] * 100 + s["votes"]))
    added = F.transform(added, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))

    names = F.array(*map(F.lit, KINDS))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    def of_kind(kind: int) -> Column:
        return F.size(F.filter("sure", lambda s: s["kind"] == kind)).cast("long")

    counts = [of_kind(k).alias(f"n_{name}") for k, name in enumerate(BASE_KINDS)]
    return scanned.select("doc_id", *counts, F.sha2(joined(F.col("sure")), 256).alias("base_sha256"),
                          joined(F.array_sort(F.concat("sure", added))).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with every span of personal data replaced by its kind, such as ``[email]``.

    Other columns stay as they are, whatever their names.
    """
    model = learn_classifier(saved(_scanned(docs), "spans"))
    place, schema = docs.columns.index("text"), docs.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            texts = [None if t is None else redacted(t, model) for t in batch.column(place).to_pylist()]
            columns = [*batch.columns[:place], pa.array(texts, pa.string()), *batch.columns[place + 1 :]]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(run, schema)


def redacted(text: str, model: SpanClassifier) -> str:
    """``text`` with its spans replaced; of overlapping spans the first one names the whole."""
    sure = checked_spans(text)
    spans = sorted(sure + [(s, k, e) for s, k, e, votes in candidates(text, sure) if model.accepts(k, votes)])
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])
