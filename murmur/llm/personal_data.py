"""Personal data found by patterns and by a skip-chain conditional random field.

Patterns find email and ip addresses, payment cards and phone numbers that are written in full. The
random field then labels what may be another mention of the same thing in the same document: numbers
of seven or more digits, and words equal to the name part of an address. Each mention is a node.
Neighbours in the text form a chain; mentions that repeat (the same last eight digits, a local number
of seven that ends a full one, or the same name part) are joined by skip edges. Each repeat of a mention that the patterns are sure of has an
edge to that one itself, so its label reaches the last repeat as well as the first; other repeats are
joined to the next one like them. Either way a repeated mention costs no more than another. Loopy
message passing spreads the labels that the patterns are sure of, and a mention gets a label when it
is more likely than not. Spans of the patterns always stay.

How likely a number of some form carries each label is learned from the patterns on a bounded sample
of documents, and so is how usual a word is that could also be a name: "info" mostly is no address.
The coupling of the edges is a parameter. Only documents that hold both a span of the
patterns and another mention need the field, as without one no label can spread. Offsets are code
points, ends exclusive. Null and empty texts hold nothing.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.work import text_batches
from murmur.session import written

KINDS = ("email", "ip", "card", "phone")
MIN_DIGITS = 7
SAME_DIGITS = 8
#: Of the documents without an address, the share with its name from which on that is rather a usual word.
USUAL_SHARE = 0.002
MAX_NAME = 64
FOUND = "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"

_ADDRESS_RUN = re.compile(r"[A-Za-z0-9._%+@-]+")
_ADDRESS_LETTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_NUMBER_RUN = re.compile(r"[0-9+][0-9 ().+-]{6,}")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")  # as a match takes all digits it meets, the next starts a number
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"\+?\(?[0-9](?:[ ().-]{0,2}[0-9])+")
_NOT_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def _emails(text: str) -> Iterator[Span]:
    """Matches of name@domain from left to right, in time that grows with the text alone."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _ADDRESS_LETTERS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield Span(start, 0, domain.end())
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _valid(kind: int, found: str) -> bool:
    if kind == 1:
        return all(len(part) <= 3 and int(part or 0) <= 255 for part in (x.lstrip("0") for x in found.split(".")))
    digits = _NOT_DIGITS.sub("", found)
    return 14 <= len(digits) <= 19 and _luhn(digits) if kind == 2 else 10 <= len(digits) <= 15


def _numbers(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """Spans of the patterns for numbers, and where numbers of any form stand."""
    spans, numbers = [], []
    for run in _NUMBER_RUN.finditer(text):
        start, end = run.span()
        for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
            for match in pattern.finditer(text, start, end):
                if _valid(kind, match[0]):
                    spans.append(Span(match.start(), kind, match.end()))
        numbers.extend(m.span() for m in _NUMBER.finditer(text, start, end) if len(_NOT_DIGITS.sub("", m[0])) >= MIN_DIGITS)
    return spans, numbers


def base_spans(text: str) -> list[Span]:
    """What the patterns find, by start and kind."""
    return sorted([*_emails(text), *_numbers(text)[0]])


def number_form(number: str) -> str:
    """Count of digits and the separators in use."""
    return f"{min(20, len(_NOT_DIGITS.sub('', number)))}{''.join(sorted(set(number) & set(' ().+-')))}"


def _words(text: str) -> Iterator[tuple[int, str]]:
    """Where each word that could be the name of an address starts, and the word in small letters."""
    def goes_on(at: int) -> bool:  # letters of scripts without case, such as Chinese, stand beside words
        return 0 <= at < len(text) and text[at].lower() != text[at].upper()

    for run in _ADDRESS_RUN.finditer(text):
        word = run[0].rstrip(".")
        if 0 < len(word) <= MAX_NAME and not goes_on(run.start() - 1) and not goes_on(run.end()):
            yield run.start(), word.lower()


def name_form(name: str) -> str:
    """Long names with marks or digits are alike; any other may be a usual word and stands for itself."""
    return "name" if len(name) >= 6 and not name.isalpha() else f"@{name}"


class Mention(NamedTuple):
    start: int
    end: int
    key: str
    form: str
    kind: int  # the label that the patterns are sure of, or -1


def _mentions(text: str, spans: list[Span], numbers: list[tuple[int, int]]) -> list[Mention]:
    sure = [Mention(s.start, s.end, text[s.start:s.end].partition("@")[0].lower() if s.kind == 0
                    else _NOT_DIGITS.sub("", text[s.start:s.end])[-SAME_DIGITS:], "", s.kind) for s in spans]
    taken = sorted((s.start, s.end) for s in spans)
    starts = np.array([a for a, _ in taken])
    reach = np.maximum.accumulate(np.array([b for _, b in taken])) if taken else starts

    def free(start: int, end: int) -> bool:
        before = int(np.searchsorted(starts, end)) - 1
        return before < 0 or reach[before] <= start

    full = {m.key[-MIN_DIGITS:]: m.key for m in sure if KINDS[m.kind] in ("card", "phone")}
    others = []
    for a, b in numbers:
        if free(a, b):
            key = _NOT_DIGITS.sub("", text[a:b])[-SAME_DIGITS:]
            others.append(Mention(a, b, full.get(key, key), number_form(text[a:b]), -1))
    names = {m.key for m in sure if m.kind == 0}
    if names:
        others.extend(Mention(start, start + len(word), word, name_form(word), -1) for start, word in _words(text)
                      if word in names and free(start, start + len(word)))
    return sorted(sure + others) if others else []


def field_labels(mentions: list[Mention], rates: dict[str, list[float]], coupling: float = 5.0,
                 chain: float = 0.2, rounds: int = 10) -> np.ndarray:
    """Most likely label of each mention (-1: none), by loopy message passing."""
    n, k = len(mentions), len(KINDS) + 1
    usual = np.array([0.02] * len(KINDS) + [0.92])
    node = np.empty((n, k))
    sure: dict[str, int] = {}
    for i, mention in enumerate(mentions):
        if mention.kind >= 0:
            sure.setdefault(mention.key, i)
    last: dict[str, int] = {}
    edges = []
    for i, mention in enumerate(mentions):
        node[i] = rates.get(mention.form, usual)
        if i:
            edges.append((i - 1, i, chain))
        if mention.kind >= 0:
            sure[mention.key] = i  # repeats go with the last sure mention before them, or else with the first
        elif mention.key in sure:
            edges.append((sure[mention.key], i, coupling))
        else:
            if mention.key in last:
                edges.append((last[mention.key], i, coupling))
            last[mention.key] = i
    node = np.log(np.clip(node, 1e-9, None))
    kinds = np.array([m.kind for m in mentions])
    node[kinds >= 0] = -np.inf  # what is sure stays so, however many repeats there are
    node[kinds >= 0, kinds[kinds >= 0]] = 0.0
    one, other = (np.array([e[side] for e in edges], dtype=np.int64) for side in (0, 1))
    source, target = np.concatenate([one, other]), np.concatenate([other, one])
    back = np.roll(np.arange(len(source)), len(edges))
    same = np.exp(np.tile([e[2] for e in edges], 2))[:, None]
    messages = np.zeros((len(source), k))
    for _ in range(rounds):
        belief = node.copy()
        np.add.at(belief, target, messages)
        sent = belief[source] - messages[back]
        sent = np.exp(sent - sent.max(axis=1, keepdims=True))
        messages = np.log(sent.sum(axis=1, keepdims=True) + (same - 1.0) * sent)
        messages -= messages.max(axis=1, keepdims=True)
    belief = node.copy()
    np.add.at(belief, target, messages)
    best = belief.argmax(axis=1)
    return np.where(best < len(KINDS), best, -1)


def all_spans(text: str, rates: dict[str, list[float]]) -> tuple[list[Span], list[Span]]:
    """The spans of the patterns, and those together with what the random field adds."""
    found, numbers = _numbers(text)
    spans = sorted([*_emails(text), *found])
    mentions = _mentions(text, spans, numbers) if spans else []
    if not mentions:
        return spans, spans
    labels = field_labels(mentions, rates)
    added = [Span(m.start, int(label), m.end) for m, label in zip(mentions, labels) if m.kind < 0 and label >= 0]
    return spans, sorted(spans + added)


def learn_rates(texts: DataFrame) -> dict[str, list[float]]:
    """By form of a number or name: how likely each label is, and none. `texts` has one column.

    For numbers this is how often the patterns give the label. The rates stay between bounds: a form that
    the patterns never accept can still be a repeated mention. A name is the less likely an address, the
    more documents hold it as a word without having that address.
    """
    def forms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter[tuple[str, int]] = Counter()
            for text in batch.iloc[:, 0].dropna():
                spans, numbers = _numbers(text)
                kinds = {(s.start, s.end): s.kind for s in spans}
                seen.update((number_form(text[a:b]), kinds.get((a, b), len(KINDS))) for a, b in numbers)
                names = {text[s.start:s.end].partition("@")[0].lower() for s in _emails(text)}
                forms = {name_form(word) for _, word in _words(text) if word not in names and "@" not in word}
                seen.update((form, -1) for form in forms - {"name"})
                seen["", -1] += 1
            yield pd.DataFrame([(*key, n) for key, n in seen.items()], columns=["form", "kind", "n"])

    usual = np.array([0.02] * len(KINDS) + [0.92])
    found = written(texts.mapInPandas(forms, "form string, kind int, n bigint").groupBy("form", "kind").agg(F.sum("n").alias("n")))
    n_texts = found.where("form = ''").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    counts: dict[str, np.ndarray] = {}
    rates = {}
    for form, kind, n in found.where((F.col("kind") >= 0) | (F.col("n") > n_texts * USUAL_SHARE / 2)).collect():
        if kind >= 0:
            counts.setdefault(form, usual.copy())[kind] += n
        else:
            rates[form] = [*usual[:-1] * USUAL_SHARE / (USUAL_SHARE + n / n_texts), usual[-1]]
    return rates | {form: list(np.clip(n / n.sum(), 0.02, [0.1] * len(KINDS) + [0.92])) for form, n in counts.items()}


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def personal_data(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", max_sample: int = 5_000) -> DataFrame:
    """`docs` with column found: counts and digest of the patterns' spans, and all spans.

    The rates are learned on `max_sample` documents at most, those with the smallest hashes of their ids.
    """
    chosen = docs.select(F.col(id_col).alias("_id")).dropna().distinct().orderBy(F.xxhash64("_id"), "_id").limit(max_sample)
    rates = learn_rates(docs.join(F.broadcast(chosen), F.col(id_col) == F.col("_id"), "left_semi").select(text_col))

    @F.pandas_udf(FOUND)
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            base, every = all_spans(text or "", rates)
            n = [sum(s.kind == kind for s in base) for kind in range(len(KINDS))]
            rows.append((*n, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(every)))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in FOUND.split(", ")])

    return text_batches(docs).withColumn("found", find(F.col(text_col)))


def personal_data_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return personal_data(docs).select("doc_id", "found.*")
