"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Well-formed data are found by exact patterns and checks; these spans always
count. Wider patterns find what may be such data in other spellings, and weak
labelers vote on every span: its format, gazetteers of prefixes and domain
ends, and the words and characters around it. Votes may be missing and none is
always right, so expectation-maximisation over the vote counts of the whole
corpus estimates how often each labeler is right, and with that how probably
each span is personal data. A logistic classifier trained on these
probabilities makes the decision from votes and shape.

Spans with the same kind, votes and shape are alike to the model. What is
gathered from the corpus is their count, a table of a few hundred rows at most.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone")
SPANS = T.ArrayType(T.StructType([
    T.StructField("start", T.IntegerType()), T.StructField("kind", T.IntegerType()), T.StructField("end", T.IntegerType()),
    T.StructField("base", T.BooleanType()), T.StructField("sign", T.StringType())]))

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

AT = re.compile(r"[(\[]at[)\]]", re.I)

# Other spellings of the same data
WIDER = (
    (0, re.compile(r"(?<![\w.%+-])[A-Za-z0-9._%+-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{2,63}){1,4}", re.I)),
    (1, re.compile(r"(?<![\w:])(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}(?![\w:])", re.I)),
    (2, re.compile(r"(?<![\w.])[0-9]{4}(?:[./_][0-9]{4}){3}(?![\w.])")),
    (3, re.compile(r"(?<![\w.+-])(?:(?:\+|00)[1-9][0-9]{0,2}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])")),
)

# What a text must have for a match of the wider pattern of each kind
NEEDED = (AT.search, lambda text: text.count(":") >= 7, DIGIT.search, DIGIT.search)

# Gazetteers: domain ends in wide use, first digits of card issuers, calling codes
DOMAIN_ENDS = frozenset("com org net edu gov info io eu uk de fr es it nl ch at be us ca au jp cn in br mx".split())
ISSUERS = ("4", "51", "52", "53", "54", "55", "22", "34", "37", "36", "38", "6011", "65", "35", "62")
CALLING = ("1", "7", "20", "27", "30", "31", "32", "33", "34", "39", "41", "43", "44", "45", "46", "47", "48", "49", "52", "55", "61", "81", "86", "91")

# Words that often stand before such data, in the languages of the labelers
CUES = (
    re.compile(r"e-?mail|contact|write to|kontakt|schreib|courriel|correo|address", re.I),
    re.compile(r"\bip\b|\bhost\b|server|login|adresse|servidor|serveur", re.I),
    re.compile(r"card|credit|visa|master|karte|carte|tarjeta|payment|kreditkarte", re.I),
    re.compile(r"phone|\btel\b|\bcall\b|\bfax\b|mobile|telefon|téléphone|teléfono|whatsapp", re.I),
)


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def base_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """(kind, start, end) of well-formed data: leftmost matches of each kind that pass its check."""
    at, last = text.find("@"), 0
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at)):
            yield 0, start, m.end()
            last = m.end()
        else:
            last = at + 1
        at = text.find("@", last)
    if not DIGIT.search(text):
        return
    for m in IP.finditer(text):
        if all(len(part) <= 3 and int(part or "0") <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
            yield 1, m.start(), m.end()
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and luhn(digits):
            yield 2, m.start(), m.end()
    for m in PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield 3, m.start(), m.end()


def _sign(text: str, kind: int, start: int, end: int, base: bool) -> str:
    """Kind, votes of the labelers (+, - or ? for none) and shape of a span."""
    span = text[start:end]
    digits = "".join(c for c in span if c in "0123456789")
    before, after = text[max(0, start - 40):start], text[end:end + 1]
    if kind == 0:
        known = re.split(r"[.)\]] ?", span)[-1].strip().lower() in DOMAIN_ENDS
    elif kind == 1:
        known = not span.startswith(("0.", "255.", "127."))
    else:
        known = digits.lstrip("0").startswith(ISSUERS if kind == 2 else CALLING)
    right = (True, True, luhn(digits) if digits else False, 10 <= len(digits) <= 15)[kind]
    cue = "+" if CUES[kind].search(before) else "?"
    alone = "-" if after.isalnum() or before[-1:].isalnum() or before[-1:] in "#=/" and before else "+"
    shape = f"{min(3, sum(c in ' .-()' for c in span))}{min(9, len(span) // 5)}"
    return f"{kind}{'+' if base else '?'}{'+' if right else '-'}{'+' if known else '-'}{cue}{alone}{shape}"


def find_spans(text: str | None) -> list[tuple[int, int, int, bool, str]]:
    """(start, kind, end, base, sign) of all candidates in order; wider ones lie clear of all others."""
    text = text or ""
    base = [(start, kind, end) for kind, start, end in base_spans(text)]
    taken = bytearray(len(text))
    for start, _, end in base:
        taken[start:end] = b"\1" * (end - start)
    found = [(start, kind, end, True, _sign(text, kind, start, end, True)) for start, kind, end in base]
    for kind, pattern in WIDER:
        for m in pattern.finditer(text) if NEEDED[kind](text) else ():
            if taken.find(1, *m.span()) < 0:
                taken[m.start():m.end()] = b"\1" * (m.end() - m.start())
                found.append((m.start(), kind, m.end(), False, _sign(text, kind, m.start(), m.end(), False)))
    return sorted(found)


@F.arrow_udf(SPANS)
def candidates(texts: pa.Array) -> pa.Array:
    """`find_spans` of a text column."""
    names = ("start", "kind", "end", "base", "sign")
    kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("base", pa.bool_()), ("sign", pa.string())]))
    return pa.array(([dict(zip(names, s, strict=True)) for s in find_spans(t.as_py())] for t in texts), kind)


def probabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """How probably each pattern of votes (1, -1, or 0 for none) is true, by expectation-maximisation.

    Labelers count as independent given the truth. Their reliabilities start
    from the majority of votes and are re-estimated until they settle.
    """
    true = np.clip(0.5 + 0.4 * votes.mean(axis=1), 0.05, 0.95)
    choices = np.stack([votes == v for v in (-1, 0, 1)])
    for _ in range(rounds):
        score = np.zeros((2, len(votes)))
        for k, weight in enumerate((counts * (1 - true), counts * true)):
            share = ((choices * weight[:, None]).sum(axis=1) + 0.5) / (weight.sum() + 1.5)
            score[k] = np.log(weight.sum() + 1) + (np.log(share)[:, None] * choices).sum(axis=(0, 2))
        new = 1 / (1 + np.exp(np.clip(score[0] - score[1], -50, 50)))
        if np.abs(new - true).max() < 1e-6:
            break
        true = new
    return true


def train(signs: dict[str, int]) -> Callable[[str], bool]:
    """A classifier of signs from their counts in a corpus; without candidates it accepts none."""
    if not signs:
        return lambda sign: False
    names, counts = sorted(signs), np.array([signs[s] for s in sorted(signs)], float)
    true = np.zeros(len(names))
    for kind in {s[0] for s in names}:
        own = np.array([s[0] == kind for s in names])
        votes = np.array([[{"+": 1, "-": -1}.get(v, 0) for v in s[1:6]] for s in names if s[0] == kind])
        true[own] = probabilities(votes, counts[own])
    parts = sorted({(k, c) for s in names for k, c in enumerate(s)})
    inputs = np.array([[1.0, *((s[k] == c) for k, c in parts)] for s in names])
    weights, share = np.zeros(inputs.shape[1]), counts / counts.sum()
    for _ in range(50):  # Newton's steps of logistic regression with a small penalty
        given = 1 / (1 + np.exp(-inputs @ weights))
        slope = inputs.T @ (share * (given - true)) + 1e-3 * weights
        curve = (inputs * (share * given * (1 - given))[:, None]).T @ inputs + 1e-3 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    by_part = dict(zip(parts, weights[1:], strict=True))
    return lambda sign: weights[0] + sum(by_part.get((k, c), 0.0) for k, c in enumerate(sign)) > 0


def learned_signs(found: DataFrame) -> list[str]:
    """Signs of the wider candidates that the trained classifier accepts; `found` has a column `spans` of candidates."""
    counts = found.select(F.explode("spans.sign").alias("sign")).groupBy("sign").agg(F.count("*").alias("n")).collect()
    accepts = train({r.sign: r.n for r in counts})
    return sorted(r.sign for r in counts if accepts(r.sign))


def accepted(spans: Column, signs: list[str]) -> Column:
    """The spans that count: well-formed ones, and wider ones with an accepted sign."""
    return F.filter(spans, lambda s: s["base"] | s["sign"].isin(signs) if signs else s["base"])


def as_text(spans: Column) -> Column:
    """Spans as `kind:start:end` in order, joined by commas; positions are code points, the end not included."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def mask(text: str | None, signs: frozenset[str]) -> str | None:
    """A text with each accepted span replaced by its kind in brackets, such as `[email]`; overlapping spans become one."""
    if text is None:
        return None
    out, at = [], 0
    for start, kind, end, base, sign in find_spans(text):
        if base or sign in signs:
            if start >= at:
                out += [text[at:start], f"[{KINDS[kind]}]"]
            at = max(at, end)
    return "".join(out) + text[at:] if out else text


def without_personal_data(docs: DataFrame) -> DataFrame:
    """`docs` with personal data in `text` masked and `n_chars`, if there, brought up to date; null texts stay null."""
    signs = frozenset(learned_signs(docs.select(candidates("text").alias("spans"))))

    @F.arrow_udf(T.StringType())
    def masked(texts: pa.Array) -> pa.Array:
        return pa.array((mask(t.as_py(), signs) for t in texts), pa.string())

    clean = docs.withColumn("text", masked(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean
