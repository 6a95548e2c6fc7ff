"""Personal data in texts: patterns propose spans, checksums confirm them, context words add to the score.

Addresses, IP numbers, payment cards and international phone numbers stand on
their form alone.  Bank accounts have to pass the mod-97 check.  Local phone
numbers and identity numbers look like many other numbers, so they count only
with a word such as "phone" nearby.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table

FORMS = ("email", "ip", "card", "phone")
KINDS = (*FORMS, "iban", "local_phone", "identity")
SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A digit run that fails from its start fails from each later digit, hence the look-behinds: they keep long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])")
_IDENTITY = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_DIGIT = re.compile(r"[0-9]")

# Words that make a number near them a phone or identity number, in English, German, French and Spanish.
PHONE_WORDS = ("phone", "call", "mobile", "fax", "tel", "telefon", "anruf", "téléphone", "portable", "teléfono", "móvil")
IDENTITY_WORDS = ("ssn", "social security", "identity", "passport", "ausweis", "identité", "identidad")
NEAR = 40  # characters on either side that count as context


def luhn(digits: str) -> bool:
    """True if the last digit checks the others, as on payment cards."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def mod97(account: str) -> bool:
    """True if an international bank account number has the right check digits."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """The leftmost addresses; each is looked for backwards from its @, which takes linear time."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL_PART))
        free = at + 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", free)


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Bank accounts that pass their check.

    The form may take in words or numbers after an account, so shorter endings
    are tried too; where none passes, an account may still start at a later word.
    """
    match = _IBAN.search(text)
    while match:
        start, end = match.span()
        while len(account := text[start:end].replace(" ", "")) >= 12 and not mod97(account):
            end = max(start, text.rfind(" ", start, end))
        found = len(account) >= 12
        if found:
            yield start, end
        match = _IBAN.search(text, end if found else start + 1)


def _near(text: str, start: int, end: int, words: tuple[str, ...]) -> bool:
    around = (text[max(0, start - NEAR):start] + " " + text[end:end + NEAR]).lower()
    return any(re.search(rf"(?<!\w){re.escape(w)}(?!\w)", around) for w in words)


def find_spans(text: str | None, threshold: float = 0.5) -> list[tuple[str, int, int, float]]:
    """All (kind, start, end, score) in a text, by start, then in the order of :data:`KINDS`.

    Offsets count code points, the end exclusive.
    """
    if not text:
        return []
    spans = [("email", s, e, 1.0) for s, e in _emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                spans.append(("ip", m.start(), m.end(), 1.0))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", m.start(), m.end(), 1.0))
        for m in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                spans.append(("phone", m.start(), m.end(), 1.0))
        more = [("iban", s, e, 0.9) for s, e in _accounts(text)]
        for kind, form, words in (("local_phone", _LOCAL_PHONE, PHONE_WORDS), ("identity", _IDENTITY, IDENTITY_WORDS)):
            more += [(kind, m.start(), m.end(), 0.3 + 0.5 * _near(text, m.start(), m.end(), words))
                     for m in form.finditer(text)]
        if more:
            taken = sorted((s, e) for _, s, e, _ in spans)
            spans += [x for x in more if x[3] >= threshold and not any(s < x[2] and x[1] < e for s, e in taken)]
    return sorted(spans, key=lambda x: (x[1], KINDS.index(x[0])))


def redact_text(text: str | None, threshold: float = 0.5) -> str | None:
    """The text with each span replaced by its kind in square brackets; overlapping spans go together."""
    spans = find_spans(text, threshold)
    if not spans:
        return text
    parts, end = [], 0
    for kind, start, stop, _ in spans:
        if start >= end:
            parts += [text[end:start], f"[{kind}]"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def personal_spans(text: Column, threshold: float = 0.5) -> Column:
    """The spans of a text column, an array of structs (kind, start, end, score); empty for null."""
    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [dict(zip(("kind", "start", "end", "score"), x)) for x in find_spans(t, threshold)])
    return spans(text)


def redacted(text: Column, threshold: float = 0.5) -> Column:
    """A text column with personal data replaced by its kind; null stays null."""
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: redact_text(t, threshold))
    return clean(text)


def find_personal_data(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """doc_id and ``found``, the spans of personal data in its whole text.

    Null and empty texts have none.  Each row is searched by itself, so
    repeated rows and null ids stay as they are; an empty table gives an empty
    result; other columns are ignored.
    """
    return documents.select("doc_id", personal_spans(F.col("text"), threshold).alias("found"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document.

    ``base_sha256`` is the digest of the spans that their form alone confirms.
    """
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"].isin(*FORMS))
    return find_personal_data(read_table(spark, tables_dir, "documents")).select(
        "doc_id", *[count(kind) for kind in FORMS],
        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
