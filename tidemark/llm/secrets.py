"""Finding secrets in text, source code and configuration.

Three plain patterns find assignments to names like ``password``, cloud access keys and long
hexadecimal runs.  Beyond them, the text is read as a list of name-value pairs in the syntaxes of
common languages and configuration files.  A value that only names another pair is followed to the
literal behind it, so ``KEY = "..."; client_secret = KEY`` marks the literal.  A literal counts as
a secret when one of the names it reaches is sensitive and it looks like a made-up value, not a word.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Set
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import load

KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: How strongly a part of a name, or two parts in a row, suggest a secret value.
NAME_WEIGHTS = {
    "auth": 0.6, "bearer": 0.8, "cred": 0.8, "credential": 1.0, "credentials": 1.0, "passphrase": 1.0, "passwd": 1.0,
    "password": 1.0, "pwd": 1.0, "secret": 1.0, "signature": 0.5, "token": 0.9,
    "access key": 1.0, "account key": 1.0, "api key": 1.0, "auth key": 1.0, "encryption key": 1.0, "private key": 1.0,
}
#: Values that stand for a secret without being one.
PLACEHOLDER = re.compile(r"(?i)example|changeme|placeholder|your[_-]|dummy|xxxx|\*\*\*|\$\{|\{\{|<|^(none|null|true|false|undefined)$")
LEAST_SCORE = 0.5

#: A colon before two slashes belongs to an address; a single slash may begin a value.
_PAIR = re.compile(r":=|=>|(?<![=!<>:])(?:=(?![=:])|:(?![=:]|//))")
#: A quoted value, or a bare one; a bare value holds an equals sign only as padding at its end.
_VALUE = re.compile(
    r"""[ \t]*(?:\([ \t]*)?(?:(["'`])((?:(?!\1)[^\\\n]|\\.)*+)\1|([^\s,;&=(){}\[\]"'`]++(?:={1,2}(?![^\s,;&(){}\[\]"'`]))?+))"""
)
#: An XML element that holds nothing but text.
_ELEMENT = re.compile(r"<([A-Za-z_][\w.:-]*)>([^<>\n]+)</\1>")
#: A declared name, followed by its type.
_TYPED_NAME = re.compile(r"\b(?:var|const|let|val)[ \t]+([A-Za-z_]\w*)(?:[ \t]*:[ \t]*|[ \t]+)[\w.]+[ \t]*\Z")
_NAME = re.compile(r"[A-Za-z_][\w.-]*")
_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+")


class Finding(NamedTuple):
    """A secret of ``kind`` at code points ``start`` to ``end``; the value itself begins at ``value``."""

    kind: str
    start: int
    end: int
    value: int


def _name_before(text: str, at: int) -> str:
    end = at
    while end and text[end - 1] in " \t\"'`]":
        end -= 1
    start = end
    while start and (text[start - 1].isalnum() or text[start - 1] in "_.-"):
        start -= 1
    return text[start:end]


def name_weight(name: str) -> float:
    """The weight of the most telling part of ``name``, split at case changes and punctuation."""
    parts = [p.lower() for p in _PARTS.findall(name)]
    pairs = [f"{a} {b}" for a, b in zip(parts, parts[1:])]
    return max((NAME_WEIGHTS.get(p, 0.0) for p in (*parts, *pairs)), default=0.0)


def literal_weight(value: str) -> float:
    """How much ``value`` looks like a generated secret, from 0 to 1: long, mixed and without spaces."""
    if len(value) < 8 or any(c.isspace() for c in value) or PLACEHOLDER.search(value):
        return 0.0
    bits = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    kinds = sum(any(test(c) for c in value) for test in (str.islower, str.isupper, str.isdigit, lambda c: not c.isalnum()))
    return min(1.0, bits / 3.5) * (0.4 if kinds < 2 else 1.0)


def _declared(text: str, at: int) -> str:
    """The name that the sign at ``at`` gives a value, also with a type between them, as in ``var key string = ...``."""
    name = _name_before(text, at)
    typed = _TYPED_NAME.search(text, max(0, at - len(name) - 100), at) if name else None
    return typed[1] if typed else name


def reached_weights(names: Iterable[str], reads: Mapping[str, Set[str]]) -> dict[str, float]:
    """The greatest weight among the names that each constant reaches; ``reads`` has the constants that a name is set to.

    The weightiest names hand their weight on first, so every name and link is visited once.
    """
    weights: dict[str, float] = {}
    for weight, name in sorted(((name_weight(name), name) for name in names), reverse=True):
        waiting = [name]
        while waiting:
            name = waiting.pop()
            if name not in weights:
                weights[name] = weight
                waiting += reads.get(name, ())
    return weights


def secret_literals(text: str, begun: Set[int] = frozenset()) -> Iterator[tuple[int, int]]:
    """Code-point spans of literals that reach a sensitive name, directly or through constants.

    A literal without spaces that starts at a place in ``begun`` counts whatever its name and looks.
    """
    pairs: list[tuple[str, str | None, tuple[int, int]]] = []
    reads: dict[str, set[str]] = {}
    read = 0  # bare values end here; a colon inside one starts no value of its own
    for sign in _PAIR.finditer(text):
        if sign.start() < read:
            continue
        value = _VALUE.match(text, sign.end())
        name = _declared(text, sign.start())
        if not value or not name:
            continue
        if value[3]:
            read = value.end()
        pairs.append((name, value[3], value.span(3 if value[3] else 2)))
    pairs += [(element[1], None, element.span(2)) for element in _ELEMENT.finditer(text)]
    known = {name for name, _, _ in pairs}
    literals = []
    for name, bare, span in pairs:
        # A bare word names another value; with digits in it, only if the text sets one of that name.
        if bare and _NAME.fullmatch(bare) and (bare in known or not any(c.isdigit() for c in bare)):
            reads.setdefault(name, set()).add(bare)
        else:
            literals.append((name, *span))
    weights = reached_weights(known | reads.keys(), reads)
    for name, start, end in literals:
        value, weight = text[start:end], weights[name]
        whole = start in begun and not any(c.isspace() for c in value)
        if whole or weight >= LEAST_SCORE and weight * literal_weight(value) >= LEAST_SCORE:
            yield start, end


def find_secrets(text: str) -> list[Finding]:
    """Every finding in order of start, then kind.  Literals that the value of another finding covers are left out."""
    found = [Finding("assign", *m.span(), m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [Finding("access", *m.span(), m.start()) for m in ACCESS.finditer(text)]
    found += [Finding("hex", *m.span(), m.start()) for m in HEX.finditer(text)]
    if ":" in text or "=" in text or "</" in text:
        # The plain pattern may stop within a value, at a sign it does not know; the literal has the rest.
        values = sorted((f.value, f.end) for f in found)
        at = covered = 0
        for start, end in sorted(secret_literals(text, {f.value for f in found if f.kind == "assign"})):
            while at < len(values) and values[at][0] <= start:
                covered = max(covered, values[at][1])
                at += 1
            if end > covered:
                found.append(Finding("literal", start, end, start))
    return sorted(found, key=lambda f: (f.start, KINDS.index(f.kind)))


def redacted(text: str, found: list[Finding], mark: str = "[secret]") -> str:
    """``text`` with the value of every finding replaced by ``mark``; overlapping values give one mark."""
    kept, at = [], 0
    for start, end in sorted((f.value, f.end) for f in found):
        if start >= at:
            kept += [text[at:start], mark]
        at = max(at, end)
    return "".join((*kept, text[at:]))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``findings`` (kind, start, end, value) of every row; a null text counts as empty."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.int64())]))
        for batch in source:
            found = [[f._asdict() for f in find_secrets(t or "")] for t in batch["text"].to_pylist()]
            yield pa.record_batch([batch["doc_id"], pa.array(found, kind)], ["doc_id", "findings"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(batches, "doc_id long, findings array<struct<kind string, start long, end long, value long>>")


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with secret values in ``text`` replaced by a mark and ``n_chars`` counted anew; no row goes."""
    place = docs.columns.index("text")

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            texts = [t and redacted(t, find_secrets(t)) for t in batch["text"].to_pylist()]
            yield batch.set_column(place, "text", pa.array(texts, batch.schema.field("text").type))

    clean = docs.mapInArrow(batches, docs.schema)
    if "n_chars" not in docs.columns:
        return clean
    changed = F.col("text").isNotNull() & (F.char_length("text") != F.col("n_chars"))
    return clean.withColumn("n_chars", F.when(changed, F.char_length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and digests of the secrets in every document, and all their spans."""
    found = scan_secrets(load(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = lambda spans: F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(written(F.filter("findings", lambda f: f["kind"] != "literal")), 256).alias("base_sha256"),
        written("findings").alias("spans"), count("literal"),
    )
