"""Secret scans: known formats of credentials, and strings that look random.

Three patterns find what has a known format: a value assigned to a name such as ``password``
or ``token``, an access key id, and a long run of hex digits. Other long strings are judged
by two character Markov models, one of random strings and one of ordinary identifiers and
words: a string counts as a secret when the models' log-likelihood ratio is at least
``RATIO`` per character in any stretch of ``LENGTH`` or more, so that ordinary characters
around a random token, as in a URL, don't hide it. The corpus labels the samples itself: values that the patterns
find are random strings, all other long strings ordinary ones. Counts cover all documents
and are bounded by the alphabet, not by the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import tables

KINDS = ("assign", "access", "hex", "random")
#: Least log-likelihood ratio per character, in nats, and least length of a random string.
RATIO = 1.0
LENGTH = 16
PRIOR_STEPS = 20
REPLACEMENT = "[secret]"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile("AKIA[A-Z0-9]{14,}")
_HEX = re.compile("[0-9a-f]{16,}")
_LONG = re.compile(f"[A-Za-z0-9+/_.=-]{{{LENGTH},}}")

#: Characters a string can hold; the last class starts it.
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"
_START = len(_ALPHABET)
_CODES = np.full(128, _START, np.int64)
_CODES[[ord(c) for c in _ALPHABET]] = np.arange(len(_ALPHABET))

Span = tuple[int, int, str]


def known_spans(text: str) -> list[Span]:
    """The spans of known formats: (start, index of kind, end), code points, end exclusive."""
    spans = []
    if "=" in text or ":" in text:
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def long_strings(text: str, known: list) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """The other long strings of a text, and those that overlap a known span."""
    other, labelled = [], []
    for match in _LONG.finditer(text):
        start, end = match.span()
        hit = any(a < end and start < b for a, _, b in known)
        (labelled if hit else other).append((start, end))
    return other, labelled


def _steps(string: str) -> np.ndarray:
    """Each character with the one before it, as an index into a flat table of counts."""
    codes = _CODES[np.frombuffer(string.encode("ascii"), np.uint8)]
    return np.concatenate([[_START], codes[:-1]]) * (_START + 1) + codes


def train(docs: DataFrame) -> np.ndarray:
    """The log-likelihood ratio of each step between characters, random over ordinary.

    Steps that the samples lack are as likely as any other in random strings, and as likely as
    the character itself in ordinary ones. Without samples the ratio is 0 everywhere, so that
    nothing counts as random."""
    size = (_START + 1) ** 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, size), np.int64)
        for batch in tables.slices(batches):
            for text in tables.strings(batch):
                known = known_spans(text)
                for label, spans in enumerate(long_strings(text, known)):
                    if spans:
                        steps = np.concatenate([_steps(text[a:b]) for a, b in spans])
                        counts[label] += np.bincount(steps, minlength=size)
        label, step = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(label, pa.int32()), pa.array(step, pa.int32()), pa.array(counts[label, step], pa.int64())],
            ["label", "step", "n"])

    counts = np.zeros((2, size))
    rows = docs.select("text").mapInArrow(count, "label int, step int, n long").groupBy("label", "step").agg(F.sum("n"))
    for label, step, n in rows.collect():  # at most two tables of steps
        counts[label, step] += n
    ordinary, random = counts.reshape(2, _START + 1, _START + 1)[:, :, :_START]
    letters = ordinary.sum(axis=0) + 1
    return np.pad(_likelihood(random, np.full(_START, 1 / _START)) - _likelihood(ordinary, letters / letters.sum()),
                  ((0, 0), (0, 1))).ravel()


def _likelihood(counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Log-probability of each next character, with ``PRIOR_STEPS`` steps' worth of the prior."""
    return np.log((counts + PRIOR_STEPS * prior) / (counts.sum(axis=1, keepdims=True) + PRIOR_STEPS))


def _has_random_stretch(ratios: np.ndarray) -> bool:
    """Whether the mean of ``LENGTH`` or more values in a row is at least ``RATIO``."""
    sums = np.concatenate([[0], np.cumsum(ratios - RATIO)])
    return bool((sums[LENGTH:] >= np.minimum.accumulate(sums)[:-LENGTH]).any())


def spans_of(text: str, ratios: np.ndarray) -> list[Span]:
    """All secrets of a text in order."""
    known = known_spans(text)
    return sorted(known + [(a, 3, b) for a, b in long_strings(text, known)[0]
                           if _has_random_stretch(ratios[_steps(text[a:b])])])


def find_secrets(docs: DataFrame, ratios: np.ndarray | None = None) -> DataFrame:
    """Per document the spans of its secrets: doc_id and spans, an array of (kind, start, end)
    by start, then kind in the order of ``KINDS``. A null or empty text has none."""
    ratios = train(docs) if ratios is None else ratios
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tables.slices(batches):
            found = [[{"kind": KINDS[kind], "start": a, "end": b} for a, kind, b in spans_of(text, ratios)]
                     for text in tables.strings(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(span))], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, spans array<struct<kind: string, start: int, end: int>>")


def redact(text: str, spans: list[Span]) -> str:
    """The text with each run of overlapping secrets replaced."""
    if not spans:
        return text
    out, at = [], 0
    for start, _, end in spans:
        if start >= at:
            out += [text[at:start], REPLACEMENT]
        at = max(at, end)
    return "".join(out) + text[at:]


def without_secrets(docs: DataFrame) -> DataFrame:
    """The same rows and columns, with the secrets in ``text`` replaced and ``n_chars``, if there
    is such a column, counted anew where they were. Null texts stay null."""
    ratios, at = train(docs), docs.columns.index("text")
    length = docs.columns.index("n_chars") if "n_chars" in docs.columns else None

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tables.slices(batches):
            before = batch.column(at).to_pylist()
            texts = [text and redact(text, spans_of(text, ratios)) for text in before]
            if length is not None:
                counts = [count if new is old else len(new)
                          for count, old, new in zip(batch.column(length).to_pylist(), before, texts)]
                batch = batch.set_column(length, "n_chars", pa.array(counts, batch.column(length).type))
            yield batch.set_column(at, "text", pa.array(texts, pa.string()))

    return docs.mapInArrow(clean, docs.schema)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(tables.read(spark, root, "documents"))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
                        F.sha2(listed(of(*KINDS[:3])), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
