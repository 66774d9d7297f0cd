"""Find credentials in texts: known forms, and strings that pass tests of randomness.

Known forms are matched by pattern.  Other keys have no form, but they are
random, and text is not.  Every long string without white space is taken as a
number in the encoding its characters fit (hexadecimal, base 32 or base 64),
or is split at signs if it fits none, as paths with a key in them may do,
and goes through three tests: chi-squared for a uniform alphabet, runs above
and below the middle of the alphabet, and serial correlation.  A string counts
as a secret if it passes them and ordinary text of its length would hardly be
as uniform; the last is controlled for false discoveries over all strings of
the corpus, so short strings need more evidence than long ones.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsurvey.llm.corpus_sum import corpus_sum
from fieldsurvey.llm.text_hash import slices, text_block
from fieldsurvey.llm.work_tables import WorkTables

ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")

DIGITS, SMALL, CAPITAL = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Alphabets in the order of their digits' values; the first that holds all characters is taken.
ENCODINGS = {
    "hex": DIGITS + "abcdef", "HEX": DIGITS + "ABCDEF", "base32": CAPITAL + "234567",
    "base64": CAPITAL + SMALL + DIGITS + "+/", "base64url": CAPITAL + SMALL + DIGITS + "-_",
}
#: Shortest string that is tested, and shortest hexadecimal string that counts as it is.
SHORTEST, HEX = 20, 24
#: A random string fails one of the three tests in 1 of 300 cases.
REJECT = 3.3

_HEX_BYTES = np.zeros(256, bool)
_HEX_BYTES[[ord(c) for c in ENCODINGS["hex"]]] = True
_KEY_BYTES = np.zeros(256, bool)
_KEY_BYTES[[ord(c) for c in CAPITAL + SMALL + DIGITS + "+/-_"]] = True


def _long_runs(data: np.ndarray, at: np.ndarray, among: np.ndarray, shortest: int) -> dict[int, list[tuple[int, int]]]:
    """Per row, begin and end (in bytes) of the longest runs of certain bytes."""
    flags = among[data]
    edges = np.ones(len(data) + 1, bool)
    edges[1:-1] = flags[1:] != flags[:-1]
    edges[at] = True
    cuts = np.flatnonzero(edges)
    begin, end = cuts[:-1], cuts[1:]
    kept = (end - begin >= shortest) & flags[np.minimum(begin, len(data) - 1)] if len(data) else np.zeros(0, bool)
    out: dict[int, list[tuple[int, int]]] = {}
    rows = np.searchsorted(at, begin[kept], side="right") - 1
    for row, a, b in zip(rows.tolist(), begin[kept].tolist(), end[kept].tolist()):
        out.setdefault(row, []).append((a - int(at[row]), b - int(at[row])))
    return out


def randomness(text: str) -> tuple[str, int, float] | None:
    """Encoding, number of pairs of equal characters and worst test value, for a string that may be a key."""
    kinds = sum(any(c in group for c in text) for group in (DIGITS, SMALL, CAPITAL))
    encoding = next((name for name, letters in ENCODINGS.items() if set(text) <= set(letters)), None)
    if kinds < 2 or encoding is None:
        return None
    letters, n = ENCODINGS[encoding], len(text)
    code = np.array([letters.index(c) for c in text], float)
    size, counts = len(letters), np.bincount(code.astype(int), minlength=len(letters))
    free, chi = size - 1, size / n * (counts ** 2).sum() - n
    uniform = (max(chi / free, 0) ** (1 / 3) - 1 + 2 / (9 * free)) / math.sqrt(2 / (9 * free))
    high = code >= size / 2
    up, down, runs = high.sum(), n - high.sum(), 1 + (high[1:] != high[:-1]).sum()
    mean = 1 + 2 * up * down / n
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    around = code - code.mean()
    serial = (around[1:] * around[:-1]).sum() / max((around ** 2).sum(), 1e-9) * math.sqrt(n)
    return encoding, int((counts * (counts - 1)).sum() // 2), float(max(uniform, abs(runs - mean) / spread, abs(serial)))


def possible_keys(text: str, start: int = 0) -> Iterator[tuple[int, int, tuple[str, int, float]]]:
    """Begin, end and ``randomness`` of the strings in a run of key characters that may be keys.

    A run with signs of both base 64 alphabets fits neither.  It is split at
    the signs of one, where that finds nothing at those of the other, then at all.
    """
    parts = [(0, len(text))]
    if set(text) & set("+/") and set(text) & set("-_"):
        parts = [m.span() for signs in ("+/", "-_", "-_+/") for m in re.finditer(f"[^{signs}]{{{SHORTEST},}}", text)]
    passed: list[tuple[int, int]] = []
    for a, b in dict.fromkeys(parts):
        if any(a < end and begin < b for begin, end in passed):
            continue
        if found := randomness(text[a:b]):
            yield start + a, start + b, found
            if found[2] < REJECT:
                passed.append((a, b))


def text_likeness(equal: np.ndarray, length: np.ndarray, squares: np.ndarray, cubes: np.ndarray) -> np.ndarray:
    """How likely ordinary text of a length has so few pairs of equal characters.

    ``squares`` and ``cubes`` are the sums of squared and cubed character
    frequencies of the corpus within the encoding.
    """
    pairs = length * (length - 1) / 2
    spread = np.sqrt(pairs * (squares - squares ** 2) + length * (length - 1) * (length - 2) * np.maximum(cubes - squares ** 2, 0) + 1e-9)
    return np.array([0.5 * math.erfc(-z / math.sqrt(2)) for z in (equal + 0.5 - pairs * squares) / spread])


def secret_spans(docs: DataFrame, false_share: float = 0.05) -> DataFrame:
    """``doc_id`` and ``spans``: array of (start, kind_order, end, kind), by start and kind.

    Positions count characters, the end is exclusive.  Kinds: ``assign`` (a
    password, token or key that is assigned), ``access`` (access key ids),
    ``hex`` (long hexadecimal strings) and ``random``, of which at most
    ``false_share`` are expected to be ordinary text.  A random string that
    overlaps a known form isn't listed again.

    One row per document, repeated rows and null ids included; null and empty
    texts have no spans.  Other columns are ignored.
    """
    tables = WorkTables(docs.sparkSession, "secrets")
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            column = part.column("text").fill_null("")
            data, at = text_block(column)
            whole = data.tobytes()
            hexes, keys = _long_runs(data, at, _HEX_BYTES, HEX), _long_runs(data, at, _KEY_BYTES, SHORTEST)
            known, tried = [], []
            for row in range(part.num_rows):
                raw, spans, tests = whole[at[row]:at[row + 1]], [], []
                place = lambda byte: len(raw[:byte].decode("utf-8", "ignore"))
                if b"=" in raw or b":" in raw:
                    for m in ASSIGN.finditer(raw.decode()):
                        if len(m[2]) >= 6:
                            spans.append((m.start(), 0, m.end(), KINDS[0]))
                if b"AKIA" in raw:
                    for m in ACCESS.finditer(raw.decode()):
                        if len(m[0]) >= 20:
                            spans.append((m.start(), 1, m.end(), KINDS[1]))
                for a, b in hexes.get(row, ()):
                    spans.append((place(a), 2, place(a) + b - a, KINDS[2]))
                for a, b in keys.get(row, ()):
                    for start, end, found in possible_keys(raw[a:b].decode(), place(a)):
                        if not any(s[0] < end and start < s[2] for s in spans):
                            tests.append((start, end, *found))
                known.append([dict(zip(("start", "kind_order", "end", "kind"), s)) for s in sorted(spans)])
                tried.append([dict(zip(("start", "end", "encoding", "equal", "worst"), t)) for t in tests])
            yield pa.record_batch([part.column("doc_id"), pa.array(known, SPANS), pa.array(tried, TESTS)], ["doc_id", "known", "tried"])

    scanned = tables.keep(docs.mapInArrow(
        scan, f"doc_id long, known array<{SPAN}>, tried array<struct<start:int,end:int,encoding:string,equal:int,worst:double>>"
    ))
    frequency = corpus_sum(docs, lambda texts: np.bincount(text_block(texts)[0], minlength=256), 256)
    powers = {}
    for name, letters in ENCODINGS.items():
        share = frequency[[ord(c) for c in letters]] + 1
        powers[name] = [float(((share / share.sum()) ** k).sum()) for k in (2, 3)]

    @F.arrow_udf("double")
    def likeness(encoding: pa.Array, equal: pa.Array, length: pa.Array) -> pa.Array:
        sums = np.array([powers[e] for e in encoding.to_pylist()], float).reshape(-1, 2)
        return pa.array(text_likeness(equal.to_numpy(), length.to_numpy().astype(float), sums[:, 0], sums[:, 1]), pa.float64())

    # The largest p for which expected false finds are a small share of all finds, from counts per order of magnitude.
    tests = scanned.select(F.explode("tried").alias("t")).select("t.*").groupBy("encoding", "equal", F.expr("end - start").alias("length")).agg(
        F.count("*").alias("n"), F.sum(F.expr(f"int(worst < {REJECT})")).alias("passed")
    ).withColumn("step", F.ceil(20 * F.log10(F.greatest(likeness("encoding", "equal", "length"), F.lit(1e-300)))))
    steps = sorted((r["step"], r["n"], r["passed"]) for r in tests.groupBy("step").agg(F.sum("n").alias("n"), F.sum("passed").alias("passed")).collect())
    total, found, limit = sum(n for _, n, _ in steps), 0, -10_000
    for step, _, passed in steps:
        found += passed
        if 10 ** (step / 20) * total <= false_share * found:
            limit = step

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for known, tried in zip(batch.column("known").to_pylist(), batch.column("tried").to_pylist()):
                for t in tried:
                    p = text_likeness(np.array([t["equal"]]), np.array([t["end"] - t["start"]], float), *(np.array([v]) for v in powers[t["encoding"]]))[0]
                    if t["worst"] < REJECT and math.ceil(20 * math.log10(max(p, 1e-300))) <= limit:
                        known.append({"start": t["start"], "kind_order": 3, "end": t["end"], "kind": KINDS[3]})
                out.append(sorted(known, key=lambda s: (s["start"], s["kind_order"])))
            yield pa.record_batch([batch.column("doc_id"), pa.array(out, SPANS)], ["doc_id", "spans"])

    return tables.result(scanned.mapInArrow(choose, f"doc_id long, spans array<{SPAN}>"))


SPAN = "struct<start:int,kind_order:int,end:int,kind:string>"
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("kind_order", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
TESTS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("encoding", pa.string()), ("equal", pa.int32()), ("worst", pa.float64())]))
