"""Secrets in texts: known patterns, and a character network for what they miss.

Patterns find assigned credentials, access keys and long hexadecimal strings. Besides, every
string of at least 16 credential characters with a digit is a candidate. A convolutional
network reads its characters and those around it, and adds those that look like secrets; a long
candidate is read in overlapping parts, and one part that looks like a secret is enough. It is
fitted to findings made from the templates below and to candidates of a sample of the corpus,
labelled by the patterns. Its scores are calibrated on findings that it hasn't learnt from, and
its threshold is the highest that still finds the wanted share of them.

Positions are code points, ends are exclusive. Null and empty texts have no secrets.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlake.llm.columns import with_text_columns
from creatorlake.sources.tables import table_path

KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
HEX = re.compile("[0-9a-f]{24,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{16,}")
SECRETS = "array<struct<kind: string, start: long, end: long>>"
REDACTED = "[redacted]"

# Made-up findings: 1 for secrets, then a text in which {...} marks the candidate. h stands for
# a hexadecimal digit, 9 for a decimal one, x for any letter or digit, w for a syllable.
TEMPLATES = """
1|Authorization: Bearer {xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx}
1|my key is {xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx} and it still works
1|export SERVICE_KEY="{xxxxxxxxxxxxxxxxxxxxxxxxxxxx}"
1|credentials {xxxxxxxx-xxxxxxxxxxxxxxxxxxxxxxxx} for the deploy user
1|private_key: {xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx=}
1|use pwd {xxxxxxxxxxxxxxxxxxxx} to log in
1|auth={hhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhh}
1|PRODUCTION_DATA{BASE_LOGIN=xxxxxxxxxxxxxxxxxxxxx}
1|wwwwww/wwwwww{ww/wwww=xxxxxxxxxxxxxxxxxxxxxxxx}
0|order number {9999999999999999} was sent
0|wwww ww {9999999999999999} www wwwww ww
0|wwwww, www {9999999999999999}. Www ww
0|call {999-999-9999-999999} before noon
0|released as {wwwww-wwww-9999-99} last week
0|see chapter {wwwwwwww_wwwww_9} for details
0|www ww {wwwwwwwwwwwww9} www ww wwww
0|file {wwww/wwwwww/wwww/99} was moved
0|see wwwwww/wwwwwwww/wwww{www/wwwwwwww_wwwwww/wwwww}/www
0|wwwwww-wwwww-wwwwww{www/wwwwwwww-wwwww-www-99} www
0|on {9999-99-99_99-99-99} the run ended
0|row id {hhhhhhhh-hhhh-hhhh-hhhh-hhhhhhhhhhhh} in the table
0|isbn {999-9-99-999999-9} in print
"""
BEFORE, INSIDE, AFTER = 24, 32, 8
WIDTH, FILTERS, CODE = 5, 24, 12
_CODES = np.random.default_rng(5).normal(0, 0.5, (130, CODE)).astype(np.float32)
_CODES[128] = 0


def known_secrets(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of what the patterns find, kind by kind."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """Spans of strings that could be credentials."""
    if re.search("[0-9]", text):
        for found in CANDIDATE.finditer(text):
            yield found.span()


def overlap_test(spans: list[tuple[str, int, int]]) -> Callable[[int, int], bool]:
    """Tells whether a span overlaps one of ``spans``, however many they are, in a few steps."""
    ordered = sorted((start, end) for _, start, end in spans)
    starts = [start for start, _ in ordered]
    reach = list(accumulate((end for _, end in ordered), max))

    def overlaps(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before > 0 and reach[before - 1] > start

    return overlaps


def parts(start: int, end: int) -> list[tuple[int, int]]:
    """Spans that a window can hold and that cover a candidate; each overlaps the next by half or more."""
    last = max(start, end - INSIDE)
    return [(at, min(at + INSIDE, end)) for at in (*range(start, last, INSIDE // 2), last)]


def window(text: str, start: int, end: int) -> np.ndarray:
    """Character codes before, in and after a candidate or a part of one, padded."""
    pieces = text[max(0, start - BEFORE) : start].rjust(BEFORE, "\x80"), text[start : min(end, start + INSIDE)].ljust(INSIDE, "\x80"), text[end : end + AFTER].ljust(AFTER, "\x80")
    codes = np.array([ord(c) for c in "".join(pieces)])
    return np.where(codes > 128, 129, codes)


def template_findings(copies: int = 60, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Windows and labels of findings made from the templates."""
    rng = np.random.default_rng(seed)
    alphabet = {"h": "0123456789abcdef", "9": "0123456789", "x": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", "w": "aeionrstlhd"}
    windows, labels = [], []
    for line in filter(None, TEMPLATES.split("\n")):
        label, text = line.split("|")
        at, to = text.index("{"), text.index("}") - 1
        for _ in range(copies):
            fill = lambda part: "".join(str(rng.choice(list(alphabet[c]))) if c in alphabet else c for c in part)
            inner = fill(text[at + 1 : to + 1])
            around = [re.sub("w{2,}", lambda m: fill(m[0]), x) for x in (text[:at], text[to + 2 :])]
            some = parts(at, to)
            windows.append(window(around[0] + inner + around[1], *some[rng.integers(len(some))]))
            labels.append(int(label))
    return np.array(windows), np.array(labels, float)


class Network:
    """One convolution, the strongest answer of each filter by region, and a linear layer."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.state = [
            rng.normal(0, 0.2, (WIDTH * CODE, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
            rng.normal(0, 0.1, 2 * FILTERS).astype(np.float32), np.zeros(1, np.float32),
        ]
        self.slope, self.shift, self.threshold = 1.0, 0.0, 0.5

    def _forward(self, windows: np.ndarray):
        kernel, bias, out, shift = self.state
        pieces = np.lib.stride_tricks.sliding_window_view(_CODES[windows], WIDTH, axis=1)
        pieces = pieces.transpose(0, 1, 3, 2).reshape(len(windows), -1, WIDTH * CODE)
        answers = pieces @ kernel + bias
        inside = np.zeros(answers.shape[1], bool)
        inside[BEFORE : BEFORE + INSIDE - WIDTH + 1] = True
        best = np.stack([np.where(m[None, :, None], answers, -np.inf).argmax(axis=1) for m in (inside, ~inside)], axis=1)
        top = np.maximum(np.stack([np.take_along_axis(answers, best[:, k : k + 1], 1)[:, 0] for k in (0, 1)], axis=1), 0)
        return pieces, best, top, top.reshape(len(windows), -1) @ out + shift

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 128, rate: float = 0.004) -> None:
        rng = np.random.default_rng(2)
        first, second = [np.zeros_like(x) for x in self.state], [np.zeros_like(x) for x in self.state]
        step = 0
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // batch)):
                pieces, best, top, margin = self._forward(windows[rows])
                error = ((1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[rows]) / len(rows)).astype(np.float32)
                back = error[:, None, None] * self.state[2].reshape(2, FILTERS) * (top > 0)
                chosen = pieces[np.arange(len(rows))[:, None, None], best]
                slopes = [np.einsum("nrf,nrfc->cf", back, chosen), back.sum(axis=(0, 1)), error @ top.reshape(len(rows), -1), error.sum(keepdims=True)]
                step += 1
                for k, s in enumerate(slopes):
                    first[k] = 0.9 * first[k] + 0.1 * s
                    second[k] = 0.99 * second[k] + 0.01 * s**2
                    self.state[k] = self.state[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)

    def calibrate(self, windows: np.ndarray, labels: np.ndarray, recall: float) -> None:
        """Scale scores to observed shares, and set the threshold by the recall wanted."""
        margin = self._forward(windows)[-1]
        grid = [(a, b) for a in np.geomspace(0.1, 3, 16) for b in np.linspace(-4, 4, 17)]
        loss = [np.logaddexp(0, np.where(labels > 0, -1, 1) * (a * margin + b)).mean() for a, b in grid]
        self.slope, self.shift = grid[int(np.argmin(loss))]
        self.threshold = float(np.quantile(self.scores(windows)[labels > 0], 1 - recall, method="lower"))

    def scores(self, windows: np.ndarray) -> np.ndarray:
        margin = self.slope * self._forward(windows)[-1] + self.shift
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def train_secrets(docs: DataFrame, max_docs: int = 5_000, recall: float = 0.95) -> Network:
    """Fit on made-up findings and on the candidates of at most ``max_docs`` documents."""
    texts = docs.where("text RLIKE '[0-9]'").select("text", F.xxhash64("text").alias("turn"))
    sample = texts.join(F.broadcast(texts.select("turn").distinct().orderBy("turn").limit(max_docs)), "turn").dropDuplicates(["turn"])

    def label(texts: pa.Array, rows: pa.RecordBatch) -> dict[str, object]:
        found = []
        for text in texts.to_pylist():
            known = overlap_test(known_secrets(text))
            # One part of each candidate, so that none is both learnt from and used to calibrate.
            chosen = [(some := parts(*span))[sum(span) % len(some)] for span in candidates(text)]
            found.append([
                [int(known(start, end)), *window(text, start, end).tolist()]
                for start, end in chosen
            ])
        return {"findings": pa.array(found, pa.list_(pa.list_(pa.int32())))}

    findings = with_text_columns(sample.select("text"), "findings array<array<int>>", label)
    seen = findings.select(F.explode("findings").alias("f")).orderBy(F.xxhash64("f"), "f").limit(4 * max_docs).toArrow()["f"]
    rows = np.array(seen.to_pylist(), int).reshape(-1, 1 + BEFORE + INSIDE + AFTER)
    windows, labels = template_findings()
    windows, labels = np.concatenate([windows, rows[:, 1:]]), np.concatenate([labels, rows[:, 0]])
    unseen = np.arange(len(labels)) % 4 == 3
    network = Network()
    network.fit(windows[~unseen], labels[~unseen])
    network.calibrate(windows[unseen], labels[unseen], recall)
    return network


def _spans(network: Network, texts: list[str]) -> list[list[tuple[str, int, int]]]:
    """Spans of each text by start, then by kind; the network's don't overlap the patterns'."""
    found, asked = [], []
    for row, text in enumerate(texts):
        found.append(known_secrets(text))
        known = overlap_test(found[-1])
        asked += [
            (row, s, e, part) for s, e in candidates(text) if not known(s, e) for part in parts(s, e)
        ]
    for at in range(0, len(asked), 2_000):
        some = asked[at : at + 2_000]
        scores = network.scores(np.array([window(texts[row], *part) for row, _, _, part in some]))
        for (row, s, e, _), score in zip(some, scores):
            if score >= network.threshold and ("model", s, e) not in found[row][-1:]:
                found[row].append(("model", s, e))
    return [sorted(x, key=lambda s: (s[1], KINDS.index(s[0]))) for x in found]


def find_secrets(docs: DataFrame, network: Network) -> DataFrame:
    """``docs`` with ``secrets``, the spans found in ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(network)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(texts: pa.Array, rows: pa.RecordBatch) -> dict[str, object]:
        spans = _spans(shared.value, texts.to_pylist())
        return {"secrets": pa.array([[dict(zip(("kind", "start", "end"), s)) for s in x] for x in spans], kind)}

    return with_text_columns(docs, f"secrets {SECRETS}", find)


def redact_secrets(docs: DataFrame, network: Network) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by a mark; ``n_chars`` follows."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def redact(texts: pa.Array, rows: pa.RecordBatch) -> dict[str, object]:
        out = rows["text"].to_pylist()
        for row, spans in enumerate(_spans(shared.value, texts.to_pylist())):
            at, parts = 0, []
            for _, start, end in spans:
                if start >= at:
                    parts += [out[row][at:start], REDACTED]
                at = max(at, end)
            if spans:
                out[row] = "".join([*parts, out[row][at:]])
        return {"text": pa.array(out, pa.string())}

    clean = with_text_columns(docs, "text string", redact)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of the secrets in each document."""
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select(F.col("doc_id").cast("long"), "text")
    found = find_secrets(docs, train_secrets(docs))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *(count(k) for k in KINDS),
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != "model")), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )
