"""Secrets in texts: assigned passwords and tokens, cloud access keys and long hexadecimal strings.

Patterns find the well-formed cases. Every other string of six or more characters is a candidate for
a small convolutional network, which reads the string and what stands around it and says which kind
of secret it is, if any. Long strings are read in overlapping windows, of which the strongest answer
counts. The network is trained on what the patterns label in the same documents: it takes its first
shape from some of them, then learns from all but a quarter. All documents of that quarter serve to
calibrate its probabilities and to set one threshold per kind, the highest that finds nearly all of
their secrets of that kind. A string can be of several kinds.
"""

from __future__ import annotations

import copy
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.common import fold, read_table
from flightdeck.llm.spans import CLASSES, N_CLASSES, Span, character_classes, digest, overlaps, snippets, written

KINDS = ["assign", "access", "hex"]

#: Documents with and without secrets that give the network its first shape, at most.
SAMPLE_DOCS = 300

#: Every so many-th document is held back from training.
FOLDS = 4

#: Texts that the network learns from in one step, and how far a step goes.
STEP_TEXTS, STEP_RATE = 200, 0.05

#: Softmax temperatures to choose from.
HEATS = (1.0, 1.5, 2.0, 3.0, 5.0)

#: Steps of the log odds, per unit, in which thresholds are told apart.
GRID = 100

#: Characters of a window before and from its start on. The first window starts with the candidate.
BEFORE, AFTER = 20, 44

#: Characters from one window of a candidate to the next; any 24 in a row stand whole in one of them.
STEP = AFTER - 24

#: Characters behind the end of a candidate that its last window reaches, at least.
BEYOND = 4

#: Characters whose filter answers are held at a time, and windows that a gradient takes at a time.
BLOCK, BLOCK_WINDOWS = 4096, 512

#: Share of the held-back secrets of a kind that its threshold must let pass.
RECALL = 0.98

_KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?[ ]*[:=][ ]*["']?([a-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_HEX_BYTES = bytes(int(chr(b) in "0123456789abcdef") for b in range(256))
_ANY_SECRET = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"""
_KEY_BYTES = bytes(int(chr(b).isascii() and (chr(b).isalnum() or chr(b) in "+/_=-")) for b in range(256))


#: The class of each class's letters in upper case.
_UPPER = np.arange(N_CLASSES)
_UPPER[CLASSES[ord("a") : ord("z") + 1]] = CLASSES[ord("A") : ord("Z") + 1]


def pattern_spans(text: str) -> list[Span]:
    """Well-formed secrets by place, then kind; leftmost matches of a kind do not overlap."""
    data, spans = text.encode("utf-8", "surrogatepass"), []
    lower = data.lower()
    if any(word in lower for word in _KEYWORDS):
        spans += [Span("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if b"AKIA" in data:
        spans += [Span("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    if b"\1" * 24 in data.translate(_HEX_BYTES):
        spans += [Span("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def candidates(text: str) -> np.ndarray:
    """(start, end) of every string of 6 or more characters that keys are written with."""
    inside = np.frombuffer(b"\0" + text.encode("latin-1", "replace").translate(_KEY_BYTES) + b"\0", np.int8)
    spans = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)
    return spans[spans[:, 1] - spans[:, 0] >= 6]


def window_starts(start: int, end: int) -> range:
    """Where the windows start that read a candidate up to and beyond its end."""
    return range(start, max(start + 1, end + BEYOND - AFTER + STEP), STEP)


def all_windows(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``window_starts`` of all candidates in a row, and where in it those of each candidate begin."""
    counts = np.maximum(1, -((AFTER - BEYOND - STEP - found[:, 1] + found[:, 0]) // STEP))
    firsts = np.cumsum(counts) - counts
    return np.repeat(found[:, 0] - STEP * firsts, counts) + STEP * np.arange(counts.sum()), firsts


def padded_classes(text: str) -> np.ndarray:
    """Character classes of ``text`` between so much padding that every window lies within."""
    return np.pad(character_classes(text), (BEFORE, AFTER + BEYOND))


def surroundings(text: str, start: int) -> np.ndarray:
    """Character classes from BEFORE characters before ``start`` to AFTER characters behind it."""
    first = max(0, start - BEFORE)
    classes = character_classes(text[first : start + AFTER])
    left = BEFORE - (start - first)
    return np.pad(classes, (left, BEFORE + AFTER - left - len(classes)))


def _highest(answers: np.ndarray, width: int, at: np.ndarray) -> np.ndarray:
    """The highest of 16 rows from every row of ``answers`` on, looked up for the ``width`` rows from each of ``at`` on."""
    found = answers[at]
    for first in (*range(16, width - 16, 16), width - 16):
        np.maximum(found, answers[at + first], out=found)
    return found


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.ascontiguousarray(z.T)  # few kinds, many rows
    e = np.exp(e - e.max(axis=0))
    return (e / e.sum(axis=0)).T


class Network:
    """One layer of filters over character classes, the strongest answer per filter and part, one output per kind.

    The parts are what precedes a candidate and the candidate itself. Output 0 means no secret.
    """

    WIDTH, FILTERS = 5, 16

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.w = {
            "filters": rng.normal(0, 0.3, (self.WIDTH, N_CLASSES, self.FILTERS)), "shift": np.zeros(self.FILTERS),
            "out": rng.normal(0, 0.3, (2 * self.FILTERS, len(KINDS) + 1)), "bias": np.zeros(len(KINDS) + 1),
        }
        self.heat, self.thresholds = 1.0, np.full(len(KINDS), 0.5)

    def _answers(self, x: np.ndarray, precision: type = np.float64) -> np.ndarray:
        """What every filter answers at each place of rows of character classes; two characters are looked up at once."""
        steps, f = x.shape[-1] - self.WIDTH + 1, self.w["filters"].astype(precision)
        pairs = x[..., :-1] * N_CLASSES + x[..., 1:]
        answers = (f[-1] + self.w["shift"].astype(precision)).take(x[..., self.WIDTH - 1 :], axis=0)
        for k in range(0, self.WIDTH - 1, 2):
            answers += (f[k][:, None] + f[k + 1]).reshape(-1, self.FILTERS).take(pairs[..., k : k + steps], axis=0)
        return answers

    def _forward(self, x: np.ndarray, precision: type = np.float64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place of the strongest answer, that answer, outputs) for rows of character classes."""
        answers = self._answers(x, precision)
        places = np.concatenate((answers[:, :BEFORE].argmax(axis=1), BEFORE + answers[:, BEFORE:].argmax(axis=1)), axis=1)
        strongest = np.maximum(answers[np.arange(len(x))[:, None], places, np.tile(np.arange(self.FILTERS), 2)], 0)
        return places, strongest, strongest @ self.w["out"] + self.w["bias"]

    def _outputs(self, x: np.ndarray) -> np.ndarray:
        return np.concatenate([self._forward(block)[2] for block in np.array_split(x, max(1, -(-len(x) // 2048)))])

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return _softmax(self._outputs(x) / self.heat)

    def scan(self, classes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """``probabilities`` of the windows at ascending ``starts`` of one row of classes."""
        return _softmax(self.scan_outputs(classes, starts) / self.heat)

    def scan_outputs(self, classes: np.ndarray, starts: np.ndarray, precision: type = np.float64) -> np.ndarray:
        """Outputs of the windows at ascending ``starts`` of one row of classes; windows share their filter answers."""
        found, out, bias = [np.zeros((0, len(KINDS) + 1), precision)], self.w["out"].astype(precision), self.w["bias"].astype(precision)
        edges = np.searchsorted(starts, np.arange(BEFORE, len(classes) + BLOCK, BLOCK))
        for block, (first, last) in enumerate(zip(edges[:-1], edges[1:])):
            if first == last:
                continue
            part = classes[block * BLOCK : (block + 1) * BLOCK + BEFORE + AFTER]
            answers = self._answers(part, precision)
            for reach in (1, 2, 4, 8):
                answers = np.maximum(answers[:-reach], answers[reach:])
            at = starts[first:last] - block * BLOCK
            strongest = np.concatenate((_highest(answers, BEFORE, at - BEFORE), _highest(answers, AFTER - self.WIDTH + 1, at)), axis=1)
            found.append(np.maximum(strongest, 0) @ out + bias)
        return np.concatenate(found)

    def train(self, x: np.ndarray, kinds: np.ndarray, steps: int = 400, batch: int = 64, rate: float = 0.02) -> None:
        rng = np.random.default_rng(9)
        groups = [np.flatnonzero(kinds == k) for k in np.unique(kinds)]  # every kind equally often
        square = {k: np.zeros_like(v) for k, v in self.w.items()}
        for _ in range(steps):
            rows = np.concatenate([rng.choice(g, batch // len(groups)) for g in groups])
            for k, g in self._gradient(x[rows], kinds[rows], np.full(len(rows), 1 / len(rows))).items():
                square[k] = 0.95 * square[k] + 0.05 * g**2
                self.w[k] -= rate * g / (np.sqrt(square[k]) + 1e-4)

    def _gradient(self, x: np.ndarray, kinds: np.ndarray, shares: np.ndarray, precision: type = np.float64) -> dict[str, np.ndarray]:
        """Gradient of the loss over rows that count by their ``shares``."""
        places, strongest, z = self._forward(x, precision)
        error = (_softmax(z) - np.eye(len(KINDS) + 1)[kinds]) * shares[:, None]
        down = (error @ self.w["out"].T) * (strongest > 0)
        grad = {"out": strongest.T @ error, "bias": error.sum(axis=0), "filters": np.zeros_like(self.w["filters"])}
        grad["shift"] = down.reshape(len(x), 2, -1).sum(axis=(0, 1))
        filters = np.tile(np.arange(self.FILTERS), 2)
        for k in range(self.WIDTH):
            cells = np.take_along_axis(x, places + k, axis=1) * self.FILTERS + filters
            grad["filters"][k] = np.bincount(cells.ravel(), down.ravel(), N_CLASSES * self.FILTERS).reshape(N_CLASSES, self.FILTERS)
        return grad

    def learn(self, texts: list[str]) -> None:
        """One step towards what the patterns say of ``texts``, in which every kind counts equally.

        Windows that the network already tells for certain have no gradient to speak of and are passed over.
        """
        row, starts, kinds = labelled_row(texts)
        z = self.scan_outputs(row, starts, np.float32)
        open_rows = _softmax(z)[np.arange(len(kinds)), kinds] < 0.999
        if not open_rows.any():
            return
        starts, kinds = starts[open_rows], kinds[open_rows]
        shares = 1 / np.bincount(kinds)[kinds] / len(np.unique(kinds))
        windows, total = np.lib.stride_tricks.sliding_window_view(row, BEFORE + AFTER), {k: np.zeros_like(v) for k, v in self.w.items()}
        for first in range(0, len(starts), BLOCK_WINDOWS):
            some = slice(first, first + BLOCK_WINDOWS)
            for k, g in self._gradient(windows[starts[some] - BEFORE], kinds[some], shares[some], np.float32).items():
                total[k] += g
        for k, g in total.items():
            self.w[k] -= STEP_RATE * g

    def calibrate(self, x: np.ndarray, kinds: np.ndarray) -> None:
        """Set the softmax temperature that fits held-back rows best, then a threshold per kind."""
        z = self._outputs(x)
        loss = lambda heat: -np.log(_softmax(z / heat)[np.arange(len(kinds)), kinds] + 1e-9).mean()
        self.heat = min(HEATS, key=loss)
        p = self.probabilities(x)
        for k in range(len(KINDS)):
            own = np.sort(p[kinds == k + 1, k + 1])
            # A kind never seen is never added. The margin covers rounding where windows are scored together.
            self.thresholds[k] = own[int((1 - RECALL) * len(own))] * (1 - 1e-9) if len(own) else 1.1

    def passed(self, p: np.ndarray) -> np.ndarray:
        """Which kinds reach their threshold, for rows of probabilities."""
        return p[:, 1:] >= self.thresholds


@dataclass
class Labelled:
    x: np.ndarray
    kinds: np.ndarray


def labelled_windows(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where windows of candidates start, the kind that the patterns give them (0: none), and which hold a hexadecimal secret behind a keyword.

    The window that holds most of a secret has its kind; others that hold a part of it are left out.
    A keyword is no secret.
    """
    found = candidates(text)
    starts, firsts = all_windows(found)
    kinds, behind = np.zeros(len(starts), np.int64), np.zeros(len(starts), bool)
    secrets = [(s.kind, _ASSIGN.match(text, s.start).start(1) if s.kind == "assign" else s.start, s.end) for s in pattern_spans(text)]
    if secrets:
        ends = np.append(firsts[1:], len(starts))
        touched = np.unique(np.concatenate([np.flatnonzero((first < found[:, 1]) & (found[:, 0] < last)) for _, first, last in secrets]))
        for c in touched:
            start, end = found[c].tolist()
            windows = starts[firsts[c] : ends[c]].tolist()
            held = {k: [min(w + AFTER, end, last) - max(w, first) for w in windows] for k, first, last in secrets if first < end and start < last}
            for i in range(len(windows)):
                hits = [k for k, shares in held.items() if shares[i] == max(shares)]
                if hits:
                    kinds[firsts[c] + i] = 1 + min(map(KINDS.index, hits))
                    behind[firsts[c] + i] = "assign" in hits and "hex" in hits
                elif any(shares[i] > 0 for shares in held.values()):
                    kinds[firsts[c] + i] = -1
    kept = kinds >= 0
    return starts[kept], kinds[kept], behind[kept]


def without_keyword(windows: np.ndarray) -> np.ndarray:
    """``windows`` with spaces before the candidate."""
    return np.where(np.arange(BEFORE + AFTER) < BEFORE, character_classes(" ")[0], windows)


def labelled_candidates(texts: list[str]) -> Labelled:
    """The windows and kinds of ``labelled_windows``, also of the texts in upper case.

    In upper case a hexadecimal secret without a keyword keeps the kind of the original. One behind a
    keyword also comes without it.
    """
    x, kinds = [np.zeros((0, BEFORE + AFTER), np.int64)], [np.zeros(0, np.int64)]
    for text in texts:
        starts, kind, behind = labelled_windows(text)
        rows = np.lib.stride_tricks.sliding_window_view(padded_classes(text), BEFORE + AFTER)[starts]
        versions = np.stack((rows, _UPPER[rows], without_keyword(rows), without_keyword(_UPPER[rows])), axis=1)
        present = np.stack((behind | True, behind | True, behind, behind), axis=1)
        x.append(versions[present])
        kinds.append(np.stack((kind, kind, *2 * [np.full(len(kind), 1 + KINDS.index("hex"))]), axis=1)[present])
    return Labelled(np.concatenate(x), np.concatenate(kinds))


def labelled_row(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What ``labelled_candidates`` returns as one row of character classes, the places in it where candidates' windows start, and their kinds."""
    parts, places, kinds, length = [np.zeros(BEFORE + AFTER, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], BEFORE + AFTER
    for text in texts:
        starts, kind, behind = labelled_windows(text)
        classes = padded_classes(text)
        bare = without_keyword(np.lib.stride_tricks.sliding_window_view(classes, BEFORE + AFTER)[starts[behind]])
        parts += [classes, bare.ravel()]
        places += [length + BEFORE + starts, length + len(classes) + BEFORE + (BEFORE + AFTER) * np.arange(len(bare))]
        kinds += [kind, np.full(len(bare), 1 + KINDS.index("hex"))]
        length += len(classes) + bare.size
    row, starts = np.concatenate(parts), np.concatenate(places)
    return np.concatenate((row, _UPPER[row])), np.concatenate((starts, length + starts)), np.tile(np.concatenate(kinds), 2)


def learn_from_all(docs: DataFrame, network: Network) -> Network:
    """``network`` after a pass over ``docs``: every task learns from its documents, and their mean counts."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, n = copy.deepcopy(shared.value), 0
        for batch in batches:
            texts = batch["text"].tolist()
            for first in range(0, len(texts), STEP_TEXTS):
                own.learn(texts[first : first + STEP_TEXTS])
            n += len(texts)
        if n:
            weights = np.concatenate([w.ravel() for w in own.w.values()])
            yield pd.DataFrame({"place": np.arange(len(weights)), "total": n * weights, "n": n})

    sums = docs.select("text").mapInPandas(run, "place long, total double, n long").groupBy("place").agg(F.sum("total") / F.sum("n"))
    means = np.array([r[1] for r in sorted(sums.collect())])  # a row per weight of the network
    learned = copy.deepcopy(network)
    if len(means):
        ends = np.cumsum([w.size for w in network.w.values()])
        learned.w = {k: part.reshape(w.shape) for (k, w), part in zip(network.w.items(), np.split(means, ends[:-1]))}
    return learned


def calibrate_on_all(docs: DataFrame, network: Network) -> Network:
    """``network`` with the temperature and thresholds that ``Network.calibrate`` would set from all ``docs``.

    Thresholds lie on a grid of log odds, at most one step below.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, losses, texts = [], np.zeros(len(HEATS)), batch["text"].tolist()
            for first in range(0, len(texts), STEP_TEXTS):
                row, starts, kinds = labelled_row(texts[first : first + STEP_TEXTS])
                z, secret = shared.value.scan_outputs(row, starts), np.flatnonzero(kinds)
                for i, heat in enumerate(HEATS):
                    p = _softmax(z / heat)[np.arange(len(kinds)), kinds]
                    losses[i] -= np.log(p + 1e-9).sum()
                    own = np.clip(p[secret], 1e-12, 1 - 1e-12)
                    steps = np.floor(GRID * np.log(own / (1 - own))).astype(int)
                    rows += [(heat, k, step, 1, 0.0) for k, step in zip(kinds[secret], steps)]
            rows += [(heat, 0, 0, 0, loss) for heat, loss in zip(HEATS, losses)]
            yield pd.DataFrame(rows, columns=["heat", "kind", "step", "n", "loss"])

    found = docs.select("text").mapInPandas(run, "heat double, kind int, step int, n long, loss double")
    counts = found.groupBy("heat", "kind", "step").agg(F.sum("n").alias("n"), F.sum("loss").alias("loss")).toPandas()
    calibrated = copy.deepcopy(network)
    calibrated.thresholds = np.full(len(KINDS), 1.1)  # a kind never seen is never added
    if len(counts):
        calibrated.heat = float(counts[counts["kind"] == 0].sort_values(["loss", "heat"])["heat"].iloc[0])
        for k, own in counts[(counts["heat"] == calibrated.heat) & (counts["kind"] > 0)].sort_values("step").groupby("kind"):
            lowest = own["step"][own["n"].cumsum() > int((1 - RECALL) * own["n"].sum())].iloc[0]
            calibrated.thresholds[k - 1] = (1 - 1e-9) / (1 + np.exp(-lowest / GRID))
    return calibrated


def train_network(texts: list[str]) -> Network | None:
    """A calibrated network trained on ``texts``; None if they hold no secret or nothing else."""
    fit, held = labelled_candidates([t for i, t in enumerate(texts) if i % 4]), labelled_candidates(texts[::4])
    if len(np.unique(fit.kinds)) < 2 or not len(held.kinds):
        return None
    network = Network()
    network.train(fit.x, fit.kinds)
    network.calibrate(held.x, held.kinds)
    return network


def learn_network(docs: DataFrame) -> Network | None:
    """A network that learned from all of ``docs``; None if they hold no secret or nothing else."""
    first = train_network(snippets(docs, _ANY_SECRET, SAMPLE_DOCS) + snippets(docs, "[0-9]", SAMPLE_DOCS))
    if first is None:
        return None
    texts, held = docs.where("text is not null"), fold(F.col("doc_id"), FOLDS) == 0
    return calibrate_on_all(texts.where(held), learn_from_all(texts.where(~held), first))


def score_candidates(text: str, found: np.ndarray, network: Network) -> np.ndarray:
    """The highest probability of every kind (0: none) over the windows of each candidate."""
    starts, firsts = all_windows(found)
    return np.maximum.reduceat(network.scan(padded_classes(text), BEFORE + starts), firsts)


def find_secrets(texts: list[str | None], network: Network | None) -> list[tuple[list[Span], list[Span]]]:
    """(spans by pattern, all spans) of each text, both by place, then kind. A null text has none."""
    results = []
    for text in texts:
        base = pattern_spans(text or "")
        found = candidates(text or "" if network else "")
        if base:
            found = found[[not overlaps(Span("", *c), base) for c in found.tolist()]]
        extra: list[Span] = []
        if len(found):
            p = score_candidates(text, found, network)
            extra = [Span(KINDS[k], *found[i].tolist()) for i, k in np.argwhere(network.passed(p))]
        results.append((base, sorted(base + extra, key=lambda s: (s.start, KINDS.index(s.kind)))))
    return results


def scan_secrets(docs: DataFrame, network: Network | None) -> DataFrame:
    """One row per row of ``docs``: doc_id, a count per kind and digest of the pattern spans, and all spans."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, (base, spans) in zip(batch["doc_id"], find_secrets(batch["text"].tolist(), shared.value)):
                rows.append((doc, *[sum(s.kind == k for s in base) for k in KINDS], digest(base), written(spans)))
            yield pd.DataFrame(rows, columns=["doc_id", *[f"n_{k}" for k in KINDS], "base_sha256", "spans"])

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id long, {counts}, base_sha256 string, spans string")


def run_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the pattern matches, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_secrets(docs, learn_network(docs))
