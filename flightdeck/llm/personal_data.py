"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Patterns find the well-formed cases. A small character network, trained on what the patterns label
in a sample of the same documents, finds others, such as phone numbers without a country code. It
reads a window of text in both directions with a long short-term memory and scores how well each
character fits each tag; transitions between tags, learned as a conditional random field, turn the
scores into spans. Long stretches are read in overlapping windows whose scores are averaged, and
the best sequence of tags is found once for the whole stretch. All four kinds hold a digit or an
``@``, so only the surroundings of those characters need reading.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from flightdeck.llm.common import read_table
from flightdeck.llm.spans import N_CLASSES, Span, character_classes, digest, overlaps, snippets, written

KINDS = ["email", "ip", "card", "phone"]
#: Tag 0 is outside; each kind has one tag for its first character and one for the others.
N_TAGS = 1 + 2 * len(KINDS)

#: Documents that the network is trained on, at most.
SAMPLE_DOCS = 400

#: Length of a window, distance between windows (half a window), and what is read around a digit or ``@``.
WINDOW, STEP, CONTEXT = 48, 24, 20
HIDDEN = 12

#: Characters of a stretch (a multiple of STEP), and windows that are read at once.
LONGEST, BLOCK_WINDOWS = 833 * STEP, 4096

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_ANCHOR = re.compile(r"[0-9@][^\s]*")

#: What a span that the network adds must hold: (characters, fewest, most).
NEEDS = {"email": ("@", 1, 1), "ip": (".", 3, 3), "card": ("0123456789", 13, 19), "phone": ("0123456789", 7, 15)}


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data by kind, then place; leftmost matches of a kind do not overlap."""
    spans, end = [], 0
    for match in _DOMAIN.finditer(text) if "@" in text else ():
        start = match.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            end = match.end()
            spans.append(Span("email", start, end))
    if not _DIGIT.search(text):
        return spans
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
            spans.append(Span("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = re.sub("[ -]", "", match[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(Span("card", *match.span()))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(c.isdigit() for c in match[0]) <= 15:
            spans.append(Span("phone", *match.span()))
    return spans


def tags_of(length: int, spans: list[Span]) -> np.ndarray:
    tags = np.zeros(length, np.int64)
    for span in spans:
        inside = slice(max(0, span.start), max(0, span.end))
        if not tags[inside].any():
            tags[inside] = 2 + 2 * KINDS.index(span.kind)
            tags[span.start] -= 1
    return tags


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + np.squeeze(top, axis)


class Tagger:
    """The network's weights; all windows are arrays of time x window."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        small = lambda *shape: rng.normal(0, 0.2, shape)
        self.w = {"emit": small(2 * HIDDEN, N_TAGS), "bias": np.zeros(N_TAGS), "move": np.zeros((N_TAGS, N_TAGS))}
        for way in ("ahead", "back"):
            self.w[f"{way}_in"], self.w[f"{way}_state"] = small(N_CLASSES, 4 * HIDDEN), small(HIDDEN, 4 * HIDDEN)

    def _read(self, way: str, x: np.ndarray) -> list[tuple]:
        """(gates, cell, squashed cell, output) for each step."""
        steps, cell = [], np.zeros((x.shape[1], HIDDEN))
        out = cell
        for classes in x:
            z = self.w[f"{way}_in"][classes] + out @ self.w[f"{way}_state"]
            gates = _sigmoid(z)
            gates[:, 3 * HIDDEN :] = np.tanh(z[:, 3 * HIDDEN :])
            keep, add, show, new = np.split(gates, 4, axis=1)
            cell = keep * cell + add * new
            squashed = np.tanh(cell)
            out = show * squashed
            steps.append((gates, cell, squashed, out))
        return steps

    def scores(self, x: np.ndarray) -> np.ndarray:
        """How well every character fits every tag (time x window x tag)."""
        ahead = np.stack([s[3] for s in self._read("ahead", x)])
        back = np.stack([s[3] for s in self._read("back", x[::-1])])[::-1]
        return np.concatenate((ahead, back), axis=2) @ self.w["emit"] + self.w["bias"]

    def _gradient(self, x: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Of the negative log likelihood of ``tags``, averaged over windows."""
        runs = {"ahead": self._read("ahead", x), "back": self._read("back", x[::-1])}
        outs = np.concatenate((np.stack([s[3] for s in runs["ahead"]]), np.stack([s[3] for s in runs["back"]])[::-1]), axis=2)
        emit, move = outs @ self.w["emit"] + self.w["bias"], self.w["move"]
        before, after = np.empty_like(emit), np.zeros_like(emit)
        before[0] = emit[0]
        for t in range(1, len(x)):
            before[t] = emit[t] + _log_sum(before[t - 1][:, :, None] + move, 1)
        for t in range(len(x) - 2, -1, -1):
            after[t] = _log_sum(move + (emit[t + 1] + after[t + 1])[:, None, :], 2)
        total = _log_sum(before[-1], 1)
        error = np.exp(before + after - total[:, None])
        error -= np.eye(N_TAGS)[tags]
        pairs = np.exp(before[:-1, :, :, None] + move + (emit[1:] + after[1:])[:, :, None, :] - total[:, None, None]).sum(axis=(0, 1))
        np.subtract.at(pairs, (tags[:-1].ravel(), tags[1:].ravel()), 1)
        grad = {"move": pairs, "bias": error.sum(axis=(0, 1)), "emit": np.einsum("twh,twk->hk", outs, error)}
        down = error @ self.w["emit"].T
        for way, part in (("ahead", down[:, :, :HIDDEN]), ("back", down[::-1, :, HIDDEN:])):
            grad |= self._read_gradient(way, x if way == "ahead" else x[::-1], runs[way], part)
        return {k: g / x.shape[1] for k, g in grad.items()}

    def _read_gradient(self, way: str, x: np.ndarray, steps: list[tuple], down: np.ndarray) -> dict[str, np.ndarray]:
        on_in, on_state = np.zeros_like(self.w[f"{way}_in"]), np.zeros_like(self.w[f"{way}_state"])
        on_out, on_cell = np.zeros((x.shape[1], HIDDEN)), np.zeros((x.shape[1], HIDDEN))
        for t in range(len(x) - 1, -1, -1):
            gates, _, squashed, _ = steps[t]
            last_cell, last_out = (steps[t - 1][1], steps[t - 1][3]) if t else (np.zeros_like(on_cell), np.zeros_like(on_out))
            keep, add, show, new = np.split(gates, 4, axis=1)
            on_out = on_out + down[t]
            on_cell = on_cell + on_out * show * (1 - squashed**2)
            on_z = np.concatenate((
                on_cell * last_cell * keep * (1 - keep), on_cell * new * add * (1 - add),
                on_out * squashed * show * (1 - show), on_cell * add * (1 - new**2)), axis=1)
            np.add.at(on_in, x[t], on_z)
            on_state += last_out.T @ on_z
            on_out, on_cell = on_z @ self.w[f"{way}_state"].T, on_cell * keep
        return {f"{way}_in": on_in, f"{way}_state": on_state}

    def train(self, x: np.ndarray, tags: np.ndarray, steps: int = 320, batch: int = 32, rate: float = 0.02) -> None:
        """Adam over random batches of the windows ``x`` with their ``tags``."""
        rng = np.random.default_rng(11)
        mean = {k: np.zeros_like(v) for k, v in self.w.items()}
        square = {k: np.zeros_like(v) for k, v in self.w.items()}
        for step in range(1, steps + 1):
            chosen = rng.integers(0, x.shape[1], batch)
            for k, g in self._gradient(x[:, chosen], tags[:, chosen]).items():
                g = np.clip(g, -5, 5)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g**2
                self.w[k] -= rate * (1 - 0.9 * step / steps) * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)

    def best_tags(self, pieces: Iterable[np.ndarray]) -> np.ndarray:
        """The most likely sequence of tags for a stretch, whose scores (time x tag) come in one or more pieces."""
        best, came = None, []
        for scores in pieces:
            came.append(np.zeros(scores.shape, np.int8))
            for t, row in enumerate(scores):
                if best is None:
                    best = row
                    continue
                options = best[:, None] + self.w["move"]
                came[-1][t] = options.argmax(axis=0)
                best = options.max(axis=0) + row
        tags = [int(best.argmax())]
        for piece in reversed(came):
            for last in piece[::-1]:
                tags.append(int(last[tags[-1]]))
        return np.array(tags[-2::-1])  # without what came before the first character

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """The spans that the network finds in each text."""
        found: list[list[Span]] = [[] for _ in texts]
        parts = [(k, start, end) for k, text in enumerate(texts) for start, end in stretches(text)]
        for k, start, end in (p for p in parts if p[2] - p[1] > LONGEST):
            found[k] += _tagged(self.best_tags(self._pieces(texts[k][start:end])), start)
        parts = [p for p in parts if p[2] - p[1] <= LONGEST]
        while parts:
            block, windows = [], 0
            while parts and windows < BLOCK_WINDOWS:
                block.append(parts.pop())
                windows += (block[-1][2] - block[-1][1]) // STEP + 1
            for (k, start, _), scores in zip(block, self._averages([texts[k][a:b] for k, a, b in block])):
                found[k] += _tagged(self.best_tags([scores]), start)
        return found

    def _pieces(self, stretch: str) -> Iterator[np.ndarray]:
        """``_averages`` of a long stretch, piece by piece. Neighbours share the windows that cover a cut."""
        for start in range(0, len(stretch), LONGEST):
            first = max(0, start - STEP)
            yield self._averages([stretch[first : start + LONGEST + STEP]])[0][start - first : start - first + LONGEST]

    def _averages(self, parts: list[str]) -> list[np.ndarray]:
        """The average scores (time x tag) of the windows that cover a character, for each stretch."""
        windows = [-(-max(1, len(p) - STEP) // STEP) for p in parts]
        first = np.concatenate(([0], np.cumsum([(n + 1) * STEP for n in windows])))
        classes = np.zeros(first[-1], np.int64)
        for part, at in zip(parts, first):
            classes[at : at + len(part)] = character_classes(part)
        starts = np.concatenate([at + STEP * np.arange(n) for at, n in zip(first, windows)])
        places = starts + np.arange(WINDOW)[:, None]
        scores = self.scores(classes[places])
        total = np.zeros((len(classes), N_TAGS))
        for half in (slice(0, STEP), slice(STEP, WINDOW)):  # within a half no two windows meet
            total[places[half]] += scores[half]
        times = np.bincount(places.ravel(), minlength=len(classes))[:, None]
        return [total[at : at + len(p)] / times[at : at + len(p)] for p, at in zip(parts, first)]


def _tagged(tags: np.ndarray, start: int) -> list[Span]:
    edges = np.flatnonzero(np.diff((tags + 1) // 2, prepend=0, append=0) | np.append((tags % 2 == 1), False))
    return [Span(KINDS[(tags[a] - 1) // 2], start + int(a), start + int(b)) for a, b in zip(edges, edges[1:]) if tags[a]]


def stretches(text: str) -> list[tuple[int, int]]:
    """The parts of ``text`` within CONTEXT characters of a digit or ``@``, joined where they meet."""
    parts: list[tuple[int, int]] = []
    for match in _ANCHOR.finditer(text):
        start, end = max(0, match.start() - CONTEXT), min(len(text), match.end() + CONTEXT)
        if parts and start <= parts[-1][1]:
            parts[-1] = (parts[-1][0], max(end, parts[-1][1]))
        else:
            parts.append((start, end))
    return parts


def find_personal_data(texts: list[str | None], tagger: Tagger | None) -> list[tuple[list[Span], list[Span]]]:
    """(spans by pattern, all spans) of each text, both by kind, then place. A null text has none.

    The network adds a span only where no pattern matched and if it holds what its kind needs.
    """
    texts = [t or "" for t in texts]
    found = []
    for text, extra in zip(texts, tagger.spans(texts) if tagger else [[]] * len(texts)):
        base = pattern_spans(text)
        added = []
        for span in extra:
            characters, least, most = NEEDS[span.kind]
            held = "".join(c for c in text[span.start : span.end] if c in characters)
            valid = least <= len(held) <= most and (span.kind != "card" or passes_luhn(held))
            if valid and not overlaps(span, base):
                added.append(span)
        found.append((base, sorted(base + added, key=lambda s: (KINDS.index(s.kind), s.start))))
    return found


def training_texts(texts: list[str]) -> list[tuple[str, list[Span]]]:
    """Texts with their labelled spans, and a copy of each phone number's text without the country code."""
    labelled = []
    for text in texts:
        spans = pattern_spans(text)
        labelled.append((text, spans))
        for span in (s for s in spans if s.kind == "phone"):
            code = re.match(r"\+[0-9]+[ .-]", text[span.start : span.end])
            if code:
                short = text[: span.start] + text[span.start + code.end() :]
                others = [s for s in pattern_spans(short) if not overlaps(s, [span])]
                labelled.append((short, [Span("phone", span.start, span.end - code.end()), *others]))
    return labelled


def train_tagger(texts: list[str]) -> Tagger | None:
    """A network trained on ``texts``; None if they hold no digit or ``@`` to learn from."""
    windows, tags = [], []
    for text, spans in training_texts(texts):
        classes, marks = character_classes(text), tags_of(len(text), spans)
        for start, end in stretches(text):
            for at in range(start, max(start + 1, end - STEP), STEP):
                size = min(WINDOW, end - at)
                windows.append(np.pad(classes[at : at + size], (0, WINDOW - size)))
                tags.append(np.pad(marks[at : at + size], (0, WINDOW - size)))
    if not windows:
        return None
    tagger = Tagger()
    tagger.train(np.array(windows).T, np.array(tags).T)
    return tagger


def scan_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """One row per row of ``docs``: doc_id, a count per kind and digest of the pattern spans, and all spans."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, (base, spans) in zip(batch["doc_id"], find_personal_data(batch["text"].tolist(), shared.value)):
                rows.append((doc, *[sum(s.kind == k for s in base) for k in KINDS], digest(base), written(spans)))
            yield pd.DataFrame(rows, columns=["doc_id", *[f"n_{k}" for k in KINDS], "base_sha256", "spans"])

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id long, {counts}, base_sha256 string, spans string")


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the pattern matches, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_personal_data(docs, train_tagger(snippets(docs, "[0-9@]", SAMPLE_DOCS)))
