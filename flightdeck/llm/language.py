"""Language of a text by cross-parsing against sample text of every language.

A suffix automaton of a language's sample holds all of its substrings. Reading a text through it
cuts the text into the longest phrases that the sample also has. Text of the same language needs
few phrases; phrases times the bits to name a place in the sample, per character, estimate the
cross entropy, and the language with the lowest estimate wins.

The automata are compiled into one table of next states, so that many pieces of text, each against
every language, advance by one character per array operation.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.llm.common import fold, read_table

#: Characters of sample text per language, and the documents they are taken from, at most.
SAMPLE_CHARS, SAMPLE_DOCS = 20_000, 40

#: Texts are parsed in pieces of so many characters; each starts a new phrase.
PIECE = 512

#: Characters that are parsed at once.
BLOCK_CHARS = 1 << 21

UNKNOWN = "und"
GAP, OTHER = 1, 2
_CUT = np.int32(1 << 30)


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``symbols``; state 0 starts."""
    moves, link, longest, last = [{}], [-1], [0], 0
    for symbol in symbols:
        state = len(moves)
        moves.append({})
        link.append(0)
        longest.append(longest[last] + 1)
        p = last
        while p >= 0 and symbol not in moves[p]:
            moves[p][symbol] = state
            p = link[p]
        if p >= 0:
            q = moves[p][symbol]
            if longest[q] == longest[p] + 1:
                link[state] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                link.append(link[q])
                longest.append(longest[p] + 1)
                while p >= 0 and moves[p].get(symbol) == q:
                    moves[p][symbol] = copy
                    p = link[p]
                link[q] = link[state] = copy
        last = state
    return moves


def read_symbols(text: str, symbols: np.ndarray) -> np.ndarray:
    """The letters of ``text`` without regard to case, with one GAP for whatever stands between words."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    found = symbols[np.minimum(codes, len(symbols) - 1)]
    gap = found == GAP
    gap[1:] &= gap[:-1].copy()
    gap[:1] = False
    return found[~gap]


@dataclass
class LanguageModel:
    names: list[str]
    symbols: np.ndarray  # code point to symbol; 0 pads, GAP is no letter, OTHER is a letter that no sample has
    moves: np.ndarray  # state + symbol to next state, with the bit _CUT where a phrase ends
    starts: np.ndarray
    bits: np.ndarray  # to name a place in each sample

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """(language, score) per text; the score compares the two best estimates: 0.5 is a tie."""
        found = [(UNKNOWN, 0.0)] * len(texts)
        use = [i for i, t in enumerate(texts) if self.names and t and any(map(str.isalpha, t))]
        while use:
            block, chars = [], 0
            while use and (not block or chars + len(texts[use[-1]]) <= BLOCK_CHARS):
                block.append(use.pop())
                chars += len(texts[block[-1]])
            rates = self.phrases([texts[i] for i in block]) * self.bits[:, None]
            order = np.argsort(rates, axis=0, kind="stable")
            for k, i in enumerate(block):
                best, second = rates[order[0, k], k], rates[order[min(1, len(rates) - 1), k], k]
                found[i] = (self.names[order[0, k]], float(second / (best + second)) if len(rates) > 1 else 1.0)
        return found

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases of each text (columns) by each language (rows)."""
        read = [read_symbols(t, self.symbols) for t in texts]
        pieces = [-(-len(r) // PIECE) for r in read]
        first = np.concatenate(([0], np.cumsum(pieces)))
        flat = np.zeros(first[-1] * PIECE, np.uint8)
        for symbols, at in zip(read, first * PIECE):
            flat[at : at + len(symbols)] = symbols
        steps = np.ascontiguousarray(flat.reshape(-1, PIECE).T)
        state = np.repeat(self.starts[:, None], first[-1], axis=1)
        cuts = np.ones(state.shape, np.int32)
        for symbols in steps:
            state = self.moves[state + symbols]
            cuts += state >> 30
            state &= _CUT - 1
        return np.add.reduceat(cuts, first[:-1], axis=1)


def learn_languages(samples: dict[str, str]) -> LanguageModel:
    """The model for sample texts by language name."""
    names = sorted(samples)
    counts = Counter(c for text in samples.values() for c in text.lower() if c.isalpha() and ord(c) < 65_535)
    letters = sorted(counts, key=lambda c: (-counts[c], c))[:250]
    symbols = np.array([OTHER if chr(code).isalpha() else GAP for code in range(65_536)], np.uint8)
    for number, letter in enumerate(letters, OTHER + 1):
        for c in {letter, letter.upper()}:
            if len(c) == 1 and ord(c) < 65_535:
                symbols[ord(c)] = number
    width = len(letters) + OTHER + 1
    tables, starts, size = [], [], 0
    for name in names:
        moves = suffix_automaton(read_symbols(samples[name], symbols).tolist())
        table = np.full((len(moves), width), size | _CUT, np.int32)
        for symbol, state in moves[0].items():
            table[:, symbol] = size + state * width | _CUT
        for state, nexts in enumerate(moves):
            for symbol, target in nexts.items():
                table[state, symbol] = size + target * width
        table[:, 0] = size  # padding ends no phrase
        tables.append(table.ravel())
        starts.append(size)
        size += table.size
    bits = np.log2([max(2, len(samples[n])) for n in names]) if names else np.empty(0)
    return LanguageModel(names, symbols, np.concatenate(tables) if tables else np.empty(0, np.int32), np.array(starts, np.int32), bits)


def sample_languages(docs: DataFrame) -> dict[str, str]:
    """Up to SAMPLE_CHARS characters per ``lang``, from up to SAMPLE_DOCS documents chosen by a hash of the id."""
    rows = docs.where("lang is not null and n_text > 0")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = rows.select("lang", "doc_id", place.alias("place")).where(F.col("place") <= SAMPLE_DOCS)
    texts = docs.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
    found = texts.select("lang", "doc_id", F.substring("text", 1, SAMPLE_CHARS).alias("text")).collect()
    samples: dict[str, str] = {}
    for row in sorted((r for r in found if r["lang"] is not None and r["text"]), key=lambda r: r["doc_id"]):
        samples[row["lang"]] = (samples.get(row["lang"], "") + "\n" + row["text"])[:SAMPLE_CHARS]
    return samples


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs``; null texts and texts without a letter are ``und``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = shared.value.predict(batch["text"].tolist())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, lang_pred string, score double")


def run_language_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) of all documents; the held-out quarter is never learned from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 4) == 2
    known = docs.where(~held_out).withColumn("n_text", F.length("text"))
    found = predict_languages(docs, learn_languages(sample_languages(known)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
