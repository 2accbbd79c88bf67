"""Token counts of whole texts by a tokenizer compiled to a finite-state transducer.

A byte-pair tokenizer merges the best pair of pieces again and again, which looks like a task for the
whole text at once. But a text is cut as the tokenizer cuts it exactly if each two neighbouring tokens are
what it makes of their joined text. So the last token of a text up to some character follows from the
last tokens at the places before, as far back as a piece can reach, and these places are the states of
a deterministic transducer. Each transition carries the number of tokens that its character adds, which
is negative where a merge makes fewer. States and transitions are compiled when a text first needs them.

Texts are read in chunks that start where no piece reaches across, such as at the space before a word.
There every state leads on in the same way, so a chunk's map of states is one exit and one count, and
the maps of a text's chunks compose by adding counts. Maps of short chunks are kept.
"""

from __future__ import annotations

import gc
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.common import read_table

#: How the tokenizer writes a space.
SPACE = "▁"

#: Tokens that a model can take at once.
CONTEXT = 4096

#: Ways to cut a text, the finest first: letters or other characters with the spaces before them and single
#: digits; words; no cuts. The first that cuts no piece is taken.
CHUNKS = [
    rf"{SPACE}*[^\W\d_²]+|{SPACE}*(?:[^\w{SPACE}]|[_²])+|{SPACE}+|\d",
    rf"{SPACE}*[^{SPACE}]+|{SPACE}+",
    r"(?s).+",
]

#: Chunks of up to so many characters are remembered, and how many of them.
SHORT_CHUNK, MAX_CHUNKS = 40, 250_000

#: States after which the transducer is compiled anew, to bound its memory.
MAX_STATES = 150_000


def read_pieces(path: str) -> dict[str, float]:
    """Text and score of each piece of the byte-pair model file at ``path``.

    Only models that leave texts as they are, but for a space in front, and that write unknown characters
    as bytes can be compiled.
    """
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    rules, kinds = model.normalizer_spec, model.SentencePiece
    plain = not rules.precompiled_charsmap and rules.add_dummy_prefix and rules.escape_whitespaces
    special = {kinds.USER_DEFINED, kinds.UNUSED} & {p.type for p in model.pieces}
    if not plain or rules.remove_extra_whitespaces or special or not model.trainer_spec.byte_fallback or model.trainer_spec.model_type != 2:
        raise ValueError(f"{path} is no byte-pair model with byte fallback and unchanged texts")
    return {p.piece: p.score for p in model.pieces if p.type == kinds.NORMAL}


class State(dict):
    """A state, as a dict from the next character to the next state and the tokens that the character adds.

    ``end`` is the longest end of the text read so far that starts a piece. ``places`` holds for the place
    before it and each one in it the last token up to there and how many tokens fewer there are than now.
    """

    def __init__(self, counter: TokenCounter, end: str, places: tuple):
        self.counter, self.end, self.places = counter, end, places

    def __missing__(self, char: str) -> tuple[State, int]:
        self[char] = self.counter.transition(self, char)
        return self[char]


class TokenCounter(dict):
    """Counts tokens. As a dict it maps a chunk of text to its number of tokens."""

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.beginnings = {p[:n] for p in pieces for n in range(1, len(p) + 1)}
        self.joined = {p[i : i + 2] for p in pieces for i in range(len(p) - 1)}
        self.chunks = next(c for c in map(re.compile, CHUNKS) if all(len(c.findall(pair)) == 1 for pair in self.joined))
        self.fits, self.halves = lru_cache(100_000)(self._fits), lru_cache(None)(self._halves)
        self._forget_states()

    def __reduce__(self):
        return TokenCounter, (self.pieces,)  # each process compiles its own states

    def _forget_states(self):
        self.start = State(self, "", ((None, 0),))
        self.states = {("", self.start.places): self.start}

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """The two parts that the tokenizer merges last to make ``piece``; None if it never makes it.

        The best pair is merged first, the leftmost of equals.
        """
        parts = list(piece)
        while len(parts) > 2:
            merges = [(-self.pieces[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.pieces]
            if not merges:
                return None
            _, i = min(merges)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return tuple(parts)

    def _fits(self, before: str | None, token: str) -> bool:
        """Whether the tokenizer cuts the joined text of both into just these two.

        The merges that made them are undone from the last to the first. If the parts that then touch could
        merge with each other ahead of the merge undone last, they would have done so.
        """
        if len(token) > 1 and self.halves(token) is None:
            return False
        a, b = before, token
        if a is None:
            return True
        undone, rightmost = float("-inf"), False
        while True:
            across = self.pieces.get(a + b)
            if across is not None and (across > undone or rightmost and across == undone):
                return False
            if len(a) == len(b) == 1:
                return True
            rightmost = len(a) == 1 or len(b) > 1 and self.pieces[b] <= self.pieces[a]
            undone = self.pieces[b if rightmost else a]
            if rightmost:
                b = self.halves(b)[0]
            else:
                a = self.halves(a)[1]

    def transition(self, state: State, char: str) -> tuple[State, int]:
        if char not in self.pieces:
            return self.start, len(char.encode("utf-8", "surrogatepass"))  # written as bytes
        end, places = state.end + char, state.places
        start = next(i for i, (before, _) in enumerate(places) if end[i:] in self.pieces and self.fits(before, end[i:]))
        added = places[start][1] + 1
        first = next(i for i in range(len(end)) if end[i:] in self.beginnings)
        last_token, end = end[start:], end[first:]
        before, n = places[first] if first < len(places) else (last_token, added)
        if before and before[-1] + end[0] not in self.joined:
            before = None
        places = ((before, n - added), *[(t, n - added) for t, n in places[first + 1 :]], (last_token, 0))
        target = self.states.get((end, places))
        if target is None:
            target = self.states[end, places] = State(self, end, places)
        return target, added

    def __missing__(self, chunk: str) -> int:
        if len(self.states) > MAX_STATES:
            self._forget_states()
        state, total = self.start, 0
        for char in chunk:
            state, added = state[char]
            total += added
        if len(chunk) <= SHORT_CHUNK:
            if len(self) >= MAX_CHUNKS:
                self.clear()
            self[chunk] = total
        return total

    def count(self, text: str | None) -> int:
        """The number of tokens of ``text``, 0 for a null or empty one."""
        if not text:
            return 0
        return sum(map(self.__getitem__, self.chunks.findall(SPACE + text.replace(" ", SPACE))))


def token_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``docs``: UTF-8 bytes and tokens of the whole text.

    ``model_path`` is read here and its pieces are sent to the tasks. No tokens are added for the beginning
    or end of a text, and names of special tokens are ordinary text. Null and empty texts have neither
    bytes nor tokens; null and repeated ids are passed on.
    """
    # One entry per token id. A worker process keeps the counter, and with it all compiled states, for its next tasks.
    shared = docs.sparkSession.sparkContext.broadcast(TokenCounter(read_pieces(model_path)))

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = shared.value
        for texts in batches:
            gc.disable()  # states are no garbage, and looking through all of them again and again doubles the time
            counts = pd.Series([counter.count(t) for t in texts], dtype="int64")
            gc.enable()
            yield counts

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", n_bytes.alias("n_bytes"), n_tokens("text").alias("n_tokens"))


def run_token_counts(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Token counts of all documents, and whether they exceed the context of a model.

    The default model is ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = token_counts(read_table(spark, data_dir, "documents"), path)
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT)
