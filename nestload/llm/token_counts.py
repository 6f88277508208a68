"""Token counts of texts and of all their prefixes.

The byte-pair encoding of a prefix ends in exactly one token: the one that stays
apart from the last token of what comes before it.  So the count of every prefix
follows from that of a shorter one, and one pass over a text gives them all.  They
are stored as steps, one small number a character, whose running sum is the count
of tokens up to there.  How much of a text fits a budget, or what a cut costs, is
then read from the steps without encoding anything again.

Vocabularies are byte-pair models of sentencepiece that leave texts as they are and
write unknown characters as bytes.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space in the pieces of a vocabulary
MEMO_WORDS = 1 << 19
MEMO_LENGTH = 64
MEMO_PAIRS = 1 << 20
NEVER = float("-inf")


def default_vocabulary() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def load_pieces(path: str) -> dict[str, float]:
    """The pieces that merging can reach, with their scores; the best score merges first."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    pieces = {model.id_to_piece(i): model.get_score(i) for i in plain}
    if not any(map(model.is_byte, ids)) or model.normalize(" ﬁ  e ") != f"{SPACE}{SPACE}ﬁ{SPACE}{SPACE}e{SPACE}":
        raise ValueError("the vocabulary changes texts or has no bytes for unknown characters")
    if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
        raise ValueError("the vocabulary has pieces that reach over a space into the next word")
    return pieces


class Words(dict):
    """The steps of words, worked out when first asked for and then remembered.

    A word takes the spaces before it along.  Characters that no longer piece
    holds are words of their own, as nothing merges with them.
    """

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        merging = set("".join(p for p in pieces if len(p) > 1))
        letters = re.escape("".join(sorted(merging - {SPACE})))
        self.pattern = re.compile(f"{SPACE}*[{letters}]+|{SPACE}+|[^{SPACE}{letters}]")
        self.tokens = ["", *sorted(merging | set(pieces))]
        self.matches = ahocorasick.Automaton()
        for number, token in enumerate(self.tokens[1:], 1):
            self.matches.add_word(token, (number, len(token), 1 if token in pieces else len(token.encode())))
        self.matches.make_automaton()
        self.pairs: dict[int, bool] = {}
        self.edges: dict[int, tuple[list[tuple[float, str]], list[tuple[float, str]]]] = {}

    def __missing__(self, word: str) -> bytes:
        counts, last, pairs = [0] * (len(word) + 1), [0] * (len(word) + 1), self.pairs
        for end, (token, length, size) in self.matches.iter(word):
            if last[end + 1]:
                continue
            start = end + 1 - length
            pair = last[start] << 32 | token
            apart = pairs.get(pair)
            if apart is None:
                apart = self._apart(pair)
            if apart:
                counts[end + 1], last[end + 1] = counts[start] + size, token
        if len(word) == 1 and not last[1]:
            counts[1] = len(word.encode())
        steps = array("b", map(sub, counts[1:], counts)).tobytes()
        if len(word) <= MEMO_LENGTH:
            if len(self) >= MEMO_WORDS:
                self.clear()
            self[word] = steps
        return steps

    def _apart(self, pair: int) -> bool:
        """Whether two tokens, written together, are encoded as these two.

        They are unless a merge over the border comes first: the tokens beside the
        border grow as both sides merge, and of equal scores the leftmost merges first.
        """
        left, right = pair >> 32, pair & 0xFFFFFFFF
        first = self._edges(right)[0]
        known = first[-1][1] == self.tokens[right]
        if known and left:
            known = self._never_joined(self._edges(left)[1], first)
        if len(self.pairs) >= MEMO_PAIRS:
            self.pairs.clear()
        self.pairs[pair] = known
        return known

    def _never_joined(self, before: list[tuple[float, str]], after: list[tuple[float, str]]) -> bool:
        i = j = 0
        while True:
            over = self.pieces.get(before[i][1] + after[j][1], NEVER)
            next_before = before[i + 1][0] if i + 1 < len(before) else NEVER
            next_after = after[j + 1][0] if j + 1 < len(after) else NEVER
            if over > next_before and over >= next_after:
                return False
            if next_before == next_after == NEVER:
                return True
            if next_before >= next_after:
                i += 1
            else:
                j += 1

    def _edges(self, token: int) -> tuple[list[tuple[float, str]], list[tuple[float, str]]]:
        """What stands first and last in a token as it merges, each with the score that formed it."""
        known = self.edges.get(token)
        if known is None:
            parts = list(self.tokens[token])
            first, last = [(0.0, parts[0])], [(0.0, parts[-1])]
            while True:
                joined = [(-self.pieces[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.pieces]
                if not joined:
                    break
                score, at = min(joined)
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
                if at == 0:
                    first.append((-score, parts[0]))
                if at == len(parts) - 1:
                    last.append((-score, parts[-1]))
            known = self.edges[token] = first, last
        return known

    def steps(self, text: str) -> np.ndarray:
        """For every character, by how much the count of tokens changes once it is added."""
        # Encoding puts a space before the text; its count belongs to the first character.
        words = self.pattern.findall(SPACE + text.replace(" ", SPACE))
        steps = np.frombuffer(b"".join(map(self.__getitem__, words)), dtype=np.int8)
        if len(steps) == 1:
            return steps[:0]
        return np.concatenate([[steps[0] + steps[1]], steps[2:]], dtype=np.int8)


def count_tokens(docs: DataFrame, key: str = "doc_id", vocabulary: str | None = None, with_steps: bool = True) -> DataFrame:
    """(key, n_tokens, token_steps) of every row's whole ``text``; the steps can be left out.

    A null text counts as empty: no tokens, no steps.  Rows that repeat and null
    keys stay as they are, and no other column is read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Words(load_pieces(vocabulary or default_vocabulary())))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value  # stays in the worker, with the words it remembers
        for batch in batches:
            totals, stored = [], []
            for text in batch.column(1):
                steps = words.steps(text.as_py() or "")
                totals.append(int(steps.sum(dtype=np.int64)))
                if with_steps:
                    stored.append(steps)
            columns = {key: batch.column(0), "n_tokens": pa.array(totals, pa.int64())}
            if with_steps:
                columns["token_steps"] = pa.array(stored, pa.list_(pa.int8()))
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, n_tokens long" + (", token_steps array<tinyint>" if with_steps else "")
    return docs.select(key, "text").mapInArrow(count, schema)


def tokens_of_prefix(steps: Column | str, n_chars: Column | int) -> Column:
    """How many tokens the first ``n_chars`` characters of a text have on their own."""
    steps = F.col(steps) if isinstance(steps, str) else steps
    return F.aggregate(F.slice(steps, 1, n_chars), F.lit(0).cast("long"), lambda total, step: total + step)


def longest_prefix(steps: Column | str, budget: Column | int) -> Column:
    """How many characters of a text can be kept so that they have at most ``budget`` tokens.

    A longer prefix can have fewer tokens than a shorter one; the longest that fits counts.
    """
    steps = F.col(steps) if isinstance(steps, str) else steps
    budget = budget if isinstance(budget, Column) else F.lit(budget)
    start = F.struct(F.lit(0).alias("at"), F.lit(0).cast("long").alias("tokens"), F.lit(0).alias("fits"))

    def read(seen: Column, step: Column) -> Column:
        at, tokens = seen["at"] + 1, seen["tokens"] + step
        return F.struct(at.alias("at"), tokens.alias("tokens"), F.when(tokens <= budget, at).otherwise(seen["fits"]).alias("fits"))

    return F.aggregate(steps, start, read, lambda seen: seen["fits"])
