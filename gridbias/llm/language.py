"""Language identification by unigram models of word pieces.

The pieces are a fixed public vocabulary.  Each language has its own piece probabilities, and the
probability of a word sums over all ways to cut it into pieces.  That sum comes from the forward
algorithm, and with the backward pass it also gives the expected piece counts from which the
probabilities are learned.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Runs of letters (and of number signs that are no digits, which no language claims).
LETTERS = re.compile(r"[^\W\d_]+")
NO_LANGUAGE = "und"
#: Documents per language that the model is fitted on, and rounds of fitting.
FITTED_ON, ROUNDS = 500, 3
#: Tokens remembered by one task.
REMEMBERED = 500_000
#: Characters whose probabilities are multiplied before the logarithm is taken, and words scored at once.
LINK, TOGETHER = 60, 10_000
#: Each character's share of a product is raised by this factor, and no piece is less probable than the
#: other number, so that the product over a link stays between the least and the largest number there is.
RAISE, LEAST = 10 ** 4.5, 1e-9


def piece_vocabulary(path: str) -> list[str]:
    """Lower-case pieces of a sentencepiece model; a leading ``▁`` marks the start of a word."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size()) if not model.is_control(i) and not model.is_byte(i)}
    return sorted(p for p in pieces if p.strip("▁").isalpha() or p == "▁")


class Lattice(NamedTuple):
    """All places where a piece fits into some words.

    The words stand one after the other with one place more than they have characters, so that
    every border between characters has a number.  Pieces are sorted by how far into the word
    they end; ``levels`` holds where each such group begins.
    """

    first: np.ndarray
    last: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    levels: np.ndarray


def links(word: str) -> list[str]:
    """A word with its start mark, cut into stretches of at most ``LINK`` characters."""
    word = "▁" + word
    return [word[at:at + LINK] for at in range(0, len(word), LINK)]


class PieceModel:
    """Piece probabilities of several languages, one column for each."""

    def __init__(self, languages: list[str], pieces: list[str]):
        self.languages = languages
        self.index = {p: i for i, p in enumerate(pieces)}
        self.probability = np.full((len(pieces) + 1, len(languages)), 1 / (len(pieces) + 1))  # the last: any other character
        alphabet = sorted(set("".join(pieces)))
        self.codes = np.zeros(max(map(ord, alphabet), default=0) + 2, np.int64)  # 0: in no piece, as is all beyond the last
        self.codes[[ord(c) for c in alphabet]] = np.arange(len(alphabet)) + 1
        nodes = {"": 0}
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        steps = sorted((nodes[p[:-1]] * (len(alphabet) + 1) + int(self.codes[ord(p[-1])]), node, self.index.get(p, -1))
                       for p, node in nodes.items() if p)
        self.steps = np.array([*steps, (2 ** 62, 0, -1)], np.int64).T.copy()
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.scores = np.zeros((1024, len(self.languages)))

    def lattice(self, words: list[str]) -> Lattice:
        """Walk the prefix tree of the pieces from all places of all words at once."""
        letters = np.frombuffer(("\n".join(words) + "\n").encode("utf-32-le", "surrogatepass"), "<u4")
        codes = self.codes[np.minimum(letters, len(self.codes) - 1)]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        last = np.cumsum(sizes + 1) - 1
        first = last - sizes
        codes[last] = 0  # no piece goes beyond its word
        inside = np.ones(len(codes), bool)
        inside[last] = False
        start = np.flatnonzero(inside)
        node, length, found = np.zeros(len(start), np.int64), 0, []
        keys, child, number = self.steps
        width = int(self.codes.max()) + 1
        while len(start):
            key = node * width + codes[start + length]
            at = np.searchsorted(keys, key)
            fits = (keys[at] == key) & (codes[start + length] > 0)
            piece = np.where(fits, number[at], -1)
            length += 1
            if length == 1:
                piece[piece < 0] = len(self.index)
            whole = piece >= 0
            found.append((start[whole], start[whole] + length, piece[whole]))
            start, node = start[fits], child[at[fits]]
        start, end, piece = map(np.concatenate, zip(*found))
        depth = end - np.repeat(first, sizes + 1)[end]
        order = np.lexsort((end, depth))
        levels = np.searchsorted(depth[order], np.arange(1, sizes.max() + 2))
        return Lattice(first, last, start[order], end[order], piece[order], levels)

    def chance(self, cuts: Lattice, language: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Probability of each piece, raised by its length."""
        raised = RAISE ** (cuts.end - cuts.start)
        found = self.probability[cuts.piece, language]
        return found * (raised if found.ndim == 1 else raised[:, None])

    def forward(self, cuts: Lattice, chance: np.ndarray) -> np.ndarray:
        """Raised probability of the characters before each border, summed over all ways to cut them."""
        sums = np.zeros((cuts.last[-1] + 1, *chance.shape[1:]))
        sums[cuts.first] = 1
        for begin, stop in zip(cuts.levels[:-1], cuts.levels[1:]):
            end = cuts.end[begin:stop]
            group = np.flatnonzero(np.diff(end, prepend=-1))
            sums[end[group]] = np.add.reduceat(sums[cuts.start[begin:stop]] * chance[begin:stop], group)
        return sums

    def fit(self, words: Iterable[tuple[int, str, int]], rounds: int = ROUNDS) -> None:
        """Learn from ``(language, word, count)`` by expectation maximisation."""
        words = [(language, link, count) for language, word, count in words for link in links(word)]
        parts = []
        for begin in range(0, len(words), TOGETHER):
            language, text, number = zip(*words[begin:begin + TOGETHER])
            cuts = self.lattice(text)
            owner = np.searchsorted(cuts.last, cuts.start)
            parts.append((cuts, np.array(language)[owner], np.array(number, np.float64)))
        for _ in range(rounds):
            counts = np.full(self.probability.shape, 0.01)
            for cuts, language, number in parts:
                chance = self.chance(cuts, language)
                ahead = self.forward(cuts, chance)
                behind = np.zeros(len(ahead))
                behind[cuts.last] = number / ahead[cuts.last]
                for begin, stop in zip(cuts.levels[-2::-1], cuts.levels[:0:-1]):
                    np.add.at(behind, cuts.start[begin:stop], chance[begin:stop] * behind[cuts.end[begin:stop]])
                np.add.at(counts, (cuts.piece, language), ahead[cuts.start] * chance * behind[cuts.end])
            self.probability = np.maximum(counts / counts.sum(0), LEAST)
        self.forget()

    def learn(self, tokens: set[str]) -> None:
        """Score the words of tokens that are not known yet; a token's score is the sum over its words."""
        if len(self.known) > REMEMBERED:
            self.forget()
        new = list(tokens.difference(self.known))
        for begin in range(0, len(new), TOGETHER):
            part = new[begin:begin + TOGETHER]
            owner, chain = [], []
            for i, token in enumerate(part):
                for word in [token] if token.isalpha() else LETTERS.findall(token):
                    found = links(word)
                    owner += [i] * len(found)
                    chain += found
            total = np.zeros((len(part), len(self.languages)))
            for at in range(0, len(chain), TOGETHER):
                cuts = self.lattice(chain[at:at + TOGETHER])
                logs = np.log(self.forward(cuts, self.chance(cuts))[cuts.last]) - ((cuts.last - cuts.first) * np.log(RAISE))[:, None]
                np.add.at(total, owner[at:at + TOGETHER], logs)
            while len(self.known) + len(part) > len(self.scores):
                self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
            self.scores[len(self.known):len(self.known) + len(part)] = total
            self.known.update(zip(part, range(len(self.known), len(self.known) + len(part))))

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Natural log probability of each word by language."""
        self.learn(set(words))
        return self.scores[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))]

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Most probable language of each text and its posterior probability, all languages being as likely at first."""
        found = []
        for begin in range(0, len(texts), 200):
            part = texts[begin:begin + 200]
            tokens = [t.lower().split() if self.languages and any(map(str.isalpha, t)) else [] for t in part]
            self.learn(set().union(*tokens))
            for words in tokens:
                if not words:
                    found.append((NO_LANGUAGE, 0.0))
                    continue
                total = self.scores[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))].sum(0)
                best = int(total.argmax())
                found.append((self.languages[best], float(1 / np.exp(total - total[best]).sum())))
        return found


def fit_languages(labelled: DataFrame, pieces_path: str, most: int = FITTED_ON,
                  id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> PieceModel:
    """Fit a model on about ``most`` documents of each language; rows without text or language are left out.

    The documents are chosen by a hash of their id, so the choice doesn't depend on the layout.
    """
    labelled = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")) \
        .where("text IS NOT NULL AND lang IS NOT NULL")
    numbers = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(numbers)
    model = PieceModel(languages, piece_vocabulary(pieces_path))
    if not languages:
        return model
    chosen = F.lit(False)
    for language, number in numbers.items():
        chosen |= (F.col("lang") == language) & (F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1_000_000 * most / number)
    words = F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")
    counted = labelled.where(chosen).select("lang", words).where("word <> ''").groupBy("lang", "word").count()
    model.fit([(languages.index(r["lang"]), r["word"], r["count"]) for r in counted.toLocalIterator()])
    return model


def has_letter(text: Column) -> Column:
    """True for texts that ``language_of`` can find a language for; it needs no model."""
    @F.arrow_udf("boolean")
    def look(texts: pa.Array) -> pa.Array:
        return pa.array([any(map(str.isalpha, t or "")) for t in texts.to_pylist()], pa.bool_())

    return look(text)


def language_of(text: Column, model: PieceModel) -> Column:
    """``struct<lang_pred, score>`` of a whole text; NULL or a text without a letter is ``und`` with score 0.

    Runs of letters may be of any length and in any script.
    """
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)  # vocabulary times languages: a few megabytes

    @F.arrow_udf("lang_pred string, score double")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = shared.value.predict([t or "" for t in texts.to_pylist()])
            yield pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                                             names=["lang_pred", "score"])
        shared.value.forget()  # the worker lives on, and so would the words

    return judge.asNondeterministic()(text)


def identify_languages(docs: DataFrame, model: PieceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, lang_pred, score`` for every row; other columns are ignored, and repeated rows are judged alike."""
    return docs.select(F.col(id_col).alias("id"), language_of(F.col(text_col), model).alias("found")).select("id", "found.*")
