"""Katz backoff bigram model over a corpus too large for any one machine's tables.

Every word keeps its own bigrams, however many words there are.  The corpus is cut into slices of
some megabytes of text.  A slice asks for the counts of its distinct words, then for the
probabilities of its distinct bigrams, and gets them back in the order in which it asked.  Each
question carries the slice's own training counts, which together make up the tables.  A word or
bigram is thus sent once by a slice, not once by a document, so very common ones are no burden.

    P(w | h) = d(c) c(h, w) / (c(h) + 1)     if the training documents hold the bigram
             = backoff(h) P(w)               otherwise

``d`` is the Good-Turing discount, and ``backoff`` makes the probabilities after ``h`` sum to 1.
One added count keeps a place for words that the training documents lack.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridbias.llm.common import deal, lower_words, pack, slices, text_rows, unpack
from gridbias.session import materialize

#: Counts up to this are discounted.
DISCOUNTED = 5
#: Tokens that one block of the bigram table should stand for.
BLOCK = 1_000_000
#: Bytes of text in a slice, about.
SLICE = 10_000_000
#: Stands for a missing id while documents are scored.
NO_ID = -2 ** 63

ANSWERS = "slice bigint, part bigint, data binary"


def word_hash(word: bytes) -> int:
    """Signed 64-bit key of a word; the end of a document is the empty word."""
    return xxhash.xxh64_intdigest(word, 1) - 2 ** 63


def hashed_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the distinct words of some texts, the word number of each token, and tokens per text."""
    parts, lengths = [pa.array([], pa.binary())], []
    for begin in range(0, len(texts), 200):  # Python objects for all words at once take many times the space of the text
        split = [lower_words(t) for t in texts[begin:begin + 200]]
        parts.append(pa.array([w for words in split for w in words], pa.binary()))
        lengths += map(len, split)
    coded = pa.concat_arrays(parts).dictionary_encode()
    keys = np.fromiter(map(word_hash, coded.dictionary.to_pylist()), np.int64, len(coded.dictionary))
    return keys, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), np.array(lengths, np.int64)


def discounts(counts_of_counts: dict[int, int]) -> np.ndarray:
    """Katz's discount for each count from 0 to ``DISCOUNTED``, and 1 for all above it.

    Where the counts of counts are too few or too uneven for Good-Turing, half a count is taken.
    """
    n = [0, *(counts_of_counts.get(r, 0) for r in range(1, DISCOUNTED + 2))]
    found = [1.0]
    for r in range(1, DISCOUNTED + 1):
        d = 0.0
        if n[1] and n[r] and (rest := (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1]) < 1:
            d = ((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest)
        found.append(d if 0 < d < 1 else (r - 0.5) / r)
    return np.array([*found, 1.0])


def gathered(batches: Iterable[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Join batches until they hold ``least`` bytes."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= least:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def rows(found: Iterable[tuple], *names: str) -> pa.Table:
    """Table of numbers, the last column being packed data."""
    found = list(found)
    return pa.table({n: pa.array([r[k] for r in found], pa.binary() if n == names[-1] else pa.int64()) for k, n in enumerate(names)})


def read_slices(docs: DataFrame) -> DataFrame:
    """``slice, n_tokens, docs, words, keys`` of ``(id, text, train)``.

    ``docs`` packs ids, training marks and token counts, ``words`` the word of each token as a
    place in ``keys``, and ``keys`` the distinct words and their training counts.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in slices(gathered(batches, SLICE), SLICE):
            ids, train = batch.column(0).to_numpy(zero_copy_only=False), batch.column(2).to_numpy(zero_copy_only=False)
            if not len(ids):
                continue
            keys, words, lengths = hashed_words(next(text_rows([batch]))[1])
            words = np.insert(words, np.cumsum(lengths), len(keys))
            keys, lengths = np.append(keys, word_hash(b"")), lengths + 1
            trained = np.bincount(words[np.repeat(train, lengths)], minlength=len(keys))
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([len(words)]), pa.array([pack(ids, train.astype(np.uint8), lengths)], pa.binary()),
                 pa.array([pack(words.astype(np.uint32))], pa.binary()), pa.array([pack(keys, trained)], pa.binary())],
                names=["slice", "n_tokens", "docs", "words", "keys"])
            number += 1

    return docs.select("id", "text", "train").mapInArrow(read, "slice bigint, n_tokens bigint, docs binary, words binary, keys binary")


def count_words(stored: DataFrame, parts: int, frequent: float) -> DataFrame:
    """Number and training count of each slice's words, in the order of ``deal``.

    The first answer of a part also has the part's sum of counts, its number of words in the
    training documents, and the numbers of those with a count above ``frequent``.
    """
    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                keys, trained = unpack(data, np.int64, np.int64)
                yield from rows(((number, part, pack(keys[r], trained[r])) for part, r in deal(keys, parts)), "slice", "part", "data").to_batches()

    def answer(group: pa.Table) -> pa.Table:
        asked = [unpack(d, np.int64, np.int64) for d in group["data"].to_pylist()]
        words, member = np.unique(np.concatenate([a[0] for a in asked]), return_inverse=True)
        counts = np.bincount(member, np.concatenate([a[1] for a in asked]), minlength=len(words)).astype(np.int64)
        part = group["part"][0].as_py()
        number = np.empty(len(words), np.int64)
        number[np.argsort(-counts, kind="stable")] = np.arange(len(words)) * parts + part  # common words get small numbers, which pack well
        cuts = np.cumsum([0, *(len(a[0]) for a in asked)])
        found = rows(((s, part, pack(number[member[a:b]], counts[member[a:b]])) for s, a, b in zip(group["slice"].to_pylist(), cuts, cuts[1:])),
                     "slice", "part", "data")
        rest = [None] * (len(found) - 1)
        return found.append_column("total", pa.array([int(counts.sum()), *rest], pa.int64())) \
            .append_column("distinct", pa.array([int((counts > 0).sum()), *rest], pa.int64())) \
            .append_column("frequent", pa.array([number[counts > frequent].tolist(), *rest], pa.list_(pa.int64())))

    return stored.select("slice", "keys").mapInArrow(ask, ANSWERS).groupBy("part") \
        .applyInArrow(answer, f"{ANSWERS}, total bigint, distinct bigint, frequent array<bigint>")


def in_order(answers: pa.Table, *kinds) -> list[np.ndarray]:
    """Columns of the answers to one slice, by part."""
    order = np.argsort(answers["part"].to_numpy())
    parts = [unpack(d, *kinds) for d in answers["data"].take(pa.array(order)).to_pylist()]
    return [np.concatenate(c) for c in zip(*parts)]


class Slice:
    """Words and distinct bigrams of a slice, from its stored row and the answers about its words."""

    def __init__(self, row: pa.Table, answers: pa.Table, parts: int, blocks: int, frequent: float):
        self.ids, train, self.lengths = unpack(row["docs"][0].as_py(), np.int64, np.uint8, np.int64)
        self.words = unpack(row["words"][0].as_py(), np.uint32)[0].astype(np.int64)
        keys = unpack(row["keys"][0].as_py(), np.int64, np.int64)[0]
        order = np.concatenate([r for _, r in deal(keys, parts)])
        self.numbers, self.counts = np.empty(len(keys), np.int64), np.empty(len(keys), np.int64)
        self.numbers[order], self.counts[order] = in_order(answers, np.int64, np.int64)
        # Every document ends with the empty word, which also stands before its first one.
        pairs, self.member = np.unique(np.roll(self.words, 1) * len(keys) + self.words, return_inverse=True)
        self.history, self.word = np.divmod(pairs, len(keys))
        self.trained = np.bincount(self.member[np.repeat(train > 0, self.lengths)], minlength=len(pairs))
        # The bigrams of a frequent history are dealt out by word to several blocks.
        split = np.where(self.counts > frequent, np.ceil(self.counts / frequent), 1).astype(np.int64)[self.history]
        self.dealt = list(deal(self.numbers[self.history] * 1_000_003 + self.numbers[self.word] % split, blocks))


def bigram_table(asked: DataFrame) -> DataFrame:
    """Blocks of distinct bigrams by history, with the place of each bigram that a slice asked for.

    ``pairs`` packs the history's number, the bigram's training count and the word's.
    """
    def gather(group: pa.Table) -> pa.Table:
        parts = [unpack(d, *[np.int64] * 4) for d in group["data"].to_pylist()]
        history, word, own, trained = (np.concatenate(c) for c in zip(*parts))
        order = np.lexsort((word, history))
        history, word = history[order], word[order]
        new = np.concatenate([[True], (history[1:] != history[:-1]) | (word[1:] != word[:-1])])
        member = np.empty(len(order), np.int64)
        member[order] = np.cumsum(new) - 1
        counts = np.bincount(member, trained, minlength=int(new.sum())).astype(np.int64)
        frequency = np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3)
        return pa.table({"part": group["part"][:1], "slices": pa.array([group["slice"].to_pylist()], pa.list_(pa.int64())),
                         "sizes": pa.array([[len(p[0]) for p in parts]], pa.list_(pa.int64())),
                         "pairs": pa.array([pack(history[new], counts, own[order][new])], pa.binary()),
                         "members": pa.array([pack(member.astype(np.uint32))], pa.binary()),
                         "counts": pa.array([frequency.tolist()], pa.list_(pa.int64()))})

    return asked.groupBy("part").applyInArrow(
        gather, "part bigint, slices array<bigint>, sizes array<bigint>, pairs binary, members binary, counts array<bigint>")


def history_sums(history: np.ndarray, counts: np.ndarray, own: np.ndarray, discount: np.ndarray) -> tuple[np.ndarray, ...]:
    """Histories, each pair's place among them, and per history: its count, the count that discounts take, and its words' own counts."""
    found, member = np.unique(history, return_inverse=True)
    taken = (1 - discount[np.minimum(counts, DISCOUNTED + 1)]) * counts
    return found, member, *(np.bincount(member, x, minlength=len(found)) for x in (counts, taken, own * (counts > 0)))


def score_bigrams(table: DataFrame, total: int, frequent: np.ndarray) -> DataFrame:
    """Log10 probabilities of the bigrams that each slice asked for, as packed distinct values and places among them."""
    n = table.select([F.coalesce(F.sum(F.get("counts", F.lit(r))), F.lit(0)) for r in range(DISCOUNTED + 3)]).first()
    discount = discounts(dict(enumerate(n)))

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0).to_pylist():
                found, _, *sums = history_sums(*unpack(data, *[np.int64] * 3), discount)
                far = np.isin(found, frequent)
                yield pa.RecordBatch.from_arrays([pa.array(x[far]) for x in (found, *sums)], names=["history", "count", "taken", "own"])

    sums = table.select("pairs").mapInArrow(partial, "history bigint, count double, taken double, own double") \
        .groupBy("history").agg(F.sum("count"), F.sum("taken"), F.sum("own")).collect() if len(frequent) else []
    whole = table.sparkSession.sparkContext.broadcast({r[0]: r[1:] for r in sums})  # at most four histories a block

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                history, counts, own = unpack(row["pairs"], *[np.int64] * 3)
                found, at, count, taken, follow = history_sums(history, counts, own, discount)
                for i in np.flatnonzero(np.isin(found, frequent)):
                    count[i], taken[i], follow[i] = whole.value[int(found[i])]
                seen = discount[np.minimum(counts, DISCOUNTED + 1)] * counts
                backed = (1 + taken[at]) * np.maximum(own, 1) / (total + 1 - follow[at])
                logs = np.log10(np.where(counts > 0, seen, backed) / (count[at] + 1))
                value, code = np.unique(logs, return_inverse=True)
                code = code[unpack(row["members"], np.uint32)[0]]
                cuts = np.cumsum([0, *row["sizes"]])
                answers = []
                for number, a, b in zip(row["slices"], cuts, cuts[1:]):
                    used, place = np.unique(code[a:b], return_inverse=True)
                    answers.append((number, row["part"], pack(value[used], place.astype(np.uint32))))
                yield from rows(answers, "slice", "part", "data").to_batches()

    return table.select("part", "slices", "sizes", "pairs", "members").mapInArrow(score, ANSWERS)


def katz_scores(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text under a model of the documents where ``train`` holds.

    Returns ``id, n_tokens, n_known, train_tokens, base_score, score``; ``base_score`` is the
    add-one unigram score.  Tokens are lower-cased words and one end per document, so a NULL or
    empty text scores its end.  Ids are integers and identify documents: rows that share an id
    are summed, and those without one form a single row.  Other columns are ignored.
    """
    docs = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)).alias("id"), F.col(text_col).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    stored = materialize(read_slices(docs), "slices")
    tokens = stored.agg(F.sum("n_tokens")).first()[0] or 0
    blocks = tokens // BLOCK + 1
    parts, many = blocks // 8 + 1, max(1.0, tokens / (4 * blocks))
    counted = materialize(count_words(stored, parts, many), "word_counts")
    total, distinct = counted.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    frequent = np.array([r[0] for r in counted.select(F.explode("frequent")).collect()], np.int64)  # at most four a block

    def ask(row: pa.Table, answers: pa.Table) -> pa.Table:
        s = Slice(row, answers, parts, blocks, many)
        columns = s.numbers[s.history], s.numbers[s.word], s.counts[s.word], s.trained
        return rows(((row["slice"][0].as_py(), part, pack(*(c[r] for c in columns))) for part, r in s.dealt), "slice", "part", "data")

    words = counted.select("slice", "part", "data")
    asked = stored.groupBy("slice").cogroup(words.groupBy("slice")).applyInArrow(ask, ANSWERS)
    table = materialize(bigram_table(asked), "bigrams")

    def add(row: pa.Table, answers: pa.Table) -> pa.Table:
        about_words = pc.less(answers["part"], 0)
        own = answers.filter(about_words)
        own = own.set_column(1, "part", pc.bit_wise_not(own["part"]))
        s = Slice(row, own, parts, blocks, many)
        found = answers.filter(pc.invert(about_words)).sort_by("part")
        logs = np.empty(len(s.history))
        for (_, r), data in zip(s.dealt, found["data"].to_pylist(), strict=True):
            value, place = unpack(data, np.float64, np.uint32)
            logs[r] = value[place]
        first = np.cumsum(s.lengths) - s.lengths
        base = np.log10((s.counts + 1) / (total + distinct + 1))
        return pa.table({"id": s.ids, "n_tokens": s.lengths, "n_known": np.add.reduceat((s.counts > 0).astype(np.int64)[s.words], first),
                         "base_score": np.add.reduceat(base[s.words], first), "score": np.add.reduceat(logs[s.member], first)})

    # Answers about words have the complements of their parts here, to tell them from those about bigrams.
    answers = words.withColumn("part", F.bitwise_not("part")).unionByName(score_bigrams(table, total, frequent))
    scored = stored.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(
        add, "id bigint, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.groupBy("id").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score"))) \
        .select(F.nullif("id", F.lit(NO_ID)).alias("id"), "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"), "base_score", "score")
