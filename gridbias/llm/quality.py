"""Document quality by weak supervision, with column functions only.

Several simple rules look at a document's counts and vote good, bad or abstain.  No rule is
trusted on its own: expectation maximisation finds how reliable each one is from how the rules
agree over the whole corpus, and a document is kept by its posterior probability of being good.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridbias.session import materialize

SYMBOLS = "#*$%&|<>"
#: Words of a window whose repetition marks its words as repeated.
WINDOW = 5


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once for each row and use it several times in ``body``."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Words of a text, parted by ASCII white space."""
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def count_of(text: Column, characters: str) -> Column:
    """Number of characters of a class such as ``A-Z``."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def _repeated(words: Column) -> Column:
    """Words that lie in a window which the same text holds twice or more."""
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW),
                          lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))))

    def covered(hashes: Column) -> Column:
        # Sorted with their places, equal windows are neighbours; a window repeats if it equals the one before or after.
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(placed, lambda s: let(
            F.sort_array(F.filter(F.zip_with(s, F.zip_with(F.concat(F.slice(s, 2, F.size(s)), F.slice(s, 1, 1)),
                                                          F.concat(F.slice(s, -1, 1), s),
                                                          lambda after, before: F.struct(after["h"].alias("after"), before["h"].alias("before"))),
                                             lambda at, near: F.when((at["h"] == near["after"]) | (at["h"] == near["before"]), at["i"])),
                                  lambda i: i.isNotNull())),
            lambda at: F.aggregate(at, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
                                   lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
                                   lambda a: a["n"])))

    # Most texts repeat no window; counting distinct hashes tells without sorting by place.
    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(let(windows, lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(covered(hashes))))


def count_features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts that the rules look at, for every whole text; a NULL text has none of anything."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(words_of(text), lambda w: F.struct(
        F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"),
        _repeated(w).alias("n_repeat_words"), F.size(F.array_distinct(w)).alias("n_distinct_words")))
    found = docs.select(F.col(id_col).alias("id"), counts.alias("of_words"), count_of(text, SYMBOLS).alias("n_symbols"),
                        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
                        count_of(text, "A-Z").alias("n_capitals"))
    return found.select("id", "of_words.*", "n_symbols", "n_dup_lines", "n_capitals")


@dataclass(frozen=True)
class Rule:
    """Votes bad (-1) where ``bad`` holds, good (1) where ``good`` holds, and else abstains (0)."""

    name: str
    bad: Column = field(compare=False)
    good: Column = field(default=None, compare=False)

    def vote(self) -> Column:
        vote = F.when(self.bad, -1)
        return F.coalesce(vote if self.good is None else vote.when(self.good, 1), F.lit(0))


def default_rules() -> list[Rule]:
    """Each weakness is seen by two rules, so that the rules can confirm each other.

    Only the length speaks for a document.  The absence of a weakness is no vote: most documents lack
    most weaknesses, and so many votes for them would outweigh the few against them.
    """
    words, chars = F.nullif("n_words", F.lit(0)), F.nullif("word_chars", F.lit(0))
    return [
        Rule("length", F.col("n_words") < 5, F.col("n_words") >= 50),
        Rule("word_length", (chars / words < 2) | (chars / words > 15)),
        Rule("symbols", F.col("n_symbols") / words >= 0.15),
        Rule("symbol_share", F.col("n_symbols") / chars >= 0.03),
        Rule("repeated_windows", F.col("n_repeat_words") / words >= 0.2),
        Rule("few_distinct_words", (words >= 20) & (F.col("n_distinct_words") / F.sqrt(words) < 2.5)),
        Rule("repeated_lines", F.col("n_dup_lines") / words >= 0.02),
        Rule("capitals", F.col("n_capitals") / chars >= 0.4),
    ]


#: How often rules are believed to vote (bad, abstain, good) before any document is seen.
BELIEF = {"good": {-1: 0.02, 0: 0.49, 1: 0.49}, "bad": {-1: 0.4, 0: 0.5, 1: 0.1}}


@dataclass(frozen=True)
class LabelModel:
    """Share of good documents, and each rule's rates of votes for good and for bad documents."""

    good: float
    votes: tuple[dict[int, tuple[float, float]], ...]

    def log_odds(self, pattern: tuple[int, ...]) -> float:
        """Log odds that a document with these votes is good."""
        return math.log(self.good / (1 - self.good)) + sum(self.evidence(i, v) for i, v in enumerate(pattern))

    def evidence(self, rule: int, vote: int) -> float:
        good, bad = self.votes[rule][vote]
        return math.log(good / bad)


def fit_label_model(patterns: dict[tuple[int, ...], int], rules: int, rounds: int = 100) -> LabelModel:
    """Expectation maximisation over the number of documents with each pattern of votes.

    Starts from ``BELIEF``, which also names the classes: bad documents are those that draw more
    bad votes.  It counts as one document of either class, so no rate becomes zero.
    """
    model = LabelModel(0.9, ({v: (BELIEF["good"][v], BELIEF["bad"][v]) for v in (-1, 0, 1)},) * rules)
    for _ in range(rounds):
        good, bad = 1.0, 1.0
        counts = [{v: [BELIEF["good"][v], BELIEF["bad"][v]] for v in (-1, 0, 1)} for _ in range(rules)]
        for pattern, number in patterns.items():
            share = 1 / (1 + math.exp(-max(-500.0, min(500.0, model.log_odds(pattern)))))
            good += number * share
            bad += number * (1 - share)
            for count, vote in zip(counts, pattern):
                count[vote][0] += number * share
                count[vote][1] += number * (1 - share)
        model = LabelModel(good / (good + bad), tuple({v: (g / good, b / bad) for v, (g, b) in c.items()} for c in counts))
    return model


def judge_quality(docs: DataFrame, least: float = 0.5, rules: list[Rule] | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, posterior probability ``quality`` and verdict ``good`` (at least ``least``) per document.

    The model is fitted on all documents: their votes are summed to at most 3^rules patterns, the
    only thing that leaves the cluster.  A NULL text has no words and is judged like an empty one.  Rows that repeat are judged alike; other columns of ``docs`` are ignored.
    """
    rules = rules or default_rules()
    counted = materialize(count_features(docs, id_col, text_col), "quality_counts")
    votes = counted.select("*", *(r.vote().alias(f"vote_{r.name}") for r in rules))
    names = [f"vote_{r.name}" for r in rules]
    patterns = {tuple(row[:-1]): row[-1] for row in votes.groupBy(*names).count().collect()}
    model = fit_label_model(patterns, len(rules))
    odds = F.lit(math.log(model.good / (1 - model.good)))
    for i, name in enumerate(names):
        odds = odds + F.when(F.col(name) == 1, model.evidence(i, 1)).when(F.col(name) == -1, model.evidence(i, -1)) \
            .otherwise(model.evidence(i, 0))
    return votes.withColumn("quality", 1 / (1 + F.exp(-odds))).withColumn("good", F.col("quality") >= least)
