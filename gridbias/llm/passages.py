"""Remove passages that an earlier document holds already.

Byte strings of a given length are compared through the order that a Burrows-Wheeler transform
sorts them in.  All strings to compare start in any order, shard after shard.  Each step then
puts the preceding character in front of every suffix and interleaves the shards anew by a stable
sort on that character alone, so after ``n`` steps the strings stand in the order of their first
``n`` bytes.  Boundaries that a step finds between neighbours are the common-prefix lengths;
strings still without one between them after the last step are equal, however many shards they
came from.  No suffix is ever compared with another.

Only strings that can have a partner take part.  Every window of ``length`` bytes holds a shorter
string whose hash is the least in it, its anchor.  Equal windows have equal anchors, so an anchor
met in one document alone rules its windows out, and the others are grouped by anchor.  Texts are
handled in parts, and a part sends equal strings once, so a passage that very many documents share
is no burden to the group of its anchors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridbias.llm.common import MIX, blobs, deal, pack, unpack

#: Bytes of an anchor.
ANCHOR = 24
#: Bytes of text handled together by one task, at about this size.
CHUNK = 16_000_000
#: Stands for what lies outside a text; UTF-8 never holds it.
OUTSIDE = 255
#: Strings around an anchor that occurs more often than this are dealt out by their neighbouring bytes too.
OFTEN = 10_000

ANSWERS = "part bigint, source bigint, data binary"


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``ANCHOR`` bytes from each place on."""
    words = np.lib.stride_tricks.as_strided(data, (max(0, len(data) - 7), 8), (1, 1)).copy().view("<u8").ravel()
    n = max(0, len(data) - ANCHOR + 1)
    found = np.zeros(n, np.uint64)
    for offset in range(0, ANCHOR, 8):
        found ^= words[offset:offset + n]
        found *= MIX
        found ^= found >> np.uint64(29)
    return found


def sliding(values: np.ndarray, width: int, function) -> np.ndarray:
    """``function`` (minimum or maximum) over each run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = function(values[:-step], values[step:])
        done += step
    return values


def anchors(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number and place of every anchor, each hash once per text and place."""
    width = length - ANCHOR + 1
    hashes, owners, places = [], [], []
    begin = 0
    while begin < len(texts):
        end, size = begin, 0
        while end < len(texts) and (end == begin or size + len(texts[end]) < 300_000):
            size += len(texts[end])
            end += 1
        data = np.frombuffer(b"".join(texts[begin:end]), np.uint8)
        if len(data) >= length:
            grams = gram_hashes(data)
            least = sliding(grams, width, np.minimum)
            edge = np.zeros(width - 1, np.uint64)
            place = np.flatnonzero(sliding(np.concatenate([edge, least, edge]), width, np.maximum) == grams)
            stops = np.cumsum([len(t) for t in texts[begin:end]])
            owner = np.searchsorted(stops, place, "right")
            start = np.concatenate([[0], stops[:-1]])[owner]
            inside = (place + ANCHOR <= stops[owner]) & (stops[owner] - start >= length)
            hashes.append(grams[place[inside]])
            owners.append(owner[inside] + begin)
            places.append((place - start)[inside])
        begin = end
    none = np.zeros(0, np.int64)
    return (np.concatenate(hashes or [none.astype(np.uint64)]), np.concatenate(owners or [none]), np.concatenate(places or [none]))


def equal_strings(rows: np.ndarray, length: int) -> np.ndarray:
    """Number the strings of ``length`` bytes that start in the first places of each row.

    ``rows`` holds one string of bytes per row.  Returns, for each row and start, a number that
    two starts share if and only if their strings are equal.
    """
    starts = rows.shape[1] - length + 1
    order = np.arange(len(rows) * starts, dtype=np.int32)
    block = np.zeros(len(order), np.int32)
    for step in range(1, length + 1):
        before = rows[:, length - step:length - step + starts].ravel()[order]
        move = np.argsort(before, kind="stable")
        order, block, before = order[move], block[move], before[move]
        border = (before[1:] != before[:-1]) | (block[1:] != block[:-1])
        block = np.concatenate([[0], np.cumsum(border, dtype=np.int32)]) if len(order) else block
    found = np.empty(len(order), np.int32)
    found[order] = block
    return found.reshape(len(rows), starts)


def _texts(docs: pa.Table) -> dict[int, bytes]:
    """Text of each id; if several rows share one, the least text stands for it."""
    found: dict[int, bytes] = {}
    for i, t in zip(docs["id"].to_pylist(), docs["text"].to_pylist()):
        data = (t or "").encode()
        if i is not None and (i not in found or data < found[i]):
            found[i] = data
    return found


def in_order(answers: pa.Table, order: list[np.ndarray], kind) -> np.ndarray:
    """Answers of all parts, each put where its question stood."""
    found = np.zeros(sum(map(len, order)), kind)
    for r, data in zip(order, answers.sort_by("source")["data"].to_pylist(), strict=True):
        found[r] = unpack(data, kind)[0]
    return found


def blobs_from(source: int, found: Iterable[tuple[int, bytes]]) -> pa.Table:
    table = blobs(found)
    return table.add_column(1, "source", pa.array([source] * len(table), pa.int64()))


class Chunk:
    """Anchors of the texts in one part, in an order that every step finds again."""

    def __init__(self, docs: pa.Table, length: int, parts: int):
        self.texts, self.length, self.reach = _texts(docs), length, length - ANCHOR
        self.ids = np.array(sorted(self.texts), np.int64)
        grams, self.owner, self.place = anchors([self.texts[i] for i in self.ids.tolist()], length)
        grams >>= np.uint64(24)
        order = np.argsort(grams, kind="stable")
        new = np.concatenate([[True], grams[order[1:]] != grams[order[:-1]]])[:len(order)]
        self.gram = np.empty(len(order), np.int64)
        self.gram[order] = np.cumsum(new) - 1
        first = np.flatnonzero(new)
        self.grams, self.number = grams[order[first]], np.diff(np.append(first, len(order)))
        # Texts come one after the other, so the first and last place of an anchor tell if it is in several.
        self.several = self.owner[order[first]] != self.owner[order[first + self.number - 1]]
        self.dealt = list(deal(self.grams, parts))

    def cut(self, levels: pa.Table, parts: int) -> None:
        """Keep the shared anchors, and merge equal strings around them: the smallest id stands for all."""
        level = in_order(levels, [r for _, r in self.dealt], np.uint8)[self.gram]
        kept = level > 0
        self.owner, self.place, level = self.owner[kept], self.place[kept], level[kept]
        edge = bytes([OUTSIDE]) * self.reach
        cuts = np.searchsorted(self.owner, np.arange(len(self.ids) + 1))
        rows = np.empty((len(self.owner), self.length + self.reach), np.uint8)
        for n in np.flatnonzero(np.diff(cuts)):
            data = np.frombuffer(edge + self.texts[int(self.ids[n])] + edge, np.uint8)
            rows[cuts[n]:cuts[n + 1]] = np.lib.stride_tricks.sliding_window_view(data, rows.shape[1])[self.place[cuts[n]:cuts[n + 1]]]
        self.first, self.member = merge_equal(rows, self.owner, gram_keys(rows, self.reach))
        rows, often = rows[self.first], np.flatnonzero(level[self.first] > 1)
        self.sent = np.concatenate([np.flatnonzero(level[self.first] == 1), often, often])
        self.side = np.repeat(np.arange(3, dtype=np.uint8), [len(self.sent) - 2 * len(often), len(often), len(often)])
        self.rows = rows[self.sent]
        self.dealt = list(deal(string_keys(self.rows, self.reach, self.side), parts))

    def repeated(self, masks: pa.Table) -> np.ndarray:
        """For each place of a shared anchor, the window starts that a smaller id holds too."""
        answer, mask = in_order(masks, [r for _, r in self.dealt], np.int64), np.zeros(len(self.first), np.int64)
        for side in range(3):
            mask[self.sent[self.side == side]] |= answer[self.side == side]
        # Where a smaller id of this part has the whole string, every window inside the text is repeated.
        size = np.array([len(self.texts[i]) for i in self.ids.tolist()], np.int64)[self.owner]
        before, after = np.maximum(0, self.reach - self.place), np.maximum(0, self.place + self.length - size)
        one = np.int64(1)
        inside = ((one << (self.reach - after + 1)) - one) & ~((one << before) - one)
        return np.where(self.owner > self.owner[self.first][self.member], inside, mask[self.member])


def shared_anchors(docs: DataFrame, length: int, parts: int) -> DataFrame:
    """Tell each part which of its anchors occur in several documents (1), and which very often (2)."""
    def find(texts: pa.Table) -> pa.Table:
        chunk = Chunk(texts, length, parts)
        number = np.where(chunk.several, chunk.number, 0).astype(np.uint32)
        return blobs_from(texts["part"][0].as_py(), ((part, pack(chunk.grams[r], number[r])) for part, r in chunk.dealt))

    def share(group: pa.Table) -> pa.Table:
        asked = [unpack(d, np.uint64, np.uint32) for d in group["data"].to_pylist()]
        grams, number = (np.concatenate(c) for c in zip(*asked))
        found, member = np.unique(grams, return_inverse=True)
        times = np.bincount(member, np.maximum(number, 1), minlength=len(found))
        level = ((times > 1).astype(np.uint8) + (times > OFTEN))[member].astype(np.uint8)
        cuts = np.cumsum([0, *(len(a[0]) for a in asked)])
        return blobs_from(group["part"][0].as_py(), ((s, pack(level[a:b])) for s, a, b in zip(group["source"].to_pylist(), cuts, cuts[1:])))

    return docs.groupBy("part").applyInArrow(find, ANSWERS).groupBy("part").applyInArrow(share, ANSWERS)


def cut_strings(docs: DataFrame, levels: DataFrame, length: int, parts: int) -> DataFrame:
    """The distinct bytes around each part's shared anchors that their windows can reach, by part of the anchors."""
    def cut(texts: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = Chunk(texts, length, parts)
        chunk.cut(answers, parts)
        rows, owner = chunk.rows, chunk.ids[chunk.owner[chunk.first]][chunk.sent]
        return blobs_from(texts["part"][0].as_py(), ((part, pack(np.frombuffer(rows[r].tobytes(), f"V{rows.shape[1]}"), owner[r], chunk.side[r]))
                                                     for part, r in chunk.dealt))

    return docs.groupBy("part").cogroup(levels.groupBy("part")).applyInArrow(cut, ANSWERS)


def gram_keys(rows: np.ndarray, reach: int) -> np.ndarray:
    """Hash of the anchor in the middle of each row."""
    grams = np.ascontiguousarray(rows[:, reach:reach + ANCHOR]).view("<u8")
    found = np.zeros(len(rows), np.uint64)
    for column in range(ANCHOR // 8):
        found ^= grams[:, column]
        found *= MIX
        found ^= found >> np.uint64(29)
    return found


def string_keys(rows: np.ndarray, reach: int, side: np.ndarray) -> np.ndarray:
    """Hash of each row's anchor, on side 1 with half of the bytes before it, on side 2 with half of those after it.

    Every window holds one of these halves, so equal windows meet on one of the two sides.
    """
    found, half = gram_keys(rows, reach), reach // 2
    for which, columns in ((1, range(half, reach)), (2, range(reach + ANCHOR, reach + ANCHOR + half))):
        at = np.flatnonzero(side == which)
        keys = found[at] + np.uint64(which)
        for column in columns:
            keys = (keys ^ rows[at, column]) * MIX
            keys ^= keys >> np.uint64(29)
        found[at] = keys
    return found


def merge_equal(rows: np.ndarray, owner: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of the smallest owner of each distinct row, by key, and for every row the number of its like."""
    size = rows.shape[1]
    whole = keys.copy()
    for column in [*range(0, size - 7, 8), size - 8]:
        whole = (whole ^ np.ascontiguousarray(rows[:, column:column + 8]).view("<u8").ravel()) * MIX
        whole ^= whole >> np.uint64(31)
    order = np.lexsort((owner, whole, keys))
    same = np.zeros(len(order), bool)
    for begin in range(1, len(order), 100_000):
        now, last = order[begin:begin + 100_000], order[begin - 1:begin + 99_999][:len(order) - begin]
        same[begin:begin + 100_000] = (keys[now] == keys[last]) & (whole[now] == whole[last]) & (rows[now] == rows[last]).all(1)
    member = np.empty(len(order), np.int64)
    member[order] = np.cumsum(~same) - 1
    return order[~same], member


def repeated_windows(strings: DataFrame, length: int, parts: int) -> DataFrame:
    """Per string the window starts that also start in a document with a smaller id, told to the part that sent it."""
    reach = length - ANCHOR
    size = length + reach

    def compare(group: pa.Table) -> pa.Table:
        sent = [unpack(d, f"V{size}", np.int64, np.uint8) for d in group["data"].to_pylist()]
        data, owner, side = (np.concatenate(c) for c in zip(*sent))
        rows = np.frombuffer(data.tobytes(), np.uint8).reshape(-1, size)
        keys = string_keys(rows, reach, side)
        first, member = merge_equal(rows, owner, keys)
        least = np.repeat(owner[first][:, None], reach + 1, 1)
        # An anchor with one row has nothing more to compare; the rest go through in runs of whole anchors.
        anchor = keys[first]
        new = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        number = np.diff(np.append(new, len(anchor)))
        open_rows = np.flatnonzero(np.repeat(number > 1, number))
        ends = np.cumsum(number[number > 1])
        begin = 0
        while begin < len(open_rows):
            end = int(ends[min(np.searchsorted(ends, begin + 4000), len(ends) - 1)])
            part = open_rows[begin:end]
            equal = equal_strings(rows[first[part]], length)
            smallest = np.full(equal.max() + 1, np.iinfo(np.int64).max)
            np.minimum.at(smallest, equal.ravel(), least[part].ravel())
            least[part] = smallest[equal]
            begin = end
        # Windows that reach outside the text hold its mark; they begin too early or end too late.
        outside = rows == OUTSIDE
        before, after = outside[:, :reach].sum(1), outside[:, reach + ANCHOR:].sum(1)
        mask = np.zeros(len(rows), np.int64)
        for start in range(reach + 1):
            mask |= ((least[member, start] < owner) & (start >= before) & (start <= reach - after)).astype(np.int64) << start
        cuts = np.cumsum([0, *(len(s[0]) for s in sent)])
        return blobs_from(group["part"][0].as_py(), ((s, pack(mask[a:b])) for s, a, b in zip(group["source"].to_pylist(), cuts, cuts[1:])))

    return strings.groupBy("part").applyInArrow(compare, ANSWERS)


def remove_passages(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts in a smaller-id document.

    Returns ``id, text, n_bytes, n_removed, n_spans, kept_sha256`` per row.  The digest covers the
    bytes that remain; ``text`` is made of them without characters that a cut left incomplete.  ``length`` may be 32 to 86.  A NULL text is an empty one.  Ids are integers.
    Rows without an id neither lose bytes nor take any; of rows that share an id, the one with
    the least text takes part and the others stay whole.  Other columns are ignored.
    """
    if not 32 <= length <= ANCHOR + 62:
        raise ValueError("length must be between 32 and 86 bytes")
    reach = length - ANCHOR
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = int(size // CHUNK) + 1
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))

    def part_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.array([i or 0 for i in batch.column(0).to_pylist()], np.int64)
            place = (ids.astype(np.uint64) * MIX >> np.uint64(33)).astype(np.int64) % parts
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place)], names=["id", "text", "part"])

    dealt = rows.mapInArrow(part_of, "id bigint, text string, part bigint")
    # One plan holds all steps, so that Spark shuffles the texts once for the three that read them.
    levels = shared_anchors(dealt, length, parts)
    masks = repeated_windows(cut_strings(dealt, levels, length, parts), length, parts)

    def strip(texts: pa.Table, answers: pa.Table) -> pa.Table:
        about_anchors = pc.less(answers["source"], 0)
        levels = answers.filter(about_anchors)
        chunk = Chunk(texts, length, parts)
        chunk.cut(levels.set_column(1, "source", pc.bit_wise_not(levels["source"])), parts)
        mask = chunk.repeated(answers.filter(pc.invert(about_anchors)))
        owner, place = chunk.ids[chunk.owner], chunk.place
        taking_part, done, out = chunk.texts, set(), []
        for i, text in zip(texts["id"].to_pylist(), texts["text"].to_pylist()):
            data = (text or "").encode()
            covered = np.zeros(len(data) + 1, np.int32)
            if i is not None and i not in done and taking_part[i] == data:
                done.add(i)
                mine = slice(*np.searchsorted(owner, [i, i + 1]))
                row, bit = np.nonzero(mask[mine, None] >> np.arange(reach + 1) & 1)
                starts = np.unique(place[mine][row] - reach + bit)
                np.add.at(covered, starts, 1)
                np.add.at(covered, starts + length, -1)
            gone = np.cumsum(covered)[:-1] > 0
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes() if gone.any() else data
            spans = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
            out.append((i, kept.decode("utf-8", "ignore"), len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
        names = ("id", "text", "n_bytes", "n_removed", "n_spans", "kept_sha256")
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string())
        return pa.table({n: pa.array([r[k] for r in out], kind) for k, (n, kind) in enumerate(zip(names, kinds))})

    # Answers about anchors have the complements of their sources here, to tell them from those about strings.
    answers = levels.withColumn("source", F.bitwise_not("source")).unionByName(masks)
    return dealt.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        strip, "id bigint, text string, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
