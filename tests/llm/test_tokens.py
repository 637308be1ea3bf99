"""Encoding, packing and token files against the tokenizer libraries themselves."""

import base64
import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from gridbias.llm import bpe, packing, token_files
from gridbias.llm.tokens import file_encoder, tokenizer_path
from gridbias.session import scratch_path

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [None, "", " ", "  a  b \n c\t d \x1f e\x85 f", "á ́b Σ ΑΣ ΑΣ. x's  it's 'll", "<|endoftext|> <|startoftext|>a",
         "a \xa0 b　 c", "日本 語  x 🙂🙂", "\n\n a \n\n b  ", "1 2 34  5٣", "the same words " * 900, "x" * 5000, "one", "one"]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents, with columns named like those that the operators add."""
    rows = [(i, t, "ids", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, rank int").repartition(3)


def packed(name: str, text: str | None) -> np.ndarray:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")


def test_byte_pairs_equal_the_library_and_decode_to_the_text(docs):
    with open(tokenizer_path("byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: r for r in bpe.round_trip(docs, tokenizer_path("byte_bpe_50k.tiktoken")).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert got[i].ids == library.encode_ordinary(text or ""), repr(text)
        assert bytes(got[i].decoded) == (text or "").encode()


def test_very_long_words_merge_in_order_of_rank():
    """A word without end takes seconds, and gives what merging the lowest pair step by step gives."""
    ranks = bpe.load_ranks(tokenizer_path("byte_bpe_50k.tiktoken"))
    draw = random.Random(2)
    for size in (0, 1, 2, 3, 7, 40, 300):
        for letters in (b"a", b"est ", bytes(range(256))):
            word = bytes(draw.choice(letters) for _ in range(size))
            parts = [word[i:i + 1] for i in range(size)]
            while pairs := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]:
                i = min(pairs)[1]
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            assert bpe.merge(word, ranks) == ([ranks[word]] if word in ranks else [ranks[p] for p in parts])
    endless = bytes(draw.choice(b"abeinrst") for _ in range(300_000))
    pieces = {rank: piece for piece, rank in ranks.items()}
    assert b"".join(pieces[i] for i in bpe.merge(endless, ranks)) == endless


def test_token_files_hold_every_id_in_document_order(spark, docs):
    path = scratch_path(spark, "token_files_test")
    token_files.write_token_files(docs, path, tokenizer_path("word_bpe_49k.json"), 2)
    got = {r.id: r for r in token_files.starts(spark, path, token_files.checksums(spark, path)).collect()}
    start = 0
    for i, text in enumerate(TEXTS):
        ids = packed("word_bpe_49k.json", text)
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), crc32(ids.tobytes()))
        start += len(ids)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_whole_texts_encode_as_the_library_does(name):
    """Made-up texts of every kind of character, known to Unicode or not, alone and mixed."""
    draw = random.Random(4)
    some = [chr(c) for c in (*range(0x600), *range(0x600, 0x3000, 7), *range(0xA640, 0xA800, 3), *range(0x1F300, 0x1F700, 9), 0x10FFF, 0xAC01)]
    texts = [f"A {c} b X{c}y {c}{c}'S" for c in some] + ["".join(draw.choices(some[:400] + [" ", "\n"] * 40, k=80)) for _ in range(500)]
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    for text, found in zip(texts, file_encoder(tokenizer_path(name)).pack(texts), strict=True):
        assert np.frombuffer(found, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)


def check_sequences(rows, capacity):
    bins = defaultdict(list)
    for r in rows:
        bins[r.sequence_id].append((r.offset, r.length))
    for parts in bins.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(bins)


def test_packing_keeps_every_token_without_gaps(docs):
    rows = packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), 2, capacity=64).collect()
    number = check_sequences(rows, 64)
    total = 0
    for i, text in enumerate(TEXTS):
        ids = packed("byte_bpe_50k.json", text)
        pieces = sorted((r for r in rows if r.id == i), key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces)))
        assert all(r.length == 64 for r in pieces[1:])
        for r in pieces:
            assert crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32
        assert sum(r.length for r in pieces) == len(ids)
        total += len(ids)
    assert number <= -(-total // 64) + 1


def test_local_search_drains_bins_that_best_fit_leaves():
    # Best fit opens three bins for these lengths although two hold them all.
    histogram = {6: 1, 5: 1, 4: 1, 3: 1, 2: 1}
    start = packing.best_fit({5: 2, 4: 1, 3: 2}, 10)
    assert sum(start.values()) == 2
    pieces = packing.Counter({(4, 4): 1, (3, 3): 1, (6,): 1})
    better = packing.local_search(pieces, 10)
    assert sum(better.values()) == 2
    assert sorted(x for k, n in better.items() for x in k * n) == [3, 3, 4, 4, 6]
    assert sum(packing.local_search(packing.best_fit(histogram, 10), 10).values()) == 2


def test_search_looks_at_every_bin_and_piece():
    # Only the 51st of these bins can give a piece away, and it holds 45 small ones.
    many = packing.Counter({(40 + i, 41 + i): 1 for i in range(0, 100, 2)})
    crowded = tuple(sorted([3] * 44 + [100]))
    better = packing.local_search(packing.Counter({crowded: 1, (994,): 1, (770,): 1}), 1000)
    assert sum(better.values()) == 2
    total = sum(sum(k) for k in many)
    found = packing.local_search(many, 300)
    assert sum(sum(k) * n for k, n in found.items()) == total and all(sum(k) <= 300 for k in found)


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """Lower bound: long pieces need a bin each, and mid-sized ones can't share the room they leave."""
    def bound(k):
        alone, half = (lengths > capacity - k).sum(), lengths[(lengths <= capacity - k) & (lengths > capacity / 2)]
        small = lengths[(lengths <= capacity / 2) & (lengths >= k)].sum()
        return alone + len(half) + max(0, -(-(small - (len(half) * capacity - half.sum())) // capacity))

    return max(bound(k) for k in range(capacity // 2 + 1))


@pytest.mark.parametrize("seed", range(5))
def test_plan_places_every_length_once(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(1, 101, 3000)
    histogram = {int(k): int(n) for k, n in zip(*np.unique(lengths, return_counts=True))}
    bins = packing.local_search(packing.best_fit(histogram, 100), 100)
    assert packing.Counter(x for k, n in bins.items() for x in k * n) == histogram
    assert all(sum(k) <= 100 for k in bins)
    assert sum(bins.values()) <= 1.005 * least_bins(lengths, 100)


def test_empty_table(spark, docs):
    none = docs.limit(0)
    assert packing.pack_documents(none, tokenizer_path("byte_bpe_50k.json"), 2).count() == 0
    assert bpe.round_trip(none, tokenizer_path("byte_bpe_50k.tiktoken")).count() == 0
    path = scratch_path(spark, "no_tokens")
    token_files.write_token_files(none, path, tokenizer_path("word_bpe_49k.json"), 2)
    assert token_files.starts(spark, path).count() == 0


def test_tokenizer_folder_is_configurable():
    assert tokenizer_path("x", "/a") == "/a/x" and tokenizer_path("x").startswith(os.environ["TOKENIZER_DIR"])
