"""Encode whole texts with a tokenizer file.

Byte-level tokenizers, and those that mark the ends of words, go through a fast implementation of
byte-pair merges that takes whole texts.  Others are cut at the single spaces between two words, which no merge crosses, and the ids of the
chunks are concatenated.  Natural text repeats its words, so most chunks come from a bounded memory
of chunks met before; only new ones reach the tokenizer.  Runs of white space are never cut,
because their ids depend on the whole run.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable
from functools import lru_cache
from unicodedata import category, normalize

import numpy as np

#: A space with a non-space character on either side: always a boundary between tokens.
GAP = re.compile(r" (?<=\S )(?=\S)")
#: Chunks remembered by one Python worker, about 200 bytes each.
REMEMBERED = 1_000_000
#: Normalizer of tokenizers that compose characters, drop white space and lower letters, in this order.
WORD_STEPS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
#: How byte-level tokenizers with ``use_regex`` cut a text before they merge bytes.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ChunkedEncoder:
    """Maps texts to their ids, packed as little-endian unsigned 32-bit integers.

    ``encode_many`` does so for a list of short strings.
    """

    def __init__(self, encode_many: Callable[[list[str]], Iterable[bytes]], remembered: int = REMEMBERED):
        self.encode_many = encode_many
        self.remembered = remembered
        self.known: dict[str, bytes] = {}

    def _learn(self, chunks: set[str]) -> None:
        new = list(chunks.difference(self.known))
        if len(self.known) + len(new) > self.remembered:
            self.known = {c: self.known[c] for c in chunks if c in self.known}
        for begin in range(0, len(new), 20_000):
            part = new[begin:begin + 20_000]
            self.known.update(zip(part, self.encode_many([" " + c for c in part])))

    def pack(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        cut = [GAP.split(t) for t in texts]
        heads = list(self.encode_many([c[0] for c in cut]))
        packed = []
        for begin in range(0, len(cut), 500):
            part = [c[1:] for c in cut[begin:begin + 500]]
            self._learn(set().union(*part))
            find = self.known.__getitem__
            packed += [head + b"".join(map(find, rest)) for head, rest in zip(heads[begin:begin + 500], part)]
        return packed


def byte_letters() -> dict[str, int]:
    """How byte-level files write each byte: as itself if it is printable, or else as a character from U+0100 on."""
    shown = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}


class ByteLevelEncoder:
    """Ids of a byte-level tokenizer, from the ranks that its vocabulary holds."""

    def __init__(self, vocabulary: dict[str, int]):
        import tiktoken

        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items()}
        self.encoding = tiktoken.Encoding("file", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def pack(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        return [np.array(self.encoding.encode_ordinary(t), "<u4").tobytes() for t in texts]


def characters(kind: str) -> str:
    """All characters up to U+FFFF whose category starts with ``kind``, as ranges of a regular expression."""
    inside = [category(chr(c)).startswith(kind) for c in range(0x10000)] + [False]
    borders = [c for c in range(0x10001) if inside[c] != inside[c - 1]]
    return "".join(f"{re.escape(chr(a))}-{re.escape(chr(b - 1))}" for a, b in zip(borders[::2], borders[1::2]))


class WordEndEncoder:
    """Ids of a tokenizer that lowers texts, drops white space and marks the ends of words.

    Words get a zero byte for their end mark.  The vocabulary ranks last letters before all merges,
    so each finds its mark first.  Texts that hold a zero byte themselves, letters whose lower case
    depends on the place in a word, or characters that Python doesn't know yet go to ``others``.
    """

    def __init__(self, vocabulary: dict[str, int], suffix: str, split: str, others: ChunkedEncoder):
        import regex
        import tiktoken

        letters = byte_letters()
        ranks = {}
        for token, i in vocabulary.items():
            ends = token.endswith(suffix) and token != suffix
            ranks[bytes(letters[c] for c in (token.removesuffix(suffix) if ends else token)) + b"\0" * ends] = i
        self.encoding = tiktoken.Encoding("words", pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks, special_tokens={})
        self.others = others
        self.all_words = regex.compile(split.replace(r"\s", r"\p{White_Space}"))
        # The standard engine is faster, but has no classes of letters; they are listed up to U+FFFF.
        kinds = {r"\p{L}": "L", r"\p{N}": "N"}
        spaces = "".join(regex.findall(r"\p{White_Space}", "".join(map(chr, range(0x10000)))))
        for name, kind in kinds.items():
            split = split.replace(name, characters(kind))
        self.words = re.compile(split.replace(r"\s", re.escape(spaces)))
        self.odd = re.compile(f"[\0\u03a3\u0130{characters('Cn')}\U00010000-\U0010ffff]")

    def pack(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        return [self._pack(t, self.words) if not self.odd.search(t) else self._pack_odd(t) for t in texts]

    def _pack(self, text: str, words) -> bytes:
        found = words.findall(normalize("NFC", text).lower())
        return np.array(self.encoding.encode_ordinary("\0".join([*found, ""])), "<u4").tobytes()

    def _pack_odd(self, text: str) -> bytes:
        if any(c in "\0\u03a3\u0130" or category(c) == "Cn" for c in set(text)):
            return self.others.pack([text])[0]
        return self._pack(text, self.all_words)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def is_byte_level(model: dict) -> bool:
    """True if merges of bytes alone make up the tokenizer, without changes to the text."""
    cut, merges = model["pre_tokenizer"] or {}, model["model"]
    return (not model["normalizer"] and cut.get("type") == "ByteLevel" and cut["use_regex"] and not cut["add_prefix_space"]
            and merges["type"] == "BPE" and not merges["end_of_word_suffix"] and not merges["ignore_merges"])


@lru_cache(maxsize=4)
def file_encoder(path: str) -> ChunkedEncoder | ByteLevelEncoder | WordEndEncoder:
    """Encoder for a ``tokenizers`` JSON file; one for each Python worker.

    Special tokens that occur in a text are encoded as ordinary text.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    special = {t["content"] for t in model["added_tokens"] if t["special"]}
    if is_byte_level(model):
        return ByteLevelEncoder({t: i for t, i in model["model"]["vocab"].items() if t not in special})

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    def encode(texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    chunked = ChunkedEncoder(encode)
    merges, steps = model["model"], (model["normalizer"] or {}).get("normalizers", [])
    cut = (model["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    plain = steps == WORD_STEPS and len(cut) == 2 and cut[0]["type"] == "Split" and cut[0]["invert"] and cut[0]["behavior"] == "Removed"
    if plain and merges["end_of_word_suffix"] and cut[1] == {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}:
        return WordEndEncoder({t: i for t, i in merges["vocab"].items() if t not in special}, merges["end_of_word_suffix"],
                              cut[0]["pattern"]["Regex"], chunked)
    return chunked
