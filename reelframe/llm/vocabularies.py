"""Reading the files of public byte-level vocabularies."""

from __future__ import annotations

import base64
import json

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from reelframe.llm.bpe import Merger, PairTable

# The split of a text into pieces that are merged separately. Letters and
# digits come first as the most frequent: no other part of the pattern begins
# like them, so their place among the others makes no difference.
SPLIT = r""" ?\p{L}+| ?\p{N}+|'s|'t|'re|'ve|'m|'ll|'d| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def _as_ranges(characters: str) -> str:
    """Ascending characters as the ranges of a character class, which match much faster."""
    codes = np.array([ord(c) for c in characters])
    runs = np.split(codes, np.flatnonzero(np.diff(codes) != 1) + 1)
    return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)


class Splitter:
    """Splits texts into pieces as a tokenizer with older character tables does.

    `newer` holds the letters and digits that the tokenizer takes for symbols
    because its tables lack them. Texts without any use the plain pattern.
    """

    def __init__(self, split: str, newer: str):
        self.plain = self.older = regex.compile(split)
        self.newer = None
        if newer:
            newer = _as_ranges(newer)
            known = f"--[{newer}]]"
            older = split.replace(r"\p{L}", r"[\p{L}" + known).replace(r"\p{N}", r"[\p{N}" + known)
            self.older = regex.compile(older, regex.V1)
            self.newer = regex.compile(f"[{newer}]")

    def pieces(self, text: str) -> list[str]:
        if self.newer and not _is_latin(text) and self.newer.search(text):
            return self.older.findall(text)
        return self.plain.findall(text)


def _letters() -> list[str]:
    return regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, [*range(0x80, 0xD800), *range(0xE000, 0x110000)])))


def letters_unknown_to_json(content: bytes) -> str:
    """Letters and digits that a JSON file's tokenizer takes for symbols.

    Set between exclamation marks these don't become a piece of their own.
    """
    letters = _letters()
    parts = Tokenizer.from_str(content.decode()).pre_tokenizer.pre_tokenize_str("!" + "!".join(letters) + "!")
    alone = {begin for _, (begin, end) in parts if end - begin == 1}
    return "".join(c for i, c in enumerate(letters) if 2 * i + 1 not in alone)


def letters_unknown_to_ranks(ranks: dict[bytes, int], split: str) -> str:
    """Letters and digits that the library for rank files takes for symbols.

    An apostrophe joins a symbol before it, and only after a letter does it
    begin the piece of a short form.
    """
    if b"'t" not in ranks or "'t" not in split:
        return ""
    library = tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=ranks, special_tokens={})
    return "".join(c for c in _letters() if library.encode_ordinary(c + "'t")[-1] != ranks[b"'t"])


def read_bytes(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def ranked_tokens(content: bytes) -> dict[bytes, int]:
    """The tokens of a rank file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line)}


def rank_merger(ranks: dict[bytes, int]) -> Merger:
    """Two tokens merge if their joined bytes are a token; its rank is also its id."""
    pairs = [
        (left, right, rank)
        for token, rank in ranks.items()
        for cut in range(1, len(token))
        if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None
    ]
    left, right, rank = np.array(pairs, np.int32).reshape(-1, 3).T
    return Merger(np.array([ranks[bytes([b])] for b in range(256)], np.int32), PairTable(left, right, rank, rank))


def byte_characters() -> dict[str, int]:
    """The printable characters by which vocabulary files spell the 256 bytes.

    Printable Latin-1 characters stand for themselves, all other bytes for the
    characters from U+0100 on.
    """
    printable = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def merge_list(content: bytes) -> tuple[dict[bytes, int], Merger, list[str]]:
    """Of a tokenizer's JSON file: the tokens, its merges in their order, and the special strings."""
    file = json.loads(content)
    spelled = byte_characters()
    ids = file["model"]["vocab"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
    left = np.array([ids[a] for a, _ in merges], np.int32)
    right = np.array([ids[b] for _, b in merges], np.int32)
    merged = np.array([ids[a + b] for a, b in merges], np.int32)
    table = PairTable(left, right, np.arange(len(merges), dtype=np.int32), merged)
    byte_ids = np.empty(256, np.int32)
    for character, byte in spelled.items():
        byte_ids[byte] = ids[character]
    tokens = {bytes(map(spelled.__getitem__, token)): i for token, i in ids.items() if all(c in spelled for c in token)}
    return tokens, Merger(byte_ids, table), [t["content"] for t in file["added_tokens"]]
