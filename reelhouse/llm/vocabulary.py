"""Byte-level BPE vocabulary files, and the places where a text can be cut safely.

Merging never joins two bytes that stand side by side in no vocabulary string, so such a
pair marks a certain cut: what lies left and right of it is encoded independently. Cuts
are made where the split pattern of these vocabularies gives the parts the same pieces as
the whole text: in front of a space, where it always starts a new piece, and between two
characters from U+4000 to U+DFFF, which hold the scripts written without spaces and neither
white space nor apostrophes.
"""

from __future__ import annotations

import json
import os
import re
import sys
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

SPACE = 0x20
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_spec(path: str) -> str:
    """The tokenizer file's text; it is read once and sent to the executors with the task."""
    return Path(path).read_text(encoding="utf-8")


@lru_cache(maxsize=1)
def _bytes_of_characters() -> dict[str, int]:
    """Vocabulary files write bytes as characters: printable ones as themselves, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def token_bytes(spec: str) -> dict[int, bytes]:
    """Every id's bytes, added tokens included."""
    config, byte_of = json.loads(spec), _bytes_of_characters()
    table = {i: bytes(byte_of[c] for c in token) for token, i in config["model"]["vocab"].items()}
    return table | {added["id"]: added["content"].encode() for added in config["added_tokens"]}


def fragment_pattern(spec: str) -> re.Pattern[bytes]:
    """Matches the stretches between certain cuts of a UTF-8 text.

    A stretch is a run of spaces and what follows up to the next space. Where some
    vocabulary string holds a byte followed by a space, the text is not cut there.
    """
    config = json.loads(spec)
    pre = config["pre_tokenizer"] or {}
    if config["model"]["type"] != "BPE" or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space"):
        raise ValueError("only byte-level BPE vocabularies without an added leading space can be cut at spaces")
    if any(a["lstrip"] or a["rstrip"] or " " in a["content"] for a in config["added_tokens"]):
        raise ValueError("an added token that takes in spaces leaves no certain cuts")
    joined = {a for token in token_bytes(spec).values() for a, b in zip(token, token[1:]) if b == SPACE and a != SPACE}
    if not joined:
        return re.compile(rb" *[^ ]+| +")
    held = b"".join(re.escape(bytes([b])) for b in sorted(joined))
    return re.compile(rb" *[^ ]+(?:(?<=[" + held + rb"]) +[^ ]*)*| +")


def fragmenter(spec: str) -> Callable[[bytes], list[bytes]]:
    """Cuts a UTF-8 text at all its certain cuts."""
    stretches = fragment_pattern(spec).findall
    joined = {pair for token in token_bytes(spec).values() for pair in zip(token, token[1:])}
    # The last bytes of a character, by the first bytes that may not follow them within a token.
    cuts: dict[bytes, bytes] = {}
    for last in range(0x80, 0xC0):
        firsts = bytes(first for first in range(0xE4, 0xEE) if (last, first) not in joined)
        cuts[firsts] = cuts.get(firsts, b"") + bytes([last])
    patterns = [rb"(?<=[\xe4-\xed][\x80-\xbf][" + lasts + rb"])(?=[" + firsts + rb"])" for firsts, lasts in cuts.items() if firsts]
    cut = re.compile(b"|".join(patterns) or rb"(?!)")
    unspaced = re.compile(rb"[\xe4-\xed][\x80-\xbf]{2}[\xe4-\xed]").search

    def fragments(text: bytes) -> list[bytes]:
        found = stretches(text)
        return [part for stretch in found for part in cut.split(stretch)] if unspaced(text) else found

    return fragments


class Merger:
    """Encodes single fragments as the tokenizers library does.

    tiktoken merges several times faster and gives the same ids where the vocabulary is
    numbered in the order of its merges. The two may disagree on which characters are
    letters, so it only gets fragments of Latin script, where they do not.
    """

    def __init__(self, spec: str):
        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        config = json.loads(spec)
        self._library = Tokenizer.from_str(spec)
        self._library.no_truncation()
        self._library.no_padding()
        self._added = tuple(a["content"] for a in config["added_tokens"])
        vocabulary = config["model"]["vocab"]
        merges = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in config["model"]["merges"]]
        table, added = token_bytes(spec), {a["id"] for a in config["added_tokens"]}
        self._ordered = merges == sorted(merges) and not config["model"].get("ignore_merges")
        ranks = {token: i for i, token in table.items() if i not in added}
        self._merge = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def is_latin(self, text: str) -> bool:
        return text.isascii() or max(text) < "\u0250"

    def __call__(self, text: str) -> list[int]:
        if self._ordered and self.is_latin(text) and not any(a in text for a in self._added):
            return self._merge(text)
        return self._library.encode(text, add_special_tokens=False).ids


class BoundedMemo(dict):
    """Results by fragment. It starts over when full, so a task's memory doesn't grow with its input.

    Long fragments hardly repeat, so they are not kept.
    """

    def __init__(self, compute, limit_bytes: int = 32 << 20, longest: int = 100):
        super().__init__()
        self.compute, self.limit_bytes, self.longest, self.n_bytes = compute, limit_bytes, longest, 0

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= self.longest:
            self.n_bytes += sys.getsizeof(key) + sys.getsizeof(value) + 100  # the entry itself
            if self.n_bytes > self.limit_bytes:
                self.clear()
                self.n_bytes = 0
            self[key] = value
        return value
