"""Find credentials in texts.

Three patterns catch the usual forms: a value assigned to a name such as `token`, cloud
access keys, and long runs of hexadecimal digits. A fourth test needs no pattern: ordinary
writing takes few tokens, while a vocabulary learned from it has no pieces for random
strings. A long run of key characters with few characters per token is reported as
`random`, unless it is a number, a plain word or path, a UUID or a digest of usual length.
Readable words beside a key can hide it, as in a path or behind a name and `=`; so a run that
doesn't look random is split at its separators, and the parts that do are reported.

A null text counts as empty. Offsets are code points, ends exclusive.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.llm.vocabulary import SPLIT

PATTERN_KINDS = ("assign", "access", "hex")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
LEAST_KEY = 20
KEY_RUN = re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{LEAST_KEY},}}")
# From the widest parts to the narrowest, since keys may hold the later ones. "=" at an end is padding.
SEPARATORS = (r"=(?!=|$)", "/", "[_-]")
# Digests (MD5, SHA-1, SHA-2) and UUIDs name things; they give no access.
KNOWN = re.compile(
    r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})"
)
SPANS = "array<struct<kind string, start int, end int>>"


@lru_cache(maxsize=1)
def _encoding(ranks: str):
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


def _looks_random(run: str, encoding, most_characters_per_token: float) -> bool:
    has_digits, has_letters = re.search(r"\d", run), re.search(r"[A-Za-z]", run)
    if not (has_digits and has_letters) or KNOWN.fullmatch(run):
        return False
    return len(run) < most_characters_per_token * len(encoding.encode_ordinary(run))


def _random_parts(
    run: str, start: int, encoding, most_characters_per_token: float, separators: tuple[str, ...] = SEPARATORS
) -> list[tuple[int, int]]:
    """(start, end) of the run if it looks random, else of its widest parts that do."""
    if len(run) < LEAST_KEY:
        return []
    if _looks_random(run, encoding, most_characters_per_token):
        return [(start, start + len(run))]
    while separators and not re.search(separators[0], run):
        separators = separators[1:]
    found = []
    for part in re.split(separators[0], run) if separators else ():
        found += _random_parts(part, start, encoding, most_characters_per_token, separators[1:])
        start += len(part) + 1
    return found


def secrets_in(text: str, encoding, most_characters_per_token: float) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every finding, by start and then in the order assign, access, hex, random."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in KEYWORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    for m in KEY_RUN.finditer(text):
        found += [("random", *part) for part in _random_parts(m[0], m.start(), encoding, most_characters_per_token)]
    order = (*PATTERN_KINDS, "random")
    return sorted(found, key=lambda f: (f[1], order.index(f[0])))


def find_secrets(text: Column, ranks_file: str, most_characters_per_token: float = 2.0) -> Column:
    """array<struct<kind, start, end>> of the credentials in the text."""
    ranks = Path(ranks_file).read_text()

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        encoding = _encoding(ranks)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        rows = (secrets_in(t.as_py() or "", encoding, most_characters_per_token) for t in texts)
        return pa.array([[dict(zip(("kind", "start", "end"), f)) for f in row] for row in rows], kind)

    return spans(text)
