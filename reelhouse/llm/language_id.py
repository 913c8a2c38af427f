"""Tell the language of texts from word and character frequencies learned from labelled texts.

Word-first backoff: a word known from training counts with its logarithmic frequency in
each language. An unseen word falls back to the character n-grams it is made of, the
longest that any language knows, down to single letters. The language with the highest sum
over all words of the text wins; the score is its probability among the learned languages.

The model is fitted on a sample of bounded size, so that it fits into every task: at most
about `documents_per_language` labelled texts of each language, chosen by a hash of their
id. It keeps every word and n-gram of the sample, but only for the languages that have it, so it
grows with the sample and not with the number of languages squared. A text that is null or has
no letters has the language `und` and the score 0. Rows without a language teach nothing.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.worker_memory import release

UNKNOWN = "und"
LONGEST_GRAM = 5
_WORDS = re.compile(r"[^\W\d_]+")


@dataclass
class LanguageModel:
    """How often each language has each piece; kind 0 are words, kind n the n-grams.

    Entry i belongs to the piece with the digest `digests[i]` (sorted) and the language number
    `owners[i]`. `gains[i]` is the logarithm of how much more frequent the piece is there than one
    never seen, whose own log frequency is `unseen[kind, language]`.
    """

    languages: list[str]
    digests: np.ndarray
    owners: np.ndarray
    gains: np.ndarray
    unseen: np.ndarray

    def scores(self, words: dict[str, int]) -> np.ndarray:
        """Each language's log frequencies summed over the words, which come with their counts.

        All words of a text are looked up together, then the n-grams of those still unknown,
        from the longest on. A word's known n-grams count with their mean.
        """
        total, left, times = np.zeros(len(self.languages)), list(words), np.fromiter(words.values(), float, len(words))
        for kind in (0, *range(LONGEST_GRAM, 0, -1)):
            pieces = [[word] for word in left]
            if kind:
                pieces = [[word[i : i + kind] for i in range(len(word) - kind + 1)] for word in (f" {word} " for word in left)]
            places = np.repeat(np.arange(len(left)), [len(p) for p in pieces])
            # The same digest as xxhash64 in SQL.
            wanted = np.array([xxhash.xxh64_intdigest(f"{kind}{piece}".encode(), 42) for p in pieces for piece in p], np.uint64)
            first = np.searchsorted(self.digests, wanted)
            lengths = np.searchsorted(self.digests, wanted, "right") - first
            n_known = np.bincount(places, lengths > 0, len(left))
            entries = np.arange(lengths.sum()) + np.repeat(first - np.cumsum(lengths) + lengths, lengths)
            weights = (times / np.maximum(n_known, 1))[np.repeat(places, lengths)]
            total += np.bincount(self.owners[entries], weights * self.gains[entries], len(self.languages))
            total += self.unseen[kind] * times[n_known > 0].sum()
            unknown = np.flatnonzero(n_known == 0)
            if not len(unknown):
                break
            left, times = [left[i] for i in unknown], times[unknown]
        return total


def _model(languages: list[str], counts: pa.Table) -> LanguageModel:
    """The model from the columns digest, kind, lang and n, one row per piece and language."""
    digests, kinds, n = (counts[c].to_numpy() for c in ("digest", "kind", "n"))
    digests, owners = digests.astype(np.int64).view(np.uint64), pc.index_in(counts["lang"], pa.array(languages, pa.string())).to_numpy()
    n_kinds = LONGEST_GRAM + 1
    totals = np.bincount(kinds * len(languages) + owners, n, n_kinds * len(languages)).reshape(n_kinds, -1)
    n_pieces = np.array([len(np.unique(digests[kinds == kind])) for kind in range(n_kinds)])
    # Half an occurrence stands for none.
    unseen = np.log(0.5 / np.maximum(totals + 0.5 * n_pieces[:, None], 0.5))
    order = np.argsort(digests, kind="stable")
    return LanguageModel(languages, digests[order], owners[order].astype(np.int32), np.log1p(2 * n[order]).astype(np.float32), unseen)


def _grams(word: Column, n: int) -> Column:
    starts = F.when(F.length(word) >= n, F.sequence(F.lit(1), F.length(word) - n + 1))
    return F.transform(starts, lambda start: word.substr(start, F.lit(n)))


def fit(labelled: DataFrame, id_column: str, text_column: str, language_column: str, documents_per_language: int = 2_000) -> LanguageModel:
    """Learn from the rows of `labelled` that have a text and a language."""
    rows = labelled.select(
        F.xxhash64(id_column).alias("place"), F.col(text_column).alias("text"), F.col(language_column).alias("lang")
    ).where("text is not null and lang is not null")
    shares = {r["lang"]: min(1.0, documents_per_language / r["count"]) for r in rows.groupBy("lang").count().collect()}
    if not shares:
        none = np.empty(0, np.int32)
        return LanguageModel([], none.astype(np.uint64), none, none.astype(np.float32), np.empty((LONGEST_GRAM + 1, 0)))
    share = F.element_at(F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]), F.col("lang"))
    sample = rows.where((F.col("place") / 2.0**64 + 0.5) < share)

    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    counted = sample.select("lang", words.alias("piece")).groupBy("lang", "piece").agg(F.count("*").alias("n")).checkpoint()
    framed = F.concat(F.lit(" "), "piece", F.lit(" "))
    kinds = [counted.select(F.lit(0).alias("kind"), "piece", "lang", "n")]
    for n in range(1, LONGEST_GRAM + 1):
        kinds.append(counted.select("lang", "n", F.explode(_grams(framed, n)).alias("gram")).groupBy("lang", "gram").agg(F.sum("n").alias("n")).select(
            F.lit(n).alias("kind"), F.col("gram").alias("piece"), "lang", "n"
        ))
    digest = F.xxhash64(F.concat(F.col("kind").cast("string"), "piece")).alias("digest")
    return _model(sorted(shares), reduce(DataFrame.unionByName, kinds).select(digest, "kind", "lang", "n").toArrow())


class _Identifier:
    def __init__(self, model: LanguageModel):
        self._model = model

    def __call__(self, text: str) -> tuple[str, float]:
        words = Counter(_WORDS.findall(text.lower()))
        if not self._model.languages or not any(c.isalpha() for word in words for c in word):
            return UNKNOWN, 0.0
        scores = self._model.scores(words)
        chances = np.exp(scores - scores.max())
        best = int(scores.argmax())
        return self._model.languages[best], float(chances[best] / chances.sum())


def identified(text: Column, model: LanguageModel) -> Column:
    """struct<language string, score double> of the text."""

    identify = _Identifier(model)

    @F.arrow_udf("language string, score double")
    def languages(texts: pa.Array) -> pa.Array:
        release()
        found = [identify(t.as_py() or "") for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["language", "score"]
        )

    return languages(text)
