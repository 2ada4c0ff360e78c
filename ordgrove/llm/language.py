"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams in order of frequency.  A text gets the
language whose profile is nearest to its own, measured by how many places each
n-gram is out of place.  The nearest profile may still be far away: limits set on
texts of known language tell which texts fit none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Longest n-gram; three code points of 21 bits fill one 64-bit integer.
LONGEST = 3
GROUP_CHARS = 1 << 20
#: Characters in the first piece of a text; each piece after it is twice as long as the one before.
FIRST_PIECE = 20
#: A limit for a size class is set on this many pieces or more.
LEAST_PIECES = 10
#: How many standard deviations above the mean distance a text still fits.
DEVIATIONS = 5.0


def _folded_letters() -> np.ndarray:
    """Per code point its lower-case form if it is a letter, else 0."""
    table = np.zeros(0x110000, dtype=np.uint64)
    for code in range(0x110000):
        sign = chr(code)
        if sign.isalpha():
            lower = sign.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


_letters: list[np.ndarray] = []


def ngrams(text: str) -> np.ndarray:
    """All n-grams of a text's words as integers; 0 marks a word's edge."""
    if not _letters:
        _letters.append(_folded_letters())
    codes = _letters[0][np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    codes = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]
    if len(codes) < 3:
        return np.zeros(0, np.uint64)
    letter = codes != 0
    pairs = codes[:-1] << np.uint64(21) | codes[1:]
    triples = pairs[:-1] << np.uint64(21) | codes[2:]
    return np.concatenate((codes[letter], pairs, triples[letter[1:-1]]))


def _counted(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ordered = np.sort(grams)
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else np.zeros(0, np.int64)
    return ordered[starts], np.diff(np.append(starts, len(ordered)))


@dataclass
class Profiles:
    """Places of n-grams in the profile of each language; ``size`` stands for absent ones."""

    languages: list[str]
    grams: np.ndarray
    places: np.ndarray
    size: int

    def identify(self, text: str | None) -> tuple[str, float, float, int]:
        """The nearest language, how sure that is, how far its profile is, both 0 to 1, and the text's size class.

        At distance 1 no n-gram is in the profile.  Size classes are powers of two of the number of n-grams compared.
        """
        grams, counts = _counted(ngrams(text or ""))
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0, 1.0, 0
        top = np.argsort(-counts, kind="stable")[: self.size]
        grams, own = grams[top], np.arange(len(top))
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        known = self.grams[at] == grams
        distance = np.abs(self.places[:, at[known]] - own[known]).sum(axis=1) + self.size * (~known).sum()
        evidence = -4.0 * distance / (self.size * np.sqrt(len(own)))
        weights = np.exp(evidence - evidence.max())
        best = int(weights.argmax())
        return self.languages[best], float(weights[best] / weights.sum()), float(distance[best] / (self.size * len(own))), len(own).bit_length()


def learn_profiles(texts: DataFrame, text_col: str = "text", lang_col: str = "lang", size: int = 400) -> Profiles:
    """Learn the profile of every language of ``texts``; rows without text or language teach nothing.

    N-grams are counted per task and summed by key; only the ``size`` most frequent
    n-grams of each language reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gathered: dict[str, list[np.ndarray]] = {}
            sums: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
            held = 0
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                grams = ngrams(text.as_py())
                gathered.setdefault(lang, []).append(grams)
                held += len(grams)
                if held > GROUP_CHARS:
                    for name, parts in gathered.items():
                        sums.setdefault(name, []).append(_counted(np.concatenate(parts)))
                    gathered, held = {}, 0
            for name, parts in gathered.items():
                sums.setdefault(name, []).append(_counted(np.concatenate(parts)))
            for name, parts in sums.items():
                keys, index = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
                totals = np.bincount(index, np.concatenate([c for _, c in parts])).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(keys)), pa.array(keys.view(np.int64)), pa.array(totals)], ["lang", "gram", "n"]
                )

    known = texts.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    totals = known.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = totals.withColumn("place", place).where(F.col("place") <= size).select("lang", "gram", "place").collect()
    languages = sorted({r.lang for r in rows})
    grams = np.unique(np.array([r.gram for r in rows], dtype=np.int64).view(np.uint64))
    places = np.full((len(languages), len(grams)), size, dtype=np.int64)
    for r in rows:
        places[languages.index(r.lang), np.searchsorted(grams, np.uint64(r.gram))] = r.place - 1
    return Profiles(languages, grams, places, size)


def growing_pieces(text: str | None) -> Iterator[str]:
    """Cut a whole text into pieces of growing length, so that every text tells about many sizes."""
    start, size = 0, FIRST_PIECE
    while start < len(text or ""):
        yield text[start : start + size]
        start, size = start + size, 2 * size


def distance_limits(texts: DataFrame, profiles: Profiles, text_col: str = "text", lang_col: str = "lang") -> dict[str, list[float]]:
    """Per language and size class the distance up to which a text fits its profile.

    ``texts`` are labelled and were not used to learn ``profiles``.  They are read
    whole, in pieces of growing length; only pieces recognised as what the label says
    count.  Short texts lie farther from their profile than long ones, so a class with
    too few pieces takes the limit of the next smaller class; if there is none, it has no limit.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*batch.columns, strict=True)
            found = [(lang.as_py(), *profiles.identify(piece)) for text, lang in rows for piece in growing_pieces(text.as_py())]
            right = [(lang, distance, size) for lang, nearest, _, distance, size in found if lang == nearest and distance < 1]
            kinds = (pa.string(), pa.float64(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in right], kind) for i, kind in enumerate(kinds)], ["lang", "distance", "size"])

    labelled = texts.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang IS NOT NULL")
    limit = F.mean("distance") + DEVIATIONS * F.stddev("distance")
    sizes = labelled.mapInArrow(run, "lang string, distance double, size int").groupBy("lang", "size")
    found = {(r.lang, r.size): r.limit for r in sizes.agg(F.count("*").alias("n"), limit.alias("limit")).where(F.col("n") >= LEAST_PIECES).collect()}
    limits = {}
    for lang in profiles.languages:
        limits[lang] = [1.0]
        for size in range(1, profiles.size.bit_length() + 1):
            limits[lang].append(found.get((lang, size), limits[lang][-1]))
    return limits


def identify_language(docs: DataFrame, profiles: Profiles, text_col: str = "text", limits: dict[str, list[float]] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, judged by the whole text.

    Null texts and texts without a letter get ``und`` and score 0.  With ``limits``
    so do texts farther from the nearest profile than its limit, and texts that
    share no n-gram with it.  Columns of these two names are replaced.
    """
    names = [c for c in docs.columns if c not in ("lang_pred", "score")]

    def judged(text: str | None) -> tuple[str, float]:
        lang, score, distance, size = profiles.identify(text)
        fits = limits is None or (distance < 1 and distance <= limits[lang][size])
        return (lang, score) if fits else (UNKNOWN, 0.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judged(text.as_py()) for text in batch.column(0)]
            languages, scores = pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], languages, scores], [*names, "lang_pred", "score"])

    given = docs.select(F.col(text_col).alias("_text_"), *[F.col(f"`{c}`") for c in names])
    schema = given.drop("_text_").withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return given.mapInArrow(run, schema)
