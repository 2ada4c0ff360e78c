"""Pack documents into training sequences of several permitted lengths.

Each time a sequence is opened, every permitted length is tried: the longest piece
left goes in first, then always the piece that fills the remaining room best.  The
length that costs least per token placed is opened.  A sequence whose contents fit a
shorter permitted length is cut down to it.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordgrove.session import materialize

LENGTHS = (2048, 4096, 8192)
GROUP_ROWS = 20_000


def fill(sizes: list[int], counts: list[int], room: int) -> tuple[list[tuple[int, int]], int]:
    """Fill ``room`` from pieces of ascending ``sizes``, the largest that fits first.

    Returns how many pieces of which size are taken, and the room left.
    """
    taken, at = [], len(sizes)
    while at := bisect_right(sizes, room, 0, at):
        at -= 1
        n = min(counts[at], room // sizes[at]) if sizes[at] else counts[at]
        taken.append((at, n))
        room -= n * sizes[at]
    return taken, room


def best_fit(pieces: list[int], lengths: list[int], overhead: int) -> list[tuple[int, list[int]]]:
    """Sequences as their length and the sizes of their pieces, each opened at the least cost per token.

    A sequence costs its length plus ``overhead``.
    """
    tally = Counter(pieces)
    sizes = sorted(tally)
    counts = [tally[s] for s in sizes]
    sequences = []
    while sizes:
        best = None
        for length in lengths[bisect_left(lengths, sizes[-1]) :]:
            taken, room = fill(sizes, counts, length)
            cut = lengths[bisect_left(lengths, length - room)]
            cost = (cut + overhead) / max(1, length - room)
            if best is None or cost < best[0]:
                best = cost, cut, taken
        _, length, taken = best
        sequences.append((length, [sizes[at] for at, n in taken for _ in range(n)]))
        for at, n in taken:  # from the largest size down, so that earlier places stay valid
            counts[at] -= n
            if not counts[at]:
                del sizes[at], counts[at]
    return sequences


def pack_group(group: pd.DataFrame, lengths: list[int], overhead: int) -> pd.DataFrame:
    """Pack one group of pieces; pieces of equal size are placed in order of id and start."""
    group = group.sort_values(["size", "id", "start"], ignore_index=True)
    following = {size: int(at) for at, size in reversed(list(enumerate(group["size"])))}
    placed = np.zeros((len(group), 3), dtype=np.int64)
    for number, (length, contents) in enumerate(best_fit(group["size"].tolist(), lengths, overhead)):
        offset = 0
        for size in contents:
            placed[following[size]] = number, offset, length
            following[size] += 1
            offset += size
    return group.assign(bin=placed[:, 0], offset=placed[:, 1], length=placed[:, 2])


def pack_sequences(
    docs: DataFrame, size_col: str, id_col: str = "doc_id", lengths: tuple[int, ...] = LENGTHS, overhead: int = 16
) -> DataFrame:
    """Place every document in a training sequence; nothing is dropped or cut off.

    ``size_col`` is the length of a document in tokens.  One longer than the
    longest permitted length is laid out in pieces.  Returns one row per piece: the
    id, ``start`` and ``size`` within the document, ``sequence`` (an id), ``offset``
    within it and ``length``, its permitted length.  Documents of null or no length get one
    piece of size 0, so that every row comes back; repeated rows are placed as often.

    Pieces are dealt at random into groups of about ``GROUP_ROWS``, packed apart;
    only ids and lengths are shuffled.
    """
    lengths = tuple(sorted(lengths))
    longest = lengths[-1]
    sized = docs.select(F.col(id_col).alias("id"), F.greatest(F.coalesce(F.col(size_col), F.lit(0)), F.lit(0)).cast("bigint").alias("total"))
    last = F.greatest(F.ceil(F.col("total") / longest) - 1, F.lit(0))
    pieces = sized.select("id", "total", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("piece")).select(
        "id", (F.col("piece") * longest).alias("start"), F.least(F.lit(longest), F.col("total") - F.col("piece") * longest).alias("size")
    )
    pieces, _ = materialize(pieces, "pieces")
    groups = max(1, -(-pieces.count() // GROUP_ROWS))
    row = F.xxhash64("id", "start", F.monotonically_increasing_id())
    kind = dict(pieces.dtypes)["id"]
    schema = f"id {kind}, start bigint, size bigint, group bigint, bin bigint, offset bigint, length bigint"
    packed = (
        pieces.withColumn("group", F.pmod(row, F.lit(groups)))
        .groupBy("group")
        .applyInPandas(lambda group: pack_group(group, list(lengths), overhead), schema)
    )
    sequence = F.col("bin") * groups + F.col("group")
    return packed.select(F.col("id").alias(id_col), "start", "size", sequence.alias("sequence"), "offset", "length")
