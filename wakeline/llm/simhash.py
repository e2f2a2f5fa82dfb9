"""Near-duplicate documents by SimHash fingerprints, compared through pivot distance tables.

Fingerprints within the allowed bit distance share whole bit blocks, so only
fingerprints that agree on a block pair are ever compared. Within such a bucket,
a table of Hamming distances to fixed reference fingerprints discards
candidates: two fingerprints at distance d differ by at most d in every
coordinate. The survivors' own distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wakeline.llm.components import components
from wakeline.sources.stage import materialize

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
#: Most fingerprints of one bucket that are compared in one piece; larger buckets are split.
BUCKET = 4096
#: Reference fingerprints of the distance table.
PIVOTS = np.array([xxh64_intdigest(f"pivot {i}", 0) for i in range(12)], np.uint64)
#: For each byte value, its bits, lowest first.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash(text: str | None, size: int = SHINGLE_WORDS, seed: int = 42) -> int:
    """The text's fingerprint: each bit is the majority among the hashes of all word shingles; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)))) if len(words) > size else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), np.uint64)
    octets = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(octets[:, i], minlength=256) @ _BYTE_BITS for i in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(text: str | Column, size: int = SHINGLE_WORDS) -> Column:
    """The fingerprint column of a text column, as a signed 64-bit number; a null text counts as empty."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        values = np.fromiter((simhash(text.as_py(), size) for text in texts), np.uint64, len(texts))
        return pa.array(values.view(np.int64))

    return fingerprints(text)


def near_links(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect what lies within ``distance``: (fingerprint, an earlier one of its group), at most one for each."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    left, links = np.arange(len(prints)), []
    while len(left):
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            at = waiting.pop()
            maybe = np.flatnonzero(np.abs(table[left, 0] - table[at, 0]) <= distance)
            maybe = maybe[(np.abs(table[left[maybe]] - table[at]) <= distance).all(axis=1)]
            maybe = maybe[np.bitwise_count(prints[left[maybe]] ^ prints[at]) <= distance]
            found = left[maybe]
            links += [(int(prints[x]), int(prints[at])) for x in found]
            waiting += found.tolist()
            left = np.delete(left, maybe)
    return links


def _block_keys(distance: int) -> Column:
    """Keys of which two fingerprints within ``distance`` share at least one.

    Of distance + 1 blocks, one is equal in both; of as many parts of the other
    bits, one more. A key names the two and holds their bits.
    """
    def parts(bits: list[int], count: int) -> list[list[int]]:
        return [bits[i * len(bits) // count : (i + 1) * len(bits) // count] for i in range(count)]

    def mask(bits: list[int]) -> int:
        value = sum(1 << b for b in bits)
        return value - (1 << BITS) if value >> (BITS - 1) else value

    masks = []
    for block in parts(list(range(BITS)), distance + 1):
        rest = [b for b in range(BITS) if b not in block]
        masks += [mask(block + part) for part in parts(rest, distance + 1)]
    return F.array(*(F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)))


def fingerprint_links(prints: DataFrame, distance: int = MAX_DISTANCE, bucket: int = BUCKET) -> DataFrame:
    """(a, b) links that connect all of ``prints`` (distinct, column ``print``) lying within ``distance`` of each other.

    A bucket beyond the size ``bucket`` is dealt into parts of about half that
    size, and every two parts meet in a piece of their own: no piece grows with
    the bucket, and no pair is missed. A piece yields fewer links than it has
    fingerprints.
    """
    keyed = prints.select("print", F.explode(_block_keys(distance)).alias("key"))
    large = keyed.groupBy("key").count().where(F.col("count") > bucket)
    large = large.select("key", F.ceil(F.col("count") / (bucket // 2)).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("print", F.lit("part")), F.col("parts")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(F.least(other, part).alias("i"), F.greatest(other, part).alias("j")))
    whole = F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))
    dealt = keyed.join(large, "key", "left").select("print", "key", F.explode(F.when(F.col("parts").isNull(), whole).otherwise(meets)).alias("piece"))
    pieces = dealt.groupBy("key", "piece").agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1)

    @F.arrow_udf("array<struct<a: long, b: long>>")
    def linked(groups: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
        for batch in groups:
            found = [near_links(np.asarray(group.values).view(np.uint64), distance) for group in batch]
            signed = [[{"a": _signed(a), "b": _signed(b)} for a, b in links] for links in found]
            yield pa.array(signed, kind)

    return pieces.select(F.explode(linked("prints")).alias("link")).select("link.*").distinct()


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def near_duplicates(docs: DataFrame, distance: int = MAX_DISTANCE, id_column: str = "doc_id") -> DataFrame:
    """Adds ``component_id`` to documents with a ``fingerprint``: the smallest id among all that near-duplicates reach.

    Two documents are linked when their fingerprints differ in at most
    ``distance`` bits. Rows with equal fingerprints, empty documents included,
    are one group. Ids that are null don't count; a group with no other id gets
    null. Rows are kept one for one; an existing ``component_id`` is replaced.
    ``docs`` is read several times, so pass a stored table.
    """
    spark = docs.sparkSession
    firsts = docs.groupBy(F.col("fingerprint").alias("print")).agg(F.min(id_column).alias("first"))
    firsts = materialize(spark, firsts, "fingerprints")
    roots = components(fingerprint_links(firsts.select("print"), distance))
    grouped = firsts.join(roots, F.col("print") == F.col("node"), "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    lowest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(lowest, "root").select(F.col("print").alias("fingerprint"), "component_id")
    return docs.drop("component_id").join(named, "fingerprint", "left")


def one_of_each_group(docs: DataFrame, size: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents without near duplicates: of each group stays the row with the smallest ``doc_id``.

    Of rows that share that id, one stays; ids that are null come last. Columns
    are those of ``docs``. The documents are written once to the shared folder
    with a row number, which tells repeated rows apart.
    """
    numbered = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"), fingerprint("text", size).alias("fingerprint"))
    numbered = materialize(docs.sparkSession, numbered, "numbered")
    order = numbered.select("row", "fingerprint", F.col("doc.doc_id").alias("doc_id"))
    ranked = order.select("row", "fingerprint", F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row").alias("place"))
    kept = near_duplicates(ranked, distance, "place").select(F.col("component_id.row").alias("row")).distinct()
    return numbered.join(kept, "row", "left_semi").select("doc.*")
