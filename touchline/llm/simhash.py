"""Near-duplicate documents by 64-bit SimHash fingerprints and a covering code.

A fingerprint bit is 1 where it is set in over half the hashes of a text's word
shingles, so texts that share most shingles differ in few bits. To find
fingerprints that differ in at most four bits without comparing all pairs,
each is seen as two halves of 31 bits (two bits are left to the exact
comparison). One of the halves then differs in at most two bits, so some word
lies at most one bit from both.

The anchors are the codewords of the Hamming code of 31 bits, which has
covering radius 1: every word is a codeword or one bit from a single one. Each
half is replicated to every anchor within covering radius plus that one bit,
16 at most, and two alike halves always meet at an anchor. There are 2^26
anchors for each half.

Only distinct fingerprints are compared. At an anchor they are compared in
blocks of bounded size, which return no more than the links that join their
members, not all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.shipping import ship_to_workers
from touchline.llm.components import connected_components
from touchline.llm.tables import shuffled, stored
from touchline.llm.words import LOWER_ASCII, SPACED, text_bytes

#: Differing bits up to which fingerprints are linked. The anchors are laid out for this number.
MOST_BITS = 4

#: Length of the anchors' code.
HALF = 31

#: Fingerprints compared in one place, at most twice as many where two blocks meet.
BLOCK = 1 << 15

#: Shingles whose bits are counted at once.
_AT_ONCE = 1 << 15


def simhash(text: np.ndarray, words: int) -> int:
    """The fingerprint of a text given as bytes; 0 without words."""
    word = SPACED[text] != 0
    last = np.flatnonzero(word & ~np.append(word[1:], False))
    if not len(last):
        return 0
    # Every word with one space behind it.
    keep = word.copy()
    keep[1:] |= word[:-1]
    joined = np.where(word, LOWER_ASCII[text], np.uint8(32))[keep].tobytes()
    ends = np.cumsum(keep)[last]
    starts = np.append(0, ends[:-1] + 1)
    words = min(words, len(ends))
    starts, ends = starts[: len(ends) - words + 1], ends[words - 1 :]
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), _AT_ONCE):
        part = zip(starts[at : at + _AT_ONCE].tolist(), ends[at : at + _AT_ONCE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in part], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(starts), bitorder="little").tobytes(), "little", signed=True)


def fingerprint(text: Column, words: int = 4) -> Column:
    """SimHash of a whole text, as a bigint.

    Words are `[^\\x20\\x09-\\x0D]+` with A-Z read as a-z. A shingle is `words` of them joined by spaces, and
    counts as often as it occurs; a text of fewer words is one shingle. Its hash is XXH64 of the UTF-8 bytes
    with seed 42. A null, empty or blank text has fingerprint 0.
    """
    ship_to_workers()

    def run(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        return pa.array([simhash(data[a:b], words) for a, b in zip(offsets[:-1], offsets[1:])], type=pa.int64())

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "bigint")(text)


def _flips() -> np.ndarray:
    """For what a word's set positions leave when they cancel out, the changes that turn the word into an anchor.

    Positions count from 1, and a codeword's cancel out (their exclusive or is 0). If `left` remains, flipping the
    bit there or any two bits whose positions leave the same gives a codeword; position 0 stands for no bit.
    """
    n = np.arange(HALF + 1)
    bits = np.where(n, 1 << np.maximum(n - 1, 0), 0)
    pairs = [[bits[k] ^ bits[k ^ left] for k in n if k <= k ^ left] for left in n]
    return np.array([(own * 16)[:16] if left == 0 else own for left, own in enumerate(pairs)], dtype=np.int64)


_FLIPS = _flips()


def anchors(halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codewords at most two bits from each word of 31 bits, and how many each word has, 1 or 16."""
    positions = np.arange(1, HALF + 1)
    left = np.zeros(len(halves), dtype=np.int64)
    for k in range(5):
        mask = int((1 << (positions[positions >> k & 1 == 1] - 1)).sum())
        left |= (np.bitwise_count(halves & mask).astype(np.int64) & 1) << k
    found = halves[:, None] ^ _FLIPS[left]
    counts = np.where(left, 16, 1)
    return found[np.arange(16) < counts[:, None]], counts


def _anchored(prints: Column) -> Column:
    """The anchors of both halves, told apart by bit 31."""
    ship_to_workers()

    def run(prints: pa.Array) -> pa.Array:
        values = prints.to_numpy(zero_copy_only=False)
        both = np.stack([values & ((1 << HALF) - 1), values >> HALF & ((1 << HALF) - 1)], axis=1).ravel()
        found, counts = anchors(both)
        found |= np.repeat(np.arange(len(both)) & 1, counts) << HALF
        offsets = np.append(0, np.cumsum(counts.reshape(-1, 2).sum(axis=1)))
        return pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), pa.array(found))

    run.__annotations__ = {"prints": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "array<bigint>")(prints)


def joining_links(prints: np.ndarray) -> list[dict]:
    """Links between unsigned fingerprints, fewer than there are, that join the same ones as all links together."""
    links, waiting, rest = [], [], prints
    while len(rest):
        if not waiting:
            waiting, rest = [rest[0]], rest[1:]
        one = waiting.pop()
        near = np.bitwise_count(rest ^ one) <= MOST_BITS
        if near.any():
            waiting.extend(rest[near])
            links += [{"one": one.astype(np.int64), "other": other} for other in rest[near].astype(np.int64)]
            rest = rest[~near]
    return links


def _joined(members: Column) -> Column:
    ship_to_workers()
    kind = pa.list_(pa.struct([("one", pa.int64()), ("other", pa.int64())]))

    def run(blocks: pa.Array) -> pa.Array:
        return pa.array([joining_links(block.values.to_numpy(zero_copy_only=False).view(np.uint64)) for block in blocks], type=kind)

    run.__annotations__ = {"blocks": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "array<struct<one:bigint,other:bigint>>")(members)


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (`one`, `other`) that join every two of the distinct `fingerprint`s that differ in few bits."""
    keys = prints.select("fingerprint", F.explode(_anchored(F.col("fingerprint"))).alias("anchor"))
    shared = stored(keys.groupBy("anchor").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "anchors")
    # An anchor with many fingerprints is split into blocks, and every two blocks meet.
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    met = keys.join(shuffled(shared), "anchor").select("anchor", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("with"))
    met = met.groupBy("anchor", F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high"))
    return met.agg(F.collect_list("fingerprint").alias("members")).select(F.explode(_joined(F.col("members"))).alias("link")).select("link.*").distinct()


def simhash_groups(docs: DataFrame, words: int = 4) -> DataFrame:
    """`doc_id`, `fingerprint` and `component` for every row of `docs`.

    Fingerprints that differ in four bits or fewer are linked, and `component`
    is the smallest `doc_id` that can be reached over links, the row's own
    included. `docs` has `doc_id`, of any type with an order, and `text`;
    other columns are ignored. Texts without words share fingerprint 0 and are
    linked like any others. Rows without an id take part, but name a component
    only if it has no other rows; its name is null then. An empty table gives
    an empty result.
    """
    rows = stored(docs.select("doc_id", fingerprint(F.col("text"), words).alias("fingerprint")), "fingerprints")
    nodes = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "nodes")
    groups = connected_components(linked_fingerprints(nodes.select("fingerprint")))
    placed = nodes.join(shuffled(groups.withColumnRenamed("node", "fingerprint")), "fingerprint", "left")
    placed = placed.select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("group"))
    names = placed.groupBy("group").agg(F.min("first").alias("component"))
    placed = placed.join(shuffled(names), "group").select("fingerprint", "component")
    return rows.join(shuffled(placed), "fingerprint").select("doc_id", "fingerprint", "component")


def run_simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document, as 16 hexadecimal digits, and the group that it belongs to."""
    groups = simhash_groups(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), F.col("component").alias("component_id"))
