"""Document fingerprints by one-permutation MinHash, with SQL functions only.

Every run of five words is hashed once. The first bits of a hash choose one of
`BINS` bins and each bin keeps its smallest hash; an empty bin copies the first
full one in a random order of its own (optimal densification). The fingerprint
is four bits of every bin, written as hexadecimal digits.
"""

from __future__ import annotations

import random

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.llm.spans import let

BINS = 128
_BIN_BITS = 7
SHINGLE_WORDS = 5

#: Donors looked at one by one before all of them.
_FIRST_DONORS = 6

#: Chance that two different values agree in their four low bits.
_BY_CHANCE = 1 / 16


def _donors() -> Column:
    """All bins in a fixed random order, another for each bin, in one array."""
    order = random.Random(7)
    every = ",".join(str(k) for _ in range(BINS) for k in order.sample(range(BINS), BINS))
    return F.split(F.lit(every), ",").cast("array<int>")


def fingerprint(text: Column) -> Column:
    """`BINS` hexadecimal digits for a whole text.

    Words are `[^\\x20\\x09-\\x0D]+`; a text of fewer than five is one run. Equal
    texts have equal fingerprints. A null, empty or blank text has no runs
    and an empty fingerprint.
    """
    bin_of = lambda value: F.shiftrightunsigned(value, 64 - _BIN_BITS).cast("int")

    def hashes(words: Column) -> Column:
        last = F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))
        return F.sort_array(F.transform(F.sequence(F.lit(0), last), lambda k: F.xxhash64(*[F.get(words, k + n) for n in range(SHINGLE_WORDS)])))

    def smallest(ordered: Column) -> Column:
        new_bin = lambda value, k: F.shiftrightunsigned(value.bitwiseXOR(F.get(ordered, k - 1)), 64 - _BIN_BITS) != 0
        return F.filter(ordered, lambda value, k: (k == 0) | new_bin(value, k))

    def digits(values: Column) -> Column:
        every = F.sequence(F.lit(0), F.lit(BINS - 1))

        def in_bins(bins: Column) -> Column:
            def mark(number: Column) -> Column:
                return F.lower(F.hex(F.get(values, F.array_position(bins, number).cast("int") - 1).bitwiseAND(F.lit(15))))

            return F.transform(every, mark)

        def filled(own: Column) -> Column:
            def mark(number: Column) -> Column:
                donor = lambda k: F.get(own, F.get(_donors(), number * BINS + k))
                # Most empty bins find a full one soon; only the others go through all.
                rest = F.filter(F.transform(F.slice(_donors(), number * BINS + 1, BINS), lambda k: F.get(own, k)), lambda found: found.isNotNull())
                return F.coalesce(F.get(own, number), *[donor(k) for k in range(_FIRST_DONORS)], F.get(rest, F.lit(0)))

            return F.transform(every, mark)

        return F.array_join(let(let(F.transform(values, bin_of), in_bins), filled), "")

    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\v\f\r"))
    return let(bare, lambda own: F.when(own == "", "").otherwise(let(let(let(F.split(own, r"[\x20\x09-\x0D]+"), hashes), smallest), digits)))


def likeness(one: Column, other: Column) -> Column:
    """Estimated similarity (0 to 1) of the texts behind two fingerprints, corrected for chance agreement.

    Two empty fingerprints are alike, an empty and another one are not.
    """

    def compared(pair: Column) -> Column:
        one, other = pair["one"], pair["other"]
        agree = F.filter(F.sequence(F.lit(1), F.lit(BINS)), lambda k: F.substring(one, k, F.lit(1)) == F.substring(other, k, F.lit(1)))
        corrected = F.greatest((F.size(agree) / BINS - _BY_CHANCE) / (1 - _BY_CHANCE), F.lit(0.0))
        return F.when((one == "") | (other == ""), (one == other).cast("double")).otherwise(corrected)

    return let(F.struct(one.alias("one"), other.alias("other")), compared)
