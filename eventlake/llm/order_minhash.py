"""Order MinHash: document fingerprints that react to edits and to moved text alike.

DataFrame functions only: no Python code runs in the tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventlake.llm.texts import computed_once

#: A fingerprint has a place for each of 2**SLOT_BITS groups of k-mers, and TUPLE of the group's k-mers make its hash.
SLOT_BITS, TUPLE, CHARACTERS = 6, 2, 5
#: Hash and place share one long. A place takes 28 bits, more than the longest text that can be encoded here needs.
PLACE_BITS = 28
HASH_BITS = 64 - SLOT_BITS - PLACE_BITS
_PLACE, _HASH = (1 << PLACE_BITS) - 1, (1 << HASH_BITS) - 1
_TOP = 64 - SLOT_BITS


def _low(value: Column, mask: int) -> Column:
    return value.bitwiseAND(F.lit(mask))


def with_order_minhash(frame: DataFrame, text_column: str, name: str) -> DataFrame:
    """``frame`` with the array column ``name``: the text's fingerprint, one number for each filled slot.

    k-mers are runs of five characters (all characters, in a shorter text), so texts without spaces
    are compared like any other. Each carries the number of its earlier occurrences. Every k-mer falls
    into a slot; of each slot the two with the smallest hashes are kept, put back in text order and
    hashed together. Numbers hold hash and place in one long, so that sorting them needs no comparison
    function. Null counts as empty; equal texts get equal fingerprints.
    """
    points, sorted_, repeated, chosen = (f"{name} {part}" for part in ("points", "sorted", "repeated", "chosen"))
    col = lambda c: F.col(f"`{c}`")
    hash_of = lambda packed: F.shiftright(packed, PLACE_BITS)
    pack = lambda hashed, place: F.shiftleft(hashed, PLACE_BITS).bitwiseOR(place)
    # Whether the number x exceeds the i-th of an array, or the one before it, in the bits from ``bit`` up.
    above = lambda array, x, i, bit: x > F.get(array, i).bitwiseOR(F.lit((1 << bit) - 1))
    exceeds = lambda array, x, i, bit: above(array, x, i - 1, bit)

    # Four bytes a character, so that each k-mer is cut out by its place.
    frame = frame.withColumn(points, F.encode(F.coalesce(F.col(text_column), F.lit("")), "UTF-32"))
    starts = F.sequence(F.lit(1), F.greatest(F.octet_length(col(points)) - 4 * CHARACTERS, F.lit(0)) + 1, F.lit(4))
    frame = frame.withColumn(sorted_, F.sort_array(computed_once(col(points), lambda p: F.transform(
        starts, lambda start, i: pack(F.xxhash64(F.substr(p, start, F.lit(4 * CHARACTERS))), i)))))
    # With one more number in front, the number before each stands at its own index.
    frame = frame.withColumn(repeated, computed_once(F.concat(F.array(F.lit(-(1 << 63))), col(sorted_)), lambda before: F.filter(
        col(sorted_), lambda x, i: x <= F.get(before, i).bitwiseOR(F.lit(_PLACE)))))

    # First occurrences keep their hash; later ones get one from it and their number.
    firsts = computed_once(col(repeated), lambda r: F.filter(
        F.sequence(F.lit(1), F.size(r)), lambda i: exceeds(r, F.get(r, i), i, PLACE_BITS)))
    bounds = F.concat(F.array(F.lit(0)), firsts, F.array(F.size(col(repeated))))
    numbers = computed_once(bounds, lambda f: F.flatten(F.transform(
        F.slice(f, 2, F.size(f) - 1), lambda after, k: F.sequence(F.lit(1), F.greatest(after - F.get(f, k), F.lit(1))))))
    # Never null: numbers that may be null are sorted as objects, which takes far longer.
    later = F.zip_with(col(repeated), F.slice(numbers, 1, F.greatest(F.size(col(repeated)), F.lit(0))),
                       lambda x, n: F.coalesce(pack(F.xxhash64(hash_of(x), n), _low(x, _PLACE)), F.lit(0)))
    frame = frame.withColumn(chosen, F.sort_array(F.concat(F.array_except(col(sorted_), col(repeated)), later)))

    # The first numbers of the array have none so far before them to exceed; each of the rest is compared with the one TUPLE before it.
    rest = F.slice(col(chosen), TUPLE + 1, F.greatest(F.size(col(chosen)) - TUPLE, F.lit(0)))
    smallest = F.concat(F.slice(col(chosen), 1, TUPLE),
                        computed_once(col(chosen), lambda a: F.filter(rest, lambda x, i: above(a, x, i, _TOP))))
    slot = lambda packed: F.shiftrightunsigned(packed, _TOP)
    in_order = F.sort_array(F.transform(smallest, lambda x: F.shiftleft(slot(x), _TOP)
                                        .bitwiseOR(F.shiftleft(_low(x, _PLACE), HASH_BITS))
                                        .bitwiseOR(_low(hash_of(x), _HASH))))
    frame = frame.withColumn(repeated, in_order)

    def signature(a: Column) -> Column:
        member = lambda i, j: F.when(slot(F.get(a, i + j)) == slot(F.get(a, i)), _low(F.get(a, i + j), _HASH))
        first = F.filter(F.sequence(F.lit(0), F.size(a) - 1), lambda i: (i == 0) | exceeds(a, F.get(a, i), i, _TOP))
        return F.transform(first, lambda i: F.shiftleft(slot(F.get(a, i)), 26)
                           .bitwiseOR(_low(F.xxhash64(*[member(i, j) for j in range(TUPLE)]), (1 << 26) - 1)))

    return frame.withColumn(name, computed_once(col(repeated), signature)).drop(points, sorted_, repeated, chosen)


def likeness(a: Column, b: Column) -> Column:
    """Share (0 to 1) of the slots filled in either fingerprint that hold the same hash in both."""
    slots = lambda f: F.transform(f, lambda x: F.shiftright(x, 26))
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(slots(a), slots(b)))


def as_text(fingerprint: Column) -> Column:
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 8, "0")), "")


def _range_of(key: Column, cuts: list[int]) -> Column:
    """How many of the sorted cuts lie below the key, by a coarse and then a fine comparison."""
    if not cuts:
        return F.lit(0)
    step = math.isqrt(len(cuts)) + 1
    below = lambda array: F.size(F.filter(array, lambda cut: cut < key))
    whole = below(F.array(*map(F.lit, cuts[step - 1::step]))) * step if len(cuts) >= step else F.lit(0)
    return whole + below(F.slice(F.array(*map(F.lit, cuts)), whole + 1, step))


def with_next(documents: DataFrame, id_column: str, columns: list[str], ranges: int | None = None) -> DataFrame:
    """``documents`` with next_<column> of the next document by descending id; the last one's is the first's.

    Ids are cut into ranges with about equally many rows, each ordered in a task of its own. The
    first row of each range also stands, as a copy, at the end of the range that comes before it.
    Rows without an id come last. Rows with the same id are ordered by ``columns``.
    """
    spark = documents.sparkSession
    ranges = ranges or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = documents.withColumn("key", F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63))))
    cuts = keyed.select(F.percentile_approx("key", [i / ranges for i in range(1, ranges + 1)], 10 * ranges)).first()[0]
    placed = keyed.withColumn("range", _range_of(F.col("key"), sorted(set(cuts or []))))
    firsts = [tuple(r) for r in placed.groupBy("range").agg(F.max("key")).orderBy("range").collect()]  # one row a range
    copies = spark.createDataFrame([(key, firsts[(i + 1) % len(firsts)][0]) for i, (_, key) in enumerate(firsts)], "key long, before int")
    stands = F.struct(F.col("range"), F.lit(False).alias("copy"))
    also = F.struct(F.col("before").alias("range"), F.lit(True).alias("copy"))
    spread = (placed.join(F.broadcast(copies), "key", "left")
              .withColumn("place", F.explode(F.when(F.col("before").isNull(), F.array(stands)).otherwise(F.array(stands, also)))))
    order = W.partitionBy("place.range").orderBy("place.copy", F.desc("key"), *columns)
    led = spread.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
    return led.where(~F.col("place.copy")).select(*documents.columns, *[f"next_{c}" for c in columns])
