"""Near-duplicate groups by SimHash fingerprints, searched in BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.llm.components import connected_components
from eventlake.llm.texts import add_columns
from eventlake.session import ensure_checkpoint_dir

BITS = 64
SEED = 42


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The text's SimHash: a bit is set if it is set in over half of the shingles' hashes.

    Shingles are runs of ``shingle_words`` space-separated lower-case words, repeats included. A
    shorter text is one shingle; a text without words (null and empty ones too) gives zero.
    """
    words = text.encode("utf-8").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    starts = list(accumulate((len(w) + 1 for w in words), initial=0))
    size = min(shingle_words, len(words))
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined[a:b - 1], SEED) for a, b in zip(starts, starts[size:])], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority).view(np.uint64)[0])


def with_fingerprints(documents: DataFrame, text_column: str = "text", shingle_words: int = 3) -> DataFrame:
    """``documents`` with ``fingerprint``, the SimHash as a signed 64-bit number (never null)."""

    def start():
        def work(texts):
            values = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
            return [values.view(np.int64)]

        return work

    return add_columns(documents, text_column, T.StructType([T.StructField("fingerprint", T.LongType())]), start)


def tree_links(prints: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links within ``radius`` bits among distinct fingerprints, as (index, indices linked to it).

    The BK-tree's children are keyed by their integer Hamming distance to the parent. All members
    search it together: at a node, the searchers that may still find something below the child at
    distance d are those whose own distance to the node is within ``radius`` of d.
    """
    everyone = np.arange(len(prints))
    level = [(everyone, everyone)]
    while level:
        members, searchers = level.pop()
        root, below = members[0], members[1:]
        apart = np.bitwise_count(prints[searchers] ^ prints[root]).astype(np.int16)
        near = searchers[(apart <= radius) & (searchers != root)]
        if len(near):
            yield root, near
        if len(below):
            distance = np.bitwise_count(prints[below] ^ prints[root])
            for edge in np.unique(distance):
                follow = searchers[np.abs(apart - int(edge)) <= radius]
                level.append((below[distance == edge], follow))


def _star_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """One link from every linked member of a bucket to the smallest member it is connected with."""
    for batch in batches:
        sources, targets = [], []
        for bucket in batch.column(0):
            values = bucket.values
            nodes = values.field("node").to_numpy()
            prints = values.field("fingerprint").to_numpy().view(np.uint64)
            order = np.argsort(nodes, kind="stable")
            nodes, prints = nodes[order], prints[order]
            parent = list(range(len(nodes)))

            def top(i, parent=parent):
                while parent[i] != i:
                    parent[i] = parent[parent[i]]
                    i = parent[i]
                return i

            for root, near in tree_links(prints, radius):
                for other in near.tolist():
                    a, b = top(int(root)), top(other)
                    if a != b:
                        parent[max(a, b)] = min(a, b)
            for i in range(len(nodes)):
                if (r := top(i)) != i:
                    sources.append(nodes[i])
                    targets.append(nodes[r])
        yield pa.RecordBatch.from_arrays([pa.array(sources, pa.int64()), pa.array(targets, pa.int64())], names=["a", "b"])


def near_links(prints: DataFrame, radius: int = 2, bucket_size: int = 5000) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` has distinct ``fingerprint`` values, each with a distinct ``node`` id. Of radius + 2
    equal blocks of bits, two fingerprints within the radius share at least two, so only members of
    a bucket (a pair of blocks and their values) are searched, each bucket in a BK-tree of its own.
    A bucket of more than ``bucket_size`` members is cut into shards, and every pair of shards is
    searched in a tree of that size, so no task holds an unbounded bucket and no link is lost.
    """
    blocks = radius + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << edges[i + 1]) - (1 << edges[i])) for i in range(blocks)]
    signed = lambda v: v - (1 << 64) if v >= 1 << 63 else v
    keys = [F.struct(F.lit(i * blocks + j).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(signed(masks[i] | masks[j]))).alias("bits"))
            for i in range(blocks) for j in range(i + 1, blocks)]
    members = prints.select("node", "fingerprint", F.explode(F.array(*keys)).alias("key")).select("node", "fingerprint", "key.*")
    crowded = (members.groupBy("pair", "bits").agg(F.count("*").alias("members")).where("members > 1")
               .withColumn("shards", F.ceil(F.col("members") / bucket_size).cast("int")).drop("members"))
    mine = F.pmod(F.xxhash64("node"), F.col("shards")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("shards") - 1),
                        lambda s: F.struct(F.least(s, mine).alias("low"), F.greatest(s, mine).alias("high")))
    buckets = (members.join(crowded, ["pair", "bits"]).withColumn("cell", F.explode(cells))
               .groupBy("pair", "bits", "cell").agg(F.collect_list(F.struct("node", "fingerprint")).alias("members"))
               .select("members"))
    return buckets.mapInArrow(lambda batches: _star_links(batches, radius), "a long, b long").distinct()


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``.

    Fingerprints link at ``radius`` or fewer differing bits, and ``component_id`` is the smallest id
    reachable over links, the document's own included. Texts without words have fingerprint zero
    and link like any other. Documents without an id get the group of their fingerprint's other
    documents, or null. Equal fingerprints are searched once, however many documents share them.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    narrow = documents.select(F.col(id_column).cast("long").alias("node"), F.col(text_column).alias("text"))
    found = with_fingerprints(narrow, "text", shingle_words).drop("text").checkpoint()
    prints = found.groupBy("fingerprint").agg(F.min("node").alias("node")).where("node IS NOT NULL")
    groups = connected_components(near_links(prints, radius))
    classes = (prints.join(groups, "node", "left")
               .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return (found.join(classes, "fingerprint", "left")
            .select(F.col("node").alias(id_column), "fingerprint", "component_id"))
