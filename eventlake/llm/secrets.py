"""Secrets in texts, told from widely copied examples by how many owners share them.

DataFrame functions only: no Python code runs in the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventlake.llm.texts import computed_once
from eventlake.session import ensure_checkpoint_dir

#: Kind, pattern, the group that holds the secret itself, and its least length. The order settles ties.
#: Matches are taken from left to right without overlap; one with too short a secret is dropped.
KINDS = (
    ("assign", r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Formats that vendors give their keys. A match counts only where it looks live.
VENDOR = ("vendor", r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,}|[rs]k_live_[A-Za-z0-9]{16,}"
                    r"|AIza[A-Za-z0-9_-]{35}|eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", 0, 20)
#: From so many owners on, a secret is a copied example.
SHARED_BY = 5


def _matches(text: Column, matches: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Matches in text order, each with its length and that of the text since the one before (in code points)."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)

    def described(step: Column) -> Column:
        secret = F.regexp_extract(step["match"], pattern, group)
        return F.struct(F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), step["gap"].alias("gap"), F.length(step["match"]).alias("size"),
                        F.when(F.length(secret) >= least, F.sha2(secret, 256)).alias("hash"))

    steps = F.transform(F.arrays_zip(matches.alias("match"), F.slice(gaps, 1, F.size(matches)).alias("gap")), described)
    return F.when(F.size(matches) > 0, steps).otherwise(F.array().cast("array<struct<rank:int,kind:string,gap:int,size:int,hash:string>>"))


def find_secrets(documents: DataFrame, repository_column: str, owner_column: str,
                 id_column: str = "doc_id", text_column: str = "text", shared_by: int = SHARED_BY) -> DataFrame:
    """One row per document: its id and ``secrets``, ordered by start.

    Each secret has start and end (code points, end exclusive), kind, ``repositories`` and ``owners``
    (how many distinct ones hold the same secret anywhere in the corpus) and ``live``: fewer than
    ``shared_by`` owners hold it. Vendor formats are listed only where they look live. Null and
    empty texts have none; documents without a repository or owner count for neither. Repeated
    rows and ids stay apart.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    kinds = (*KINDS, VENDOR)
    found = documents.select(F.col(id_column).alias("id"), F.col(repository_column).alias("repository"),
                             F.col(owner_column).alias("owner"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    for kind, pattern, _, _ in kinds:
        found = found.withColumn(kind, F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
    matches = F.concat(*[_matches(F.col("text"), F.col(k[0]), i, *k) for i, k in enumerate(kinds)])
    found = found.select(F.monotonically_increasing_id().alias("row"), "id", "repository", "owner", matches.alias("matches")).checkpoint()
    steps = found.select("row", "repository", "owner", F.posexplode("matches").alias("place", "match")).select("*", "match.*")
    spread = (steps.where("hash IS NOT NULL").groupBy("hash")
              .agg(F.countDistinct("repository").alias("repositories"), F.countDistinct("owner").alias("owners")))
    # Lengths add up to places, so a text with very many matches takes no longer for each.
    end = F.sum(F.col("gap") + F.col("size")).over(W.partitionBy("row", "rank").orderBy("place")).cast("int")
    held = steps.withColumn("end", end).withColumn("start", F.col("end") - F.col("size")).where("hash IS NOT NULL")
    judged = held.join(spread, "hash").withColumn("live", F.col("owners") < shared_by)
    own = (judged.where((F.col("kind") != VENDOR[0]) | F.col("live")).groupBy("row")
           .agg(F.array_sort(F.collect_list(F.struct("start", "rank", "end", "kind", "repositories", "owners", "live"))).alias("secrets")))
    none = F.array().cast(own.schema["secrets"].dataType)
    return found.select("row", "id").join(own, "row", "left").select(F.col("id").alias(id_column), F.coalesce("secrets", none).alias("secrets"))


def mask(text: Column, spans: Column, label: str = "[SECRET]") -> Column:
    """``text`` with each span replaced by ``label``; spans that overlap share one label.

    With starts and ends each in order, a span overlaps no earlier one if as many spans have ended by
    its start as have started before it. Four bytes a character let each piece be cut out by its place.
    """
    def masked(parts: Column) -> Column:
        points, starts, ends = parts["points"], parts["starts"], parts["ends"]
        piece = lambda start, size: F.decode(F.substr(points, 4 * start + 1, 4 * size), "UTF-32")

        def before(start: Column, i: Column) -> Column:
            ended = F.coalesce(F.get(ends, i - 1), F.lit(0))
            return F.when(ended <= start, F.concat(piece(ended, start - ended), F.lit(label))).otherwise("")

        last = F.element_at(ends, -1)
        return F.concat(F.array_join(F.transform(starts, before), ""), piece(last, F.octet_length(points)))

    parts = F.struct(F.encode(text, "UTF-32").alias("points"), F.sort_array(F.transform(spans, lambda s: s["start"])).alias("starts"),
                     F.sort_array(F.transform(spans, lambda s: s["end"])).alias("ends"))
    return F.when(F.size(spans) > 0, computed_once(parts, masked)).otherwise(text)
