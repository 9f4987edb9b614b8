"""Texts with very many finds must take time in proportion to their length.

All addresses, credentials and notices here are made up for the tests.
"""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from eventlake.llm import licenses, pii, secrets

MANY = 20_000


@pytest.fixture
def within_seconds():
    """Far more than a pass over the text takes, far less than one pass for each find."""
    start = time.monotonic()
    yield
    assert time.monotonic() - start < 25


def test_many_addresses(within_seconds):
    text = " ".join(f"10.{i // 250}.{i % 250}.7" for i in range(MANY))
    base, added = pii.all_spans(text, {})
    assert [text[a:b] for _, a, b in base] == text.split(" ") and not added
    assert len(pii.training_stretches([text.replace(" ", "\n")])) == 2 * MANY


def test_many_notices(within_seconds):
    text = "Éa Licensed under the Apache License, Version 2.\n" * MANY
    n_words, phrases, notices = licenses.NoticeSearch().of(text)
    assert n_words == 8 * MANY and [p["word"] for p in phrases] == list(range(4, 8 * MANY, 8))
    assert {text[n["start"]:n["end"]] for n in notices} == {"Licensed under the Apache License, Version 2"} and len(notices) == MANY


@pytest.fixture
def warm_spark(spark):
    spark.range(1).repartition(2).checkpoint().count()
    return spark


def test_many_secrets(warm_spark, within_seconds):
    spark = warm_spark
    text = "".join(f"é token={i:08d}\n" for i in range(MANY))
    docs = spark.createDataFrame([(1, text, "s")], "doc_id long, text string, source string")
    found = secrets.find_secrets(docs, "source", "source")
    masked = docs.join(found, "doc_id").select("secrets", secrets.mask(F.col("text"), F.col("secrets")).alias("text")).first()
    assert [(s.start, s.end) for s in masked.secrets] == [m.span() for m in re.finditer("token=[0-9]+", text)]
    assert masked.text == "é [SECRET]\n" * MANY


def test_masks_equal_a_plain_walk(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(200):
        text = "".join(rng.choices("aé日😀 ", k=rng.randint(1, 30)))
        spans = sorted((a := rng.randrange(len(text)), rng.randint(a + 1, len(text))) for _ in range(rng.randint(0, 6)))
        out, at = "", 0
        for start, end in spans:
            if start >= at:
                out += text[at:start] + "[SECRET]"
            at = max(at, end)
        rows.append((text, spans, out + text[at:]))
    frame = spark.createDataFrame(rows, "text string, spans array<struct<start:int,end:int>>, want string")
    assert frame.where(secrets.mask(F.col("text"), F.col("spans")) != F.col("want")).count() == 0
