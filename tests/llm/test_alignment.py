"""Token alignment against a plain version that handles one text at a time, on made-up texts."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from eventlake.llm.alignment import COUNTED_AT_A_TIME, _totals, align_tokenizers

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_LEVEL, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
COPIED = "The same sentence stands in many documents."
TEXTS = [None, "", " ", "a", "Tokenizers disagree about unbelievable wordings.", COPIED, COPIED, COPIED, "日本語 и кириллица 🙂", "two  spaces\n\nand\ttabs",
         "a mark ▁ that is no space", "<|endoftext|> <s> <0x41>", " ".join(["long text"] * 30_000)]


def expected():
    a_model, b_model = Tokenizer.from_file(BYTE_LEVEL), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a_model.encode_special_tokens = True
    aligned, counts = [], Counter()
    for text in TEXTS:
        groups, links = [], []
        a = a_model.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        b_bytes = [bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i)
                   else b_model.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if text and b"".join(b_bytes) == f" {text}".encode():
            a_at = b_at = a_end = b_end = 0
            a_sizes = [len(a_model.id_to_token(i)) for i in a]  # a character stands for a byte
            i = j = 0
            while i < len(a):
                a_end += a_sizes[i]
                i += 1
                while b_end < a_end:
                    b_end += len(b_bytes[j])
                    j += 1
                if a_end == b_end:
                    groups.append(",".join(map(str, a[a_at:i])) + "|" + ",".join(map(str, b[b_at:j])))
                    links.append((a[i - 1], b[j - 1]))
                    a_at, b_at = i, j
            aligned.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
        else:
            aligned.append((0, 0, 0, [], ""))
        counts.update(links)
    most = defaultdict(int)
    for (_, b_id), count in counts.items():
        most[b_id] = max(most[b_id], count)
    return [(a, b, g, len(ls), sum(counts[x] == most[x[1]] for x in ls), sum(counts[x] for x in ls), digest) for a, b, g, ls, digest in aligned]


@pytest.mark.parametrize("most_frequent", [0, 40, 500_000])
def test_equals_one_text_at_a_time(spark, most_frequent):
    rows = [(i, t, 1, "x") for i, t in enumerate(TEXTS)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, links int, digest string").repartition(4)
    got = {r.doc_id: tuple(r)[1:] for r in align_tokenizers(frame, BYTE_LEVEL, PIECES, most_frequent=most_frequent).collect()}
    assert [got[i] for i in range(len(TEXTS))] == expected()


def test_no_documents_and_repeated_ids(spark):
    frame = spark.createDataFrame([(None, "a word"), (1, "a word"), (1, "other")], "doc_id long, text string")
    got = align_tokenizers(frame, BYTE_LEVEL, PIECES).collect()
    assert sorted((r.doc_id or 0, r.n_links > 0) for r in got) == [(0, True), (1, True), (1, True)]
    assert align_tokenizers(frame.where("false"), BYTE_LEVEL, PIECES).count() == 0


def test_links_are_counted_a_bounded_number_at_a_time():
    texts, each = 4_000, 1_000
    links = pa.ListArray.from_arrays(pa.array(range(0, (texts + 1) * each, each), pa.int32()), pa.array(np.tile(np.arange(each), texts)))
    batch = pa.RecordBatch.from_arrays([links, pa.array([2] * texts)], names=["links", "copies"])
    totals = list(_totals(iter([batch])))
    assert len(totals) == texts * each // COUNTED_AT_A_TIME
    assert sum(t.column(1).to_numpy() for t in totals).tolist() == [2 * texts] * each


def test_links_of_copies_count_for_each_copy():
    links = pa.array([[7, 7, 9], [7, 8], [9], []], pa.list_(pa.int64()))
    counts = Counter()
    for batch in _totals(iter([pa.RecordBatch.from_arrays([links, pa.array([1, 3, 1, 5])], names=["links", "copies"])])):
        for pair, number in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts[pair] += number
    assert counts == {7: 5, 8: 3, 9: 2}
