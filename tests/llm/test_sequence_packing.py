"""Packed sequences give back every document's tokens, over rows made up for the tests."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tomeflow.llm import sequence_packing

ODD = [None, "", " ", "\n\n", "it's  the 'S'\tend ", "a b  c \n d  e　 f  g é ü 12 3", "x\u0085 y  z", "ends here<|endoftext|> not", "😀 😀😀", "don't 've ''s !'s", "a" * 9_000, "many words " * 4_000]


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


@pytest.mark.parametrize("size", [2048, 16])
def test_sequences_hold_every_token_once(spark, tokenizer, size):
    draw = random.Random(2)
    texts = ODD + ["".join(draw.choice("ab's 12\n\t  é.!") for _ in range(draw.randrange(200))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 5, 7) for i, t in enumerate(texts)], "doc_id long, text string, length int, offset int")
    packed = sequence_packing.pack(sequence_packing.tokenize(docs, sequence_packing.tokenizer_file(), size), size=size).cache()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed.collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        pieces[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, ids))
    for i, text in enumerate(texts):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [x for _, ids, _ in sorted(pieces[i]) for x in ids] == expected and {n for *_, n in pieces[i]} == {len(expected)}
    assert set(sequences) == set(range(len(sequences)))
    joined = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in sequence_packing.sequences(packed).collect()}
    for number, parts in sequences.items():
        parts.sort()
        assert [offset for offset, _ in parts] == np.cumsum([0, *[len(ids) for _, ids in parts]])[:-1].tolist()
        assert joined[number] == [x for _, ids in parts for x in ids] and len(joined[number]) <= size
    tokens = sum(map(len, joined.values()))
    assert len(joined) <= tokens / size * 1.1 + 1


def test_plan_places_every_length():
    draw = random.Random(5)
    lengths = {n: draw.randrange(1, 2_000_000) for n in draw.sample(range(1, 2049), 700)}
    placed = defaultdict(int)
    for pattern, packs in sequence_packing.plan_packs(lengths):
        assert sum(pattern) <= 2048 and packs > 0
        for length in pattern:
            placed[length] += packs
    assert placed == lengths


def test_repeated_and_missing_rows(spark, tmp_path):
    rows = [(1, "same text"), (1, "same text"), (None, "no id"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    packed = sequence_packing.packed_documents(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.start, r.sequence_id) for r in packed) == [(0, 0, 0), (1, 0, 0), (1, 0, 0), (2, 0, 0)]
    assert [r.ids_crc32 for r in packed if r.doc_id == 2] == [zlib.crc32(b"\1\0\0\0")]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert sequence_packing.pack(sequence_packing.tokenize(empty, sequence_packing.tokenizer_file())).count() == 0
