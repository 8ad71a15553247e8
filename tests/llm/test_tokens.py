import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from caudal.llm.best_fit_packing import best_two_fit, pack_documents
from caudal.llm.tokens import count_tokens, tokenizer_path


def made_up_texts():
    """Words, odd white space, special strings and a long text, put together at random."""
    dice = random.Random(3)
    parts = ["the", "don't", "I'll", "naïve", "東京", "🙂", "12345", "...", "<|endoftext|>", " ", "  ", "\n", "\n\n", "\t", " ", "　", "\x1c", "x" * 300]
    texts = [None, "", " ", "  ", "\n", " a", "a ", "a  b", "a \n b", "a\n b", "<|endoftext|> a"]
    texts += ["".join(dice.choice(parts) + dice.choice(["", " "]) for _ in range(dice.randint(1, 30))) for _ in range(600)]
    return texts + [" ".join(dice.choice(parts[:7]) for _ in range(30_000))] + texts[20:40]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_are_the_library_s(spark, name):
    texts = made_up_texts()
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".json"):
        expected = [len(x.ids) for x in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    else:
        import sentencepiece

        expected = [len(x) for x in sentencepiece.SentencePieceProcessor(model_file=path).encode([t or "" for t in texts])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = {r.doc_id: r for r in count_tokens(docs, path, limit=100).collect()}
    assert [rows[i].n_tokens for i in range(len(texts))] == expected
    assert all(rows[i].n_bytes == len((t or "").encode()) and rows[i].over_limit == (expected[i] > 100) for i, t in enumerate(texts))
    assert count_tokens(docs.limit(0), path).collect() == []


def test_packing_round_trip(spark):
    texts = made_up_texts()
    path, capacity = tokenizer_path(), 256
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(3)
    rows = pack_documents(docs, path, capacity).collect()
    model = Tokenizer.from_file(path)
    ids = [np.array([*model.encode(t or "", add_special_tokens=False).ids, 0], dtype="<u4") for t in texts]
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
        assert zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) == r.ids_crc32
    assert by_doc.keys() == set(range(len(texts)))
    for doc_id, pieces in by_doc.items():
        pieces.sort(key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces)))
        assert [r.start for r in pieces] == [sum(x.length for x in pieces[:i]) for i in range(len(pieces))]
        assert sum(r.length for r in pieces) == len(ids[doc_id]) and all(r.length == capacity for r in pieces[1:])
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [sum(x.length for x in pieces[:i]) for i in range(len(pieces))]
        assert sum(r.length for r in pieces) <= capacity
    assert len(by_sequence) <= 1.01 * sum(map(len, ids)) / capacity + 1
    assert pack_documents(docs.limit(0), path).collect() == []


def test_two_pieces_replace_the_smallest():
    # Greedy filling puts 6 and 3 together and leaves a gap of 1 that 2 and 2 close.
    assert best_two_fit({6: 1, 3: 1, 2: 2}, 10) == [(1, [6, 2, 2]), (1, [3])]


def test_equal_and_null_ids_are_packed_apart(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (4, "a b"), (4, "a b")], "doc_id long, text string")
    rows = pack_documents(docs, tokenizer_path(), 8).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == 4
