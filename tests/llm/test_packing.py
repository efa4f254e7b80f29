import random
import zlib
from collections import defaultdict

import numpy as np
from gatehouse.llm.packing import END_ID, pack_documents, plan_sequences
from hypothesis import given, settings
from hypothesis import strategies as st
from tests.llm.support import TOKENIZER_DIR, clashing, documents
from tokenizers import Tokenizer


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(0, 40)))
def test_a_plan_places_every_piece_once_without_gaps(histogram):
    taken, sequences = defaultdict(set), defaultdict(list)
    for p in plan_sequences(histogram, 32):
        for n in range(p.per_sequence * p.sequences):
            rank = p.first + n
            assert rank not in taken[p.length]
            taken[p.length].add(rank)
            sequences[p.sequence + n // p.per_sequence].append((p.offset + n % p.per_sequence * p.length, p.length))
    assert {n: len(ranks) for n, ranks in taken.items()} == {n: c for n, c in histogram.items() if c}
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 32
    assert sorted(sequences) == list(range(len(sequences)))


def test_plans_come_close_to_the_least_number_of_sequences():
    rng = random.Random(3)
    histogram = {n: rng.randrange(20) for n in range(1, 1025)}
    sequences = sum(p.sequences for p in plan_sequences(histogram) if p.offset == 0)
    assert sequences <= 1.01 * sum(n * count for n, count in histogram.items()) / 1024 + 1


def test_pieces_hold_the_documents_ids(spark):
    texts = ["A few words.", None, "", "word " * 3000, "two   spaces \n x", "<|endoftext|> é", "same", "same"]
    docs = clashing(documents(spark, texts))
    tokenizer = Tokenizer.from_file(f"{TOKENIZER_DIR}/byte_bpe_50k.json")
    rows = pack_documents(docs, TOKENIZER_DIR, keep_ids=True).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(r.ids) and len(r.ids) == 4 * r.length
    for i, text in enumerate(texts):
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        assert [r.piece for r in pieces] == list(range(len(pieces)))
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        assert all(r.length == 1024 for r in pieces[1:])
    for pieces in by_sequence.values():
        ends = [0, *[offset + length for offset, length in sorted(pieces)]]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 1024


def test_an_empty_table_packs_into_nothing(spark):
    assert pack_documents(documents(spark, ["x"]).limit(0), TOKENIZER_DIR).count() == 0
