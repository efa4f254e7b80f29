import uuid
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from gatehouse.llm.shards import RECORD_END, permute, write_training_order
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tests.llm.support import TOKENIZER_DIR, clashing, documents
from tokenizers import Tokenizer


def test_permutation_is_one_to_one_and_depends_on_the_key():
    for size in (1, 2, 3, 17, 64, 1000, 4097):
        assert sorted(permute(np.arange(size), size, 5).tolist()) == list(range(size))
    assert permute(np.arange(1000), 1000, 1).tolist() != permute(np.arange(1000), 1000, 2).tolist()


def test_shards_hold_all_ids_at_fixed_offsets(spark, tmp_path):
    texts = [f"Document {i} says a few words. " * (i % 7) for i in range(60)] + [None, ""]
    docs = clashing(documents(spark, texts)).coalesce(1)
    shards, manifest = write_training_order(docs, str(tmp_path / "run"), TOKENIZER_DIR, length=32, per_shard=8)
    rows = manifest.orderBy("sequence_id").collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    files = {int(p.parent.name.partition("=")[2]): p.read_bytes() for p in Path(shards.folder).rglob("part-*")}
    assert all(len(content) % shards.stride == 0 for content in files.values())
    ids = []
    for r in rows:
        record = files[r.shard][r.byte_offset:r.byte_offset + shards.stride]
        assert record[-2:] == RECORD_END.encode()
        ids += np.frombuffer(record[:-2], "<u2").tolist()[:r.n_tokens]
    tokenizer = Tokenizer.from_file(f"{TOKENIZER_DIR}/byte_bpe_50k.json")
    assert ids == [n for text in texts for n in [*tokenizer.encode(text or "", add_special_tokens=False).ids, 50256]]
    read = {r.slot: bytes(r.ids) for r in shards.read(spark, 5, 21).collect()}
    assert sorted(read) == list(range(5, min(21, len(rows))))
    for r in rows:
        if r.slot in read:
            assert read[r.slot] == files[r.shard][r.byte_offset:r.byte_offset + shards.stride - 2]


def test_an_empty_table_gives_no_shards(spark, tmp_path):
    _, manifest = write_training_order(documents(spark, ["x"]).limit(0), str(tmp_path / "run"), TOKENIZER_DIR)
    assert manifest.count() == 0


def test_rows_that_change_between_the_passes_are_refused(spark, tmp_path):
    docs = documents(spark, [f"Document {i} says a few words. " * 9 for i in range(40)]).coalesce(1)

    @F.arrow_udf(T.StringType())
    def changing(text):
        return pa.array([uuid.uuid4().hex for _ in text])

    with pytest.raises(PythonException, match="the documents changed"):
        write_training_order(docs.select(changing("text").alias("text")), str(tmp_path / "run"), TOKENIZER_DIR,
                             length=32)
