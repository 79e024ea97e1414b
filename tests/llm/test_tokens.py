"""Token ids, packed sequences and token files against the tokenizer and exact round trips."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from curul.llm import ans
from curul.llm.packing import pack_documents, write_length_buckets
from curul.llm.token_store import read_token_store, write_token_store
from curul.llm.tokens import TextEncoder, default_tokenizer

TEXTS = [None, "", " \n\t", "Hello, World!! it's DON'T <|endoftext|>x.. co\x1cde ß.\n\nx", "İstanbul ΑΣ. ΑΣ é 12 345, ²",
         "a b  c", "the end. The END; the, end", " ".join(f"w{i % 97} thing{i % 13}." for i in range(5000))]


def ids(text, end):
    return Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids + [end]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_gives_the_tokenizers_ids(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole = Tokenizer.from_file(path)
    encoder = TextEncoder(path, cache_words=3)
    for _ in range(2):  # the second time from memory that was emptied between
        found, lengths = encoder.encode(pa.array(TEXTS), 9)
        want = [whole.encode(t or "", add_special_tokens=False).ids + [9] for t in TEXTS]
        assert lengths.tolist() == [len(x) for x in want] and found.tolist() == [i for x in want for i in x]


def test_coded_ids_come_back_and_damage_is_noticed():
    rng = np.random.default_rng(4)
    for n, top in ((1, 1), (ans.BLOCK + 1, 40_000), (9_999, 2), (9_999, 4_000_000_000)):
        values = np.minimum(rng.zipf(1.3, n), top).astype(np.uint32)
        coded = ans.encode(values)
        assert (ans.decode(coded) == values).all()
    words = bytearray(coded.words)
    words[0] ^= 1
    with pytest.raises(ValueError):
        ans.decode(coded._replace(words=bytes(words)))


def test_pieces_make_up_every_document(spark, tmp_path):
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(TEXTS)] + [(5, TEXTS[5], "a")], "doc_id long, text string, length string")
    pieces = pack_documents(docs, default_tokenizer(), max_tokens=256)
    rows = pieces.collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert all(r.length & (r.length - 1) == 0 and r.length <= 256 and r.offset == 0 and len(r.token_ids) == 4 * r.length for r in rows)
    for i, text in enumerate(TEXTS):
        want = ids(text, 1) * (2 if i == 5 else 1)
        own = [r for r in sorted(rows, key=lambda r: (r.sequence_id)) if r.doc_id == i]
        assert np.frombuffer(b"".join(r.token_ids for r in own), "<u4").tolist() == want
        assert all(r.doc_tokens == len(ids(text, 1)) for r in own) and own[0].start == 0
    write_length_buckets(pieces, str(tmp_path / "buckets"))
    assert spark.read.parquet(str(tmp_path / "buckets")).count() == len(rows)
    assert pack_documents(docs.limit(0), default_tokenizer()).count() == 0
    with pytest.raises(ValueError):
        pack_documents(docs, default_tokenizer(), max_tokens=100)


def test_token_files_hold_documents_in_order(spark, tmp_path):
    order = [*range(len(TEXTS))]
    random.Random(5).shuffle(order)
    docs = spark.createDataFrame([(i * 10, TEXTS[i], "a") for i in order], "doc_id long, text string, n string").repartition(3)
    write_token_store(docs, str(tmp_path / "store"), default_tokenizer(), segment_tokens=50)
    start = 0
    rows = sorted(read_token_store(spark, str(tmp_path / "store")).collect())
    assert len(rows) == len(TEXTS)
    for i, r in enumerate(rows):
        want = ids(TEXTS[i], 2)
        assert (r.doc_id, r.start, r.n_tokens) == (i * 10, start, len(want))
        assert np.frombuffer(r.token_ids, "<u4").tolist() == want
        start += len(want)
    write_token_store(docs.limit(0), str(tmp_path / "none"), default_tokenizer())
    assert read_token_store(spark, str(tmp_path / "none")).count() == 0
