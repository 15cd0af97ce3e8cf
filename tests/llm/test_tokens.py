"""Token ids, the token store, packing and byte pairs against the libraries' own results."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventide.llm import byte_pairs, packing, rans, token_files
from eventide.llm.vocab import WordEncoder
from tests.llm.conftest import ODD_TEXTS, prose

FOLDER = os.environ["TOKENIZER_DIR"]
PIECES = [" ", "  ", "\n", "\t", "\r\n", "a", "Zb", "é", "ß", "12", "'s", "'ll", "!!", "<|endoftext|>", "　",
          "́", "\x1c", "\x00", "Σ", "İ", "日本", "😀", "ª"]


def mixed_texts(count=4000):
    rng = np.random.default_rng(5)
    return ["".join(rng.choice(PIECES, rng.integers(0, 14))) for _ in range(count)]


def plain_ids(name, texts):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, name))
    tokenizer.encode_special_tokens = True
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_encoder_gives_the_ids_of_whole_texts(name):
    texts = mixed_texts() + ODD_TEXTS
    encoder = WordEncoder(os.path.join(FOLDER, name), max_words=500)
    assert [np.frombuffer(encoder.encode(t), "<u4").tolist() for t in texts] == plain_ids(name, texts)


@pytest.mark.parametrize("size", [0, 1, rans.LANES, rans.LANES + 1, 700_000])
def test_range_coder_round_trip(size):
    ids = (np.random.default_rng(size).zipf(1.3, size) % 50_000).astype(np.uint32)
    assert (rans.decode_segment(rans.encode_segment(ids, 300_000)) == ids).all()


def test_range_coder_decodes_between_checkpoints_and_notices_damage():
    ids = np.random.default_rng(0).integers(0, 900, 800_000).astype(np.uint32)
    table, step = rans.FrequencyTable.of(ids), rans.CHECKPOINT_ROWS * rans.LANES
    block = rans.encode_block(ids, table)
    assert (rans.decode_block(block, table, 1, 2) == ids[step:2 * step]).all()
    assert (rans.decode_block(block, table, 2) == ids[2 * step:]).all()
    damaged = block[:-4] + bytes(4 * [block[-1] ^ 255])
    with pytest.raises(ValueError):
        rans.decode_block(damaged, table)


def test_token_store_keeps_order_and_ids(spark, make_documents, save):
    texts = ODD_TEXTS + [prose(i) for i in range(40)]
    base = save(documents=make_documents(texts).repartition(5))
    rows = token_files.token_file_index(spark, base).orderBy("doc_id").collect()
    start = 0
    for row, ids in zip(rows, plain_ids("byte_bpe_50k.json", texts), strict=True):
        ids = np.array(ids + [0], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_token_store_of_an_empty_table(spark, make_documents, save):
    assert token_files.token_file_index(spark, save(documents=make_documents([]))).count() == 0


def test_store_returns_the_ids_themselves(spark, make_documents, scratch):
    token_files.write_store(make_documents(["a b", None]), scratch + "/store",
                            os.path.join(FOLDER, "byte_bpe_50k.json"))
    rows = token_files.read_documents(spark.read.parquet(scratch + "/store")).orderBy("doc_id").collect()
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == [[64, 275, 0], [0]]


def test_packing_uses_every_token_once_without_padding(spark, make_documents, save):
    texts = ODD_TEXTS + [prose(i, 50 + 37 * i % 900) for i in range(60)]
    base = save(documents=make_documents(texts).repartition(3))
    pieces = packing.packed_sequences(spark, base).toPandas()
    expected = [np.array(ids + [1], "<u4") for ids in plain_ids("word_bpe_49k.json", texts)]
    for doc_id, rows in pieces.groupby("doc_id"):
        at, ids = 0, expected[doc_id]
        for row in rows.sort_values("start").itertuples():
            assert row.start == at and row.doc_tokens == len(ids)
            assert row.ids_crc32 == zlib.crc32(ids[at:at + row.length].tobytes())
            at += row.length
        assert at == len(ids)
    assert pieces.doc_id.nunique() == len(texts)
    for _, rows in pieces.groupby("sequence_id"):
        rows = rows.sort_values("offset")
        assert rows.offset.tolist() == (rows.length.cumsum() - rows.length).tolist()
        total = int(rows.length.sum())
        assert total == packing.LENGTH or (total < packing.LENGTH and total & (total - 1) == 0)


def test_packing_balances_cost():
    lengths = np.random.default_rng(3).integers(20, 1500, 800).tolist()
    costs = [sum(n + n * n / packing.QUADRATIC for _, _, n in s) for s in packing.pack(lengths)
             if sum(n for _, _, n in s) == packing.LENGTH]
    in_order, room, cost = [], packing.LENGTH, 0.0
    for n in lengths:  # the same documents, laid end to end and chopped
        while n:
            part = min(n, room)
            cost += part + part * part / packing.QUADRATIC
            n, room = n - part, room - part
            if not room:
                in_order.append(cost)
                room, cost = packing.LENGTH, 0.0
    assert np.std(costs) < 0.8 * np.std(in_order)


def test_byte_pairs_match_the_library_and_decode_to_the_text(spark, make_documents, save):
    texts = ODD_TEXTS + mixed_texts(300) + [prose(9, 20_000)]
    base = save(documents=make_documents(texts))
    encoding = byte_pairs.load_encoding(os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken"))
    for row in byte_pairs.encoding_digests(spark, base).collect():
        text = texts[row.doc_id] or ""
        ids = encoding.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_segments_are_cut_only_at_safe_spaces():
    encoding = byte_pairs.load_encoding(os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken"))
    for text in mixed_texts(500):
        parts = list(byte_pairs.segments(text, 3))
        assert "".join(parts) == text
        assert sum((encoding.encode_ordinary(p) for p in parts), []) == encoding.encode_ordinary(text)
