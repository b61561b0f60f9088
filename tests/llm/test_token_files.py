import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from adreach.llm.token_files import (
    pack_texts, read_span, read_token_files, unpack_texts, unpacked_checksums, write_token_files,
)
from tests.llm.helpers import ODD_TEXTS, documents, tokenizer


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 20])
def test_packing_round_trip_and_random_access(bits):
    counts, end = np.array([0, 1, 7, 8, 0, 4095, 4096, 9001]), (1 << bits) - 1
    starts = np.concatenate([[0], np.cumsum(counts)])
    ids = np.random.default_rng(bits).integers(0, 1 << bits, starts[-1]).astype(np.uint32)
    packed, blocks = pack_texts(ids, starts, end, bits)
    found, firsts = unpack_texts(packed, bits)
    for i, n in enumerate(counts):
        own = np.append(ids[starts[i]:starts[i + 1]], np.uint32(end))
        assert (found[firsts[i]:firsts[i] + n + 1] == own).all()
        assert len(packed[i].as_py()) == -(-(n + 1) // 8) * bits
        offsets = np.array(blocks[i].as_py())
        assert len(offsets) == -(-(n + 1) // 4096)
        for start, stop in ((0, 5), (n // 2, n // 2 + 4100), (n, n + 9)):
            assert (read_span(packed[i].as_buffer(), offsets, bits, n + 1, start, stop) == own[start:stop]).all()
    tail, firsts = unpack_texts(packed[5:], bits)
    assert tail[firsts[1]] == ids[starts[6]]


def test_packing_rejects_ids_beyond_the_vocabulary():
    with pytest.raises(ValueError):
        pack_texts(np.array([8], np.uint32), np.array([0, 1]), 0, 3)


def test_stored_ids_equal_the_tokenizers(spark, scratch_dir):
    path = tokenizer("byte_bpe_50k.json")
    write_token_files(documents(spark, extra="shard start n_tokens"), scratch_dir + "/t", path, 0, 50_257)
    rows = {r["doc_id"]: r for r in unpacked_checksums(read_token_files(spark, scratch_dir + "/t")).collect()}
    plain, start = Tokenizer.from_file(path), 0
    for i, text in enumerate(ODD_TEXTS):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (rows[i]["start"], rows[i]["n_tokens"], rows[i]["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_empty_table(spark, scratch_dir):
    write_token_files(documents(spark, []), scratch_dir + "/t", tokenizer("byte_bpe_50k.json"), 0, 50_257)
    assert unpacked_checksums(read_token_files(spark, scratch_dir + "/t")).count() == 0
