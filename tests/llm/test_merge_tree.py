import random
import tracemalloc

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from adreach.llm.merge_tree import codec, merge_long, merge_pieces, with_token_ids
from tests.llm.helpers import ODD_TEXTS, documents, tokenizer


def test_encoding_and_decoding_equal_the_tokenizers_on_random_texts():
    path, draw = tokenizer("word_bpe_49k.json"), random.Random(4)
    bits = [" ", "\n", "a", "The", "É", "1", "!", "'s", "<|endoftext|>", "\xa0", "日本", "😀", "Σ", "ß", "hello world", "=" * 200]
    texts = ["".join(draw.choices(bits, k=draw.randint(0, 12))) for _ in range(2000)]
    ids, starts = codec(path).encode(pa.array(texts))
    decoded, plain = codec(path).decode(ids, starts).to_pylist(), Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        expected = plain.encode(text, add_special_tokens=False).ids
        assert ids[starts[i]:starts[i + 1]].tolist() == expected
        assert decoded[i] == plain.decode(expected, skip_special_tokens=False)


def test_rows_and_long_pieces_merge_alike():
    bpe, draw = codec(tokenizer("word_bpe_49k.json")), random.Random(5)
    for n in (1, 2, 17, 100):
        piece = bpe.inner[[draw.choice(b"aehnrst") for _ in range(n)]]
        merged = merge_pieces(piece, np.array([n]), bpe.table)[0]
        assert merge_long(piece.tolist(), bpe.table) == memoryview(merged).cast("I").tolist()


def test_many_pieces_are_merged_in_little_memory():
    bpe, pieces = codec(tokenizer("word_bpe_49k.json")), 100_000
    symbols = bpe.inner[np.random.default_rng(6).choice(list(b"aehnrst"), 8 * pieces)]
    tracemalloc.start()
    try:
        assert len(merge_pieces(symbols, np.full(pieces, 8), bpe.table)) == pieces
        assert tracemalloc.get_traced_memory()[1] < 40 << 20
    finally:
        tracemalloc.stop()


def test_known_words_stay_few():
    bpe = codec(tokenizer("word_bpe_49k.json"))
    for start in range(0, 400_000, 40_000):
        bpe.encode(pa.array([" ".join(f"w{i}" for i in range(start, start + 40_000))]))
    assert len(bpe.known.recent) + len(bpe.known.older) < 200_000


def test_odd_rows_keep_other_columns(spark):
    df = with_token_ids(documents(spark, extra="token_ids source"), tokenizer("word_bpe_49k.json"))
    rows = {r["doc_id"]: r for r in df.collect()}
    assert len(rows) == len(ODD_TEXTS) and rows[0]["source"] == "own"
    assert rows[1]["token_ids"] == rows[2]["token_ids"] == [] and rows[2]["decoded"] == ""
    assert with_token_ids(documents(spark, []), tokenizer("word_bpe_49k.json")).count() == 0
