from hashlib import sha256

import pyarrow as pa

from adreach.llm.chat import MARKS, conversation_digests, escaped, token_bytes, unescaped, with_turn_tokens
from tests.llm.helpers import tokenizer

# Chat turns made up for the test; many hold the strings that mark turns.
TEXTS = ["Hi", "<|end|>", "<\\|end|>", "<\\\\|turn|> <|text|><|endoftext|>", None, "", "\\### Assistant: </turn> ok", "long " * 2000, "é\0ü"]


def test_escaping_can_be_undone_and_hides_marks():
    texts = [t for t in TEXTS if t is not None]
    for text, safe in zip(texts, escaped(pa.array(texts)).to_pylist()):
        assert unescaped(safe) == text and not any(m in safe for m in (*MARKS, "<|endoftext|>"))


def test_turns_round_trip_and_only_answers_are_learned(spark):
    path = tokenizer("byte_bpe_50k.json")
    rows = [(c, i, role, t) for c in (1, 2) for i, (role, t) in enumerate(zip(["user", "assistant", None] * 3, TEXTS[c:] + TEXTS[:c]))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "'own' as learn_to")
    stored = with_turn_tokens(turns, path)
    marks = range(len(token_bytes(path)) - 3, len(token_bytes(path)))
    assert all([i for i in r["token_ids"] if i in marks] == list(marks) for r in stored.collect())
    found = {r["conv_id"]: r for r in conversation_digests(stored, path).collect()}
    for conv in (1, 2):
        own = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        learned = "".join(t for r, t in own if r == "assistant")
        assert found[conv]["n_turns"] == len(own)
        assert found[conv]["turns_sha256"] == sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (found[conv]["loss_chars"], found[conv]["loss_sha256"]) == (len(learned), sha256(learned.encode()).hexdigest())


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    path = tokenizer("byte_bpe_50k.json")
    assert conversation_digests(with_turn_tokens(empty, path), path).count() == 0
