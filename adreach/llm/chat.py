"""Conversations as token ids with a loss mask, assembled turn by turn.

A turn is ``<|turn|>`` role ``<|text|>`` text ``<|end|>``. The marks are
reserved ids above the tokenizer's vocabulary; role and text are encoded by
themselves, so no text can produce a mark. A control string that occurs inside
a text is escaped with a backslash after its first character, one more than it
had, which can always be undone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adreach.llm.merge_tree import byte_characters
from adreach.llm.texts import with_text_columns
from adreach.llm.token_files import text_encoder

MARKS = ("<|turn|>", "<|text|>", "<|end|>")
CONTROL = r"<(\\*)\|(turn|text|end|endoftext)\|>"
ESCAPED = re.compile(CONTROL.replace(r"(\\*)", r"\\(\\*)"))
LEARNED_ROLE = "assistant"


def escaped(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, CONTROL, r"<\1\\|\2|>")


def unescaped(text: str) -> str:
    return ESCAPED.sub(r"<\1|\2|>", text)


@cache
def token_bytes(tokenizer_file: str) -> list[bytes]:
    """The bytes of every id of a byte-level tokenizer, then those of the marks."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    special = {i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
    out = [b""] * tokenizer.get_vocab_size()
    for token, i in tokenizer.get_vocab().items():
        out[i] = special.get(i) or bytes(byte_of[c] for c in token)
    return out + [m.encode() for m in MARKS]


def with_turn_tokens(turns: DataFrame, tokenizer_file: str, role: str = "role", text: str = "text") -> DataFrame:
    """``turns`` with ``token_ids`` and ``learn_from``, ``learn_to``: the ids under the loss mask.

    Only texts of the assistant are learned. A null role or text is empty.
    Concatenating a conversation's turns in order gives its training sequence.
    """
    both = turns.withColumn("__both", F.struct(F.coalesce(F.col(role), F.lit("")).alias("r"), F.coalesce(F.col(text), F.lit("")).alias("t")))
    # Role and text travel in one column; the role ends at the first zero character.
    joined = both.withColumn("__both", F.concat(F.translate("__both.r", "\0", ""), F.lit("\0"), F.col("__both.t")))

    def make():
        encode, first_mark = text_encoder(tokenizer_file), len(token_bytes(tokenizer_file)) - len(MARKS)

        def run(values: pa.Array) -> list:
            cut = pc.split_pattern(values, "\0", max_splits=1)
            roles, bodies = pc.list_element(cut, 0), pc.list_element(cut, 1)
            role_ids, role_at = encode(escaped(roles))
            text_ids, text_at = encode(escaped(bodies))
            n_role, n_text = np.diff(role_at), np.diff(text_at)
            # Every turn's segments are mark, role, mark, text, mark; prefix sums place them.
            sizes = np.column_stack([np.ones_like(n_role), n_role, np.ones_like(n_role), n_text, np.ones_like(n_role)])
            ends = np.cumsum(sizes).reshape(-1, 5)
            ids = np.empty(ends[-1, -1], np.int32)
            for mark, column in enumerate((0, 2, 4)):
                ids[ends[:, column] - 1] = first_mark + mark
            for column, source, at, n in ((1, role_ids, role_at, n_role), (3, text_ids, text_at, n_text)):
                begin = ends[:, column] - n
                ids[np.arange(len(source)) + np.repeat(begin - at[:-1], n)] = source
            starts = np.append(0, ends[:, -1])
            learned = pc.equal(roles, LEARNED_ROLE).to_numpy(zero_copy_only=False)
            begin = np.where(learned, sizes[:, :3].sum(1), 0)
            return [pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids)),
                    begin, begin + np.where(learned, n_text, 0)]

        return run

    return with_text_columns(joined, "__both", make, "token_ids array<int>, learn_from int, learn_to int").drop("__both")


def conversation_digests(stored: DataFrame, tokenizer_file: str) -> DataFrame:
    """Read stored turns back to text: per conversation, digests of its turns and of what is learned.

    ``stored`` has ``conv_id``, ``turn``, ``token_ids``, ``learn_from`` and
    ``learn_to``. Turns are taken in order of ``turn``, nulls first, repeated ones
    as often as they occur. They stream through a task; no conversation has to fit memory.
    """
    kind = stored.schema["conv_id"].dataType.simpleString()
    ordered = (stored.select("conv_id", "turn", "token_ids", "learn_from", "learn_to").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "token_ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(tokenizer_file)
        turn_mark, text_mark, end_mark = range(len(table) - 3, len(table))
        done: list = []
        state: list | None = None

        def close() -> None:
            if state:
                done.append([state[0], state[1], state[2].hexdigest(), state[3], state[4].hexdigest(), state[5]])

        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in (0, 2, 3, 4)]
            for conv, ids, begin, stop in zip(*columns):
                if state is None or state[0] != conv:
                    close()
                    state = [conv, 0, sha256(), 0, sha256(), 0]
                middle = ids.index(text_mark)
                if ids[0] != turn_mark or ids[-1] != end_mark:
                    raise ValueError("a stored turn lacks its marks")
                text = lambda a, b: b"".join([table[i] for i in ids[a:b]]).decode()
                learned = unescaped(text(begin, stop))
                state[1] += 1
                state[2].update(f"{unescaped(text(1, middle))}\n{unescaped(text(middle + 1, -1))}\n".encode())
                state[3] += len(learned)
                state[4].update(learned.encode())
                state[5] += len(text(0, len(ids)))
            if len(done) > 1000:
                yield digests(done)
                done = []
        close()
        yield digests(done)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    id_type = ordered.select("conv_id").limit(0).toArrow().schema.field(0).type

    def digests(rows: list) -> pa.RecordBatch:
        kinds = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=names)

    return ordered.mapInArrow(run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                   "loss_sha256 string, formatted_chars long")
