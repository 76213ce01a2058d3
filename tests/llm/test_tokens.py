"""Packed numbers and token shards: exact round trips."""

from __future__ import annotations

import os
import zlib

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from seismic_lake.llm.packing import pack, unpack
from seismic_lake.llm.tokens import token_shard_documents, write_token_shards
from tests.llm import corpus


@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_000), st.integers(0, 2**64 - 1)), max_size=300))
def test_pack_round_trip(values):
    values = np.array(values, np.uint64)
    assert (unpack(pack(values)) == values).all()


def test_small_numbers_share_words():
    assert len(pack(np.ones(600, np.uint64))) == 10


def test_shards_hold_whole_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    content = open(path, encoding="utf-8").read()
    # White space of other kinds, marks that join letters, and the text of a special token.
    odd = ["a\u0301 e \u0301x", "<|endoftext|>a <|startoftext|>", "I'm  DON'T\u2003x\x85y", "ΑΣ ΟΔΟΣ. İ ﬁ ½ 漢字 🙂🙂"]
    data = corpus.rows(4) + [(10_000 + i, t, None, None, 1, "") for i, t in enumerate(odd)]
    tokenizer, start, want = Tokenizer.from_str(content), 0, []
    for row in sorted(data):
        ids = tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [2]
        want.append((row[0], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    shards = write_token_shards(corpus.table(spark, data).repartition(5), content, end_id=2)
    assert sorted(map(tuple, token_shard_documents(shards).collect())) == want
    assert token_shard_documents(write_token_shards(corpus.table(spark, []), content, end_id=2)).collect() == []
