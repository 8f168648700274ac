import json
import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dockflow.llm import tokenizing
from dockflow.llm.queries import TOKENIZER_FILE, document_tokens
from dockflow.llm.range_coder import MAX_ALPHABET, decode_block, encode_block
from dockflow.llm.token_files import (
    read_token_files,
    with_start_offset,
    write_token_files,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import read_table_rows, collect_tuples

EDGE_CASE_FRAGMENTS = [
    *"aJsZ'.,<|>7 \n\t ̸̌éÉ×÷İßΣǅ한ᄒ😀",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
]


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "byte_bpe_50k.json"])
def encoder(request, tokenizer_dir):
    encoder = tokenizing.TextEncoder(
        tokenizing.load_tokenizer(tokenizer_dir / request.param)
    )
    assert encoder.by_word == (request.param == TOKENIZER_FILE)
    return encoder


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_encoding_matches_reference(encoder, texts):
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        reference_token_ids(encoder.tokenizer, text) for text in texts
    ]


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encoder, texts):
    assert_encoding_matches_reference(encoder, texts)


def test_word_cache_resets_when_full(encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 100)
    for seed in range(3):
        assert_encoding_matches_reference(encoder, [prose(seed)])
    assert len(encoder.words) <= 130


@settings(deadline=None, database=None, max_examples=60)
@given(st.lists(st.integers(0, 3) | st.integers(0, MAX_ALPHABET - 1)))
def test_range_coder_round_trips_arbitrary_ids(ids):
    assert decode_block(encode_block(np.array(ids, np.int64))).tolist() == ids


def bits_per_id(ids):
    block = encode_block(ids)
    assert np.array_equal(decode_block(block), ids)
    return 8 * len(block) / len(ids)


def test_compression_uses_each_context_order():
    rng = np.random.default_rng(0)
    first, second = rng.integers(32, size=(2, 100_001))
    assert bits_per_id(rng.integers(2**16, size=300_000)) < 17.2
    assert bits_per_id(first * 1000) < 5.5
    assert bits_per_id(np.column_stack([first, first + 32]).ravel()) < 3.5
    assert (
        bits_per_id(
            np.column_stack([first, second + 32, (first ^ second) + 64]).ravel()
        )
        < 5
    )
    assert bits_per_id(np.full(200_000, 9)) < 0.25


def test_models_adapt_to_late_distribution_shift_in_every_lane():
    ids = np.random.default_rng(0).integers(64, size=(400, 500))
    ids[:, 250:] += 64
    assert bits_per_id(ids.ravel()) < 7.5


def test_modified_tokenizer_falls_back_to_full_text_encoding(tokenizer_dir):
    config = json.loads((tokenizer_dir / TOKENIZER_FILE).read_bytes())
    config["normalizer"]["normalizers"].append(
        {"type": "Replace", "pattern": {"String": "new y"}, "content": "ny"}
    )
    tokenizer = tokenizing.parse_tokenizer(json.dumps(config).encode())
    assert_encoding_matches_reference(
        tokenizing.TextEncoder(tokenizer), ["in New York"]
    )


def test_detects_corruption_anywhere_in_block():
    # These blocks are corrupted on purpose.
    block = encode_block(np.arange(40))
    bit_flipped_blocks = [
        block[:n] + bytes([block[n] ^ 4]) + block[n + 1 :] for n in range(len(block))
    ]
    for corrupted_block in [b"", block[:-1], *bit_flipped_blocks]:
        with pytest.raises(ValueError, match="damaged"):
            decode_block(corrupted_block)


def test_token_files_round_trip_in_document_order(spark, tokenizer_dir, tmp_path):
    texts = [*EDGE_CASE_TEXTS, prose(0, 40_000), *map(prose, range(60))]
    rows = [
        (None, "first"),
        *enumerate(texts, -5),
        (99, "a copy"),
        (99, "a copy"),
        (99, "another"),
    ]
    path = str(tmp_path / "ids")
    tokenizer_file = tokenizer_dir / TOKENIZER_FILE
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_files(
        documents(session, rows[::-1]),
        path,
        tokenizer_file,
        end_id=7,
        block_tokens=2000,
    )

    tokenizer = tokenizing.load_tokenizer(tokenizer_file)
    expected = [
        np.array([*reference_token_ids(tokenizer, text), 7], "<u4") for _, text in rows
    ]
    start_offsets = accumulate(map(len, expected), initial=0)
    assert collect_tuples(
        with_start_offset(read_token_files(spark, path), path), "start", "doc_id", "ids"
    ) == [
        (start, doc_id, ids.tobytes())
        for start, (doc_id, _), ids in zip(start_offsets, rows, expected)
    ]
    blocks_by_file = [
        pq.read_table(file)["doc_ids"].to_pylist()
        for file in sorted((tmp_path / "ids").glob("*.parquet"))
    ]
    assert len(blocks_by_file) == 3 and all(
        len(blocks) > 1 for blocks in blocks_by_file
    )
    assert [
        doc_id for blocks in blocks_by_file for block in blocks for doc_id in block
    ] == [doc_id for doc_id, _ in rows]


def test_empty_input_writes_empty_token_files(spark, tokenizer_dir, tmp_path):
    path = str(tmp_path / "ids")
    write_token_files(
        documents(spark, []), path, tokenizer_dir / TOKENIZER_FILE, end_id=1
    )
    assert with_start_offset(read_token_files(spark, path), path).isEmpty()


def test_document_tokens_matches_reference_tokenization(spark, sample, tokenizer_dir):
    tokenizer = tokenizing.load_tokenizer(tokenizer_dir / TOKENIZER_FILE)
    expected = []
    start = 0
    for row in sorted(
        read_table_rows(sample, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*reference_token_ids(tokenizer, row["text"]), 1], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_tuples(document_tokens(spark, sample)) == expected


def test_partitions_null_id_rows_across_files_in_order(spark, tokenizer_dir, tmp_path):
    session = spark.newSession()
    path = str(tmp_path / "ids")
    texts = [prose(n, 20) for n in range(90)]
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    tokenizer_file = tokenizer_dir / TOKENIZER_FILE
    write_token_files(
        documents(session, [(None, text) for text in texts]),
        path,
        tokenizer_file,
        end_id=1,
    )
    tokenizer = tokenizing.load_tokenizer(tokenizer_file)
    stored_rows = collect_tuples(
        read_token_files(spark, path), "block", "offset", "ids"
    )
    expected = [
        np.array([*reference_token_ids(tokenizer, text), 1], "<u4").tobytes()
        for text in sorted(texts)
    ]
    assert [ids for *_, ids in stored_rows] == expected
    assert len({block for block, *_ in stored_rows}) == 3
