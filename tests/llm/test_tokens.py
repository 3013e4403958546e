import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from kerbside.llm import parcels, queries
from kerbside.llm.bpe import BpeCodec
from kerbside.llm.token_store import TokenShard, TokenStore
from kerbside.llm.tokenizer import CachingEncoder, load_tokenizer, make_word_encoder
from kerbside.llm.wavelet import WaveletMatrix
from kerbside.llm.word_blocks import WordBlocks
from tests.llm.corpora import documents, prose, read_rows, with_clashing_columns
from tests.support import (
    assert_same_rows,
    physical_plan,
    records,
    collect_sorted_tuples,
)


def reference_token_ids(tokenizer, texts) -> list[list[int]]:
    encodings = tokenizer.encode_batch_fast(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def make_edge_case_texts(count: int) -> list[str]:
    """Generate strings mixing all whitespace types with characters that regexes disagree on."""
    whitespace = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ]
    symbols = [*"'.,;:!?、。，<|_1é€᠎​﻿ࡰ\U00011f04\U0001e4f0😀", "<|endoftext|>"]
    fragments = [*whitespace, *symbols, *[" ", "a", "s", "ll", "'", "\n"] * 6]
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(count)]


@pytest.mark.parametrize("query", [queries.stored_tokens])
def test_shards_store_reference_token_ids_in_doc_id_order(result, corpus, tokenizer):
    rows = read_rows(corpus)
    expected = [
        (row["doc_id"], len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4")))
        for row, ids in zip(
            rows, reference_token_ids(tokenizer, [row["text"] for row in rows])
        )
    ]
    result = result.sort_by("start")
    assert_same_rows(
        collect_sorted_tuples(result, "doc_id", "n_tokens", "ids_crc32"), expected
    )
    assert [
        (doc_id,) for doc_id in result["doc_id"].to_pylist()
    ] == collect_sorted_tuples(result, "doc_id")
    lengths = result["n_tokens"].to_numpy()
    assert result["start"].to_pylist() == (np.cumsum(lengths) - lengths).tolist()


def test_store_fetches_counts_and_locates_tokens_across_shards(
    spark, tokenizer, tmp_path
):
    texts = [prose(seed, 60) for seed in range(40)]
    ids_per_doc = [[*ids, 0] for ids in reference_token_ids(tokenizer, texts)]
    flat_tokens = [
        (n, *token) for n, ids in enumerate(ids_per_doc) for token in enumerate(ids)
    ]
    TokenStore.write(documents(spark, texts), f"{tmp_path}/tokens", shard_tokens=400)

    store = TokenStore(spark, f"{tmp_path}/tokens")
    dot_id = tokenizer.token_to_id(".")
    assert max(collect_sorted_tuples(store.manifest, "n_tokens")) <= (400,)
    assert [
        row["ids"] for row in records(store.documents().sort("start"))
    ] == ids_per_doc
    assert collect_sorted_tuples(store.tokens_between(700, 2500)) == [
        (p, flat_tokens[p][2]) for p in range(700, 2500)
    ]
    dot_occurrences = [
        (position, n, offset)
        for position, (n, offset, token_id) in enumerate(flat_tokens)
        if token_id == dot_id
    ]
    assert collect_sorted_tuples(store.occurrences(dot_id)) == dot_occurrences
    assert collect_sorted_tuples(store.counts([dot_id, 0, 10**6])) == [
        (0, 40),
        (dot_id, len(dot_occurrences)),
        (10**6, 0),
    ]


@pytest.mark.parametrize(
    "length, values", [(0, 5), (1, 1), (512, 2), (777, 9), (70_001, 70_000)]
)
def test_wavelet_matrix_queries_match_numpy(length, values):
    rng = np.random.default_rng(length)
    ids = rng.integers(values, size=length) // rng.integers(1, 50, size=length)
    matrix = WaveletMatrix.of(ids)
    positions = np.arange(length + 1)
    assert np.array_equal(matrix.to_array(), ids)
    assert np.array_equal(matrix.access(positions[:-1]), ids)
    for token in {0, 1, values - 1, 4 * values, -1, *ids[:2].tolist()}:
        assert np.array_equal(
            matrix.rank(token, positions), np.append(0, np.cumsum(ids == token))
        )
        assert np.array_equal(matrix.occurrences(token), np.flatnonzero(ids == token))


def test_shard_compresses_ids_and_detects_corruption(tokenizer, tmp_path):
    ids = np.array(reference_token_ids(tokenizer, [prose(0, 30_000)])[0])
    shard_path = tmp_path / "shard"
    TokenShard(pa.array([1]), np.array([0, len(ids)]), WaveletMatrix.of(ids)).save(
        str(shard_path)
    )
    content = bytearray(shard_path.read_bytes())
    assert len(content) < 0.7 * ids.astype(np.uint16).nbytes
    content[len(content) // 2] ^= 1
    shard_path.write_bytes(content)
    with pytest.raises(zstandard.ZstdError):
        TokenShard.load(str(shard_path))


@pytest.mark.parametrize("max_words", [0, 300, 1 << 20])
def test_caching_encoder_matches_reference(spark, tokenizer, max_words):
    encoder = CachingEncoder(make_word_encoder(spark, load_tokenizer()), max_words)
    texts = make_edge_case_texts(6000)
    for batch in (texts[:50], [""], texts[50:3000], texts[2000:]):
        assert encoder.encode(pa.array(batch)).to_pylist() == reference_token_ids(
            tokenizer, batch
        )


def test_rejects_tokenizer_that_crosses_word_boundaries():
    with pytest.raises(ValueError, match="word by word"):
        load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.mark.parametrize("query", [queries.bpe_round_trip])
def test_round_trip_matches_reference_ids_and_original_text(result, corpus, tokenizer):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    rows = read_rows(corpus)
    expected = [
        (
            row["doc_id"],
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(row["text"] or ""),
        )
        for row, ids in zip(
            rows, reference_token_ids(tokenizer, [row["text"] for row in rows])
        )
    ]
    assert_same_rows(collect_sorted_tuples(result), expected)


def test_encode_matches_reference_across_many_blocks(spark, set_conf, tokenizer):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    texts = make_edge_case_texts(6000)
    docs = with_clashing_columns(documents(spark, texts))
    actual = records(BpeCodec().encode(docs, block_bytes=60_000).sort("doc_id"))
    assert [row["ids"] for row in actual] == reference_token_ids(tokenizer, texts)
    assert {(row["word"], row["row"], row["a.b"]) for row in actual} == {
        ("word", "row", "a.b")
    }


def test_multi_stage_shuffle_routes_ids_to_their_blocks(
    spark, set_conf, monkeypatch, tokenizer
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    monkeypatch.setattr(parcels, "FAN_OUT", 4)
    texts = [*make_edge_case_texts(900), None]
    actual = records(
        BpeCodec().encode(documents(spark, texts), block_bytes=1).sort("doc_id")
    )
    assert [row["ids"] for row in actual] == reference_token_ids(tokenizer, texts)


def test_payload_count_stays_bounded_with_many_blocks(spark, set_conf):
    n_blocks, words_per_block = 5000, 40
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", n_blocks)
    # Every batch holds one entry for each block.
    entries_df = spark.range(n_blocks * words_per_block, numPartitions=4).selectExpr(
        f"int(id % {n_blocks}) block",
        f"int(id div {n_blocks}) position",
        "array_repeat(int(id), int(id % 3)) ids",
    )
    (input_batch,) = entries_df.toArrow().combine_chunks().to_batches()
    assert (
        len(
            parcels.packed(
                input_batch[:n_blocks], parcels.blocks_per_stage(n_blocks)[0]
            )
        )
        <= parcels.FAN_OUT
    )

    payloads = (
        parcels.build_block_payloads(entries_df, iter, n_blocks)
        .toArrow()
        .combine_chunks()
    )
    assert len(payloads) <= 2 * n_blocks
    unpacked_entries = parcels.opened(payloads.to_batches()[0])
    sorted_entries = unpacked_entries.sort_by(
        [("position", "ascending"), ("block", "ascending")]
    )
    assert sorted_entries.to_pydict() == input_batch.to_pydict()
    for payload in payloads.to_batches(max_chunksize=1):
        assert parcels.opened(payload)["block"].unique() == payload["block"]


def test_blocks_are_distributed_evenly_across_partitions(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    df = spark.range(24, numPartitions=4)
    words_col = F.array(F.col("id").cast("string"))
    blocks = WordBlocks(df, words_col, F.struct("id"), block_bytes=1)
    assert blocks.block_count == 24
    combined_df = blocks.combine(
        blocks.entries,
        lambda entries: entries.sort_by("position")["word"],
        lambda words, positions, _: {"word": words.take(positions)},
        "word string",
    )
    actual = collect_sorted_tuples(
        combined_df.withColumn("task", F.spark_partition_id())
    )
    assert [row[:2] for row in actual] == [(n, str(n)) for n in range(24)]
    assert sorted(row[2] for row in actual) == sorted([*range(8)] * 3)


def test_decoding_arbitrary_ids_matches_reference_without_shuffle(spark, tokenizer):
    rng = random.Random(0)
    id_lists = [
        rng.choices(range(rng.choice([256, 50_300])), k=n % 30) for n in range(400)
    ]
    id_lists.append([50_256, 0])
    df = spark.createDataFrame(
        [*enumerate(id_lists), (999, None)], "n long, ids array<int>"
    )
    decoded_df = BpeCodec().decode(df)
    assert physical_plan(decoded_df).count("Exchange") == physical_plan(
        decoded_df
    ).count("BroadcastEx")
    expected = [
        *enumerate(tokenizer.decode_batch(id_lists, skip_special_tokens=False)),
        (999, ""),
    ]
    assert collect_sorted_tuples(decoded_df) == expected


def test_decode_and_round_trip_preserve_clashing_columns(spark):
    codec, text = BpeCodec(), prose(0)
    docs = with_clashing_columns(documents(spark, [text, None]))
    docs = docs.withColumnsRenamed(
        {"lang": "first", "source": "id", "n_chars": "piece"}
    )
    passthrough_cols = ("row", "word", "block", "a.b")
    decoded = collect_sorted_tuples(
        codec.decode(codec.encode(docs)),
        "doc_id",
        "text",
        "first",
        "id",
        *passthrough_cols,
    )
    assert decoded == [
        (n, doc_text, None, None, *passthrough_cols)
        for n, doc_text in enumerate([text, ""])
    ]
    digests = [hashlib.sha256(doc_text.encode()).hexdigest() for doc_text in (text, "")]
    actual = collect_sorted_tuples(
        codec.round_trip(docs), "doc_id", "decoded_sha256", *passthrough_cols
    )
    assert actual == [
        (n, digest, *passthrough_cols) for n, digest in enumerate(digests)
    ]
