import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kerbside.llm import bit_models, context_mixing, queries
from kerbside.llm.batches import MEGABYTE
from kerbside.llm.context_mixing import (
    ContextMixingModel,
    extra_bits_for,
    compute_text_costs,
)
from kerbside.llm.texts import TextBatch
from kerbside.llm.unigram import compute_unigram_scores
from tests.llm.corpora import (
    documents,
    prose,
    read_rows,
    with_clashing_columns,
    split_words,
    write_corpus,
)
from tests.support import (
    assert_same_rows,
    physical_plan,
    records,
    collect_sorted_tuples,
)


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1


def symbols(*texts: str) -> bit_models.Symbols:
    return bit_models.Symbols(TextBatch(pa.array(texts)))


@pytest.fixture(scope="module")
def model(spark):
    return ContextMixingModel.fit(documents(spark, map(prose, range(300))))


def costs(model: ContextMixingModel, *texts: str) -> np.ndarray:
    return compute_text_costs(
        model.table.value, model.mixer, symbols(*texts), model.extra_bits
    )


def reference_nibbles(text: str | None) -> Iterator[tuple[list[tuple], int]]:
    """Yield ``(buckets, nibble)`` pairs, with the four context buckets in the default table."""
    data = " ".join(split_words(text, lower=True)).encode() + b"\n"
    word_length = 0
    accent = 0
    for pos, byte in enumerate(data):
        history = [
            int.from_bytes(data[max(pos - order, 0) : pos]) for order in range(7)
        ]
        contexts = [
            (history[1], 14),
            (history[2] | word_length << 48 | accent << 52, 18),
            (history[4], 18),
            (history[min(word_length, 6)] | word_length << 48, 19),
        ]
        for prefix, nibble in ((0, byte >> 4), ((byte >> 4) + 1, byte & 15)):
            hashes = (
                (key | prefix << 56) * 0x9E3779B97F4A7C15 % 2**64 for key, _ in contexts
            )
            yield [
                (n, hashed >> 64 - contexts[n][1]) for n, hashed in enumerate(hashes)
            ], nibble
        word_length = 0 if byte == 32 else min(word_length + 1, 15)
        accent = byte % 15 + 1 if 128 <= byte < 192 else accent


def reference_score(counts: dict, weights: np.ndarray, text: str | None) -> float:
    """Score a text bit by bit, applying accumulated gradient updates after each segment."""
    gains = np.ones(12)
    weight_grads = np.zeros_like(weights)
    gain_grads = np.zeros(12)
    score, segment_size, segment_end = 0.0, 128, 128
    for pos, (buckets, nibble) in enumerate(reference_nibbles(text)):
        if pos == 2 * segment_end:
            learning_rate = 0.002 * min(1, 256 / segment_size)
            weights = weights + learning_rate * weight_grads
            gains = (gains + learning_rate * gain_grads).clip(0.25, 2)
            weight_grads[:], gain_grads[:] = 0, 0
            segment_size += 128
            segment_end += segment_size
        confidence = [
            sum(sum(counts[b]) >= cutoff for cutoff in (1, 4, 32, 1024))
            for b in buckets
        ]
        weight_set = 2 * (5 * confidence[2] + confidence[3]) + pos % 2
        for bit in range(4):
            span, prefix, logits = 8 >> bit, nibble >> 3 - bit, []
            for b in buckets:
                hits, misses = (
                    sum(counts[b][n * span :][:span]) for n in (prefix, prefix ^ 1)
                )
                logits.append(round(6 * math.log((hits + 0.25) / (misses + 0.25))))
            logits = np.clip(logits, -63, 63) / 6
            mixed_logit = max(-11.5, min(11.5, weights[:, weight_set, bit] @ logits))
            probability = 1 / (
                1 + math.exp(-mixed_logit * gains[int(abs(mixed_logit))])
            )
            score += math.log10(probability)
            weight_grads[:, weight_set, bit] += (1 - probability) * logits
            gain_grads[int(abs(mixed_logit))] += (1 - probability) * mixed_logit
    return score


@pytest.mark.parametrize("query", [queries.language_model_scores])
def test_unigram_scores_match_reference(result, corpus):
    docs = [
        (r["doc_id"], [*split_words(r["text"], lower=True), None])
        for r in read_rows(corpus)
    ]
    counts = Counter(
        t for doc_id, tokens in docs if not is_held_out(doc_id) for t in tokens
    )
    total = counts.total()
    smoothed_total = total + 0.5 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(t in counts for t in tokens),
            total,
        )
        + (math.fsum(math.log10((counts[t] + 0.5) / smoothed_total) for t in tokens),)
        for doc_id, tokens in docs
    ]
    assert_same_rows(collect_sorted_tuples(result, *result.column_names[:6]), expected)
    assert all(-math.inf < row["score"] < 0 for row in records(result))


def test_reversed_held_out_texts_score_lower_and_do_not_affect_training(
    spark, sample, tmp_path
):
    reversed_rows = [
        row | {"text": row["text"][::-1]} if is_held_out(row["doc_id"]) else row
        for row in reversed(read_rows(sample))
    ]
    before, after = (
        queries.language_model_scores(spark, data_dir)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
        for data_dir in (sample, write_corpus(tmp_path, documents=reversed_rows))
    )
    held_out = before["held_out"]
    assert after["score"][~held_out].tolist() == before["score"][~held_out].tolist()
    assert before["bits_per_byte"][held_out].median() < 2.5
    assert (after["score"] < before["score"])[held_out].mean() > 0.98


def test_next_byte_probabilities_sum_to_one(model):
    for context in ("", "bace di", "zzzzqq"):
        keys = symbols(context).keys[-1] >> 8 << 8 | np.arange(256, dtype=np.uint64)
        predicted = model.table.value[
            bit_models.compute_cell_indices(keys, model.extra_bits)
        ]
        nats = model.mixer.copies(256).code(
            predicted, np.arange(256), np.ones(256, int), rate=0.0
        )
        assert np.exp(-nats).sum() == pytest.approx(1, abs=1e-4)


def test_score_covers_all_words_and_ignores_case_whitespace_and_batching(model):
    text = prose(1000, 20_000)
    (baseline_cost,) = costs(model, text)
    reformatted = text.replace(" ", " \t").replace("b", "B")
    batch_costs = costs(model, "x", f"  {reformatted}\n", "", f"{text} qq")
    assert batch_costs[1] == baseline_cost < batch_costs[3]


def test_mixer_adapts_online_while_scoring(model):
    hex_text = " ".join(f"{n * 7919:x}" for n in range(200))
    single_cost, repeated_cost = costs(model, hex_text, f"{hex_text} {hex_text}")
    assert repeated_cost - single_cost < 0.97 * single_cost


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scored = ContextMixingModel.fit(documents(spark, [])).score(
        documents(spark, ["Ab  c", None])
    )
    assert [row["bits_per_byte"] for row in records(scored)] == pytest.approx([8, 8])


def test_table_respects_size_limit_and_smaller_table_scores_similarly(spark, model):
    assert [extra_bits_for(size * MEGABYTE) for size in (33, 64, 65, 1024)] == [
        0,
        0,
        1,
        4,
    ]
    with pytest.raises(ValueError, match="smallest table"):
        extra_bits_for(MEGABYTE)
    small = ContextMixingModel.fit(
        documents(spark, map(prose, range(300))), 40 * MEGABYTE
    )
    assert (
        2 * small.table.value.nbytes
        == model.table.value.nbytes
        <= context_mixing.TABLE_BYTES
    )
    unseen = [prose(seed) for seed in range(1000, 1020)]
    assert costs(small, *unseen).sum() == pytest.approx(
        costs(model, *unseen).sum(), rel=0.01
    )


def test_mixer_trains_equally_well_on_one_long_text_and_many_short_texts(spark, model):
    long_text_model = ContextMixingModel.fit(
        documents(spark, [" ".join(map(prose, range(300)))])
    )
    untrained = replace(long_text_model, mixer=bit_models.Mixer.starting_from({}))
    unseen = " ".join(map(prose, range(1000, 1003)))
    assert costs(long_text_model, unseen) == pytest.approx(
        costs(model, unseen), rel=0.01
    )
    assert costs(long_text_model, unseen) < 0.995 * costs(untrained, unseen)


def test_scores_match_bit_by_bit_reference(spark, model):
    counts = defaultdict(lambda: [0] * 16)
    for text in map(prose, range(300)):
        for buckets, nibble in reference_nibbles(text):
            for bucket in buckets:
                counts[bucket][nibble] += 1

    texts = [None, "A", prose(3), prose(1000, 400), "Señor  日本語\t" * 40, "x" * 700]
    docs = with_clashing_columns(documents(spark, texts))
    actual = collect_sorted_tuples(model.score(docs), "doc_id", "score", "row")
    expected = [
        reference_score(counts, 12 * model.mixer.weights.astype(float), t)
        for t in texts
    ]
    assert actual == [
        (n, pytest.approx(score, rel=1e-4), "row") for n, score in enumerate(expected)
    ]


def test_unigram_scoring_preserves_clashing_columns(spark):
    docs = with_clashing_columns(documents(spark, ["a b", "a"]))
    scored = compute_unigram_scores(docs, F.col("doc_id") == 1)
    actual = collect_sorted_tuples(
        scored, "doc_id", "n_tokens", "n_known", "row", "word", "count", "a.b"
    )
    assert actual == [(n, 3 - n, 2, "row", "word", "count", "a.b") for n in range(2)]


def test_flushing_partial_counts_early_preserves_totals(monkeypatch):
    texts = [pa.record_batch({"text": [prose(seed).encode()]}) for seed in range(3)]
    batches = [
        batch
        for text_batch in texts
        for batch in context_mixing._count_keys([text_batch])
    ]

    def compute_partial_counts() -> list[dict]:
        count_fn = partial(bit_models.add_counts, extra_bits=0)
        cells = context_mixing._cell_count(0)
        output = context_mixing._accumulate_partition_counts(
            count_fn, (512, cells // 512), iter(batches)
        )
        return pa.concat_batches(list(output)).to_pylist()

    def merge_counts(rows: list[dict]) -> dict[int, bytes]:
        totals = Counter()
        for row in rows:
            totals[row["piece"]] += context_mixing._decompress_cells(row["counts"])
        return {piece_id: counts.tobytes() for piece_id, counts in totals.items()}

    single_flush = compute_partial_counts()
    monkeypatch.setattr(context_mixing, "_BYTES_PER_TALLY", 1)
    multiple_flushes = compute_partial_counts()
    assert len(multiple_flushes) > len(single_flush)
    assert merge_counts(multiple_flushes) == merge_counts(single_flush)


def test_scoring_avoids_shuffle_with_one_file_per_core(spark, model, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    docs = spark.range(cores, numPartitions=cores).selectExpr("id doc_id", "'a b' text")
    docs.write.parquet(f"{tmp_path}/docs")
    assert "Exchange" not in physical_plan(
        model.score(spark.read.parquet(f"{tmp_path}/docs"))
    )
