"""A word unigram model with exact counts, used as the baseline for other language models."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.batches import to_list_array, scanned_for_python
from kerbside.llm.frames import text_bytes
from kerbside.llm.texts import TextMeasures, TextBatch, ascii_lowercase, span_sums
from kerbside.llm.word_blocks import WordBlocks
from kerbside.sources.scratch import materialize_and_measure

# End-of-text token. It cannot collide with any word.
END_TOKEN = b"\n"
SMOOTHING = 0.5


def compute_unigram_scores(
    docs_df: DataFrame, is_training: Column, extra_measures: TextMeasures | None = None
) -> DataFrame:
    """Score each full ``text`` using the token counts of all rows that match ``is_training``.

    Tokens are the ASCII-lowercased words plus one ``END_TOKEN``, so a null or blank text has one
    token. Given N training tokens, V of them distinct, a token with count c has probability
    (c + 0.5) / (N + 0.5 * (V + 1)). Counts are looked up with a join, so the vocabulary can be of
    any size.

    ``n_tokens``, ``n_known`` (tokens with c > 0), ``train_tokens`` (N) and ``base_score`` (the
    log10 probability) replace ``text`` and any input columns with the same names. Duplicate rows
    are all counted and returned. ``extra_measures`` are computed in the same pass.
    """

    def tokenize_and_measure(texts: pa.Array) -> dict:
        measures = extra_measures.of(texts) if extra_measures else pa.record_batch({})
        return {
            "words": _tokenize(texts),
            **dict(zip(measures.column_names, measures.columns)),
        }

    row = F.struct("*").withField("n_tokens", F.lit(True)).dropFields("text")
    blocks = WordBlocks(
        scanned_for_python(docs_df),
        text_bytes(),
        row,
        counted=is_training,
        split=tokenize_and_measure,
    )
    counts_df, corpus_stats = materialize_and_measure(
        blocks.entries.groupBy("word").agg(F.sum("count").alias("count")),
        tokens=F.sum("count"),
        distinct=F.count_if(F.col("count") > 0),
    )
    train_tokens = corpus_stats["tokens"] or 0
    smoothed_total = train_tokens + SMOOTHING * (corpus_stats["distinct"] + 1)

    def score_texts(
        counts_by_position: pa.Array, positions: np.ndarray, offsets: np.ndarray
    ) -> dict:
        token_counts = counts_by_position.to_numpy()[positions]
        return {
            "n_tokens": np.diff(offsets),
            "n_known": span_sums(token_counts > 0, offsets),
            "train_tokens": np.full(len(offsets) - 1, train_tokens),
            "base_score": np.add.reduceat(
                np.log10((token_counts + SMOOTHING) / smoothed_total), offsets[:-1]
            ),
        }

    result_ddl = "n_tokens long, n_known long, train_tokens long, base_score double"
    if extra_measures:
        result_ddl += f", {extra_measures.fields}"
    joined_df = blocks.entries.drop("count").join(counts_df, "word").drop("word")
    return blocks.combine(
        joined_df,
        lambda batch: batch.sort_by("position")["count"],
        score_texts,
        result_ddl,
    )


def _tokenize(raw_texts: pa.Array) -> pa.ListArray:
    texts = TextBatch(ascii_lowercase(raw_texts))
    words = pa.concat_arrays([texts.words(), pa.array([END_TOKEN], pa.large_binary())])
    indices = np.insert(
        np.arange(len(words) - 1), texts.word_offsets[1:], len(words) - 1
    )
    return to_list_array(
        words.take(indices), texts.word_offsets + np.arange(len(texts) + 1)
    )
