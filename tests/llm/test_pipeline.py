import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from kerbside.llm.queries import read_table
from kerbside.sources.scratch import materialize
from tests.llm.corpora import junk, prose, read_rows, write_corpus
from tests.support import records, collect_sorted_tuples


def test_each_stage_processes_previous_stage_output(spark, tokenizer, tmp_path):
    clean = [prose(seed) for seed in range(60)]
    # Synthetic texts that pass the rule-based filters; only their labels mark them as low quality.
    spam = [prose(seed).replace("a", "@").replace("o", "~") for seed in range(60, 80)]
    texts = [*clean, *spam, *map(junk, range(80, 88)), "too short", None, *clean[:5]]
    rows = [
        {"doc_id": n, "text": text, "source": "rare" if n < 10 else "common"}
        for n, text in enumerate(texts)
    ]
    labels = [{"doc_id": n, "quality": int(n < 60)} for n in range(88)]
    data_dir = write_corpus(tmp_path, documents=rows, labels=labels)

    docs, ids_by_stage = read_table(spark, data_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == read_table(spark, data_dir, "documents").dtypes
        docs = materialize(stage(spark, docs, data_dir))
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_tuples(docs, "doc_id")]
        )

    rule_filtered, classified, deduplicated, mixed, encoded = ids_by_stage
    assert rule_filtered == [*range(80), *range(90, 95)]
    assert classified == [*range(60), *range(90, 95)]
    assert deduplicated == list(range(60))
    assert mixed[:30] == sorted(list(range(10)) * 3)
    assert list(Counter(mixed[30:]).values()) == [1] * 30
    assert encoded == mixed
    assert all(
        tokenizer.decode(row["token_ids"]) == texts[row["doc_id"]]
        for row in records(docs)
    )


@pytest.mark.parametrize("query", [corpus_pipeline.run])
def test_pipeline_deduplicates_texts_and_tokenizes_losslessly(result, corpus):
    input_digests = {
        (row["doc_id"], hashlib.sha256((row["text"] or "").encode()).hexdigest())
        for row in read_rows(corpus)
    }
    copy_counts = Counter(collect_sorted_tuples(result, "doc_id", "decoded_sha256"))
    assert copy_counts.keys() <= input_digests and bool(copy_counts) == bool(
        input_digests
    )
    assert len({digest for _, digest in copy_counts}) == len(copy_counts)
    assert max(copy_counts.values(), default=0) <= 3
