import math
import os
import random
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tests.llm.corpora import make_edge_case_documents, prose, write_corpus


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write synthetic tables with nulls, ties, duplicates, extremes and clashing extra columns."""
    rng = random.Random(0)
    docs = make_edge_case_documents()
    labels = [
        {"doc_id": d["doc_id"], "quality": int("!!" not in str(d["text"]))}
        for d in docs
    ]
    labels += [{"doc_id": 1, "quality": None}, {"doc_id": 999_999, "quality": 0}]

    vectors = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(60)] + [
        [0.5] * 6
    ] * 30
    vectors += [
        [0.0] * 6,
        None,
        [],
        [1.0, None],
        [math.nan] * 6,
        [-math.inf] * 6,
        [90.0, -1e-9],
    ]
    embeddings = [
        {"vec_id": 50 * (n - 4), "embedding": v} for n, v in enumerate(vectors)
    ]
    embeddings += [{"vec_id": None, "embedding": [9.0] * 6}, embeddings[1]]

    htmls = [None, "", "", *["é" * 500] * 3, *["x" * 999] * 2, prose(1, 200_000)]
    htmls += ["\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 40] * 2
    urls = [
        "https://example.org/ü ber",
        None,
        "",
        "https://example.org/\r\nWARC-Type: revisit",
    ]
    pages = [
        {"page_id": n - 5, "url": urls[n % 4], "html": html}
        for n, html in enumerate(htmls)
    ]
    pages += [pages[3], pages[5], pages[4] | {"page_id": None}, {"html": "y" * 2000}]

    folder = tmp_path_factory.mktemp("corpus")
    return write_corpus(
        folder, documents=docs, labels=labels, embeddings=embeddings, pages=pages
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("no-corpus"))


@pytest.fixture(params=["sample", "odd_corpus", "empty_corpus"])
def corpus(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def results(request: pytest.FixtureRequest, spark: SparkSession) -> dict[tuple, Future]:
    """Run all selected tests' queries concurrently, since small Spark jobs are mostly idle."""

    def run_query(query: Callable, data_dir: str) -> pa.Table:
        return query(spark, data_dir).toArrow()

    items = request.session.items
    test_params = [
        item.callspec.params for item in items if "result" in item.fixturenames
    ]
    runs = {
        (params["query"], request.getfixturevalue(params["corpus"]))
        for params in test_params
    }
    with ThreadPoolExecutor(6) as pool:
        return {run: pool.submit(run_query, *run) for run in runs}


@pytest.fixture
def result(results: dict[tuple, Future], query: Callable, corpus: str) -> pa.Table:
    """Return the output of the test's ``query`` on its ``corpus``."""
    return results[query, corpus].result()
