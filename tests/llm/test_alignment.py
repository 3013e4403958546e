import hashlib
import itertools
import os
import random
from collections import Counter
from collections.abc import Callable

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kerbside.llm import alignment, queries
from kerbside.llm.alignment import TokenAligner
from tests.llm.corpora import documents, read_rows, with_clashing_columns
from tests.support import assert_same_rows, records, collect_sorted_tuples

Groups = list[tuple[list[int], list[int]]]

SPACE_MARK = chr(0x2581)

# Synthetic fragments that tend to expose tokenizer mismatches and bugs.
TEXT_FRAGMENTS = [
    *" \t\n\r.,;'é日😀0a",
    *map(chr, (0, 0x85, 0xA0, 0x301, 0x3000, 0xFB01, 0xFFFD)),
    *(
        "  ",
        "    ",
        "the",
        "ing",
        "'ll",
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
        "<|endoftext|>",
        "==",
    ),
]


@pytest.fixture(scope="module")
def plain_groups(tokenizer: Tokenizer) -> Callable[[str | None], Groups]:
    """Return a reference aligner that matches both tokenizers' byte offsets over a whole text."""
    a_model = Tokenizer.from_str(tokenizer.to_str())
    a_model.encode_special_tokens = True
    b_model = SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )

    def to_bytes(token_id: int) -> bytes:
        piece = b_model.id_to_piece(token_id)
        if b_model.is_byte(token_id):
            return bytes.fromhex(piece[3:5])
        return piece.replace(SPACE_MARK, " ").encode()

    def align(text: str | None) -> Groups:
        b = b_model.encode(text or "")
        if not text or b"".join(map(to_bytes, b)) != f" {text}".encode():
            return []
        a = a_model.encode(f" {text}", add_special_tokens=False)
        # Byte-level BPE tokens have one character per byte.
        a_pos, b_pos = (
            {
                end: n
                for n, end in enumerate(
                    itertools.accumulate(map(len, tokens), initial=0)
                )
            }
            for tokens in (a.tokens, map(to_bytes, b))
        )
        bounds, a = sorted(a_pos.keys() & b_pos.keys()), a.ids
        return [
            (a[a_pos[i] : a_pos[j]], b[b_pos[i] : b_pos[j]])
            for i, j in itertools.pairwise(bounds)
        ]

    return align


@pytest.mark.parametrize("query", [queries.aligned_tokens])
def test_alignment_summary_matches_reference(result, corpus, plain_groups):
    docs = [(row["doc_id"], plain_groups(row["text"])) for row in read_rows(corpus)]
    counts = Counter((a[-1], b[-1]) for _, groups in docs for a, b in groups)
    max_counts = Counter()
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)

    def summarize(groups: Groups) -> tuple:
        links = [(a[-1], b[-1]) for a, b in groups]
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        return (
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(counts[link] == max_counts[link[1]] for link in links),
            sum(counts[link] for link in links),
            serialized and hashlib.sha256(serialized.encode()).hexdigest(),
        )

    assert_same_rows(
        collect_sorted_tuples(result),
        [(doc_id, *summarize(groups)) for doc_id, groups in docs],
    )


def test_alignment_matches_reference_on_adversarial_texts(spark, plain_groups):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(5000)
    ]
    texts += [None, "", " ", f"a{SPACE_MARK}b"]
    docs = with_clashing_columns(documents(spark, texts))
    actual = records(TokenAligner().align(docs).sort("doc_id"))
    groups = [
        [(group["a"], group["b"]) for group in row.pop("groups")] for row in actual
    ]
    assert groups == list(map(plain_groups, texts))
    assert list(map(bool, groups[-4:])) == [False, False, True, False]
    assert actual == records(docs)


def test_marks_all_tied_pairs_as_best_and_preserves_other_columns(spark, plain_groups):
    texts = ["17", "27", "37", "37", "27", None]
    docs = with_clashing_columns(documents(spark, texts)).withColumnsRenamed(
        {"lang": "links", "source": "N_best"}
    )
    linked = TokenAligner().link(docs)
    pairs = [(a[-1], b[-1]) for text in texts[:3] for a, b in plain_groups(text)]
    assert len({b for _, b in pairs}) == 1
    assert collect_sorted_tuples(linked.pairs) == sorted(
        (*p, n, n == 2) for p, n in zip(pairs, (1, 2, 2))
    )
    actual = collect_sorted_tuples(
        linked.per_document(), "doc_id", "n_best", "count_sum", "links", "row"
    )
    expected_sums = [(0, 1), *[(1, 2)] * 4, (0, 0)]
    assert actual == [(n, *sums, None, "row") for n, sums in enumerate(expected_sums)]


def test_encodes_large_batch_in_chunks(spark, plain_groups, monkeypatch):
    class SizeLimitedEncoder(alignment.CachingEncoder):
        def encode(self, texts):
            if texts.nbytes > 1_100_000:
                raise MemoryError("too much text at once")
            return super().encode(texts)

    monkeypatch.setattr(alignment, "CachingEncoder", SizeLimitedEncoder)
    monkeypatch.setattr(alignment, "scanned_for_python", lambda docs: docs)
    text = F.repeat(F.lit("the long street "), (F.col("id") % 3 + 600).cast("int"))
    docs = spark.range(0, 300, 1, 1).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    actual = TokenAligner().link(docs).per_document()
    group_counts = [len(plain_groups("the long street " * (600 + n))) for n in range(3)]
    assert collect_sorted_tuples(actual, "doc_id", "n_groups") == [
        (n, group_counts[n % 3]) for n in range(300)
    ]
