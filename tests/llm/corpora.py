"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SCHEMAS = {
    "documents": DOCUMENTS,
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}

# Output and intermediate column names used by the jobs, plus two that need quoting.
CLASHING_NAMES = (
    "row row_id key size Shard slot offset rank score kept predicted fingerprint component_id "
    "minimum queue turn target copies weight ids word block position count payload content "
    "original vector group label n_tokens held_out tie _key _range a.b a-b"
).split()

_SYLLABLES = "ba ce di fo gu ha ji ko lu me né or pa qui ro sü ta ve wo xa".split()


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences of random pseudo-words, with a few sentences per line."""
    rng, parts = random.Random(seed), []
    while words > 0:
        count = min(words, rng.randint(6, 14))
        sentence = (
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)
        )
        parts += [" ".join(sentence).capitalize() + ".", rng.choice("  \n")]
        words -= count
    return "".join(parts[:-1])


def junk(seed: int, words: int = 120) -> str:
    """Generate low-quality text: a menu, all caps, symbols or repeated words, chosen by seed."""
    tokens = prose(seed, words).split(" ")
    return [
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        "### ".join(tokens),
        " ".join(word for word in tokens[: 1 + words // 30] for _ in range(30)),
    ][seed % 4]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def make_edge_case_documents() -> list[dict]:
    """Build documents that cover edge cases.

    Includes nulls in every column; blank, tiny and huge texts; and duplicate texts, ids and rows.
    """
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "one",
        "Two WORDS",
        "two  words\n",
        "a a a a",
        "x y z\nx y z\n\n \n \nx y z\r\nx y z",
        "É é İ ß ǅ    x a\u0085b 　　c \x1c \x00 nul",
        "日本語のテキスト、そして。 😀😀 é ١٢٣",
        "it's  we'll 'sup  don't' 've a.b,c ...!? 12.5% x<|endoftext|>y  <|endoftext|> z   ",
        "#*$%&|<> <a href=x>",
        "w" * 5000,
        "\n".join(f"line {i % 900}" for i in range(1200)),
        prose(1, 230_000),
        *[prose(2)] * 3,
        prose(3, 3000),
        prose(3, 3000) + " Extra.",
        *(prose(seed, 40 + seed) for seed in range(4, 44)),
        *map(junk, range(44, 60)),
    ]
    sources = ["big", None, "Zed", "big", "é", "", "big", "a"]
    rows = [
        {"doc_id": 7 * i - 20, "text": text, "source": sources[i % len(sources)]}
        for i, text in enumerate(texts)
    ]
    extremes = [
        (None, prose(60)),
        (None, prose(2)),
        (2**63 - 1, prose(61)),
        (-(2**63), None),
    ]
    rows += [
        {"doc_id": doc_id, "text": text, "source": "a"} for doc_id, text in extremes
    ]
    rows += [rows[30], rows[30], rows[31] | {"text": prose(62)}]
    random.Random(0).shuffle(rows)
    return pa.Table.from_pylist(rows, DOCUMENTS).to_pylist()


def documents(spark: SparkSession, rows: Iterable[dict | str | None]) -> DataFrame:
    """Create a documents DataFrame. Bare texts get their zero-based index as ``doc_id``."""
    records = [
        r if isinstance(r, dict) else {"doc_id": n, "text": r}
        for n, r in enumerate(rows)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENTS))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


def write_corpus(folder: Path, **tables: list[dict]) -> str:
    """Write all corpus tables (empty by default) with ``CLASHING_NAMES`` as extra columns."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        for column in CLASHING_NAMES:
            table = table.append_column(column, pa.repeat(column, len(table)))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(
        f"{data_dir}/{table}.parquet", columns=SCHEMAS[table].names
    ).to_pylist()
