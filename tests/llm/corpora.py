"""Small synthetic corpora for tests."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
EMBEDDINGS = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wü za é ño".split()


def random_words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def random_text(num_words: int, seed: int) -> str:
    return " ".join(random_words(num_words, seed))


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "a",
    "12 345 ... !!",
    " Leading and  double   spaces, trailing too ",
    "It's we'll THEY'RE don't. (Done). A.B. x,y; Mr. MÜLLER! İstanbul ΟΔΟΣ straße.",
    "line\nline\r\nline\n\n \nline\nother\n",
    "<s>hi</s> <unk> <|endoftext|> <|ENDOFTEXT|>. x<|startoftext|>y",
    "日本語のテキスト。中文 한국어 \U0001f600\U0001f469\N{ZERO WIDTH JOINER}\U0001f467 עברית",
    "e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}e ▁ a▁ b ▁▁c Ġ",
    "no\xa0break \xa0 x \x85y \N{EM SPACE} z \x1c\x1f w \x00 nul \N{IDEOGRAPHIC SPACE}  ",
    "a" * 3000,
    "go on " * 400,
    "trailing  ",
    random_text(30_000, seed=1),
]


def edge_case_documents() -> list[dict]:
    """Return edge-case rows, with a duplicate row, an id collision and nulls in every column."""
    rows = make_documents(EDGE_CASE_TEXTS, lang="xx", source="web")
    duplicate_id_row = {
        "doc_id": 4,
        "text": random_text(60, seed=2),
        "lang": "yy",
        "source": "books",
    }
    return [*rows, rows[7], duplicate_id_row, {"text": random_text(70, seed=3)}, {}]


def make_documents(texts, **columns) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, **columns} for doc_id, text in enumerate(texts)
    ]


def frame(spark, rows: list[dict], schema: pa.Schema = DOCUMENTS):
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def write_corpus(corpus_dir: Path, documents=(), labels=(), embeddings=()) -> str:
    tables = {
        "documents": (documents, DOCUMENTS),
        "labels": (labels, LABELS),
        "embeddings": (embeddings, EMBEDDINGS),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def stored(corpus_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{corpus_dir}/{table_name}.parquet").to_pylist()


def sql_rows(statement: str, corpus_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'"
        )
        cursor = connection.execute(statement)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]
