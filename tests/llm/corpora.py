"""Small test datasets. All texts, addresses and numbers are synthetic."""

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from gaugeline.sources.tables import create_local_dataframe

_LONG, _TEXT = pa.int64(), pa.string()
_TABLES = {
    "documents": {
        "doc_id": _LONG,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _LONG,
    },
    "benchmark": {"item_id": _LONG, "text": _TEXT},
    "pages": {"page_id": _LONG, "url": _TEXT, "html": _TEXT},
    "labels": {"doc_id": _LONG, "quality": pa.int32(), "toxic": pa.int32()},
}
_SYLLABLES = "ba de ki lo mu ra se ti no vu an el or th ing".split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: object, n_words: int = 120) -> str:
    """Generate synthetic text with a compression ratio similar to prose."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "two words",
    "Two\twords\n",
    "a b c d",
    "\0 \0\0 \0",
    "\0" * 130,
    "É é İ ß ẞ 漢字 👍🏽 no\u00a0break\u00a0  wide\u3000 \u2003 space\x1c\x85 it's",
    "before <|endoftext|> after<|endoftext|>! ! !",
    "x" * 30_000,
    "x" * 70 + "y",
    "ab" * 200,
    "ba" * 90,
    " " * 3000 + "late",
    "go on " * 400,
    "Same line here and again\nSame line here and again\r\n\n \nsame  LINE here and again\nSame line here and again",
    generate_text("long", 120_000),
    generate_text("long", 119_000),
    generate_text("twin"),
    generate_text("twin"),
    generate_text("twin").upper(),
    "What is the capital of Ruritania? STRELSAU -- what is the capital",
    "of Ruritania; strelsaus Ünïcode straße",
    "a@b.c_d@e.f @x.y@z.w jo.81@mail.example.com. nobody@ localhost@host",
    "1.2.3.4.5 256.1.1.1 001.002.003.0000255 9.9.9 é 10.0.0.1@192.168.0.1",
    "4111 1111 1111 1111, 4111-1111-1111-1112, +4111111111111111 +1 (555) 010-9999. +12 3 +1234567890123456",
    "7" * 5000 + ".1.1.1 " + "0" * 5000 + ".1.1.1",
]

EDGE_CASE_BENCHMARK = [
    (900, "What is the capital of Ruritania?"),
    (900, "What is the capital of Ruritania?"),
    (1000, "what is THE capital, of ruritania"),
    (95, "Strelsau"),
    (96, None),
    (97, "?!"),
    (98, "Ünïcode straße"),
    (99, "go on " * 6),
    (None, "two words"),
]


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def write_table(data_dir: Path, table_name: str, rows: Iterable[tuple]) -> None:
    """Write ``rows`` to a Parquet table, filling missing trailing columns with nulls."""
    columns = _TABLES[table_name]
    table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    pq.write_table(table, data_dir / f"{table_name}.parquet")


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_local_dataframe(
        spark, list(enumerate(texts)), "doc_id bigint, text string"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with operators' output or intermediate columns, plus a map column with a dotted name."""
    names = "bucket count digest kept n_hit n_words note rank row salt shard spans start term token verdict".split()
    return df.withColumns(
        {**dict.fromkeys(names, lit("mine")), "odd.name": create_map(lit(1), lit(2))}
    )


def make_dirty_documents(spark: SparkSession) -> DataFrame:
    """Create documents with a duplicate row, conflicting texts for one ID, duplicate text, null text and a null ID."""
    rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (2, "a"),
        (2, generate_text(2)),
        (3, generate_text(1)),
        (4, None),
        (None, generate_text(5)),
    ]
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id bigint, text string")
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` into a dict keyed by the first column of ``df``, which must be unique."""
    rows = df.select(df.columns[0], *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
