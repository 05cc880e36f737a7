"""Synthetic documents and helpers for the corpus tests."""

import hashlib
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sensorweir.llm.tables import SCHEMAS
from tests.support import make_arrow_table, make_dataframe

# Syllables used to generate words in each synthetic language.
SYLLABLES = {
    "aa": "ka lo mi na pu ta we hi".split(),
    "bb": "schr tz ung eck pf orf und ich".split(),
    "cc": "да ко ми ну ра сто же вы".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r",
    "a",
    "\0\0",
    "Ünï cödé 😀 漢字",
    "12 34 !?",
]

# Names that the operators use for output and intermediate columns.
_CONFLICTING_COLUMNS = (
    "size salt salts count key row document rank lot cell share draws block first root score spans "
    "start base anchor content marked text_hash fingerprint n_tokens n_bytes n_words n_hit term "
    "hit_spans contaminated secrets position epoch removed kept part rendered header statistics "
    "label lang_pred following"
).split()


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    rng = random.Random(f"{language} {seed}")
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a (`doc_id`, `text`) DataFrame with three partitions."""
    return make_dataframe(spark, "doc_id bigint, text string", rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in [*_CONFLICTING_COLUMNS, "a.b"]}
    )


def write_corpus(folder: Path, **tables: Iterable[Sequence | dict]) -> str:
    """Write all corpus tables to `folder` and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def sample_rows(sample_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{sample_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def digest(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
