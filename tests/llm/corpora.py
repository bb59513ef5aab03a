"""Small test corpora. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Rows = list[tuple[int | None, str | None]]

# Column names the operators use themselves, for testing collisions with input columns.
CONFLICTING_COLUMNS = (
    "row version hash range part count first number place digest merit winner node kept score runs "
    "spans cut shard slot ids block word tokens n_words licenses fingerprint removed_lines "
    "removed_words others"
).split()


def words(seed: object, n_words: int) -> list[str]:
    """Generate a deterministic sequence of random words that differs for each seed."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("aeiounrstlé", k=rng.randint(2, 11)))
        for _ in range(n_words)
    ]


def generate_text(seed: object, n_words: int) -> str:
    return " ".join(words(seed, n_words))


def split_words(text: str | None) -> list[str]:
    """Tokenize ``text`` the same way as the deduplication operators."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


EDGE_CASE_ROWS: Rows = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\n"),
    (9004, "Word"),
    (9005, "Ünïcode 漢字かな 🙂 x  y\x00z\r\n"),
    (9006, generate_text("twice", 70)),
    (9006, generate_text("twice", 70)),
    (9007, generate_text("one version", 60)),
    (9007, generate_text("another version", 60)),
    (None, generate_text("nameless", 60)),
    (None, None),
    (-(2**62), "A negative id"),
    (2**62 + 1, "\n".join(generate_text(line, 6) for line in range(8000))),
    (9008, "x" * 20_000),
]


def make_corpus(spark: SparkSession, rows: Rows, num_partitions: int = 3) -> DataFrame:
    """Create a corpus DataFrame with an extra column for each name in ``CONFLICTING_COLUMNS``."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    docs = spark.createDataFrame(table).repartition(num_partitions)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def to_multiset(rows: Iterable, *columns: str) -> Counter:
    """Return a multiset of the given columns of collected rows, for order-insensitive checks."""
    return Counter(tuple(row[name] for name in columns) for row in rows)


def preserves_extra_columns(rows: list, *overwritten_columns: str) -> bool:
    return all(
        row[name] == "extra"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in overwritten_columns
    )


def run_reference_sql(sql: str, data_dir: str) -> Counter:
    """Run ``sql`` in DuckDB on the documents in ``data_dir`` and return a multiset of rows."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return Counter(connection.execute(sql).fetchall())


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))
