"""Small test corpora with the edge cases that every operator must handle."""

import random
import string

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import make_df

# Column names that the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "text_hash",
        "score",
        "label",
        "clauses",
        "fingerprint",
        "component_id",
        "stays",
        "kind",
        "start",
    ),
    *(
        "end",
        "tail",
        "gaps",
        "verdict",
        "item_id",
        "containment",
        "token_ids",
        "content",
        "count",
        "_salt",
        "a.b",
    ),
    *(
        "host",
        "path",
        "rule",
        "block",
        "listed",
        "canonical_url",
        "query_id",
        "shard",
        "rank",
        "file",
        "offset",
    ),
)


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate deterministic synthetic text, using letters chosen to avoid credentials and known words."""
    rng = random.Random(str(seed))
    return " ".join(
        "q" + "".join(rng.choices(string.ascii_lowercase[6:], k=rng.randint(2, 7)))
        for _ in range(num_words)
    )


LONG_TEXT = generate_text(-1, 220_000)
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, "İß😀 e\u0301\0\u00a0"),
    (9005, LONG_TEXT),
    (9006, generate_text(9006)),
    (9006, generate_text(9006)),
    (None, generate_text(9007)),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from tuples of ``doc_id``, ``text`` and optionally ``lang`` and ``source``."""
    padded_rows = [(*row, None, None)[:4] + (len(row[1] or ""),) for row in rows]
    df = make_df(
        spark,
        padded_rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    return with_conflicting_columns(df.coalesce(partitions))


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
