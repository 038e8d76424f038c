"""Small synthetic corpora for the tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "north": "sk vor hal dur ein fjo rd mark ulf gn".split(),
    "south": "la mi ño que sa to be ria lu ción".split(),
    "east": "ко ни да ста вер ло ми ту жа про".split(),
}
# Names that the operators use for intermediate columns, plus one that needs quoting.
COLLIDING_COLUMNS = "row doc variant start end id count draw rate mask leader shared word cell vector verdict a.b".split()


def generate_text(seed: object, num_words: int, language: str = "north") -> str:
    """Generate deterministic random text in sentences of eight words."""
    rng = random.Random(f"{seed}-{language}")
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 8]).capitalize() + "."
        for start in range(0, num_words, 8)
    )


def table(schema: pa.Schema, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, filling omitted trailing columns with null."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return SparkSession.active().createDataFrame(pa.Table.from_pylist(records, schema))


def make_documents_df(rows) -> DataFrame:
    return table(DOCUMENTS_SCHEMA, list(rows))


def make_embeddings_df(rows) -> DataFrame:
    return table(
        pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}),
        list(rows),
    )


def with_colliding_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(
            lit(f"own {name}").alias(name)
            for name in [*COLLIDING_COLUMNS, *extra_columns]
        ),
    )


def assert_colliding_columns_preserved(rows: list, *extra_columns: str) -> None:
    assert rows and all(
        row[name] == f"own {name}"
        for row in rows
        for name in [*COLLIDING_COLUMNS, *extra_columns]
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
