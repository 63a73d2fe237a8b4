"""Small test corpora. All text is synthetic."""

from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit

from touchledger.llm.queries import reference_sql

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = """row size digest cell key keys line place draw label offset origin slot shard score
    kept leaks licenses secrets n_words n_lines class_id node target first doc pieces""".split()

_SYLLABLES = "ka lo mi ren tu sha vel or in pé dro qua zi un est ñe".split()


def generate_words(count, seed):
    """Return a list of ``count`` synthetic words."""
    rng = Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(num_words, seed):
    """Return a text of ``num_words`` synthetic words, twelve per line."""
    words = generate_words(num_words, seed)
    return "\n".join(
        " ".join(words[start : start + 12]) + "." for start in range(0, num_words, 12)
    )


def generate_corrupted_text(seed):
    """Return a text with one of three kinds of corruption, selected by the seed."""
    words = generate_words(40 + seed % 50, seed)
    corruptions = [
        lambda word: f"{word}###",
        lambda word: f"{word.upper()}!",
        "{0} {0}".format,
    ]
    return " ".join(map(corruptions[seed % 3], words))


def generate_labelled_documents(count):
    """Return document rows and their quality labels. Every fourth document is corrupted."""
    rows = [
        (
            n,
            generate_text(40 + n % 90, n) if n % 4 else generate_corrupted_text(n),
            f"s{n % 3}",
        )
        for n in range(count)
    ]
    return rows, [(n, int(n % 4 > 0)) for n in range(count)]


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\r\n\x0b\x0c\n", None),
    (4, "one", None),
    (None, generate_text(30, 1), "b"),
    (None, None, None),
    (5, generate_text(30, 2), "b"),
    (5, generate_text(30, 2), "b"),
    (5, generate_text(30, 3), "é"),
    (-(2**63), "Straße İstanbul 𝔘𝔫𝔦 \0 a b c <|endoftext|> 日本語", ""),
    (2**63 - 1, generate_text(150_000, 4), "a"),
    (6, "x" * 200_000, "a"),
]


def table(rows, schema=DOCUMENTS_SCHEMA):
    """Build an Arrow table from tuples, filling missing trailing values with null."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark, rows, schema=DOCUMENTS_SCHEMA):
    return spark.createDataFrame(table(rows, schema))


def create_edge_case_documents(spark):
    """Return ``EDGE_CASE_ROWS`` with extra columns whose names conflict or need quoting."""
    extra_columns = [
        lit("mine").alias(name) for name in [*CONFLICTING_COLUMNS, "a.b c"]
    ]
    return create_df(spark, EDGE_CASE_ROWS).select("*", *extra_columns)


def run_reference_sql(documents, name):
    """Run the named reference query in DuckDB against an Arrow table of documents."""
    with duckdb.connect() as connection:
        return (
            connection.register("documents", documents)
            .sql(reference_sql(name))
            .to_arrow_table()
        )
