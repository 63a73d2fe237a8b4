"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    pmod,
    regexp_count,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ROW = "row"

_SAMPLE_HASH_RANGE = 1 << 62


def text_or_empty() -> Column:
    """Return the document's text, or an empty string if it is null."""
    return coalesce(col("text").cast("string"), lit(""))


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def digest(text: Column) -> Column:
    """Return a 16-byte hash of the text; 8 bytes would collide across billions of documents."""
    return unhex(substring(sha2(text, 256), 1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a loop."""
    return transform(array(value), lambda x: body(x))[0]


def nest_columns(docs: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest the input columns in a struct to avoid name collisions with the working columns."""
    aliased = [column.alias(name) for name, column in working_columns.items()]
    return docs.select(struct("*").alias(ROW), *aliased)


def unnest_columns(df: DataFrame, *result_columns: str) -> DataFrame:
    """Restore the input columns and append ``result_columns``, replacing any of the same name."""
    replaced = {name.lower() for name in result_columns}
    names = [
        name for name in df.schema[ROW].dataType.names if name.lower() not in replaced
    ]
    return df.select(
        *[col(ROW).getField(name).alias(name) for name in names], *result_columns
    )


def get_consistent_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping null ids and conflicting labels."""
    label = col(label_column).cast("int")
    return (
        labels.where(col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .where(col("label") == col("highest"))
        .drop("highest")
    )


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample up to ``max_rows`` rows by lowest key hash, independently of partitioning."""
    key_hash = pmod(xxhash64(*keys), lit(_SAMPLE_HASH_RANGE))
    # Pre-filter so that tasks don't each send a full sample to the final merge task.
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.where(key_hash < int(fraction * _SAMPLE_HASH_RANGE))
        .orderBy(key_hash, *keys)
        .limit(max_rows)
    )
