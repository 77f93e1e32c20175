"""Helpers for building small test DataFrames and synthetic text from random syllables."""

import random
import re

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiouéü"]


def table(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame from tuples via Arrow, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def prose(seed, n_words, words_per_line=12):
    """Generate seeded random text with one sentence per line."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    lines = (
        tokens[start : start + words_per_line]
        for start in range(0, n_words, words_per_line)
    )
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return text.encode().lower().decode()


def plan_uses_python(df):
    """Return whether the physical plan contains a Python, pandas or Arrow operator."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))
