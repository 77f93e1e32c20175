"""Detect license notices anywhere in a text, including lightly edited ones.

Each text is split into overlapping windows of three-word shingles. Every template shingle sequence
that fits in the overlap is indexed with MinHash LSH (Broder, 1997). A window that collides with a
template in any band is verified against it once. Only the window and its context are shuffled.
"""

import itertools
import json
import math
import random
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    explode,
    explode_outer,
    expr,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    split,
    xxhash64,
)

from tableguard.llm.columns import or_empty, ngram_hashes
from tableguard.llm.license_templates import (
    SPDX_TAG_NAME,
    LICENSE_TEMPLATES,
    LicenseTemplate,
)
from tableguard.operators.joins import stack

SHINGLE_WORDS = 3
WINDOW, STRIDE = 8, 4
# Any sequence of this many shingles is fully contained in some window, regardless of its offset.
TEMPLATE_WINDOW = WINDOW - STRIDE + 1
# Templates are broadcast in batches of about this many characters, with one scan per batch.
_TEMPLATE_BATCH_CHARS = 500_000
# Matches an SPDX tag and its expression: identifiers joined by operators, optionally parenthesized.
_SPDX_TAG_PATTERN = rf"((?i:{SPDX_TAG_NAME})):[ \t(]*([\w.+-]*[\w+](?:[ )]+(?:OR|AND|WITH)[ (]+[\w.+-]*[\w+])*)"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    min_containment: float = 0.8,
    rows_per_band: int = 1,
    miss_probability: float = 1e-3,
) -> DataFrame:
    """Return one row per ``doc_id`` and detected ``license``, with the highest ``containment``.

    Containment is the fraction of a template's distinct shingles that occur around one text window.
    ``near_word`` is the word offset of the first matching window. For a notice with at least
    ``min_containment`` of its shingles intact, the false negative rate is at most
    ``miss_probability``. Bands default to one row because the shortest notices cover only an eighth
    of a window. If all templates are long, two rows give fewer false positive candidates with the
    same guarantee.

    An SPDX tag is reported once per full identifier it lists, including unrecognized ones.

    Null or empty texts, texts without a notice and empty input produce no rows. Memory use per text
    is proportional to its word count. Rows with the same id are treated as one document, as are all
    rows with a null id. Other columns are ignored.
    """
    sizes = _build_template_table(docs.sparkSession, templates).select(
        F.size("wanted").alias("size")
    )
    (min_shingles,) = sizes.agg(F.min("size")).first()
    if not min_shingles:
        raise ValueError(f"every template needs at least {SHINGLE_WORDS} words")
    similarity = min_jaccard_similarity(min_shingles, min_containment)
    bands = _generate_band_multipliers(
        min_lsh_bands(similarity, rows_per_band, miss_probability), rows_per_band
    )

    verified = stack(
        _find_and_verify_candidates(docs, batch, bands)
        for batch in _batch_templates(templates)
    )
    matches = verified.where(
        (col("containment") >= min_containment) & (col("lacking") == 0)
    )
    license_matches = matches.withColumn(
        "license", explode(coalesce("tags", array("license")))
    )
    return license_matches.groupBy("doc_id", "license").agg(
        F.max("containment").alias("containment"), F.min("start").alias("near_word")
    )


def min_jaccard_similarity(min_shingles: int, min_containment: float) -> float:
    """Return a lower bound on the best Jaccard similarity between template and text windows.

    The bound holds for matching templates. ``min_shingles`` is the shingle count of the shortest
    template.
    """
    sizes = range(min(min_shingles, TEMPLATE_WINDOW), TEMPLATE_WINDOW + 1)
    overlaps = (math.ceil(min_containment * size - 1e-9) for size in sizes)
    return min(
        overlap / (WINDOW + size - overlap) for size, overlap in zip(sizes, overlaps)
    )


def min_lsh_bands(
    similarity: float, rows_per_band: int, miss_probability: float
) -> int:
    """Return the smallest ``b`` with ``(1 - similarity ** rows_per_band) ** b <= miss_probability``."""
    return math.ceil(
        math.log(miss_probability) / math.log1p(-(similarity**rows_per_band))
    )


def _batch_templates(
    templates: Sequence[LicenseTemplate],
) -> Iterator[list[LicenseTemplate]]:
    end_offsets = itertools.accumulate(len(template.text) for template in templates)
    keyed_templates = zip(
        (end // _TEMPLATE_BATCH_CHARS for end in end_offsets), templates
    )
    for _, batch in itertools.groupby(keyed_templates, key=lambda pair: pair[0]):
        yield [template for _, template in batch]


def _find_and_verify_candidates(
    docs: DataFrame, templates: Sequence[LicenseTemplate], bands: list[list[int]]
) -> DataFrame:
    """Find windows that collide with a template and compute its containment in their context."""
    template_df = _build_template_table(docs.sparkSession, templates)
    template_windows = _explode_windows(
        template_df.select("template", "license", "shingles"), TEMPLATE_WINDOW, stride=1
    )
    band_keys = _compute_band_keys(template_windows, TEMPLATE_WINDOW, bands).withColumn(
        "reach", F.size("shingles")
    )
    lsh_index = broadcast(
        band_keys.select("band_key", "template", "license", "reach").distinct()
    )

    text = or_empty("text")
    shingled_docs = docs.select(
        "doc_id",
        _build_shingles(text).alias("shingles"),
        _extract_spdx_licenses(text).alias("tags"),
    )
    collisions = _compute_band_keys(
        _explode_windows(shingled_docs, WINDOW, STRIDE), WINDOW, bands
    ).join(lsh_index, "band_key")
    context_start = "greatest(start - reach, 0)"
    candidates = collisions.selectExpr(
        *("doc_id", "template", "start"),
        f"slice(shingles, {context_start} + 1, start + {WINDOW} + reach - {context_start}) AS around",
        f"if(license = '{SPDX_TAG_NAME}', tags, NULL) AS tags",
    ).distinct()
    return candidates.join(broadcast(template_df), "template").selectExpr(
        "doc_id",
        "license",
        "start",
        "tags",
        "size(array_intersect(wanted, around)) / size(wanted) AS containment",
        "size(array_except(required, around)) AS lacking",
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    raw_templates = spark.sql(
        "SELECT posexplode(from_json(:rows, 'array<array<string>>')) AS (template, fields)",
        args={"rows": json.dumps(templates)},
    )
    license, text, required = (col("fields")[i] for i in range(3))
    return raw_templates.select(
        "template",
        license.alias("license"),
        _build_shingles(text).alias("shingles"),
        array_distinct(_build_shingles(text)).alias("wanted"),
        _build_shingles(required).alias("required"),
    )


def _build_shingles(text: Column) -> Column:
    """Hash word shingles after stripping SPDX identifiers and normalizing "license" and "version"."""
    normalized = lower(regexp_replace(text, _SPDX_TAG_PATTERN, "$1"))
    normalized = regexp_replace(normalized, r"v(?:ersion|\.)?\s*(?=\d)", " ")
    normalized = replace(normalized, lit("licence"), lit("license"))
    return ngram_hashes(
        regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0), SHINGLE_WORDS
    )


def _extract_spdx_licenses(text: Column) -> Column:
    """Return the distinct license identifiers in a text's SPDX tags, excluding ``WITH`` exceptions."""
    expressions = array_join(
        regexp_extract_all(text, lit(_SPDX_TAG_PATTERN), 2), " OR "
    )
    identifiers = split(
        regexp_replace(expressions, r" WITH [\w.+-]+", ""), r"[ )]+\w+[ (]+"
    )
    return array_distinct(array_remove(identifiers, ""))


def _explode_windows(df: DataFrame, width: int, stride: int) -> DataFrame:
    """Return one row per sliding window ``start``. The last window may extend past the end."""
    max_start = greatest(F.size("shingles") - width + stride - 1, lit(0))
    return df.withColumn(
        "start", explode_outer(sequence(lit(0), max_start, lit(stride)))
    )


def _generate_band_multipliers(n_bands: int, rows_per_band: int) -> list[list[int]]:
    """Generate one multiplier per MinHash function. Each is odd, so it permutes the 31-bit values."""
    rng = random.Random(0)
    return [
        [rng.getrandbits(31) | 1 for _ in range(rows_per_band)] for _ in range(n_bands)
    ]


def _compute_band_keys(
    windows: DataFrame, width: int, bands: list[list[int]]
) -> DataFrame:
    """Return one row per window and band. Scalar columns keep the MinHash computation in codegen."""
    mask = 2**31 - 1
    value_cols = {
        f"value_{n}": expr(f"get(shingles, start + {n}) & {mask}") for n in range(width)
    }
    multiplier_cols = [f"multiplier_{row}" for row in range(len(bands[0]))]
    band_structs = ", ".join(
        f"struct({', '.join(f'{value}L' for value in band)})" for band in bands
    )
    minhashes = [
        least(*(expr(f"({value} * {multiplier}) & {mask}") for value in value_cols))
        for multiplier in multiplier_cols
    ]
    # The first multiplier serves as the band id.
    band_key = shiftleft(multiplier_cols[0], 31).bitwiseXOR(minhashes[0])
    band_key = xxhash64(band_key, *minhashes[1:]) if minhashes[1:] else band_key
    banded = windows.withColumns(value_cols).select(
        "*", inline(expr(f"array({band_structs})")).alias(*multiplier_cols)
    )
    return banded.select(*windows.columns, band_key.alias("band_key"))
