"""Line-level deduplication that removes boilerplate shared across many sites.

Lines are counted by distinct site, so a footer repeated a million times on one large site is kept, while
a cookie notice on a few pages of many sites is removed. Distinct site counts are estimated with one
HyperLogLog sketch per line (Flajolet et al., 2007). Each task shuffles a single sketch per line regardless
of its frequency, and the aggregation merges them. Only lines near the threshold are counted exactly.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import ColumnOrName, column
from millrace.llm.columns import bind, document_key, unique_column_name
from millrace.operators.joins import size_aware_lookup_join
from millrace.storage.scratch import materialize

MIN_SITES = 5
SKETCH_BITS = 12
MARGIN_STANDARD_ERRORS = 6

_WHITESPACE = " \t\x0b\x0c\r"


def extract_line_occurrences(
    docs: DataFrame, site: ColumnOrName = "source"
) -> DataFrame:
    """Return ``document``, ``site``, ``position`` and a 128-bit ``line_hash`` for each non-blank line."""
    lines = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_WHITESPACE))
    )
    return (
        docs.select(
            document_key().alias("document"), column(site).alias("site"), "text"
        )
        .select("document", "site", F.posexplode(lines).alias("position", "line"))
        .where(F.col("line") != "")
        .select(
            "document", "site", "position", F.unhex(F.md5("line")).alias("line_hash")
        )
    )


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Find the lines that appear on at least ``min_sites`` distinct sites.

    Returns ``line_hash``, ``occurrences``, ``sites`` and ``is_exact``. Each sketch has ``2 ** sketch_bits``
    registers. Estimates within six standard errors or two sites of the threshold, whichever is larger,
    are verified with an exact count.
    """
    if min_sites < 2:
        raise ValueError("boilerplate takes at least two sites")
    error_margin = max(
        2, MARGIN_STANDARD_ERRORS * min_sites * 1.04 / math.sqrt(2**sketch_bits)
    )
    sketch = F.hll_sketch_agg(F.xxhash64("site"), sketch_bits)
    candidates = materialize(
        occurrences.groupBy("line_hash")
        .agg(
            F.count("*").alias("occurrences"),
            F.hll_sketch_estimate(sketch).alias("sites"),
        )
        .where(
            (F.col("sites") >= min_sites - error_margin)
            & (F.col("occurrences") >= min_sites)
        )
    )
    is_above_margin = F.col("sites") > min_sites + error_margin
    borderline_hashes = candidates.where(~is_above_margin).select("line_hash")
    exact_counts = (
        size_aware_lookup_join(
            occurrences, borderline_hashes, ["line_hash"], "left_semi"
        )
        .groupBy("line_hash", "site")
        .count()
        .groupBy("line_hash")
        .agg(F.sum("count").alias("occurrences"), F.count("*").alias("sites"))
        .where(F.col("sites") >= min_sites)
    )
    approx_counts = candidates.where(is_above_margin).withColumn(
        "is_exact", F.lit(False)
    )
    return approx_counts.unionByName(exact_counts.withColumn("is_exact", F.lit(True)))


def remove_boilerplate(
    docs: DataFrame,
    site: ColumnOrName = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove lines shared by ``min_sites`` or more sites from each document and add ``n_removed``.

    Text is split on line feeds, and lines are compared after trimming whitespace. Blank lines are kept,
    null text stays null, and a text with every line removed becomes empty. Rows with a null site count as
    one additional site. Duplicate rows do not affect site counts and are cleaned identically. Other columns
    are preserved, an existing ``n_removed`` column is overwritten, and empty input yields empty output.
    """
    occurrences = materialize(extract_line_occurrences(docs, site))
    boilerplate = find_boilerplate_lines(occurrences, min_sites, sketch_bits).select(
        "line_hash"
    )
    key_col = unique_column_name(docs, "document")
    positions_col = unique_column_name(docs, "positions")
    removals = (
        size_aware_lookup_join(occurrences, boilerplate, ["line_hash"], "left_semi")
        .groupBy(F.col("document").alias(key_col))
        .agg(F.collect_set("position").alias(positions_col))
    )

    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions_col
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: F.get(lines, position)),
            "\n",
        )

    is_unchanged = F.isnull(positions_col)
    cleaned_columns = {
        "text": F.when(is_unchanged, F.col("text")).otherwise(
            bind(F.split("text", "\n"), join_remaining_lines)
        ),
        "n_removed": F.when(is_unchanged, 0)
        .otherwise(F.size(positions_col))
        .cast("bigint"),
    }
    docs_with_removals = size_aware_lookup_join(
        docs.withColumn(key_col, document_key()), removals, [key_col]
    )
    return docs_with_removals.withColumns(cleaned_columns).drop(key_col, positions_col)
