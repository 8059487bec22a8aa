"""Set-based lookups: exact match, range match, aggregate and last row per key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from duebook.functions.money import or_zero
from duebook.functions.rules import first_match
from duebook.operators.bitmaps import prefilter_by_bitmap
from duebook.operators.skew import Keys, key_list, lookup_join
from duebook.sources.sizes import has_small_input, get_input_bytes, is_broadcastable

ACCEPTED = "accepted"
NOT_FOUND = "not_found"
AMBIGUOUS = "ambiguous"

# Size limits for the broadcast side of code list and band lookups.
MAX_CODE_LIST_BYTES = 1 << 20
MAX_BAND_DOMAIN = 100_000

# Rows are counted in blocks of 16 consecutive sequence numbers.
TALLY_BITS = 4

# Batch keys are summarized in about 4,096 buckets, and a pushdown filter skips the largest gaps between them.
GRID_BITS = 12
MAX_GAPS = 127
LEAST_GAP = 256


def join_code_list(
    rows: DataFrame, codes_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join rows to a code list.

    The join key has low cardinality, so a shuffle would use only a few tasks. A code list within
    the size limit is therefore broadcast, even if the session disables automatic broadcast joins.
    """
    if get_input_bytes(codes_df) <= MAX_CODE_LIST_BYTES:
        return rows.join(F.broadcast(codes_df), on, how)
    return lookup_join(rows, codes_df, on, how)


def lookup_unique_match(
    requests: DataFrame,
    table: DataFrame,
    on: Keys,
    columns: Sequence[str],
    *,
    census: DataFrame | None = None,
) -> DataFrame:
    """Look up a unique match for each request, without dropping or duplicating requests as a plain join would.

    Adds `matches`, an `outcome` (accepted, not_found or ambiguous) and the table's `columns`, which
    are null unless the request is accepted.
    """
    is_unique = F.count("*") == 1
    candidates_df = table.groupBy(key_list(on)).agg(
        F.count("*").alias("matches"),
        *(F.when(is_unique, F.min(name)).alias(name) for name in columns),
    )
    match_count = or_zero("matches")
    outcome = first_match(
        [(match_count == 0, NOT_FOUND), (match_count == 1, ACCEPTED)], AMBIGUOUS
    )
    joined_df = lookup_join(requests, candidates_df, on, "left", census=census)
    return joined_df.withColumns({"matches": match_count, "outcome": outcome})


def lookup_band(
    rows: DataFrame,
    value: str,
    bands: DataFrame,
    lower_col: str,
    upper_col: str,
    domain: tuple[int, int],
) -> DataFrame:
    """Look up the band (inclusive range) containing an integer value. A value outside `domain` is an error.

    Adds `bands`, the number of matching bands, and the band's columns, which are null unless exactly
    one matches. Bands are exploded into individual values, so the lookup is a hash join instead of a
    nested loop join, and its broadcast side has at most one row per value in the domain.
    """
    if domain[1] - domain[0] >= MAX_BAND_DOMAIN:
        raise ValueError(f"a band lookup spans at most {MAX_BAND_DOMAIN} values")
    start = F.greatest(lower_col, F.lit(domain[0]))
    end = F.least(upper_col, F.lit(domain[1]))
    valid_bands_df = bands.dropna(subset=[lower_col, upper_col]).filter(start <= end)
    is_unique = F.count("*") == 1
    lookup_df = (
        valid_bands_df.withColumn(value, F.explode(F.sequence(start, end)))
        .groupBy(value)
        .agg(
            F.count("*").alias("bands"),
            *(F.when(is_unique, F.min(name)).alias(name) for name in bands.columns),
        )
    )
    error_message = F.format_string(f"{value} %d lies outside {domain}", value)
    rows = assert_all_rows(
        rows, F.isnull(value) | F.col(value).between(*domain), error_message
    )
    return rows.join(F.broadcast(lookup_df), value, "left").withColumn(
        "bands", or_zero("bands")
    )


def assert_all_rows(rows: DataFrame, condition: Column, message: Column) -> DataFrame:
    """Return the rows with a lazy assertion that fails with `message` if any row does not satisfy `condition`."""
    # Use a filter so the check always runs; column pruning could remove an assertion column.
    return rows.filter(F.assert_true(condition, message).isNull())


def join_aggregates(
    rows: DataFrame,
    facts: DataFrame,
    on: Keys,
    aggregates: Mapping[str, Column],
    *,
    unique: bool = False,
) -> DataFrame:
    """Aggregate `facts` by key and join the counts or sums to `rows`, defaulting to 0 for unmatched rows.

    Set `unique` if the join key is unique in `rows` to skip hot key detection.
    """
    agg_df = facts.groupBy(key_list(on)).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    joined_df = (
        rows.join(agg_df, key_list(on), "left")
        if unique
        else lookup_join(rows, agg_df, on, "left")
    )
    return joined_df.withColumns({name: or_zero(name) for name in aggregates})


def global_aggregate(rows: DataFrame, aggregate: Column) -> Column:
    """Return a table-wide aggregate as a scalar subquery that can be used in any other DataFrame."""
    return rows.agg(aggregate).scalar()


def get_last_row_per_key(
    rows: DataFrame,
    keys: Keys,
    number: str,
    columns: Sequence[str],
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return each key's maximum `number`, the count of rows with that number (`holders`), and that row's `columns`.

    The columns are null when several rows tie. `maxima` maps additional output columns to source columns
    whose maximum is taken over all rows of the key.

    No built-in aggregate counts ties at the maximum, and a window would sort every row. Instead, rows are counted
    in blocks of consecutive numbers, with one counter per number, and the highest block is kept for each key.
    Both steps use partial aggregation before the shuffle, regardless of how many rows share a key or number.
    """
    keys, maxima, block_size = key_list(keys), maxima or {}, 1 << TALLY_BITS

    def get_block_offset(value: Column) -> Column:
        return value.bitwiseAND(block_size - 1).cast("int")

    counts_by_offset = F.array(
        *(F.count_if(F.col("_slot") == offset) for offset in range(block_size))
    )
    blocks_df = (
        rows.withColumn("_slot", get_block_offset(F.col(number)))
        .groupBy(*keys, F.shiftright(number, TALLY_BITS))
        .agg(
            F.max(number).alias(number),
            counts_by_offset[get_block_offset(F.max(number))].alias("holders"),
            *(F.max_by(name, number).alias(name) for name in columns),
            *(F.max(column).alias(name) for name, column in maxima.items()),
        )
    )
    count_at_max = F.max_by("holders", number)
    return blocks_df.groupBy(keys).agg(
        F.max(number).alias(number),
        count_at_max.alias("holders"),
        *(
            F.when(count_at_max == 1, F.max_by(name, number)).alias(name)
            for name in columns
        ),
        *(F.max(name).alias(name) for name in maxima),
    )


def prefilter_by_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large table, without shuffling it, to a superset of the rows whose integer key occurs in `batch`.

    Use before a join or aggregation that needs only the batch's keys. Key ranges are pushed down to the Parquet
    reader, which skips the files and pages between them. The remaining rows are filtered by a semi join if the
    batch's keys are small enough to broadcast, or by a fixed-size bitmap otherwise.
    """
    if has_small_input(table):
        return table
    keys_df = batch.select(key).dropna()
    min_key, max_key, key_count = keys_df.agg(
        F.min(key), F.max(key), F.count("*")
    ).first()
    if not key_count:
        return table.limit(0)
    shift = max((max_key - min_key).bit_length() - GRID_BITS, 0)
    buckets = (
        keys_df.groupBy(F.shiftright(key, shift)).agg(F.min(key), F.max(key)).collect()
    )
    # Predicate pushdown requires literal bounds.
    pruned_df = table.filter(
        F.col(key).between(min_key, max_key)
        & F.expr(_build_gap_exclusion_sql(key, _find_largest_gaps(buckets)))
    )
    if is_broadcastable(keys_df):
        return pruned_df.join(F.broadcast(keys_df), key, "left_semi").select(
            table.columns
        )
    return prefilter_by_bitmap(pruned_df, keys_df, key, key_count)


def _find_largest_gaps(buckets: Sequence[Row]) -> list[tuple[int, int]]:
    gaps = [
        (start, end)
        for (_, _, start), (_, end, _) in pairwise(sorted(buckets))
        if end - start > LEAST_GAP
    ]
    return sorted(nlargest(MAX_GAPS, gaps, key=lambda gap: gap[1] - gap[0]))


def _build_gap_exclusion_sql(key: str, gaps: Sequence[tuple[int, int]]) -> str:
    """Build a binary search SQL predicate that excludes keys in `gaps`, which are open intervals in ascending order."""
    if not gaps:
        return "true"
    mid = len(gaps) // 2
    (start, end), left_sql, right_sql = (
        gaps[mid],
        _build_gap_exclusion_sql(key, gaps[:mid]),
        _build_gap_exclusion_sql(key, gaps[mid + 1 :]),
    )
    return f"(`{key}` <= {start} AND {left_sql} OR `{key}` >= {end} AND {right_sql})"
