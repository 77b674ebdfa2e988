"""Range join of addresses to the IP blocks that contain them.

A bare `ipv4 BETWEEN start AND last` has no equality, so Spark can only plan
it as a nested-loop or Cartesian join that compares every address with every
block. Here each block is exploded into the fixed-width address buckets it
touches (`start >> shift` .. `last >> shift`) and each address gets the single
bucket `ipv4 >> shift`. The join is then an equi-join on the bucket with the
inclusive range as a residual condition, which Spark plans as a hash or
sort-merge join and can split with adaptive skew handling.

Because every address has exactly one bucket, each (address, block) match is
produced exactly once, also when blocks overlap. The bucket explosion is
bounded: a block adds `(size >> shift) + 1` rows, so disjoint blocks add at
most `2**(32 - shift)` rows beyond one per block, whatever the table size.
Spark chooses broadcast or shuffle from the measured sizes (adaptive
execution re-plans from runtime statistics), so no side is broadcast on trust.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SHIFT = 12
START = "network_start_integer"
LAST = "network_last_integer"
SPREAD = 8
_BUCKET = "_ip_bucket"
_PART = "_ip_part"


def bucket_blocks(blocks: DataFrame, shift: int = DEFAULT_SHIFT, start: str = START, last: str = LAST) -> DataFrame:
    """Blocks with valid bounds, one row per address bucket they touch."""
    valid = blocks.where(F.col(start).isNotNull() & F.col(last).isNotNull() & (F.col(start) <= F.col(last)))
    buckets = F.sequence(F.shiftright(F.col(start), shift), F.shiftright(F.col(last), shift))
    return valid.withColumn(_BUCKET, F.explode(buckets))


def geolocate(
    df: DataFrame,
    blocks: DataFrame,
    ip_col: str = "ipv4",
    block_cols: Sequence[str] | None = None,
    how: str = "inner",
    shift: int = DEFAULT_SHIFT,
    start: str = START,
    last: str = LAST,
    spread_by: str | None = None,
) -> DataFrame:
    """Pair each row of `df` with every block whose range contains `df[ip_col]`.

    `how='inner'` drops rows with a NULL address or in no block; `how='left'`
    keeps them once with NULL block columns. `block_cols` picks the block
    columns to carry (the bounds are always kept); they must not clash with
    columns of `df`.

    Where `df` has a row per event, one gateway address can hold a large share
    of them. `spread_by` names a column whose hash deals the events of a bucket
    to `SPREAD` join keys; the blocks are repeated for each.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    keep = list(dict.fromkeys([*(block_cols or []), start, last]))
    b = bucket_blocks(blocks.select(*keep), shift, start, last)
    left = df.where(F.col(ip_col).isNotNull()).withColumn(_BUCKET, F.shiftright(F.col(ip_col), shift))
    cond = (left[_BUCKET] == b[_BUCKET]) & left[ip_col].between(b[start], b[last])
    if spread_by:
        left = left.withColumn(_PART, F.pmod(F.xxhash64(spread_by), F.lit(SPREAD)).cast("int"))
        b = b.withColumn(_PART, F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
        cond &= left[_PART] == b[_PART]
    joined = left.join(b, cond, how)
    for key in [_BUCKET, _PART] if spread_by else [_BUCKET]:
        joined = joined.drop(left[key]).drop(b[key])
    if how == "left":
        # Rows without an address skip the join: NULL keys of a shuffled outer
        # join would all land in one partition.
        fields = {f.name: f.dataType for f in b.schema.fields if f.name not in (_BUCKET, _PART)}
        missing = df.where(F.col(ip_col).isNull()).select(
            *df.columns, *[F.lit(None).cast(t).alias(n) for n, t in fields.items()]
        )
        joined = joined.unionByName(missing)
    return joined


def contained_in_any(df: DataFrame, blocks: DataFrame, ip_col: str = "ipv4", shift: int = DEFAULT_SHIFT) -> DataFrame:
    """Rows of `df` whose address lies in at least one block, each kept once."""
    b = bucket_blocks(blocks.select(START, LAST), shift)
    left = df.withColumn(_BUCKET, F.shiftright(F.col(ip_col), shift))
    cond = (left[_BUCKET] == b[_BUCKET]) & left[ip_col].between(b[START], b[LAST])
    return left.join(b, cond, "left_semi").drop(_BUCKET)
