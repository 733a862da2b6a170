"""Positions, subsequences and outcomes of ordered series, without hot-key tasks.

A series is the rows of one group (an instrument, a file, or the whole table)
in the order of some columns. Window functions partitioned by the group alone put
a whole group into one task, and one instrument may hold a third of all rows. The
operators here therefore split every group into buckets or blocks:

* ``number_rows`` ranks rows by counting each bucket of an order range, taking
  running totals over the small table of bucket counts, and numbering rows inside
  each bucket only.
* ``subsequences`` and ``horizon_outcomes`` cut positions into blocks and copy the
  few rows a block needs from its neighbours (the P-1 rows before it, the H rows
  after it), so lags and leads are exact inside every block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET = 1 << 20
DEFAULT_BLOCK = 1 << 16


def number_rows(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    bucket: Sequence[Column],
    rank: str = "rank",
    counters: dict[str, Column] | None = None,
    earlier: DataFrame | None = None,
    later: str | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Adds the 1-based rank of each row within its group in ``order``.

    ``bucket`` lists columns that never decrease along ``order`` inside a group,
    such as ``(partition, offset div R)``; no bucket may hold more rows than a task
    can sort. Each entry of ``counters`` maps an output name to a boolean column;
    the output counts the rows up to and including this one where it is true.

    ``earlier`` has the rank and counters that each group has reached before ``df``, at most
    one row per group; numbers go on from there. ``later`` names a column for how many rows of
    the group follow. ``counts`` is the result of ``count_buckets``, where the caller has it already.
    """
    counters = counters or {}
    bcols = [f"_bucket{i}" for i in range(len(bucket))]
    flags = {name: f"_flag_{name}" for name in counters}
    keys = [*group, *bcols]
    counts = count_buckets(df, group, bucket, counters) if counts is None else counts
    before = Window.partitionBy(*group).orderBy(*bcols).rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select(
        *keys,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"),
        *[F.coalesce(F.sum(f"_n{flags[name]}").over(before), F.lit(0)).alias(f"_base{flags[name]}") for name in counters],
        *([(F.sum("_n").over(Window.partitionBy(*group)) - F.coalesce(F.sum("_n").over(before), F.lit(0))).alias("_rest")] if later else []),
    )
    if earlier is not None:
        reached = {"_base": rank} | {f"_base{flags[name]}": name for name in counters}
        bases = bases.join(earlier.select(*group, *reached.values()), on=list(group), how="left")
        bases = bases.withColumns({base: F.col(base) + F.coalesce(name, F.lit(0)) for base, name in reached.items()}).drop(*reached.values())
    inside = Window.partitionBy(*keys).orderBy(*order)
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The totals join after the sort, which so holds narrower rows.
    numbered = _tag_buckets(df, bucket, counters).select(
        *df.columns,
        *bcols,
        F.row_number().over(inside).alias("_row"),
        *[F.sum(flag).over(running).alias(flag) for flag in flags.values()],
    )
    return numbered.join(bases, on=keys).select(
        *df.columns,
        (F.col("_base") + F.col("_row")).alias(rank),
        *[(F.col(f"_base{flags[name]}") + F.col(flags[name])).alias(name) for name in counters],
        *([(F.col("_rest") - F.col("_row")).alias(later)] if later else []),
    )


def count_buckets(df: DataFrame, group: Sequence[str], bucket: Sequence[Column], counters: dict[str, Column] | None = None) -> DataFrame:
    """The small table that ``number_rows`` starts from: the number of rows (``_n``) in each bucket of each group, and of those that each counter counts."""
    counters = counters or {}
    keys = [*group, *[f"_bucket{i}" for i in range(len(bucket))]]
    return _tag_buckets(df, bucket, counters).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *[F.sum(f"_flag_{name}").alias(f"_n_flag_{name}") for name in counters])


def _tag_buckets(df: DataFrame, bucket: Sequence[Column], counters: dict[str, Column]) -> DataFrame:
    return df.select(
        "*",
        *[b.alias(f"_bucket{i}") for i, b in enumerate(bucket)],
        *[F.coalesce(cond, F.lit(False)).cast("long").alias(f"_flag_{name}") for name, cond in counters.items()],
    )


def _halo_blocks(pos: Column, block: int, before: int, after: int) -> Column:
    """Blocks a position belongs to: its own, plus neighbours that need it.

    A row is copied into the next block when it is among its block's last
    ``before`` rows, and into the previous block when among its first ``after``.
    """
    home = F.floor((pos - 1) / block).cast("long")
    rem = (pos - 1) - home * block
    cands = [home]
    if before > 0:
        cands.append(F.when(rem >= block - before, home + 1))
    if after > 0:
        cands.append(F.when(rem < after, home - 1))
    return F.filter(F.array(*cands), lambda b: b.isNotNull())


def pattern_columns(p: int, prefix: str = "x") -> list[str]:
    return [f"{prefix}{j}" for j in range(1, p + 1)]


def subsequences(
    usable: DataFrame,
    group: Sequence[str],
    pos: str,
    value: str,
    p: int,
    horizon: int = 0,
    carry: Sequence[str] = (),
    lag_carry: Sequence[str] = (),
    block: int = DEFAULT_BLOCK,
    extra_leads: Sequence[int] = (),
) -> DataFrame:
    """Gives each position ``pos >= p`` the ``p`` values ending there, oldest first.

    ``usable`` holds one row per position 1, 2, ... of each group, with no gaps.
    Output columns: the group, ``pos``, ``x1 .. xP`` (``xP`` is the value at
    ``pos``), the ``carry`` columns of the row at ``pos``, each ``lag_carry`` column
    as ``first_<name>`` taken from the row at ``pos - p + 1``, and, when
    ``horizon > 0``, ``ahead`` = the value at ``pos + horizon`` (null past the end).
    Each of ``extra_leads`` adds ``ahead_<h>``, the value at ``pos + h``.
    """
    reach = max([horizon, *extra_leads])
    if block < max(p, reach + 1):
        raise ValueError("block must be at least the pattern length and longer than the horizon")
    blocks = _halo_blocks(F.col(pos), block, p - 1, reach)
    spread = usable.select(*group, pos, value, *carry, *[c for c in lag_carry if c not in carry], F.explode(blocks).alias("_blk"))
    w = Window.partitionBy(*group, "_blk").orderBy(pos)
    xs = [F.lag(value, p - j).over(w).alias(f"x{j}") for j in range(1, p)] + [F.col(value).alias(f"x{p}")]
    extra = [F.lag(c, p - 1).over(w).alias(f"first_{c}") for c in lag_carry]
    if horizon > 0:
        extra.append(F.lead(value, horizon).over(w).alias("ahead"))
    extra += [F.lead(value, h).over(w).alias(f"ahead_{h}") for h in extra_leads]
    home = F.floor((F.col(pos) - 1) / block).cast("long")
    out = spread.select(*group, pos, *carry, "_blk", *xs, *extra)
    return out.filter((F.col("_blk") == home) & F.col("x1").isNotNull()).drop("_blk")


def horizon_outcomes(
    usable: DataFrame,
    group: Sequence[str],
    pos: str,
    value: str,
    horizon: int,
    carry: Sequence[str] = (),
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Compares the value at each position with the one ``horizon`` positions later.

    Output: the group, ``pos``, ``carry``, ``a``, ``b``, ``direction`` and ``change``
    (see ``outcome_columns``), for positions that have a value ``horizon`` later.
    """
    if block <= horizon:
        raise ValueError("block must be longer than the horizon")
    blocks = _halo_blocks(F.col(pos), block, 0, horizon)
    spread = usable.select(*group, pos, value, *carry, F.explode(blocks).alias("_blk"))
    w = Window.partitionBy(*group, "_blk").orderBy(pos)
    home = F.floor((F.col(pos) - 1) / block).cast("long")
    out = spread.select(*group, pos, *carry, "_blk", F.col(value).alias("a"), F.lead(value, horizon).over(w).alias("b"))
    out = out.filter((F.col("_blk") == home) & F.col("b").isNotNull()).drop("_blk")
    direction, change = outcome_columns(F.col("a"), F.col("b"))
    return out.select("*", direction.alias("direction"), change.alias("change"))


def outcome_columns(a: Column, b: Column) -> tuple[Column, Column]:
    """Direction of a move from ``a`` to ``b`` and its size in percent.

    'up' if b > a with change (b/a - 1) * 100, 'down' if b < a with change
    (1 - b/a) * 100, else 'flat' with change 0; the change is null when a = 0.
    """
    direction = F.when(b > a, F.lit("up")).when(b < a, F.lit("down")).otherwise(F.lit("flat"))
    ratio = b / a
    change = (
        F.when(a == 0, F.lit(None).cast("double"))
        .when(b > a, (ratio - 1.0) * 100.0)
        .when(b < a, (1.0 - ratio) * 100.0)
        .otherwise(F.lit(0.0))
    )
    return direction, change


def list_blocks(rows: DataFrame, group: Sequence[str], pos: str, value: str, block: int, after: int) -> DataFrame:
    """The values of each block of positions, and of the ``after`` positions that follow it, in order.

    ``pos`` is 1, 2, ... in each group, without gaps. Output: group, ``_blk`` and ``values``.
    """
    if block < after:
        raise ValueError("block must be at least as long as what follows it")
    blocks = F.filter(_halo_blocks(F.col(pos), block, 0, after), lambda b: b >= 0)
    spread = rows.select(*group, F.struct(pos, F.col(value).alias("_value")).alias("_row"), F.explode(blocks).alias("_blk"))
    return spread.groupBy(*group, "_blk").agg(F.sort_array(F.collect_list("_row"))["_value"].alias("values"))


def list_stretches(
    rows: DataFrame,
    group: Sequence[str],
    pos: str,
    value: str,
    size: int,
    carry: Sequence[str] = (),
    block: int | None = None,
    ends: Column | None = None,
) -> DataFrame:
    """The values that windows of ``size`` positions are made of, each block of positions listed once.

    Windows overlap almost wholly, so this takes a small part of the room that they would. ``cut_windows``
    gives the windows. Null values keep their place. Output: group, ``values`` (oldest first) and ``ends``, the positions where
    a window ends (all, or those where ``ends`` is true): ``at``, their place in ``values``, ``pos`` and ``carry``.
    Blocks of at least ``size`` positions each borrow the previous block's tail.
    """
    block = block or max(size, 1024)
    if block < size:
        raise ValueError("block must be at least the window size")
    ends = F.lit(True) if ends is None else ends
    blocks = _halo_blocks(F.col(pos), block, size - 1, 0)
    spread = rows.select(*group, pos, *carry, F.col(value).alias("_value"), ends.alias("_ends"), F.explode(blocks).alias("_blk"))
    home = F.floor((F.col(pos) - 1) / block).cast("long")
    row = F.struct(pos, *carry, "_value", (F.col("_ends") & (F.col("_blk") == home)).alias("_ends"))
    listed = spread.groupBy(*group, "_blk").agg(F.sort_array(F.collect_list(row)).alias("_rows"))
    placed = F.transform("_rows", lambda r, i: F.when(r["_ends"], F.struct((i + 1).alias("at"), *[r[c].alias(c) for c in (pos, *carry)])))
    return listed.select(*group, F.col("_rows._value").alias("values"), F.array_compact(placed).alias("ends")).filter(F.size("ends") > 0)


def cut_windows(stretches: DataFrame, group: Sequence[str], size: int) -> DataFrame:
    """The windows of ``list_stretches``: group, position, carried columns and ``history``, the last ``size`` values or as many as there are."""
    history = F.slice("values", F.greatest(F.col("at") + (1 - size), F.lit(1)), F.least("at", F.lit(size)))
    return stretches.select(*group, "values", F.inline("ends")).withColumn("history", history).drop("values", "at")


def sliding_history(
    rows: DataFrame,
    group: Sequence[str],
    pos: str,
    value: str,
    size: int,
    carry: Sequence[str] = (),
    block: int | None = None,
) -> DataFrame:
    """Gives each position the values of the last ``size`` positions, oldest first.

    Null values keep their place. Output: group, ``pos``, ``carry`` and
    ``history``, an array of ``min(size, pos)`` elements.
    """
    return cut_windows(list_stretches(rows, group, pos, value, size, carry, block), group, size)


def running_max(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    bucket: Sequence[Column],
    value: str,
    out: str,
    inclusive: bool = True,
) -> DataFrame:
    """Adds the largest ``value`` over the rows of the group up to this one.

    With ``inclusive=False`` only strictly earlier rows count (null when none).
    Like ``number_rows``, it takes maxima per bucket, carries them forward over the
    small table of buckets, and finishes inside each bucket only.
    """
    bcols = [f"_bucket{i}" for i in range(len(bucket))]
    tagged = df.select("*", *[b.alias(n) for b, n in zip(bucket, bcols)])
    keys = [*group, *bcols]
    maxima = tagged.groupBy(*keys).agg(F.max(value).alias("_bmax"))
    before = Window.partitionBy(*group).orderBy(*bcols).rowsBetween(Window.unboundedPreceding, -1)
    carried = maxima.select(*keys, F.max("_bmax").over(before).alias("_carry"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    joined = tagged.join(carried, on=keys)
    return joined.select(*df.columns, F.greatest(F.col("_carry"), F.max(value).over(inside)).alias(out))


def join_text(rows: DataFrame, group: Sequence[str], order: Sequence[str], span: Column, text: str, out: str) -> DataFrame:
    """Joins the ``text`` of each group's rows in ``order``, without a separator.

    ``span`` never decreases along ``order``. Each span of a group is joined first, so a large group is sorted
    in many tasks and the last one only strings the spans together. Null texts count as empty.
    """
    spans = rows.withColumn("_span", span).groupBy(*group, "_span").agg(F.array_sort(F.collect_list(F.struct(*order, text))).alias("_rows"))
    spans = spans.select(*group, F.struct("_span", F.array_join(F.transform("_rows", lambda r: r[text]), "").alias("text")).alias("_part"))
    return spans.groupBy(*group).agg(F.array_join(F.transform(F.array_sort(F.collect_list("_part")), lambda p: p["text"]), "").alias(out))
