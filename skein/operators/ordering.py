"""Ordering operators: per-group top-k and window functions that scale past hot groups.

``top_k_per_group`` is a ``row_number() <= k`` filter, which Spark plans as a
partial ``WindowGroupLimit`` before the shuffle, so a hot group ships at most
k rows per map task.

``ordered_window`` computes row numbers, ranks, running sums, remaining sums,
maxima of earlier rows, lags and leads over a sorted group *without* putting a whole group into one
task. Rows are range-partitioned on (group, tie keys), so a group that holds a
third of the data spreads over many partitions. Each partition computes the
window over its own slice of every group (``Window.partitionBy(pid, group)``);
only the first and last slice of a partition can continue a group from a
neighbouring partition, so the cross-partition carry is at most two small
summaries per partition. Those are collected (bounded by the partition count,
not by the data), turned into a per-partition correction table and broadcast.
With no group columns the same operator gives global ranks and row numbers
without a single-partition window.
"""

from __future__ import annotations

from dataclasses import dataclass, field as dc_field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.session import checkpoint_root, shuffle_partitions

PID = "_seg_pid"
RN = "_seg_rn"
CNT = "_seg_cnt"
CONST_GROUP = "_seg_all"


def top_k_per_group(df: DataFrame, by: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of every group in ``order``; ``k <= 0`` keeps all.

    ``order`` must end with a unique tie-break so the result is deterministic.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= k) if k > 0 else ranked


@dataclass
class WindowSpec:
    """One output column of ``ordered_window``.

    kind: row_number | rank | dense_rank | sum_rows | sum_range | sum_remaining | lag | lead |
    max_before (largest value over the earlier rows of the group, NULL for the first)
    """

    out: str
    kind: str
    value: str | None = None
    offset: int = 1
    default: object = None
    extra: dict = dc_field(default_factory=dict)


def _sum_type(df: DataFrame, name: str) -> T.DataType:
    t = df.schema[name].dataType
    if isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return T.LongType()
    return t


def ordered_window(df: DataFrame, group: list[str], tie: list[Column], order: list[Column],
                   specs: list[WindowSpec], num_partitions: int | None = None) -> DataFrame:
    """Window functions per ``group`` in ``order``, computed in range slices.

    ``tie`` is the part of the order that defines peers for ``rank``,
    ``dense_rank`` and ``sum_range``; it must be a prefix of ``order``. Rows
    equal on (group, tie) always share a partition, so peers are never split.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or shuffle_partitions(spark)
    if not group:
        df = df.withColumn(CONST_GROUP, F.lit(0))
        group = [CONST_GROUP]
    gcols = [F.col(g) for g in group]
    sliced = df.repartitionByRange(n, *[g.asc() for g in gcols], *tie).withColumn(
        PID, F.spark_partition_id())
    w = Window.partitionBy(PID, *group).orderBy(*order)
    w_tie = Window.partitionBy(PID, *group).orderBy(*tie)
    w_all = Window.partitionBy(PID, *group)
    local: dict[str, Column] = {RN: F.row_number().over(w), CNT: F.count(F.lit(1)).over(w_all)}
    max_lag = max([s.offset for s in specs if s.kind == "lag"] or [0])
    max_lead = max([s.offset for s in specs if s.kind == "lead"] or [0])
    for s in specs:
        tmp = f"_loc_{s.out}"
        if s.kind == "row_number":
            continue
        if s.kind == "rank":
            local[tmp] = F.rank().over(w_tie)
        elif s.kind == "dense_rank":
            local[tmp] = F.dense_rank().over(w_tie)
        elif s.kind == "sum_rows":
            local[tmp] = F.sum(s.value).over(w.rowsBetween(Window.unboundedPreceding, 0))
        elif s.kind == "sum_range":
            local[tmp] = F.sum(s.value).over(
                w_tie.rangeBetween(Window.unboundedPreceding, Window.currentRow))
        elif s.kind == "sum_remaining":
            # The whole less what came before: linear, where a frame to the end is quadratic.
            before = w.rowsBetween(Window.unboundedPreceding, -1)
            rest = F.sum(s.value).over(w_all) - F.coalesce(F.sum(s.value).over(before), F.lit(0))
            left = F.count(s.value).over(w_all) - F.count(s.value).over(before)
            local[tmp] = F.when(left > 0, rest)
        elif s.kind == "max_before":
            local[tmp] = F.max(s.value).over(w.rowsBetween(Window.unboundedPreceding, -1))
        elif s.kind == "lag":
            local[tmp] = F.lag(s.value, s.offset).over(w)
        elif s.kind == "lead":
            local[tmp] = F.lead(s.value, s.offset).over(w)
        else:
            raise ValueError(f"unknown window kind {s.kind}")
    # One materialisation: the range bounds are sampled once and the slices stay fixed.
    sliced = sliced.withColumns(local).checkpoint()

    # Boundary slices: the smallest and largest group of every partition.
    gstruct = F.struct(*gcols)
    bounds = sliced.groupBy(PID).agg(F.min(gstruct).alias("lo"), F.max(gstruct).alias("hi")).collect()
    key_schema = T.StructType([T.StructField(PID, T.IntegerType())] +
                              [df.schema[g] for g in group])
    key_rows = set()
    for b in bounds:
        key_rows.add((b[PID], *tuple(b["lo"])))
        key_rows.add((b[PID], *tuple(b["hi"])))
    keys = spark.createDataFrame(sorted(key_rows, key=lambda r: r[0]), key_schema)
    same = [sliced[c].eqNullSafe(keys[c]) for c in [PID, *group]]  # rows without a group form one, too
    edge = sliced.join(F.broadcast(keys), same, "left_semi")

    sum_values = sorted({s.value for s in specs if s.kind in ("sum_rows", "sum_range", "sum_remaining")})
    max_values = sorted({s.value for s in specs if s.kind == "max_before"})
    dense_specs = [s for s in specs if s.kind == "dense_rank"]
    aggs = [F.first(CNT).alias("cnt")]
    aggs += [F.sum(v).alias(f"sum_{v}") for v in sum_values]
    aggs += [F.max(v).alias(f"max_{v}") for v in max_values]
    if dense_specs:
        # the largest local dense rank is the number of distinct peers in the slice
        aggs.append(F.max(f"_loc_{dense_specs[0].out}").alias("distinct"))
    lag_values = sorted({s.value for s in specs if s.kind == "lag"})
    lead_values = sorted({s.value for s in specs if s.kind == "lead"})
    if max_lag:
        tail = F.struct(F.col(RN).alias("rn"), *[F.col(v).alias(v) for v in lag_values])
        aggs.append(F.collect_list(F.when(F.col(RN) > F.col(CNT) - max_lag, tail)).alias("tail"))
    if max_lead:
        head = F.struct(F.col(RN).alias("rn"), *[F.col(v).alias(v) for v in lead_values])
        aggs.append(F.collect_list(F.when(F.col(RN) <= max_lead, head)).alias("head"))
    summaries = edge.groupBy(PID, *group).agg(*aggs).collect()

    by_pid: dict[int, dict] = {}
    for r in summaries:
        by_pid.setdefault(r[PID], {})[tuple(r[g] for g in group)] = r
    pids = sorted(by_pid)
    lohi = {b[PID]: (tuple(b["lo"]), tuple(b["hi"])) for b in bounds}

    def zero():
        return {"cnt": 0, "distinct": 0, **{f"sum_{v}": None for v in sum_values},
                **{f"max_{v}": None for v in max_values}, "tail": [], "head": []}

    def add_max(a, b):
        if a is None:
            return b
        if b is None:
            return a
        return max(a, b)

    def add_sum(a, b):
        if a is None:
            return b
        if b is None:
            return a
        return a + b

    before: dict[int, dict] = {}
    open_key, state = None, zero()
    for p in pids:
        lo, hi = lohi[p]
        cur = state if lo == open_key else zero()
        before[p] = cur
        seg_hi = by_pid[p][hi]
        base = cur if lo == hi else zero()
        rows = sorted(seg_hi["tail"], key=lambda x: x["rn"]) if max_lag else []
        state = {
            "cnt": base["cnt"] + seg_hi["cnt"],
            "distinct": base["distinct"] + (seg_hi["distinct"] if dense_specs else 0),
            **{f"sum_{v}": add_sum(base[f"sum_{v}"], seg_hi[f"sum_{v}"]) for v in sum_values},
            **{f"max_{v}": add_max(base[f"max_{v}"], seg_hi[f"max_{v}"]) for v in max_values},
            "tail": (base["tail"] + [tuple(x[v] for v in lag_values) for x in rows])[-max_lag:]
            if max_lag else [],
            "head": [],
        }
        open_key = hi
    after: dict[int, dict] = {}
    open_key, state = None, zero()
    for p in reversed(pids):
        lo, hi = lohi[p]
        cur = state if hi == open_key else zero()
        after[p] = cur
        seg_lo = by_pid[p][lo]
        base = cur if lo == hi else zero()
        rows = sorted(seg_lo["head"], key=lambda x: x["rn"]) if max_lead else []
        state = {
            "cnt": 0, "distinct": 0,
            **{f"sum_{v}": add_sum(base[f"sum_{v}"], seg_lo[f"sum_{v}"]) for v in sum_values},
            "tail": [],
            "head": ([tuple(x[v] for v in lead_values) for x in rows] + base["head"])[:max_lead]
            if max_lead else [],
        }
        open_key = lo

    # Correction table: one row per partition, bounded by the partition count.
    fields = [T.StructField(PID, T.IntegerType()),
              T.StructField("_lo", T.StructType([df.schema[g] for g in group])),
              T.StructField("_hi", T.StructType([df.schema[g] for g in group])),
              T.StructField("_cnt_before", T.LongType()),
              T.StructField("_distinct_before", T.LongType())]
    for v in sum_values:
        fields.append(T.StructField(f"_before_{v}", _sum_type(df, v)))
        fields.append(T.StructField(f"_after_{v}", _sum_type(df, v)))
    for v in max_values:
        fields.append(T.StructField(f"_maxbefore_{v}", df.schema[v].dataType))
    lag_struct = T.StructType([df.schema[v] for v in lag_values])
    lead_struct = T.StructType([df.schema[v] for v in lead_values])
    if max_lag:
        fields.append(T.StructField("_tail", T.ArrayType(lag_struct)))
    if max_lead:
        fields.append(T.StructField("_head", T.ArrayType(lead_struct)))
    corr_rows = []
    for p in pids:
        lo, hi = lohi[p]
        b, a = before[p], after[p]
        row = [p, lo, hi, b["cnt"], b["distinct"]]
        for v in sum_values:
            row += [b[f"sum_{v}"], a[f"sum_{v}"]]
        for v in max_values:
            row += [b[f"max_{v}"]]
        row += ([list(b["tail"])] if max_lag else []) + ([list(a["head"])] if max_lead else [])
        corr_rows.append(row)
    corr = spark.createDataFrame(corr_rows, T.StructType(fields))
    out = sliced.join(F.broadcast(corr), PID, "left")
    is_first = gstruct == F.col("_lo")
    is_last = gstruct == F.col("_hi")
    rn, cnt = F.col(RN), F.col(CNT)
    results: dict[str, Column] = {}
    for s in specs:
        loc = F.col(f"_loc_{s.out}")
        if s.kind == "row_number":
            results[s.out] = rn + F.when(is_first, F.col("_cnt_before")).otherwise(0)
        elif s.kind == "rank":
            results[s.out] = loc + F.when(is_first, F.col("_cnt_before")).otherwise(0)
        elif s.kind == "dense_rank":
            results[s.out] = loc + F.when(is_first, F.col("_distinct_before")).otherwise(0)
        elif s.kind in ("sum_rows", "sum_range"):
            prev = F.when(is_first, F.col(f"_before_{s.value}"))
            results[s.out] = F.when(prev.isNull(), loc).otherwise(F.coalesce(loc, F.lit(0)) + prev)
        elif s.kind == "sum_remaining":
            nxt = F.when(is_last, F.col(f"_after_{s.value}"))
            results[s.out] = F.when(nxt.isNull(), loc).otherwise(F.coalesce(loc, F.lit(0)) + nxt)
        elif s.kind == "max_before":
            prev = F.when(is_first, F.col(f"_maxbefore_{s.value}"))
            results[s.out] = F.greatest(loc, prev)
        elif s.kind == "lag":
            need = (F.lit(s.offset) - rn + 1).cast("int")
            carried = F.when(is_first & (F.size("_tail") >= need),
                             F.try_element_at(F.col("_tail"), -need)[s.value])
            fallback = F.coalesce(carried, F.lit(s.default)) if s.default is not None else carried
            results[s.out] = F.when(rn > s.offset, loc).otherwise(fallback)
        elif s.kind == "lead":
            need = (F.lit(s.offset) - (cnt - rn)).cast("int")
            carried = F.when(is_last & (F.size("_head") >= need),
                             F.try_element_at(F.col("_head"), need)[s.value])
            fallback = F.coalesce(carried, F.lit(s.default)) if s.default is not None else carried
            results[s.out] = F.when(cnt - rn >= s.offset, loc).otherwise(fallback)
    drop = [PID, RN, CNT, "_lo", "_hi", "_cnt_before", "_distinct_before"]
    drop += (["_tail"] if max_lag else []) + (["_head"] if max_lead else [])
    drop += [f"_before_{v}" for v in sum_values] + [f"_after_{v}" for v in sum_values]
    drop += [f"_maxbefore_{v}" for v in max_values]
    drop += [f"_loc_{s.out}" for s in specs if s.kind != "row_number"]
    if CONST_GROUP in group:
        drop.append(CONST_GROUP)
    return out.withColumns(results).drop(*drop)


def global_row_number(df: DataFrame, order: list[Column], out: str = "position",
                      tie: list[Column] | None = None) -> DataFrame:
    """1-based position of every row in a total order, without a one-task window."""
    return ordered_window(df, [], tie if tie is not None else order, order,
                          [WindowSpec(out, "row_number")])
