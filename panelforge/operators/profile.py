"""Profiling and statistics. Each returns the table behind a chart or report,
computed with one aggregate pass per table where possible and unpivoted into
long rows so the output width does not depend on the data."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.session import ship_package
from panelforge.sources.storage import cut_lineage

QUARTILES = (0.25, 0.5, 0.75)


def _stack(df: DataFrame, entries: Sequence[tuple[str, Sequence[Column]]], names: Sequence[str]) -> DataFrame:
    """Unpivot: one output row per entry, each entry a name and its columns."""
    rows = [F.struct(F.lit(n).alias(names[0]), *[c.alias(names[i + 1]) for i, c in enumerate(cs)]) for n, cs in entries]
    return df.select(F.explode(F.array(*rows)).alias("__r")).select("__r.*")


def null_audit(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: Spark SQL type name, row count, non-null count, null share."""
    cols = list(cols or df.columns)
    agg = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count(F.col(c)).alias(f"__nn{i}") for i, c in enumerate(cols)])
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    entries = [
        (c, [F.lit(types[c]), F.col("__n"), F.col(f"__nn{i}")]) for i, c in enumerate(cols)
    ]
    out = _stack(agg, entries, ["column_name", "data_type", "n_rows", "non_null"])
    return out.withColumn(
        "null_share", F.try_divide((F.col("n_rows") - F.col("non_null")).cast("double"), F.col("n_rows").cast("double"))
    )


def duplicate_audit(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Keys occurring more than once, with their row count and the number of
    distinct values among those rows (a NULL counting as one value)."""
    v = F.col(value)
    return (
        df.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            (F.count_distinct(v) + F.max(F.when(v.isNull(), 1).otherwise(0))).cast("long").alias("n_values"),
        )
        .where(F.col("n_rows") > 1)
    )


def quartiles(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(``column_name``, ``q25``, ``q50``, ``q75``): exact, with linear
    interpolation, for each column that has values.

    Distinct values are sorted across all tasks. The counts of the tasks before
    tell where the ranks of a task begin, so none holds a whole column."""
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])
    counts = df.select(F.inline(values)).where(F.col("v").isNotNull()).groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    # Stored, as a repeated range partitioning may cut elsewhere.
    dealt = cut_lineage(counts.repartitionByRange("column_name", "v").withColumn("task", F.spark_partition_id()))
    before = Window.partitionBy("column_name").orderBy("task")
    totals = dealt.groupBy("column_name", "task").agg(F.sum("n").alias("own"))
    totals = totals.select("column_name", "task", (F.sum("own").over(before) - F.col("own")).alias("ahead"), F.sum("own").over(Window.partitionBy("column_name")).alias("total"))
    end = F.col("ahead") + F.sum("n").over(Window.partitionBy("column_name", "task").orderBy("v"))
    ranked = dealt.join(totals, ["column_name", "task"]).withColumn("end", end)

    def at(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("end")) & (rank >= F.col("end") - F.col("n")), F.col("v")))

    found = []
    for i, q in enumerate(QUARTILES):
        place = (F.col("total") - 1) * q
        found += [at(F.floor(place)).alias(f"lo{i}"), at(F.ceil(place)).alias(f"hi{i}"), F.first(place - F.floor(place)).alias(f"part{i}")]
    between = lambda i: F.when(F.col(f"part{i}") == 0, F.col(f"lo{i}")).otherwise((1 - F.col(f"part{i}")) * F.col(f"lo{i}") + F.col(f"part{i}") * F.col(f"hi{i}"))
    return ranked.groupBy("column_name").agg(*found).select("column_name", *[between(i).alias(f"q{int(100 * q)}") for i, q in enumerate(QUARTILES)])


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles (linear interpolation) and
    max per numeric column."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"c{i}"),
            F.avg(x).alias(f"m{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
        ]
    agg = df.agg(*aggs)
    entries = [
        (
            c,
            [
                F.col(f"c{i}"),
                F.col(f"m{i}"),
                F.when(F.col(f"c{i}") >= 2, F.col(f"s{i}")),
                F.col(f"lo{i}"),
                F.col(f"hi{i}"),
            ],
        )
        for i, c in enumerate(cols)
    ]
    found = _stack(agg, entries, ["column_name", "count", "mean", "std", "min", "max"]).join(quartiles(df, cols), "column_name", "left")
    return found.select("column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def long_values(df: DataFrame, cols: Sequence[str], as_text: bool = True) -> DataFrame:
    """Unpivot ``cols`` into (column_name, value) rows; values as text."""
    vals = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]
    return df.select(F.explode(F.array(*vals)).alias("__r")).select("__r.*")


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count and share of each non-null value of each column. Counting is a
    partial-then-final aggregation on (column, value); the column totals are
    a window over the small result."""
    counts = long_values(df, cols).where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    tot = F.sum("n").over(Window.partitionBy("column_name"))
    return counts.withColumn("share", F.col("n") / tot)


def describe_categorical(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, distinct count, most frequent value (ties to the smallest by
    code point) and its frequency for each text column."""
    counts = value_counts(df, cols).drop("share")
    # Binary collation orders by code point; the struct makes ties deterministic.
    best = F.min_by(F.struct("value", "n"), F.struct((-F.col("n")).alias("neg"), F.col("value")))
    out = counts.groupBy("column_name").agg(
        F.sum("n").alias("count"),
        F.count(F.lit(1)).alias("n_distinct"),
        best.alias("__b"),
    )
    base = F.array(*[F.lit(c) for c in cols])
    names = df.sparkSession.range(1).select(F.explode(base).alias("column_name"))
    joined = names.join(out, "column_name", "left")
    return joined.select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long").alias("n_distinct"),
        F.col("__b.value").alias("top"),
        F.col("__b.n").cast("long").alias("freq"),
    )


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width bin counts between each column's min and max; the last bin
    also holds the max; all bins listed even when empty. Bounds come from one
    aggregate and are attached with a cross product against that single row."""
    vals = long_values(df, cols).where(F.col("value").isNotNull()).select(
        "column_name", F.col("value").cast("double").alias("v")
    )
    bounds = vals.groupBy("column_name").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    w = (F.col("hi") - F.col("lo")) / F.lit(bins)
    near = F.floor((F.col("v") - F.col("lo")) / w).cast("int") + 1
    # Division may round across an edge, so the value is compared with the edges.
    exact = near - (F.col("v") < F.col("lo") + (near - 1) * w).cast("int") + (F.col("v") >= F.col("lo") + near * w).cast("int")
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(exact, F.lit(bins)))
    counted = vals.join(F.broadcast(bounds), "column_name").groupBy("column_name", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    grid = bounds.select(
        "column_name", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    )
    out = grid.join(counted, ["column_name", "bin"], "left")
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    return out.select(
        "column_name",
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_lo"),
        (F.col("lo") + F.col("bin") * width).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def box_stats(df: DataFrame, by: str, value: str) -> DataFrame:
    """Quartiles, whiskers and outlier count per group.

    Values are first reduced to (group, value, count) histograms, so every
    later step works on distinct values only; exact quartiles use the
    frequency form of ``percentile`` over each group's histogram.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(by, value).agg(F.count(F.lit(1)).alias("__c"))
    g = Window.partitionBy(by)
    qs = F.percentile(F.col(value), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("__c")).over(g)
    h = hist.withColumn("__q", qs)
    q1, q3 = F.col("__q")[0], F.col("__q")[2]
    iqr = q3 - q1
    lo_f, hi_f = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    v = F.col(value)
    out = h.groupBy(by).agg(
        F.sum("__c").alias("n"),
        F.first(F.col("__q")).alias("__q"),
        F.min(F.when(v >= lo_f, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi_f, v)).alias("upper_whisker"),
        F.sum(F.when((v < lo_f) | (v > hi_f), F.col("__c")).otherwise(0)).alias("n_outliers"),
    )
    return out.select(
        by,
        F.col("n").cast("long").alias("n"),
        F.col("__q")[0].alias("q1"),
        F.col("__q")[1].alias("median"),
        F.col("__q")[2].alias("q3"),
        (F.col("__q")[2] - F.col("__q")[0]).alias("iqr"),
        "lower_whisker",
        "upper_whisker",
        F.col("n_outliers").cast("long").alias("n_outliers"),
    )


def approx_quantiles(
    df: DataFrame, by: str, value: str, qs: Sequence[float], accuracy: int = 10000
) -> DataFrame:
    """Greenwald–Khanna quantile sketches per group (mergeable partial
    aggregates); rank error is about 1/accuracy of the group's count."""
    arr = F.percentile_approx(F.col(value), [float(q) for q in qs], accuracy)
    agg = df.where(F.col(value).isNotNull()).groupBy(by).agg(arr.alias("__v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("__v").alias("value"))
    return agg.select(by, F.explode(pairs).alias("__p")).select(by, "__p.q", "__p.value")


def correlation_matrix(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Pearson r for every ordered pair of ``cols``, pairwise over rows where
    both are non-null, from one aggregate pass. NULL (never an error) when
    fewer than two pairs or either side is constant on them."""
    by = list(by)
    aggs = []
    pairs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            both = x.isNotNull() & y.isNotNull()
            xm, ym = F.when(both, x), F.when(both, y)
            aggs += [
                F.count(xm).alias(f"n_{i}_{j}"),
                F.covar_samp(xm, ym).alias(f"cv_{i}_{j}"),
                F.stddev_samp(xm).alias(f"sx_{i}_{j}"),
                F.stddev_samp(ym).alias(f"sy_{i}_{j}"),
            ]
            pairs.append((i, j))
    agg = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    entries = []
    for i, j in pairs:
        n = F.col(f"n_{i}_{j}")
        den = F.col(f"sx_{i}_{j}") * F.col(f"sy_{i}_{j}")
        ok = (n >= 2) & (den > 0)
        if i == j:
            r = F.when(ok, F.lit(1.0))
        else:
            r = F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col(f"cv_{i}_{j}") / den)))
        entries.append(((cols[i], cols[j]), n, r))
        if i != j:
            entries.append(((cols[j], cols[i]), n, r))
    rows = [
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), n.cast("long").alias("n_pairs"), r.alias("r"))
        for (a, b), n, r in entries
    ]
    return agg.select(*by, F.explode(F.array(*rows)).alias("__r")).select(*by, "__r.*")


def wide_correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``correlation_matrix`` for hundreds of columns: ``col_a``, ``col_b``,
    ``n_pairs`` and ``r`` for every ordered pair, over rows where both are there.

    Tasks multiply blocks of rows as matrices: the values with each other and with
    the marks of what is there give all counts and sums of all pairs. The sums are
    added up column by column. Values are centred first, so large ones lose no
    digits. NaN counts as missing."""
    ship_package(df.sparkSession)
    cols, k = list(cols), len(cols)
    numbers = df.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(f"c{i}") for i, c in enumerate(cols)])
    middle = np.array([m or 0.0 for m in numbers.agg(*[F.avg(c) for c in numbers.columns]).first()])

    def multiply(batches):
        total = np.zeros((6, k, k))
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]).astype(float)
            there = (~np.isnan(x)).astype(float)
            x = np.where(there > 0, x - middle, 0)
            s, q = x.T @ there, (x**2).T @ there
            total += np.stack([there.T @ there, s, s.T, x.T @ x, q, q.T])
        yield pa.RecordBatch.from_pydict({"a": pa.array(np.arange(k, dtype=np.int32)), "sums": pa.array([t.ravel() for t in total.transpose(1, 0, 2)])})

    def correlate(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        n, sa, sb, ab, aa, bb = np.sum(parts["sums"].tolist(), 0).reshape(6, k)
        with np.errstate(all="ignore"):
            va, vb = aa - sa**2 / n, bb - sb**2 / n
            r = (ab - sa * sb / n) / np.sqrt(va * vb)
        varies = (n >= 2) & (va > 1e-14 * aa) & (vb > 1e-14 * bb)
        r = np.where(np.arange(k) == key[0], 1.0, np.clip(r, -1, 1))
        return pd.DataFrame({"col_a": cols[key[0]], "col_b": cols, "n_pairs": n.astype(np.int64), "r": np.where(varies, r, np.nan)})

    sums = numbers.mapInArrow(multiply, "a int, sums array<double>")
    found = sums.groupBy("a").applyInPandas(correlate, "col_a string, col_b string, n_pairs long, r double")
    return found.withColumn("r", F.nanvl("r", F.lit(None).cast("double")))


def correlation_screen(
    matrix: DataFrame, target: str, weak: float = 0.25, redundant: float = 0.95
) -> DataFrame:
    """Per predictor: its r with the target, whether it is weak, and the other
    predictors it nearly copies (|r| ≥ ``redundant``), from a matrix of
    (col_a, col_b, r) rows."""
    preds = matrix.where((F.col("col_a") != target) & (F.col("col_b") != target))
    red = preds.where((F.col("col_a") != F.col("col_b")) & (F.abs(F.col("r")) >= redundant)).groupBy("col_a").agg(
        F.sort_array(F.collect_set("col_b")).alias("redundant_with")
    )
    tgt = matrix.where((F.col("col_b") == target) & (F.col("col_a") != target)).select(
        F.col("col_a").alias("predictor"), F.col("r").alias("r_target")
    )
    out = tgt.join(red.withColumnRenamed("col_a", "predictor"), "predictor", "left")
    return out.select(
        "predictor",
        "r_target",
        (F.col("r_target").isNull() | (F.abs(F.col("r_target")) < weak)).alias("weak"),
        F.coalesce(F.col("redundant_with"), F.array().cast("array<string>")).alias("redundant_with"),
    )


def group_density(
    df: DataFrame, by: Sequence[str], value: str, points: int = 100, cells: int | None = None
) -> DataFrame:
    """Gaussian kernel density per group on an evenly spaced grid from
    min − 2h to max + 2h, h = s·n^(−1/5) (Scott's rule).

    Values are reduced to (group, value, count) first; each grid point then
    sums the kernel over the group's distinct values, so the work is
    distinct values × points per group rather than rows × points.

    With ``cells`` the work no longer grows with the distinct values: each value
    is shared between the two nearest of that many steps across its group's range,
    in proportion. A density then differs from the exact one by (w / h)² · 0.05 / h
    at most, w being the width of a step.
    """
    by = list(by)
    x = F.col(value).cast("double")
    base = df.where(x.isNotNull())
    stats = base.groupBy(*by).agg(
        F.count(x).alias("__n"), F.stddev_samp(x).alias("__s"), F.min(x).alias("__lo"), F.max(x).alias("__hi")
    )
    stats = stats.where((F.col("__n") >= 2) & (F.col("__s") > 0)).withColumn(
        "__h", F.col("__s") * F.pow(F.col("__n").cast("double"), F.lit(-0.2))
    )
    grid = stats.select(
        *by, "__n", "__h",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(points - 1)),
                lambda i: (F.col("__lo") - 2 * F.col("__h"))
                + i * ((F.col("__hi") - F.col("__lo") + 4 * F.col("__h")) / F.lit(points - 1)),
            )
        ).alias("point", "x"),
    )
    if cells is None:
        hist = base.groupBy(*by, x.alias("__v")).agg(F.count(F.lit(1)).alias("__c"))
    else:
        width = (F.col("__hi") - F.col("__lo")) / cells
        at = (x - F.col("__lo")) / width
        known = base.join(stats, by) if by else base.crossJoin(F.broadcast(stats))
        step, part = F.floor(at), at - F.floor(at)
        shares = F.array(F.struct(step.alias("__k"), (1 - part).alias("__c")), F.struct((step + 1).alias("__k"), part.alias("__c")))
        spread = known.select(*by, "__lo", width.alias("__w"), F.inline(shares)).where("__c > 0")
        hist = spread.groupBy(*by, (F.col("__lo") + F.col("__k") * F.col("__w")).alias("__v")).agg(F.sum("__c").alias("__c"))
    z = (F.col("x") - F.col("__v")) / F.col("__h")
    kern = F.col("__c") * F.exp(-0.5 * z * z)
    joined = grid.join(hist, by)
    norm = F.lit(1.0 / (2.0 * 3.141592653589793) ** 0.5)
    return joined.groupBy(*by, "point", "x").agg(
        (F.sum(kern) * norm / (F.first("__n") * F.first("__h"))).alias("density")
    ).select(*by, F.col("point").cast("int").alias("point"), "x", "density")


def profile_table(df: DataFrame, numeric: Sequence[str], text: Sequence[str], high_cardinality: float = 0.5) -> DataFrame:
    """Per-column profile: missing count and share, distinct count and share,
    zeros, bias-corrected skewness and excess kurtosis (numeric columns), and
    constant / unique / high-cardinality flags."""
    n_all = F.count(F.lit(1))
    aggs = [n_all.alias("__n")]
    for i, c in enumerate(numeric):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"nn{i}"),
            F.count_if(x == 0).alias(f"z{i}"),
            F.skewness(x).alias(f"sk{i}"),
            F.kurtosis(x).alias(f"ku{i}"),
            F.avg(x).alias(f"m{i}"),
            F.stddev_samp(x).alias(f"sd{i}"),
        ]
    for i, c in enumerate(text):
        s = F.col(c)
        aggs += [F.count(s).alias(f"tn{i}"), F.count_if(s == "").alias(f"te{i}")]
    agg = df.agg(*aggs)
    entries = []
    for i, c in enumerate(numeric):
        k = F.col(f"nn{i}").cast("double")
        # Population moments from Spark, corrected for sample bias.
        g1 = F.col(f"sk{i}")
        g2 = F.col(f"ku{i}")
        skew = F.when(k >= 3, g1 * F.sqrt(k * (k - 1)) / (k - 2))
        kurt = F.when(k >= 4, ((k + 1) * g2 + 6) * (k - 1) / ((k - 2) * (k - 3)))
        entries.append(
            (c, [F.lit("numeric"), F.col(f"nn{i}"), F.col(f"z{i}"), F.col(f"m{i}"), F.col(f"sd{i}"), skew, kurt])
        )
    for i, c in enumerate(text):
        entries.append(
            (c, [F.lit("text"), F.col(f"tn{i}"), F.lit(None).cast("long"), F.lit(None).cast("double"),
                 F.lit(None).cast("double"), F.lit(None).cast("double"), F.lit(None).cast("double")])
        )
    entries = [(c, [F.col("__n")] + cs) for c, cs in entries]
    res = _stack(agg, entries,
                 ["column_name", "n_rows", "kind", "non_null", "n_zeros", "mean", "std", "skewness", "kurtosis"])
    # Counted by column and value, so that rows aren't multiplied by a distinct count for each column.
    # Adding zero makes one value of both zeros.
    texts = [(F.col(c).cast("double") + 0.0).cast("string").alias(c) for c in numeric] + [F.col(c) for c in text]
    values = long_values(df.select(*texts), [*numeric, *text]).where(F.col("value").isNotNull()).distinct()
    res = res.join(values.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct")), "column_name", "left").fillna(0, ["n_distinct"])
    return res.select(
        "column_name",
        "kind",
        F.col("n_rows").cast("long").alias("n_rows"),
        (F.col("n_rows") - F.col("non_null")).cast("long").alias("n_missing"),
        F.try_divide((F.col("n_rows") - F.col("non_null")).cast("double"), F.col("n_rows").cast("double")).alias("missing_share"),
        F.col("n_distinct").cast("long").alias("n_distinct"),
        F.try_divide(F.col("n_distinct").cast("double"), F.col("non_null").cast("double")).alias("distinct_share"),
        F.col("n_zeros").cast("long").alias("n_zeros"),
        "mean",
        "std",
        "skewness",
        "kurtosis",
        (F.col("n_distinct") <= 1).alias("is_constant"),
        ((F.col("n_distinct") == F.col("non_null")) & (F.col("non_null") > 0)).alias("is_unique"),
        (F.try_divide(F.col("n_distinct").cast("double"), F.col("non_null").cast("double")) > high_cardinality).alias(
            "high_cardinality"
        ),
    )
