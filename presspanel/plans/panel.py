"""Panel-survey waves: join, reshape to long form and report per wave.

Each wave is a wide table with one row per respondent (``lfdn``) and columns
``kp<wave>_<stem>``. The natural full join of the waves on their shared
columns is computed as a single grouped shuffle of the union of waves rather
than a chain of full outer joins (one shuffle per wave). Reports that only
need answer cells (ratings, missing codes) read the wave tables directly.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from presspanel.functions.columns import (map_columns, matches, name_range, resolve,
                                          select_columns, starts_with)
from presspanel.functions.dates import to_day
from presspanel.functions.numbers import rounded_share

#: Administrative columns of every wave table.
ADMIN_COLUMNS = ("study", "field_start", "field_end", "sample")
#: First and last of the administrative columns dropped before joining waves.
ADMIN_RANGE = ("study", "sample")
#: Per-wave serial numbers (``lfdn16`` ...), also dropped before joining.
WAVE_SERIAL = r"^lfdn\d+"
#: Item stem of the candidate scalometer; 0 means "don't know the person".
SCALOMETER = "650"


def wave_items(df: DataFrame, wave: int) -> list[str]:
    """Columns named ``kp<wave>_<stem>``, in table order."""
    pat = re.compile(rf"^kp{wave}_(.+)$")
    return [c for c in df.columns if pat.match(c)]


def stem_of(column: str, wave: int) -> str:
    return column[len(f"kp{wave}_"):]


def answer_items(df: DataFrame, wave: int) -> list[str]:
    """Answer columns of a wave: its items except the interview time."""
    return [c for c in wave_items(df, wave) if stem_of(c, wave) != "datetime"]


def id_columns(df: DataFrame, wave: int) -> list[str]:
    """Columns kept as identifiers when joining: all but ``study`` to ``sample``,
    the wave serial numbers and the wave's own items."""
    dropped = resolve(df.columns, name_range(*ADMIN_RANGE), matches(WAVE_SERIAL),
                      *wave_items(df, wave))
    return [c for c in df.columns if c not in dropped]


def all_stems(waves: Mapping[int, DataFrame]) -> list[str]:
    """Item stems of all waves: those of the widest wave first, in its order, then the rest."""
    per_wave = {w: [stem_of(c, w) for c in wave_items(df, w)] for w, df in waves.items()}
    widest = max(per_wave, key=lambda w: (len(per_wave[w]), w))
    stems = list(per_wave[widest])
    for w in sorted(per_wave):
        stems += [s for s in per_wave[w] if s not in stems]
    return stems


def _stem_types(waves: Mapping[int, DataFrame], stems: list[str]) -> dict[str, T.DataType]:
    types: dict[str, T.DataType] = {}
    for stem in stems:
        found = [df.schema[f"kp{w}_{stem}"].dataType for w, df in sorted(waves.items())
                 if f"kp{w}_{stem}" in df.columns]
        if any(isinstance(t, T.StringType) for t in found) and not all(
                isinstance(t, T.StringType) for t in found):
            raise ValueError(f"stem {stem} is text in one wave and a number in another")
        types[stem] = found[0] if all(t == found[0] for t in found) else T.DoubleType()
    return types


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_TIME_TYPES = (T.StringType, T.DateType, T.TimestampType, T.TimestampNTZType)


def wave_layout_problems(df: DataFrame, wave: int) -> list[str]:
    """What is wrong with a wave's columns; empty when the layout is usable.

    Needed: the administrative columns, an integral respondent id ``lfdn``
    and wave serial ``lfdn<wave>``, an interview time ``kp<wave>_datetime``
    and field dates as text or dates, and answers (``kp<wave>_*``, ``kpx_*``)
    kept as numeric codes. Only the schema is read.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    problems = [f"missing column {c}" for c in
                (*ADMIN_COLUMNS, "lfdn", f"lfdn{wave}", f"kp{wave}_datetime") if c not in types]
    for c in ("lfdn", f"lfdn{wave}"):
        if c in types and not isinstance(types[c], _INTEGRAL):
            problems.append(f"{c} is {types[c].simpleString()}, not an integer id")
    for c in ("field_start", "field_end", f"kp{wave}_datetime"):
        if c in types and not isinstance(types[c], _TIME_TYPES):
            problems.append(f"{c} is {types[c].simpleString()}, not a date or date text")
    answers = answer_items(df, wave) + [c for c in df.columns if c.startswith("kpx_")]
    problems += [f"{c} is {types[c].simpleString()}, not a numeric code" for c in answers
                 if not isinstance(types[c], T.NumericType)]
    if not wave_items(df, wave):
        problems.append(f"no kp{wave}_ item columns")
    return problems


def check_wave_layouts(waves: Mapping[int, DataFrame]) -> None:
    """Raise ``ValueError`` naming every layout problem of every wave, if there is one."""
    problems = [f"wave {w}: {p}" for w, df in sorted(waves.items()) for p in wave_layout_problems(df, w)]
    if problems:
        raise ValueError("wave layout: " + "; ".join(problems))


def land_panel_waves(waves: Mapping[int, DataFrame]) -> DataFrame:
    """Layout check per wave: rows, item columns and repeated respondent ids.

    The column names and types are checked first (:func:`check_wave_layouts`).
    """
    check_wave_layouts(waves)
    parts = []
    for w, df in sorted(waves.items()):
        per_id = df.groupBy("lfdn").agg(F.count("*").alias("k"))
        dup = per_id.agg(F.count_if(F.col("k") > 1).alias("n_duplicate_lfdn"),
                         F.coalesce(F.sum("k"), F.lit(0)).alias("n_rows"))
        n_items = len([c for c in wave_items(df, w) if stem_of(c, w) != "datetime"])
        parts.append(dup.select(F.lit(w).alias("wave"), F.col("n_rows").cast("long"),
                                F.lit(n_items).alias("n_items"), "n_duplicate_lfdn"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def field_periods(waves: Mapping[int, DataFrame]) -> DataFrame:
    """Distinct fieldwork (start, end) dates per wave, read from the wave rows."""
    parts = [map_columns(select_columns(df, starts_with("field")), [starts_with("field")], to_day)
             .select(F.lit(str(w)).alias("wave"), "field_start", "field_end")
             for w, df in sorted(waves.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def field_start_per_wave(waves: Mapping[int, DataFrame]) -> DataFrame:
    """Earliest fieldwork start of each wave: one row per wave (``wave`` int)."""
    periods = field_periods(waves)
    return (periods.groupBy(F.col("wave").cast("int").alias("wave"))
            .agg(F.min("field_start").alias("start")))


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _wave_structs(waves: Mapping[int, DataFrame], keys: list[str], tag: bool = False) -> DataFrame:
    """Union of waves as ``keys`` plus one struct column per wave (null for other waves).

    With ``tag`` a ``__wave`` column names the wave of each row. Projections
    are SQL expressions, one call per wave however many items it has.
    """
    struct_types = {v: T.StructType([other.schema[c] for c in wave_items(other, v)]).simpleString()
                    for v, other in waves.items()}
    parts = []
    for w, df in sorted(waves.items()):
        exprs = [_q(k) for k in keys] + ([f"{w} AS __wave"] if tag else [])
        for v in sorted(waves):
            if v == w:
                exprs.append("struct(" + ", ".join(_q(c) for c in wave_items(df, w)) + f") AS w{v}")
            else:
                exprs.append(f"CAST(NULL AS {struct_types[v]}) AS w{v}")
        parts.append(df.selectExpr(*exprs))
    return _union(parts)


def waves_with_items(waves: Mapping[int, DataFrame], contains: str) -> dict[int, DataFrame]:
    """The waves with only those answer columns whose name contains ``contains``, so that a join carries no others."""
    return {w: df.select(*[_q(c) for c in df.columns if c not in wave_items(df, w) or contains in c])
            for w, df in waves.items()}


def _only(wave: int) -> Column:
    """The one row of a wave in a group; an error if there are more, since a wave has one row per respondent."""
    repeated = F.raise_error(F.lit(f"wave {wave} has more than one row for a respondent"))
    return F.when(F.count(f"w{wave}") > 1, repeated).otherwise(F.max(f"w{wave}")).alias(f"w{wave}")


def join_waves(waves: Mapping[int, DataFrame]) -> DataFrame:
    """Natural full join of the waves on their shared columns, null matching null.

    Administrative columns and wave serial numbers are dropped first; the
    shared columns (respondent id and the cross-wave sex variable) are the
    key. Computed as one aggregation over the union of waves. A wave that has
    two rows for one key is an error.
    """
    ids = [set(id_columns(df, w)) for w, df in waves.items()]
    first_w = min(waves)
    keys = [c for c in id_columns(waves[first_w], first_w) if all(c in s for s in ids)]
    if any(s != set(keys) for s in ids):
        raise ValueError("waves differ in their identifying columns")
    structs = _wave_structs(waves, keys)
    grouped = structs.groupBy(*keys).agg(*[_only(w) for w in sorted(waves)])
    return grouped.select(*keys, *[f"w{w}.*" for w in sorted(waves)])


def join_waves_by_respondent(waves: Mapping[int, DataFrame]) -> DataFrame:
    """Full join of the waves on ``lfdn`` only; other shared columns take the earliest non-null value."""
    first_w = min(waves)
    keys = [c for c in id_columns(waves[first_w], first_w)]
    others = [k for k in keys if k != "lfdn"]
    tagged = _wave_structs(waves, keys, tag=True)
    aggs = [_only(w) for w in sorted(waves)]
    aggs += [F.min(F.when(F.col(k).isNotNull(), F.struct(F.col("__wave"), F.col(k).alias("v"))))
             .getField("v").alias(k) for k in others]
    grouped = tagged.groupBy("lfdn").agg(*aggs)
    return grouped.select("lfdn", *others, *[f"w{w}.*" for w in sorted(waves)])


def panel_to_long(wide: DataFrame, waves: Mapping[int, DataFrame],
                  id_cols: list[str] | None = None) -> DataFrame:
    """Wide panel to one row per respondent row and wave, one column per stem.

    Every name gets the prefix ``v``; ``vwave`` is the wave as text. A wave
    lacking a stem gives null; rows with only null answers stay. No shuffle:
    each wide row becomes five rows through ``inline``.
    """
    stems = all_stems(waves)
    types = _stem_types(waves, stems)
    if id_cols is None:
        id_cols = [c for c in wide.columns if not re.match(r"^kp\d+_", c)]
    present = set(wide.columns)
    structs = []
    for w in sorted(waves):
        fields = [f"'{w}' AS vwave"]
        for stem in stems:
            col, typ = f"kp{w}_{stem}", types[stem].simpleString()
            value = f"CAST({_q(col)} AS {typ})" if col in present else f"CAST(NULL AS {typ})"
            fields.append(f"{value} AS {_q('v' + stem)}")
        structs.append("struct(" + ", ".join(fields) + ")")
    ids = [f"{_q(c)} AS {_q('v' + c)}" for c in id_cols]
    return wide.selectExpr(*ids, "inline(array(" + ", ".join(structs) + "))")


def melt_items(long: DataFrame, contains: str = SCALOMETER) -> DataFrame:
    """Item columns whose name contains ``contains`` as (politician, popularity) rows, nulls kept."""
    ids = [c for c in ("vlfdn", "vkpx_2280", "vwave") if c in long.columns]
    items = [c for c in long.columns if contains in c and c not in ids]
    return long.unpivot(ids, items, "politician", "popularity")


def mean_rating_by_wave(waves: Mapping[int, DataFrame], contains: str = SCALOMETER) -> DataFrame:
    """Mean of valid scalometer codes (> 0) per candidate item and wave.

    Every wave cell appears exactly once in the long panel, so the means are
    computed from the wave tables directly, without the respondent join.
    """
    parts = []
    for w, df in sorted(waves.items()):
        items = [c for c in answer_items(df, w) if contains in c]
        if not items:
            continue
        cells = df.select(F.inline(F.array(*[
            F.struct(F.lit("v" + stem_of(c, w)).alias("politician"),
                     F.col(c).cast("double").alias("popularity")) for c in items])))
        parts.append(cells.withColumn("vwave", F.lit(w)))
    cells = parts[0]
    for p in parts[1:]:
        cells = cells.unionByName(p)
    return (cells.filter(F.col("popularity") > 0)
            .groupBy("politician", "vwave").agg(F.avg("popularity").alias("popularity")))


def response_lags(long: DataFrame, starts: DataFrame) -> DataFrame:
    """Long rows with ``response_time``: interview day minus the wave's earliest field start.

    ``starts`` has one row per wave, so it is broadcast.
    """
    joined = long.join(F.broadcast(starts), long["vwave"].cast("int") == starts["wave"], "left")
    return joined.withColumn("response_time",
                             F.datediff(to_day("vdatetime"), F.col("start")).cast("int"))


def response_lag_counts(lags: DataFrame) -> DataFrame:
    """Rows per response lag in days, null included."""
    return lags.groupBy("response_time").agg(F.count("*").alias("n"))


def response_lag_report(counts: DataFrame, drop: str = "last") -> DataFrame:
    """Shares of the lag counts after dropping the last row in ascending order, nulls last.

    The dropped row is the null group when there is one, otherwise the
    largest lag; ``drop="null"`` drops only the null group. Shares are of the
    remaining counts, rounded half-even to two places. The counts table has
    one row per distinct lag, so its windows see few rows.
    """
    everything = Window.partitionBy()
    has_null = F.max(F.col("response_time").isNull().cast("int")).over(everything) == 1
    largest = F.max("response_time").over(everything)
    marked = counts.withColumns({"__has_null": has_null, "__largest": largest})
    if drop == "null":
        keep = F.col("response_time").isNotNull()
    else:
        keep = F.when(F.col("__has_null"), F.col("response_time").isNotNull()).otherwise(
            F.col("response_time") != F.col("__largest"))
    rest = marked.filter(keep).select("response_time", "n")
    return rest.withColumn("p", rounded_share(F.col("n"), F.sum("n").over(everything), 2))


def response_lag_by_wave(waves: Mapping[int, DataFrame], starts: DataFrame) -> DataFrame:
    """Interviews per wave and day since the wave's earliest field start, null included."""
    parts = [df.select(F.lit(w).alias("wave"), to_day(f"kp{w}_datetime").alias("day"))
             for w, df in sorted(waves.items())]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    joined = rows.join(F.broadcast(starts), "wave", "left")
    return (joined.groupBy("wave", F.datediff("day", "start").cast("int").alias("response_time"))
            .agg(F.count("*").alias("n")))


def interviews_outside_field(waves: Mapping[int, DataFrame]) -> DataFrame:
    """Interviews dated before the row's field start or after its field end."""
    parts = []
    for w, df in sorted(waves.items()):
        parts.append(df.select(F.lit(w).alias("wave"), "lfdn",
                               to_day(f"kp{w}_datetime").alias("interview_day"),
                               to_day("field_start").alias("field_start"),
                               to_day("field_end").alias("field_end")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    day, start, end = F.col("interview_day"), F.col("field_start"), F.col("field_end")
    outside = rows.filter(day.isNotNull() & ((day < start) | (day > end)))
    return outside.withColumn("days_outside", F.when(day < start, F.datediff(day, start))
                              .otherwise(F.datediff(day, end)).cast("int"))


def panel_attrition(waves: Mapping[int, DataFrame]) -> DataFrame:
    """Per wave: respondents, first-timers, those retained from the previous wave, returners.

    One aggregate per respondent collects the waves attended as a bit mask;
    each attended wave is then classified from the mask.
    """
    order = sorted(waves)
    bit = {w: 1 << i for i, w in enumerate(order)}
    parts = [df.select("lfdn", F.lit(bit[w]).cast("long").alias("b")) for w, df in waves.items()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    masks = rows.groupBy("lfdn").agg(F.bit_or("b").alias("mask"))
    per_wave = []
    for i, w in enumerate(order):
        mine = (F.col("mask").bitwiseAND(bit[w]) != 0)
        earlier = F.col("mask").bitwiseAND(bit[w] - 1) != 0
        prev = (F.col("mask").bitwiseAND(bit[order[i - 1]]) != 0) if i > 0 else F.lit(False)
        per_wave.append(F.when(mine, F.struct(
            F.lit(w).alias("wave"),
            (~earlier).cast("int").alias("new"),
            prev.cast("int").alias("retained"),
            (earlier & ~prev).cast("int").alias("returning"))))
    exploded = masks.select(F.inline(F.filter(F.array(*per_wave), lambda s: s.isNotNull())))
    return (exploded.groupBy("wave").agg(
        F.count("*").alias("n_respondents"), F.sum("new").cast("long").alias("n_new"),
        F.sum("retained").cast("long").alias("n_retained"),
        F.sum("returning").cast("long").alias("n_returning")))


def sex_consistency(waves: Mapping[int, DataFrame], column: str = "kpx_2280") -> DataFrame:
    """Respondents with two or more distinct valid (non-negative) recorded sex values."""
    parts = [df.select("lfdn", F.lit(w).alias("wave"), F.col(column).cast("double").alias("sex"))
             for w, df in sorted(waves.items())]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    per = rows.groupBy("lfdn").agg(
        F.array_sort(F.collect_set(F.when(F.col("sex") >= 0, F.col("sex")))).alias("sex_values"),
        F.count_distinct("wave").cast("int").alias("n_waves"))
    return per.filter(F.size("sex_values") >= 2)


def answer_cells(waves: Mapping[int, DataFrame],
                 cross_wave: tuple[str, ...] = ("kpx_2280",)) -> tuple[DataFrame, list[tuple[int, str]]]:
    """All answers as rows ``(wave, variable, v)``, and the wave and name of each answer column."""
    parts, columns = [], []
    for w, df in sorted(waves.items()):
        cols = answer_items(df, w) + [c for c in cross_wave if c in df.columns]
        cells = df.selectExpr(f"{w} AS wave", *[f"CAST({_q(c)} AS double) AS {_q(c)}" for c in cols])
        parts.append(cells.unpivot(["wave"], cols, "variable", "v"))
        columns += [(w, c) for c in cols]
    return _union(parts), columns


def panel_missing_codes(waves: Mapping[int, DataFrame]) -> DataFrame:
    """Per wave and answer column: null, negative (missing codes), zero and positive counts."""
    v = F.col("v")
    return (answer_cells(waves)[0].groupBy("wave", "variable")
            .agg(F.count("*").alias("n_rows"), F.count_if(v.isNull()).alias("n_null"),
                 F.count_if(v < 0).alias("n_negative"), F.count_if(v == 0).alias("n_zero"),
                 F.count_if(v > 0).alias("n_positive")))


def rating_change(waves: Mapping[int, DataFrame], contains: str = SCALOMETER) -> DataFrame:
    """Ratings of the respondents who rated a candidate both in a wave and in the one before.

    Per item and wave: their number, their mean codes in both waves, and how many
    rated higher and lower than before. Only codes above 0 are ratings.
    """
    parts = []
    for w in sorted(waves):
        stems = [stem_of(c, w) for c in answer_items(waves[w], w)
                 if contains in c and f"kp{w - 1}_{stem_of(c, w)}" in waves.get(w - 1, waves[w]).columns]
        if not stems:
            continue
        before = waves[w - 1].select("lfdn", *[f"kp{w - 1}_{s}" for s in stems])
        pairs = waves[w].select("lfdn", *[f"kp{w}_{s}" for s in stems]).join(before, "lfdn")
        parts.append(pairs.select(F.lit(w).alias("wave"), F.inline(F.array(*[
            F.struct(F.lit("v" + s).alias("politician"), F.col(f"kp{w - 1}_{s}").cast("double").alias("before"),
                     F.col(f"kp{w}_{s}").cast("double").alias("after")) for s in stems]))))
    return (_union(parts).where("before > 0 and after > 0").groupBy("politician", "wave")
            .agg(F.count("*").alias("n"), F.avg("before").alias("mean_before"), F.avg("after").alias("mean_after"),
                 F.count_if(F.col("after") > F.col("before")).alias("n_up"),
                 F.count_if(F.col("after") < F.col("before")).alias("n_down")))


def answer_frequencies(waves: Mapping[int, DataFrame], labels: DataFrame) -> DataFrame:
    """How often each code was given per wave and answer column, with its label.

    Codes that are labelled but never given have ``n`` 0; codes without a label and
    null answers are listed too. ``share`` is of all answers with codes of 0 or more.
    ``labels`` has ``wave``, ``name``, ``code`` and ``label``.
    """
    cells, columns = answer_cells(waves)
    given = cells.groupBy("wave", "variable", F.col("v").alias("code")).agg(F.count("*").alias("n"))
    named = labels.select(F.col("wave").cast("int").alias("wave"), F.col("name").alias("variable"),
                          F.col("code").cast("double").alias("code"), "label")
    asked = F.array(*[F.struct(F.lit(w).alias("w"), F.lit(c).alias("c")) for w, c in columns])
    named = named.where(F.array_contains(asked, F.struct(F.col("wave").alias("w"), F.col("variable").alias("c"))))
    both = given.join(named, ["wave", "variable", "code"], "full").withColumn("n", F.coalesce("n", F.lit(0)))
    valid = F.col("code") >= 0
    total = F.sum(F.when(valid, F.col("n"))).over(Window.partitionBy("wave", "variable"))
    return both.select("wave", "variable", "code", "label", "n",
                       F.when(valid, F.try_divide("n", total)).alias("share"))
