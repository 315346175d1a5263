"""Channel attribution per slice: a first-order Markov model and three heuristics.

Everything that grows with the data (exploding paths into edges and steps,
summing them per slice) is Spark aggregation. Only the aggregated edge table
of each slice, whose size is bounded by its channel count squared, reaches
Python, through ``groupBy(slice).applyInPandas``, where the absorbing chain
is solved exactly:

* transient states are ``start`` and the channels; ``(conversion)`` and
  ``(null)`` absorb. With ``Q`` the transient-to-transient probabilities and
  ``r`` the one-step conversion probabilities, ``N = (I - Q)^-1`` and
  ``x = N r``; ``P = x[start]`` is the conversion probability.
* removing channel ``c`` (sending every transition into it to ``(null)``)
  loses exactly the converting journeys that visit ``c``, so
  ``P - P_c = h(start, c) * x[c]`` with ``h(start, c) = N[start, c] / N[c, c]``
  the probability of ever reaching ``c``; the removal effect is
  ``1 - P_c / P``. One inversion serves every channel.
"""

from __future__ import annotations

import sys
import zlib

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subtrack.functions import paths as P
from subtrack.operators.paths import SLICE

# The grouped solvers below run in Python workers; pickling this module by value
# lets them run on executors that do not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_START, _CONVERSION, _NULL = P.START_STATE, P.CONVERSION_STATE, P.NULL_STATE
MEASURES = ("markov_conversions", "first_touch_conversions", "last_touch_conversions",
            "linear_touch_conversions")
_SLICE_FIELDS = [T.StructField("order_date", T.DateType()),
                 T.StructField("region", T.StringType()),
                 T.StructField("mta_order_type", T.StringType())]
EFFECT_SCHEMA = T.StructType(_SLICE_FIELDS + [
    T.StructField("unified_attribution_key", T.StringType()),
    T.StructField("removal_effect", T.DoubleType())])
SIM_SCHEMA = T.StructType(_SLICE_FIELDS + [
    T.StructField("unified_attribution_key", T.StringType()),
    T.StructField("effect", T.DoubleType())])


def model_steps(modelable: DataFrame) -> DataFrame:
    """Modelable rows with their trimmed step arrays (``_steps``)."""
    return modelable.withColumn("_steps", P.trimmed_steps(F.col("model_path")))


def transition_matrix(modelable: DataFrame) -> DataFrame:
    """Edge weights and probabilities per slice, from ``start`` to absorption."""
    return transition_probabilities(transition_weights(modelable))


def transition_weights(modelable: DataFrame) -> DataFrame:
    """Edge weights per slice.

    Each path row contributes ``converted + non_converted`` to every step
    transition, ``converted`` to its last step -> ``(conversion)`` and
    ``non_converted`` to last step -> ``(null)``.
    """
    s = model_steps(modelable)
    w = F.col("converted") + F.col("non_converted")
    prev = F.concat(F.array(F.lit(P.START_STATE)), F.col("_steps"))
    edges = F.concat(
        F.transform(F.arrays_zip(F.slice(prev, 1, F.size("_steps")).alias("f"),
                                 F.col("_steps").alias("t")),
                    lambda z: F.struct(z["f"].alias("f"), z["t"].alias("t"), w.alias("w"))),
        F.array(F.struct(F.element_at("_steps", -1).alias("f"),
                         F.lit(P.CONVERSION_STATE).alias("t"), F.col("converted").alias("w")),
                F.struct(F.element_at("_steps", -1).alias("f"), F.lit(P.NULL_STATE).alias("t"),
                         F.col("non_converted").alias("w"))))
    e = s.select(*SLICE, F.explode(edges).alias("e"))
    return (e.groupBy(*SLICE, F.col("e.f").alias("from_state"), F.col("e.t").alias("to_state"))
            .agg(F.sum("e.w").cast("long").alias("weight")))


def transition_probabilities(weights: DataFrame) -> DataFrame:
    """The edges that occur, with their share of all that leave the same state."""
    out = Window.partitionBy(*SLICE, "from_state")
    return weights.where(F.col("weight") > 0).withColumn("probability", F.col("weight") / F.sum("weight").over(out))


def _chain(pdf: pd.DataFrame):
    """Transient states, Q and r of one slice's edge table."""
    states = [_START] + sorted(
        (set(pdf["from_state"]) | set(pdf["to_state"])) - {_START, _CONVERSION, _NULL})
    idx = {s: i for i, s in enumerate(states)}
    n = len(states)
    q = np.zeros((n, n))
    r = np.zeros(n)
    for f, t, p in zip(pdf["from_state"], pdf["to_state"], pdf["probability"]):
        if t == _CONVERSION:
            r[idx[f]] += p
        elif t != _NULL:
            q[idx[f], idx[t]] += p
    return states, q, r


def _slice_key(pdf: pd.DataFrame) -> dict:
    return {c: pdf[c].iloc[0] for c in SLICE}


def _solve_effects(pdf: pd.DataFrame) -> pd.DataFrame:
    states, q, r = _chain(pdf)
    n = len(states)
    nmat = np.linalg.inv(np.eye(n) - q)
    x = nmat @ r
    p = x[0]
    if not p > 0:
        return pd.DataFrame(columns=[f.name for f in EFFECT_SCHEMA.fields])
    reach = nmat[0, 1:] / np.diag(nmat)[1:]
    effects = np.clip(reach * x[1:] / p, 0.0, 1.0)
    return pd.DataFrame({**_slice_key(pdf), "unified_attribution_key": states[1:],
                         "removal_effect": effects})


def removal_effects(matrix: DataFrame) -> DataFrame:
    """Exact removal effect of every channel of every slice with conversions."""
    return (matrix.select(*SLICE, "from_state", "to_state", "probability")
            .groupBy(*SLICE).applyInPandas(_solve_effects, EFFECT_SCHEMA))


TOLERANCE = 1e-12
MAX_STEPS = 10_000_000
REMOVALS_PER_TASK = 64


def _propagate(pdf: pd.DataFrame) -> pd.DataFrame:
    """Iterate x <- Qx + r from x = 0 for the full chain and each channel of this group.

    The group holds one slice's edges and, in ``_remove``, the channels whose
    removal it evaluates. Each chain is a column of X; removing channel k
    zeroes its column's value at k before every step, which loses every
    transition into k. Steps are sparse over the edge list (cost per step is
    edges x chains), and stop once no value moves more than the tolerance.
    """
    states = [_START] + sorted(
        (set(pdf["from_state"]) | set(pdf["to_state"])) - {_START, _CONVERSION, _NULL})
    idx = {st: i for i, st in enumerate(states)}
    n = len(states)
    trans = pdf[~pdf["to_state"].isin([_CONVERSION, _NULL])]
    src = trans["from_state"].map(idx).to_numpy()
    dst = trans["to_state"].map(idx).to_numpy()
    prob = trans["probability"].to_numpy()
    r = np.zeros(n)
    conv = pdf[pdf["to_state"] == _CONVERSION]
    np.add.at(r, conv["from_state"].map(idx).to_numpy(), conv["probability"].to_numpy())
    removed = sorted(set(pdf["_remove"].iloc[0]))
    cols = [None] + removed
    x = np.zeros((n, len(cols)))
    block = [idx[c] for c in removed]
    for _ in range(MAX_STEPS):
        masked = x.copy()
        masked[block, np.arange(1, len(cols))] = 0.0
        nxt = np.zeros_like(x)
        np.add.at(nxt, src, prob[:, None] * masked[dst, :])
        nxt += r[:, None]
        done = np.max(np.abs(nxt - x)) <= TOLERANCE
        x = nxt
        if done:
            break
    else:
        raise RuntimeError(f"the chain of {_slice_key(pdf)} has not settled after {MAX_STEPS} steps")
    p = x[0, 0]
    if not p > 0:
        return pd.DataFrame(columns=[f.name for f in EFFECT_SCHEMA.fields])
    effects = np.clip(1.0 - x[0, 1:] / p, 0.0, 1.0)
    return pd.DataFrame({**_slice_key(pdf), "unified_attribution_key": removed,
                         "removal_effect": effects})


def removal_effects_iterative(matrix: DataFrame,
                              removals_per_task: int = REMOVALS_PER_TASK) -> DataFrame:
    """Removal effects by fixed-point iteration, with a slice's removals spread over tasks.

    A slice's channels are numbered and cut into groups of
    ``removals_per_task``; each (slice, group) task receives the slice's edge
    list and iterates the full chain plus its group's removals, so a slice
    with thousands of channels is solved by many tasks, each in memory
    proportional to edges x group size.
    """
    m = matrix.select(*SLICE, "from_state", "to_state", "probability")
    channels = (m.where(F.col("from_state") != _START).select(*SLICE, F.col("from_state").alias("c"))
                .unionByName(m.where(~F.col("to_state").isin(_CONVERSION, _NULL))
                             .select(*SLICE, F.col("to_state").alias("c")))
                .distinct())
    numbered = channels.withColumn(
        "_group", F.floor((F.dense_rank().over(Window.partitionBy(*SLICE).orderBy("c")) - 1)
                          / removals_per_task))
    groups = (numbered.groupBy(*SLICE, "_group").agg(F.collect_list("c").alias("_remove"))
              .select(*[F.col(k).alias(f"_g_{k}") for k in SLICE], "_group", "_remove"))
    # NULL-safe on the slice: a slice without a region is still a slice here.
    work = m.join(groups, [F.col(k).eqNullSafe(F.col(f"_g_{k}")) for k in SLICE], "inner")
    work = work.drop(*[f"_g_{k}" for k in SLICE])
    return (work.groupBy(*SLICE, "_group").applyInPandas(_propagate, EFFECT_SCHEMA))


def markov_credit(modelable: DataFrame, effects: DataFrame) -> DataFrame:
    """Slice conversions split over channels in proportion to their removal effects."""
    total = (modelable.groupBy(*SLICE).agg(F.sum("converted").alias("_c"))
             .select(*[F.col(k).alias(f"_t_{k}") for k in SLICE], "_c"))
    per = Window.partitionBy(*SLICE)
    e = effects.withColumn("_s", F.sum("removal_effect").over(per)).where(F.col("_s") > 0)
    # NULL-safe on the slice, so slices without a region keep their credit.
    cond = [F.col(k).eqNullSafe(F.col(f"_t_{k}")) for k in SLICE]
    return (e.join(total, cond, "inner")
            .select(*SLICE, "unified_attribution_key",
                    (F.col("_c") * F.col("removal_effect") / F.col("_s"))
                    .alias("markov_conversions"), "removal_effect"))


def heuristic_credits(modelable: DataFrame) -> DataFrame:
    """First-, last- and linear-touch credit per slice and channel in one pass.

    Steps are exploded with their position: the first step takes all of a
    row's conversions for first touch, the last step for last touch, and every
    step ``converted / steps`` for linear (a repeated channel earns a share per
    occurrence). Every channel of the slice gets a row, 0 where it earns nothing.
    """
    s = model_steps(modelable).select(*SLICE, "converted", "_steps",
                                      F.size("_steps").alias("_n"))
    e = s.select(*SLICE, "converted", "_n", F.posexplode("_steps").alias("_pos", "_ch"))
    c = F.col("converted").cast("double")
    return (e.groupBy(*SLICE, F.col("_ch").alias("unified_attribution_key")).agg(
        F.sum(F.when(F.col("_pos") == 0, c).otherwise(0.0)).alias("first_touch_conversions"),
        F.sum(F.when(F.col("_pos") == F.col("_n") - 1, c).otherwise(0.0))
        .alias("last_touch_conversions"),
        F.sum(c / F.col("_n")).alias("linear_touch_conversions")))


def attribution_report(markov: DataFrame, heuristics: DataFrame,
                       passthrough: DataFrame) -> DataFrame:
    """Modelled channels of slices with a region, plus every passthrough bucket.

    A modelled channel that is named like a bucket shares its row; the measures add up.
    """
    keys = [*SLICE, "unified_attribution_key"]
    modelled = (markov.where(F.col("region").isNotNull())
                .join(heuristics, keys, "left")
                .select(*keys, *MEASURES, F.col("removal_effect").alias("removal_effects")))
    rows = modelled.unionByName(passthrough.select(*keys, *MEASURES, "removal_effects"))
    return rows.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in MEASURES],
                                   F.max("removal_effects").alias("removal_effects"))


def channel_revenue(report: DataFrame, revenue: DataFrame) -> DataFrame:
    """Monthly revenue of each channel under every model.

    ``revenue`` holds the order revenue of each slice and currency. A channel gets the
    share of it that its conversions have in those of the slice.
    """
    per = Window.partitionBy(*SLICE)
    shares = report.select(*SLICE, "unified_attribution_key", *[
        F.try_divide(F.col(m), F.sum(m).over(per)).alias(m) for m in MEASURES])
    return (revenue.join(shares, list(SLICE), "inner")
            .groupBy(F.trunc("order_date", "month").alias("month"), "region", "mta_order_type",
                     "currency", "unified_attribution_key")
            .agg(*[F.sum(F.col("revenue") * F.col(m)).alias(m.replace("_conversions", "_revenue"))
                   for m in MEASURES]))


def skipped_slices(cleaned: DataFrame, modelable: DataFrame, report: DataFrame) -> DataFrame:
    """Slices present in the cleaned extract with no modelled rows, why, and their conversions.

    The three slice sets are unioned and grouped (NULL keys group together),
    which avoids null-safe joins between frames of one lineage.
    """
    keys = list(SLICE)
    none = F.lit(None).cast("long").alias("converted")
    u = (cleaned.select(*keys, F.lit(0).alias("_src"), "converted")
         .unionByName(report.where(F.col("removal_effects").isNotNull())
                      .select(*keys, F.lit(1).alias("_src"), none))
         .unionByName(modelable.select(*keys, F.lit(2).alias("_src"), none)))
    g = u.groupBy(*keys).agg(F.bool_or(F.col("_src") == 0).alias("_present"),
                             F.bool_or(F.col("_src") == 1).alias("_modelled"),
                             F.bool_or(F.col("_src") == 2).alias("_paths"),
                             F.sum("converted").alias("converted"))
    reason = (F.when(F.col("region").isNull(), F.lit("null_region"))
              .when(~F.col("_paths"), F.lit("no_modelable_paths"))
              .otherwise(F.lit("no_conversions")))
    return g.where(F.col("_present") & ~F.col("_modelled")).select(
        *keys, reason.alias("reason"), "converted")


def _simulate(pdf: pd.DataFrame, journeys: int, seed: int) -> pd.DataFrame:
    """Estimate removal effects by random walks on one slice's chain.

    A converting journey that visits channel ``c`` would be lost if ``c``
    were removed, and no other journey changes; the effect of ``c`` is
    estimated as the share of simulated conversions that visited it.
    """
    states, q, r = _chain(pdf)
    n = len(states)
    key = _slice_key(pdf)
    rng = np.random.default_rng([seed, zlib.crc32(repr(sorted(key.items())).encode())])
    # Columns: transient states, then conversion (n) and null (n + 1).
    full = np.hstack([q, r[:, None], np.clip(1.0 - q.sum(1) - r, 0.0, None)[:, None]])
    cum = np.cumsum(full / full.sum(1, keepdims=True), axis=1)
    state = np.zeros(journeys, dtype=np.int64)
    visited = np.zeros((journeys, n), dtype=bool)
    alive = np.ones(journeys, dtype=bool)
    converted = np.zeros(journeys, dtype=bool)
    while alive.any():
        ids = np.nonzero(alive)[0]
        u = rng.random(len(ids))
        nxt = (u[:, None] > cum[state[ids]]).sum(1)
        nxt = np.minimum(nxt, n + 1)
        conv = nxt == n
        converted[ids[conv]] = True
        stop = nxt >= n
        alive[ids[stop]] = False
        go = ids[~stop]
        state[go] = nxt[~stop]
        visited[go, nxt[~stop]] = True
    total = converted.sum()
    if total == 0:
        return pd.DataFrame(columns=[f.name for f in SIM_SCHEMA.fields])
    eff = (visited[converted][:, 1:].sum(0) / total).astype(float)
    return pd.DataFrame({**key, "unified_attribution_key": states[1:], "effect": eff})


def simulated_removal_effects(matrix: DataFrame, journeys: int = 100_000,
                              seed: int = 0) -> DataFrame:
    """Removal effects estimated from simulated journeys (results vary with the seed)."""
    def simulate(pdf: pd.DataFrame) -> pd.DataFrame:
        return _simulate(pdf, journeys, seed)

    return (matrix.select(*SLICE, "from_state", "to_state", "probability")
            .groupBy(*SLICE)
            .applyInPandas(simulate, SIM_SCHEMA)
            .withColumnRenamed("effect", "removal_effect"))
