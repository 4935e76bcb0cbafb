"""BG/NBD purchase model (Fader, Hardie and Lee, "Counting Your Customers the
Easy Way", Marketing Science 24(2), 2005), fitted and applied with Spark.

Per customer: x = repeat purchase weeks (frequency), t_x = recency and
T = tenure, all in weeks.

    ln L = sum_{j<x} [ln(r+j) + ln(b+j) - ln(a+b+j)] + r ln(alpha)
           + ln[(alpha+T)^-(r+x) + [x>0] a/(b+x-1) (alpha+t_x)^-(r+x)]

The gamma-function ratios reduce to the finite sum because x is an integer.
That sum is pooled over customers: sum_j m_j [...] with m_j the number of
customers whose x exceeds j, so each fit pass reads one small table.

Fit: minimise -mean(ln L) + penalizer * (r^2 + alpha^2 + a^2 + b^2) over
log-parameters, with t_x and T divided by the largest T (the penalty sees
that scaled alpha; alpha is reported unscaled). Customers are first grouped
by distinct (x, t_x, T), which bounds the table by the calendar, not by the
customer count. Each Newton iteration is one Spark job that evaluates the
loss on a 33-point finite-difference stencil (gradient and Hessian) around
the current point; a step that raises the loss is halved and retried. Only
the four parameters and the stencil values reach the driver.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.operators.common import checkpointed

PENALIZER = 0.01
START = 0.1
STEP = 1e-4
MAX_ITER = 200
LOG_BOUNDS = (-25.0, 12.0)
MAX_STEP = 3.0


@dataclass(frozen=True)
class BgNbdParams:
    r: float
    alpha: float
    a: float
    b: float
    loss: float = float("nan")
    customers: int = 0
    iterations: int = 0


def fit_table(rfm: DataFrame) -> tuple[DataFrame, int, float]:
    """Compact, checkpointed table for the fit and (customers, max tenure).

    Rows of kind 0 carry a distinct scaled (x, t_x, T) and its customer
    count; rows of kind 1 carry j and m_j, the customers with x > j.
    """
    stats = rfm.agg(F.count(F.lit(1)).alias("n"), F.max("tenure").alias("tmax")).first()
    n, tmax = int(stats["n"]), stats["tmax"]
    if n == 0:
        raise ValueError("cannot fit the BG/NBD model: no eligible customers")
    if tmax is None or tmax <= 0:
        raise ValueError("cannot fit the BG/NBD model: largest tenure is not positive")
    scale = 1.0 / float(tmax)
    triples = (rfm.groupBy("frequency", "recency", "tenure").agg(F.count(F.lit(1)).alias("w"))
               .select(F.lit(0).alias("kind"),
                       F.col("frequency").cast("double").alias("x"),
                       (F.col("recency") * F.lit(scale)).alias("tx"),
                       (F.col("tenure") * F.lit(scale)).alias("T"),
                       F.col("w").cast("double").alias("w")))
    per_x = rfm.where(F.col("frequency") > 0).groupBy("frequency").agg(F.count(F.lit(1)).alias("w"))
    pooled = (per_x.select(F.explode(F.sequence(F.lit(0), F.col("frequency") - 1)).alias("j"), "w")
              .groupBy("j").agg(F.sum("w").alias("w"))
              .select(F.lit(1).alias("kind"), F.col("j").cast("double").alias("x"),
                      F.lit(0.0).alias("tx"), F.lit(0.0).alias("T"),
                      F.col("w").cast("double").alias("w")))
    table = checkpointed(triples.unionByName(pooled).withColumn("key", F.lit(0)))
    return table, n, scale


def _partition_loglik(points: np.ndarray):
    """Per-partition summed ln L at each parameter vector (numpy, vectorised
    over rows and vectors)."""
    r, al, a, b = (points[:, i][None, :] for i in range(4))

    def fn(batches):
        acc = np.zeros(points.shape[0])
        for pdf in batches:
            x = pdf["x"].to_numpy()[:, None]
            tx = pdf["tx"].to_numpy()[:, None]
            T = pdf["T"].to_numpy()[:, None]
            w = pdf["w"].to_numpy()[:, None]
            kind = pdf["kind"].to_numpy()[:, None]
            with np.errstate(all="ignore"):
                c1 = -(r + x) * np.log(al + T)
                c2 = np.log(a) - np.log(b + x - 1.0) - (r + x) * np.log(al + tx)
                cust = r * np.log(al) + np.where(x > 0, np.logaddexp(c1, c2), c1)
                pooled = np.log(r + x) + np.log(b + x) - np.log(a + b + x)
            term = np.where(kind == 0, cust, pooled)
            acc += (w * term).sum(axis=0)
        yield pd.DataFrame({"k": np.arange(points.shape[0], dtype="int32"), "ll": acc})

    return fn


def _losses(table: DataFrame, points: list[np.ndarray], n: int, penalizer: float) -> np.ndarray:
    """Objective at several parameter vectors in one Spark job.

    Each task evaluates its rows of the compact table with numpy; the
    partial sums (one per vector and task) are added by a Spark aggregate.
    """
    pts = np.exp(np.array(points, dtype=float))
    sums = (table.mapInPandas(_partition_loglik(pts), "k int, ll double")
            .groupBy("k").agg(F.sum("ll").alias("ll")).collect())
    ll = np.full(len(points), np.nan)
    for row in sums:
        ll[row["k"]] = row["ll"]
    pen = penalizer * np.sum(pts ** 2, axis=1)
    out = -ll / n + pen
    return np.where(np.isfinite(out), out, np.inf)


def _stencil(theta: np.ndarray, h: float) -> list[np.ndarray]:
    eye = np.eye(4) * h
    pts = [theta]
    for i in range(4):
        pts += [theta + eye[i], theta - eye[i]]
    for i, j in itertools.combinations(range(4), 2):
        pts += [theta + eye[i] + eye[j], theta + eye[i] - eye[j],
                theta - eye[i] + eye[j], theta - eye[i] - eye[j]]
    return pts


def _derivatives(f: np.ndarray, h: float) -> tuple[float, np.ndarray, np.ndarray]:
    f0 = f[0]
    g = np.zeros(4)
    H = np.zeros((4, 4))
    for i in range(4):
        fp, fm = f[1 + 2 * i], f[2 + 2 * i]
        g[i] = (fp - fm) / (2 * h)
        H[i, i] = (fp - 2 * f0 + fm) / (h * h)
    for k, (i, j) in enumerate(itertools.combinations(range(4), 2)):
        fpp, fpm, fmp, fmm = f[9 + 4 * k: 13 + 4 * k]
        H[i, j] = H[j, i] = (fpp - fpm - fmp + fmm) / (4 * h * h)
    return f0, g, H


def fit_bgnbd(rfm: DataFrame, penalizer: float = PENALIZER, max_iter: int = MAX_ITER,
              tol: float = 1e-7) -> BgNbdParams:
    """Penalised maximum-likelihood fit on ``rfm`` (frequency, recency, tenure).

    Raises ValueError on empty input and RuntimeError when the iteration
    does not converge.
    """
    table, n, scale = fit_table(rfm)
    theta = np.full(4, math.log(START))
    h = STEP
    accepted = None  # (theta, objective, direction) of the last accepted point
    shrink = 1.0
    f0 = None
    for it in range(1, max_iter + 1):
        f = _losses(table, _stencil(theta, h), n, penalizer)
        worse = not np.all(np.isfinite(f)) or (
            accepted is not None and f[0] > accepted[1] + 1e-12 * abs(accepted[1]))
        if worse:
            if accepted is None:
                raise RuntimeError("BG/NBD loss is not finite at the starting parameters")
            # The step overshot: retry half of it from the last accepted point.
            shrink *= 0.5
            if shrink < 1e-8:
                raise RuntimeError("BG/NBD fit stalled before converging")
            theta = np.clip(accepted[0] + shrink * accepted[2], *LOG_BOUNDS)
            continue
        f0, g, H = _derivatives(f, h)
        if np.max(np.abs(g)) < tol:
            break
        eigval, eigvec = np.linalg.eigh(H)
        floor = max(1e-8, 1e-6 * float(np.max(np.abs(eigval))))
        eigval = np.maximum(np.abs(eigval), floor)
        direction = -eigvec @ ((eigvec.T @ g) / eigval)
        length = float(np.linalg.norm(direction))
        if length > MAX_STEP:
            direction *= MAX_STEP / length
        accepted, shrink = (theta, f0, direction), 1.0
        theta = np.clip(theta + direction, *LOG_BOUNDS)
    else:
        raise RuntimeError(f"BG/NBD fit did not converge in {max_iter} iterations")
    r, al, a, b = (float(v) for v in np.exp(theta))
    return BgNbdParams(r=r, alpha=al / scale, a=a, b=b, loss=float(f0), customers=n, iterations=it)


def p_alive(x: Column, tx: Column, T: Column, p: BgNbdParams) -> Column:
    """P(alive | x, t_x, T) = 1 / (1 + [x>0] a/(b+x-1) ((alpha+T)/(alpha+t_x))^(r+x))."""
    ratio = F.exp((F.lit(p.r) + x) * (F.log(F.lit(p.alpha) + T) - F.log(F.lit(p.alpha) + tx)))
    odds = F.lit(p.a) / (F.lit(p.b) + x - F.lit(1.0)) * ratio
    return F.when(x > 0, F.lit(1.0) / (F.lit(1.0) + odds)).otherwise(F.lit(1.0))


def _series(first: Column, ratio, z: Column, terms: Column, start: int = 0) -> Column:
    """sum_{j>=start} u_j with u_start = first and u_{j+1} = u_j * ratio(j) * z."""
    init = F.struct(first.cast("double").alias("u"), first.cast("double").alias("s"))

    def step(acc, j):
        u = acc["u"] * ratio(j) * z
        return F.struct(u.alias("u"), (acc["s"] + u).alias("s"))

    return F.aggregate(F.sequence(F.lit(start), terms), init, step, lambda acc: acc["s"])


def expected_purchases(x: Column, tx: Column, T: Column, t: float, p: BgNbdParams) -> Column:
    """Expected purchases in the next ``t`` weeks.

    E = P(alive) (a+b+x-1)/(a-1) [1 - (1-z)^(a-1) 2F1(a+b-1-r, a-1; a+b+x-1; z)],
    z = t/(alpha+T+t): Euler's transformation of the usual form, whose series
    is short for large x. The series runs until z^j is below 1e-16 of its
    start (the term count grows only as z nears 1). At a = 1 the removable
    singularity is replaced by its limit.
    """
    z = F.lit(float(t)) / (F.lit(p.alpha) + T + F.lit(float(t)))
    A = p.a + p.b - 1.0 - p.r
    B = p.a - 1.0
    C = F.lit(p.a + p.b - 1.0) + x
    terms = (F.lit(10 + math.ceil(abs(A) + abs(B))) + F.ceil(F.lit(-37.0) / F.log(z))).cast("int")
    alive = p_alive(x, tx, T, p)
    if abs(B) > 1e-6:
        f21 = _series(F.lit(1.0), lambda j: (F.lit(A) + j) * (F.lit(B) + j) / ((C + j) * (j + F.lit(1.0))),
                      z, terms)
        bracket = (F.lit(1.0) - F.pow(F.lit(1.0) - z, F.lit(B)) * f21) / F.lit(B)
    else:
        # lim_{a->1}: C * (-ln(1-z) - sum_{j>=1} (A)_j / (C)_j z^j / j)
        u1 = F.lit(A) / C * z
        s = _series(u1, lambda j: (F.lit(A) + j) / (C + j) * j / (j + F.lit(1.0)), z, terms, start=1)
        bracket = -F.log(F.lit(1.0) - z) - s
    return alive * C * bracket


def purchase_flag(expected: Column, threshold: float = 1.0) -> Column:
    """1 when the expectation is strictly above ``threshold``, else 0."""
    return F.when(expected > threshold, F.lit(1)).otherwise(F.lit(0)).cast("int")


def score(rfm: DataFrame, p: BgNbdParams, weeks: int = 12) -> DataFrame:
    """Churn probability, expected purchases and purchase flag per customer."""
    x = F.col("frequency").cast("double")
    tx = F.col("recency").cast("double")
    T = F.col("tenure").cast("double")
    expected = expected_purchases(x, tx, T, weeks, p)
    return (rfm.select(
        "customer_id",
        F.col("frequency").alias("frequency_in_weeks"),
        F.col("recency").alias("recency_in_weeks"),
        F.col("tenure").alias("tenure_in_weeks"),
        (F.lit(1.0) - p_alive(x, tx, T, p)).alias("probability_of_churn"),
        expected.alias(f"expected_number_of_purchases_next_{weeks}weeks"))
        .withColumn(f"predicted_purchase_in_next_{weeks}weeks",
                    purchase_flag(F.col(f"expected_number_of_purchases_next_{weeks}weeks"))))


def params_frame(spark, p: BgNbdParams) -> DataFrame:
    return spark.createDataFrame(
        [(p.r, p.alpha, p.a, p.b, p.loss, p.customers)],
        "r double, alpha double, a double, b double, loss double, customers bigint")
