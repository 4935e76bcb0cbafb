"""Gamma-gamma spend model (Fader and Hardie, "The Gamma-Gamma Model of Monetary Value", 2013), fitted with Spark.

Per customer: x = purchase weeks after the first, m = mean amount of such a week.

    ln L = lnG(px+q) - lnG(px) - lnG(q) + q ln v + (px-1) ln m + px ln x - (px+q) ln(xm+v)

Only the last term needs the single customers: for a given v, its sums per
distinct x, with two derivatives, come from one aggregation. There are at most as
many distinct x as weeks in the calendar, so the rest is arithmetic on a small table.
The fit minimises -mean(ln L) + penalizer * (p^2 + q^2 + v^2) over log-parameters by
Newton steps; a step that raises the loss is halved. Amounts are divided by their
mean first, so the currency doesn't matter.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.operators.common import checkpointed

PENALIZER = 0.01
MAX_PASSES = 200
MAX_STEP = 2.0


@dataclass(frozen=True)
class SpendModel:
    """Fitted parameters; ``scale`` is the mean amount, by which amounts were divided."""

    p: float
    q: float
    v: float
    scale: float
    loss: float
    passes: int


_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def _digamma(z: np.ndarray, order: int) -> np.ndarray:
    """First (0) or second (1) derivative step of ln G: digamma or trigamma, for positive z."""
    z, out = np.array(z, float), np.zeros(np.shape(z))
    for _ in range(10):  # the series below needs a z of 10 or more
        out += -1 / z if order == 0 else 1 / z ** 2
        z = z + 1
    if order == 0:
        return out + np.log(z) - 1 / (2 * z) - 1 / (12 * z ** 2) + 1 / (120 * z ** 4) - 1 / (252 * z ** 6) + 1 / (240 * z ** 8)
    return out + 1 / z + 1 / (2 * z ** 2) + 1 / (6 * z ** 3) - 1 / (30 * z ** 5) + 1 / (42 * z ** 7) - 1 / (30 * z ** 9)


def _sums(customers: DataFrame, v: float) -> np.ndarray:
    """Rows x, customers, sum of ln m, of ln(xm+v), of 1/(xm+v) and of its square: one column for each distinct x."""
    total = F.col("x") * F.col("m") + F.lit(v)
    rows = customers.groupBy("x").agg(F.count(F.lit(1)).cast("double"), F.sum(F.log("m")), F.sum(F.log(total)), F.sum(1 / total),
                                      F.sum(1 / (total * total))).collect()
    return np.array(sorted(map(tuple, rows))).T


def _loss(sums: np.ndarray, theta: np.ndarray, penalizer: float) -> tuple[float, np.ndarray, np.ndarray]:
    """Loss at the log-parameters ``theta`` with its gradient and Hessian."""
    p, q, v = np.exp(theta)
    x, n, log_m, log_total, inverse, square = sums
    size, a = n.sum(), p * x
    value = (n * (_log_gamma(a + q) - _log_gamma(a) + a * np.log(x)) + (a - 1) * log_m - (a + q) * log_total).sum() \
        + size * (q * math.log(v) - math.lgamma(q))
    slope = np.array([
        (x * (n * (_digamma(a + q, 0) - _digamma(a, 0) + np.log(x)) + log_m - log_total)).sum(),
        (n * _digamma(a + q, 0) - log_total).sum() + size * (math.log(v) - float(_digamma(q, 0))),
        size * q / v - ((a + q) * inverse).sum()])
    pq, pv, qv = (n * x * _digamma(a + q, 1)).sum(), -(x * inverse).sum(), size / v - inverse.sum()
    curve = np.array([
        [(n * x ** 2 * (_digamma(a + q, 1) - _digamma(a, 1))).sum(), pq, pv],
        [pq, (n * _digamma(a + q, 1)).sum() - size * float(_digamma(q, 1)), qv],
        [pv, qv, -size * q / v ** 2 + ((a + q) * square).sum()]])
    natural = np.exp(theta)
    slope, curve = -slope / size + 2 * penalizer * natural, -curve / size + 2 * penalizer * np.eye(3)
    return (-value / size + penalizer * (natural ** 2).sum(), slope * natural,
            curve * np.outer(natural, natural) + np.diag(slope * natural))


def fit_spend(rfm: DataFrame, penalizer: float = PENALIZER, tolerance: float = 1e-9) -> SpendModel:
    """Fit the model to ``rfm`` (frequency, monetary_value), both above 0.

    Raises ValueError without customers or with amounts that aren't positive, and
    RuntimeError if the fit doesn't converge.
    """
    x, m = F.col("frequency").cast("double"), F.col("monetary_value").cast("double")
    size, scale, fits = rfm.select(x.alias("x"), m.alias("m")).agg(
        F.count(F.lit(1)), F.avg("m"), F.min(F.coalesce((F.col("x") > 0) & (F.col("m") > 0), F.lit(False)))).first()
    if not size:
        raise ValueError("cannot fit the spend model: no customers")
    if not fits:
        raise ValueError("cannot fit the spend model: every customer needs repeat purchases of a positive amount")
    customers = checkpointed(rfm.select(x.alias("x"), (m / F.lit(scale)).alias("m")))
    theta, last, step = np.zeros(3), None, None
    for passes in range(1, MAX_PASSES + 1):
        loss, slope, curve = _loss(_sums(customers, math.exp(theta[2])), theta, penalizer)
        if last is not None and not loss <= last[1] + 1e-13 * abs(last[1]):
            step = step / 2
            if np.abs(step).max() < 1e-12:
                raise RuntimeError("the spend model's fit stalled before converging")
            theta = last[0] + step
            continue
        if np.abs(slope).max() < tolerance:
            p, q, v = np.exp(theta).tolist()
            return SpendModel(p, q, v, scale, float(loss), passes)
        values, vectors = np.linalg.eigh(curve)
        values = np.maximum(np.abs(values), 1e-6 * np.abs(values).max())
        step = -vectors @ (vectors.T @ slope / values)
        step *= min(1, MAX_STEP / np.abs(step).max())
        last = theta, loss
        theta = theta + step
    raise RuntimeError(f"the spend model's fit did not converge in {MAX_PASSES} passes")


def expected_amount(x: Column, m: Column, model: SpendModel) -> Column:
    """Expected amount of a future purchase week: p (v + xm) / (px + q - 1), in the currency of ``m``."""
    x, m = x.cast("double"), m.cast("double")
    return F.lit(model.p) * (F.lit(model.v * model.scale) + x * m) / (F.lit(model.p) * x + F.lit(model.q - 1))
