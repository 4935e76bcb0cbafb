"""Gamma-gamma fit against a plain search for the lowest loss."""

import math
import random

import pytest

from cadence.operators.spend import expected_amount, fit_spend
from pyspark.sql import functions as F


def plain_loss(customers, p, q, v):
    mean = sum(m for _, m in customers) / len(customers)
    total = 0.0
    for x, m in customers:
        m /= mean
        total += (math.lgamma(p * x + q) - math.lgamma(p * x) - math.lgamma(q) + q * math.log(v) + (p * x - 1) * math.log(m)
                  + p * x * math.log(x) - (p * x + q) * math.log(x * m + v))
    return -total / len(customers) + 0.01 * (p * p + q * q + v * v)


def plain_search(customers):
    """Moves along single parameters, and along pairs, as long as the loss falls; then with smaller moves."""
    best, step = [0.0, 0.0, 0.0], 0.5
    loss = plain_loss(customers, 1, 1, 1)
    moves = [(a, b, c) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1) if (a, b, c) != (0, 0, 0)]
    while step > 1e-6:
        found = min((plain_loss(customers, *[math.exp(t + step * d) for t, d in zip(best, move, strict=True)]), move) for move in moves)
        if found[0] < loss:
            loss, best = found[0], [t + step * d for t, d in zip(best, found[1], strict=True)]
        else:
            step /= 2
    return [math.exp(t) for t in best]


def made_up_customers(seed):
    rng = random.Random(seed)
    out = []
    for _ in range(150):
        rate, x = rng.gammavariate(3, 1 / 200), rng.choice([3, 4, 5, 8, 20, 60])
        out.append((x, round(sum(rng.gammavariate(2, 1 / rate) for _ in range(x)) / x, 2)))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_fit_finds_the_lowest_loss(spark, seed):
    customers = made_up_customers(seed)
    table = spark.createDataFrame([(x, str(m)) for x, m in customers], "frequency long, monetary_value string") \
        .withColumn("monetary_value", F.col("monetary_value").cast("decimal(38,6)"))
    model = fit_spend(table)
    assert [model.p, model.q, model.v] == pytest.approx(plain_search(customers), rel=1e-4)
    assert model.loss == pytest.approx(plain_loss(customers, model.p, model.q, model.v), rel=1e-10)
    other = fit_spend(table.withColumn("monetary_value", F.col("monetary_value") * 1000))
    amounts = [[r[0] for r in t.select(expected_amount(F.col("frequency"), F.col("monetary_value") * by, m)).collect()]
               for t, m, by in ((table, model, 1), (table, other, 1000))]
    assert amounts[1] == pytest.approx([1000 * a for a in amounts[0]], rel=1e-6)


def test_customers_that_cannot_be_fitted(spark):
    table = spark.createDataFrame([(3, 0.0)], "frequency long, monetary_value double")
    with pytest.raises(ValueError, match="positive"):
        fit_spend(table)
    with pytest.raises(ValueError, match="no customers"):
        fit_spend(table.limit(0))
