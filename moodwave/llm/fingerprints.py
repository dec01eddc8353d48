"""Document fingerprints by consistent weighted sampling, in DataFrame expressions only.

A text's terms are its words, weighted by how often they occur. For each of SAMPLES draws every term gets two
gamma-distributed numbers r and c and a uniform b, all from a hash of term and draw. With
t = floor(ln(weight) / r + b), the term with the least c / exp(r * (t - b + 1)) is sampled together with its t. Two
texts sample the same with a probability equal to the generalised Jaccard similarity of their
weights, so the share of equal samples estimates it.

Gamma numbers come from a table of quantiles, which spares a logarithm per draw.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 64
# Draws evaluated in one aggregate; more would exceed what the JVM compiles well.
TOGETHER = 8
LEVEL_BITS = 10


def constant(values: list, kind: str) -> Column:
    """An array literal; the optimizer evaluates it once."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def gamma_levels() -> np.ndarray:
    """Quantiles of the gamma distribution with shape 2, in the middle of 2**LEVEL_BITS equal shares."""
    shares = (np.arange(1 << LEVEL_BITS) + 0.5) / (1 << LEVEL_BITS)
    low, high = np.zeros_like(shares), np.full_like(shares, 40.0)
    for _ in range(60):
        middle = (low + high) / 2
        below = 1 - (1 + middle) * np.exp(-middle) < shares
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return low


def sample(term: Column, log_weight: Column, draw: Column, gamma: Column, log_gamma: Column) -> Column:
    """One term's entry in one draw: its value in the upper 32 bits, so that the least wins, and term and t in the lower."""
    random = F.xxhash64(term, draw)
    level = (1 << LEVEL_BITS) - 1
    r = gamma[random.bitwiseAND(level).cast("int")]
    log_c = log_gamma[F.shiftright(random, LEVEL_BITS).bitwiseAND(level).cast("int")]
    b = F.shiftrightunsigned(random, 40).cast("double") / (1 << 24)
    t = F.floor(log_weight / r + b)
    value = ((log_c - r * (t - b + 1) + 1024) * (1 << 20)).cast("long")
    return F.shiftleft(value, 32).bitwiseOR(F.xxhash64(random, t).bitwiseAND(0xFFFFFFFF))


def fingerprint_texts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """keys and a fingerprint per row of rows (keys, text): four hex digits per draw. Texts without words share one fingerprint.

    Where rows are already partitioned by some of the keys, nothing is shuffled.
    """
    levels = gamma_levels()
    gamma, log_gamma = constant(levels.tolist(), "double"), constant(np.log(levels).tolist(), "double")
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    weights = (rows.select(*keys, F.explode_outer(words).alias("word"))
               .groupBy(*keys, F.xxhash64("word").alias("term")).agg(F.ln(F.count("*")).alias("log_weight")))
    groups = range(SAMPLES // TOGETHER)
    least = (weights.withColumn("group", F.explode(F.array(*map(F.lit, groups)))).groupBy(*keys, "group").agg(*[
        F.min(sample(F.col("term"), F.col("log_weight"), F.col("group") * TOGETHER + draw, gamma, log_gamma)).alias(f"draw{draw}")
        for draw in range(TOGETHER)]))
    digits = F.lower(F.concat(*[F.lpad(F.hex(F.col(f"draw{draw}").bitwiseAND(0xFFFF)), 4, "0") for draw in range(TOGETHER)]))
    return (least.select(*keys, "group", digits.alias("digits")).groupBy(*keys)
            .agg(F.concat(*[F.max(F.when(F.col("group") == group, F.col("digits"))) for group in groups]).alias("fingerprint")))


def likeness(one: str, other: str) -> Column:
    """Share of equal samples of two fingerprint columns."""
    same = (f"aggregate(sequence(0, {SAMPLES - 1}), 0, (n, k) -> n + "
            f"if(substr({one}, 4 * k + 1, 4) = substr({other}, 4 * k + 1, 4), 1, 0))")
    return F.expr(same) / SAMPLES
