"""Fitted operators checked independently: binning limits, VIF, logit
optimality, tree attribution, splits and PSI."""

from __future__ import annotations

import itertools
import math
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from scorewright.operators.population import stratified_split


def _iv(n, b, tot_n, tot_b):
    g, bb = (n - b) / (tot_n - tot_b), b / tot_b
    return (g - bb) * math.log(g / bb)


def brute_partition(n, bads, tot_n, tot_b, max_bins, min_share):
    m = len(n)
    best = (-math.inf, None)
    for k in range(1, min(max_bins, m) + 1):
        for cuts in itertools.combinations(range(1, m), k - 1):
            edges = [0, *cuts, m]
            groups = [(edges[i], edges[i + 1] - 1) for i in range(k)]
            sizes = [(sum(n[a:b + 1]), sum(bads[a:b + 1])) for a, b in groups]
            if any(s < min_share * tot_n or bb <= 0 or bb >= s for s, bb in sizes):
                continue
            rates = [bb / s for s, bb in sizes]
            if not (all(x <= y for x, y in zip(rates, rates[1:])) or all(x >= y for x, y in zip(rates, rates[1:]))):
                continue
            v = sum(_iv(s, bb, tot_n, tot_b) for s, bb in sizes)
            if v > best[0]:
                best = (v, groups)
    return best


def test_stratified_split_share_and_stability(spark):
    df = spark.createDataFrame([(str(i), i % 7 == 0) for i in range(20000)], "id string, t boolean").withColumn(
        "target", F.col("t").cast("int"))
    parts = stratified_split(df).groupBy("target").agg(F.avg((F.col("part") == "train").cast("double")).alias("s"),
                                                        F.count(F.lit(1)).alias("n")).collect()
    for r in parts:
        assert abs(r["s"] - 0.70) <= 3 / math.sqrt(r["n"])
    a = {r["id"]: r["part"] for r in stratified_split(df.repartition(5)).collect()}
    b = {r["id"]: r["part"] for r in stratified_split(df.orderBy(F.rand(3))).collect()}
    assert a == b
