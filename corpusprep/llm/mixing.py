"""A training mix that meets target weights for its sources.

Each document is repeated a Poisson-distributed number of times, whose mean is
what its source needs to reach its share of the mix; documents of sources without a
target stay as they are. The count comes from hashes of the document and a seed, so
a rerun, or a task run again after the loss of an executor, makes the same mix.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest mean of one draw. Higher rates are sums of several draws, which are Poisson-distributed too.
MAX_DRAW = 16.0


def poisson_steps(rate: float) -> list[float]:
    """Cumulative probabilities of 0, 1, 2 ... occurrences, until doubles can't tell them from 1."""
    if rate <= 0:
        return [1.0]
    steps, p, total, k = [], math.exp(-rate), 0.0, 0
    while total < 1 - 1e-15 and not (k > rate and p < 1e-18):
        total += p
        steps.append(total)
        k += 1
        p *= rate / k
    return steps


def uniform_hash(seed: int, *columns: Column) -> Column:
    """A number from 0 up to 1 that depends on ``columns`` and ``seed`` alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def repetition_rates(docs: DataFrame, weights: Mapping[str, float], source: str, text: str,
                     total_chars: int | None = None) -> dict[str, float]:
    """Mean repetitions of each source in ``weights`` that has text.

    Only the named sources are counted, so the driver gets at most one row for each.
    """
    sizes = {r[0]: r[1] for r in docs.where(F.col(source).isin(*weights)).groupBy(source)
             .agg(F.sum(F.length(text))).collect() if r[1]} if weights else {}
    share = sum(weights[s] for s in sizes)
    total = sum(sizes.values()) if total_chars is None else total_chars
    return {s: total * weights[s] / share / n if share else 0.0 for s, n in sizes.items()}


def mix_sources(docs: DataFrame, weights: Mapping[str, float], seed: int = 0, source: str = "source",
                text: str = "text", total_chars: int | None = None) -> DataFrame:
    """Documents repeated so that each source gets its share of the characters, in random order.

    ``weights`` maps sources to relative shares; one with weight 0 and a named source
    without text get none. Documents of a source that isn't named, or is null, come
    once each, besides the shares. ``total_chars`` is the size of the named sources'
    part of the mix; by default what they have together.

    Returns rows with the columns of ``docs``, each as often as it was drawn. Rows
    that equal each other in all columns but maps are drawn alike. The order is that
    of a hash, within and across partitions. Null and empty texts of a named source
    are drawn at its rate.
    """
    rates = dict.fromkeys(weights, 0.0) | repetition_rates(docs, weights, source, text, total_chars)
    row = [F.col(f"`{f.name}`") for f in docs.schema if "map<" not in f.dataType.simpleString()]
    key, copies, drawn = "__order", "__copy", "__drawn"
    count = F.lit(1)
    if rates:
        draws = {s: max(1, math.ceil(rate / MAX_DRAW)) for s, rate in rates.items()}
        steps = F.create_map(*[x for s, n in draws.items() for x in (F.lit(s), F.array(*map(F.lit, poisson_steps(rates[s] / n))))])
        more = F.create_map(*[F.lit(x) for s, n in draws.items() for x in (s, n - 1)])

        def times(number: Column) -> Column:
            return F.size(F.filter(steps[F.col(source)], lambda p: p <= number))

        further = F.aggregate(F.sequence(F.lit(1), more[F.col(source)]), F.lit(0), lambda n, k: n + times(uniform_hash(seed, k, F.col(drawn))))
        count = F.when(F.col(source).isin(*rates), times(F.col(drawn)) + F.when(more[F.col(source)] > 0, further).otherwise(0)).otherwise(1)
    repeated = docs.withColumn(drawn, uniform_hash(seed, *row)).select(
        "*", F.explode(F.when(count > 0, F.sequence(F.lit(1), count))).alias(copies)).drop(drawn)
    ordered = repeated.withColumn(key, F.xxhash64(F.lit(seed + 1), F.col(copies), *row))
    return ordered.repartition(F.col(key)).sortWithinPartitions(key).drop(key, copies)
