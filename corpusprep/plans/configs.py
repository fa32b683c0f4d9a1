"""Resolving a table of stored cleaning configurations.

The per-configuration logic lives in :mod:`corpusprep.plans.config`; this job
runs it inside ``mapInPandas`` so that a table of configurations is resolved by
the executors, one output row per configuration and setting.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark import cloudpickle

from corpusprep.plans import config as _config
from corpusprep.plans.config import ALL_KEYS, resolve_config_text, to_json_text

log = logging.getLogger(__name__)

RESOLVED_SCHEMA = "config_id BIGINT, key STRING, state STRING, origin STRING, value STRING"


# Ship the small resolver to the Python workers by value, so executors do not
# need this package installed to run it.
cloudpickle.register_pickle_by_value(_config)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _resolve_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for cid, text in zip(pdf["config_id"], pdf["config_json"]):
            res = resolve_config_text(None if pd.isna(text) else text)
            for w in res.warnings:
                log.warning("config %s: %s", cid, w)
            for key in ALL_KEYS:
                if res.state == "rejected":
                    rows.append((cid, key, "rejected", None, None))
                else:
                    rows.append((cid, key, res.state, res.origins[key], to_json_text(res.settings[key])))
        yield pd.DataFrame(rows, columns=["config_id", "key", "state", "origin", "value"])


def resolve_configs(configs: DataFrame) -> DataFrame:
    """config_id, key, state, origin, value for every stored configuration.

    state is 'ok', 'unreadable' (NULL, blank or malformed: all defaults) or
    'rejected' (JSON that is not an object: value and origin NULL). origin is
    'default', 'reset' or 'given'; value is compact JSON text.
    """
    src = configs.select("config_id", "config_json")
    return src.mapInPandas(_resolve_batches, RESOLVED_SCHEMA)


def runnable_config_ids(resolved: DataFrame) -> DataFrame:
    """config_id of the resolved configurations a batch job may run (not rejected,
    lemmatize false)."""
    per = resolved.groupBy("config_id").agg(
        F.max(F.when(F.col("state") == "rejected", 1).otherwise(0)).alias("rej"),
        F.max(F.when((F.col("key") == "lemmatize") & (F.col("value") == "true"), 1).otherwise(0)).alias("lem"),
    )
    return per.where((F.col("rej") == 0) & (F.col("lem") == 0)).select("config_id")
