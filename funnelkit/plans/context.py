"""Loading a run's inputs and settings, and locating where jobs persist tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from funnelkit.sources import Sources, read_sources
from funnelkit.spec import UPSELL_SCREEN_TEST, ExperimentConfig, ExperimentSpec, load_config

OUTPUT_DIR_CONF = "spark.funnelkit.output.dir"


@dataclass(frozen=True)
class Run:
    """Inputs and configuration of one report run."""

    spark: SparkSession
    root: str
    sources: Sources
    cfg: ExperimentConfig


def current_date(spark: SparkSession) -> dt.date:
    """Today in the session's time zone."""
    return spark.range(1).select(F.current_date()).first()[0]


def load_run(spark: SparkSession, root: str, spec: ExperimentSpec = UPSELL_SCREEN_TEST) -> Run:
    """Inputs and settings of a run. Without a date of its own it runs as of the session's current date."""
    if spec.as_of is None:
        spec = spec.with_as_of(current_date(spark))
    sources = read_sources(spark, root)
    return Run(spark, root, sources, load_config(sources, spec))


def output_root(spark: SparkSession) -> str:
    """Folder for persisted tables: the session's `spark.funnelkit.output.dir`, else a
    `funnelkit` folder in the session's warehouse directory (shared storage on a cluster)."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return os.path.join(warehouse, "funnelkit")


def input_tag(root: str) -> str:
    """A folder name for what is derived from the inputs under `root`: the input folder's name, and a
    digest of its full path that keeps folders of one name apart."""
    folder = root.rstrip("/")
    name = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(folder)) or "inputs"
    return f"{name}-{hashlib.sha256(folder.encode()).hexdigest()[:12]}"


def dataset_dir(spark: SparkSession, root: str, table: str) -> str:
    """Location of a persisted table derived from the inputs under `root`."""
    return os.path.join(output_root(spark), input_tag(root), table)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir` or the context's
    checkpoint dir); falls back to a folder beside the persisted tables."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    return os.path.join(output_root(spark), "_checkpoints")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make `DataFrame.checkpoint()` usable: keeps a configured directory, sets one only when the
    session has none."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    path = checkpoint_root(spark)
    spark.sparkContext.setCheckpointDir(path)
    return path
