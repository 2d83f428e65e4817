"""Where tables and checkpoints live.

A ``Lake`` is a root URI with one folder per layer (``raw``, ``marts``,
``stream`` ...). On a cluster the root is shared storage; by default it sits
under the session's warehouse directory, and a caller can point it anywhere
with ``spark.claimlens.lake.dir`` or an explicit root.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import SparkSession

LAKE_CONF = "spark.claimlens.lake.dir"


def _strip_slash(path: str) -> str:
    return path[:-1] if path.endswith("/") else path


def source_namespace(source_dir: str) -> str:
    """Stable short name for an input folder, so separate inputs never share tables."""
    digest = hashlib.sha1(_strip_slash(source_dir).encode("utf-8")).hexdigest()[:12]
    return f"src_{digest}"


@dataclass(frozen=True)
class Lake:
    """Table locations under one root URI."""

    root: str

    @classmethod
    def for_session(cls, spark: SparkSession, namespace: str | None = None) -> Lake:
        base = spark.conf.get(LAKE_CONF, None)
        if not base:
            base = _strip_slash(spark.conf.get("spark.sql.warehouse.dir")) + "/claimlens"
        base = _strip_slash(base)
        return cls(f"{base}/{namespace}" if namespace else base)

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str) -> Lake:
        return cls.for_session(spark, source_namespace(source_dir))

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def raw(self, name: str) -> str:
        return self.path("raw", name)

    @property
    def marts(self) -> str:
        """Marts that passed the quality checks, published together."""
        return f"{self.root}/marts"

    @property
    def reporting(self) -> str:
        """The marts that the reporting catalog names."""
        return f"{self.root}/reporting"

    @property
    def accepted(self) -> str:
        """Marts built without the rows that failed a rule, and those rows."""
        return f"{self.root}/accepted"

    def built(self, mart: str) -> str:
        """A single mart built on request, without the checks."""
        return self.path("built", mart)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, a folder under the lake root is registered
    instead, so lineage can still be cut on shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return _strip_slash(current)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = _strip_slash(configured) if configured else Lake.for_session(spark).path("_checkpoints", "rdd")
    sc.setCheckpointDir(target)
    return _strip_slash(sc.getCheckpointDir() or target)
