"""Semantic analytics on Spark: models, metrics, retrieval, charts and evaluation as DataFrame jobs."""

import sys

from pyspark import cloudpickle

from facetwise.plans.layer import SemanticLayer
from facetwise.plans.manifest import Manifest, ManifestError
from facetwise.plans.rules import usable_part
from facetwise.session import build_session

__all__ = ["Manifest", "ManifestError", "SemanticLayer", "build_session", "usable_part"]

# Pickle the helpers that run inside tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
