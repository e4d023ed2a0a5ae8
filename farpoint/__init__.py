"""Clustering and anomaly detection for large tables with Spark."""

import sys

from pyspark import cloudpickle

from farpoint.operators.clustering import (
    Clustering,
    fit_kmeans,
    fit_with_restarts,
    refine_model,
    sweep_k,
)
from farpoint.operators.detector import (
    Detection,
    Detector,
    calibrate,
    detect_anomalies,
    find_anomalies,
    fit_detector,
)
from farpoint.operators.encoding import Encoding, fit_encoding
from farpoint.operators.evaluation import cost_curve, entropy_curve, score_models
from farpoint.operators.features import CONNECTION_FEATURES, Features
from farpoint.operators.lloyd import QUICK, THOROUGH, Convergence
from farpoint.operators.model import ClusterModel, model_from_centers
from farpoint.session import build_session

__all__ = [
    "CONNECTION_FEATURES",
    "QUICK",
    "THOROUGH",
    "ClusterModel",
    "Clustering",
    "Convergence",
    "Detection",
    "Detector",
    "Encoding",
    "Features",
    "build_session",
    "calibrate",
    "cost_curve",
    "detect_anomalies",
    "entropy_curve",
    "find_anomalies",
    "fit_detector",
    "fit_encoding",
    "fit_kmeans",
    "fit_with_restarts",
    "model_from_centers",
    "refine_model",
    "score_models",
    "sweep_k",
]

# Pickle functions by value with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
