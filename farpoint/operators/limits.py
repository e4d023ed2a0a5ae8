"""Model size limits. A model must fit in the memory of one process and is sent to every task."""

from farpoint.functions.geometry import FeatureSpace

MAX_CATEGORIES = 50_000
MAX_CLUSTERS = 10_000
# 128 MB of doubles.
MAX_MODEL_COORDINATES = 16_000_000


def check_model_size(k: int, space: FeatureSpace) -> None:
    """Raise ValueError if the number of centers or their total coordinate count exceeds its limit."""
    if k > MAX_CLUSTERS or k * space.width > MAX_MODEL_COORDINATES:
        raise ValueError(
            f"{k} centers of {space.width} slots exceed {MAX_CLUSTERS} centers or {MAX_MODEL_COORDINATES} coordinates"
        )
