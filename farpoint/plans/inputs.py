"""Input tables in a data directory, and the derived models used by multiple queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.operators.detector import DEFAULT_K, Detector, calibrate
from farpoint.operators.encoding import Encoding, fit_encoding
from farpoint.operators.features import CONNECTION_FEATURES
from farpoint.operators.model import ClusterModel, model_from_centers
from farpoint.operators.projection import Projection, build_random_projection
from farpoint.sources.tables import read_table, repartition_if_needed, stream_table

NUMERIC_FEATURES = CONNECTION_FEATURES.numeric_only()
RAW_ENCODING = Encoding.raw(NUMERIC_FEATURES)


class QueryInputs:
    """Lazily loaded inputs for a single query run. No state is shared between queries."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read the named table from the data directory."""
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def history(self) -> DataFrame:
        """Labeled historical connections: `record_id`, the features and `label`."""
        return self.table("conn_history")

    @cached_property
    def lines(self) -> DataFrame:
        """Raw capture lines: `line_id`, `file_name` and `line`."""
        return repartition_if_needed(self.table("conn_lines"))

    @cached_property
    def feed(self) -> DataFrame:
        """New connections, including duplicate deliveries: `conn_id`, `seen_at`, `arrived_at` and the features."""
        return self.table("conn_feed")

    @cached_property
    def live_feed(self) -> DataFrame:
        """The feed as a streaming DataFrame."""
        return stream_table(self.spark, self.data_dir, "conn_feed")

    @cached_property
    def verdicts(self) -> DataFrame:
        """Analysts' labels for feed connections: `verdict_id`, `conn_id`, `label` and `decided_at`."""
        return self.table("conn_verdicts")

    @cached_property
    def center_sets(self) -> DataFrame:
        """User-supplied centers in original units: `k`, `cluster` and the features."""
        return self.table("center_sets")

    @cached_property
    def encoding(self) -> Encoding:
        """The encoding fitted on the history, which scales both numeric and one-hot features."""
        return fit_encoding(self.history, CONNECTION_FEATURES)

    def centers(self, k: int = DEFAULT_K) -> DataFrame:
        """Return the supplied set of `k` centers."""
        return self.center_sets.filter(F.col("k") == k)

    def supplied_model(
        self, k: int = DEFAULT_K, encoding: Encoding | None = None
    ) -> ClusterModel:
        """Build a model from the supplied centers without refitting, using the history's encoding by default."""
        return model_from_centers(self.centers(k), encoding or self.encoding)

    def supplied_detector(self) -> Detector:
        """Build a detector from the supplied model, calibrating its threshold on the history."""
        return calibrate(self.history, self.supplied_model())

    def projection(self) -> Projection:
        """The random projection given by the folder's `projection_weights`."""
        return build_random_projection(
            NUMERIC_FEATURES.numeric, self.table("projection_weights")
        )
