"""Check built-in queries that have no SQL equivalent against dense NumPy reference computations."""

from collections import Counter

import numpy as np
import pytest
from pytest import approx

from farpoint import Detector, fit_detector
from farpoint.jobs.captures import CaptureTable
from farpoint.plans import (
    anomalies,
    captures,
    clusters,
    features,
    feed,
    fitting,
    plots,
    streams,
    sweeps,
)
from farpoint.plans.captures_sql import FIELD_TYPE_COUNTS
from farpoint.sources.connections import FIELD_TYPES, NUMERIC_COLUMNS
from farpoint.sources.tables import read_table
from tests.brute_force import (
    RAW_ENCODER,
    DenseEncoder,
    fit_lloyd,
    mean_entropy,
    nearest,
    threshold,
    usable,
)
from tests.comparison import (
    assert_plausible_sample,
    assert_same_rows,
    assert_converged,
    collect_rows,
)


def coordinates(centers, sizes, *constants):
    return [
        (*index, value, sizes[index[0]], *constants)
        for index, value in np.ndenumerate(centers)
    ]


class TestFitsFromSuppliedCenters:
    def test_final_centers(self, spark, fit_dir, tables):
        centers, cluster, _, trace = tables.fitted
        expected = coordinates(centers, np.bincount(cluster, minlength=180), len(trace))
        assert_same_rows(fitting.kmeans_from_centers(spark, fit_dir), expected)

    def test_centers_in_original_units(self, spark, fit_dir, tables):
        unscaled_encoder = DenseEncoder(tables.history, scaled=False)
        is_constant = np.isinf(tables.encode.divisors)
        scales = np.where(is_constant, 0, tables.encode.divisors)
        centers = np.where(
            is_constant,
            unscaled_encoder(tables.history[:1]),
            tables.fitted.centers * scales,
        )
        slots = [(name, None) for name in NUMERIC_COLUMNS] + unscaled_encoder.indicators
        sizes = Counter(tables.fitted.cluster)
        expected = [
            (cluster, *slots[slot], value, sizes[cluster])
            for (cluster, slot), value in np.ndenumerate(centers)
            if value and sizes[cluster]
        ]
        assert_same_rows(fitting.readable_centers(spark, fit_dir), expected)

    def test_convergence_trace(self, spark, fit_dir, tables):
        expected = fit_lloyd(tables.raw_vectors, RAW_ENCODER(tables.centers(100))).trace
        assert_same_rows(fitting.kmeans_convergence_trace(spark, fit_dir), expected)

    def test_feature_spaces(self, spark, fit_dir, tables):
        encoders = {
            "raw": RAW_ENCODER,
            "scaled": DenseEncoder(tables.history, categorical=()),
            "mixed": tables.encode,
        }
        expected = []
        for name, encode in encoders.items():
            _, cluster, sq_dist, _ = fit_lloyd(
                encode(tables.history), encode(tables.centers(100))
            )
            expected.append(
                (
                    name,
                    np.bincount(cluster).max(),
                    sq_dist.mean(),
                    mean_entropy(cluster, tables.history),
                )
            )
        assert_same_rows(sweeps.compare_feature_spaces(spark, fit_dir), expected)

    def test_resumable_sweep(self, spark, fit_dir, tables):
        expected = []
        for k in range(60, 271, 30):
            _, cluster, sq_dist, _ = fit_lloyd(
                tables.vectors, tables.encode(tables.centers(k))
            )
            expected.append(
                (
                    k,
                    len(cluster),
                    sq_dist.sum(),
                    sq_dist.mean(),
                    mean_entropy(cluster, tables.history),
                )
            )
        assert_same_rows(sweeps.resumable_k_sweep(spark, fit_dir), expected)

    def test_anomalies(self, spark, fit_dir, tables):
        cutoff = threshold(tables.fitted.sq_dist)
        expected = [
            (*row.values(), cluster, sq_dist, cutoff)
            for row, cluster, sq_dist in zip(
                tables.history, tables.fitted.cluster, tables.fitted.sq_dist
            )
            if sq_dist >= cutoff * (1 - 1e-9)
        ]
        assert_same_rows(
            anomalies.detect_anomalies_from_centers(spark, fit_dir), expected
        )

    def test_blind_spot_records_come_from_smallest_clusters(
        self, spark, fit_dir, tables
    ):
        sizes = Counter(tables.fitted.cluster)
        cutoff = threshold(tables.fitted.sq_dist)
        smallest_clusters = sorted(
            sizes, key=lambda cluster: (sizes[cluster], cluster)
        )[:10]
        expected = [
            (row["record_id"], cluster, sizes[cluster], sq_dist >= cutoff * (1 - 1e-9))
            for row, cluster, sq_dist in zip(
                tables.history, tables.fitted.cluster, tables.fitted.sq_dist
            )
            if cluster in smallest_clusters
        ]
        assert_same_rows(anomalies.blind_spot_records(spark, fit_dir), expected)

    def test_refresh(self, spark, fit_dir, tables):
        records = tables.history + tables.feed
        n_history = len(tables.history)
        encode = DenseEncoder(records)
        _, cluster, sq_dist, _ = fit_lloyd(encode(records), encode(tables.centers(180)))
        history_sizes, feed_sizes = (
            np.bincount(part, minlength=180)
            for part in (cluster[:n_history], cluster[n_history:])
        )
        assert_same_rows(
            feed.refresh_detector(spark, fit_dir),
            zip(range(180), history_sizes, feed_sizes, [threshold(sq_dist)] * 180),
        )

    def test_streaming_kmeans_daily_updates(self, spark, fit_dir, tables):
        assert_same_rows(
            streams.stream_kmeans_update(spark, fit_dir),
            coordinates(*tables.daily_centers()),
        )


class TestFitsFromRandomStarts:
    @pytest.mark.parametrize(
        ("query", "space", "ks"),
        [
            (sweeps.sweep_raw_cost, "raw_vectors", range(20, 101, 20)),
            (sweeps.sweep_raw_cost_tuned, "raw_vectors", range(20, 101, 20)),
            (sweeps.sweep_scaled_cost, "scaled_vectors", range(60, 271, 30)),
            (sweeps.sweep_mixed_cost, "vectors", range(60, 271, 30)),
        ],
    )
    def test_cost_sweeps(self, spark, fit_dir, tables, query, space, ks):
        vectors = getattr(tables, space)
        rows = query(spark, fit_dir).collect()
        assert sorted(row.k for row in rows) == list(ks)
        for row in rows:
            _, sq_dist = assert_converged(vectors, row.centers, row.k)
            assert (row.n_rows, row.total_cost, row.mean_cost) == approx(
                (len(vectors), sq_dist.sum(), sq_dist.mean())
            )
            if "rounds" in row:
                converged = len(fit_lloyd(vectors, np.array(row.centers)).trace) == 1
                assert row.rounds == 40 or (1 <= row.rounds < 40 and converged)

    def test_init_modes(self, spark, fit_dir, tables):
        vectors = tables.raw_vectors
        rows = sorted(fitting.compare_init_modes(spark, fit_dir).collect())
        assert [row.init_mode for row in rows] == ["k-means||", "random"] and rows[
            0
        ].start_cost < rows[1].start_cost
        for row in rows:
            assert (
                len({*map(tuple, row.start_centers)} & {*map(tuple, vectors)})
                == len(row.centers)
                == 100
            )
            centers, _, sq_dist, trace = fit_lloyd(
                vectors, np.array(row.start_centers), tolerance=1e-4
            )
            start_cost = nearest(vectors, row.start_centers)[1].sum()
            assert row[1:5] == approx(
                (len(vectors), len(trace), start_cost, sq_dist.sum())
            )
            assert np.array(row.centers) == approx(centers)

    def test_entropy_sweep(self, spark, fit_dir, tables):
        rows = sweeps.sweep_label_entropy(spark, fit_dir).collect()
        assert sorted(row.k for row in rows) == list(range(60, 271, 30))
        for row in rows:
            cluster, _ = assert_converged(tables.vectors, row.centers, row.k)
            assert (row.n_rows, row.mean_entropy) == approx(
                (len(cluster), mean_entropy(cluster, tables.history))
            )

    @pytest.mark.parametrize(
        ("query", "records", "space", "k"),
        [
            (fitting.first_clustering_report, "numeric_history", "raw_vectors", 2),
            (sweeps.clustering_report, "history", "vectors", 180),
        ],
    )
    def test_label_reports(self, spark, fit_dir, tables, query, records, space, k):
        rows = query(spark, fit_dir).collect()
        centers = {row.cluster: row.center for row in rows}
        cluster, _ = assert_converged(
            getattr(tables, space), [centers[cluster_id] for cluster_id in range(k)], k
        )
        expected = Counter(
            zip(cluster, (row["label"] for row in getattr(tables, records)))
        )
        assert_same_rows(
            [row[:3] for row in rows],
            [(*pair, n_rows) for pair, n_rows in expected.items()],
        )

    @staticmethod
    def assert_cluster_table(result_df, vectors, k):
        rows = sorted(result_df.collect())
        cluster, sq_dist = assert_converged(vectors, [row.center for row in rows], k)
        expected = zip(
            range(k),
            np.bincount(cluster, minlength=k),
            np.bincount(cluster, sq_dist, k),
        )
        assert_same_rows([row[:3] for row in rows], expected)

    def test_mixed_model(self, spark, fit_dir, tables):
        self.assert_cluster_table(
            fitting.kmeans_mixed_model(spark, fit_dir), tables.vectors, 180
        )

    def test_vector_column(self, spark, fit_dir, tables):
        arrays = [
            row["embedding"] for row in tables.query("SELECT embedding FROM embeddings")
        ]
        arrays = [
            array
            for array in arrays
            if array and None not in array and np.isfinite(array).all()
        ]
        length_counts = Counter(map(len, arrays))
        n_dims = min(length_counts, key=lambda length: (-length_counts[length], length))
        vectors = np.array([array for array in arrays if len(array) == n_dims])
        self.assert_cluster_table(
            fitting.kmeans_vector_column(spark, fit_dir), vectors, 20
        )

    def test_formula(self, spark, fit_dir, tables):
        rows = fitting.kmeans_formula(spark, fit_dir).collect()
        values = {(row.cluster, row.feature): row.center_value for row in rows}
        centers = np.array(
            [
                [values[cluster, name] for name in NUMERIC_COLUMNS]
                for cluster in range(100)
            ]
        )
        sizes = np.bincount(
            assert_converged(tables.raw_vectors, centers, 100)[0], minlength=100
        )
        assert len(rows) == centers.size and all(
            row.n_rows == sizes[row.cluster] for row in rows
        )
        assert centers == approx(
            centers.clip(
                tables.raw_vectors.min(axis=0), tables.raw_vectors.max(axis=0)
            ),
            1e-12,
        )

    def test_restarts(self, spark, fit_dir, tables):
        rows = sorted(fitting.kmeans_best_of_restarts(spark, fit_dir).collect())
        costs = [
            assert_converged(tables.raw_vectors, row.centers, 100)[1].sum()
            for row in rows
        ]
        n_rows = len(tables.raw_vectors)
        expected = [
            (run, n_rows, cost, cost / n_rows, cost == min(costs))
            for run, cost in enumerate(costs, 1)
        ]
        assert_same_rows([row[:5] for row in rows], expected)
        assert len(set(costs)) == 5

    def test_restart_agreement(self, spark, fit_dir):
        rows = sweeps.restart_agreement(spark, fit_dir).collect()
        best, *others = sorted(rows, key=lambda row: row.total_cost)
        assert (best.is_best, best.adjusted_rand_index, len(others)) == (True, 1.0, 4)
        assert all(
            not row.is_best and 0 < row.adjusted_rand_index < 1 for row in others
        )

    def test_holdout_sweep(self, spark, fit_dir, tables):
        rows = sweeps.sweep_holdout_cost(spark, fit_dir).collect()
        assert sorted(row.k for row in rows) == list(range(60, 271, 30))
        for row in rows:
            assert row.training_rows + row.holdout_rows == len(tables.history)
            assert_plausible_sample(row.holdout_rows, len(tables.history), fraction=0.2)
            assert row.training_mean_cost < row.holdout_mean_cost

    def test_fit_on_sample(self, spark, fit_dir, tables):
        sample_sql = "SELECT record_id FROM conn_history WHERE ('0x' || md5('42:' || record_id)[:8])::BIGINT < 429496729.6"
        ids = {row["record_id"] for row in tables.query(sample_sql)}
        sample = tables.vectors[[row["record_id"] in ids for row in tables.history]]
        (row,) = fitting.kmeans_fit_on_sample(spark, fit_dir).collect()
        costs = (
            nearest(tables.vectors, row.centers)[1].mean(),
            assert_converged(sample, row.centers, 180)[1].mean(),
        )
        assert row[:4] == approx((len(tables.vectors), len(sample), *costs))


class TestDetectorsFromRandomStarts:
    @staticmethod
    def assert_farthest(result_df, records, encode, columns, centers):
        """Assert the result has exactly the records whose nearest-center distance is at least the 100th largest."""
        cluster, sq_dist = assert_converged(encode(records), centers, 180)
        expected = [
            (
                *(records[i][name] for name in columns),
                cluster[i],
                sq_dist[i],
                centers[cluster[i]],
            )
            for i in np.flatnonzero(sq_dist >= threshold(sq_dist))
        ]
        assert_same_rows(result_df, expected)

    def test_anomaly_flags_match_model_fitted_with_same_seed(
        self, spark, fit_dir, tables
    ):
        centers = [
            row.center
            for row in sorted(fitting.kmeans_mixed_model(spark, fit_dir).collect())
        ]
        assignments, distances = nearest(tables.vectors, centers)
        cutoff = threshold(distances)
        expected = [
            (*row.values(), cluster, sq_dist, centers[cluster])
            for row, cluster, sq_dist in zip(tables.history, assignments, distances)
            if sq_dist >= cutoff
        ]
        assert_same_rows(anomalies.detect_anomalies(spark, fit_dir), expected)

        seen_clusters, expected = set(), []
        for row, cluster, sq_dist in zip(
            tables.feed, *nearest(tables.encode(tables.feed), centers)
        ):
            center = None if cluster in seen_clusters else centers[cluster]
            expected.append(
                (row["conn_id"], cluster, sq_dist, cutoff, sq_dist >= cutoff, center)
            )
            seen_clusters.add(cluster)
        assert_same_rows(feed.saved_detector_scoring(spark, fit_dir), expected)

    def test_anomalies_in_csv(self, spark, fit_dir, tables, tmp_path):
        records = usable(tables.typed_lines)
        result_df = captures.detect_anomalies_in_csv(
            spark, fit_dir, folder=str(tmp_path)
        )
        centers = Detector.load(spark, f"{tmp_path}/detector").model.centers.vectors
        self.assert_farthest(
            result_df, records, DenseEncoder(records), FIELD_TYPES, centers
        )

    def test_anomalies_in_arbitrary_table(self, spark, fit_dir, tables):
        feature_columns = (
            anomalies.LINE_ITEM_FEATURES.numeric,
            anomalies.LINE_ITEM_FEATURES.categorical,
        )
        records = usable(tables.query("SELECT * FROM lineitem"), *feature_columns)
        result_df = anomalies.detect_anomalies_any_table(spark, fit_dir)
        same_seed_model = fit_detector(
            read_table(spark, fit_dir, "lineitem"), anomalies.LINE_ITEM_FEATURES
        ).model
        encode = DenseEncoder(records, *feature_columns)
        self.assert_farthest(
            result_df,
            records,
            encode,
            result_df.columns[:8],
            same_seed_model.centers.vectors,
        )

    def test_refitting_stream_scores_every_connection_once(
        self, spark, fit_dir, tables
    ):
        rows = streams.stream_detector_refit(spark, fit_dir).collect()
        assert_same_rows(
            [row[:2] for row in rows],
            [(row["conn_id"], row["arrived_at"].date()) for row in tables.feed],
        )
        assert all(
            row.detector_date is None
            or 0 <= (row.arrival_date - row.detector_date).days < 5
            for row in rows
        )
        assert all(row.is_flagged == (row.sq_dist >= row.threshold) for row in rows)
        days = np.array([row.arrival_date.toordinal() for row in rows])
        refit_days = {
            start
            for start in days // 5 * 5
            if ((start - 7 <= days) & (days < start)).sum() >= 10 * 180
        }
        assert {
            row.detector_date.toordinal() for row in rows if row.detector_date
        } == refit_days

    def test_study_summary(self, spark, fit_dir, tables):
        summary = {
            row[:3]: row.value
            for row in captures.full_study_run(spark, fit_dir).collect()
        }
        n_lines = len(tables.query("SELECT 1 FROM conn_lines"))
        n_complete = len(usable(tables.typed_lines))
        assert summary["load", None, "loaded_lines"] == len(tables.typed_lines)
        assert summary["load", None, "rejected_lines"] == n_lines - len(
            tables.typed_lines
        )
        assert summary["mixed_sweep", 180, "n_rows"] == n_complete
        assert summary["anomalies", 180, "flagged_records"] >= 100
        fit_counts = Counter(
            step for step, _, metric in summary if metric == "mean_cost"
        )
        sweep_fit_counts = {
            "raw_sweep": 5,
            "tuned_raw_sweep": 5,
            "scaled_sweep": 8,
            "mixed_sweep": 8,
        }
        assert fit_counts == {"first_clustering": 1, "plot": 1, **sweep_fit_counts}


def test_silhouette_scores_match_pairwise_computation(spark, fit_dir, tables):
    vectors, inverse_indices = np.unique(tables.vectors, axis=0, return_inverse=True)
    weights = np.bincount(inverse_indices)
    pairwise_sq_dist = np.array(
        [((vectors - vector) ** 2).sum(axis=1) for vector in vectors]
    )
    expected = []
    for k in (row["k"] for row in tables.query("SELECT DISTINCT k FROM center_sets")):
        cluster_ids, assignments = np.unique(
            nearest(vectors, tables.encode(tables.centers(k)))[0], return_inverse=True
        )
        is_member = assignments[:, None] == np.arange(len(cluster_ids))
        sizes, sums = weights @ is_member, pairwise_sq_dist @ (
            is_member * weights[:, None]
        )
        intra_dist = sums[is_member] / np.maximum(sizes[assignments] - 1, 1)
        inter_dist = np.where(is_member, np.inf, sums / sizes).min(axis=1)
        totals = np.bincount(
            assignments,
            weights
            * (sizes[assignments] > 1)
            * (inter_dist - intra_dist)
            / np.maximum(inter_dist, intra_dist),
        )
        expected += [
            (k, *row, totals.sum() / sizes.sum())
            for row in zip(cluster_ids, sizes, totals / sizes)
        ]
    assert_same_rows(clusters.silhouette_by_k(spark, fit_dir), expected)


def test_loads_csv_with_inferred_schema(spark, fit_dir, tables, tmp_path):
    result_df = captures.load_inferred_csv(spark, fit_dir, folder=str(tmp_path))
    dtypes = [
        row["inferred_type"]
        for row in tables.query(f"{FIELD_TYPE_COUNTS} ORDER BY field_no")
    ]
    assert result_df.dtypes == [("line_id", "bigint"), *zip(FIELD_TYPES, dtypes)]

    parsers = {"int": int, "bigint": int, "double": float, "string": str}
    expected = []
    for row in tables.query(
        "SELECT * FROM conn_lines WHERE len(string_split(line, ',')) = 42"
    ):
        fields = row["line"].removesuffix("\r").split(",")
        values = [
            parsers[dtype](field) if field else None
            for dtype, field in zip(dtypes, fields)
        ]
        expected.append((row["line_id"], *values))
    assert_same_rows(result_df, expected)
    n_rejected = CaptureTable(spark, str(tmp_path)).rejected().count()
    assert len(expected) + n_rejected == len(tables.query("SELECT 1 FROM conn_lines"))


class TestSamplesAndSketches:
    def test_random_sample(self, spark, fit_dir, tables):
        rows = collect_rows(features.sample_rows(spark, fit_dir))
        ids = {row[0] for row in rows}
        assert_plausible_sample(len(rows), len(tables.all_history))
        assert_same_rows(
            rows,
            [row.values() for row in tables.all_history if row["record_id"] in ids],
        )
        assert_same_rows(features.sample_rows(spark, fit_dir), rows)

    def test_sampled_cluster_sizes(self, spark, fit_dir, tables):
        sizes = np.bincount(
            nearest(tables.raw_vectors, RAW_ENCODER(tables.centers(100)))[0],
            minlength=100,
        )
        rows = sorted(clusters.sample_cluster_sizes(spark, fit_dir).collect())
        assert [(row.cluster, row.estimated_rows) for row in rows] == [
            (i, 100 * rows[i].n_sampled) for i in range(100)
        ]
        assert_plausible_sample(sum(row.n_sampled for row in rows), sizes.sum())
        for row, size in zip(rows, sizes):
            assert_plausible_sample(row.n_sampled, size)

    def test_distance_quantiles(self, spark, fit_dir, tables):
        distances = np.sort(
            nearest(tables.vectors, tables.encode(tables.centers(180)))[1]
        )
        rows = sorted(anomalies.approx_distance_quantiles(spark, fit_dir).collect())
        assert [(row.probability, row.n_rows) for row in rows] == [
            (p, len(distances)) for p in (0.5, 0.9, 0.99, 0.999)
        ]
        for row in rows:
            ranks = (
                np.flatnonzero(np.isclose(distances, row.distance, rtol=1e-10, atol=0))
                + 1
            )
            assert (
                np.abs(ranks - row.probability * row.n_rows).min()
                <= 1e-4 * row.n_rows + 1
            )


class TestProjections:
    @staticmethod
    def leading_axes(matrix):
        _, singular_values, axes = np.linalg.svd(matrix, full_matrices=False)
        oriented_axes = [
            axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:3]
        ]
        return (
            np.array(oriented_axes),
            singular_values[:3] ** 2 / (singular_values**2).sum(),
        )

    def test_principal_components(self, spark, fit_dir, tables):
        vectors = tables.scaled_vectors
        axes, variance_ratios = self.leading_axes(vectors - vectors.mean(axis=0))
        expected = [
            (component + 1, NUMERIC_COLUMNS[slot], loading, variance_ratios[component])
            for (component, slot), loading in np.ndenumerate(axes)
            if vectors[:, slot].any()
        ]
        assert_same_rows(plots.pca_components(spark, fit_dir), expected)

    @pytest.mark.parametrize(
        ("query", "centered"),
        [(plots.pca_projection, True), (plots.svd_projection, False)],
    )
    def test_coordinates(self, spark, fit_dir, tables, query, centered):
        vectors = tables.scaled_vectors
        axes, _ = self.leading_axes(
            vectors - vectors.mean(axis=0) if centered else vectors
        )
        expected = [
            (row["record_id"], *coords)
            for row, coords in zip(tables.numeric_history, vectors @ axes.T)
        ]
        assert_same_rows(query(spark, fit_dir), expected)

    def test_cluster_plot(self, spark, fit_dir, tables, tmp_path):
        records = {
            row["line_id"]: row for row in usable(tables.typed_lines, categorical=())
        }
        rows = plots.cluster_plot_table(spark, fit_dir, folder=str(tmp_path)).collect()
        assert_plausible_sample(len(rows), len(records))
        centers = [
            row.center
            for row in sorted(spark.read.parquet(f"{tmp_path}/centers").collect())
        ]
        assert_converged(RAW_ENCODER(list(records.values())), centers, 100)
        vectors = RAW_ENCODER([records[row.line_id] for row in rows])
        assert [(row.cluster, row.center) for row in rows] == [
            (n, centers[n]) for n in nearest(vectors, centers)[0]
        ]
        assert np.array([(row.x, row.y, row.z) for row in rows]) == approx(
            vectors @ tables.projection
        )
        assert [row.hue for row in rows] == approx(
            [row.cluster / (1 + max(r.cluster for r in rows)) for row in rows]
        )
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/sampled_sizes"),
            Counter(row.cluster for row in rows).items(),
        )
