"""Tests for model accuracy on holdout data and agreement with reference formulas."""

import math
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from functools import partial

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F

from curbstone.catalog import get_package_queries
from curbstone.cleaning.prepare import prepare, read_prepared
from curbstone.models import (
    classifiers,
    clusters,
    evaluation,
    features,
    queries,
    tuning,
)
from curbstone.models.examples import Examples, select_usable_tickets, with_folds
from curbstone.models.features import PREDICTORS
from curbstone.operators.stacking import create_small_table
from curbstone.statements import has_statement, load_statement
from tests.support import (
    run_sql,
    assert_same_rows,
    make_delivery,
    connect_duckdb,
    make_df,
    ticket,
    tuples,
    write_tables,
)

# Minimum accuracy gain over the majority-class baseline (always predicting the most frequent county).
ACCURACY_MARGINS = {
    "random_forest": 0.1,
    "decision_tree": 0.35,
    "naive_bayes": 0.0,
    "one_vs_rest": 0.35,
}

# For tests of pipeline logic, where the accuracy of the boosted trees does not matter.
FAST_CANDIDATES = {
    **classifiers.CANDIDATES,
    "one_vs_rest": partial(classifiers.one_vs_rest, steps=2, max_depth=2),
}

ACCURACY_CHECKED_QUERIES = (
    "compare_models",
    "combined_predictions",
    "model_confusion",
    "next_year_backtest",
    "one_vs_rest_county",
    "boosted_trees_binary",
    "predictor_ablation",
    "tune_tree_depth",
    "random_forest_county",
    "forest_feature_importance",
    "score_new_tickets",
    "street_hour_clusters",
)


def model_input(data_dir):
    return (
        connect_duckdb(data_dir).sql(load_statement("models", "model_input")).fetchall()
    )


def check_train_test_split(rows, data_dir):
    """Assert that the rows match the model input, then return the training rows and test rows."""
    assert_same_rows([row[:8] for row in rows], model_input(data_dir))
    test_rows = [row for row in rows if row.is_test]
    assert abs(len(test_rows) - len(rows) / 5) <= 2 * math.sqrt(len(rows))
    return [row for row in rows if not row.is_test], test_rows


def accuracy_over_baseline(test_rows, prediction_col):
    """Return accuracy minus the majority-class baseline."""
    num_correct = sum(row[prediction_col] == row.target for row in test_rows)
    return (num_correct - max(Counter(row.target for row in test_rows).values())) / len(
        test_rows
    )


def make_examples(spark, tickets):
    return Examples.of(
        select_usable_tickets(prepare(make_df(spark, "tickets", tickets)))
    )


@pytest.fixture(scope="module")
def small_examples(spark, small_dir):
    return Examples.of(select_usable_tickets(read_prepared(spark, small_dir)))


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_split_ratio_holds_within_groups_and_among_duplicates(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    train_rows, test_rows = check_train_test_split(
        queries.train_test_split(spark, data_dir).collect(), data_dir
    )
    for column in ("target", "day_of_week"):
        test_counts = Counter(row[column] for row in test_rows)
        for value, n in Counter(row[column] for row in train_rows + test_rows).items():
            assert abs(test_counts[value] - n / 5) <= 2 * math.sqrt(n) + 1


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory):
    tickets = [ticket(issuing_agency=f"A{i}") for i in range(10_050)]
    tickets += [ticket(issuing_agency="it's \\", violation_county="Q")] * 300
    feed = [
        make_delivery(1, issuing_agency="A77"),
        make_delivery(2, issuing_agency="unseen"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("agencies"), tickets=tickets, ticket_feed=feed
    )


class TestManyLevels:
    @pytest.mark.parametrize("name", ["encode_new_tickets", "naive_bayes_weights"])
    def test_every_agency_has_a_feature_index(self, spark, wide_dir, name):
        expected = (
            connect_duckdb(wide_dir).sql(load_statement("models", name)).fetchall()
        )
        assert_same_rows(
            tuples(get_package_queries("models")[name](spark, wide_dir)), expected
        )

    def test_tree_splits_on_predictive_agency_and_emits_valid_sql_rules(
        self, spark, wide_dir
    ):
        leaves = queries.decision_tree_rules(spark, wide_dir).collect()
        assert {leaf.county: leaf.correct for leaf in leaves} == {"K": 10_050, "Q": 300}
        for leaf in leaves:
            assert (
                read_prepared(spark, wide_dir).where(leaf.leaf_rule).count() == leaf.n
            )
            assert run_sql(
                wide_dir, f"SELECT count(*) FROM usable WHERE {leaf.leaf_rule}"
            ) == [(leaf.n,)]

    def test_label_indexing_handles_high_cardinality(
        self, spark, tmp_path, nothing_fits
    ):
        data_dir = write_tables(
            tmp_path,
            tickets=[ticket(violation_county=f"C{i % 10_050}") for i in range(11_000)],
        )
        assert_same_rows(
            tuples(queries.model_input(spark, data_dir)), model_input(data_dir)
        )


def test_random_forest_samples_tickets_rather_than_aggregated_rows(spark, tmp_path):
    counties, tickets = ["K", "Q", "B", "R", "NY"], []
    for precinct, county in enumerate(counties):
        tickets += [ticket(issuer_precinct=precinct, violation_county=county)] * 1900
        tickets += [
            ticket(issuer_precinct=precinct, violation_county=counties[precinct - 1])
        ] * 100
    test_rows = (
        queries.random_forest_county(spark, write_tables(tmp_path, tickets=tickets))
        .where("is_test")
        .collect()
    )
    assert sum(row.prediction == row.target for row in test_rows) >= 0.9 * len(
        test_rows
    )


@pytest.fixture(scope="module", params=["medium_dir", "learnable_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def fitted(spark, data_dir):
    """Return a result lookup for the accuracy-checked queries. They run concurrently because each leaves cores idle."""

    def run_query(name):
        return get_package_queries("models")[name](spark, data_dir).collect()

    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(run_query, name) for name in ACCURACY_CHECKED_QUERIES
        }
    return lambda name: futures[name].result()


def test_all_models_beat_baseline(fitted, data_dir):
    rows = fitted("compare_models")
    assert [row.model for row in rows] == list(ACCURACY_MARGINS)
    for row in rows:
        assert row.input_rows == len(model_input(data_dir))
        assert abs(row.test_rows - row.input_rows / 5) <= 2 * math.sqrt(row.input_rows)
        assert row.accuracy - row.baseline >= ACCURACY_MARGINS[row.model]


def test_confusion_matrix_accuracy_beats_baseline(fitted):
    for model, margin in ACCURACY_MARGINS.items():
        true_counts, num_correct = Counter(), 0
        for cell in fitted("model_confusion"):
            if cell.model == model:
                true_counts[cell.county] += cell.n
                num_correct += cell.n * (cell.county == cell.predicted_county)
        assert num_correct - max(true_counts.values()) >= margin * true_counts.total()


def test_combined_predictions_align_with_input_rows(fitted, data_dir):
    train_rows, test_rows = check_train_test_split(
        fitted("combined_predictions"), data_dir
    )
    for model, margin in ACCURACY_MARGINS.items():
        assert all(row[model] is None for row in train_rows)
        assert accuracy_over_baseline(test_rows, model) >= margin


def test_naive_bayes_matches_reference_formula_on_edge_cases(
    spark, awkward_dir, nothing_fits
):
    split_df = queries.train_test_split(spark, awkward_dir)
    train_rows, test_rows = check_train_test_split(
        evaluation.score_holdout(split_df, classifiers.naive_bayes).collect(),
        awkward_dir,
    )

    def get_feature_counts(row):
        numeric_counts = {name: max(row[name], 0) for name in features.NUMERIC}
        return {
            **numeric_counts,
            **{(name, row[name]): 1 for name in features.CATEGORICAL},
        }

    feature_sums = defaultdict(Counter)
    class_counts = Counter(row.target for row in train_rows)
    for row in train_rows:
        feature_sums[row.target].update(get_feature_counts(row))
    vocabulary = {
        feature for class_sums in feature_sums.values() for feature in class_sums
    }
    for row in test_rows:
        for target, class_count in class_counts.items():
            total = feature_sums[target].total() + len(vocabulary)
            counts = {
                feature: n
                for feature, n in get_feature_counts(row).items()
                if feature in vocabulary
            }
            log_likelihood = sum(
                n * math.log((feature_sums[target][feature] + 1) / total)
                for feature, n in counts.items()
            )
            log_prior = math.log(
                (class_count + 1) / (len(train_rows) + len(class_counts))
            )
            assert row.scores[target] == pytest.approx(log_prior + log_likelihood)
        assert row.scores[row.prediction] == max(row.scores)


def test_random_forest_returns_probability_per_county(fitted, data_dir):
    train_rows, test_rows = check_train_test_split(
        fitted("random_forest_county"), data_dir
    )
    num_counties = len({row.target for row in train_rows + test_rows})
    assert all(
        row.prediction is None and row.probabilities is None for row in train_rows
    )
    for row in test_rows:
        assert len(row.probabilities) == num_counties and sum(
            row.probabilities
        ) == pytest.approx(1)
        assert row.probabilities[row.prediction] == max(row.probabilities)
    assert (
        accuracy_over_baseline(test_rows, "prediction")
        >= ACCURACY_MARGINS["random_forest"]
    )


def test_one_vs_rest_predicts_highest_scoring_class(fitted, data_dir):
    train_rows, test_rows = check_train_test_split(
        fitted("one_vs_rest_county"), data_dir
    )
    assert {len(row.scores) for row in test_rows} == {
        max(row.target for row in train_rows) + 1
    }
    assert all(row.scores[row.prediction] == max(row.scores) for row in test_rows)
    assert (
        accuracy_over_baseline(test_rows, "prediction")
        >= ACCURACY_MARGINS["one_vs_rest"]
    )


def test_boosted_trees_separate_majority_class(fitted, data_dir):
    train_rows, test_rows = check_train_test_split(
        fitted("boosted_trees_binary"), data_dir
    )
    assert all(row.label == (row.target == 0) for row in train_rows + test_rows)
    assert all(row.prediction == (row.score > 0.5) for row in test_rows)
    neg_scores, pos_scores = (
        np.array([row.score for row in test_rows if row.label == label])
        for label in (0, 1)
    )
    assert (pos_scores[:, None] > neg_scores).mean() >= 0.9


def test_confusion_matrices_are_complete(spark, awkward_dir):
    cells = evaluation.compute_confusion_matrices(
        select_usable_tickets(read_prepared(spark, awkward_dir)), FAST_CANDIDATES
    ).collect()
    counties = {row[6] for row in model_input(awkward_dir)}
    assert (
        len(cells)
        == len({cell[:3] for cell in cells})
        == len(FAST_CANDIDATES) * len(counties) ** 2
    )
    true_counts, pred_counts = Counter(), Counter()
    for cell in cells:
        true_counts[cell.model, cell.county] += cell.n
        pred_counts[cell.model, cell.predicted_county] += cell.n
    for cell in cells:
        true_total = true_counts[cell.model, cell.county]
        pred_total = pred_counts[cell.model, cell.predicted_county]
        assert true_total == true_counts["naive_bayes", cell.county]
        assert cell.share_of_true == (cell.n / true_total if true_total else None)
        assert cell.share_of_predicted == (cell.n / pred_total if pred_total else None)


def test_models_beat_baseline_in_next_year_backtest(spark, fitted, data_dir):
    split_sizes_df = select_usable_tickets(read_prepared(spark, data_dir), "year").agg(
        F.count_if(F.col("year") < 2022), F.count_if(F.col("year") == 2022)
    )
    for row in fitted("next_year_backtest"):
        assert [(row.train_rows, row.test_rows)] == tuples(split_sizes_df)
        assert row.accuracy - row.baseline >= ACCURACY_MARGINS[row.model]


def test_county_unseen_in_training_is_always_misclassified(spark):
    tickets = [ticket(violation_county="Q")] * 2 + [
        ticket(issue_date="1/1/2022", violation_county="Q")
    ]
    tickets += [
        ticket(issue_date="1/1/2022", violation_county="K", issuing_agency="new")
    ] * 4
    result = evaluation.backtest(
        prepare(make_df(spark, "tickets", tickets)), 2022, FAST_CANDIDATES
    )
    assert tuples(result) == [(model, 2, 5, 0.8, 0.2) for model in FAST_CANDIDATES]


def test_backtest_without_training_rows_returns_null_metrics(spark):
    result = evaluation.backtest(
        prepare(make_df(spark, "tickets", [ticket(issue_date="1/1/2022")])), 2022
    )
    assert tuples(result) == [(model, 0, 1, None, None) for model in ACCURACY_MARGINS]


def test_ablating_precinct_causes_largest_accuracy_drop(fitted):
    rows = {row.left_out: row for row in fitted("predictor_ablation")}
    assert set(rows) == {"none", *PREDICTORS} and rows["none"].accuracy >= 0.7
    assert all(
        row.accuracy_drop == rows["none"].accuracy - row.accuracy
        for row in rows.values()
    )
    assert (
        rows["issuer_precinct"].accuracy_drop
        == max(row.accuracy_drop for row in rows.values())
        >= 0.25
    )


def test_cross_validation_selects_best_depth(fitted):
    rows = fitted("tune_tree_depth")
    assert [row.max_depth for row in rows] == [1, 3, 5, 7, 9]
    assert all(
        row.accuracy == pytest.approx(sum(row.fold_accuracy) / 3) for row in rows
    )
    [chosen] = [row for row in rows if row.chosen]
    assert chosen.accuracy == max(row.accuracy for row in rows) >= 0.75
    assert rows[0].accuracy == min(row.accuracy for row in rows)


def test_truncated_tree_matches_accuracy_of_tree_trained_to_same_depth(
    spark, awkward_dir
):
    usable_df = select_usable_tickets(read_prepared(spark, awkward_dir))
    examples = Examples.of(with_folds(usable_df, 2), "fold")
    train_set = examples.where(F.col("fold") == 1).for_training()
    for row in tuning.cross_validate_depth(
        usable_df, depths=[1, 2, 4, 8], folds=2
    ).collect():
        groups = (
            classifiers.decision_tree(train_set, row.max_depth)
            .score(examples.cells.where("fold = 0"))
            .collect()
        )
        num_correct = sum(
            group.n for group in groups if group.prediction == group.target
        )
        assert row.fold_accuracy[0] == num_correct / sum(group.n for group in groups)
        assert row.input_rows == len(model_input(awkward_dir))


def test_random_forest_feature_importances_sum_to_one(fitted, data_dir):
    rows = {row.predictor: row for row in fitted("forest_feature_importance")}
    num_agencies = len({row[4] for row in model_input(data_dir)})
    assert [rows[name].slots for name in PREDICTORS] == [7, 1, 1, num_agencies, 1]
    assert sum(row.importance for row in rows.values()) == pytest.approx(1)
    assert rows["issuer_precinct"].importance > max(
        rows["day_of_week"].importance, rows["violation_hour"].importance
    )


@pytest.mark.parametrize("folder, margin", [("medium_dir", 0.4), ("awkward_dir", 0)])
def test_tree_rules_partition_tickets_and_match_leaf_counts(
    spark, request, folder, margin
):
    data_dir = request.getfixturevalue(folder)
    leaves = queries.decision_tree_rules(spark, data_dir).collect()
    rows = run_sql(
        data_dir,
        f"SELECT county, [{', '.join(leaf.leaf_rule for leaf in leaves)}] FROM usable",
    )
    assert len(leaves) <= 32 and all(sum(rule_matches) == 1 for _, rule_matches in rows)
    for index, leaf in enumerate(leaves):
        county_counts = Counter(
            county for county, rule_matches in rows if rule_matches[index]
        )
        assert leaf.n == county_counts.total() and leaf.correct == county_counts[
            leaf.county
        ] == max(county_counts.values())
    majority_count = max(Counter(county for county, _ in rows).values())
    assert sum(leaf.correct for leaf in leaves) - majority_count >= margin * len(rows)


def test_saved_tree_scores_new_tickets(fitted, data_dir):
    rows = fitted("score_new_tickets")
    not_null_predicate = " AND ".join(f"{name} IS NOT NULL" for name in PREDICTORS)
    expected = run_sql(
        data_dir,
        f"SELECT delivery_id, summons_number, county, {not_null_predicate} FROM deliveries",
    )
    assert_same_rows(
        [(*row[:3], row.predicted_county is not None) for row in rows], expected
    )
    eval_rows = [row for row in rows if row.county and row.predicted_county]
    num_correct = sum(row.county == row.predicted_county for row in eval_rows)
    assert num_correct - max(
        Counter(row.county for row in eval_rows).values()
    ) >= ACCURACY_MARGINS["decision_tree"] * len(eval_rows)


@pytest.mark.parametrize("name", FAST_CANDIDATES)
def test_saved_classifier_matches_mllib_predictions(
    spark, small_examples, tmp_path, name
):
    classifier = FAST_CANDIDATES[name](small_examples.for_training())
    classifier.save(spark, str(tmp_path))
    scored_df = classifiers.predict_all(
        {"ours": classifiers.Classifier.load(spark, str(tmp_path))},
        small_examples.cells,
    )
    comparison_df = classifier.model.transform(
        classifier.encoding.with_vector(scored_df)
    )
    assert all(
        row.ours == row.prediction
        for row in comparison_df.select("ours", "prediction").collect()
    )


def test_weighted_and_expanded_rows_produce_same_tree(spark):
    group_sizes = {
        (1, "K"): 9,
        (1, "Q"): 2,
        (2, "K"): 1,
        (2, "Q"): 5,
        (3, "K"): 4,
        (3, "B"): 7,
        (4, "Q"): 1,
    }
    tickets = [
        ticket(issuer_precinct=precinct, violation_county=county)
        for precinct, county in Counter(group_sizes).elements()
    ]
    train_set = make_examples(spark, tickets).for_training()
    expanded_df = train_set.cells.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("weight").cast("int")))
    )
    trees = classifiers.decision_tree(train_set).model, DecisionTreeClassifier().fit(
        expanded_df
    )
    assert train_set.cells.count() == len(group_sizes)
    assert len({tree.toDebugString.partition("\n")[2] for tree in trees}) == 1


def test_score_ties_resolve_to_lowest_label_index(spark):
    examples = make_examples(
        spark, [ticket(violation_county=county) for county in "GHIJKLM"]
    )
    predictions_df = classifiers.naive_bayes(examples.for_training()).predict_county(
        examples.cells
    )
    assert {row.predicted_county for row in predictions_df.collect()} == {"G"}


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in get_package_queries("models")
        if not has_statement("models", name)
    ],
)
def test_model_queries_handle_empty_input(spark, empty_dir, name):
    rows = get_package_queries("models")[name](spark, empty_dir).collect()
    assert all(row.asDict().get("accuracy") is None for row in rows)


@pytest.mark.parametrize(
    "days_off", [["2020-07-04", "2021-12-25", "2022-07-04"], ["2022-07-04"]]
)
def test_forecast_recovers_weekday_month_and_holiday_effects(spark, tmp_path, days_off):
    def get_seasonal_count(day):
        return (day.weekday() == 0) + 2 * (day.month == 3)

    days = [date(2020, 1, 1) + timedelta(i) for i in range(731)]
    daily_counts = Counter(
        {day: get_seasonal_count(day) + 5 * (str(day) in days_off) for day in days}
    )
    tickets = [ticket(issue_date=f"{day:%m/%d/%Y}") for day in daily_counts.elements()]
    tickets += [ticket(issue_date="1/1/2022", violation_county="Q")] * 2
    data_dir = write_tables(
        tmp_path,
        tickets=tickets,
        holidays=[{"public_holiday": day} for day in days_off],
    )
    rows = queries.forecast_daily_tickets(spark, data_dir).collect()
    assert len(rows) == 2 * 365
    for row in rows:
        assert row.is_holiday == (row.issue_date == date(2022, 7, 4))
        expected = (
            get_seasonal_count(row.issue_date)
            + 5 * (row.is_holiday and len(days_off) > 1)
            if row.county == "K"
            else 0
        )
        assert (row.forecast, row.train_rmse) == pytest.approx((expected, 0), abs=1e-9)
        assert row.county == "K" or row.test_rmse == pytest.approx(math.sqrt(4 / 365))


class TestStreetClusters:
    def test_streets_are_assigned_to_nearest_centroid(self, fitted, data_dir):
        rows = fitted("street_hour_clusters")
        street_hours = run_sql(
            data_dir,
            """SELECT street_name, list(violation_hour) FROM prepared
               WHERE street_name IS NOT NULL AND violation_hour IS NOT NULL GROUP BY ALL HAVING count(*) >= 10""",
        )
        expected = [
            (name, len(hours), [hours.count(hour) / len(hours) for hour in range(24)])
            for name, hours in street_hours
        ]
        assert_same_rows([row[:3] for row in rows], expected)

        profiles = np.array([row.shares for row in rows])
        labels = np.array([row.cluster for row in rows])
        centroids = np.array(
            [profiles[labels == cluster].mean(axis=0) for cluster in range(4)]
        )
        sq_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
        assigned_sq_distances = sq_distances[np.arange(len(rows)), labels]
        np.testing.assert_allclose(
            [row.distance for row in rows], assigned_sq_distances, atol=1e-12
        )
        assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.98
        assert (
            assigned_sq_distances.sum()
            <= 0.85 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
        )

    @pytest.mark.parametrize("distinct", [1, 3, 4])
    def test_up_to_k_distinct_profiles_form_separate_clusters(self, spark, distinct):
        peak_hours = [0] * 200 + list(range(distinct))
        rows = [
            ([float(hour == peak_hour) for hour in range(24)],)
            for peak_hour in peak_hours
        ]
        clustered = clusters.cluster_profiles(
            create_small_table(spark, rows, "shares array<double>")
        ).collect()
        assert {(row.cluster, row.distance) for row in clustered} == {
            (cluster, 0.0) for cluster in range(distinct)
        }
