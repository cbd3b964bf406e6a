"""Test fitted models against optimality conditions and predictions against holdout vehicles."""

from __future__ import annotations

from collections import Counter
from math import lgamma, log

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_rows, data_dir, collect_sorted_rows, run_sql, store
from wreckoner.errors import InputError
from wreckoner.plans.models import logistic, queries, ratings, zip_codes
from wreckoner.sources.scratch import materialize

NON_NULL_KEY_FILTER = "crash_id IS NOT NULL AND unit_nbr IS NOT NULL"
FACTORS_EXPR = "concat(contrib_factr_1_id, '|', contrib_factr_2_id)"
ZIP_COUNTS_SQL = f"""
    SELECT drvr_zip, count(*) AS n, count_if(alcohol)::BIGINT, count_if(speed)::BIGINT,
        count_if(insured)::BIGINT
    FROM (
        SELECT drvr_zip, bool_or({FACTORS_EXPR} LIKE '%ALCOHOL%') AS alcohol,
            bool_or({FACTORS_EXPR} LIKE '%SPEED%') AS speed,
            bool_or(fin_resp_type_id LIKE '%INSURANCE%') IS TRUE AS insured
        FROM persons JOIN units USING (crash_id, unit_nbr)
        WHERE regexp_full_match(drvr_zip, '[0-9]{{5}}')
        GROUP BY drvr_zip, crash_id, unit_nbr
    )
    GROUP BY drvr_zip"""


@pytest.fixture(params=["supplied", "awkward", "empty"])
def folder(request, awkward_dir, empty_dir) -> str:
    folders = {
        "supplied": data_dir("sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    return folders[request.param]


def test_penalised_loss_gradient_is_zero_at_fitted_odds_ratios(spark, folder):
    sql = f"""
        SELECT true AS intercept, bool_or({FACTORS_EXPR} LIKE '%ALCOHOL%') AS alcohol,
            bool_or({FACTORS_EXPR} LIKE '%SPEED%') AS speed,
            bool_or(veh_body_styl_id LIKE '%MOTORCYCLE%') IS TRUE AS motorcycle,
            bool_or(hour(crash_ts) IN (22, 23, 0, 1, 2, 3, 4)) IS TRUE AS night,
            bool_or(veh_mod_year < 2005) IS TRUE AS old_vehicle,
            bool_or(death_cnt > 0) IS TRUE AS fatal
        FROM units WHERE {NON_NULL_KEY_FILTER} GROUP BY crash_id, unit_nbr"""
    features = run_sql(folder, sql).to_pandas().astype(float)
    labels = features.pop("fatal")
    fitted = queries.fatality_odds_ratios(spark, folder).toPandas().set_index("term")
    assert fitted.vehicle_count.to_dict() == features.sum().to_dict()

    coefficients = np.log(fitted.odds_ratio)
    probabilities = 1 / (1 + np.exp(-(features @ coefficients)))
    assert (features.T @ (probabilities - labels) + coefficients).abs().max() < 1e-8


def test_penalised_likelihood_gradient_is_zero_at_fitted_make_strengths(spark, folder):
    sql = f"""
        WITH vehicles AS (
            SELECT crash_id, min(veh_make_id) FILTER (veh_make_id NOT IN ('NA', 'UNKNOWN')) AS make,
                max(if(veh_dmag_scl_1_id = 'NO DAMAGE', 0, try_cast(
                    regexp_extract(veh_dmag_scl_1_id, '^DAMAGED ([0-9][0-9]?)( |$)', 1) AS INTEGER
                ))) AS level
            FROM units WHERE {NON_NULL_KEY_FILTER} GROUP BY crash_id, unit_nbr
            QUALIFY count(*) OVER (PARTITION BY crash_id) = 2
        )
        SELECT a.make, b.make FROM vehicles AS a JOIN vehicles AS b USING (crash_id)
        WHERE a.level < b.level AND a.make <> b.make"""
    comparisons = collect_sorted_rows(run_sql(folder, sql))
    wins = Counter(winner for winner, _ in comparisons)
    totals = Counter(make for pair in comparisons for make in pair)
    fitted = collect_sorted_rows(queries.make_damage_strength(spark, folder))
    assert {row[:3] for row in fitted} == {
        (make, n, wins[make]) for make, n in totals.items()
    }

    strength = {row[0]: row[3] for row in fitted}
    gradient = {make: -log(value) for make, value in strength.items()}
    for winner, loser in comparisons:
        residual = strength[loser] / (strength[winner] + strength[loser])
        gradient[winner] += residual
        gradient[loser] -= residual
    assert all(abs(value) < 1e-8 for value in gradient.values())


def test_fit_ratings_converges_for_thousands_of_players(spark):
    rng = np.random.default_rng(0)
    winner, loser = (2_500 * rng.random((2, 20_000)) ** [[2], [1]]).astype(int)
    results = pd.DataFrame(
        {"winner": winner, "loser": loser, "contests": 1 + winner % 7}
    )
    disconnected_pair = pd.DataFrame(
        {"winner": [2_500], "loser": [2_501], "contests": [5_000]}
    )
    results = pd.concat([results.query("winner != loser"), disconnected_pair])
    fitted = ratings.fit_ratings(
        materialize(spark.createDataFrame(results), "contests")
    )
    rating = fitted.toPandas().set_index("player").rating
    assert len(rating) > 2_400

    rating_diff = rating[results.winner].to_numpy() - rating[results.loser].to_numpy()
    resid = results.contests / (1 + np.exp(rating_diff))
    gradient = np.bincount(results.winner, resid, 2_502) - np.bincount(
        results.loser, resid, 2_502
    )
    assert np.abs(gradient[rating.index] - rating).max() < 1e-8


def test_newton_converges_on_a_trillion_single_class_samples():
    [coefficient] = logistic.fit_ridge_logistic(
        np.ones((1, 1)), np.array([1e12]), np.zeros(1)
    )
    assert 1e12 / (1 + np.exp(-coefficient)) == pytest.approx(-coefficient)


def test_prior_strength_maximises_likelihood(spark, folder):
    counts = [row[:3] for row in collect_sorted_rows(run_sql(folder, ZIP_COUNTS_SQL))]
    result = queries.alcohol_zip_hotspots(spark, folder).toArrow()
    assert result.num_rows == len(counts)
    if not counts:
        return
    mean = sum(k for _, _, k in counts) / sum(n for _, n, _ in counts)
    best = result["prior_strength"][0].as_py()
    assert_rows(
        result, [(z, n, k, best, (k + mean * best) / (n + best)) for z, n, k in counts]
    )

    def log_likelihood(strength: float) -> float:
        def log_beta(a: float, b: float) -> float:
            return lgamma(a) + lgamma(b) - lgamma(a + b)

        a, b = mean * strength, (1 - mean) * strength
        return sum(log_beta(a + k, b + n - k) - log_beta(a, b) for _, n, k in counts)

    candidates = np.clip(
        [*np.geomspace(1, 10_000, 60), best * 0.9999, best * 1.0001], 1, 10_000
    )
    assert max(map(log_likelihood, candidates)) <= log_likelihood(best) + 1e-9


@pytest.mark.parametrize(
    ("trials", "hits", "strength"),
    [
        ([5, 3], [0, 0], 10_000),
        ([1, 1], [0, 1], 10_000),
        ([8, 8], [4, 4], 10_000),
        ([9, 9], [0, 9], 1),
    ],
)
def test_prior_strength_is_clamped_to_bounds(trials, hits, strength):
    fitted = zip_codes.fit_beta_prior(
        np.array(trials, float), np.array(hits, float), np.ones(2)
    )
    assert fitted[1] == strength


def test_zip_segments_have_correct_shares_and_converged_clusters(spark, folder):
    result = queries.zip_risk_segments(spark, folder).toArrow()
    counts = collect_sorted_rows(run_sql(folder, ZIP_COUNTS_SQL + " HAVING n >= 20"))
    expected = [
        (code, n, *(k / n for k in flag_counts)) for code, n, *flag_counts in counts
    ]
    assert_rows(result.drop_columns("segment"), expected)
    if not counts:
        return

    zips = result.to_pandas()
    shares = zips[["alcohol_share", "speed_share", "insured_share"]]
    centroids = shares.groupby(zips.segment).mean()
    distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == zips.segment).mean() >= 0.99
    assert (
        distances.min(axis=1).sum()
        <= 0.4 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    )


def test_fewer_zip_codes_than_segments(spark, tmp_path):
    keys = [{"crash_id": n, "unit_nbr": 1} for n in range(40)]
    persons = [{**key, "drvr_zip": f"0000{key['crash_id'] % 2}"} for key in keys]
    result = queries.zip_risk_segments(
        spark, store(tmp_path, units=keys, persons=persons)
    )
    assert_rows(result, [(code, 20, 0.0, 0.0, 0.0, 0) for code in ("00000", "00001")])


def test_injury_risk_meets_holdout_metrics_and_saved_model_reproduces_scores(
    spark, tmp_path
):
    folder = data_dir("sf0.01")
    scored = queries.injury_risk_model(spark, folder, output=str(tmp_path)).toArrow()
    holdout: pd.DataFrame = scored.to_pandas().query("held_out")
    n_pos = holdout.hurt.sum()
    n_neg = (~holdout.hurt).sum()
    auc = (holdout.risk.rank()[holdout.hurt].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )
    assert auc >= 0.7
    assert abs(holdout.risk.mean() - holdout.hurt.mean()) <= 0.03

    reloaded = queries.injury_risk_model(
        spark, folder, model=f"{tmp_path}/injury_risk_model"
    )
    assert_rows(reloaded, collect_sorted_rows(scored))
    with pytest.raises(InputError, match="already saved"):
        queries.injury_risk_model(spark, folder, output=str(tmp_path))


def modify_holdout_rows(dataset: dict, **changes) -> list[dict]:
    return [
        (
            {**row, **changes}
            if row["crash_id"] is not None and row["crash_id"] % 5 == 0
            else row
        )
        for row in dataset["units"]
    ]


def test_injury_risk_scores_every_vehicle_without_holdout_leakage(
    spark, awkward, awkward_dir, tmp_path
):
    scored = queries.injury_risk_model(spark, awkward_dir).toArrow()
    sql = f"""SELECT crash_id, unit_nbr, bool_or(death_cnt > 0 OR tot_injry_cnt > 0) IS TRUE,
                  crash_id % 5 = 0 FROM units WHERE {NON_NULL_KEY_FILTER} GROUP BY 1, 2"""
    assert_rows(
        scored.drop_columns("risk"), collect_sorted_rows(run_sql(awkward_dir, sql))
    )
    assert all(0 <= risk <= 1 for risk in scored["risk"].to_pylist())

    modified_dir = store(
        tmp_path, units=modify_holdout_rows(awkward, death_cnt=3, tot_injry_cnt=0)
    )
    rerun = queries.injury_risk_model(spark, modified_dir)
    assert_rows(rerun.drop("hurt"), collect_sorted_rows(scored.drop_columns("hurt")))


def test_predictions_with_empty_training_set(spark, tmp_path, empty_dir):
    folder = store(
        tmp_path, units=[{"crash_id": 5, "unit_nbr": 1, "veh_body_styl_id": "VAN"}]
    )
    assert_rows(queries.injury_risk_model(spark, folder), [(5, 1, False, True, 0.5)])
    assert_rows(
        queries.body_style_imputation(spark, folder), [(5, 1, "VAN", True, None)]
    )
    assert_rows(queries.injury_risk_model(spark, empty_dir), [])


def test_body_style_imputation_meets_holdout_accuracy(spark):
    vehicles = queries.body_style_imputation(spark, data_dir("sf0.01")).toPandas()
    holdout = vehicles[vehicles.held_out & vehicles.known_style.notna()]
    assert (holdout.known_style == holdout.predicted_style).mean() >= 0.72


def test_body_style_imputation_predicts_training_labels_without_holdout_leakage(
    spark, as_if_large, awkward, awkward_dir, tmp_path
):
    vehicles = collect_sorted_rows(queries.body_style_imputation(spark, awkward_dir))
    training_labels = {
        label for _, _, label, held_out, _ in vehicles if not held_out
    } - {None}
    assert {predicted for *_, predicted in vehicles} <= training_labels

    modified_dir = store(
        tmp_path, units=modify_holdout_rows(awkward, veh_body_styl_id="BLIMP")
    )
    rerun = queries.body_style_imputation(spark, modified_dir).drop(
        "known_style", "held_out"
    )
    assert_rows(
        rerun, [(crash, unit, predicted) for crash, unit, _, _, predicted in vehicles]
    )
