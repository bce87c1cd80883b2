"""Test models against holdout data, brute-force results and known synthetic effects."""

import math
import random
from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.fixtures import sample_data_dir
from tests.support import (
    assert_rows_equal,
    edge_case_sales,
    connect_duckdb,
    make_df,
    sale,
    write_data_folder,
)
from tillroll.cli import named_queries
from tillroll.models import forecasts, queries
from tillroll.models.actions import recommend_actions
from tillroll.models.features import filter_sales_before
from tillroll.models.lapse import lapse_predictions
from tillroll.models.look_alikes import find_similar_customers
from tillroll.models.prices import estimate_product_values
from tillroll.models.promotion_effects import estimate_promotion_effects
from tillroll.models.propensity import promo_propensity
from tillroll.models.recommender import recommend_products
from tillroll.schema import CATALOG_SCHEMA
from tillroll.sources.datasets import read_sales

MODELS = {
    name: run
    for name, run in named_queries().items()
    if run.__module__ == queries.__name__
}


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def folder(request) -> str:
    return sample_data_dir(request.param)


def read_sales_pdf(folder: str) -> pd.DataFrame:
    return connect_duckdb(folder).sql("FROM pos_transactions").df()


def to_line_items(sales: pd.DataFrame) -> pd.DataFrame:
    line_items = sales.assign(product_name=sales["product"].str.split(", ")).explode(
        "product_name"
    )
    return line_items[line_items.product_name != ""].reset_index(names="basket")


def product_crosstab(line_items: pd.DataFrame, index_col: str) -> pd.DataFrame:
    return line_items.groupby([index_col, "product_name"]).size().unstack(fill_value=0)


@pytest.mark.parametrize("block_size", [32, 1024])
def test_similar_customers_have_exact_scores_and_near_optimal_matches(
    spark, data_dir, block_size
):
    purchases = (
        product_crosstab(to_line_items(read_sales_pdf(data_dir)), "customer_name") > 0
    )
    purchases = purchases[purchases.sum(axis=1) >= 5].astype(float)
    intersections = purchases.to_numpy() @ purchases.to_numpy().T
    sizes = purchases.to_numpy().sum(axis=1)
    jaccard = intersections / (sizes[:, None] + sizes - intersections)
    np.fill_diagonal(jaccard, -1)

    result = find_similar_customers(
        read_sales(spark, data_dir), block_size=block_size
    ).toPandas()
    assert sorted(result.customer_name) == list(purchases.index)
    pairs = tuple(
        map(purchases.index.get_indexer, (result.customer_name, result.similar_name))
    )
    assert list(result.similarity) == list(jaccard[pairs])
    assert result.similarity.sum() >= 0.9 * jaccard.max(axis=1).sum()


def test_identical_and_disjoint_customers_are_all_matched(spark):
    identical_sales = [
        sale(customer_name=f"Guest {n}", product="a, b, c, d, e") for n in range(3000)
    ]
    disjoint_sale = sale(customer_name="Stranger", product="v, w, x, y, z")
    result = find_similar_customers(
        make_df(spark, [*identical_sales, disjoint_sale])
    ).toPandas()
    assert (result.customer_name != result.similar_name).all()
    assert sorted(result.similarity) == [0] + [1] * 3000
    assert find_similar_customers(make_df(spark, [disjoint_sale, sale()])).isEmpty()


def test_customer_clusters_explain_sufficient_variance(spark, folder):
    result = queries.customer_clusters(spark, folder).toPandas()
    expected = connect_duckdb(folder).sql("""
        SELECT customer_name, greatest(DATE '2025-07-21' - max(txn_ts)::DATE, 0), count(*),
               avg(total_items), avg((promotion <> 'None')::INTEGER)
        FROM pos_transactions GROUP BY customer_name""")
    assert_rows_equal(result.iloc[:, :5].itertuples(index=False), expected.fetchall())
    log_features = np.log(
        [1 + result.recency_days, result.total_transactions, 1 + result.avg_basket_size]
    )
    features = np.column_stack([*log_features, result.promo_share])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(result.cluster_id) == set(range(5))
    centroids = np.array(
        [
            features[result.cluster_id == cluster_id].mean(axis=0)
            for cluster_id in range(5)
        ]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        distances[np.arange(len(features)), result.cluster_id].sum()
        <= 0.55 * (features**2).sum()
    )
    assert (distances.argmin(axis=1) == result.cluster_id).mean() >= 0.9


@pytest.mark.parametrize("sizes", [{}, {"predictors": 200, "shelf_size": 200}])
def test_recommendations_beat_popularity_baseline_across_block_sizes(
    spark, folder, sizes
):
    line_items = to_line_items(read_sales_pdf(folder))
    cutoff = date(2024, 7, 21)
    is_train = line_items.txn_ts < pd.Timestamp(cutoff)
    train_products, holdout_products = (
        defaultdict(set, split.groupby("customer_name").product_name.agg(set))
        for split in (line_items[is_train], line_items[~is_train])
    )
    buyer_counts = line_items[is_train].groupby("product_name").customer_name.nunique()
    popular_products = list(
        buyer_counts.sort_values(ascending=False, kind="stable").index
    )

    recommendations = defaultdict(list)
    result = recommend_products(read_sales(spark, folder), cutoff, **sizes)
    for name, *recommendation in sorted(result.collect()):
        recommendations[name].append(recommendation)
    assert recommendations.keys() <= train_products.keys()
    hits = baseline_hits = 0
    for name, purchased in train_products.items():
        ranks, products, scores = (
            zip(*recommendations[name]) if recommendations[name] else ((), (), ())
        )
        baseline = [
            product for product in popular_products if product not in purchased
        ][:10]
        assert list(ranks) == list(range(1, len(baseline) + 1))
        assert len(set(products) - purchased) == len(baseline) and sorted(scores)[
            ::-1
        ] == list(scores)
        hits += len(holdout_products[name].intersection(products))
        baseline_hits += len(holdout_products[name].intersection(baseline))
    assert hits >= 1.2 * baseline_hits


def test_lapse_predictions_meet_auc_and_brier_score_thresholds(spark, folder):
    result = queries.customer_lapse_model(spark, folder).toPandas()
    expected = connect_duckdb(folder).sql("""
        SELECT customer_name, count(*) FILTER (txn_ts < '2025-01-21') AS earlier,
               NOT bool_or(txn_ts::DATE BETWEEN '2025-01-21' AND '2025-07-19')
        FROM pos_transactions GROUP BY customer_name HAVING earlier > 0""")
    assert_rows_equal(result.iloc[:, :3].itertuples(index=False), expected.fetchall())
    lapsed = result.lapsed
    probability = result.lapse_probability
    auc = (probability.rank()[lapsed].mean() - (lapsed.sum() + 1) / 2) / (~lapsed).sum()
    assert auc >= 0.85
    assert ((probability - lapsed) ** 2).mean() <= 0.7 * lapsed.var(ddof=0)


def test_propensity_beats_global_and_per_customer_baselines(spark, folder):
    sales = read_sales_pdf(folder).assign(promoted=lambda pdf: pdf.promotion != "None")
    is_train = sales.txn_ts < "2024-07-21"
    result = queries.promo_propensity_model(spark, folder).toPandas()
    expected = sales[is_train].groupby("customer_name").promoted.agg(["size", "sum"])
    assert_rows_equal(result.iloc[:, :3].itertuples(index=False), expected.itertuples())
    holdout = sales[~is_train].merge(result)

    def brier_score(probability) -> float:
        return ((probability - holdout.promoted) ** 2).mean()

    customer_promo_rate = holdout.prior_promo_transactions / holdout.prior_transactions
    assert brier_score(holdout.promo_probability) <= 0.92 * brier_score(
        sales[is_train].promoted.mean()
    )
    assert brier_score(holdout.promo_probability) < brier_score(customer_promo_rate)


def test_city_forecast_beats_recent_mean_baseline(spark):
    folder = sample_data_dir("sf0.1")
    sales = read_sales_pdf(folder).assign(day=lambda pdf: pdf.txn_ts.dt.date)
    result = queries.city_revenue_forecast(spark, folder).toPandas()
    assert len(
        result
    ) == 28 * sales.city.nunique() and result.metric_date.min() == date(2025, 6, 23)
    daily_revenue = sales.groupby(["city", "day"]).total_cost.sum()
    actual = daily_revenue.reindex(
        list(zip(result.city, result.metric_date)), fill_value=0
    ).to_numpy()
    assert result.actual_revenue.to_numpy() == pytest.approx(actual)
    recent_sales = sales[sales.day.between(date(2025, 4, 28), date(2025, 6, 22))]
    baseline = result.city.map(
        recent_sales.groupby("city").total_cost.sum() / 56
    ).fillna(0)
    assert (
        abs(result.forecast_revenue - actual).sum()
        <= 0.9 * abs(baseline - actual).sum()
    )


def test_demand_forecast_beats_yearly_mean_baseline(spark):
    folder = sample_data_dir("sf0.1")
    start = pd.Timestamp("2025-05-26")
    line_items = to_line_items(read_sales_pdf(folder)).assign(
        week=lambda pdf: (pdf.txn_ts - start).dt.days // 7
    )
    result = queries.product_demand_forecast(spark, folder).toPandas()
    assert (
        len(result) == 8 * line_items.product_name.nunique()
        and (result.forecast_demand >= 0).all()
    )
    weeks = (pd.to_datetime(result.week_start) - start).dt.days // 7
    weekly_demand = line_items.groupby(["product_name", "week"]).size()
    actual = weekly_demand.reindex(
        list(zip(result.product_name, weeks)), fill_value=0
    ).to_numpy()
    assert list(result.actual_demand) == list(actual)
    last_year = line_items[line_items.week.between(-52, -1)]
    baseline = result.product_name.map(last_year.product_name.value_counts() / 52)
    assert (
        abs(result.forecast_demand - actual).sum()
        <= 0.85 * abs(baseline - actual).sum()
    )


@pytest.mark.parametrize(
    ("model", "outcome"),
    [
        (lapse_predictions, "lapsed"),
        (promo_propensity, ""),
        (recommend_products, ""),
        (forecasts.city_revenue_forecast, "actual_revenue"),
        (forecasts.product_demand_forecast, "actual_demand"),
    ],
)
def test_future_sales_do_not_leak_into_predictions(spark, data_dir, model, outcome):
    sales = read_sales(spark, data_dir)
    cutoff = date(2024, 7, 1)
    with_future, without_future = (
        model(df, cutoff) for df in (sales, filter_sales_before(sales, cutoff))
    )
    assert_rows_equal(with_future.drop(outcome), without_future.drop(outcome))


@pytest.mark.parametrize("products", [1100, 5000])
def test_recovers_exact_prices_for_large_catalog(spark, products):
    rng = np.random.default_rng(1)
    cents = rng.integers(50, 5000, products)
    baskets = rng.choice(products, (products * 6, 3))
    totals = cents[baskets].sum(axis=1) / 100
    sales = [
        sale(product=", ".join(map(str, basket)), cost=f"{total:.2f}")
        for basket, total in zip(baskets, totals)
    ]
    prices = np.zeros(products)
    for row in estimate_product_values(make_df(spark, sales)).collect():
        prices[int(row.product_name)] = row.estimated_price
    assert ((prices[baskets].sum(axis=1) - totals) ** 2).sum() <= 0.01


def test_recommends_co_purchased_item_for_rare_product(spark):
    def make_basket(start: int) -> str:
        return ", ".join(f"Staple {(start + offset) % 40}" for offset in range(4))

    sales = [
        sale(customer_name=f"Guest {i}", product=make_basket(i)) for i in range(400)
    ]
    sales += [
        sale(customer_name=f"Fan {i}", product="Rare, Partner") for i in range(30)
    ]
    sales.append(sale(customer_name="Newcomer", product="Rare"))
    recommendations = recommend_products(
        make_df(spark, sales), date(2025, 1, 1), predictors=20
    )
    top_recommendation = recommendations.where(
        "customer_name = 'Newcomer' AND pick_rank = 1"
    ).first()
    assert top_recommendation.product_name == "Partner"


@pytest.mark.parametrize("sizes", [{}, {"predictors": 5, "shelf_size": 4}])
def test_recommendation_scores_match_ridge_regression_across_block_sizes(spark, sizes):
    purchases = np.random.default_rng(1).random((60, 12)) < 0.5
    baskets = [", ".join(map(str, np.flatnonzero(row))) for row in purchases]
    sales = [
        sale(customer_name=str(customer), product=basket)
        for customer, basket in enumerate(baskets)
    ]
    expected = {}
    for product, target in enumerate(purchases.T):
        features = np.c_[np.delete(purchases, product, axis=1), np.ones(60)]
        weights = np.linalg.pinv(features.T @ features + 0.3 * 60 * np.eye(12)) @ (
            features.T @ target
        )
        expected |= {
            (customer, product): features[customer] @ weights
            for customer in np.flatnonzero(~target)
        }
    recommendations = recommend_products(
        make_df(spark, sales), date(2025, 1, 1), 12, **sizes
    ).collect()
    actual = {
        (int(row.customer_name), int(row.product_name)): row.score
        for row in recommendations
    }
    assert actual == pytest.approx(expected, abs=1e-5)


def test_similarity_search_raises_when_quality_target_is_missed(spark, data_dir):
    with pytest.raises(RuntimeError, match="widen the blocks"):
        find_similar_customers(read_sales(spark, data_dir), block_size=4, max_passes=2)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.001", None])
def test_estimated_prices_converge_to_least_squares_fit(spark, tmp_path, scale):
    edge_cases = edge_case_sales() + [
        sale(product="Only, Sold, Together", cost=cost) for cost in "79"
    ]
    folder = (
        sample_data_dir(scale) if scale else write_data_folder(tmp_path, edge_cases)
    )
    line_items = to_line_items(read_sales_pdf(folder).query("total_cost > 0"))
    counts = product_crosstab(line_items, "basket")
    totals = line_items.groupby("basket").total_cost.first()
    result = estimate_product_values(read_sales(spark, folder)).toPandas()
    result = result.set_index("product_name").sort_index()
    assert result.times_listed.to_dict() == counts.sum().to_dict()
    ols_prices = np.linalg.lstsq(counts.to_numpy(), totals.to_numpy())[0]
    errors = [
        ((counts @ prices - totals) ** 2).sum()
        for prices in (result.estimated_price, ols_prices)
    ]
    assert errors[0] <= 1.001 * errors[1]


def test_promotion_effects_control_for_customer_and_date(spark):
    rng, sales = random.Random(6), []
    for name in map(str, range(400)):
        propensity = rng.random()
        for _ in range(20):
            is_december = rng.random() < 0.3
            coupon = rng.random() < 0.6 * propensity + 0.35 * is_december
            cost = (
                20 + 80 * propensity + 30 * is_december + 5 * coupon + rng.gauss(0, 4)
            )
            day = f"2024-{12 if is_december else 10}-{rng.randint(10, 28)}"
            promotion = "Coupon" if coupon else "None"
            sales.append(
                sale(1, day, f"{cost:.2f}", customer_name=name, promotion=promotion)
            )
    sales += [sale(at="2024-10-10", customer_name="Always", promotion="Staff rate")] * 3
    effects = {
        row.promotion: row
        for row in estimate_promotion_effects(make_df(spark, sales)).collect()
    }
    coupon = effects["Coupon"]
    assert coupon.naive_difference > 20
    assert 4.5 < coupon.effect_low < 5 < coupon.effect_high < 5.5
    assert coupon.extra_revenue == pytest.approx(
        coupon.effect_per_sale * coupon.promo_transactions
    )
    assert effects["Staff rate"].effect_per_sale is None


def test_promotion_effects_match_dense_fit_under_day_level_confounding(spark):
    rng, sales, indicators = random.Random(2), [], []
    for customer in range(30):
        for day in rng.sample(range(20), 14):
            is_peak = day % 3 == 0
            coupon = rng.random() < (0.6 if is_peak else 0.2)
            cost = f"{10 + customer + 40 * is_peak - 3 * coupon + rng.gauss(0, 1):.2f}"
            overrides = {
                "customer_name": str(customer),
                "promotion": "Coupon" if coupon else "None",
            }
            sales.append(sale(1, f"2024-03-{day + 1:02}", cost, **overrides))
            indicators.append(np.isin(np.arange(50), [customer, 30 + day]))
    design = np.array(indicators, float)
    costs = np.array([float(row["total_cost"]) for row in sales])
    is_control = np.array([row["promotion"] == "None" for row in sales])
    lifts = costs - design @ np.linalg.lstsq(design[is_control], costs[is_control])[0]
    (coupon,) = estimate_promotion_effects(make_df(spark, sales)).collect()
    assert coupon.effect_per_sale == pytest.approx(lifts[~is_control].mean(), abs=0.02)
    assert coupon.naive_difference > 5 and coupon.effect_per_sale == pytest.approx(
        -3, abs=0.5
    )
    assert coupon.compared_transactions == (~is_control).sum()


def test_promotion_effects_handle_many_promotions_per_customer(spark):
    sales = [sale(cost=str(10 + i), promotion=f"Code {i}") for i in range(5000)]
    effects = estimate_promotion_effects(
        make_df(spark, [*sales, sale(promotion="None")])
    ).collect()
    actual = {
        row.promotion: (row.effect_per_sale, row.standard_error) for row in effects
    }
    assert actual == {f"Code {i}": (i, None) for i in range(5000)}


def test_recommended_actions_match_synthetic_patterns(spark):
    sales = [sale(product="Tea, Jam", cost=str(10 + n % 3)) for n in range(90)]
    sales += [
        sale(product="Ice", cost=str(20 + n % 3), promotion="Coupon") for n in range(10)
    ]
    sales += [sale(product="Ice", city="Brook", season="Summer")] * 200
    catalog = make_df(
        spark, [{"product_name": "Ice", "product_category": "Frozen"}], CATALOG_SCHEMA
    )
    actions = recommend_actions(make_df(spark, sales), catalog)
    assert_rows_equal(
        actions.select("city", "season", "action", "subject"),
        [
            ("Avon", "Winter", "stock_up", "Jam"),
            ("Avon", "Winter", "stock_up", "Tea"),
            ("Avon", "Winter", "stock_down", "Ice"),
            ("Avon", "Winter", "bundle", "Jam + Tea"),
            ("Avon", "Winter", "run_promotion", "Coupon"),
            ("Brook", "Summer", "stock_up", "Ice"),
            ("Brook", "Summer", "feature_category", "Frozen"),
        ],
    )


@pytest.mark.parametrize(
    "sales",
    [edge_case_sales(), [sale()], [sale(customer_name=name) for name in "ABC"], []],
    ids=["awkward", "one sale", "all alike", "no sales"],
)
@pytest.mark.parametrize("name", MODELS)
def test_models_return_finite_values_for_edge_cases(spark, tmp_path, name, sales):
    rows = MODELS[name](spark, write_data_folder(tmp_path, sales)).collect()
    values = [value for row in rows for value in row]
    assert all(math.isfinite(value) for value in values if isinstance(value, float))
    assert name in ("promo_causal_effect", "campaign_effects") or None not in values
