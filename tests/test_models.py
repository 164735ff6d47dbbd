"""Tests for the machine learning models, including evaluation on holdout data."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.support import (
    make_hit,
    make_hits_df,
    run_sql,
    sale,
    search,
    query_spec_relation,
    collect_sorted_rows,
)
from touchledger.functions.times import DAY
from touchledger.models import queries
from touchledger.models.categories import keyword_category_model
from touchledger.models.forecast import engine_sales_forecast, forecast_daily_counts
from touchledger.models.propensity import (
    extract_touch_features,
    score_touches,
    touch_sale_propensity,
    train_propensity,
)
from touchledger.models.robots import (
    build_device_profiles,
    detect_robot_devices,
    robot_filtered_revenue,
)
from touchledger.models.segments import FEATURES, visitor_segments
from touchledger.models.suggestions import suggest_products
from touchledger.models.topics import assign_topics
from touchledger.operators.attribution import extract_attribution_events
from touchledger.plans.literals import literal_table
from touchledger.rules import DEFAULT_RULES
from touchledger.sources.tables import read_hits
from touchledger.specs import read_relations, build_statement

MODELS = [
    queries.touch_sale_propensity,
    queries.keyword_category_model,
    queries.keyword_product_suggestions,
    queries.engine_sales_forecast,
    queries.visitor_segments,
    queries.keyword_topics,
    queries.robot_filtered_revenue,
]


@pytest.fixture(scope="module")
def warehouse(test_data) -> str:
    return str(test_data / "sf0.1")


@pytest.fixture(scope="module")
def received(warehouse) -> pd.Series:
    _, rows = run_sql(warehouse, "SELECT hit_seq, received_at FROM hits")
    return pd.Series(dict(rows))


def spec_relation_to_pandas(warehouse: str, relation: str) -> pd.DataFrame:
    return pd.DataFrame(query_spec_relation(warehouse, relation))


def is_held_out(hit_seqs: pd.Series, received: pd.Series) -> pd.Series:
    return hit_seqs.map(received) >= received.max() - timedelta(days=14)


def landing_labels(warehouse: str) -> pd.Series:
    items = spec_relation_to_pandas(warehouse, "touch_hits").merge(
        spec_relation_to_pandas(warehouse, "line_items"), on="hit_seq"
    )
    valid_items = items[(items.category != "") & (items["product"] != "")]
    return valid_items.groupby("keyword").category.agg(
        lambda categories: min(categories.mode())
    )


@pytest.mark.parametrize("model", MODELS, ids=lambda model: model.__name__)
def test_models_handle_edge_case_rows(spark, odd_warehouse, model):
    result = model(spark, odd_warehouse).toPandas()
    assert not result.drop(columns="label", errors="ignore").isna().any().any()


def test_propensity_meets_auc_and_calibration_thresholds(spark, warehouse, received):
    scored = (
        queries.touch_sale_propensity(spark, warehouse).toPandas().set_index("hit_seq")
    )
    touches = spec_relation_to_pandas(warehouse, "touch_outcomes")
    holdout = touches[is_held_out(touches.hit_seq, received)].set_index("hit_seq")
    assert scored.converted.to_dict() == (holdout.sales > 0).to_dict()

    positives = scored.converted.sum()
    negatives = (~scored.converted).sum()
    rank_sum = scored.score.rank()[scored.converted].sum()
    auc = (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)
    assert auc >= 0.60
    assert abs(scored.score.mean() - scored.converted.mean()) <= 0.05
    assert scored.score.between(0, 1).all()


def test_touch_features_use_only_previously_received_hits(any_spark):
    hits = make_hits_df(
        any_spark, [sale(5, 0), search("a", 0), search("b", 1), sale(5, 2)]
    )
    events = extract_attribution_events(
        hits, DEFAULT_RULES, "received_at", "user_agent"
    )
    features = {
        row.hit_seq: set(row.traits) for row in extract_touch_features(events).collect()
    }
    assert {"earlier_sales 0", "earlier_touches 0"} <= features[2]
    assert {"earlier_sales 1", "earlier_touches 1"} <= features[3]


@pytest.mark.parametrize(
    "history", [[], [search("old", at=0)]], ids=["no history", "no sales"]
)
def test_propensity_is_zero_without_positive_training_examples(spark, history):
    hits = make_hits_df(
        spark, [*history, search("new", at=30 * DAY), sale(5, at=30 * DAY)]
    )
    assert collect_sorted_rows(touch_sale_propensity(hits)) == [
        (len(history) + 1, True, 0.0)
    ]


def test_rare_feature_affects_propensity_score(spark):
    rows = [(["any", f"word {n}"], n % 2 == 0) for n in range(200)] + [
        (["any", "rare"], True)
    ] * 5
    examples = literal_table(spark, rows, "traits array<string>, converted boolean")
    touches = literal_table(
        spark, [[["any", "rare"]], [["any", "new"]]], "traits array<string>"
    )
    rare, unseen = score_touches(train_propensity(examples), touches).collect()
    assert rare.score > unseen.score + 0.02


def test_predicts_categories_for_unseen_keywords(spark, warehouse, received):
    result = (
        queries.keyword_category_model(spark, warehouse).toPandas().set_index("keyword")
    )
    touches = spec_relation_to_pandas(warehouse, "touch_hits")
    is_unseen = is_held_out(touches.hit_seq, received).groupby(touches.keyword).all()
    assert sorted(result.index) == sorted(is_unseen[is_unseen].index)

    labelled = result.dropna(subset="label")
    labels = landing_labels(warehouse)
    assert labelled.label.to_dict() == labels[labels.index.isin(result.index)].to_dict()
    assert (labelled.label == labelled.category).mean() >= 0.70


def test_category_is_null_without_training_labels(spark):
    hits = make_hits_df(spark, [search("tent", at=0, product_list="Camping;Dome;1;;")])
    assert collect_sorted_rows(keyword_category_model(hits)) == [
        ("tent", "Camping", None)
    ]


def test_suggestions_outperform_best_seller_baseline(spark, warehouse, received):
    result = queries.keyword_product_suggestions(spark, warehouse).toPandas()
    suggestions = result.groupby("keyword")["product"].agg(set)
    assert (suggestions.map(len) == 5).all()
    assert (result.groupby("keyword").position.agg(set) == {1, 2, 3, 4, 5}).all()

    sales = spec_relation_to_pandas(warehouse, "credited_sales")
    baskets = (
        spec_relation_to_pandas(warehouse, "basket_products")
        .groupby("hit_seq")["product"]
        .agg(set)
    )
    holdout_mask = is_held_out(sales.hit_seq, received)
    product_counts = Counter(
        name for seq in sales.hit_seq[~holdout_mask] for name in baskets.get(seq, ())
    )
    best_sellers = {name for name, _ in product_counts.most_common(5)}
    assert set(result["product"]) <= product_counts.keys()

    eval_pairs = [
        (baskets.get(row.hit_seq, set()), suggestions[row.keyword])
        for row in sales[
            holdout_mask & sales.keyword.isin(suggestions.index)
        ].itertuples()
    ]
    suggested_hits = sum(bool(basket & suggested) for basket, suggested in eval_pairs)
    best_seller_hits = sum(bool(basket & best_sellers) for basket, _ in eval_pairs)
    assert suggested_hits >= 1.3 * best_seller_hits


def test_suggestions_fall_back_to_most_informative_word_then_best_sellers(spark):
    orders = [("buy tent", "Peg"), *[("tent", "Dome")] * 6, *[("sofa", "Couch")] * 9]
    orders += [("buy lamp", "Lamp"), ("buy rug", "Rug")]
    hits = [search(keyword) | sale(5, product=product) for keyword, product in orders]
    suggestions = suggest_products(make_hits_df(spark, hits), size=3).where(
        "keyword = 'buy tent'"
    )
    assert [product for _, _, product in collect_sorted_rows(suggestions)] == [
        "Peg",
        "Dome",
        "Couch",
    ]


def test_forecast_error_relative_to_mean_baseline(spark, warehouse, received):
    result = queries.engine_sales_forecast(spark, warehouse).toPandas()
    forecast_start = received.max().date() - timedelta(days=13)
    sales = (
        spec_relation_to_pandas(warehouse, "credited_sales")
        .dropna(subset="hit_date")
        .astype({"revenue": float})
    )
    daily_totals = sales.groupby(["domain", "hit_date"]).revenue.agg(
        sales="size", revenue="sum"
    )
    actual = daily_totals.reindex(
        result.set_index(["domain", "sale_date"]).index, fill_value=0
    )
    assert (
        len(result) == 14 * sales.domain.nunique()
        and result.sale_date.min() == forecast_start
    )
    assert np.allclose(result[["sales", "revenue"]], actual)

    recent_sales = sales[
        sales.hit_date.between(
            forecast_start - timedelta(28), forecast_start, inclusive="left"
        )
    ]
    baseline = (
        recent_sales.groupby("domain").revenue.agg(sales="size", revenue="sum") / 28
    )
    for metric, max_error_ratio in {"sales": 0.9, "revenue": 1.1}.items():
        error = (result[metric] - result[f"forecast_{metric}"]).abs().sum()
        baseline_error = (
            (result[metric] - result.domain.map(baseline[metric])).abs().sum()
        )
        assert error <= max_error_ratio * baseline_error


def test_forecast_uses_full_sales_history(spark):
    old_hits = [
        search("a", day * DAY, host="www.bing.com") | sale(5, day * DAY)
        for day in range(100)
    ]
    recent_hits = [
        search("a", day * DAY) | sale(5, day * DAY) for day in range(100, 210)
    ]
    forecast = engine_sales_forecast(make_hits_df(spark, old_hits + recent_hits))
    sales = dict(forecast.groupBy("domain").sum("forecast_sales").collect())
    assert 0 < sales["bing.com"] < sales["google.com"] and sum(
        sales.values()
    ) == pytest.approx(14)


def test_forecast_preserves_trend_and_weekly_seasonality_despite_outlier():
    seasonality = np.array([1, 1, 1, 1, 1, 2, 2])
    series = np.outer(np.arange(100, 220, 10), seasonality).ravel().astype(float)
    history = series[:70].copy()
    history[45] *= 10
    assert np.allclose(forecast_daily_counts(history, 14), series[70:])


def test_forecast_is_zero_for_all_zero_history():
    assert not forecast_daily_counts(np.zeros(70), 14).any()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, test_data, scale):
    warehouse = str(test_data / scale)
    result = (
        queries.visitor_segments(spark, warehouse)
        .toPandas()
        .set_index("ip")
        .sort_index()
    )
    _, profiles = run_sql(
        warehouse,
        f"""SELECT count(*), count(keyword), count(DISTINCT hit_date),
                count(*) FILTER (revenue > 0), sum(greatest(revenue, 0))::DOUBLE
            FROM ({build_statement("parsed_hits", read_relations())})
            WHERE ip <> '' GROUP BY ip ORDER BY ip""",
    )
    assert np.array_equal(result[list(FEATURES)], profiles)

    points = np.log1p(result[list(FEATURES)])
    points /= points.std(ddof=0)
    centroids = points.groupby(result.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(result)), result.segment]
    assert (sq_distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.4 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


def test_identical_visitors_share_a_segment(spark):
    hits = make_hits_df(spark, [make_hit(0, ip=f"10.0.0.{n}") for n in range(7)])
    assert {row.segment for row in visitor_segments(hits).collect()} == {0}


def test_topics_group_by_pages_rather_than_shared_words(spark):
    category_by_keyword = {
        "buy tent": "Camping",
        "tarp": "Camping",
        "buy kettle": "Kitchen",
        "pan": "Kitchen",
    }
    hits = []
    for visitor_id, (keyword, category) in enumerate(category_by_keyword.items()):
        page = {"pagename": category, "product_list": f"{category};Thing;1;;"}
        hits += [
            search(keyword, 0, ip=str(visitor_id)),
            make_hit(9, ip=str(visitor_id), **page),
        ]
    assignments = assign_topics(make_hits_df(spark, hits), topics=2)
    topics = dict(assignments.select("keyword", "topic").collect())
    assert topics["buy tent"] == topics["tarp"] != topics["buy kettle"] == topics["pan"]


@pytest.mark.parametrize(
    "shown", [{"pagename": "{}"}, {"product_list": "Gifts;Card;1;;,{0};{0} thing;1;;"}]
)
def test_topics_use_all_pages_and_line_items(spark, shown):
    category_by_keyword = {
        "red tent": "Camping",
        "tarp": "Camping",
        "red kettle": "Kitchen",
        "pan": "Kitchen",
    }
    hits = []
    for keyword, category in category_by_keyword.items():
        page = {column: template.format(category) for column, template in shown.items()}
        hits += [search(keyword, 0, ip=keyword), make_hit(9, ip=keyword, **page)]
    topics = dict(
        assign_topics(make_hits_df(spark, hits), topics=2)["keyword", "topic"].collect()
    )
    assert topics["red tent"] == topics["tarp"] != topics["red kettle"] == topics["pan"]


def test_topics_group_by_words_without_page_features(spark):
    keywords = ["red tent", "big tent", "steel kettle", "tea kettle"]
    assignments = assign_topics(
        make_hits_df(spark, [search(k, ip=k) for k in keywords]), topics=2
    )
    topics = dict(assignments["keyword", "topic"].collect())
    assert (
        topics["red tent"]
        == topics["big tent"]
        != topics["steel kettle"]
        == topics["tea kettle"]
    )


def test_topics_meet_purity_threshold_and_preserve_total_revenue(spark, warehouse):
    assignments = (
        queries.keyword_topic_members(spark, warehouse).toPandas().set_index("keyword")
    )
    touches = spec_relation_to_pandas(warehouse, "touch_outcomes")
    assert sorted(assignments.index) == sorted(touches.keyword.unique())
    counts = pd.crosstab(assignments.topic, landing_labels(warehouse))
    assert counts.max(axis=1).sum() >= 0.8 * counts.to_numpy().sum()

    topics = queries.keyword_topics(spark, warehouse).toPandas()
    assert topics.keywords.sum() == len(assignments) and topics.touches.sum() == len(
        touches
    )
    assert topics.revenue.sum() == pytest.approx(float(touches.revenue.sum()), abs=0.1)


def test_detects_known_crawlers_from_behaviour_alone(spark, warehouse):
    hits = read_hits(spark, warehouse)
    detected_robots = {
        bytes(row.device) for row in detect_robot_devices(hits).collect()
    }
    crawlers = build_device_profiles(hits.where(col("user_agent").contains("crawler")))
    active_crawlers = {
        bytes(row.device) for row in crawlers.where("moves >= 5").collect()
    }
    assert active_crawlers and active_crawlers <= detected_robots

    shoppers = build_device_profiles(hits).where("shopping > 0")
    assert not detected_robots & {bytes(row.device) for row in shoppers.collect()}


def make_human_hits(num_visitors: int) -> list[dict]:
    """Build hits for visitors who each search, browse at a human pace and make a purchase worth 10."""
    rng = random.Random(0)
    hits = []
    for visitor_id in range(num_visitors):
        visitor = {"ip": f"10.0.0.{visitor_id}", "user_agent": "Browser"}
        hits.append(search("tent", 0, **visitor))
        for step in range(1, rng.randint(2, 9)):
            hits.append(
                make_hit(30 * step, page_url=f"/{step}", referrer="//shop", **visitor)
            )
        hits.append(sale(10, 1000, page_url="/thanks", referrer="//shop", **visitor))
    return hits


def test_robot_filter_restores_attribution_on_shared_ip(any_spark):
    robot = {"ip": "10.0.0.0", "user_agent": "Looks like a browser"}
    robot_hits = [search("spam", 500, **robot)]
    robot_hits += [make_hit(500 + n, page_url=f"/{n}", **robot) for n in range(30)]
    assert collect_sorted_rows(
        robot_filtered_revenue(
            make_hits_df(any_spark, make_human_hits(30) + robot_hits)
        )
    ) == [
        ("google.com", "spam", 0, 0, 0, 1, 1, 10),
        ("google.com", "tent", 30, 30, 300, 30, 29, 290),
    ]


def test_filters_search_only_robot_with_single_landing_page(spark):
    robot = {
        "ip": "10.0.0.0",
        "user_agent": "Looks like a browser",
        "page_url": "/landing",
    }
    searches = [search("spam", 500 + n // 5, **robot) for n in range(500)]
    assert collect_sorted_rows(
        robot_filtered_revenue(make_hits_df(spark, make_human_hits(30) + searches))
    ) == [
        ("google.com", "spam", 0, 0, 0, 500, 1, 10),
        ("google.com", "tent", 30, 30, 300, 30, 29, 290),
    ]


def test_detects_no_robots_in_human_traffic(spark, caplog):
    assert detect_robot_devices(make_hits_df(spark, make_human_hits(60))).isEmpty()
    assert "only a guess" in caplog.text
