"""Name-to-job index, used by the command line and the tests."""

from __future__ import annotations

from basketry.plans import habits, history, jobs, mining, segments, tables
from basketry.streaming import jobs as streams


def _pick(module, names):
    return {name: getattr(module, name) for name in names}


JOBS = {
    **_pick(tables, (
        "union_order_lines", "basket_lines", "product_catalog",
        "client_avg_gap", "client_order_count", "client_item_count",
        "client_hour_activity", "client_typical_hour", "client_weekday_pivot",
        "client_profile", "client_avg_hour",
        "table_overview", "summary_stats", "basket_rollup", "basket_size_summary",
        "baskets_by_hour", "baskets_by_day", "client_items_summary",
        "client_habits_summary", "client_weekday_summary",
        "top_categories_by_products", "category_size_summary",
        "top_departments_by_products", "department_size_summary",
        "product_purchases", "product_purchases_summary", "top_products",
        "top_departments_by_purchases", "top_categories_by_purchases",
        "category_purchases_summary", "approx_distinct_clients_per_product",
        "store_order_summary", "reorder_rate_by_product", "sales_cube")),
    **_pick(segments, (
        "exact_rfm_deciles", "rfm_scores", "rfm_vectors", "fixed_rfm_segments",
        "silhouette_score", "segment_sizes", "segment_profiles",
        "kmeans_segments", "assign_segments", "select_k_by_silhouette",
        "segment_centers")),
    **_pick(mining, (
        "basket_items", "segment_baskets", "segment_basket_counts",
        "frequent_itemsets", "association_rules", "segment_rules",
        "recommend_items", "category_association_rules",
        "department_frequent_itemsets", "segment_top_products")),
    **_pick(jobs, (
        "curate_retail_tables", "reuse_or_rebuild_curated", "validate_order_feed",
        "segment_clients_by_rfm", "segmentation_report", "segment_rules_learned",
        "segment_demographics", "segment_migration", "predict_next_basket", "curate_csv_folder", "export_segments", "upsert_shopper_profiles",
        "retail_analytics_end_to_end", "exploratory_report")),
    **_pick(habits, ("closed_itemsets", "category_take_up_sequences", "time_to_next_order")),
    **_pick(history, ("profile_at_order_time", "unusual_baskets")),
    **_pick(streams, (
        "stream_basket_lines", "stream_upsert_shopper_profiles", "stream_dedupe_orders",
        "stream_hourly_store_orders", "stream_late_orders", "stream_client_counters",
        "stream_product_purchases", "stream_match_line_arrivals")),
}
