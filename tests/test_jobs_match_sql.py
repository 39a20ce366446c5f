"""Jobs agree with their DuckDB statements on the sample tables and the odd rows."""

import os

import pytest

from oracle import assert_same
from shelfstream.plans import compaction, delivery, delivery_sql, ingest, ingest_sql, inventory, inventory_sql
from shelfstream.plans import sales, sales_sql, shipments, shipments_sql, stock_levels, stock_levels_sql, text, text_sql

CASES = {
    "ledger": (inventory.ledger, inventory_sql.LEDGER_SQL),
    "reorder_deliveries": (inventory.reorder_deliveries, inventory_sql.REORDER_DELIVERIES_SQL),
    "stock_snapshot": (inventory.stock_snapshot, inventory_sql.STOCK_SNAPSHOT_SQL),
    "stock_reconciliation": (inventory.stock_reconciliation, inventory_sql.STOCK_RECONCILIATION_SQL),
    "oversell_events": (inventory.oversell_events, inventory_sql.OVERSELL_EVENTS_SQL),
    "reorders_by_shop_day": (inventory.reorders_by_shop_day, inventory_sql.REORDERS_BY_SHOP_DAY_SQL),
    "stock_lookup_rejects": (inventory.stock_lookup_rejects, inventory_sql.STOCK_LOOKUP_REJECTS_SQL),
    "duplicate_stock_keys": (inventory.duplicate_stock_keys, inventory_sql.DUPLICATE_STOCK_KEYS_SQL),
    "stale_low_stock": (inventory.stale_low_stock, inventory_sql.STALE_LOW_STOCK_SQL),
    "stock_rows_validation": (inventory.stock_rows_validation, inventory_sql.STOCK_ROWS_VALIDATION_SQL),
    "what_if": (inventory.what_if_threshold_replay, inventory_sql.WHAT_IF_THRESHOLD_REPLAY_SQL),
    "reorder_intervals": (inventory.reorder_intervals, inventory_sql.REORDER_INTERVALS_SQL),
    "turnover": (inventory.stock_turnover_by_shop_week, inventory_sql.STOCK_TURNOVER_BY_SHOP_WEEK_SQL),
    "delivery_gaps": (delivery.delivery_gap_report, delivery_sql.DELIVERY_GAP_REPORT_SQL),
    "fill_check": (shipments.reorder_fill_check, shipments_sql.REORDER_FILL_CHECK_SQL),
    "lead_times": (shipments.reorder_lead_times, shipments_sql.REORDER_LEAD_TIMES_SQL),
    "word_count_upsert": (text.word_count_upsert, text_sql.WORD_COUNT_UPSERT_SQL),
    "batches": (delivery.delivery_batches_5min, delivery_sql.DELIVERY_BATCHES_5MIN_SQL),
    "batch_items": (delivery.delivery_batch_items, delivery_sql.DELIVERY_BATCH_ITEMS_SQL),
    "counters": (delivery.delivery_counters, delivery_sql.DELIVERY_COUNTERS_SQL),
    "shop_batch_stats": (delivery.shop_batch_stats, delivery_sql.SHOP_BATCH_STATS_SQL),
    "cumulative": (delivery.cumulative_shop_items, delivery_sql.CUMULATIVE_SHOP_ITEMS_SQL),
    "units_by_product_day": (delivery.delivered_units_by_product_day, delivery_sql.DELIVERED_UNITS_BY_PRODUCT_DAY_SQL),
    "delivery_validation": (delivery.delivery_record_validation, delivery_sql.DELIVERY_RECORD_VALIDATION_SQL),
    "word_count": (text.word_count, text_sql.WORD_COUNT_SQL),
    "line_tokens": (text.line_tokens, text_sql.LINE_TOKENS_SQL),
    "changelog": (text.word_count_changelog, text_sql.WORD_COUNT_CHANGELOG_SQL),
    "topk": (text.word_count_topk, text_sql.WORD_COUNT_TOPK_SQL),
    "hourly": (text.word_count_hourly, text_sql.WORD_COUNT_HOURLY_SQL),
    "by_source": (text.word_count_by_source, text_sql.WORD_COUNT_BY_SOURCE_SQL),
    "debug_tap": (text.word_count_debug_tap, text_sql.DEBUG_TAP_SQL),
    "documents": (text.documents_word_count, text_sql.DOCUMENTS_WORD_COUNT_SQL),
    "documents_changelog": (text.documents_word_count_changelog, text_sql.DOCUMENTS_WORD_COUNT_CHANGELOG_SQL),
    "latest_count": (compaction.latest_count_per_word, text_sql.LATEST_COUNT_PER_WORD_SQL),
    "topic_repair": (compaction.word_count_topic_repair, text_sql.WORD_COUNT_TOPIC_REPAIR_SQL),
    "stockouts": (stock_levels.stockout_periods, stock_levels_sql.STOCKOUT_PERIODS_SQL),
    "repeat_removal": (sales.sales_repeat_removal, sales_sql.SALES_REPEAT_REMOVAL_SQL),
    "units_by_shop_day": (sales.units_sold_by_shop_day, sales_sql.UNITS_SOLD_BY_SHOP_DAY_SQL),
    "revenue_week": (sales.revenue_by_product_week, sales_sql.REVENUE_BY_PRODUCT_WEEK_SQL),
    "top_products": (sales.top_products_per_shop, sales_sql.TOP_PRODUCTS_PER_SHOP_SQL),
    "hot_keys": (sales.hot_key_report, sales_sql.HOT_KEY_REPORT_SQL),
    "late_sales": (sales.late_sale_report, sales_sql.LATE_SALE_REPORT_SQL),
    "sliding_hour": (sales.sales_per_shop_sliding_hour, sales_sql.SALES_PER_SHOP_SLIDING_HOUR_SQL),
    "resent_audit": (sales.resent_sale_audit, sales_sql.RESENT_SALE_AUDIT_SQL),
    "json_ingest": (ingest.json_sale_ingest, ingest_sql.JSON_SALE_INGEST_SQL),
    "json_rejects": (ingest.json_ingest_rejects, ingest_sql.JSON_INGEST_REJECTS_SQL),
    "posted_ledger": (ingest.posted_sales_replenishment, ingest_sql.POSTED_SALES_REPLENISHMENT_SQL),
}


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("case", sorted(CASES))
def test_job_matches_statement(spark, data_root, case, sample):
    job, sql = CASES[case]
    folder = os.path.join(data_root, sample)
    assert_same(job(spark, folder), folder, sql)


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_split_hot_keys_match_statement(spark, data_root, sample):
    """Force the hot-key split (many keys above chunk_rows) on the real tables."""
    folder = os.path.join(data_root, sample)
    assert_same(inventory.ledger(spark, folder, chunk_rows=20), folder, inventory_sql.LEDGER_SQL)
