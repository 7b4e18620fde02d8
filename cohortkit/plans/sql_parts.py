"""Common table expressions (CTEs) shared by several `_SQL` constants."""

LISTED_DEVICES_CTE = """listed AS (
    SELECT 'train' AS split, device_id, demo_group AS label FROM train_devices
    UNION ALL SELECT 'test', device_id, NULL FROM test_devices)"""

PHONES_CTE = """phones AS (
    SELECT device_id, phone_brand, device_model FROM device_brands
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY row_ord) = 1)"""

ENCODED_PHONES_CTE = f"""{PHONES_CTE}, coded_phones AS (
    SELECT device_id,
           CASE WHEN phone_brand IS NOT NULL THEN dense_rank() OVER (ORDER BY phone_brand) - 1 END AS phone_brand,
           CASE WHEN device_model IS NOT NULL THEN dense_rank() OVER (ORDER BY device_model) - 1 END AS device_model
    FROM phones)"""

EVENT_COUNTS_CTE = """event_counts AS (
    SELECT device_id, count(*) AS counts FROM device_events WHERE device_id IS NOT NULL GROUP BY device_id)"""

APP_ENTRIES_CTE = """entries AS (
    SELECT * FROM app_events LEFT JOIN app_labels USING (app_id) LEFT JOIN label_categories USING (label_id))"""

EVENT_ENTRY_COUNTS_CTE = f"""{APP_ENTRIES_CTE}, event_entries AS (
    SELECT event_id, count(app_id) AS appcounts,
           count(app_id) FILTER (is_installed = 1) AS appcounts_isinst,
           count(app_id) FILTER (is_active = 1) AS appcounts_isactv,
           count(app_id) FILTER (game = 1) AS appcounts_isgame
    FROM entries GROUP BY event_id)"""

DEVICE_ACTIVITY_CTE = f"""{EVENT_ENTRY_COUNTS_CTE}, activity AS (
    SELECT device_id, count(*) AS counts, coalesce(sum(appcounts), 0)::BIGINT AS appcounts1,
           max(event_ts) AS last_event_ts
    FROM device_events LEFT JOIN event_entries USING (event_id) WHERE device_id IS NOT NULL GROUP BY device_id)"""

FOLDS_CTE = """folds AS (
    SELECT device_id, demo_group,
           (ntile(2) OVER (PARTITION BY demo_group ORDER BY row_ord, device_id) - 1)::INT AS fold
    FROM train_devices)"""
