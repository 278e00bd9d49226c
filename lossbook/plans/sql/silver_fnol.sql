-- Without the processing time.
-- uses: notice_deliveries
SELECT event_id, event_time_clean, event_type, description FROM notice_deliveries WHERE is_kept
