-- Without the processing time.
-- uses: payment_deliveries
SELECT payment_id, amount_clean FROM payment_deliveries WHERE is_kept
