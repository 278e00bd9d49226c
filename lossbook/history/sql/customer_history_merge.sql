-- uses: customer_change_history
SELECT * FROM customer_change_history
