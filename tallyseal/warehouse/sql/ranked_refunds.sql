-- Each delivery with its rank among those of its id; 1 is the newest.
SELECT *, row_number() OVER (
    PARTITION BY refund_id ORDER BY loaded_at DESC, subscription_id DESC, period_month DESC, refund_amount DESC
) AS age
FROM refunds
