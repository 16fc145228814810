-- Each delivery with its rank among those of its id; 1 is the newest.
SELECT *, row_number() OVER (
    PARTITION BY user_id ORDER BY loaded_at DESC, signup_date DESC, country DESC, acquisition_channel DESC
) AS age
FROM users
