SELECT later.seq, later.delivery_key, earlier.seq AS previous_seq,
       concat_ws(',',
           CASE WHEN later.address <> earlier.address THEN 'address' END,
           CASE WHEN later.courier_key <> earlier.courier_key THEN 'courier_id' END,
           CASE WHEN later.delivery_ts <> earlier.delivery_ts THEN 'delivery_ts' END,
           CASE WHEN later.order_key <> earlier.order_key THEN 'order_id' END,
           CASE WHEN later.order_ts <> earlier.order_ts THEN 'order_ts' END,
           CASE WHEN later.rate <> earlier.rate THEN 'rate' END,
           CASE WHEN later.delivery_sum <> earlier.delivery_sum THEN 'sum' END,
           CASE WHEN later.tip_sum <> earlier.tip_sum THEN 'tip_sum' END) AS changed_keys,
       later.rate::BIGINT - earlier.rate AS rate_delta, (later.tip_sum - earlier.tip_sum)::DECIMAL(14, 2) AS tip_delta
FROM (FROM delivery_rows WHERE fault IS NULL) AS later
ASOF JOIN (FROM delivery_rows WHERE fault IS NULL) AS earlier
    ON later.delivery_key = earlier.delivery_key AND later.seq > earlier.seq
WHERE changed_keys <> ''
