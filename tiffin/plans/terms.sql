-- Shared definitions for the statements beside the queries, one per paragraph. The placeholders stand for a name
-- prefix and for a condition on landed_ts; tiffin.plans.statements fills them in.
-- DuckDB takes the first value of a repeated JSON key and reads fractions through a double, so these definitions hold
-- for JSON without repeated keys and with unquoted numbers of up to 15 digits.
${p}order_versions AS (
    SELECT object_id AS order_key, seq, landed_ts, update_ts, order_date, final_status AS order_status,
           restaurant.id AS restaurant_key, order_user.id AS user_key, cost, note, order_items,
           date_trunc('second', order_date) AS order_ts,
           CASE WHEN order_date IS NULL OR final_status IS NULL OR restaurant.id IS NULL OR order_user.id IS NULL
                    THEN 'missing_field'
                WHEN year(order_date) NOT BETWEEN 2020 AND 2499 THEN 'out_of_range' END AS fault
    FROM order_docs WHERE update_ts > TIMESTAMP '2022-01-01' AND ${landed})

${p}restaurant_versions AS (
    SELECT object_id AS restaurant_key, seq, landed_ts, update_ts, name AS restaurant_name, menu,
           CASE WHEN name IS NULL THEN 'missing_field' END AS fault
    FROM restaurant_docs WHERE update_ts > TIMESTAMP '2022-01-01' AND ${landed})

${p}user_versions AS (
    SELECT object_id AS user_key, seq, landed_ts, update_ts, name AS user_name, login AS user_login,
           CASE WHEN name IS NULL OR login IS NULL THEN 'missing_field' END AS fault
    FROM user_docs WHERE update_ts > TIMESTAMP '2022-01-01' AND ${landed})

${p}document_rows AS (
    FROM (SELECT 'orders' AS collection, seq, landed_ts, object_id, update_ts FROM order_docs
          UNION ALL SELECT 'restaurants', seq, landed_ts, object_id, update_ts FROM restaurant_docs
          UNION ALL SELECT 'users', seq, landed_ts, object_id, update_ts FROM user_docs)
    WHERE ${landed})

document_texts AS (
    SELECT 'orders' AS collection, seq, concat(
        '{"_id":', to_json(object_id),
        ',"cost":', coalesce(rtrim(rtrim(cost::VARCHAR, '0'), '.'), 'null'),
        ',"date":', coalesce(to_json(strftime(order_date, '%Y-%m-%d %H:%M:%S')), 'null'),
        ',"final_status":', coalesce(to_json(final_status), 'null'),
        ',"note":', coalesce(to_json(note), 'null'),
        ',"order_items":', CASE WHEN order_items IS NULL THEN 'null' ELSE concat('[', array_to_string(list_transform(
            order_items, lambda item: CASE WHEN item IS NULL THEN 'null' ELSE concat(
                '{"id":', coalesce(to_json(item.id), 'null'),
                ',"name":', coalesce(to_json(item.name), 'null'),
                ',"price":', coalesce(rtrim(rtrim(item.price::VARCHAR, '0'), '.'), 'null'),
                ',"quantity":', coalesce(item.quantity::VARCHAR, 'null'), '}') END), ','), ']') END,
        ',"restaurant":', coalesce(to_json(restaurant), 'null'),
        ',"update_ts":', coalesce(to_json(strftime(update_ts, '%Y-%m-%d %H:%M:%S')), 'null'),
        ',"user":', coalesce(to_json(order_user), 'null'), '}') AS object_value
    FROM order_docs
    UNION ALL
    SELECT 'restaurants', seq, concat(
        '{"_id":', to_json(object_id),
        ',"menu":', CASE WHEN menu IS NULL THEN 'null' ELSE concat('[', array_to_string(list_transform(
            menu, lambda dish: CASE WHEN dish IS NULL THEN 'null' ELSE concat(
                '{"_id":', coalesce(to_json(dish._id), 'null'),
                ',"category":', coalesce(to_json(dish.category), 'null'),
                ',"name":', coalesce(to_json(dish.name), 'null'),
                ',"price":', coalesce(rtrim(rtrim(dish.price::VARCHAR, '0'), '.'), 'null'), '}') END), ','), ']') END,
        ',"name":', coalesce(to_json(name), 'null'),
        ',"update_ts":', coalesce(to_json(strftime(update_ts, '%Y-%m-%d %H:%M:%S')), 'null'), '}')
    FROM restaurant_docs
    UNION ALL
    SELECT 'users', seq, to_json({
        '_id': object_id, 'login': login, 'name': name, 'update_ts': strftime(update_ts, '%Y-%m-%d %H:%M:%S')})::VARCHAR
    FROM user_docs)

${p}current_orders AS (
    SELECT *, min(seq) OVER (PARTITION BY order_key) AS arrival FROM ${p}order_versions
    QUALIFY row_number() OVER (PARTITION BY order_key ORDER BY update_ts DESC, seq DESC) = 1)

${p}current_restaurants AS (
    SELECT *, min(seq) OVER (PARTITION BY restaurant_key) AS arrival FROM ${p}restaurant_versions
    QUALIFY row_number() OVER (PARTITION BY restaurant_key ORDER BY update_ts DESC, seq DESC) = 1)

${p}sound_orders AS (FROM ${p}current_orders WHERE fault IS NULL)

${p}known_restaurants AS (FROM ${p}current_restaurants WHERE fault IS NULL)

${p}known_users AS (
    FROM ${p}user_versions
    QUALIFY row_number() OVER (PARTITION BY user_key ORDER BY update_ts DESC, seq DESC) = 1 AND fault IS NULL)

${p}known_orders AS (
    FROM ${p}sound_orders
    WHERE restaurant_key IN (SELECT restaurant_key FROM ${p}known_restaurants)
      AND user_key IN (SELECT user_key FROM ${p}known_users))

all_entries AS (
    SELECT seq, menu_position::INTEGER AS menu_position, dish._id AS product_key, dish.name AS product_name,
           dish.price AS product_price, dish.category,
           date_trunc('second', update_ts) AS active_from, TIMESTAMP '2099-12-31' AS active_to,
           dish._id IS NOT NULL AND dish.name IS NOT NULL AND coalesce(dish.price >= 0, false) AS is_sound
    FROM (SELECT seq, update_ts, unnest(menu) AS dish, generate_subscripts(menu, 1) AS menu_position
          FROM restaurant_docs))

${p}known_entries AS (
    SELECT restaurant_key, arrival, all_entries.* FROM ${p}known_restaurants JOIN all_entries USING (seq)
        WHERE is_sound)

restaurant_states AS (
    SELECT *, row_number() OVER history AS state_no, lead(update_ts) OVER history AS next_ts
    FROM (FROM restaurant_versions WHERE fault IS NULL
          QUALIFY row_number() OVER (PARTITION BY restaurant_key, update_ts ORDER BY seq DESC) = 1)
    WINDOW history AS (PARTITION BY restaurant_key ORDER BY update_ts))

offers AS (
    SELECT seq, product_key, product_name, product_price FROM all_entries WHERE is_sound
    QUALIFY row_number() OVER (PARTITION BY seq, product_key ORDER BY menu_position) = 1)

courier_objects AS (
    SELECT seq, landed_ts, CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload::JSON END AS doc FROM courier_feed)

courier_rows AS (
    SELECT seq, landed_ts, json_value(doc, '$._id') ->> '$' AS courier_key,
           json_value(doc, '$.name') ->> '$' AS courier_name,
           CASE WHEN doc IS NULL THEN 'bad_json'
                WHEN (doc ->> '_id') IS NULL OR (doc ->> 'name') IS NULL THEN 'missing_field'
                WHEN courier_key IS NULL OR courier_name IS NULL THEN 'bad_value' END AS fault
    FROM courier_objects)

${p}known_couriers AS (
    SELECT courier_key, courier_name FROM courier_rows WHERE courier_key IS NOT NULL AND ${landed}
    QUALIFY row_number() OVER (PARTITION BY courier_key ORDER BY seq DESC) = 1 AND fault IS NULL)

delivery_objects AS (
    SELECT seq, landed_ts, CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload::JSON END AS doc
        FROM delivery_feed)

delivery_values AS (
    SELECT *, json_value(doc, '$.delivery_id') ->> '$' AS delivery_key,
           json_value(doc, '$.order_id') ->> '$' AS order_key,
           json_value(doc, '$.courier_id') ->> '$' AS courier_key,
           json_value(doc, '$.address') ->> '$' AS address,
           try_cast(regexp_extract(doc ->> 'rate', '^-?\d+$') AS INTEGER) AS rate,
           list_transform([doc ->> 'order_ts', doc ->> 'delivery_ts'], lambda text: try_cast(
               regexp_extract(text, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?$') AS TIMESTAMP)) AS times,
           list_transform([doc ->> 'sum', coalesce(doc ->> 'tip_sum', '0')], lambda text: try_cast(
               regexp_extract(text, '^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$') AS DECIMAL(14, 2))) AS sums
    FROM delivery_objects)

delivery_rows AS (
    SELECT seq, landed_ts, delivery_key, order_key, courier_key, address, times[1] AS order_ts, times[2] AS delivery_ts,
           rate, sums[1] AS delivery_sum, sums[2] AS tip_sum,
           concat_ws(',',
               CASE WHEN address IS NULL AND (doc ->> 'address') IS NOT NULL THEN 'address' END,
               CASE WHEN courier_key IS NULL AND (doc ->> 'courier_id') IS NOT NULL THEN 'courier_id' END,
               CASE WHEN delivery_key IS NULL AND (doc ->> 'delivery_id') IS NOT NULL THEN 'delivery_id' END,
               CASE WHEN times[2] IS NULL AND (doc ->> 'delivery_ts') IS NOT NULL THEN 'delivery_ts' END,
               CASE WHEN order_key IS NULL AND (doc ->> 'order_id') IS NOT NULL THEN 'order_id' END,
               CASE WHEN times[1] IS NULL AND (doc ->> 'order_ts') IS NOT NULL THEN 'order_ts' END,
               CASE WHEN rate IS NULL AND (doc ->> 'rate') IS NOT NULL THEN 'rate' END,
               CASE WHEN sums[1] IS NULL AND (doc ->> 'sum') IS NOT NULL THEN 'sum' END,
               CASE WHEN sums[2] IS NULL THEN 'tip_sum' END) AS bad_keys,
           CASE WHEN doc IS NULL THEN 'bad_json'
                WHEN list_count(doc ->> ['delivery_id', 'order_id', 'courier_id', 'address', 'order_ts', 'delivery_ts',
                                         'rate', 'sum']) < 8 THEN 'missing_field'
                WHEN bad_keys <> '' THEN 'bad_value'
                WHEN sums[1] < 0 THEN 'out_of_range' END AS fault
    FROM delivery_values)

${p}current_deliveries AS (
    FROM delivery_rows WHERE delivery_key IS NOT NULL AND ${landed}
    QUALIFY row_number() OVER (PARTITION BY delivery_key ORDER BY seq DESC) = 1)

${p}sound_deliveries AS (FROM ${p}current_deliveries WHERE fault IS NULL)

${p}known_deliveries AS (
    SELECT *, year(order_ts)::INTEGER AS settlement_year, month(order_ts)::INTEGER AS settlement_month
    FROM ${p}sound_deliveries JOIN ${p}known_couriers USING (courier_key)
    WHERE order_key IN (SELECT order_key FROM ${p}known_orders))

${p}courier_fact AS (
    SELECT delivery_key, order_key, courier_key, courier_name, order_ts, delivery_ts,
           delivery_sum::DECIMAL(19, 5) AS delivery_price, rate, tip_sum::DECIMAL(19, 5) AS tip_sum
    FROM ${p}known_deliveries)

outbox_events AS (
    SELECT id, event_ts, event_type, event_value, landed_ts, count(*) AS copies,
           CASE WHEN try(json_type(event_value)) = 'OBJECT' THEN event_value::JSON END AS doc
    FROM bonus_outbox GROUP BY id, event_ts, event_type, event_value, landed_ts)

line_values AS (
    SELECT *, json_value(line, '$.product_id') ->> '$' AS product_key,
           json_value(line, '$.product_name') ->> '$' AS product_name,
           try_cast(regexp_extract(line ->> 'quantity', '^-?\d+$') AS INTEGER) AS quantity,
           list_transform(line ->> ['price', 'product_cost', 'bonus_payment', 'bonus_grant'], lambda text: try_cast(
               regexp_extract(text, '^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$') AS DECIMAL(19, 5))) AS amounts
    FROM (SELECT id AS event_id, copies, unnest(lines) AS line, generate_subscripts(lines, 1)::INTEGER AS line_position
          FROM (SELECT *, doc -> '$.product_payments[*]' AS lines FROM outbox_events)
          WHERE event_type = 'bonus_transaction'))

payment_lines AS (
    SELECT event_id, copies, line_position, product_key, product_name, quantity,
           amounts[1] AS price, amounts[2] AS total_sum, amounts[3] AS bonus_payment, amounts[4] AS bonus_grant,
           coalesce(list_count(line ->> ['product_id', 'product_name', 'quantity', 'price', 'product_cost',
                                         'bonus_payment', 'bonus_grant']), 0) < 7 AS incomplete,
           product_key IS NULL OR product_name IS NULL OR quantity IS NULL OR list_count(amounts) < 4 AS unreadable,
           quantity < 0 OR list_min(amounts) < 0 AS negative
    FROM line_values)

payment_rows AS (
    SELECT id AS event_id, event_ts, landed_ts, json_value(doc, '$.order_id') ->> '$' AS order_key,
           try_cast(regexp_extract(doc ->> 'user_id', '^-?\d+$') AS BIGINT) AS bonus_user_id,
           try_cast(regexp_extract(doc ->> 'order_date', '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP)
               AS paid_order_ts,
           CASE WHEN doc IS NULL THEN 'bad_json'
                WHEN list_count(doc ->> ['user_id', 'order_id', 'order_date', 'product_payments']) < 4
                    OR id IN (SELECT event_id FROM payment_lines WHERE incomplete) THEN 'missing_field'
                WHEN order_key IS NULL OR bonus_user_id IS NULL OR paid_order_ts IS NULL
                    OR json_type(doc, '$.product_payments') <> 'ARRAY'
                    OR id IN (SELECT event_id FROM payment_lines WHERE unreadable) THEN 'bad_value'
                WHEN id IN (SELECT event_id FROM payment_lines WHERE negative) THEN 'out_of_range' END AS fault
    FROM outbox_events WHERE event_type = 'bonus_transaction')

${p}sound_payments AS (FROM payment_rows WHERE fault IS NULL AND ${landed})

${p}known_payments AS (
    FROM ${p}sound_payments
    WHERE order_key IN (SELECT order_key FROM ${p}known_orders)
      AND event_id NOT IN (SELECT event_id FROM payment_lines ANTI JOIN ${p}known_entries USING (product_key)))

${p}sale_lines AS (
    SELECT order_key, product_key, event_id, bonus_user_id, quantity, price, total_sum, bonus_payment, bonus_grant,
           order_status, restaurant_key, user_key, order_date
    FROM ${p}known_payments JOIN payment_lines USING (event_id) JOIN ${p}known_orders USING (order_key)
    QUALIFY row_number() OVER (PARTITION BY order_key, product_key ORDER BY event_id DESC, line_position DESC) = 1)

${p}closed_lines AS (FROM ${p}sale_lines WHERE order_status = 'CLOSED')

${p}settlement AS (
    SELECT restaurant_key, order_date::DATE AS settlement_date, restaurant_name,
           count(DISTINCT order_key) AS orders_count,
           sum(total_sum)::DECIMAL(19, 5) AS orders_total_sum,
           sum(bonus_payment)::DECIMAL(19, 5) AS orders_bonus_payment_sum,
           sum(bonus_grant)::DECIMAL(19, 5) AS orders_bonus_granted_sum,
           sum(0.25 * total_sum)::DECIMAL(19, 5) AS order_processing_fee,
           sum(0.75 * total_sum - bonus_payment)::DECIMAL(19, 5) AS restaurant_reward_sum
    FROM ${p}closed_lines JOIN ${p}known_restaurants USING (restaurant_key) GROUP BY ALL)

-- The pay tiers: the mean ratings they cover, the courier's share and the guaranteed minimum.
pay_tiers AS (
    FROM (VALUES (1, NULL, 4.0, 0.05, 100), (2, 4.0, 4.5, 0.07, 150), (3, 4.5, 4.9, 0.08, 175),
        (4, 4.9, NULL, 0.10, 200))
        AS terms(tier, from_rating, below_rating, share, minimum))

${p}courier_months AS (
    FROM (SELECT courier_key, settlement_year, settlement_month, courier_name, count(*) AS orders_count,
                 sum(delivery_sum) AS total, sum(rate)::BIGINT AS rate_sum, sum(tip_sum) AS tips
          FROM ${p}known_deliveries GROUP BY ALL)
    JOIN pay_tiers ON coalesce(rate_sum >= from_rating * orders_count, true)
                  AND coalesce(rate_sum < below_rating * orders_count, true))

${p}ledger AS (
    SELECT courier_key, settlement_year, settlement_month, courier_name, orders_count,
           total::DECIMAL(14, 2) AS orders_total_sum,
           (sign(rate_sum) * ((200 * abs(rate_sum) + orders_count) // (2 * orders_count)) * 0.01)::DECIMAL(4, 2)
               AS rate_avg,
           (0.25 * total)::DECIMAL(14, 2) AS order_processing_fee,
           greatest(share * total, minimum)::DECIMAL(14, 2) AS courier_order_sum,
           tips::DECIMAL(14, 2) AS courier_tips_sum,
           (greatest(share * total, minimum) + 0.95 * tips)::DECIMAL(14, 2) AS courier_reward_sum
    FROM ${p}courier_months)

-- What two production runs leave stored: first values stay, and so does an order that loaded once.
stored_restaurants AS (
    FROM (SELECT *, 1 AS run FROM early_known_restaurants UNION ALL SELECT *, 2 FROM known_restaurants)
    QUALIFY run = min(run) OVER (PARTITION BY restaurant_key))

stored_users AS (
    FROM (SELECT *, 1 AS run FROM early_known_users UNION ALL SELECT *, 2 FROM known_users)
    QUALIFY run = min(run) OVER (PARTITION BY user_key))

stored_couriers AS (
    FROM (SELECT *, 1 AS run FROM early_known_couriers UNION ALL SELECT *, 2 FROM known_couriers)
    QUALIFY run = min(run) OVER (PARTITION BY courier_key))

stored_products AS (
    FROM (SELECT *, 1 AS run FROM early_known_entries UNION ALL SELECT *, 2 FROM known_entries)
    QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY run, arrival, menu_position) = 1)

stored_orders AS (
    FROM (SELECT *, 1 AS run FROM early_known_orders
          UNION ALL
          SELECT *, 2 FROM sound_orders
          SEMI JOIN stored_restaurants USING (restaurant_key) SEMI JOIN stored_users USING (user_key))
    QUALIFY run = max(run) OVER (PARTITION BY order_key))

stored_lines AS (
    FROM sound_payments JOIN payment_lines USING (event_id) JOIN stored_orders USING (order_key)
    WHERE event_id NOT IN (SELECT event_id FROM payment_lines ANTI JOIN stored_products USING (product_key))
    QUALIFY row_number() OVER (PARTITION BY order_key, product_key ORDER BY event_id DESC, line_position DESC) = 1)

stored_settlement AS (
    SELECT restaurant_key, order_date::DATE AS settlement_date, restaurant_name,
           count(DISTINCT order_key) AS orders_count,
           sum(total_sum)::DECIMAL(19, 5) AS orders_total_sum,
           sum(bonus_payment)::DECIMAL(19, 5) AS orders_bonus_payment_sum,
           sum(bonus_grant)::DECIMAL(19, 5) AS orders_bonus_granted_sum,
           sum(0.25 * total_sum)::DECIMAL(19, 5) AS order_processing_fee,
           sum(0.75 * total_sum - bonus_payment)::DECIMAL(19, 5) AS restaurant_reward_sum
    FROM stored_lines JOIN stored_restaurants USING (restaurant_key) WHERE order_status = 'CLOSED' GROUP BY ALL)

stored_deliveries AS (
    FROM sound_deliveries JOIN stored_couriers USING (courier_key) SEMI JOIN stored_orders USING (order_key))

stored_courier_months AS (
    FROM (SELECT courier_key, year(order_ts)::INTEGER AS settlement_year, month(order_ts)::INTEGER AS settlement_month,
                 courier_name, count(*) AS orders_count, sum(delivery_sum) AS total, sum(rate)::BIGINT AS rate_sum,
                 sum(tip_sum) AS tips
          FROM stored_deliveries GROUP BY ALL)
    JOIN pay_tiers ON coalesce(rate_sum >= from_rating * orders_count, true)
                  AND coalesce(rate_sum < below_rating * orders_count, true))

saved_cursors AS (
    SELECT workflow_key,
           try_cast(regexp_extract(settings ->> 'last_loaded_id', '^-?\d+$') AS BIGINT) AS last_loaded_id,
           try_cast(regexp_extract(settings ->> 'last_loaded_event_id', '^-?\d+$') AS BIGINT) AS last_loaded_event_id,
           try_cast(regexp_extract(settings ->> 'last_loaded_ts', '^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?$')
               AS TIMESTAMP) AS last_loaded_ts
    FROM (SELECT workflow_key, try_cast(workflow_settings AS JSON) AS settings FROM workflow_state))

payment_cursor AS (
    SELECT coalesce(max(last_loaded_event_id), -1) FROM saved_cursors WHERE workflow_key = 'payments_to_dds')

table_counts AS (
    SELECT table_name, row_count, payout::DECIMAL(19, 5) AS payout_sum FROM (
        SELECT 'cdm.dm_settlement_report' AS table_name, count(*) AS row_count,
               coalesce(sum(restaurant_reward_sum), 0) AS payout FROM settlement
        UNION ALL SELECT 'cdm.dm_courier_ledger', count(*), coalesce(sum(courier_reward_sum), 0)::DECIMAL(38, 5)
            FROM ledger
        UNION ALL SELECT 'stg.bonussystem_ranks', count(*), NULL FROM bonus_ranks
                  WHERE id > -1 AND bonus_percent >= 0 AND min_payment_threshold >= 0
        UNION ALL SELECT 'stg.bonussystem_users', count(DISTINCT order_user_id), NULL FROM bonus_users
        UNION ALL SELECT 'stg.bonussystem_events', count(*), NULL FROM outbox_events
        UNION ALL SELECT 'stg.ordersystem_orders', count(*), NULL FROM current_orders
        UNION ALL SELECT 'stg.ordersystem_restaurants', count(*), NULL FROM current_restaurants
        UNION ALL SELECT 'stg.ordersystem_users', count(DISTINCT user_key), NULL FROM user_versions
        UNION ALL SELECT 'stg.api_couriers', count(DISTINCT courier_key), NULL FROM courier_rows
        UNION ALL SELECT 'stg.api_deliveries', count(*), NULL FROM current_deliveries
        UNION ALL SELECT 'dds.dm_restaurants', count(*), NULL FROM known_restaurants
        UNION ALL SELECT 'dds.dm_users', count(*), NULL FROM known_users
        UNION ALL SELECT 'dds.dm_timestamps', count(DISTINCT order_ts), NULL FROM sound_orders
        UNION ALL SELECT 'dds.dm_products', count(DISTINCT product_key), NULL FROM known_entries
        UNION ALL SELECT 'dds.dm_orders', count(*), NULL FROM known_orders
        UNION ALL SELECT 'dds.dm_couriers', count(*), NULL FROM known_couriers
        UNION ALL SELECT 'dds.dm_deliveries', count(*), NULL FROM known_deliveries
        UNION ALL SELECT 'dds.fct_product_sales', count(*), NULL FROM sale_lines
        UNION ALL SELECT 'dds.fct_couriers_deliveries', count(*), NULL FROM known_deliveries))
