with month_start as (
    select unnest(generate_series(timestamp '2024-01-01', timestamp '2025-03-01', interval 1 month)) as as_of
),
live_subscription as (
    select as_of, hk_subscription from subscription_es join month_start on last_updated <= as_of
    group by all having not arg_max(is_deleted, last_updated)
),
live_customer as (
    select as_of, hk_customer from customer_es join month_start on last_updated <= as_of
    group by all having not arg_max(is_deleted, last_updated)
)
select as_of, lower(hex(hk_subscription)) as hk_subscription, lower(hex(hk_customer)) as hk_customer,
    lower(hex(hk_product)) as hk_product
from subscription_l join live_subscription using (hk_subscription) join live_customer using (as_of, hk_customer)
where subscription_l.hk_subscription <> unhex(repeat('0', 32))
