with customer_state as (
    select * from customer_es
    qualify row_number() over (partition by hk_customer order by last_updated desc) = 1
),
current_customer as (
    select * from customer_h
    where hk_customer in (select hk_customer from customer_state where not is_deleted)
),
subscription_state as (
    select * from subscription_es
    qualify row_number() over (partition by hk_subscription order by last_updated desc) = 1
),
live_subscription as (
    select * from subscription_l
    where hk_subscription in (select hk_subscription from subscription_state where not is_deleted)
        and hk_subscription <> unhex(repeat('0', 32))
),
attributes as (
    select * from customer_s
    where hk_customer <> unhex(repeat('0', 32))
    qualify row_number() over (partition by hk_customer order by last_updated desc) = 1
)
select coalesce(nullif(upper(replace(trim(c_segment), 'ß', 'SS')), ''), 'UNKNOWN') as segment,
    count(*) as subscription_count,
    count(distinct hk_customer) filter (hk_customer <> unhex(repeat('0', 32))) as customer_count,
    count(distinct hk_product) filter (hk_product <> unhex(repeat('0', 32))) as product_count
from live_subscription join current_customer using (hk_customer) left join attributes using (hk_customer)
group by segment
