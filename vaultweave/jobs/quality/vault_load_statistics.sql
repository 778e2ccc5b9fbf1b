with stored as (
    select 'customer_h' as table_name, hk_customer as hash_key, * from customer_h
    union all by name select 'customer_s' as table_name, hk_customer as hash_key, * from customer_s
    union all by name select 'customer_es' as table_name, hk_customer as hash_key, * from customer_es
    union all by name select 'contact_ms' as table_name, hk_customer as hash_key, * from contact_ms
    union all by name select 'subscription_l' as table_name, hk_subscription as hash_key, * from subscription_l
    union all by name select 'subscription_es' as table_name, hk_subscription as hash_key, * from subscription_es
)
select table_name, dv_source, date_trunc('month', last_updated)::date as load_month, count(*) as row_count,
    count(distinct hash_key) as key_count, count(*) filter (is_deleted) as deleted_count,
    count(*) - count(distinct stored) as repeat_count
from stored
group by all
