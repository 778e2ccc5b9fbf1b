with customer_state as (
    select * from customer_es
    qualify row_number() over (partition by hk_customer order by last_updated desc) = 1
),
current_customer as (
    select * from customer_h
    where hk_customer in (select hk_customer from customer_state where not is_deleted)
),
attributes as (
    select * from customer_s
    qualify row_number() over (partition by hk_customer order by last_updated desc) = 1
),
contact as (
    select * from contact_ms
    qualify row_number() over (partition by hk_customer, contact_no order by last_updated desc) = 1
),
subscription_state as (
    select * from subscription_es
    qualify row_number() over (partition by hk_subscription order by last_updated desc) = 1
),
live_subscription as (
    select * from subscription_l
    where hk_subscription in (select hk_subscription from subscription_state where not is_deleted)
        and hk_subscription <> unhex(repeat('0', 32))
)
select lower(hex(hub.hk_customer)) as hk_customer, c_custkey, c_name, c_segment, c_acctbal,
    (select count(*) from contact where contact.hk_customer = hub.hk_customer and not is_deleted) as contact_count,
    (
        select contact_value from contact
        where contact.hk_customer = hub.hk_customer and not is_deleted and contact_type = 'email'
        order by contact_no limit 1
    ) as email,
    (select count(*) from live_subscription as link where link.hk_customer = hub.hk_customer) as subscription_count
from current_customer as hub left join attributes using (hk_customer)
where hub.hk_customer <> unhex(repeat('0', 32))
