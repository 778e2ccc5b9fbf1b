with customer_state as (
    select * from customer_es
    qualify row_number() over (partition by hk_customer order by last_updated desc) = 1
),
current_customer as (
    select * from customer_h
    where hk_customer in (select hk_customer from customer_state where not is_deleted)
)
select * replace (lower(hex(hk_customer)) as hk_customer) from current_customer
